"""A parquet table store: one folder per table under ``<root>/<layer>/<name>``.

Appends are the only in-place change.  Insert-only loads append new keys;
satellite updates append a newer version with a higher load sequence (read
back with :func:`streamvault.operators.vault.current_satellite`).

A table that is replaced in full gets numbered versions under ``<root>/_versions``.
Readers take the newest published one.  Publishing creates one empty file, so at
every moment they see a whole table, the old or the new one.  Old versions stay
readable; their retention is up to the operator of the store.

A table that grows by appends gathers small files.  :meth:`TableStore.compact` merges them
into larger ones beside the table and then switches readers over in one step.  The small
files stay where they are, so streams that read or write the table notice nothing.

Any Hadoop-compatible file system works, so the root can be a shared cluster folder.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

READY = ".ready"
COMPRESSION = "zstd"  # hash keys are hex text, of which it needs about half the room that snappy does


def _base(path: str) -> str:
    return path.rpartition("/")[2]


def _mergeable(sizes: Iterable[int], target_bytes: int) -> bool:
    """True when two of the files together are smaller than the target."""
    least = sorted(sizes)[:2]
    return len(least) == 2 and sum(least) < target_bytes


@dataclass(frozen=True)
class TableStore:
    spark: SparkSession
    root: str
    drafts: Mapping[tuple[str, str], str] = field(default_factory=dict)  # versions in the making, seen through this store only

    def _folder(self, kind: str, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{kind}/{layer}/{name}"

    def _fs(self, path: str):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _names(self, folder: str) -> list[str]:
        fs, path = self._fs(folder)
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def version(self, layer: str, name: str) -> str | None:
        """The newest published version of a table; None if it was never replaced."""
        if (layer, name) in self.drafts:
            return self.drafts[layer, name]
        ready = [n for n in self._names(self._folder("_versions", layer, name)) if n.endswith(READY)]
        return ready[-1][: -len(READY)] if ready else None

    def path(self, layer: str, name: str) -> str:
        version = self.version(layer, name)
        return f"{self.root.rstrip('/')}/{layer}/{name}" if version is None else f"{self._folder('_versions', layer, name)}/{version}"

    def checkpoint(self, layer: str, name: str, version: str | None = None) -> str:
        """The checkpoint of the stream that writes a table, or of one that reads the given ``version`` of its source."""
        version = version or self.version(layer, name)
        return self._folder("_checkpoints", layer, name) + (f"-{version}" if version else "")

    def draft(self, layer: str, name: str) -> TableStore:
        """This store with a new, empty version of a table, which others see once it is published."""
        taken = [n.removesuffix(READY) for n in self._names(self._folder("_versions", layer, name))]
        return dataclasses.replace(self, drafts={**self.drafts, (layer, name): f"{int(max(taken, default='0')) + 1:08d}"})

    def publish(self, layer: str, name: str) -> None:
        """Make this store's draft of a table the one that every reader sees."""
        fs, path = self._fs(self.path(layer, name) + READY)
        fs.create(path, False).close()

    def has_streamed(self, layer: str, name: str) -> bool:
        """True when the stream that writes a table has run before, with or without rows."""
        fs, path = self._fs(self.checkpoint(layer, name))
        return fs.exists(path)

    def exists(self, layer: str, name: str) -> bool:
        """True when the table folder holds data files (or a streaming sink log)."""
        names = self._names(self.path(layer, name))
        return any(n == "_spark_metadata" or not n.startswith(("_", ".")) for n in names)

    def files(self, layer: str, name: str) -> set[str]:
        """The data files that a reader of the table opens."""
        state = self._noted("_compacted", layer, name) or {"merged": [], "files": []}
        appended = self.spark.read.schema("any int").parquet(self.path(layer, name)).inputFiles()
        return {f for f in map(unquote, appended) if _base(f) not in set(state["merged"])} | set(state["files"])

    def read(self, layer: str, name: str) -> DataFrame:
        schema = self._noted("_schemas", layer, name)
        reader = self.spark.read.schema(StructType.fromJson(schema)) if schema else self.spark.read
        return reader.parquet(*(sorted(self.files(layer, name)) if self._noted("_compacted", layer, name) else [self.path(layer, name)]))

    def _notes(self, kind: str, layer: str, name: str) -> str:
        version = self.version(layer, name)
        return self._folder(kind, layer, name) + (f"-{version}" if version else "")

    def _noted(self, kind: str, layer: str, name: str) -> dict | None:
        """The newest note of a kind about the present version of a table."""
        folder = self._notes(kind, layer, name)
        names = [n for n in self._names(folder) if n.isdigit()]
        if not names:
            return None
        fs, path = self._fs(f"{folder}/{names[-1]}")
        stream = fs.open(path)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _note(self, kind: str, layer: str, name: str, content: dict) -> None:
        """Write a note and make it the newest in one step."""
        folder = self._notes(kind, layer, name)
        fs, draft = self._fs(f"{folder}/_{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        if not fs.rename(draft, self._fs(f"{folder}/{len(self._names(folder)):08d}")[1]):
            raise OSError(f"cannot write a note about {name}")

    def _sizes(self, folder: str) -> dict[str, int]:
        fs, path = self._fs(folder)
        return {s.getPath().toString(): s.getLen() for s in fs.listStatus(path) if s.getPath().getName().startswith("part-")}

    def compact(self, layer: str, name: str, target_bytes: int, resolve: Callable[[DataFrame], DataFrame] | None = None) -> bool:
        """Merge a table's small files, so that no two remain that together are below ``target_bytes``.

        Readers see the same rows before, during and after.  ``resolve`` may drop rows that
        readers ignore anyway; all files are then rewritten, if any was added since the last
        time.  Returns whether anything was merged.  Tables partitioned by day are not supported.
        """
        state = self._noted("_compacted", layer, name) or {"merged": [], "files": []}
        live = self.files(layer, name)
        known = {_base(f): size for folder in {f.rpartition("/")[0] for f in live} for f, size in self._sizes(folder).items()}
        sizes = {f: known[_base(f)] for f in live}
        if not _mergeable(sizes.values(), target_bytes) and not (resolve and live - set(state["files"])):
            return False
        small = sorted(f for f in live if resolve or sizes[f] < target_bytes)
        rows = self.spark.read.schema(self.read(layer, name).schema).parquet(*small)
        rows = resolve(rows) if resolve else rows
        parts = max(1, sum(sizes[f] for f in small) // (2 * target_bytes))  # whole read tasks are joined, so sizes vary
        while True:
            folder = f"{self._notes('_compacted', layer, name)}/files-{uuid.uuid4().hex}"
            rows.coalesce(parts).write.option("compression", COMPRESSION).parquet(folder)
            merged = self._sizes(folder)
            if not _mergeable(merged.values(), target_bytes):
                break
            parts = max(1, min(len(merged) - 1, sum(merged.values()) // (2 * target_bytes)))  # merged rows took less room than before
        kept = [f for f in state["files"] if f not in small]
        gone = [_base(f) for f in small if f not in state["files"]]
        self._note("_compacted", layer, name, {"merged": state["merged"] + gone, "files": kept + sorted(merged)})
        return True

    def change_schema(self, layer: str, name: str, schema: StructType) -> None:
        """Read the table with these columns from now on; those that a file lacks are NULL in its rows."""
        self._note("_schemas", layer, name, schema.jsonValue())

    def read_or_none(self, layer: str, name: str) -> DataFrame | None:
        return self.read(layer, name) if self.exists(layer, name) else None

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        df.write.mode("append").option("compression", COMPRESSION).parquet(self.path(layer, name))

    def replace(self, df: DataFrame, layer: str, name: str) -> None:
        """Put a new table in the place of the old one once it is written whole; if writing fails, the old one stays."""
        draft = self.draft(layer, name)
        df.write.option("compression", COMPRESSION).parquet(draft.path(layer, name))
        draft.publish(layer, name)
