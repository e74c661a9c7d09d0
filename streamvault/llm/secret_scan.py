"""Secret scan: known patterns, and novelty measured by dictionary-primed compression.

Patterns find assigned passwords and tokens, access keys and long hex strings.  Beyond
them, strings that stand near a sensitive word are measured: how many bytes does a string
add when it is compressed after its surroundings, with a dictionary of common identifiers?
Ordinary identifiers add few; a random secret adds nearly its own length.
"""

from __future__ import annotations

import builtins
import hashlib
import keyword
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from streamvault.llm.texts import text_runs

KINDS = ("assign", "access", "hex", "novel")
#: What an assigned secret, an access key and a hex string look like.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_HINTS = ("passw", "secret", "token", "api")
#: Words near which a string may be a secret.
SENSITIVE = ("password", "passwd", "passphrase", "secret", "token", "api_key", "apikey", "credential", "bearer", "private key", "authorization")
_NEAR = re.compile("|".join(SENSITIVE))
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_CAPITAL = re.compile(r"[a-z][A-Z]")
REACH = 64  # characters after a sensitive word in which candidates are looked for, and of context before each
MIN_NOVELTY = 0.7  # added bytes per character


def identifier_dictionary() -> bytes:
    """Common identifiers: Python's keywords, built-in names, standard modules, and the sensitive words."""
    return " ".join([*sorted(sys.stdlib_module_names), *dir(builtins), *keyword.kwlist, *SENSITIVE]).encode()


def _is_wording(string: str) -> bool:
    """A number, or letters with as few capitals inside as words and names joined by capitals have."""
    return string.isdigit() or not any(map(str.isdigit, string)) and 8 * len(_CAPITAL.findall(string)) < len(string)


class SecretScanner:
    def __init__(self, identifiers: bytes, min_novelty: float = MIN_NOVELTY):
        self._packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT), write_content_size=False, write_checksum=False)
        self._least = min_novelty

    def novelty(self, before: str, candidate: str) -> float:
        """Bytes that the candidate adds to its compressed surroundings, per character."""
        context = before.encode("utf-8")
        return (len(self._packer.compress(context + candidate.encode("utf-8"))) - len(self._packer.compress(context))) / len(candidate)

    def __call__(self, text: str) -> list[tuple[int, str, int]]:
        """``start, kind, end`` of every secret, ordered by start, then by kind."""
        lower = text.lower()
        found = []
        if any(h in lower for h in ASSIGN_HINTS):
            found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        if "AKIA" in text:
            found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
        if any(w in lower for w in SENSITIVE):
            found += self._novel(text, lower if len(lower) == len(text) else text, found)
        return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))

    def _novel(self, text: str, lower: str, known: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
        """Strings soon after a sensitive word that are new to their surroundings, unless a known span holds them whole.

        Words, strings and known spans are each gone through once, side by side.
        """
        found, near, last, spans, reached = [], _NEAR.finditer(lower), -REACH - 1, iter(sorted(known)), 0
        word, span = next(near, None), next(spans, None)
        for m in _CANDIDATE.finditer(text):
            while word and word.end() <= m.start():
                last, word = word.end(), next(near, None)
            while span and span[0] <= m.start():
                reached, span = max(reached, span[2]), next(spans, None)
            if m.start() - last <= REACH and reached < m.end() and not _is_wording(m[0]) and self.novelty(text[max(0, m.start() - REACH) : m.start()], m[0]) >= self._least:
                found.append((m.start(), "novel", m.end()))
        return found


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, n_novel, base_sha256, spans``, one row per input row.

    ``spans`` lists ``kind:start:end`` (code points, end exclusive), joined by commas, and
    ``base_sha256`` is over the same list without the novel ones.  NULL counts as empty.
    """
    identifiers = docs.sparkSession.sparkContext.broadcast(identifier_dictionary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = SecretScanner(identifiers.value)
        for part in text_runs(batches):
            found = [scan(t.as_py() or "") for t in part.column("text")]
            columns = {"doc_id": part.column("doc_id")}
            for kind in KINDS:
                columns[f"n_{kind}"] = pa.array([sum(k == kind for _, k, _ in spans) for spans in found], pa.int64())
            columns["base_sha256"] = pa.array([hashlib.sha256(_listed(s for s in spans if s[1] != "novel").encode()).hexdigest() for spans in found], pa.string())
            columns["spans"] = pa.array(map(_listed, found), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    narrow = docs.selectExpr(f"`{id_col}` as doc_id", f"cast(`{text_col}` as string) as text")
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"doc_id {kind}, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string")


def _listed(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
