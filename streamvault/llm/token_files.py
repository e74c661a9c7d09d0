"""Token ids of a corpus as compressed binary files, and back.

Ids are written with one canonical, length-limited Huffman code made from the counts of
the whole corpus.  A file is a Parquet table of blocks in ascending order of document id;
a block holds the packed bits of some whole documents, their ids and token counts, and the
bit offset of every 256th token.  Any block can be decoded alone with the code table, and
within it decoding starts at all those offsets side by side.
"""

from __future__ import annotations

import bisect
import json
import os
import unicodedata
import zlib
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamvault.llm.alignment import byte_alphabet
from streamvault.llm.huffman import MARK_EVERY, Code, code_lengths
from streamvault.llm.texts import text_runs
from streamvault.session import new_work_dir

END_ID = 1
LONGEST_CODE = 18
FILE_TOKENS = 16_000_000
BLOCK_TOKENS = 250_000
CACHED_WORDS = 300_000
TOKENIZE_RUN_BYTES = 8 << 20
_STOPS = ".,"


class LetterWords:
    """Encodes words of lower-case letters alone by rank, much faster than the tokenizer that they belong to.

    The vocabulary marks the last byte of a word.  Such words leave capitals, digits and
    control characters unused, so a marked byte is written as one of these.
    """

    def __init__(self, tokenizer: str):
        model, plain = json.loads(tokenizer)["model"], {c: bytes([b]) for c, b in byte_alphabet().items()}
        end, ranks = model["end_of_word_suffix"], {}
        for token, rank in model["vocab"].items():
            last = token.endswith(end) and len(token) > len(end)
            raw = b"".join(plain.get(c, b"?") for c in (token.removesuffix(end) if last else token))
            if all(b >= 0x80 or chr(b).islower() for b in raw) and (not last or raw[-1] < 0xC0):
                ranks[raw[:-1] + self.marked(raw[-1]) if last else raw] = rank
        for byte in range(256):
            ranks.setdefault(bytes([byte]), len(model["vocab"]) + byte)  # never met in such words
        self._encode = tiktoken.Encoding("letters", pat_str=".+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece

    @staticmethod
    def marked(byte: int) -> bytes:
        return bytes([byte - 0x80 if byte >= 0x80 else byte - 0x20])

    @staticmethod
    def fits(word: str) -> bool:
        return word.isalpha() and word.islower() and unicodedata.is_normalized("NFC", word)

    def __call__(self, word: str) -> list[int]:
        raw = word.encode()
        return self._encode(raw[:-1] + self.marked(raw[-1]))


class WordEncoder:
    """Token ids of texts for a tokenizer that drops white space and never joins across it.

    A distinct word is then always encoded alike, so it is encoded once while it is
    remembered; a full stop or comma that ends a word after a lower-case letter is a token of its own.
    """

    def __init__(self, tokenizer: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self._tokenizer, self._letters, self._limit = Tokenizer.from_str(tokenizer), LetterWords(tokenizer), cached_words
        self._forget()

    def _forget(self) -> None:
        self._known, self._pool = {}, np.empty(0, np.uint32)
        self._first, self._size = np.empty(0, np.int64), np.empty(0, np.int64)

    def _places(self, words: list[str]) -> np.ndarray:
        """Where each word's ids are remembered, after encoding the new ones."""
        new = list(set(words).difference(self._known))
        if new:
            new.sort(key=LetterWords.fits)
            other = bisect.bisect_left(new, True, key=LetterWords.fits)
            ids = [e.ids for e in self._tokenizer.encode_batch_fast(new[:other], add_special_tokens=False)] + list(map(self._letters, new[other:]))
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self._known.update(zip(new, count(len(self._first))))
            self._first = np.concatenate([self._first, len(self._pool) + np.cumsum(sizes) - sizes])
            self._size = np.concatenate([self._size, sizes])
            self._pool = np.concatenate([self._pool, np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))])
        return np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))

    def __call__(self, texts: pa.Array, end_id: int | None = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and how many each text has."""
        if len(self._known) > self._limit:
            self._forget()
        texts = texts.fill_null("")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # the tokenizer lower-cases all but its special tokens
            texts = pc.ascii_lower(texts)
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        stop = pc.match_substring_regex(words, r"\p{Ll}[.,]$")
        cores = pc.if_else(stop, pc.utf8_slice_codeunits(words, 0, -1), words).dictionary_encode()
        place = self._places([*_STOPS, *cores.dictionary.to_pylist()])
        core = place[len(_STOPS) :][cores.indices.to_numpy()]
        last = np.where(stop.to_numpy(zero_copy_only=False), place[pc.ends_with(words, _STOPS[1]).to_numpy(zero_copy_only=False).astype(int)], -1)
        at = coded.indices.to_numpy()
        parts = np.stack([core[at], last[at]], axis=1)  # a word, and its stop or -1
        owner = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
        used = parts >= 0
        parts, owner = parts[used], np.repeat(owner, used.sum(axis=1))
        sizes = self._size[parts]
        counts = np.bincount(owner, sizes, len(split)).astype(np.int64)
        ids = self._pool[np.repeat(self._first[parts] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
        if end_id is not None:
            ids = np.insert(ids, np.cumsum(counts), np.uint32(end_id))
            counts += 1
        return ids, counts


def _cut(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary array with ``counts[i]`` values in each element."""
    ends = np.concatenate([[0], np.cumsum(counts)]) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def tokenize(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int | None = END_ID) -> DataFrame:
    """``doc_id, ids``: each text's token ids as little-endian 32-bit integers.

    NULL counts as empty: it has the end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer.value)
        for part in text_runs(batches, run_bytes=TOKENIZE_RUN_BYTES):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _cut(*encoder(part.column("text"), end_id))], ["doc_id", "ids"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, "doc_id long, ids binary")


def _id_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for part in text_runs(batches, "ids"):
        more = np.bincount(np.frombuffer(b"".join(part.column("ids").to_pylist()), "<u4"))
        if len(more) > len(total):
            more, total = total, more
        total[: len(more)] += more
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "times"])


def _pack(code, edges: np.ndarray):
    """Task function: documents as packed bits, each with the number of the file it belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Code(code.value)
        for part in text_runs(batches, "ids"):
            counts = pc.binary_length(part.column("ids")).to_numpy() // 4
            data, sizes, marks = packer.pack(np.frombuffer(b"".join(part.column("ids").to_pylist()), "<u4"), counts)
            doc_id = part.column("doc_id")
            file = np.searchsorted(edges, doc_id.fill_null(np.iinfo(np.int64).min).to_numpy(), side="left")
            yield pa.RecordBatch.from_arrays(
                [pa.array(file, pa.int32()), doc_id, pa.array(counts, pa.int64()), _cut(data, sizes), _cut(marks, -(-counts // MARK_EVERY))],
                ["file", "doc_id", "n_tokens", "bits", "marks"],
            )

    return run


def _blocks(block_tokens: int):
    """Task function: sorted documents of one file gathered into blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = 0
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            block = (np.cumsum(sizes) - sizes) // block_tokens
            for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(block)) + 1):
                if not len(rows):
                    continue
                part = batch.slice(rows[0], len(rows))
                row = {
                    "file": part.column("file")[0].as_py(), "first": first, "doc_ids": part.column("doc_id").to_pylist(), "n_tokens": sizes[rows].tolist(),
                    "n_bytes": [len(b.as_buffer()) for b in part.column("bits")], "bits": b"".join(part.column("bits").to_pylist()), "marks": b"".join(part.column("marks").to_pylist()),
                }
                first += int(sizes[rows].sum())
                yield pa.RecordBatch.from_pylist([row], _BLOCK)

    return run


_BLOCK = pa.schema([("file", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("n_bytes", pa.list_(pa.int64())), ("bits", pa.binary()), ("marks", pa.binary())])


def write_token_files(tokens: DataFrame, path: str, longest_code: int = LONGEST_CODE, file_tokens: int = FILE_TOKENS, block_tokens: int = BLOCK_TOKENS) -> None:
    """Write ``doc_id, ids`` rows (see :func:`tokenize`) as ``path/blocks`` and the code table ``path/code``.

    Reads ``tokens`` more than once, so pass a stored table.  NULL ids come first, and rows
    that repeat an id stay next to each other, in any order.
    """
    spark = tokens.sparkSession
    counts = tokens.select("ids").mapInArrow(_id_counts, "id long, times long").groupBy("id").agg(F.sum("times").alias("times")).toPandas()
    times = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    times[counts["id"]] = counts["times"]
    lengths = code_lengths(times, longest_code)
    files = max(1, -(-int(times.sum()) // file_tokens))
    edges = tokens.select(F.percentile_approx("doc_id", [i / files for i in range(1, files)] or [0.5], 100 * files)).first()[0] or []
    edges = np.array(sorted(set(edges)) if files > 1 else [], np.int64)
    packed = tokens.mapInArrow(_pack(spark.sparkContext.broadcast(lengths), edges), "file int, doc_id long, n_tokens long, bits binary, marks binary")
    ordered = packed.repartitionById(len(edges) + 1, F.col("file")).sortWithinPartitions("doc_id")
    schema = "file int, first long, doc_ids array<long>, n_tokens array<long>, n_bytes array<long>, bits binary, marks binary"
    ordered.mapInArrow(_blocks(block_tokens), schema).write.option("compression", "none").parquet(f"{path}/blocks")
    table = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(table, "id int, bits int").coalesce(1).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, and with ``with_ids`` its ``ids``.

    ``start`` counts the ids of all documents before it.  ``ids`` are little-endian 32-bit
    integers, and ``ids_crc32`` is the unsigned CRC-32 of those bytes.
    """
    table = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(table["id"].max()) + 1 if len(table) else 1, np.uint8)
    lengths[table["id"]] = table["bits"]
    code = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.parquet(f"{path}/blocks")
    totals = blocks.groupBy("file").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x))).collect()
    before, at = {}, 0
    for file, total in sorted(totals):
        before[file], at = at, at + total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Code(code.value)
        for batch in batches:
            for block in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                sizes = np.array(block["n_tokens"], np.int64)
                n_marks = -(-sizes // MARK_EVERY)
                begin = np.cumsum(block["n_bytes"]) - block["n_bytes"]
                marks = np.frombuffer(block["marks"], np.uint32) + np.repeat(begin * 8, n_marks)
                full = np.full(len(marks), MARK_EVERY)
                full[np.cumsum(n_marks)[sizes > 0] - 1] = ((sizes - 1) % MARK_EVERY + 1)[sizes > 0]
                ids = reader.unpack(block["bits"], marks, full).astype("<u4")
                ends = np.cumsum(sizes)
                starts = before[block["file"]] + block["first"] + ends - sizes
                raw = [i.tobytes() for i in np.split(ids, ends[:-1])]
                columns = {"doc_id": pa.array(block["doc_ids"], pa.int64()), "start": starts, "n_tokens": sizes, "ids_crc32": pa.array(map(zlib.crc32, raw), pa.int64())}
                yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(raw, pa.binary())} if with_ids else {}))

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids binary" if with_ids else ""))


def token_round_trip(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Write a corpus as token files in the shared work folder and read them back (see :func:`read_token_files`)."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "token-files")
    tokenize(docs, tokenizer_path, id_col, text_col).write.option("compression", "zstd").parquet(f"{path}/ids")
    write_token_files(spark.read.parquet(f"{path}/ids"), path)
    return read_token_files(spark, path, with_ids)

