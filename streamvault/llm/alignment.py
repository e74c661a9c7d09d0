"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes into tokens.  Merging the two sorted lists of token ends
walks over all overlapping pairs of tokens; where both end together, a group of tokens is
complete, and its last two tokens are linked.  The merge is cut into pieces of equal work by
binary searches on the diagonals of its path, so pieces need nothing from each other; groups
that run over a cut are stitched afterwards.

Neither tokenizer has a token that crosses the place between a word and a following blank.
So a text is a chain of stretches, and a stretch that comes again is aligned only once
while it is remembered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamvault.llm.bpe_tree import SPLIT_PATTERN
from streamvault.llm.texts import text_runs

PIECE_ENDS = 65_536  # token ends merged in one piece
CACHED_CHARS = 6 << 20
_CUT = re.compile(r"(?<=[!-~\w])(?= )")
_GAP = re.compile(r"[^!-~\w] ")  # a blank before which there is no cut


def merge_cuts(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> np.ndarray:
    """How many ends of ``a`` come before each cut of the merge, one cut every ``piece`` ends (``a`` first where equal)."""
    diagonal = np.arange(0, len(a) + len(b) + piece, piece).clip(max=len(a) + len(b))
    low, high = (diagonal - len(b)).clip(min=0), diagonal.clip(max=len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        right = open_ & (a[middle.clip(max=len(a) - 1)] <= b[(diagonal - 1 - middle).clip(0, len(b) - 1)])
        low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return np.stack([low, diagonal - low])


def merge_piece(a: np.ndarray, b: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The overlaps of one piece of the merge: rows of token of ``a``, token of ``b``, and whether they end together."""
    mine, other = a[start[0] : end[0]], b[start[1] : end[1]]
    place = np.arange(len(mine)) + np.searchsorted(other, mine)
    from_a = np.zeros(len(mine) + len(other), bool)
    from_a[place] = True
    merged = np.empty(len(from_a), np.int64)
    merged[from_a], merged[~from_a] = mine, other
    before = max([0, *a[:start[0]][-1:], *b[:start[1]][-1:]])
    after = min([np.iinfo(np.int64).max, *a[end[0] :][:1], *b[end[1] :][:1]])
    wide = np.diff(merged, prepend=before) > 0  # else both tokens' ranges only touch
    closes = np.diff(merged, append=after) == 0
    i = start[0] + np.cumsum(from_a) - from_a
    j = start[0] + start[1] + np.arange(len(merged)) - i
    return np.stack([i, j, closes])[:, wide]


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> np.ndarray:
    """All overlapping pairs of tokens, given both tokenizers' ascending token ends over the same bytes."""
    cuts = merge_cuts(a, b, piece)
    return np.concatenate([np.empty((3, 0), np.int64), *[merge_piece(a, b, cuts[:, k], cuts[:, k + 1]) for k in range(cuts.shape[1] - 1)]], axis=1)


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if it is visible Latin-1, else the next free one from 256."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """A byte-level BPE from a file of the tokenizers library; strings of special tokens are plain text.

    Its merges are in the order of their ids, so the ids serve as ranks.
    """

    def __init__(self, file: str):
        content, alphabet = json.loads(file), byte_alphabet()
        special = {t["content"] for t in content["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self._encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __call__(self, stretches: list[str]) -> list[list[int]]:
        return [self._encode(" " + s) for s in stretches]


class PieceTokenizer:
    """A sentencepiece model, which puts a blank before each text itself."""

    def __init__(self, file: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self._blank = [model.piece_to_id("▁")]
        self.bytes = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]
        self.sizes = np.array(list(map(len, self.bytes)))

    def __call__(self, stretches: list[str]) -> list[list[int]]:
        return [ids or self._blank for ids in self._model.encode(stretches, num_threads=1)]

    def changed(self, stretches: list[str], ids: list[list[int]]) -> np.ndarray:
        """Which stretches the tokens do not give back byte by byte."""
        if b"".join(map(self.bytes.__getitem__, chain.from_iterable(ids))) == (" " + " ".join(stretches)).encode():
            return np.zeros(len(stretches), bool)
        return np.array([b"".join(map(self.bytes.__getitem__, i)) != (" " + s).encode() for s, i in zip(stretches, ids)])


@dataclass(frozen=True)
class LinkCounts:
    """How often each pair of ids is linked in a corpus, in order of the pairs' codes, and whether its second id has no more frequent one."""

    pairs: np.ndarray
    times: np.ndarray
    best: np.ndarray


def stretches_of(text: str | None) -> list[str]:
    """A text, after one blank, cut before blanks that follow a visible character; each stretch without its first blank."""
    if not text:
        return []
    return [s[1:] for s in _CUT.split(" " + text)] if text[0] == " " or _GAP.search(text) else text.split(" ")


class Aligner:
    """Aligns texts; remembers the stretches it has seen."""

    def __init__(self, byte_file: str, piece_file: bytes, counts: LinkCounts | None = None, piece: int = PIECE_ENDS, cached_chars: int = CACHED_CHARS):
        self._a, self._b, self._counts, self._piece, self._limit = ByteTokenizer(byte_file), PieceTokenizer(piece_file), counts, piece, cached_chars
        self._names = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(self._a.sizes), len(self._b.sizes)))]
        self._widths = np.array(list(map(len, self._names)))
        self.forget()

    def forget(self) -> None:
        self._chars, self._known, self.groups, self.links = 0, {}, [], np.empty(0, np.int64)
        self.sums = np.zeros((0, 7), np.int64)  # per stretch: changed, tokens of both, groups, links, best links, their counts

    @property
    def full(self) -> bool:
        return self._chars > self._limit

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' stretches as rows of ``sums`` and ``groups``, and where each text's begin."""
        texts = list(map(stretches_of, texts))
        new = list(set(chain.from_iterable(texts)).difference(self._known))
        if new:
            self._align(new)
        begin = np.cumsum([0, *map(len, texts)])
        return np.fromiter(map(self._known.__getitem__, chain.from_iterable(texts)), np.int64, begin[-1]), begin

    def _align(self, new: list[str]) -> None:
        self._known.update(zip(new, range(len(self.sums), len(self.sums) + len(new))))
        self._chars += sum(map(len, new))
        ids = [self._a(new), self._b(new)]
        changed = self._b.changed(new, ids[1])
        sums = np.zeros((len(new), 7), np.int64)
        sums[:, 0] = changed
        for k, side in enumerate(ids):
            sums[:, k + 1] = np.fromiter(map(len, side), np.int64, len(new)) * ~changed
        if changed.any():
            ids = [[i for i, c in zip(side, changed) if not c] for side in ids]
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, n) for side, n in zip(ids, sums[:, 1:3].sum(axis=0)))
        i, j, closes = overlaps(np.cumsum(self._a.sizes[a]), np.cumsum(self._b.sizes[b]), self._piece)
        last_a, last_b = i[closes > 0], j[closes > 0]  # the groups, stitched over all pieces
        links = (a[last_a] << 32) | b[last_b]
        stops = np.searchsorted(last_a, np.cumsum(sums[:, 1]))
        sums[:, 3] = sums[:, 4] = np.diff(stops, prepend=0)
        if self._counts is None:
            self.links = np.concatenate([self.links, links])
        elif len(links):
            at = np.searchsorted(self._counts.pairs, links)
            for column, values in ((5, self._counts.best), (6, self._counts.times)):
                sums[:, column] = np.diff(np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])[stops], prepend=0)
            self.groups += self._written(a, b, last_a, last_b, np.cumsum(sums[:, 1] + sums[:, 2]))
        else:
            self.groups += [""] * len(new)
        self.sums = np.concatenate([self.sums, sums])

    def _written(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, stops: np.ndarray) -> list[str]:
        """Each stretch's groups as text, every group with a semicolon after it."""
        place_a = np.arange(len(a)) + np.concatenate([[0], last_b + 1])[np.searchsorted(last_a, np.arange(len(a)))]
        place_b = np.arange(len(b)) + (last_a + 1)[np.searchsorted(last_b, np.arange(len(b)))]
        size = len(self._names) // 3
        names = np.empty(len(a) + len(b), np.int64)
        names[place_a], names[place_b] = a, b
        names[place_a[last_a]] += size
        names[place_b[last_b]] += 2 * size
        text = "".join(map(self._names.__getitem__, names.tolist()))
        ends = np.concatenate([[0], np.cumsum(self._widths[names])])[stops].tolist()
        return [text[s:e] for s, e in zip([0, *ends], ends)]


def _broken(aligner: Aligner, rows: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Which texts have a stretch whose tokens do not give back its bytes."""
    return np.diff(np.concatenate([[0], np.cumsum(aligner.sums[rows, 0])])[begin]) > 0


def _link_times(byte_file, piece_file):
    """Task function: how often each pair is linked in the task's texts."""

    def flush(aligner: Aligner, times: np.ndarray) -> pa.RecordBatch:
        pairs, where = np.unique(aligner.links, return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, where, np.repeat(times, aligner.sums[:, 4]))
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total)], ["pair", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, times = Aligner(byte_file.value, piece_file.value), np.zeros(0, np.int64)
        for part in text_runs(batches):
            rows, begin = aligner(part.column("text").to_pylist())
            rows = rows[np.repeat(~_broken(aligner, rows, begin), np.diff(begin))]
            times = np.bincount(rows, minlength=len(aligner.sums)) + np.pad(times, (0, len(aligner.sums) - len(times)))
            if aligner.full:
                yield flush(aligner, times)
                aligner.forget()
                times = np.zeros(0, np.int64)
        yield flush(aligner, times)

    return run


def link_counts(texts: DataFrame, byte_file, piece_file) -> LinkCounts:
    """Count the links of a whole corpus by pair of ids.

    Of two tokens that end together one is the end of the other, so the vocabularies alone
    bound the number of pairs, at the total length of their tokens: the table is safe to share.
    """
    times = texts.mapInArrow(_link_times(byte_file, piece_file), "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    found = times.where("times > 0").toPandas().sort_values("pair")
    highest = found.groupby(found["pair"] & 0xFFFFFFFF)["times"].transform("max")
    return LinkCounts(found["pair"].to_numpy(np.int64), found["times"].to_numpy(np.int64), (found["times"] == highest).to_numpy(bool))


SCHEMA = "doc_id {id}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
_COLUMNS = [field.split()[0] for field in SCHEMA.split(", ")]


def align_documents(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align each text's tokens of a byte-level BPE (a) and of a sentencepiece model (b), both after one blank.

    One row per input row: its tokens of both, its groups and links; the links whose pair is
    the most frequent one of its b id in the corpus; the sum of all links' corpus counts; and
    the groups as ``a1,a2|b1;a3|b2``.  Texts that are NULL or empty, or that the tokens do not
    give back byte by byte, have no tokens: zeros, and empty ``groups``.
    """
    spark = docs.sparkSession
    with open(byte_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        byte_file, piece_file = spark.sparkContext.broadcast(a.read()), spark.sparkContext.broadcast(b.read())
    narrow = docs.selectExpr(f"`{id_col}` as doc_id", f"cast(`{text_col}` as string) as text")
    counts = spark.sparkContext.broadcast(link_counts(narrow.select("text"), byte_file, piece_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_file.value, piece_file.value, counts.value)
        for part in text_runs(batches):
            if aligner.full:
                aligner.forget()
            rows, begin = aligner(part.column("text").to_pylist())
            kept = ~_broken(aligner, rows, begin)
            sums = np.diff(np.concatenate([np.zeros((1, 6), np.int64), np.cumsum(aligner.sums[rows, 1:], axis=0)])[begin], axis=0) * kept[:, None]
            groups = ["".join(map(aligner.groups.__getitem__, rows[s:e].tolist()))[:-1] if k else "" for s, e, k in zip(begin, begin[1:], kept)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, sums.T), pa.array(groups, pa.string())], _COLUMNS)

    return narrow.mapInArrow(run, SCHEMA.format(id=narrow.schema["doc_id"].dataType.simpleString()))
