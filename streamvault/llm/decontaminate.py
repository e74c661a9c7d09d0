"""Benchmark decontamination with suffix arrays over the training documents.

Each task cuts its documents into shards and builds a suffix array of each shard's
words.  The suffixes of all benchmark items are binary-searched in it, which gives every
place where a window of an item stands, and the longest verbatim match from there on.
Documents never leave their task; only the benchmark travels, in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamvault.llm.texts import lower_ascii, saved, text_runs

WINDOW = 10
BLOCK_WORDS = 2_000_000
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MATCH = "struct<item_id:string,doc_word:int,item_word:int,n_words:int>"


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, A-Z in lower case: runs of digits, letters a-z and non-ASCII characters."""
    return _WORD.findall(lower_ascii(text)) if text else []


class TestSuffixes:
    """A block of benchmark items as numbered words, with the start of every window."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}  # from 1; 0 stands for words that no item has
        words, self.item_ids, starts, widths, owners, firsts = [], [], [], [], [], []
        for item_id, item in items:
            if not item:
                continue
            width = min(window, len(item))
            begin = len(words)
            words += [self.numbers.setdefault(w, len(self.numbers) + 1) for w in item] + [-1]
            count = len(item) - width + 1
            starts += range(begin, begin + count)
            widths += [width] * count
            owners += [len(self.item_ids)] * count
            firsts += [begin] * count
            self.item_ids.append(item_id)
        self.words = np.array([*words, -1], np.int64)
        self.starts, self.widths, self.owners, self.firsts = (np.array(x, np.int64) for x in (starts, widths, owners, firsts))
        self.least = int(self.widths.min()) if len(widths) else 0


def suffix_array(words: np.ndarray, depth: int, known: int) -> np.ndarray:
    """Starts of the suffixes whose first ``known`` words are all numbered, ordered by their first ``depth`` words.

    Words are numbers from 0 (unknown); a suffix with an unknown word that early cannot hold a window.
    """
    unknown = np.concatenate([[0], np.cumsum(words <= 0)])
    starts = np.arange(max(0, len(words) - known + 1))
    starts = starts[unknown[starts + known] == unknown[starts]]
    padded = np.concatenate([words, np.full(depth, -1)]) + 1
    bits = max(1, int(padded.max(initial=1)).bit_length())
    per_key = 63 // bits
    keys = []
    for first in range(0, depth, per_key):
        key = np.zeros(len(starts), np.int64)
        for offset in range(first, min(first + per_key, depth)):
            key = (key << bits) | padded[starts + offset]
        keys.append(key)
    return starts[np.lexsort(keys[::-1])]


def _bisect(text: np.ndarray, order: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray, word: np.ndarray, after: bool) -> np.ndarray:
    """In each range of the suffix array, the first suffix whose word at ``depth`` is not below (or is above) ``word``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = text[order[np.minimum(middle, len(order) - 1)] + depth]
        right = open_ & ((at <= word) if after else (at < word))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def find_windows(text: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Every (window, place) where a window of the tests stands in the words of a shard."""
    none = np.empty(0, np.int64), np.empty(0, np.int64)
    if not len(tests.starts) or not len(text):
        return none
    depth = int(tests.widths.max())
    order = suffix_array(text, depth, tests.least)
    if not len(order):
        return none
    padded = np.concatenate([text, np.full(depth, -1)])
    window = np.arange(len(tests.starts))
    low, high = np.zeros(len(window), np.int64), np.full(len(window), len(order))
    for at in range(depth):
        open_ = tests.widths[window] > at
        word = tests.words[np.minimum(tests.starts[window] + at, len(tests.words) - 1)]
        new_low = _bisect(padded, order, at, low, high, word, after=False)
        new_high = _bisect(padded, order, at, new_low, high, word, after=True)
        low, high = np.where(open_, new_low, low), np.where(open_, new_high, high)
        found = low < high
        window, low, high = window[found], low[found], high[found]
        if not len(window):
            return none
    counts = high - low
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(window, counts), order[np.repeat(low, counts) + inside]


def longest_matches(text: np.ndarray, tests: TestSuffixes, window: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the found windows, those that extend no match to their left, each with its full length."""
    start = tests.starts[window]
    before = np.where(start > tests.firsts[window], tests.words[start - 1], -2)
    first = (place == 0) | (text[place - 1] != before)
    window, place, start = window[first], place[first], start[first]
    length = tests.widths[window].copy()
    padded = np.concatenate([text, [-3]])
    growing = np.arange(len(window))
    while len(growing):
        ahead = length[growing]
        same = padded[np.minimum(place[growing] + ahead, len(text))] == tests.words[np.minimum(start[growing] + ahead, len(tests.words) - 1)]
        same &= tests.words[np.minimum(start[growing] + ahead, len(tests.words) - 1)] > 0
        growing = growing[same]
        length[growing] += 1
    return window, place, length


def _search_shard(texts: pa.Array, tests: TestSuffixes) -> Iterator[tuple[int, np.ndarray, list[tuple]]]:
    """Per document: its number of words, which are hit, and the longest matches."""
    lookup, parts, begins, at = tests.numbers.get, [], [], 0
    for text in texts:
        words = words_of(text.as_py())
        begins.append(at)
        parts.append(np.fromiter(map(lookup, words, repeat(0)), np.int64, len(words)))
        parts.append(np.array([-1]))  # no match runs on into the next document
        at += len(words) + 1
    text = np.concatenate(parts)
    begin = np.array([*begins, at])
    window, place = find_windows(text, tests)
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, place, 1)
    np.add.at(change, place + tests.widths[window], -1)
    hit = np.cumsum(change)[:-1] > 0
    window, place, length = longest_matches(text, tests, window, place)
    order = np.lexsort((window, place))
    window, place, length = window[order], place[order], length[order]
    edge = np.searchsorted(place, begin)
    for doc in range(len(begins)):
        span = slice(edge[doc], edge[doc + 1])
        matches = [
            (tests.item_ids[tests.owners[w]], int(p - begin[doc]), int(tests.starts[w] - tests.firsts[w]), int(n))
            for w, p, n in zip(window[span], place[span], length[span])
        ]
        yield int(begin[doc + 1] - begin[doc] - 1), hit[begin[doc] : begin[doc + 1] - 1], matches


def _runs(hit: np.ndarray) -> list[int]:
    """Starts and ends of the runs of hit words, in turn."""
    return np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))).tolist()


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int, block_words: int) -> Iterator[TestSuffixes]:
    """The benchmark read part by part, in blocks of about ``block_words`` words."""
    block, size = [], 0
    for row in benchmark.selectExpr(f"cast(`{id_col}` as string)", f"cast(`{text_col}` as string)").toLocalIterator():
        words = words_of(row[1])
        block.append((row[0], words))
        size += len(words)
        if size >= block_words:
            yield TestSuffixes(block, window)
            block, size = [], 0
    yield TestSuffixes(block, window)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """What each document shares with a benchmark: ``doc_id, n_words, n_hit, item_ids, matches``.

    A window is ``window`` consecutive words of an item, or all words of a shorter item.
    ``n_hit`` counts the document's words inside any window's occurrence, ``item_ids`` has
    the ids of items with such windows, sorted as strings, and ``matches`` the longest
    verbatim matches with their places.  NULL and empty texts have no words; items without
    an id hit words but are not named.  One row per input row, however many blocks of
    ``block_words`` the benchmark takes.
    """
    blocks = [docs.sparkSession.sparkContext.broadcast(tests) for tests in benchmark_blocks(benchmark, item_id_col, item_text_col, window, block_words)]
    narrow = docs.selectExpr("monotonically_increasing_id() as row", f"`{id_col}` as doc_id", f"cast(`{text_col}` as string) as text")
    if len(blocks) > 1:
        narrow = saved(narrow, "numbered-texts")  # each block's findings are put together by row
    schema = f"row long, doc_id {narrow.schema['doc_id'].dataType.simpleString()}, n_words long, runs array<int>, matches array<{MATCH}>, items array<string>"
    match = pa.list_(pa.struct([("item_id", pa.string()), ("doc_word", pa.int32()), ("item_word", pa.int32()), ("n_words", pa.int32())]))

    def search(tests):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_runs(batches):
                found = list(_search_shard(part.column("text"), tests.value))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row"), part.column("doc_id"), pa.array([n for n, _, _ in found], pa.int64()), pa.array([_runs(hit) for _, hit, _ in found], pa.list_(pa.int32())),
                        pa.array([[dict(zip(("item_id", "doc_word", "item_word", "n_words"), m)) for m in ms] for _, _, ms in found], match),
                        pa.array([sorted({m[0] for m in ms if m[0] is not None}) for _, _, ms in found], pa.list_(pa.string())),
                    ],
                    ["row", "doc_id", "n_words", "runs", "matches", "items"],
                )

        return run

    parts = [narrow.mapInArrow(search(tests), schema) for tests in blocks]
    found = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        found = found.groupBy("row").agg(
            F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.collect_list("runs").alias("runs"),
            F.flatten(F.collect_list("matches")).alias("matches"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    n_hit = _covered(F.col("runs")) if len(parts) == 1 else _covered_by_any(F.col("runs"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.col("items").alias("item_ids"), "matches")


def _covered(runs):
    """Total length of runs given as starts and ends in turn."""
    return F.aggregate(F.transform(runs, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda a, x: a + x)


def _covered_by_any(lists):
    """The same over several lists of runs, which may overlap."""
    places = F.flatten(F.transform(lists, lambda runs: F.filter(F.transform(runs, lambda x, i: F.when(i % 2 == 0, F.sequence(x, F.get(runs, i + 1) - 1))), lambda x: x.isNotNull())))
    return F.size(F.array_distinct(F.flatten(places))).cast("long")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents, with all their columns, in which no window of the benchmark occurs."""

    def clean(tests):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_runs(batches, text_col):
                yield part.filter(pa.array([not hit.any() for _, hit, _ in _search_shard(part.column(text_col), tests.value)], pa.bool_()))

        return run

    for tests in benchmark_blocks(benchmark, item_id_col, item_text_col, window, block_words):
        docs = docs.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(tests)), docs.schema)
    return docs
