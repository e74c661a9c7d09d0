"""Repeated passages: bytes covered by a 100-byte string that also stands earlier in the corpus.

Equal strings choose the same anchor, the smallest hash of the 32-byte grams inside them,
so every string has to be compared only with those around the same anchor.  Anchors that
occur once are dropped, which leaves little of a corpus.  For the others a suffix array of
the text from the anchor on gives, with the common prefixes of neighbours, the intervals of
suffixes that agree to a depth; what they extend to on the left splits each interval into
the sets of places where one and the same string stands.  All but the first place go.
Equal strings also agree on their second-smallest gram, so what stands around an anchor is
first divided by it: a common line in ever new surroundings then falls into pieces that are
mostly equal, and of equal pieces only the first is compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamvault.llm.bitmaps import key_bitmap, may_hold
from streamvault.llm.texts import saved, text_runs

LENGTH, GRAM = 100, 32
SPAN = LENGTH - GRAM + 1  # grams in a string, and places before an anchor where its strings may start
CHUNK = 1 << 20  # bytes of text hashed at once; the hashes take about 50 times as much
GROUP_ROWS = 50_000
PIECE_ROWS = 4_000  # contexts divided at once
_LOW = np.uint64((1 << 24) - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each place on."""
    value = data.astype(np.uint64)
    for size in (1, 2, 4):
        value = value[:-size] | (value[size:] << np.uint64(8 * size))
    for size in (8, 16):
        value = _mixed(value[:-size]) * np.uint64(3) + value[size:]
    return _mixed(value)


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all strings that lie within one document: hash, place, and the first and last start of its strings.

    ``ends`` are where the documents end in ``data``.
    """
    if len(data) < LENGTH:
        return (np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 3)
    hashes = gram_hashes(data)
    least = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    for size in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-size], least[size:])
    least = np.minimum(least[: len(data) - LENGTH + 1], least[SPAN - 64 :])
    start = np.arange(len(least))
    document = np.searchsorted(ends, start, side="right")
    inside = start + LENGTH <= ends[document]
    start, place, document = start[inside], (least[inside] & _LOW).astype(np.int64), document[inside]
    first = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(document, prepend=-1) != 0))
    return hashes[place[first]], place[first], start[first], start[np.append(first[1:], len(start)) - 1] if len(start) else start


def _chunks(part: pa.RecordBatch) -> Iterator[tuple[list, bytes, np.ndarray, np.ndarray]]:
    """Documents of a run side by side, or a long one in parts that overlap: ids, bytes, ends, and where each begins in its text."""
    ids, texts = part.column("doc_id").to_pylist(), [(t or "").encode("utf-8") for t in part.column("text").to_pylist()]
    short = [i for i, t in enumerate(texts) if len(t) <= CHUNK]
    yield [ids[i] for i in short], b"".join(texts[i] for i in short), np.cumsum([len(texts[i]) for i in short], dtype=np.int64), np.zeros(len(short), np.int64)
    for i, text in enumerate(texts):
        for at in range(0, len(text) if len(text) > CHUNK else 0, CHUNK):
            piece = text[at : at + CHUNK + LENGTH - 1]
            yield [ids[i]], piece, np.array([len(piece)]), np.array([at])


def _anchor_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_runs(batches, run_bytes=CHUNK):
        for _, data, ends, _ in _chunks(part):
            yield pa.RecordBatch.from_arrays([pa.array(anchors(np.frombuffer(data, np.uint8), ends)[0].view(np.int64))], ["anchor"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor with the text that its strings cover."""
    for part in text_runs(batches, run_bytes=CHUNK):
        for ids, data, ends, shift in _chunks(part):
            hashes, place, first, last = anchors(np.frombuffer(data, np.uint8), ends)
            owner = np.searchsorted(ends, place, side="right")
            begin = np.concatenate([[0], ends])[owner] - shift[owner] if len(owner) else owner
            text = [data[a : b + LENGTH] for a, b in zip(first.tolist(), last.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(ids, pa.int64()).take(pa.array(owner)), pa.array(first - begin), pa.array((place - first).astype(np.int32)), pa.array(text, pa.binary())],
                ["anchor", "doc_id", "start", "before", "context"],
            )


def _aligned(before: np.ndarray, sizes: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """One row of bytes per context, with all anchors in column ``SPAN - 1``."""
    table = np.zeros((len(texts), SPAN - 1 + LENGTH + 4), np.uint8)
    at = np.repeat(np.arange(len(texts)) * table.shape[1] + SPAN - 1 - before - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    table.reshape(-1)[at] = np.frombuffer(b"".join(texts), np.uint8)
    return table


def second_grams(before: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Hash of the second-smallest gram of each string, by context and distance before the anchor.

    Defined only for the distances at which the context has a string.
    """
    table = _aligned(before, np.fromiter(map(len, texts), np.int64, len(texts)), texts)
    hashes = gram_hashes(np.append(table.reshape(-1), np.zeros(GRAM, np.uint8)))[: table.size].reshape(table.shape)
    ranked = (hashes & ~_LOW) | np.arange(table.shape[1], dtype=np.uint64)
    least = np.full((len(texts), SPAN), np.iinfo(np.uint64).max)
    least[:, 1:] = np.minimum.accumulate(ranked[:, SPAN - 2 :: -1], axis=1)
    right = np.minimum.accumulate(ranked[:, SPAN : 2 * SPAN - 1], axis=1)
    least[:, :-1] = np.minimum(least[:, :-1], right[:, ::-1])
    return np.take_along_axis(hashes, (least & _LOW).astype(np.int64), axis=1)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts divided into runs of strings with the same second-smallest gram, which becomes part of the anchor."""
    for batch in batches:
        for part in (batch.slice(at, PIECE_ROWS) for at in range(0, batch.num_rows, PIECE_ROWS)):
            before, texts = part.column("before").to_numpy().astype(np.int64), part.column("context").to_pylist()
            counts = np.fromiter(map(len, texts), np.int64, len(texts)) - LENGTH + 1
            row = np.repeat(np.arange(len(texts)), counts)
            at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            second = second_grams(before, texts)[row, before[row] - at]
            first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (second != np.roll(second, 1)))
            last = at[np.append(first[1:], len(row)) - 1]
            row, at, second = row[first], at[first], second[first]
            anchor = _mixed(part.column("anchor").to_numpy().view(np.uint64)[row] * np.uint64(3) + second)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor.view(np.int64)),
                    part.column("doc_id").take(pa.array(row)),
                    pa.array(part.column("start").to_numpy()[row] + at),
                    pa.array((before[row] - at).astype(np.int32)),
                    pa.array([texts[r][a : b + LENGTH] for r, a, b in zip(row.tolist(), at.tolist(), last.tolist())], pa.binary()),
                ],
                ["anchor", "doc_id", "start", "before", "context"],
            )


def repeated_strings(before: np.ndarray, texts: list[bytes], anchor: np.ndarray) -> np.ndarray:
    """For contexts in reading order: which strings stand in an earlier one, by context and distance before the anchor."""
    count, sizes = len(texts), np.fromiter(map(len, texts), np.int64, len(texts))
    table = _aligned(before, sizes, texts)
    ahead = np.ascontiguousarray(table[:, SPAN - 1 : SPAN - 1 + 104])
    ahead[:, LENGTH:] = 0
    words = ahead.view(">u8").astype(np.uint64)
    order = np.lexsort((*words.T[::-1], anchor))  # the suffixes from the anchors on
    same = ahead[order[1:]] == ahead[order[:-1]]
    common = np.where(same.all(axis=1), LENGTH, same.argmin(axis=1))  # longest common prefixes of neighbours
    common[anchor[order[1:]] != anchor[order[:-1]]] = -1
    starts = sizes - LENGTH
    found = np.zeros((count, SPAN), bool)
    left = _mixed(anchor.view(np.uint64))
    interval = np.empty(count, np.uint64)
    for back in range(SPAN):
        if back:
            left = _mixed(left + table[:, SPAN - 1 - back] + np.uint64(1))
        interval[order] = np.concatenate([[0], np.cumsum(common < LENGTH - back)])
        own = np.flatnonzero((back <= before) & (back >= before - starts))
        _, earliest = np.unique(_mixed(left[own] + interval[own] * _MIX), return_index=True)
        again = np.ones(len(own), bool)
        again[earliest] = False
        found[own[again], back] = True
    return found


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by anchor: the covered stretches of every context whose strings stand earlier."""

    def stretches(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        before = rows["before"].to_numpy().astype(np.int64)
        found = repeated_strings(before, rows["context"].to_pylist(), rows["anchor"].to_numpy())[:, ::-1].astype(np.int8)
        edge = np.diff(found, axis=1, prepend=0, append=0)
        row, first = np.nonzero(edge == 1)
        last = np.nonzero(edge == -1)[1] - 1
        place = (rows["start"].to_numpy() + before)[row] - (SPAN - 1)
        return pa.RecordBatch.from_arrays([rows["doc_id"].combine_chunks().take(pa.array(row)), pa.array(place + first), pa.array(place + last + LENGTH)], ["doc_id", "start", "end"])

    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("anchor").to_numpy()
        if size >= GROUP_ROWS:
            new = np.flatnonzero(key != held[-1].column("anchor")[-1].as_py())
            if len(new):
                yield stretches(pa.Table.from_batches([*held, batch.slice(0, new[0])]))
                held, size, batch = [], 0, batch.slice(new[0])
        held.append(batch)
        size += batch.num_rows
    if held:
        yield stretches(pa.Table.from_batches(held))


def _compare_equal(contexts: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The stretches of all contexts that equal an earlier one, and the distinct contexts that are left to compare.

    Copies are compared without their texts.  An anchor with one distinct context has
    nothing left to compare, so only the others' texts are moved, one of each.
    """
    end = F.col("start") + F.octet_length("context")
    found = saved(contexts.withColumns({"same": F.xxhash64("before", "context"), "end": end}), name)
    first = saved(found.groupBy("anchor", "same").agg(F.min(F.struct("doc_id", "start")).alias("first")), f"{name}-first")
    copies = found.select("anchor", "same", "doc_id", "start", "end").join(first, ["anchor", "same"]).where(F.struct("doc_id", "start") != F.col("first"))
    varied = saved(key_bitmap(first.groupBy("anchor").count().where("count > 1"), "anchor"), f"{name}-varied")
    left = may_hold(found, F.col("anchor"), varied).groupBy("anchor", "same").agg(F.min(F.struct("doc_id", "start", "before", "context")).alias("first"))
    return copies.select("doc_id", "start", "end"), left.select("anchor", "first.doc_id", "first.start", "first.before", "first.context")


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, start, end``: byte stretches covered by 100-byte strings that stand earlier; they may overlap.

    Earlier means in a document with a smaller id, or further left in the same one.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    often = rows.mapInArrow(_anchor_hashes, "anchor long").groupBy("anchor").count().where("count > 1")
    shared = saved(key_bitmap(often, "anchor"), "shared-anchors")
    context = "anchor long, doc_id long, start long, before int, context binary"
    copies, contexts = _compare_equal(may_hold(rows.mapInArrow(_contexts, context), F.col("anchor"), shared), "contexts")
    equal_pieces, pieces = _compare_equal(contexts.mapInArrow(_pieces, context), "pieces")
    found = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeats, "doc_id long, start long, end long")
    return found.unionByName(copies).unionByName(equal_pieces)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_runs(batches):
        sizes, removed, spans, digests = [], [], [], []
        for text, starts, ends in zip(*(part.column(c).to_pylist() for c in ("text", "starts", "ends"))):
            data = np.frombuffer((text or "").encode("utf-8"), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, np.array(starts or [], np.int64), 1)
            np.add.at(change, np.array(ends or [], np.int64), -1)
            gone = np.cumsum(change)[:-1] > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            digests.append(hashlib.sha256(data[~gone].tobytes()).hexdigest())
        yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()), "kept_sha256": pa.array(digests, pa.string())})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each text: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``, one row per input row.

    NULL counts as empty.  Ids are integers and should be unique: rows that repeat one share
    their removed stretches, and equal rows count as one document.  Only texts that may have such stretches are shuffled.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    stretches = repeated_stretches(docs, id_col, text_col).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("s"))
    stretches = saved(stretches.select("doc_id", F.col("s.start").alias("starts"), F.col("s.end").alias("ends")), "repeated-stretches")
    hit = saved(key_bitmap(stretches, "doc_id"), "texts-with-repeats")
    key = F.coalesce("doc_id", F.lit(-1))
    none = F.lit(None).cast("array<long>")
    some = may_hold(rows, key, hit).join(stretches, "doc_id", "left")
    whole = may_hold(rows, key, hit, keep=False).select("doc_id", "text", none.alias("starts"), none.alias("ends"))
    return some.unionByName(whole).mapInArrow(_without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
