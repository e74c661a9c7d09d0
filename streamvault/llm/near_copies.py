"""Near copies by SetSketch registers, banded, estimated by likelihood, then verified on full sets.

A document is the set of its distinct word shingles.  Each register of its sketch is the
smallest of exponentially distributed hashes of the set, on an exponential scale and
truncated; registers of two sets agree about as often as the sets do.  Sets that agree in
a whole band of registers are candidates.

Links only matter for what they connect.  So a candidate is compared first with the most
popular member of its buckets, which gathers most families around their original, and
later comparisons are made only between documents that are not connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamvault.llm.bitmaps import key_bitmap, may_hold
from streamvault.llm.texts import saved, text_runs

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, BAND_REGISTERS = 48, 5  # a pair at 75 % shares no band with a chance of 2 in a million
BASE, RATE, TOP = 1.001, 20.0, 65_534  # spacing of the registers' scale, rate of the hashes, largest value
_MARGIN = 0.12  # over four standard errors of the estimate
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PIVOT_ROUNDS = 2
BLOCK_DOCS = 500
ESTIMATED_PAIRS = 1_000  # pairs whose likelihoods a task holds at once


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; a text of fewer words is one shingle.

    Words are runs without blank characters, A-Z in lower case.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    coded = split.flatten().dictionary_encode()
    words = coded.dictionary.to_pylist()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    used = np.array([w != "" for w in words], bool)[coded.indices.to_numpy()]
    owner = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())[used]
    word = hashes[coded.indices.to_numpy()[used]]
    ends = np.cumsum(np.bincount(owner, minlength=len(split)))
    start = 0
    for end in ends.tolist():
        own = word[start:end]
        start = end
        count = len(own) - width + 1
        if count < 1 and len(own):
            count, size = 1, len(own)
        else:
            size = width
        shingle = np.full(max(count, 0), size, np.uint64)
        for i in range(size if len(own) else 0):
            shingle = _mixed(shingle + own[i : i + count])
        yield np.unique(shingle)


class Sketcher:
    """SetSketch registers of sets of 64-bit hashes; sketches of two sets merge by their larger registers."""

    def __init__(self, registers: int = BANDS * BAND_REGISTERS):
        draw = np.random.default_rng(20).integers(0, 1 << 32, (2, registers, 1), np.uint32)
        self._factor, self._shift = draw[0] | np.uint32(1), draw[1]

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        least = np.full(len(self._factor), 0xFFFFFFFF, np.uint32)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(short), 4_096):
            least = np.minimum(least, ((short[at : at + 4_096] ^ self._shift) * self._factor).min(axis=1))
        smallest = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
        return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP + 1).astype("<u2")


def estimate_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Likeliest similarity of pairs of sets, from how many registers are larger, smaller and equal."""
    larger, smaller = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    similar = np.minimum(np.linspace(0, 1, 101)[None, :], np.minimum(share, 1 - share) / np.maximum(share, 1 - share))
    scale = (BASE - 1) / BASE

    def chance(part):
        return np.clip(-np.log1p(-np.clip(part, 0, 1) * scale) / np.log(BASE), 1e-12, 1)

    up, down = chance(share - (1 - share) * similar), chance(1 - share - share * similar)
    fit = larger * np.log(up) + smaller * np.log(down) + (a.shape[1] - larger - smaller) * np.log(np.clip(1 - up - down, 1e-12, 1))
    return similar[np.arange(len(a)), fit.argmax(axis=1)]


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = Sketcher()
        for part in text_runs(batches):
            sizes, names, registers = [], [], []
            for shingles in shingle_sets(part.column("text"), width):
                sizes.append(len(shingles))
                names.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                registers.append(sketch(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(registers, pa.binary())], ["doc_id", "n_shingles", "set_id", "registers"])

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_runs(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(part.column("text"), width)], pa.binary())], ["doc_id", "shingles"])

    return run


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in (whole.slice(at, ESTIMATED_PAIRS) for at in range(0, whole.num_rows, ESTIMATED_PAIRS)):
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(batch.num_rows, -1) for c in ("registers", "other_registers"))
            similar = estimate_jaccard(a, b, batch.column("n_shingles").to_numpy(), batch.column("other_n").to_numpy())
            yield batch.select(["a", "b"]).filter(pa.array(similar >= MIN_PERCENT / 100 - _MARGIN))


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets share at least ``MIN_PERCENT`` of their union."""
    if 100 * min(len(a), len(b)) < MIN_PERCENT * max(len(a), len(b)):
        return False
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * both >= MIN_PERCENT * (len(a) + len(b) - both)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = zip(batch.column("shingles"), batch.column("other_shingles"))
        keep = [_similar(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)) for a, b in sets]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Of candidate pairs ``a, b``, those whose full sets are similar enough."""
    own = sketches.select(F.col("doc_id").alias("a"), "n_shingles", "registers")
    other = sketches.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("other_n"), F.col("registers").alias("other_registers"))
    likely = saved(pairs.join(own, "a").join(other, "b").mapInArrow(_likely, "a long, b long"), "likely-pairs")
    both = likely.join(sets.select(F.col("doc_id").alias("a"), "shingles"), "a").join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other_shingles")), "b")
    return saved(both.mapInArrow(_linked, "a long, b long"), "links")


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``: ``root`` is the smallest node it is connected to.

    Alternates two steps until nothing changes: each node's larger neighbours, then its
    smaller ones, are linked to its smallest neighbour instead.  Takes about log(n) turns.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
        links = ways.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        links = saved(links, "links")
        least = saved(links.groupBy("a").agg(F.min("b").alias("least")), "least")
        moved = links.join(least, "a")
        links = saved(moved.select("a", F.col("least").alias("b")).unionByName(moved.select(F.col("b").alias("a"), F.col("least").alias("b"))).where("a > b").distinct(), "links")


def _spanning_links(members: pd.DataFrame) -> pd.DataFrame:
    """Links between the members of two blocks, or within one, that connect what is not connected yet."""
    members = members.sort_values(["block", "doc_id"])
    block, size = members["block"].to_numpy(), members["n_shingles"].to_numpy()
    sketch = np.frombuffer(b"".join(members["registers"]), "<u2").reshape(len(members), -1)
    sets = [np.frombuffer(s, np.uint64) for s in members["shingles"]]
    group = np.unique(members["root"], return_inverse=True)[1]
    crossed, found = block[0] != block[-1], []
    for i in range(len(members) - 1):
        later = np.flatnonzero((group != group[i]) & (block != block[i] if crossed else True) & (np.arange(len(block)) > i))
        if not len(later):
            continue
        own = np.broadcast_to(sketch[i], (len(later), sketch.shape[1]))
        later = later[estimate_jaccard(own, sketch[later], np.full(len(later), size[i]), size[later]) >= MIN_PERCENT / 100 - _MARGIN]
        for j in later:
            if group[i] != group[j] and _similar(sets[i], sets[j]):
                found.append((members["doc_id"].iat[i], members["doc_id"].iat[j]))
                group[group == group[j]] = group[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _compared_in_blocks(current: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Links still missing between documents that share a bucket but are not connected.

    Buckets that overlap form a cluster.  A cluster is dealt into blocks of bounded size,
    and a task compares one pair of blocks, so neither a task nor the output grows with
    the square of a cluster.
    """
    mixed = saved(current.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("doc_id").alias("lead")).where("low < high").select("bucket", "lead"), "mixed-buckets")
    open_ = saved(current.join(mixed, "bucket").select("doc_id", "root", "lead").distinct(), "open-members")
    cluster = saved(connected(open_.select(F.col("doc_id").alias("a"), F.col("lead").alias("b"))), "clusters")
    blocks = saved(cluster.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks")).withColumnRenamed("root", "cluster"), "cluster-sizes")
    member = open_.select("doc_id", "root").distinct().join(cluster.select(F.col("node").alias("doc_id"), F.col("root").alias("cluster")), "doc_id").join(blocks, "cluster")
    member = member.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    member = member.join(sketches.select("doc_id", "n_shingles", "registers"), "doc_id").join(sets, "doc_id")
    dealt = member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")
    return saved(dealt.groupBy("cluster", "low", "high").applyInPandas(_spanning_links, "a long, b long"), "links")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of near copies: ``doc_id, n_shingles, component_id, kept``, one row per input row.

    Two documents are linked when their shingle sets share at least 75 % of their union;
    ``component_id`` is the smallest id that links lead to, and that document is kept.  A
    text without words, or NULL, is linked with nothing.  Rows that repeat an id are one
    document for the links if their texts are equal.  Ids are integers; a row without one is
    kept and linked with nothing.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = saved(rows.mapInArrow(_sketch(shingle_words), "doc_id long, n_shingles long, set_id binary, registers binary"), "sketches")
    same = saved(sketches.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "equal-sets")
    firsts = saved(sketches.join(same, [sketches.set_id == same.set_id, F.col("doc_id") == F.col("first_id")], "left_semi").dropDuplicates(["doc_id"]), "distinct-sets")

    size = 2 * BAND_REGISTERS
    band = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", i * size + 1, size)) for i in range(BANDS)])
    places = firsts.select("doc_id", F.explode(band).alias("bucket"))
    full = saved(places.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "buckets")
    places = saved(places.join(full, "bucket"), "bucket-members")
    popular = places.groupBy("doc_id").agg(F.sum("members").alias("popularity"))
    places = saved(places.join(saved(popular, "popularity"), "doc_id").select("bucket", "doc_id", "popularity"), "bucket-members")
    sets = saved(may_hold(rows, F.col("doc_id"), saved(key_bitmap(places.select("doc_id").distinct(), "doc_id"), "candidates")).join(places.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_sets(shingle_words), "doc_id long, shingles binary").dropDuplicates(["doc_id"]), "shingle-sets")

    links = roots = None
    for turn in range(_PIVOT_ROUNDS + 1):
        current = places.withColumn("root", F.col("doc_id")) if roots is None else places.join(roots, places.doc_id == roots.node, "left").select("bucket", "doc_id", "popularity", F.coalesce("root", "doc_id").alias("root"))
        current = saved(current, "bucket-members")
        if turn < _PIVOT_ROUNDS:
            lead = saved(current.groupBy("bucket").agg(F.max(F.struct("popularity", "doc_id", "root")).alias("lead"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket", "lead"), "bucket-leads")
            pairs = current.join(lead, "bucket").where("root != lead.root").groupBy("doc_id").agg(F.max("lead").alias("lead")).select(F.col("doc_id").alias("a"), F.col("lead.doc_id").alias("b"))
            found = _verified(pairs, firsts, sets)
        else:
            found = _compared_in_blocks(current, firsts, sets)
        links = found if links is None else roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(found)
        roots = saved(connected(links), "roots")

    classes = same.join(roots, same.first_id == roots.node, "left").select("set_id", F.coalesce("root", "first_id").alias("component_id"))
    alone = sketches.where("set_id is null or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    grouped = sketches.where("set_id is not null and doc_id is not null").join(saved(classes, "components"), "set_id").select("doc_id", "n_shingles", "component_id")
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents, with all their columns, without those whose group has one with a smaller id.

    Only rows that may have to go are shuffled.
    """
    gone = saved(near_copies(docs, id_col, text_col, shingle_words).where("not kept").select(F.col("doc_id").alias("_gone")).distinct(), "near-copies")
    hit = saved(key_bitmap(gone, "_gone"), "near-copy-bits")
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-1))
    return may_hold(docs, key, hit, keep=False).unionByName(may_hold(docs, key, hit).join(gone, F.col(id_col) == F.col("_gone"), "left_anti"))
