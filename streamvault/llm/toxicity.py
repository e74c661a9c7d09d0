"""Toxicity by compression distance.

Two zstandard dictionaries are made of labelled texts, one of ordinary wording and one that also
holds the wording typical of toxic texts.  A window is a few words of a text; the bytes that the
second dictionary saves on it speak for or against toxicity, as much as such a gain is more or
less frequent in toxic texts.  Their sum decides about a text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamvault.llm.texts import saved, text_runs

SAMPLE_DOCS = 10_000
BEGINNINGS = 4, 6  # letters by which related words are recognized
MIN_LIFT = 4.0  # of a typical beginning: share of toxic documents with it, against ordinary ones
LEAST_TYPICAL, MOST_TYPICAL = 10, 1_000  # beginnings
TOXIC_WORDS, ORDINARY_WORDS = 3_000, 8_000
WINDOW_WORDS = 3
GAP = " " * 6  # before each word, long enough for a match to begin there rather than inside a word
END = "\n" * 8  # zstandard looks for no match in the last bytes
GAINS = 16  # gains are counted from -3 to 12 bytes
LEVELS = 24  # of a document's evidence, which is counted from -8 to 15


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    evidence: tuple[float, ...] = (0.0,) * GAINS  # for toxicity, by a window's gain
    scores: tuple[float, ...] = (0.0,) * LEVELS  # by a document's level of evidence


def dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary, from words in order of frequency.

    Both hold the ordinary words at the same distance from the end, so these cost the same in either.
    """
    special, common = ("".join(GAP + w for w in reversed(words)).encode() + GAP.encode() for words in (toxic, ordinary))
    return common + special, common + bytes(len(special))


def _window_gains(model: ToxicityModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, a byte for each window: what the toxic dictionary saves on it, from 0 for -3 bytes or less."""
    ordinary, toxic = (
        zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), write_content_size=False, write_dict_id=False).compress
        for d in (model.ordinary, model.toxic)
    )
    for part in text_runs(batches):
        gains = []
        for text in pc.replace_substring_regex(pc.utf8_lower(part.column("text").fill_null("")), r"\PL+", " ").to_pylist():
            words = text.split()
            windows = [(GAP + GAP.join(words[i : i + WINDOW_WORDS]) + END).encode() for i in range(0, len(words), WINDOW_WORDS)]
            found = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows], np.int64)
            gains.append((found + 3).clip(0, GAINS - 1).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(gains, pa.binary())], ["key", "gains"])


def _gain_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.bincount(np.frombuffer(g, np.uint8), minlength=GAINS).tolist() for g in batch.column("gains").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(counts, pa.list_(pa.int64()))], ["key", "counts"])


def _judged(evidence: tuple[float, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, the level of its evidence, and how many windows speak clearly for toxicity."""
    weight = np.array(evidence)
    for batch in batches:
        levels, found = [], []
        for gains in batch.column("gains").to_pylist():
            each = weight[np.frombuffer(gains, np.uint8)]
            levels.append(int(np.clip(each.sum() + 8, 0, LEVELS - 1)) if len(each) else 0)
            found.append(int((each >= 1).sum()))
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(levels, pa.int32()), pa.array(found, pa.int64())], ["key", "level", "found"])


def rising_shares(toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """The share of toxic documents by level, levels pooled where it would fall (isotonic regression)."""
    hits, total = (np.concatenate([[0.0], np.cumsum(n)]) for n in (toxic + 0.01, toxic + ordinary + 0.02))
    n = len(toxic)
    return np.array([max(min((hits[j] - hits[i]) / (total[j] - total[i]) for j in range(k + 1, n + 1)) for i in range(k + 1)) for k in range(n)])


def _typical_beginnings(texts: DataFrame, toxic: int, ordinary: int) -> list[str]:
    """Beginnings of words that more toxic documents hold than chance explains, and the best few in any case."""
    starts = F.flatten(F.transform("words", lambda w: F.array(*[F.substring(F.concat(w, F.lit(" ")), 1, n) for n in BEGINNINGS])))
    counts = texts.select("toxic", F.explode(F.array_distinct(starts)).alias("start")).groupBy("start")
    counts = saved(counts.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o")), "word-beginnings")
    share = toxic / (toxic + ordinary)

    def part(n, expected):
        return F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)

    t, o = F.col("t"), F.col("o")
    surprise = 2 * (part(t, (t + o) * share) + part(o, (t + o) * (1 - share)) + part(toxic - t, (toxic + ordinary - t - o) * share) + part(ordinary - o, (toxic + ordinary - t - o) * (1 - share)))
    best = counts.where((t > 1) & (t / toxic >= MIN_LIFT * (o + 1) / (ordinary + 1))).select("start", surprise.alias("surprise"))
    best = best.orderBy(F.desc("surprise"), "start").limit(MOST_TYPICAL).collect()
    chance = 2 * math.log(max(2, counts.count()))  # the most that one of so many beginnings reaches by chance
    return [r["start"] for i, r in enumerate(best) if i < LEAST_TYPICAL or r["surprise"] > chance]


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Make both dictionaries and weigh what they save, on labelled documents.

    Learns from at most ``sample_docs`` documents of each label, chosen by a hash of the id;
    rows without an id or with another label are ignored.  Without toxic ones every score is 0.
    """
    marks = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic")).where("_id is not null")
    chosen = [marks.where(F.col("toxic") == label).orderBy(F.xxhash64("_id"), "_id").limit(sample_docs) for label in (0, 1)]
    chosen = saved(chosen[0].unionByName(chosen[1]).dropDuplicates(["_id"]), "labels")
    learned = saved(docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "_id").select("toxic", "text"), "labelled-texts")
    total = {r["toxic"]: r["count"] for r in learned.groupBy("toxic").count().collect()}
    if not total.get(1):
        return ToxicityModel(b"", b"")
    texts = saved(learned.select("toxic", F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{3,32})"), 1)).alias("words")), "labelled-words")
    typical = _typical_beginnings(texts, total[1], total.get(0, 0))
    words = texts.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o"))
    special = F.lit(False)
    for n in BEGINNINGS:
        special |= F.substring(F.concat("word", F.lit(" ")), 1, n).isin(typical)
    words = saved(words.withColumn("special", special), "words")
    toxic = words.where("special and t > 0").orderBy(F.desc("t"), "word").limit(TOXIC_WORDS)
    ordinary = words.where("not special and o > 0").orderBy(F.desc("o"), "word").limit(ORDINARY_WORDS)
    pair = ToxicityModel(*dictionaries(*([r["word"] for r in rows.collect()] for rows in (toxic, ordinary))))
    gains = saved(learned.select(F.col("toxic").alias("key"), "text").mapInArrow(lambda rows: _window_gains(pair, rows), "key int, gains binary"), "window-gains")
    seen = np.full((2, GAINS), 0.5)
    for r in gains.mapInArrow(_gain_counts, "key int, counts array<long>").select("key", F.posexplode("counts").alias("gain", "n")).groupBy("key", "gain").agg(F.sum("n").alias("n")).collect():
        seen[r["key"], r["gain"]] += r["n"]
    share = seen / seen.sum(axis=1, keepdims=True)
    evidence = tuple(np.log(share[1] / share[0]).tolist())
    levels = np.zeros((2, LEVELS))
    for r in gains.mapInArrow(lambda rows: _judged(evidence, rows), "key int, level int, found long").groupBy("key", "level").count().collect():
        levels[r["key"], r["level"]] = r["count"]
    return ToxicityModel(pair.toxic, pair.ordinary, evidence, tuple(rising_shares(levels[1], levels[0]).tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, n_windows``: how likely each whole text is toxic, and its number of toxic windows.

    NULL and empty texts have no windows and get the lowest score.
    """
    narrow = docs.selectExpr(f"`{id_col}` as key", f"cast(`{text_col}` as string) as text")
    if not model.toxic:
        return narrow.select(F.col("key").alias("doc_id"), F.lit(model.scores[0]).alias("score"), F.lit(0).cast("long").alias("n_windows"))
    schema = f"key {narrow.schema['key'].dataType.simpleString()}, level int, found long"
    judged = narrow.mapInArrow(lambda rows: _judged(model.evidence, _window_gains(model, rows)), schema)
    return judged.select(F.col("key").alias("doc_id"), F.get(F.array(*[F.lit(s) for s in model.scores]), F.col("level")).alias("score"), F.col("found").alias("n_windows"))
