"""Quality of texts by nearest-neighbour voting in a latent-semantic space.

A text is a bag of terms in any language: the shapes of its words and of pairs of neighbours, how
varied its words are and how many there are.  Weighted by rarity and projected on the leading
singular vectors of labelled documents, it becomes a short vector.  The cosines of every text with
all labelled vectors are exact products, block by block; the nearest ones vote, weighted by
similarity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamvault.llm.texts import saved, text_runs

SAMPLE_DOCS = 3_000  # of each label, at most
TERMS = 2_048
DIMENSIONS = 64
NEIGHBOURS = 15
SHARPNESS = 4  # a neighbour's vote is its cosine to this power
BLOCK_DOCS = 512  # texts compared with all labelled vectors at once
RUN_BYTES = 1 << 20
_SHAPES = (r"\p{Lu}+", "A"), (r"[^\PLA]+", "a"), (r"\pN+", "0"), (r"([^Aa0])[^Aa0]+", r"\1+")


def _buckets(words: pa.Array, kind: str) -> np.ndarray:
    return np.fromiter((zlib.crc32(f"{kind} {w}".encode()) % TERMS for w in words.to_pylist()), np.int64, len(words))


def _level(share: np.ndarray) -> np.ndarray:
    return np.round(share * 10).astype(np.int64)


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each text: text's number, term and count, in order of text and term."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = split.flatten().dictionary_encode()
    shapes, word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    for pattern, by in _SHAPES:
        shapes = pc.replace_substring_regex(shapes, pattern, by)
    shapes = shapes.dictionary_encode()
    names, shape = shapes.dictionary, shapes.indices.to_numpy().astype(np.int64)[word]
    owner, n = np.repeat(np.arange(len(sizes)), sizes), np.maximum(sizes, 1)
    inside = owner[1:] == owner[:-1]
    pair = (_buckets(names, "first")[shape[:-1]] * 31 + _buckets(names, "second")[shape[1:]])[inside] % TERMS
    different = np.bincount(np.unique(owner * (len(coded.dictionary) + 1) + word) // (len(coded.dictionary) + 1), minlength=len(sizes))
    again = np.bincount(owner[1:][inside & (word[1:] == word[:-1])], minlength=len(sizes))
    whole = [np.log2(sizes + 1).astype(np.int64), 100 + _level(different / n), 200 + _level(again / n)]
    marks = [_buckets(pa.array(map(str, range(300))), "text")[m] for m in whole]
    every = np.arange(len(sizes))
    codes = np.concatenate([owner * TERMS + _buckets(names, "shape")[shape], owner[1:][inside] * TERMS + pair, *[every * TERMS + m for m in marks]])
    found, counts = np.unique(codes, return_counts=True)
    return found // TERMS, found % TERMS, counts


@dataclass(frozen=True)
class QualityModel:
    rarity: np.ndarray  # weight of each term
    projection: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # of the labelled documents, each of length 1
    labels: np.ndarray
    weights: np.ndarray  # how many labelled documents each of them stands for


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def latent_vectors(texts: pa.Array, rarity: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Each text's direction in the latent space."""
    text, term, count = term_counts(texts)
    rows = (np.log1p(count) * rarity[term])[:, None].astype(np.float32) * projection[term]
    return _unit(np.add.reduceat(rows, np.searchsorted(text, np.arange(len(texts))), axis=0))  # every text has a term


def votes(vectors: np.ndarray, model: QualityModel, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """The share of label 1 among each vector's nearest labelled vectors, by similarity."""
    found = []
    for at in range(0, len(vectors), BLOCK_DOCS):
        cosines = vectors[at : at + BLOCK_DOCS] @ model.vectors.T
        if neighbours < len(model.labels):
            near = np.argpartition(cosines, -neighbours, axis=1)[:, -neighbours:]
        else:
            near = np.broadcast_to(np.arange(len(model.labels)), cosines.shape)
        vote = np.take_along_axis(cosines, near, axis=1).clip(1e-3, 1).astype(np.float64) ** SHARPNESS * model.weights[near]
        found.append((vote * model.labels[near]).sum(axis=1) / vote.sum(axis=1))
    return np.concatenate([np.empty(0), *found])


def _collected_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_runs(batches, run_bytes=RUN_BYTES):
        text, term, count = term_counts(part.column("text"))
        cuts = np.searchsorted(text, np.arange(1, part.num_rows))
        lists = [pa.array(np.split(values.astype(np.int32), cuts), pa.list_(pa.int32())) for values in (term, count)]
        yield pa.RecordBatch.from_arrays([part.column("key"), part.column("label"), *lists], ["key", "label", "terms", "counts"])


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_docs: int = SAMPLE_DOCS) -> QualityModel | None:
    """Place labelled documents in a latent space made from them.

    Learns from at most ``sample_docs`` documents of each label (0 and 1), chosen by a hash of
    the id, and weighs them by how many they stand for; rows without an id or with another
    label are ignored.  Without any there is no model.
    """
    marks = labels.select(F.col(id_col).alias("key"), F.col(label_col).cast("int").alias("label")).where("key is not null and label in (0, 1)").dropDuplicates(["key"])
    marks = saved(marks, "quality-labels")
    totals = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    chosen = [marks.where(F.col("label") == label).orderBy(F.xxhash64("key"), "key").limit(sample_docs) for label in (0, 1)]
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen[0].unionByName(chosen[1])), "key")
    schema = f"key {texts.schema['key'].dataType.simpleString()}, label int, terms array<int>, counts array<int>"
    rows = texts.select("key", "label", "text").mapInArrow(_collected_terms, schema).toPandas().sort_values("key", kind="stable")
    if not len(rows):
        return None
    bags, labels_ = np.zeros((len(rows), TERMS), np.float32), rows["label"].to_numpy(np.float64)
    for bag, terms, counts in zip(bags, rows["terms"], rows["counts"]):
        bag[terms] = np.log1p(counts)
    rarity = np.log((len(bags) + 1) / ((bags > 0).sum(axis=0) + 1)) + 0.1
    bags = _unit(bags * rarity.astype(np.float32))
    projection = np.linalg.eigh(bags.T @ bags)[1][:, -DIMENSIONS:]
    share = np.array([totals.get(label, 0) / max(1, (labels_ == label).sum()) for label in (0, 1)])
    return QualityModel(rarity, projection, _unit(bags @ projection), labels_, share[labels_.astype(int)])


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score``: how likely each whole text has label 1, one row per input row.

    NULL and empty texts are compared too, by having no words.  Without a model every score is 0.
    """
    narrow = docs.selectExpr(f"`{id_col}` as doc_id", f"cast(`{text_col}` as string) as text")
    if model is None:
        return narrow.select("doc_id", F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in text_runs(batches, run_bytes=RUN_BYTES):
            found = votes(latent_vectors(part.column("text"), known.rarity, known.projection), known)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.clip(0, 1))], ["doc_id", "score"])

    return narrow.mapInArrow(score, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, score double")
