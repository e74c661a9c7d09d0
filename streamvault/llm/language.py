"""Language identification with segmentation-marginalised unigrams.

Every language has a probability for each piece of one fixed public vocabulary.  The
likelihood of a word is the sum, over all ways to cut it into pieces, of the product of
the pieces' probabilities; a forward pass adds them up.  Probabilities are learned by
expectation-maximisation from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamvault.llm.texts import saved, text_runs

UNKNOWN = "und"
SAMPLE_DOCS = 1_500
ROUNDS = 3
CACHED_WORDS = 250_000
SCORED_BYTES = 1 << 20  # bytes of text whose new words are scored at once
_WORD = re.compile(r"[^\W\d_]{1,24}")  # a longer word is scored in runs of 24
_SCALE = 16.0  # each byte's factor is scaled up by this, so that long words don't underflow
_PSEUDO_COUNT = 0.01


def vocabulary(model_path: str) -> list[bytes]:
    """Lower-case pieces of a sentencepiece model, and all single bytes; a blank marks a word's start."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = {bytes([b]) for b in range(256)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ")
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) and piece == piece.lower() and " " not in piece[1:]:
            pieces.add(piece.encode("utf-8"))
    return sorted(pieces)


def letter_words(text: str) -> list[str]:
    """Runs of letters in lower case, cut after 24."""
    words = _WORD.findall(text.lower())
    if words and not "".join(words).isalpha():  # the pattern also takes signs for numbers, such as fractions
        words = _WORD.findall("".join(c if c.isalpha() else " " for c in text.lower()))
    return words


class Lattice:
    """Finds the pieces at every place of words and sums over all segmentations."""

    def __init__(self, pieces: list[bytes]):
        nodes, follow = 1, {}
        self.piece_at = [0]
        for number, piece in enumerate(pieces, 1):
            node = 0
            for byte in piece:
                if (node, byte) not in follow:
                    follow[node, byte] = nodes
                    self.piece_at.append(0)
                    nodes += 1
                node = follow[node, byte]
            self.piece_at[node] = number
        self.piece_at = np.array([*self.piece_at, 0])
        self.follow = np.full((nodes + 1, 256), nodes, np.int32)  # the last node is a dead end
        for (node, byte), target in follow.items():
            self.follow[node, byte] = target
        self.longest = max(map(len, pieces))

    def groups(self, words: list[str]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Words of equal length together: their places in the list, and the piece of each length at each byte (0: none)."""
        raw = [b" " + w.encode("utf-8") for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        for size in np.unique(sizes):
            where = np.flatnonzero(sizes == size)
            text = np.frombuffer(b"".join([raw[i] for i in where]), np.uint8).reshape(len(where), size)
            node, found = np.zeros(text.shape, np.int32), []
            for length in range(1, min(size, self.longest) + 1):
                node = self.follow[node[:, : size - length + 1], text[:, length - 1 :]]
                found.append(self.piece_at[node])
            yield where, found

    @staticmethod
    def forward(found: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
        """Summed weight of all segmentations of each prefix: words x (bytes + 1) x languages."""
        count, size = found[0].shape
        total = np.zeros((size + 1, count, weights.shape[1]))
        total[0] = 1
        for end in range(1, size + 1):
            for length in range(1, min(end, len(found)) + 1):
                piece = found[length - 1][:, end - length]
                if piece.any():
                    total[end] += total[end - length] * weights[piece]
        return total


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    pieces: list[bytes]
    probabilities: np.ndarray  # pieces x languages

    def weights(self) -> np.ndarray:
        """Piece factors scaled by length, with a zero row for "no piece"."""
        scale = _SCALE ** np.array([len(p) for p in self.pieces])
        return np.vstack([np.zeros(len(self.languages)), self.probabilities * scale[:, None]])


class Scorer:
    """Log-likelihoods of texts by language; each distinct word is scored once while it is remembered."""

    def __init__(self, model: LanguageModel, cached_words: int = CACHED_WORDS):
        self._lattice, self._weights = Lattice(model.pieces), model.weights()
        self._limit, self._rows, self._known = cached_words, np.empty((0, len(model.languages))), {}

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per text: its number of words, and its log-likelihood in each language."""
        words = [letter_words(t) if t else [] for t in texts]
        if len(self._known) > self._limit:
            self._known, self._rows = {}, self._rows[:0]
        new = list({w for ws in words for w in ws}.difference(self._known))
        if new:
            scores = np.empty((len(new), self._rows.shape[1]))
            for where, found in self._lattice.groups(new):
                size = found[0].shape[1]
                scores[where] = np.log(self._lattice.forward(found, self._weights)[-1]) - size * np.log(_SCALE)
            self._known.update(zip(new, range(len(self._rows), len(self._rows) + len(new))))
            self._rows = np.vstack([self._rows, scores])
        counts = np.array([len(ws) for ws in words])
        sums = np.zeros((len(texts), self._rows.shape[1]))
        for i, ws in enumerate(words):
            if ws:
                sums[i] = self._rows[np.fromiter(map(self._known.__getitem__, ws), np.int64, len(ws))].sum(axis=0)
        return counts, sums


def _expected_counts(pieces: list[bytes], weights: np.ndarray):
    """Task function: how often each piece is expected in a language's words, over all their segmentations."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces)
        total = np.zeros(weights.shape)
        for batch in batches:
            words, language, times = (batch.column(i).to_pylist() for i in range(3))
            language, times = np.array(language), np.array(times, np.float64)
            for where, found in lattice.groups(words):
                _add_counts(found, weights, language[where], times[where], total)
        piece, column = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(column), pa.array(total[piece, column])], ["piece", "language", "times"])

    return count


def _add_counts(found, weights, language, times, total) -> None:
    """Forward and backward sums of each word in its own language give each piece's expected count."""
    count, size = found[0].shape
    factors = [weights[f, language[:, None]] for f in found]
    ahead, behind = np.zeros((size + 1, count)), np.zeros((size + 1, count))
    ahead[0] = behind[size] = 1
    for end in range(1, size + 1):
        for length in range(1, min(end, len(found)) + 1):
            ahead[end] += ahead[end - length] * factors[length - 1][:, end - length]
    for start in range(size - 1, -1, -1):
        for length in range(1, min(size - start, len(found)) + 1):
            behind[start] += behind[start + length] * factors[length - 1][:, start]
    for length, piece in enumerate(found, 1):
        share = ahead[: size - length + 1].T * factors[length - 1] * behind[length:].T * (times / ahead[size])[:, None]
        np.add.at(total, (piece, np.broadcast_to(language[:, None], piece.shape)), share)


def learn_languages(labelled: DataFrame, pieces: list[bytes], lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id", sample_docs: int = SAMPLE_DOCS, rounds: int = ROUNDS) -> LanguageModel:
    """Fit piece probabilities to documents with a language; rows without one are ignored.

    Fits on about ``sample_docs`` documents of each language, chosen by a hash of the id.
    Only expected counts by piece and language come back to the driver.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"), F.xxhash64(id_col).alias("draw")).where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), pieces, np.empty((len(pieces), 0)))
    shares = labelled.sparkSession.createDataFrame([(i, lang, min(1.0, sample_docs / sizes[lang])) for i, lang in enumerate(languages)], "language int, lang string, share double")
    sample = rows.join(F.broadcast(shares), "lang").where(F.pmod("draw", F.lit(1_000_000)) < F.col("share") * 1_000_000)
    words = sample.select("language", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{1,24})"), 1)).alias("word"))
    words = saved(words.groupBy("word", "language").agg(F.count("*").alias("times")), "language-words")
    chance = np.full((len(pieces), len(languages)), 1.0 / len(pieces))
    for _ in range(rounds):
        weights = LanguageModel(languages, pieces, chance).weights()
        counts = words.select("word", "language", "times").mapInArrow(_expected_counts(pieces, weights), "piece long, language long, times double")
        total = np.full(weights.shape, _PSEUDO_COUNT)
        for row in counts.groupBy("piece", "language").agg(F.sum("times").alias("times")).toPandas().itertuples(index=False):
            total[row.piece, row.language] += row.times
        chance = total[1:] / total[1:].sum(axis=0)
    return LanguageModel(languages, pieces, chance)


def _predict(texts: list[str | None], model: LanguageModel, scorer: Scorer | None) -> tuple[list[str], np.ndarray]:
    if scorer is None:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    counts, scores = scorer(texts)
    share = np.exp(scores - scores.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    best = share.argmax(axis=1)
    names = [model.languages[b] if n else UNKNOWN for b, n in zip(best, counts)]
    return names, np.where(counts > 0, share[np.arange(len(best)), best], 0.0)


def detect_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The likeliest language of each whole text: ``doc_id, lang_pred, score``, one row per input row.

    ``score`` is the language's share of the likelihood over all learned languages.  A text
    that is NULL or has no letter gets ``und`` and 0, as does any text if no language was learned.
    """
    narrow = docs.selectExpr(f"`{id_col}` as doc_id", f"cast(`{text_col}` as string) as text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value) if shared.value.languages else None
        for run in text_runs(batches, run_bytes=SCORED_BYTES):
            names, scores = _predict(run.column("text").to_pylist(), shared.value, scorer)
            yield pa.RecordBatch.from_arrays([run.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return narrow.mapInArrow(detect, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that are in one of the learned languages."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value) if shared.value.languages else None
        for run in text_runs(batches, text_col, SCORED_BYTES):
            names, scores = _predict(run.column(text_col).to_pylist(), shared.value, scorer)
            yield run.filter(pa.array((np.array(names) != UNKNOWN) & (scores >= min_score)))

    return docs.mapInArrow(keep, docs.schema)
