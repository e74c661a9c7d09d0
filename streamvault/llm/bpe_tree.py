"""Byte-level BPE of texts by tree reduction.

A text is halved down to leaves, the leaves are encoded, and neighbours are joined up
the tree.  The cut may have split a word, so a join encodes a window around it again.
The window ends where a word character meets a blank: the split pattern never matches
across such a place, from wherever its scan began, so all tokens outside the window are
those of the whole text.  The window grows until it has such a place on either side.
Decoding is plain concatenation up the same tree.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from streamvault.llm.texts import text_runs

#: The split pattern that belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 8_192
FIRST_WINDOW = 64
_STABLE = re.compile(r"\w(?=[ \n])")


class TreeCodec:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file's content."""

    def __init__(self, rank_file: bytes, leaf_chars: int = LEAF_CHARS, first_window: int = FIRST_WINDOW):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._sizes[rank] = len(token)
        self._leaf, self._window = leaf_chars, first_window

    def _leaf_ids(self, text: str) -> np.ndarray:
        return np.array(self._bpe.encode_ordinary(text), np.uint32)

    def encode(self, text: str) -> np.ndarray:
        """Token ids (uint32) of the whole text; an empty text has none."""
        if len(text) <= self._leaf:
            return self._leaf_ids(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        start, end = self._stable_before(left), self._stable_after(right)
        kept_left = len(left_ids) - self._tokens(left_ids[::-1], len(left[start:].encode("utf-8")))
        kept_right = self._tokens(right_ids, len(right[:end].encode("utf-8")))
        return np.concatenate([left_ids[:kept_left], self._leaf_ids(left[start:] + right[:end]), right_ids[kept_right:]])

    def _stable_before(self, text: str) -> int:
        """The last stable place of a left part, or its start; the pattern looks two characters ahead at most."""
        size = self._window
        while True:
            offset = max(0, len(text) - size)
            found = [m.end() for m in _STABLE.finditer(text, offset) if m.end() <= len(text) - 3]
            if found or not offset:
                return found[-1] if found else 0
            size *= 2

    def _stable_after(self, text: str) -> int:
        """The first stable place of a right part, or its end."""
        found = _STABLE.search(text)
        return found.end() if found else len(text)

    def _tokens(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many of the first ids make up ``n_bytes``."""
        count = min(len(ids), self._window)
        while True:
            ends = np.cumsum(self._sizes[ids[:count]])
            if n_bytes == 0 or count == len(ids) or ends[-1] >= n_bytes:
                return int(np.searchsorted(ends, n_bytes)) + 1 if n_bytes else 0
            count = min(len(ids), count * 2)

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._leaf:
            return self._bpe.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@functools.lru_cache(maxsize=2)
def codec(rank_file: bytes) -> TreeCodec:
    """One codec per Python worker and vocabulary."""
    return TreeCodec(rank_file)


TOKEN_SCHEMA = "doc_id {id}, n_tokens long, ids_sha256 string, decoded_sha256 string"


def encode_documents(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode every text and decode its ids again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers, and
    ``with_ids`` adds those bytes as ``ids``.  NULL counts as empty, which has no
    tokens.  One row per input row, in one narrow pass without a shuffle.
    """
    with open(rank_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary.value)
        for run in text_runs(batches):
            counts, hashes, decoded, packed = [], [], [], []
            for text in run.column("text"):
                ids = bpe.encode(text.as_py() or "")
                raw = ids.astype("<u4").tobytes()
                counts.append(len(ids))
                hashes.append(hashlib.sha256(raw).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
                packed.append(raw if with_ids else None)
            columns = {"doc_id": run.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(hashes, pa.string()), "decoded_sha256": pa.array(decoded, pa.string())}
            if with_ids:
                columns["ids"] = pa.array(packed, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    narrow = docs.selectExpr(f"`{id_col}` as doc_id", f"cast(`{text_col}` as string) as text")
    schema = TOKEN_SCHEMA.format(id=narrow.schema["doc_id"].dataType.simpleString()) + (", ids binary" if with_ids else "")
    return narrow.mapInArrow(encode, schema)
