"""The alignment of two tokenizers against a plain merge over whole texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from streamvault.llm.alignment import byte_alphabet, align_documents, overlaps

# Pieces of text made up for the test: blanks, marks, special tokens' names, characters that one tokenizer changes.
PARTS = [" ", "  ", "\n", "\t", "a", "The", "tokenizer", "'s", "é", "日本", "▁", "<|endoftext|>", "<0x41>", "</s>", "12", "!?", " ", " ", "İ", "\x1c", "\x00"]


@pytest.mark.parametrize("piece", [1, 3, 1_000])
def test_overlaps(piece):
    draw = np.random.default_rng(piece)
    for size in range(60):
        a, b = ([*np.flatnonzero(draw.random(size) < 0.4) + 1, size + 1] for _ in "ab")
        found = overlaps(np.array(a), np.array(b), piece).T.tolist()
        ranges = [list(zip([0, *ends], ends)) for ends in (a, b)]
        want = [[i, j, x[1] == y[1]] for i, x in enumerate(ranges[0]) for j, y in enumerate(ranges[1]) if max(x[0], y[0]) < min(x[1], y[1])]
        assert found == want


def test_alignment(spark):
    a_path, b_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    draw, alphabet = random.Random(3), byte_alphabet()
    texts = [None, "", " ", "one", "a" * 30_000, "long text " * 9_000] + ["".join(draw.choice(PARTS) for _ in range(draw.randint(1, 25))) for _ in range(400)]
    a_model, b_model = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_model.encode_special_tokens = True
    groups, links = {}, Counter()
    for doc_id, text in enumerate(texts):
        ids = [a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")]
        raw = [[bytes(alphabet[c] for c in a_model.id_to_token(i)) for i in ids[0]],
               [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
        groups[doc_id] = []
        if text and all(b"".join(side) == (" " + text).encode() for side in raw):
            ends = [np.cumsum([len(t) for t in side]).tolist() for side in raw]
            at = [0, 0]
            for end in sorted(set(ends[0]) & set(ends[1])):
                stop = [side.index(end) + 1 for side in ends]
                groups[doc_id].append([i[s:e] for i, s, e in zip(ids, at, stop)])
                at = stop
            links.update((a[-1], b[-1]) for a, b in groups[doc_id])
    best = {}
    for (_, b), n in links.items():
        best[b] = max(n, best.get(b, 0))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("text", "body").selectExpr("*", "'clash' as text")
    got = {r["doc_id"]: r for r in align_documents(frame, a_path, b_path, text_col="body").collect()}
    for doc_id, found in groups.items():
        times = [links[a[-1], b[-1]] for a, b in found]
        want = (doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found),
                sum(n == best[b[-1]] for n, (_, b) in zip(times, found)), sum(times), ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found))
        assert tuple(got[doc_id]) == want, texts[doc_id]
    assert sum(not g for g in groups.values()) > 5  # some texts are changed by a tokenizer
    assert align_documents(frame.where("doc_id < 0"), a_path, b_path).count() == 0
