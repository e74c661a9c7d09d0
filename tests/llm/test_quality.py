"""Quality scores: the vote against plain Python, and held-out texts made up for the test."""

import random

import numpy as np

from streamvault.llm.quality import QualityModel, learn_quality, score_quality, votes

DRAW = random.Random(5)
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "tu") for b in ("ra", "so", "vi", "we", "xu")]


def sentence(n):
    return " ".join(DRAW.choice(WORDS) for _ in range(n)).capitalize() + "."


def test_votes():
    draw = np.random.default_rng(1)
    vectors, known = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (draw.normal(size=(40, 8)), draw.normal(size=(30, 8))))
    model = QualityModel(None, None, known, draw.integers(0, 2, 30).astype(float), draw.random(30))
    for vector, got in zip(vectors, votes(vectors, model, 5)):
        near = sorted(range(30), key=lambda i: -(vector @ known[i]))[:5]
        vote = [max(vector @ known[i], 1e-3) ** 4 * model.weights[i] for i in near]
        assert abs(got - sum(v * model.labels[i] for v, i in zip(vote, near)) / sum(vote)) < 1e-9


def test_quality(spark):
    def text(i):
        if i % 4:
            return " ".join(sentence(DRAW.randint(5, 12)) for _ in range(5))
        return DRAW.choice([sentence(9).upper().replace(" ", "!! "), f"{DRAW.choice(WORDS)} " * 40, " | ".join(DRAW.choices(WORDS, k=30))])

    rows = [(i, text(i), int(i % 4 > 0), None) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, label string")
    model = learn_quality(table, table.where("doc_id < 450").select("doc_id", "quality"), sample_docs=200)
    assert len(model.labels) == 313 and abs(model.weights.sum() - 450) < 1e-6
    scored = score_quality(table.where("doc_id >= 450"), model).join(table, "doc_id")
    assert scored.where("(score >= 0.3) <> (quality = 1)").count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (2, " \n"), (None, "x" * 300_000), (3, "word " * 100_000)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in score_quality(odd, model).collect()) and score_quality(odd, model).count() == 5
    assert score_quality(odd.where("doc_id > 9"), model).count() == 0
    nothing = learn_quality(table, table.where("doc_id < 0").select("doc_id", "quality"))
    assert nothing is None and {r["score"] for r in score_quality(odd, nothing).collect()} == {0.0}
