"""The Merkle manifest against plain Python."""

import hashlib
import random

from pyspark.sql import functions as F

from streamvault.llm.manifest import folded, leaf_digest, manifest, proof_digest

SCHEMA = "doc_id long, source string, text string, path string, kept int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(hashes, fanout):
    """The top digest, and each member's proof and path."""
    level, owners = hashes, [[i] for i in range(len(hashes))]
    paths = [[] for _ in hashes]
    while len(level) > 1:
        above, above_owners = [], []
        for at in range(0, len(level), fanout):
            run = level[at : at + fanout]
            for k in range(len(run)):
                for i in owners[at + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(h(*run))
            above_owners.append(sum(owners[at : at + fanout], []))
        level, owners = above, above_owners
    return level[0], paths


def test_manifest(spark):
    draw = random.Random(1)
    rows = [(i, "hot" if i % 3 else draw.choice(["a", "é", "", None, "b"]), draw.choice(["x", "É " * 9, "", None]), "clash", 1) for i in range(300)]
    rows += [(7, "hot", "again", "clash", 2), (7, "hot", "again", "clash", 2), (None, "hot", "no id", "clash", 3), (999, "lone", "Alone", "clash", 4)]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest(frame, "source", "doc_id", leaf_digest([F.col("doc_id"), F.col("text")]), fanout=4)
    found = found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof"), folded(F.col("leaf"), F.col("path")).alias("folded"))
    groups = {}
    for doc_id, source, text, *_ in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, h(field(doc_id), field(text)), doc_id))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: tree([leaf for _, _, leaf, _ in sorted(groups[s])], 4) for s in names}
    root, upper = tree([tops[s][0] for s in names], 4)
    want = []
    for s, over in zip(names, upper):
        for (_, _, leaf, doc_id), path in zip(sorted(groups[s]), tops[s][1]):
            want.append((doc_id, leaf, tops[s][0], root, h(*[a + b for a, b in path + over]), root))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_tampering_and_few_rows(spark):
    one = spark.createDataFrame([(1, None, None, "", 0)], SCHEMA)
    leaf = leaf_digest([F.col("doc_id"), F.col("text")])
    row = manifest(one, "source", "doc_id", leaf).first()
    assert row["leaf"] == row["subroot"] == row["root"] == h("1:1", "-") and row["path"] == []
    assert manifest(one.where("doc_id = 2"), "source", "doc_id", leaf).count() == 0
    two = manifest(one.union(one.withColumn("doc_id", F.lit(2))), "source", "doc_id", leaf)
    wrong = two.select(folded(F.lit(h("forged")), F.col("path")).alias("folded"), "root").where("folded = root")
    assert wrong.count() == 0
