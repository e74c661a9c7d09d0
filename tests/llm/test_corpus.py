"""Corpus operators against brute force, exact round trips and held-out texts."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamvault.llm import repeats
from streamvault.llm.bpe_tree import TreeCodec, encode_documents
from streamvault.llm.decontaminate import drop_contaminated, find_overlaps, words_of
from streamvault.llm.exact_copies import drop_copies, exact_copies
from streamvault.llm.huffman import Code, code_lengths
from streamvault.llm.language import Lattice, detect_language, learn_languages, letter_words, vocabulary
from streamvault.llm.near_copies import drop_near_copies, near_copies
from streamvault.llm.repeats import remove_repeats
from streamvault.llm.secret_scan import scan_secrets
from streamvault.llm.sharding import assign_shards, claim_slots
from streamvault.llm.token_files import WordEncoder, token_round_trip
from streamvault.llm.toxicity import learn_toxicity, score_toxicity

# All texts below are made up for the tests, secrets and insults included.
SCHEMA = "doc_id long, text string, kept string, start int, lang string"
DRAW = random.Random(4)
WORDS = [f"w{i}" for i in range(400)]


def prose(n):
    return " ".join(DRAW.choice(WORDS) for _ in range(n))


BASE = prose(200)
TEXTS = [None, "", "one", "One", "two words", BASE, BASE.upper(), BASE + " end", prose(50) + " " + BASE, BASE[:400], "x" * 9_000, "été 日本 !", prose(300)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "k", 1, None) for i, t in enumerate(TEXTS)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_copies(docs, empty):
    rows = {r["doc_id"]: r for r in exact_copies(docs, digest=True).collect()}
    digests = {i * 3: hashlib.sha256((t or "").encode().lower()).hexdigest() for i, t in enumerate(TEXTS)}
    for doc_id, digest in digests.items():
        group = [i for i, d in digests.items() if d == digest]
        r = rows[doc_id]
        assert (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) == (max(group), len(group), doc_id == max(group), digest)
    assert drop_copies(docs.union(docs)).count() == len(set(digests.values()))
    assert exact_copies(empty).count() == drop_copies(empty).count() == 0


def test_near_copies(docs, empty):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().lower().split()
        sets[i * 3] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert {r["doc_id"] for r in drop_near_copies(docs).collect()} == {i for i in root if root[i] == i}
    assert near_copies(empty).count() == 0


def check_repeats(spark, texts):
    """Compare with marking every 100-byte string that was seen before."""
    seen = set()
    rows = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in remove_repeats(rows).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (got[i * 3]["n_removed"], got[i * 3]["kept_sha256"]) == (gone.sum(), hashlib.sha256(left).hexdigest())


def test_repeats(spark, empty):
    check_repeats(spark, TEXTS)
    assert remove_repeats(empty).count() == 0


def test_repeats_of_a_common_line(spark):
    """A line in ever new surroundings, a few of which repeat in part."""
    line, near = prose(40), [prose(12) for _ in range(8)]
    check_repeats(spark, [f"{prose(20)} {DRAW.choice(near)} {line} {DRAW.choice(near)} {prose(20)}" for _ in range(300)])


def test_repeats_in_a_text_cut_into_parts(spark):
    """Texts over a megabyte are hashed in parts; a passage across the cut is found all the same."""
    cut = repeats.CHUNK
    passage, filler = prose(60), "".join(DRAW.choices("abcdefghij ", k=cut + 5_000))
    check_repeats(spark, [f"{prose(30)} {passage}", filler[: cut - 150] + passage + filler[cut - 150 :]])


@pytest.mark.parametrize("block_words", [2_000_000, 5])
def test_benchmark_overlaps(spark, docs, empty, block_words):
    items = [("b", " ".join(BASE.split()[20:32])), ("a", "TWO, words"), (None, None), ("c", "never seen anywhere")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in find_overlaps(docs, benchmark, block_words=block_words).collect()}
    for i, text in enumerate(TEXTS):
        words, hit, ids = words_of(text), set(), set()
        for item_id, item in items:
            item = words_of(item)
            size = min(10, len(item))
            for k in range(len(item) - size + 1 if item else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == item[k : k + size]:
                        hit.update(range(at, at + size))
                        ids.add(item_id)
        assert got[i * 3] == (len(words), len(hit), sorted(ids))
    clean = {r["doc_id"] for r in drop_contaminated(docs, benchmark, block_words=block_words).collect()}
    assert clean == {i for i, (_, hit, _) in got.items() if not hit}
    assert find_overlaps(empty, benchmark).count() == 0


@pytest.mark.parametrize("leaf", [3, 50])
def test_byte_bpe_tree(leaf):
    with open(vocabulary_file("byte_bpe_50k.tiktoken"), "rb") as file:
        codec = TreeCodec(file.read(), leaf, 4)
    parts = ["a", "'s", "'re", "'", " ", "  ", "\n", "é", "1", "!", "re", "x y", "日本"]
    for _ in range(500):
        text = "".join(DRAW.choice(parts) for _ in range(DRAW.randint(0, 60)))
        ids = codec.encode(text)
        assert ids.tolist() == codec._bpe.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_byte_bpe_documents(docs):
    got = {r["doc_id"]: r["decoded_sha256"] for r in encode_documents(docs, vocabulary_file("byte_bpe_50k.tiktoken")).collect()}
    assert got == {i * 3: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(TEXTS)}


def test_token_files(docs, empty):
    path = vocabulary_file("word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    rows = sorted(token_round_trip(docs, path).collect())
    for row, text in zip(rows, TEXTS, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert (row["start"], row["n_tokens"], row["ids_crc32"], bytes(row["ids"])) == (start, len(ids) // 4, zlib.crc32(ids), ids)
        start += len(ids) // 4
    assert token_round_trip(empty, path).count() == 0


@pytest.mark.parametrize("symbols, limit", [(1, 4), (3, 2), (300, 9), (5_000, 16)])
def test_huffman(symbols, limit):
    counts = np.random.default_rng(1).zipf(1.3, symbols).clip(1, 10**6)
    lengths = code_lengths(counts, limit)
    assert lengths.max() <= limit and (0.5 ** lengths.astype(float)).sum() <= 1
    ids = np.random.default_rng(2).integers(0, symbols, 1_000)
    data, sizes, marks = Code(lengths).pack(ids, np.array([1_000]))
    assert (Code(lengths).unpack(data.tobytes(), marks, np.array([256, 256, 256, 232])) == ids).all()


def test_shards(docs):
    names = [f"s{i}" for i in range(7)]
    owner = claim_slots(names, 1_009)
    assert max(map(owner.count, range(7))) - min(map(owner.count, range(7))) <= 1
    fewer = claim_slots(names[:-1], 1_009)
    assert sum(a != b for a, b in zip(owner, fewer) if a != 6) < 1_009 / 7
    placed = assign_shards(docs.union(docs), names).distinct()
    assert placed.count() == len(TEXTS)


def test_languages(spark, docs, empty):
    texts = {"en": "the house and the garden are near the old river", "de": "das haus und der garten sind nahe dem alten fluss"}
    rows = [(i, " ".join(DRAW.sample(texts[lang].split(), 6)), lang) for i in range(60) for lang in texts]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    pieces = vocabulary(vocabulary_file("piece_bpe_32k.model"))
    model = learn_languages(labelled.where("doc_id < 40"), pieces)
    wrong = detect_language(labelled.where("doc_id >= 40").withColumn("doc_id", F.col("lang")), model).where("doc_id <> lang_pred")
    assert wrong.count() == 0
    got = {r["doc_id"]: r["lang_pred"] for r in detect_language(docs, model).collect()}
    assert got[0] == got[3] == "und" != got[6]
    assert {r["lang_pred"] for r in detect_language(docs, learn_languages(empty, pieces)).collect()} == {"und"}


def test_toxicity(spark, docs, empty):
    rows = [(i, prose(40) + (" blockhead " if i % 4 == 0 else " ") + prose(40), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    scored = score_toxicity(table.where("doc_id >= 300"), model).join(table, "doc_id")
    assert scored.where("(score >= 0.5) <> (toxic = 1)").count() == 0
    nothing = learn_toxicity(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r["score"] for r in score_toxicity(docs, nothing).collect()} == {0.0}


def test_toxicity_of_related_words(spark):
    """Insults of one family, each single form too rare to stand out, are found in forms never seen before."""
    endings = ["".join(DRAW.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    rows = [(i, " ".join([prose(20)] + [f"grumblo{DRAW.choice(endings)} {prose(10)}" for _ in range(4 * (i % 4 == 0))]), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    found = {r["doc_id"] for r in score_toxicity(table.where("doc_id >= 300"), model).where("score >= 0.5").collect()}
    toxic = set(range(300, 400, 4))
    assert found <= toxic and len(found) >= 0.8 * len(toxic)


def test_secrets(spark):
    secret, letters = "x7Qp2LmZ9vTb4KsW1hYd8RfN5cGj3aEu", "kQwZbTyLmRxVnJsHdPfGcA"
    texts = {
        1: None, 2: 'é token = "abcdefghijkl" AKIA' + "A1" * 8, 3: "0123456789abcdef", 4: f"bearer {secret}", 5: "token: api_key = abcdefghijklmnop", 6: "",
        7: f"bearer {letters} getUserAuthenticationToken Internationalisierung", 8: f"bearer XY{'0a1b2c3d4e5f6789'}ZW{secret}", 9: "secret word " * 50_000,
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in scan_secrets(frame).collect()}
    assert {i: r["spans"] for i, r in rows.items()} == {
        1: "", 2: "assign:2:23,access:25:45", 3: "hex:0:16", 4: "novel:7:39", 5: "", 6: "", 7: "novel:7:29", 8: "novel:7:59,hex:9:25", 9: ""}
    assert scan_secrets(frame.where("doc_id > 99")).count() == 0


def test_base_patterns_of_secrets(spark):
    """Random mixtures of made-up parts against the three patterns, each applied on its own."""
    parts = ["token", "SECRET", "api-key", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", "AKIA", "AB12CD34EF56GH", "abcdef0123456789", "deadbeef", "x/y+z.-_=", "é", "ſecret", "\n"]
    texts = ["".join(DRAW.choice(parts) for _ in range(DRAW.randint(1, 30))) for _ in range(1_500)]
    forms = {
        "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
    }
    got = {r["doc_id"]: r for r in scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        found = {kind: [m.span() for m in re.finditer(form, text) if fits(m)] for kind, (form, fits) in forms.items()}
        spans = sorted((start, k, f"{kind}:{start}:{end}") for k, kind in enumerate(found) for start, end in found[kind])
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(s for _, _, s in spans).encode()).hexdigest(), text
        assert [got[i][f"n_{kind}"] for kind in found] == [len(f) for f in found.values()]


def test_rows_lie_on_the_claimed_slots(spark, empty):
    names = [f"s{i}" for i in range(5)]
    owner = claim_slots(names, 101)
    placed = assign_shards(spark.range(2_000).withColumnRenamed("id", "doc_id"), names, slots=101)
    assert all(r["shard"] == names[owner[r["slot"]]] for r in placed.collect())
    want = spark.range(2_000).selectExpr("id as doc_id", "pmod(xxhash64(cast(id as string)), 101) as slot")
    assert placed.select("doc_id", "slot").exceptAll(want).count() == 0
    assert assign_shards(empty, names).count() == 0


def test_forward_sum_over_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"bab", b" ab"]
    chance = np.random.default_rng(1).random((len(pieces), 2))
    weights = np.vstack([np.zeros(2), chance])

    def total(word):
        return sum((chance[k] * total(word[len(p) :]) for k, p in enumerate(pieces) if word.startswith(p)), np.zeros(2)) if word else np.ones(2)

    words = ["".join(DRAW.choice("ab") for _ in range(DRAW.randint(1, 9))) for _ in range(50)]
    for where, found in Lattice(pieces).groups(words):
        assert np.allclose(Lattice.forward(found, weights)[-1], [total(f" {words[i]}".encode()) for i in where])


def test_signs_are_no_letters(spark):
    labelled = spark.createDataFrame([(i, "some words", "en") for i in range(9)], "doc_id long, text string, lang string")
    model = learn_languages(labelled, vocabulary(vocabulary_file("piece_bpe_32k.model")))
    texts = spark.createDataFrame(list(enumerate(["½ ² Ⅷ 12 _ !", "½x"])), "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in detect_language(texts, model).collect()} == {0: "und", 1: "en"}


def test_repeated_ids_in_many_benchmark_blocks(spark):
    rows = [(1, "a b c"), (1, "d e f x"), (None, "a b c"), (None, "nothing")]
    benchmark = spark.createDataFrame([("p", "a b c"), ("q", "d e f")], "item_id string, text string")
    got = find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark, block_words=1).select("doc_id", "n_words", "n_hit").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(1, 3, 3), (1, 4, 3), (None, 3, 3), (None, 1, 0)], key=repr)


def test_word_encoder_equals_the_tokenizer():
    """Random texts of awkward characters: marks, capitals that grow when lower-cased, stops, decomposed letters."""
    with open(vocabulary_file("word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    tokenizer, encoder = Tokenizer.from_str(content), WordEncoder(content, cached_words=500)
    parts = ["İ", "i", "e\u0301", "\u0301", "é", "É", "ß", "ẞ", "Σ", "ς", "σ", ".", ",", " ", " ", " ", "'s", "The", "house", "ing", "日本", "\u0958", "\u212b", "ﬁ", "1", "½", "ǆ", "ʰ", "ж", "\u1f71", "<|", "|>", "-", "\n", "\u00a0", "ª"]
    texts = ["".join(DRAW.choice(parts) for _ in range(DRAW.randint(0, 25))) for _ in range(8_000)]
    for at in range(0, len(texts), 1_000):
        some = texts[at : at + 1_000]
        ids, counts = encoder(pa.array(some), end_id=None)
        for text, got in zip(some, np.split(ids, np.cumsum(counts)[:-1])):
            assert got.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_words_of_letters_alone():
    """Signs for numbers part words like any other sign; runs of 24 letters are counted between them."""
    assert letter_words("Ab½c ² Ⅷ x_9y É٣漢字 " + "z" * 30) == ["ab", "c", "x", "y", "é", "漢字", "z" * 24, "z" * 6]
    assert letter_words("½ 12 !") == letter_words("") == []
