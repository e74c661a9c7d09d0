"""Corpus jobs: each applies one operator to the whole ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamvault.llm.alignment import align_documents
from streamvault.llm.bpe_tree import encode_documents
from streamvault.llm.decontaminate import find_overlaps
from streamvault.llm.exact_copies import exact_copies
from streamvault.llm.language import detect_language, learn_languages, vocabulary
from streamvault.llm.manifest import folded, leaf_digest, manifest, proof_digest
from streamvault.llm.near_copies import near_copies
from streamvault.llm.quality import learn_quality, score_quality
from streamvault.llm.repeats import remove_repeats
from streamvault.llm.secret_scan import scan_secrets
from streamvault.llm.sharding import assign_shards
from streamvault.llm.token_files import token_round_trip
from streamvault.llm.toxicity import learn_toxicity, score_toxicity

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _hash_part(parts: int):
    """The CRC-32 of the id as text, modulo ``parts``: splits documents into learned and held-out ones."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labelled ones of two thirds; the other third is held out."""
    docs = _documents(spark, folder)
    model = learn_languages(docs.where(_hash_part(3) != 1), vocabulary(tokenizer_file("piece_bpe_32k.model")))
    return detect_language(docs, model).select("doc_id", F.coalesce(_hash_part(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in a ten-word window of a benchmark item, and of which items."""
    found = find_overlaps(_documents(spark, folder), _benchmark(spark, folder))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as byte-level BPE ids and back: token count and digests of the ids and of the decoded bytes."""
    return encode_documents(_documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts (A-Z in either case), and which one of each group stays."""
    return exact_copies(_documents(spark, folder), digest=True).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The slot and the shard, of 256, on which each document is placed."""
    return assign_shards(_documents(spark, folder), SHARDS)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids stand in the corpus's token files, how many there are, and their checksum."""
    return token_round_trip(_documents(spark, folder), tokenizer_file("word_bpe_49k.json"), with_ids=False)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 75 % or more of their five-word shingles, directly or through others."""
    return near_copies(_documents(spark, folder))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of four fifths; the other fifth is held out."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(_hash_part(5) != 0)))
    return scored.select("doc_id", F.coalesce(_hash_part(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_windows")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other secrets in each document, with their places."""
    return scan_secrets(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the bytes of 100-byte strings that stand earlier in the corpus."""
    return remove_repeats(_documents(spark, folder))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digests that fix every document, source and the whole corpus, checked on rows of which a fifth was tampered with.

    Tampering lower-cases A-Z in the text of the documents whose id has a CRC-32 divisible by five.
    """
    docs = _documents(spark, folder)
    text = F.col("text")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(_hash_part(5) == 0, leaf_digest([*fields, F.translate(text, UPPER, LOWER)]))
    found = manifest(docs, "source", "doc_id", leaf_digest([*fields, text]), keep=[changed.alias("changed")])
    checked = found.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("path")))
    return checked.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens of two tokenizers fit together, and how usual their links are in the corpus."""
    found = align_documents(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, learned from the labels of four fifths; the other fifth is held out."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_quality(docs, learn_quality(docs, labels.where(_hash_part(5) != 0)))
    return scored.select("doc_id", F.coalesce(_hash_part(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
