"""The corpus pipeline: from raw documents to the token ids of a clean training corpus.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamvault.llm.bpe_tree import encode_documents
from streamvault.llm.decontaminate import drop_contaminated
from streamvault.llm.exact_copies import drop_copies
from streamvault.llm.jobs import tokenizer_file
from streamvault.llm.language import keep_known_languages, learn_languages, vocabulary
from streamvault.llm.near_copies import drop_near_copies
from streamvault.llm.texts import saved


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in one of the corpus's labelled languages."""
    return keep_known_languages(docs, learn_languages(docs, vocabulary(tokenizer_file("piece_bpe_32k.model"))))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def distinct_wording(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no passage of the folder's benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The byte-level BPE ids of each document, with digests of the ids and of the decoded text."""
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), with_ids=True)


STAGES = [
    ("language", known_languages),
    ("exact_copies", distinct_texts),
    ("near_copies", distinct_wording),
    ("decontamination", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents`` table; returns the last stage's rows."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
