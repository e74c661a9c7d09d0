"""Shared pieces of the text operators: bounded runs of texts in a task, digests, saved tables."""

from __future__ import annotations

import ctypes
import gc
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from streamvault.session import new_work_dir

RUN_BYTES = 4 << 20


def return_memory() -> None:
    """Give freed memory back to the system where the C library can (GNU's)."""
    gc.collect()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_runs(batches: Iterator[pa.RecordBatch], column: str = "text", run_bytes: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of whole rows with about ``run_bytes`` of text each.

    Bounds what a task holds at once; a text longer than that is a run with few others.
    Spark's Python workers stay for later tasks, so memory that earlier ones have freed goes
    back to the system first, and at the end what Arrow keeps for reuse.
    """
    return_memory()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(sizes, dtype=np.int64) // run_bytes
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def lower_ascii(text: str) -> bytes:
    """UTF-8 of a text with A-Z alone in lower case."""
    return text.encode("utf-8").lower()


@F.pandas_udf(StringType())
def lower_sha256(texts: pd.Series) -> pd.Series:
    """SHA-256 (lowercase hex) of a text's UTF-8 with A-Z in lower case."""
    return texts.map(lambda t: hashlib.sha256(lower_ascii(t)).hexdigest())


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps then survive lost executors without recomputing it, and joins on it
    shuffle both sides, which lets adaptive execution split a hot key.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
