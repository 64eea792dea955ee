"""Intermediate tables in the shared checkpoint folder, and the size of task batches."""

from __future__ import annotations

import ctypes
import functools
import inspect
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from kenshin.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then read a fixed table: a lost executor costs a reread, not
    the work before it, and rows keep their files and order.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(df: DataFrame) -> DataFrame:
    """Let tasks hand rows to Python in batches of a few MB, however long the texts are."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    return df


def tidy(work: Callable) -> Callable:
    """``work``, a function that Spark runs in its Python workers, followed by a release of all freed memory.

    Workers wait for more tasks after each one.  Without this they keep the
    memory that the largest of them took, which other tasks may need.
    """
    if inspect.isgeneratorfunction(work):
        @functools.wraps(work)
        def task(rows):
            try:
                yield from work(rows)
            finally:
                _release()
    else:
        @functools.wraps(work)
        def task(rows):
            try:
                return work(rows)
            finally:
                _release()
    return task


def _release() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the C library of most Linux systems has it
    if trim:
        trim(0)
