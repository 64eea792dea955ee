"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kenshin.functions.text import strip_ws


def nz(name: str | Column) -> Column:
    """Trimmed cell, null when blank."""
    t = strip_ws(F.col(name) if isinstance(name, str) else name)
    return F.when(t != "", t)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and read it back.

    Cuts lineage: later steps (file writers, archive builders) and the caller's
    action read the stored result instead of recomputing the plan, and a lost
    executor only costs the tasks of the current stage.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
