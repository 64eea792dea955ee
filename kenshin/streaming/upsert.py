"""Keyed upserts of corrected checkup results into a current table.

A corrected file repeats some document ids with changed values and a later
arrival time.  Merging a batch into the target keeps, per trimmed doc_id, the
row with the latest ``received_at`` (ties: larger ``source_file``, then
``line_no``).  That merge is associative, commutative and idempotent, so
applying daily batches one by one, all at once, or twice gives the same
table; the whole-history job therefore merges every batch in one aggregate
(partially combined per task) instead of one pass per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kenshin.functions.text import strip_ws
from kenshin.plans.common import materialize
from kenshin.session import run_folder
from kenshin.sources.tables import read_feed

KEPT = ["source_file", "line_no", "received_at", "height_cm", "weight_kg"]


def merge(target: DataFrame, batch: DataFrame, kept: list[str] = KEPT) -> DataFrame:
    """Upsert ``batch`` rows into ``target`` (both ``doc_key`` plus ``kept`` columns)."""
    rows = target.select("doc_key", *kept).unionByName(batch.select("doc_key", *kept))
    order = F.struct("received_at", "source_file", "line_no")
    return rows.groupBy("doc_key").agg(F.max_by(F.struct(*kept), order).alias("v")) \
        .select("doc_key", *[F.col(f"v.{c}").alias(c) for c in kept])


def keyed_rows(df: DataFrame, kept: list[str] = KEPT) -> DataFrame:
    """Feed rows with a non-blank trimmed doc_id, as upsert input."""
    return df.withColumn("doc_key", strip_ws("doc_id")).filter(F.col("doc_key") != "").select("doc_key", *kept)


def upsert_batch(spark: SparkSession, target_path: str | None, batch: DataFrame, out_path: str) -> DataFrame:
    """Merge one batch into the table at ``target_path`` (None: empty) and store the new version."""
    batch = keyed_rows(batch)
    target = spark.read.parquet(target_path) if target_path else batch.limit(0)
    return materialize(spark, merge(target, batch), out_path)


def corrected_record_upsert(spark: SparkSession, data_dir: str, target_path: str | None = None) -> DataFrame:
    """Current checkup results per document id after merging every arrival batch.

    Starts from the table at ``target_path`` when given; the merged table is
    stored as a new version in the run folder.
    """
    rows = read_feed(spark, data_dir, "checkup_results", columns=KEPT)
    return upsert_batch(spark, target_path, rows, run_folder(spark, "corrected_record_upsert"))
