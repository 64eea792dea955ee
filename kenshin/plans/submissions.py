"""The whole submission job, from delivered CSV files to verified archives.

Delivered files are parsed into rows of their feeds, each feed is mapped,
rendered and checked by its document job, submissions are totalled and
packaged as ZIPs, and the ZIPs just written are read back and verified the
way a receiver would.  Every stage is a DataFrame step; intermediate results
that several stages read are stored once in the run's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kenshin.operators.quarantine import stored
from kenshin.plans import feeds
from kenshin.plans.archives import verify_archives
from kenshin.plans.packaging import package_submissions
from kenshin.session import run_folder
from kenshin.sources.tables import FEED_COLUMNS, read_table


def end_to_end_submission(spark: SparkSession, data_dir: str, out_root: str | None = None,
                          run_date: str | None = None) -> DataFrame:
    """Scan, map, render, validate, total, package and verify; one row per submission.

    Columns: submission, its totals, whether it was packaged, the archive's
    name and members, and the receiver-side verdict on the written archive.
    """
    root = out_root or run_folder(spark, "end_to_end_submission")
    records = stored(spark, feeds.ingested_records(spark, read_table(spark, data_dir, "feed_files")), "e2e-records")
    feed_frames = {t: feeds.as_feed_table(records, t, cols) for t, cols in FEED_COLUMNS.items()}
    totals, manifest = package_submissions(spark, data_dir, f"{root}/archives", run_date=run_date, feeds=feed_frames)
    written = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(f"{root}/archives")
        .select(F.xxhash64("path").alias("archive_id"), F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
                "content")
    )
    verdicts = verify_archives(spark, written).select(
        F.col("file_name").alias("archive_name"), "passes", "reason", "routed_members")
    out = totals.join(manifest, "submission_id", "left").join(verdicts, "archive_name", "left")
    return out.select(
        "submission_id", "sender", "record_count", "subject_count", "claim_total",
        F.col("archive_name").isNotNull().alias("packaged"), "archive_name", "member_count",
        "passes", "reason", "routed_members",
    )
