"""Restartable ingest of checkup claim rows as their files arrive.

Rows land as Parquet files in a landing folder.  A Structured Streaming query
reads them, drops repeated deliveries of the same line, and keeps for every
document id its current version (latest ``received_at``, ties broken by the
larger ``source_file`` then ``line_no``) and how many distinct rows carried
that id.  The per-id state lives in the query's checkpoint (RocksDB state
store), so a stopped query resumes where it left off: the file source's
checkpointed offsets guarantee no file is lost or read twice.

Each micro-batch appends the ids it changed to a change table, in a folder
named by batch id and overwritten on retry, so the table is exactly-once.
The current table is the last change of every id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kenshin.functions.text import strip_ws

# What makes a version of a claim document the current one: the largest values, compared in this order.
ORDER = ["received_at", "source_file", "line_no"]
# Columns kept for the current version.
KEPT = ["source_file", "line_no", "received_at", "claim_amount", "insurer_no"]
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def current_versions(rows: DataFrame) -> DataFrame:
    """Per trimmed doc_id: the current version and the number of distinct rows.

    Works on batch and streaming inputs alike.  ``rows`` must already hold one
    row per ``(source_file, line_no)``.  A version is compared and kept as one
    value, so the shuffle and the state hold each column once.
    """
    keyed = rows.withColumn("doc_key", strip_ws("doc_id")).filter(F.col("doc_key") != "")
    return keyed.groupBy("doc_key").agg(
        F.max(F.struct(*dict.fromkeys([*ORDER, *KEPT]))).alias("v"),
        F.count(F.lit(1)).alias("versions"),
    ).select("doc_key", *[F.col(f"v.{c}").alias(c) for c in KEPT], "versions")


def start_ingest(spark: SparkSession, landing_dir: str, changes_dir: str, checkpoint_dir: str,
                 schema, files_per_trigger: int = 1) -> StreamingQuery:
    """Process every file now in ``landing_dir`` (available-now trigger) and stop.

    Run it again with the same folders to pick up files that arrived since.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    stream = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
        # Row keys stay in the state for good: without a watermark no row is too late to count.
        .dropDuplicates(["source_file", "line_no"])
    )

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{changes_dir}/batch_id={batch_id}")

    return (
        current_versions(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_changes)
        .trigger(availableNow=True)
        .start()
    )


def current_table(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The current version of every document: its latest change."""
    changes = spark.read.parquet(changes_dir)
    cols = ["source_file", "line_no", "received_at", "claim_amount", "insurer_no", "versions"]
    return changes.groupBy("doc_key").agg(F.max_by(F.struct(*cols), "batch_id").alias("v")) \
        .select("doc_key", *[F.col(f"v.{c}").alias(c) for c in cols])
