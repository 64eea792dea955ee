"""Official names for submission folders and documents.

Root folder: ``<sender>_<receiver>_<YYYYMMDD>_<split>_<category>`` -- the
submitting institution, the receiving insurer, the submission date, the
same-day split counter (0 for the first) and the content category (1 for
checkup information).  Document: a kind letter (``h`` checkup data, ``c``
checkup claim, ``g`` guidance data, ``p`` guidance claim), the 10-digit
institution number, the generation date and an 8-digit serial unique per
institution and date.

Serials are numbered without sorting an institution's rows in one task: rows
are spread over hash buckets, bucket sizes are counted (a tiny aggregate),
their running offsets computed, and rows numbered within their bucket.  A
provider holding a tenth of all claims is numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kenshin.functions.text import strip_ws
from kenshin.plans.claims import checked_checkup_claims

# Kind letters of document file names.
KIND_LETTERS = {"hc08": "h", "cc08": "c", "hg08": "g", "gc08": "p"}
# Content category codes of a root folder.
CATEGORY_CHECKUP = "1"
CATEGORY_GUIDANCE = "2"
# Buckets an institution's rows are spread over for numbering.
SERIAL_BUCKETS = 64


def serials(df: DataFrame, group: list[str], order: list[str], buckets: int = SERIAL_BUCKETS) -> DataFrame:
    """Adds ``serial``: 1..n within each ``group``, unique, without a per-group sort."""
    b = F.pmod(F.xxhash64(*order), F.lit(buckets)).alias("bucket")
    df = df.withColumn("bucket", b)
    sizes = df.groupBy(*group, "bucket").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0))).drop("n")
    within = F.row_number().over(Window.partitionBy(*group, "bucket").orderBy(*order))
    return df.join(offsets, [*group, "bucket"]).withColumn("serial", within + F.col("offset")).drop("bucket", "offset")


def official_file_naming(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Official folder and file names for every valid checkup claim.

    One folder per institution and insurer; ``run_date`` (``YYYYMMDD``)
    defaults to today's UTC date.
    """
    date = F.lit(run_date) if run_date else F.date_format(F.current_date(), "yyyyMMdd")
    df = checked_checkup_claims(spark, data_dir).filter(F.col("status") == "valid").select(
        "source_file", "line_no", "doc_id",
        strip_ws("checkup_org_code").alias("institution"), strip_ws("insurer_no").alias("insurer"))
    df = serials(df, ["institution"], ["source_file", "line_no"])
    folder = F.concat_ws("_", "institution", "insurer", date, F.lit("0"), F.lit(CATEGORY_CHECKUP))
    serial = F.col("serial").cast("string")
    file_name = F.concat(F.lit(KIND_LETTERS["cc08"]), F.col("institution"), date,
                         F.when(F.length(serial) < 8, F.lpad(serial, 8, "0")).otherwise(serial), F.lit(".xml"))
    return df.select(
        "source_file", "line_no", "doc_id",
        folder.alias("folder_name"), file_name.alias("file_name"),
        F.concat_ws("/", folder, F.lit("CLAIMS"), file_name).alias("entry_path"),
    )
