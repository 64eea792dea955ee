"""Readers for the Parquet tables a job starts from.

Every reader takes the folder that holds the tables; nothing here names a
particular data folder.  Reads are lazy, so Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kenshin.functions.text import strip_ws
from kenshin.session import ensure_conf

# The four feed tables and the document kind each one produces.
FEED_KINDS = {
    "checkup_results": "hc08",
    "guidance_records": "hg08",
    "checkup_claims": "cc08",
    "guidance_claims": "gc08",
}

# Columns of each feed table, in order.
FEED_COLUMNS = {
    "checkup_results": [
        "doc_id", "source_file", "line_no", "received_at", "doc_creation_date", "patient_mrn",
        "patient_insurance_no", "patient_family_name", "patient_given_name", "patient_gender_csv",
        "patient_birth_date", "author_institution_id", "custodian_institution_id", "checkup_start_date",
        "checkup_end_date", "height_cm", "weight_kg", "waist_cm", "systolic_bp", "diastolic_bp", "hba1c",
        "ldl_chol", "hgb_val", "rbc_val", "urine_protein", "smoking_status_code",
    ],
    "guidance_records": [
        "doc_id", "source_file", "line_no", "received_at", "doc_creation_date", "patient_mrn",
        "patient_insurance_no", "patient_family_name", "patient_given_name", "patient_gender_csv",
        "patient_birth_date", "author_institution_id", "custodian_institution_id", "guidance_program_name",
        "guidance_start_date", "guidance_end_date", "hg_classification_code", "initial_interview_points",
        "bhv_change_stage",
    ],
    "checkup_claims": [
        "doc_id", "source_file", "line_no", "received_at", "patient_mrn", "checkup_org_code", "insurer_no",
        "copayment_type_code", "claim_type_code", "commission_type_code", "total_points", "total_cost",
        "copayment_amount", "claim_amount",
    ],
    "guidance_claims": [
        "doc_id", "source_file", "line_no", "received_at", "doc_id_root", "patient_mrn", "guidance_org_code",
        "insurer_no", "guidance_level_code", "timing_code", "copayment_type_code", "points_completed",
        "points_intended", "total_cost", "copayment_amount", "claim_amount",
    ],
}

# Key of a feed row: a delivered file and a data line in it.  Rows equal on
# this key are copies of one line delivered twice.
ROW_KEY = ["source_file", "line_no"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir``; also applies the session settings jobs rely on
    (UTC session time zone, adaptive execution)."""
    ensure_conf(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): repeated deliveries count once.

    Rows equal on the key are whole copies, so a plain ``distinct`` removes
    them; unlike a keyed ``dropDuplicates`` (a sort-based aggregate over
    ``first`` of every string column) it runs as a hash aggregate.
    """
    return df.distinct()


def read_feed(spark: SparkSession, data_dir: str, name: str, feed: DataFrame | None = None,
              columns: list[str] | None = None) -> DataFrame:
    """A feed table with copies removed and ``doc_key`` (trimmed doc_id) added.

    ``feed`` replaces the stored table with rows of the same shape (for
    example rows ingested from delivered files).  ``columns`` names what the
    job needs besides the row key and ``doc_id``: removing copies shuffles
    every column it sees, so a job that needs few should say so.
    """
    df = feed if feed is not None else read_table(spark, data_dir, name)
    if columns is not None:
        df = df.select(*dict.fromkeys([*ROW_KEY, "doc_id", *columns]))
    df = distinct_rows(df)
    return df.withColumn("doc_key", strip_ws("doc_id"))


def feed_keys(spark: SparkSession, data_dir: str, name: str, feed: DataFrame | None = None) -> DataFrame:
    """``doc_key`` of every distinct feed row, read from the key columns only.

    The row key determines the row, so distinct ``(source_file, line_no,
    doc_id)`` triples are the distinct rows; counting ids needs no other
    column.
    """
    df = feed if feed is not None else read_table(spark, data_dir, name)
    return df.select(*ROW_KEY, "doc_id").distinct().select(strip_ws("doc_id").alias("doc_key"))


def lookup_table(spark: SparkSession, data_dir: str, lookup_name: str) -> DataFrame:
    """Rows ``(code, value, label)`` of one named lookup in ``code_lookups``."""
    return (
        read_table(spark, data_dir, "code_lookups")
        .filter(F.col("lookup_name") == lookup_name)
        .select("code", "value", "label")
        .dropDuplicates(["code"])
    )
