"""Validity rules for feed rows, applied before documents are counted.

Each ``*_status`` function adds parsed values, a ``reason`` (the first failing
check, null when valid) and ``status`` ('valid' or 'invalid').  Inputs are
distinct feed rows with ``doc_key`` (see ``sources.tables.read_feed``).

Looking up repeated ids shuffles the rows.  It comes after all other checks, so
that rows take along values and a reason instead of the cells these depend on.
Only where documents are rendered from the cells (``with_cells``), it comes first:
the values would be shuffled on top of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kenshin.functions.convert import parse_integer
from kenshin.functions.text import strip_ws, unsafe_id

MAX_AMOUNT = 999_999_999
MAX_POINTS = 9_999


def with_doc_rows(df: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Add ``doc_rows``: how many distinct rows share the row's ``doc_key``.

    An aggregate joined back rather than a window, so a hot key (for example
    the blank id) is pre-aggregated map-side and the join can be split by
    adaptive skew handling instead of landing in one task.  ``keys`` (one
    ``doc_key`` per distinct row, see ``sources.tables.feed_keys``) lets the
    count read only the key columns.  Only repeated ids are joined: they are
    few, so the join can usually be broadcast and the rows stay where they are.
    """
    repeated = (keys if keys is not None else df.select("doc_key")) \
        .groupBy("doc_key").agg(F.count(F.lit(1)).alias("doc_rows")).filter("doc_rows >= 2")
    return df.join(repeated, on="doc_key", how="left").withColumn("doc_rows", F.coalesce("doc_rows", F.lit(1)))


def bad_id(doc_key: Column) -> Column:
    """True when a trimmed document id is blank or cannot be used as a file name."""
    return (doc_key == "") | unsafe_id(doc_key)


def _in_range(v: Column, lo: int, hi: int) -> Column:
    return v.isNotNull() & (v >= lo) & (v <= hi)


def _t(name: str) -> Column:
    return strip_ws(F.col(name))


def _with_status(df: DataFrame) -> DataFrame:
    """Put a repeated id before the other reasons, and add ``status``."""
    return df.withColumn("reason", F.when(F.col("doc_rows") >= 2, "duplicate").otherwise(F.col("reason"))).withColumn(
        "status", F.when(F.col("reason").isNull(), "valid").otherwise("invalid")
    )


def checkup_claim_status(df: DataFrame, keys: DataFrame | None = None, with_cells: bool = False) -> DataFrame:
    """Checks of a checkup settlement row.

    Order of reasons: duplicate, bad_id, bad_code, bad_amount.
    """
    if with_cells:
        df = with_doc_rows(df, keys)
    amounts = {}
    for c in ["total_cost", "copayment_amount", "claim_amount", "total_points"]:
        v, e = parse_integer(c)
        amounts[c] = v
        df = df.withColumn(f"{c}_value", v).withColumn(f"{c}_error", e)
    commission = _t("commission_type_code")
    bad_code = ~(
        _t("insurer_no").rlike(r"^[0-9]{1,8}$")
        & _t("checkup_org_code").rlike(r"^[0-9]{10}$")
        & _t("claim_type_code").rlike(r"^[1-5]$")
        & ((commission == "") | commission.rlike(r"^[1-2]$"))
        & (_t("copayment_type_code") != "")
    )
    tp = F.col("total_points_value")
    bad_amount = ~(
        _in_range(F.col("total_cost_value"), 0, MAX_AMOUNT)
        & _in_range(F.col("copayment_amount_value"), 0, MAX_AMOUNT)
        & _in_range(F.col("claim_amount_value"), 0, MAX_AMOUNT)
        & ((_t("total_points") == "") | _in_range(tp, 0, MAX_POINTS))
    )
    df = df.withColumn("reason", F.when(bad_id(F.col("doc_key")), "bad_id").when(bad_code, "bad_code").when(bad_amount, "bad_amount"))
    return _with_status(df if with_cells else with_doc_rows(df, keys))


def guidance_claim_status(df: DataFrame, keys: DataFrame | None = None, with_cells: bool = False) -> DataFrame:
    """Checks of a guidance settlement row; blank completed points count as 0."""
    if with_cells:
        df = with_doc_rows(df, keys)
    for c in ["total_cost", "copayment_amount", "claim_amount", "points_intended", "points_completed"]:
        v, e = parse_integer(c)
        df = df.withColumn(f"{c}_value", v).withColumn(f"{c}_error", e)
    df = df.withColumn(
        "points_completed_value",
        F.when(_t("points_completed") == "", F.lit(0).cast("bigint")).otherwise(F.col("points_completed_value")),
    )
    bad_code = ~(
        _t("insurer_no").rlike(r"^[0-9]{1,8}$")
        & _t("guidance_org_code").rlike(r"^[0-9]{10}$")
        & _t("guidance_level_code").rlike(r"^[1-4]$")
        & _t("timing_code").rlike(r"^[1-5]$")
    )
    bad_amount = ~(
        _in_range(F.col("points_completed_value"), 0, MAX_POINTS)
        & _in_range(F.col("points_intended_value"), 0, MAX_POINTS)
        & _in_range(F.col("total_cost_value"), 0, MAX_AMOUNT)
        & _in_range(F.col("copayment_amount_value"), 0, MAX_AMOUNT)
        & _in_range(F.col("claim_amount_value"), 0, MAX_AMOUNT)
    )
    df = df.withColumn("reason", F.when(bad_id(F.col("doc_key")), "bad_id").when(bad_code, "bad_code").when(bad_amount, "bad_amount"))
    return _with_status(df if with_cells else with_doc_rows(df, keys))
