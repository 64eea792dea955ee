"""Measurement checks and per-person records over checkup results.

``value_range_flags`` follows the exchange guide's handling of numeric
results: a value beyond its format's range is written as the format's
maximum (clamped), results carry high/low interpretation against screening
thresholds, and missing results are told apart as not performed or not
measurable.  Items and their limits are a small table joined by broadcast.

``patient_record_merge`` gathers every checkup of a person into one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kenshin.functions.convert import parse_date, parse_number
from kenshin.functions.text import fold_digits, strip_ws
from kenshin.operators.lookups import join_lookup
from kenshin.sources.tables import lookup_table, read_feed

# Checkup items: (column, item code, unit, format maximum, low threshold,
# high threshold).  The maximum is the largest value the item's number format
# can hold; thresholds are the screening limits a result is flagged against
# (None: no flag on that side).
ITEMS = [
    ("height_cm", "9N001000000000001", "cm", 999.9, None, None),
    ("weight_kg", "9N006000000000001", "kg", 999.9, None, None),
    ("waist_cm", "9N016160100000001", "cm", 999.9, None, 85.0),
    ("systolic_bp", "9A751000000000001", "mmHg", 999.0, None, 130.0),
    ("diastolic_bp", "9A761000000000001", "mmHg", 999.0, None, 85.0),
    ("hba1c", "3D046000001906202", "%", 99.9, None, 5.6),
    ("ldl_chol", "3F077000002327101", "mg/dL", 9999.0, None, 120.0),
    ("hgb_val", "2A030000001930101", "g/dL", 99.9, 12.0, 18.0),
    ("rbc_val", "2A020000001930101", "10^4/uL", 9999.0, 380.0, 570.0),
]
# Cell texts meaning the item was not performed / could not be measured.
NOT_PERFORMED = ["未実施"]
UNMEASURABLE = ["測定不能", "999", "9H"]


def items_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        ITEMS, "column string, item_code string, unit string, max_value double, low double, high double")


def value_range_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct checkup row and item: the clamped value and its flag.

    Flags: ``not_performed`` (blank or marked not performed), ``unmeasurable``
    (marked so, or a not-measured sentinel), ``invalid`` (not a number),
    ``high``/``low`` (beyond a threshold, or written with an H/L suffix, or
    clamped) and ``normal``.
    """
    cols = [c for c, *_ in ITEMS]
    df = read_feed(spark, data_dir, "checkup_results", columns=cols)
    long = df.select("source_file", "line_no", *cols).unpivot(
        ["source_file", "line_no"], cols, "column", "raw")
    t = fold_digits(strip_ws(F.col("raw")))
    suffix = F.regexp_extract(t, r"^[0-9.]+([HL])$", 1)
    number_text = F.when(suffix != "", F.regexp_replace(t, "[HL]$", "")).otherwise(t)
    value, _ = parse_number(number_text)
    v = value.cast("double")
    joined = long.join(F.broadcast(items_table(spark)), "column")
    clamped = F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(0.0)), F.col("max_value")))
    flag = (
        F.when((t == "") | t.isin(NOT_PERFORMED), "not_performed")
        .when(t.isin(UNMEASURABLE), "unmeasurable")
        .when(v.isNull(), "invalid")
        .when((suffix == "H") | (v > F.col("max_value")) | (v > F.col("high")), "high")
        .when((suffix == "L") | (v < 0) | (v < F.col("low")), "low")
        .otherwise("normal")
    )
    measured = ~t.isin(UNMEASURABLE) & (t != "") & ~t.isin(NOT_PERFORMED)
    return joined.select(
        "source_file", "line_no", F.col("item_code"), F.col("column").alias("item"), "raw",
        F.when(measured, clamped).alias("value"), "unit", flag.alias("flag"),
        (measured & v.isNotNull() & (clamped != v)).alias("clamped"),
    )


def patient_record_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per person (trimmed patient_mrn) with all their checkup observations.

    Identity fields come from the person's latest row.  Observations are the
    non-blank measurement cells of every distinct row, ordered by checkup
    date, item and row.  Rows without a patient number belong to no person
    and are left out.
    """
    df = read_feed(spark, data_dir, "checkup_results", columns=[
        "received_at", "patient_mrn", "patient_family_name", "patient_given_name", "patient_gender_csv",
        "patient_birth_date", "checkup_start_date", *[c for c, *_ in ITEMS]])
    df = join_lookup(df, strip_ws("patient_gender_csv"), lookup_table(spark, data_dir, "gender_map"), "gdr")
    key = fold_digits(strip_ws("patient_mrn"))
    start, _ = parse_date("checkup_start_date")
    born, _ = parse_date("patient_birth_date")
    df = df.withColumns({"patient": key, "checkup_date": start, "birth_date": born}).filter(F.col("patient") != "")
    cols = [c for c, *_ in ITEMS]
    units = {c: u for c, _, u, *_ in ITEMS}
    codes = {c: code for c, code, *_ in ITEMS}
    obs = F.array_compact(F.array(*[
        F.when(strip_ws(c) != "", F.struct(
            F.col("checkup_date"), F.lit(codes[c]).alias("item_code"), F.lit(c).alias("item"),
            strip_ws(c).alias("value"), F.lit(units[c]).alias("unit"), F.col("source_file"), F.col("line_no")))
        for c in cols
    ]))
    latest = F.struct("received_at", "source_file", "line_no")
    return (
        df.select("patient", "received_at", "source_file", "line_no", "patient_family_name",
                  "patient_given_name", F.col("gdr_value").alias("gender_code"), "birth_date", obs.alias("obs"))
        .groupBy("patient")
        .agg(
            F.max_by(F.struct("patient_family_name", "patient_given_name", "gender_code", "birth_date"), latest)
            .alias("who"),
            F.count(F.lit(1)).alias("checkups"),
            F.sort_array(F.flatten(F.collect_list("obs"))).alias("observations"),
        )
        .select(F.col("patient").alias("patient_mrn"), "who.patient_family_name", "who.patient_given_name",
                "who.gender_code", "who.birth_date", "checkups", "observations")
    )
