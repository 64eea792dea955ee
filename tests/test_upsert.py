"""Keyed upsert: daily batches applied in order, all at once, or twice give one table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import shuffled_columns
from kenshin.streaming import ingest, upsert


def _rows(spark):
    d = dt.datetime
    # Invented rows: a corrected id, a tie on arrival time, a blank and a padded id, a repeat.
    data = [
        ("K1", "recv/a/1/f1.csv", 1, d(2024, 5, 1), "170", "60"),
        ("K1", "recv/a/1/f1_r.csv", 1, d(2024, 6, 1), "171", "61"),
        ("K2", "recv/a/1/f1.csv", 2, d(2024, 5, 1), "150", "50"),
        ("K2", "recv/b/1/f9.csv", 4, d(2024, 5, 1), "151", "51"),
        ("", "recv/a/1/f1.csv", 3, d(2024, 5, 1), "160", "55"),
        ("　K3 ", "recv/a/1/f2.csv", 1, d(2024, 5, 2), "999", "9H"),
        ("K3", "recv/a/1/f2.csv", 2, d(2024, 5, 3), "", ""),
    ]
    schema = "doc_id string, source_file string, line_no bigint, received_at timestamp_ntz, height_cm string, weight_kg string"
    return spark.createDataFrame(data, schema)


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_daily_batches_equal_one_pass(spark, tmp_path):
    rows = upsert.keyed_rows(_rows(spark))
    days = sorted({r[0] for r in rows.select(F.to_date("received_at")).collect()})
    target = rows.limit(0)
    for day in days:
        target = upsert.merge(target, rows.filter(F.to_date("received_at") == day))
    one_pass = upsert.merge(rows.limit(0), rows)
    assert _as_set(target) == _as_set(one_pass)
    got = {r["doc_key"]: (r["source_file"], r["height_cm"]) for r in one_pass.collect()}
    assert got == {"K1": ("recv/a/1/f1_r.csv", "171"), "K2": ("recv/b/1/f9.csv", "151"), "K3": ("recv/a/1/f2.csv", "")}


def test_reapplying_a_batch_changes_nothing(spark):
    rows = upsert.keyed_rows(_rows(spark))
    once = upsert.merge(rows.limit(0), rows)
    twice = upsert.merge(once, rows)
    assert _as_set(once) == _as_set(twice)


def test_stream_versions_logic_on_batch(spark):
    claims = _rows(spark).withColumnRenamed("height_cm", "claim_amount").withColumnRenamed("weight_kg", "insurer_no")
    got = {r["doc_key"]: (r["line_no"], r["versions"]) for r in ingest.current_versions(claims).collect()}
    assert got == {"K1": (1, 2), "K2": (4, 2), "K3": (2, 2)}


def test_stream_versions_without_times_or_places(spark):
    d = dt.datetime(2024, 5, 1)
    # Invented rows: null arrival times, files and lines come before all others.
    data = [("K1", None, None, None, "1", "9"), ("K1", "a.csv", 1, None, "2", None), ("K2", None, 7, d, None, "8"),
            ("K2", None, None, d, "3", "8"), ("K3", None, None, None, None, None), (None, "a.csv", 2, d, "4", "7"), (" ", "a.csv", 3, d, "5", "7")]
    rows = spark.createDataFrame(data, "doc_id string, source_file string, line_no bigint, received_at timestamp, claim_amount string, insurer_no string")
    assert _as_set(ingest.current_versions(rows)) == {
        ("K1", "a.csv", 1, None, "2", None, 2), ("K2", None, 7, d, None, "8", 2), ("K3", None, None, None, None, None, 1)}


def test_stream_versions_shuffle_each_column_once(spark):
    claims = _rows(spark).withColumnRenamed("height_cm", "claim_amount").withColumnRenamed("weight_kg", "insurer_no")
    (columns,) = shuffled_columns(ingest.current_versions(claims))
    assert len(columns) == 3, columns  # the id, its current version, and the number of versions
