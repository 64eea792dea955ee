"""Rows that were once lost or stopped a job; all inputs are made up for these tests."""

from __future__ import annotations
from kenshin.streaming.ingest import current_table, start_ingest


def test_rows_that_land_late_are_kept(spark, tmp_path):
    columns = "doc_id string, source_file string, line_no long, received_at timestamp_ntz, claim_amount string, insurer_no string"
    for day in ("2024-06-01", "2024-06-05", "2024-05-01"):
        df = spark.createDataFrame([(f"C{day}", f"recv/{day}.csv", 1, None, "5", "06139991")], columns)
        df = df.selectExpr("doc_id", "source_file", "line_no", f"timestamp '{day}' as received_at", "claim_amount", "insurer_no")
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        start_ingest(spark, str(tmp_path / "in"), str(tmp_path / "changes"), str(tmp_path / "state"), df.schema).awaitTermination()
    assert {r.doc_key for r in current_table(spark, str(tmp_path / "changes")).collect()} == {"C2024-06-01", "C2024-06-05", "C2024-05-01"}
