"""Claim jobs against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql, rows_of_spark, rows_of_sql, shuffled_columns
from kenshin.operators.validity import checkup_claim_status, guidance_claim_status
from kenshin.plans import claims


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_checkup_claim_status(spark, request, which):
    d = request.getfixturevalue(which)
    df = claims.checkup_claim_frame(spark, d).drop("xml")
    assert_matches_sql(df, d, claims.CHECKUP_CLAIM_STATUS_SQL)


def test_distinct_patient_estimate(spark, sf01):
    got = dict(rows_of_spark(claims.approx_distinct_patients_per_insurer(spark, sf01)))
    exact = dict(rows_of_sql(sf01, """
        SELECT regexp_replace(insurer_no, '^\\s+|\\s+$', '', 'g') AS insurer_no,
               count(DISTINCT nullif(translate(trim(patient_mrn), '０１２３４５６７８９', '0123456789'), ''))
        FROM checkup_claims GROUP BY 1"""))
    close = [k for k, v in exact.items() if (v < 100 and got.get(k) == v) or
             (v >= 100 and abs(got.get(k, 0) - v) <= 0.05 * v)]
    assert len(close) >= 0.95 * len(exact)


@pytest.mark.parametrize("with_cells", [False, True])
def test_reasons_of_odd_rows(spark, with_cells):
    # Invented claims: missing, blank, repeated and unsafe ids, and missing cells.
    rows = [("A", "100", None), ("B", "100", "duplicate"), ("B", "x", "duplicate"), ("", "100", "duplicate"), ("", "100", "duplicate"),
            ("a/b", "100", "bad_id"), (None, "100", None), (None, "100", None), ("C", None, "bad_amount"), ("D", "", "bad_amount")]
    feed = spark.createDataFrame(rows, "doc_key string, cost string, want string").selectExpr(
        "doc_key", "want", "cost AS total_cost", "'5' AS copayment_amount", "'95' AS claim_amount", "'' AS total_points", "'06139991' AS insurer_no",
        "'1234567890' AS checkup_org_code", "'1' AS claim_type_code", "'' AS commission_type_code", "'1' AS copayment_type_code",
        "'1234567890' AS guidance_org_code", "'1' AS guidance_level_code", "'1' AS timing_code", "'' AS points_completed", "'10' AS points_intended")
    for status in (checkup_claim_status, guidance_claim_status):
        got = status(feed, with_cells=with_cells).select("doc_key", "want", "reason", "status").collect()
        assert len(got) == len(rows)
        assert not [r for r in got if r.reason != r.want or r.status != ("invalid" if r.want else "valid")]


@pytest.mark.parametrize("frame", [claims.checkup_claim_frame, claims.guidance_claim_frame])
def test_looking_up_repeated_ids_shuffles_no_amount_cells(spark, sf001, frame):
    moved = shuffled_columns(frame(spark, sf001, with_xml=False).select("source_file", "line_no", "file_name", "status"))
    assert len([columns for columns in moved if "total_cost" in columns]) == 1, moved  # removing copies
