"""Settlement totals against reference SQL, and their summary documents."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from kenshin.plans import settlements


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_totals_and_summaries(spark, request, tmp_path, which):
    d = request.getfixturevalue(which)
    totals = settlements.settlement_summary_totals(spark, d, str(tmp_path))
    assert_matches_sql(totals, d, settlements.SETTLEMENT_SUMMARY_TOTALS_SQL)
    fitting = totals.filter("fits").collect()
    files = [p for p in Path(tmp_path).rglob("*.xml")]
    assert len(files) == len(fitting)
    for r in fitting[:20]:
        root = ET.parse(tmp_path / r.submission_id / f"summary-{r.service}.xml").getroot()
        found = {e.tag.rpartition("}")[2]: e for e in root}
        assert found["serviceEventType"].get("code") == r.service
        assert found["totalSubjectCount"].get("value") == str(r.subject_count)
        for name, value in (("Cost", r.cost_total), ("Payment", r.payment_total), ("Claim", r.claim_total)):
            assert (found[f"total{name}Amount"].get("value"), found[f"total{name}Amount"].get("currency")) == (str(value), "JPY")


def test_totals_too_large_for_a_summary_are_given_in_full(spark, sf01, tmp_path, monkeypatch):
    monkeypatch.setattr(settlements, "MAX_TOTAL", 10_000)
    totals = settlements.settlement_summary_totals(spark, sf01, str(tmp_path))
    large = totals.filter(F.greatest("cost_total", "payment_total", "claim_total") > 10_000)
    assert large.count() and not large.filter("fits").count()
    assert len(list(Path(tmp_path).rglob("*.xml"))) == totals.filter("fits").count()
