"""Typed value elements and their omission rules, on values built here."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from kenshin.plans import mapping


def test_typed_value_render_elements_parse(spark, odd):
    rows = mapping.typed_value_render(spark, odd).collect()
    assert rows
    for r in rows:
        for c in ["patient_id", "insurer_id", "claim_type", "total_points", "claim_amount"]:
            if r[c]:
                ET.fromstring(r[c])
