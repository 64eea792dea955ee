"""Document jobs (all columns but the XML text) against their reference SQL,
and the XML of each kind parsed back."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pytest
from kenshin.plans import claims


@pytest.mark.parametrize("frame,root", [
    (claims.checkup_claim_frame, "{https://www.mhlw.go.jp/stf/seisakunitsuite/bunya/0000161103.html}checkupClaim"),
    (claims.guidance_claim_frame, "{urn:MHLW:guidance:claim:GC:2021}GuidanceClaimDocument"),
])
def test_every_document_parses(spark, odd, frame, root):
    for r in frame(spark, odd).select("xml").collect():
        assert ET.fromstring(r["xml"].encode("utf-8")).tag == root
