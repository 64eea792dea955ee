"""Value flags, the per-person merge and official names, checked by counting."""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow.parquet as pq

from kenshin.plans import measurements, naming

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
FOLD = str.maketrans("０１２３４５６７８９", "0123456789")


def _distinct(path):
    seen, out = set(), []
    for r in pq.read_table(path).to_pylist():
        k = (r["source_file"], r["line_no"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def test_value_flags_cover_every_item(spark, odd):
    rows = _distinct(f"{odd}/checkup_results.parquet")
    got = measurements.value_range_flags(spark, odd).collect()
    assert len(got) == len(rows) * len(measurements.ITEMS)
    limits = {c: mx for c, _, _, mx, _, _ in measurements.ITEMS}
    for r in got:
        assert r["flag"] in {"not_performed", "unmeasurable", "invalid", "high", "low", "normal"}
        if r["value"] is not None:
            assert 0 <= r["value"] <= limits[r["item"]]
        if r["clamped"]:
            assert r["flag"] in {"high", "low"}


def test_patient_merge_counts(spark, odd):
    rows = _distinct(f"{odd}/checkup_results.parquet")
    cols = [c for c, *_ in measurements.ITEMS]
    people, obs = defaultdict(int), defaultdict(int)
    for r in rows:
        key = (r["patient_mrn"] or "").strip(WS).translate(FOLD)
        if key:
            people[key] += 1
            obs[key] += sum(1 for c in cols if r[c] is not None and r[c].strip(WS))
    got = {r["patient_mrn"]: (r["checkups"], len(r["observations"]))
           for r in measurements.patient_record_merge(spark, odd).collect()}
    assert got == {k: (people[k], obs[k]) for k in people}


def test_official_names(spark, sf01):
    got = naming.official_file_naming(spark, sf01, run_date="20250401").collect()
    names = [r["file_name"] for r in got]
    assert len(names) == len(set(names))
    by_inst = defaultdict(list)
    for r in got:
        m = re.fullmatch(r"c(\d{10})20250401(\d{8})\.xml", r["file_name"])
        assert m, r["file_name"]
        assert re.fullmatch(r"\d{10}_\d{1,8}_20250401_0_1", r["folder_name"])
        assert r["entry_path"] == f"{r['folder_name']}/CLAIMS/{r['file_name']}"
        by_inst[m.group(1)].append(int(m.group(2)))
    for serials in by_inst.values():
        assert sorted(serials) == list(range(1, len(serials) + 1))
