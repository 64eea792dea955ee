"""Delivered-file jobs on small files built here, with the dirt real feeds carry."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kenshin.plans import exports, feeds
from kenshin.sources import feed_files

T0 = dt.datetime(2025, 1, 1, 9, 0, 0)
HEADER = "doc_id,patient_mrn,checkup_org_code,claim_amount"

# Invented files; names, ids and amounts are made up for the test.
FILES = [
    # 0: UTF-8 with BOM declared as Shift_JIS, CRLF, a quoted cell with a comma,
    #    a doubled quote, a comment line, an empty line and a short row.
    (0, "recv/a/cs/cs_1.csv", "checkup_settlement", "shift_jis", ",", True, None,
     ("﻿" + HEADER + "\r\n"
      "C1,001,1234567890,100\r\n"
      "# note\r\n"
      "\r\n"
      '"C2","0,02","12345""67890",200\r\n'
      "C3,003\r\n").encode("utf-8")),
    # 1: Shift_JIS text with a tab delimiter and upper-case, padded header names.
    (1, "recv/b/hc/hc_1.csv", "health_checkup_full", "shift_jis", "\t", True, None,
     "DOC_ID\t patient_mrn\tpatient_family_name\nK1\t010\t山田\nK2\t011\t佐藤\n".encode("shift_jis")),
    # 2: bytes that are not UTF-8.
    (2, "recv/a/cs/cs_2.csv", "checkup_settlement", "utf-8", ",", True, None, b"doc_id\n\xff\xfe\n"),
    # 3: headerless with supplied names, a quoted "#" first cell kept as a comment.
    (3, "recv/c/gs/gs_1.csv", "guidance_settlement", "utf-8", ",", False, ["doc_id", "claim_amount"],
     b'S1,10\n"#S2",20\nS3,30\n'),
    # 4: header lacking doc_id.
    (4, "recv/c/hg/hg_1.CSV", "unknown_profile", "utf-8", ",", True, None, b"id,patient_mrn\n1,2\n"),
]


@pytest.fixture(scope="module")
def feed_dir():
    d = Path(tempfile.mkdtemp(prefix="feeds-"))
    cols = list(zip(*FILES))
    table = pa.table({
        "file_id": pa.array(cols[0], pa.int64()),
        "file_path": pa.array(cols[1]),
        "profile": pa.array(cols[2]),
        "declared_encoding": pa.array(cols[3]),
        "delimiter": pa.array(cols[4]),
        "has_header": pa.array(cols[5]),
        "column_names": pa.array(cols[6], pa.list_(pa.string())),
        "received_at": pa.array([T0] * len(FILES), pa.timestamp("us")),
        "content": pa.array(cols[7], pa.binary()),
    })
    pq.write_table(table, d / "feed_files.parquet")
    return str(d)


def test_load_report(spark, feed_dir):
    got = {r["file_id"]: tuple(r)[1:] for r in feeds.feed_file_load_report(spark, feed_dir).collect()}
    assert got == {
        0: ("ok", 2, 2, 1),
        1: ("ok", 2, 0, 0),
        2: ("bad_bytes", None, None, None),
        3: ("ok", 2, 1, 0),
        4: ("missing_required", None, None, None),
    }


def test_headers_and_required(spark, feed_dir):
    cols = {r["file_id"]: r["columns"] for r in feeds.header_normalization(spark, feed_dir).collect()}
    assert cols[1] == ["doc_id", "patient_mrn", "patient_family_name"]
    assert 2 not in cols and 3 not in cols
    req = {r["file_id"]: (r["missing"], r["rejected"]) for r in feeds.required_columns_check(spark, feed_dir).collect()}
    assert req[0] == ([], False) and req[3] == ([], False)
    assert req[4] == (["doc_id"], True)
    assert 2 not in req


def test_ingest_cells(spark, feed_dir):
    rows = feeds.feed_file_ingest(spark, feed_dir).orderBy("file_id", "line_no").collect()
    recs = [(r["file_id"], r["line_no"], r["feed"], dict(r["record"])) for r in rows]
    assert recs[0] == (0, 1, "checkup_claims", {"doc_id": "C1", "patient_mrn": "001",
                                                 "checkup_org_code": "1234567890", "claim_amount": "100"})
    assert recs[1][3]["patient_mrn"] == "0,02" and recs[1][3]["checkup_org_code"] == '12345"67890'
    assert [r[3]["patient_family_name"] for r in recs if r[0] == 1] == ["山田", "佐藤"]
    assert [r[3]["doc_id"] for r in recs if r[0] == 3] == ["S1", "S3"]


def test_json_snapshot(spark, feed_dir, tmp_path):
    out = feeds.json_record_snapshot(spark, feed_dir, out_root=str(tmp_path))
    got = {r["file_id"]: (r["json_name"], r["records"]) for r in out.collect()}
    assert got == {0: ("cs_1.json", 2), 1: ("hc_1.json", 2), 3: ("gs_1.json", 2)}
    text = (tmp_path / "recv/b/hc/hc_1.json").read_text(encoding="utf-8")
    assert "山田" in text
    assert json.loads(text)[0]["DOC_ID"] == "K1"


def test_sample_first_files(spark, feed_dir, tmp_path):
    got = {r["file_id"]: tuple(r)[1:] for r in exports.sample_first_files(spark, feed_dir, out_root=str(tmp_path)).collect()}
    # Folder recv/a/cs: cs_1.csv sorts first; recv/c/hg holds only a .CSV name.
    assert set(got) == {0, 1, 3}
    assert got[1] == ("recv/b/hc", True, 2)
    assert (tmp_path / "recv/b/hc/hc_1.xml").exists()


def test_safe_tags():
    assert exports.safe_tags(["doc id", "1st", "_x", "a-b.c", "doc id"]) == ["doc_id", "_1st", "_x", "a-b.c", "doc_id_1"]


def test_unreadable_delimiter_stops_no_file(spark, feed_dir):
    """A delimiter of two characters, made up for this test, gives a file without a header."""
    files = spark.read.parquet(f"{feed_dir}/feed_files.parquet")
    odd = files.filter("file_id = 0").selectExpr("* except (file_id, delimiter)", "9L as file_id", "'||' as delimiter")
    got = {r.file_id: (r.header, r.rows) for r in feed_files.file_report(files.unionByName(odd)).collect()}
    assert got[9] == (None, 0) and got[0][1] == 2
    assert {r.file_id for r in feed_files.file_records(files.unionByName(odd)).collect()} == {0, 1, 3, 4}


def test_csv_text_records(spark, feed_dir):
    got = {(r.file_id, r.line_no): dict(zip(r.header, r.cells)) for r in feeds.csv_text_records(spark, feed_dir).collect() if r.header}
    assert got[1, 2] == {"DOC_ID": "K2", "patient_mrn": "011", "patient_family_name": "佐藤"}
    assert got[3, 2] == {"doc_id": "S3", "claim_amount": "30"}


def test_records_come_in_bounded_pieces():
    text = "a,b\n" + "1,2\n" * (2 * feed_files.PIECE_ROWS + 1)
    _, records = feed_files.open_records({"content": text.encode(), "declared_encoding": "utf-8", "delimiter": ",", "has_header": True, "column_names": None})
    schema = pa.schema([("file_id", pa.int64()), ("line_no", pa.int64()), ("cells", pa.list_(pa.string()))])
    sizes = [b.num_rows for b in feed_files.in_pieces(((1, n, r) for n, r in enumerate(records)), schema)]
    assert sizes == [feed_files.PIECE_ROWS] * 2 + [1] and records.rows == sum(sizes)
