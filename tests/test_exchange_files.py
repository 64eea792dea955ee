"""Exchange files with several record types; all files are made up for these tests."""

from __future__ import annotations

import random

from kenshin.plans.exchange_files import import_exchange_files

GOOD = ["1,a.csv", "2,height,,weight,note", '5,7, P1　,170,x,60,"say ""no"", twice"', "5,8,,　,,61", "9,2"]
WANT = {("a.csv", 7, "P1", "height", "170"), ("a.csv", 7, "P1", "weight", "60"), ("a.csv", 7, "P1", "note", 'say "no", twice'),
        ("a.csv", 8, "", "weight", "61")}


def read(spark, folder, files: dict[str, list[str]]):
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_bytes("".join(line + "\r\n" for line in lines).encode())
    report = str(folder) + "-report"
    rows = [tuple(r) for r in import_exchange_files(spark, str(folder), report).collect()]
    return rows, {r["path"].rpartition("/")[2]: r["status"] for r in spark.read.parquet(report).collect()}


def test_files_that_do_not_add_up_are_refused(spark, tmp_path):
    files = {"good": GOOD, "few": GOOD[:-1] + ["9,3"], "uncounted": GOOD[:-1], "unreadable": GOOD[:-1] + ["9,two"], "unclear": GOOD + ["9,3"],
             "itemless": [GOOD[0], *GOOD[2:]], "nameless": GOOD[1:], "open": GOOD[:2] + ['5,7,P1,"170', '",x,60,', "9,1"], "empty": []}
    rows, status = read(spark, tmp_path / "in", files)
    assert len(rows) == len(WANT) and set(rows) == WANT
    assert status == {"good": "ok", "few": "wrong_count", "uncounted": "no_count", "unreadable": "no_count", "unclear": "no_count",
                      "itemless": "no_items", "nameless": "no_name", "open": "broken_line"}


def test_order_of_items_and_persons_does_not_matter(spark, tmp_path):
    rng = random.Random(1)
    items = [f"item{i}" for i in range(9)]
    values = {(n, i): rng.choice(["", "1", "x,y", 'a"b', "c\nd"]) for n in range(30) for i in items}

    def file(items: list[str], persons: list[int]) -> list[str]:
        cell = lambda v: '"' + v.replace('"', '""') + '"'
        return ["1,f", ",".join(["2", *items]), "9,30", *[",".join(["5", str(n), "P", *[cell(values[n, i]) for i in items]]) for n in persons]]

    want = {("f", n, "P", i, v) for (n, i), v in values.items() if v}
    for turn in range(2):
        rows, _ = read(spark, tmp_path / f"in{turn}", {"f": file(rng.sample(items, 9), rng.sample(range(30), 30))})
        assert len(rows) == len(want) and set(rows) == want
