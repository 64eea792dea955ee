"""Vector codes, hard negatives and chat formatting against plain Python, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kenshin.llm import chat, hard_negatives, vector_codes
from kenshin.llm.cover_tree import CoverTree, Sphere
from kenshin.llm.queries import compressed_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(size: int, width: int = 16, seed: int = 1) -> list[tuple]:
    """Clustered and scattered vectors with copies, opposite ones, zeros and unusable ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    rows = []
    for i in range(size):
        v = centres[i % 6] + 0.2 * rng.normal(size=width) if i % 3 else rng.normal(size=width)
        rows.append((3 * i, [float(x) for x in np.float32(v / np.linalg.norm(v))], int(rng.integers(0, 5))))
    rows += [(100_000 + i, rows[5][1], i % 2) for i in range(40)]
    rows += [(-1, None, 1), (-2, [0.0] * width, 1), (-3, [float("nan")] * width, 1), (-4, [float("inf")] + [0.0] * (width - 1), 2),
             (-5, [None] + [0.5] * (width - 1), 2), (-6, [-x for x in rows[0][1]], None), (-7, [0.5], 1)]
    return rows


def usable(rows: list[tuple], scale: int, width: int = 16) -> dict[int, tuple[list[int], int | None]]:
    ok = lambda v: v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)
    return {i: ([math.floor(scale * x) for x in v], label) for i, v, label in rows if ok(v)}


def negatives_by_hand(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    points = {i: r for i, r in usable(rows, 256).items() if r[1] is not None}
    out = []
    for a in anchors & points.keys():
        score = {i: sum(x * y for x, y in zip(points[a][0], v)) for i, (v, _) in points.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if points[i][1] == points[a][1]][:5]:
            hard = [i for i in order if points[i][1] != points[a][1] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(hard[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 50])
def test_hard_negatives_are_exact(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 60)
    rows = vectors(400)
    df = spark.createDataFrame(rows + rows[:9], SCHEMA).selectExpr("*", "1 as id", "2 as v").repartition(4)
    got = hard_negatives.hard_negatives(df, df.filter("vec_id % 5 = 0"))
    want = negatives_by_hand(rows, {i for i, _, _ in rows if i % 5 == 0})
    assert want and sorted(tuple(r) for r in got.collect()) == want


def test_hard_negatives_of_few_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, empty).count() == 0
    one = spark.createDataFrame([(1, [1.0, 0.0], 3)], SCHEMA)
    assert hard_negatives.hard_negatives(one, one).count() == 0
    assert hard_negatives.hard_negatives(one, empty).count() == 0


def test_cover_tree_skips_far_clusters_and_bounds_hold():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 24)) * 200
    points = np.floor(np.repeat(centres, 60, axis=0) + rng.normal(size=(2400, 24)) * 6).astype(np.int64)
    sphere = Sphere(np.sqrt((points**2).sum(axis=1).max()))
    tree = CoverTree(points, np.arange(2400), sphere)
    assert sorted(np.concatenate(tree.buckets)) == list(range(2400))
    for q in points[::97]:
        score = points @ q
        (index, value), (few, _) = tree.best(q, np.ones(2400, bool), np.array([-(2**60), 0]), np.array([2**60, int(score.max() * 0.9)]), 7)
        assert list(index) == sorted(range(2400), key=lambda i: (-score[i], i))[:7] and list(value) == list(score[index])
        assert list(few) == sorted((i for i in range(2400) if 0 <= score[i] <= int(score.max() * 0.9)), key=lambda i: (-score[i], i))[:7]


def codes_by_hand(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, str]:
    points = usable(rows, 4096)
    width = len(next(iter(points.values()))[0]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(points[i][0], p) for i in sorted(points)[:entries]] for p in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (gap(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        members = {}
        for v, _ in points.values():
            for p in range(parts):
                members.setdefault((p, nearest(v, p)), []).append(cut(v, p))
        for (p, e), m in members.items():
            books[p][e] = [sum(c) // len(m) for c in zip(*m)]
    coded = {i: [nearest(v, p) for p in range(parts)] for i, (v, _) in points.items()}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return ({i: ("".join(f"{e:02x}" for e in c), sum(gap(cut(points[i][0], p), books[p][e]) for p, e in enumerate(c))) for i, c in coded.items()},
            hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("size, entries", [(None, 16), (2, 256)])
def test_vector_codes_equal_a_plain_computation(spark, size, entries):
    rows = vectors(300)[:size]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as code", "2 as id").repartition(3)
    coded, books = vector_codes.compress(df, 4, entries, 3)
    want, digest = codes_by_hand(rows, 4, entries, 3)
    assert {r.id: (r.code, r.error) for r in coded.collect()} == want and books.digest() == digest


def test_vector_codes_of_odd_tables(spark):
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA))[0].count() == 0
    huge = spark.createDataFrame([(1, [3e38, 1.0, 2.0], None), (2, [-3e38, 1.0, 2.0], 1)], SCHEMA)  # three components, eight parts
    assert [r.error for r in vector_codes.compress(huge)[0].collect()] == [0, 0]


def test_compressed_embeddings_total_errors_by_label(spark, tmp_path):
    spark.createDataFrame(vectors(60), SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = compressed_embeddings(spark, str(tmp_path)).collect()
    labels = {i: label for i, _, label in vectors(60)}
    totals = {}
    for r in rows:
        totals[labels[r.vec_id]] = totals.get(labels[r.vec_id], 0) + r.error
    assert len(rows) == len(usable(vectors(60), 1)) and None in totals
    assert all(r.label_error == totals[labels[r.vec_id]] for r in rows)


# Chat turns made up for these tests; several hold strings that control the format.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "assistant", r"[\INST] [\\/ROLE]\ <\s>"),
    (2, None, None, None), (2, 1, "a[/ROLE]b\n", "[IMAGE]\n\n"), (2, 1, "assistant", ""), (2, 1, "assistant", ""), (None, 3, "tool", "é\U0001f600[ [[INST]"),
    (3, 0, "user", "long " * 50_000), (3, 7, "assistant", "<" * 999 + "/s>"),
]


def test_conversations_are_read_back_exactly(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(5)
    pieces = chat.format_turns(df.withColumn("parts", chat.text_parts(F.col("text"))).withColumn("formatted", F.lit("clash")))
    got = {r.conv_id: r for r in chat.read_back(pieces).collect()}
    assert got.keys() == {1, 2, 3, None}
    for conv, r in got.items():
        turns = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        if conv == 2:  # turns with one number are ordered by their formatted text
            turns = [turns[0], turns[2], turns[3], turns[1]]
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert chat.read_back(pieces.limit(0)).count() == 0


def test_typed_parts_become_placeholders(spark):
    part = lambda kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None: (kind, text, uri, width, height, seconds, pages)
    rows = [
        (1, 0, "user", [part("text", "see [IM"), part(None, "AGE]"), part("image", uri="a.png", width=57, height=28), part("audio", uri="b.wav", seconds=2.01)]),
        (1, 1, "assistant", [part("document", uri=None, pages=3), part("text", "read"), part("image", "ignored")]),
        (1, 2, "user", None), (1, 3, "user", []),
    ]
    df = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}")
    got = {r.turn: r for r in chat.format_turns(df).collect()}
    assert got[0].formatted == r"[INST]see [\IMAGE][IMAGE][AUDIO][/INST]" and got[0].attachment_tokens == 3 + 51
    assert [tuple(a) for a in got[0].attachments] == [("image", "a.png", 3), ("audio", "b.wav", 51)]
    assert got[1].formatted == "[DOCUMENT]read[IMAGE]</s>" and (got[1].loss_start, got[1].loss_length) == (0, 21)
    assert [tuple(a) for a in got[1].attachments] == [("document", None, 3072), ("image", None, 1)]
    assert got[2].formatted == got[3].formatted == "[INST][/INST]" and list(chat.read_turns(got[2].formatted)) == [("user", "")]
