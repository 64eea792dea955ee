"""Corpus operators against brute force on small tables made up for these tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kenshin.llm import (
    language, near_duplicates, nearest, packing, pieces, pitman_yor, quality, repeated_bytes, repeated_passages, segments, sharding,
)
from kenshin.llm.components import components
from kenshin.llm.suffixes import CoverRanks, repeated, sort_suffixes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts() -> list[str | None]:
    """Prose of random syllables with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ba", "ko", "ri", "ne", "tu", "ßa", "é"]) for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(120))
    out: list[str | None] = [None, "", " \n\t ", "Eins", "eins", "x" * 3000, "ab " * 700, "a  b▁c ́ \U0001f600\x0b| end "]
    for i in range(40):
        own = [word() for _ in range(rng.randint(3, 300))]
        out.append(" ".join(own[:50]) + ("\n" + passage + " " if i % 5 == 0 else " ") + " ".join(own[50:]))
        if i % 4 == 0:
            own[len(own) // 2] = "CHANGED"
            out += [" ".join(own), " ".join(own).upper()]
    return out + out[8:14]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i + 1, t, "en" if i % 3 else None, "web", 0) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_are_the_components_of_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = words((t or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    parent = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and parent[a] < parent[b]:
                    parent[b], changed = parent[a], True
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(s), parent[i], parent[i] == i) for i, s in sets.items()}


def test_blocks_of_large_groups_lose_no_link(docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()} == whole


def test_blocks_of_long_texts_are_bounded_by_bytes(spark, docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 4000)
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()} == whole
    members = spark.range(400).selectExpr("id as doc_id", "0 as group", "100L as held")
    blocks = near_duplicates._in_blocks(members, "group").groupBy("block").sum("held").collect()
    assert len(blocks) == 55 and max(r["sum(held)"] for r in blocks) < 3 * 4000


def test_comparing_texts_holds_little_more_than_their_sets():
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(400)) for _ in range(2000)]
    table = pa.table({"doc_id": np.arange(2000), "odd": [rng.randbytes(64) for _ in texts], "text": texts})
    tracemalloc.start()
    try:
        near_duplicates._confirmed_links(table)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 8 * sum(map(len, texts))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 100), (5, 5)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {i: 0 for i in range(61)} | {90: 90, 100: 90}


def test_repeated_bytes(docs, texts):
    length = 100
    seen = Counter(t.encode()[i : i + length] for t in texts.values() if t for i in range(len(t.encode()) - length + 1))
    for r in repeated_bytes.remove_repeated_bytes(docs, length + 60).collect():
        assert len(r.kept) == r.n_bytes - r.n_removed
    monkey = repeated_bytes.GRAM
    try:
        repeated_bytes.GRAM = 40
        got = {r.doc_id: bytes(r.kept) for r in repeated_bytes.remove_repeated_bytes(docs, length).collect()}
    finally:
        repeated_bytes.GRAM = monkey
    for i, t in texts.items():
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            if seen[data[k : k + length]] > 1:
                gone[k : k + length] = True
        assert got[i] == np.frombuffer(data, np.uint8)[~gone].tobytes()


@pytest.mark.parametrize("remove, module, size", [
    (repeated_bytes.remove_repeated_bytes, repeated_bytes, "GROUP_SEGMENTS"),
    (repeated_passages.remove_repeated_passages, repeated_passages, "SHARD_SEGMENTS")])
def test_frequent_anchors_change_no_result(docs, monkeypatch, remove, module, size):
    whole = {tuple(r) for r in remove(docs).collect()}
    monkeypatch.setattr(module, size, 1)
    assert {tuple(r) for r in remove(docs).collect()} == whole


def test_a_passage_in_every_document_makes_no_large_group(spark):
    rng = random.Random(8)
    some = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    passage = some(20)
    table = spark.createDataFrame([(i, f"{some(15)} {passage} {some(15)}") for i in range(600)], "doc_id long, text string").repartition(4)

    def places(group: pa.Table) -> pa.Table:
        return pa.table({"doc_id": [-sum(map(len, group.column("doc_ids").to_pylist()))], "spans": pa.array([[]], pa.list_(pa.int64()))})

    found = segments.search_repeats(table, repeated_passages._units, 13, 5, lambda _, words: words, 8, 20, places, False).collect()
    assert max(-r.doc_id for r in found) < 60
    assert len({r.doc_id for r in found if r.doc_id > 0}) == 599


def test_suffixes_are_sorted_and_repeats_found():
    rng = np.random.default_rng(1)
    text = np.concatenate([rng.integers(97, 99, 700), np.full(300, 97), rng.integers(97, 99, 200)]).astype(np.uint8)
    text = np.concatenate([text, text[100:600]])
    at = np.arange(len(text) - 150)
    raw = text.tobytes()
    order = sort_suffixes(CoverRanks(text, 2000), at)
    assert [raw[i:] for i in order] == sorted(raw[i:] for i in at)
    count = Counter(raw[i : i + 150] for i in at)
    assert repeated(text, at, 150).tolist() == [count[raw[i : i + 150]] > 1 for i in at]


def test_repeated_passages(docs, texts):
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        w = words(texts[i])
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for r in repeated_passages.remove_repeated_passages(docs).collect():
        w = words(texts[r.doc_id])
        gone = np.zeros(len(w), bool)
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < r.doc_id:
                gone[k : k + 13] = True
        assert (r.n_words, r.n_removed) == (len(w), gone.sum())
        assert words(r.text) == [x for x, g in zip(w, gone) if not g]
        assert gone.any() or r.text == texts[r.doc_id]


def test_pieces_equal_the_library(docs, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in pieces.encode(docs, path).collect():
        ids = model.encode(texts[r.doc_id] or "")
        assert r.ids == ids and r.decoded == model.decode(ids)


def test_packing(docs, texts):
    from tokenizers import Tokenizer

    path, size = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 256
    rows = packing.pack(docs, path, size).collect()
    found, at = defaultdict(bytes), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start * 4 == len(found[r.doc_id])
        found[r.doc_id] += r.ids
        at[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(path)
    assert found == {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for i, t in texts.items()}
    for places in at.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [o for o, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= size
    assert len(at) <= -(-sum(r.length for r in rows) // size) + 1


def test_token_ids_do_not_depend_on_the_word_table(monkeypatch):
    table = packing.IdTable(open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read())
    monkeypatch.setattr(packing, "TABLE_SIZE", 40)  # filled many times
    # Made up for the test: marks that join punctuation, contractions, control strings, white space of all kinds.
    texts = ["It's. IT'S, x's... <|endoftext|>. <|EndOfText|>!", "été. a\u0958. \u0130. \u0131, e\u0301.", "\n\n a\tb\r\nc\u3000d\u00a0e ", "", None,
             "a1. 1a, _x_. x_% \ufb01. \u00aa.", "\u4e2d\u6587\uff0c\u6d4b. a\x00b\x1cc\x85d."]
    texts += [" ".join(f"word{chr(97 + i % 26)}{chr(97 + j)}." for j in range(15)) for i in range(30)]
    want = [np.array(table.tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert table.ids(pa.array(texts)) == want
    assert [table.ids(pa.array([t], pa.string()))[0] for t in texts] == want


def test_frequent_words_stay_known_when_the_word_table_is_full(monkeypatch):
    table = packing.IdTable(open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read())
    monkeypatch.setattr(packing, "TABLE_SIZE", 8)
    tokenised, tokenise = [], table._tokenise
    monkeypatch.setattr(table, "_tokenise", lambda words: (tokenised.extend(words), tokenise(words)))
    for i in range(20):
        table.ids(pa.array([f"été once{i}"]))
    assert tokenised.count("été") == 1 and len(tokenised) == 21


def test_bin_completion_beats_best_fit():
    counts = np.zeros(11, np.int64)
    counts[[6, 5, 3, 2]] = [2, 2, 2, 4]  # best fit opens four sequences of ten, three are full
    assert sum(x * k * p.times for p in packing.bin_completion(counts, 10) for x, k in p.items) == 36
    assert sum(p.times for p in packing.bin_completion(counts, 10)) == 4
    tight = np.zeros(101, np.int64)
    tight[[51, 27, 26, 23, 25]] = [2, 2, 2, 2, 0]
    assert sum(p.times for p in packing.bin_completion(tight, 100)) <= sum(p.times for p in packing.best_fit(tight, 100))


def test_sharding_keeps_rows_and_sizes(docs, texts):
    rows = sharding.shuffle_into_shards(docs, 7).collect()
    by = defaultdict(list)
    for r in rows:
        by[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(sorted(s) == list(range(len(s))) for s in by.values())
    assert max(map(len, by.values())) - min(map(len, by.values())) <= 1


def test_communication_matrix_has_the_wanted_sums():
    counts, sizes = np.array([5, 0, 40, 7]), np.array([18, 17, 17])
    matrix = np.array([sharding.communication_matrix(counts, sizes, seed) for seed in range(400)])
    assert (matrix.sum(axis=2) == counts).all() and (matrix.sum(axis=1) == sizes).all()
    assert np.abs(matrix.mean(axis=0) - counts[:, None] * sizes / 52).max() < 0.4


def test_quality_counts(docs, texts):
    for r in quality.measure(docs).collect():
        t = texts[r.doc_id] or ""
        w = words(t)
        windows = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        repeat = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in t.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeat))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeat) > 50 * len(w))
    judged = quality.judge(quality.measure(docs))
    assert judged.count() == len(texts) and judged.filter("kept and base_failed").count() == 0


def test_language_on_held_out_documents(spark, sf01):
    from pyspark.sql import functions as F

    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    got = language.identify(docs.filter(held), language.fit(docs.filter(~held), sample=50))
    assert got.filter("lang_pred = lang").count() >= 0.98 * got.count()


def test_language_of_odd_texts(docs, empty):
    got = {r.doc_id: r for r in language.identify(docs, language.fit(docs)).collect()}
    assert [got[i].lang_pred for i in (1, 8, 15)] == ["und"] * 3 and got[1].rejected and 0 <= got[22].score <= 1
    assert {r.lang_pred for r in language.identify(docs, language.fit(empty)).collect()} == {"und"}


def test_language_model(docs, texts):
    from pyspark.sql import functions as F

    tokens = {i: [*words((t or "").translate(LOWER)), "\n"] for i, t in texts.items()}
    seen = Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    total = sum(seen.values())
    rows = pitman_yor.score(docs.withColumn("learn", F.crc32(F.col("doc_id").cast("string")) % 7 != 2)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(seen[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(sum(np.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t))
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_chances_after_every_pair_of_words_sum_to_one():
    rng = np.random.default_rng(0)
    pair, word = (x.ravel() for x in np.meshgrid(np.arange(24), np.arange(30), indexing="ij"))
    count = rng.poisson(0.7, len(word))
    count[word == 0] += 200
    count[pair == 5] = 0  # never seen: the shorter context decides
    dish = pair // 6 * 30 + word
    p = pitman_yor.model(count, pair, dish, np.arange(120) // 30, np.full(120, 1 / 30), 1)
    assert np.bincount(pair, p) == pytest.approx(np.ones(24)) and p.min() > 0


def test_language_model_knows_word_order(spark):
    """Words of a cycle made up for the test: its order is likely, its reverse is not."""
    def text(step):
        return " ".join(f"w{step * i % 50}" for i in range(200))
    rows = [(i, text(1), True) for i in range(20)] + [(20, text(1), False), (21, text(-1), None)]
    got = {r.doc_id: r for r in pitman_yor.score(spark.createDataFrame(rows, "doc_id int, text string, learn boolean")).collect()}
    assert got[20].base_score == pytest.approx(got[21].base_score) and got[20].score > -20 and got[21].score < -300


def test_divided_followers_leave_counts_alone(docs, texts, monkeypatch):
    from pyspark.sql import functions as F

    learn = docs.withColumn("learn", F.lit(True))
    whole = {r.doc_id: r for r in pitman_yor.score(learn).collect()}
    monkeypatch.setattr(pitman_yor, "CLASS_TOKENS", 400)
    for r in pitman_yor.score(learn).collect():
        assert (r.n_tokens, r.n_known) == (whole[r.doc_id].n_tokens, whole[r.doc_id].n_known)
        assert r.base_score == pytest.approx(whole[r.doc_id].base_score) and r.score < 0


def test_followers_take_little_memory_per_token():
    rng, n, rows = np.random.default_rng(0), 400_000, []
    for piece in range(8):
        at = np.minimum(rng.zipf(1.3, 3 * n // 8), 30_000) - 1
        doc = np.arange(n // 8) // 200 * 2 + 1
        packed = [pitman_yor._packed(x) for x in (at, np.diff(doc, prepend=0), np.arange(30_000), np.arange(30_000) % 900)]
        rows.append((piece, 0, n // 8, packed[0], packed[1], packed[2], packed[3], *[None] * 4))
    table = pitman_yor._table(rows, pitman_yor.FOLLOWERS)
    tracemalloc.start()
    try:
        got = pitman_yor.followers_model(table).to_pylist()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [r["n"] for r in got] == [250] * 8
    assert peak < 75 * n


def test_nearest(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((600, 16)).round(3)
    x[40:90] = x[40]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [1.0, None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest.nearest(table, table.filter("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = 0
    for i in range(0, 600, 20):
        score = (x @ x[i]).round(9)
        want = [j for j in np.lexsort((np.arange(600), -score)) if j != i][:20]
        assert len(got[i]) == 20 and i not in got[i]
        hits += len(set(want) & set(got[i]))
    assert set(got) == set(range(0, 600, 20)) and hits >= 0.9 * 600


def test_empty_tables(empty, spark):
    from pyspark.sql import functions as F

    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0
    assert repeated_passages.remove_repeated_passages(empty).count() == 0
    assert packing.pack(empty, tokenizer).count() == 0
    assert sharding.shuffle_into_shards(empty, 3).count() == 0
    assert quality.judge(quality.measure(empty)).count() == 0
    assert pitman_yor.score(empty.withColumn("learn", F.lit(True))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest.nearest(vectors, vectors).count() == 0


def test_every_candidate_of_a_small_table_is_found(spark):
    rng = np.random.default_rng(4)
    for size in (22, 25):
        table = spark.createDataFrame([(i, rng.standard_normal(8).tolist()) for i in range(size)], "vec_id long, embedding array<double>")
        assert nearest.nearest(table, table.filter("vec_id = 0"), 20).count() == 20
        assert nearest.nearest(table, table.filter("vec_id = 0"), 40).count() == size - 1


def test_nearest_vectors_are_exact_at_every_size(spark):
    rng = np.random.default_rng(5)
    for size in (300, 6000):
        x = rng.standard_normal((size, 24)) * rng.uniform(0.2, 3, (size, 1))
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        got = {(r.query_id, r.rank): r.vec_id for r in nearest.nearest(table, table.filter("vec_id < 10"), 20).collect()}
        want = {(q, rank): int(i) for q in range(10) for rank, i in enumerate([i for i in np.argsort(-(x @ x[q])) if i != q][:20], 1)}
        assert got == want


def test_symbols_beyond_sixteen_bits_are_no_letters(spark, docs):
    found = spark.createDataFrame([(1, "\U0001f600\U0001f680"), (2, "\U00020000")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify(found, language.fit(docs)).collect()}
    assert got[1] == "und" and got[2] != "und"
