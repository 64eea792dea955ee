"""Scores of documents under a hierarchical Pitman-Yor language model.

Every pair of successive words has a restaurant for the words that follow it.
Its tables are customers in the restaurant of the second word alone, whose
tables are customers in the one restaurant of the whole corpus.  An unseen
context so falls back to a shorter one.

Work is split twice.  Words are split by fingerprint to count them and to seat
the corpus restaurant.  Then tokens are split by the word before them, so that
a word's restaurant and those of all pairs that end in it are sampled in one
place; a frequent word is divided by the word before it, and each part has a
restaurant of its own.  What is shuffled grows with the number of tokens.

Seating is sampled by Gibbs sweeps: the customers of some dishes leave and are
seated again one after another, given all who stayed.  Predictions are averaged
over the last sweeps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kenshin.llm.arrays import mix, slices, text_bytes, words_of
from kenshin.llm.staging import in_small_batches, stored, tidy

#: Tokens that are modelled in one place on average, and tokens of a piece of the corpus.
CLASS_TOKENS, PIECE_TOKENS = 2_500_000, 2_500_000
SWEEPS, AVERAGED, TURNS = 5, 3, 4
STRENGTH = 0.5
#: Steps in which the corpus restaurant's customers, and its chances within a power of ten, are sent.
LEVELS = 200
#: Bits of a word that count it among the different ones before another.
SKETCH_BITS = 16
#: Items that are worked on at once where whole arrays would take much memory.
BLOCK = 1 << 18
#: Follows every text, and stands for the words before its first.
END = np.uint64(0x5DEECE66D1234567)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of every token, and the number of tokens of each text; an end follows each text."""
    words = words_of(*text_bytes(texts), lower=True)
    n = np.diff(words.first)
    token = np.full(len(words.hashes) + len(n), END)
    token[np.arange(len(words.hashes)) + np.repeat(np.arange(len(n)), n)] = words.hashes
    return token, n + 1


def before(token: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The token before each one and the one before that; ``end`` where the text has none."""
    first = np.cumsum(sizes) - sizes
    last = np.roll(token, 1)
    last[first] = end
    second = np.roll(last, 1)
    second[first] = end
    return last, second


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish take; ``opening`` is the weight of a new one.

    One customer after another; from the 50th on in blocks of a tenth of those
    seated, within which the chance of a new table hardly changes.
    """
    order = np.argsort(-customers, kind="stable")
    c, a = customers[order], opening[order]
    t = np.minimum(c, 1).astype(np.float64)
    seated = 1
    while len(c) and seated < c[0]:
        live = int(np.searchsorted(-c, -seated, "left"))  # dishes with more customers than are seated
        step = 1 if seated < 50 else seated // 10
        k = np.minimum(step, c[:live] - seated).astype(np.int64)
        t[:live] += rng.binomial(k, a[:live] / (a[:live] + seated - discount * t[:live]))
        seated += step
    out = np.empty(len(c))
    out[order] = t
    return out


def _discount(counts: np.ndarray) -> float:
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.9))


class Restaurants:
    """Restaurants of one level: dish ``i`` is served in restaurant ``place[i]`` to ``customers[i]``."""

    def __init__(self, place: np.ndarray, customers: np.ndarray):
        self.place, self.size = place, int(place.max(initial=-1)) + 1
        self.customers, self.tables = customers, np.minimum(customers, 1).astype(float)
        self.discount = _discount(customers)

    def opening(self, parent: np.ndarray, dishes: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Weight of a new table for each of ``dishes``, which the ``parent`` level serves with that chance."""
        weight = (STRENGTH + self.discount * np.bincount(self.place, self.tables, self.size))[self.place[dishes]]
        weight *= parent[dishes]
        return weight

    def chances(self, parent: np.ndarray) -> np.ndarray:
        out = self.opening(parent)
        total = STRENGTH + np.bincount(self.place, self.customers, self.size)
        for a in range(0, len(out), BLOCK):  # temporary arrays stay small
            b = slice(a, a + BLOCK)
            out[b] = (self.customers[b] - self.discount * self.tables[b] + out[b]) / total[self.place[b]]
        return out

    def reseat(self, parent: np.ndarray, rng: np.random.Generator) -> None:
        """Seat everyone again, the customers of a quarter of the dishes at a time, given all others."""
        self.tables = np.minimum(self.tables, self.customers)
        unsure = np.flatnonzero(self.customers > 1)  # a single customer has one table
        self.tables[self.customers == 1] = 1
        turn = rng.integers(0, TURNS, len(unsure))
        for i in range(TURNS):
            dishes = unsure[turn == i]
            self.tables[dishes] = 0
            self.tables[dishes] = seat(self.customers[dishes], self.opening(parent, dishes), self.discount, rng)


def model(count: np.ndarray, pair: np.ndarray, dish: np.ndarray, word: np.ndarray, base: np.ndarray, seed: int) -> np.ndarray:
    """Chance of each dish after two words, averaged over the last sweeps.

    Dish ``i`` was seen ``count[i]`` times (0 is allowed) in the restaurant
    ``pair[i]`` of two words; it is dish ``dish[i]`` of the level above, which
    restaurant ``word[dish[i]]`` serves, and the corpus with chance
    ``base[dish[i]]``.
    """
    rng = np.random.default_rng(seed)
    low = Restaurants(pair, count)
    high = Restaurants(word, np.bincount(dish, low.tables, len(word)))
    out = np.zeros(len(count))
    for sweep in range(SWEEPS):
        low.reseat(high.chances(base)[dish], rng)
        high.customers = np.bincount(dish, low.tables, len(word))
        high.reseat(base, rng)
        if sweep >= SWEEPS - AVERAGED:
            out += low.chances(high.chances(base)[dish]) / AVERAGED
    return out


def _packed(x: np.ndarray) -> bytes:
    """Non-negative integers, compressed, behind their number and the bytes that the largest needs.

    All lowest bytes come first, then the next ones, which are often 0.
    """
    x = x.astype(np.min_scalar_type(int(x.max(initial=0))))
    planes = x.view(np.uint8).reshape(len(x), x.itemsize).T
    return np.array([len(x), x.itemsize]).tobytes() + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n, size = np.frombuffer(data, np.int64, 2).tolist()
    planes = np.frombuffer(pa.decompress(data[16:], n * size, "zstd"), np.uint8).reshape(size, n)
    return np.ascontiguousarray(planes.T).view(f"u{size}").reshape(n).astype(np.int64)


def _frequent_first(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values, the most frequent first, and where each item's stands among them: mostly small numbers."""
    values, at, times = np.unique(x, return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")
    return values[order], _places(order)[at]


def _places(order: np.ndarray) -> np.ndarray:
    """Where each item stands in ``order``."""
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return place


def _numbered(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and which of them each item is; ``np.unique`` takes twice the memory."""
    order = np.argsort(x)
    x = x[order]
    new = np.ones(len(x), bool)
    new[1:] = x[1:] != x[:-1]
    x = x[new]
    at = np.empty(len(order), np.int32)
    at[order] = np.cumsum(new, dtype=np.int32) - 1
    return x, at


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _schema(longs: str, binaries: str = "", doubles: str = "") -> pa.Schema:
    kinds = (longs, pa.int64()), (binaries, pa.binary()), (doubles, pa.float64())
    return pa.schema([(name, kind) for names, kind in kinds for name in names.split()])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.binary(): "binary", pa.float64(): "double"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


PIECE = _schema("piece n_tokens n_learnt", "ids learn sizes words tokens")
WORDS = _schema("piece class", "words counts preceded preceding")
ROOT = _schema("piece class known customers", "counts kept", "kept_total")
FOLLOWERS = _schema("piece class n", "tokens doc words levels ids sizes known_tokens base_logs")
SUMS = _schema("piece n", "doc sums ids sizes known_tokens base_logs")
SCORES = _schema("doc_id n_tokens n_known train_tokens", doubles="base_score score")


def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as pieces of the corpus: each has its own list of words, and tokens that point to it."""
    part, made, held = TaskContext.get().partitionId(), 0, []

    def piece() -> pa.RecordBatch:
        ids, learn, token, sizes = (np.concatenate(x) for x in zip(*held))
        words, at = _frequent_first(token)
        learnt = int(sizes[learn].sum())
        row = (part << 32 | made, len(token), learnt, ids.tobytes(), np.packbits(learn).tobytes(),
               sizes.astype(np.uint32).tobytes(), words.tobytes(), _packed(at))
        return _table([row], PIECE).to_batches()[0]

    for b in slices(batches):
        learn = b.column("learn").fill_null(False).to_numpy(zero_copy_only=False)
        held.append((b.column("doc_id").to_numpy(), learn, *tokens(b.column("text"))))
        if sum(len(h[2]) for h in held) >= PIECE_TOKENS:
            yield piece()
            made += 1
            held.clear()
    if held:
        yield piece()


def _piece(row: dict) -> tuple[np.ndarray, ...]:
    """Document ids, which of them are learnt, their sizes, the words in order, and each token's word."""
    ids = np.frombuffer(row["ids"], np.int64)
    learn = np.unpackbits(np.frombuffer(row["learn"], np.uint8), count=len(ids)).astype(bool)
    sizes = np.frombuffer(row["sizes"], np.uint32).astype(np.int64)
    words = np.frombuffer(row["words"], np.uint64)
    order = np.argsort(words)
    return ids, learn, sizes, words[order], _places(order)[_unpacked(row["tokens"])]


def _cuts(words: np.ndarray, classes: int) -> np.ndarray:
    """Where each class's words start in a sorted list: classes are equal ranges of fingerprints."""
    return np.searchsorted(words, np.array([(i << 64) // classes for i in range(classes)], np.uint64)).tolist() + [len(words)]


def root_restaurant(table: pa.Table) -> pa.Table:
    """Count a class of words, and seat each at the corpus restaurant once for every different word before it.

    Those are counted by a sketch: a word's size in it has a bound, however large the corpus is.
    """
    rows = table.to_pylist()
    words, at = np.unique(np.concatenate([np.frombuffer(r["words"], np.uint64) for r in rows]), return_inverse=True)
    counts = np.bincount(at, np.concatenate([_unpacked(r["counts"]) for r in rows]), len(words)).astype(np.int64)
    times = np.concatenate([_unpacked(r["preceded"]) for r in rows])
    pairs = np.unique(np.repeat(at, times) << 32 | np.concatenate([_unpacked(r["preceding"]) for r in rows]))
    free = 1 - np.bincount(pairs >> 32, minlength=len(words)) / (1 << SKETCH_BITS)
    customers = np.round(-np.log(np.maximum(free, 2.0**-SKETCH_BITS)) * (1 << SKETCH_BITS)).astype(np.int64)
    known = int((counts > 0).sum())
    root = Restaurants(np.zeros(len(words), np.int64), customers)
    kept = np.zeros(len(words))
    rng = np.random.default_rng(rows[0]["class"])
    for sweep in range(SWEEPS):  # a class is a random share of all words, so it has the corpus's tables per word
        root.reseat(np.full(len(words), 1 / (known + 1)), rng)
        if sweep >= SWEEPS - AVERAGED:
            kept += (customers - root.discount * root.tables) / AVERAGED
    kept = np.round(kept * LEVELS).astype(np.int64)
    out, start = [], 0
    for i, r in enumerate(rows):
        mine = at[start : start + len(r["words"]) // 8]
        start += len(mine)
        totals = (known, int(customers.sum())) if i == 0 else (0, 0)
        out.append((r["piece"], r["class"], *totals, _packed(counts[mine]), _packed(kept[mine]), float(kept.sum()) / LEVELS if i == 0 else 0.0))
    return _table(out, ROOT)


def _followers(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """Of each token, twice its document's place plus whether it is learnt, and its dish after two words; then those dishes for ``model``.

    A class has millions of tokens, so arrays are narrow and are let go of as soon as they are used.
    """
    n = sum(r["n"] for r in rows)
    doc, base, (last, second, word) = np.empty(n, np.int32), np.empty(n, np.float32), np.empty((3, n), np.int32)
    start = 0
    for r in rows:
        here = slice(start, start + r["n"])
        at = _unpacked(r["tokens"]).reshape(3, -1)
        last[here], second[here], word[here] = _unpacked(r["words"])[at]
        base[here] = (10 ** (_unpacked(r["levels"]) / -LEVELS))[at[2]]
        doc[here] = np.cumsum(_unpacked(r["doc"]))
        start += r["n"]
    dishes, dish = _numbered(last.astype(np.int64) << 32 | word)
    chance = np.empty(len(dishes))
    chance[dish[::-1]] = base[::-1]  # the first token of a dish decides
    kinds, of_kind = _numbered(dish.astype(np.int64) << 32 | second)
    del last, second, word, base, dish
    count = np.bincount(of_kind[(doc & 1).astype(bool)], minlength=len(kinds))
    dish = (kinds >> 32).astype(np.int32)
    kinds &= 0xFFFFFFFF
    kinds |= (dishes >> 32 << 32)[dish]
    return doc, of_kind, (count, _numbered(kinds)[1], dish, _numbered(dishes >> 32)[1], chance)


def followers_model(table: pa.Table) -> pa.Table:
    """Model what follows a class of words, and sum the scores of its tokens for each document."""
    rows = table.to_pylist()
    own = [r for r in rows if r["ids"] is not None]
    if own:  # what a piece knows of its documents passes through
        return _table([(r["piece"], 0, None, None, r["ids"], r["sizes"], r["known_tokens"], r["base_logs"]) for r in own], SUMS)
    doc, of_kind, kinds = _followers(rows)
    chance = np.log10(model(*kinds, rows[0]["class"]))
    out, start = [], 0
    for r in rows:
        here = slice(start, start + r["n"])
        docs, back = np.unique(doc[here] >> 1, return_inverse=True)
        sums = np.bincount(back, chance[of_kind[here]], len(docs))
        out.append((r["piece"], len(docs), _packed(docs), sums.astype(np.float32).tobytes(), None, None, None, None))
        start += r["n"]
    return _table(out, SUMS)


def score(docs: DataFrame) -> DataFrame:
    """Score every document by a model of those where ``learn`` is true.

    ``docs`` has a unique integer ``doc_id``, ``text`` and ``learn``; a null
    ``learn`` counts as false.  Returns ``doc_id``, ``n_tokens``, ``n_known``
    (tokens that the model has seen), ``train_tokens``, ``base_score`` (an
    add-one unigram model) and ``score``, both as log10 of the text's
    probability.  Words are told apart in lower case (A-Z); a null or empty text
    has only its end.
    """
    docs = in_small_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "learn"))
    pieces = stored(docs.mapInArrow(tidy(pieces_of), _ddl(PIECE)), "corpus_pieces")
    size = pieces.agg(F.sum("n_tokens").alias("all"), F.sum("n_learnt").alias("learnt")).first()
    classes, train_tokens = max(1, (size["all"] or 0) // CLASS_TOKENS), size["learnt"] or 0

    def send_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each piece's words by class: how often they are learnt, and after which different words."""
        for row in (r for b in batches for r in b.to_pylist()):
            _, learn, sizes, words, token = _piece(row)
            last, _ = before(token, sizes, int(np.searchsorted(words, END)))
            learnt = np.repeat(learn, sizes)
            counts = np.bincount(token[learnt], minlength=len(words)).astype(np.uint32)
            pairs = np.unique(token[learnt] << 32 | (words >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)[last[learnt]])
            preceded = np.bincount(pairs >> 32, minlength=len(words)).astype(np.uint32)
            preceding, to = (pairs & 0xFFFFFFFF).astype(np.uint32), np.concatenate([[0], np.cumsum(preceded, dtype=np.int64)])
            cuts = _cuts(words, classes)
            yield _table([(row["piece"], c, words[a:b].tobytes(), _packed(counts[a:b]), _packed(preceded[a:b]), _packed(preceding[to[a] : to[b]]))
                          for c, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a], WORDS).combine_chunks().to_batches()[0]

    root = stored(pieces.mapInArrow(tidy(send_words), _ddl(WORDS)).groupBy("class").applyInArrow(tidy(root_restaurant), _ddl(ROOT)), "corpus_words")
    total = root.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("known", "customers", "kept_total")]).first()
    vocabulary, customers = total["known"], total["customers"]
    unseen = (STRENGTH + customers - total["kept_total"]) / (vocabulary + 1)

    @tidy
    def send_followers(both: tuple[pa.Table, pa.Table]) -> pa.Table:
        """A piece's tokens by the word before them, and what is known of its documents already."""
        piece, found = both
        row = piece.to_pylist()[0]
        ids, learn, sizes, words, token = _piece(row)
        found = sorted(found.to_pylist(), key=lambda r: r["class"])
        counts = np.concatenate([_unpacked(r["counts"]) for r in found])
        base = ((np.concatenate([_unpacked(r["kept"]) / LEVELS for r in found]) + unseen) / (STRENGTH + customers))
        levels = np.round(-LEVELS * np.log10(base)).astype(np.int64)
        doc = np.repeat(np.arange(len(ids)), sizes)
        known = np.bincount(doc, counts[token] > 0, len(ids))
        logs = np.bincount(doc, np.log10(counts + 1)[token], len(ids)) - sizes * np.log10(train_tokens + vocabulary + 1)
        out = [(row["piece"], -1 - row["piece"], 0, *[None] * 4, row["ids"], row["sizes"], known.tobytes(), logs.tobytes())]
        last, second = before(token, sizes, int(np.searchsorted(words, END)))
        parts = (1 + counts // (CLASS_TOKENS // 4)).astype(np.uint64)[last]  # frequent words are divided
        kind = (mix(words[last] + words[second] % parts) % np.uint64(classes)).astype(np.int64)
        order = np.argsort(kind.astype(np.min_scalar_type(classes)), kind="stable")
        short = (words >> np.uint64(40)).astype(np.int64)
        doc = doc * 2 + learn[doc]
        cuts = np.searchsorted(kind[order], np.arange(classes + 1))
        for c, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                here = order[a:b]
                own, at = _frequent_first(np.concatenate([last[here], second[here], token[here]]))
                out.append((row["piece"], c, b - a, _packed(at), _packed(np.diff(doc[here], prepend=0)), _packed(short[own]), _packed(levels[own]), *[None] * 4))
        return _table(out, FOLLOWERS)

    def gather(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = next(r for r in rows if r["ids"] is not None)
        ids = np.frombuffer(own["ids"], np.int64)
        total = np.zeros(len(ids))
        for r in rows:
            if r["n"]:
                total[_unpacked(r["doc"])] += np.frombuffer(r["sums"], np.float32)
        return pa.table([ids, np.frombuffer(own["sizes"], np.uint32).astype(np.int64), np.frombuffer(own["known_tokens"]).astype(np.int64),
                         np.full(len(ids), train_tokens), np.frombuffer(own["base_logs"]), total], schema=SCORES)

    return (pieces.groupBy("piece").cogroup(root.groupBy("piece")).applyInArrow(lambda piece, found: send_followers((piece, found)), _ddl(FOLLOWERS))
            .groupBy("class").applyInArrow(tidy(followers_model), _ddl(SUMS))
            .groupBy("piece").applyInArrow(tidy(gather), _ddl(SCORES)))
