"""Language identification by character language models.

For every language an interpolated Kneser-Ney model of ``ORDER`` characters is
estimated.  The n-grams of all languages lie in one sorted array per order, next
to a matrix of their log probabilities, so one search serves all languages.  A
text gets the language whose model gives the lowest cross-entropy per
character, and is rejected if even that is far above what the language's own
texts need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from kenshin.llm.arrays import mix, slices
from kenshin.llm.staging import tidy

ORDER = 4
#: Labelled documents per language that models are fitted on, and as many again to calibrate.
SAMPLE_DOCS = 400
#: A text is rejected if its cross-entropy lies so many standard deviations above its language's mean.
REJECT_AT = 8.0
SPACE = 32
_folded: list[np.ndarray] = []


def _fold_table() -> np.ndarray:
    """Lower-case letter of each 16-bit code point; white space for all that are no letters."""
    if not _folded:
        table = np.full(65536, SPACE, np.uint64)
        for c in range(65536):
            if not 0xD800 <= c < 0xE000 and (s := chr(c)).isalpha():
                low = s.lower()
                table[c] = ord(low) if len(low) == 1 else c
        _folded.append(table)
    return _folded[0]


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Folded characters of all texts and each text's first index.

    Runs of other characters become one space; every text starts with one.
    Letters above 16 bits fold onto private code points.
    """
    data = np.frombuffer((" " + " ".join(texts)).encode("utf-32-le", "surrogatepass"), np.uint32)
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    x = _fold_table()[np.minimum(data, 65535)]
    wide = np.flatnonzero(data > 65535)
    kinds, which = np.unique(data[wide], return_inverse=True)
    x[wide] = np.array([0xE000 + c % 6000 if chr(c).isalpha() else SPACE for c in kinds.tolist()], np.uint64)[which]
    keep = np.ones(len(x), bool)
    keep[1:] = (x[1:] != SPACE) | (x[:-1] != SPACE)
    keep[first[:-1]] = True
    return x[keep], np.concatenate([[0], np.cumsum(keep)])[first]


def grams(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every character, itself and the ``ORDER`` - 1 before it in 16 bits each; spaces stand before a text."""
    at = np.arange(len(x)) - np.repeat(first[:-1], np.diff(first))
    key = x.copy()
    for k in range(1, ORDER):
        before = np.full(len(x), SPACE, np.uint64)
        before[k:] = x[:-k]
        before[at < k] = SPACE
        key |= before << np.uint64(16 * k)
    return key


def _suffix(key: np.ndarray, n: int) -> np.ndarray:
    return key & np.uint64((1 << (16 * n)) - 1)


def count_language(texts: list[str]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Counts by order: of n-grams at the highest, of different characters before them below it."""
    out = {ORDER: np.unique(grams(*letters(texts)), return_counts=True)}
    for n in range(ORDER - 1, 0, -1):
        out[n] = np.unique(_suffix(out[n + 1][0], n), return_counts=True)
    return out


@dataclass
class Models:
    """N-grams of all languages by order, sorted by hash, with log probabilities per language."""

    languages: list[str]
    keys: dict[int, np.ndarray]
    log_p: dict[int, np.ndarray]
    contexts: dict[int, np.ndarray]
    log_back: dict[int, np.ndarray]
    floor: float
    mean: np.ndarray | None = None  # cross-entropy of each language's own texts
    spread: np.ndarray | None = None  # its standard deviation between texts
    noise: np.ndarray | None = None  # and that of a single character


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted hash in the sorted array, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    i = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[i] == wanted, i, -1)


def build(counts: dict[str, dict[int, tuple[np.ndarray, np.ndarray]]]) -> Models:
    """Interpolated Kneser-Ney probabilities of every n-gram that any language has."""
    languages = sorted(counts)
    letters_seen = np.unique(np.concatenate([counts[x][1][0] for x in languages]))
    m = Models(languages, {}, {}, {}, {}, -np.log(len(letters_seen) + 1.0))
    lower, lower_keys = None, None
    for n in range(1, ORDER + 1):
        keys = np.unique(np.concatenate([counts[x][n][0] for x in languages]))
        ctx = np.unique(keys >> np.uint64(16))
        p, back = np.zeros((len(keys), len(languages))), np.ones((len(ctx), len(languages)))
        for j, lang in enumerate(languages):
            own, c = counts[lang][n]
            once, twice = (c == 1).sum(), (c == 2).sum()
            discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)
            at = np.searchsorted(ctx, own >> np.uint64(16))
            total = np.bincount(at, c, len(ctx))
            kinds = np.bincount(at, minlength=len(ctx))
            seen = total > 0
            back[seen, j] = discount * kinds[seen] / total[seen]
            p[np.searchsorted(keys, own), j] = (c - discount) / total[at]
        rest = np.exp(m.floor) if lower is None else lower[np.searchsorted(lower_keys, _suffix(keys, n - 1))]
        p += back[np.searchsorted(ctx, keys >> np.uint64(16))] * rest
        lower, lower_keys = p, keys
        for to, values, k, v in ((m.keys, m.log_p, keys, p), (m.contexts, m.log_back, ctx, back)):
            h = mix(k)
            order = np.argsort(h)
            to[n], values[n] = h[order], np.log(v[order]).astype(np.float32)
    return m


def log_probabilities(m: Models, key: np.ndarray, n: int = ORDER) -> np.ndarray:
    """Log probability of each character after those before it, per language."""
    if n == 0:
        return np.full((len(key), len(m.languages)), m.floor, np.float32)
    i = _find(m.keys[n], mix(key))
    out = m.log_p[n][i]
    if len(miss := np.flatnonzero(i < 0)):
        c = _find(m.contexts[n], mix(key[miss] >> np.uint64(16)))
        back = np.where(c[:, None] >= 0, m.log_back[n][c], np.float32(0))
        out[miss] = back + log_probabilities(m, _suffix(key[miss], n - 1), n - 1)
    return out


def entropies(m: Models, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cross-entropy per character of each text and language; characters; whether the text has a letter."""
    x, first = letters(texts)
    total = np.add.reduceat(log_probabilities(m, grams(x, first)), first[:-1], axis=0, dtype=np.float64)
    n = np.diff(first)
    return -total / n[:, None], n, np.add.reduceat(x != SPACE, first[:-1]) > 0


def calibrate(m: Models, texts: dict[str, list[str]]) -> None:
    """Mean and spread of each language's cross-entropy over texts that its model has not seen."""
    size = len(m.languages)
    m.mean, m.spread, m.noise = np.full(size, -m.floor), np.full(size, 0.1), np.full(size, 3.0)
    for j, lang in enumerate(m.languages):
        if own := [t for t in texts.get(lang, []) if t]:
            h, n, has = entropies(m, own)
            h, n = h[has, j], n[has]
            if len(h):
                mid = np.median(h)
                # Middle half of the texts: those with other content do not widen the limit.
                m.mean[j], m.spread[j] = mid, max(0.05, 1.5 * np.median(np.abs(h - mid)))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample: int = SAMPLE_DOCS) -> Models:
    """Models from at most ``2 * sample`` whole texts per language, chosen by a hash of ``key``.

    Half of them train, half calibrate.  Rows with a null text or language are left out;
    without any others there are no models, and every text is ``und``.
    """
    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(key).alias("key"))
    chosen = rows.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key"))).filter(
        F.col("n") <= 2 * sample)
    picked = labelled.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    train: dict[str, list[str]] = {}
    check: dict[str, list[str]] = {}
    for r in picked.toLocalIterator():
        (train if r["n"] % 2 else check).setdefault(r["lang"], []).append(r["text"])
    if not train:
        return Models([], {}, {}, {}, {}, 0.0)
    m = build({k: count_language(v) for k, v in train.items()})
    calibrate(m, check)
    return m


def identify(df: DataFrame, m: Models, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected``, judged from ``text`` alone.

    A null text, or one without a letter, is ``und`` with score 0 and rejected.
    Equal cross-entropies go to the first language by name.  Columns of these
    names are replaced.
    """
    added = {"lang_pred": T.StringType(), "score": T.DoubleType(), "rejected": T.BooleanType()}
    names = np.array([*m.languages, "und"], object)
    shared = df.sparkSession.sparkContext.broadcast(m)

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for b in slices(batches, text):
            if not m.languages:
                none = pa.array(["und"] * b.num_rows), pa.array(np.zeros(b.num_rows)), pa.array(np.ones(b.num_rows, bool))
                keep = [c for c in b.schema.names if c not in added]
                yield pa.RecordBatch.from_arrays([*(b.column(c) for c in keep), *none], [*keep, *added])
                continue
            h, n, has = entropies(m, [t or "" for t in b.column(text).to_pylist()])
            best = h.argmin(axis=1)
            low = h[np.arange(len(h)), best]
            # Characters of a text depend on each other: at most 50 count as evidence.
            share = 1 / np.exp(-(h - low[:, None]) * np.minimum(n, 50)[:, None]).sum(axis=1)
            far = (low - m.mean[best]) / np.sqrt(m.spread[best] ** 2 + m.noise[best] ** 2 / n)
            rejected = ~has | (far > REJECT_AT)
            score = np.where(has, share * np.where(rejected, 0.5, 1.0), 0.0)
            keep = [c for c in b.schema.names if c not in added]
            yield pa.RecordBatch.from_arrays(
                [*(b.column(c) for c in keep), pa.array(names[np.where(has, best, len(names) - 1)], pa.string()),
                 pa.array(score), pa.array(rejected)], [*keep, *added])

    schema = T.StructType([f for f in df.schema if f.name not in added] + [T.StructField(k, t) for k, t in added.items()])
    return df.mapInArrow(run, schema)
