"""Quality rules whose limits follow the corpus.

Each document gets counts of words, symbols, repeated lines and repeated word
windows.  What is normal differs by language and source, so the limits are not
fixed: quantile sketches of each measure are built per language and source,
merged to languages and to the whole corpus, and a document is judged against
the sketch of its own group.  Everything is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Base rule: fewest words, and the largest percentage of words in repeated three-word windows.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: Groups with fewer documents are judged by their language, and small languages by the corpus.
MIN_GROUP = 200
#: A limit lies this many spreads (upper quartile to median, at least the measure's floor) above the median.
SPREADS = 6.0
#: Measures and the least spread each is given: shares of words or lines, and characters per word.
MEASURES = {"symbol_share": 0.01, "dup_line_share": 0.05, "repeat_share": 0.05, "word_length": 0.5}


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _bound(hashes, lambda a: F.transform(
        F.slice(a, 1, F.greatest(F.size(a) - 2, F.lit(0))),
        lambda x, i: F.struct(F.xxhash64(x, F.get(a, i + 1), F.get(a, i + 2)).alias("k"), i.alias("i"))))
    repeated = _bound(F.sort_array(windows), lambda s: F.filter(
        s, lambda x, i: F.coalesce(x["k"] == F.get(s, i - 1)["k"], F.lit(False)) | F.coalesce(x["k"] == F.get(s, i + 1)["k"], F.lit(False))))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return F.size(F.array_distinct(covered))


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``, and ``base_failed``.  A null text counts as empty."""
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: F.length(_without(x, SPACES)) > 0)
    return (
        df.withColumns({
            "_words": F.array_remove(F.split(F.translate(t, SPACES, " " * len(SPACES)), " "), ""),
            "_lines": lines,
            "word_chars": F.length(_without(t, SPACES)).cast("long"),
            "n_symbols": (F.length(t) - F.length(_without(t, SYMBOLS))).cast("long"),
        })
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": _repeat_words(F.col("_words")).cast("long"),
        })
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
        .drop("_words", "_lines")
    )


def shares(df: DataFrame) -> DataFrame:
    """Add the measures that are compared within a group."""
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return df.withColumns({
        "symbol_share": per("n_symbols", "word_chars"), "dup_line_share": per("n_dup_lines", "n_lines"),
        "repeat_share": per("n_repeat_words", "n_words"), "word_length": per("word_chars", "n_words"),
    })


def limits(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Upper limit of each measure per language and source.

    Sketches are built once per group and merged upwards.  Documents that fail
    the base rule do not shape them.
    """
    groups = measured.filter(~F.col("base_failed")).groupBy(lang, source).agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))

    def merged(keys: list[str], tag: str) -> DataFrame:
        return groups.groupBy(*keys).agg(F.sum("n").alias(f"{tag}n"), *(F.kll_merge_agg_double(m).alias(f"{tag}{m}") for m in MEASURES))

    def limit(sketch: Column, floor: float) -> Column:
        q = lambda p: F.kll_sketch_get_quantile_double(sketch, F.lit(p))
        return q(0.5) + SPREADS * F.greatest(q(0.75) - q(0.5), F.lit(floor))

    by_lang = merged([lang], "l_").withColumnRenamed(lang, "_lang")
    joined = groups.join(by_lang, F.col(lang).eqNullSafe(F.col("_lang"))).crossJoin(merged([], "a_"))  # one row
    pick = lambda m: F.when(F.col("n") >= MIN_GROUP, F.col(m)).when(F.col("l_n") >= MIN_GROUP, F.col(f"l_{m}")).otherwise(F.col(f"a_{m}"))
    return joined.select(F.col(lang).alias("_lang"), F.col(source).alias("_source"),
                         *(limit(pick(m), floor).alias(f"max_{m}") for m, floor in MEASURES.items()))


def judge(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``kept``: false where the base rule failed or a measure is above its group's limit.

    Null languages and sources form groups of their own.  ``measured`` is read
    twice, so store it first.  An empty table stays empty.
    """
    rated = shares(measured)
    same = F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source"))
    within = reduce(lambda a, b: a & b, (F.col(m) <= F.coalesce(F.col(f"max_{m}"), F.col(m)) for m in MEASURES))
    return (rated.join(limits(rated, lang, source), same, "left")
            .withColumn("kept", ~F.col("base_failed") & within)
            .select(*measured.columns, "kept"))
