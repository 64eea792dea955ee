"""From raw documents to packed training sequences, in five stored stages.

Each stage takes ``(spark, docs, sf_dir)``, works on everything its predecessor
kept, and returns documents with the columns of the ``documents`` table; the
last returns packed pieces.  ``sf_dir`` is the folder of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kenshin.llm import language, near_duplicates, packing, quality, repeated_passages
from kenshin.llm.queries import tokenizer
from kenshin.llm.staging import stored
from kenshin.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language that the text has; documents in no known language go."""
    judged = language.identify(docs, language.fit(docs))
    return judged.filter(~F.col("rejected")).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail the base rule or their group's limits go."""
    measured = stored(quality.measure(docs), "quality_measures")
    return quality.judge(measured).filter("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    kept = near_duplicates.near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that an earlier document has are cut out; documents with nothing else go."""
    left = repeated_passages.remove_repeated_passages(docs)
    return (left.filter("n_removed = 0 or n_removed < n_words")
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    return packing.pack(docs, tokenizer("word_bpe_49k.json"), 2048)


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("passages", remove_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
