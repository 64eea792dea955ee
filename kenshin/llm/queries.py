"""Jobs over the ``documents`` and ``embeddings`` tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kenshin.llm import (
    language, near_duplicates, nearest, packing, pieces, pitman_yor, quality, repeated_bytes, repeated_passages, sharding, vector_codes,
)
from kenshin.llm.staging import stored
from kenshin.sources.tables import read_table


def tokenizer(name: str) -> str:
    """A vocabulary file of the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text; digests allow checks without storing ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode_digests(docs, tokenizer("piece_bpe_32k.model"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards whose row counts differ by one at most."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(docs, tokenizer("word_bpe_49k.json"), 2048, digest=True)


def _part(parts: int):
    """Part of a document in a split that depends on its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept by its group's limits."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    measured = stored(quality.measure(docs).drop("text"), "quality_measures")
    return quality.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three of four parts of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    models = language.fit(docs.filter(_part(4) != 2))
    return language.identify(docs.select("doc_id", "text", (_part(4) == 2).alias("held_out")), models).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, of which the one with the smallest id is kept."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    return repeated_bytes.remove_repeated_bytes(read_table(spark, data_dir, "documents"), 400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier document has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    left = repeated_passages.remove_repeated_passages(docs, 13)
    words = F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), quality.SPACES, " " * 6), " "), "")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " ").cast("binary"), 256).alias("kept_sha256"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a language model of six of seven parts of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (_part(7) != 2).alias("learn"))
    return pitman_yor.score(docs).select("doc_id", (_part(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest.nearest(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all vectors, with the error of each and of its label, and a digest of the codebooks."""
    coded, books = vector_codes.compress(read_table(spark, data_dir, "embeddings"))
    coded = stored(coded, "vector_codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
