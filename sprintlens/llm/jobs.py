"""The corpus operators applied to the stored tables of a folder; each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from sprintlens.llm import (
    bpe,
    byte_windows,
    exact_dedup,
    language_id,
    packing,
    passages,
    personal_data,
    phrases,
    secret_scan,
    shards,
    simhash_dedup,
    vector_search,
)
from sprintlens.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"


def vocabulary_path() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_dedup.near_duplicates(documents(spark, tables_dir), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return vector_search.nearest_vectors(read_table(spark, tables_dir, "embeddings"), "id % 20 = 0", count=20)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and checksum of every document's tokens, packed into sequences of at most 4096."""
    pieces = packing.pack_documents(documents(spark, tables_dir), vocabulary_path())
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy that stays, how many there are, and the text's digest."""
    groups = exact_dedup.exact_duplicates(documents(spark, tables_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur elsewhere too."""
    return passages.remove_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    rows = documents(spark, tables_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_id.train(rows.where(~F.col("held_out")), vocabulary_path())
    return language_id.predict(rows.select("doc_id", "held_out", "text"), model).drop("text")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.find_personal_data(documents(spark, tables_dir))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return secret_scan.find_secrets(documents(spark, tables_dir))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place in it of every document, in 16 shards of near equal bytes with equal texts together."""
    text = F.coalesce("text", F.lit(""))
    keys = {"size": (F.octet_length(text) + 1).cast("long"), "group_key": F.xxhash64(text), "row_key": F.col("doc_id")}
    placed = shards.into_shards(documents(spark, tables_dir).withColumns(keys), 16)
    return placed.select(
        "doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return bpe.round_trip_digests(documents(spark, tables_dir), vocabulary_path())


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the bytes of strings of 400 bytes that occur elsewhere too."""
    return byte_windows.remove_repeated_bytes(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in every language."""
    return phrases.collocations(documents(spark, tables_dir), least=10, best=2000)
