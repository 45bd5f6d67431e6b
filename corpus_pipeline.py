"""Turns the ``documents`` table into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on all rows that the stage
before it kept. ``run`` writes every stage's result as Parquet and reads it
back, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sprintlens.llm import exact_dedup, language_id, packing, personal_data, simhash_dedup
from sprintlens.llm.jobs import vocabulary_path
from sprintlens.session import materialize
from sprintlens.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; a missing ``lang`` becomes the predicted one.

    If no document has a label to learn from, a missing ``lang`` stays null.
    """
    model = language_id.train(docs, vocabulary_path())
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    known = language_id.predict(rows, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return known.select(F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")).alias("row")).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.keep_one_of_each_group(docs, shingle_words=4, max_bits=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring ``n_chars``, if there is such a column, up to date."""
    masked = docs.withColumn("text", personal_data.without_personal_data(F.col("text")))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("language ID", identify_languages),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
