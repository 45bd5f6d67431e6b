"""Exact de-duplication as a stateful stream over text digests.

The stream keeps one state entry per distinct text in RocksDB, for ever: its
SHA-256 digest, the identifier of the document that stays, the locator of that
document's row and the number of copies. Only digests go through the stream.
Texts whose digest was seen more than once are then compared byte by byte.
Everything runs as DataFrame operations and Structured Streaming in the JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sprintlens.session import checkpoint_dir, materialize

#: State lives in RocksDB; a task closes its part at the end, as every open one holds megabytes of local disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

#: Parts over which the copies of one text are dealt when they are compared.
COPY_PARTS = 16


def sha256(text: Column) -> Column:
    """Digest of a text's UTF-8 bytes, null as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def absorb_digests(spark: SparkSession, feed_dir: str, state_dir: str) -> DataFrame:
    """Stream new files of ``feed_dir`` into the digest state at ``state_dir`` and return the whole state.

    The feed holds ``digest, doc_id, locator``. Files already absorbed are
    skipped, so the state can be carried on as documents arrive and survives a
    restart. Returns ``digest, keep_id, keep_locator, group_size``.
    """
    before = {name: spark.conf.get(name) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        feed = spark.readStream.schema("digest string, doc_id long, locator long").parquet(feed_dir)
        state = feed.groupBy("digest").agg(F.max(F.struct("doc_id", "locator")), F.count("*"))
        state.writeStream.format("noop").outputMode("update").option("checkpointLocation", state_dir).trigger(
            availableNow=True
        ).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return (
        spark.read.format("statestore")
        .load(state_dir)
        .select(
            F.col("key.digest").alias("digest"),
            F.col("value.max.doc_id").alias("keep_id"),
            F.col("value.max.locator").alias("keep_locator"),
            F.col("value.count").alias("group_size"),
        )
    )


def colliding_digests(documents: DataFrame, repeated: DataFrame, digest=sha256) -> DataFrame:
    """Digests shared by texts that are not the same bytes; ``repeated`` holds the digests to check.

    Copies are dealt over ``COPY_PARTS`` parts, each of which finds its smallest and
    largest text; only these meet, so a text with very many copies is not gathered anywhere.
    """
    text = F.coalesce("text", F.lit(""))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).cast("int")
    parts = repeated.select(F.xxhash64("digest").alias("key"), F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))).alias("part"))
    return (
        documents.select(digest(F.col("text")).alias("digest"), text.alias("text"), part.alias("part"))
        .withColumn("key", F.xxhash64("digest"))
        .join(parts, ["key", "part"], "left_semi")
        .groupBy("digest")
        .agg(F.min("text").alias("smallest"), F.max("text").alias("largest"))
        .where("smallest <> largest")
        .select("digest")
    )


def exact_duplicates(documents: DataFrame, digest=sha256) -> DataFrame:
    """Group documents with identical texts; of each group the row with the largest doc_id stays.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns a row
    per document: ``doc_id, keep_id, group_size, kept, digest, text_hash``. Null
    texts count as empty. If rows repeat both the largest doc_id and the text,
    exactly one of them is kept. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    home = f"{checkpoint_dir(spark).rstrip('/')}/sprintlens-dedup/{uuid.uuid4().hex}"
    marked = documents.select(
        digest(F.col("text")).alias("digest"), "doc_id", F.monotonically_increasing_id().alias("locator"), F.xxhash64("text").alias("text_hash")
    )
    marked.write.parquet(f"{home}/feed")
    marked = spark.read.schema(marked.schema).parquet(f"{home}/feed")
    groups = absorb_digests(spark, f"{home}/feed", f"{home}/state")
    collisions = materialize(colliding_digests(documents, groups.where("group_size > 1"), digest))
    if not collisions.isEmpty():
        return _grouped_by_text(documents, digest)
    return marked.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("locator") == F.col("keep_locator")).alias("kept"), "digest", "text_hash"
    )


def _grouped_by_text(documents: DataFrame, digest) -> DataFrame:
    """The same groups made by the texts themselves, for a digest that proved too weak."""
    rows = materialize(
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash")).withColumn(
            "locator", F.monotonically_increasing_id()
        )
    )
    groups = rows.groupBy("text").agg(F.max(F.struct("doc_id", "locator")).alias("keep"), F.count("*").alias("group_size"))
    return rows.join(groups, "text").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("locator") == F.col("keep.locator")).alias("kept"),
        digest(F.col("text")).alias("digest"),
        "text_hash",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one row left of each text: that of the largest doc_id, or one without if no copy has any."""
    return rows_kept(documents, exact_duplicates(documents).where("kept"))


def rows_kept(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """One whole row of ``documents`` for each ``doc_id`` (null is a value like others) and ``text_hash`` of ``kept``."""
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct(*documents.columns).alias("row"))
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")
