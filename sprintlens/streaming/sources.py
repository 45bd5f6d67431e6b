"""Streaming reads of stored tables, and idempotent per-batch sinks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sprintlens.session import checkpoint_dir
from sprintlens.sources.table_store import fresh_folder


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return fs.exists(hpath)


def read_stream(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Stream the Parquet files of a table; new files in its folder arrive as new micro-batches.

    A table stored as one file is streamed from its folder with a file-name
    filter, since a stream source must be a folder. With ``schema`` given, an
    empty folder is a valid source (it yields no batches until files arrive).
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_home(spark: SparkSession, job: str) -> str:
    """A new folder for a streaming job's checkpoint and output, under the shared checkpoint folder."""
    return fresh_folder(spark, f"{checkpoint_dir(spark).rstrip('/')}/sprintlens-streams", job)


def batch_writer(table_dir: str):
    """``foreachBatch`` function writing each micro-batch to its own ``batch_id`` folder.

    A batch replayed after a restart overwrites its own folder, so the sink is
    exactly-once without any coordination.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    return write


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, so that it may outgrow an executor's memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_state(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """The keyed state of a stream (``key`` and ``value``), as it stood after a batch or stands now."""
    reader = spark.read.format("statestore")
    return (reader if batch_id is None else reader.option("batchId", batch_id)).load(checkpoint)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
