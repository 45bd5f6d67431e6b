"""Session helpers: where shared intermediate tables go."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Local sessions that set none get a fresh temporary folder; on a cluster a
    machine-local folder would not survive the loss of an executor, so the
    setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running report jobs")
        configured = tempfile.mkdtemp(prefix="sprintlens-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write a shared intermediate as a Parquet table in the checkpoint folder and read it back.

    Used where many consumers of one job read the same derived table: it is
    computed once (a reliable RDD checkpoint of an unpersisted plan would
    compute it twice), later reads prune its columns, and a lost executor
    re-reads the files instead of recomputing the whole chain.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/sprintlens-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

