"""Writing report tables so that readers never see a half-written state.

Rows are written to a new version folder and published by creating its commit
marker. A stop before the marker leaves a folder that nobody reads, and a rerun
simply writes another version. Readers take the newest committed version of a
table that is replaced (:func:`read_current`), or all committed versions of one
that grows by every run (:func:`read_all`).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITTED = ".committed"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def publish_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version of the table at ``table_root`` and commit it.

    The version becomes visible only when its commit marker is created, after
    all data files are in place; creating a file is atomic on every Hadoop
    file system.
    """
    spark = df.sparkSession
    version = f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{table_root}/{version}")
    fs, root, jvm = _fs(spark, table_root)
    marker = fs.create(jvm.org.apache.hadoop.fs.Path(root, version + COMMITTED), False)
    marker.close()
    return version


def committed_versions(spark: SparkSession, table_root: str) -> list[str]:
    """Names of the committed versions, oldest first."""
    fs, root, _ = _fs(spark, table_root)
    if not fs.exists(root):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(root)]
    return sorted(n[: -len(COMMITTED)] for n in names if n.endswith(COMMITTED))


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Name of the newest committed version, or None before the first one."""
    return next(reversed(committed_versions(spark, table_root)), None)


def read_all(spark: SparkSession, table_root: str, schema: str) -> DataFrame:
    """The rows of all committed versions; none before the first one."""
    versions = committed_versions(spark, table_root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table_root}/{version}" for version in versions])


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The current version of a versioned table."""
    version = current_version(spark, table_root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {table_root}")
    return spark.read.parquet(f"{table_root}/{version}")


def fresh_folder(spark: SparkSession, base: str, name: str) -> str:
    """A new, unused folder name under ``base`` for one run's output."""
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
