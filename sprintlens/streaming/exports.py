"""Continuous landing of export files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sprintlens.sources.landing import landing_batch, read_landed
from sprintlens.streaming.sources import read_stream, run_to_end

# Arriving export files: one row per file with its whole CSV text.
EXPORT_FILE_SCHEMA = "path string, content string"


def stream_land_exports(
    spark: SparkSession,
    export_files_path: str,
    target_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Land every export file that has arrived, micro-batch by micro-batch, and return the landed rows.

    Each micro-batch runs the batch landing, which commits its rows together and
    skips paths already landed; with the stream checkpoint this makes a restart
    neither lose nor duplicate rows, and a file delivered twice is landed once.
    """
    arriving = read_stream(spark, export_files_path, EXPORT_FILE_SCHEMA)
    writer = arriving.writeStream.foreachBatch(landing_batch(target_dir, quarantine_dir, existing))
    run_to_end(writer, checkpoint)
    return read_landed(spark, target_dir)
