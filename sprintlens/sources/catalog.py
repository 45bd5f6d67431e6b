"""The file catalog of the sprint folders: which sprints exist, which export
of each is the latest on disk, and which export-like names cannot be dated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.functions.dates import export_name_date
from sprintlens.operators.issues import latest_per_sprint


def list_sprints(catalog: DataFrame) -> DataFrame:
    """One row per folder holding any listed file, its name exactly as stored."""
    return catalog.select(F.col("folder").alias("sprint_id")).distinct()


def dated_files(catalog: DataFrame) -> DataFrame:
    """Catalog files with the snapshot date of their name (null for non-export names)."""
    return catalog.select(
        F.col("folder").alias("sprint_id"),
        "path",
        "file_name",
        export_name_date("file_name").alias("snapshot_date"),
    )


def latest_snapshot(catalog: DataFrame) -> DataFrame:
    """Per folder, the export whose name carries the latest date (ties to the smallest path)."""
    files = dated_files(catalog)
    picked = latest_per_sprint(files.select("sprint_id", "path", "snapshot_date"), path_col="path")
    return picked.join(files.select("path", "file_name"), "path").select(
        "sprint_id", "path", "file_name", "snapshot_date"
    )


def unparsed_snapshot_names(catalog: DataFrame) -> DataFrame:
    """Files that look like exports (``Jira`` … ``.csv``) but carry no valid snapshot date."""
    looks_like = F.col("file_name").contains("Jira") & F.col("file_name").endswith(".csv")
    return catalog.where(looks_like & export_name_date("file_name").isNull()).select("path", "folder", "file_name")


def landing_backlog(catalog: DataFrame, current: DataFrame) -> DataFrame:
    """Sprints whose newest export on disk is newer than their current landed export, or not landed."""
    latest = latest_snapshot(catalog).select(
        "sprint_id", F.col("path").alias("latest_path"), F.col("snapshot_date").alias("latest_date")
    )
    landed = current.select(
        "sprint_id", F.col("source_path").alias("landed_path"), F.col("snapshot_date").alias("landed_date")
    )
    joined = latest.join(landed, "sprint_id", "left")
    behind = F.col("landed_date").isNull() | (F.col("latest_date") > F.col("landed_date"))
    return joined.where(behind).select(
        "sprint_id",
        "latest_path",
        "latest_date",
        "landed_path",
        "landed_date",
        F.date_diff("latest_date", "landed_date").cast("int").alias("days_behind"),
    )
