"""Access to the stored input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The inputs this library reads, by table name.
ISSUE_ROWS = "issue_rows"  # landed export rows
EXPORT_FILES = "export_files"  # raw CSV exports not landed yet
ESTIMATE_ROWS = "estimate_rows"  # estimates in further landed exports
SHEET_CELLS = "sheet_cells"  # cells of the sprint workbooks
EXPORT_CATALOG = "export_catalog"  # listing of every file under the sprint folders
WORKLOG_FEED = "worklog_feed"  # change stream of work logs
CUTOFF_OVERRIDES = "cutoff_overrides"  # per-person day rollover times


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """The input tables of one storage folder, read lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.frames = dict(frames or {})

    def read(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        return read_table(self.spark, self.tables_dir, name)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """The same tables with some replaced by given DataFrames (e.g. a filtered subset)."""
        return Tables(self.spark, self.tables_dir, {**self.frames, **frames})

    @property
    def issue_rows(self) -> DataFrame:
        return self.read(ISSUE_ROWS)

    @property
    def export_files(self) -> DataFrame:
        return self.read(EXPORT_FILES)

    @property
    def sheet_cells(self) -> DataFrame:
        return self.read(SHEET_CELLS)

    @property
    def export_catalog(self) -> DataFrame:
        return self.read(EXPORT_CATALOG)

    @property
    def worklog_feed(self) -> DataFrame:
        return self.read(WORKLOG_FEED)

    @property
    def cutoff_overrides(self) -> DataFrame:
        return self.read(CUTOFF_OVERRIDES)
