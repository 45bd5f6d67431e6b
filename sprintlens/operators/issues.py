"""Issue-row operators: which export is current, which rows belong to a sprint,
and the per-row facts that need no other table.

A sprint is a folder; its exports are ``Jira_D-M-YY.csv`` files in it, and the
current export is the one whose name carries the latest date. Rows landed
twice share ``(source_path, row_pos)`` and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlens.functions.dates import export_name_date, file_name, folder_of
from sprintlens.functions.text import last_words
from sprintlens.functions.worklog_cell import parse_cells


def export_files_of(paths: DataFrame, path_col: str = "source_path") -> DataFrame:
    """``(sprint_id, <path>, snapshot_date)`` for distinct paths; the date is null for non-export names."""
    return paths.select(
        folder_of(path_col).alias("sprint_id"),
        F.col(path_col),
        export_name_date(file_name(path_col)).alias("snapshot_date"),
    )


def landed_exports(issue_rows: DataFrame) -> DataFrame:
    """Every landed export file with a valid name date: ``(sprint_id, source_path, snapshot_date)``.

    Reads only the path column; the distinct runs as a partial plus final
    aggregate, so each task ships one row per file it saw.
    """
    files = export_files_of(issue_rows.select("source_path").distinct())
    return files.where(F.col("snapshot_date").isNotNull())


def latest_per_sprint(files: DataFrame, path_col: str = "source_path") -> DataFrame:
    """One export per sprint: the latest snapshot date, ties going to the smallest path.

    Files without a snapshot date never win, and sprints holding none give no
    row. The date test is part of the aggregate rather than a filter, so the
    name parsing runs once per distinct file after the ``distinct`` instead of
    being pushed down to every scanned row.
    """
    order = F.when(F.col("snapshot_date").isNotNull(), F.struct(-F.unix_date("snapshot_date"), F.col(path_col)))
    picked = files.groupBy("sprint_id").agg(
        F.min_by(F.struct(F.col(path_col).alias(path_col), F.col("snapshot_date").alias("snapshot_date")), order).alias(
            "pick"
        )
    )
    return picked.where(F.col("pick").isNotNull()).select("sprint_id", "pick.*")


def current_exports(issue_rows: DataFrame) -> DataFrame:
    """The current landed export of every sprint: ``(sprint_id, source_path, snapshot_date)``."""
    return latest_per_sprint(export_files_of(issue_rows.select("source_path").distinct()))


def unique_file_rows(issue_rows: DataFrame) -> DataFrame:
    """Each ``(source_path, row_pos)`` once, whatever number of times its file was landed."""
    return issue_rows.dropDuplicates(["source_path", "row_pos"])


def landed_export_rows(issue_rows: DataFrame, exports: DataFrame) -> DataFrame:
    """All rows of the given exports, as often as they were landed, tagged with ``sprint_id``."""
    return issue_rows.join(exports.select("sprint_id", "source_path"), "source_path")


def current_export_rows(issue_rows: DataFrame, current: DataFrame) -> DataFrame:
    """All rows of each sprint's current export, each file row once, tagged with ``sprint_id``."""
    return landed_export_rows(issue_rows, current).dropDuplicates(["sprint_id", "row_pos"])


def mentions_sprint(labels: Column, sprint: Column, match: str = "contains") -> Column:
    """True when a non-null label mentions the sprint name.

    ``match="contains"`` tests for a case-sensitive substring, so ``X Sprint 1``
    also matches ``X Sprint 10``; ``match="exact"`` wants the label to equal it.
    """
    if match not in ("contains", "exact"):
        raise ValueError("match must be 'contains' or 'exact'")

    def hit(label: Column) -> Column:
        return label.contains(sprint) if match == "contains" else label == sprint

    return F.coalesce(F.exists(labels, lambda label: F.coalesce(hit(label), F.lit(False))), F.lit(False))


def filter_sprint(export_rows: DataFrame, match: str = "contains") -> DataFrame:
    """Rows of a current export whose sprint labels mention the sprint: the sprint issues."""
    return export_rows.where(mentions_sprint(F.col("sprint_labels"), F.col("sprint_id"), match))


def origin_sprint(labels: Column | str) -> Column:
    """The sprint an issue started in: last three words of its first sprint label."""
    c = F.col(labels) if isinstance(labels, str) else labels
    return last_words(F.try_element_at(c, F.lit(1)), 3)


def valid_logs(cells: Column | str) -> Column:
    """Array of the valid parsed logs of a row, in slot order."""
    return F.filter(parse_cells(cells), lambda x: x["valid"])


def first_logged_date(cells: Column | str) -> Column:
    """Calendar date of the leftmost valid log (not the earliest); null when there is none."""
    return F.to_date(F.try_element_at(valid_logs(cells), F.lit(1))["logged_at"])


def listed_seconds(cells: Column | str) -> Column:
    """Sum of the seconds of a row's valid logs, 0 when none."""
    return F.aggregate(valid_logs(cells), F.lit(0).cast("bigint"), lambda acc, x: acc + x["seconds"])


def malformed_count(cells: Column | str) -> Column:
    """Number of non-empty log cells of a row that do not parse."""
    return F.size(F.filter(parse_cells(cells), lambda x: ~x["valid"]))


def worklog_cells(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per non-null, non-empty log cell: ``keys``, ``slot``, ``cell`` and the parse."""
    return rows.select(*keys, F.inline(parse_cells("log_cells"))).withColumn("slot", F.col("slot").cast("int"))


def explode_worklogs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One typed record per valid log cell of each row."""
    return worklog_cells(rows, keys).where("valid").drop("cell", "valid")


def malformed_worklogs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per non-empty log cell that does not parse, with the cell text unchanged."""
    return worklog_cells(rows, keys).where(~F.col("valid")).select(*keys, "slot", "cell")
