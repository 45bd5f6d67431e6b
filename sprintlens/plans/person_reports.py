"""The person report of everybody: each planned person's tasks, timeline and status tree in every sprint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.operators.board import BOARD_COLUMNS, status_rollup, status_tag
from sprintlens.operators.timeline import PERSON
from sprintlens.plans.report import SprintReport
from sprintlens.session import materialize
from sprintlens.sources.table_store import publish_version, read_current

TASKS, SEGMENTS, STATUS_TREES = "tasks", "segments", "status_trees"


def write_person_reports(report: SprintReport, folder: str) -> None:
    """Write the three tables of all person reports under ``folder``.

    ``tasks`` holds each person's board rows with the colour of their status,
    ``segments`` the bars of their timeline and ``status_trees`` six nodes a person.
    A task counts for everybody whose name its assignee matches.
    """
    tasks = materialize(
        report.subject_rows.select(*PERSON, "subject_pos", *BOARD_COLUMNS[1:], status_tag(F.col("status")).alias("tag"))
    )
    tables = {TASKS: tasks, SEGMENTS: report.timeline_segments, STATUS_TREES: status_rollup(tasks, PERSON)}
    for name, table in tables.items():
        publish_version(table, f"{folder}/{name}")


def read_person_reports(
    spark: SparkSession, folder: str, sprint: str | None = None, fragment: str | None = None
) -> dict[str, DataFrame]:
    """The written tables by name, or the part of one sprint, one person (as the plan names them) or both."""
    wanted = {"sprint_id": sprint, "fragment": fragment}
    chosen = {}
    for name in (TASKS, SEGMENTS, STATUS_TREES):
        table = read_current(spark, f"{folder}/{name}")
        for column, value in wanted.items():
            table = table if value is None else table.where(F.col(column) == value)
        chosen[name] = table
    return chosen
