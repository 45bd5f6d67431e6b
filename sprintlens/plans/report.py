"""The sprint report as one lazy DataFrame plan over every sprint and person.

:class:`SprintReport` names each intermediate table of the report once, so
that every job composes the same definitions. Nothing is computed until an
action runs; Catalyst prunes the columns and pushes the filters each job needs
down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.functions.dates import export_name_date, file_name, folder_of
from sprintlens.operators import board as B
from sprintlens.operators import issues as I
from sprintlens.operators import planning as P
from sprintlens.operators import timeline as T
from sprintlens.operators import worklogs as W
from sprintlens.session import materialize
from sprintlens.sources.sheets import CAPACITY_SHEET, PLAN_SHEET, read_planning_sheets, sheet_headers
from sprintlens.sources.tables import Tables


class SprintReport:
    """Report tables of every sprint found in one storage folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, tables: Tables | None = None):
        self.spark = spark
        self.tables = tables or Tables(spark, tables_dir)

    # -- exports -------------------------------------------------------------

    @cached_property
    def current_exports(self) -> DataFrame:
        return I.current_exports(self.tables.issue_rows)

    @cached_property
    def export_rows(self) -> DataFrame:
        """All rows of each sprint's current export, each file row once."""
        return I.current_export_rows(self.tables.issue_rows, self.current_exports)

    @cached_property
    def sprint_issues(self) -> DataFrame:
        return I.filter_sprint(self.export_rows)

    # -- workbooks -----------------------------------------------------------

    @cached_property
    def plan_cells(self) -> DataFrame:
        return read_planning_sheets(self.tables.sheet_cells, PLAN_SHEET)

    @cached_property
    def plan_headers(self) -> DataFrame:
        return sheet_headers(self.tables.sheet_cells.where(F.col("sheet") == PLAN_SHEET))

    @cached_property
    def capacity_cells(self) -> DataFrame:
        return read_planning_sheets(self.tables.sheet_cells, CAPACITY_SHEET)

    @cached_property
    def capacity_headers(self) -> DataFrame:
        return sheet_headers(self.tables.sheet_cells.where(F.col("sheet") == CAPACITY_SHEET))

    @cached_property
    def plan(self) -> DataFrame:
        return P.clean_plan(self.plan_cells, self.plan_headers)

    @cached_property
    def capacity(self) -> DataFrame:
        return P.clean_capacity(self.capacity_cells, self.capacity_headers)

    @cached_property
    def bounds(self) -> DataFrame:
        return P.sprint_bounds(self.capacity_cells)

    @cached_property
    def calendar(self) -> DataFrame:
        return P.sprint_calendar(self.bounds)

    @cached_property
    def week_capacity(self) -> DataFrame:
        return P.cumulative_capacity(self.capacity)

    @cached_property
    def team_capacity(self) -> DataFrame:
        return P.team_capacity(self.week_capacity)

    # -- work logs -----------------------------------------------------------

    @cached_property
    def credited_rows(self) -> DataFrame:
        """Sprint issues of sprints with bounds, each carrying its credited logs."""
        return W.with_credited_logs(self.sprint_issues, self.bounds, self.tables.cutoff_overrides)

    @cached_property
    def credited_logs(self) -> DataFrame:
        return W.credited_logs(self.credited_rows)

    @cached_property
    def sprint_logs(self) -> DataFrame:
        return W.sprint_worklogs(self.credited_logs)

    @cached_property
    def cutoff_calendar(self) -> DataFrame:
        return W.cutoff_calendar(self.export_rows, self.calendar, self.tables.cutoff_overrides)

    # -- report tables -------------------------------------------------------

    @cached_property
    def facts(self) -> DataFrame:
        return B.issue_facts(self.credited_rows)

    @cached_property
    def board(self) -> DataFrame:
        return B.task_board(self.facts, self.plan)

    @cached_property
    def shared_board(self) -> DataFrame:
        """The board computed once and checkpointed, for jobs with many consumers of it."""
        return materialize(self.board)

    @cached_property
    def shared_plan(self) -> DataFrame:
        """The clean plan computed once and checkpointed, for jobs with many consumers of it."""
        return materialize(self.plan)

    @cached_property
    def daily_hours(self) -> DataFrame:
        return W.assignee_daily_hours(W.person_day_seconds(self.credited_rows), self.calendar)

    # -- person timelines ------------------------------------------------------

    @cached_property
    def resolved(self) -> DataFrame:
        return T.resolve_assignee(self.shared_board, self.shared_plan)

    @cached_property
    def subject_rows(self) -> DataFrame:
        return T.subject_rows(self.shared_board, self.resolved)

    @cached_property
    def first_names(self) -> DataFrame:
        return T.subject_first_names(self.subject_rows, T.PERSON, "subject_pos")

    @cached_property
    def situated(self) -> DataFrame:
        """Each person's board rows with their situation, checkpointed: both lanes read it."""
        return materialize(T.with_situation(self.subject_rows, self.shared_plan, self.first_names, T.PERSON))

    @cached_property
    def moved_away(self) -> DataFrame:
        return T.moved_away(self.shared_plan, self.subject_rows, self.first_names, T.PERSON)

    @cached_property
    def person_week_hours(self) -> DataFrame:
        """Cumulative capacity of the capacity-sheet person named exactly like the fragment."""
        return self.week_capacity.select("sprint_id", F.col("person").alias("fragment"), "week_no", "cum_hours")

    @cached_property
    def estimate_lane(self) -> DataFrame:
        return T.estimate_lane(self.situated, self.moved_away, T.PERSON, "subject_pos")

    @cached_property
    def spent_lane(self) -> DataFrame:
        return T.spent_lane(self.situated, T.PERSON)

    @cached_property
    def estimate_timeline(self) -> DataFrame:
        lane = self.estimate_lane
        subjects = self.resolved.select(*T.PERSON)
        sizes = lane.groupBy(*T.PERSON).agg(F.count("*").alias("n"))
        return lane.unionByName(T.total_rows(subjects, self.person_week_hours, T.PERSON, sizes))

    @cached_property
    def timeline_segments(self) -> DataFrame:
        subjects = self.resolved.select(*T.PERSON)
        return T.segments(self.estimate_lane, self.spent_lane, subjects, self.person_week_hours, T.PERSON)

    # -- team timeline ---------------------------------------------------------------

    @cached_property
    def team_timeline_segments(self) -> DataFrame:
        keys = T.TEAM_KEY
        board = self.shared_board
        rows = T.with_situation(board, self.shared_plan, None, keys)
        first = T.subject_first_names(board, keys, "board_pos")
        moved = T.moved_away(self.shared_plan, board, first, keys)
        team_week = self.team_capacity.where(F.col("person") == P.TEAM).select("sprint_id", "week_no", "cum_hours")
        subjects = board.select("sprint_id").distinct()
        return T.segments(
            T.estimate_lane(rows, moved, keys, "board_pos"), T.spent_lane(rows, keys), subjects, team_week, keys
        )

    # -- past exports ------------------------------------------------------------------

    @cached_property
    def board_history(self) -> DataFrame:
        """The board of every landed export, as if that export were its sprint's current one.

        The board operators work on one sprint's rows at a time; here each export
        takes the sprint's place, with the sprint's bounds and plan.
        """
        exports = I.landed_exports(self.tables.issue_rows).select("sprint_id", "source_path")
        rows = I.filter_sprint(I.unique_file_rows(self.tables.issue_rows.join(exports, "source_path")))

        def per_export(table: DataFrame) -> DataFrame:
            return table.join(exports, "sprint_id").withColumn("sprint_id", F.col("source_path")).drop("source_path")

        credited = W.with_credited_logs(
            rows.withColumn("sprint_id", F.col("source_path")), per_export(self.bounds), self.tables.cutoff_overrides
        )
        board = B.task_board(B.issue_facts(credited), per_export(self.plan)).withColumnRenamed("sprint_id", "source_path")
        return board.select(
            "source_path",
            folder_of("source_path").alias("sprint_id"),
            export_name_date(file_name("source_path")).alias("snapshot_date"),
            *B.BOARD_COLUMNS[1:],
        )
