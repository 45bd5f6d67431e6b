"""Report jobs: each function takes a Spark session and the folder holding the
input tables, and returns the lazy DataFrame of one report table covering every
sprint and person in that folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.functions.labels import worklog_label
from sprintlens.functions.text import fold_accents
from sprintlens.operators import board as B
from sprintlens.operators import issues as I
from sprintlens.operators import worklogs as W
from sprintlens.plans.report import SprintReport
from sprintlens.session import materialize
from sprintlens.sources.tables import ESTIMATE_ROWS

# The person followed by the single-person daily hours series: a reviewer who
# works in every team (the folded spelling of the name).
FOLLOWED_PERSON = "Celeste Ambrosio Varanda"


def filter_sprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues of each sprint at its current export."""
    return SprintReport(spark, tables_dir).sprint_issues.select("sprint_id", "source_path", "row_pos", "issue_key")


def origin_sprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sprint each sprint issue started in."""
    return SprintReport(spark, tables_dir).sprint_issues.select(
        "sprint_id", "row_pos", "issue_key", I.origin_sprint("sprint_labels").alias("origin_sprint")
    )


def first_logged_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date of each sprint issue's leftmost valid work log."""
    return SprintReport(spark, tables_dir).sprint_issues.select(
        "sprint_id", "row_pos", "issue_key", I.first_logged_date("log_cells").alias("first_logged_date")
    )


def explode_worklogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid work-log cell of every landed row, typed."""
    rows = I.unique_file_rows(SprintReport(spark, tables_dir).tables.issue_rows)
    return I.explode_worklogs(rows, ["source_path", "row_pos", "issue_key"]).select(
        "source_path", "row_pos", "slot", "issue_key", "comment", "logged_at", "author", "seconds"
    )


def malformed_worklogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty work-log cell that cannot be parsed."""
    rows = I.unique_file_rows(SprintReport(spark, tables_dir).tables.issue_rows)
    return I.malformed_worklogs(rows, ["source_path", "row_pos", "issue_key"]).select(
        "source_path", "row_pos", "slot", "issue_key", "cell"
    )


def fold_accents_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw assignee text with its accent-free form."""
    rows = SprintReport(spark, tables_dir).tables.issue_rows
    names = rows.where(F.col("assignee").isNotNull()).select("assignee").distinct()
    return names.select("assignee", fold_accents("assignee").alias("folded"))


def cutoff_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollover minutes of each person of each sprint's current export, per sprint day."""
    return SprintReport(spark, tables_dir).cutoff_calendar


def assign_work_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each work log of the sprint issues credited to its working day."""
    return SprintReport(spark, tables_dir).credited_logs.select(
        "sprint_id", "row_pos", "slot", "issue_key", "logged_at", "seconds", "work_day"
    )


def sprint_worklogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited work logs whose working day falls inside the sprint."""
    return SprintReport(spark, tables_dir).sprint_logs.select(
        "sprint_id", "row_pos", "slot", "issue_key", "logged_at", "seconds", "work_day"
    )


def issue_daily_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours per sprint issue row and working day."""
    return W.issue_daily_hours(SprintReport(spark, tables_dir).sprint_logs)


def issue_sprint_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sprint hours beside the exported lifetime total, per sprint issue."""
    return SprintReport(spark, tables_dir).facts.select(
        "sprint_id", "row_pos", "issue_key", "sprint_spent_h", "total_spent_h"
    )


def issue_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-issue facts of every sprint at its current export."""
    return SprintReport(spark, tables_dir).facts.select(*B.FACT_COLUMNS)


def assignee_daily_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours per person and sprint day, zeros included."""
    return SprintReport(spark, tables_dir).daily_hours


def hours_series(spark: SparkSession, tables_dir: str, person: str = FOLLOWED_PERSON) -> DataFrame:
    """Daily hours of one person (exact folded name), or of everybody for ``All``."""
    daily = SprintReport(spark, tables_dir).daily_hours
    return daily if person == "All" else daily.where(F.col("assignee") == F.lit(person))


def worklog_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A readable label for every valid log of the sprint issues."""
    issues = SprintReport(spark, tables_dir).sprint_issues
    logs = I.explode_worklogs(issues, ["sprint_id", "row_pos", "issue_key", "assignee"])
    return logs.select(
        "sprint_id", "row_pos", "slot", "issue_key", "assignee", worklog_label(F.col("logged_at"), F.col("seconds")).alias("label")
    )


# -- workbooks -----------------------------------------------------------------


def read_planning_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook cells as long rows with their column header."""
    from sprintlens.sources.sheets import read_planning_sheets as read_sheets

    return read_sheets(SprintReport(spark, tables_dir).tables.sheet_cells)


def clean_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sprint's original plan: complete rows in sheet order."""
    return SprintReport(spark, tables_dir).plan


def clean_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours per person and capacity-sheet row; unreadable workbooks give no rows."""
    return SprintReport(spark, tables_dir).capacity


def sprint_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sprint start and end from the first and last dated capacity rows."""
    return SprintReport(spark, tables_dir).bounds


def sprint_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of every sprint, numbered from zero."""
    return SprintReport(spark, tables_dir).calendar


def cumulative_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours available per person by the end of each sprint week."""
    return SprintReport(spark, tables_dir).week_capacity


def team_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cumulative capacity per person plus the team total."""
    return SprintReport(spark, tables_dir).team_capacity


# -- board ---------------------------------------------------------------------


def sprint_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The estimate to plan against, per issue fact row."""
    r = SprintReport(spark, tables_dir)
    return B.sprint_estimate(r.facts, r.plan)


def plan_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan rank and board position of every issue fact row."""
    r = SprintReport(spark, tables_dir)
    return B.plan_order(r.facts, r.plan)


def task_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues in plan order with both estimates and both spent figures."""
    return SprintReport(spark, tables_dir).board


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board rows per counted status and sprint."""
    return B.status_counts(SprintReport(spark, tables_dir).board)


def status_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-node status tree per sprint."""
    return B.status_rollup(SprintReport(spark, tables_dir).board)


def status_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour tag of every board row's status."""
    return B.status_tags(SprintReport(spark, tables_dir).board)


def timesheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sprint and day: the weekday name and a map of hours per person."""
    from sprintlens.operators.reports import timesheet as build

    return build(SprintReport(spark, tables_dir).daily_hours)


def issue_day_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sprint issue with its zero-filled hours for every sprint date."""
    from sprintlens.operators.reports import issue_day_matrix as build

    r = SprintReport(spark, tables_dir)
    return build(r.facts, W.issue_daily_hours(r.sprint_logs), r.bounds)


# -- timelines -----------------------------------------------------------------


def resolve_assignee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full board name denoted by each plan owner's first name."""
    return SprintReport(spark, tables_dir).resolved


def assignee_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each resolved person's board rows, in board order and renumbered."""
    return SprintReport(spark, tables_dir).subject_rows.select(
        "sprint_id", "fragment", "subject_pos", "board_pos", "issue_key", "assignee"
    )


def task_situation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added, Relocated or Original for each person's board rows."""
    return SprintReport(spark, tables_dir).situated.select("sprint_id", "fragment", "board_pos", "issue_key", "situation")


def moved_away_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks planned for a person that are no longer among their board rows."""
    return SprintReport(spark, tables_dir).moved_away


def spent_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spent lane of each person's timeline."""
    return SprintReport(spark, tables_dir).spent_lane


def estimate_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate lane of each person's timeline, closed by the capacity total."""
    return SprintReport(spark, tables_dir).estimate_timeline


def timeline_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table behind each person's Gantt chart."""
    return SprintReport(spark, tables_dir).timeline_segments


def team_timeline_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The team-view Gantt table of each sprint."""
    return SprintReport(spark, tables_dir).team_timeline_segments


# -- data quality ----------------------------------------------------------------


def duplicate_issue_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue keys on more than one row of the same export file."""
    from sprintlens.operators.quality import duplicate_issue_rows as check

    return check(SprintReport(spark, tables_dir).tables.issue_rows)


def double_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files whose rows were landed more than once."""
    from sprintlens.operators.quality import double_landed_files as check

    return check(SprintReport(spark, tables_dir).tables.issue_rows)


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignee spellings of a current export that differ only by accents or spaces."""
    from sprintlens.operators.quality import name_variants as check

    return check(SprintReport(spark, tables_dir).export_rows)


def plan_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan rows the report drops or cannot match to the sprint's export."""
    from sprintlens.operators.planning import plan_rows
    from sprintlens.operators.quality import plan_validation as check

    r = SprintReport(spark, tables_dir)
    return check(plan_rows(r.plan_cells, r.plan_headers), r.export_rows)


def capacity_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity sheets breaking the weekly-capacity assumptions."""
    from sprintlens.operators.quality import capacity_validation as check

    r = SprintReport(spark, tables_dir)
    return check(r.capacity_cells, r.capacity_headers)


def spent_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sprint issues whose exported time spent disagrees with their listed logs."""
    from sprintlens.operators.quality import spent_reconciliation as check

    return check(SprintReport(spark, tables_dir).sprint_issues)


def logs_outside_sprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work logged on sprint issues whose working day falls outside the sprint."""
    from sprintlens.operators.quality import logs_outside_sprint as check

    return check(SprintReport(spark, tables_dir).credited_logs)


# -- catalog -------------------------------------------------------------------


def list_sprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sprint folder of the file catalog."""
    from sprintlens.sources.catalog import list_sprints as build

    return build(SprintReport(spark, tables_dir).tables.export_catalog)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sprint folder, the export on disk with the latest name date."""
    from sprintlens.sources.catalog import latest_snapshot as build

    return build(SprintReport(spark, tables_dir).tables.export_catalog)


def unparsed_snapshot_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export-like catalog files without a valid snapshot date."""
    from sprintlens.sources.catalog import unparsed_snapshot_names as build

    return build(SprintReport(spark, tables_dir).tables.export_catalog)


def landing_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sprints whose newest export on disk is not landed yet."""
    from sprintlens.sources.catalog import landing_backlog as build

    r = SprintReport(spark, tables_dir)
    return build(r.tables.export_catalog, r.current_exports)


# -- history and analytics -----------------------------------------------------------


def carryover_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sprint, issues carried in from earlier sprints and on to later ones."""
    from sprintlens.operators.history import carryover_issues as build

    return build(SprintReport(spark, tables_dir).sprint_issues)


def snapshot_scope_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scope changes between consecutive landed exports of each sprint."""
    from sprintlens.operators.history import snapshot_scope_changes as build

    return build(SprintReport(spark, tables_dir).tables.issue_rows)


def time_to_done(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First export listing each sprint issue, and first listing it Done."""
    from sprintlens.operators.history import time_to_done as build

    return build(SprintReport(spark, tables_dir).tables.issue_rows)


def person_sprint_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's in-sprint hours and number of sprints with hours, across all teams."""
    from sprintlens.operators.history import person_sprint_totals as build

    return build(SprintReport(spark, tables_dir).daily_hours)


def sprint_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sprint: capacity against planned, estimated and spent hours."""
    from sprintlens.operators.analytics import sprint_load as build

    r = SprintReport(spark, tables_dir)
    return build(r.board, r.plan, r.team_capacity)


def estimate_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sprint and person: sprint estimate against hours spent."""
    from sprintlens.operators.analytics import estimate_accuracy as build

    return build(SprintReport(spark, tables_dir).board)


def unplanned_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sprint: work added after planning and planned work never on the board."""
    from sprintlens.operators.analytics import unplanned_work as build

    r = SprintReport(spark, tables_dir)
    return build(r.board, r.plan)


# -- work-log feed ---------------------------------------------------------------


def stream_worklog_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every work log, kept up to date from the change feed by a stream."""
    from sprintlens.streaming import worklog_feed as S

    return S.run_worklog_state(spark, S.feed_path(tables_dir))


def stream_author_daily_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours per author and working day over the live work-log state."""
    from sprintlens.streaming import worklog_feed as S

    return S.run_author_daily_hours(spark, S.feed_path(tables_dir))


def stream_issue_spent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live total of logged time per issue."""
    from sprintlens.streaming import worklog_feed as S

    return S.run_issue_spent(spark, S.feed_path(tables_dir))


def stream_late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work-log changes recorded more than a week after the work they describe."""
    from sprintlens.streaming import worklog_feed as S

    return S.run_late_changes(spark, S.feed_path(tables_dir))


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct people logging work per project and week."""
    from sprintlens.streaming import worklog_feed as S

    return S.approx_distinct_authors(S.current_logs_batch(SprintReport(spark, tables_dir).tables.worklog_feed))


def approx_log_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of work-log durations per project."""
    from sprintlens.streaming import worklog_feed as S

    return S.approx_log_quantiles(S.current_logs_batch(SprintReport(spark, tables_dir).tables.worklog_feed))


def overlapping_worklogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current work logs that share time with others of the same author."""
    from sprintlens.operators.log_audit import overlapping_worklogs as build
    from sprintlens.streaming.worklog_feed import current_logs_batch

    return build(current_logs_batch(SprintReport(spark, tables_dir).tables.worklog_feed))


def logging_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's stretches of work, from the work-log state that a stream keeps current."""
    from sprintlens.operators.log_audit import logging_sessions as build
    from sprintlens.streaming import worklog_feed as S

    return build(S.run_worklog_state(spark, S.feed_path(tables_dir)))


def hours_as_known_on(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours per author and working day, as they were known on any later date."""
    from sprintlens.operators.log_audit import hours_as_known_on as build

    return build(SprintReport(spark, tables_dir).tables.worklog_feed)


def owner_when_logged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current work logs with their issue's status and assignee at the time of the work."""
    from sprintlens.operators.log_audit import owner_when_logged as build
    from sprintlens.streaming.worklog_feed import current_logs_batch

    return build(current_logs_batch(SprintReport(spark, tables_dir).tables.worklog_feed), issue_history(spark, tables_dir))


def completion_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each project's issues that are done after so many days."""
    from sprintlens.operators.history import completion_curve as build

    return build(SprintReport(spark, tables_dir).tables.issue_rows)


# -- landing and report tables ---------------------------------------------------


def _run_folder(spark: SparkSession, name: str) -> str:
    from sprintlens.session import checkpoint_dir
    from sprintlens.sources.table_store import fresh_folder

    return fresh_folder(spark, f"{checkpoint_dir(spark).rstrip('/')}/sprintlens-runs", name)


def hours_by_worker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sprint's hours by the account that logged them; also writes whose account each one is."""
    from sprintlens.operators import people as P
    from sprintlens.sources.table_store import publish_version, read_current

    by_account = materialize(P.hours_by_account(SprintReport(spark, tables_dir).sprint_logs))
    folder = _run_folder(spark, "account-workers")
    publish_version(P.account_workers(by_account), folder)
    return P.hours_by_worker(by_account, read_current(spark, folder))


def misspelled_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names one or two characters apart."""
    from sprintlens.operators.people import misspelled_people as build

    tables = SprintReport(spark, tables_dir).tables
    return build(tables.issue_rows, tables.cutoff_overrides)


def handover_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People ranked by the issues handed to them, directly or through others."""
    from sprintlens.operators import people as P

    return P.handover_rank(P.handovers(issue_history(spark, tables_dir)))


def stored_weekly_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct authors and typical durations of the 13 weeks up to every week, from stored weekly summaries."""
    from sprintlens.operators import week_sketches as K
    from sprintlens.sources.table_store import publish_version, read_current
    from sprintlens.streaming.worklog_feed import current_logs_batch

    folder = _run_folder(spark, "weekly-sketches")
    publish_version(K.weekly_sketches(current_logs_batch(SprintReport(spark, tables_dir).tables.worklog_feed)), folder)
    return K.trailing_weeks(read_current(spark, folder))


def rebalance_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sprint's plan with tasks moved from people above their capacity to people with free hours."""
    from sprintlens.operators.analytics import person_overload as overload
    from sprintlens.operators.rebalance import rebalance_plan as build

    r = SprintReport(spark, tables_dir)
    return build(r.shared_plan, materialize(overload(r.shared_plan, r.week_capacity)))


def finish_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of each open sprint issue to be done by the sprint's last export."""
    from sprintlens.operators import finish_odds as O

    return O.finish_odds(materialize(O.open_issues(SprintReport(spark, tables_dir).tables.issue_rows)))


def assignee_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every planned person's tasks, timeline and status tree in each sprint; returns the status trees."""
    from sprintlens.plans import person_reports as R

    folder = _run_folder(spark, "person-reports")
    R.write_person_reports(SprintReport(spark, tables_dir), folder)
    return R.read_person_reports(spark, folder)[R.STATUS_TREES]


def read_issue_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue rows parsed from raw exports, each file resolved by its own header."""
    from sprintlens.sources.exports import read_issue_exports as read

    rows, _ = read(SprintReport(spark, tables_dir).tables.export_files)
    return rows


def land_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw exports not landed yet into a new landing table; return the added rows."""
    from sprintlens.sources.landing import land_exports as land

    tables = SprintReport(spark, tables_dir).tables
    home = _run_folder(spark, "landing")
    return land(spark, tables.export_files, f"{home}/issue_rows", f"{home}/quarantine", existing=tables.issue_rows)


def stream_land_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw exports as a stream of arriving files into a new landing table."""
    from sprintlens.sources.tables import EXPORT_FILES, table_path
    from sprintlens.streaming.exports import stream_land_exports as land

    tables = SprintReport(spark, tables_dir).tables
    home = _run_folder(spark, "stream-landing")
    return land(
        spark, table_path(tables_dir, EXPORT_FILES), f"{home}/issue_rows", f"{home}/quarantine",
        f"{home}/checkpoint", existing=tables.issue_rows,
    )


def compact_issue_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The issue-row table rewritten with each file row once, as a new committed version."""
    from sprintlens.sources.landing import compact_issue_rows as compact
    from sprintlens.sources.table_store import read_current

    root = _run_folder(spark, "issue-rows")
    compact(SprintReport(spark, tables_dir).tables.issue_rows, root)
    return read_current(spark, root)


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole report job into a new report folder; returns the written board."""
    from sprintlens.plans.report_job import load_report as run

    return run(spark, tables_dir, _run_folder(spark, "report"))


def sprint_burndown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sprint and day: hours credited, cumulative hours and the sprint estimate still open."""
    from sprintlens.operators.analytics import sprint_burndown as build

    r = SprintReport(spark, tables_dir)
    return build(r.board, r.daily_hours)


def person_overload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People planned above their capacity."""
    from sprintlens.operators.analytics import person_overload as build

    r = SprintReport(spark, tables_dir)
    return build(r.plan, r.week_capacity)


def daily_logging_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours available against hours logged, per person and sprint day."""
    from sprintlens.operators.analytics import daily_logging_gaps as build

    r = SprintReport(spark, tables_dir)
    return build(r.capacity, r.daily_hours, r.facts)


def effort_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours each person's sprint tasks should really take, from how earlier estimates held."""
    from sprintlens.operators.analytics import effort_forecast as build
    from sprintlens.operators.analytics import estimate_accuracy as accuracy

    r = SprintReport(spark, tables_dir)
    return build(materialize(accuracy(r.board)), r.bounds)


def estimate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each sprint issue's estimate changed across the landed exports."""
    from sprintlens.operators.history import estimate_drift as build

    tables = SprintReport(spark, tables_dir).tables
    return build(tables.issue_rows, tables.read(ESTIMATE_ROWS))


def issue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of unchanged status, assignee and estimate of every issue."""
    from sprintlens.operators.history import issue_history as build

    return build(SprintReport(spark, tables_dir).tables.issue_rows)


def report_history(
    spark: SparkSession, tables_dir: str, sprint: str | None = None, snapshot_date: dt.date | None = None
) -> DataFrame:
    """The board of every landed export, or of one sprint and snapshot date."""
    from sprintlens.plans.report_job import choose_report

    tables = choose_report(SprintReport(spark, tables_dir).tables, sprint, snapshot_date)
    return SprintReport(spark, tables_dir, tables).board_history


def report_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sprints can be reported, how stale their exports are and how many faults they hold."""
    from sprintlens.functions.dates import folder_of
    from sprintlens.operators import quality as Q
    from sprintlens.operators.planning import plan_rows
    from sprintlens.sources.catalog import landing_backlog as backlog

    r = SprintReport(spark, tables_dir)
    sprints = (
        r.tables.export_catalog.select(F.col("folder").alias("sprint_id"))
        .unionByName(r.tables.issue_rows.select("source_path").distinct().select(folder_of("source_path").alias("sprint_id")))
        .unionByName(r.tables.sheet_cells.select("workbook_path").distinct().select(folder_of("workbook_path").alias("sprint_id")))
    )
    repeated = Q.duplicate_issue_rows(r.tables.issue_rows).join(r.current_exports, "source_path")
    one = F.lit(1).alias("n")
    counts = {
        "n_issues": r.sprint_issues.select("sprint_id", one),
        "has_bounds": r.bounds.select("sprint_id", one),
        "has_capacity": r.capacity.select("sprint_id", one),
        "n_plan_problems": Q.plan_validation(plan_rows(r.plan_cells, r.plan_headers), r.export_rows).select("sprint_id", one),
        "n_repeated_keys": repeated.select("sprint_id", one),
        "n_malformed_logs": r.sprint_issues.select("sprint_id", I.malformed_count("log_cells").alias("n")),
        "n_spent_mismatches": Q.spent_reconciliation(r.sprint_issues).select("sprint_id", one),
    }
    return Q.report_readiness(sprints, r.current_exports, backlog(r.tables.export_catalog, r.current_exports), counts)


def live_sprint_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours per sprint issue by the live work-log feed, beside those of the current export."""
    from sprintlens.streaming import worklog_feed as S

    r = SprintReport(spark, tables_dir)
    rows = r.credited_rows.select(
        "sprint_id", "row_pos", "issue_key", "assignee", "start_date", "end_date", W.sprint_seconds("credited").alias("exported_s")
    )
    return W.live_sprint_hours(materialize(rows), S.run_worklog_state(spark, S.feed_path(tables_dir)), r.tables.cutoff_overrides)


def nightly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the newly arrived exports, then report every sprint; returns the written board."""
    from sprintlens.plans.report_job import nightly_report as run

    return run(spark, SprintReport(spark, tables_dir).tables, _run_folder(spark, "nightly"))


def publish_sprint_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each sprint's issue sheet and timesheet as files; returns their lines."""
    from sprintlens.operators.reports import sheet_lines, write_sheets

    r = SprintReport(spark, tables_dir)
    r.current_exports, r.bounds = materialize(r.current_exports), materialize(r.bounds)
    landed = I.filter_sprint(I.landed_export_rows(r.tables.issue_rows, r.current_exports))
    credited = W.with_credited_logs(landed, r.bounds, r.tables.cutoff_overrides).drop("description", "log_cells")
    # facts, hours per issue and hours per person all come from these rows
    r.credited_rows = materialize(credited.dropDuplicates(["sprint_id", "row_pos"]))
    r.facts, r.daily_hours = materialize(r.facts), materialize(r.daily_hours)
    lines = materialize(sheet_lines(r.facts, W.issue_daily_hours(r.sprint_logs), r.daily_hours, r.bounds))
    write_sheets(lines, _run_folder(spark, "sheets"))
    return lines
