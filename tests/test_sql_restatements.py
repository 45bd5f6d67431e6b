"""Each report job against its plain-SQL restatement, on the stored tables."""

from __future__ import annotations

import pytest

from sprintlens.plans import jobs
from sprintlens.plans import sql_restatements as R
from tests.compare import assert_same_rows

CASES = {
    "filter_sprint": (jobs.filter_sprint, R.FILTER_SPRINT_SQL),
    "origin_sprint": (jobs.origin_sprint, R.ORIGIN_SPRINT_SQL),
    "first_logged_date": (jobs.first_logged_date, R.FIRST_LOGGED_DATE_SQL),
    "cutoff_calendar": (jobs.cutoff_calendar, R.CUTOFF_CALENDAR_SQL),
    "assign_work_day": (jobs.assign_work_day, R.ASSIGN_WORK_DAY_SQL),
    "sprint_worklogs": (jobs.sprint_worklogs, R.SPRINT_WORKLOGS_SQL),
    "issue_daily_hours": (jobs.issue_daily_hours, R.ISSUE_DAILY_HOURS_SQL),
    "issue_sprint_hours": (jobs.issue_sprint_hours, R.ISSUE_SPRINT_HOURS_SQL),
    "issue_facts": (jobs.issue_facts, R.ISSUE_FACTS_SQL),
    "assignee_daily_hours": (jobs.assignee_daily_hours, R.ASSIGNEE_DAILY_HOURS_SQL),
    "hours_series": (jobs.hours_series, R.HOURS_SERIES_SQL),
    "fold_accents": (jobs.fold_accents_map, R.FOLD_ACCENTS_SQL),
    "clean_plan": (jobs.clean_plan, R.CLEAN_PLAN_SQL),
    "clean_capacity": (jobs.clean_capacity, R.CLEAN_CAPACITY_SQL),
    "sprint_bounds": (jobs.sprint_bounds, R.SPRINT_BOUNDS_SQL),
    "sprint_calendar": (jobs.sprint_calendar, R.SPRINT_CALENDAR_SQL),
    "cumulative_capacity": (jobs.cumulative_capacity, R.CUMULATIVE_CAPACITY_SQL),
    "team_capacity": (jobs.team_capacity, R.TEAM_CAPACITY_SQL),
    "list_sprints": (jobs.list_sprints, R.LIST_SPRINTS_SQL),
    "latest_snapshot": (jobs.latest_snapshot, R.LATEST_SNAPSHOT_SQL),
    "unparsed_snapshot_names": (jobs.unparsed_snapshot_names, R.UNPARSED_SNAPSHOT_NAMES_SQL),
    "duplicate_issue_rows": (jobs.duplicate_issue_rows, R.DUPLICATE_ISSUE_ROWS_SQL),
    "double_landed_files": (jobs.double_landed_files, R.DOUBLE_LANDED_FILES_SQL),
    "name_variants": (jobs.name_variants, R.NAME_VARIANTS_SQL),
    "status_counts": (jobs.status_counts, R.STATUS_COUNTS_SQL),
    "task_board": (jobs.task_board, R.TASK_BOARD_SQL),
    "plan_order": (jobs.plan_order, R.PLAN_ORDER_SQL),
    "sprint_estimate": (jobs.sprint_estimate, R.SPRINT_ESTIMATE_SQL),
    "status_rollup": (jobs.status_rollup, R.STATUS_ROLLUP_SQL),
    "status_tags": (jobs.status_tags, R.STATUS_TAGS_SQL),
    "estimate_accuracy": (jobs.estimate_accuracy, R.ESTIMATE_ACCURACY_SQL),
    "unplanned_work": (jobs.unplanned_work, R.UNPLANNED_WORK_SQL),
    "explode_worklogs": (jobs.explode_worklogs, R.EXPLODE_WORKLOGS_SQL),
    "malformed_worklogs": (jobs.malformed_worklogs, R.MALFORMED_WORKLOGS_SQL),
    "read_planning_sheets": (jobs.read_planning_sheets, R.READ_PLANNING_SHEETS_SQL),
    "logs_outside_sprint": (jobs.logs_outside_sprint, R.LOGS_OUTSIDE_SPRINT_SQL),
    "time_to_done": (jobs.time_to_done, R.TIME_TO_DONE_SQL),
    "person_sprint_totals": (jobs.person_sprint_totals, R.PERSON_SPRINT_TOTALS_SQL),
    "stream_worklog_state": (jobs.stream_worklog_state, R.STREAM_WORKLOG_STATE_SQL),
    "stream_issue_spent": (jobs.stream_issue_spent, R.STREAM_ISSUE_SPENT_SQL),
    "stream_author_daily_hours": (jobs.stream_author_daily_hours, R.STREAM_AUTHOR_DAILY_HOURS_SQL),
    "stream_late_changes": (jobs.stream_late_changes, R.STREAM_LATE_CHANGES_SQL),
    "resolve_assignee": (jobs.resolve_assignee, R.RESOLVE_ASSIGNEE_SQL),
    "assignee_issues": (jobs.assignee_issues, R.ASSIGNEE_ISSUES_SQL),
    "task_situation": (jobs.task_situation, R.TASK_SITUATION_SQL),
    "moved_away_tasks": (jobs.moved_away_tasks, R.MOVED_AWAY_TASKS_SQL),
    "spent_timeline": (jobs.spent_timeline, R.SPENT_TIMELINE_SQL),
    "estimate_timeline": (jobs.estimate_timeline, R.ESTIMATE_TIMELINE_SQL),
    "load_report": (jobs.load_report, R.LOAD_REPORT_SQL),
    "compact_issue_rows": (jobs.compact_issue_rows, R.COMPACT_ISSUE_ROWS_SQL),
    "landing_backlog": (jobs.landing_backlog, R.LANDING_BACKLOG_SQL),
    "sprint_load": (jobs.sprint_load, R.SPRINT_LOAD_SQL),
    "carryover_issues": (jobs.carryover_issues, R.CARRYOVER_ISSUES_SQL),
    "spent_reconciliation": (jobs.spent_reconciliation, R.SPENT_RECONCILIATION_SQL),
    "snapshot_scope_changes": (jobs.snapshot_scope_changes, R.SNAPSHOT_SCOPE_CHANGES_SQL),
    "timeline_segments": (jobs.timeline_segments, R.TIMELINE_SEGMENTS_SQL),
    "team_timeline_segments": (jobs.team_timeline_segments, R.TEAM_TIMELINE_SEGMENTS_SQL),
    "plan_validation": (jobs.plan_validation, R.PLAN_VALIDATION_SQL),
    "capacity_validation": (jobs.capacity_validation, R.CAPACITY_VALIDATION_SQL),
    "sprint_burndown": (jobs.sprint_burndown, R.SPRINT_BURNDOWN_SQL),
    "overlapping_worklogs": (jobs.overlapping_worklogs, R.OVERLAPPING_WORKLOGS_SQL),
    "logging_sessions": (jobs.logging_sessions, R.LOGGING_SESSIONS_SQL),
    "hours_as_known_on": (jobs.hours_as_known_on, R.HOURS_AS_KNOWN_ON_SQL),
    "owner_when_logged": (jobs.owner_when_logged, R.OWNER_WHEN_LOGGED_SQL),
    "completion_curve": (jobs.completion_curve, R.COMPLETION_CURVE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    tables_dir = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
