"""Wide views checked against brute force built from their long sources."""

from __future__ import annotations

from sprintlens.plans import jobs


def test_issue_day_matrix(spark, sf_small):
    daily = {(r.sprint_id, r.row_pos, r.work_day): r.hours for r in jobs.issue_daily_hours(spark, sf_small).collect()}
    days = {}
    for r in jobs.sprint_calendar(spark, sf_small).collect():
        days.setdefault(r.sprint_id, []).append(r.day)
    rows = jobs.issue_day_matrix(spark, sf_small).collect()
    assert len(rows) == jobs.issue_facts(spark, sf_small).count()
    for r in rows:
        assert dict(r.hours) == {d: daily.get((r.sprint_id, r.row_pos, d), 0.0) for d in days[r.sprint_id]}


def test_timesheet(spark, sf_small):
    daily = jobs.assignee_daily_hours(spark, sf_small).collect()
    want = {}
    for r in daily:
        want.setdefault((r.sprint_id, r.day), {})[r.assignee] = r.hours
    sheet = jobs.timesheet(spark, sf_small).collect()
    assert {(r.sprint_id, r.day): dict(r.hours) for r in sheet} == want
    assert all(r.weekday == r.day.strftime("%A") for r in sheet)


def test_worklog_labels(spark, sf_small):
    from sprintlens.operators import issues as I
    from sprintlens.plans.report import SprintReport

    issues = SprintReport(spark, sf_small).sprint_issues
    logs = I.explode_worklogs(issues, ["sprint_id", "row_pos", "issue_key", "assignee"]).collect()
    want = {(r.sprint_id, r.row_pos, r.slot): f"{r.logged_at:%d/%m/%Y %H:%M} - {r.seconds / 3600!r}hs" for r in logs}
    got = {(r.sprint_id, r.row_pos, r.slot): r.label for r in jobs.worklog_labels(spark, sf_small).collect()}
    assert got == want
