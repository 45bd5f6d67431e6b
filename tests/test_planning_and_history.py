"""Reports on planning, live hours and history against plain Python over their inputs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from sprintlens.functions.dates import export_name_date, file_name, folder_of
from sprintlens.operators.reports import one_sheet
from sprintlens.operators.worklogs import with_person_cutoffs
from sprintlens.plans import jobs
from sprintlens.plans.report import SprintReport
from sprintlens.sources.tables import read_table
from tests import golden_sprint as G


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return G.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def same(got, expected):
    """Equal dictionaries of tuples, up to rounding."""
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values) if None not in values else got[key] == values, key


def test_overload_of_the_golden_sprint(spark, golden):
    got = {(r.person): tuple(r)[2:] for r in jobs.person_overload(spark, golden).collect()}
    # Ana: 15 working days of 6 hours; Joao: 15 of 4 and 2 on a Sunday.
    planned = {person: (r[0], r[1], r[3]) for person, r in got.items()}
    assert planned == {"Ana": (3, 11.0, False), "Joao": (2, 10.0, False)}


def test_overload_without_capacity_is_unknown(spark):
    from sprintlens.operators.analytics import person_overload

    plan = spark.createDataFrame([("S", "Ana", 5.0), ("S", "Ana", 5.0), ("S", "Rui", 1.0)], "sprint_id string, owner string, estimate_h double")
    weeks = spark.createDataFrame([("S", "Ana", 3, 9.0), ("S", "Eva", 3, 0.0), ("S", "Eva", 2, 9.0)], "sprint_id string, person string, week_no int, cum_hours double")
    got = {r.person: tuple(r)[2:] for r in person_overload(plan, weeks).collect()}
    assert got == {"Ana": (2, 10.0, 9.0, True), "Rui": (1, 1.0, None, None), "Eva": (0, 0.0, 0.0, False)}


def test_logging_gaps_of_the_golden_sprint(spark, golden):
    got = {(r.person, r.day.day): (r.available_h, r.logged_h, r.short) for r in jobs.daily_logging_gaps(spark, golden).collect()}
    assert len(got) == 38
    assert got["Ana", 2] == (6.0, 2.0, True)
    assert got["Joao", 3] == (4.0, 3.0, True)
    assert got["Joao", 7] == (2.0, 0.0, True)
    assert got["Ana", 6] == (0.0, 0.0, False)


def test_forecast_uses_earlier_sprints_only(spark, tables):
    bounds = {r.sprint_id: (r.start_date, r.end_date) for r in jobs.sprint_bounds(spark, tables).collect()}
    accuracy = jobs.estimate_accuracy(spark, tables).collect()
    expected = {}
    for row in accuracy:
        past = [p for p in accuracy if p.assignee == row.assignee and bounds[p.sprint_id][1] < bounds[row.sprint_id][0]]
        estimate, spent = sum(p.estimate_h for p in past), sum(p.spent_h for p in past)
        forecast = row.estimate_h * spent / estimate if estimate else row.estimate_h
        expected[row.sprint_id, row.assignee] = (row.estimate_h, len(past), estimate, spent, forecast, row.spent_h)
    same({tuple(r)[:2]: tuple(r)[2:] for r in jobs.effort_forecast(spark, tables).collect()}, expected)


def test_estimate_drift(spark, tables):
    fields = ["source_path", "row_pos", "issue_key", "sprint_labels", "original_estimate"]
    rows = read_table(spark, tables, "issue_rows").select(*fields).unionByName(read_table(spark, tables, "estimate_rows").select(*fields))
    seen = {}
    for r in rows.withColumns({"sprint": folder_of("source_path"), "day": export_name_date(file_name("source_path"))}).collect():
        if r.day and any(label and r.sprint in label for label in r.sprint_labels):
            exports = seen.setdefault((r.sprint, r.issue_key), {})
            place = (r.day, r.source_path)
            exports[place] = min(exports.get(place, (r.row_pos, r.original_estimate)), (r.row_pos, r.original_estimate), key=lambda x: x[0])
    expected = {}
    for key, exports in seen.items():
        places = sorted(exports)
        values = [exports[place][1] for place in places]
        changes = [place[0] for place, before, after in zip(places[1:], values, values[1:]) if before != after]
        drift = None if None in (values[0], values[-1]) else values[-1] - values[0]
        expected[key] = (len(values), values[0], values[-1], drift, len(changes), changes[-1] if changes else None)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.estimate_drift(spark, tables).collect()} == expected


def test_issue_history(spark, tables):
    from sprintlens.functions.text import fold_accents

    rows = read_table(spark, tables, "issue_rows").withColumn("day", export_name_date(file_name("source_path"))).where("day is not null")
    shown = defaultdict(dict)
    for r in sorted(rows.withColumn("who", fold_accents("assignee")).collect(), key=lambda r: (r.source_path, r.row_pos)):
        shown[r.issue_key].setdefault(r.day, (r.status, r.who and r.who.strip(), r.original_estimate))
    expected = set()
    for key, days in shown.items():
        periods = [(state, [day for day, _ in run]) for state, run in groupby(sorted(days.items(), key=lambda x: x[0]), key=lambda x: x[1])]
        ends = [days[0] for _, days in periods[1:]] + [None]
        expected |= {(key, days[0], end, *state, len(days)) for (state, days), end in zip(periods, ends)}
    assert {tuple(r) for r in jobs.issue_history(spark, tables).collect()} == expected


def test_current_exports_in_the_report_history_equal_the_board(spark, tables):
    history = jobs.report_history(spark, tables)
    report = SprintReport(spark, tables)
    current = history.join(report.current_exports.select("source_path"), "source_path", "left_semi")
    board = report.board
    assert sorted(map(repr, current.select(*board.columns).collect())) == sorted(map(repr, board.collect()))


def test_ready_sprints_are_those_on_the_board(spark, tables):
    ready = jobs.report_readiness(spark, tables).collect()
    assert len({r.sprint_id for r in ready}) == len(ready)
    assert {r.sprint_id for r in ready if r.reported} == {r.sprint_id for r in jobs.task_board(spark, tables).select("sprint_id").distinct().collect()}
    malformed = jobs.spent_reconciliation(spark, tables).groupBy("sprint_id").agg(F.sum("n_malformed"), F.count("*")).collect()
    assert {r.sprint_id: tuple(r)[8:10] for r in ready if r.n_spent_mismatches} == {r[0]: (r[1], r[2]) for r in malformed}


def test_live_hours(spark, tables):
    report = SprintReport(spark, tables)
    cutoffs = defaultdict(dict)
    for r in report.cutoff_calendar.collect():
        cutoffs[r.sprint_id, r.assignee][r.day] = r.cutoff_min
    logs = defaultdict(list)
    for r in jobs.stream_worklog_state(spark, tables).collect():
        logs[r.issue_key].append((r.started, r.seconds or 0))
    expected = {}
    for r in report.credited_rows.collect():
        live = 0
        for started, seconds in logs[r.issue_key]:
            cutoff = cutoffs[r.sprint_id, r.assignee].get(started.date(), 720)
            day = started.date() - dt.timedelta(days=started.hour * 60 + started.minute <= cutoff)
            live += seconds if r.start_date <= day <= r.end_date else 0
        exported = sum(log.seconds for log in r.credited if log.in_sprint)
        expected[r.sprint_id, r.row_pos] = (exported, live, live - exported)
    assert {(r.sprint_id, r.row_pos): tuple(r)[4:] for r in jobs.live_sprint_hours(spark, tables).collect()} == expected


def test_published_sheets(spark, golden):
    lines = jobs.publish_sprint_sheets(spark, golden)
    widths = lines.groupBy("sprint_id", "sheet").agg(F.count_distinct(F.size("cells")), F.count("*")).collect()
    # six issues, AB-6 among them: its label "AB Sprint 20" contains the sprint's name
    assert {tuple(r)[1:] for r in widths} == {("issues", 1, 7), ("timesheet", 1, 20)}
    issues = one_sheet(lines, G.SPRINT, "issues").collect()
    assert issues[0]["Assignee"] == "Ana Lima" and issues[0]["02/01/2024"] == "2.0" and issues[0]["Time Spent Sprint"] == "3.0"
    assert issues[3]["Init Spent Date"] is None
    days = one_sheet(lines, G.SPRINT, "timesheet").collect()
    assert days[0].asDict() == {"Date": "01/01/2024", "Week Day": "Monday", "Ana Lima": "1.0", "Joao Reis": "0.0", "Time": "0.0"}


def test_rollover_times_reach_every_row_of_a_busy_person(spark):
    rows = spark.createDataFrame([(place, "Ana" if place % 2 else None) for place in range(200)], "row_pos long, assignee string")
    overrides = spark.createDataFrame([("Ana", None, "09:30")], "assignee string, day date, cutoff string")
    got = with_person_cutoffs(rows, overrides).groupBy("assignee", "standing_cutoff").count().collect()
    assert {tuple(r) for r in got} == {("Ana", 570, 100), (None, None, 100)}
