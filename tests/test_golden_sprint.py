"""The hand-worked sprint end to end: work days, facts, board, capacity, status tree and timelines."""

from __future__ import annotations

import datetime as dt

import pytest

from sprintlens.plans import jobs
from tests import golden_sprint as G

D = dt.date


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return G.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_work_days(spark, tables):
    got = rows(jobs.assign_work_day(spark, tables), "issue_key", "logged_at", "work_day")
    assert got == [
        ("AB-1", dt.datetime(2023, 12, 29, 15, 0), D(2023, 12, 29)),
        ("AB-1", dt.datetime(2024, 1, 2, 12, 0), D(2024, 1, 1)),  # exactly at the cutoff: day before
        ("AB-1", dt.datetime(2024, 1, 2, 12, 1), D(2024, 1, 2)),
        ("AB-2", dt.datetime(2024, 1, 3, 10, 0), D(2024, 1, 3)),  # after the 09:30 override
        ("AB-2", dt.datetime(2024, 1, 20, 10, 0), D(2024, 1, 19)),  # past the end: default 12:00
        ("AB-3", dt.datetime(2024, 1, 1, 8, 0), D(2023, 12, 31)),  # first morning drops out
        ("AB-3", dt.datetime(2024, 1, 4, 16, 0), D(2024, 1, 4)),
    ]
    inside = rows(jobs.sprint_worklogs(spark, tables), "issue_key", "work_day")
    assert len(inside) == 5


def test_daily_hours(spark, tables):
    daily = jobs.assignee_daily_hours(spark, tables).collect()
    assert len(daily) == 57
    assert {r.assignee for r in daily} == {"Ana Lima", "Joao Reis", "Time"}
    nonzero = sorted((r.assignee, r.day, r.hours) for r in daily if r.hours)
    assert nonzero == [
        ("Ana Lima", D(2024, 1, 1), 1.0),
        ("Ana Lima", D(2024, 1, 2), 2.0),
        ("Ana Lima", D(2024, 1, 4), 1.5),
        ("Joao Reis", D(2024, 1, 3), 3.0),
        ("Joao Reis", D(2024, 1, 19), 1.0),
    ]
    facts = jobs.issue_facts(spark, tables).collect()
    assert sum(r.hours for r in daily) == pytest.approx(sum(r.sprint_spent_h for r in facts))


def test_board(spark, tables):
    board = rows(
        jobs.task_board(spark, tables),
        "board_pos", "issue_key", "assignee", "estimate_h", "sprint_estimate_h", "sprint_spent_h",
        "total_spent_h", "first_logged_date", "origin_sprint",
    )
    assert board == [
        (0, "AB-2", "Joao Reis", 8.0, 8.0, 4.0, 4.0, D(2024, 1, 3), "AB Sprint 2"),
        (1, "AB-4", "Ana Lima", 1.0, 1.0, 0.0, 0.0, None, "AB Sprint 2"),
        (2, "AB-5", "Time", 0.0, 0.0, 0.0, 0.0, None, "AB Sprint 2"),
        (3, "AB-6", "Joao Reis", 1.0, 1.0, 0.0, 0.0, None, "AB Sprint 20"),
        (4, "AB-1", "Ana Lima", 4.0, 5.0, 3.0, 3.5, D(2024, 1, 2), "AB Sprint 1"),
        (5, "AB-3", "Ana Lima", 2.0, 2.0, 1.5, 2.0, D(2024, 1, 1), "AB Sprint 2"),
    ]


def test_capacity(spark, tables):
    got = rows(jobs.team_capacity(spark, tables), "person", "week_no", "cum_hours")
    assert got == [
        ("All", 1, 50.0), ("All", 2, 100.0), ("All", 3, 140.0),
        ("Ana", 1, 30.0), ("Ana", 2, 60.0), ("Ana", 3, 84.0),
        ("Joao", 1, 20.0), ("Joao", 2, 40.0), ("Joao", 3, 56.0),
    ]
    bounds = jobs.sprint_bounds(spark, tables).collect()
    assert [(b.start_date, b.end_date) for b in bounds] == [(D(2024, 1, 1), D(2024, 1, 19))]


def test_status_tree(spark, tables):
    tree = {r.label: (r.parent, r.n, r.share_of_parent) for r in jobs.status_rollup(spark, tables).collect()}
    root = "AB Sprint 2 - N° tasks"
    assert tree == {
        root: (None, 5, None),
        "Done": (root, 1, 0.2),
        "Not Done": (root, 4, 0.8),
        "In Progress": ("Not Done", 1, 0.25),
        "Review": ("Not Done", 1, 0.25),
        "To Do": ("Not Done", 2, 0.5),
    }


def test_person_timeline(spark, tables):
    resolved = rows(jobs.resolve_assignee(spark, tables), "fragment", "full_name")
    assert resolved == [("Ana", "Ana Lima"), ("Joao", "Joao Reis")]
    seg = [r for r in jobs.timeline_segments(spark, tables).collect() if r.fragment == "Ana"]

    def lane(name):
        return sorted((r.seq, r.label, r.situation, r.start_h, r.duration_h) for r in seg if r.lane == name)

    assert lane("estimate") == [
        (0, "AB-4", "Added", 0.0, 1.0),
        (1, "AB-1", "Original", 1.0, 5.0),
        (2, "AB-3", "Relocated", 6.0, 2.0),
        (3, "Review", "Original", 8.0, 2.0),
        (4, "AB-9", "Relocated", 10.0, 4.0),
    ]
    assert lane("spent") == [
        (0, "S_AB-3", "Relocated", 0.0, 1.5),
        (1, "S_AB-1", "Original", 1.5, 3.0),
        (2, "S_AB-4", "Added", 4.5, 0.0),
    ]
    assert lane("total") == [(0, "Total", None, 0.0, 84.0)]
    assert [r[3] for r in lane("deadline")] == [30.0, 60.0, 84.0]
    series = {r.series for r in seg if r.lane == "estimate"}
    assert series == {"Estimate - Added", "Estimate - Original", "Estimate - Relocated"}


def test_team_timeline_never_relocates(spark, tables):
    seg = jobs.team_timeline_segments(spark, tables).collect()
    estimate = sorted((r.seq, r.label, r.situation) for r in seg if r.lane == "estimate")
    # the first board row belongs to Joao: his plan rows on no board row are appended (none here)
    assert [e[1] for e in estimate] == ["AB-2", "AB-4", "AB-5", "AB-6", "AB-1", "AB-3"]
    assert {e[2] for e in estimate} == {"Original", "Added"}
    total = [r for r in seg if r.lane == "total"]
    assert [(t.start_h, t.duration_h) for t in total] == [(0.0, 140.0)]


def test_segments_touch_end_to_end(spark, tables):
    seg = jobs.timeline_segments(spark, tables).collect()
    for lane in ("estimate", "spent"):
        for frag in {r.fragment for r in seg}:
            parts = sorted((r.seq, r.start_h, r.duration_h) for r in seg if r.lane == lane and r.fragment == frag)
            for (_, s0, d0), (_, s1, _) in zip(parts, parts[1:]):
                assert s1 == pytest.approx(s0 + d0)


def test_exact_sprint_match_and_unplanned_last(spark, tables):
    from sprintlens.operators import board as B
    from sprintlens.operators import issues as I
    from sprintlens.plans.report import SprintReport

    report = SprintReport(spark, tables)
    exact = {r.issue_key for r in I.filter_sprint(report.export_rows, match="exact").collect()}
    assert exact == {"AB-1", "AB-2", "AB-3", "AB-4", "AB-5"}  # AB-6 (AB Sprint 20) only matches as a substring
    order = [r.issue_key for r in B.task_board(report.facts, report.plan, unplanned="last").orderBy("board_pos").collect()]
    assert order == ["AB-2", "AB-1", "AB-3", "AB-4", "AB-5", "AB-6"]


def test_regex_tags(spark):
    from sprintlens.operators.board import tag_by_pattern

    df = spark.createDataFrame([("Done",), ("In Review",), (None,), ("To Do",)], "status string")
    tagged = tag_by_pattern(df, "status", [("^Done$", "green"), ("Review", "blue")], default="none")
    assert [r.tag for r in tagged.collect()] == ["green", "blue", "none", "none"]
