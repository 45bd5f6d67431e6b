"""Steps over large tables: which rows are sent between tasks, and where they are sorted."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

import pytest
from sprintlens.operators.reports import write_sheets
from sprintlens.plans.report import SprintReport
from sprintlens.streaming import worklog_feed as S


def issue_row(path: str, row_pos: int, key: str, status: str = "Open", day: int = 1) -> tuple:
    label = path.split("/")[-2]
    return (path, row_pos, key, "s", None, "Task", status, None, None, None, [label], [], dt.datetime(2025, 1, day))


def plan_of(df) -> str:
    """The physical plan, without the copy of it that adaptive execution starts from."""
    return df._jdf.queryExecution().executedPlan().toString()


def sorts_whole_files(df) -> bool:
    """True if a scan's rows are sorted before they are sent on: the lowest exchange has a sort below it."""
    return any(line.lstrip(" :+-").startswith("Sort") for line in plan_of(df).split("Exchange")[-1].splitlines())


def test_distinct_authors_take_little_memory_for_small_projects(spark):
    made = [(n, n, f"P{n % 3}-1", "created", f"a{n % 7}", dt.datetime(2025, 1, 6), 60, None, dt.datetime(2025, 1, 7)) for n in range(42)]
    authors = S.approx_distinct_authors(S.current_logs_batch(spark.createDataFrame(made, S.FEED_SCHEMA)))
    assert sorted((r.project, round(r.authors)) for r in authors.collect()) == [("P0", 7), ("P1", 7), ("P2", 7)]
    assert "hll_sketch_agg" in plan_of(authors) and not sorts_whole_files(authors)


def test_sheets_of_a_sprint_are_written_by_one_task(spark, scratch_dir):
    lines = [(f"A Sprint {n}", sheet, 0, [sheet]) for n in range(9) for sheet in ("issues", "timesheet")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_sheets(spark.createDataFrame(lines, "sprint_id string, sheet string, line_no long, cells array<string>"), f"{scratch_dir}/sheets")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = {}
    for file in Path(scratch_dir).glob("sheets/sprint_id=*/sheet=*/part-*"):
        tasks.setdefault(file.parts[-3], []).append(file.name.split("-")[1])
    assert len(tasks) == 9 and all(len(written) == 2 and len(set(written)) == 1 for written in tasks.values())


def test_lists_of_words_are_not_gathered_in_the_driver(spark):
    spelling = pytest.importorskip("sprintlens.llm.spelling")
    words = spark.createDataFrame([("rivers", 50), ("river", 9), ("rivera", 1), ("meadow", 7)], "word string, n long")
    near = spelling.near_words(words)
    assert sorted(map(tuple, near.collect())) == [
        ("river", "rivera", 1), ("river", "rivers", 50), ("rivera", "river", 9), ("rivera", "rivers", 50), ("rivers", "river", 9), ("rivers", "rivera", 1)
    ]
    assert "Broadcast" not in plan_of(near) and "Broadcast" not in plan_of(spelling.spelling_variants(words))
