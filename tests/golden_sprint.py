"""A small, hand-worked sprint written as the stored input tables.

Sprint ``AB Sprint 2`` runs Monday 2024-01-01 to Friday 2024-01-19. Default
rollover is 12:00; ``João Reis`` rolls over at 09:30. All names, keys and
logs are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

SPRINT = "AB Sprint 2"
FOLDER = f"/data/sprints/{SPRINT}"
EXPORT = f"{FOLDER}/Jira_22-01-24.csv"
OLDER_EXPORT = f"{FOLDER}/Jira_15-01-24.csv"
WORKBOOK = f"{FOLDER}/{SPRINT}.xlsx"
LANDED = dt.datetime(2024, 1, 22, 18, 0)
EPOCH = dt.date(1899, 12, 30)

ISSUE_COLUMNS = (
    "source_path string, row_pos bigint, issue_key string, summary string, description string, "
    "issue_type string, status string, assignee string, original_estimate bigint, time_spent bigint, "
    "sprint_labels array<string>, log_cells array<string>, landed_at timestamp_ntz"
)

# (key, summary, type, status, assignee, estimate s, spent s, sprint labels, log cells)
ISSUES = [
    ("AB-1", "Login", "Story", "Done", "Ana Lima", 14400, 12600, ["AB Sprint 1", "AB Sprint 2"],
     [";02/01/2024 12:00;u1;3600", ";02/01/2024 12:01;u2;7200", ";29/12/2023 15:00;u1;1800"]),
    ("AB-2", "Search", "Task", "In Progress", "João Reis", 28800, 14400, ["AB Sprint 2", None],
     [";03/01/2024 10:00;u2;10800", ";20/01/2024 10:00;u2;3600", None]),
    ("AB-3", "Crash", "Bug", "Review", "Ana Lima", 7200, 7200, ["AB Sprint 2", None],
     [";01/01/2024 08:00;u1;1800", "fix;04/01/2024 16:00;u1;5400", None]),
    ("AB-4", "Docs", "Task", "To Do", "Ana Lima", 3600, None, ["AB Sprint 2", None], [None, None, None]),
    ("AB-5", "Infra", "Task", "Blocked", None, None, None, ["AB Sprint 2", None], [None, None, None]),
    ("AB-6", "Later", "Task", "To Do", "João Reis", 3600, None, ["AB Sprint 20", None], [None, None, None]),
    ("AB-7", "Old", "Task", "Done", "Ana Lima", 3600, None, ["AB Sprint 1", None], [None, None, None]),
]

# Original Plan: Task, Assignee, Original estimate (AB-8 has a blank owner and is dropped).
PLAN = [("AB-2", "Joao", 8), ("AB-1", "Ana", 5), ("AB-8", None, 3), ("AB-3", "Joao", 2), ("Review", "Ana", 2), ("AB-9", "Ana", 4)]


def issue_rows() -> list[tuple]:
    rows = []
    for pos, (key, summary, kind, status, who, est, spent, labels, logs) in enumerate(ISSUES):
        rows.append((EXPORT, pos, key, summary, None, kind, status, who, est, spent, labels, logs, LANDED))
    # an older snapshot of the same sprint, which the report must not use
    rows.append((OLDER_EXPORT, 0, "AB-1", "Login", None, "Story", "To Do", "Ana Lima", 14400, None,
                 ["AB Sprint 2"], [None], LANDED - dt.timedelta(days=7)))
    return rows


def sheet_cells() -> list[tuple]:
    cells = []
    plan = "Original Plan"
    for col, name in enumerate(("Task", "Assignee", "Original estimate")):
        cells.append((WORKBOOK, plan, 0, col, "s", name))
    for row, (task, owner, hours) in enumerate(PLAN, start=1):
        cells.append((WORKBOOK, plan, row, 0, "s", task))
        if owner is not None:
            cells.append((WORKBOOK, plan, row, 1, "s", owner))
        cells.append((WORKBOOK, plan, row, 2, "n", str(hours)))
    cap = "Assignee Sprint Time"
    for col, name in enumerate(("Data", "Dia Semana", "Ana", "Joao")):
        cells.append((WORKBOOK, cap, 0, col, "s", name))
    for i in range(19):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        row = i + 1
        weekend = day.weekday() >= 5
        cells.append((WORKBOOK, cap, row, 0, "d", str((day - EPOCH).days)))
        cells.append((WORKBOOK, cap, row, 1, "s", day.strftime("%A")))
        cells.append((WORKBOOK, cap, row, 2, "s" if weekend else "n", "-" if weekend else "6"))
        if day == dt.date(2024, 1, 7):
            cells.append((WORKBOOK, cap, row, 3, "n", "2"))
        else:
            cells.append((WORKBOOK, cap, row, 3, "s" if weekend else "n", "-" if weekend else "4"))
    return cells


def write_tables(spark: SparkSession, folder: str) -> str:
    """Write the sprint as the stored input tables under ``folder``; returns ``folder``."""
    spark.createDataFrame(issue_rows(), ISSUE_COLUMNS).write.parquet(f"{folder}/issue_rows.parquet")
    spark.createDataFrame(
        sheet_cells(), "workbook_path string, sheet string, row_no int, col_no int, kind string, value string"
    ).write.parquet(f"{folder}/sheet_cells.parquet")
    spark.createDataFrame(
        [("João Reis", None, "09:30"), ("João Reis", None, "09:30"), ("Ana Lima", None, "9h30")],
        "assignee string, day date, cutoff string",
    ).write.parquet(f"{folder}/cutoff_overrides.parquet")
    return folder
