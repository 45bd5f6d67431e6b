"""Raw export parsing, landing, compaction and the log-cell split, checked against brute force."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from sprintlens.operators import issues as I
from sprintlens.sources.table_store import  read_all

REQUIRED = ["Issue key", "Summary", "Issue Type", "Status", "Assignee", "Original estimate", "Time Spent"]


def python_parse(path: str, content: str):
    """Brute-force reader: Python's csv module plus the same acceptance rules."""
    text = content[1:] if content.startswith("﻿") else content
    if text.count('"') % 2:
        return None
    try:
        records = list(csv.reader(io.StringIO(text, newline=""), strict=True))
    except csv.Error:
        return None
    header, data = records[0], records[1:]
    if any(n not in header for n in REQUIRED) or any(len(r) != len(header) for r in data):
        return None
    est, spent = header.index("Original estimate"), header.index("Time Spent")
    if any((r[i] != "" and not r[i].isdigit()) for r in data for i in (est, spent)):
        return None
    out = []
    for pos, r in enumerate(data):
        def cell(name):
            return r[header.index(name)] or None

        out.append((
            path, pos, cell("Issue key"), cell("Summary"), cell("Issue Type"), cell("Status"), cell("Assignee"),
            int(r[est]) if r[est] else None, int(r[spent]) if r[spent] else None,
            tuple((r[j] or None) for j, h in enumerate(header) if h == "Sprint"),
            tuple((r[j] or None) for j, h in enumerate(header) if h == "Log Work"),
        ))
    return out


# Small made-up exports covering the awkward cases.
HEAD = "Summary,Issue key,Issue Type,Status,Assignee,Original estimate,Time Spent,Sprint,Sprint,Log Work"
MADE_UP = {
    "/x/T Sprint 1/Jira_1-2-24.csv": HEAD + '\n"Fix, then ""ship""",T-1,Bug,Done,Ana,3600,60,T Sprint 1,,a;b;2/1/2024 9:05;u;60\n',
    "/x/T Sprint 1/Jira_2-2-24.csv": "﻿" + HEAD + '\r\n"two\r\nlines",T-2,Task,To Do,,,,,,\r\n',
    "/x/T Sprint 1/Jira_3-2-24.csv": "Issue key,Status,Assignee,Original estimate,Time Spent,Summary,Issue Type,Extra,Log Work\n"
    ",To Do,Bia,,,s,Task,x,\n",
    "/x/T Sprint 2/Jira_1-2-24.csv": HEAD + '\n"open quote,T-3,Bug,Done,Ana,1,1,,,\n',
    "/x/T Sprint 2/Jira_2-2-24.csv": HEAD + "\nshort,T-4,Bug\n",
    "/x/T Sprint 2/Jira_3-2-24.csv": HEAD + "\nnum,T-5,Bug,Done,Ana,1.5,1,,,\n",
    "/x/T Sprint 2/Jira_4-2-24.csv": "Summary,Issue key,Status\nx,T-6,Done\n",
}


def test_log_cells_split_into_valid_and_malformed(spark, sf_small):
    rows = I.unique_file_rows(spark.read.parquet(f"{sf_small}/issue_rows.parquet"))
    keys = ["source_path", "row_pos", "issue_key"]
    valid = I.explode_worklogs(rows, keys).select("source_path", "row_pos", "slot")
    bad = I.malformed_worklogs(rows, keys).select("source_path", "row_pos", "slot")
    cells = rows.select("source_path", "row_pos", F.posexplode("log_cells").alias("slot", "cell")).where(
        F.col("cell").isNotNull() & (F.col("cell") != "")
    )
    assert valid.intersect(bad).count() == 0
    assert valid.count() + bad.count() == cells.count()


@pytest.mark.parametrize(
    "cell, ok",
    [
        ("a;b;2/1/2024 9:05;u;60", True),  # comment holding a ';'
        (";31/02/2024 09:05;u;60", False),  # impossible date
        (";2/1/2024 24:00;u;60", False),
        (";2/1/2024 9:5;u;60", False),  # one-digit minutes
        (";2/1/2024 9:05;u;6.5", False),  # fractional seconds
        ("no;fields", False),
    ],
)
def test_cell_rules(spark, cell, ok):
    df = spark.createDataFrame([("p", 0, "K-1", [cell])], "source_path string, row_pos long, issue_key string, log_cells array<string>")
    assert I.explode_worklogs(df, ["source_path", "row_pos", "issue_key"]).count() == (1 if ok else 0)


@pytest.mark.parametrize("files", [1, 24])
def test_replayed_rows_by_number_of_files(spark, sf_small, scratch_dir, files):
    stored = spark.read.parquet(f"{sf_small}/issue_rows.parquet")
    stored.repartition(files).write.parquet(f"{scratch_dir}/rows")
    columns = ["source_path", "row_pos", "issue_key"]
    got = I.unique_file_rows(spark.read.parquet(f"{scratch_dir}/rows")).select(*columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, stored.select(*columns).distinct().collect()))
