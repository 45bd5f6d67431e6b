"""Column functions: accent folding laws, rollover-time and export-name parsing, substrings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sprintlens.functions.dates import clock_minutes, export_name_date, folder_of, file_name
from sprintlens.functions.text import fold_accents, last_words


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "raw, folded",
    [
        ("João Reis", "Joao Reis"),
        ("ÂNGELA Conceição ", "ANGELA Conceicao "),  # case and the trailing space are kept
        ("Zoë Müller", "Zoe Muller"),
        ("Plain Name", "Plain Name"),
        ("Ñandú", "Ñandu"),  # only the listed Latin letters are folded
    ],
)
def test_fold_accents(spark, raw, folded):
    assert one(spark, fold_accents, raw) == folded
    assert one(spark, lambda c: fold_accents(fold_accents(c)), raw) == folded  # folding twice = once


@pytest.mark.parametrize(
    "text, minutes",
    [("09:30", 570), ("9:30", 570), ("00:00", 0), ("23:59", 1439), ("24:00", None), ("9h30", None), ("9:5", None), (" 9:30", None)],
)
def test_clock_minutes(spark, text, minutes):
    assert one(spark, clock_minutes, text) == minutes


@pytest.mark.parametrize(
    "name, day",
    [
        ("Jira_5-2-25.csv", dt.date(2025, 2, 5)),
        ("Jira_05-02-25.csv", dt.date(2025, 2, 5)),
        ("Jira_31-02-25.csv", None),  # impossible date
        ("Jira_12-13-25.csv", None),
        ("Jira_old.csv", None),
        ("Jira_05-02-25 (1).csv", None),
        ("jira_05-02-25.csv", None),
    ],
)
def test_export_name_date(spark, name, day):
    assert one(spark, export_name_date, name) == day


def test_paths(spark):
    path = "/data/sprints/ABCD Sprint 3/Jira_1-2-25.csv"
    assert one(spark, folder_of, path) == "ABCD Sprint 3"
    assert one(spark, file_name, path) == "Jira_1-2-25.csv"


def test_last_words(spark):
    assert one(spark, lambda c: last_words(c, 3), "Data ABCD Sprint 2") == "ABCD Sprint 2"
    assert one(spark, lambda c: last_words(c, 3), "S1") == "S1"
