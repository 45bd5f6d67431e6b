"""Wide report views: the timesheet and the issue-by-day matrix.

Spreadsheet-style "one column per person / per date" layouts grow with the
data, so across many sprints they are carried as map columns, one row per day
or issue. :func:`pivot_timesheet` turns one sprint into literal columns when a
flat table is wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.functions.labels import plain_decimal

ISSUE_HEADER = (
    "Assignee", "Summary", "Issue key", "Issue Type", "Status", "Original estimate", "Total Time Spent",
    "Init Spent Date", "Original Sprint",
)


def timesheet(daily_hours: DataFrame) -> DataFrame:
    """One row per sprint day: weekday name and ``hours`` as a person → hours map."""
    return daily_hours.groupBy("sprint_id", "day").agg(
        F.date_format("day", "EEEE").alias("weekday"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("assignee", "hours")))).alias("hours"),
    ).select("sprint_id", "day", "weekday", "hours")


def pivot_timesheet(daily_hours: DataFrame, sprint_id: str, people: list[str]) -> DataFrame:
    """One sprint's timesheet with a literal hours column per person (in the order given)."""
    one = daily_hours.where(F.col("sprint_id") == sprint_id)
    wide = one.groupBy("day").pivot("assignee", people).agg(F.sum("hours")).na.fill(0.0)
    return wide.select("day", F.date_format("day", "EEEE").alias("weekday"), *people).orderBy("day")


def issue_day_matrix(facts: DataFrame, issue_daily: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each sprint issue row with ``hours``: a date → hours map over every sprint day, zero-filled.

    The logged days of a row are gathered into a small map (one entry per day
    with hours); the sprint's dates come from its bounds. The zero-filled map
    is then built inside each row, so no issue × day pairs are ever joined.
    """
    logged = issue_daily.groupBy("sprint_id", "row_pos").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("work_day"), F.col("hours")))).alias("_logged")
    )
    days = F.sequence(F.col("start_date"), F.col("end_date"), F.expr("interval 1 day"))
    filled = F.map_from_arrays(
        days, F.transform(days, lambda d: F.coalesce(F.try_element_at(F.col("_logged"), d), F.lit(0.0)))
    )
    return (
        facts.select("sprint_id", "row_pos", "issue_key", "assignee")
        .join(bounds.select("sprint_id", "start_date", "end_date"), "sprint_id")
        .join(logged, ["sprint_id", "row_pos"], "left")
        .select("sprint_id", "row_pos", "issue_key", "assignee", filled.alias("hours"))
    )


def sheet_lines(facts: DataFrame, issue_daily: DataFrame, daily_hours: DataFrame, bounds: DataFrame) -> DataFrame:
    """The lines of each sprint's two sheets, ``issues`` and ``timesheet``, as arrays of texts.

    Line 0 is the header. Issues have a column per sprint date, the timesheet one
    per person; all lines of a sheet have equally many cells.
    """

    def date_text(day: Column) -> Column:
        return F.date_format(day, "dd/MM/yyyy")

    def texts(hours: Column) -> Column:
        return F.transform(hours, plain_decimal)

    matrix = issue_day_matrix(facts, issue_daily, bounds).select("sprint_id", "row_pos", "hours")
    issues = facts.join(matrix, ["sprint_id", "row_pos"]).select(
        "sprint_id",
        F.lit("issues").alias("sheet"),
        F.row_number().over(Window.partitionBy("sprint_id").orderBy("row_pos")).alias("line_no"),
        F.concat(
            F.array(
                "assignee", "summary", "issue_key", "issue_type", "status", plain_decimal(F.col("estimate_h")),
                plain_decimal(F.col("total_spent_h")), date_text(F.col("first_logged_date")), "origin_sprint",
            ),
            texts(F.map_values("hours")),
            F.array(plain_decimal(F.col("sprint_spent_h"))),
        ).alias("cells"),
    )
    dates = F.transform(F.sequence("start_date", "end_date", F.expr("interval 1 day")), date_text)
    issues_header = bounds.join(facts.select("sprint_id").distinct(), "sprint_id", "left_semi").select(
        "sprint_id",
        F.lit("issues").alias("sheet"),
        F.lit(0).alias("line_no"),
        F.concat(F.array(*map(F.lit, ISSUE_HEADER)), dates, F.array(F.lit("Time Spent Sprint"))).alias("cells"),
    )
    days = daily_hours.groupBy("sprint_id", "day").agg(
        F.array_sort(F.collect_list(F.struct("assignee", "hours"))).alias("people")
    )
    timesheet_lines = days.select(
        "sprint_id",
        F.lit("timesheet").alias("sheet"),
        F.row_number().over(Window.partitionBy("sprint_id").orderBy("day")).alias("line_no"),
        F.concat(F.array(date_text(F.col("day")), F.date_format("day", "EEEE")), texts(F.col("people.hours"))).alias("cells"),
    )
    timesheet_header = days.groupBy("sprint_id").agg(F.min("people.assignee").alias("people")).select(
        "sprint_id",
        F.lit("timesheet").alias("sheet"),
        F.lit(0).alias("line_no"),
        F.concat(F.array(F.lit("Date"), F.lit("Week Day")), "people").alias("cells"),
    )
    lines = issues_header.unionByName(issues).unionByName(timesheet_header).unionByName(timesheet_lines)
    return lines.withColumn("line_no", F.col("line_no").cast("bigint"))


def write_sheets(lines: DataFrame, folder: str) -> None:
    """Write one CSV file per sprint and sheet under a new ``folder``, header first.

    One task writes both sheets of a sprint, so each sprint's folder is made and moved once.
    """
    quoted = F.transform("cells", lambda cell: F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')))
    text = F.array_join(quoted, ",", "")
    (
        lines.select("sprint_id", "sheet", "line_no", text.alias("line"))
        .repartition("sprint_id")
        .sortWithinPartitions("sprint_id", "sheet", "line_no")
        .drop("line_no")
        .write.partitionBy("sprint_id", "sheet")
        .text(folder)
    )


def one_sheet(lines: DataFrame, sprint_id: str, sheet: str) -> DataFrame:
    """One sprint's sheet as a flat table with the header's names as columns."""
    chosen = lines.where((F.col("sprint_id") == sprint_id) & (F.col("sheet") == sheet))
    header = chosen.where("line_no = 0").first()
    if header is None:
        raise ValueError(f"no sheet {sheet!r} of sprint {sprint_id!r}")
    columns = [F.col("cells")[place].alias(name) for place, name in enumerate(header["cells"])]
    return chosen.where("line_no > 0").orderBy("line_no").select(*columns)
