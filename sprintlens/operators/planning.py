"""Workbook operators: the original plan, the capacity sheet, sprint bounds,
the sprint calendar and weekly capacity.

Inputs are the long rows of :func:`sprintlens.sources.sheets.read_planning_sheets`.
A workbook's sheets are small, so per-sprint windows here stay bounded by one
sheet's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.functions.dates import sheet_serial_date

# Fixed header names of the two sheets.
TASK, OWNER, ESTIMATE = "Task", "Assignee", "Original estimate"
DATE, WEEKDAY = "Data", "Dia Semana"

# Sheet rows (0-based data positions) that make up the three sprint weeks, inclusive.
WEEK_ROWS = ((1, 0, 5), (2, 7, 12), (3, 14, 17))

TEAM = "All"


def plan_rows(plan_cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Every data row of the plan sheet with its fields and whether it is complete.

    A row is complete when each header column of its sheet has a cell and its
    estimate is a number. ``headers`` holds the plan sheet's header cells.
    A sheet holds at most one cell per row and column, so plain counts
    suffice (no distinct-count aggregation level).
    """
    width = headers.groupBy("sprint_id").agg(F.count("*").alias("width"))
    rows = plan_cells.groupBy("sprint_id", "row_pos").agg(
        F.count(F.when(F.col("header").isNotNull(), F.col("col_no"))).alias("filled"),
        F.max(F.when(F.col("header") == TASK, F.col("value"))).alias("task"),
        F.max(F.when(F.col("header") == OWNER, F.col("value"))).alias("owner"),
        F.max(F.when((F.col("header") == ESTIMATE) & (F.col("kind") == "n"), F.col("value").try_cast("double"))).alias("estimate_h"),
    )
    complete = (
        (F.col("filled") == F.col("width"))
        & F.col("estimate_h").isNotNull()
        & F.col("task").isNotNull()
        & F.col("owner").isNotNull()
    )
    return rows.join(width, "sprint_id", "left").withColumn("complete", F.coalesce(complete, F.lit(False)))


def clean_plan(plan_cells: DataFrame, headers: DataFrame) -> DataFrame:
    """The complete plan rows in sheet order, renumbered ``plan_pos`` 0, 1, … per sprint."""
    order = Window.partitionBy("sprint_id").orderBy("row_pos")
    return (
        plan_rows(plan_cells, headers)
        .where("complete")
        .select(
            "sprint_id",
            (F.row_number().over(order) - 1).cast("bigint").alias("plan_pos"),
            F.col("task").alias("issue_key"),
            "owner",
            "estimate_h",
        )
    )


def capacity_person_cells(capacity_cells: DataFrame) -> DataFrame:
    """Cells of the person columns (every header but the date and weekday)."""
    return capacity_cells.where(F.col("header").isNotNull() & ~F.col("header").isin(DATE, WEEKDAY)).select(
        "sprint_id",
        "row_pos",
        "col_no",
        F.col("header").alias("person"),
        "value",
        F.when(F.col("value") == "-", F.lit(0.0))
        .when(F.col("kind") == "n", F.col("value").try_cast("double"))
        .alias("hours"),
    )


def capacity_dates(capacity_cells: DataFrame) -> DataFrame:
    """``(sprint_id, row_pos, day)`` for every row holding a readable date cell."""
    return (
        capacity_cells.where(F.col("header") == DATE)
        .select("sprint_id", "row_pos", sheet_serial_date("value").alias("day"))
        .where(F.col("day").isNotNull())
    )


def rejected_capacity(capacity_cells: DataFrame) -> DataFrame:
    """Sprints whose capacity sheet holds unreadable hours, with the number of such cells."""
    return (
        capacity_person_cells(capacity_cells)
        .where(F.col("hours").isNull())
        .groupBy("sprint_id")
        .agg(F.count("*").alias("n"), F.first("value").alias("example"))
    )


def clean_capacity(capacity_cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Hours per person and sheet row; workbooks with unreadable hours give no rows.

    ``headers`` holds the capacity sheet's header cells. Every data row gets a
    row per person: ``-`` is 0, a blank cell is null.
    """
    people = headers.where(~F.col("header").isin(DATE, WEEKDAY)).select(
        "sprint_id", "col_no", F.col("header").alias("person")
    )
    data_rows = capacity_cells.select("sprint_id", "row_pos").distinct()
    hours = capacity_person_cells(capacity_cells).select("sprint_id", "row_pos", "col_no", "hours")
    grid = (
        data_rows.join(people, "sprint_id")
        .join(capacity_dates(capacity_cells), ["sprint_id", "row_pos"], "left")
        .join(hours, ["sprint_id", "row_pos", "col_no"], "left")
    )
    return grid.join(rejected_capacity(capacity_cells), "sprint_id", "left_anti").select(
        "sprint_id", F.col("row_pos").cast("int").alias("day_pos"), "day", "person", "hours"
    )


def bounds_by_rows(capacity_cells: DataFrame) -> DataFrame:
    """Start and end dates from the first and last dated rows of each capacity sheet."""
    return capacity_dates(capacity_cells).groupBy("sprint_id").agg(
        F.min_by("day", "row_pos").alias("start_date"), F.max_by("day", "row_pos").alias("end_date")
    )


def sprint_bounds(capacity_cells: DataFrame) -> DataFrame:
    """Valid sprint bounds (start not after end)."""
    return bounds_by_rows(capacity_cells).where(F.col("start_date") <= F.col("end_date"))


def reversed_bounds(capacity_cells: DataFrame) -> DataFrame:
    """Sprints whose first dated row comes after their last one; they are not reported."""
    return bounds_by_rows(capacity_cells).where(F.col("start_date") > F.col("end_date"))


def sprint_calendar(bounds: DataFrame) -> DataFrame:
    """Every day from start to end inclusive, weekends too, numbered from 0."""
    return bounds.select(
        "sprint_id",
        F.posexplode(F.sequence("start_date", "end_date", F.expr("interval 1 day"))).alias("day_pos", "day"),
    ).select("sprint_id", F.col("day_pos").cast("int"), "day")


def cumulative_capacity(capacity: DataFrame, weeks=WEEK_ROWS) -> DataFrame:
    """Hours available per person by the end of each sprint week, from fixed sheet-row slices.

    One aggregation per person computes all week sums; the running totals are
    then laid out as rows, so no window or second pass is needed.
    """
    week_sums = [
        F.coalesce(F.sum(F.when(F.col("day_pos").between(lo, hi), F.col("hours"))), F.lit(0.0)).alias(f"w{n}")
        for n, lo, hi in weeks
    ]
    per_person = capacity.groupBy("sprint_id", "person").agg(*week_sums)
    running = []
    total = F.lit(0.0)
    for n, _, _ in weeks:
        total = total + F.col(f"w{n}")
        running.append(F.struct(F.lit(n).alias("week_no"), total.alias("cum_hours")))
    return per_person.select("sprint_id", "person", F.inline(F.array(*running)))


def team_capacity(week_capacity: DataFrame) -> DataFrame:
    """Weekly cumulative capacity per person plus the team total ``All``, in one rollup."""
    rolled = week_capacity.rollup("sprint_id", "week_no", "person").agg(
        F.sum("cum_hours").alias("cum_hours"), F.grouping_id().alias("level")
    )
    return rolled.where(F.col("level") <= 1).select(
        "sprint_id",
        F.when(F.col("level") == 1, F.lit(TEAM)).otherwise(F.col("person")).alias("person"),
        F.col("week_no").cast("int"),
        "cum_hours",
    )
