"""Sprint-level analytics drawn from the board, the plan and the capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.functions.text import first_word, fold_accents
from sprintlens.operators.planning import TEAM

REVIEW_TASK = "Review"
# Sums of hours closer than this count as equal.
HOURS_TOLERANCE = 1e-6


def sprint_load(board: DataFrame, plan: DataFrame, team_capacity: DataFrame) -> DataFrame:
    """Per sprint: team capacity against planned, estimated and spent hours, with task counts."""
    per_sprint = board.groupBy("sprint_id").agg(
        F.sum("sprint_estimate_h").alias("board_estimate_h"),
        F.sum("sprint_spent_h").alias("spent_h"),
        F.count("*").alias("n_tasks"),
        F.count_if(F.col("status") == "Done").alias("n_done"),
    )
    capacity = team_capacity.where((F.col("person") == TEAM) & (F.col("week_no") == 3)).select(
        "sprint_id", F.col("cum_hours").alias("capacity_h")
    )
    planned = plan.groupBy("sprint_id").agg(F.sum("estimate_h").alias("planned_h"))
    return (
        per_sprint.join(capacity, "sprint_id", "left")
        .join(planned, "sprint_id", "left")
        .select(
            "sprint_id",
            "capacity_h",
            F.coalesce("planned_h", F.lit(0.0)).alias("planned_h"),
            "board_estimate_h",
            "spent_h",
            "n_tasks",
            "n_done",
        )
    )


def estimate_accuracy(board: DataFrame) -> DataFrame:
    """Per sprint and board assignee: summed sprint estimate against in-sprint hours spent."""
    return board.groupBy("sprint_id", "assignee").agg(
        F.count("*").alias("n_tasks"),
        F.sum("sprint_estimate_h").alias("estimate_h"),
        F.sum("sprint_spent_h").alias("spent_h"),
    ).withColumn("ratio", F.when(F.col("estimate_h") != 0, F.col("spent_h") / F.col("estimate_h")))


def unplanned_work(board: DataFrame, plan: DataFrame) -> DataFrame:
    """Per sprint: board rows added after planning and their hours, and planned keys never on the board."""
    plan_keys = plan.select("sprint_id", "issue_key").distinct()
    flagged = board.join(plan_keys.withColumn("_planned", F.lit(True)), ["sprint_id", "issue_key"], "left")
    added = F.col("_planned").isNull()
    per_sprint = flagged.groupBy("sprint_id").agg(
        F.count_if(added).alias("n_added"),
        F.count_if(~added).alias("n_planned"),
        F.coalesce(F.sum(F.when(added, F.col("sprint_spent_h"))), F.lit(0.0)).alias("added_spent_h"),
        F.coalesce(F.sum(F.when(~added, F.col("sprint_spent_h"))), F.lit(0.0)).alias("planned_spent_h"),
    )
    missing = (
        plan_keys.where(F.col("issue_key") != REVIEW_TASK)
        .join(board.select("sprint_id", "issue_key"), ["sprint_id", "issue_key"], "left_anti")
        .groupBy("sprint_id")
        .agg(F.count("*").alias("n_missing"))
    )
    return per_sprint.join(missing, "sprint_id", "left").withColumn(
        "n_missing", F.coalesce("n_missing", F.lit(0)).cast("bigint")
    )


def sprint_burndown(board: DataFrame, daily_hours: DataFrame) -> DataFrame:
    """Per sprint and day: hours credited that day, cumulative hours, and the estimate still open.

    ``remaining_h`` is the board's summed sprint estimate minus the hours
    credited up to and including the day (it may go below zero when work
    exceeds the estimate). Days come from the zero-filled daily hours, so every
    sprint day appears; the running sum is a per-sprint window.
    """
    per_day = daily_hours.groupBy("sprint_id", "day").agg(F.sum("hours").alias("day_h"))
    planned = board.groupBy("sprint_id").agg(F.sum("sprint_estimate_h").alias("estimate_h"))
    running = Window.partitionBy("sprint_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_day.join(planned, "sprint_id")
        .withColumn("done_h", F.sum("day_h").over(running))
        .select("sprint_id", "day", "day_h", "done_h", "estimate_h", (F.col("estimate_h") - F.col("done_h")).alias("remaining_h"))
    )


def person_overload(plan: DataFrame, week_capacity: DataFrame) -> DataFrame:
    """Per sprint and person: planned hours against the capacity by the end of week 3.

    Plan owners and capacity columns match only when spelled alike; a person
    found on one side only appears too. ``overloaded`` is null without a capacity.
    """
    planned = plan.groupBy("sprint_id", F.col("owner").alias("person")).agg(
        F.count("*").alias("n_planned"), F.sum("estimate_h").alias("planned_h")
    )
    capacity = week_capacity.where("week_no = 3").select("sprint_id", "person", F.col("cum_hours").alias("capacity_h"))
    return planned.join(capacity, ["sprint_id", "person"], "full_outer").select(
        "sprint_id",
        "person",
        F.coalesce("n_planned", F.lit(0)).cast("bigint").alias("n_planned"),
        F.coalesce("planned_h", F.lit(0.0)).alias("planned_h"),
        "capacity_h",
        (F.coalesce("planned_h", F.lit(0.0)) - F.col("capacity_h") >= HOURS_TOLERANCE).alias("overloaded"),
    )


def daily_logging_gaps(capacity: DataFrame, daily_hours: DataFrame, facts: DataFrame) -> DataFrame:
    """Per sprint, capacity column and day: hours available against hours logged.

    A capacity column names a first name; the hours of every assignee with that
    first name count towards it. Only sprints with issues on their board are listed.
    """
    available = (
        capacity.where("day is not null")
        .join(facts.select("sprint_id").distinct(), "sprint_id", "left_semi")
        .groupBy("sprint_id", fold_accents("person").alias("person"), "day")
        .agg(F.coalesce(F.sum("hours"), F.lit(0.0)).alias("available_h"))
    )
    logged = daily_hours.groupBy("sprint_id", first_word("assignee").alias("person"), "day").agg(
        F.sum("hours").alias("logged_h")
    )
    both = available.join(logged, ["sprint_id", "person", "day"], "left").withColumn(
        "logged_h", F.coalesce("logged_h", F.lit(0.0))
    )
    return both.withColumn("short", F.col("available_h") - F.col("logged_h") >= HOURS_TOLERANCE)


def effort_forecast(accuracy: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per sprint and person: the estimate scaled by how the person's earlier estimates held.

    ``accuracy`` is the result of :func:`estimate_accuracy`. Earlier sprints are
    those of any team that ended before this one starts. A person's sprints are
    summed per date first, so the running sums go over one row per date however
    many teams the person works in.
    """
    rows = accuracy.join(bounds.select("sprint_id", "start_date", "end_date"), "sprint_id")
    figures = {"n_past": F.lit(1), "past_estimate_h": F.col("estimate_h"), "past_spent_h": F.col("spent_h")}
    ended = F.struct(F.col("end_date").alias("day"), *(value.cast("double").alias(name) for name, value in figures.items()))
    starting = F.struct(F.col("start_date").alias("day"), *(F.lit(0.0).alias(name) for name in figures))
    per_day = (
        rows.select("assignee", F.inline(F.array(ended, starting)))
        .groupBy("assignee", "day")
        .agg(*(F.sum(name).alias(name) for name in figures))
    )
    before = Window.partitionBy("assignee").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    past = per_day.select(
        "assignee",
        F.col("day").alias("start_date"),
        *(F.coalesce(F.sum(name).over(before), F.lit(0.0)).alias(name) for name in figures),
    )
    scaled = F.col("estimate_h") * F.col("past_spent_h") / F.col("past_estimate_h")
    return rows.join(past, ["assignee", "start_date"]).select(
        "sprint_id",
        "assignee",
        "estimate_h",
        F.col("n_past").cast("bigint").alias("n_past"),
        "past_estimate_h",
        "past_spent_h",
        F.when(F.col("past_estimate_h") != 0, scaled).otherwise(F.col("estimate_h")).alias("forecast_h"),
        "spent_h",
    )
