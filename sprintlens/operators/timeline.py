"""Timeline operators: who a report is about, how each task relates to the
plan, and the stacked estimate and spent lanes behind the Gantt charts.

A *subject* is whom a timeline is about: in the person view one row per sprint
and plan owner (``fragment``), resolved to a full board name; in the team view
one row per sprint. Every operator here takes the subject key columns as a
parameter, so both views share one implementation and all people of all
sprints are laid out in one job. Windows are partitioned by subject, whose size
is bounded by one sprint's board.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.functions.text import first_word

PERSON = ["sprint_id", "fragment"]
TEAM_KEY = ["sprint_id"]

ADDED, RELOCATED, ORIGINAL = "Added", "Relocated", "Original"
# Plan pseudo task that always counts as planned, and the capacity bar label.
REVIEW_TASK = "Review"
TOTAL_LABEL = "Total"
WEEK_LABELS = ((1, "1° Semana End"), (2, "2° Semana End"), (3, "3° Semana End"))


def _containing(names: DataFrame, name_col: str, parts: DataFrame, part_col: str) -> DataFrame:
    """Pairs (name, part) of one sprint where the name contains the part as a substring.

    Only the few names and parts of the same sprint meet.
    """
    same_sprint = names.select("sprint_id", name_col).join(parts, "sprint_id")
    return same_sprint.where(F.col(name_col).contains(F.col(part_col)))


def resolve_assignee(board: DataFrame, plan: DataFrame) -> DataFrame:
    """Per sprint and plan owner text: the smallest board assignee containing it (no row when none)."""
    owners = plan.select("sprint_id", F.col("owner").alias("fragment")).distinct()
    names = board.select("sprint_id", "assignee").distinct()
    return (
        _containing(names, "assignee", owners, "fragment")
        .groupBy("sprint_id", "fragment")
        .agg(F.min("assignee").alias("full_name"))
    )


def subject_rows(board: DataFrame, resolved: DataFrame) -> DataFrame:
    """Board rows of each resolved person (assignee contains the full name), numbered ``subject_pos``."""
    names = board.select("sprint_id", "assignee").distinct()
    matches = _containing(names, "assignee", resolved.select("sprint_id", "fragment", "full_name"), "full_name")
    rows = board.join(matches.select("sprint_id", "assignee", "fragment"), ["sprint_id", "assignee"])
    order = Window.partitionBy(*PERSON).orderBy("board_pos")
    return rows.withColumn("subject_pos", (F.row_number().over(order) - 1).cast("bigint"))


def subject_first_names(rows: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """First word of the assignee of each subject's first row: the owner name used in the plan."""
    return rows.groupBy(*keys).agg(first_word(F.min_by("assignee", order_col)).alias("first_name"))


def with_situation(rows: DataFrame, plan: DataFrame, first_names: DataFrame | None, keys: list[str]) -> DataFrame:
    """``Added`` when the key is not planned; ``Relocated`` when planned but not for the subject's
    first name (person view only, when ``first_names`` is given); otherwise ``Original``."""
    planned = plan.select("sprint_id", "issue_key").distinct().withColumn("_planned", F.lit(True))
    out = rows.join(planned, ["sprint_id", "issue_key"], "left")
    situation = F.when(F.col("_planned").isNull(), F.lit(ADDED))
    if first_names is not None:
        owned = (
            plan.select("sprint_id", "issue_key", F.col("owner").alias("first_name"))
            .distinct()
            .withColumn("_owned", F.lit(True))
        )
        out = out.join(first_names, keys, "left").join(owned, ["sprint_id", "issue_key", "first_name"], "left")
        situation = situation.when(F.col("_owned").isNull(), F.lit(RELOCATED))
    return out.withColumn("situation", situation.otherwise(F.lit(ORIGINAL))).drop("_planned", "_owned")


def moved_away(
    plan: DataFrame, rows: DataFrame, first_names: DataFrame | None, keys: list[str]
) -> DataFrame:
    """Plan rows owned by the subject's first name whose key is on none of the subject's rows.

    With ``first_names`` None (team view, every owner), plan rows of all owners are considered.
    """
    if first_names is None:
        owned = plan.join(rows.select(*keys).distinct(), keys)
    else:
        owned = plan.join(first_names.withColumnRenamed("first_name", "owner"), ["sprint_id", "owner"])
    present = rows.select(*keys, "issue_key").distinct()
    return owned.join(present, [*keys, "issue_key"], "left_anti").select(
        *keys,
        "plan_pos",
        "issue_key",
        "estimate_h",
        F.lit(RELOCATED).alias("situation"),
        F.lit(0.0).alias("spent_h"),
    )


def stack(df: DataFrame, keys: list[str], order: list[Column], duration: str = "duration_h") -> DataFrame:
    """Lay segments end to end: ``seq`` in the given order, ``start_h`` = sum of earlier durations."""
    w = Window.partitionBy(*keys).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {
            "seq": (F.row_number().over(w) - 1).cast("bigint"),
            "start_h": F.coalesce(F.sum(duration).over(before), F.lit(0.0)),
        }
    )


def spent_lane(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Tasks by first log date (unlogged last), then board order, stacked by in-sprint hours."""
    lane = rows.select(
        *keys,
        "board_pos",
        "first_logged_date",
        F.concat(F.lit("S_"), F.col("issue_key")).alias("label"),
        "situation",
        F.col("sprint_spent_h").alias("duration_h"),
    )
    stacked = stack(lane, keys, [F.asc_nulls_last("first_logged_date"), F.col("board_pos")])
    return stacked.select(*keys, "seq", "label", "situation", "start_h", "duration_h")


def estimate_lane(rows: DataFrame, moved: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Current tasks in order, then moved-away plan rows in plan order, stacked by estimate.

    The ``Review`` pseudo task always counts as ``Original``.
    """
    current = rows.select(
        *keys,
        F.lit(0).alias("_part"),
        F.col(order_col).alias("_pos"),
        F.col("issue_key").alias("label"),
        "situation",
        F.col("sprint_estimate_h").alias("duration_h"),
    )
    later = moved.select(
        *keys,
        F.lit(1).alias("_part"),
        F.col("plan_pos").alias("_pos"),
        F.col("issue_key").alias("label"),
        "situation",
        F.col("estimate_h").alias("duration_h"),
    )
    lane = current.unionByName(later).withColumn(
        "situation", F.when(F.col("label") == REVIEW_TASK, F.lit(ORIGINAL)).otherwise(F.col("situation"))
    )
    stacked = stack(lane, keys, [F.col("_part"), F.col("_pos")])
    return stacked.select(*keys, "seq", "label", "situation", "start_h", "duration_h")


def total_rows(subjects: DataFrame, week_hours: DataFrame, keys: list[str], lane_size: DataFrame | None) -> DataFrame:
    """One capacity bar per subject: from 0 to its week-3 cumulative hours (0 without capacity).

    With ``lane_size`` (``keys`` + ``n``), the bar's ``seq`` follows the lane's
    last segment; otherwise it is 0.
    """
    week3 = week_hours.where(F.col("week_no") == 3).select(*keys, F.col("cum_hours").alias("_cap"))
    out = subjects.join(week3, keys, "left")
    seq = F.lit(0).cast("bigint")
    if lane_size is not None:
        out = out.join(lane_size, keys, "left")
        seq = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select(
        *keys,
        seq.alias("seq"),
        F.lit(TOTAL_LABEL).alias("label"),
        F.lit(None).cast("string").alias("situation"),
        F.lit(0.0).alias("start_h"),
        F.coalesce(F.col("_cap"), F.lit(0.0)).alias("duration_h"),
    )


def deadline_rows(subjects: DataFrame, week_hours: DataFrame, keys: list[str]) -> DataFrame:
    """Three zero-length markers per subject at the cumulative capacity of each week."""
    marks = F.array(*[F.struct(F.lit(w).alias("week_no"), F.lit(label).alias("label")) for w, label in WEEK_LABELS])
    grid = subjects.select(*keys, F.inline(marks))
    return grid.join(week_hours.select(*keys, "week_no", "cum_hours"), [*keys, "week_no"], "left").select(
        *keys,
        F.lit("deadline").alias("lane"),
        (F.col("week_no") - 1).cast("bigint").alias("seq"),
        "label",
        F.lit(None).cast("string").alias("situation"),
        F.col("label").alias("series"),
        F.coalesce(F.col("cum_hours"), F.lit(0.0)).alias("start_h"),
        F.lit(0.0).alias("duration_h"),
    )


def segments(
    estimate: DataFrame, spent: DataFrame, subjects: DataFrame, week_hours: DataFrame, keys: list[str]
) -> DataFrame:
    """The Gantt table: estimate, spent, total and deadline lanes with their series names."""
    cols = [*keys, "lane", "seq", "label", "situation", "series", "start_h", "duration_h"]
    est = estimate.select(
        *keys, F.lit("estimate").alias("lane"), "seq", "label", "situation",
        F.concat(F.lit("Estimate - "), F.col("situation")).alias("series"), "start_h", "duration_h",
    )
    spt = spent.select(
        *keys, F.lit("spent").alias("lane"), "seq", "label", "situation",
        F.concat(F.lit("Spent - "), F.col("situation")).alias("series"), "start_h", "duration_h",
    )
    tot = total_rows(subjects, week_hours, keys, None).select(
        *keys, F.lit("total").alias("lane"), "seq", "label", "situation",
        F.lit("Total Time").alias("series"), "start_h", "duration_h",
    )
    return (
        est.select(*cols)
        .unionByName(spt.select(*cols))
        .unionByName(tot.select(*cols))
        .unionByName(deadline_rows(subjects, week_hours, keys).select(*cols))
    )
