"""Per-issue facts and the task board: issues in plan order with both estimates
and both spent figures, plus the status summaries drawn from the board."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.functions.text import report_name
from sprintlens.operators.issues import origin_sprint
from sprintlens.operators.worklogs import first_credited_date, sprint_seconds

FACT_COLUMNS = [
    "sprint_id",
    "row_pos",
    "issue_key",
    "assignee",
    "summary",
    "issue_type",
    "status",
    "estimate_h",
    "sprint_spent_h",
    "total_spent_h",
    "first_logged_date",
    "origin_sprint",
]

BOARD_COLUMNS = [
    "sprint_id",
    "board_pos",
    "row_pos",
    "assignee",
    "summary",
    "issue_key",
    "issue_type",
    "status",
    "estimate_h",
    "sprint_estimate_h",
    "sprint_spent_h",
    "total_spent_h",
    "first_logged_date",
    "origin_sprint",
]

# Statuses the report counts, and the colour rules of its status column (first match wins).
COUNTED_STATUSES = ("Done", "In Progress", "Review", "To Do")
OPEN_STATUSES = ("In Progress", "Review", "To Do")
STATUS_COLOURS = (("Done", "forestgreen"), ("Review", "lightblue"), ("In Progress", "royalblue"))


def hours(seconds: Column | str) -> Column:
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.coalesce(c, F.lit(0)) / F.lit(3600.0)


def issue_facts(credited_rows: DataFrame) -> DataFrame:
    """One row per sprint issue of a sprint with bounds.

    ``credited_rows`` are the sprint issues carrying their credited logs
    (:func:`sprintlens.operators.worklogs.with_credited_logs`); every fact is
    computed from the row itself, so no join or shuffle is needed here.
    """
    return credited_rows.select(
        "sprint_id",
        "row_pos",
        "issue_key",
        report_name("assignee").alias("assignee"),
        "summary",
        "issue_type",
        "status",
        hours("original_estimate").alias("estimate_h"),
        hours(sprint_seconds("credited")).alias("sprint_spent_h"),
        hours("time_spent").alias("total_spent_h"),
        first_credited_date("credited").alias("first_logged_date"),
        origin_sprint("sprint_labels").alias("origin_sprint"),
    )


def plan_by_key(plan: DataFrame) -> DataFrame:
    """Per sprint and planned key: the first plan row's estimate and the last plan position."""
    return plan.groupBy("sprint_id", "issue_key").agg(
        F.min_by("estimate_h", "plan_pos").alias("plan_estimate_h"),
        F.max("plan_pos").alias("last_plan_pos"),
    )


def with_plan(facts: DataFrame, plan: DataFrame, unplanned: str = "first") -> DataFrame:
    """Facts with the plan's estimate and the plan rank of each row.

    Only the first row of a key (lowest ``row_pos``) takes the key's last plan
    position. With ``unplanned="first"`` every other row, planned or not,
    ranks 0 and so ties with the first planned row; with ``"last"`` rows
    without a plan position rank after every planned one.
    """
    if unplanned not in ("first", "last"):
        raise ValueError("unplanned must be 'first' or 'last'")
    first_row = F.min("row_pos").over(Window.partitionBy("sprint_id", "issue_key"))
    joined = facts.join(plan_by_key(plan), ["sprint_id", "issue_key"], "left")
    planned_pos = F.when(F.col("row_pos") == first_row, F.col("last_plan_pos"))
    rest = F.lit(0) if unplanned == "first" else F.lit(2**62)
    return joined.withColumns(
        {
            "sprint_estimate_h": F.coalesce("plan_estimate_h", "estimate_h"),
            "plan_rank": F.coalesce(planned_pos, rest).cast("bigint"),
        }
    )


def sprint_estimate(facts: DataFrame, plan: DataFrame) -> DataFrame:
    """The estimate to plan against: the plan's where the key is planned, else the issue's own."""
    return (
        facts.join(plan_by_key(plan), ["sprint_id", "issue_key"], "left")
        .withColumn("sprint_estimate_h", F.coalesce("plan_estimate_h", "estimate_h"))
        .select("sprint_id", "row_pos", "issue_key", "estimate_h", "sprint_estimate_h")
    )


def with_board_pos(ranked: DataFrame) -> DataFrame:
    """Number each sprint's rows by plan rank, then export order."""
    order = Window.partitionBy("sprint_id").orderBy("plan_rank", "row_pos")
    return ranked.withColumn("board_pos", (F.row_number().over(order) - 1).cast("bigint"))


def plan_order(facts: DataFrame, plan: DataFrame, unplanned: str = "first") -> DataFrame:
    return with_board_pos(with_plan(facts, plan, unplanned)).select(
        "sprint_id", "row_pos", "issue_key", "plan_rank", "board_pos"
    )


def task_board(facts: DataFrame, plan: DataFrame, unplanned: str = "first") -> DataFrame:
    """Facts in plan order with the sprint estimate: one board row per fact row."""
    return with_board_pos(with_plan(facts, plan, unplanned)).select(*BOARD_COLUMNS)


def status_counts(board: DataFrame, statuses=COUNTED_STATUSES) -> DataFrame:
    """Board rows per counted status and sprint, zeros included; other statuses count nowhere."""
    counts = board.groupBy("sprint_id").agg(
        *[F.count_if(F.col("status") == s).alias(f"n{i}") for i, s in enumerate(statuses)]
    )
    entries = [F.struct(F.lit(s).alias("status"), F.col(f"n{i}").alias("n")) for i, s in enumerate(statuses)]
    return counts.select("sprint_id", F.inline(F.array(*entries)))


def status_rollup(board: DataFrame, keys: Sequence[str] = ("sprint_id",)) -> DataFrame:
    """Six-node status tree per sprint (or other ``keys``) with each node's share of its parent.

    The root is named after the last key.
    """
    c = board.groupBy(*keys).agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in COUNTED_STATUSES]
    )
    not_done = sum((F.col(f"`{s}`") for s in OPEN_STATUSES[1:]), F.col(f"`{OPEN_STATUSES[0]}`"))
    total = F.col("Done") + not_done
    root = F.concat(F.col(keys[-1]), F.lit(" - N° tasks"))

    def node(label: Column, parent: Column, n: Column, parent_n: Column | None) -> Column:
        share = F.lit(None).cast("double") if parent_n is None else F.try_divide(n.cast("double"), parent_n)
        return F.struct(label.alias("label"), parent.alias("parent"), n.alias("n"), share.alias("share_of_parent"))

    nodes = [
        node(root, F.lit(None).cast("string"), total, None),
        node(F.lit("Done"), root, F.col("Done"), total),
        node(F.lit("Not Done"), root, not_done, total),
    ] + [node(F.lit(s), F.lit("Not Done"), F.col(f"`{s}`"), not_done) for s in OPEN_STATUSES]
    return c.select(*keys, F.inline(F.array(*nodes))).withColumn("n", F.col("n").cast("bigint"))


def status_tag(status: Column, rules=STATUS_COLOURS, default: str = "") -> Column:
    """Tag of the first rule whose text the status contains; the default otherwise or when null."""
    tag = F.lit(default)
    for pattern, colour in reversed(rules):
        tag = F.when(status.contains(pattern), F.lit(colour)).otherwise(tag)
    return F.coalesce(tag, F.lit(default))


def tag_by_pattern(df: DataFrame, column: str, rules, default: str = "", out: str = "tag") -> DataFrame:
    """Tag rows by the first regular expression of an ordered ``(pattern, tag)`` list that matches.

    A null value or no match gives ``default``.
    """
    value = F.col(column)
    tag = F.lit(default)
    for pattern, name in reversed(list(rules)):
        tag = F.when(value.rlike(pattern), F.lit(name)).otherwise(tag)
    return df.withColumn(out, F.coalesce(tag, F.lit(default)))


def status_tags(board: DataFrame) -> DataFrame:
    return board.select("sprint_id", "board_pos", "status", status_tag(F.col("status")).alias("tag"))
