"""Across snapshots and sprints: how scope moved between exports, how long
issues took to be done, what was carried over, and per-person totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.functions.dates import export_name_date, file_name, folder_of
from sprintlens.functions.text import fold_accents, trim_space
from sprintlens.operators.issues import landed_exports, mentions_sprint


def names_sprint(label: Column, sprint: Column) -> Column:
    """A label naming the sprint itself: equal to it, or ending with a space and it."""
    return (label == sprint) | label.endswith(F.concat(F.lit(" "), sprint))


def carryover_issues(sprint_issues: DataFrame) -> DataFrame:
    """Per sprint: issues, and how many came from earlier sprints or went on to later ones.

    Computed inside each row from its label array: the first label naming the
    sprint splits the labels into earlier and later ones.
    """
    labels = F.col("sprint_labels")
    idx = F.sequence(F.lit(1), F.greatest(F.size(labels), F.lit(1)))
    own = F.try_element_at(
        F.filter(idx, lambda i: F.coalesce(names_sprint(F.try_element_at(labels, i), F.col("sprint_id")), F.lit(False))),
        F.lit(1),
    )
    present = F.filter(idx, lambda i: F.try_element_at(labels, i).isNotNull())
    rows = sprint_issues.select(
        "sprint_id",
        F.when(own.isNotNull(), F.exists(present, lambda i: i < own)).alias("carried_in"),
        F.when(own.isNotNull(), F.exists(present, lambda i: i > own)).alias("carried_on"),
    )
    return rows.groupBy("sprint_id").agg(
        F.count("*").alias("n_issues"),
        F.count_if(F.coalesce("carried_in", F.lit(False))).alias("n_carried_in"),
        F.count_if(F.coalesce("carried_on", F.lit(False))).alias("n_carried_on"),
    )


def sprint_rows(issue_rows: DataFrame, fields: list[str]) -> DataFrame:
    """Rows of exports with a valid name date that belong to the export's sprint: ``sprint_id, snapshot_date`` and ``fields``.

    Sprint and date are read off each row's path, so no row has to meet a list of exports.
    """
    return (
        issue_rows.where(mentions_sprint(F.col("sprint_labels"), folder_of("source_path")))
        .select(folder_of("source_path").alias("sprint_id"), export_name_date(file_name("source_path")).alias("snapshot_date"), *fields)
        .where("snapshot_date is not null")
    )


def snapshot_issues(issue_rows: DataFrame) -> DataFrame:
    """Per landed export with a valid name date: one row per sprint issue key (its lowest row).

    Rows landed twice are copies, so taking the lowest row per key needs no
    separate de-duplication. All rows of a sprint's issue are brought together first:
    texts can only be grouped by sorting, and sorting whole input files takes more memory.
    """
    rows = sprint_rows(issue_rows, ["source_path", "row_pos", "issue_key", "status", "assignee"])
    return (
        rows.repartition("sprint_id", "issue_key")
        .groupBy("sprint_id", "issue_key", "snapshot_date", "source_path")
        .agg(F.min_by(F.struct("status", "assignee"), "row_pos").alias("v"))
        .select("sprint_id", "source_path", "snapshot_date", "issue_key", "v.status", "v.assignee")
    )


def snapshot_scope_changes(issue_rows: DataFrame) -> DataFrame:
    """Between consecutive landed exports of a sprint: keys added, removed, re-statused, reassigned.

    Each issue is compared with the export that listed it last. Counted per pair of
    exports, this gives the issues that two neighbours share; the others were added or removed.
    """
    of_issue = Window.partitionBy("sprint_id", "issue_key").orderBy("snapshot_date", "source_path")
    before = F.lag(F.struct("source_path", "status", "assignee")).over(of_issue)
    met = (
        snapshot_issues(issue_rows)
        .withColumn("before", before)
        .groupBy("source_path", F.col("before.source_path").alias("earlier_path"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(~F.col("status").eqNullSafe(F.col("before.status"))).alias("n_status_changed"),
            F.count_if(~F.col("assignee").eqNullSafe(F.col("before.assignee"))).alias("n_reassigned"),
        )
        .groupBy("source_path")
        .agg(F.sum("n").alias("n"), F.collect_list(F.struct("earlier_path", "n", "n_status_changed", "n_reassigned")).alias("met"))
    )
    order = Window.partitionBy("sprint_id").orderBy("snapshot_date", "source_path")
    n = F.coalesce("n", F.lit(0))
    compared = (
        landed_exports(issue_rows)
        .join(met, "source_path", "left")
        .select(
            "sprint_id", "snapshot_date", "met", n.alias("n"), F.lag("snapshot_date").over(order).alias("prev_date"),
            F.lag("source_path").over(order).alias("prev_path"), F.lag(n).over(order).alias("n_before"),
        )
        .where("prev_path is not null")
        .withColumn("shared", F.get(F.filter("met", lambda pair: pair["earlier_path"] == F.col("prev_path")), F.lit(0)))
    )
    n_shared = F.coalesce("shared.n", F.lit(0))
    counts = {
        "n_added": F.col("n") - n_shared, "n_removed": F.col("n_before") - n_shared,
        "n_status_changed": F.coalesce("shared.n_status_changed", F.lit(0)), "n_reassigned": F.coalesce("shared.n_reassigned", F.lit(0)),
    }
    return compared.select("sprint_id", "snapshot_date", "prev_date", *(count.cast("bigint").alias(name) for name, count in counts.items()))


def time_to_done(issue_rows: DataFrame) -> DataFrame:
    """Per sprint issue key: first export date listing it with the sprint, and first listing it Done."""
    return (
        sprint_rows(issue_rows, ["issue_key", "status"])
        .groupBy("sprint_id", "issue_key")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.min(F.when(F.col("status") == "Done", F.col("snapshot_date"))).alias("first_done"),
        )
        .withColumn("days_to_done", F.date_diff("first_done", "first_seen").cast("int"))
    )


def person_sprint_totals(daily_hours: DataFrame) -> DataFrame:
    """Per person over all sprints and teams: sprints with hours, total hours, largest day.

    Two aggregation levels, each partial first, so one person present in every
    team adds one row per task before each shuffle.
    """
    per_sprint = daily_hours.groupBy("assignee", "sprint_id").agg(
        F.sum("hours").alias("h"), F.max("hours").alias("m")
    )
    return per_sprint.groupBy("assignee").agg(
        F.count_if(F.col("h") > 0).alias("n_sprints"),
        F.sum("h").alias("total_hours"),
        F.max("m").alias("max_day_hours"),
    )


def estimate_drift(issue_rows: DataFrame, estimate_rows: DataFrame) -> DataFrame:
    """Per sprint issue: how its original estimate moved across the sprint's landed exports.

    Both inputs hold landed export rows; a file found in both or landed twice counts once.
    """
    fields = ["source_path", "row_pos", "issue_key", "sprint_labels", "original_estimate"]
    sprint = folder_of("source_path")
    day = export_name_date(file_name("source_path"))
    seen = (
        issue_rows.select(*fields)
        .unionByName(estimate_rows.select(*fields))
        .where(mentions_sprint(F.col("sprint_labels"), sprint))
        .groupBy("source_path", "issue_key")
        .agg(F.min_by(F.struct("original_estimate"), "row_pos")["original_estimate"].alias("estimate"))
        .select(sprint.alias("sprint_id"), "issue_key", day.alias("day"), "source_path", "estimate")
        .where("day is not null")
    )
    order = Window.partitionBy("sprint_id", "issue_key").orderBy("day", "source_path")
    before = F.lag(F.struct("estimate")).over(order)
    changed = before.isNotNull() & ~before["estimate"].eqNullSafe(F.col("estimate"))
    place, value = F.struct("day", "source_path"), F.struct("estimate")
    return (
        seen.withColumn("changed", changed)
        .groupBy("sprint_id", "issue_key")
        .agg(
            F.count("*").alias("n_exports"),
            F.min_by(value, place)["estimate"].alias("first_estimate_s"),
            F.max_by(value, place)["estimate"].alias("last_estimate_s"),
            F.count_if("changed").alias("n_changes"),
            F.max(F.when(F.col("changed"), F.col("day"))).alias("last_changed"),
        )
        .select(
            "sprint_id", "issue_key", "n_exports", "first_estimate_s", "last_estimate_s",
            (F.col("last_estimate_s") - F.col("first_estimate_s")).alias("drift_s"), "n_changes", "last_changed",
        )
    )


def issue_observations(issue_rows: DataFrame, fields: list[str]) -> DataFrame:
    """What the exports of each date show of an issue: ``state`` with the given fields, with assignees folded.

    An issue shown several times on one date is taken from its smallest path and lowest row.
    The rows come partitioned by issue, for steps that go on with whole issues.
    """
    shown = [trim_space(fold_accents(name)).alias(name) if name == "assignee" else F.col(name) for name in fields]
    return (
        issue_rows.select("issue_key", export_name_date(file_name("source_path")).alias("snapshot_date"), "source_path", "row_pos", *fields)
        .where("snapshot_date is not null")
        .repartition("issue_key")
        .groupBy("issue_key", "snapshot_date")
        .agg(F.min_by(F.struct(*shown), F.struct("source_path", "row_pos")).alias("state"))
    )


def completion_curve(issue_rows: DataFrame) -> DataFrame:
    """Per project, the share of issues that are done after so many days.

    An issue is followed from its first export to the first one that shows it as
    done, or to its last. Open issues count as long as they were followed: each age
    takes the issues completed then out of those still followed (the Kaplan-Meier
    estimate), so that young issues don't pass for unfinished ones.
    """
    day = F.col("snapshot_date")
    issue = Window.partitionBy("issue_key")
    # an issue has one observation a day, so the first one stands for it
    followed = (
        issue_observations(issue_rows, ["status"])
        .withColumns({"first": F.min(day).over(issue), "done": F.min(F.when(F.col("state.status") == "Done", day)).over(issue), "last": F.max(day).over(issue)})
        .where(day == F.col("first"))
    )
    before_number = F.regexp_extract("issue_key", "(?s)^(.*)-", 1)
    ages = (
        followed.select(
            F.when(F.col("issue_key").contains("-"), before_number).otherwise(F.col("issue_key")).alias("project"),
            F.date_diff(F.coalesce("done", "last"), "first").alias("n_days"),
            "done",
        )
        .groupBy("project", "n_days")
        .agg(F.count("*").alias("n"), F.count("done").alias("n_done"))
    )
    older = Window.partitionBy("project").orderBy(F.desc("n_days"))
    completed = ages.withColumn("n_at_risk", F.sum("n").over(older)).where("n_done > 0")
    left = F.product(1 - F.col("n_done") / F.col("n_at_risk")).over(Window.partitionBy("project").orderBy("n_days"))
    return completed.select("project", "n_days", "n_at_risk", "n_done", (1 - left).alias("share_done"))


def issue_history(issue_rows: DataFrame) -> DataFrame:
    """Periods in which an issue's status, assignee and estimate stayed the same, over all exports.

    The last period of each issue is open (``valid_to`` is null).
    """
    state = ["status", "assignee", "original_estimate"]
    order = Window.partitionBy("issue_key").orderBy("snapshot_date")
    seen = issue_observations(issue_rows, state).select(
        "issue_key", "snapshot_date", "state",
        (~F.col("state").eqNullSafe(F.lag("state").over(order))).alias("starts"),
        F.row_number().over(order).alias("place"),
        F.count("*").over(Window.partitionBy("issue_key")).alias("n"),
    )
    return seen.where("starts").select(
        "issue_key",
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(order).alias("valid_to"),
        *(f"state.{name}" for name in state),
        (F.coalesce(F.lead("place").over(order), F.col("n") + 1) - F.col("place")).alias("n_seen"),
    )
