"""The chance that an open sprint issue will be done by the sprint's last export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.operators.history import snapshot_issues
from sprintlens.operators.issues import current_exports, landed_exports

#: Weight, in issues, of what all days of a status show against what one day shows.
STATUS_WEIGHT = 20


def open_issues(issue_rows: DataFrame) -> DataFrame:
    """Issues that an export shows as not done, the sprint's ``day``, and whether the last export has them done.

    ``finished`` is null in the last export itself; ``settled_on`` is that export's date.
    """
    last = current_exports(issue_rows).select("sprint_id", F.col("source_path").alias("last_path"), F.col("snapshot_date").alias("settled_on"))
    first = landed_exports(issue_rows).groupBy("sprint_id").agg(F.min("snapshot_date").alias("first_date"))
    is_last = F.col("source_path") == F.col("last_path")
    same_issue = Window.partitionBy("sprint_id", "issue_key")
    return (
        snapshot_issues(issue_rows)
        .join(last.join(first, "sprint_id"), "sprint_id")
        .withColumn("ends_done", F.max(is_last & (F.col("status") == "Done")).over(same_issue))
        .where("status <> 'Done'")
        .withColumn("finished", F.when(~is_last, F.col("ends_done")))
        .withColumn("day", F.date_diff("snapshot_date", "first_date"))
        .select("source_path", "sprint_id", "snapshot_date", "issue_key", "status", "finished", "day", "settled_on")
    )


def finish_odds(issues: DataFrame) -> DataFrame:
    """``issues`` (see :func:`open_issues`) with ``p_done``, learned from sprints settled before the export's date.

    The chance is the share of issues that finished from the same status on the same
    day of a sprint, drawn towards the share of that status on any day while there
    are few. Outcomes are counted per status, day and date first, so the running
    counts grow with the calendar and not with the issues. Without earlier sprints it is a half.
    """
    by_state = ["status", "day"]
    outcomes = issues.where("finished is not null").groupBy(*by_state, F.unix_date("settled_on").alias("date")).agg(
        F.count("*").alias("n"), F.count_if("finished").alias("done")
    )
    asked = issues.select(*by_state, F.unix_date("snapshot_date").alias("date"), F.lit(0).alias("n"), F.lit(0).alias("done")).distinct()

    def earlier(column: str, *keys: str):
        before = Window.partitionBy(*keys).orderBy("date").rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(before), F.lit(0))

    of_status = (earlier("done", "status") + 1) / (earlier("n", "status") + 2)
    odds = (
        outcomes.union(asked)
        .withColumn("of_status", of_status)
        .withColumn("p_done", (earlier("done", *by_state) + STATUS_WEIGHT * F.col("of_status")) / (earlier("n", *by_state) + STATUS_WEIGHT))
        .groupBy(*by_state, F.date_from_unix_date("date").alias("snapshot_date"))
        .agg(F.first("p_done").alias("p_done"))
    )
    return issues.join(odds, [*by_state, "snapshot_date"]).select(
        "source_path", "sprint_id", "snapshot_date", "issue_key", "status", "finished", "p_done"
    )
