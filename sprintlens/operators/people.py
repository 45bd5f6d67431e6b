"""Reports on people: who did the work, names that are nearly alike, and where issues end up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.functions.text import UNASSIGNED, report_name, trim_space
from sprintlens.session import materialize

DAMPING = 0.85
STEPS_PER_WRITE = 6


def hours_by_account(sprint_logs: DataFrame) -> DataFrame:
    """Logs and seconds per sprint, credited assignee and account that logged them."""
    return sprint_logs.groupBy("sprint_id", report_name("assignee").alias("assignee"), F.col("author").alias("account")).agg(
        F.count("*").alias("n_logs"), F.sum("seconds").alias("seconds")
    )


def account_workers(by_account: DataFrame) -> DataFrame:
    """Whose account it is: the assignee on whose issues an account has most logs, the first name if several.

    An account that logged on unassigned issues only has no worker.
    """
    name = trim_space("assignee")
    known = F.when(name != UNASSIGNED, name)
    per_name = by_account.groupBy("account", known.alias("name")).agg(F.sum("n_logs").alias("n"))
    best = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), F.col("name").alias("name"))))
    return per_name.groupBy("account").agg(best["name"].alias("worker"))


def hours_by_worker(by_account: DataFrame, workers: DataFrame) -> DataFrame:
    """Each sprint's hours by credited assignee and account, with the account's worker."""
    return by_account.join(workers, "account").select(
        "sprint_id", "assignee", "account", "worker", "n_logs", (F.col("seconds") / 3600.0).alias("hours"),
        F.coalesce(F.col("worker") == trim_space("assignee"), F.lit(False)).alias("own_work"),
    )


def _one_deleted(text: Column) -> Column:
    """All texts that are left when one character is deleted."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))


def misspelled_people(issue_rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Pairs of names that one or two inserted, deleted or replaced characters turn into each other.

    Two such names have a text in common that is left of each when at most two
    characters are deleted. Names meet by these texts, which only near names
    share, and the distance is then computed. ``files_a`` and ``files_b`` count the
    exports that show exactly that name.
    """
    shown = issue_rows.groupBy("assignee").agg(F.count_distinct("source_path").alias("files"))
    expected = overrides.select("assignee", F.lit(0).cast("bigint").alias("files"))
    people = shown.unionByName(expected).where("assignee is not null").groupBy("assignee").agg(F.max("files").alias("files"))
    name = F.col("assignee")
    once = _one_deleted(name)
    left_over = F.concat(F.array(name), once, F.flatten(F.transform(once, _one_deleted)))
    index = materialize(people.select("assignee", "files", F.explode(F.array_distinct(left_over)).alias("left_over")))
    first = index.select("left_over", F.col("assignee").alias("name_a"), F.col("files").alias("files_a"))
    second = index.select("left_over", F.col("assignee").alias("name_b"), F.col("files").alias("files_b"))
    return (
        first.join(second, "left_over")
        .where("name_a < name_b")
        .select("name_a", "name_b", F.levenshtein("name_a", "name_b").alias("distance"), "files_a", "files_b")
        .where("distance <= 2")
        .distinct()
    )


def handovers(history: DataFrame) -> DataFrame:
    """How often each person's issues went on to each other person, from the issues' periods."""
    order = Window.partitionBy("issue_key").orderBy("valid_from")
    return (
        history.select(F.lag("assignee").over(order).alias("giver"), F.col("assignee").alias("receiver"))
        .where("giver <> receiver")
        .groupBy("giver", "receiver")
        .agg(F.count("*").alias("n"))
    )


def handover_rank(handed: DataFrame, tolerance: float = 2e-5) -> DataFrame:
    """Rank people by the issues handed to them, directly or through others; ranks sum to 1.

    A person passes 85 % of their rank on, split by their handovers; the rest, and
    the rank of those who hand nothing on, goes to everybody alike. What everybody
    gets is the same for all, so scores are computed with 1 in its place and scaled
    at the end. Scores are written every few steps. When no score has moved by more
    than ``tolerance`` since the last writing, none is further than that share from its limit.
    """
    handed = materialize(handed)
    sides = F.array(
        F.struct(F.col("giver").alias("person"), F.col("n").alias("given"), F.lit(0).alias("received")),
        F.struct(F.col("receiver").alias("person"), F.lit(0).alias("given"), F.col("n").alias("received")),
    )
    people = materialize(
        handed.select(F.inline(sides)).groupBy("person").agg(F.sum("given").alias("n_given"), F.sum("received").alias("n_received"))
    )
    passed = materialize(
        handed.join(people, F.col("giver") == F.col("person")).select("giver", "receiver", (DAMPING * F.col("n") / F.col("n_given")).alias("part"))
    )
    own = people.select("person", F.lit(1.0).alias("score"))
    mean = people.select("person", F.lit(1 / (1 - DAMPING)).alias("score"))  # where everybody hands on, scores have this mean

    def step(scores: DataFrame, _: int) -> DataFrame:
        received = passed.join(scores, F.col("giver") == F.col("person")).select(F.col("receiver").alias("person"), F.col("part") * F.col("score"))
        return own.union(received).groupBy("person").agg(F.sum("score").alias("score"))

    scores, moved = mean, None
    while moved is None or moved > tolerance:
        later = materialize(reduce(step, range(STEPS_PER_WRITE), scores))
        change = F.abs(F.col("score") - F.col("before"))
        moved = later.join(scores.withColumnRenamed("score", "before"), "person").agg(F.max(change)).first()[0] or 0.0
        scores = later
    total = scores.agg(F.sum("score").alias("total"))
    return people.join(scores, "person").crossJoin(total).select("person", "n_given", "n_received", (F.col("score") / F.col("total")).alias("rank"))
