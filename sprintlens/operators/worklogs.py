"""Work-log operators: rollover times, crediting logs to working days, and
hours per issue, person and day.

A log exactly at or before a person's rollover time belongs to the previous
calendar day; a log after it to its own day. Rollover times come from an
override table ``(assignee, day or null, cutoff)``; everyone else uses 12:00.
Hours always go to the issue's assignee, whoever logged them.

Crediting is done inside each issue row: the row is joined once to its
person's rollover table (one small row per person), and every log of the row
is then credited with array expressions. One pass over the issue rows thus
yields the credited logs, the in-sprint seconds of each row and the hours per
person and day, with no join back and no second scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlens.functions.dates import DEFAULT_CUTOFF_MIN, clock_minutes, second_of_day
from sprintlens.functions.text import report_name
from sprintlens.operators.issues import valid_logs

CUTOFF_COPIES = 32


def valid_overrides(overrides: DataFrame) -> DataFrame:
    """Overrides with a readable ``H:MM`` time, as ``(assignee, day, cutoff_min)``."""
    return overrides.select("assignee", "day", clock_minutes("cutoff").alias("cutoff_min")).where(
        F.col("cutoff_min").isNotNull() & F.col("assignee").isNotNull()
    )


def person_cutoffs(overrides: DataFrame) -> DataFrame:
    """Per raw assignee: a map of dated rollover minutes and the standing (every-day) one.

    Among several valid overrides at the same level the earliest time wins;
    repeated rows change nothing.
    """
    per_day = valid_overrides(overrides).groupBy("assignee", "day").agg(F.min("cutoff_min").alias("m"))
    return per_day.groupBy("assignee").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("day").isNotNull(), F.struct(F.col("day"), F.col("m"))))
        ).alias("dated_cutoffs"),
        F.min(F.when(F.col("day").isNull(), F.col("m"))).alias("standing_cutoff"),
    )


def with_person_cutoffs(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Issue rows with the rollover times of their raw assignee.

    One person, or nobody, may be the assignee of a large share of all rows. The
    small side is therefore repeated, and the rows of an assignee are dealt over
    the copies by their position.
    """
    copies = F.explode(F.sequence(F.lit(0), F.lit(CUTOFF_COPIES - 1)))
    cutoffs = person_cutoffs(overrides).withColumn("copy", copies)
    dealt = rows.withColumn("copy", F.pmod("row_pos", F.lit(CUTOFF_COPIES)).cast("int"))
    return dealt.join(cutoffs, ["assignee", "copy"], "left").drop("copy")


def cutoff_for(day: Column, applies: Column) -> Column:
    """Rollover minutes for a day of a row carrying ``dated_cutoffs`` and ``standing_cutoff``."""
    looked_up = F.coalesce(F.try_element_at(F.col("dated_cutoffs"), day), F.col("standing_cutoff"))
    return F.coalesce(F.when(applies, looked_up), F.lit(DEFAULT_CUTOFF_MIN)).cast("int")


def cutoff_calendar(export_rows: DataFrame, calendar: DataFrame, overrides: DataFrame) -> DataFrame:
    """Rollover minutes of every person named in a sprint's current export, on every sprint day."""
    people = export_rows.where(F.col("assignee").isNotNull()).select("sprint_id", "assignee").distinct()
    grid = people.join(calendar.select("sprint_id", "day"), "sprint_id").join(
        person_cutoffs(overrides), "assignee", "left"
    )
    return grid.select("sprint_id", "assignee", "day", cutoff_for(F.col("day"), F.lit(True)).alias("cutoff_min"))


def with_credited_logs(sprint_issues: DataFrame, bounds: DataFrame, overrides: DataFrame) -> DataFrame:
    """Sprint issue rows of sprints with bounds, plus ``credited``: their valid logs with work days.

    The rollover time of a log is looked up for the row's raw assignee and the
    log's calendar date when that date is a sprint day; otherwise 12:00. Each
    credited log carries ``in_sprint`` (work day within the bounds).
    """
    rows = with_person_cutoffs(sprint_issues.join(bounds, "sprint_id"), overrides)

    def in_bounds(day: Column) -> Column:
        return day.between(F.col("start_date"), F.col("end_date"))

    dated = F.transform(
        valid_logs("log_cells"),
        lambda x: F.struct(
            x["slot"].cast("int").alias("slot"),
            x["logged_at"].alias("logged_at"),
            x["author"].alias("author"),
            x["seconds"].alias("seconds"),
            F.to_date(x["logged_at"]).alias("day"),
        ),
    )
    with_cutoffs = F.transform(
        dated,
        lambda x: F.struct(
            x["slot"].alias("slot"),
            x["logged_at"].alias("logged_at"),
            x["author"].alias("author"),
            x["seconds"].alias("seconds"),
            x["day"].alias("day"),
            cutoff_for(x["day"], in_bounds(x["day"]) & F.col("assignee").isNotNull()).alias("cutoff_min"),
        ),
    )
    credited = F.transform(
        with_cutoffs,
        lambda x: F.struct(
            x["slot"].alias("slot"),
            x["logged_at"].alias("logged_at"),
            x["author"].alias("author"),
            x["seconds"].alias("seconds"),
            F.when(second_of_day(x["logged_at"]) > x["cutoff_min"] * 60, x["day"])
            .otherwise(F.date_sub(x["day"], 1))
            .alias("work_day"),
        ),
    )
    flagged = F.transform(
        credited,
        lambda x: F.struct(
            x["slot"].alias("slot"),
            x["logged_at"].alias("logged_at"),
            x["author"].alias("author"),
            x["seconds"].alias("seconds"),
            x["work_day"].alias("work_day"),
            in_bounds(x["work_day"]).alias("in_sprint"),
        ),
    )
    return rows.withColumn("credited", flagged).drop("dated_cutoffs", "standing_cutoff")


def sprint_seconds(credited: Column | str = "credited") -> Column:
    """Sum of the seconds of a row's in-sprint credited logs, 0 when none."""
    c = F.col(credited) if isinstance(credited, str) else credited
    return F.aggregate(
        F.filter(c, lambda x: x["in_sprint"]), F.lit(0).cast("bigint"), lambda acc, x: acc + x["seconds"]
    )


def credited_logs(rows: DataFrame) -> DataFrame:
    """One row per credited log (all of them, inside the sprint or not)."""
    return rows.select(
        "sprint_id", "row_pos", "issue_key", "assignee", "start_date", "end_date", F.inline("credited")
    )


def sprint_worklogs(logs: DataFrame) -> DataFrame:
    """Credited logs whose working day lies inside the sprint, both ends included."""
    return logs.where("in_sprint")


def issue_daily_hours(in_sprint_logs: DataFrame) -> DataFrame:
    """Seconds and hours per sprint issue row and working day (days without logs give no row)."""
    return (
        in_sprint_logs.groupBy("sprint_id", "row_pos", "issue_key", "work_day")
        .agg(F.sum("seconds").alias("seconds"))
        .withColumn("hours", F.col("seconds") / F.lit(3600.0))
    )


def person_day_seconds(rows: DataFrame) -> DataFrame:
    """In-sprint seconds per sprint, report person and working day.

    Every row contributes, so persons without any in-sprint log appear with a
    null day: the result lists each sprint's people as well. The aggregation is
    partial first (map-side), so a person holding many rows costs one row per
    task and day before the shuffle.
    """
    entries = F.transform(
        F.filter("credited", lambda x: x["in_sprint"]),
        lambda x: F.struct(x["work_day"].alias("day"), x["seconds"].alias("seconds")),
    )
    exploded = rows.select("sprint_id", report_name("assignee").alias("assignee"), F.explode_outer(entries).alias("e"))
    return exploded.groupBy("sprint_id", "assignee", F.col("e.day").alias("day")).agg(
        F.sum("e.seconds").alias("seconds")
    )


def assignee_daily_hours(day_seconds: DataFrame, calendar: DataFrame) -> DataFrame:
    """Hours per person and sprint day, zeros included, for every person of the sprint."""
    people = day_seconds.select("sprint_id", "assignee").distinct()
    sums = day_seconds.where(F.col("day").isNotNull())
    grid = people.join(calendar.select("sprint_id", "day"), "sprint_id")
    return grid.join(sums, ["sprint_id", "assignee", "day"], "left").select(
        "sprint_id",
        "assignee",
        "day",
        (F.coalesce(F.col("seconds"), F.lit(0)) / F.lit(3600.0)).alias("hours"),
    )


def first_credited_date(credited: Column | str = "credited") -> Column:
    """Calendar date of the leftmost valid log of a row (credited logs keep slot order)."""
    c = F.col(credited) if isinstance(credited, str) else credited
    return F.to_date(F.try_element_at(c, F.lit(1))["logged_at"])


def live_sprint_hours(rows: DataFrame, logs: DataFrame, overrides: DataFrame) -> DataFrame:
    """Seconds per sprint issue in the live work-log state beside those its current export lists.

    ``rows`` are sprint issues with ``exported_s``, their raw ``assignee`` and the
    sprint's bounds; ``logs`` the live logs. Logs are summed per issue and second
    before they meet the rows, and credited by the row's assignee as exported ones are.
    """
    per_second = logs.groupBy("issue_key", F.to_date("started").alias("day"), second_of_day("started").alias("second")).agg(
        F.sum("seconds").alias("seconds")
    )
    in_sprint = F.col("day").between(F.col("start_date"), F.col("end_date"))
    cutoff = cutoff_for(F.col("day"), in_sprint & F.col("assignee").isNotNull())
    work_day = F.when(F.col("second") > cutoff * 60, F.col("day")).otherwise(F.date_sub("day", 1))
    live = (
        with_person_cutoffs(rows, overrides)
        .join(per_second, "issue_key")
        .where(work_day.between(F.col("start_date"), F.col("end_date")))
        .groupBy("sprint_id", "row_pos")
        .agg(F.sum("seconds").alias("live_s"))
    )
    live_s = F.coalesce("live_s", F.lit(0)).cast("bigint")
    return rows.join(live, ["sprint_id", "row_pos"], "left").select(
        "sprint_id", "row_pos", "issue_key", report_name("assignee").alias("assignee"),
        "exported_s", live_s.alias("live_s"), (live_s - F.col("exported_s")).alias("gap_s"),
    )
