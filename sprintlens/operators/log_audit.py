"""Reports on the live work logs: double bookings, sessions, hours as known on earlier dates, and who owned an issue when work was done."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.functions.dates import rollover_day


def overlapping_worklogs(logs: DataFrame) -> DataFrame:
    """Logs that share time with other logs of the same author.

    ``n_overlaps`` counts those others, ``shared_s`` the seconds of the log that at
    least one of them covers. Logs without a positive duration cover no time.

    Starts and ends of an author's logs are gone through once in order of time. The
    logs begun before one's end, less those ended by its start, are the ones it
    meets; and while a single log runs, nobody shares its time. So no pairs are built.
    """
    timed = logs.where("seconds > 0").select("worklog_id", "author", "issue_key", "started", "seconds")
    begin = F.unix_micros(F.col("started").cast("timestamp"))
    bounds = F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("step")), F.struct((begin + F.col("seconds") * 1_000_000).alias("at"), F.lit(-1).alias("step"))
    )
    events = timed.select("*", F.explode(bounds).alias("event")).select("*", "event.at", "event.step").drop("event")
    # where one log ends as another starts, the end comes first: they only touch
    order = Window.partitionBy("author").orderBy("at", "step", "worklog_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    swept = (
        events.withColumn("begun", F.count_if(F.col("step") > 0).over(so_far))
        .withColumn("ended", F.count_if(F.col("step") < 0).over(so_far))
        .withColumn("alone", F.when(F.col("begun") - F.col("ended") == 1, F.lead("at").over(order) - F.col("at")).otherwise(0))
        .withColumn("alone_before", F.coalesce(F.sum("alone").over(earlier), F.lit(0)))
    )
    is_end = F.col("step") < 0
    per_log = swept.groupBy("worklog_id", "author", "issue_key", "started", "seconds").agg(
        (F.max(F.when(is_end, F.col("begun"))) - F.max(F.when(~is_end, F.col("ended"))) - 1).alias("n_overlaps"),
        (F.max(F.when(is_end, F.col("alone_before"))) - F.max(F.when(~is_end, F.col("alone_before")))).alias("alone"),
    )
    return per_log.where("n_overlaps > 0").select(
        "worklog_id", "author", "issue_key", "started", "seconds", "n_overlaps", (F.col("seconds") - F.col("alone") / 1e6).alias("shared_s")
    )


def logging_sessions(logs: DataFrame, longest_break: str = "interval 30 minutes") -> DataFrame:
    """Stretches of an author's work, in which every log starts at most ``longest_break`` after all earlier ones ended.

    Null and negative durations count as 0. ``logged_s`` may exceed a session's length where logs overlap.
    """
    seconds = F.greatest(F.coalesce("seconds", F.lit(0)), F.lit(0))
    timed = logs.select(
        "author", "worklog_id", "issue_key", "started", seconds.alias("seconds"), (F.col("started") + F.make_dt_interval(secs=seconds)).alias("ended")
    )
    order = Window.partitionBy("author").orderBy("started", "worklog_id")
    latest_end = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = latest_end.isNull() | (F.col("started") > latest_end + F.expr(longest_break))
    return (
        timed.withColumn("opens", opens)
        .withColumn("session", F.count_if("opens").over(order))
        .groupBy("author", "session")
        .agg(
            F.min("started").alias("session_start"), F.max("ended").alias("session_end"), F.count("*").alias("n_logs"),
            F.count_distinct("issue_key").alias("n_issues"), F.sum("seconds").alias("logged_s"),
        )
        .drop("session")
    )


def hours_as_known_on(changes: DataFrame) -> DataFrame:
    """Per author and working day, the logs and seconds known on every later date, as periods without a change.

    A date knows the changes recorded until its end; a log's latest one counts. Each
    version of a log adds to its author's day when it becomes known and is taken off
    when the next one does, so a day's periods are running sums of few differences.
    """
    version = F.struct("recorded_at", "change_id", "action", "author", "started", "seconds")
    daily = changes.groupBy("worklog_id", F.to_date("recorded_at").alias("known")).agg(F.max(version).alias("v"))
    until = F.lead("known").over(Window.partitionBy("worklog_id").orderBy("known"))
    seconds = F.coalesce("v.seconds", F.lit(0))
    steps = F.array(
        F.struct(F.col("known").alias("known_from"), F.lit(1).alias("n"), seconds.alias("s")),
        F.struct(F.col("until").alias("known_from"), F.lit(-1).alias("n"), (-seconds).alias("s")),
    )
    differences = (
        daily.withColumn("until", until)
        .where("v.action <> 'deleted'")
        .select("v.author", rollover_day("v.started", F.lit(12 * 60)).alias("work_day"), F.inline(steps))
        .where("known_from is not null")
        .groupBy("author", "work_day", "known_from")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        .where("n <> 0 or s <> 0")
    )
    order = Window.partitionBy("author", "work_day").orderBy("known_from")
    return differences.select(
        "author", "work_day", "known_from", F.lead("known_from").over(order).alias("known_to"),
        F.sum("n").over(order).alias("n_logs"), F.sum("s").over(order).alias("seconds"),
    )


def owner_when_logged(logs: DataFrame, history: DataFrame) -> DataFrame:
    """Every log with its issue's status and assignee on the date of the work, and the assignee of today.

    ``history`` holds an issue's periods, which neither overlap nor leave gaps, so a
    date meets one of them at most. An issue's periods travel as one array, so the
    logs are joined by issue alone and none is multiplied.
    """
    periods = history.groupBy("issue_key").agg(
        F.collect_list(F.struct("valid_from", "valid_to", "status", "assignee")).alias("periods"),
        F.max(F.when(F.col("valid_to").isNull(), F.col("assignee"))).alias("assignee_now"),
    )
    day = F.to_date("started")
    then = F.filter("periods", lambda p: (p["valid_from"] <= day) & (p["valid_to"].isNull() | (p["valid_to"] > day)))
    joined = logs.join(periods, "issue_key", "left").withColumn("then", F.get(then, F.lit(0)))
    return joined.select(
        "worklog_id", "issue_key", "author", "started", "seconds",
        F.col("then.status").alias("status_then"), F.col("then.assignee").alias("assignee_then"), "assignee_now",
    )
