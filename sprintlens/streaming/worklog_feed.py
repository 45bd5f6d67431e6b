"""Work-log state from the change feed, kept by Structured Streaming.

The feed holds ``created``, ``updated`` and ``deleted`` changes of work logs.
Some arrive days late and some are delivered twice. The current version of a
log is its change with the greatest ``recorded_at`` (ties: greatest
``change_id``), whatever the arrival order; a redelivery is an exact copy and
so cannot change that maximum.

Streams keep two kinds of keyed state, which a change updates in place:

* the latest version of every log, deleted ones included, since an older change
  may still arrive (:func:`run_worklog_state`);
* totals per issue start or per author and day (:func:`run_totals`). When a log
  changes, its earlier version is taken off the totals it was part of and the new
  one is added, so a change touches only its own issue or days.

Results are read from the state itself, so reading costs as much as there are
logs or totals, however many changes there have been.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.functions.dates import rollover_day
from sprintlens.sources.tables import WORKLOG_FEED, table_path
from sprintlens.streaming.sources import batch_writer, path_exists, read_state, read_stream, run_to_end, state_on_disk, stream_home

STATE_FIELDS = ["recorded_at", "change_id", "action", "issue_key", "author", "started", "seconds", "comment"]
STATE_COLUMNS = ["worklog_id", "change_id", "issue_key", "author", "started", "seconds", "comment", "recorded_at"]

# One change of a work log, as the feed delivers it.
FEED_SCHEMA = (
    "change_id bigint, worklog_id bigint, issue_key string, action string, author string, "
    "started timestamp_ntz, seconds bigint, comment string, recorded_at timestamp_ntz"
)

# Changes recorded later than this after the work they describe are flagged as late.
LATE_AFTER = "interval 7 days"


def latest_version(changes: DataFrame) -> DataFrame:
    """Per ``worklog_id``, the change with the greatest ``(recorded_at, change_id)``, as struct ``v``."""
    return changes.groupBy("worklog_id").agg(F.max(F.struct(*STATE_FIELDS)).alias("v"))


def live_logs(versions: DataFrame) -> DataFrame:
    """The logs among latest versions ``worklog_id, v``: those whose latest change is not a deletion."""
    live = versions.where(F.col("v.action") != "deleted")
    return live.select("worklog_id", *[F.col(f"v.{c}").alias(c) for c in STATE_COLUMNS[1:]])


def current_logs_batch(feed: DataFrame) -> DataFrame:
    """Current logs from the whole feed in one batch job (same rule as the stream).

    The changes of a log are brought together before the latest is picked, which takes a sort: so only parts of bounded size are sorted.
    """
    return live_logs(latest_version(feed.repartition("worklog_id")))


def stored_versions(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """Latest version ``v`` per ``worklog_id``, after a batch or now."""
    return read_state(spark, checkpoint, batch_id).select("key.worklog_id", F.col("value.max").alias("v"))


def run_worklog_state(spark: SparkSession, feed_path: str, home: str | None = None) -> DataFrame:
    """Bring the work-log state up to date with the feed and return the current logs.

    ``home`` holds the checkpoint with the state; a run given the home of an
    earlier one carries on from it, and one without starts afresh. After a stop,
    the batch that was running starts again from the state before it, so nothing
    is lost or counted twice.
    """
    checkpoint = f"{home or stream_home(spark, 'worklog-state')}/checkpoint"
    versions = latest_version(read_stream(spark, feed_path, FEED_SCHEMA))
    with state_on_disk(spark):
        run_to_end(versions.writeStream.outputMode("update").format("noop"), checkpoint)
    if not path_exists(spark, f"{checkpoint}/state"):  # nothing has arrived yet
        return current_logs_batch(spark.createDataFrame([], FEED_SCHEMA))
    return live_logs(stored_versions(spark, checkpoint))


MOVE_SCHEMA = "sign int, issue_key string, author string, started timestamp_ntz, seconds bigint"


def moves(changed: DataFrame, before: DataFrame | None) -> DataFrame:
    """What changed logs add to totals (``sign`` 1) and what their earlier versions take off (-1).

    Both inputs hold ``worklog_id, v``; ``before`` is the state that the changes met, if there was any.
    """
    both = changed.select("worklog_id", F.lit(1).alias("sign"), "v")
    if before is not None:
        met = before.join(changed.select("worklog_id", F.col("v").alias("new")), "worklog_id")
        both = both.unionByName(met.select("worklog_id", F.lit(-1).alias("sign"), "v"))
    live = both.where(F.col("v.action") != "deleted")
    return live.select("sign", "v.issue_key", "v.author", "v.started", "v.seconds")


def run_totals(spark: SparkSession, feed_path: str, keys: dict[str, Column], home: str | None = None) -> DataFrame:
    """Keep totals of the live logs by ``keys``, expressions over a log's columns.

    Returns the keys with ``n_logs`` and ``seconds`` (null if no log has a
    duration), for keys with at least one live log. Two streams share ``home``:
    one keeps the logs and writes each batch's moves to a folder of its own, which
    a repeated batch replaces; the other adds the moves up.
    """
    home = home or stream_home(spark, "worklog-totals")
    logs, totals, written = f"{home}/checkpoint", f"{home}/totals", f"{home}/moves"

    def write_moves(changed: DataFrame, batch_id: int) -> None:
        session = changed.sparkSession
        before = stored_versions(session, logs, batch_id - 1) if batch_id else None
        batch_writer(written)(moves(changed, before), batch_id)

    with state_on_disk(spark):
        versions = latest_version(read_stream(spark, feed_path, FEED_SCHEMA))
        run_to_end(versions.writeStream.outputMode("update").foreachBatch(write_moves), logs)
        if not path_exists(spark, written):
            arrived = spark.createDataFrame([], MOVE_SCHEMA)
            return sums(arrived, keys).where("false").select(*keys, "n_logs", "seconds")
        run_to_end(sums(read_stream(spark, written, MOVE_SCHEMA), keys).writeStream.outputMode("update").format("noop"), totals)
    # the state names a column after its aggregate function, so all three are called the same
    total = F.col("value").cast("struct<n_logs: bigint, seconds: bigint, timed: bigint>")
    state = read_state(spark, totals).select("key.*", total.alias("total")).where("total.n_logs > 0")
    return state.select(*keys, "total.n_logs", F.when(F.col("total.timed") > 0, F.col("total.seconds")).alias("seconds"))


def sums(moved: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Signed sums of moves: logs, seconds, and logs with a duration."""
    sign, seconds = F.col("sign"), F.col("seconds")
    keyed = moved.select("sign", "seconds", *[key.alias(name) for name, key in keys.items()])
    return keyed.groupBy(*keys).agg(
        F.sum(sign).alias("n_logs"), F.sum(sign * seconds).alias("seconds"), F.sum(F.when(seconds.isNotNull(), sign)).alias("timed")
    )


def project_of(issue_key: Column) -> Column:
    """Project code: the issue key's text before its last ``-``."""
    tail = F.substring_index(issue_key, "-", -1)
    return F.when(issue_key.contains("-"), F.substr(issue_key, F.lit(1), F.length(issue_key) - F.length(tail) - 1))


def run_author_daily_hours(spark: SparkSession, feed_path: str, home: str | None = None) -> DataFrame:
    """Per author and working day (default 12:00 rollover): live logs, seconds and hours, kept current by a stream."""
    days = {"author": F.col("author"), "work_day": rollover_day("started", F.lit(12 * 60))}
    return run_totals(spark, feed_path, days, home).withColumn("hours", F.col("seconds") / F.lit(3600.0))


def run_issue_spent(spark: SparkSession, feed_path: str, home: str | None = None) -> DataFrame:
    """Per issue: number of live logs, their seconds, earliest and latest start, kept current by a stream.

    Totals are kept per issue and start, so that the earliest start is still known after its log is gone.
    """
    starts = run_totals(spark, feed_path, {"issue_key": F.col("issue_key"), "started": F.col("started")}, home)
    return starts.groupBy("issue_key").agg(
        F.sum("n_logs").alias("n_logs"),
        F.sum("seconds").alias("seconds"),
        F.min("started").alias("first_started"),
        F.max("started").alias("last_started"),
    )


def late_changes(changes: DataFrame) -> DataFrame:
    """Changes recorded more than seven days after the work started, with the lag in whole days."""
    late = changes.where(F.col("recorded_at") > F.col("started") + F.expr(LATE_AFTER))
    return late.select(
        "change_id", "worklog_id", "issue_key", "action", "author", "started", "recorded_at",
        F.floor(F.timestamp_diff("SECOND", F.col("started"), F.col("recorded_at")) / F.lit(86_400)).cast("int").alias("lag_days"),
    )


def run_late_changes(spark: SparkSession, feed_path: str, home: str | None = None) -> DataFrame:
    """Flag late changes continuously; redelivered copies give one row when read.

    A run given the ``home`` of an earlier one carries on from it.
    """
    home = home or stream_home(spark, "late-changes")
    flagged = f"{home}/flagged"
    writer = late_changes(read_stream(spark, feed_path, FEED_SCHEMA)).writeStream.outputMode("append").foreachBatch(
        batch_writer(flagged)
    )
    run_to_end(writer, f"{home}/checkpoint")
    if not path_exists(spark, flagged):
        return late_changes(spark.createDataFrame([], FEED_SCHEMA))
    return spark.read.parquet(flagged).drop("batch_id").dropDuplicates(["change_id"])


def approx_distinct_authors(logs: DataFrame, bits: int = 14) -> DataFrame:
    """Approximate distinct authors per project and week, from sketches that merge across tasks.

    A sketch grows with its authors up to ``2 ** bits`` bytes, so many small projects
    take little memory. 14 bits give counts within about 1 %.
    """
    return logs.groupBy(
        project_of(F.col("issue_key")).alias("project"), F.to_date(F.date_trunc("week", "started")).alias("week")
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg("author", bits)).cast("double").alias("authors"))


def approx_log_quantiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact log count and approximate median and 90th percentile of log seconds per project."""
    return logs.groupBy(project_of(F.col("issue_key")).alias("project")).agg(
        F.count("*").alias("n_logs"),
        F.percentile_approx("seconds", 0.5, accuracy).alias("p50_s"),
        F.percentile_approx("seconds", 0.9, accuracy).alias("p90_s"),
    )


def feed_path(tables_dir: str) -> str:
    return table_path(tables_dir, WORKLOG_FEED)
