"""Streaming jobs against their batch definitions, across restarts and redeliveries."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from sprintlens.streaming import worklog_feed as S
from sprintlens.streaming.exports import stream_land_exports


def as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_state_equals_batch_across_restart(spark, sf_small, scratch_dir):
    feed = spark.read.parquet(f"{sf_small}/worklog_feed.parquet")
    src = f"{scratch_dir}/feed"
    # the feed arrives in two parts by change order; the stream is restarted in between
    middle = feed.approxQuantile("change_id", [0.5], 0.0)[0]
    feed.where(F.col("change_id") <= middle).write.mode("append").parquet(src)
    S.run_worklog_state(spark, src, f"{scratch_dir}/home")
    feed.where(F.col("change_id") > middle).write.mode("append").parquet(src)
    state = S.run_worklog_state(spark, src, f"{scratch_dir}/home")
    batch = S.current_logs_batch(feed)
    assert as_set(state, S.STATE_COLUMNS) == as_set(batch, S.STATE_COLUMNS)


#: Made-up changes: (change_id, worklog_id, issue_key, action, author, started, seconds, recorded_at), in three deliveries.
DELIVERIES = [
    [
        (1, 1, "A-1", "created", "ann", "2025-01-07 12:00:30", 60, "2025-01-07 13:00:00"),
        (2, 2, "A-1", "created", "ann", "2025-01-07 12:00:00", 600, "2025-01-07 14:00:00"),
        (3, 3, "B-1", "created", "bob", "2025-01-08 15:00:00", None, "2025-01-08 16:00:00"),
        (5, 4, "B-2", "deleted", "bob", "2025-01-08 15:00:00", None, "2025-01-09 16:00:00"),
    ],
    [
        (4, 4, "B-2", "created", "bob", "2025-01-08 15:00:00", 50, "2025-01-08 16:00:00"),  # late: deleted already
        (6, 1, "B-1", "updated", "bob", "2025-01-08 13:00:00", 90, "2025-01-09 10:00:00"),  # to another issue, author and day
        (2, 2, "A-1", "created", "ann", "2025-01-07 12:00:00", 600, "2025-01-07 14:00:00"),  # delivered again
    ],
    [(7, 2, "A-1", "deleted", "ann", "2025-01-07 12:00:00", None, "2025-01-10 10:00:00")],
]


def deliver(spark, rows, src):
    columns = "change_id long, worklog_id long, issue_key string, action string, author string, started string, seconds long, recorded_at string"
    changes = spark.createDataFrame(rows, columns).withColumn("comment", F.lit("made up"))
    times = {name: F.col(name).cast("timestamp_ntz") for name in ("started", "recorded_at")}
    changes.withColumns(times).coalesce(1).write.mode("append").parquet(src)


def test_totals_follow_updates_and_deletions(spark, scratch_dir):
    src, issues, days = f"{scratch_dir}/feed", [], []
    for rows in DELIVERIES:
        deliver(spark, rows, src)
        issues.append({r.issue_key: (r.n_logs, r.seconds, str(r.first_started)[8:16]) for r in S.run_issue_spent(spark, src, f"{scratch_dir}/issues").collect()})
        days.append({(r.author, r.work_day.day): (r.n_logs, r.seconds) for r in S.run_author_daily_hours(spark, src, f"{scratch_dir}/days").collect()})
    assert issues == [
        {"A-1": (2, 660, "07 12:00"), "B-1": (1, None, "08 15:00")},
        {"A-1": (1, 600, "07 12:00"), "B-1": (2, 90, "08 13:00")},
        {"B-1": (2, 90, "08 13:00")},
    ]
    assert days == [{("ann", 7): (1, 60), ("ann", 6): (1, 600), ("bob", 8): (1, None)}, {("ann", 6): (1, 600), ("bob", 8): (2, 90)}, {("bob", 8): (2, 90)}]


def test_a_change_touches_only_its_own_totals(spark, scratch_dir):
    src, home = f"{scratch_dir}/feed", f"{scratch_dir}/home"
    for rows in DELIVERIES:
        deliver(spark, rows, src)
        S.run_issue_spent(spark, src, home)
    last = spark.read.parquet(f"{home}/moves").where("batch_id = 2")
    assert [(r.sign, r.issue_key, r.seconds) for r in last.collect()] == [(-1, "A-1", 600)]


def test_stopped_batch_is_done_again(spark, scratch_dir, monkeypatch):
    """A stop after a batch's moves were written, but before it was committed, counts nothing twice."""
    src, home = f"{scratch_dir}/feed", f"{scratch_dir}/home"
    deliver(spark, DELIVERIES[0], src)
    S.run_issue_spent(spark, src, home)
    deliver(spark, DELIVERIES[1], src)
    write = S.batch_writer

    def failing(folder):
        def run(batch, batch_id):
            write(folder)(batch, batch_id)
            raise RuntimeError("stopped on purpose")

        return run

    monkeypatch.setattr(S, "batch_writer", failing)
    with pytest.raises(StreamingQueryException):
        S.run_issue_spent(spark, src, home)
    monkeypatch.setattr(S, "batch_writer", write)
    got = {r.issue_key: (r.n_logs, r.seconds) for r in S.run_issue_spent(spark, src, home).collect()}
    assert got == {"A-1": (1, 600), "B-1": (2, 90)}


def test_late_changes_once(spark, sf_small, scratch_dir):
    feed = spark.read.parquet(f"{sf_small}/worklog_feed.parquet")
    src = f"{scratch_dir}/feed"
    feed.write.mode("append").parquet(src)
    feed.orderBy("change_id").limit(500).write.mode("append").parquet(src)  # redelivered copies of some changes
    got = S.run_late_changes(spark, src, f"{scratch_dir}/home")
    want = S.late_changes(feed.dropDuplicates(["change_id"]))
    assert got.count() == want.count()
    assert as_set(got, ["change_id", "lag_days"]) == as_set(want, ["change_id", "lag_days"])


def test_approximations(spark, sf_small):
    logs = S.current_logs_batch(spark.read.parquet(f"{sf_small}/worklog_feed.parquet"))
    approx = {(r.project, r.week): r.authors for r in S.approx_distinct_authors(logs).collect()}
    exact = logs.groupBy(S.project_of(F.col("issue_key")).alias("project"), F.to_date(F.date_trunc("week", "started")).alias("week")).agg(
        F.count_distinct("author").alias("n")
    )
    for r in exact.collect():
        assert abs(approx[(r.project, r.week)] - r.n) <= 0.05 * r.n
    for q in S.approx_log_quantiles(logs).collect():
        values = sorted(x.seconds for x in logs.where(S.project_of(F.col("issue_key")) == q.project).collect())
        n = len(values)
        assert n == q.n_logs
        for p, got in ((0.5, q.p50_s), (0.9, q.p90_s)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n



def test_stream_landing_before_any_file(spark, sf_small, scratch_dir):
    files = spark.read.parquet(f"{sf_small}/export_files.parquet")
    src = f"{scratch_dir}/arriving"
    files.limit(0).write.parquet(src)
    landed = stream_land_exports(spark, src, f"{scratch_dir}/rows", f"{scratch_dir}/q", f"{scratch_dir}/ck")
    assert landed.count() == 0
    assert landed.columns[:2] == ["source_path", "row_pos"] and landed.columns[-1] == "landed_at"
