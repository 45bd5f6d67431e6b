"""Weekly summaries of the work logs that answer questions about any span of weeks.

A week's summary has a bounded size however many logs it covers: exact counts, a
sketch of the distinct authors and one of the durations. Summaries merge, so a
span of weeks is answered from them without the logs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sizes of the sketches: authors within about 1 % (16 KB a week), ranks of durations within about 0.5 %.
AUTHOR_BITS, DURATION_ITEMS = 14, 800


def weekly_sketches(logs: DataFrame) -> DataFrame:
    """One summary per week (named by its Monday) with logs; null durations are left out of the duration sketch."""
    return logs.groupBy(F.to_date(F.date_trunc("week", "started")).alias("week")).agg(
        F.count("*").alias("n_logs"),
        F.count("seconds").alias("n_timed"),
        F.hll_sketch_agg("author", AUTHOR_BITS).alias("authors"),
        F.kll_sketch_agg_bigint("seconds", DURATION_ITEMS).alias("durations"),
    )


def _answers() -> list[Column]:
    """Columns that answer for all summaries of a group."""
    durations = F.kll_merge_agg_bigint(F.when(F.col("n_timed") > 0, F.col("durations")), DURATION_ITEMS)
    timed = F.sum("n_timed")

    def quantile(share: float) -> Column:
        return F.when(timed > 0, F.kll_sketch_get_quantile_bigint(durations, F.lit(share)))

    return [
        F.sum("n_logs").alias("n_logs"), timed.alias("n_timed"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("authors"),
        quantile(0.5).alias("p50_s"), quantile(0.9).alias("p90_s"),
    ]


def span_of_weeks(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row for the weeks from ``first`` to ``last`` (Mondays, both included); no row if they have no logs."""
    return sketches.where(F.col("week").between(F.lit(first), F.lit(last))).groupBy().agg(*_answers()).where("n_logs > 0")


def trailing_weeks(sketches: DataFrame, n_weeks: int = 13) -> DataFrame:
    """For every week with logs, the answers for the ``n_weeks`` weeks that end with it."""
    ends = F.transform(F.sequence(F.lit(0), F.lit(n_weeks - 1)), lambda i: F.date_add("week", i * 7))
    return (
        sketches.withColumn("week", F.explode(ends))
        .join(sketches.select("week"), "week", "left_semi")
        .groupBy("week")
        .agg(*_answers())
    )
