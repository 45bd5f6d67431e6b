"""Sharding a corpus into files of near equal bytes by a histogram sort.

Rows are ordered by a 64-bit key derived from their group, so equal texts stay
together. The borders between shards come from exact byte counts: each round
counts the bytes below 4096 candidate borders inside every range that still
holds a border, until the bytes on either side are within the tolerance. Then
the rows move once, sorted. All of it is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterable
from heapq import heapify, heapreplace

from pyspark.sql import DataFrame, Window, functions as F

from sprintlens.session import materialize

KEY_BITS, PROBE_BITS = 60, 12


def borders_at(keys: DataFrame, targets: list[int], tolerance: int) -> list[int]:
    """For each target, the key below which the ``bytes`` of ``keys`` come within ``tolerance`` of it.

    ``keys`` holds ``key`` (0 to 2**60) and ``bytes``. Each round runs one
    aggregation, whose result has at most 4096 rows per target.
    """
    found: dict[int, int] = {}
    ranges = {0: (0, dict(enumerate(targets)))}  # range -> bytes below it, targets inside it
    for bits in range(PROBE_BITS, KEY_BITS + 1, PROBE_BITS):
        prefix = F.shiftright("key", KEY_BITS - bits)
        parent = F.shiftright("key", KEY_BITS - bits + PROBE_BITS)
        counted = keys.where(parent.isin(list(ranges))).groupBy(prefix.alias("range")).agg(F.sum("bytes").alias("bytes"))
        sizes = sorted((row["range"], row["bytes"]) for row in counted.collect())
        inner: dict[int, tuple[int, dict[int, int]]] = {}
        for outer, (below, inside) in ranges.items():
            own = [(r, size) for r, size in sizes if r >> PROBE_BITS == outer]
            for number, target in inside.items():
                sum_below, border = below, (outer + 1) << PROBE_BITS
                for r, size in own:
                    if sum_below + size > target:
                        border = r
                        break
                    sum_below += size
                else:
                    size = 0
                width = KEY_BITS - bits
                if target - sum_below <= tolerance or not size:
                    found[number] = border << width
                elif sum_below + size - target <= tolerance or not width:
                    found[number] = (border + 1) << width
                else:
                    inner.setdefault(border, (sum_below, {}))[1][number] = target
        if not inner:
            break
        ranges = inner
    return [found[number] for number in range(len(targets))]


def fill_evenly(sizes: Iterable[tuple[int, int]], shards: int) -> tuple[dict[int, int], list[int]]:
    """Give each large group, largest first, to the shard with the fewest bytes."""
    loads = [(0, shard) for shard in range(shards)]
    heapify(loads)
    homes = {}
    for key, size in sorted(sizes, key=lambda item: (-item[1], item[0])):
        load, shard = loads[0]
        homes[key] = shard
        heapreplace(loads, (load + size, shard))
    return homes, [load for load, _ in sorted(loads, key=lambda item: item[1])]


def into_shards(rows: DataFrame, shards: int = 16, tolerance: float = 0.002) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0) to ``rows``.

    ``rows`` needs ``size`` (bytes, at least 1), ``group_key`` (long) and
    ``row_key`` (long, to order rows inside a group); all columns are kept.
    Shards differ by a few ``tolerance`` of a fair share, or by the largest row.
    Rows of one group share a shard, except groups above half a fair share,
    whose rows are spread. At most ``2 * shards / tolerance`` groups are large
    enough to be placed one by one; all others are placed by key range. An
    empty table gives an empty result.
    """
    groups = materialize(rows.groupBy("group_key").agg(F.sum("size").alias("bytes")))
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    share, large = total / shards, tolerance * total / shards
    spread = [row[0] for row in groups.where(F.col("bytes") > share / 2).select("group_key").collect()]
    homes, loads = fill_evenly(
        groups.where(F.col("bytes").between(int(large) + 1, share / 2)).toLocalIterator(), shards
    )
    by_row = F.col("group_key").isin(spread)
    hashed = F.when(by_row, F.xxhash64("group_key", "row_key")).otherwise(F.xxhash64("group_key"))
    keyed = rows.withColumn("sort_key", F.shiftrightunsigned(hashed, 64 - KEY_BITS))
    placed = rows.sparkSession.createDataFrame(list(homes.items()), "group_key long, home int")
    keyed = keyed.join(F.broadcast(placed), "group_key", "left")  # else whole rows move for it

    free = keyed.where("home is null").select(F.col("sort_key").alias("key"), F.col("size").alias("bytes"))
    targets, below = [], 0
    for load in loads[:-1]:
        below += max(0, round(share - load))
        targets.append(below)
    borders = borders_at(free, targets, int(large)) if total else []
    ranged = sum((F.when(F.col("sort_key") >= border, 1).otherwise(0) for border in borders), F.lit(0))
    return number_slots(keyed.withColumn("shard", F.coalesce("home", ranged).cast("int")).drop("home"))


def number_slots(rows: DataFrame) -> DataFrame:
    """Move rows to sorted ranges of ``(shard, sort_key, row_key)`` and number them inside each shard.

    A shard may span many tasks: each counts its own rows, and the counts of
    the tasks before it give the first number.
    """
    order = ["shard", "sort_key", "row_key"]
    at = F.monotonically_increasing_id()
    moved = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", at))
    task = F.shiftright("place", 33)
    runs = moved.groupBy("shard", task.alias("task")).agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("shard", "task", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    return (
        moved.withColumn("task", task)
        .join(F.broadcast(starts), ["shard", "task"])  # a row per shard and task
        .withColumn("slot", F.col("start") + F.col("place") - F.col("first"))
        .drop("task", "first", "start", "place", "sort_key")
    )
