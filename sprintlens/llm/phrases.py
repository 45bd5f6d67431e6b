"""Mining of collocations: phrases whose words occur together more often than apart.

Phrases are dealt by hash over partitions. For every partition, tasks send
summaries of the phrases they hold, with counts. The partition first merges them
into one Misra-Gries summary: whenever it has more phrases than its capacity, the
same amount is taken off every count and phrases at zero go. The capacity exceeds
the partition's occurrences divided by the least count asked for, so every phrase
that is frequent enough survives. A second pass over the same summaries counts the
survivors exactly. Memory follows the capacity, not the number of phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from sprintlens.session import materialize

LONGEST = 3
#: Marks and line breaks that end a piece; tabs part words like spaces do.
BREAKS = b".,;:!?\n\x0b\x0c\r"
CLEAN = bytes.maketrans(BREAKS + b"\t" + bytes(range(65, 91)), b"\n" * len(BREAKS) + b" " + bytes(range(97, 123)))
#: Words of a task that are summarised together.
WORDS_AT_ONCE = 1 << 20
#: Rows of summaries that are added up together.
ROWS_AT_ONCE = 1 << 19
#: Bytes of text whose phrases make up one partition.
PARTITION_BYTES = 1 << 24
COUNTS = "lang string, phrase binary, size int, count long"
EMPTY = pa.table({"phrase": pa.array([], pa.binary()), "count": pa.array([], pa.int64())})


class PhraseCounter:
    """Collects the words of one language's texts and counts their phrases."""

    def __init__(self) -> None:
        self.ids: dict[bytes, int] = {b"\n": 0}
        self.words: list[int] = [0]

    def add(self, text: bytes) -> None:
        """Take the words of a text; 0 stands between pieces."""
        for piece in text.translate(CLEAN).split(b"\n"):
            if words := piece.split():
                self.words += [self.ids.setdefault(word, len(self.ids)) for word in words]
                self.words.append(0)

    def summaries(self, partitions: int) -> Iterator[tuple[int, int, pa.Table]]:
        """Per partition its number, its single words' occurrences, and its phrases with counts."""
        words, kinds = np.array(self.words, np.int64), len(self.ids)
        texts = pa.array(list(self.ids), pa.binary())
        hashes = np.fromiter(map(crc32, self.ids), np.uint64, kinds)
        parts, phrases, counts, single = [], [], [], []
        #: Number of the phrase that starts at each place, and the words of each number.
        number, members = np.zeros(len(words), np.int64), np.zeros((1, 0), np.int64)
        inside = np.ones(len(words), bool)
        for size in range(1, LONGEST + 1):
            last = words[size - 1 :]
            inside = inside[: len(last)] & (last > 0)
            code = number[: len(last)] * kinds + last
            distinct, numbers, count = np.unique(code[inside], return_inverse=True, return_counts=True)
            number = np.zeros(len(last), np.int64)
            number[inside] = numbers
            members = np.column_stack([members[distinct // kinds], distinct % kinds])
            mixed = np.zeros(len(distinct), np.uint64)
            for member in members.T:
                mixed = (mixed ^ hashes[member]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            parts.append((mixed % np.uint64(partitions)).astype(np.int64))
            phrases.append(pc.binary_join_element_wise(*(texts.take(pa.array(member)) for member in members.T), b" "))
            counts.append(count)
            single.append(np.full(len(count), size == 1))
        part, count = np.concatenate(parts), np.concatenate(counts)
        alone = np.where(np.concatenate(single), count, 0)
        order = np.argsort(part, kind="stable")
        table = pa.table({"phrase": pa.chunked_array(phrases, pa.binary()), "count": count}).take(pa.array(order))
        edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
        for start, end in zip(edges, edges[1:]):
            yield int(part[order[start]]), int(alone[order[start:end]].sum()), table.slice(start, end - start)


def packed(summary: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, summary.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(summary.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpacked(summary: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(summary.as_buffer()).read_all()


def added(tables: list[pa.Table]) -> pa.Table:
    """One table with the counts of equal phrases added."""
    total = pa.concat_tables(tables).group_by("phrase", use_threads=False).aggregate([("count", "sum")])
    return total.rename_columns({"count_sum": "count"}).select(["phrase", "count"])


def merged(summaries: Iterator[pa.Table], shorten: Callable[[pa.Table], pa.Table], room: int) -> pa.Table:
    """Add up summaries, shortening the sum whenever more than ``room`` rows have come together."""
    some, rows = [EMPTY], 0
    for summary in summaries:
        some.append(summary)
        rows += len(summary)
        if rows > room:
            some = [shorten(added(some))]
            rows = 0
    return shorten(added(some))


def misra_gries(capacity: int) -> Callable[[pa.Table], pa.Table]:
    """Cut a summary to its capacity by taking the largest count beyond it off all counts."""

    def shorten(summary: pa.Table) -> pa.Table:
        if len(summary) <= capacity:
            return summary
        counts = summary["count"].to_numpy()
        left = counts - np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1]
        return pa.table({"phrase": summary["phrase"], "count": left}).filter(pa.array(left > 0))

    return shorten


def frequent_phrases(documents: DataFrame, least: int) -> DataFrame:
    """Exact counts per language of all phrases of one to three words that occur ``least`` times or more.

    Returns ``lang, phrase, size, count``; the row of size 0 holds all word occurrences of the language.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = total // PARTITION_BYTES + 1

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, PhraseCounter] = defaultdict(PhraseCounter)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, counter in languages.items():
                for part, words, summary in counter.summaries(partitions):
                    mass = pc.sum(summary["count"]).as_py()
                    yield pa.RecordBatch.from_pylist([{"lang": lang, "part": part, "words": words, "mass": mass, "summary": packed(summary)}])
            languages.clear()

        waiting = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                counter = languages[lang]
                waiting -= len(counter.words)
                counter.add(text.as_py())
                waiting += len(counter.words)
                if waiting >= WORDS_AT_ONCE:
                    yield from flush()
                    waiting = 0
        yield from flush()

    def count(group: pa.Table) -> pa.Table:
        capacity = pc.sum(group["mass"]).as_py() // least + 1
        room = capacity + ROWS_AT_ONCE
        survivors = merged(map(unpacked, group["summary"]), misra_gries(capacity), room)["phrase"].combine_chunks()
        exact = merged(map(unpacked, group["summary"]), lambda sums: sums.filter(pc.is_in(sums["phrase"], survivors)), room)
        exact = exact.filter(pc.greater_equal(exact["count"], least))
        words = pc.sum(group["words"]).as_py()
        sizes = pc.add(pc.count_substring(exact["phrase"], " "), 1).cast(pa.int32())
        return pa.table(
            {
                "lang": pa.array([group["lang"][0].as_py()] * (len(exact) + 1), pa.string()),
                "phrase": pa.chunked_array([*exact["phrase"].chunks, pa.array([None], pa.binary())], pa.binary()),
                "size": pa.chunked_array([*sizes.chunks, pa.array([0], pa.int32())], pa.int32()),
                "count": pa.chunked_array([*exact["count"].chunks, pa.array([words], pa.int64())], pa.int64()),
            }
        )

    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    summaries = texts.mapInArrow(summarise, "lang string, part long, words long, mass long, summary binary")
    return summaries.groupBy("lang", "part").applyInArrow(count, COUNTS).withColumn("phrase", F.col("phrase").cast("string"))


def cut_score(whole: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * whole² / (left * right))``, exact for counts of up to fifteen digits."""
    whole, left, right = (count.cast("decimal(15,0)") for count in (whole, left, right))
    scaled = (whole * whole * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)")
    return F.call_function("div", scaled, left * right)


def collocations(documents: DataFrame, least: int = 10, best: int = 2000) -> DataFrame:
    """The ``best`` collocations of two or three words of every language.

    Takes ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are
    ignored and repeated rows count again. ASCII letters are lower-cased; phrases
    don't cross ``.,;:!?`` or line breaks. A phrase that occurs ``a`` times, ``least``
    or more, is cut after its first or second word into parts that occur ``l`` and
    ``r`` times, where the score ``floor(1000000 a² / (l r))`` is lowest (ties: first
    cut). Phrases found in a longer one at least half of the time are left out. Ties
    in score go to the more frequent, then to the first by bytes. Returns
    ``lang, rank, phrase, a, l, r, n, score`` with ``n`` the language's words. An
    empty table gives an empty result.
    """
    counts = materialize(frequent_phrases(documents, least))
    known = counts.where("size > 0").select("lang", "phrase", "count")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"), F.split("phrase", " ").alias("w"))
    first = lambda words: F.array_join(F.slice("w", 1, words), " ")
    rest = lambda words: F.array_join(F.slice("w", words + 1, LONGEST), " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", first(F.col("k")).alias("left"), rest(F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    scored = cuts.withColumn("score", cut_score(F.col("a"), F.col("l"), F.col("r")))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(F.array(first(F.lit(LONGEST - 1)), rest(F.lit(1))))
    covered = phrases.where(f"size = {LONGEST}").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = lowest.join(covered, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    words = counts.where("size = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    return top.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
