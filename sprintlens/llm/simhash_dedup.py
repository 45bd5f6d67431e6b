"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

A fingerprint has 64 bits, so fingerprints of near copies differ in few bits.
To find all pairs within ``max_bits`` without comparing everything with
everything, the bits are cut into ``max_bits + 2`` blocks: any such pair agrees
on at least two whole blocks. Fingerprints that agree on two blocks meet in a
bucket, and a BK-tree per bucket finds the links inside it. Buckets above
``TREE_LIMIT`` fingerprints are dealt over several trees, and every pair of
those trees is searched by a task of its own, so no task holds a whole hot
bucket. Trees are sent only to the tasks whose fingerprints can match them: a
broadcast of all trees would grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from sprintlens.llm.components import connected_components
from sprintlens.llm.exact_dedup import rows_kept
from sprintlens.session import materialize

TREE_LIMIT = 2048
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 15


def simhash(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed integer.

    Words are separated by ASCII white space, with A-Z in lower case. Every
    shingle counts as often as it occurs; a text with fewer words than a shingle
    has one shingle of all its words; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(word) + 1 for word in words)))
    starts = [0, *ends[:-1]]
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest, ones, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(last)
    for at in range(0, total, HASHES_AT_ONCE):
        spans = zip(starts[at : at + HASHES_AT_ONCE], last[at : at + HASHES_AT_ONCE])
        hashes = np.array([digest(joined[start : end - 1], HASH_SEED) for start, end in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """Column of SimHash fingerprints (long); null texts have fingerprint 0."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())], pa.int64())

    return of_batch(text)


class BKTree:
    """Integers of 64 bits; a node's children are keyed by their Hamming distance to it."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Values at most ``radius`` bits away, by the triangle inequality along the edges."""
        todo = [self.root] if self.root else []
        while todo:
            own, children = todo.pop()
            distance = (own ^ value).bit_count()
            if distance <= radius:
                yield own
            todo += [child for edge, child in children.items() if abs(edge - distance) <= radius]


def links_within(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join each group of values connected by steps of at most ``radius`` bits."""
    root = {value: value for value in values}

    def find(value: int) -> int:
        while root[value] != value:
            root[value] = value = root[root[value]]
        return value

    tree = BKTree()
    for value in root:
        for near in tree.within(value, radius):
            root[find(near)] = find(value)
        tree.add(value)
    return [(value, find(value)) for value in root if find(value) != value]


def bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links inside each bucket; rows ``(bucket, fingerprint)`` come sorted by bucket."""
    mask = (1 << 64) - 1
    current, values = None, []

    def done() -> list[tuple[int, int]]:
        return links_within(values, radius) if len(values) > 1 else []

    def batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
        ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    for rows in batches:
        found = []
        for bucket, value in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
            if bucket != current:
                found += done()
                current, values = bucket, []
            values.append(value & mask)
        yield batch(found)
    yield batch(done())


def block_masks(max_bits: int) -> list[int]:
    """Masks (signed) of every pair of blocks, when 64 bits are cut into ``max_bits + 2`` blocks."""
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values at most ``max_bits`` apart."""
    value = F.col("fingerprint")
    buckets = F.array(*(F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m))) for i, m in enumerate(block_masks(max_bits))))
    entries = distinct.select(F.explode(buckets).alias("bucket"), "fingerprint")
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    trees = F.ceil(F.col("size") / TREE_LIMIT)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("trees"))
    pairs = (
        entries.join(shared, "bucket")
        .withColumn("trees", trees)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)))
        .select(
            F.when(F.col("trees") == 1, F.col("bucket"))
            .otherwise(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
            .alias("bucket"),
            "fingerprint",
        )
    )
    return (
        pairs.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(lambda batches: bucket_links(batches, max_bits), "a long, b long")
    )


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``max_bits`` bits.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns a row
    per document: ``doc_id, text_hash, fingerprint`` (long), ``component_id``, the
    smallest doc_id of the group, the document's own included, and ``label``, a
    fingerprint of the group. If doc_ids repeat, ``text_hash`` tells rows apart
    and ``label`` groups. Null texts count as empty; all texts
    without words share fingerprint 0. An empty table gives an empty result.
    """
    marked = materialize(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprints(F.col("text"), shingle_words).alias("fingerprint"))
    )
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    labels = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(smallest, "label").select("fingerprint", "component_id", "label")
    return marked.join(groups, "fingerprint")


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents with one row left of each near-duplicate group: that of the smallest doc_id.

    Rows that repeat a doc_id count as different documents if their texts differ.
    A row without doc_id stays only if its group has no other.
    """
    groups = near_duplicates(documents, shingle_words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    return rows_kept(documents, groups.groupBy("label").agg(first.alias("kept")).select("kept.*"))
