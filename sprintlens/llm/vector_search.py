"""Nearest neighbours by inner product with a forest of random-projection trees.

The forest is fitted on a bounded sample; every vector is then put into one leaf
of each tree. A query walks all trees at once through one priority queue, always
into the branch whose splits it is farthest inside of, until the visited leaves
hold enough vectors. Queries and vectors meet by leaf in Spark's shuffle, where
exact inner products rank the candidates.

Inner products are not distances: vectors get one more coordinate that brings
them all to the length of the longest, after which the nearest by angle has the
largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from sprintlens.session import materialize

TREES = 8
SAMPLE_ROWS = 20_000
#: Splitting stops at so many sampled vectors in a cell.
LEAF_SAMPLE = 160
#: Vectors of one leaf that are compared in one task; larger leaves are dealt over several.
LEAF_ROWS = 4096
#: Vectors, over all trees, that one task compares; every task returns a list of neighbours per query.
TASK_ROWS = 65_536
QUERIES_AT_ONCE = 256
ROUNDING = 1e-9


class ProjectionTree:
    """Splits space at random directions, each at the median of the sample in its cell."""

    def __init__(self, sample: np.ndarray, leaf_sample: int, random: np.random.Generator) -> None:
        self.children: list[tuple[int, int]] = []  # numbers of nodes, or -1 - leaf
        normals, offsets = [], []
        self.leaf_share: list[float] = []

        def grow(rows: np.ndarray) -> int:
            if len(rows) > leaf_sample:
                normal = random.standard_normal(sample.shape[1])
                places = sample[rows] @ normal
                offset = float(np.median(places))
                right = places > offset
                if right.any() and not right.all():
                    number = len(self.children)
                    self.children.append((0, 0))
                    normals.append(normal)
                    offsets.append(offset)
                    self.children[number] = (grow(rows[~right]), grow(rows[right]))
                    return number
            self.leaf_share.append(len(rows) / max(1, len(sample)))
            return -len(self.leaf_share)

        self.root = grow(np.arange(len(sample)))
        self.normals = np.array(normals).reshape(-1, sample.shape[1])
        self.offsets = np.array(offsets)

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        """How far each vector lies on the right side of every split."""
        return vectors @ self.normals.T - self.offsets

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector."""
        right = self.margins(vectors) > 0
        at = np.full(len(vectors), self.root)
        children = np.array(self.children or [(0, 0)])
        while (inner := np.flatnonzero(at >= 0)).size:
            at[inner] = children[at[inner], right[inner, at[inner]].astype(int)]
        return -1 - at


def nearest_leaves(forest: list[ProjectionTree], margins: list[np.ndarray], share: float) -> list[tuple[int, int]]:
    """Leaves ``(tree, leaf)`` for one query, best first over all trees, until they hold ``share`` of all vectors."""
    queue = [(-np.inf, tree, own.root) for tree, own in enumerate(forest)]
    found, held = [], 0.0
    while queue and held < share:
        worst, tree, node = heappop(queue)
        if node < 0:
            found.append((tree, -1 - node))
            held += forest[tree].leaf_share[-1 - node]
            continue
        margin = margins[tree][node]
        left, right = forest[tree].children[node]
        heappush(queue, (max(worst, margin), tree, left))
        heappush(queue, (max(worst, -margin), tree, right))
    return found


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector`` of rows whose vector is not null, not zero and has only finite components."""
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    return rows.select(F.col(id_column).alias("id"), vector.cast("array<double>").alias("vector"))


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more coordinate that gives them all the squared length ``longest``."""
    rest = np.maximum(0, longest - np.einsum("ij,ij->i", vectors, vectors))
    return np.hstack([vectors, np.sqrt(rest)[:, None]])


def best_pairs(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int) -> pd.DataFrame:
    """The ``count`` vectors of largest inner product for every query, ties to smaller ids.

    A matrix product selects them with a margin for its rounding; the products
    returned are summed in one fixed order, so equal vectors tie exactly.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    copies = pd.Series([row.tobytes() for row in vectors])
    rank = copies.groupby(copies).cumcount().to_numpy()
    vectors, ids = vectors[rank <= count], ids[rank <= count]
    found = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        some, own = queries[at : at + QUERIES_AT_ONCE], query_ids[at : at + QUERIES_AT_ONCE]
        products = some @ vectors.T
        products[own[:, None] == ids] = -np.inf
        last = max(0, products.shape[1] - count)
        least = np.partition(products, last, axis=1)[:, last]
        left, right = np.nonzero((products >= (least - ROUNDING * (1 + abs(least)))[:, None]) & (products > -np.inf))
        exact = (some[left] * vectors[right]).sum(axis=1)
        found.append(pd.DataFrame({"query_id": own[left], "vec_id": ids[right], "score": exact}))
    return best_of(pd.concat(found), count)


def best_of(pairs: pd.DataFrame, count: int) -> pd.DataFrame:
    """The best ``count`` different vectors of every query."""
    pairs = pairs.drop_duplicates(["query_id", "vec_id"]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return pairs[pairs.groupby("query_id").cumcount() < count]


def nearest_vectors(
    vectors: DataFrame,
    is_query: str,
    count: int = 20,
    share: float = 2.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find for every query row the ``count`` other vectors with the largest inner product.

    ``is_query`` is a SQL condition on ``id``. ``share`` is how many vectors a
    query looks at, counted over all trees, as a share of all vectors: 2.0 finds
    over nine tenths of the true neighbours even among vectors without any
    structure; clustered vectors need far less. Returns ``query_id, rank`` (from
    1), ``vec_id, score``, nearest first, ties to the smaller id. Vectors that
    are null, zero, not finite or of another dimension than most take no part. A
    repeated id counts once. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    valid = usable(vectors, id_column, vector_column)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    facts = valid.agg(F.mode(F.size("vector")).alias("width"), F.max(squares).alias("longest"), F.count("*").alias("rows")).first()
    valid = valid.where(F.size("vector") == (facts["width"] or 0))
    step = -(-facts["rows"] // SAMPLE_ROWS) or 1
    sample = valid.where(F.pmod(F.xxhash64("id"), F.lit(step)) == 0).limit(2 * SAMPLE_ROWS).select("vector").collect()
    if not sample:
        sample = [([0.0] * (facts["width"] or 1),)]
    random = np.random.default_rng(0)
    points = lengthened(np.array([row[0] for row in sample], float), facts["longest"] or 0.0)
    shared = spark.sparkContext.broadcast([ProjectionTree(points, LEAF_SAMPLE, random) for _ in range(TREES)])
    longest = facts["longest"]

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = lengthened(np.stack(batch["vector"].to_list()), longest)
                leaves = np.stack([tree.leaves(points) for tree in shared.value], axis=1)
                yield batch.assign(leaves=list(leaves))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = shared.value
        for batch in batches:
            if len(batch):
                points = np.stack(batch["vector"].to_list())
                points = np.hstack([points, np.zeros((len(points), 1))])
                margins = [tree.margins(points) for tree in forest]
                leaves = [nearest_leaves(forest, [own[i] for own in margins], share) for i in range(len(batch))]
                yield batch.assign(leaves=[[{"tree": tree, "leaf": leaf} for tree, leaf in own] for own in leaves])

    indexed = materialize(valid.mapInPandas(index, "id long, vector array<double>, leaves array<int>"))
    entries = indexed.select("id", "vector", F.posexplode("leaves").alias("tree", "leaf"))
    sizes = entries.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / LEAF_ROWS).alias("parts"))
    sizes = materialize(sizes)
    tasks = max(1, TREES * facts["rows"] // TASK_ROWS)
    task = F.pmod(F.xxhash64("tree", "leaf", "part"), F.lit(tasks)).alias("task")
    unit = F.struct("tree", "leaf", "part").cast("string").alias("unit")
    held = entries.join(sizes, ["tree", "leaf"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).select(task, unit, "id", "vector")
    looked = (
        indexed.where(is_query)
        .select("id", "vector")
        .mapInPandas(search, "id long, vector array<double>, leaves array<struct<tree: int, leaf: int>>")
        .select("id", "vector", F.inline("leaves"))
        .join(sizes, ["tree", "leaf"])
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(task, unit, "id", "vector")
        .groupBy("task", "id")
        .agg(F.first("vector").alias("vector"), F.collect_set("unit").alias("units"))
    )

    def compare(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(queries) and len(candidates):
            points, ids = np.stack(queries["vector"].to_list()), queries["id"].to_numpy()
            units = np.concatenate(queries["units"].to_list())
            owner = np.repeat(np.arange(len(queries)), queries["units"].str.len())
            looking = {unit: owner[places] for unit, places in pd.Series(units).groupby(units).indices.items()}
            for unit, own in candidates.groupby("unit"):
                if unit in looking:
                    rows = looking[unit]
                    found.append(best_pairs(points[rows], ids[rows], np.stack(own["vector"].to_list()), own["id"].to_numpy(), count))
        return best_of(pd.concat(found), count).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    pairs = looked.groupBy("task").cogroup(held.groupBy("task")).applyInPandas(compare, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
