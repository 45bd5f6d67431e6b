"""Nearest vectors against a full comparison."""

from __future__ import annotations

import numpy as np

from sprintlens.llm.vector_search import nearest_vectors


def test_recall_ties_and_odd_vectors(spark):
    random = np.random.default_rng(5)
    points = random.standard_normal((3000, 16)) * random.uniform(0.5, 2, (3000, 1))
    points[100:160] = points[100]  # more equal vectors than neighbours wanted
    rows = [(i, point.tolist(), 1.0) for i, point in enumerate(points)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0] * 3]
    rows += [(3000 + i, vector, 1.0) for i, vector in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double")
    found: dict[int, list] = {}
    for row in nearest_vectors(table, "id % 20 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert set(found) == set(range(0, 3000, 20))
    recall = []
    for query, own in found.items():
        products = (points * points[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3000), -products)) if i != query][:20]
        assert own == sorted(own, key=lambda pair: (-pair[1], pair[0])) and len(own) == 20
        recall.append(len({i for i, _ in own} & {int(i) for i in order}) / 20)
    assert np.mean(recall) >= 0.9
    few = nearest_vectors(table.where("vec_id < 5"), "id = 0")
    assert few.count() == 4
    assert nearest_vectors(table.where("false"), "id = 0").count() == 0
