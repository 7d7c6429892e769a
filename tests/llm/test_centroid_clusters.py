from __future__ import annotations

import hashlib
import random

from smogflow.llm.centroid_clusters import cluster_report, whole_vectors

SCHEMA = "vec_id long, embedding array<double>, distances string"


def plain_report(rows, count, rounds):
    """The same clusters by comparing each vector with each centroid in every round."""
    kept = [(i, [int(x * 256 // 1) for x in v]) for i, v in rows]
    named = [r for r in kept if r[0] is not None]
    order = sorted(named, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1])) + sorted(r for r in kept if r[0] is None)
    centroids = [list(v) for _, v in order[:count]]
    for turn in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]
        if turn < rounds:
            for j in range(len(centroids)):
                own = [v for (_, v), (_, n) in zip(kept, near) if n == j]
                centroids[j] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[j]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, j, d, sum(e for e, n in near if n == j), sum(e for e, _ in near), digest[j]) for (i, _), (d, j) in zip(kept, near)]


def in_order(rows):
    return sorted(rows, key=str)


def test_clusters_equal_plain_ones(spark):
    pick = random.Random(5)
    rows = [(i, [pick.gauss(i % 4, 0.5) for _ in range(6)]) for i in range(120)]
    rows += [rows[7], rows[7], (None, [0.0] * 6), (500, [1000.0] * 6), (501, [-0.001] * 6)] + [(600 + i, [2.0] * 6) for i in range(30)]
    left_out = [(700, None), (701, [1.0] * 5), (702, [1.0] * 5 + [None]), (703, [float("nan")] + [0.0] * 5),
                (704, [float("-inf")] + [0.0] * 5), (705, [1e300] * 6), (706, [])]
    table = spark.createDataFrame([(i, v, "other") for i, v in rows + left_out], SCHEMA)
    for count in (7, 400):
        found = cluster_report(whole_vectors(table, 6, 256.0), count, 3)
        assert in_order(map(tuple, found.collect())) == in_order(plain_report(rows, count, 3))


def test_large_components_stay_exact(spark):
    rows = [(i, [s * (500_000.0 + i), 3.0, i * 7.25]) for i in range(12) for s in (1, -1)]
    found = cluster_report(whole_vectors(spark.createDataFrame([(i, v, "") for i, v in rows], SCHEMA), 3, 256.0), 3, 2)
    assert in_order(map(tuple, found.collect())) == in_order(plain_report(rows, 3, 2))


def test_no_vectors(spark):
    assert cluster_report(whole_vectors(spark.createDataFrame([], SCHEMA), 6, 256.0)).count() == 0
