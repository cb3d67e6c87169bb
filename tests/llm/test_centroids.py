"""Centroid clustering against plain Python integers."""

from __future__ import annotations

import hashlib
import math
import random

from freightlens.llm import centroids


def _plain(vectors: dict[int, list[int]], clusters: int, rounds: int):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centres = [vectors[i] for i in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for v in vectors.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        centres = [
            [sum(column) // len(groups[k]) for column in zip(*groups[k])] if k in groups else c
            for k, c in enumerate(centres)
        ]
    return {i: nearest(v) for i, v in vectors.items()}, centres


def _found(vectors, **settings):
    clustered, centres = centroids.cluster_vectors(vectors, dimensions=5, **settings)
    return {r["id"]: (r["distance"], r["cluster"]) for r in clustered.collect()}, centres.tolist()


def test_clusters_equal_plain_python(spark):
    draw = random.Random(4)
    rows = [(i, [draw.gauss(i % 4, 0.3) for _ in range(5)]) for i in range(300)]
    rows += [(1000 + i, [0.25, -0.25, 0.0, 1.5, -3.0]) for i in range(150)]
    odd = [(2000, None), (2001, [1.0] * 4), (2002, [1.0, None, 1.0, 1.0, 1.0]), (2003, [math.nan] * 5),
           (2004, [math.inf] * 5), (2005, [1e30] * 5), (2006, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    want = _plain({i: [math.floor(1024 * x) for x in v] for i, v in rows}, clusters=8, rounds=10)
    assert _found(vectors) == want


def test_few_vectors_and_none(spark):
    vectors = spark.createDataFrame([(1, [1.0] * 5), (2, [2.0] * 5), (3, [2.0] * 5)], "vec_id long, embedding array<double>")
    found, centres = _found(vectors)
    assert len(centres) == 3 and all(distance == 0 for distance, _ in found.values())
    assert found[2] == found[3]
    assert _found(vectors.limit(0)) == ({}, [])
