"""Centroid clustering against exact integer arithmetic in plain Python."""

from __future__ import annotations

import hashlib
import math
import random

from commitpulse.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def clusters_in_python(rows, clusters, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((distance(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k], strict=True)] if k in members else c
                     for k, c in enumerate(centroids)]
    placed = [(i, *reversed(nearest(v))) for i, v in kept]
    inertia = lambda k: sum(d for _, c, d in placed if k in (None, c))
    return sorted((i, k, d, inertia(k), inertia(None), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                  for i, k, d in placed)


def test_clusters_equal_plain_python(spark):
    draw = random.Random(2)
    # Multiples of 1/256, which the column holds exactly.
    rows = [(i, [draw.choice([-1.0, 0.0, 2.5]) + round(draw.gauss(0, 50)) / 256 for _ in range(64)]) for i in range(120)]
    wide = [(200, [1e6] * 64), (201, [3e7 if i % 2 else -3e7 for i in range(64)])]
    odd = [(300, None), (301, []), (302, [0.5] * 63), (303, [None] + [0.5] * 63), (304, [math.inf] * 64), (305, [math.nan] * 64)]
    every = rows + wide + odd + rows[:3]
    found = cluster_vectors(spark.createDataFrame([(i, v, "x") for i, v in every], SCHEMA), clusters=5, rounds=3)
    assert sorted(tuple(r) for r in found.collect()) == clusters_in_python(every, 5, 3)


def test_fewer_vectors_than_clusters_and_none(spark):
    one = spark.createDataFrame([(7, [0.25] * 64, "x")], SCHEMA)
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in cluster_vectors(one).collect()] == [(7, 0, 0, 0)]
    assert cluster_vectors(one.limit(0)).collect() == []
