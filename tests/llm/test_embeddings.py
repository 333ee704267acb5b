"""Clusters and hard negatives of embeddings against plain searches over all pairs."""

import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import data_dir
from panelcast.llm import centroid_clusters, hard_negatives
from panelcast.llm.centroid_clusters import cluster_vectors
from panelcast.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, v string, near int, cluster int, row_id int, window int"


def odd_vectors(n=400, dims=64):
    """Vectors made up for the tests: clusters, many equal ones, ties, missing and broken rows."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, dims)) * 0.2
    rows = [(i, int(i % 4), [float(x) for x in centres[i % 6] + random.normal(size=dims) * 0.05]) for i in range(n)]
    rows += [(n + i, int(i % 3), rows[7][2]) for i in range(60)]
    rows += [(2000, 1, None), (2001, 1, []), (2002, 1, [0.1] * (dims - 1)), (2003, 2, [float("nan")] + [0.0] * (dims - 1)),
             (2004, 2, [math.inf] + [0.0] * (dims - 1)), (2005, None, rows[3][2]), (2006, 3, [None] + [0.0] * (dims - 1)),
             (None, 1, rows[4][2]), (2008, 1, [0.0] * dims), (2100, 2, [-x for x in rows[0][2]])]
    return rows + rows[:30]


def frame(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, 2, 3, 4) for row in rows], SCHEMA).repartition(5)


def finite(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def plain_clusters(rows, dims=64):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, _, v in rows if finite(v) and len(v) == dims]
    digest = lambda i: (1, "") if i is None else (0, hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centres = [np.array(v) for _, v in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:8]]
    points = np.array([v for _, v in kept])
    for turn in range(11):
        far = np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)
        nearest = far.argmin(axis=1)
        if turn < 10:
            centres = [points[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centre
                       for c, centre in enumerate(centres)]
    least = far.min(axis=1)
    return [(i, int(c), int(d), int(least[nearest == c].sum()), int(least.sum()),
             hashlib.sha256(",".join(map(str, centres[c].tolist())).encode()).hexdigest())
            for (i, _), c, d in zip(kept, nearest, least)]


@pytest.mark.parametrize("rows", [odd_vectors(), odd_vectors()[:5], []], ids=["odd", "few", "none"])
def test_clusters_equal_a_plain_search(spark, rows):
    got = [tuple(r) for r in cluster_vectors(frame(spark, rows)).collect()]
    assert sorted(got, key=repr) == sorted(plain_clusters(rows) if rows else [], key=repr)


def test_bounds_never_exceed_the_distance_and_rule_out_some():
    random = np.random.default_rng(2)
    groups = random.integers(-900, 900, size=(8, 16))
    vectors = groups[random.integers(0, 8, 500)] + random.integers(-20, 20, size=(500, 16))
    near = centroid_clusters.pivot_distances(vectors, vectors[:8])
    bounds = centroid_clusters.lower_bounds(near, groups, vectors[:8])
    exact = np.stack([centroid_clusters.squared_distances(vectors, g) for g in groups], axis=1)
    assert (bounds <= exact).all()
    assert (bounds > exact.min(axis=1, keepdims=True)).mean() > 0.3


def plain_negatives(rows, scale=256):
    once = {}
    for i, label, v in rows:
        if i is not None and label is not None and finite(v):
            value = (label, [math.floor(scale * float(np.float32(x))) for x in v])
            once[i] = min(once.get(i, value), value)
    longest = max((len(v) for _, v in once.values()), default=0)
    ids = np.array(sorted(once))
    labels = np.array([once[i][0] for i in ids])
    points = np.array([once[i][1] + [0] * (longest - len(once[i][1])) for i in ids])
    out = []
    for a in (i for i in ids if i % 10 == 0):
        at = int(np.flatnonzero(ids == a)[0])
        scores = points @ points[at]
        ranked = [j for j in np.lexsort((ids, -scores)) if j != at]
        for p in [j for j in ranked if labels[j] == labels[at]][:5]:
            fits = [j for j in ranked if labels[j] != labels[at] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            out += [(int(a), int(ids[p]), rank, int(ids[j]), int(scores[p]), int(scores[j]))
                    for rank, j in enumerate(fits[:5], 1)]
    return out


@pytest.mark.parametrize("rows", [odd_vectors(), odd_vectors()[:12], []], ids=["odd", "few", "none"])
def test_negatives_equal_a_plain_search(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 20)
    got = mine_hard_negatives(frame(spark, rows), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(plain_negatives(rows))


def test_stored_embeddings(spark):
    table = spark.read.parquet(os.path.join(data_dir("sf0.01"), "embeddings.parquet"))
    rows = [(r["vec_id"], r["label"], r["embedding"]) for r in table.collect()]
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(plain_negatives(rows))
    assert sorted(map(tuple, cluster_vectors(table).collect())) == sorted(plain_clusters(rows))
