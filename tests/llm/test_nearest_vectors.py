"""Vector search against distances to all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm.nearest_vectors import nearest

SCHEMA = "vec_id long, embedding array<float>"


def by_all_distances(vectors, queries, k=10):
    ids = np.array(list(vectors))
    points = np.array([vectors[i] for i in ids], np.float32).astype(float)
    found = {}
    for q in queries:
        distance = np.sqrt(((points - points[ids == q][0]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:k]
        found[q] = [(int(ids[i]), distance[i]) for i in order]
    return found


def searched(df, **options):
    found = {}
    for r in nearest(df, F.col("vec_id") % 5 == 0, **options).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def same(found, expected):
    assert found.keys() == expected.keys()
    for q, rows in expected.items():
        assert [i for i, _ in found[q]] == [i for i, _ in rows]
        assert np.allclose([d for _, d in found[q]], [d for _, d in rows], rtol=0, atol=1e-12)


@pytest.mark.parametrize("clusters", [1, 30])
def test_relaxation_of_one_is_exact(spark, clusters):
    draw = np.random.default_rng(clusters)
    points = draw.normal(size=(clusters, 6))[draw.integers(0, clusters, 4000)] + draw.normal(size=(4000, 6)) * 0.1
    vectors = {i: p.tolist() for i, p in enumerate(points)}
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    same(searched(df, relaxation=1.0), by_all_distances(vectors, range(0, 4000, 5)))


def test_default_finds_nine_tenths_of_unstructured_vectors(spark):
    points = np.random.default_rng(5).normal(size=(6000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = {i: p.tolist() for i, p in enumerate(points)}
    found = searched(spark.createDataFrame(list(vectors.items()), SCHEMA))
    expected = by_all_distances(vectors, range(0, 6000, 5))
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in rows}) for q, rows in expected.items())
    assert hits >= 0.9 * 10 * len(expected)


def test_ties_copies_and_few_candidates(spark):
    vectors = {i: [1.0, 0.0] for i in range(40)} | {i: [0.0, float(i)] for i in range(40, 44)}
    same(searched(spark.createDataFrame(list(vectors.items()), SCHEMA)), by_all_distances(vectors, range(0, 44, 5)))
    same(searched(spark.createDataFrame([(0, [1.0]), (1, [2.0])], SCHEMA)), {0: [(1, 1.0)]})


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 1.0]), (1, [1.0, 2.0]), (2, [3.0, 3.0]), (5, None), (10, [0.0, 0.0]), (15, [1.0, None]),
            (20, [float("nan"), 1.0]), (25, [float("inf"), 1.0]), (30, []), (None, [1.0, 1.0]), (3, [1.0, 1.0, 1.0])]
    same(searched(spark.createDataFrame(rows, SCHEMA)), {0: [(1, 1.0), (2, np.sqrt(8))]})
    assert searched(spark.createDataFrame([], SCHEMA)) == {}


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(0, [1.0], 1, 2), (0, [1.0], 1, 2), (1, [4.0], 3, 4), (1, [4.0], 3, 4)]
    df = spark.createDataFrame(rows, SCHEMA + ", shard int, query_id int")
    same(searched(df), {0: [(1, 3.0)]})
