"""Recall of the vector search against brute force."""

import os

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.vector_search import nearest_vectors, neighbours_of_every_twentieth


def exact(ids, x, query, k):
    score = x @ x[ids == query][0]
    order = np.lexsort((ids, -score))
    return [int(ids[i]) for i in order if ids[i] != query][:k]


def test_recall(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    rows = spark.read.parquet(os.path.join(tables, "embeddings.parquet")).toPandas()
    ids, x = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    for out in (neighbours_of_every_twentieth(spark, tables), nearest_vectors(spark.read.parquet(os.path.join(tables, "embeddings.parquet")), "vec_id % 20 = 0", part_rows=100)):
        got = out.toPandas().sort_values(["query_id", "rank"]).groupby("query_id").vec_id.apply(list)
        assert set(got.index) == set(ids[ids % 20 == 0]) and (got.apply(len) == 20).all()
        assert np.mean([len(set(v) & set(exact(ids, x, q, 20))) / 20 for q, v in got.items()]) >= 0.9


def test_copies_and_odd_rows(spark):
    r = np.random.default_rng(0)
    rows = [(i, r.normal(size=4).tolist()) for i in range(40)] + [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(100, 140)]
    bad = [(200, None), (201, []), (202, [0.0] * 4), (203, [1.0, None, 1.0, 1.0]), (204, [float("nan")] * 4), (205, [float("inf")] * 4), (220, [1.0]), (None, [1.0] * 4)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    got = {}
    for row in nearest_vectors(table, "vec_id % 20 = 0", k=5).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append(row.vec_id)
    assert got == {q: exact(ids, x, q, 5) for q in (0, 20, 100, 120)}
    assert nearest_vectors(table.limit(0), "vec_id = 1").count() == 0
    assert nearest_vectors(table.where("vec_id < 3"), "vec_id = 1").count() == 2


def test_recall_with_varied_lengths(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(60, 16))
    x = centres[r.integers(0, 60, 6000)] + 0.4 * r.normal(size=(6000, 16))
    x *= np.exp(r.normal(size=(6000, 1))) / np.linalg.norm(x, axis=1, keepdims=True)
    ids = np.arange(6000)
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x)], "vec_id long, embedding array<double>")
    got = {}
    for row in nearest_vectors(table, "vec_id % 20 = 0", sample=2048, part_rows=300).collect():
        got.setdefault(row.query_id, set()).add(row.vec_id)
    assert len(got) == 300
    assert np.mean([len(v & set(exact(ids, x, q, 20))) / 20 for q, v in got.items()]) >= 0.95
