"""Quality classifier: held-out accuracy, the isotonic curve, and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import quality


def test_curve_never_falls_and_keeps_the_mean():
    r = np.random.default_rng(0)
    values, n = np.sort(r.normal(size=60)), r.integers(1, 9, 60).astype(float)
    good = np.round(n * r.uniform(size=60))
    v, chance = quality.rising_curve(values, good, n)
    assert (np.diff(chance) > 0).all() and (np.diff(v) > 0).all()
    # Brute force: the largest of the smallest means over stretches that hold a value.
    want = [max(min(good[i:j + 1].sum() / n[i:j + 1].sum() for j in range(k, 60)) for i in range(k + 1)) for k in range(60)]
    assert sorted(set(np.round(want, 9))) == pytest.approx(sorted(set(np.round(chance, 9))))


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    out = quality.document_scores(spark, tables)
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    rows = out.where("held_out").join(labels, "doc_id").select("quality", "score", "predicted").toPandas()
    good, bad = rows[rows.quality == 1].score.values, rows[rows.quality == 0].score.values
    assert (good[:, None] > bad[None, :]).mean() > 0.95
    assert (rows.quality == rows.predicted).mean() > 0.95


def test_odd_rows(spark):
    rows = [(i, "good words here and there " * (1 + i % 5) if i % 2 else "BAD!! BAD!! " * (1 + i % 7)) for i in range(200)]
    rows += [(300, None), (301, ""), (302, "x" * 100000), (None, "text"), (5, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("own")).repartition(3)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(7, None), (None, 1)], "doc_id long, quality int")
    got = quality.score_documents(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in got if r.doc_id is not None and r.doc_id < 200)
    assert {r.score for r in quality.score_documents(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.score_documents(docs.limit(0), labels).count() == 0
