"""Source targets against a plain loop, and the laws of the drawn mix."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.mixing import mix_sources


def plain_targets(sizes, share=1.5, repeats=2):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while True:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > repeats * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        target |= {s: repeats * sizes[s] for s in full}
        left, free = left - sum(target[s] for s in full), free - full


def test_mix(spark):
    rows = [(i, ["big", "big", "b", "c", None, "é", "", "z"][i % 8], "w " * (i * 37 % 50)) for i in range(4000)]
    rows += [(4000, "big", None), (4001, "none", ""), (None, "b", "x y"), (3, "c", rows[3][2])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("key", F.lit(1))
    good = docs.select("doc_id", F.lit(0.5).alias("quality"))
    out = mix_sources(docs, good)
    got = out.collect()
    assert sorted(got, key=str) == sorted(mix_sources(docs.repartition(3), good).collect(), key=str)
    assert len(got) == len(rows)
    sizes, source = {}, {}
    for i, s, t in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
        source[i] = s
    want, taken = plain_targets(sizes), {}
    for r in got:
        assert r.taken <= 2 * r.size
        s = source[r.doc_id]
        if r.doc_id != 3:
            assert r.source_size == sizes[s] and r.target == pytest.approx(want[s])
        taken[s] = taken.get(s, 0) + r.taken
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 80
    assert mix_sources(docs.limit(0)).count() == 0


def test_better_documents_come_first(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id % 4 = 0, 'a', 'b') as source", "'w w w w' as text", "if(id % 8 < 4, 3.0, 0.3) as good")
    out = mix_sources(docs, docs.select("doc_id", F.col("good").alias("quality")), weights=[1], share=0.5).groupBy((F.col("doc_id") % 8 < 4).alias("good")).agg(F.sum("taken").alias("t"))
    taken = {r.good: r.t for r in out.collect()}
    assert taken[True] > 2 * taken[False]
