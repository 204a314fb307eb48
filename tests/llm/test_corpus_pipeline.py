"""Stages of the corpus pipeline on made-up texts."""

import random

from corpus_pipeline import STAGES, cut_repeated_lines, drop_leaked_benchmarks, keep_one_of_each_group, mix_by_source


def test_copies_leave_no_scraps(spark, sf_dir):
    r = random.Random(6)
    line = lambda: " ".join("".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(12))
    texts = [[line() for _ in range(r.randint(2, 30))] for _ in range(20)]
    long = [t for t in texts if len(t) >= 12]
    near = [t[:5] + [t[5].replace(" ", " x ", 1)] + t[6:] for t in long]
    rows = [(i, "\n".join(t), "a") for i, t in enumerate(texts + texts + near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    cut = cut_repeated_lines(spark, docs, sf_dir).cache()
    assert len(long) > 5 and {x.doc_id for x in cut.collect()} == {*range(20), *range(40, 40 + len(near))}
    kept = keep_one_of_each_group(spark, cut, sf_dir)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == rows[:20]


def test_documents_without_id_take_part(spark, tmp_path):
    spark.createDataFrame([(1, "a benchmark text of some length")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(None, "see a benchmark text of some length here", "a"), (None, "one two three", "a"), (1, "four five", "a"), (2, "a benchmark text of some length", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = drop_leaked_benchmarks(spark, docs, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(rows[1:3], key=str)
    assert {x.text for x in mix_by_source(spark, clean, str(tmp_path)).collect()} == {"one two three", "four five"}


def test_columns_with_the_names_of_working_columns(spark, sf_dir):
    """Such columns pass through the stages; the mix replaces ``repeats`` by its own."""
    r = random.Random(8)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(6))
    rows = [(i, " ".join(word() for _ in range(40)), "a", 10 + i, 20 + i, "own") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, text_key int, repeats int, whole_text string")
    for _, stage in STAGES[1:]:
        docs = stage(spark, docs, sf_dir).cache()
    got = docs.select("doc_id", "text", "source", "text_key", "whole_text", "repeats").collect()
    assert got and all(tuple(x)[:5] == (*rows[x.doc_id][:4], "own") and 1 <= x.repeats <= 2 for x in got)
