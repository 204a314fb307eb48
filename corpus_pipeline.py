"""Prepare a text corpus for training: drop poor documents, repeated passages, near copies
and leaked benchmark texts, and mix the sources.

Each stage takes the documents that the one before it kept. ``run`` writes every stage's
result to the shared work folder and reads it again, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.contamination import find_items
from ledgerlens.llm.lines import drop_repeated_lines
from ledgerlens.llm.mixing import labelled_quality, mix_sources
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.quality import score_documents
from ledgerlens.session import run_path
from ledgerlens.sources.tables import read_table


WHOLE = "text_before_cuts"  # from line removal to the near-duplicate stage; replaces a column of that name


def free_name(docs: DataFrame, name: str) -> str:
    """A name that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores under 0.3."""
    scores = score_documents(docs, read_table(spark, sf_dir, "labels"))
    poor = scores.where("score < 0.3").select("row_key").distinct()
    key = F.xxhash64("doc_id", "text")
    return docs.join(poor, key == poor["row_key"], "left_anti")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of several lines that an earlier document has; drop documents of which
    nothing is left. The column WHOLE has the text as it was if something was cut."""
    docs = docs.drop(WHOLE)
    out = drop_repeated_lines(docs.withColumn(WHOLE, F.col("text")))
    return (out.where("removed_bytes = 0 or text rlike '[^ \\\\s]'")
            .select(*docs.columns, F.when(F.col("removed_bytes") > 0, F.col(WHOLE)).alias(WHOLE)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents with a text in WHOLE are compared by it as well: of a near copy, cutting repeated
    lines leaves only the few that differ. That column is dropped. Documents without id stay.
    """
    texts = docs.select("doc_id", "text")
    if WHOLE in docs.columns:
        texts = texts.union(docs.where(F.col(WHOLE).isNotNull()).select("doc_id", WHOLE))
        docs = docs.drop(WHOLE)
    texts = texts.where("doc_id is not null").withColumn("text_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(texts, id_col="text_key").select(F.col("doc_id").alias("text_key"), "component_id").distinct()
    members = texts.select("doc_id", "text_key").distinct().join(groups, "text_key")
    firsts = members.groupBy("component_id").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = members.join(firsts, "component_id").where("doc_id > first").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, with or without id."""
    key = free_name(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    leaks = find_items(keyed, read_table(spark, sf_dir, "benchmark"), id_col=key).select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(leaks, key, "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents by source budget; repeats says how often the mix uses each, and
    replaces a column of that name. Documents without id take part like all others."""
    docs = docs.drop("repeats")
    key = free_name(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    mix = mix_sources(keyed, labelled_quality(read_table(spark, sf_dir, "labels")), keep=[key]).where("taken > 0")
    mix = mix.groupBy(key).agg(F.max(F.expr("int(taken div size)")).alias("repeats"))
    return keyed.join(mix, key).select(*docs.columns, "repeats")


STAGES = [
    ("quality_filter", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaked_benchmarks),
    ("source_mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_path(spark, "corpus", unique=True)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
