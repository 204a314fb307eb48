"""Choice of documents for a training mix with a word budget for each source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize
from ledgerlens.sources.tables import read_table

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[int], share: float, repeats: float) -> DataFrame:
    """Words that the mix takes from each source.

    ``sizes`` has one row per source: source and source_size. Sources in the order of their
    names (null last) get the weights in turn and share ``share`` times all words by weight.
    No source gives more than ``repeats`` times its words; what it can't give goes to the
    others by weight. Adds source_no and target.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    listed = sizes.withColumn("source_no", F.row_number().over(every))
    listed = listed.withColumn("w", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1))
    listed = listed.withColumn("most", F.col("source_size") * F.lit(float(repeats)))
    # With the sources that fill up first in front, the words per unit of weight rise while
    # full sources are set apart and fall afterwards: the largest value is the right one.
    full = Window.orderBy(F.col("most") / F.col("w"), "source_no")
    before, all_rows = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    given = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    left = F.sum("w").over(full.rowsBetween(0, Window.unboundedFollowing))
    listed = listed.withColumn("level", (F.sum("source_size").over(all_rows) * F.lit(float(share)) - given) / left)
    target = F.least("most", F.col("w") * F.max("level").over(all_rows))
    return listed.withColumn("target", target).select("source", "source_no", "source_size", "target")


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, weights: list[int] = (5, 2, 1), share: float = 1.5,
                repeats: float = 2.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", keep: list[str] = ()) -> DataFrame:
    """Choose how often the mix takes each document, so that each source gives its target.

    A source whose target exceeds its size first gives all its documents, once or more
    often. The rest of the target is drawn without replacement: each document gets an
    exponential key divided by its quality (a table of doc_id and positive quality, of
    which the highest counts; missing: 1), and the documents with the smallest keys are taken until the rest is used up. The last one is
    taken if at least half of it fits.

    Returns one row per input row: doc_id, size (words), source_size, target and taken
    (words taken, repeats counted), and the columns named in ``keep``. A null text has no words; a null source is a source of
    its own, and so is an empty name. The draw depends only on the seed, ids and sizes.
    """
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORDS)).cast("long")
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"), *keep)
    if quality is None:
        sized = sized.withColumn("quality", F.lit(1.0))
    else:
        best = quality.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
        sized = sized.join(best, "doc_id", "left").fillna(1.0, ["quality"])
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    sized = materialize(sized.select("doc_id", "source", "size", *keep, (-F.log(chance) / F.col("quality")).alias("key")))

    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), list(weights), share, repeats)
    # A source may hold most of the corpus, so its running total is made in slices of the keys.
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = (sized.withColumnRenamed("source", "own").join(sources, F.col("own").eqNullSafe(F.col("source")))
             .withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * slices)))
    totals = keyed.groupBy("source_no", "slice").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source_no", "slice", F.coalesce(F.sum("words").over(order), F.lit(0)).alias("words_before"))
    inside = Window.partitionBy("source_no", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    drawn = keyed.withColumn("run", F.sum("size").over(inside)).join(totals, ["source_no", "slice"])

    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    rest = F.col("target") - epochs * F.col("source_size")
    fits = F.col("words_before") + F.col("run") - F.col("size") / 2 <= rest
    return drawn.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * (epochs + fits.cast("int"))).cast("long").alias("taken"), *keep)


def labelled_quality(labels: DataFrame) -> DataFrame:
    """Weights by label: good documents come first twice as often as bad ones."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, 1.5).when(F.col("quality") == 0, 0.75).otherwise(1.0).alias("quality"))


def mixed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each, at one and a half times the
    corpus and at most twice any document."""
    return mix_sources(read_table(spark, sf_dir, "documents"), labelled_quality(read_table(spark, sf_dir, "labels")))
