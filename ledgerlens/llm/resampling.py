"""Choice of documents that resemble a target collection."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.radix_sort import with_positions
from ledgerlens.llm.terms import terms
from ledgerlens.session import materialize, ship_package
from ledgerlens.sources.tables import read_table


def feature_buckets(words: list[bytes], longest: int, buckets: int) -> np.ndarray:
    """Bucket of each run of 1 to ``longest`` consecutive words."""
    runs = words + [b" ".join(run) for n in range(2, longest + 1) for run in zip(*(words[i:] for i in range(n)))]
    return np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets


def bucket_totals(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(totals, feature_buckets(terms(text.as_py()), longest, buckets), 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(totals)], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier a feature is in the target than in the source: the logarithm of the
    ratio in thousandths, with one feature added to each bucket."""
    share = (target + 1.0) * (source.sum() + len(source)) / ((source + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
                     buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents, those that read like ``target`` most likely.

    A document's weight is the sum of its features' gains. With random noise from a Gumbel
    distribution added, the highest scores are a draw without replacement by weight. The
    noise comes from the seed and the document's id. Documents under ``least_words`` are
    scored but neither counted nor drawn, nor are those without id (their score is null).

    Returns one row per document row: doc_id, n_features, weight, score and rank (from 1 for
    the highest score, then by id; null if not drawn), all long. Null texts have no features.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    gains = bucket_gains(bucket_totals(texts.select("text"), longest, buckets),
                         bucket_totals(target.select(F.col("text").cast("binary").alias("text")), longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = terms(text.as_py())
                features = feature_buckets(words, longest, buckets)
                rows.append((len(words), len(features), gains[features].sum()))
            n_words, n_features, weight = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (n_words, n_features, weight))], names=["doc_id", "n_words", "n_features", "weight"])

    weighed = texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    scored = materialize(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))

    takes_part = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    able, highest = scored.where(takes_part).agg(F.count("*"), F.max("score")).first()
    order = scored.where(takes_part).withColumn("behind", F.lit(highest or 0) - F.col("score"))
    ranked = with_positions(order, ["behind", "doc_id"])
    drawn = F.when(F.col("position") < able * percent // 100, F.col("position") + 1)
    rest = scored.where(~takes_part).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", drawn).select(rest.columns).union(rest).drop("n_words")


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank a tenth of the documents, drawn by how much they read like the benchmark."""
    return resample_towards(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
