"""A classifier that scores the quality of documents from statistics of their text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import fingerprints as fp
from ledgerlens.session import materialize, ship_package
from ledgerlens.sources.tables import read_table

FOLDS, WAVES = 3, 256


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: length, shapes of words and lines, kinds of characters,
    and how much the text repeats itself. None depends on the language's words."""
    out = []
    for _, data, bounds in fp.text_blocks(texts):
        starts, ends, by_word = fp.words(data, bounds)
        total = lambda x, at: np.diff(np.concatenate([[0.0], np.cumsum(x, dtype=float)])[at])
        n_bytes, n_words = np.maximum(np.diff(bounds), 1), np.maximum(np.diff(by_word), 1)
        upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
        digit, space, wide = (data >= 48) & (data <= 57), data <= 32, data >= 128
        common = np.isin(data, np.frombuffer(b".,;:'\"!?-", np.uint8))
        other = ~(upper | lower | digit | space | wide | common)
        length = ends - starts
        tokens = fp.word_tokens(data, starts, ends)
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(by_word))
        same = np.append(False, (tokens[1:] == tokens[:-1]) & (row[1:] == row[:-1]))
        order = np.lexsort((tokens, row))
        new = np.append(True, (tokens[order][1:] != tokens[order][:-1]) | (row[order][1:] != row[order][:-1]))[:len(row)]
        kinds = np.bincount(row[order][new], minlength=len(bounds) - 1)
        mean = total(length, by_word) / n_words
        by_last = np.zeros(len(data), bool)
        by_last[ends - 1] = True
        out.append(np.column_stack([
            np.log1p(np.diff(by_word)), mean, np.sqrt(np.maximum(total(length ** 2, by_word) / n_words - mean ** 2, 0)),
            total(upper, bounds) / n_bytes, total(digit, bounds) / n_bytes, total(wide, bounds) / n_bytes,
            total(common, bounds) / n_bytes, total(other, bounds) / n_bytes, total(data == 33, bounds) / n_words,
            total(by_last & other, bounds) / n_words, total(same, by_word) / n_words,
            np.log1p(kinds) / np.log1p(n_words), np.log1p(n_words / (1 + total(data == 10, bounds)))]))
    return np.concatenate(out) if out else np.zeros((0, 13))


@dataclass(frozen=True)
class Classifier:
    """Ridge regression on random waves of the statistics, and a rising curve that turns its
    values into chances."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    chances: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(waves(statistics, self.centre, self.scale) @ self.weights, self.values, self.chances)


def waves(statistics: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features: products of two rows approximate a Gaussian kernel of their
    distance. A constant comes last."""
    random, width = np.random.default_rng(11), len(centre)
    turn, shift = random.normal(0, 1 / np.sqrt(2 * width), (width, WAVES)), random.uniform(0, 2 * np.pi, WAVES)
    x = np.clip((statistics - centre) / scale, -6, 6)
    return np.column_stack([np.sqrt(2 / WAVES) * np.cos(x @ turn + shift), np.ones(len(x))])


def rising_curve(values: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: the closest never-falling chances for values in rising order,
    found by merging neighbours that fall. Returns each group's mean value and chance."""
    groups: list[list[float]] = []
    for v, g, n in zip(values, good, count):
        groups.append([v * n, g, n])
        while len(groups) > 1 and groups[-2][1] * groups[-1][2] >= groups[-1][1] * groups[-2][2]:
            last = groups.pop()
            groups[-1] = [a + b for a, b in zip(groups[-1], last)]
    v, g, n = np.array(groups).T
    return v / n, g / n


def fit(examples: DataFrame, ridge: float = 1e-3) -> Classifier | None:
    """Train on rows with statistics (array), label (0 or 1) and fold (0 to FOLDS - 1).

    Each task sums its rows' products; only the sums, whose size is fixed, reach the driver.
    The curve is fitted to values from models that did not see the row's fold. Returns None
    if there are no examples of both labels.
    """
    width = len((examples.first() or [[]])[0])
    label = examples.agg(F.min("label"), F.max("label")).first()
    if not width or label[0] == label[1]:
        return None
    moments = examples.select([f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    centre, scale = np.array(moments[:width]), np.maximum(np.array(moments[width:]), 1e-6)

    def rows_of(batch):
        return np.array(batch["statistics"].to_pylist()).reshape(len(batch), width), batch["label"].to_numpy(), batch["fold"].to_numpy()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, WAVES + 1, WAVES + 2))
        for batch in batches:
            statistics, labels, folds = rows_of(batch)
            x = waves(statistics, centre, scale)
            for k in range(FOLDS):
                own = x[folds == k]
                sums[k] += own.T @ np.column_stack([own, labels[folds == k]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FOLDS * (WAVES + 1), dtype=np.int32)), pa.array(list(sums.reshape(-1, WAVES + 2)))], names=["line", "sums"])

    def total(group: pa.Table) -> pa.Table:
        return pa.table({"line": group["line"][:1], "sums": pa.array([np.sum(group["sums"].to_pylist(), axis=0)])})

    lines = examples.mapInArrow(add, "line int, sums array<double>").groupBy("line").applyInArrow(total, "line int, sums array<double>")
    sums = np.array([r.sums for r in sorted(lines.collect())]).reshape(FOLDS, WAVES + 1, WAVES + 2)

    def solve(part):
        penalty = ridge * max(part[-1, -2], 1) * np.eye(WAVES + 1) / WAVES
        penalty[-1, -1] = 1e-9
        return np.linalg.solve(part[:, :-1] + penalty, part[:, -1])

    apart = np.array([solve(sums.sum(0) - sums[k]) for k in range(FOLDS)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statistics, labels, folds = rows_of(batch)
            value = (waves(statistics, centre, scale) * apart[folds]).sum(1)
            yield pa.RecordBatch.from_arrays([pa.array(np.clip(np.round(value, 3), -1, 2)), pa.array(labels.astype(np.int64))], names=["value", "label"])

    seen = (examples.mapInArrow(judge, "value double, label long").groupBy("value")
            .agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("value").collect())
    return Classifier(centre, scale, solve(sums.sum(0)), *rising_curve(*(np.array(x, float) for x in zip(*seen))))


def held_out(doc_id: str) -> Column:
    """A fifth of all documents, by id, is kept from training for tests of the scores."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Chance that a document is of good quality.

    ``labels`` has doc_id and quality (0 or 1; others are left out); only documents outside
    the held-out fifth train the classifier. Scores come from the text alone.

    Returns one row per input row: doc_id, row_key (hash of id and text), held_out and score
    (0 to 1). Null and empty texts are scored like any other; without examples of both
    labels all scores are 0.5.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(list(text_statistics(batch["text"])), pa.list_(pa.float64()))],
                                             names=["doc_id", "row_key", "statistics"])

    measured = materialize(texts.mapInArrow(measure, f"doc_id {kind}, row_key long, statistics array<double>"))
    marks = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("label"))
    fold = F.crc32(F.concat(F.lit("fold "), F.col("doc_id").cast("string")).cast("binary")) % FOLDS
    examples = measured.where(~held_out("doc_id")).join(marks, "doc_id").select("statistics", F.col("label").cast("int"), fold.cast("int").alias("fold"))
    model = fit(materialize(examples))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statistics = np.array(batch["statistics"].to_pylist()).reshape(len(batch), -1)
            chance = model.score(statistics) if model and len(batch) else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(chance)], names=["doc_id", "row_key", "score"])

    scored = measured.mapInArrow(score, f"doc_id {kind}, row_key long, score double")
    return scored.select("doc_id", "row_key", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and the documents to keep (0.3 or more)."""
    out = score_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return out.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
