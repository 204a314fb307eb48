"""Rules that keep or reject documents: counts against fixed limits, and a classifier of
word and character sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import fingerprints as fp
from ledgerlens.llm.quality import held_out
from ledgerlens.session import materialize, ship_package
from ledgerlens.sources.tables import read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
BITS = 15  # each kind of sequence has 2 ** BITS buckets
KINDS = 3  # words, pairs of words, and runs of four bytes
PIECE = 1 << 20  # positions hashed at a time


def per_document(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` within each document."""
    return np.diff(np.append(0, np.cumsum(marks, dtype=np.int64))[bounds])


def equal_earlier(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys have an equal one before them, and which have one anywhere else."""
    if not len(keys):
        return np.zeros(0, bool), np.zeros(0, bool)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, anywhere = np.zeros((2, len(keys)), bool)
    earlier[order[1:]] = same
    anywhere[order] = np.append(False, same) | np.append(same, False)
    return earlier, anywhere


def count_marks(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The COUNTS of each text in a block of texts.

    Words are runs of anything but ASCII white space; word_chars are their characters.
    n_symbols counts the characters ``#*$%&|<>``. n_dup_lines are lines with a word that
    equal an earlier line of the text. n_repeat_words are words in runs of three that the text
    has more than once.
    """
    starts, ends, by_word = fp.words(data, bounds)
    in_word = fp.cover(starts, ends, len(data)) if len(starts) else np.zeros(len(data), bool)
    symbols = np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8))
    sums = fp.prefix_sums(fp.byte_tokens(data))

    breaks = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))
    line_end = line_end - (data[line_end - 1] == 10)
    spoken = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[spoken], line_end[spoken]
    row = np.searchsorted(bounds, line_start, "right") - 1
    again, _ = equal_earlier(fp.run_hashes(sums, line_start, line_end) + fp.mix(row.astype(np.uint64)))
    dup_lines = np.bincount(row[again], minlength=len(bounds) - 1)

    tokens = fp.run_hashes(sums, starts, ends)
    at = np.flatnonzero(fp.whole_windows(by_word, 3))
    row = np.searchsorted(by_word, at, "right") - 1
    _, repeated = equal_earlier(fp.gram_hashes(fp.prefix_sums(tokens), 3)[at] + fp.mix(row.astype(np.uint64)))
    covered = fp.cover(at[repeated], at[repeated] + 3, len(tokens)) if repeated.any() else np.zeros(len(tokens), bool)
    return np.column_stack([np.diff(by_word), per_document(in_word & (data & 0xC0 != 0x80), bounds), per_document(symbols, bounds),
                            dup_lines, per_document(covered, by_word)])


def sequence_buckets(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Kind, document and bucket of every word, pair of words and run of four bytes in a block."""
    starts, ends, by_word = fp.words(data, bounds)
    tokens = fp.word_tokens(data, starts, ends)
    top = np.uint64(64 - BITS)
    yield 0, np.repeat(np.arange(len(bounds) - 1), np.diff(by_word)), (tokens >> top).astype(np.int64)
    at = np.flatnonzero(fp.whole_windows(by_word, 2))
    yield 1, np.searchsorted(by_word, at, "right") - 1, (fp.mix(tokens[at] + np.uint64(3) * tokens[at + 1]) >> top).astype(np.int64)
    for first in range(0, len(data), PIECE):
        part = data[first:first + PIECE + 3].astype(np.uint32)
        code = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        row = np.searchsorted(bounds, np.arange(first, first + len(code)), "right") - 1
        inside = np.arange(first, first + len(code)) + 4 <= bounds[row + 1]
        yield 2, row[inside], (code[inside] * np.uint32(2654435761) >> np.uint32(32 - BITS)).astype(np.int64)


@dataclass(frozen=True)
class SequenceClassifier:
    """Logistic regression on the share of each bucket among a text's sequences. ``slope``
    and ``shift`` turn its values into chances."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def values(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        out, totals = np.full(len(bounds) - 1, self.bias), np.zeros((2, KINDS, len(bounds) - 1))
        for kind, row, bucket in sequence_buckets(data, bounds):
            totals[0, kind] += np.bincount(row, self.weights[kind][bucket], len(out))
            totals[1, kind] += np.bincount(row, minlength=len(out))
        return out + (totals[0] / np.maximum(totals[1], 1)).sum(0)

    def chances(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return chance(self.slope * self.values(data, bounds) + self.shift)


def chance(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -40, 40)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 12, step: float = 2.0) -> SequenceClassifier:
    """Train on texts given as (bucket, share) pairs, with AdaGrad on 32 texts at a time.

    Every fifth text is left out, and a logistic curve through the values of these texts
    calibrates the chances (Platt).
    """
    n = np.arange(len(rows))
    learn, check = n[n % 5 > 0], n[n % 5 == 0]
    weights, bias = np.zeros(KINDS << BITS), np.zeros(1)
    seen, seen_bias = np.full(len(weights), 1e-8), np.full(1, 1e-8)
    draw = np.random.default_rng(7)
    for _ in range(rounds):
        for part in np.array_split(draw.permutation(learn), -(-len(learn) // 32)):
            error = np.array([chance(weights[rows[i][0]] @ rows[i][1] + bias[0]) - labels[i] for i in part])
            bucket = np.concatenate([rows[i][0] for i in part])
            touched, place = np.unique(bucket, return_inverse=True)
            slope = np.bincount(place, np.concatenate([rows[i][1] * e for i, e in zip(part, error)])) / len(part)
            seen[touched] += slope ** 2
            weights[touched] -= step * slope / np.sqrt(seen[touched])
            seen_bias += error.mean() ** 2
            bias -= 0.1 * error.mean() / np.sqrt(seen_bias)
    value = np.array([weights[rows[i][0]] @ rows[i][1] for i in check]) + bias[0]
    return SequenceClassifier(weights.reshape(KINDS, -1), float(bias[0]), *logistic_curve(value, labels[check]))


def logistic_curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the likeliest logistic curve, by Newton's method. Targets keep a
    small distance from 0 and 1, so that the curve stays finite for labels that values part."""
    good = labels.sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    x, at = np.column_stack([values / (values.std() + 1e-9), np.ones(len(values))]), np.zeros(2)
    for _ in range(50):
        p = chance(x @ at)
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * at)
    return float(at[0] / (values.std() + 1e-9)), float(at[1])


def train_on_labels(texts: DataFrame, labels: DataFrame, sample: int) -> SequenceClassifier | None:
    """Fit the classifier on ``sample`` labelled texts, chosen by a hash of their ids. Returns
    None without five texts of each label."""
    marks = labels.where("doc_id is not null and quality in (0, 1)").where(~held_out("doc_id")).groupBy("doc_id").agg(F.max("quality").alias("label"))
    chosen = F.broadcast(marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in fp.text_blocks(batch["text"]):
                shares = [[] for _ in bounds[1:]]
                found = list(sequence_buckets(data, bounds))
                for kind in range(KINDS):
                    row, bucket = (np.concatenate([f[i] for f in found if f[0] == kind] or [np.zeros(0, np.int64)]) for i in (1, 2))
                    keys, n = np.unique(row << BITS | bucket, return_counts=True)
                    row, total = keys >> BITS, np.bincount(row, minlength=len(shares))
                    cuts = np.searchsorted(row, np.arange(1, len(shares)))
                    for own, k, share in zip(shares, np.split(keys & (1 << BITS) - 1, cuts), np.split(n / total[row], cuts)):
                        own.append((k + (kind << BITS), share))
                buckets, parts = ([np.concatenate([x[i] for x in own]) for own in shares] for i in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [batch[c].slice(first, len(shares)) for c in ("doc_id", "label")]
                    + [pa.array(buckets, pa.list_(pa.int32())), pa.array(parts, pa.list_(pa.float32()))], names=["doc_id", "label", "buckets", "shares"])

    def train(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("doc_id")
        lists = [[np.array(x.values) for x in examples[c]] for c in ("buckets", "shares")]
        model = fit(list(zip(*lists)), examples["label"].to_numpy())
        return pa.table({"weights": [model.weights.ravel()], "rest": [[model.bias, model.slope, model.shift]]})

    labelled = texts.join(chosen, "doc_id").select("doc_id", F.col("label").cast("int"), "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    examples = materialize(labelled.mapInArrow(measure, f"doc_id {kind}, label int, buckets array<int>, shares array<float>"))
    counts = [r["count"] for r in examples.groupBy("label").count().collect()]
    if len(counts) < 2 or min(counts) < 5:
        return None
    model = examples.withColumn("task", F.lit(0)).groupBy("task").applyInArrow(train, "weights array<double>, rest array<double>").first()
    return SequenceClassifier(np.array(model.weights).reshape(KINDS, -1), *model.rest)


def apply_rules(docs: DataFrame, labels: DataFrame, least_words: int = 50, most_repeated: int = 50, least_chance: float = 0.5,
                sample: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for each document whether to keep it.

    A document fails the base rules with fewer than ``least_words`` words or with more than
    ``most_repeated`` per cent of them in repeated runs of three. Of the rest, those stay whose
    chance of being good is ``least_chance`` or more. The classifier learns from at most
    ``sample`` documents with a quality of 0 or 1 in ``labels`` (doc_id, quality), none of them
    in the fifth that is held out for tests; one task trains it. It sees nothing but texts.

    Returns one row per input row: doc_id, the COUNTS, base_failed, chance and kept. A null
    text counts as empty. Without five documents of each label, the base rules decide alone.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    model = train_on_labels(texts, labels, sample)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in fp.text_blocks(batch["text"]):
                counts = count_marks(data, bounds)
                good = model.chances(data, bounds) if model else np.ones(len(counts))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(counts)), *map(pa.array, counts.T), pa.array(good)], names=["doc_id", *COUNTS, "chance"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    judged = texts.mapInArrow(judge, f"doc_id {kind}, {', '.join(c + ' long' for c in COUNTS)}, chance double")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("chance") >= least_chance))


def checked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts behind the decision."""
    return apply_rules(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
