"""Find runs of tokens that occur in several places of a corpus, exactly and without
comparing documents pair by pair.

Every run of ``length`` tokens holds an anchor (see ``fingerprints.anchors``). An anchor's
context is all the text that some run of ``length`` tokens around it can reach. Where
anchor and context occur again, all runs around the anchor are repeated. Anchors that are
kept wherever they stand, yet were found once, end the search for every run that holds
them. What is left are runs near the ends of a repeated passage; only these are compared
one by one, by ``open_runs``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import fingerprints as fp
from ledgerlens.session import materialize


DONE = "transform(filter(marks, m -> m.done), m -> m.at) as done"
OPEN = "transform(filter(marks, m -> m.open), m -> m.at) as open"


@dataclass(frozen=True)
class Runs:
    """Runs of ``length`` words or bytes, found by anchors of ``gram`` of them."""

    unit: str
    length: int
    gram: int

    def read(self, data: np.ndarray, bounds: np.ndarray):
        """Tokens of a block, their bounds by document, and where each starts and ends."""
        if self.unit == "bytes":
            at = np.arange(len(data))
            return fp.byte_tokens(data), bounds, at, at + 1
        starts, ends, by_word = fp.words(data, bounds)
        return fp.word_tokens(data, starts, ends), by_word, starts, ends

    def reach(self, at: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document of each anchor, and the span of all runs around it."""
        row = np.searchsorted(bounds, at, "right") - 1
        return row, np.maximum(at - (self.length - self.gram), bounds[row]), np.minimum(at + self.length, bounds[row + 1])


def with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id and text under fixed names, with a key that tells apart texts which share an id."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                       F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"))


def occurrences(keyed: DataFrame, runs: Runs) -> DataFrame:
    """One row per anchor: doc_id, row_key, at (token position), seed and context."""
    schema = f"doc_id {keyed.schema['doc_id'].dataType.simpleString()}, row_key long, at int, seed long, context long"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in fp.text_blocks(batch["text"]):
                tokens, bounds, _, _ = runs.read(data, bounds)
                sums = fp.prefix_sums(tokens)
                at, seeds, _ = fp.anchors(sums, bounds, runs.gram, runs.length)
                row, start, end = runs.reach(at, bounds)
                context = fp.run_hashes(sums, start, end) ^ fp.mix((at - start).astype(np.uint64))
                rows = pa.array(first + row)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(rows), batch["row_key"].take(rows), pa.array((at - bounds[row]).astype(np.int32)),
                     pa.array(seeds.view(np.int64)), pa.array(context.view(np.int64))],
                    names=["doc_id", "row_key", "at", "seed", "context"])

    return keyed.select("doc_id", "row_key", "text").mapInArrow(find, schema)


def repeated_occurrences(keyed: DataFrame, runs: Runs) -> DataFrame:
    """The occurrences whose seed stands in several places. Most anchors occur once; they are
    counted by seed alone and left out before anything else is shuffled or written."""
    found = occurrences(keyed, runs)
    repeated = found.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    return materialize(found.join(repeated, "seed", "left_semi"))


def open_runs(keyed: DataFrame, marks: DataFrame, runs: Runs) -> DataFrame:
    """Runs still to be compared: those without an anchor found once and with an open one.

    ``marks`` has, by row_key, a list of all anchors found again: at, done (all runs around
    it are known to be repeated) and open (its runs need comparing). Returns doc_id,
    row_key, at, and a fingerprint of 96 bits in the columns high and low.
    """
    schema = f"doc_id {keyed.schema['doc_id'].dataType.simpleString()}, row_key long, at int, high long, low int"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in fp.text_blocks(batch["text"]):
                tokens, bounds, _, _ = runs.read(data, bounds)
                sums, n = fp.prefix_sums(tokens), len(tokens)
                at, _, small = fp.anchors(sums, bounds, runs.gram, runs.length)
                lone = np.bincount(at[small], minlength=n + 1)
                lone[positions(batch["shared"], first, bounds)] = 0
                live = np.bincount(positions(batch["open"], first, bounds), minlength=n + 1)
                lone, live = (np.concatenate([[0], np.cumsum(x)]) for x in (lone, live))
                start = np.flatnonzero(fp.whole_windows(bounds, runs.length))
                last = start + runs.length - runs.gram + 1
                start = start[(lone[last] == lone[start]) & (live[last] > live[start])]
                row = np.searchsorted(bounds, start, "right") - 1
                other = fp.prefix_sums(fp.mix(tokens + np.uint64(1)))
                high, low = (fp.run_hashes(x, start, start + runs.length).view(np.int64) for x in (sums, other))
                low = (low >> 32).astype(np.int32)
                rows = pa.array(first + row)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(rows), batch["row_key"].take(rows), pa.array((start - bounds[row]).astype(np.int32)),
                     pa.array(high), pa.array(low)], names=["doc_id", "row_key", "at", "high", "low"])

    joined = keyed.join(marks.where(F.exists("marks", lambda m: m.open)), "row_key")
    return joined.selectExpr("doc_id", "row_key", "text", "marks.at as shared", OPEN).mapInArrow(find, schema)


def positions(lists: pa.Array, first: int, bounds: np.ndarray) -> np.ndarray:
    """Positions in the block, from each document's list of positions (null: none)."""
    part = lists.slice(first, len(bounds) - 1)
    sizes = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return part.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(bounds[:-1], sizes)


def removed_tokens(batch: pa.RecordBatch, runs: Runs, first: int, bounds: np.ndarray) -> np.ndarray:
    """Which tokens of a block are covered by runs around an anchor in the column ``done``
    or by runs that start at a position in the column ``starts``."""
    _, start, end = runs.reach(positions(batch["done"], first, bounds), bounds)
    more = positions(batch["starts"], first, bounds)
    return fp.cover(np.concatenate([start, more]), np.concatenate([end, more + runs.length]), int(bounds[-1]))
