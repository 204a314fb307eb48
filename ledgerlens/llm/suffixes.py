"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import fingerprints as fp
from ledgerlens.llm import seeds
from ledgerlens.session import ship_package
from ledgerlens.sources.tables import read_table

_KINDS = {"high": np.int64, "low": np.int32, "doc_id": np.int64, "row_key": np.int64, "at": np.int32}


def earlier_and_other_matches(high, low, *place) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes given by the fingerprint of their first bytes and by their position
    (document, then offset): does one with the same beginning stand earlier, and does one
    stand anywhere else?

    Suffixes are put in an order that keeps equal beginnings together. The previous or next
    smaller position of a suffix lies in its own run of equal beginnings exactly when the
    longest previous factor reaches the length of the beginnings; that fails only for the
    smallest position of each run, which is the first copy.
    """
    order = np.lexsort((*place[::-1], low, high))
    first = np.ones(len(order), bool)
    first[1:] = (high[order[1:]] != high[order[:-1]]) | (low[order[1:]] != low[order[:-1]])
    alone = first & np.append(first[1:], True)
    earlier, other = np.empty(len(order), bool), np.empty(len(order), bool)
    earlier[order], other[order] = ~first, ~alone
    return earlier, other


def drop_repeated_bytes(docs: DataFrame, length: int = 400, gram: int = 200, keep_first: bool = True,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that stands somewhere else
    too, in another document or in the same one; overlaps count. With ``keep_first`` the
    first copy (smallest id, then position) stays.

    Suffixes whose beginning holds a piece of text found once in the corpus have no match
    and are left out before any are ordered (see ``seeds``). The others meet by the
    fingerprint of their beginning, spread evenly over bins; copies that one task finds by
    itself are settled there, so a passage in very many documents does not fill a bin.

    Returns one row per input row: doc_id, kept (the remaining bytes, which may split a
    character), n_bytes, n_removed and spans (start and end of each removed run). Ids are
    integers. A null text is empty; a row without id keeps its bytes and takes no part;
    a repeated row counts as another document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    runs = seeds.Runs("bytes", length, gram)
    keyed = seeds.with_key(docs.withColumn(id_col, F.col(id_col).cast("long")), id_col, text_col)
    found = seeds.repeated_occurrences(keyed.where("doc_id is not null"), runs)
    # A task holds one bin at a time, so their number grows with what is repeated.
    bins = max(int(spark.conf.get("spark.sql.shuffle.partitions")), found.count() >> 17)

    # Documents need an order only if the first copy stays.
    place = ["doc_id", "row_key", "at"] if keep_first else ["row_key", "at"]
    fields = ["high", "low", *place]
    contexts = found.groupBy("seed", "context").agg(F.count("*").alias("copies"), F.min(F.struct(*place)).alias("first"))
    shared = (contexts.groupBy("seed").agg(F.count("*").alias("contexts"), F.sum("copies").alias("n"))
              .where("n > 1").select("seed", "contexts"))
    known = contexts.join(shared, "seed").select("seed", "context", "copies", "first", "contexts")
    is_first = f"first = struct({', '.join(place)})"
    done = f"not ({is_first})" if keep_first else "copies > 1"
    marks = (found.join(known, ["seed", "context"]).groupBy("row_key")
             .agg(F.collect_list(F.expr(f"struct(at, {done} as done, {is_first} and contexts > 1 as open)")).alias("marks")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush():
            table = [np.concatenate(x) for x in zip(*held)]
            earlier, other = earlier_and_other_matches(*table)
            settled = earlier if keep_first else other
            # One suffix of each kind goes to its bin; the settled rest only waits for its document.
            for known, rows in ((False, ~earlier & ~settled), (True, ~earlier & settled), (None, earlier)):
                part = [x[rows] for x in table]
                to = (part[-2 if known is None else 0].view(np.uint64) % np.uint64(bins)).astype(np.int32)
                order = np.argsort(to, kind="stable")
                edges = np.flatnonzero(np.diff(to[order], prepend=-1, append=-1))
                cut = [[x[order[a:b]].tobytes() for a, b in zip(edges[:-1], edges[1:])] for x in part]
                if known is None:
                    cut[0] = cut[1] = [None] * len(cut[2])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to[order[edges[:-1]]]), pa.array([bool(known)] * len(cut[2]), pa.bool_()), *(pa.array(x, pa.binary()) for x in cut)],
                    names=["bin", "known", *fields])

        for batch in batches:
            held.append([batch[x].to_numpy(zero_copy_only=False) for x in fields])
            size += len(batch)
            if size >= 1 << 20:
                yield from flush()
                held, size = [], 0
        if size:
            yield from flush()

    def match(group: pa.Table) -> pa.Table:
        rows = [([np.frombuffer(r[x], _KINDS[x]) if r[x] is not None else None for x in fields], r["known"])
                for r in group.to_pylist()]
        out = [(r[-2], r[-1]) for r, _ in rows if r[0] is None]
        if open_ := [(r, np.full(len(r[0]), known)) for r, known in rows if r[0] is not None]:
            table = [np.concatenate(x) for x in zip(*(r for r, _ in open_))]
            hit = earlier_and_other_matches(*table)[0 if keep_first else 1] | np.concatenate([k for _, k in open_])
            out.append((table[-2][hit], table[-1][hit]))
        keys, at = (np.concatenate(x) for x in zip(*out))
        # Back to the documents: all that goes to the same task of the next step is one row.
        to = (keys.view(np.uint64) % np.uint64(bins)).astype(np.int32)
        order = np.argsort(to, kind="stable")
        edges = np.flatnonzero(np.diff(to[order], prepend=-1, append=-1))
        cut = [[x[order[a:b]].tobytes() for a, b in zip(edges[:-1], edges[1:])] for x in (keys, at)]
        return pa.table({"to": pa.array(to[order[edges[:-1]]]), "keys": pa.array(cut[0], pa.binary()), "at": pa.array(cut[1], pa.binary())})

    def by_document(group: pa.Table) -> pa.Table:
        keys, at = (np.frombuffer(b"".join(group[x].to_pylist()), kind) for x, kind in (("keys", np.int64), ("at", np.int32)))
        order = np.lexsort((at, keys))
        edges = np.append(np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))[:len(keys)], len(keys))
        return pa.table({"row_key": keys[order[edges[:-1]]],
                         "starts": pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(at[order]))})

    packed = seeds.open_runs(keyed, marks, runs).select(*fields).mapInArrow(
        pack, "bin int, known boolean, " + ", ".join(f"{x} binary" for x in fields))
    more = (packed.groupBy("bin").applyInArrow(match, "to int, keys binary, at binary")
            .groupBy("to").applyInArrow(by_document, "row_key long, starts array<int>"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, gone, spans = [], [], [], []
            for first, data, bounds in fp.text_blocks(batch["text"]):
                drop = seeds.removed_tokens(batch, runs, first, bounds)
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = drop[a:b]
                    kept.append(data[a:b][~own].tobytes())
                    edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
                    sizes.append(b - a)
                    gone.append(int(own.sum()))
                    spans.append([{"start": s, "end": e} for s, e in edges.tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "spans"])

    return (keyed.join(marks, "row_key", "left").join(more, "row_key", "left")
            .selectExpr("doc_id", "text", seeds.DONE, "starts")
            .mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>"))


def without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once, as counts and
    a digest of the remaining bytes."""
    out = drop_repeated_bytes(read_table(spark, sf_dir, "documents"), keep_first=False)
    return out.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
