"""Removal of long word sequences that an earlier document already has."""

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


def drop_repeated_words(docs: DataFrame, length: int = 50, gram: int = 12,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word covered by ``length`` consecutive words that also stand in a
    document with a smaller id.

    Documents meet on winnowed anchors of ``gram`` words. A match is extended both ways as
    far as any run of ``length`` words can reach: if a smaller document has the whole
    stretch, all of it goes; otherwise its runs are looked up one by one.

    Returns one row per input row: doc_id, text (kept words joined by one space), n_words
    and n_removed. Words are runs of bytes other than ASCII white space, compared as they
    are. A null text has no words; a row without id keeps its words and removes nobody
    else's; rows that share an id do not remove each other's words.
    """
    ship_package(docs.sparkSession)
    runs = seeds.Runs("words", length, gram)
    keyed = seeds.with_key(docs, id_col, text_col)
    found = seeds.repeated_occurrences(keyed.where("doc_id is not null"), runs)
    contexts = found.groupBy("seed", "context").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    shared = (contexts.groupBy("seed").agg(F.count("*").alias("contexts"), F.min("owner").alias("a"), F.max("last").alias("b"))
              .where("a < b").select("seed", "contexts"))
    known = contexts.join(shared, "seed").select("seed", "context", "owner", "contexts")
    marks = (found.join(known, ["seed", "context"]).groupBy("row_key")
             .agg(F.collect_list(F.expr("struct(at, owner < doc_id as done, owner = doc_id and contexts > 1 as open)")).alias("marks")))

    rest = seeds.open_runs(keyed, marks, runs)
    owners = rest.groupBy("high", "low").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last")
    more = (rest.join(owners, ["high", "low"]).where("owner < doc_id")
            .groupBy("row_key").agg(F.collect_list("at").alias("starts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, gone = [], [], []
            for first, data, bounds in fp.text_blocks(batch["text"]):
                starts, ends, bounds = fp.words(data, bounds)
                drop = seeds.removed_tokens(batch, runs, first, bounds)
                raw, total = data.tobytes(), np.concatenate([[0], np.cumsum(drop)])
                sizes += np.diff(bounds).tolist()
                gone += np.diff(total[bounds]).tolist()
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    kept = a + np.flatnonzero(~drop[a:b])
                    texts.append(b" ".join([raw[s:e] for s, e in zip(starts[kept].tolist(), ends[kept].tolist())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(gone, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    kind = keyed.schema["doc_id"].dataType.simpleString()
    return (keyed.join(marks, "row_key", "left").join(more, "row_key", "left")
            .selectExpr("doc_id", "text", seeds.DONE, "starts")
            .mapInArrow(cut, f"doc_id {kind}, text string, n_words long, n_removed long"))


def without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 50-word passages that earlier documents have, as counts
    and a digest of the kept text."""
    out = drop_repeated_words(read_table(spark, sf_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
