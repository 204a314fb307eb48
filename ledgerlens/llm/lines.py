"""Removal of multi-line passages that repeat across a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import fingerprints as fp
from ledgerlens.session import ship_package
from ledgerlens.sources.tables import read_table


def line_runs(texts: pa.Array, count: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Every run of ``count`` lines that are not blank, with the blank lines between them.
    For blocks of texts yields, for each run: row, start and end byte in its text (without
    white space at the end of its last line), where its last line ends, and a fingerprint
    of its bytes."""
    for first, data, bounds in fp.text_blocks(texts):
        if not len(data):
            continue
        last = data == 10
        last[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
        ends = np.flatnonzero(last) + 1
        starts = np.concatenate([[0], ends[:-1]])
        printed = np.flatnonzero(data > 32)
        upto = np.searchsorted(printed, ends)
        full = upto > np.searchsorted(printed, starts)
        starts, stops, ends = starts[full], ends[full], printed[upto[full] - 1] + 1
        row = np.searchsorted(bounds, starts, "right") - 1
        heads = np.flatnonzero(row[:max(0, len(row) - count + 1)] == row[count - 1:])
        at, to, stop, row = starts[heads], ends[heads + count - 1], stops[heads + count - 1], row[heads]
        yield first + row, at - bounds[row], to - bounds[row], stop - bounds[row], fp.run_hashes(fp.prefix_sums(fp.byte_tokens(data)), at, to)


def drop_repeated_lines(docs: DataFrame, least_lines: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove passages of ``least_lines`` or more lines that stand earlier in the corpus.

    Every run of ``least_lines`` lines meets the first of its kind (smallest id, then
    position) by fingerprint. Runs that follow each other in both texts are joined to one
    passage; if it has the same bytes there, it is removed with its line end. The first
    copy of every line stays. Blank lines do not count, and go only inside a passage or when
    nothing else is left of a text.

    Returns the input's columns with the text shortened, and removed_bytes (which replaces
    a column of that name). Rows without text or id stay as they are; so do single lines.
    Ids are integers. Repeated rows keep their text once per id.
    """
    ship_package(docs.sparkSession)
    key = F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"), key)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, end, stop, mark in line_runs(batch["text"], least_lines):
                rows = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(rows), batch["row_key"].take(rows), *(pa.array(x) for x in (start, end, stop, mark.view(np.int64)))],
                    names=["doc_id", "row_key", "start", "end", "stop", "mark"])

    runs = texts.mapInArrow(find, "doc_id long, row_key long, start long, end long, stop long, mark long")
    place = F.struct("doc_id", "row_key", "start")
    repeated = runs.groupBy("mark").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("mark", "first")
    copies = (runs.join(repeated, "mark").where(place > F.col("first"))
              .select("row_key", "start", "end", "stop", F.col("first.row_key").alias("source"), (F.col("start") - F.col("first.start")).alias("shift")))
    in_text = Window.partitionBy("row_key").orderBy("start")
    follows = (F.col("source") == F.lag("source").over(in_text)) & (F.col("shift") == F.lag("shift").over(in_text)) & (F.col("start") < F.lag("end").over(in_text))
    passages = (copies.withColumn("new", F.when(follows, 0).otherwise(1)).withColumn("passage", F.sum("new").over(in_text))
                .groupBy("row_key", "passage", "source", "shift").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("stop").alias("stop"))
                .withColumn("source_start", F.col("start") - F.col("shift")))

    # Each passage asks for its bytes in its own text and in its source.
    asked = passages.select(F.explode(F.array(
        F.struct("row_key", "start", "end", "stop", "source", "source_start"),
        F.struct(F.col("source").alias("row_key"), F.col("source_start").alias("start"), (F.col("end") - F.col("shift")).alias("end"),
                 F.lit(None).cast("long").alias("stop"), "source", "source_start"))).alias("s"))
    asked = asked.select("s.*").groupBy("row_key").agg(F.collect_set(F.struct("start", "end", "stop", "source", "source_start")).alias("spans"))
    pieces = (texts.select("row_key", "text").join(asked, "row_key").select("row_key", "text", F.explode("spans").alias("s"))
              .select("row_key", "s.*", F.expr("s.end - s.start").alias("size"), F.expr("substring(text, int(s.start) + 1, int(s.end - s.start))").alias("piece")))
    originals = pieces.where("stop is null").select("source", "source_start", "size", F.col("piece").alias("original")).distinct()
    gone = (pieces.where("stop is not null").join(originals, ["source", "source_start", "size"]).where("piece = original")
            .groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("gone")))

    # Passages from different sources can share a line, so the next may start before the last stops.
    kept = """array_join(transform(sequence(0, size(gone)), i -> cast(substring(raw,
        int(if(i = 0, 0, gone[i - 1].stop)) + 1,
        int(greatest(0, if(i = size(gone), length(raw), gone[i].start) - if(i = 0, 0, gone[i - 1].stop)))) as string)), '')"""
    rows = docs.select(F.struct("*").alias("doc"), key).join(gone, "row_key", "left").withColumn("raw", F.col(f"doc.{text_col}").cast("binary"))
    rows = rows.select("doc", "gone", F.when(F.col("gone").isNotNull(), F.expr(kept)).alias("kept"))
    rows = rows.select("doc", "gone", F.when(F.col("kept").rlike(r"[^\x00-\x20]"), F.col("kept")).otherwise("").alias("kept"))
    text = F.when(F.col("gone").isNull(), F.col(f"doc.{text_col}")).otherwise(F.col("kept"))
    size = F.when(F.col("gone").isNull(), 0).otherwise(F.octet_length(f"doc.{text_col}") - F.octet_length("kept")).cast("long")
    return rows.select(*(text.alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns if c != "removed_bytes"),
                       size.alias("removed_bytes"))


def shortened_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the multi-line passages that an earlier one has."""
    return drop_repeated_lines(read_table(spark, sf_dir, "documents")).select("doc_id", "text", "removed_bytes")
