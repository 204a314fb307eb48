"""Token counts for the sections of a text."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import ship_package
from ledgerlens.sources.tables import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# White space as the pattern's \s takes it. The pattern looks back over every character of
# such a run, so runs of this length are encoded apart from the text around them.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Encode texts of any length as the pattern splits them. The last character of a long run
    of white space goes with the text after it, as the pattern has it."""
    import tiktoken

    words, space = (tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (SPLIT, r"\s+"))

    def encode(text: str) -> list[int]:
        tokens, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            tokens += words.encode_ordinary(text[at:run.start()]) + space.encode_ordinary(text[run.start():end])
            at = end
        return tokens + words.encode_ordinary(text[at:])

    return encode


def byte_positions(raw: np.ndarray, characters: list[int]) -> np.ndarray:
    """Where characters of a UTF-8 text start, in bytes; those beyond its end, at the end."""
    starts = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
    return starts[np.clip(np.array(characters, np.int64), 0, len(starts) - 1)]


def owners(ends: np.ndarray, begin: np.ndarray, end: np.ndarray, rule: str) -> np.ndarray:
    """Section of each token, or -1. ``ends`` has the end of each token in bytes, and
    sections start at ``begin`` and end before ``end``, in order and without overlap."""
    starts = np.append(0, ends[:-1])
    point = starts if rule == "first" else (starts + ends - 1) // 2
    at = np.searchsorted(begin, point, "right") - 1
    return np.where((at >= 0) & (point < np.append(end, 0)[at]), at, -1)


def count_section_tokens(docs: DataFrame, vocabulary: str | None = None, rule: str = "first", id_col: str = "doc_id",
                         text_col: str = "text", sections_col: str | None = "sections") -> DataFrame:
    """Count the tokens of each section of a text, as they fall when the whole text is encoded.

    ``sections_col`` holds an array of name, start and end (characters, from 0), in order and
    without overlap; if it is None, the sections are the lines of the text, each with its line
    feed, and their names are 1, 2, 3 and so on. Every text is encoded once; a token belongs to
    the section that holds its first byte (``rule`` "first") or its middle one ("middle"), so a
    token over a boundary counts once and the counts add up to the text's. ``vocabulary`` is a
    file of byte-pair ranks; by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR
    names.

    Returns one row per document row and section: doc_id, section, tokens; the section is
    null for tokens outside all sections. Null and empty texts have no tokens and no lines, and
    a null list has no sections.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    spans = F.array() if sections_col is None else F.transform(F.coalesce(sections_col, F.array()), lambda s: F.struct(
        s["name"].cast("string").alias("name"), s["start"].cast("long").alias("start"), s["end"].cast("long").alias("end")))
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), spans.alias("spans"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines())}
        encode = encoder(table)
        sizes = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            sizes[rank] = len(token)
        for batch in batches:
            rows, names, tokens = [], [], []
            for row, (text, sections) in enumerate(zip(batch["text"], batch["spans"])):
                text = text.as_py() or ""
                raw = np.frombuffer(text.encode(), np.uint8)
                if sections_col is None:
                    end = np.flatnonzero(raw == 10) + 1
                    end = end if text.endswith("\n") or not text else np.append(end, len(raw))
                    begin, labels = np.append(0, end[:-1]), [str(i + 1) for i in range(len(end))]
                else:
                    sections = sections.as_py()
                    begin, end = (byte_positions(raw, [s[x] for s in sections]) for x in ("start", "end"))
                    labels = [s["name"] for s in sections]
                ends = np.cumsum(sizes[np.array(encode(text), np.int64)])
                found = np.bincount(owners(ends, begin, end, rule) + 1 if text else [], minlength=len(labels) + 1)
                rows += [row] * (len(labels) + bool(found[0]))
                names += labels + [None] * bool(found[0])
                tokens += found[1:].tolist() + [int(found[0])] * bool(found[0])
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(names, pa.string()), pa.array(tokens, pa.int64())],
                                             names=["doc_id", "section", "tokens"])

    return source.mapInArrow(count, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, section string, tokens long")


def heading_and_body(docs: DataFrame) -> DataFrame:
    """Documents with their sections: the first line, and the rest."""
    text = F.coalesce("text", F.lit(""))
    cut, size = F.when(F.instr(text, "\n") > 0, F.instr(text, "\n")).otherwise(F.length(text)), F.length(text)
    section = lambda name, start, end: F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
    return docs.select("doc_id", "text", F.array(section("heading", F.lit(0), cut), section("body", cut, size)).alias("sections"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens in the heading and in the body of every document."""
    return count_section_tokens(heading_and_body(read_table(spark, sf_dir, "documents")))


def line_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens in every line of every document."""
    counts = count_section_tokens(read_table(spark, sf_dir, "documents"), sections_col=None)
    return counts.select("doc_id", F.col("section").cast("int").alias("section"), F.col("tokens").alias("token_count"))
