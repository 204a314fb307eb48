"""Ranked search for the documents that share the most telling words with a query."""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.terms import terms
from ledgerlens.session import materialize, ship_package
from ledgerlens.sources.tables import read_table

LENGTH_SHARE = 75  # per cent of a term's damping that depends on the document's length


@dataclass(frozen=True)
class Block:
    """Postings of some documents: ``rows[starts[t]:starts[t + 1]]`` are those that hold term
    ``t``, and ``gains`` is what one occurrence of the term in a query adds to their scores."""

    ids: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    gains: np.ndarray


def term_weights(n_docs: int, found_in: np.ndarray) -> np.ndarray:
    """Weight of each term by the number of documents that hold it: rare terms tell more."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in found_in.tolist()], np.int64)


def read_blocks(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int], weights: np.ndarray, n_docs: int, n_terms: int, size: int) -> Iterator[Block]:
    """Group the terms of several documents by term. A block ends with the document that
    brings it to ``size`` postings."""
    ids, sizes, rows, numbers, counts = (array("q") for _ in range(5))

    def close() -> Block:
        row, term, tf = (np.array(x, np.int64) for x in (rows, numbers, counts))
        damping = 100 - LENGTH_SHARE + LENGTH_SHARE * np.array(sizes, np.int64) * n_docs // max(n_terms, 1)
        gains = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * damping[row]))
        order = np.argsort(term, kind="stable")
        return Block(np.array(ids, np.int64), np.searchsorted(term[order], np.arange(len(weights) + 1)), row[order], gains[order])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            words = Counter(terms(text.as_py()))
            known = [(vocabulary[w], n) for w, n in words.items() if w in vocabulary]
            rows.extend([len(ids)] * len(known))
            numbers.extend([t for t, _ in known])
            counts.extend([n for _, n in known])
            ids.append(doc_id)
            sizes.append(words.total())
            if len(rows) >= size:
                yield close()
                ids, sizes, rows, numbers, counts = (array("q") for _ in range(5))
    if ids:
        yield close()


def search_block(block: Block, query: list[tuple[int, int]], k: int, least: int) -> np.ndarray:
    """Scores of the block's documents for a query of (term, repeats), rarest term first.

    ``least`` is a score that ``k`` other documents reach. While the terms left could lift a
    new document to the k-th best partial score, every document with the term gets a running
    score; after that only documents that have one go on, so their scores are exact. Others
    end with 0 and can't be among the best ``k``.
    """
    scores = np.zeros(len(block.ids), np.int64)
    spans = [slice(block.starts[t], block.starts[t + 1]) for t, _ in query]
    most = [int(block.gains[s].max(initial=0)) * n for s, (_, n) in zip(spans, query)]
    left, growing = sum(most), True
    for span, bound, (_, repeats) in zip(spans, most, query):
        if growing and len(scores) >= k:
            least = max(least, int(np.partition(scores, -k)[-k])) if left >= least else least
        growing = growing and left >= least
        rows, gains = block.rows[span], block.gains[span]
        if not growing:
            held = scores[rows] > 0
            rows, gains = rows[held], gains[held]
        scores[rows] += gains * repeats
        left -= bound
    return scores


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, chars_per_pass: int = 8_000_000, block_size: int = 1 << 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents that fit each query best.

    ``queries`` has item_id and text. Every task searches its own documents term by term, in
    blocks of ``block_size`` postings, and passes on ``k`` of them for each query. Queries go to the tasks in groups of about
    ``chars_per_pass`` characters, each with two passes over the documents: one counts in how
    many documents each term occurs, one scores.

    Returns item_id, rank (from 1), doc_id (long) and score (long, above 0). Equal scores
    rank by document id. Equal query rows count once; queries without terms that some
    document holds return nothing. Null texts have no terms. Documents without id count
    towards how common a term is, but are not returned; repeated documents each have a rank.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    queries = queries.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    queries = queries.withColumn("query", F.xxhash64("item_id", "text"))
    passes = 1 + (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // chars_per_pass
    found = [materialize(_search(source, queries.where(F.pmod("query", F.lit(passes)) == p), k, block_size)) for p in range(passes)]
    order = Window.partitionBy("item_id", "query").orderBy(F.col("score").desc(), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search(source: DataFrame, queries: DataFrame, k: int, block_size: int) -> DataFrame:
    """The best ``k`` documents of every task for each query."""
    spark = source.sparkSession
    asked = queries.toArrow()
    wanted = [Counter(terms(text.as_py())) for text in asked["text"]]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*wanted)))}
    shared = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs_with, n_docs, n_terms = shared.value, Counter(), 0, 0
        for batch in batches:
            for text in batch["text"]:
                words = terms(text.as_py())
                docs_with.update(known.keys() & set(words))
                n_docs, n_terms = n_docs + bool(words), n_terms + len(words)
        rows = {-2: n_docs, -1: n_terms} | {known[w]: n for w, n in docs_with.items()}
        yield pa.RecordBatch.from_pydict({"term": pa.array(rows, pa.int64()), "n": pa.array(rows.values(), pa.int64())})

    counted = source.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    totals = {r.term: r.n for r in counted.collect()}
    n_docs, n_terms = totals.get(-2, 0), totals.get(-1, 0)
    found_in = np.array([totals.get(t, 0) for t in range(len(vocabulary))], np.int64)
    weights = term_weights(n_docs, found_in)
    plans = [sorted(((vocabulary[w], n) for w, n in q.items() if found_in[vocabulary[w]]), key=lambda t: (found_in[t[0]], t)) for q in wanted]
    names = asked.select(["item_id", "query"]).combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(plans)
        for block in read_blocks(batches, shared.value, weights, n_docs, n_terms, block_size):
            for q, plan in enumerate(plans):
                scores, ids = best[q]
                new = search_block(block, plan, k, int(scores[-1]) if len(scores) == k else 0)
                at = np.flatnonzero(new)
                scores, ids = np.append(scores, new[at]), np.append(ids, block.ids[at])
                first = np.lexsort((ids, -scores))[:k]
                best[q] = scores[first], ids[first]
        out = names.take(np.repeat(np.arange(len(best)), [len(ids) for _, ids in best]).astype(np.int64))
        for column, part in (("doc_id", 1), ("score", 0)):
            out = out.append_column(column, pa.array(np.concatenate([[], *(b[part] for b in best)]).astype(np.int64)))
        yield from out.to_batches()

    kind = queries.schema["item_id"].dataType.simpleString()
    return source.where("doc_id is not null").mapInArrow(search, f"item_id {kind}, query long, doc_id long, score long")


def documents_for_each_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
