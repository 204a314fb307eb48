"""Search for benchmark items in a corpus, with some edits allowed."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import ship_package
from ledgerlens.sources.tables import read_table


def plain(text: str) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join(text.lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some part of ``text``, and where the first such
    part ends. One machine word per text character holds a whole column of the edit table
    as up and down steps (Myers); Python's integers are as long as the item."""
    masks: dict[str, int] = {}
    for k, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << k
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = every, 0, len(item)
    best = (score, 0)
    for at, c in enumerate(text, 1):
        eq = masks.get(c, 0)
        flat = (((eq & up) + up) ^ up) | eq | down
        more, less = (down | ~(flat | up)) & every, up & flat
        score += bool(more & top) - bool(less & top)
        eq |= down
        more, less = more << 1, less << 1
        up, down = (less | ~(eq | more)) & every, more & eq
        best = min(best, (score, at))
    return best


def split_item(item: str, share: float) -> tuple[int, list[tuple[int, str]]]:
    """The edits allowed for an item, and one piece more than that, with their offsets:
    however the edits fall, one piece stays whole."""
    edits = int(len(item) * share)
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return edits, [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def stands_alone(text: str, start: int, end: int) -> bool:
    """Does ``text[start:end]`` begin and end at word boundaries?"""
    return not (start > 0 and text[start - 1].isalnum() and text[start].isalnum()
                or end < len(text) and text[end - 1].isalnum() and text[end].isalnum())


def find_items(docs: DataFrame, items: DataFrame, share: float = 0.05, least_chars: int = 20, batch_chars: int = 4_000_000,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, with at most ``share`` of its characters edited.

    ``items`` has item_id and text. Every piece of every item is looked up in whole texts at
    once; around each hit the edit distance decides. Items go to the tasks in batches of
    ``batch_chars`` characters, with one pass over the documents for each batch.

    Returns one row per document row and item found: doc_id, item_id, edits, and start and
    end of the text around the match (offsets in the text as ``plain`` writes it). Case and
    white space do not count. Null or empty texts match nothing. Items shorter than
    ``least_chars`` must occur without edits and between word boundaries.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")
    id_types = [source.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {id_types[0]}, item_id {id_types[1]}, edits int, start int, end int"

    def share_for(item: str) -> float:
        return share if len(item) >= least_chars else 0.0

    def search(batch_items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            import ahocorasick

            listed, where = batch_items.value, {}
            for n, (_, item) in enumerate(listed):
                for at, piece in split_item(item, share_for(item))[1]:
                    where.setdefault(piece, []).append((n, at))
            pieces = ahocorasick.Automaton()
            for piece, places in where.items():
                pieces.add_word(piece, (len(piece), places))
            pieces.make_automaton()
            for batch in batches:
                found = []
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    text, seen, best = plain(text.as_py()), set(), {}
                    for end, (length, places) in pieces.iter(text):
                        for n, at in places:
                            item = listed[n][1]
                            begin = end + 1 - length - at
                            if (n, begin) in seen or best.get(n, (1,))[0] == 0:
                                continue
                            seen.add((n, begin))
                            if len(item) < least_chars and not stands_alone(text, begin, begin + len(item)):
                                continue
                            edits = int(len(item) * share_for(item))
                            begin = max(0, begin - edits)
                            part = text[begin:begin + len(item) + 2 * edits]
                            exact = part.find(item)
                            cost, stop = (0, exact + len(item)) if exact >= 0 else best_match(item, part)
                            if cost <= edits:
                                best[n] = min(best.get(n, (cost, begin + exact * (exact >= 0), begin + stop)), (cost, begin + exact * (exact >= 0), begin + stop))
                    found += [(doc_id.as_py(), listed[n][0], *match) for n, match in best.items()]
                kinds = [batch.schema.field("doc_id").type, item_type, pa.int32(), pa.int32(), pa.int32()]
                columns = list(zip(*found)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "item_id", "edits", "start", "end"])
        return source.mapInArrow(run, schema)

    item_type = pa.string() if id_types[1] == "string" else pa.int64() if id_types[1] == "bigint" else pa.int32()
    parts, held, size = [], [], 0
    for row in items.where("text is not null").select("item_id", "text").distinct().toLocalIterator():
        item = plain(row.text)
        if not item:
            continue
        if size + len(item) > batch_chars and held:
            parts, held, size = [*parts, search(spark.sparkContext.broadcast(held))], [], 0
        held, size = [*held, (row.item_id, item)], size + len(item)
    if held:
        parts.append(search(spark.sparkContext.broadcast(held)))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, and which."""
    return find_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
