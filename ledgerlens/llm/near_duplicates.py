"""Groups of documents with nearly the same text."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import fingerprints as fp
from ledgerlens.operators.graph import components
from ledgerlens.session import materialize, ship_package
from ledgerlens.sources.tables import read_table

REGISTERS, BAND, BASE, RATE = 160, 5, 1.02, 20.0
_SPREAD = 7 * math.sqrt(0.25 / REGISTERS)  # seven standard deviations of an estimate, at most
ROOM = 200_000  # shingles of the documents that are compared in one go


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the first row, each row's number of distinct shingles, and the
    shingles' fingerprints row after row. A text with fewer words is one shingle."""
    for first, data, bounds in fp.text_blocks(texts):
        starts, ends, bounds = fp.words(data := fp.lower_ascii(data), bounds)
        sums, sizes = fp.prefix_sums(fp.word_tokens(data, starts, ends)), np.diff(bounds)
        at = np.flatnonzero(fp.whole_windows(bounds, words))
        short = np.flatnonzero((sizes > 0) & (sizes < words))
        rows = np.concatenate([np.searchsorted(bounds, at, "right") - 1, short])
        keys = np.concatenate([fp.run_hashes(sums, at, at + words), fp.run_hashes(sums, bounds[short], bounds[short + 1])])
        order = np.lexsort((keys, rows))
        rows, keys = rows[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
        yield first, np.bincount(rows[new], minlength=len(sizes)), keys[new]


def sketches(sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """SetSketch registers of each set, one row per set.

    Every element sends out a stream of growing values, each to a random register; a
    register keeps the smallest value it gets, on an exponential scale cut off at both
    ends. An element stops once its values exceed all registers of its set.
    """
    least = np.full(len(sizes) * REGISTERS, np.inf)
    rows, value, step = np.repeat(np.arange(len(sizes)), sizes), np.zeros(len(keys)), 0
    while len(keys):
        draws = 1 if step < 3 else 16
        turn = fp.mix(np.arange(step + 1, step + draws + 1, dtype=np.uint64))
        random = fp.mix(keys[:, None] ^ turn)
        values = value[:, None] - np.cumsum(np.log(((random >> np.uint64(11)) + 0.5) / (1 << 53)), 1) / (RATE * REGISTERS)
        register = (fp.mix(random) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(least, (rows[:, None] * REGISTERS + register).ravel(), values.ravel())
        on = values[:, -1] < least.reshape(-1, REGISTERS).max(1)[rows]
        rows, keys, value, step = rows[on], keys[on], values[on, -1], step + draws
    scaled = np.floor(1 - np.log(np.minimum(least, BASE)) / math.log(BASE))
    return np.clip(scaled, 0, 65535).astype("<u2").reshape(-1, REGISTERS)


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of sets of known sizes, from how often a register of
    one exceeds, equals or stays under that of the other."""
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    v, grid = 1 - u, np.linspace(0, 1, 201)[None, :]
    p = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / math.log(BASE)
    up, down = p(u - v * grid), p(v - u * grid)
    chance = more * np.log(up) + less * np.log(down) + (REGISTERS - more - less) * np.log(np.clip(1 - up - down, 1e-12, 1))
    chance[(u < v * grid - 1e-9) | (v < u * grid - 1e-9)] = -np.inf
    return grid[0][np.argmax(chance, 1)]


def _likely(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            a, b = (np.frombuffer(b"".join(batch[x].to_pylist()), "<u2").reshape(-1, REGISTERS) for x in ("sketch_a", "sketch_b"))
            n_a, n_b = (batch[x].to_numpy().astype(float) for x in ("n_a", "n_b"))
            yield batch.select(["a", "b"]).filter(pa.array(likely_similarity(a, b, n_a, n_b) >= threshold - _SPREAD))


def _confirmed(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.zeros(len(batch), bool)
        step = 64  # pairs at a time, so that sets of long texts do not pile up
        for at in range(0, len(batch), step):
            sets = [[s for _, sizes, keys in shingle_sets(batch[x].slice(at, step), words) for s in np.split(keys, np.cumsum(sizes)[:-1])]
                    for x in ("text_a", "text_b")]
            for k, (x, y) in enumerate(zip(*sets)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep[at + k] = 100 * both >= percent * (len(x) + len(y) - both)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def shared_shingles(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many shingles each set of one list shares with each of the other. A list is given
    by the sizes of its sets and all their shingles."""
    common = np.intersect1d(a[1], b[1])
    out, sides = np.zeros((len(a[0]), len(b[0])), np.float32), []
    for sizes, keys in (a, b) if len(common) else ():
        at = np.minimum(np.searchsorted(common, keys), len(common) - 1)
        found = common[at] == keys
        sides.append((len(sizes), np.repeat(np.arange(len(sizes)), sizes)[found], at[found]))
    for start in range(0, len(common), 4096):
        held = []
        for rows, row, at in sides:
            part = (at >= start) & (at < start + 4096)
            held.append(np.zeros((rows, min(4096, len(common) - start)), np.float32))
            held[-1][row[part], at[part] - start] = 1
        out += held[0] @ held[1].T
    return out


def _links_between(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs in zip(batch["docs_a"], batch["docs_b"]):
            sets, names = [], []
            for x in docs:
                blocks = list(shingle_sets(x.values.field("text"), words))
                sets.append(tuple(np.concatenate([b[k] for b in blocks]) for k in (1, 2)))
                names.append(x.values.field("component").to_numpy())
            both = shared_shingles(*sets)
            union = sets[0][0][:, None] + sets[1][0][None, :] - both
            i, j = np.nonzero((100 * both >= percent * union) & (names[0][:, None] != names[1][None, :]))
            links = np.unique(np.column_stack([names[0][i], names[1][j]]), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


def links_between_groups(banded: DataFrame, groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """All links between documents that share a band value but are in different groups.

    Documents that may be alike are put into rooms of bounded size: by the largest band
    value they share with another group, and apart if they are in its main group. Rooms
    with a common band value are compared as a whole, so a crowded value gives few rows, and
    documents of one large group do not meet each other again.
    """
    grouped = banded.join(groups, "node", "left").select("node", "n", "band", F.coalesce("component", "node").alias("component"))
    totals = grouped.groupBy("band", "component").agg(F.sum("n").alias("total"))
    mixed = (totals.groupBy("band").agg(F.count("*").alias("groups"), F.sum("total").alias("total"), F.max_by("component", "total").alias("main"))
             .where("groups > 1").drop("groups"))
    open_ = materialize(grouped.join(mixed, "band").drop("n"))
    homes = open_.groupBy("node", "component").agg(F.max(F.struct("total", "band", "main")).alias("home"))
    room = F.xxhash64("home.band", F.col("component") == F.col("home.main"), F.pmod(F.xxhash64("node"), F.ceil(F.col("home.total") / ROOM)))
    homes = materialize(homes.select("node", "component", room.alias("room")))
    held = open_.join(homes.select("node", "room"), "node").groupBy("band", "room").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    meet = held.alias("x").join(held.alias("y"), F.expr("x.band = y.band and x.room <= y.room and least(x.low, y.low) < greatest(x.high, y.high)"))
    meet = meet.select(F.col("x.room").alias("a"), F.col("y.room").alias("b")).distinct()
    rooms = homes.join(texts.withColumnRenamed("doc_id", "node"), "node").groupBy("room").agg(F.collect_list(F.struct("component", "text")).alias("docs"))
    side = lambda x: rooms.select(F.col("room").alias(x), F.col("docs").alias(f"docs_{x}"))
    return (meet.join(side("a"), "a").join(side("b"), "b").select("docs_a", "docs_b")
            .mapInArrow(lambda x: _links_between(x, words, percent), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` percent, and name the groups that the links connect.

    Documents with the same set are treated as one. The others get SetSketch registers;
    sets that agree in a band of registers are candidates. Each is first compared with two
    others that share the band value (the smallest id and a random one for each band), which
    joins most of a large group without listing its pairs. Such a comparison estimates the
    similarity from the registers and, unless that rules the pair out, counts shared shingles
    of the whole texts. Candidates still in different groups are then all compared, by
    shared shingles (see ``links_between_groups``).

    Returns one row per input row: doc_id, n_shingles and component_id (smallest id in the
    group). Ids are integers. Words are parted by ASCII white space, with A-Z in lower
    case. A text without words, or null, is linked with nothing; a row without id has no
    group (component_id is null).
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sizes, keys in shingle_sets(batch["text"], words):
                total = lambda x: np.diff(np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)])[np.concatenate([[0], np.cumsum(sizes)])]).view(np.int64)
                registers = sketches(sizes, keys)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(sizes)), pa.array(sizes, pa.int64()), pa.array(total(fp.mix(keys))),
                     pa.array(total(fp.mix(keys ^ np.uint64(0x5851F42D4C957F2D)))), pa.array([x.tobytes() for x in registers], pa.binary())],
                    names=["doc_id", "n", "set_a", "set_b", "sketch"])

    sets = materialize(source.mapInArrow(describe, "doc_id long, n long, set_a long, set_b long, sketch binary"))
    same = ["set_a", "set_b", "n"]
    firsts = sets.where("n > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch"))
    firsts = materialize(firsts)
    nodes = firsts.select("node", "n", "sketch")

    bands = F.explode(F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(
        i, F.substring(F.col("sketch"), i * (2 * BAND) + 1, F.lit(2 * BAND)))))
    banded = nodes.select("node", "n", bands.alias("band"))
    pivots = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"),
                                        F.min_by("node", F.xxhash64("node", "band")).alias("random"))
    pairs = materialize(banded.join(pivots.where("first < last"), "band")
             .select("node", F.explode(F.array_distinct(F.array("first", "random"))).alias("pivot"))
             .where("node <> pivot").select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct())
    # Only documents that share a band value with another are ever compared.
    compared = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = materialize(source.join(compared, "doc_id", "left_semi"))

    side = lambda x: nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
    likely = materialize(pairs.join(side("a"), "a").join(side("b"), "b")
                         .mapInArrow(lambda x: _likely(x, percent / 100), "a long, b long"))
    text = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    links = (likely.join(text("a"), "a").join(text("b"), "b")
             .mapInArrow(lambda x: _confirmed(x, words, percent), "a long, b long"))
    groups = components(links)
    more = links_between_groups(banded, groups, texts, words, percent)
    groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    named = firsts.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    return (sets.drop("sketch").join(named, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and the one document
    of each group to keep."""
    out = near_duplicate_groups(read_table(spark, sf_dir, "documents"), words=3, percent=85)
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))
