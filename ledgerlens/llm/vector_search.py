"""Approximate nearest neighbours with learned partitions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize, ship_package
from ledgerlens.sources.tables import read_table


def nearest_in_sample(x: np.ndarray, k: int) -> np.ndarray:
    """The k rows with the largest inner product with each row, itself left out."""
    out = []
    for at in range(0, len(x), 128):
        score = x[at:at + 128] @ x.T
        score[np.arange(len(score)), np.arange(at, at + len(score))] = -np.inf
        out.append(np.argpartition(-score, k - 1, 1)[:, :k])
    return np.concatenate(out)


def partition_graph(near: np.ndarray, x: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Split a neighbour graph into parts of nearly equal size that cut few links: start with
    halves along the widest direction, then move nodes to the part of most of their
    neighbours while it has room (a twentieth over the mean)."""
    groups = [np.arange(len(x))]
    while len(groups) < parts:
        groups.sort(key=len)
        big = groups.pop()
        own = x[big] - x[big].mean(0)
        order = big[np.argsort(own @ np.linalg.svd(own, full_matrices=False)[2][0], kind="stable")]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    part = np.empty(len(x), int)
    for k, g in enumerate(groups):
        part[g] = k
    room = int(np.ceil(max(map(len, groups)) * 1.05))
    for _ in range(rounds):
        votes = np.zeros((len(x), parts))
        np.add.at(votes, (np.repeat(np.arange(len(x)), near.shape[1]), part[near].ravel()), 1)
        np.add.at(votes, (near.ravel(), np.repeat(part, near.shape[1])), 1)
        gain = votes.max(1) - votes[np.arange(len(x)), part]
        size, to = np.bincount(part, minlength=parts), votes.argmax(1)
        for i in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if size[to[i]] < room:
                size[part[i]] -= 1
                size[to[i]] += 1
                part[i] = to[i]
    return part


def fit_router(x: np.ndarray, target: np.ndarray, steps: int = 300) -> np.ndarray:
    """Softmax regression from vectors to the shares of their neighbours in each part."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, speed, square = np.zeros((3, x.shape[1], target.shape[1]))
    for t in range(1, steps + 1):
        logit = x @ weights
        chance = np.exp(logit - logit.max(1, keepdims=True))
        slope = x.T @ (chance / chance.sum(1, keepdims=True) - target) / len(x)
        speed, square = 0.9 * speed + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.3 * (speed / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return weights


def level(x: np.ndarray, longest: np.ndarray | float) -> np.ndarray:
    """Scale vectors by ``longest`` and add a coordinate that brings all to length 1. Inner
    products with a vector that has 0 there keep their order."""
    length = np.linalg.norm(x, axis=1)
    x = x / np.maximum(length, longest)[:, None]
    return np.column_stack([x, np.sqrt(np.maximum(0, 1 - np.minimum(1, length / longest) ** 2))])


def rank_parts(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The parts in the order in which a router prefers them, for each row."""
    return np.argsort(-(np.column_stack([x, np.ones(len(x))]) @ weights), 1)


def part_shares(near: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """Which share of each row's neighbours lies in each part."""
    out = np.zeros((len(near), parts))
    np.add.at(out, (np.repeat(np.arange(len(near)), near.shape[1]), part[near].ravel()), 1 / near.shape[1])
    return out


def fit_partitions(x: np.ndarray, parts: int, k: int, recall: float) -> tuple[np.ndarray, np.ndarray, float, int]:
    """Train on a sample one router that places vectors and one that sends queries, and
    choose how many parts a query visits: the fewest that hold the wanted share of the
    sample's true neighbours, by inner products of the vectors as they are.

    Returns both routers' weights, the length of the longest vector and the visits."""
    longest = float(np.linalg.norm(x, axis=1).max(initial=0)) or 1.0
    if parts < 2 or len(x) <= k + 1:
        return *np.zeros((2, x.shape[1] + 2, 1)), longest, 1
    levelled, asking = level(x, longest), level(x, np.linalg.norm(x, axis=1))
    near = nearest_in_sample(levelled, k)
    place = fit_router(levelled, part_shares(near, partition_graph(near, levelled, parts), parts))
    home, near = rank_parts(levelled, place)[:, 0], nearest_in_sample(x, k)
    ask = fit_router(asking, part_shares(near, home, parts))
    needed = np.take_along_axis(np.argsort(rank_parts(asking, ask), 1), home[near], 1)
    held = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    return place, ask, longest, int(np.argmax(held >= min(recall, held[-1]))) + 1


def nearest_vectors(vectors: DataFrame, queries: str, k: int = 20, sample: int = 8192, part_rows: int = 2048,
                    recall: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k rows with the largest inner product with each query row, itself left out.

    ``queries`` is a condition on the id column. A bounded sample of the vectors gives a
    neighbour graph; it is cut into balanced parts. One small classifier learns to place every
    vector in a part, another to send every query to the parts that hold its neighbours. The
    longest vectors, which are near to many queries, make up a quarter of the sample. Parts larger than ``part_rows`` are searched in blocks, by exact inner products.

    Equal vectors are searched as one, so copies crowd no part. ``sample`` bounds the number
    of parts, one for 64 sampled rows; raise it with very large tables.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id. Ids are
    integers. Vectors that are null, zero, of another length than most, or hold null or
    non-finite numbers take no part; nor do rows without id.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
              .where("vec_id is not null and exists(v, x -> x <> 0) and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))
    width = usable.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = materialize(usable.where(F.size("v") == width.width))
    # A result lists at most k copies of a vector, and one more may be the query itself.
    order = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    distinct = materialize(usable.withColumn("n", order).where(F.col("n") <= k + 1)
                           .groupBy("v").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")).withColumn("node", F.col("ids")[0]))
    count = distinct.count()
    parts = max(1, min(-(-count // part_rows), sample // 64))
    share = min(1.0, 1.2 * sample / count)
    drawn = distinct.where((F.xxhash64("node") % 1_000_000 + 1_000_000) % 1_000_000 < share * 1_000_000).select("node", "v").limit(sample - sample // 4)
    longer = distinct.select("node", "v").orderBy(F.expr("aggregate(v, 0D, (n, x) -> n + x * x)").desc(), F.xxhash64("node")).limit(sample // 4)
    drawn = drawn.union(longer).dropDuplicates(["node"]).select("v").coalesce(1)

    def fit(batches):
        x = np.concatenate([np.zeros((0, width.width)), *(np.array(b["v"].to_pylist()) for b in batches if len(b))])
        place, ask, longest, visits = fit_partitions(x, parts, min(k, max(1, len(x) - 1)), recall)
        yield pa.RecordBatch.from_arrays([pa.array([place.ravel()]), pa.array([ask.ravel()]), pa.array([longest]), pa.array([visits], pa.int32())],
                                         names=["place", "ask", "longest", "visits"])

    model = drawn.mapInArrow(fit, "place array<double>, ask array<double>, longest double, visits int").first()  # the sample is one small partition
    place, ask = (np.array(w).reshape(width.width + 2, -1) for w in (model.place, model.ask))
    longest, visits = model.longest, model.visits

    def route(batches, asking):
        for batch in batches:
            v = np.array(batch["v"].to_pylist()).reshape(len(batch), width.width)
            best = rank_parts(level(v, np.linalg.norm(v, axis=1)), ask)[:, :visits] if asking else rank_parts(level(v, longest), place)[:, :1]
            yield pa.RecordBatch.from_arrays([batch["node"], batch["v"], pa.array(list(best.astype(np.int32)), pa.list_(pa.int32()))],
                                             names=["node", "v", "parts"])

    schema = "node long, v array<double>, parts array<int>"
    placed = distinct.select("node", "v").mapInArrow(lambda b: route(b, False), schema).withColumn("part", F.col("parts")[0])
    blocks = placed.groupBy("part").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("blocks"))
    members = placed.join(blocks, "part").select("part", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), "node", "v")
    asked = usable.where(F.expr(queries.replace(id_col, "vec_id"))).select(F.col("vec_id").alias("query_id"), "v")
    askers = distinct.select("node", "v").join(asked.select("v").distinct(), "v", "left_semi").select("node", "v")
    sent = (askers.mapInArrow(lambda b: route(b, True), schema).select("node", "v", F.explode("parts").alias("part"))
            .join(blocks, "part").select("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "node", "v"))

    def search(members: pa.Table, asked: pa.Table) -> pa.Table:
        ids, query = members["node"].to_numpy(), asked["node"].to_numpy()
        out = [[], [], []]
        if len(ids) and len(query):
            m, q = (np.array(t["v"].to_pylist()) for t in (members, asked))
            for at in range(0, len(q), 256):
                score = q[at:at + 256] @ m.T
                least = np.partition(score, -min(k + 1, len(m)), 1)[:, -min(k + 1, len(m))]
                row, col = np.nonzero(score >= least[:, None])
                for x, y in zip(out, (query[at + row], ids[col], np.einsum("ij,ij->i", q[at + row], m[col]))):
                    x.append(y)
        return pa.table({n: np.concatenate(x) if x else np.zeros(0, t) for n, x, t in zip(("asker", "node", "score"), out, (int, int, float))})

    hits = sent.groupBy("part", "block").cogroup(members.groupBy("part", "block")).applyInArrow(lambda a, b: search(b, a), "asker long, node long, score double")
    by_score = Window.partitionBy("asker").orderBy(F.desc("score"), "node")
    hits = hits.withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= k + 1).drop("n")
    copies = hits.join(distinct.select("node", "ids"), "node").select("asker", F.explode("ids").alias("vec_id"), "score")
    by_score = Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id")
    found = copies.withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= k + 1)
    found = found.groupBy("asker").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found"))
    answered = asked.join(distinct.select("v", F.col("node").alias("asker")), "v").join(found, "asker")
    own = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return answered.select("query_id", F.posexplode(own)).select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score")


def neighbours_of_every_twentieth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, sf_dir, "embeddings"), "vec_id % 20 = 0")
