"""Seeded sampling, splitting, shuffling and class rebalancing.

Every random choice is drawn from a hash of the seed and the row (or key), so a
rerun, a retried task or a differently partitioned input draws the same rows:
the result depends only on the seed and the data. Copies of one row carry equal
values and therefore share their draw.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.hashing import key_uniform, row_digest
from ledgerlens.operators.ranking import running_totals
from ledgerlens.session import materialize

COPY_BLOCK = 10_000
DRAW_MEAN = 50
COPIES = "copies"


def shuffle_rows(df: DataFrame, seed: int) -> DataFrame:
    """All rows in a random order fixed by the seed and row values. The sort is a
    range-partitioned global sort on a digest; the id tie-break lets copies
    of one row spread over range partitions instead of piling into one."""
    key = row_digest(seed, df.columns)
    return (df.withColumns({"__k": key, "__id": F.monotonically_increasing_id()})
            .orderBy("__k", "__id")
            .drop("__k", "__id"))


def split_by_key(df: DataFrame, key: str, test_share: float, seed: int,
                 out_col: str = "split") -> DataFrame:
    """'test' for a ``test_share`` of key values, 'train' for the rest; all rows
    of a key go to the same side."""
    u = key_uniform(seed, key)
    return df.withColumn(out_col, F.when(u < F.lit(test_share), F.lit("test")).otherwise(F.lit("train")))


def fold_by_key(df: DataFrame, key: str, folds: int, seed: int, out_col: str = "fold") -> DataFrame:
    """Fold number 0..folds-1 per key value."""
    return df.withColumn(out_col, F.least(F.floor(key_uniform(seed, key) * folds),
                                          F.lit(folds - 1)).cast("int"))


def draw_rows(df: DataFrame, size: Callable[[int], int], seed: int) -> DataFrame:
    """Draw exactly ``size(number of rows)`` rows without replacement, or all if that is more.

    Of a repeated row, the drawn share of its copies is kept. What remains of each (for a
    single row, the share itself) is its chance of one more, and the rows with the smallest
    random number for their chance get it. Only digests of the rows are grouped and ranked;
    whole rows are grouped only where they repeat.
    """
    keyed = df.withColumn("__row", F.unhex(row_digest(seed, df.columns)))
    counts = materialize(keyed.groupBy("__row").agg(F.count("*").alias("__n")))
    total = counts.agg(F.sum("__n")).first()[0] or 0
    n = size(total)
    if n >= total:
        return df
    if n <= 0:
        return df.limit(0)

    def shares(rows: DataFrame) -> DataFrame:
        due = f"cast(__n as decimal(18,0)) * cast({n} as decimal(18,0))"
        return (rows.selectExpr("*", f"{due} div {total} as __kept", f"double({due} % {total}) / {total} as __chance",
                                f"double(conv(substr(hex(__row), 1, 13), 16, 10)) / {2 ** 52} as __u")
                .withColumn("__key", F.when(F.col("__chance") > 0, F.col("__u") / F.col("__chance"))).drop("__u", "__chance"))

    shared = shares(counts)
    more = n - shared.agg(F.sum("__kept")).first()[0]
    keys = shared.where("__key is not null").groupBy("__key").agg(F.count("*").alias("rows"))
    cut = running_totals(keys, "__key", ["rows"]).where(F.col("cum_rows") >= more).agg(F.min("__key")).first()[0] if more else -1.0
    kept = F.col("__kept") + F.coalesce((F.col("__key") <= cut).cast("int"), F.lit(0))

    repeated = counts.where("__n > 1").select("__row")
    single = shares(keyed.withColumn("__n", F.lit(1))).where(kept > 0).join(repeated, "__row", "left_anti")
    groups = keyed.join(repeated, "__row", "left_semi").groupBy("__row", *df.columns).agg(F.count("*").alias("__n"))
    # Copies are made in blocks, so that those of one row are spread over the tasks.
    blocks = (shares(groups).withColumn("__kept", kept).where("__kept > 0")
              .withColumn("__block", F.explode(F.sequence(F.lit(0), F.col("__kept") - 1, F.lit(COPY_BLOCK)))).repartition("__row", "__block"))
    copies = blocks.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.least(F.lit(COPY_BLOCK), F.col("__kept") - F.col("__block")).cast("int"))))
    return single.select(df.columns).union(copies.select(df.columns))


def sample_fraction(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """That share of the rows, without replacement, to the nearest whole number."""
    return draw_rows(df, lambda total: round(total * fraction), seed)


def limit_rows(df: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """``n`` rows, or all if there are fewer, fixed by the seed and the rows' values."""
    return draw_rows(df, lambda total: n, seed)


def _poisson(mean: Column, u: Column) -> Column:
    """Poisson draw from a uniform number: the first count whose running probability
    exceeds it. For means small enough that exp(-mean) is far from 0."""
    most = (mean + 12 * F.sqrt(mean) + 20).cast("int")
    # Both arguments travel with the state, or they would be worked out anew for every count.
    start = F.struct(F.lit(-1).alias("k"), F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), mean.alias("mean"), u.alias("u"), most.alias("most"))
    return F.aggregate(F.sequence(F.lit(0), most), start, lambda s, i: F.struct(
        F.when((s["k"] < 0) & (s["u"] < s["sum"]), i).otherwise(s["k"]).alias("k"),
        (s["p"] * s["mean"] / (i + 1)).alias("p"), (s["sum"] + s["p"] * s["mean"] / (i + 1)).alias("sum"),
        s["mean"].alias("mean"), s["u"].alias("u"), s["most"].alias("most")),
        lambda s: F.when(s["k"] < 0, s["most"]).otherwise(s["k"]))


def class_draws(df: DataFrame, label: str, seed: int = 42) -> DataFrame:
    """The rows of ``oversample_classes`` with their repeats as a number, in the column
    ``copies``, which can be 0. A row of a rare class stands once for each block of its draws."""
    labelled = df.filter(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    most = max(counts.values(), default=0)
    mean = F.coalesce(*[F.when(F.col(label) == F.lit(v), F.lit(most / c)) for v, c in counts.items()], F.lit(1.0))
    draws = F.ceil(F.col("__mean") / DRAW_MEAN)
    row = F.to_json(F.struct(*df.columns))
    repeats = F.when(F.col("__mean") == 1, 1).otherwise(_poisson(F.col("__mean") / draws, key_uniform(seed, row, "__draw")))
    return (labelled.withColumn("__mean", mean).withColumn("__draw", F.explode(F.sequence(F.lit(1), draws)))
            .select(*df.columns, repeats.alias(COPIES)))


def repeat_rows(df: DataFrame) -> DataFrame:
    """Each row as often as its column ``copies`` says, without that column."""
    return df.withColumn(COPIES, F.explode(F.array_repeat(F.lit(0), F.col(COPIES)))).drop(COPIES)


def oversample_classes(df: DataFrame, label: str, seed: int = 42) -> DataFrame:
    """Majority-class rows once each; every smaller class resampled with replacement to about
    the majority count: each row is repeated a Poisson number of times with mean majority/class
    count. That number is the sum of draws with a mean of at most ``DRAW_MEAN``, so that the
    repeats of a very rare class are made block by block. Rows with a null label are left out.
    The per-class counts are one small aggregation."""
    return repeat_rows(class_draws(df, label, seed))
