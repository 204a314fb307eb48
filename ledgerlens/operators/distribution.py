"""Distributions of amounts and profiles of categorical columns.

The tables behind the exploratory charts (summary statistics, quantiles,
histogram, kernel density, box plot, ECDF, correlation) plus frequency counts.
Per-cohort statistics are computed for 'all', 'low' and 'high' in one pass by
tagging rows with their bands. Small statistic tables (one row per cohort) are
broadcast back to the rows; every such table is bounded by the number of
cohorts, not by the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import parse_date
from ledgerlens.functions.text import clean_text
from ledgerlens.operators.cohorts import BANDS, with_band
from ledgerlens.operators.ranking import exact_quantiles, ranked_values
from ledgerlens.schema import AMOUNT_TYPE, MONEY_SUM_TYPE, REPORTING_THRESHOLD

QUANTILE_PROBS = [0.25, 0.5, 0.75, 0.9, 0.99]


def amount_cohorts(df: DataFrame, amount: str = "Amount") -> DataFrame:
    """Non-null amounts tagged with band 'all', 'low' or 'high'. The scans below
    read the single pruned Amount column, so rereading is cheap."""
    return with_band(df.select(amount).filter(F.col(amount).isNotNull()), amount)


def describe_amounts(df: DataFrame, amount: str = "Amount") -> DataFrame:
    """Per cohort: count, mean, sample deviation, exact min and max, and linearly
    interpolated quartiles."""
    tagged = amount_cohorts(df, amount)
    stats = tagged.groupBy("band").agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.sum(amount).cast("double") / F.count(F.lit(1))).alias("mean"),
        F.stddev_samp(F.col(amount).cast("double")).alias("std"),
        F.min(amount).alias("min"),
        F.max(amount).alias("max"),
    )
    q = exact_quantiles(tagged, amount, [0.25, 0.5, 0.75], ["band"])
    quart = q.groupBy("band").agg(*[
        F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name)
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]
    ])
    return (stats.join(quart, "band")
            .select("band", "row_count", "mean",
                    F.when(F.col("row_count") >= 2, F.col("std")).alias("std"),
                    "min", "q25", "q50", "q75", "max"))


def amount_quantiles(df: DataFrame, probs: list[float] = QUANTILE_PROBS,
                     amount: str = "Amount") -> DataFrame:
    """Exact, linearly interpolated quantiles of all non-null amounts."""
    q = exact_quantiles(df.select(amount), amount, probs)
    return q.select(F.col("p").cast("double").alias("p"), F.col("quantile").alias("amount")).orderBy("p")


def amount_quantiles_approx(df: DataFrame, probs: list[float] = QUANTILE_PROBS,
                            amount: str = "Amount", accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles: each result is a data value whose rank is within
    n/accuracy of the target, from mergeable per-task sketches (no sort)."""
    row = df.agg(F.percentile_approx(F.col(amount), probs, accuracy).alias("q"))
    return (row.select(F.posexplode("q").alias("i", "amount"))
            .select(F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
                    F.col("amount").cast("double").alias("amount")))


def amount_histogram(df: DataFrame, amount: str = "Amount",
                     bins: dict[str, int] | None = None) -> DataFrame:
    """Equal-width bins from each cohort's min to max, the max in the last bin.
    Bin numbers use exact arithmetic on whole cents. Empty bins are listed."""
    bins = bins or {"all": 30, "low": 50, "high": 50}
    tagged = amount_cohorts(df, amount).withColumn(
        "__cents", (F.col(amount) * 100).cast("decimal(20,0)"))
    spec = df.sparkSession.createDataFrame([(b, n) for b, n in bins.items()], "band string, n int")
    bounds = tagged.groupBy("band").agg(F.min("__cents").alias("__lo"), F.max("__cents").alias("__hi"))
    bounds = bounds.join(F.broadcast(spec), "band")
    # One row per cohort: broadcasting it avoids a shuffle of the tagged rows.
    k = F.when(F.col("__hi") == F.col("__lo"), F.lit(1)).otherwise(
        F.least(F.expr("(n * (__cents - __lo)) div (__hi - __lo)") + 1, F.col("n")))
    counts = (tagged.join(F.broadcast(bounds), "band")
              .groupBy("band", k.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("row_count")))
    grid = bounds.select("band", "n", "__lo", "__hi",
                         F.explode(F.sequence(F.lit(1), F.col("n"))).alias("bin"))
    lo = F.col("__lo").cast("double") / 100
    hi = F.col("__hi").cast("double") / 100
    width = (hi - lo) / F.col("n")
    return (grid.join(counts, ["band", "bin"], "left")
            .select("band", F.col("bin").cast("int").alias("bin"),
                    (lo + (F.col("bin") - 1) * width).alias("lower"),
                    (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"))
            .orderBy("band", "bin"))


def amount_density(df: DataFrame, amount: str = "Amount", points: int = 200,
                   cutoff: float = 12.0) -> DataFrame:
    """Gaussian kernel density per cohort on an even grid from min - 3h to
    max + 3h, with Scott-style bandwidth h = s * n^(-1/5).

    Rows are first counted per distinct amount. Each distinct amount then adds
    its kernel only to grid points within ``cutoff`` bandwidths; beyond 12h a
    kernel is below exp(-72) of its peak, far under the reported precision. The
    work is (distinct amounts x nearby points), never rows x grid."""
    tagged = amount_cohorts(df, amount)
    counts = tagged.groupBy("band", amount).agg(F.count(F.lit(1)).alias("c"))
    stats = tagged.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp(F.col(amount).cast("double")).alias("s"),
        F.min(amount).cast("double").alias("mn"),
        F.max(amount).cast("double").alias("mx"))
    stats = (stats.filter((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
             .withColumn("x0", F.col("mn") - 3 * F.col("h"))
             .withColumn("x1", F.col("mx") + 3 * F.col("h"))
             .withColumn("step", (F.col("x1") - F.col("x0")) / F.lit(points - 1)))
    a = F.col(amount).cast("double")
    near = counts.join(F.broadcast(stats), "band").withColumns({
        "__k0": F.greatest(F.lit(0), F.ceil((a - cutoff * F.col("h") - F.col("x0")) / F.col("step")).cast("int")),
        "__k1": F.least(F.lit(points - 1), F.floor((a + cutoff * F.col("h") - F.col("x0")) / F.col("step")).cast("int")),
    }).filter(F.col("__k0") <= F.col("__k1"))
    exploded = near.withColumn("point", F.explode(F.sequence("__k0", "__k1")))
    x = F.col("x0") + F.col("point") * (F.col("x1") - F.col("x0")) / F.lit(points - 1)
    z = (x - a) / F.col("h")
    sums = (exploded.groupBy("band", "point")
            .agg(F.sum(F.col("c") * F.exp(-0.5 * z * z)).alias("__ksum")))
    grid = stats.select("band", "n", "h", "x0", "x1",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return (grid.join(sums, ["band", "point"], "left")
            .select("band", F.col("point").cast("int").alias("point"),
                    (F.col("x0") + F.col("point") * (F.col("x1") - F.col("x0")) / F.lit(points - 1)).alias("x"),
                    (F.coalesce(F.col("__ksum"), F.lit(0.0)) / norm).alias("density"))
            .orderBy("band", "point"))


def amount_box_stats(df: DataFrame, amount: str = "Amount", whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the last amounts within 1.5 IQR of the box, and
    counts of rows strictly beyond the whiskers, per cohort."""
    tagged = amount_cohorts(df, amount)
    q = exact_quantiles(tagged, amount, [0.25, 0.5, 0.75], ["band"])
    box = q.groupBy("band").agg(*[
        F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name)
        for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]
    ]).withColumn("iqr", F.col("q3") - F.col("q1"))
    box = (box.withColumn("__lf", F.col("q1") - whisker * F.col("iqr"))
              .withColumn("__hf", F.col("q3") + whisker * F.col("iqr")))
    a = F.col(amount)
    ad = a.cast("double")
    # The lower whisker is the smallest amount at or above the lower fence, so an
    # amount lies below the whisker exactly when it lies below the fence (and the
    # same above): whiskers and outlier counts come from one pass.
    whiskers = (tagged.join(F.broadcast(box.select("band", "__lf", "__hf")), "band")
                .groupBy("band").agg(
                    F.min(F.when(ad >= F.col("__lf"), a)).alias("lower_whisker"),
                    F.max(F.when(ad <= F.col("__hf"), a)).alias("upper_whisker"),
                    F.count_if(ad < F.col("__lf")).alias("outliers_low"),
                    F.count_if(ad > F.col("__hf")).alias("outliers_high")))
    return (box.join(whiskers, "band")
            .select("band", "q1", "median", "q3", "iqr",
                    F.col("lower_whisker").cast(AMOUNT_TYPE).alias("lower_whisker"),
                    F.col("upper_whisker").cast(AMOUNT_TYPE).alias("upper_whisker"),
                    "outliers_low", "outliers_high"))


def amount_ecdf(df: DataFrame, amount: str = "Amount") -> DataFrame:
    """For each distinct amount: rows with it, rows at or below it, and that count
    as a share of all non-null amounts."""
    r = ranked_values(df.select(amount), amount)
    return (r.select(F.col(amount).alias("amount"), "row_count", "cum_count",
                     (F.col("cum_count") / F.col("n")).alias("cumulative_share"))
            .withColumnRenamed("cum_count", "cumulative_count")
            .orderBy("amount"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, each over rows where both values
    are present, with means and deviations over those same rows; null when fewer
    than two rows or a zero deviation. One aggregation for all pairs, using Spark's
    numerically stable co-moment aggregates (account ids are ~1e10, so naive sums
    of squares would cancel)."""
    aggs = []
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    for i, j in pairs:
        a, b = F.col(columns[i]).cast("double"), F.col(columns[j]).cast("double")
        both = a.isNotNull() & b.isNotNull()
        aa, bb = F.when(both, a), F.when(both, b)
        aggs += [F.count_if(both).alias(f"n_{i}_{j}"),
                 F.covar_samp(aa, bb).alias(f"c_{i}_{j}"),
                 F.stddev_samp(aa).alias(f"sa_{i}_{j}"),
                 F.stddev_samp(bb).alias(f"sb_{i}_{j}")]
    row = df.agg(*aggs)
    entries = []
    for i, j in pairs:
        n, c, sa, sb = (F.col(f"{p}_{i}_{j}") for p in ("n", "c", "sa", "sb"))
        ok = (n >= 2) & (sa > 0) & (sb > 0)
        val = F.lit(1.0) if i == j else c / (sa * sb)
        corr = F.when(ok, val)
        entries.append(F.struct(F.lit(columns[i]).alias("col_a"), F.lit(columns[j]).alias("col_b"),
                                corr.alias("corr")))
        if i != j:
            entries.append(F.struct(F.lit(columns[j]).alias("col_a"), F.lit(columns[i]).alias("col_b"),
                                    corr.alias("corr")))
    return row.select(F.inline(F.array(*entries)))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per stripped, non-empty value of each column, in long form."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("dimension"), clean_text(F.col(c).cast("string")).alias("value"))
        for c in columns
    ])).alias("kv")).select("kv.dimension", "kv.value").filter(F.col("value").isNotNull())
    return (stacked.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy("dimension", F.desc("row_count"), "value"))


def distinct_values(df: DataFrame, columns: list[str], date_col: str = "Date") -> DataFrame:
    """Distinct stripped values of the given text columns, plus the distinct
    four-digit years of valid dates."""
    entries = [F.struct(F.lit(c).alias("dimension"), clean_text(c).alias("value")) for c in columns]
    year = F.date_format(parse_date(date_col), "yyyy")
    entries.append(F.struct(F.lit("year").alias("dimension"), year.alias("value")))
    stacked = df.select(F.explode(F.array(*entries)).alias("kv")).select("kv.dimension", "kv.value")
    return (stacked.filter(F.col("value").isNotNull()).distinct()
            .orderBy("dimension", "value"))


def class_balance(df: DataFrame, label: str = "Is_laundering") -> DataFrame:
    """Rows per label class and the factor by which each falls short of the
    largest class."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    # The window spans the per-class counts only (one row per class).
    every = Window.partitionBy(F.lit(0))
    return (counts.withColumn("balance_ratio",
                              F.max("row_count").over(every) / F.col("row_count"))
            .orderBy(label))


def amount_band_counts(df: DataFrame, amount: str = "Amount",
                       threshold=REPORTING_THRESHOLD) -> DataFrame:
    """Rows and exact total below, at and above the threshold, and with no amount."""
    a = F.col(amount)
    band = (F.when(a.isNull(), "missing").when(a < F.lit(threshold), "below")
            .when(a == F.lit(threshold), "at").otherwise("above"))
    return (df.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum(a).cast(MONEY_SUM_TYPE).alias("total_amount")))


__all__ = [
    "BANDS",
    "amount_band_counts",
    "amount_box_stats",
    "amount_density",
    "amount_ecdf",
    "amount_histogram",
    "amount_quantiles",
    "amount_quantiles_approx",
    "class_balance",
    "correlation_matrix",
    "describe_amounts",
    "distinct_values",
    "value_counts",
]
