"""Amount distributions and numeric correlation over the payments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import distribution
from ledgerlens.plans.oracle_prelude import with_payments
from ledgerlens.sources.tables import payments

NUMERIC_COLUMNS = ["Sender_account", "Receiver_account", "Amount", "Is_laundering"]


def describe_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of amounts per cohort."""
    return distribution.describe_amounts(payments(spark, tables_dir))


DESCRIBE_AMOUNTS_SQL = with_payments("""
SELECT band, count(*) AS row_count, CAST(sum(Amount) AS DOUBLE) / count(*) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(CAST(Amount AS DOUBLE)) END AS std,
       min(Amount) AS min,
       quantile_cont(CAST(Amount AS DOUBLE), 0.25) AS q25,
       quantile_cont(CAST(Amount AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(Amount AS DOUBLE), 0.75) AS q75,
       max(Amount) AS max
FROM b WHERE Amount IS NOT NULL GROUP BY band
""")


def amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quantiles of amounts at 0.25, 0.5, 0.75, 0.9 and 0.99."""
    return distribution.amount_quantiles(payments(spark, tables_dir))


AMOUNT_QUANTILES_SQL = """
SELECT CAST(unnest([0.25, 0.5, 0.75, 0.9, 0.99]) AS DOUBLE) AS p,
       unnest(quantile_cont(CAST(Amount AS DOUBLE), [0.25, 0.5, 0.75, 0.9, 0.99])) AS amount
FROM payments WHERE Amount IS NOT NULL
"""


def amount_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of amounts with rank error at most n/10,000."""
    return distribution.amount_quantiles_approx(payments(spark, tables_dir))


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width amount histograms: 30 bins overall, 50 per band."""
    return distribution.amount_histogram(payments(spark, tables_dir))


AMOUNT_HISTOGRAM_SQL = with_payments("""
, a AS (SELECT band, CAST(Amount * 100 AS BIGINT) AS c FROM b WHERE Amount IS NOT NULL),
s AS (SELECT band, min(c) AS lo, max(c) AS hi, CASE band WHEN 'all' THEN 30 ELSE 50 END AS n
      FROM a GROUP BY band),
g AS (SELECT band, lo, hi, n, unnest(range(1, n + 1)) AS bin FROM s),
k AS (SELECT a.band, CASE WHEN hi = lo THEN 1 ELSE least((n * (c - lo)) // (hi - lo) + 1, n) END AS bin,
             count(*) AS cnt
      FROM a JOIN s USING (band) GROUP BY ALL)
SELECT g.band, CAST(g.bin AS INTEGER) AS bin,
       CAST(lo AS DOUBLE) / 100 + (g.bin - 1) * ((CAST(hi AS DOUBLE) / 100 - CAST(lo AS DOUBLE) / 100) / n) AS lower,
       CAST(lo AS DOUBLE) / 100 + g.bin * ((CAST(hi AS DOUBLE) / 100 - CAST(lo AS DOUBLE) / 100) / n) AS upper,
       CAST(coalesce(k.cnt, 0) AS BIGINT) AS row_count
FROM g LEFT JOIN k ON g.band = k.band AND g.bin = k.bin
""")


def amount_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of amounts on a 200-point grid per cohort."""
    return distribution.amount_density(payments(spark, tables_dir))


AMOUNT_DENSITY_SQL = with_payments("""
, a AS (SELECT band, CAST(Amount AS DOUBLE) AS x FROM b WHERE Amount IS NOT NULL),
s AS (SELECT band, count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx FROM a GROUP BY band),
h AS (SELECT *, sd * pow(CAST(n AS DOUBLE), -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT band, n, h, mn - 3 * h AS x0, mx + 3 * h AS x1, unnest(range(0, 200)) AS point FROM h),
gx AS (SELECT *, x0 + point * (x1 - x0) / 199 AS gxv FROM g)
SELECT gx.band, CAST(point AS INTEGER) AS point, gxv AS x,
       sum(exp(-0.5 * ((gxv - a.x) / h) * ((gxv - a.x) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM gx JOIN a ON gx.band = a.band
GROUP BY gx.band, point, gxv, n, h
""")


def amount_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts of amounts per cohort."""
    return distribution.amount_box_stats(payments(spark, tables_dir))


AMOUNT_BOX_STATS_SQL = with_payments("""
, a AS (SELECT band, Amount FROM b WHERE Amount IS NOT NULL),
q AS (SELECT band, quantile_cont(CAST(Amount AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(Amount AS DOUBLE), 0.5) AS median,
             quantile_cont(CAST(Amount AS DOUBLE), 0.75) AS q3 FROM a GROUP BY band),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q),
w AS (SELECT f.band, min(Amount) FILTER (WHERE CAST(Amount AS DOUBLE) >= lf) AS lower_whisker,
             max(Amount) FILTER (WHERE CAST(Amount AS DOUBLE) <= hf) AS upper_whisker
      FROM a JOIN f USING (band) GROUP BY f.band)
SELECT f.band, q1, median, q3, iqr, w.lower_whisker, w.upper_whisker,
       (SELECT count(*) FROM a WHERE a.band = f.band AND a.Amount < w.lower_whisker) AS outliers_low,
       (SELECT count(*) FROM a WHERE a.band = f.band AND a.Amount > w.upper_whisker) AS outliers_high
FROM f JOIN w USING (band)
""")


def amount_ecdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of payments at or below each distinct amount."""
    return distribution.amount_ecdf(payments(spark, tables_dir))


AMOUNT_ECDF_SQL = """
WITH c AS (SELECT Amount, count(*) AS row_count FROM payments WHERE Amount IS NOT NULL GROUP BY Amount)
SELECT Amount AS amount, row_count,
       CAST(sum(row_count) OVER (ORDER BY Amount) AS BIGINT) AS cumulative_count,
       CAST(sum(row_count) OVER (ORDER BY Amount) AS DOUBLE) / sum(row_count) OVER () AS cumulative_share
FROM c
"""


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric payment columns."""
    return distribution.correlation_matrix(payments(spark, tables_dir), NUMERIC_COLUMNS)


def _corr_sql() -> str:
    parts = []
    for a in NUMERIC_COLUMNS:
        for b in NUMERIC_COLUMNS:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            xa, xb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            sa = f"stddev_samp({xa}) FILTER (WHERE {both})"
            sb = f"stddev_samp({xb}) FILTER (WHERE {both})"
            n = f"count(*) FILTER (WHERE {both})"
            val = "1.0" if a == b else f"covar_samp({xa}, {xb}) FILTER (WHERE {both}) / ({sa} * {sb})"
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                         f"CASE WHEN {n} >= 2 AND {sa} > 0 AND {sb} > 0 THEN {val} END AS corr FROM payments")
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()
