"""Evaluation jobs: metrics of stand-in rules and the model acceptance gate.

The stand-in rule flags cash deposits from 9,000 up to just under the 10,000
reporting threshold, the structuring pattern; it lets every metric be stated in
SQL and checked, independently of a trained model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import metrics
from ledgerlens.operators.cohorts import is_cash_deposit
from ledgerlens.sources.tables import payments

ACCEPT_GAIN = 0.2


def structuring_rule() -> Column:
    """1.0 for a cash deposit with 9,000 <= Amount < 10,000, else 0.0."""
    hit = is_cash_deposit() & (F.col("Amount") >= 9000) & (F.col("Amount") < 10000)
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0))


def _rule_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (payments(spark, tables_dir).filter(F.col("Is_laundering").isNotNull())
            .select(F.col("Is_laundering").alias("label"), structuring_rule().alias("prediction")))


def weighted_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted metrics of the stand-in rule against the label."""
    return metrics.weighted_metrics(_rule_scored(spark, tables_dir))


def per_label_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class rates of the stand-in rule for classes 0 and 1."""
    return metrics.per_label_metrics(_rule_scored(spark, tables_dir), [0, 1])


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of Amount as a laundering score."""
    return metrics.roc_auc(payments(spark, tables_dir), "Amount", "Is_laundering")


def acceptance(champion_f1: float | None, challenger_f1: float, gain: float = ACCEPT_GAIN) -> tuple:
    """(accepted, changed_accuracy): accept when there is no champion or the F1
    gain is at least ``gain``. The gain is rounded first, as 0.7 - 0.5 is a little under 0.2."""
    if champion_f1 is None:
        return True, None
    changed = round(challenger_f1 - champion_f1, 12)
    return changed >= gain, changed


def champion_challenger_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The acceptance gate on two rules: always-0 champion, structuring challenger."""
    rows = (payments(spark, tables_dir).filter(F.col("Is_laundering").isNotNull())
            .select(F.col("Is_laundering").alias("label"), structuring_rule().alias("challenger")))
    champ = metrics.weighted_metrics(rows.withColumn("prediction", F.lit(0.0)))
    chall = metrics.weighted_metrics(rows.withColumnRenamed("challenger", "prediction"))
    f1 = (champ.withColumn("who", F.lit("champion_f1"))
          .unionByName(chall.withColumn("who", F.lit("challenger_f1")))
          .filter(F.col("metric") == "f1")
          .groupBy().pivot("who", ["champion_f1", "challenger_f1"]).agg(F.first("value")))
    changed = F.round(F.col("challenger_f1") - F.col("champion_f1"), 12)
    return f1.select("champion_f1", "challenger_f1", changed.alias("changed_accuracy"),
                     (changed >= F.lit(ACCEPT_GAIN)).alias("model_accepted"))


_RULE_SQL = """
WITH r AS (
  SELECT CAST(Is_laundering AS DOUBLE) AS l,
         CASE WHEN nullif(trim(Payment_type, {ws}), '') = 'Cash Deposit' AND Amount >= 9000 AND Amount < 10000
              THEN 1.0 ELSE 0.0 END AS p
  FROM payments WHERE Is_laundering IS NOT NULL
), pc AS (
  SELECT c, actual, coalesce(predicted, 0) AS predicted, coalesce(tp, 0) AS tp,
         sum(actual) OVER () AS total
  FROM (SELECT l AS c, count(*) AS actual FROM r GROUP BY l) a
  LEFT JOIN (SELECT p AS c, count(*) AS predicted FROM r GROUP BY p) b USING (c)
  LEFT JOIN (SELECT l AS c, count(*) AS tp FROM r WHERE l = p GROUP BY l) t USING (c)
), m AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS prec,
            CASE WHEN actual > 0 THEN tp / actual ELSE 0.0 END AS rec,
            CASE WHEN total - actual > 0 THEN (predicted - tp) / (total - actual) ELSE 0.0 END AS fpr
  FROM pc
), f AS (
  SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS fm FROM m
)
"""


def _rule_sql() -> str:
    from ledgerlens.plans.oracle_prelude import WS
    return _RULE_SQL.replace("{ws}", WS)


WEIGHTED_METRICS_SQL = _rule_sql() + """
, w AS (SELECT sum(tp) / max(total) AS accuracy, sum(actual / total * prec) AS wp,
               sum(actual / total * rec) AS wr, sum(actual / total * fpr) AS wfpr,
               sum(actual / total * fm) AS wf FROM f)
SELECT 'accuracy' AS metric, CAST(accuracy AS DOUBLE) AS value FROM w
UNION ALL SELECT 'weightedPrecision', wp FROM w
UNION ALL SELECT 'weightedRecall', wr FROM w
UNION ALL SELECT 'weightedTruePositiveRate', wr FROM w
UNION ALL SELECT 'weightedFalsePositiveRate', wfpr FROM w
UNION ALL SELECT 'weightedFMeasure', wf FROM w
UNION ALL SELECT 'f1', wf FROM w
"""

PER_LABEL_METRICS_SQL = _rule_sql() + """
SELECT CAST(k.c AS INTEGER) AS label, coalesce(rec, 0.0) AS truePositiveRate,
       coalesce(fpr, 0.0) AS falsePositiveRate, coalesce(prec, 0.0) AS precision,
       coalesce(rec, 0.0) AS recall, coalesce(fm, 0.0) AS fMeasure
FROM (VALUES (0.0), (1.0)) k(c) LEFT JOIN f ON f.c = k.c
"""

ROC_AUC_SQL = """
WITH r AS (SELECT Amount AS s, Is_laundering AS l FROM payments
           WHERE Amount IS NOT NULL AND Is_laundering IS NOT NULL),
g AS (SELECT s, count(*) FILTER (WHERE l = 1) AS pos, count(*) FILTER (WHERE l <> 1) AS neg FROM r GROUP BY s),
c AS (SELECT *, sum(neg) OVER (ORDER BY s) - neg AS below FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(pos * (below + 0.5 * neg)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc,
       CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives
FROM c
"""

CHAMPION_CHALLENGER_RULES_SQL = _rule_sql() + """
, z AS (SELECT CAST(count(*) FILTER (WHERE l = 0) AS DOUBLE) / count(*) AS share0 FROM r),
zf AS (SELECT CASE WHEN share0 > 0 THEN share0 * (2 * share0 / (share0 + 1)) ELSE 0.0 END AS champion_f1 FROM z),
cf AS (SELECT sum(actual / total * fm) AS challenger_f1 FROM f)
SELECT CAST(champion_f1 AS DOUBLE) AS champion_f1, CAST(challenger_f1 AS DOUBLE) AS challenger_f1,
       CAST(challenger_f1 - champion_f1 AS DOUBLE) AS changed_accuracy,
       round(challenger_f1 - champion_f1, 12) >= 0.2 AS model_accepted
FROM zf, cf
"""
