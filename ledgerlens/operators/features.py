"""Feature engineering for the laundering models.

The model input is a 14-slot vector: hour, minute, second, year, month, day,
sender, receiver and amount as doubles, then frequency codes of the five
categorical columns (payment and received currency, receiving and sending
location, payment type). ``Laundering_type`` describes the outcome, so it is
left out unless explicitly asked for.

``feature_pipeline`` builds a Spark ML ``Pipeline`` whose first stage is a
``SQLTransformer`` that parses and cleans raw payment columns; a fitted pipeline
therefore maps raw rows straight to vectors and can be saved with the model and
applied unchanged when scoring. Fitting the indexers is one multi-column
``StringIndexer`` (one pass for all five columns); for training, ``fit_stages`` takes the
scaling statistics from one plain aggregation of the parsed rows.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    MinMaxScaler,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import DATE_SHAPE, TIME_SHAPE, parse_date, parse_time
from ledgerlens.functions.text import WHITE_SPACE, clean_text
from ledgerlens.operators.sampling import COPIES, repeat_rows
from ledgerlens.schema import CATEGORICAL_COLUMNS, NUMERIC_SLOTS

_WS_SQL = "'" + "".join(f"\\u{ord(c):04x}" for c in WHITE_SPACE) + "'"


def _strip_sql(c: str) -> str:
    # Most texts begin and end with a visible ASCII character and need no trimming.
    plain = " AND ".join(f"ascii({end}) BETWEEN 33 AND 126" for end in (c, f"right({c}, 1)"))
    return f"CASE WHEN {plain} THEN {c} ELSE btrim({c}, {_WS_SQL}) END"


_TEXTS = ["Date", "Time", *CATEGORICAL_COLUMNS, "Laundering_type"]

# Derives the numeric slots and stripped categorical texts from raw payment
# columns; the same rules as ledgerlens.functions.calendar and .text. Every text is
# stripped and every date parsed in a query of its own, so that this happens once.
PREPARE_SQL = f"""
SELECT *,
  CAST(substring(__t, 1, 2) AS DOUBLE) AS f_hour,
  CAST(substring(__t, 4, 2) AS DOUBLE) AS f_minute,
  CAST(substring(__t, 7, 2) AS DOUBLE) AS f_second,
  CAST(year(__d) AS DOUBLE) AS f_year,
  CAST(month(__d) AS DOUBLE) AS f_month,
  CAST(dayofmonth(__d) AS DOUBLE) AS f_day,
  CAST(Sender_account AS DOUBLE) AS f_Sender_account,
  CAST(Receiver_account AS DOUBLE) AS f_Receiver_account,
  CAST(Amount AS DOUBLE) AS f_Amount,
  {", ".join(f"CASE WHEN s_{c} <> '' THEN s_{c} END AS c_{c}" for c in _TEXTS[2:])}
FROM (
  SELECT *, try_cast(CASE WHEN s_Date RLIKE '{DATE_SHAPE}' THEN s_Date END AS DATE) AS __d,
    CASE WHEN s_Time RLIKE '{TIME_SHAPE}' THEN s_Time END AS __t
  FROM (SELECT *, {", ".join(f"{_strip_sql(c)} AS s_{c}" for c in _TEXTS)} FROM __THIS__))
"""

SLOT_COLUMNS = [f"f_{s}" for s in NUMERIC_SLOTS]


# Valid raw inputs for rows that can't be scored; their result is blanked afterwards.
STAND_INS = {"Date": "2000-01-01", "Time": "00:00:00", "Sender_account": 0, "Receiver_account": 0, "Amount": 0}


def category_inputs(include_typology: bool = False) -> list[str]:
    """Columns with the stripped categories that the indexer reads."""
    return [f"c_{c}" for c in CATEGORICAL_COLUMNS + (["Laundering_type"] if include_typology else [])]


def usable(require_accounts: bool = True) -> Column:
    """Rows whose features can be built: label and amount present (and both
    accounts, unless not required), strictly valid Date and Time."""
    cond = (F.col("Is_laundering").isNotNull() & F.col("Amount").isNotNull()
            & parse_date("Date").isNotNull() & parse_time("Time").isNotNull())
    if require_accounts:
        cond = cond & F.col("Sender_account").isNotNull() & F.col("Receiver_account").isNotNull()
    return cond


def features_buildable() -> Column:
    """Like ``usable`` but without the label: what scoring needs."""
    return (F.col("Amount").isNotNull() & F.col("Sender_account").isNotNull()
            & F.col("Receiver_account").isNotNull()
            & parse_date("Date").isNotNull() & parse_time("Time").isNotNull())


def feature_pipeline(scaler: str | None = "standard", include_typology: bool = False,
                     output: str = "features") -> Pipeline:
    """Raw payments -> ``output`` vector. ``scaler`` is 'standard' (z-score with
    sample deviation), 'minmax' (to [0, 1]) or None."""
    cats = CATEGORICAL_COLUMNS + (["Laundering_type"] if include_typology else [])
    stages = [
        SQLTransformer(statement=PREPARE_SQL),
        StringIndexer(inputCols=[f"c_{c}" for c in cats], outputCols=[f"i_{c}" for c in cats],
                      handleInvalid="keep", stringOrderType="frequencyDesc"),
        VectorAssembler(inputCols=SLOT_COLUMNS + [f"i_{c}" for c in cats],
                        outputCol="__raw_features" if scaler else output),
    ]
    if scaler == "standard":
        stages.append(StandardScaler(inputCol="__raw_features", outputCol=output,
                                     withMean=True, withStd=True))
    elif scaler == "minmax":
        stages.append(MinMaxScaler(inputCol="__raw_features", outputCol=output))
    return Pipeline(stages=stages)


def fit_stages(drawn: DataFrame, scaler: str = "standard", include_typology: bool = False) -> PipelineModel:
    """The stages of ``feature_pipeline`` after the parsing, fitted on parsed rows that count as
    often as their column ``copies`` says. Up to rounding they are those that fitting the
    pipeline on the repeated rows gives, but no vectors are made for that."""
    indexer, assembler, scaling = feature_pipeline(scaler, include_typology).getStages()[1:]
    codes = indexer.fit(repeat_rows(drawn))
    slots = assembler.getInputCols()
    found = repeat_rows(codes.transform(drawn).select(COPIES, *slots)).agg(*[f(c) for f in (F.avg, F.stddev_samp, F.min, F.max) for c in slots]).first()
    if found[0] is None:
        raise ValueError("there are no rows to fit features on")
    mean, deviation, low, high = (found[i:i + len(slots)] for i in range(0, len(found), len(slots)))
    if scaler == "standard":
        low, high = ([m + sign * (d or 0.0) / math.sqrt(2) for m, d in zip(mean, deviation)] for sign in (-1, 1))
    # Two rows with the mean and deviation, or the limits, of all rows give the same scaler.
    ends = drawn.sparkSession.createDataFrame([(Vectors.dense(low),), (Vectors.dense(high),)], [scaling.getInputCol()])
    return PipelineModel([codes, assembler, scaling.fit(ends.coalesce(1))])


def vector_column(c: str = "features") -> Column:
    return vector_to_array(F.col(c))


def frequency_codes(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Frequency-ordered codes of stripped values, per column: 0 for the most
    frequent, ties by value in code-point order. Null and unseen values map to the
    number of distinct values of the column."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), clean_text(c).alias("value")) for c in columns
    ])).alias("kv")).select("kv.*").filter(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    # The window runs over distinct values per column, not over rows.
    order = Window.partitionBy("column_name").orderBy(F.desc("frequency"), "value")
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("int"))


def alphabetical_codes(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Codes by code-point order of the stripped distinct values, per column;
    applying them maps null and unseen values to -1."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), clean_text(c).alias("value")) for c in columns
    ])).alias("kv")).select("kv.*").filter(F.col("value").isNotNull()).distinct()
    order = Window.partitionBy("column_name").orderBy("value")
    return stacked.withColumn("index", (F.row_number().over(order) - 1).cast("int"))


def apply_codes(df: DataFrame, codes: DataFrame, columns: list[str], unseen: int = -1,
                suffix: str = "_code") -> DataFrame:
    """Add ``<column><suffix>`` integer codes from a long-form code table; values
    missing from it (and nulls) get ``unseen``. The code table has one row per
    distinct value; it is broadcast when its size is within the join bound and
    shuffle-joined otherwise."""
    out = df
    for c in columns:
        one = codes.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"__k_{c}"), F.col("index").alias(f"{c}{suffix}"))
        out = (out.withColumn(f"__k_{c}", clean_text(c)).join(one, f"__k_{c}", "left")
               .withColumn(f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.lit(unseen)))
               .drop(f"__k_{c}"))
    return out


def standardize(df: DataFrame, columns: dict[str, Column], population: bool = True) -> DataFrame:
    """z = (v - mean) / deviation per named expression, statistics from one
    aggregation (a single row, read back as constants); 0 when the deviation is
    0 or undefined."""
    sd = F.stddev_pop if population else F.stddev_samp
    stats = df.agg(*[F.avg(e).alias(f"m_{n}") for n, e in columns.items()],
                   *[sd(e).alias(f"s_{n}") for n, e in columns.items()]).first()
    zs = {}
    for n, e in columns.items():
        m, s = stats[f"m_{n}"], stats[f"s_{n}"]
        zs[n] = (e - F.lit(m)) / F.lit(s) if (s is not None and s > 0) else F.lit(0.0)
    return df.withColumns(zs)
