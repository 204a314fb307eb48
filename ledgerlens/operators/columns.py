"""Column-level steps: selection, dropping, numeric selection and type coercion.

Each is one projection, so chains of them collapse into a single ``Project`` in
the optimised plan. Casts are checked (``try_cast``): a value that does not
convert becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(c: str) -> str:
    return f"`{c}`"


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*[F.col(_q(c)) for c in columns])


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop the named columns; names that are absent are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def drop_working_columns(df: DataFrame, model: PipelineModel, keep: tuple[str, ...] = ("prediction",)) -> DataFrame:
    """Drop the columns that the stages of ``model`` wrote, except those in ``keep``."""
    written = []
    for stage in model.stages:
        for p in stage.params:
            if p.name in ("outputCol", "outputCols", "predictionCol", "rawPredictionCol", "probabilityCol") and stage.isDefined(p):
                value = stage.getOrDefault(p)
                written += [value] if isinstance(value, str) else value
    return df.drop(*[c for c in written if c not in keep])


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep the numeric columns."""
    return df.select(*[F.col(_q(f.name)) for f in df.schema.fields if isinstance(f.dataType, T.NumericType)])


def cast_to_double(df: DataFrame, inputs: list[str], outputs: list[str] | None = None) -> DataFrame:
    """Add (or replace) a double copy of each input column."""
    outputs = outputs or inputs
    return df.withColumns({o: F.col(_q(i)).try_cast("double") for i, o in zip(inputs, outputs)})


def coerce_types(df: DataFrame, types: dict[str, str | T.DataType]) -> DataFrame:
    """Cast columns by a name-to-type map in one projection; others unchanged."""
    return df.select(*[
        (F.col(_q(c)).try_cast(types[c]).alias(c) if c in types else F.col(_q(c))) for c in df.columns
    ])


def flatten_struct(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested struct fields become top-level ``parent<sep>child`` columns; arrays
    and maps stay whole. The schema is walked once and the result is one select."""
    cols = []

    def walk(prefix_names: list[str], dtype: T.StructType):
        for f in dtype.fields:
            path = prefix_names + [f.name]
            if isinstance(f.dataType, T.StructType):
                walk(path, f.dataType)
            else:
                cols.append(F.col(".".join(_q(p) for p in path)).alias(sep.join(path)))

    walk([], df.schema)
    return df.select(*cols)
