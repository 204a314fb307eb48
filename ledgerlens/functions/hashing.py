"""Seeded, partition-independent randomness.

Spark's ``rand``/``sample`` depend on how rows are partitioned, so a rerun on a
different cluster draws differently. Hashing ``"<seed>:<key>"`` with MD5 gives a
uniform number in [0, 1) that depends only on the seed and the key, and that
DuckDB can reproduce for tests:

* Spark:  ``CAST(conv(substr(md5(s), 1, 8), 16, 10) AS BIGINT) / 4294967296``
* DuckDB: ``CAST('0x' || substr(md5(s), 1, 8) AS BIGINT) / 4294967296``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import _col


def key_uniform(seed: int | str, *keys: str | Column) -> Column:
    """Uniform double in [0, 1) from the seed and the key columns."""
    parts = [F.lit(str(seed))]
    for k in keys:
        parts.append(F.coalesce(_col(k).cast("string"), F.lit("\u0000")))
    s = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def row_digest(seed: int | str, columns: list[str]) -> Column:
    """MD5 of the seed and every value of the row, for an order without chance ties."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.to_json(F.struct(*[F.col(c) for c in columns]))))
