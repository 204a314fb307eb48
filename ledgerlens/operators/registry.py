"""Model versions: which published model a scorer must use.

Models are published as ``<root>/<epoch seconds>/<model name>``; a version is
usable when its folder name is all ASCII digits and its save is complete. The
listing of version folders is small and grows only with the number of trainings,
never with the data, so the driver reads it.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_versions(releases: DataFrame) -> DataFrame:
    """Complete (null counts as not complete), all-digit version folders, with the
    version number."""
    return (releases
            .filter(F.coalesce(F.col("version_dir").rlike("^[0-9]+$"), F.lit(False))
                    & F.coalesce(F.col("complete"), F.lit(False)))
            .withColumn("version", F.col("version_dir").try_cast("bigint")))


def latest_model_version(releases: DataFrame) -> DataFrame:
    """The usable version with the largest number, whatever its publish time; empty
    when there is none."""
    return (usable_versions(releases)
            .orderBy(F.desc("version"), "version_dir").limit(1)
            .select("version_dir", "version", "published_at"))


def model_at_arrival(arrivals: DataFrame, releases: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """For each arrival, the usable version with the largest number among those
    published at or before the arrival (nulls when none).

    The releases become a step function of time: sorted by publish time, with a
    running best version. Each arrival finds its step with a binary search
    (``Bucketizer``) and joins the broadcast step table on the step index, so no
    arrival is paired with every version."""
    steps_rows = (usable_versions(releases)
                  .select(F.unix_micros("published_at").alias("t"), "version", "version_dir", "published_at")
                  .collect())
    steps_rows.sort(key=lambda r: (r["t"], r["version"]))
    best = None
    steps = []  # (start time, best version row so far)
    for r in steps_rows:
        if best is None or r["version"] > best["version"]:
            best = r
        if steps and steps[-1][0] == r["t"]:
            steps[-1] = (r["t"], best)
        else:
            steps.append((r["t"], best))
    if not steps:
        return arrivals.withColumns({"version_dir": F.lit(None).cast("string"),
                                     "published_at": F.lit(None).cast("timestamp")})
    spark = arrivals.sparkSession
    table = spark.createDataFrame(
        [(float(i + 1), b["version_dir"], b["published_at"]) for i, (_, b) in enumerate(steps)],
        "__step double, version_dir string, published_at timestamp")
    splits = [float("-inf")] + [float(t) for t, _ in steps] + [float("inf")]
    keyed = arrivals.withColumn("__t", F.unix_micros(F.col(time_col)).cast("double"))
    stepped = Bucketizer(splits=splits, inputCol="__t", outputCol="__step",
                         handleInvalid="keep").transform(keyed)
    return (stepped.join(F.broadcast(table), "__step", "left")
            .drop("__t", "__step"))
