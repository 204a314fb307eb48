"""ledgerlens: payment analytics and laundering detection on Apache Spark.

The package is a set of DataFrame -> DataFrame functions and Spark ML pipeline
builders over a payments table:

* ``functions``  column expressions (white-space stripping, strict calendar
  parsing, JSON codecs, seeded key hashing);
* ``sources``    readers and writers (Parquet tables, CSV lines, JDBC, stores);
* ``operators``  reusable relational steps (cohorts, behaviour reports,
  distributions, data quality, sampling, features, metrics, models);
* ``plans``      named jobs over a folder of tables, each a function of
  ``(spark, tables_dir)`` returning a DataFrame;
* ``streaming``  Structured Streaming jobs for file arrival, the message feed
  and continuous scoring.

The caller owns the SparkSession; nothing here stops it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
