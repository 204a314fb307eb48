"""Session settings and the shared work folder.

Jobs that write side outputs (stores, rejected rows, models, stream checkpoints)
put them under one work root. On a cluster that root must be shared storage; it is
taken from ``ledgerlens.work.dir`` or, failing that, ``spark.checkpoint.dir``.
Only a local-mode session without either setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "ledgerlens.work.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

_shipping = threading.Lock()

# Settings the jobs are designed for: adaptive execution re-plans shuffles and
# splits skewed join partitions at run time, and UTC keeps timestamps portable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    b = SparkSession.builder.master(master).appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder. A local session without one gets a
    private folder of its own; a cluster session without one is an error."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder")
    path = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_root(spark: SparkSession) -> str:
    """Shared folder for side outputs of jobs."""
    root = spark.conf.get(WORK_DIR_CONF, None)
    if root:
        return root
    root = os.path.join(checkpoint_dir(spark).rstrip("/"), "ledgerlens-work")
    spark.conf.set(WORK_DIR_CONF, root)
    return root


def run_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the work root; ``unique`` appends a fresh run id."""
    p = os.path.join(work_root(spark), *parts)
    if unique:
        p = os.path.join(p, uuid.uuid4().hex)
    return p


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, for steps that run pandas
    code inside tasks. Spark's ``addPyFile`` distributes a zip of the package to
    every executor once per application; installing the package on the executors
    makes this a no-op (set ``ledgerlens.ship_package`` to false)."""
    import shutil

    sc = spark.sparkContext
    if spark.conf.get("ledgerlens.ship_package", "true") != "true":
        return
    with _shipping:  # jobs may start side by side
        if getattr(sc, "_ledgerlens_shipped", False):
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="ledgerlens-pyfiles-")
        archive = shutil.make_archive(os.path.join(out_dir, "ledgerlens"), "zip",
                                      root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
        sc.addPyFile(archive)
        sc._ledgerlens_shipped = True


def materialize(df):
    """Reliable checkpoint of ``df`` in the shared checkpoint folder, for inputs a
    job reads several times: the rows are computed once, written as parallel
    files, and the lineage is cut (which also bounds recomputation after an
    executor is lost). Only narrow, derived inputs are materialised this way."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
