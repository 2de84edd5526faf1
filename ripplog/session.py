"""Session helpers: a sensibly configured SparkSession and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ripplog") -> SparkSession:
    """Create (or reuse) a session configured the way every job here expects.

    Times are UTC throughout, AQE re-plans shuffles at run time (coalescing small
    partitions and splitting skewed join partitions), checkpointed intermediates
    are removed once nothing refers to them, and the web UI stays off.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All log times are UTC; pin the session zone so dates and hours are UTC too."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh private folder, which is then registered as its
    checkpoint directory.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming checkpoints")
        root = tempfile.mkdtemp(prefix="ripplog-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root, one per job run."""
    path = os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def spread(df, *columns):
    """Shuffle ``df`` by ``columns`` into as many partitions as ``spark.sql.shuffle.partitions`` says.

    Where no number is given, Spark merges the partitions until there are about as many as cores. Each
    task then holds its share of the whole input in memory, and that share grows with the input.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


@contextmanager
def small_splits(spark: SparkSession):
    """Tables that are read inside this context are split into about as many tasks as ``spark.sql.shuffle.partitions`` says.

    Spark makes about as many splits as cores. A log is often stored by topic, so a few of them would hold all
    records of one topic, and costly work on these records would keep only a few cores busy.
    """
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where a result feeds several later steps: the lineage is cut, so later
    steps neither recompute it nor depend on executors that may be lost.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
