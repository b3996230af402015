"""Session helpers shared by the command line, the tests and the jobs."""

from __future__ import annotations

import os
import sys
import tempfile

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "deskflow", **conf: str) -> SparkSession:
    """Session for local runs and tests; on a cluster use the cluster's own."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**DEFAULTS, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, taking ``spark.checkpoint.dir``.

    A folder of our own is made only in local runs whose session names none.
    On a cluster every machine would have a different one, so there the
    setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        configured = tempfile.mkdtemp(prefix="deskflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_root(spark: SparkSession, name: str) -> str:
    """A folder under the checkpoint folder for job outputs written mid-plan."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{os.getpid()}-{next(_COUNTER)}"


def written_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.  Unlike a checkpoint,
    the copy has its real size in the next plan, not an estimate that grows
    with every join, so loops of joins use this."""
    path = scratch_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _counter():
    n = 0
    while True:
        n += 1
        yield n


_COUNTER = _counter()


def run_on_executors(module_name: str) -> None:
    """Pickle ``module_name``'s functions by value when shipping them to
    Python workers, so executors need no installed copy of this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
