"""Source and sink jobs: typed load, integrity check, export and snapshots.

Jobs that write (export, snapshot) write under a new folder inside the
session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskflow.operators.integrity import constraint_violations as _violations
from deskflow.session import scratch_root
from deskflow.sources import export, loader, snapshot
from deskflow.tables import read_tables

DEFAULT_STAMP = "2026-12-31_23-00-00"


def load_helpdesk_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the typed tables and the quarantine to ``out``; returns the counts."""
    loaded = loader.load_helpdesk_tables(spark, root)
    loader.write_loaded(loaded, out or scratch_root(spark, "loaded"))
    return loaded.counts


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return _violations(read_tables(spark, root))


def export_tickets_csv(spark: SparkSession, root: str) -> DataFrame:
    return export.export_tickets_csv(read_tables(spark, root), scratch_root(spark, "ticket-export"))


def snapshot_tables(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.snapshot_tables(read_tables(spark, root), scratch_root(spark, "snapshots"), DEFAULT_STAMP)
