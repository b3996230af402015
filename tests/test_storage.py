"""How much room repeated rows take in the files that jobs write."""

import pytest
from pyspark.sql import functions as F

from deskflow.plans.changes import save_changes


def _bytes(folder) -> int:
    return sum(f.stat().st_size for f in folder.rglob("*.parquet") if f.is_file())


@pytest.fixture(scope="module")
def plain(spark, tmp_path_factory):
    """Every one of 1501 users once for each of 600 tickets, in one file."""
    folder = tmp_path_factory.mktemp("plain") / "rows"
    spark.range(0, 600 * 1501, 1, 1).select((F.col("id") % 1501).alias("user_id"), F.floor(F.col("id") / 1501).alias("ticket_id")).write.parquet(str(folder))
    return folder


def test_saved_changes_store_repeated_users_once(spark, plain, tmp_path):
    save_changes(spark, "test", str(tmp_path), new_notifications=spark.read.parquet(str(plain)).coalesce(1))
    assert _bytes(tmp_path) < _bytes(plain) / 2
