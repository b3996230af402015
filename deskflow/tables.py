"""Reading the helpdesk table set from a folder of table files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.schema import EXTRA_SCHEMAS, SCHEMAS

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
# Notifications repeat the same run of users for every ticket. Long pages hold many such runs, and zstd finds them.
COMPACT = {"compression": "zstd", "parquet.page.row.count.limit": "1000000"}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema.

    The explicit schema keeps types stable and adds any declared column a
    file lacks as null (older ticket exports have no ``resolution_notes``).
    """
    schema = SCHEMAS.get(name) or EXTRA_SCHEMAS[name]
    return spark.read.schema(schema).format(fmt).load(table_path(root, name, fmt))


class Tables(Mapping[str, DataFrame]):
    """Lazily read table set: ``t["tickets"]`` reads the tickets file once.

    Entries can be replaced with ``t.replace(name=df)``, which returns a new
    set; the operators take whichever DataFrames they are handed.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet",
                 frames: dict[str, DataFrame] | None = None):
        self.spark, self.root, self.fmt = spark, root, fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)

    def names(self) -> tuple[str, ...]:
        """The tables this set holds: all declared tables when it reads from a
        folder, otherwise the ones it was given."""
        return TABLE_NAMES if self.root is not None else tuple(self._frames)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, self.fmt, merged)


def one_table(**parts: DataFrame) -> DataFrame:
    """The rows of all ``parts`` in one table: ``record`` names a row's part, and the column of that name holds it."""
    rows = [part.select(F.lit(name).alias("record"), F.struct(*part.columns).alias(name)) for name, part in parts.items()]
    return reduce(lambda whole, more: whole.unionByName(more, allowMissingColumns=True), rows)


def read_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> Tables:
    return Tables(spark, root, fmt)
