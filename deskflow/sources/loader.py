"""Typed load of raw table files with quarantine of unreadable rows.

Each raw file is read with its own columns, every declared column is cast
to its declared type with ``try_cast`` (a value that does not convert
becomes a rejection, never a silent null), missing declared columns are
added as null, and rows with a null in a NOT NULL column are quarantined.
Everything else is kept byte for byte: dangling references, unknown
vocabulary and repeated rows included.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.schema import NOT_NULL, SCHEMAS
from deskflow.tables import TABLE_NAMES, table_path


@dataclass
class LoadResult:
    tables: dict[str, DataFrame]     # typed rows that passed
    rejects: dict[str, DataFrame]    # table, reason, row (as JSON text)
    counts: DataFrame                # table, rows_in, rows_kept, rows_rejected


def _typed(raw: DataFrame, name: str) -> tuple[DataFrame, Column]:
    """Cast to the declared schema; returns the frame and the rejection reason."""
    schema = SCHEMAS[name]
    present = set(raw.columns)
    cols, reasons = [], []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = F.col(f.name)
        if raw.schema[f.name].dataType == f.dataType:
            typed = src
        else:
            typed = src.try_cast(f.dataType)
            reasons.append(F.when(src.isNotNull() & typed.isNull(), F.lit(f"unreadable:{f.name}")))
        cols.append(typed.alias(f.name))
    bad = F.coalesce(*reasons) if reasons else F.lit(None).cast("string")
    out = raw.select(*cols, bad.alias("__bad"),
                     F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("__raw"))
    checks = [F.col("__bad")] + [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL.get(name, ())]
    return out, F.coalesce(*checks)


def load_helpdesk_tables(spark: SparkSession, root: str, fmt: str = "parquet",
                         names: tuple[str, ...] = TABLE_NAMES) -> LoadResult:
    """Read, type and validate every table under ``root``."""
    tables, rejects, counts = {}, {}, []
    for name in names:
        raw = spark.read.format(fmt).options(**_read_options(fmt)).load(table_path(root, name, fmt))
        if fmt != "parquet":
            raw = raw.select(*[F.col(c) for c in raw.columns])
        typed, reason = _typed(raw, name)
        judged = typed.withColumn("__reason", reason)
        tables[name] = judged.filter(F.col("__reason").isNull()).drop("__reason", "__raw", "__bad")
        rejects[name] = judged.filter(F.col("__reason").isNotNull()).select(
            F.lit(name).alias("table"), F.col("__reason").alias("reason"), F.col("__raw").alias("row"))
        counts.append(judged.agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.coalesce(F.sum(F.when(F.col("__reason").isNull(), 1).otherwise(0)), F.lit(0)).cast("bigint").alias("rows_kept"),
        ).select(F.lit(name).alias("table"), "rows_in", "rows_kept",
                 (F.col("rows_in") - F.col("rows_kept")).alias("rows_rejected")))
    return LoadResult(tables, rejects, reduce(DataFrame.unionByName, counts))


def _read_options(fmt: str) -> dict[str, str]:
    if fmt == "csv":
        return {"header": "true", "multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}
    if fmt == "json":
        return {"multiLine": "false"}
    return {}


def write_loaded(result: LoadResult, out_root: str) -> None:
    """Write each typed table and one quarantine table under ``out_root``."""
    for name, df in result.tables.items():
        df.write.mode("errorifexists").parquet(table_path(out_root, name))
    reduce(DataFrame.unionByName, result.rejects.values()).write.mode("errorifexists").parquet(
        table_path(out_root, "_quarantine"))


LOAD_HELPDESK_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS \"table\", CAST(COUNT(*) AS BIGINT) AS rows_in, "
    f"CAST(COUNT(*) FILTER (WHERE {' AND '.join(c + ' IS NOT NULL' for c in NOT_NULL[n])}) AS BIGINT) AS rows_kept, "
    f"CAST(COUNT(*) FILTER (WHERE NOT ({' AND '.join(c + ' IS NOT NULL' for c in NOT_NULL[n])})) AS BIGINT) AS rows_rejected "
    f"FROM {n}"
    for n in TABLE_NAMES
)
