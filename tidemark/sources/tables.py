"""Reading named tables and checking them against a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """The files do not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``: one Parquet file or folder per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name``; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def _describe(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, declared: T.StructType) -> DataFrame:
    """``df`` with the declared column order, or :class:`SchemaMismatch` when names or types differ."""
    found = dict(_describe(df.schema))
    wanted = _describe(declared)
    problems = []
    for name, kind in wanted:
        if name not in found:
            problems.append(f"missing column {name} {kind}")
        elif found[name] != kind:
            problems.append(f"column {name} is {found[name]}, declared {kind}")
    extra = sorted(set(found) - {n for n, _ in wanted})
    if extra:
        problems.append("undeclared columns " + ", ".join(extra))
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select([f.name for f in declared.fields])


def read_declared(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read Parquet files at ``path`` and verify them against ``declared`` before any row is used.

    The file footers are compared, not cast: a file whose column changed type
    is rejected instead of silently converted.
    """
    return check_schema(spark.read.parquet(path), declared)
