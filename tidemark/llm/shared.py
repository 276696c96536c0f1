"""Helpers that the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

AT_ONCE = 500  # rows whose results are held as Python objects, which take many times the room of Arrow's


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which the driver and all executors reach."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor reaches")
    return root.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later uses read the files: nothing is computed twice, and a lost executor
    takes nothing with it.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_fields(df: DataFrame, struct: Column, fields: Iterable[str]) -> DataFrame:
    """``df`` with the named fields of ``struct`` as columns.

    They replace columns of the same name, whatever its case.
    """
    fields = list(fields)
    new = {f.lower() for f in fields}
    held = free_name(df, "fields")
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in new]
    return df.withColumn(held, struct).select(*kept, *[F.col(held)[f].alias(f) for f in fields])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def whole_groups(batches: Iterable[pa.RecordBatch], keys: int, least: int = 5000) -> Iterator[pa.Table]:
    """Tables of about ``least`` rows that hold each group whole.

    The rows come sorted by their first ``keys`` columns, which name the group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch[i].to_numpy() for i in range(keys)]
        new = np.zeros(len(batch), bool)
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
        new[0] = bool(held) and any(held[-1][i][-1].as_py() != c[0] for i, c in enumerate(columns))
        at, rows = 0, sum(map(len, held))
        for start in np.flatnonzero(new).tolist():
            if rows + start - at >= least:
                yield pa.Table.from_batches([*held, batch[at:start]])
                held, at, rows = [], start, 0
        held.append(batch[at:])
    if held:
        yield pa.Table.from_batches(held)


def value_function(function: Callable, kind: str):
    """An Arrow UDF that calls ``function`` on each value and returns a value of the type ``kind``."""
    arrow = to_arrow_type(DataType.fromDDL(kind))

    @F.arrow_udf(kind)
    def apply(column: pa.Array) -> pa.Array:
        return pa.array((function(value.as_py()) for value in column), arrow)

    return apply


def row_function(function: Callable[..., tuple], schema: str):
    """An Arrow UDF that calls ``function`` on each row's values; it returns a tuple in the schema's order."""
    kind = to_arrow_type(StructType.fromDDL(schema))

    def converted(columns: list[pa.Array]) -> pa.Array:
        rows = [function(*(value.as_py() for value in values)) for values in zip(*columns, strict=True)]
        parts = list(zip(*rows, strict=True)) if rows else [()] * kind.num_fields
        arrays = [pa.array(part, field.type) for part, field in zip(parts, kind, strict=True)]
        return pa.StructArray.from_arrays(arrays, fields=list(kind))

    @F.arrow_udf(schema)
    def apply(*columns: pa.Array) -> pa.Array:
        starts = range(0, max(1, len(columns[0])), AT_ONCE)
        return pa.concat_arrays([converted([c.slice(at, AT_ONCE) for c in columns]) for at in starts])

    # Else the planner would copy this into filters on its fields and run it again for each.
    return apply.asNondeterministic()
