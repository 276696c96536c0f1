"""State tables on plain Parquet, partitioned by the period they are valid as of.

Each partition holds a complete state as of its period, so a job for period
*t* reads partition *t - 1* (partition pruning reads nothing else) and
replaces partition *t* with a dynamic partition overwrite. Re-running *t*
rewrites the same partition from the same input, so it changes nothing.

Spark publishes the partitions of one write one after another, so a run that
is stopped can leave some periods and not others. Each table therefore has a
log of completed periods, written after the data. A period counts only if it
is in the log, and a catch-up starts at the first one that is not.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.operators.quality import key_violations


class MissingState(RuntimeError):
    """The previous period is not stored; the job refuses to start from nothing silently."""


class KeyViolation(RuntimeError):
    """A result about to be published has duplicate or null keys."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    Staging tables go under it, so every executor must reach it. Only where driver and executors are
    one process may the setting be missing; the session then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; state and staging tables live under it")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's staging output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling job has written itself in this run; nothing happens if it is gone."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def staged(df: DataFrame, name: str, keys: Sequence[str] = ()) -> Iterator[DataFrame]:
    """``df`` written to a new folder and read back, for a table that is published once all of it is there.

    With ``keys``, raises :class:`KeyViolation` if a key is held twice or has a null part. The folder is removed
    in the end, so what is read from it has to be used up by then.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, f"staging-{name}")
    df.write.parquet(folder)
    try:
        rows = spark.read.schema(df.schema).parquet(folder)
        if keys and not key_violations(rows.select(*keys), keys).isEmpty():
            raise KeyViolation(f"{name}: duplicate or null keys {list(keys)}; nothing was published")
        yield rows
    finally:
        remove_folder(spark, folder)


def write_partitions(df: DataFrame, path: str, partition_by: Iterable[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_table(df: DataFrame, path: str, name: str, keys: Sequence[str]) -> DataFrame:
    """Replace the whole unpartitioned table at ``path`` by ``df``; returns what is stored then.

    ``df`` is first staged and its ``keys`` are checked, so a failing job leaves the old table as it was.
    """
    with staged(df, name, keys) as rows:
        rows.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing is stored there; other read errors are raised."""
    try:
        return spark.read.option("basePath", path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _next(period):
    return period + (dt.timedelta(days=1) if isinstance(period, dt.date) else 1)


class PeriodTable:
    """A state table with one partition per period (a year or a day), and its log of completed periods."""

    def __init__(self, spark: SparkSession, path: str, period: str, columns: list[str]):
        self.spark = spark
        self.path = path
        self.log = f"{path.rstrip('/')}_completed"
        self.period = period
        self.columns = columns

    def _scan(self) -> DataFrame:
        df = read_stored(self.spark, self.path)
        if df is None:
            raise MissingState(f"no table at {self.path}")
        return df

    def periods(self) -> list:
        """Completed periods, ascending: a small list, one value per partition."""
        log, table = read_stored(self.spark, self.log), read_stored(self.spark, self.path)
        if log is None or table is None:
            return []
        # A logged period whose partition is gone was being replaced when a later run stopped.
        stored = table.select(F.col(self.period).alias("period")).distinct()
        return sorted(r[0] for r in stored.join(log, "period", "left_semi").collect())

    def has(self, period) -> bool:
        """Whether ``period`` is completed; partition pruning limits the check to that partition."""
        log = read_stored(self.spark, self.log)
        if log is None or log.filter(F.col("period") == F.lit(period)).isEmpty():
            return False
        return not self._scan().filter(F.col(self.period) == F.lit(period)).select(self.period).isEmpty()

    def missing(self, through) -> list:
        """Periods up to ``through`` that are not completed though an earlier one is, ascending."""
        done = self.periods()
        if not done:
            raise MissingState(f"{self.path} holds no completed {self.period} to continue from")
        known, period, found = set(done), done[0], []
        while (period := _next(period)) <= through:
            if period not in known:
                found.append(period)
        return found

    def read(self, first, last=None) -> DataFrame:
        """Rows of the periods from ``first`` to ``last`` (just ``first`` by default)."""
        last = first if last is None else last
        return self._scan().filter(F.col(self.period).between(F.lit(first), F.lit(last))).select(*self.columns)

    def read_all(self, periods: list) -> DataFrame:
        """Rows of the given periods."""
        return self._scan().filter(F.col(self.period).isin(periods)).select(*self.columns)

    def read_upto(self, last) -> DataFrame:
        """Rows of every stored period up to and including ``last``."""
        return self._scan().filter(F.col(self.period) <= F.lit(last)).select(*self.columns)

    def previous(self, period, before, bootstrap: bool, empty: DataFrame) -> DataFrame:
        """State of ``before``; ``empty`` if ``bootstrap`` and it is missing, else :class:`MissingState`."""
        if self.has(before):
            return self.read(before)
        if bootstrap:
            return empty
        raise MissingState(f"{self.path} has no {self.period}={before} to advance to {period}; pass bootstrap=True to start empty")

    def write(self, df: DataFrame, periods: list) -> None:
        """Replace the partitions of ``periods`` with the rows of ``df``, then log them as completed."""
        df = df.select(*self.columns)
        write_partitions(df, self.path, [self.period])
        kind = df.schema[self.period].dataType.simpleString()
        done = self.spark.createDataFrame([(p,) for p in periods], f"period {kind}")
        done.coalesce(1).write.mode("append").parquet(self.log)
