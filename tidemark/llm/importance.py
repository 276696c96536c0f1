"""Draws documents that resemble a target set: importance resampling over hashed runs of words.

The features of a text are all runs of one to three of its words, hashed into buckets. A bucket gains weight if it is
more frequent in the target texts than in the corpus. A document's weight is the sum over its features; with random
noise of the Gumbel distribution added, taking the highest scores draws without replacement in proportion to the
exponential of the weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import row_function, stored

BUCKETS = 10_000
SEPARATORS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # in lower-cased UTF-8; all other bytes belong to words
# From the start of a word: group 2 is the word, group 1 adds the next one, and the match a third, as far as they exist.
RUNS = regex.compile(rb"(?<![^ ])(([^ ]++)(?: [^ ]++)?+)(?: [^ ]++)?+(?![^ ])")


def feature_buckets(text: str | None) -> np.ndarray:
    """Buckets of all runs of one, two and three words, in rising order; a missing text has none."""
    words = SEPARATORS.sub(b" ", (text or "").encode().lower()).strip()
    runs = (run for match in RUNS.finditer(words, overlapped=True) for run in match.group(2, 1, 0))
    codes = np.fromiter(map(crc32, runs), np.uint32).reshape(-1, 3) % BUCKETS
    # The last word starts no run of two, and the last two words none of three.
    whole = [codes[: max(len(codes) - i, 0), i] for i in range(3)]
    return np.sort(np.concatenate(whole).astype(np.uint16))


def _features(text: str | None) -> tuple[int, bytes]:
    buckets = feature_buckets(text)
    return len(buckets), buckets.tobytes()


def hashed_features(text: str) -> Column:
    """Struct of ``n_features`` and their ``buckets``, as 16-bit integers."""
    return row_function(_features, "n_features long, buckets binary")(text)


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How many features each bucket holds over all rows; every task counts its own rows first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch[0]:
                total += np.bincount(np.frombuffer(buckets.as_py(), np.uint16), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    counted = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.collect():  # one row per bucket
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's shares in target and corpus, with one feature added to each bucket."""
    s, t = (int(counts.sum()) + BUCKETS for counts in (corpus, target))
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in pairs], np.int64)


def gumbel_noise(name: Column, seed: int) -> Column:
    """A thousand times a draw from the Gumbel distribution, the same for the same name and seed."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(name.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    return F.floor(F.lit(-1000.0) * F.ln(-F.ln(uniform))).cast("long")


def resample(
    documents: DataFrame, target: DataFrame, name: str = "doc_id", text: str = "text", percent: int = 5, least_words: int = 20, seed: int = 42
) -> DataFrame:
    """(name, n_features, weight, score, rank) of every document; rank is null for those not drawn.

    Drawn are the highest scores, ``percent`` of the documents that have ``least_words`` words, rounded down; of equal
    scores, the smaller name comes first, a missing one before all others. A missing or empty text has no features and
    weight 0. Repeated rows are documents of their own, though rows of one name and text share their noise. An empty
    target is allowed: then rare features gain most.
    """
    hashed = documents.select(F.col(name).alias("name"), hashed_features(text).alias("f"))
    features = stored(hashed.select("name", "f.*"), "word-runs")
    gains = bucket_gains(bucket_counts(features), bucket_counts(target.select(hashed_features(text).alias("f")).select("f.*")))

    @F.arrow_udf("long")
    def weight(rows: pa.Array) -> pa.Array:
        return pa.array([int(gains[np.frombuffer(row.as_py(), np.uint16)].sum()) for row in rows], pa.int64())

    enough = F.col("n_features") >= sum(max(least_words - i, 0) for i in range(3))
    weighed = features.select("name", "n_features", weight("buckets").alias("weight"), enough.alias("enough"))
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("name"), seed)), "document-scores")

    # Sorted over all partitions; a row's rank is its place in its partition, after the rows of those before.
    order = F.desc("enough"), F.desc("score"), F.asc_nulls_first("name")
    in_order = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = stored(in_order, "documents-in-order").withColumn("part", F.shiftright("place", 33))
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.count_if("enough").alias("enough")).orderBy("part").collect()
    before = np.cumsum([0, *(size["n"] for size in sizes)]).tolist()
    drawn = sum(size["enough"] for size in sizes) * percent // 100
    starts = documents.sparkSession.createDataFrame([(s["part"], b) for s, b in zip(sizes, before)], "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(starts, "part", "left").select(
        F.col("name").alias(name), "n_features", "weight", "score", F.when(F.col("enough") & (rank <= drawn), rank).alias("rank")
    )
