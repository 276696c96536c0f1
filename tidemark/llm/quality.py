"""Quality rules for documents: word and line repetition, and bands of compression ratios.

Text that says the same thing again and again compresses far better than
prose, and encoded or random data compresses far worse. Both are judged by
the zstandard ratio (compressed bytes / bytes) of the whole document and of
its fixed-size chunks. Short texts compress less, so each length has limits
of its own.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import add_fields, row_function

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

CHUNK_BYTES = 4096
MAX_ODD_CHUNKS = 0.25

# Texts of at least so many bytes must have a ratio of at least low and at most high.
# Below 128 bytes the frame's own bytes outweigh the text, so nothing is judged.
BANDS = [(128, 0.33, 1.10), (512, 0.30, 0.95), (2048, 0.27, 0.72), (8192, 0.22, 0.68), (65536, 0.16, 0.66)]

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, odd_chunks double, base_failed boolean, kept boolean"
)


@cache
def compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3)


def ratio(data: bytes) -> float:
    """Compressed size over size; 1 for no data."""
    return len(compressor().compress(data)) / len(data) if data else 1.0


def in_band(size: int, value: float) -> bool:
    """Whether a text of ``size`` bytes may have this ratio."""
    limits = next(((low, high) for least, low, high in reversed(BANDS) if size >= least), None)
    return limits is None or limits[0] <= value <= limits[1]


def repeated_words(words: list) -> int:
    """Words that lie in an 8-word window found twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    # Hashes of the windows find candidates; comparing the windows themselves settles them.
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = sum(hashes[i : n + i] * np.uint64(2 * i + 3) ** np.uint64(9) for i in range(WINDOW))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    number = {word: i for i, word in enumerate(set(words))}
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    windows = np.lib.stride_tricks.sliding_window_view(codes, WINDOW)[at]
    _, group, count = np.unique(windows, axis=0, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = at[count[group.ravel()] > 1]
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def measure(text: str | None) -> tuple:
    """The values of :data:`FIELDS` for one text."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()  # bytes split at ASCII white space only
    n = len(words)
    repeats = repeated_words(words)
    whole = ratio(data)
    chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)] if len(data) > CHUNK_BYTES else []
    odd = sum(len(c) for c in chunks if not in_band(len(c), ratio(c))) / max(len(data), 1)
    failed = n < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n
    return (
        n,
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        repeated_lines(text),
        repeats,
        whole,
        odd,
        failed,
        not failed and in_band(len(data), whole) and odd <= MAX_ODD_CHUNKS,
    )


def judge_quality(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the measures and the verdict of the quality rules for each row.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``ratio`` (whole text), ``odd_chunks`` (share of bytes
    in chunks outside their band), ``base_failed`` and ``kept``. A null text
    counts as empty, and an empty one fails. Repeated rows are judged alike.
    Columns of the same names are replaced; others stay.
    """
    names = [f.split()[0] for f in FIELDS.split(", ")]
    return add_fields(df, row_function(measure, FIELDS)(F.col(text)), names)


def good_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text the quality rules keep."""
    return df.where(row_function(measure, FIELDS)(F.col(text))["kept"])
