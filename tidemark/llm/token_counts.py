"""Token counts by byte-pair merging, without making the tokens.

The symbols of a word form a linked list, and a heap holds the adjacent pairs
that can merge. Taking the pair of the lowest rank again and again,
each merge makes the word one token shorter: the count is that of the symbols less the merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import add_fields
from .vocabulary import Chunks, Kept, Vocabulary


class Counter:
    """Counts tokens under one vocabulary."""

    def __init__(self, path: str):
        self.words = Vocabulary(path)
        self.rank = {pair: rank for pair, (rank, _) in self.words.merges.items()}
        self.merge = {rank: (*pair, new) for pair, (rank, new) in self.words.merges.items()}
        self.counts = Kept(self.count_word)
        self.chunks = Chunks(self.words, self.counts.__getitem__, self.total)

    def count_word(self, word: str) -> int:
        rank, merge = self.rank, self.merge
        symbols: list[int | None] = [*self.words.symbols(word)]
        size = len(symbols)
        after, before = [*range(1, size), -1], [*range(-1, size - 1)]
        # A rank and a place in one number, which sorts like the two.
        heap = [rank[pair] * size + at for at, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in rank]
        heapify(heap)
        merged = 0
        while heap:
            order, at = divmod(heappop(heap), size)
            first, second, new = merge[order]
            right = after[at]
            if right < 0 or symbols[at] != first or symbols[right] != second:
                continue  # one of the two has merged with another since
            symbols[at], symbols[right] = new, None
            merged += 1
            following = after[at] = after[right]
            if following >= 0:
                before[following] = at
                if (pair := (new, symbols[following])) in rank:
                    heappush(heap, rank[pair] * size + at)
            left = before[at]
            if left >= 0 and (pair := (symbols[left], new)) in rank:
                heappush(heap, rank[pair] * size + left)
        return size - merged

    def total(self, pieces: list[tuple[str, int | None]]) -> int:
        return sum([self.counts[word] if added is None else 1 for word, added in pieces])

    def count(self, text: str | None) -> int:
        return sum(self.chunks.of(text or ""))

    def forget(self) -> None:
        """Drop what was learnt from texts."""
        self.counts.forget()
        self.chunks.forget()


@cache
def counter(path: str) -> Counter:
    """One counter per Python worker."""
    return Counter(path)


def count_tokens(df: DataFrame, path: str, limit: int, text: str = "text") -> DataFrame:
    """``df`` with ``n_bytes`` of each text, its ``n_tokens``, and whether it is ``over_limit``.

    The tokenizer file at ``path`` must be on every executor. A null text counts as empty.
    Columns with these names are replaced; others stay.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        try:
            for texts in batches:
                yield pa.array([counter(path).count(value.as_py()) for value in texts], pa.int64())
        finally:
            counter(path).forget()  # the worker lives on and may do other work next

    counted = F.struct(
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        count(text).alias("n_tokens"),
    )
    counted = add_fields(df, counted, ["n_bytes", "n_tokens"])
    return add_fields(counted, F.struct((F.col("n_tokens") > limit).alias("over_limit")), ["over_limit"])
