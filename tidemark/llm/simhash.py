"""SimHash near-duplicates: fingerprints of word shingles, linked by a binary trie self-join.

Two fingerprints that differ in at most ``MAX_BITS`` bits agree on at least
*r* of ``MAX_BITS + r`` blocks of bits. So for each choice of *r* blocks, the
fingerprints that agree on them form a group, and a binary trie per group finds its
links. *r* follows from the number of fingerprints, so that groups stay small
however many documents there are. Copies with one fingerprint are merged
before all this and take part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .shared import free_name, stored, value_function, whole_groups

SHINGLE_WORDS = 4
SEED = 42
BITS = 64
MAX_BITS = 4
GROUP_BITS = 6  # random fingerprints share a group with 2 ** 6 others on average at most
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    ASCII capitals count as small letters, and only ASCII white space parts
    words. Every shingle votes once for each time it occurs; a bit is set if
    over half the shingle hashes set it. A text shorter than a shingle is one
    shingle. No words give zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    last = ends[min(SHINGLE_WORDS, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], np.uint64)
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def block_masks(count: int, max_bits: int = MAX_BITS) -> list[int]:
    """One mask per choice of blocks; close fingerprints agree under at least one of them."""
    equal = 1
    while equal * BITS / (max_bits + equal) < log2(max(count, 2)) - GROUP_BITS and equal < 4:
        equal += 1
    edges = [BITS * i // (max_bits + equal) for i in range(max_bits + equal + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, equal)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


class TrieJoin:
    """Links between the fingerprints of each group, found on binary tries.

    A group's sorted fingerprints are the leaves of its trie, and a node is a
    range of them. The join starts with each root paired with itself and
    goes down both nodes of a pair together, one bit at a time. A pair is
    dropped once its sides differ in too many bits, or once all its leaves are
    known to be connected. ``root`` then holds the first leaf that each leaf
    is connected to.
    """

    def __init__(self, values: np.ndarray, starts: np.ndarray, max_bits: int = MAX_BITS):
        self.values, self.max_bits = values, max_bits
        self.root = np.arange(len(values))
        self.ones: dict[int, np.ndarray] = {}
        ends = np.append(starts[1:], len(values))
        several = ends - starts > 1
        a, b = starts[several], ends[several]
        stack = [(0, np.stack([a, b, a, b, np.zeros_like(a)]))]
        self.runs = self.count_runs()
        while stack:
            depth, pairs = stack.pop()
            if pairs.shape[1] > PAIRS_AT_ONCE:
                half = pairs.shape[1] // 2
                stack += [(depth, pairs[:, half:]), (depth, pairs[:, :half])]
                continue
            pairs = self.without_leaves(self.without_connected(pairs))
            if pairs.shape[1]:
                stack.append((depth + 1, self.children(pairs, depth)))

    def count_runs(self) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(self.root[1:] != self.root[:-1])))

    def without_connected(self, pairs: np.ndarray) -> np.ndarray:
        a, b, c, d, _ = pairs
        same = (self.runs[a] == self.runs[b - 1]) & (self.runs[c] == self.runs[d - 1])
        return pairs[:, ~(same & (self.root[a] == self.root[c]))]

    def without_leaves(self, pairs: np.ndarray) -> np.ndarray:
        """Compare and remove the pairs of two single leaves."""
        a, b, c, d, _ = pairs
        leaves = (b - a == 1) & (d - c == 1)
        if leaves.any():
            i, j = a[leaves], c[leaves]
            near = np.bitwise_count(self.values[i] ^ self.values[j]) <= self.max_bits
            self.connect(i[near], j[near])
        return pairs[:, ~leaves]

    def connect(self, i: np.ndarray, j: np.ndarray) -> None:
        root = self.root
        while (apart := root[i] != root[j]).any():
            i, j = i[apart], j[apart]
            np.minimum.at(root, np.maximum(root[i], root[j]), np.minimum(root[i], root[j]))
            while ((up := root[root]) != root).any():
                root[:] = up
        self.runs = self.count_runs()

    def children(self, pairs: np.ndarray, depth: int) -> np.ndarray:
        if depth not in self.ones:
            bit = (self.values >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            self.ones[depth] = np.concatenate(([0], np.cumsum(bit.astype(np.int32))))
        ones = self.ones[depth]
        a, b, c, d, differ = pairs
        e, f = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])  # leaves from here on have the bit
        own = a == c  # a node with itself: its two children meet once only
        parts = [(a, e, c, f, differ), (e, b, f, d, differ), (a, e, f, d, differ + 1)]
        new = np.concatenate([np.stack(p) for p in parts] + [np.stack((e, b, c, f, differ + 1))[:, ~own]], axis=1)
        a, b, c, d, differ = new
        return new[:, (a < b) & (c < d) & (differ <= self.max_bits)]


def link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of rows (choice, shared, fingerprint, id) that come sorted by the first three.

    Gives (a, b), a different from b, so that the members of a group which are connected in it stay so.
    """

    for table in whole_groups(batches, 2):
        choice, shared, values, ids = (c.to_numpy() for c in table.columns)
        new = (choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1])
        starts = np.concatenate(([0], np.flatnonzero(new) + 1))
        root = TrieJoin(values.view(np.uint64) ^ np.uint64(1 << (BITS - 1)), starts).root
        moved = root != np.arange(len(root))
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])


def near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (``id``, ``fingerprint``, ``component_id``) for each row of ``df``.

    ``fingerprint`` is the SimHash as a signed integer. Documents whose
    fingerprints differ in at most :data:`MAX_BITS` bits are linked, and
    ``component_id`` is the smallest id reachable over links, the row's own
    included. A null text counts as empty; all empty texts have
    fingerprint zero and are linked. Repeated rows are returned each. A null id
    names nothing: such rows take part, and get the smallest other id, or null
    if there is none.
    """
    marked = df.select(F.col(id).cast("long").alias("id"), value_function(fingerprint, "long")(text).alias("value"))
    marked = stored(marked, "fingerprints")
    firsts = stored(marked.groupBy("value").agg(F.min("id").alias("id")), "distinct-fingerprints")
    masks = F.array(*map(F.lit, block_masks(firsts.count())))
    groups = (
        firsts.where("id is not null")
        .select("id", "value", F.posexplode(masks).alias("choice", "mask"))
        .select("choice", F.col("value").bitwiseAND(F.col("mask")).alias("shared"), "value", "id")
        .repartition("choice", "shared")
        .sortWithinPartitions("choice", "shared", "value")
    )
    components = connected_components(groups.mapInArrow(link_groups, "a long, b long"))
    named = firsts.join(components, "id", "left").select("value", F.coalesce("component", "id").alias("component"))
    return marked.join(named, "value").select(
        F.col("id").alias(id), F.col("value").alias("fingerprint"), F.col("component").alias("component_id")
    )


def without_near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one row of each group of near-duplicates: that with the smallest id.

    A row without an id is known by its text, and comes before those with one. Of repeated rows one stays.
    """
    key = free_name(df, "key")
    own = F.when(F.col(id).isNull(), -F.abs(F.shiftright(F.xxhash64(text), 1)) - 1).otherwise(F.col(id).cast("long"))
    keyed = df.withColumn(key, own)
    found = near_duplicates(keyed, key, text)
    firsts = found.where(F.col(key) == F.col("component_id")).select(key).distinct()
    return keyed.join(firsts, key, "left_semi").dropDuplicates([key]).drop(key)
