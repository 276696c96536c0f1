"""Removal of long passages that occur more than once in a collection of texts.

A byte goes if a string of :data:`LENGTH` bytes around it also starts
elsewhere, in any text. Each such string contains one anchor: the piece of
:data:`PIECE` bytes with the smallest hash in it. Equal strings have equal anchors in equal
places, so only texts that share an anchor need to be compared, and only
around it. For each anchor the suffixes to its right and, read backwards,
to its left are sorted; neighbours in those orders show how far a match reaches.
An anchor that occurs too often for one task has the strings around it hashed and counted instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import row_function, stored, value_function, whole_groups
from .suffixes import BASES, Suffixes

LENGTH = 400
PIECE = 100
BLOCK = 1 << 18
HOT = 5000  # different surroundings of an anchor, beyond which they are not sorted in one task

ANCHORS = (
    "piece array<long>, place array<int>, begin array<int>, end array<int>, around array<long>, "
    "run_begin array<int>, run_end array<int>"
)


def block_anchors(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all strings of LENGTH bytes in a block."""
    span = LENGTH - PIECE + 1
    pieces = Suffixes(block).piece(np.arange(len(block) - PIECE + 1), PIECE)
    mixed = (pieces ^ (pieces >> np.uint64(32))) * np.uint64(BASES[1])
    # The low bits hold the place: the leftmost of equal hashes counts.
    ranks = (mixed & np.uint64(-BLOCK % (1 << 64))) | np.arange(len(mixed), dtype=np.uint64)
    rows = np.full(-(-len(ranks) // span) * span, np.uint64(2**64 - 1))
    rows[: len(ranks)] = ranks
    rows = rows.reshape(-1, span)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(back[: len(ranks) - span + 1], ahead[span - 1 : len(ranks)])
    place = (least[np.concatenate(([True], least[1:] != least[:-1]))] & np.uint64(BLOCK - 1)).astype(np.int64)
    return place, mixed[place]


def anchors(text: str | None) -> tuple:
    """The anchors of a text, and stretches of it that repeat themselves, as :data:`ANCHORS` names them.

    Strings with an anchor lie between its ``begin`` and ``end``, and ``around`` is a hash
    of all that is there. Where a piece repeats at a steady distance, as in
    a text of one word, every repeat would be an anchor. Of these the first
    two and those near the end say all there is to say to other texts; the whole
    stretch is returned in ``run_begin`` and ``run_end``.
    """
    data = (text or "").encode("utf-8", "replace")
    array = np.frombuffer(data, np.uint8)
    starts = range(0, max(1, len(data) - LENGTH + 1), BLOCK - LENGTH + 1)
    found = [block_anchors(array[i : i + BLOCK]) for i in starts if len(data) - i >= LENGTH]
    if not found:
        return ([],) * 7
    place, first = np.unique(np.concatenate([f[0] + i for f, i in zip(found, starts, strict=False)]), return_index=True)
    piece = np.concatenate([f[1] for f in found])[first]

    gap = np.diff(place)
    steady = (piece[1:] == piece[:-1]) & (gap <= PIECE)
    steady[1:] &= ~steady[:-1] | (gap[1:] == gap[:-1])
    head = np.concatenate(([0], np.flatnonzero(~steady) + 1))
    run = np.concatenate(([0], np.cumsum(~steady)))
    run_end = place[np.append(head[1:], len(place)) - 1] + PIECE
    inner = (np.arange(len(place)) - head[run] >= 2) & (place + LENGTH <= run_end[run])
    runs = np.unique(run[inner])
    place, piece, run_begin = place[~inner], piece[~inner], place[head[runs]]
    begin = np.maximum(place + PIECE - LENGTH, 0).tolist()
    end = np.minimum(place + LENGTH, len(data)).tolist()
    around = [int.from_bytes(xxhash.xxh3_64_digest(data[b:e]), "big", signed=True) for b, e in zip(begin, end, strict=True)]
    return piece.view(np.int64).tolist(), place.tolist(), begin, end, around, run_begin.tolist(), run_end[runs].tolist()


def flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The joined bytes of a binary column, and the start and size of each value."""
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    size = np.fromiter((len(v.as_buffer()) if v.is_valid else 0 for v in column), np.int64, len(column))
    return data, np.cumsum(size) - size, size


class Matches:
    """How far the matches around one anchor reach, for each of its occurrences.

    ``left`` and ``right`` are the most bytes before and from the anchor on that lie in
    a string of LENGTH bytes which occurs elsewhere; -1 without such a string.
    """

    def __init__(self, group: np.ndarray, before: pa.ChunkedArray, after: pa.ChunkedArray, base: int):
        data, start, size = flat(before)
        self.group = group
        back = Suffixes(data[::-1], base), len(data) - start - size, size
        ahead = Suffixes((f := flat(after))[0], base), f[1], f[2]
        sides = [self.sorted(*back), self.sorted(*ahead)]
        self.left, self.left_of = self.farthest(sides[0], sides[1], back[2], ahead)
        self.right, self.right_of = self.farthest(sides[1], sides[0], ahead[2], back)

    def sorted(self, suffixes: Suffixes, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The order of one side, what neighbours in it share, and the most that each item shares with any."""
        order = suffixes.order(start, size, self.group)
        a, b = order[:-1], order[1:]
        shared = suffixes.common(start[a], start[b], np.minimum(size[a], size[b]))
        shared = np.concatenate(([-1], np.where(self.group[a] == self.group[b], shared, -1), [-1]))
        most = np.empty_like(shared[1:])
        most[order] = np.maximum(shared[:-1], shared[1:])
        return order, shared, most

    def farthest(self, side, other, size, across) -> tuple[np.ndarray, np.ndarray]:
        """Go through the neighbours on one side, nearest first, until the match is long enough across the anchor."""
        order, shared, most = side
        suffixes, start, other_size = across
        best, partner = np.full(len(order), -1), np.full(len(order), -1)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        item = np.flatnonzero((most >= 0) & (most + other[2] >= LENGTH))
        up, down = rank[item], rank[item] + 1  # places in ``shared`` of the next step each way
        by_up, by_down = shared[up], shared[down]
        while len(item):
            upward = by_up >= by_down
            now = np.where(upward, by_up, by_down)
            near = order[np.where(upward, up - 1, np.minimum(down, len(order) - 1))]
            alive = (now >= 0) & (now + other[2][item] >= LENGTH)
            item, up, down, by_up, by_down, upward, now, near = (
                x[alive] for x in (item, up, down, by_up, by_down, upward, now, near)
            )
            reach = suffixes.common(start[item], start[near], np.minimum(other_size[item], other_size[near]))
            found = now + reach >= LENGTH
            best[item[found]], partner[item[found]] = now[found], near[found]
            up, down = up - upward, down + ~upward
            by_up = np.where(upward, np.minimum(by_up, shared[np.maximum(up, 0)]), by_up)
            by_down = np.where(upward, by_down, np.minimum(by_down, shared[np.minimum(down, len(order))]))
            item, up, down, by_up, by_down = (x[~found] for x in (item, up, down, by_up, by_down))
        return best, partner


def match_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text_id, begin, end) of repeated parts, from rows (piece, text_id, place, before, after) sorted by piece."""
    for table in whole_groups(batches, 1, 1500):
        group, before, after = table[0].to_numpy(), table[3].to_pylist(), table[4].to_pylist()
        for base in BASES:
            found = Matches(group, table[3], table[4], base)
            hit = np.flatnonzero(found.left >= 0)
            # Equal hashes only suggest equal bytes: compare the bytes, and take another base if they differ.
            ends = (found.left_of, found.left, found.right_of, found.right)
            if all(
                before[i][len(before[i]) - n :] == before[j][len(before[j]) - n :] and after[i][:m] == after[k][:m]
                for i, j, n, k, m in zip(hit.tolist(), *(x[hit].tolist() for x in ends), strict=True)
            ):
                break
        else:
            raise ArithmeticError("the hashes of different texts collide under every base")
        place = table[2].to_numpy()[hit]
        text_id = table[1].combine_chunks().take(pa.array(hit))
        parts = [text_id, pa.array(place - found.left[hit]), pa.array(place + found.right[hit])]
        yield pa.RecordBatch.from_arrays(parts, ["text_id", "begin", "end"])


def surroundings(packed: bytes, items: list[dict] | None) -> list[dict]:
    """The bytes around each place whose surroundings have to be compared."""
    data = zstandard.decompress(packed)
    return [
        {"piece": i["piece"], "place": i["place"], "before": data[i["begin"] : i["place"]], "after": data[i["place"] : i["end"]]}
        for i in items or ()
        if i["compare"] and not i["hot"]
    ]


def strings(packed: bytes, items: list[dict]) -> list[dict]:
    """The places and hashes of all strings of LENGTH bytes around each hot anchor."""
    data = zstandard.decompress(packed)
    starts = {s for i in items if i["compare"] and i["hot"] for s in range(i["begin"], i["end"] - LENGTH + 1)}
    return [{"begin": s, "hash": xxhash.xxh3_128_digest(data[s : s + LENGTH])} for s in sorted(starts)]


def hot_matches(texts: DataFrame) -> DataFrame:
    """(text_id, begin, end) of the strings around hot anchors that also start elsewhere."""
    each = row_function(lambda *v: (strings(*v),), "x array<struct<begin:long,hash:binary>>")("packed", "items")["x"]
    found = texts.select("text_id", F.explode(each).alias("x")).select("text_id", "x.*")
    start = F.xxhash64("text_id", "begin")
    repeated = found.groupBy("hash").agg(F.min(start).alias("one"), F.max(start).alias("other")).where("one != other").select("hash")
    return found.join(repeated, "hash").select("text_id", "begin", (F.col("begin") + LENGTH).alias("end"))


def cut(packed: bytes, spans: list[dict]) -> tuple[int, int, bytes]:
    """Bytes and stretches removed, and what is left, packed."""
    data, kept, at, count, removed = zstandard.decompress(packed), [], 0, 0, 0
    stretches: list[list[int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if stretches and begin <= stretches[-1][1]:
            stretches[-1][1] = max(stretches[-1][1], end)
        else:
            stretches.append([begin, end])
    for begin, end in stretches:
        kept.append(data[at:begin])
        at, count, removed = end, count + 1, removed + end - begin
    return removed, count, b"".join([*kept, data[at:]])


def pack(text: str | None) -> bytes:
    return zstandard.compress((text or "").encode("utf-8", "replace"))


def text_id(text: str) -> Column:
    """128 bits that stand for the text in a column; null counts as empty."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def without_repeats(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each text that loses something, without bytes that occur elsewhere too.

    One row per different text: ``text_id`` (see :func:`text_id`), ``n_removed`` bytes,
    ``n_spans`` stretches, and the ``kept`` bytes. All rows of
    ``df`` count, so a text of :data:`LENGTH` bytes or more which occurs
    twice loses everything, as do both copies of a repeated row. Nulls count as empty texts;
    texts shorter than LENGTH lose nothing. ``id`` need not be unique.
    """
    source = df.select(F.col(id).alias("id"), F.col(text).alias("text")).withColumn("text_id", text_id(F.col("text")))
    marked = stored(
        source.select("id", "text_id", F.octet_length("text").alias("size"), row_function(anchors, ANCHORS)("text").alias("a")),
        "anchors",
    )
    each = F.arrays_zip(*(F.col(f"a.{name}").alias(name) for name in ("piece", "place", "begin", "end", "around")))
    every_anchor = marked.select("text_id", F.explode(each).alias("x")).select("text_id", "x.*")
    # Most pieces occur once and say nothing more, so only the others are dealt out again below.
    often = every_anchor.groupBy("piece").agg(F.count("*").alias("n")).where("n > 1").select("piece")
    found = stored(every_anchor.join(often, "piece", "left_semi").select(every_anchor.columns), "shared-anchors")
    # Of equal surroundings the first are compared with others.
    equal = found.groupBy("piece", "around").agg(F.count("*").alias("copies"), F.min(F.struct("text_id", "place")).alias("first"))
    shared = equal.groupBy("piece").agg(F.count("*").alias("kinds"))
    items = (
        found.join(equal.join(shared, "piece"), ["piece", "around"])
        .select(
            "text_id",
            F.struct(
                "piece", "place", "begin", "end",
                ((F.col("copies") > 1) & (F.col("end") - F.col("begin") >= LENGTH)).alias("repeated"),
                ((F.col("kinds") > 1) & (F.struct("text_id", "place") == F.col("first"))).alias("compare"),
                (F.col("kinds") > HOT).alias("hot"),
            ).alias("item"),
        )
        .where("item.repeated or item.compare")
        .groupBy("text_id")
        .agg(F.collect_set("item").alias("items"))
    )
    span = "struct<begin:int,end:int>"
    texts = marked.groupBy("text_id").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.max("size").alias("size"),
        F.max(F.arrays_zip(F.col("a.run_begin").alias("begin"), F.col("a.run_end").alias("end"))).alias("runs"),
    )
    whole = F.when((F.col("copies") > 1) & (F.col("size") >= LENGTH), F.array(F.struct(F.lit(0).alias("begin"), F.col("size").alias("end"))))
    known = F.filter("items", lambda i: i["repeated"])
    known = F.transform(known, lambda i: F.struct(i["begin"].alias("begin"), i["end"].alias("end")))
    spans = F.concat(*(F.coalesce(c.cast(f"array<{span}>"), F.array().cast(f"array<{span}>")) for c in (whole, F.col("runs"), known)))
    wanted = texts.join(items, "text_id", "left").withColumn("spans", spans).where("size(spans) > 0 or items is not null")
    first = (F.col("s.text_id") == F.col("w.text_id")) & F.col("s.id").eqNullSafe(F.col("w.id"))
    packed = source.select("id", "text_id", value_function(pack, "binary")("text").alias("packed"))
    affected = stored(
        packed.alias("s").join(wanted.alias("w"), first).select("w.text_id", "packed", "items", "spans").dropDuplicates(["text_id"]),
        "texts-with-repeats",
    )

    around = "array<struct<piece:long,place:int,before:binary,after:binary>>"
    compared = (
        affected.where(F.exists("items", lambda i: i["compare"] & ~i["hot"]))
        .select("text_id", F.explode(row_function(lambda *v: (surroundings(*v),), f"x {around}")("packed", "items")["x"]).alias("x"))
        .select("x.piece", "text_id", "x.place", "x.before", "x.after")
        .repartition("piece")
        .sortWithinPartitions("piece")
        .mapInArrow(match_groups, "text_id binary, begin long, end long")
    )
    hot = affected.where(F.exists("items", lambda i: i["compare"] & i["hot"]))
    if not hot.select("text_id").isEmpty():
        compared = compared.union(hot_matches(hot))
    match = F.struct(F.col("begin").cast("int"), F.col("end").cast("int"))
    compared = compared.groupBy("text_id").agg(F.collect_set(match).alias("matches"))
    every = F.concat("spans", F.coalesce(F.col("matches").cast(f"array<{span}>"), F.array().cast(f"array<{span}>")))
    left = affected.join(compared, "text_id", "left").select("text_id", "packed", every.alias("spans")).where("size(spans) > 0")
    return left.select("text_id", row_function(cut, "n_removed long, n_spans long, kept binary")("packed", "spans").alias("x")).select("text_id", "x.*")


def cut_repeats(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with texts that have lost what :func:`without_repeats` removes; a character cut in two goes too."""
    rest = without_repeats(df, id, text).select(
        F.col("text_id").alias("rest_id"), value_function(lambda kept: kept.decode("utf-8", "ignore"), "string")("kept").alias("rest")
    )
    joined = df.join(rest, text_id(df[text]) == rest["rest_id"], "left")
    return joined.select(*(F.coalesce(rest["rest"], df[c]).alias(c) if c == text else df[c] for c in df.columns))
