"""Benchmark passages in documents, also where numbers, names or units were changed.

Texts become templates: numbers, names and units turn into typed
placeholders, so a question keeps its template when it is asked again with other values.
Windows of eight template tokens are joined by hash. Where placeholders leave too few words, the values
themselves are hashed, and a short item is one window of its whole length. What lines up over several windows
then has to fill the slots consistently: one value of the
benchmark item stands for one value in the document, and the other way round.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import row_function

WINDOW = 8
MIN_LITERALS = 4  # words in a window that are no placeholders
MIN_TOKENS = 13  # what has to line up, or the whole item if it is shorter
FILTER_BITS = 22

TOKEN = re.compile(r"[^\W\d_]+|\d+(?:[.,:]\d+)*|[%$€£°]")
UNITS = frozenset(
    "% $ € £ ° mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg lb lbs oz ton tons ml l "
    "liter liters litre litres s sec second seconds min minute minutes h hour hours day days week weeks month "
    "months year years dollar dollars euro euros cent cents pound pounds percent mph kmh degree degrees".split()
)
# Capitalised words that begin questions and sentences more often than they name something.
NO_NAMES = frozenset(
    "A An And Are As At Both But By Can Do Does Each Every Find First For From Given He Her His How I If In Is It "
    "Its Let No Not Of On One Or She So Some Suppose That The Their Then There These They This To Two Was We What "
    "When Where Which While Who Why Will With You Your".split()
)
NUMBER, NAME, UNIT, LITERAL = (np.uint64(xxhash.xxh64_intdigest(kind)) for kind in ("<number>", "<name>", "<unit>", "<literal>"))
KIND = np.uint64(3)  # the bits of a token's code that say if it is a number (1) or a name (2)

WINDOWS = "windows array<struct<place:int,size:int,literal:boolean,hash:long,slots:array<string>>>, n_tokens int"


class Codes(dict):
    """The code of each token: the hash of its small letters, with its kind in the lowest bits."""

    def __missing__(self, token: str) -> int:
        if len(self) > 100_000:
            self.clear()
        kind = 0
        if token[0].isdigit():
            kind = 1
        elif len(token) > 1 and token[0].isupper() and token[1:].islower() and token not in NO_NAMES:
            kind = 2
        self[token] = xxhash.xxh64_intdigest(token.casefold()) & ~int(KIND) | kind
        return self[token]


CODES = Codes()
UNIT_CODES = np.array([xxhash.xxh64_intdigest(u) for u in sorted(UNITS)], np.uint64) & ~KIND
WEIGHTS = [np.uint64(pow(0x9E3779B97F4A7C15, i + 1, 1 << 64)) for i in range(MIN_TOKENS)]


class Template:
    """The tokens of a text, with and without placeholders for numbers, names and units."""

    def __init__(self, text: str | None):
        self.tokens = TOKEN.findall(text or "")
        codes = np.fromiter(map(CODES.__getitem__, self.tokens), np.uint64, len(self.tokens))
        kinds = codes & KIND
        self.words = codes & ~KIND
        self.codes = np.where(kinds == 1, NUMBER, np.where(kinds == 2, NAME, self.words))
        numbers = np.flatnonzero(kinds == 1)
        beside = np.concatenate((numbers[numbers > 0] - 1, numbers[numbers < len(codes) - 1] + 1))
        units = beside[np.isin(self.codes[beside], UNIT_CODES)]
        self.codes[units] = UNIT
        self.slot = kinds > 0
        self.slot[units] = True
        self.slots_before = np.concatenate(([0], np.cumsum(self.slot)))

    def hashes(self, size: int, literal: bool) -> np.ndarray:
        """The hash of each window of ``size`` tokens."""
        codes, n = self.words if literal else self.codes, len(self.tokens) - size + 1
        found = sum((codes[i : n + i] * w for i, w in enumerate(WEIGHTS[:size])), LITERAL if literal else np.uint64(0))
        return found ^ (found >> np.uint64(29))

    def telling(self, size: int) -> np.ndarray:
        """Which windows have enough words besides placeholders."""
        return self.slots_before[size:] - self.slots_before[:-size] <= size - MIN_LITERALS

    def windows(self, places: np.ndarray, hashes: np.ndarray, size: int, literal: bool) -> list[dict]:
        """Rows for the windows at some places; the slots of a literal window are all its tokens."""
        return [
            {
                "place": i,
                "size": size,
                "literal": literal,
                "hash": int(hashes[i].view(np.int64)),
                "slots": [f"{j - i}:{self.tokens[j].casefold()}" for j in range(i, i + size) if literal or self.slot[j]],
            }
            for i in places.tolist()
        ]


def item_windows(text: str | None) -> tuple[list, int]:
    """The windows by which a benchmark item is found, and its number of tokens.

    The first and last are literal, too: numbers next to a copy can turn words at its ends into units.
    """
    item = Template(text)
    n = len(item.tokens)
    if not n:
        return [], 0
    size = WINDOW if n >= MIN_TOKENS else n
    # Under WINDOW tokens, a template would also fit texts that have nothing to do with the item.
    telling = item.telling(size) & (size >= WINDOW)
    literal = ~telling
    literal[[0, -1]] = True
    return [
        window
        for kind, chosen in ((False, telling), (True, literal))
        for window in item.windows(np.flatnonzero(chosen), item.hashes(size, kind), size, kind)
    ], n


def text_windows(text: str | None, kinds: list[tuple[int, bool]], wanted: np.ndarray) -> tuple[list, int]:
    """The windows of a text that a benchmark may have, and the number of tokens.

    ``kinds`` are the sizes of the benchmark's windows, and if they are literal; ``wanted``
    has a bit for each possible end of a hash.
    """
    found, template = [], Template(text)
    for size, literal in kinds:
        if len(template.tokens) < size:
            continue
        hashes = template.hashes(size, literal)
        end = (hashes & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
        good = (wanted[end >> 3] >> (end & 7).astype(np.uint8)) & 1 == 1
        found += template.windows(np.flatnonzero(good), hashes, size, literal)
    return found, len(template.tokens)


def consistent_part(matches: list[dict]) -> tuple[int, int, bool]:
    """Place in the item, tokens and exactness of the longest part whose slots agree.

    The matches are windows of one item on one line-up with a document. At a slot that contradicts earlier ones, the
    part goes on from just behind the last of these. What is shorter than a window counts as nothing.
    """
    windows = sorted((m["item_place"], m["item_place"] + m["size"], m["slots"], m["item_slots"]) for m in matches)
    best = (min(end - place for place, end, *_ in windows) - 1, 0, True)
    begin = end = changed = -1
    there: dict[str, tuple[str, int]] = {}  # what a value of the item stands for, and where it did so last
    back: dict[str, tuple[str, int]] = {}
    seen = -1  # the last slot looked at
    for place, window_end, ours, theirs in windows:
        if place > end:
            begin, changed, there, back = place, -1, {}, {}
        for our, their in zip(ours, theirs, strict=True):
            offset, _, b = our.partition(":")
            a, at = their.partition(":")[2], place + int(offset)
            if at <= seen:
                continue
            for known, one, other in ((there, a, b), (back, b, a)):
                if known.get(one, (other,))[0] != other and known[one][1] >= begin:
                    best = max(best, (at - begin, -begin, changed < begin))
                    begin = known[one][1] + 1
            there[a], back[b], seen = (b, at), (a, at), at
            changed = at if a != b else changed
        end = max(end, window_end)
        best = max(best, (end - begin, -begin, changed < begin))
    tokens, place, exact = best
    return (-place, tokens, exact) if tokens >= min(e - p for p, e, *_ in windows) else (0, 0, True)


def benchmark_passages(
    df: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Which rows of ``df`` hold a passage of which benchmark item.

    One row per document and item: ``id``, ``text_hash`` (xxhash64 of the text, to tell
    rows with equal ids apart), ``item_id``, ``n_tokens`` that line up, and
    ``exact`` (no slot was changed). Items of under :data:`MIN_TOKENS` tokens have to be there
    whole, those of under :data:`WINDOW` word for word. Null texts match nothing. Repeated rows give one row; a null id is kept as it is.
    """
    items = (
        benchmark.select(F.col(item_id).alias("item_id"), row_function(item_windows, WINDOWS)(item_text).alias("x"))
        .select("item_id", F.col("x.n_tokens").alias("item_tokens"), F.explode("x.windows").alias("w"))
        .select("item_id", "item_tokens", "w.hash", "w.size", "w.literal", F.col("w.place").alias("item_place"), F.col("w.slots").alias("item_slots"))
    )
    # A bit for each end that a benchmark hash has: 2 ** FILTER_BITS bits, whatever the size of the benchmark.
    ends = items.select(F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1).alias("end"), "size", "literal").distinct().toPandas()
    kinds = sorted(set(zip(ends["size"].tolist(), ends["literal"].tolist(), strict=True)))
    bits = np.zeros(1 << FILTER_BITS, np.uint8)
    bits[ends["end"].to_numpy(np.int64)] = 1
    wanted = np.packbits(bits, bitorder="little")

    def windows(value: str | None) -> tuple[list, int]:
        return text_windows(value, kinds, wanted)

    found = (
        df.select(F.col(id).alias("id"), F.xxhash64(text).alias("text_hash"), row_function(windows, WINDOWS)(text).alias("x"))
        .select("id", "text_hash", F.explode("x.windows").alias("w"))
        .select("id", "text_hash", "w.*")
        .join(items, ["hash", "size", "literal"])
        .groupBy("id", "text_hash", "item_id", "item_tokens", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set(F.struct("item_place", "size", "slots", "item_slots")).alias("matches"))
    )
    part = row_function(consistent_part, "item_place int, n_tokens int, exact boolean")("matches")
    return (
        found.select("id", "text_hash", "item_id", "item_tokens", part.alias("x"))
        .where(F.col("x.n_tokens") >= F.least(F.lit(MIN_TOKENS), "item_tokens"))
        .groupBy("id", "text_hash", "item_id")
        .agg(F.max(F.struct("x.n_tokens", "x.exact")).alias("x"))
        .select(F.col("id").alias(id), "text_hash", "item_id", "x.*")
    )


def without_benchmark_passages(df: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` without the rows that hold a passage of the benchmark."""
    found = benchmark_passages(df, benchmark, id, text).select(F.col(id).alias("found_id"), "text_hash").distinct()
    same = df[id].eqNullSafe(found["found_id"]) & (F.xxhash64(df[text]) == found["text_hash"])
    return df.join(found, same, "left_anti")
