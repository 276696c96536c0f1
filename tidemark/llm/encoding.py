"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging gives every prefix of a word exactly one last token. That token
ends the prefix, and merging never crosses the border between it and the last
token of what comes before. So the encoder goes through the prefixes once: an automaton
names the tokens that end there, a test of the two tokens at the border picks
the right one, and links back to the shorter prefixes give the ids.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import add_fields
from .vocabulary import MOST_KEPT, Chunks, Kept, Vocabulary, read_vocabulary


class Encoder:
    """Encodes with one byte-level vocabulary."""

    def __init__(self, path: str):
        self.words = Vocabulary(path)
        merges = self.words.merges
        if self.words.suffix or len({new for _, new in merges.values()}) < len(merges):
            raise ValueError(f"{path}: each token has to come from one merge, without word endings")
        self.rank = {pair: rank for pair, (rank, _) in merges.items()}
        self.made = {new: (rank, *pair) for pair, (rank, new) in merges.items()}
        self.endings = ahocorasick.Automaton()
        for token, number in self.words.ids.items():
            self.endings.add_word(token, (len(token), number))
        self.endings.make_automaton()
        self.word_ids = Kept(self.encode_word)
        self.chunks = Chunks(self.words, self.word_ids.__getitem__, self.joined)
        self.stands: dict[int, bool] = {}
        self.borders: dict[int, bool] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two neighbouring tokens as it is.

        Takes the merges that made the two tokens back, the latest first, and looks whether the pieces
        at the border would have merged before. Of equal merges the left one comes first.
        """
        before = len(self.rank)
        while True:
            if self.rank.get((left, right), before) < before:
                return False
            left_rank, _, left_end = self.made.get(left, (-1, 0, 0))
            right_rank, right_begin, _ = self.made.get(right, (-1, 0, 0))
            if left_rank > right_rank:
                before, left = left_rank, left_end
            elif right_rank >= 0:
                before, right = right_rank + 1, right_begin
            else:
                return True

    def whole(self, token: int) -> bool:
        """Whether merging a token's own characters gives the token."""
        if token not in self.stands:
            _, left, right = self.made.get(token, (-1, None, None))
            self.stands[token] = left is None or (self.whole(left) and self.whole(right) and self.joins(left, right))
        return self.stands[token]

    def joins(self, left: int, right: int) -> bool:
        """Whether two tokens come about side by side before their own merge."""
        own = self.rank.pop((left, right))
        try:
            return self.compatible(left, right)
        finally:
            self.rank[left, right] = own

    def border(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left``, remembered: few pairs make up most of a corpus."""
        if len(self.borders) >= 2 * MOST_KEPT:
            self.borders.clear()
        found = self.borders[left << 32 | right] = self.whole(right) and self.compatible(left, right)
        return found

    def encode_word(self, word: str) -> bytes:
        """The ids of a word, as 32-bit integers.

        Mostly the longest token that ends a prefix is its last one. So those are tried first, from the
        end of the word, and all prefixes are gone through only if two of them don't fit together.
        """
        found = list(self.endings.iter(word))
        longest = dict(reversed(found))  # of the tokens with the same end the longest comes first
        known, stands = self.borders.get, self.stands.get
        length, token = longest[len(word) - 1]
        ids, at = [token], len(word) - 1 - length
        while at >= 0:
            length, before = longest[at]
            fits = known(before << 32 | token)
            if not (self.border(before, token) if fits is None else fits):
                break
            ids.append(before)
            token = before
            at -= length
        else:
            if stands(token) or self.whole(token):
                return array("I", ids[::-1]).tobytes()
        last, size = [-1] * len(word), [0] * len(word)
        for end, (length, token) in found:
            if last[end] >= 0:
                continue
            if length > end:
                fits = stands(token) or self.whole(token)
            else:
                before = last[end - length]
                if before < 0:
                    continue
                fits = known(before << 32 | token)
                if fits is None:
                    fits = self.border(before, token)
            if fits:
                last[end], size[end] = token, length
        ids, at = [], len(word) - 1
        while at >= 0:
            ids.append(last[at])
            at -= size[at]
        return array("I", ids[::-1]).tobytes()

    def forget(self) -> None:
        """Drop what was learnt from texts."""
        self.word_ids.forget()
        self.chunks.forget()
        self.borders.clear()

    def joined(self, pieces: list[tuple[str, int | None]]) -> bytes:
        return b"".join([self.word_ids[word] if added is None else array("I", [added]).tobytes() for word, added in pieces])

    def encode(self, text: str | None) -> bytes:
        return b"".join(self.chunks.of(text or ""))


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for.

    Visible Latin-1 characters stand for their own code; the other bytes take the characters from code 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def token_bytes(path: str) -> pa.Array:
    """What each id stands for, null for ids that the vocabulary does not have."""
    (model, added), byte_of = read_vocabulary(path), byte_alphabet()
    numbers = model["vocab"] | {t["content"]: t["id"] for t in added}
    found: list[bytes | None] = [None] * (max(numbers.values()) + 1)
    for token, number in numbers.items():
        found[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return pa.array(found, pa.large_binary())


def decode_lists(lists: pa.Array, path: str) -> pa.Array:
    """The text of each list of ids; null for null."""
    tokens = token_bytes(path).take(lists.flatten())
    if tokens.null_count:
        raise KeyError(f"{path}: ids that stand for no token")
    # The bytes of all tokens lie one after the other, so a text is a stretch of them.
    _, starts, joined = tokens.buffers()
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    ends = np.frombuffer(starts, np.int64)[np.cumsum([0, *sizes])].tolist()
    parts = zip(lists.is_valid().to_pylist(), ends, ends[1:], strict=False)
    data = memoryview(joined)
    return pa.array([str(data[a:b], "utf-8", "replace") if valid else None for valid, a, b in parts], pa.string())


def decode(ids: list[int], path: str) -> str:
    return decode_lists(pa.array([ids], pa.list_(pa.int32())), path)[0].as_py()


@cache
def encoder(path: str) -> Encoder:
    """One encoder per Python worker."""
    return Encoder(path)


def encoded(text: str | Column, path: str) -> Column:
    """The ids of a text column under the tokenizer file at ``path``, which every executor must have."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        try:
            for texts in batches:
                parts = [encoder(path).encode(text.as_py()) for text in texts]
                ends = np.cumsum([0, *(len(p) // 4 for p in parts)])
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), np.int32)))
        finally:
            encoder(path).forget()  # the worker lives on and may do other work next

    # Else the planner would copy this into each expression that uses the ids.
    return encode.asNondeterministic()(text)


def decoded(ids: str | Column, path: str) -> Column:
    """The text that a column of ids stands for; null for null."""

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        return decode_lists(lists, path)

    return texts(ids)


def ids_sha256(ids: str | Column) -> Column:
    """SHA-256 in hex of ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        values, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
        return pa.array([sha256(values[a:b]).hexdigest() for a, b in zip(ends, ends[1:], strict=False)], pa.string())

    return digest(ids)


def encode_texts(df: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``df`` with the token ids of each text in ``ids`` and their number in ``n_tokens``.

    The ids are those of the ``tokenizers`` library without added begin or end. A null text counts
    as empty and has no ids. Columns with these names are replaced; others stay.
    """
    with_ids = add_fields(df, F.struct(encoded(text, path).alias("ids")), ["ids"])
    return add_fields(with_ids, F.struct(F.size("ids").cast("long").alias("n_tokens")), ["n_tokens"])


def decode_ids(df: DataFrame, path: str, ids: str = "ids") -> DataFrame:
    """``df`` with the text of each list of ids in ``decoded``; null for a null list."""
    return add_fields(df, F.struct(decoded(ids, path).alias("decoded")), ["decoded"])
