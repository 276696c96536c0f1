"""Byte-pair vocabularies, as tokenizer files of the ``tokenizers`` library hold them."""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from tokenizers import Tokenizer

# Control characters that Python takes for white space and tokenizer patterns don't.
SEPARATORS = re.compile("[\x1c-\x1f]")
CHUNK = re.compile(r"\s*\S+|\s+")
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))  # of the Latin alphabet
MARKS = ".,;:!?"
MOST_KEPT = 150_000
LONG = 50  # longer strings are not kept


def read_vocabulary(path: str) -> tuple[dict, list[dict]]:
    """The model and the added tokens of a tokenizer file, if it is of a kind that is supported here."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model = stored["model"]
    if model["type"] != "BPE" or model.get("byte_fallback") or model.get("unk_token") or model.get("ignore_merges"):
        raise ValueError(f"{path}: not a plain byte-pair vocabulary")
    added = stored["added_tokens"]
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added):
        raise ValueError(f"{path}: added tokens that take in what is around them are not supported")
    return model, added


class Vocabulary:
    """Tokens, merges and text preparation of one tokenizer file."""

    def __init__(self, path: str):
        model, added = read_vocabulary(path)
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.added = {t["content"]: t["id"] for t in added}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[self.ids[left], self.ids[right]] = rank, self.ids[left + right]
        self.split_added = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.learn_letters()

    def learn_letters(self) -> None:
        """Find out how words of plain letters look to the merges, so that most of them need not be split by the library.

        That holds for letters that stay within one word, after a space and before a mark or the next white space.
        """
        split = lambda text: [word for word, _ in self.pieces(text)]
        self.lead = split(" a")[0][:-1]
        alone = {c: split(f"a{c}a") for c in LETTERS}
        self.letters = {ord(c): word[0][1:-1] for c, word in alone.items() if len(word) == 1 and split(f" {c}") == [self.lead + word[0][1:-1]]}
        self.same_letters = all(chr(c) == letter for c, letter in self.letters.items() if c < 128)
        self.marks = {m: split(f" a{m}")[1:] for m in MARKS if split(f" a{m}")[:-1] == [f"{self.lead}a"]} | {"": []}
        letters, marks = ("".join(map(re.escape, found)) for found in (map(chr, self.letters), self.marks))
        self.plain = re.compile(f" ([{letters}]+)([{marks}]?)")

    def pieces(self, text: str) -> list[tuple[str, int | None]]:
        """The words that merges stay within, and the added tokens with their ids, in order."""
        found: list[tuple[str, int | None]] = []
        at = 0
        for match in [*self.split_added.finditer(text), None]:
            part = text[at : match.start() if match else None]
            if part:
                part = self.normalizer.normalize_str(part) if self.normalizer else part
                found += [(word, None) for word, _ in self.pre_tokenizer.pre_tokenize_str(part)]
            if match:
                found.append((match[0], self.added[match[0]]))
                at = match.end()
        return found

    def symbols(self, word: str) -> list[int]:
        """The ids of a word's characters, from which merging starts."""
        characters = [*word[:-1], word[-1] + self.suffix]
        return [self.ids[c] for c in characters if c in self.ids]


class Kept(dict):
    """What a function gives for each word, for the words used of late.

    Once half of :data:`MOST_KEPT` are held, they become the old ones. Those used again move
    back, and the rest goes when there are as many new ones.
    """

    def __init__(self, function: Callable[[str], object]):
        super().__init__()
        self.function = function
        self.old: dict[str, object] = {}

    def __missing__(self, word: str) -> object:
        value = self.old.get(word)
        if value is None:
            value = self.function(word)
        if len(word) < LONG:
            if len(self) >= MOST_KEPT // 2:
                self.old = dict(self)
                self.clear()
            self[word] = value
        return value

    def forget(self) -> None:
        self.clear()
        self.old = {}


class Chunks:
    """Values for the chunks of texts: a run of white space and what follows it up to the next.

    No word spans two chunks, so what is known of a chunk holds wherever it occurs, and the new
    chunks of a text are split into words in one go.
    """

    def __init__(self, vocabulary: Vocabulary, word_value: Callable[[str], object], value: Callable[[list], object]):
        self.vocabulary, self.word_value, self.value = vocabulary, word_value, value
        self.known: dict[str, object] = {}
        self.old: dict[str, object] = {}

    def of(self, text: str) -> list:
        """The values of a text's chunks, in order."""
        if SEPARATORS.search(text):
            return [self.value(self.vocabulary.pieces(text))]
        chunks = CHUNK.findall(text)
        if new := set(chunks).difference(self.known):
            if len(self.known) >= MOST_KEPT // 2:
                self.old, self.known = self.known, {}
                new = set(chunks)
            again = {chunk: self.old[chunk] for chunk in new if chunk in self.old}
            self.known.update(again)
            self.learn(new.difference(again))
        values = [*map(self.known.__getitem__, chunks)]
        for chunk in new:
            if len(chunk) >= LONG:
                del self.known[chunk]
        return values

    def forget(self) -> None:
        self.known, self.old = {}, {}

    def learn(self, new: set[str]) -> None:
        words, known, word_value = self.vocabulary, self.known, self.word_value
        plain, lead, letters, same = words.plain.fullmatch, words.lead, words.letters, words.same_letters
        others = []
        for chunk in new:
            if match := plain(chunk):
                word, mark = match.groups()
                word = lead + (word if same and word.isascii() else word.translate(letters))
                known[chunk] = self.value([(piece, None) for piece in (word, *words.marks[mark])]) if mark else word_value(word)
            elif words.split_added.search(chunk) or not chunk[0].isspace() or chunk.isspace():
                self.known[chunk] = self.value(words.pieces(chunk))
            else:
                others.append(chunk)
        texts = [*map(words.normalizer.normalize_str, others)] if words.normalizer else others
        found = words.pre_tokenizer.pre_tokenize_str("".join(texts))
        at = end = 0
        for chunk, text in zip(others, texts, strict=True):
            end += len(text)
            begin = at
            while at < len(found) and found[at][1][0] < end:
                at += 1
            self.known[chunk] = self.value([(word, None) for word, _ in found[begin:at]])
