"""Document operators against plain re-computations on small rows."""

import hashlib
import os
import random
from array import array
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tidemark.llm import decontaminate, encoding, licenses, quality, repeats, simhash, token_counts
from tidemark.llm.shared import row_function

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed: int, size: int) -> str:
    """Made-up text for the tests."""
    return " ".join(random.Random(seed).choices(WORDS, k=size))


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Null, empty, long, repeated and nearly equal texts, with extra columns named as results are."""
    long = prose(1, 20000)
    texts = [None, "", " \n\t", "one", prose(2, 300), prose(2, 300), f"{prose(2, 300)} more", long, "a" * 3000, prose(3, 90), prose(3, 90) + "Ünï " * 9]
    rows = [(i, t, "x", 1.5) for i, t in enumerate(texts)] + [(4, texts[4], "x", 1.5), (None, prose(5, 100), "x", 1.5), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, Kept string, n_tokens double")


def empty(df):
    return df.where("false")


def by_brute_force(texts: list[str]) -> Counter:
    """(size, bytes removed, stretches, hash of the rest) of each text, comparing all strings of LENGTH bytes."""
    data, n = [(t or "").encode() for t in texts], repeats.LENGTH
    seen = Counter(d[p : p + n] for d in data for p in range(len(d) - n + 1))
    found = Counter()
    for d in data:
        gone = [False] * len(d)
        for p in range(len(d) - n + 1):
            if seen[d[p : p + n]] > 1:
                gone[p : p + n] = [True] * n
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        rest = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        found[sum(gone), spans, hashlib.sha256(rest).hexdigest()] += 1
    return found


def removed(df) -> Counter:
    rest = repeats.without_repeats(df).select("text_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("sha"))
    text = F.coalesce("text", F.lit(""))
    rows = df.select(repeats.text_id("text").alias("text_id"), F.sha2(text, 256).alias("whole")).join(rest, "text_id", "left").collect()
    return Counter((r["n_removed"] or 0, r["n_spans"] or 0, r["sha"] or r["whole"]) for r in rows)


def test_repeated_passages(spark):
    shared, period = prose(7, 80), "abcdefg " * 90
    texts = [
        f"{prose(10, 50)}{shared}{prose(11, 50)}", f"{shared}{prose(12, 90)}", f"{prose(13, 9)}{shared[3:-2]}", f"{prose(14, 70)} {shared[:399]}|",
        period, f"{period[:500]}{prose(15, 60)}", f"{prose(16, 5)}{period[5:430]}", "b" * 401, "c" * 400, "c" * 400, None, "", None,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert removed(df) == by_brute_force(texts)


def test_repeated_passages_of_few_letters(spark):
    draw = random.Random(4)
    blocks = ["".join(draw.choices("ab", k=draw.randint(50, 500))) for _ in range(8)]
    texts = ["".join(draw.choices(blocks, k=draw.randint(1, 5))) for _ in range(25)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert removed(df) == by_brute_force(texts)


def test_anchors_with_many_surroundings(spark, monkeypatch):
    monkeypatch.setattr(repeats, "HOT", 5)
    notice = prose(20, 120)
    texts = [f"{prose(30 + i, 40)}{notice[i % 3 :]}{prose(60 + i, 40)}" for i in range(12)] + ["abcdefg " * 90, notice[:450]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert removed(df) == by_brute_force(texts)


def test_anchors_that_occur_once_are_dropped_early(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(repeats, "stored", lambda df, name, write=repeats.stored: kept.setdefault(name, write(df, name)))
    shared = prose(80, 90)
    texts = [prose(81, 900), f"{prose(82, 900)}{shared}", f"{shared}{prose(83, 900)}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert removed(df) == by_brute_force(texts)
    places = Counter(r["piece"] for r in kept["shared-anchors"].collect())
    assert places and min(places.values()) > 1
    assert kept["anchors"].select(F.sum(F.size("a.piece"))).first()[0] > 5 * sum(places.values())


def test_repeats_in_odd_rows(odd_rows):
    cut = repeats.cut_repeats(odd_rows)
    assert cut.columns == odd_rows.columns and cut.count() == odd_rows.count()
    assert {r["text"] for r in cut.where("doc_id = 4").collect()} == {""}
    assert repeats.cut_repeats(empty(odd_rows)).count() == 0


def test_few_results_are_held_as_python_objects(spark):
    held = [0]

    class Result(tuple):
        def __del__(self):
            held[0] -= 1

    def counted(number):
        held[0] += 1
        return Result((number, held[0]))

    apply = row_function(counted, "number long, held long").func
    found = apply(pa.array(range(5001)))
    assert found.field("number").to_pylist() == list(range(5001))
    assert max(found.field("held").to_pylist()) < 1000
    assert len(apply(pa.array([], pa.int64()))) == 0


def test_trie_join_links_all_close_fingerprints():
    import numpy as np

    draw = random.Random(2)
    centres = [draw.getrandbits(64) for _ in range(20)]
    values = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for c in centres for _ in range(12)}
    values = np.array(sorted(values), np.uint64)
    root = simhash.TrieJoin(values, np.array([0])).root
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= simhash.MAX_BITS
    expected = np.arange(len(values))
    while (new := np.where(near, expected[None, :], len(values)).min(axis=1)).tolist() != expected.tolist():
        expected = new
    assert root.tolist() == expected.tolist()


def test_some_mask_keeps_close_fingerprints_together():
    draw = random.Random(3)
    for count in (10, 10**7, 10**9, 10**12):
        masks = simhash.block_masks(count)
        for _ in range(200):
            differ = sum(1 << b for b in draw.sample(range(64), simhash.MAX_BITS))
            assert any(not differ & mask for mask in masks)


def test_near_duplicates_of_odd_rows(odd_rows):
    found = simhash.near_duplicates(odd_rows)
    assert found.count() == odd_rows.count()
    group = {r["doc_id"]: r["component_id"] for r in found.collect() if r["doc_id"] is not None}
    assert group[1] == group[2] == 0 and group[5] == 4
    kept = simhash.without_near_duplicates(odd_rows)
    assert kept.columns == odd_rows.columns
    assert Counter(r["doc_id"] for r in kept.collect())[4] == 1
    assert kept.where("doc_id is null").count() == 2
    assert simhash.near_duplicates(empty(odd_rows)).count() == 0


def test_quality_of_odd_rows(odd_rows):
    judged = quality.judge_quality(odd_rows)
    assert [c for c in judged.columns if c.lower() == "kept"] == ["kept"]
    kept = {r["doc_id"] for r in judged.where("kept").collect()}
    assert 5 in kept and not kept & {0, 1, 2, 3, 8}
    assert quality.good_texts(odd_rows).columns == odd_rows.columns
    assert quality.judge_quality(empty(odd_rows)).count() == 0


def test_repeated_words_and_lines():
    draw = random.Random(5)
    for _ in range(300):
        words = draw.choices([b"a", b"b"], k=draw.randint(0, 40))
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        count = Counter(windows)
        assert quality.repeated_words(words) == len({j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 8)})
    assert quality.repeated_lines("a\nb\na\n\n \na\nb ") == 2


def test_compression_bands():
    noise = "".join(chr(33 + c % 90) for c in random.Random(6).randbytes(40000))
    assert not quality.measure(" ".join(noise[i : i + 9] for i in range(0, 40000, 9)))[-1]
    assert not quality.measure("\n".join(f"{i % 7} the same thing is said again, number {i}" for i in range(900)))[-1]


def test_tokens_as_the_library_gives_them(odd_rows):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = [*"ab  ce'st \n\t.,!éßİΣς日🙂\u0301\x1c\x85\xa0 5", "<|endoftext|>", "<|startoftext|>", "ing", "  ", " the", "don't"]
    draw = random.Random(8)
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 60))) for _ in range(1500)] + ["a" * 2000, " " * 500, "ab" * 900]
    path = os.path.join(folder, "byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(path), encoding.Encoder(path)
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert encoding.decode(ids, path) == library.decode(ids, skip_special_tokens=False)
    words = os.path.join(folder, "word_bpe_49k.json")
    library, counter = Tokenizer.from_file(words), token_counts.Counter(words)
    assert [counter.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]

    back = encoding.decode_ids(encoding.encode_texts(odd_rows, path), path)
    assert back.where(F.col("decoded") != F.coalesce("text", F.lit(""))).count() == 0 and back.count() == odd_rows.count()
    counted = token_counts.count_tokens(odd_rows, words, 2048)
    assert {r["doc_id"] for r in counted.where("over_limit").collect()} == {7}
    assert encoding.encode_texts(empty(odd_rows), path).count() == token_counts.count_tokens(empty(odd_rows), words, 9).count() == 0


def test_few_borders_are_tried_where_the_longest_tokens_fit(tmp_path):
    merges = [("a", "b"), ("c", "d"), ("ab", "cd")]
    tokens = {t: i for i, t in enumerate(["a", "b", "c", "d", *map("".join, merges)])}
    path = str(tmp_path / "tokens.json")
    library = Tokenizer(models.BPE(tokens, merges))
    library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    library.save(path)
    encoder = encoding.Encoder(path)
    for word in ("abcdabcd", "abcdcdab", "bcdabca"):
        encoder.forget()
        ids = library.encode(word).ids
        assert array("I", encoder.encode_word(word)).tolist() == ids
        assert len(encoder.borders) < len(ids)


def test_decoding_needs_no_merges(tmp_path, monkeypatch):
    path = str(tmp_path / "tokens.json")
    Tokenizer(models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")])).save(path)
    monkeypatch.setattr(encoding, "Vocabulary", None)
    assert encoding.decode([2, 0], path) == "aba"
    lists = pa.array([[0], [2, 0], None, [], [1]], pa.list_(pa.int32()))
    assert encoding.decode_lists(lists.slice(1), path).to_pylist() == ["aba", None, "", "b"]
    with pytest.raises((KeyError, IndexError)):
        encoding.decode([3], path)


def test_benchmark_passages_with_other_values(spark, odd_rows):
    question = "Alice bought 12 apples for 3 dollars each at the market in Paris. How many dollars did Alice pay for all the apples?"
    changed = question.replace("Alice", "Maria").replace("12", "15").replace("Paris", "Rome").replace("dollars", "euros")
    mixed = question.replace("3", "12").replace("did Alice", "did Peter")
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"First. {question} Then"), (2, changed), (3, "We " + prose(1, 50)), (4, None), (None, question), (6, mixed[:60])],
        "doc_id long, text string",
    )
    found = {(r["doc_id"], r["item_id"], r["exact"]) for r in decontaminate.benchmark_passages(docs, items).collect()}
    assert found == {(1, 1, True), (2, 1, False), (None, 1, True)}
    assert {r["doc_id"] for r in decontaminate.without_benchmark_passages(docs, items).collect()} == {3, 4, 6}
    assert decontaminate.without_benchmark_passages(odd_rows, items).count() == odd_rows.count()
    assert decontaminate.benchmark_passages(odd_rows, empty(items)).count() == 0


def test_short_items_and_items_full_of_values(spark):
    texts = [
        "What is the capital of France?", "In 2019 John Smith paid $40 and Mary Jones paid $55", "Anna Bell met Carl Dorn in Oslo, Bergen and Rome",
        "in what year did the old bridge over the river fall", "in which of these towns did the first of the old bridges fall",
    ]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = [(i, f"Some words before 7 {t} 8 and after") for i, t in enumerate(texts)]
    docs += [(10, "What is the capital of our firm?"), (11, "In 2018 John Smith paid $41 and Mary Jones paid $56"), (12, texts[0])]
    found = decontaminate.benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["exact"]) for r in found) == [*((i, i, True) for i in range(len(texts))), (12, 0, True)]


def test_slots_have_to_agree():
    row = {"item_place": 0, "size": decontaminate.WINDOW, "slots": ["0:maria", "3:maria"], "item_slots": ["0:alice", "3:alice"]}
    assert decontaminate.consistent_part([row])[1] == decontaminate.WINDOW
    assert decontaminate.consistent_part([{**row, "slots": ["0:maria", "3:peter"]}])[1] == 0


def longest_agreeing(item: str, text: str) -> int:
    """Tokens of the longest part, at equal places, in which one value stands for one other, trying all parts."""
    ours, theirs = (decontaminate.Template(t) for t in (text, item))
    n, size = len(ours.tokens), decontaminate.WINDOW
    same = [(a == b) for a, b in zip(ours.hashes(size, False).tolist(), theirs.hashes(size, False).tolist(), strict=True)]
    covered = [any(same[max(0, i - size + 1) : i + 1]) for i in range(n)]
    best = 0
    for i in range(n):
        for j in range(i + size, n + 1):
            pairs = {(theirs.tokens[k].casefold(), ours.tokens[k].casefold()) for k in range(i, j) if ours.slot[k]}
            if all(covered[i:j]) and len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(pairs):
                best = max(best, j - i)
    return best


def test_all_consistent_parts_are_found(spark):
    draw = random.Random(9)
    for _ in range(200):
        words = [draw.choice(["alpha", "beta", "gamma", "delta"]) if draw.random() < 0.7 else draw.choice(["Alice", "Maria", "12", "7"]) for _ in range(30)]
        change = lambda w: draw.choice(["Peter", "Alice", "Maria"]) if w[0].isupper() else draw.choice(["12", "99"]) if w.isdigit() else w
        item, text = " ".join(words), " ".join(change(w) if draw.random() < 0.5 else w for w in words)
        ours, theirs = (decontaminate.Template(t) for t in (text, item))
        size = decontaminate.WINDOW
        a, b = ours.hashes(size, False), theirs.hashes(size, False)
        places = (a == b).nonzero()[0]
        pairs = zip(ours.windows(places, a, size, False), theirs.windows(places, b, size, False), strict=True)
        rows = [{"item_place": w["place"], "size": size, "slots": w["slots"], "item_slots": v["slots"]} for w, v in pairs]
        found = decontaminate.consistent_part(rows)[1] if rows else 0
        assert found == longest_agreeing(item, text)
    # The names differ at both ends, but most of the passage agrees.
    item = "Alice went to buy some bread and a little cheese when the old shop had opened and Alice paid"
    text = item.replace("Alice", "Maria", 1).replace("Alice", "Peter")
    items, docs = (spark.createDataFrame([(1, t)], f"{name} long, text string") for t, name in ((item, "item_id"), (text, "doc_id")))
    assert [(r["n_tokens"], r["exact"]) for r in decontaminate.benchmark_passages(docs, items).collect()] == [(18, False)]


def test_licenses(spark, odd_rows):
    rows = [
        (1, "Text. Licensed under CC BY-NC 4.0. All rights reserved."),
        (2, "Released under the MIT License. GENERAL public license, general public license"),
        (3, "cc by cc by"),
        (4, "Permission is hereby granted, free of charge, to any person obtaining a good copy of this software and its associated "
            "documentation files (the Software), to deal in the Software without restriction, including without limitation the freedom "
            "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
        (5, "mitten"),
    ]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1]["labels"], found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == ("cc-by,cc-by-nc-4.0,reserved", 2, 3, 8)
    assert (found[2]["base_labels"], found[2]["labels"], found[2]["n_base"]) == ("gpl", "gpl,mit", 2)
    assert (found[3]["n_base"], found[3]["first_word"], found[3]["last_word"]) == (2, 0, 2)
    assert found[4]["labels"] == "mit" and 0.8 <= found[4]["score"] < 1
    assert (found[5]["labels"], found[5]["score"], found[5]["first_word"]) == ("", 0.0, None)
    assert licenses.scan_licenses(odd_rows).count() == odd_rows.count()
    assert licenses.scan_licenses(empty(odd_rows)).count() == 0


def test_licenses_that_differ_in_one_word(spark):
    gnu, cc = "It is licensed under the GNU {}General Public License, version {}. More", "licensed under a Creative Commons Attribution{} 4.0 International License"
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    texts = {
        gnu.format("", 3): "gpl-3.0", gnu.format("", 2): "gpl-2.0", gnu.format("Lesser ", 3): "lgpl-3.0", gnu.format("Lesser ", "2.1"): "lgpl-2.1",
        gnu.format("Affero ", 3): "agpl-3.0", gnu.format("", 7): None, cc.format(""): "cc-by-4.0", cc.format("-NonCommercial"): "cc-by-nc-4.0",
        cc.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd-4.0", cc.replace("4.0", "3.0").format(""): None,
        free.format(""): "gpl", free.format("Lesser "): "lgpl", free.format("Affero "): "agpl",
        "Licensed under the Apache License, Version 1.1": None, "Licensed under the Apache License, Version 2.0": "apache-2.0",
    }
    found = licenses.license_notices(spark.createDataFrame([(t,) for t in texts], "text string"), ["text"]).collect()
    assert sorted((r["text"], r["label"], r["score"]) for r in found) == sorted((t, label, 1.0) for t, label in texts.items() if label)
    added = "Released under the very good MIT License"
    assert not licenses.license_notices(spark.createDataFrame([(added,)], "text string"), ["text"]).where("score = 1").count()
