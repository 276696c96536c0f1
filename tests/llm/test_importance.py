"""Importance resampling against a plain computation of all its parts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from tidemark.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text: str | None) -> list[int]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    runs = (" ".join(words[i : i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1))
    return [crc32(run.encode()) % 10_000 for run in runs]


def plain_draw(documents: list[tuple], target: list, percent: int) -> dict:
    corpus, wanted = (Counter(b for text in texts for b in plain_features(text)) for texts in ([t for _, t in documents], target))
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    found, enough = {}, []
    for name, text in documents:
        features = plain_features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in features)
        h = int(hashlib.sha256(f"42:{name}".encode()).hexdigest()[:8], 16)
        found[name] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        if len(WORD.findall(text or "")) >= 20:
            enough.append(name)
    for rank, name in enumerate(sorted(enough, key=lambda d: (-found[d][2], d))[: len(enough) * percent // 100], 1):
        found[name][3] = rank
    return found


def test_features_of_odd_texts():
    texts = [None, "", " .,", "one", "One two", "a b c d", "Ünï-ÇODE İx 日本 語 ßİ a1b22c", "word " * 3000, "\x00a\x7fb\x80c", "it's   5 o'clock\n\nnow"]
    for text in texts:
        assert importance.feature_buckets(text).tolist() == sorted(plain_features(text))


def test_all_columns(spark):
    draw = random.Random(3)
    words = ["apple", "Berry", "cherry", "dates", "elder", "Fig", "grape", "hazel", "ivy", "June"]
    documents = [(i, " ".join(draw.choices(words[i % 5 : i % 5 + 6], k=draw.randint(0, 60)))) for i in range(300)]
    documents += [(900, None), (901, ""), (902, "Ünïcode " * 50), (903, documents[7][1])]
    target = ["apple berry cherry apple berry cherry", None, "grape fig; grape fig"]
    df = spark.createDataFrame([(*d, "x", 0) for d in documents], "doc_id long, text string, Weight string, name int").repartition(7)
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    found = importance.resample(df, benchmark, percent=20)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r["doc_id"]: list(r)[1:] for r in found.collect()} == plain_draw(documents, target, 20)


def test_ties_nulls_and_empty_tables(spark):
    text = "one two three four five " * 5
    schema = "doc_id long, text string"
    df = spark.createDataFrame([(5, text)] * 30 + [(None, text)] * 10 + [(None, None)], schema)
    found = importance.resample(df, df.where("false"), percent=50).collect()
    assert len(found) == 41
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 21))
    assert importance.resample(df.where("false"), df).count() == 0
