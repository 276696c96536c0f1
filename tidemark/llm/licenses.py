"""License notices in texts, found by voting on diagonals.

All runs of :data:`RUN` words are joined by hash to the places where license templates have them.
Each match votes for an offset between text and template. A notice gathers its votes
on one offset, or on neighbouring ones if a word was added or left out. The words of the whole
span are then compared with the template in order: added, changed and missing words lower the score, and
a word that makes it another license, such as "lesser" or a version number, rules the notice out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN = 3
NEIGHBOURS = 3  # offsets so close count as one notice
LEAST_COVERED = 0.8
REACH = 16  # words looked at where a text leaves its template; longer than what a notice may lack
# Words that make a notice one of another license. Numbers do, too, where the template has a version.
DECIDING = "lesser library affero non noncommercial commercial nc sharealike alike sa noderivatives noderivs derivatives nd".split()

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices by which licenses are given, in the words that their stewards recommend.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("lgpl-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("lgpl-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("agpl-3.0", "licensed under the GNU Affero General Public License, version 3"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    (
        "lgpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
    ),
    (
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation",
    ),
    ("cc-by-4.0", "licensed under CC BY 4.0"),
    ("cc-by-nc-4.0", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "licensed under CC BY-SA 4.0"),
    ("cc-by-nd-4.0", "licensed under CC BY-ND 4.0"),
    ("cc-by-nc-sa-4.0", "licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd-4.0", "licensed under CC BY-NC-ND 4.0"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nd-4.0", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc-sa-4.0", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nc-nd-4.0", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]


def spaced(text: str | Column) -> Column:
    """The words of a text in small letters, with one space before and after each."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), NO_WORD, " ")


def spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def run_at(words: str, place: Column) -> Column:
    return F.struct(*(F.get(words, place + i).alias(f"w{i}") for i in range(RUN)))


def run_hash(run: Column) -> Column:
    return F.xxhash64(*(run[f"w{i}"] for i in range(RUN)))


def places(words: str) -> Column:
    """Where the runs of RUN words in an array start."""
    return F.when(F.size(words) >= RUN, F.sequence(F.lit(0), F.size(words) - RUN)).otherwise(F.array().cast("array<int>"))


def deciding(words: Column, versioned: Column) -> Column:
    """The words that tell a license from others like it, in order."""
    return F.filter(words, lambda w: w.isin(DECIDING) | (versioned & w.rlike("^[0-9]+$")))


def template_runs(spark: SparkSession) -> DataFrame:
    """The places of all runs in the templates, with the word after each; a table of fixed size."""
    rows = [(number, label, text) for number, (label, text) in enumerate(TEMPLATES)]
    templates = spark.createDataFrame(rows, "template int, label string, text string")
    templates = templates.select("template", "label", F.split(F.trim(spaced("text")), " ").alias("words"))
    versioned = F.exists("words", lambda w: w.rlike("^[0-9]+$"))
    found = templates.select(
        "template", "label", "words", F.size("words").alias("size"), versioned.alias("versioned"),
        deciding(F.col("words"), versioned).alias("deciding"), F.explode(places("words")).alias("at"),
    )
    found = found.withColumn("template_run", run_at("words", F.col("at"))).withColumn("next", F.get("words", F.col("at") + RUN))
    return found.withColumn("run_hash", run_hash(F.col("template_run"))).drop("words")


def license_notices(df: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """(``keys``, ``label``, ``begin``, ``end``, ``score``) for each notice; words count from 0.

    ``score`` is the share of words that text and template have in common, of the longer of the two. Rows with
    equal keys and texts count once.
    """
    templates = template_runs(df.sparkSession)
    hashes = [r["run_hash"] for r in templates.select("run_hash").distinct().collect()]
    words = df.select(*keys, F.split(F.trim(spaced(text)), " ").alias("words"))
    known = F.filter(places("words"), lambda i: run_hash(run_at("words", i)).isin(hashes))
    here = words.select(
        *keys,
        F.explode(
            F.transform(known, lambda i: F.struct(i.alias("place"), run_at("words", i).alias("run"), F.slice("words", i + RUN + 1, REACH).alias("tail")))
        ).alias("x"),
    ).select(*keys, "x.*")
    # What follows a run is only looked at where it isn't what the template has.
    tail = F.when(F.get("tail", F.lit(0)).eqNullSafe(F.col("next")), F.array().cast("array<string>")).otherwise(F.col("tail"))
    seen = F.transform(F.concat(F.array(*(F.col(f"run.w{i}") for i in range(RUN))), tail), lambda w, i: F.struct((F.col("place") + i).alias("place"), w.alias("word")))
    template = ["template", "label", "size", "versioned", "deciding"]
    votes = (
        here.withColumn("run_hash", run_hash(F.col("run")))
        .join(F.broadcast(templates), "run_hash")
        .where(F.col("run") == F.col("template_run"))  # the words themselves, not just their hash
        .select(*keys, *template, "at", "place", (F.col("place") - F.col("at")).alias("offset"), seen.alias("seen"))
        .groupBy(*keys, *template, "offset")
        .agg(F.collect_set("at").alias("at"), F.min("place").alias("begin"), F.max("place").alias("end"), F.collect_set("seen").alias("seen"))
    )
    line = Window.partitionBy(*keys, "template").orderBy("offset")
    fresh = F.coalesce((F.col("offset") - F.lag("offset").over(line) > NEIGHBOURS).cast("int"), F.lit(1))
    merged = votes.withColumn("fresh", fresh).withColumn("notice", F.sum("fresh").over(line))
    covered = F.size(F.array_distinct(F.flatten(F.transform(F.flatten(F.collect_list("at")), lambda a: F.sequence(a, a + RUN - 1)))))
    notices = merged.groupBy(*keys, *template, "notice").agg(
        F.min("begin").alias("begin"), (F.max("end") + RUN).alias("end"), covered.alias("covered"),
        # The template's last word would be here.
        (F.max_by("offset", "end") + F.col("size")).alias("full_end"),
        F.array_sort(F.array_distinct(F.flatten(F.flatten(F.collect_list("seen"))))).alias("seen"),
    )
    span = F.transform(F.filter("seen", lambda s: (s["place"] >= F.col("begin")) & (s["place"] < F.col("full_end"))), lambda s: s["word"])
    score = F.col("covered") / F.greatest("size", F.col("end") - F.col("begin"))
    same = deciding(span, F.col("versioned")) == F.col("deciding")
    return notices.where((score >= LEAST_COVERED) & same).select(*keys, "label", "begin", "end", score.alias("score"))


def scan_licenses(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``df``: phrases that stand for licenses, and the notices of known licenses.

    ``n_words``; ``n_base`` places of :data:`PHRASES`, with the ``first_word`` and ``last_word``
    that one starts at (from 0, else null); their ``base_labels``; ``labels``, also with those of the
    notices; and ``score``, the best of these, or 1 for a phrase alone. Labels are sorted and joined by
    commas. Null texts count as empty. Null and repeated ids are kept.
    """
    rows = df.select(F.col(id).alias("id"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    found = license_notices(rows, ["id", "hash"]).groupBy("id", "hash")
    found = found.agg(F.collect_set("label").alias("found"), F.max("score").alias("score"))
    parts = F.split("spaced", f" (?=(?:{'|'.join(PHRASES)}) )")
    base = rows.select("id", "hash", spaced("text").alias("spaced")).select("id", "hash", "spaced", parts.alias("parts"))
    labels = F.array_compact(F.array(*(F.when(F.contains("spaced", F.lit(f" {p} ")), F.lit(v)) for p, v in PHRASES.items())))
    n_words, any_ = spaces(F.col("spaced")) - 1, F.size("parts") > 1
    base = base.select(
        "id", "hash", n_words.alias("n_words"), (F.size("parts") - 1).cast("long").alias("n_base"),
        F.when(any_, spaces(F.element_at("parts", 1))).alias("first_word"),
        F.when(any_, n_words - spaces(F.element_at("parts", -1))).alias("last_word"),
        F.array_sort(F.array_distinct(labels)).alias("base"),
    )
    both = base.alias("a").join(found.alias("b"), F.expr("a.id <=> b.id and a.hash <=> b.hash"), "left")
    every = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    return both.select(
        F.col("a.id").alias(id), "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
        F.coalesce("score", (F.size("base") > 0).cast("double")).alias("score"),
    )
