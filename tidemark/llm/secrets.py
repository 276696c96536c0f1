"""Secret scans over every version of every file, each distinct text scanned once.

A version is a row: some columns name it (a path, a commit, a document id), one holds its text. The text's SHA-256 is
its blob. A ledger in shared storage remembers which rules, in which version, have read which blobs, and what they
found. A scan reads only the pairs of blob and rule version that the ledger lacks, then hands the findings of each
blob to all versions that hold it. So a nightly run over the whole history costs as much as what is new, and a changed
rule reads everything once more, for itself alone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tidemark.plans.state import read_stored

from .shared import free_name, stored


class Rule(NamedTuple):
    """What a kind of secret looks like; raise ``version`` with every change, so that old texts are read again."""

    kind: str
    version: int
    pattern: str
    flags: int = 0
    group: int = 0
    least: int = 1  # characters in the group; shorter matches are dropped

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        1,
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
        group=2,
        least=8,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{32,}"),
    # Keys and tokens whose form alone gives them away.
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("service_token", 1, r"\b(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{20}|sk_live_[A-Za-z0-9]{24})[A-Za-z0-9-]*"),
    Rule("signed_token", 1, r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_password", 1, r"://[^\s/:@]{1,64}:([^\s/:@]{1,256})@", group=1, least=4),
)

FOUND = "array<struct<rule:string,start:int,end:int>>"
LEDGER = f"blob string, rules array<string>, found {FOUND}"


def find_secrets(text: str, rules: Sequence[Rule]) -> list[dict]:
    """Spans of all rules in ``text``, in code points, end exclusive; those of one rule do not overlap."""
    return [
        {"rule": rule.name, "start": match.start(), "end": match.end()}
        for rule in rules
        for match in re.finditer(rule.pattern, text, rule.flags)
        if len(match[rule.group]) >= rule.least
    ]


def _scanner(rules: Sequence[Rule]):
    """An Arrow UDF of (text, names of rules to apply)."""
    by_name = {rule.name: rule for rule in rules}
    kind = to_arrow_type(DataType.fromDDL(FOUND))

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        rows = zip(texts, wanted, strict=True)
        found = (find_secrets(text.as_py() or "", [by_name[name] for name in names.as_py()]) for text, names in rows)
        return pa.array(found, kind)

    return scan.asNondeterministic()


def blob_id(text: Column) -> Column:
    """The address of a text; a missing one counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_versions(
    versions: DataFrame, ledger: str, names: Sequence[str] = ("doc_id",), text: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """(names, blob, found) for each row of ``versions``; ``found`` lists its secrets under ``rules``, by start.

    ``names`` are the columns that name a version; null or repeated ones are kept as they are, and other columns are
    left out. ``ledger`` is a folder that every executor reaches; it is made on the first run and grows by what is new.
    Rows are added to it whole, so a run that was cut short loses only unfinished work, and a pair that was read twice
    gives the same findings. Rows without secrets, with an empty text or none have an empty list.
    """
    spark = versions.sparkSession
    wanted = F.array(*[F.lit(rule.name) for rule in rules])
    blob, place, found = (free_name(versions.select(*names), name) for name in ("blob", "place", "found"))
    # Narrow rows from here on; one version of each new blob is picked to be read.
    address = [blob_id(F.col(text)).alias(blob), F.xxhash64(*names).alias(place)]
    places = stored(versions.select(*names, *address), "secret-places")
    known = read_stored(spark, ledger)
    seen = (spark.createDataFrame([], LEDGER) if known is None else known).groupBy(F.col("blob").alias(blob)).agg(
        F.flatten(F.collect_set("rules")).alias("_seen")
    )
    unread = (
        places.groupBy(blob)
        .agg(F.min(place).alias(place))
        .join(seen, blob, "left")
        .select(blob, place, F.array_except(wanted, F.coalesce("_seen", F.array().cast("array<string>"))).alias("_rules"))
        .filter(F.size("_rules") > 0)
    )
    texts = versions.select(F.col(text).alias("_text"), *address).join(unread, [blob, place])
    findings = texts.select(F.col(blob).alias("blob"), F.col("_rules").alias("rules"), _scanner(rules)("_text", "_rules").alias("found"))
    findings.write.mode("append").parquet(ledger)

    current = F.filter("found", lambda span: F.array_contains(wanted, span["rule"]))
    by_blob = (
        spark.read.schema(LEDGER)
        .parquet(ledger)
        .filter(F.size("found") > 0)
        .groupBy(F.col("blob").alias(blob))
        .agg(F.array_distinct(F.flatten(F.collect_set(current))).alias("_found"))
    )
    order = F.create_map(*[F.lit(value) for i, rule in enumerate(rules) for value in (rule.name, i)])
    ranked = F.transform("_found", lambda s: F.struct(s["start"].alias("start"), order[s["rule"]].alias("rank"), s["end"].alias("end")))
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    listed = F.transform(
        F.array_sort(ranked),
        lambda s: F.struct(F.get(kinds, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return places.join(by_blob, blob, "left").select(*names, blob, F.coalesce(listed, none).alias(found))


def span_list(found: Column, kinds: Sequence[str] | None = None) -> Column:
    """``kind:start:end`` of the spans, joined by commas; of the given kinds only, if any are given."""
    if kinds is not None:
        found = F.filter(found, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
