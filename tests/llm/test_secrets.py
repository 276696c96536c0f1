"""Secret scans over versions of texts. All secrets here are made up for the tests."""

import re
from uuid import uuid4

import pytest

from tidemark.llm import secrets
from tidemark.llm.shared import shared_folder

TEXTS = {
    1: "Password: 'hunter2hunter2', token=abc; api_key = \"A1b2C3d4E5\" and APIKEY:zzzzzzzz.",
    2: f"ünï AKIA{'Q7' * 8} AKIASHORT then {'0a' * 16}g {'f' * 31}x {'9' * 40}",
    3: "-----BEGIN RSA PRIVATE KEY-----\nMIIabc+/=\n-----END RSA PRIVATE KEY-----",
    4: f"ghp_{'aB3' * 12} see https://user:pa55word@host.example/ or eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl",
    5: "Nothing to see, secret agents meet at noon. token = 'short'",
    6: None,
    7: "",
}


@pytest.fixture()
def ledger(spark) -> str:
    return f"{shared_folder(spark)}/ledger-{uuid4().hex}"


def versions(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, blob string, Found int")


def plain(text: str | None) -> list[tuple]:
    """The three plain kinds, found one character after another."""
    spans, text = [], text or ""
    for kind, letters, least in (("access", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 16), ("hex", "0123456789abcdef", 32)):
        at = 0
        while at < len(text):
            end = at + 4 if kind == "access" and text.startswith("AKIA", at) else at
            if kind == "access" and end == at:
                at += 1
                continue
            while end < len(text) and text[end] in letters:
                end += 1
            if end - at >= least:
                spans.append((kind, at, end))
            at = max(end, at + 1)
    for match in re.finditer(r"(?ai:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([\w+/.=-]+)", text, re.ASCII):
        if len(match[1]) >= 8:
            spans.append(("assign", *match.span()))
    return sorted(spans)


def test_findings_of_each_text(spark, ledger):
    rows = [(i, t, "x", 1) for i, t in TEXTS.items()] + [(1, TEXTS[1], "y", 2), (None, TEXTS[2], None, None), (8, "word " * 200_000 + TEXTS[2], None, None)]
    found = secrets.scan_versions(versions(spark, rows), ledger).collect()
    assert len(found) == len(rows)
    texts = dict(TEXTS) | {None: TEXTS[2], 8: rows[-1][1]}
    for row in found:
        base = sorted((s["kind"], s["start"], s["end"]) for s in row["found"] if s["kind"] in ("assign", "access", "hex"))
        assert base == plain(texts[row["doc_id"]])
        assert [s["start"] for s in row["found"]] == sorted(s["start"] for s in row["found"])
    kinds = {r["doc_id"]: [s["kind"] for s in r["found"]] for r in found}
    assert kinds[3] == ["private_key"] and kinds[4] == ["service_token", "url_password", "signed_token"]
    assert kinds[1] == ["assign"] * 3 and kinds[2] == ["access", "hex", "hex"] and not (kinds[5] or kinds[6] or kinds[7])


def test_only_new_texts_and_changed_rules_are_read(spark, ledger):
    def read() -> list[tuple]:
        return [(row["blob"], rule) for row in spark.read.parquet(ledger).collect() for rule in row["rules"]]

    key, digits = secrets.Rule("key", 1, "K[0-9]+"), secrets.Rule("digits", 1, "[0-9]{3}")
    first = [(1, "K12 and 345", None, None), (2, "K12 and 345", None, None), (3, "none", None, None)]
    secrets.scan_versions(versions(spark, first), ledger, rules=(key, digits))
    assert len(read()) == 4
    # Two new versions, one of a known text; both rules read the new text only.
    second = [*first, (4, "none", None, None), (5, "K7", None, None)]
    found = secrets.scan_versions(versions(spark, second), ledger, rules=(key, digits))
    assert len(read()) == 6
    assert {r["doc_id"]: len(r["found"]) for r in found.collect()} == {1: 2, 2: 2, 3: 0, 4: 0, 5: 1}
    # A changed rule reads every text again, the other one none; findings of its earlier version are gone.
    changed = key._replace(version=2, pattern="K[0-9]{2,}")
    found = secrets.scan_versions(versions(spark, second), ledger, rules=(changed, digits))
    assert len(read()) == 9 and len(set(read())) == 9
    assert {r["doc_id"]: len(r["found"]) for r in found.collect()} == {1: 2, 2: 2, 3: 0, 4: 0, 5: 0}


def test_no_versions(spark, ledger):
    assert secrets.scan_versions(versions(spark, []), ledger).count() == 0
