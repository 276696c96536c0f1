"""URL reputation: bounds against a plain computation, and labels taken from texts."""

from collections import defaultdict
from math import sqrt

import pytest
from tidemark.llm import url_reputation as R


def plain_bounds(outcomes, hosts, suffixes):
    """The lower bound of each host's share of bad pages, by loops over the labelled pages."""

    def domain_of(host):
        labels = host.split(".")
        taken = max([s.count(".") + 1 for s in suffixes if host == s or host.endswith("." + s)], default=1)
        return ".".join(labels[-taken:]), ".".join(labels[-taken - 1 :])

    levels = [defaultdict(lambda: [0, 0]) for _ in range(3)]
    for host, bad in outcomes:
        for level, key in zip(levels, (*domain_of(host), host)):
            level[key][0] += 1
            level[key][1] += bad
    strengths = []
    for level in levels:
        sizes, total = [n for n, _ in level.values()], len(outcomes)
        share = sum(bad for _, bad in level.values()) / total
        between = sum(n * (bad / n - share) ** 2 for n, bad in level.values())
        spare = total - sum(n * n for n in sizes) / total - (len(level) - 1)
        if len(level) < 2 or spare <= 0:
            strengths.append(1000.0)
            continue
        alike = (between - share * (1 - share) * (len(level) - 1)) / (share * (1 - share) * spare)
        strengths.append(min(max(1 / alike - 1, 2.0), 1000.0) if alike > 0 else 1000.0)
    found = {}
    for host in hosts:
        mean = (sum(bad for _, bad in outcomes) + 1) / (len(outcomes) + 2)
        for level, key, strength in zip(levels, (*domain_of(host), host), strengths):
            n, bad = level.get(key, (0, 0))
            mean = (bad + strength * mean) / (n + strength)
        size = levels[2].get(host, (0, 0))[0] + strengths[2] + 1
        found[host] = max(0.0, mean - 1.645 * sqrt(mean * (1 - mean) / size))
    return found


def test_bounds_equal_a_plain_computation(spark):
    shares = {"a.farm.co.uk": (30, 28), "b.farm.co.uk": (5, 5), "x.good.co.uk": (50, 1), "one.pages.host": (20, 19), "two.pages.host": (20, 0), "z.org": (9, 3)}
    outcomes = [(host, int(i < bad)) for host, (n, bad) in shares.items() for i in range(n)]
    hosts = [*shares, "new.farm.co.uk", "other.pages.host", "nowhere.net"]
    rows = spark.createDataFrame([(f"http://{host.upper()}:80/{i}", bad) for i, (host, bad) in enumerate(outcomes)], "url string, bad int")
    pages = spark.createDataFrame([(i, f"https://me@{host}.:8080/x") for i, host in enumerate(hosts)], "page_id long, url string")
    for suffixes in (("co.uk",), ("co.uk", "pages.host")):
        want = plain_bounds(outcomes, hosts, suffixes)
        judged = R.judge_urls(pages, rows, [], suffixes).collect()
        assert {hosts[r["page_id"]]: r["bound"] for r in judged} == pytest.approx(want)
        assert {hosts[r["page_id"]] for r in judged if r["verdict"] == "block"} == {host for host, bound in want.items() if bound > 0.5}
        assert {"a.farm.co.uk", "one.pages.host"} <= {host for host, bound in want.items() if bound > 0.5}


def test_levels_of_hosts(spark):
    hosts = {"a.b.co.uk": ("co.uk", "b.co.uk"), "co.uk": ("co.uk", "co.uk"), "x.y.z.org": ("org", "z.org"), "10.0.0.7": ("", "10.0.0.7"), "local": ("local", "local"), "": ("", "")}
    rows = spark.createDataFrame([(h,) for h in hosts], "name string").select("name", *R.levels("name", R.SUFFIXES)).collect()
    assert {r["name"]: (r["suffix"], r["domain"]) for r in rows} == hosts


def test_labels_follow_texts_through_any_markup(spark):
    long, other = "The heron stood still, and the \"tide\" went out.", "Nobody had counted the boats since the spring storms."
    documents = spark.createDataFrame([(1, f"Heron\n{long}"), (2, other), (3, other), (4, other), (5, None), (6, "short"), (7, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 1), (5, 1), (6, 1), (7, 1), (1, None), (None, 1)], "doc_id long, bad int")
    pages = [
        ("u1", "<div class=story><p>The <b>heron</b> stood\n still, and the &quot;tide&quot; went out.</div><script>var words = 'more letters than any paragraph of the page has';</script>"),
        ("u2", f"<nav><a href=/>Home</a></nav><article>{other}</article>"),
        ("u3", "<p>short</p>"),
        ("u4", None),
        ("u5", ""),
        (None, f"<p>{other}"),
    ]
    found = R.outcomes_by_text(spark.createDataFrame(pages, "url string, html string"), documents, labels).collect()
    assert sorted((r["url"] or "", r["bad"]) for r in found) == [("", 0), ("u1", 1), ("u2", 0)]
    assert R.outcomes_by_text(spark.createDataFrame([], "url string, html string"), documents, labels).count() == 0
