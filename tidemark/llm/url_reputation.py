"""URL filter by rules and by the reputation of hosts.

The share of bad pages on a host is uncertain where few were labelled. Beta-binomial
priors pull it towards that of its registered domain, which is pulled towards that of its
suffix, and how strongly follows from how much the shares at each level vary. A
URL is blocked if even the lower bound of its host's share is too high.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import stored

MOST_BAD = 0.5
DEVIATIONS = 1.645  # of the posterior, below its mean: 95 % lie above
STRENGTHS = (2.0, 1000.0)
# Suffixes of several labels under which names are registered; any other suffix is the last label.
SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "co.in", "co.za", "com.br", "com.cn")
PIECES = 16  # over which the rows of one host or text are dealt
LEAST_LETTERS = 20  # of a paragraph that identifies a text


def url_part(url: str | Column, group: int) -> Column:
    """Host (1) or path (2) of a URL; empty if it is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def small_letters(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def server_name(host: Column) -> Column:
    """A host without user, port and closing dot, which have no part in its reputation."""
    return F.regexp_replace(host, r"^[^@]*@|\.?(:\d*)?$", "")


def levels(name: str, suffixes: Iterable[str]) -> list[Column]:
    """Suffix and registered domain of a server; one known by its numeric address is a domain of its own."""
    suffix, domain = F.substring_index(name, ".", -1), F.substring_index(name, ".", -2)
    by_labels: dict[int, list[str]] = {}
    for known in suffixes:
        by_labels.setdefault(known.count(".") + 1, []).append(known)
    for labels, known in sorted(by_labels.items()):  # the longest suffix that fits decides
        end = F.substring_index(name, ".", -labels)
        fits = end.isin(*known)
        suffix = F.when(fits, end).otherwise(suffix)
        domain = F.when(fits, F.substring_index(name, ".", -labels - 1)).otherwise(domain)
    address = F.col(name).rlike(r"^\d+(\.\d+){3}$|^\[")
    return [F.when(address, "").otherwise(suffix).alias("suffix"), F.when(address, F.col(name)).otherwise(domain).alias("domain")]


def join_dealt(rows: DataFrame, details: DataFrame, key: str, by: list[str], how: str) -> DataFrame:
    """``rows`` with the ``details`` of their ``key``, which are unique; a key with very many rows goes to several tasks."""
    dealt = rows.withColumn("piece", F.pmod(F.xxhash64(*by), F.lit(PIECES)))
    copies = details.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PIECES - 1).cast("long"))))
    return dealt.join(copies, [key, "piece"], how).drop("piece")


def longest_paragraph(paragraphs: Column, none: int) -> Column:
    """Hash of the letters and digits of the longest paragraph, or ``none`` if it is short or there is none.

    Never null: Spark would compute a column that can be null once more, to filter by it before a join.
    """
    letters = F.transform(paragraphs, lambda p: F.regexp_replace(p, r"&(#?\w+;)?|[^\p{L}\p{N}&]+", ""))
    known = lambda p: F.when(F.length(p) >= LEAST_LETTERS, F.xxhash64(p)).otherwise(none)
    longest = F.array_max(F.transform(letters, lambda p: F.struct(F.length(p).alias("n"), known(p).alias("hash"))))
    return F.coalesce(longest["hash"], F.lit(none).cast("long"))


def outcomes_by_text(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(``url``, ``bad``) of the ``pages`` (``url``, ``html``) that carry a text of ``documents`` with a label.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``bad`` (0 or 1). Page and text are
    matched by their longest paragraph, so markup, menus and line breaks do not matter. Where equal paragraphs have
    different labels, the page is bad if most of them are. Pages and texts that are null, or have no paragraph of
    :data:`LEAST_LETTERS` letters, match nothing.
    """
    shown = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>", "<p>")
    shown = F.regexp_replace(shown, r"(?i)</?(a|abbr|b|code|em|font|i|mark|s|small|span|strong|sub|sup|u)(\s[^<>]*)?>", "")
    on_pages = pages.select("url", longest_paragraph(F.split(shown, r"<[^<>]*>"), none=0).alias("same"))
    texts = documents.select("doc_id", longest_paragraph(F.split("text", "\n"), none=1).alias("same"))  # no text is shuffled
    known = texts.join(labels.select("doc_id", "bad"), "doc_id").where("bad is not null")
    known = known.groupBy("same").agg((F.avg(F.col("bad").cast("double")) > 0.5).cast("int").alias("bad"))
    return join_dealt(on_pages, known, "same", ["url"], "inner").select("url", "bad")


def strength(shares: DataFrame) -> float:
    """How many pages the prior of a level counts as, from the spread of its shares ``bad`` / ``n`` (by moments)."""
    n, p, squares, groups, spread = shares.agg(
        F.sum("n"), F.sum("bad") / F.sum("n"), F.sum(F.col("n") * F.col("n")), F.count("*"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")),
    ).first()
    if not n or not 0 < p < 1 or groups < 2 or n <= squares / n + groups - 1:
        return STRENGTHS[1]
    even = p * (1 - p)
    alike = (spread - n * p * p - even * (groups - 1)) / (even * (n - squares / n - (groups - 1)))
    return min(max((1 - alike) / alike, STRENGTHS[0]), STRENGTHS[1]) if alike > 0 else STRENGTHS[1]


def host_bounds(hosts: DataFrame, outcomes: DataFrame, suffixes: Iterable[str] = SUFFIXES) -> DataFrame:
    """For each server ``name``, the lower ``bound`` of its share of bad pages.

    ``outcomes`` has a row (``url``, ``bad``) for each labelled page. A host without any gets
    the share of its domain, else of its suffix, else of all pages.
    """
    name = server_name(small_letters(url_part("url", 1)))
    labelled = outcomes.where("bad is not null").select(name.alias("name"), F.col("bad").cast("double").alias("bad"))
    by_host = labelled.groupBy("name").agg(F.count("*").cast("double").alias("n"), F.sum("bad").alias("bad"))
    by_host = stored(by_host.select("*", *levels("name", suffixes)), "host-outcomes")
    total = F.sum("n").alias("n"), F.sum("bad").alias("bad")
    by_domain, by_suffix = by_host.groupBy("suffix", "domain").agg(*total), by_host.groupBy("suffix").agg(*total)
    n, bad = by_suffix.agg(F.sum("n"), F.sum("bad")).first()
    mean = F.lit((bad + 1) / (n + 2) if n else 0.0)
    k = [strength(shares) for shares in (by_suffix, by_domain, by_host)]
    known = (
        hosts.select("name", *levels("name", suffixes))
        .join(by_suffix.select("suffix", F.col("n").alias("n1"), F.col("bad").alias("bad1")), "suffix", "left")
        .join(by_domain.select("domain", F.col("n").alias("n2"), F.col("bad").alias("bad2")), "domain", "left")
        .join(by_host.select("name", F.col("n").alias("n3"), F.col("bad").alias("bad3")), "name", "left")
        .fillna(0.0)
    )
    for level, weight in enumerate(k, 1):
        mean = (F.col(f"bad{level}") + weight * mean) / (F.col(f"n{level}") + weight)
    known = known.select("name", mean.alias("mean"), (F.col("n3") + k[-1] + 1).alias("size"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / F.col("size"))
    return known.select("name", F.greatest(F.lit(0.0), F.col("mean") - DEVIATIONS * deviation).alias("bound"))


def matching_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of ``rule`` and ``verdict``; else null."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        fitting = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]], suffixes: Iterable[str] = SUFFIXES
) -> DataFrame:
    """(``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bound``) for each row of ``pages``.

    ``rules`` are (allow or block, host, path). One fits its host and all subdomains where the URL's path starts
    with the rule's, and the longest decides. Elsewhere a URL is blocked if its host's bound is above
    :data:`MOST_BAD`. ``suffixes`` are those of several labels, such as ``co.uk``; add a site here whose subdomains
    belong to different people. A URL that is null or has no ``://`` has neither host nor path, and is judged like
    a host of which nothing is known. Repeated rows are returned each.
    """
    parts = pages.select("page_id", small_letters(url_part("url", 1)).alias("host"), url_part("url", 2).alias("path"))
    parts = parts.withColumn("name", server_name(F.col("host")))
    bounds = host_bounds(parts.select("name").distinct(), outcomes, suffixes)
    verdict = F.coalesce("fitting.verdict", F.when(F.col("bound") > MOST_BAD, "block").otherwise("allow"))
    judged = join_dealt(parts, bounds, "name", ["page_id", "path"], "left").withColumn("fitting", matching_rule(rules))
    return judged.select("page_id", "host", "path", F.col("fitting.rule").alias("rule"), verdict.alias("verdict"), "bound")
