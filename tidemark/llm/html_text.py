"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element gives one line. Text that is
marked as no part of the article, such as menus, adverts or comments, leaves one empty line
behind, and lines made of links count as empty. The lengths of the lines summed over a sliding window then surge
where the article begins and dive to nothing where it ends; what lies between is kept.
Each <article> has windows of its own, as it can be the story or just a card that leads to another page. Only the
one with the page's title, or with most of its text, weighs more than other text.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import add_fields, row_function

WINDOW = 3
SURGE = 80  # characters in a window of lines
WEIGHT = SURGE  # of a character in the main article, so that a short one surges, too
LONE = 10 * SURGE  # characters that a line needs to count beside a main article, if no text is next to it

# A quote opens a value right after "=" only, as in browsers. Nothing here is read twice, however faulty the tag.
ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>|<[!?][^>]*(?:>|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|math|select|canvas|object)\b{ATTRIBUTES}"
    r"(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<attributes>{ATTRIBUTES})(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter nobr output "
    "picture progress q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset("article main".split())
OUTSIDE = frozenset("head title nav header footer aside form dialog menu button fieldset".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
# Whole class names and ids that mark what is no part of an article.
MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent "
    "gdpr notice notices alert sidebar aside menu nav navbar navigation breadcrumb breadcrumbs header masthead footer "
    "comment comments disqus reply replies share sharing social related recommended newsletter subscribe subscription "
    "signup login popup modal overlay widget toolbar pagination pager "
    "ad-box ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle cookie-banner cookie-bar cookie-consent cookie-notice "
    "site-header site-footer site-nav site-navigation page-header page-footer main-nav main-menu nav-menu nav-bar side-bar "
    "left-sidebar right-sidebar sidebar-left sidebar-right widget-area comment-list comments-area comment-form comment-body "
    "disqus_thread share-buttons social-share social-links related-posts related-articles newsletter-signup".split()
)
COMMENTS = frozenset("comment comment-body reply".split())  # each is often an article element, too
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")


def attribute_values(attributes: str) -> dict[str, str]:
    """The attributes of a tag by name, in small letters; of repeated names the first counts."""
    return {key.lower(): "".join(values).lower() for key, *values in reversed(ATTRIBUTE.findall(attributes))}


def names(found: dict[str, str]) -> set[str]:
    return {*found.get("class", "").split(), *found.get("id", "").split()}


def outside(name: str, attributes: str) -> bool:
    """Whether an element is marked as no part of the article."""
    if name in OUTSIDE:
        return True
    if name in ARTICLE or name in ("html", "body") or not attributes:
        return False
    found = attribute_values(attributes)
    hidden = "hidden" in found or found.get("aria-hidden") == "true"
    return hidden or not ROLES.isdisjoint(found.get("role", "").split()) or not MARKS.isdisjoint(names(found))


class Open:
    """The elements open at a place in a page, outermost first; each is a tuple that begins with its name."""

    def __init__(self):
        self.elements: list[tuple] = []
        self.counts: Counter[str] = Counter()

    def add(self, *element) -> None:
        self.elements.append(element)
        self.counts[element[0]] += 1

    def close(self, name: str | None = None) -> list[tuple]:
        """Close the innermost element called ``name`` and all in it, or everything; none if no such element is open."""
        closed = []
        while self.elements and (name is None or self.counts[name]):
            closed.append(self.elements.pop())
            self.counts[closed[-1][0]] -= 1
            if closed[-1][0] == name:
                break
        return closed


def outside_elements(html: str, tags: list[re.Match]) -> set[int]:
    """Which tags open an element to leave out.

    It is marked as no part of the article, and holds neither an article nor most of the page's text.
    """
    open_ = Open()  # name, tag, outside, text and articles before it
    marked: list[tuple[int, str, int, int]] = []
    size = articles = inside = at = 0

    def close(name: str | None = None) -> None:
        nonlocal inside
        for other, number, is_outside, size_before, articles_before in open_.close(name):
            inside -= other in ARTICLE
            if is_outside:
                marked.append((number, other, size - size_before, articles - articles_before))

    for number, tag in enumerate(tags):
        size += len(html[at : tag.start()].strip())
        at = tag.end()
        if not tag["name"]:
            continue
        name, attributes = tag["name"].lower(), tag["attributes"]
        if name in VOID or attributes.endswith("/"):
            continue
        if tag["close"]:
            close(name)
            continue
        is_outside = not (name == "header" and inside) and outside(name, attributes)
        if name not in ("p", "li") or is_outside:
            open_.add(name, number, is_outside, size, articles)
            inside += name in ARTICLE
            articles += name in ARTICLE and COMMENTS.isdisjoint(names(attribute_values(attributes)))
    size += len(html[at:].strip())
    close()
    return {number for number, name, held, own in marked if name == "title" or not own and held * 2 <= size}


def page_lines(html: str) -> tuple[list[str], list[bool], list[int], set[int]]:
    """The lines of a page, whether each is made of links, and its article, by number; 0 is outside of all.

    Last come the numbers of those that have a main heading.
    """
    lines, links_only, articles, titled = [], [], [], set()
    text: list[str] = []
    linked = 0
    open_ = Open()  # name, outside, article
    skip = article = links = at = count = 0

    def end_line(blank: bool = False) -> None:
        nonlocal linked
        line = " ".join(unescape("".join(text)).split())
        if line or blank:
            lines.append(line)
            links_only.append(linked * 2 > len(line))
            articles.append(count if article else 0)
        text.clear()
        linked = 0

    tags = list(TAG.finditer(html))
    left_out = outside_elements(html, tags)
    for number, tag in enumerate(tags):
        if not skip:
            text.append(html[at : tag.start()])
            linked += tag.start() - at if links else 0
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if name == "br":
            text.append(" ")
        if name not in INLINE and not skip:
            end_line()
        if name in VOID or tag["attributes"].endswith("/"):
            continue
        if tag["close"]:
            for other, was_outside, was_article in open_.close(name):
                skip, article, links = skip - was_outside, article - was_article, links - (other == "a")
        elif name not in ("p", "li"):  # these are often left open, and hold no blocks
            kind = (name, number in left_out, name in ARTICLE)
            if kind[1] and not skip and name not in INLINE:
                end_line(blank=True)
            open_.add(*kind)
            count += kind[2] and not article
            if name == "h1" and not skip:
                titled.add(count if article else 0)
            skip, article, links = skip + kind[1], article + kind[2], links + (name == "a")
        elif number in left_out:
            open_.add(name, True, False)
            skip += 1
    if not skip:
        text.append(html[at:])
    end_line()
    return lines, links_only, articles, titled


def main_article(lengths: list[int], articles: list[int], titled: set[int]) -> int:
    """The article that alone has a main heading, or else that with over half of the text; 0 if there is none."""
    if len(titled) == 1 and 0 not in titled:
        return min(titled)
    sizes: Counter[int] = Counter()
    for article, length in zip(articles, lengths, strict=True):
        sizes[article] += length
    return next((a for a, size in sizes.most_common(1) if size * 2 > sizes.total()), 0)


def line_weights(lines: list[str], links_only: list[bool], articles: list[int], titled: set[int]) -> list[int]:
    """What each line adds to the windows that it is in."""
    lengths = [0 if linked else len(line) for line, linked in zip(lines, links_only, strict=True)]
    main = main_article(lengths, articles, titled)
    if not main:
        return lengths
    weights = []
    for i, (line, length, article) in enumerate(zip(lines, lengths, articles, strict=True)):
        beside = any(0 <= j < len(lines) and lengths[j] and articles[j] == article for j in (i - 1, i + 1))
        weights.append(len(line) * WEIGHT if article == main else length if beside or length >= LONE else 0)
    return weights


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block."""
    lines, links_only, articles, titled = page_lines(html or "")
    weights = line_weights(lines, links_only, articles, titled)
    sums = [sum(w for w, a in zip(weights[i : i + WINDOW], articles[i : i + WINDOW], strict=True) if a == articles[i]) for i in range(len(lines))]
    surge = max(1, min(SURGE, max(sums, default=0)))
    kept: list[str] = []
    last: dict[int, int] = {}  # the last line kept of each article; a whole window without text is a dive
    for i, (line, weight, article) in enumerate(zip(lines, weights, articles, strict=True)):
        before = last.get(article, -WINDOW - 1)
        if weight and (sums[i] >= surge or i - before <= WINDOW):
            # Up to a dive all text counts, also a paragraph that is one link.
            if i - before <= WINDOW:
                kept += [lines[j] for j in range(before + 1, i) if lines[j] and articles[j] == article]
            kept.append(line)
            last[article] = i
    return "\n".join(kept)


def extract_text(df: DataFrame, html: str = "html") -> DataFrame:
    """``df`` with the main text of each page in ``text`` and its length in ``n_chars``.

    Character references are decoded, and white space within a block becomes one
    space. A null or empty page, and one without an article, has an empty text.
    Columns with these names are replaced; others stay.
    """

    def extract(value: str | None) -> tuple[str, int]:
        text = main_text(value)
        return text, len(text)

    return add_fields(df, row_function(extract, "text string, n_chars long")(html), ["text", "n_chars"])
