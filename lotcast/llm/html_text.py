"""Extract the article text of web pages as the best-scoring stretch of the page.

Reading a page from start to end, words score positive and tags negative. The contiguous
stretch with the highest total is the article: a linear scan finds it. How much a tag costs,
by its name and class, is learned from pages whose markup names the article: tags that occur
inside articles cost next to nothing, tags of menus, adverts and footers as much as many
words. Afterwards the stretch is completed to the article elements that it lies in, and parts
in it that are never article text (forms, adverts, comments and the like) are taken out.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.llm.staging import corpus_table

LABELLED_PAGES = 2000  # most pages that the tag costs are learned from
WORDS_PER_NAT = 8.0  # words that outweigh a tag e times as common outside articles
SELDOM = 0.01  # added to a tag's number per page inside and outside, so neither is zero
LEAST_COST = 0.01
TEXT_TAG_COST = 2.0  # most that tags of running text, lists and tables cost
OTHER_COST = 1.0  # of a tag that no labelled page has

# Outside quotes a tag ends at the next "<" at the latest, so a page is read in linear time.
TAG_REST = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b{TAG_REST}>.*?(?:</\1\s*>|\Z)"
    rf"|<[!?][^<>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)({TAG_REST})>",
    re.S | re.I,
)
ARTICLE = ("article", "main")
LEFT_OUT = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Words in the class, id or role of parts that aren't article text.
NAMED_OUT = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies"
    " consent disclaimer footer login masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related"
    " replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
TEXT_TAGS = INLINE | set("p br hr img h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tr td th blockquote pre figure figcaption".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())


def _left_out(name: str, attributes: str, in_article: bool) -> bool:
    if name in LEFT_OUT or name == "header" and not in_article:
        return True
    if name in ARTICLE or name in ("html", "body"):
        return False
    return bool(NAMED_OUT & _names(attributes))


def _names(attributes: str) -> set[str]:
    """Words in the class, id and role of a tag."""
    named = " ".join(a or b or c for a, b, c in NAMED.findall(attributes))
    return set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()))


def _beside_article(name: str, attributes: str) -> bool:
    """Links, menus, comments and the like: their words don't tell where the article is."""
    if name == "a" or name in LEFT_OUT and name != "form":
        return True
    names = _names(attributes) if "comment" in attributes.lower() else set()
    return bool(names & {"comment", "comments"}) and not names & {"no", "has", "with", "without"}


def _wrappers(tokens: list[list]) -> Callable[[int], bool]:
    """Tells whether the closed element at a position of ``tokens`` wraps the page's article:
    it holds the main element, the longest article element or most of the words."""
    words, until = [0], 0
    for i, (tag, text, attributes, close) in enumerate(tokens):
        if close > until and _beside_article(tag, attributes):
            until = close
        words.append(words[-1] + (len(text.split()) if i >= until else 0))
    size = lambda i: words[tokens[i][3] if tokens[i][3] >= 0 else -1] - words[i]
    mains = [i for i, token in enumerate(tokens) if token[0] == "main"]
    # Teasers in a sidebar and comments are often article elements too.
    articles = [i for i, token in enumerate(tokens) if token[0] == "article" and (size(i) or not words[-1])]
    article = max(articles or mains, key=size, default=-1)
    end = tokens[article][3] if article >= 0 and tokens[article][3] >= 0 else len(tokens)
    # What stands beside the article isn't a wrapper, however long: an advert can be longer.
    held = sorted([article, *mains])
    holds = lambda i: (k := bisect_right(held, i)) < len(held) and held[k] < tokens[i][3]
    return lambda i: holds(i) or article < i < end and 2 * size(i) > words[-1]


def read_page(page: str) -> tuple[list[list], list[bool], list[bool]]:
    """Tokens of a page in order, whether each lies in an article, and whether it is left out.

    A token is [tag, text, attributes, end]: a text has no tag, an end tag starts with a slash
    and has the attributes of its start tag, and ``end`` is the place of a start tag's end tag
    (-1 without one). Elements are left out with all they hold, unless they wrap the page's
    article; one that is never closed stays, so a missing end tag can't swallow the page.
    """
    tokens: list[list] = []
    opened: dict[str, list[int]] = {}
    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            tokens.append(["", page[at : m.start()], "", -1])
        at = m.end()
        if m[3]:
            name, attributes = m[3].lower(), m[4]
            if m[2]:
                if opened.get(name):
                    start = tokens[opened[name].pop()]
                    start[3], attributes = len(tokens), start[2]
                name = "/" + name
            elif name not in VOID:
                opened.setdefault(name, []).append(len(tokens))
            tokens.append([name, "", attributes, -1])
    if at < len(page):
        tokens.append(["", page[at:], "", -1])
    wraps_article = _wrappers(tokens)
    in_article, left_out, inside, until = [], [], 0, -1
    for i, (tag, _, attributes, close) in enumerate(tokens):
        if i > until and tag.lstrip("/") in ARTICLE:
            inside = max(0, inside + (-1 if tag[0] == "/" else 1))
        if i > until and close >= 0 and _left_out(tag, attributes, inside > 0) and not wraps_article(i):
            until = close
        in_article.append(inside > 0)
        left_out.append(i <= until)
    return tokens, in_article, left_out


def tag_keys(tag: str, attributes: str) -> list[str]:
    """What a tag's cost is looked up by: its name, or its name with each word of its class."""
    tag = tag.lstrip("/")
    return [f"{tag}.{name}" for name in sorted(_names(attributes) - {""})] or [tag]


def tag_cost(tag: str, attributes: str, costs: dict[str, float], other: float) -> float:
    """Words that outweigh a tag; tags that name an article cost nothing."""
    if tag.lstrip("/") in ARTICLE:
        return 0.0
    return max([costs[key] for key in tag_keys(tag, attributes) if key in costs], default=other)


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest positive sum; the first and
    longest of equal ones, (0, 0) if no score is positive."""
    best, total, start, found = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > best or total == best > 0 and start == found[0]:
            best, found = total, (start, i + 1)
    return found


def article_text(page: str | None, costs: dict[str, float], other: float = OTHER_COST) -> str:
    """The article of a page, blanks collapsed; ``other`` is the cost of tags not in
    ``costs``."""
    tokens, _, left_out = read_page(page or "")
    scores = [-tag_cost(tag, attributes, costs, other) if tag else float(len(text.split())) for tag, text, attributes, _ in tokens]
    start, end = best_stretch(scores)
    if not any(score > 0 and not out for score, out in zip(scores[start:end], left_out[start:end])):
        # Comments or an advert outweigh a short article: look again without their words.
        start, end = best_stretch([0.0 if out and score > 0 else score for score, out in zip(scores, left_out)])
    first, last = start, end
    for i, (tag, _, _, close) in enumerate(tokens):
        if tag in ARTICLE and not left_out[i] and i < end and close >= start:
            first, last = min(first, i), max(last, close)
    pieces = [
        html.unescape(text) if not tag else "" if tag.lstrip("/") in INLINE else " "
        for (tag, text, _, _), out in zip(tokens[first:last], left_out[first:last])
        if not out or tag and tag.lstrip("/") not in INLINE
    ]
    return " ".join("".join(pieces).split())


def tag_costs(pages: DataFrame, most: int = LABELLED_PAGES) -> dict[str, float]:
    """Cost in words of each tag, by name and class, from up to ``most`` pages with an article
    element.

    Numbers per page inside and outside articles are compared, so costs don't depend on how
    many pages there are. Pages are chosen by a hash of ``page_id``. Without any such page the
    result is empty.
    """
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select("page_id")
    chosen = marked.orderBy(F.xxhash64("page_id"), "page_id").limit(most)
    labelled = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id", "left_semi")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for page in frame["html"]:
                tokens, in_article, _ = read_page(page)
                seen[("", False)] += 1
                seen.update((key, inside) for (tag, _, attributes, _), inside in zip(tokens, in_article) if tag for key in tag_keys(tag, attributes))
        yield pd.DataFrame([(key, inside, n) for (key, inside), n in seen.items()], columns=["key", "inside", "n"])

    totals = labelled.mapInPandas(count, "key string, inside boolean, n long").groupBy("key").pivot("inside", [True, False]).sum("n")
    found = {key: (inside or 0, outside or 0) for key, inside, outside in totals.collect()}  # bounded by the sample
    n_pages = found.pop("", (0, 0))[1]
    costs = {}
    for key, (inside, outside) in found.items():
        cost = WORDS_PER_NAT * math.log((outside / n_pages + SELDOM) / (inside / n_pages + SELDOM))
        costs[key] = max(LEAST_COST, min(cost, TEXT_TAG_COST) if key.split(".")[0] in TEXT_TAGS else cost)
    return costs


def main_text(pages: DataFrame, costs: dict[str, float] | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row.

    Character references are decoded, blanks become one space, blocks are joined by one
    space. Null and empty pages and pages without text give an empty text. Repeated rows
    are extracted each; other columns are ignored.
    """
    costs = tag_costs(pages) if costs is None else costs

    @F.pandas_udf("string")
    def extract(page: pd.Series) -> pd.Series:
        return page.map(lambda p: article_text(p, costs))

    rows = pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Article text of every page."""
    return main_text(corpus_table(spark, sf_dir, "pages"))
