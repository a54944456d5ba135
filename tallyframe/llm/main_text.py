"""Extract the main text of web pages as a maximum-scoring run of their blocks.

A page is read as a sequence of words and tags.  Each word scores one point and each tag costs some,
so the best run is the stretch with much text and little page structure.  One linear scan finds it.

What a tag costs is learnt from pages that label their own main text with a single ``<article>`` or
``<main>``: as many words as the tag is seen outside the main text for each time it is seen inside.
Elements that are never part of an article, such as menus, forms, adverts or readers' comments, count
neither as words nor as tags, wherever on the page they stand.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyframe.llm.rows import with_text_columns
from tallyframe.llm.samples import bounded_sample
from tallyframe.llm.storage import table
from tallyframe.session import ship_package

#: Most pages to learn tag costs from, and how often a tag must occur in them.
SAMPLE, LEAST_SEEN = 20_000, 20
#: Cost of a tag before anything is learnt: little for tags of running text, more for page structure.
USUAL_COST = 3.25
TEXT_COSTS = dict.fromkeys(["p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "br", "b", "strong", "i", "em", "u", "s", "q",
                            "span", "small", "sub", "sup", "code", "cite", "abbr", "mark", "time", "img", "figure", "figcaption", "wbr"], 0.1)
TEXT_COSTS |= {"a": 0.5, "li": 0.5, "ul": 1.0, "ol": 1.0, "td": 0.5, "th": 0.5, "tr": 0.5}

#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
#: Elements without an end tag, and those whose content is no markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript template iframe svg math object audio video canvas select button".split())
#: Elements, and words in the names of others, that stand for parts of a page outside its article.
FURNITURE = frozenset("nav footer aside form menu dialog".split())
FURNITURE_WORDS = frozenset("""ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored sponsors promo promotion banner
    cookie cookies consent gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription signup login
    comment comments commentlist reply replies respond disqus discussion share sharing social nav navbar navigation menu breadcrumb
    breadcrumbs pagination pager sidebar widget widgets related recommended recommendations trending search toolbar masthead footer
    colophon copyright complementary contentinfo tooltip""".split())
HEADERS = frozenset("header site-header main-header top-header topbar".split())
#: Such words before another say that a page has or lacks a part, not that this is one.
ABOUT_OTHERS = frozenset("has with no without is".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<[/A-Za-z][^<>]*+>|<[!?][^>]*+>""", re.S)
_ATTRIBUTE = re.compile(r"""([A-Za-z-]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_FORM_CONTENT = re.compile(r"</form|<(?:h1|article|main)\b", re.I)


@lru_cache(1 << 14)
def _role(name: str, attributes: str) -> str:
    """Whether an element is ``furniture``, a ``header`` (furniture outside an article), or neither."""
    if name in ("html", "body", "main"):
        return ""
    found = "furniture" if name in FURNITURE else "header" if name == "header" else ""
    for match in _ATTRIBUTE.finditer(attributes):
        key, value = match[1].lower(), match[2] or match[3] or match[4] or ""
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return "furniture"
        for label in value.split() if key in ("class", "id", "role") else ():
            parts = [p.lower() for p in _PART.findall(label)]
            if parts and parts[0] not in ABOUT_OTHERS and not FURNITURE_WORDS.isdisjoint((parts[0], parts[-1])):
                return "furniture"
            if label.lower() in HEADERS:
                found = found or "header"
    return found


def page_tokens(page: str) -> Iterator[tuple[str, str]]:
    """The page outside its furniture: ``("", text)`` and ``(tag, "")``, end tags with their slash."""
    end = 0
    open_names, names, hidden = [], Counter(), None  # hidden: how many elements are open around the furniture

    def close(depth: int) -> None:
        nonlocal hidden
        while len(open_names) > depth:
            names[open_names.pop()] -= 1
        if hidden is not None and depth <= hidden:
            hidden = None

    while match := _TOKEN.search(page, end):
        if hidden is None and match.start() > end:
            yield "", page[end:match.start()]
        end = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if match[1]:
            seen = hidden is None
            if names[name]:
                depth = len(open_names) - 1
                while open_names[depth] != name and (name in BLOCKS or open_names[depth] not in BLOCKS):
                    depth -= 1
                if open_names[depth] == name:
                    close(depth)
            if seen:
                yield "/" + name, ""
            continue
        if name in RAW:
            if not match[3].endswith("/"):
                finish = re.compile(f"</{name}[^>]*+>", re.I).search(page, end)
                end = finish.end() if finish else len(page)
            continue
        if name in VOID:
            if hidden is None:
                yield name, ""
            continue
        while open_names and (open_names[-1] == "p" and name in BLOCKS or open_names[-1] == name and name in ("li", "dt", "dd", "tr", "td")):
            close(len(open_names) - 1)
        if hidden is None:
            role = _role(name, match[3])
            if role == "header" and (names["article"] or names["main"]):
                role = ""
            if role and name == "form":
                content = _FORM_CONTENT.search(page, end)
                role = "" if content and content[0][1] != "/" else role  # a form around the whole page
            if role:
                hidden = len(open_names)
            else:
                yield name, ""
        open_names.append(name)
        names[name] += 1
    if hidden is None and end < len(page):
        yield "", page[end:]


def main_text(page: str, costs: Mapping[str, float]) -> str:
    """The best run of blocks, one a line."""
    blocks, parts, gap, inline = [], [], 0.0, 0.0
    for tag, text in [*page_tokens(page), ("p", "")]:
        if not tag:
            parts.append(text)
            continue
        name = tag.lstrip("/")
        cost = costs.get(name, TEXT_COSTS.get(name, USUAL_COST))
        if name not in BLOCKS:
            inline += cost
            if name in ("br", "td", "th"):
                parts.append(" ")
            continue
        words = html.unescape("".join(parts)).split()
        if words:
            line = " ".join(words)
            # Scripts without spaces have few, long words.
            blocks.append((gap, max(len(words), len(line) // 10) - inline, line))
            gap = 0.0
        gap += cost
        parts, inline = [], 0.0
    best, found, score, start = 0.0, (0, 0), 0.0, 0
    for i, (gap, points, _) in enumerate(blocks):
        score -= gap
        if score <= 0:
            score, start = 0.0, i
        score += points
        if score > best:
            best, found = score, (start, i + 1)
    return "\n".join(line for _, _, line in blocks[slice(*found)])


def _labelled_tags(page: str) -> Iterator[tuple[str, bool]]:
    """Every tag of a page with one labelled main text, and whether it lies inside that."""
    tags = [tag for tag, _ in page_tokens(page) if tag]
    label = next((name for name in ("article", "main") if tags.count(name) == 1 and tags.count("/" + name) == 1), None)
    if label:
        first, last = tags.index(label), tags.index("/" + label)
        yield from ((tag.lstrip("/"), first < i < last) for i, tag in enumerate(tags))


def learnt_costs(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """What each tag costs, from the pages that label their main text; ``{}`` if none does."""
    ship_package(pages.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(tag for batch in batches for page in batch.column(0) for tag in _labelled_tags(page.as_py() or ""))
        yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in seen], pa.string()), pa.array([i for _, i in seen], pa.bool_()),
                                          pa.array(seen.values(), pa.int64())], names=["tag", "inside", "n"])

    counts = pages.select(F.col(f"`{html_col}`").cast("string")).mapInArrow(count, "tag string, inside boolean, n long")
    by_tag = counts.groupBy("tag").agg(F.sum(F.expr("if(inside, n, 0)")).alias("inside"), F.sum(F.expr("if(inside, 0, n)")).alias("outside"))
    rows = by_tag.filter(F.col("inside") + F.col("outside") >= LEAST_SEEN).collect()
    return {r.tag: (r.outside + TEXT_COSTS.get(r.tag, USUAL_COST)) / (r.inside + 1) for r in rows}


def with_main_text(pages: DataFrame, costs: Mapping[str, float], html_col: str = "html") -> DataFrame:
    """``pages`` with the main text of each page as ``text``, and its length ``n_chars`` in characters.

    Character references are decoded, white space within a block becomes one space, and blocks are joined
    by line breaks.  A null or empty page, or one without words, has an empty text; a page without tags is
    one block.  Broken markup is read as far as it goes, and a page of any length is read whole.  Of equally
    good runs the first counts.  Columns called ``text`` or ``n_chars`` are replaced.
    """
    added = StructType([StructField("text", StringType()), StructField("n_chars", LongType())])
    costs = dict(costs)

    def extract(found: list[str | None]) -> list[list]:
        texts = [main_text(page or "", costs) for page in found]
        return [texts, [len(text) for text in texts]]

    return with_text_columns(pages, html_col, added, extract)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with tag costs learnt from a bounded sample of the pages."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return with_main_text(pages, learnt_costs(bounded_sample(pages, "page_id", SAMPLE))).select("page_id", "url", "text", "n_chars")
