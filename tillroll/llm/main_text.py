"""Extract the main text of web pages as the best-scoring contiguous region of their markup.

A page is a row of words and tags.  Words score 1, or 0 within menus, adverts and the like;
tags cost more the more often they stand outside of the main text that other pages label.  One
scan finds the contiguous region with the highest sum.  Its blocks are the text, without
what lies in menus, adverts and the like inside of it.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The beginning of a comment, a tag, or a declaration; a `<` elsewhere is text.
OPENING = re.compile(r"<(?:!--|!\[CDATA\[|(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)|[!?/])")
# The rest of a tag, with quoted values and without.
QUOTED_REST = re.compile(r"""((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>""")
PLAIN_REST = re.compile(r"([^>]*+)>")
# Elements whose content is no text.  The first ones hold no tags either, so one that is not
# closed goes on to the end of the page; of others, only the tag itself is left out then.
RAW_ELEMENTS = frozenset("script style title textarea".split())
TEXTLESS_ELEMENTS = RAW_ELEMENTS | frozenset("template noscript iframe object svg math select".split())
CLOSINGS = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>", re.IGNORECASE) for name in TEXTLESS_ELEMENTS}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements that stay within a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label "
                   "mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold the main text where a page names it.
MAIN = frozenset(("article", "main"))
# Elements that never hold main text, and words in a class, id or role that say the same.
ASIDE_ELEMENTS = frozenset("nav footer aside form button dialog menu head".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disclaimer disqus footer gdpr login menu modal nav "
    "navbar navigation newsletter notice notices notification overlay pagination popup promo promotion "
    "recommended related replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())
LABELLED_PAGES = 2000


def _is_aside(name: str, attributes: str, in_main: bool) -> bool:
    if name in ASIDE_ELEMENTS or name == "header" and not in_main:
        return True
    if name in ("html", "body") or not attributes:
        return False
    words = {w for m in NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
    return not words.isdisjoint(("comment", "comments") if name in MAIN else ASIDE_WORDS)


def markup(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """The tags of a page in order: (text before it, name, whether it ends an element, attributes).

    Comments and elements without text have an empty name, as has what ends the page.  Time
    is in proportion to the page however it is malformed: once no end is found for a comment,
    a quoted value or an element, none is looked for again.
    """
    at, text_from, rest_of_tag = 0, 0, QUOTED_REST
    missing: set[str] = set()

    def end_of(what: str, closing: re.Pattern[str] | str, start: int) -> int:
        """Where what begins before `start` ends, or -1."""
        if what in missing:
            return -1
        if isinstance(closing, str):
            found = page.find(closing, start)
            end = found + len(closing) if found >= 0 else -1
        else:
            match = closing.search(page, start)
            end = match.end() if match else -1
        if end < 0:
            missing.add(what)
        return end

    while opening := OPENING.search(page, at):
        text, name = page[text_from:opening.start()], (opening["name"] or "").lower()
        if not name:
            closing = {"<!--": "-->", "<![CDATA[": "]]>"}.get(opening[0], ">")
            # A comment may be as short as `<!-->`.
            end = end_of(closing, closing, opening.start() + 2 if closing == "-->" else opening.end())
            at = end if end >= 0 else end_of(">", ">", opening.end())
            if at < 0:
                break
            text_from = at
            yield text, "", False, ""
            continue
        rest = rest_of_tag.match(page, opening.end())
        if rest is None and rest_of_tag is QUOTED_REST:
            # A quote is open up to the end of the page: from here on quotes mean nothing.
            rest_of_tag = PLAIN_REST
            rest = rest_of_tag.match(page, opening.end())
        if rest is None:
            break
        at = rest.end()
        if name in TEXTLESS_ELEMENTS and not opening["end"]:
            if not rest[1].endswith("/"):
                end = end_of(name, CLOSINGS[name], at)
                at = len(page) if end < 0 and name in RAW_ELEMENTS else max(at, end)
            name = ""
        text_from = at
        yield text, name, bool(opening["end"]), rest[1]
    yield page[text_from:], "", False, ""


def _main_forms(tags: list[tuple[str, str, bool, str]]) -> set[int]:
    """Places of the tags that begin a form with over half of the page's words."""
    if all(name != "form" for _, name, _, _ in tags):
        return set()
    words = list(accumulate(len(text.split()) for text, _, _, _ in tags))
    found, after = set(), words[-1]
    for i in range(len(tags) - 1, -1, -1):
        _, name, ends, _ = tags[i]
        if name == "form" and ends:
            after = words[i]
        elif name == "form" and 2 * (after - words[i]) > words[-1]:
            found.add(i)
    return found


def pieces(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """The page's tags and texts in order: (tag name, text, within an aside, within main).

    A class such as `has-sidebar` may stand on what wraps the main text, and a form may wrap the
    whole page.  So an article or main element in them is no aside, unless it stands in another
    article or in an element that never holds main text; nor is a form with most of the words.
    """
    tags = list(markup(page))
    main_forms = _main_forms(tags)
    open_elements: list[tuple[str, bool, bool, bool]] = []
    open_names: Counter[str] = Counter()
    for i, (text, name, ends, attributes) in enumerate(tags):
        _, aside, main, settled = open_elements[-1] if open_elements else ("", False, False, False)
        if text:
            yield "", text, aside, main
        if not name:
            continue
        if ends:
            while open_names[name]:
                closed = open_elements.pop()[0]
                open_names[closed] -= 1
                if closed == name:
                    break
        elif name not in VOID:
            own = _is_aside(name, attributes, main)
            if name == "form" and not aside and not open_names["form"]:
                own = i not in main_forms
            open_elements.append((
                name, own or aside and (settled or name not in MAIN), main or name in MAIN,
                settled or name == "article" or own and (name == "header" or name in ASIDE_ELEMENTS and name != "form")))
            open_names[name] += 1
        yield name, "", aside, main


def tag_costs(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """What a tag costs, from how often it stands inside and outside of labelled main texts.

    The cost is the log odds of standing outside, kept between 0.01 and 1.  A tag that bounds
    a labelled main text costs 50: the region ends there unless far more text follows.
    """
    costs = {}
    for name, (inside, outside) in counts.items():
        costs[name] = min(1.0, max(0.01, math.log((outside + 1) / (inside + 1))))
    return costs | dict.fromkeys(MAIN, 50.0)


def count_tags(page: str | None) -> Counter:
    """How often each tag stands inside and outside of the labelled main text of a page."""
    found = [(name, main) for name, _, _, main in pieces(page or "") if name and name not in MAIN]
    return Counter(found) if any(main for _, main in found) else Counter()


def learn_tag_costs(pages: DataFrame, labelled: int = LABELLED_PAGES) -> dict[str, float]:
    """Learn tag costs from pages that label their main text as `article` or `main`.

    About `labelled` pages are learned from, those first by a hash of page_id and html, so equal
    tables teach equal costs.  The hashes alone tell which; the pages stay in their tasks, and
    only sums per tag reach the driver.
    """
    found = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select(
        "html", F.xxhash64("page_id", "html").alias("order"))
    last = found.select("order").orderBy("order").limit(labelled).agg(F.max("order")).first()[0]
    sample = found.where(F.col("order") <= F.lit(last))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = sum(map(count_tags, batch["html"]), Counter())
            yield pd.DataFrame([(name, main, n) for (name, main), n in total.items()], columns=["name", "main", "n"])

    sums = sample.mapInPandas(count, "name string, main boolean, n long").groupBy("name").agg(
        F.sum(F.when(F.col("main"), F.col("n")).otherwise(0)).alias("inside"),
        F.sum(F.when(F.col("main"), 0).otherwise(F.col("n"))).alias("outside"))
    # Names of tags are free text: only those seen in ten pages or more matter here.
    return tag_costs({r["name"]: (r["inside"], r["outside"]) for r in sums.where("inside + outside >= 10").collect()})


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The main text of one page, its blocks joined by line breaks; empty if there is none."""
    parts = list(pieces(page or ""))
    best, best_from, best_to = 0.0, 0, 0
    total, since = 0.0, 0
    for i, (name, text, aside, main) in enumerate(parts):
        if name:
            total -= costs.get(name, 0.5) if name in MAIN or not main else 0.01
        elif not aside:
            total += len(text.split())
        if total <= 0:
            total, since = 0.0, i + 1
        elif total > best:
            best, best_from, best_to = total, since, i + 1
    blocks, line = [], []
    for name, text, aside, _ in parts[best_from:best_to]:
        if name == "br":
            line.append(" ")
        elif name and name not in INLINE:
            blocks.append("".join(line))
            line = []
        elif not aside:
            line.append(text)
    blocks.append("".join(line))
    texts = (" ".join(html.unescape(block).split()) for block in blocks)
    return "\n".join(text for text in texts if text)


def extract_main_text(pages: DataFrame, costs: dict[str, float]) -> DataFrame:
    """The main text of every page.

    Args:
        pages: page_id, url and html; other columns are ignored.
        costs: cost of each tag by name, as `learn_tag_costs` finds them.

    Returns page_id, url, text and n_chars (code points of the text).  A null or empty html,
    or one without words, has an empty text.  Character references are decoded once, white
    space within a block becomes one space, and blocks are joined by one line break.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, costs) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(text) for text in texts]})

    ids = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(
        extract, f"page_id {ids}, url string, text string, n_chars long")


def extract_all_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of the whole `pages` table with tag costs learned from it."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_main_text(pages, learn_tag_costs(pages))
