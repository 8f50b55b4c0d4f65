"""Extract the main text of web pages with the help of the template that pages of a host share.

A page is cut into tokens: the places of its elements (the tags and classes from the body down) and its blocks of text.
Within a host, tokens with the same occurrence vector (as often on every page) form a class. A class that holds element
places belongs to the template, and nests in the class of the elements around it; text in such a class is fixed wording
of the template. What remains are the slots. The main text is what stands in the slots of the article, or of the whole
body if a page marks none, without elements that serve another purpose: menus, headers, footers, sidebars, notices,
adverts, forms, comments and the like, known by their tag or by a class, id or role that names nothing else. Of an
article's own header the headings stay.

Occurrence vectors are compared by a sum of page hashes, so a host is counted by many tasks, whatever its size. Wording
is only taken for fixed if it stands on several pages with different texts: copies of one page prove nothing. Within a marked
article, only wording that every page of the host has, at a place that never holds another text, belongs to the template, such
as a call to share the article. Its headings, and passages that some pages quote, stay.

A null page is empty. Every input row gives a row, also if ids repeat. Other columns of the input are not looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.llm.common import broadcast_if_small, stored
from aerostar.llm.url_rules import url_host

#: Different pages of a host that must share a wording before it counts as fixed.
MIN_PAGES = 5

#: The attributes of a tag up to its end. A tag without an end stops where the next one starts, so that broken pages are
#: read in one go.
REST = r"(?:(?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+|[^<>]*+)(?:>|(?=<))"
#: Comments, pictures without content, elements whose content is no markup (to their end tag, or else the page's end), and
#: tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?:[\s/](?:[^<>\"']|\"[^\"]*\"|'[^']*')*+(?<=/))>"
    rf"|<(script|style|noscript|template|textarea|title|svg|iframe)(?=[\s/>]){REST}.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({REST})"
    r"|<[!?][^<>]*>",
    re.I | re.S,
)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that serve another purpose than the text.
ASIDE_TAGS = frozenset("aside button dialog footer form head header menu nav object select".split())
#: Words that say the same if a class, id or role is made of them, alone or with ``PLACE_WORDS``.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies "
    "disclaimer disqus footer header menu nav navbar navigation newsletter notice notices popup promo promoted related "
    "replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that only tell such elements apart, as in ``site-footer``. ``has-sidebar`` or ``header-fixed`` are no such names.
PLACE_WORDS = frozenset(
    "area bar block body bottom box container content global group inner item left links list main page primary right "
    "secondary section signup site slot top unit wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HEADING_PLACE = r"(^|/)h[1-6](\.[^/]*)?$"
#: Elements that stand in a line of text; all others begin and end a block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be missing: each ends where the next block begins.
OPEN_TAGS = frozenset("p li dt dd option tr td th".split())
MAIN_TAGS = frozenset(("article", "main"))


def names_aside(labels: list[list[str]]) -> bool:
    """Whether a class, id or role, given by its words, says that an element serves another purpose than the text."""
    return any(not ASIDE_WORDS.isdisjoint(words) and ASIDE_WORDS.union(PLACE_WORDS).issuperset(words) for words in labels)


def page_blocks(html: str | None) -> tuple[list[tuple[str, str, bool]], list[str]]:
    """Blocks of a page's text as (place, text, whether in a marked article), and the places of its elements."""
    html = html or ""
    blocks: list[tuple[str, str, bool]] = []
    places: list[str] = []
    stack: list[tuple[str, str]] = []
    held: list[str] = []
    aside, at = 0, 0  # aside: the height of the stack at the element that is being left out

    def flush() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        tags = {t for t, _ in stack}
        if text and ("header" not in tags or tags & HEADINGS):
            blocks.append(("/".join(x for _, x in stack), text, bool(tags & MAIN_TAGS)))

    for m in MARKUP.finditer(html):
        if not aside:
            held.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br" and not aside:
            held.append(" ")
        if not tag or tag in VOID_TAGS and tag != "hr":
            continue
        labels = []
        if not m[2] and "=" in m[4]:
            names = " ".join("".join(x) for x in LABELS.findall(m[4])).lower().split()
            labels = [re.findall(r"[a-z]+", name) for name in names]
        if tag in INLINE_TAGS and not aside and not names_aside(labels):
            if not m[2] or not any(t == tag for t, _ in stack):
                continue
        if not aside:
            flush()
        if m[2]:
            height = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if height is not None:
                del stack[height:]
        elif tag != "hr" and not (tag in INLINE_TAGS and aside):
            if stack and stack[-1][0] in OPEN_TAGS and (tag == stack[-1][0] or stack[-1][0] == "p"):
                stack.pop()
            if len(stack) < aside:
                aside = 0
            own_header = tag == "header" and any(t in MAIN_TAGS for t, _ in stack)
            stack.append((tag, ".".join([tag, *(word for words in labels for word in words)])))
            if not aside:
                places.append("/".join(x for _, x in stack))
                if tag in ASIDE_TAGS and not own_header or tag not in MAIN_TAGS | {"body", "html"} and names_aside(labels):
                    aside = len(stack)
        if len(stack) < aside:
            aside = 0
    if not aside:
        held.append(html[at:])
        flush()
    return blocks, places


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parsed = [page_blocks(html) for html in batch["html"]]
        yield pd.DataFrame({
            "page_id": batch["page_id"], "url": batch["url"], "host": batch["host"],
            "blocks": [[{"place": p, "text": t, "main": m} for p, t, m in blocks] for blocks, _ in parsed],
            "places": [places for _, places in parsed]})


def fixed_wording(parsed: DataFrame) -> DataFrame:
    """Per host the hashes of text blocks that belong to its template: host, fixed (array) and, of these, fixed_in_articles: the
    wording that stands on every page, equally often, at a place that holds no other text."""
    page = F.xxhash64("blocks").alias("page")
    texts = F.transform("blocks", lambda b: F.struct(F.xxhash64(b["place"], b["text"]).alias("token"),
                                                     F.xxhash64(b["place"]).alias("place")))
    root = F.lit("")  # stands once on every page
    places = F.transform(F.concat(F.array(root), "places"), lambda p: F.struct(F.xxhash64(p).alias("token"),
                                                                               F.lit(None).cast("long").alias("place")))
    tokens = parsed.where(F.size("blocks") + F.size("places") > 0).select(
        "host", page, F.explode(F.concat(texts, places)).alias("t")).select("host", "page", "t.*")
    wording = tokens.where("place is not null")
    vectors = (
        tokens.groupBy("host", "token", "place")
        .agg(F.count("*").alias("n"), F.sum(F.col("page").cast("decimal(20,0)")).alias("vector"))
        .where(F.col("n") >= MIN_PAGES)
    )
    template = vectors.where("place is null").groupBy("host", "n", "vector").agg(
        F.max(F.col("token") == F.xxhash64(root)).alias("everywhere"))
    slots = wording.groupBy("host", "place").agg((F.min("token") != F.max("token")).alias("varies"))
    candidates = stored(
        vectors.where("place is not null").join(template, ["host", "n", "vector"]).join(slots, ["host", "place"])
        .select("host", "token", F.expr("everywhere and not varies").alias("always")), "wording")
    return (
        wording.join(broadcast_if_small(candidates), ["host", "token"])
        .select("host", "token", "always", "page").distinct()
        .groupBy("host", "token", "always").agg(F.count("*").alias("pages")).where(F.col("pages") >= MIN_PAGES)
        .groupBy("host").agg(F.collect_set("token").alias("fixed"),
                             F.collect_set(F.when(F.col("always"), F.col("token"))).alias("fixed_in_articles"))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages(page_id, url, html)``: page_id, url, text (blocks joined by line breaks) and n_chars."""
    id_type = pages.schema["page_id"].dataType.simpleString()
    parsed = stored(
        pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host")).mapInPandas(
            _parse, f"page_id {id_type}, url string, host string, "
                    "blocks array<struct<place: string, text: string, main: boolean>>, places array<string>"), "parsed")
    fixed = broadcast_if_small(stored(fixed_wording(parsed), "fixed"))
    marked = F.exists("blocks", lambda b: b["main"])

    def in_template(b: Column, wording: str) -> Column:
        return F.coalesce(F.array_contains(wording, F.xxhash64(b["place"], b["text"])), F.lit(False))

    own = F.when(marked, F.filter("blocks", lambda b: b["main"] & (
        b["place"].rlike(HEADING_PLACE) | ~in_template(b, "fixed_in_articles")))).otherwise(
        F.filter("blocks", lambda b: ~in_template(b, "fixed")))
    text = F.array_join(F.transform(own, lambda b: b["text"]), "\n")
    return parsed.join(fixed, "host", "left").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
