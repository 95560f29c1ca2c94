"""Extract the main text of web pages by the tag paths of their text.

A page's article fills a few root-to-leaf tag paths with long, punctuated text;
menus and notices have many short texts on theirs.  Text length and
punctuation per path, smoothed along the page and combined, tell them apart.
The best path decides on every page: if it lies in an article or main element,
that element is the article; otherwise it is the innermost element around all
paths above the threshold, with the headings right before it.  All of its text
is taken, short paragraphs and headings included, but for elements that never
hold an article's text.
"""

from __future__ import annotations

import html
import os
import re
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from kopascore.llm.texts import read_corpus

#: Elements whose content isn't text of the page.
RAW = ["script", "style", "textarea", "title", "noscript", "template", "svg", "iframe", "xmp"]
#: Elements that stand beside an article or inside it, but aren't part of its text.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "option", "label", "fieldset", "head", "audio", "video", "canvas", "object"}
#: Words of class, id and role that mark such elements, alone or with words for their place and kind.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices alert popup modal overlay sidebar nav navbar navigation menu breadcrumb breadcrumbs footer masthead toolbar "
    "comment comments reply replies respond disqus share sharing social related recommended newsletter subscribe signup login "
    "search pagination pager contentinfo complementary".split()
)
PLACE_WORDS = set(
    "area bar block body bottom box btn button buttons container content form global head header inner items item left links link list "
    "main page panel post posts article articles primary right secondary section site top widget widgets wrap wrapper".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that carry text within a line; all others start a new block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Starting one of these ends an open one of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{'|'.join(RAW)})\b{ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*){ATTRIBUTES}>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")

Path = tuple[str, ...]


def names_aside(name: str) -> bool:
    """Whether a class, id or role as a whole names something beside the text: ``site-nav`` does, ``no-sidebar`` doesn't."""
    words = set(re.findall(r"[^\W\d_]+", name.lower()))
    return not words.isdisjoint(ASIDE_WORDS) and words <= ASIDE_WORDS | PLACE_WORDS


def text_blocks(page: str) -> list[tuple[Path, str, bool]]:
    """The blocks of text that may belong to an article, in page order, each with its tag path and whether it is in doubt.

    A path has the block elements from the root on, with their first class.
    In doubt are articles that only a name, their own or that of an element
    around them, puts beside the text.
    """
    blocks: list[tuple[Path, str, bool]] = []
    open_: list[tuple[str, str, str]] = []  # element, its name in paths, what puts it beside the text: "tag", "name" or nothing
    parts: list[str] = []

    def settle():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if not text:
            return
        doubt = beside = False
        for tag, _, why in open_:
            beside |= bool(why)
            if why == "tag":
                return
            if beside and tag in ("article", "main"):
                doubt, beside = True, False
        if not beside:
            blocks.append((tuple(name for tag, name, _ in open_ if tag not in INLINE), text, doubt))

    at = 0
    for found in MARKUP.finditer(page):
        parts.append(page[at : found.start()])
        at = found.end()
        if not (tag := found["tag"]):
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            settle()
        if found["end"]:
            if any(t == tag for t, _, _ in open_):
                while open_.pop()[0] != tag:
                    pass
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            # A new block ends an open paragraph, and a list item the one before it.
            ends = CLOSES.get(tag, set()) | {"p"}
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] in ends:
                    del open_[i:]
                elif open_[i][0] not in INLINE:
                    break
        names = [(kind.lower(), name) for kind, *x in NAMES.findall(found[0]) for name in "".join(x).split()] if "=" in found[0] else []
        inside = any(t in ("article", "main") for t, _, _ in open_)
        # Ids of headings and of an article's sections are targets of links and tell their subject.
        target = tag in HEADINGS or tag == "section" and inside
        if tag in ASIDE or (tag == "header" and not inside):
            beside = "tag"
        elif tag not in ("html", "body") and any(names_aside(name) for kind, name in names if not (target and kind == "id")):
            beside = "name"
        else:
            beside = ""
        open_.append((tag, f"{tag}.{names[0][1]}" if names else tag, beside))
    parts.append(page[at:])
    settle()
    return blocks


def path_scores(blocks: list[tuple[Path, str, bool]]) -> dict[Path, float]:
    """For each path, text length and punctuation per block, smoothed along the page and multiplied."""
    size, marks = np.array([(len(t), len(PUNCTUATION.findall(t))) for _, t, _ in blocks], float).T
    places = defaultdict(list)
    for i, (path, _, _) in enumerate(blocks):
        places[path].append(i)
    kernel = np.exp(-0.5 * np.arange(-2, 3) ** 2)
    fused = np.ones(len(blocks))
    for values in (size, marks + 1):
        ratio = np.zeros(len(blocks))
        for at in places.values():
            ratio[at] = values[at].mean()
        fused *= np.convolve(ratio, kernel / kernel.sum())[2:-2]
    return {path: float(fused[at].mean()) for path, at in places.items()}


def _within(path: Path, tag: str) -> bool:
    return any(name.split(".")[0] == tag for name in path)


def main_text(page: str) -> str:
    """The blocks of the page's article, one to a line; empty if it has none."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    scores = path_scores(blocks)
    best = max(scores, key=scores.get)
    if any(doubt for _, _, doubt in blocks) and not any(doubt for path, _, doubt in blocks if path == best):
        blocks = [b for b in blocks if not b[2]]
        scores = path_scores(blocks)
    for mark in ("article", "main"):
        if _within(best, mark):
            return "\n".join(text for path, text, _ in blocks if _within(path, mark))
    values = np.array(list(scores.values()))
    threshold = min(values.max(), values.std())
    # The innermost element around all paths that reach the threshold.
    around = os.path.commonprefix([path[:-1] for path, score in scores.items() if score >= threshold])
    taken = [path[: len(around)] == tuple(around) for path, _, _ in blocks]
    for i in range(len(blocks) - 2, -1, -1):
        taken[i] |= taken[i + 1] and bool(blocks[i][0]) and blocks[i][0][-1].split(".")[0] in HEADINGS
    return "\n".join(text for (_, text, _), own in zip(blocks, taken) if own)


def extracted(page: Column) -> Column:
    """The main text of an HTML page; a null page is empty."""

    @pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return of(F.coalesce(page, F.lit("")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read_corpus(spark, data_dir, "pages")
    return pages.select("page_id", "url", extracted(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
