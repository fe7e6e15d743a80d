"""Extract articles from web pages with wrappers inferred per site.

A wrapper is a union-free expression over page structure. It starts as one page and is aligned with the next: equal
elements merge, an element that one side lacks becomes optional, equal neighbours become a repeated group, and text that
differs becomes a slot.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.common import materialise

#: Up to so many sites, about 100 bytes each, are broadcast; more are joined by shuffling.
BROADCAST_SITES = 200_000
#: Structure below this depth counts as part of the element at this depth, in wrappers only.
WRAPPER_DEPTH = 40

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
NOISE_TAGS = frozenset("nav aside footer form button select head menu dialog".split())
NOISE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|cookies?|consent|notice|"
    r"comments?|disqus|share|social|related|newsletter|subscribe|popup|modal)(?:$|[\s_-])",
    re.IGNORECASE,
)


def is_noise(tag: str, names: str, in_article: bool) -> bool:
    return tag in NOISE_TAGS or (tag == "header" and not in_article) or bool(names and NOISE_NAMES.search(names))


def elements(page: str) -> Iterator[tuple[str, str, str]]:
    """("open", tag, names), ("close", tag, "") and ("text", text, "") of block structure, with missing ends supplied.

    Inline elements count as structure only if their names mark them as noise.
    """
    stack: list[str] = []
    for match in TOKEN.finditer(page):
        _, slash, tag, attributes, text = match.groups()
        if text is not None:
            yield "text", html.unescape(text), ""
        elif tag is None:
            continue
        elif slash:
            tag = tag.lower()
            if tag in stack:
                while True:
                    top = stack.pop()
                    yield "close", top, ""
                    if top == tag:
                        break
        else:
            tag = tag.lower()
            names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if attributes else ""
            if tag == "br":
                yield "text", " ", ""
            elif tag in BLOCKS or tag in NOISE_TAGS or (names and tag not in VOID and NOISE_NAMES.search(names)):
                if stack and stack[-1] == "p" and tag in BLOCKS:
                    yield "close", stack.pop(), ""
                if stack and stack[-1] == tag == "li":
                    yield "close", stack.pop(), ""
                yield "open", tag, names
                if tag in VOID:
                    yield "close", tag, ""
                else:
                    stack.append(tag)
    for tag in reversed(stack):
        yield "close", tag, ""


# A wrapper node is [label, optional, repeated, constant text or None for a slot, children].


def merge(a: list, b: list) -> list:
    """Align two nodes of one label."""
    text = a[3] if a[3] == b[3] else None
    return [a[0], a[1] or b[1], a[2] or b[2], text, align(a[4], b[4])]


def align(a: list, b: list) -> list:
    if a == b:
        return a
    merged = []
    for kind, a1, a2, b1, b2 in SequenceMatcher(None, [x[0] for x in a], [x[0] for x in b], False).get_opcodes():
        if kind == "equal":
            merged += map(merge, a[a1:a2], b[b1:b2])
        else:
            merged += [[x[0], True, *x[2:]] for x in (*a[a1:a2], *b[b1:b2])]
    return fold(merged)


def fold(nodes: list) -> list:
    """Equal neighbours become one repeated node."""
    folded: list = []
    for node in nodes:
        if folded and folded[-1][0] == node[0]:
            folded[-1] = merge(folded[-1], node)
            folded[-1][2] = True
        else:
            folded.append(node)
    return folded


def page_wrapper(page: str) -> list:
    """The structure of one page, as a wrapper that fits only it."""
    root = ["", False, False, "", []]
    stack, depth = [root], 0
    for kind, value, names in elements(page):
        if kind == "open":
            depth += 1
            if depth <= WRAPPER_DEPTH:
                label = re.sub(r"\d+", "0", f"{value}.{names}" if names else value)
                stack.append([label, False, False, "", []])
        elif kind == "close":
            if depth <= WRAPPER_DEPTH:
                node = stack.pop()
                node[4] = fold(node[4])
                stack[-1][4].append(node)
            depth -= 1
        elif value.strip():
            stack[-1][4].append(["#text", False, False, value.strip()[:80], []])
    root[4] = fold(root[4])
    return root


def main_label(wrapper: list) -> str:
    """Label of the element that holds the article: a landmark, else the one with most slots and repeated groups."""
    best, waiting = (0, ""), [(wrapper, False)]
    while waiting:
        (label, _, _, _, children), noisy = waiting.pop()
        tag, _, names = label.partition(".")
        noisy = noisy or (bool(tag) and is_noise(tag, names, False))
        if noisy:
            continue
        if tag in ("article", "main"):
            return label
        slots = sum(1 + 2 * c[2] for c in children if c[0].partition(".")[0] in ("p", "#text") and (c[2] or c[3] is None))
        best = max(best, (slots, label))
        waiting += [(c, noisy) for c in reversed(children)]
    return best[1]


def article(page: str, main: str) -> str:
    """Text blocks of the site's main element; of the whole page without its furniture if the page has none."""
    blocks: dict[bool, list[str]] = {True: [], False: []}
    stack, inside, noisy, words = [], 0, 0, []

    def end_block() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            blocks[False].append(text)
            if inside:
                blocks[True].append(text)

    for kind, value, names in elements(page):
        if kind == "text":
            if not noisy:
                words.append(value)
            continue
        if value in BLOCKS:
            end_block()
        if kind == "open":
            label = re.sub(r"\d+", "0", f"{value}.{names}" if names else value)
            state = (label == main, is_noise(value, names, inside > 0))
            stack.append(state)
            inside, noisy = inside + state[0], noisy + state[1]
        else:
            state = stack.pop()
            inside, noisy = inside - state[0], noisy - state[1]
    end_block()
    return "\n".join(blocks[True] or blocks[False])


def infer_main_elements(pages: DataFrame) -> DataFrame:
    """(site, main): wrappers are merged inside each task first, then per site; equal ones count once."""

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list] = {}
        for batch in batches:
            for site, page in zip(batch["site"], batch["html"]):
                new = page_wrapper(page or "")
                found[site] = merge(found[site], new) if site in found else new
        yield pd.DataFrame({"site": list(found), "wrapper": [json.dumps(w) for w in found.values()]}, dtype=object)

    def unite(rows: pd.DataFrame) -> pd.DataFrame:
        wrappers = map(json.loads, rows["wrapper"])
        united = next(wrappers)
        for wrapper in wrappers:
            united = merge(united, wrapper)
        return pd.DataFrame({"site": rows["site"][:1], "main": [main_label(united)]})

    partial = pages.select("site", "html").mapInPandas(infer, "site string, wrapper string").distinct()
    return partial.groupBy("site").applyInPandas(unite, "site string, main string")


def extract_articles(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    The text has one line per block of the article. Menus, headers, footers, sidebars, notices, adverts, forms, scripts
    and comments are left out. Null and empty pages have an empty text; pages without a URL form one site.
    """
    site = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", site.alias("site"))
    mains = materialise(infer_main_elements(pages))
    joined = pages.join(F.broadcast(mains) if mains.count() <= BROADCAST_SITES else mains, "site", "left")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [article(page or "", main or "") for page, main in zip(batch["html"], batch["main"])]
            ids = batch["page_id"].astype("Int64")
            yield pd.DataFrame({"page_id": ids, "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))})

    return joined.select("page_id", "url", "html", "main").mapInPandas(extract, "page_id long, url string, text string, n_chars long")
