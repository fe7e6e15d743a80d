"""Line-first quality rules: clean the lines, then reject documents that lost too much."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: Phrases of page furniture; a short line holding one is boilerplate.
BOILERPLATE = re.compile(
    r"lorem ipsum|enable javascript|cookie policy|privacy policy|terms of (?:use|service)|"
    r"all rights reserved|click here|subscribe to our|share this",
    re.IGNORECASE,
)
NAVIGATION = re.compile(r"[|»›>•·]")
#: A word that starts or ends with a symbol; not amounts such as $5 and 10%, nor names such as R&D and Smith & Co.
SYMBOL_WORD = re.compile(r"(?<!\S)(?!&\s)(?:[#*$%&<>][^\s\d]*+|[^\s\d]++(?<=[#*$%&<>]))(?!\S)")
SENTENCE_END = re.compile(r"[.!?…:;。！？؟।][\"'”’»)\]]*\s*$")
SYMBOLS = "#*$%&|<>"
#: From two of them and these shares of a line's words on, separators make a menu and symbols make noise.
NAVIGATION_SHARE = 0.1
SYMBOL_SHARE = 0.25
SHORT_LINE = 25
WINDOW = 5

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_lines_removed long, removed_share double, clean_text string"
)


def line_fault(line: str) -> str | None:
    """The rule that a line with words breaks: navigation, symbols, boilerplate or punctuation; else None."""
    n_words = len(line.split())
    if len(NAVIGATION.findall(line)) >= max(2, NAVIGATION_SHARE * n_words):
        return "navigation"
    if any(x in line for x in SYMBOLS) and len(SYMBOL_WORD.findall(line)) >= max(2, SYMBOL_SHARE * n_words):
        return "symbols"
    if n_words < SHORT_LINE and BOILERPLATE.search(line):
        return "boilerplate"
    if n_words < 4 and not SENTENCE_END.search(line):
        return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window found at least twice."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    repeated = bytearray(len(words))
    for i, window in enumerate(windows):
        j = first.setdefault(window, i)
        if j != i:
            repeated[i : i + WINDOW] = repeated[j : j + WINDOW] = b"\1" * WINDOW
    return sum(repeated)


def duplicate_lines(lines: list[str]) -> int:
    with_words = [x for x in lines if x.encode("utf-8", "replace").split()]
    return len(with_words) - len(set(with_words))


def assess(text: str | None, max_removed: float) -> tuple:
    """Measures, verdict and cleaned text of one document."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = text.split("\n")
    n, repeats = len(words), repeated_words(words)
    kept_lines = [x for x in lines if not x.strip() or line_fault(x) is None]
    before = sum(len(x) for x in lines)
    share = 1 - sum(len(x) for x in kept_lines) / before if before else 0.0
    failed = n < 10 or 100 * repeats > 20 * n
    return (
        n,
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        duplicate_lines(lines),
        repeats,
        failed,
        not failed and share <= max_removed,
        len(lines) - len(kept_lines),
        share,
        "\n".join(kept_lines),
    )


def assess_quality(docs: DataFrame, max_removed: float = 0.5) -> DataFrame:
    """One row per document with its measures, verdict and cleaned text.

    A line goes if it is navigation, symbol noise, boilerplate or a fragment without sentence punctuation. A document
    is rejected if it has under ten words, if over a fifth of its words repeat, or if cleaning removed more than
    max_removed of it.
    Null and empty texts count as no words and are rejected. Repeated rows are judged each by itself.
    """
    columns = [x.split()[0] for x in SCHEMA.split(", ")]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *assess(t, max_removed)) for i, t in zip(batch["doc_id"].astype("Int64"), batch["text"])]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(judge, SCHEMA)


def keep_good_documents(docs: DataFrame, max_removed: float = 0.5) -> DataFrame:
    """The documents that pass, with all their columns; text has lost its failed lines, and n_chars, if there, counts the rest."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            judged = [assess(t, max_removed) for t in batch["text"]]
            good = batch.assign(text=pd.Series([x[-1] for x in judged], batch.index, object))[[x[6] for x in judged]]
            yield good.assign(n_chars=good["text"].map(len).astype("int64")) if "n_chars" in good else good

    return docs.mapInPandas(keep, docs.schema)
