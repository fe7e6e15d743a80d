"""Fuzzy search for short license notices."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame

from retailstar.llm.common import plain_words


class Notice(NamedTuple):
    """A notice in lower-case words, its label, and the character edits it may differ by."""

    phrase: bytes
    label: str
    budget: int


#: Short phrases that must stand word for word.
EXACT = (
    Notice(b"cc by", "cc-by", 0),
    Notice(b"general public license", "gpl", 0),
    Notice(b"all rights reserved", "reserved", 0),
)
#: Longer notices, found despite typing errors.
FUZZY = (
    Notice(b"released under the mit license", "mit", 3),
    Notice(b"permission is hereby granted free of charge to any person obtaining a copy", "mit", 6),
    Notice(b"licensed under the apache license", "apache", 3),
    Notice(b"gnu general public license", "gpl", 2),
    Notice(b"gnu lesser general public license", "lgpl", 2),
    Notice(b"mozilla public license", "mpl", 2),
    Notice(b"redistribution and use in source and binary forms", "bsd", 4),
    Notice(b"creative commons attribution", "cc-by", 2),
    Notice(b"all rights reserved", "reserved", 1),
)

SPANS = "array<struct<label:string,first_word:long,last_word:long,edits:int,exact:boolean>>"


def seeds(notice: Notice) -> list[tuple[int, bytes]]:
    """budget + 1 pieces with their offsets: budget edits leave at least one piece whole."""
    n, k = len(notice.phrase), notice.budget + 1
    cuts = [n * i // k for i in range(k + 1)]
    return [(a, notice.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]


def places(text: bytes, piece: bytes) -> Iterator[int]:
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


class NoticeFinder:
    """Finds notices in whole texts; built once per task."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = [
            (x, seeds(x), regex.compile(b"(?b)(?:%b){e<=%d}" % (regex.escape(x.phrase, literal_spaces=True), x.budget)))
            for x in notices
        ]

    def spans(self, text: str | None) -> tuple[int, list[tuple]]:
        """Number of words, and (label, first word, last word, edits, exact notice) of every match."""
        words = plain_words(text)
        line = b" " + b" ".join(words) + b" "
        found = []
        for notice, pieces, pattern in self.notices:
            if notice.budget == 0:
                hits = [(at + 1, at + 1 + len(notice.phrase), 0) for at in places(line, b" " + notice.phrase + b" ")]
            else:
                hits = self._verified(line, notice, pieces, pattern)
            word = at = 0
            for start, end, edits in hits:
                word += line.count(b" ", at, start)
                at = start
                last = word - 1 + line.count(b" ", start, end)
                found.append((notice.label, word - 1, last, edits, notice.budget == 0))
        return len(words), found

    @staticmethod
    def _verified(line: bytes, notice: Notice, pieces: list, pattern: regex.Pattern) -> list[tuple[int, int, int]]:
        k, n = notice.budget, len(notice.phrase)
        starts = sorted({max(0, at - offset - k) for offset, piece in pieces for at in places(line, piece)})
        hits, done = [], 0
        for start in starts:
            match = pattern.search(line, max(start, done), min(len(line), start + n + 3 * k)) if start + n > done else None
            if match:
                a, b = match.span()
                a += line[a : a + 1] == b" "
                b -= line[b - 1 : b] == b" "
                hits.append((a, b, sum(match.fuzzy_counts)))
                done = b
        return hits


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = EXACT + FUZZY) -> DataFrame:
    """doc_id, n_words and the spans of all notices in each document.

    Texts are compared in lower-case words, so punctuation and line breaks do not matter. A null or empty text has no
    words and no spans; repeated rows are searched each by itself.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(notices)
        names = ("label", "first_word", "last_word", "edits", "exact")
        for batch in batches:
            found = [finder.spans(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "n_words": [n for n, _ in found],
                    "spans": [[dict(zip(names, s)) for s in spans] for _, spans in found],
                }
            )

    return docs.select("doc_id", "text").mapInPandas(search, f"doc_id long, n_words long, spans {SPANS}")
