"""Find benchmark passages in documents despite small edits."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

from retailstar.llm.common import materialise, plain_words

#: Characters of benchmark text searched for at once; larger benchmarks are searched in several blocks.
BLOCK_CHARS = 8_000_000
SCHEMA = "doc_id long, item_id long, start long, distance int"


def plain(text: str | None) -> str:
    return b" ".join(plain_words(text)).decode("utf-8", "replace")


def best_distance(pattern: str, text: str) -> int:
    """Fewest edits that turn pattern into some part of text, by Myers' bit-parallel rows."""
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    masks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << i
    more, less, score = full, 0, len(pattern)
    best = score
    for char in text:
        same = masks.get(char, 0)
        diagonal = (((same & more) + more) ^ more) | same | less
        up, down = less | (full & ~(diagonal | more)), diagonal & more
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down = up << 1 & full, down << 1 & full
        more, less = down | (full & ~(diagonal | up)), up & diagonal
    return best


class PassageFinder:
    """Searches documents for a block of benchmark items; built once per task."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = items
        self.budgets = [int(len(text) * error_rate) for _, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text) in enumerate(items):
            parts = self.budgets[i] + 1
            cuts = [len(text) * j // parts for j in range(parts + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((i, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item_id, start, distance) of the first passage found for each item."""
        found, tried = set(), {}
        for end, (length, places) in self.automaton.iter(text):
            for i, offset in places:
                start = end + 1 - length - offset
                if i in found or tried.get(i) == start:
                    continue
                tried[i] = start
                (item_id, item), budget = self.items[i], self.budgets[i]
                if text.startswith(item, max(start, 0)):
                    distance = 0
                else:
                    distance = best_distance(item, text[max(0, start - budget) : start + len(item) + budget])
                if distance <= budget:
                    found.add(i)
                    yield item_id, max(start, 0), distance


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Plain benchmark texts in blocks of bounded size, one at a time in the driver."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        text = plain(row.text)
        if text:
            block.append((row.item_id, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, start and distance.

    Both sides are compared in lower-case words. An item may differ by error_rate of its characters; start counts
    characters of the document in that form. Null or empty items and texts match nothing.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], SCHEMA)
    for block in item_blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            finder = PassageFinder(shared.value, error_rate)
            for batch in batches:
                ids = batch["doc_id"].astype("Int64")
                rows = [(i, *match) for i, t in zip(ids, batch["text"]) for match in finder.matches(plain(t))]
                frame = pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "distance"])
                yield frame.astype({"doc_id": "Int64", "item_id": "Int64"})

        found = found.union(docs.select("doc_id", "text").mapInPandas(search, SCHEMA))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    found = materialise(find_benchmark_passages(docs, benchmark, error_rate).select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
