"""Group the spelling variants of a vocabulary: words one edit apart, rare ones under their frequent form.

Two words one edit apart are equal in their first or in their last half. So the vocabulary is sorted once from the front
and once from the back, and only words that share such a half are compared, as follows. Each word scans the sorted list
of its half and computes the rows of the edit matrix between itself and the listed word. Rows are reused as far as
neighbours in the list begin alike, and once a row holds no value up to one edit, all words with that beginning are
skipped. The words of a block scan side by side, as numpy columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.common import materialise

LETTERS = r"[A-Za-zÀ-ÿ]"
#: Words that share a half are compared in blocks of at most about so many.
BLOCK_WORDS = 50_000
#: Letters held in memory at once; a longer block is read alone.
BLOCK_LETTERS = 2_000_000
FAR = 2
LETTER_BITS = 21
NO_LETTER = (1 << LETTER_BITS) - 1


def word_runs(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """doc_id and word: every run of Latin letters of the texts with at least least_length letters, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(LETTERS + f"{{{least_length},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def next_row(row: tuple[int, ...], matches: tuple[bool, ...]) -> tuple[int, ...]:
    """The edit matrix row after row, in a band of three cells; matches says where the new letter stands in the word."""
    cells: list[int] = []
    for at, match in enumerate(matches):
        above = row[at + 1] + 1 if at < 2 else FAR
        left = cells[-1] + 1 if cells else FAR
        cells.append(min(row[at] + (not match), above, left, FAR))
    return tuple(cells)


#: All rows of three cells up to FAR, and for each the number of the next one by which of the three letters match.
ROWS = list(product(range(FAR + 1), repeat=3))
NEXT_ROW = np.array([[ROWS.index(next_row(r, m)) for m in product((False, True), repeat=3)] for r in ROWS], np.uint8)
CELLS = np.array(ROWS, np.uint8)
FIRST_ROW, DEAD_ROW = ROWS.index((1, 0, 1)), ROWS.index((FAR, FAR, FAR))
USED_UP = np.array([0 not in r for r in ROWS])


class SortedBlock:
    """Sorted texts in groups that begin alike, ready to be scanned."""

    def __init__(self, texts: np.ndarray, groups: np.ndarray, shared: np.ndarray):
        """groups numbers the runs of texts that belong together, shared is the length of the half they share."""
        self.n, self.width = len(texts), texts.dtype.itemsize // 4 + 3
        letters = np.zeros((self.n, self.width), np.int32)
        letters[:, :-3] = texts.view(np.int32).reshape(self.n, -1)
        self.lengths = np.count_nonzero(letters, axis=1)
        alike = np.cumprod(letters[1:] == letters[:-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
        # common[i]: how many first letters text i shares with the one before it, -1 where a group begins.
        self.common = np.full(self.n + 1, -1)
        self.common[1:-1] = np.minimum(alike, self.lengths[1:])
        self.common[1:-1][(groups[1:] != groups[:-1]) | (self.common[1:-1] < shared[1:])] = -1
        self.shared = shared
        starts = np.flatnonzero(self.common[:-1] == -1)
        self.start = np.repeat(starts, np.diff(np.append(starts, self.n)))
        # after[d, i]: the first text behind i that does not share its first d letters. branches lists, for each d, the
        # beginnings of d letters and the letters that follow them; it ascends, so a branch is found by bisection.
        places = np.arange(self.n + 1)
        self.after = np.empty((self.width, self.n), np.int32)
        self.branches = np.empty((self.width, self.n), np.int64)
        for depth in range(self.width):
            apart = self.common < depth
            self.after[depth] = np.minimum.accumulate(np.where(apart, places, self.n)[::-1])[::-1][1:]
            alike_from = np.maximum.accumulate(np.where(apart, places, 0))[:-1]
            self.branches[depth] = (depth * self.n + alike_from << LETTER_BITS) + letters[:, depth]
        self.letters = letters.ravel()

    def near_pairs(self, asking: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places (i, j) of texts one edit apart: i among those asking, j among the listed ones of its group.

        All asking texts scan their groups at once; each pass of the loop takes every one of them a step further.
        """
        me = np.flatnonzero(asking)
        you, depth, row = self.start[me], self.shared[me], np.arange(len(me)) * self.width
        rows = np.full(len(me) * self.width, DEAD_ROW, np.uint8)
        rows[row + depth] = FIRST_ROW
        found = []
        while len(me):
            state, letter, here = rows[row + depth], self.letters[you * self.width + depth], me * self.width + depth
            ended = letter == 0
            e = np.flatnonzero(ended)
            if len(e):
                rest = self.lengths[me[e]] - depth[e] + 1
                edits = np.where((rest >= 0) & (rest <= 2), CELLS[state[e], np.clip(rest, 0, 2)], FAR)
                e = e[(edits == 1) & listed[you[e]]]
                found.append((me[e], you[e]))
            matches = sum((self.letters[here + o - 1] == letter) * np.uint8(4 >> o) for o in range(3))
            state = NEXT_ROW[state, matches]
            alive = (state != DEAD_ROW) & ~ended
            depth += 1
            rows[row + depth] = state
            gone = np.flatnonzero(~alive)
            onward = np.where(ended[gone], you[gone] + 1, self.after[depth[gone], you[gone]])
            you[gone], depth[gone] = onward, self.common[onward]
            for leaping in (False, True):
                if leaping:
                    self._leap(me, you, depth, rows[row + depth])
                going = depth >= 0  # others are through with their group
                if not going.all():
                    me, you, depth, row = me[going], you[going], depth[going], row[going]
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*found))

    def _leap(self, me: np.ndarray, you: np.ndarray, depth: np.ndarray, state: np.ndarray) -> None:
        """Once the edit is used up the rest must match, so go on to the next text with one of the up to three letters due."""
        used = np.flatnonzero(USED_UP[state])
        place, at = you[used], depth[used]
        letter = self.letters[place * self.width + at]
        here = me[used] * self.width + at
        due = np.full(len(used), NO_LETTER)
        for o in range(3):
            wanted = self.letters[here + o - 1]
            fits = (wanted >= letter) & (wanted < due) & (CELLS[state[used], o] < FAR)
            due = np.where(fits, wanted, due)
        moving = np.flatnonzero((letter != 0) & (due != letter))
        used, place, at = used[moving], place[moving], at[moving]
        branch = (self.branches[at, place] >> LETTER_BITS << LETTER_BITS) + due[moving]
        onward = np.searchsorted(self.branches.ravel(), branch) - at * self.n
        onward = np.minimum(onward, self.after[at, place])
        you[used], depth[used] = onward, self.common[onward]


def near_words(block: pa.Table) -> pa.Table:
    """Per word of a sorted block with near words: how many, and the most frequent one."""
    column = {name: block[name].to_numpy() for name in ("backwards", "half", "part", "list_part", "n", "asks", "listed")}
    texts = np.array(block["text"].to_pylist())
    keys = np.stack([column[c].astype(np.int64) for c in ("half", "backwards", "part", "list_part")])
    groups = np.cumsum(np.append(0, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    half, backwards = column["half"].astype(np.int64), column["backwards"].astype(bool)
    scanned = SortedBlock(texts, groups, half)
    i, j = scanned.near_pairs(column["asks"], column["listed"])
    words = np.array([t[::-1] if b else t for t, b in zip(texts.tolist(), backwards)])
    # A pair belongs to the half of its shorter word, and to the front half if it shares both.
    shorter = np.minimum(scanned.lengths[i], scanned.lengths[j])
    mine = (shorter - 1) // 2 == half[i]
    heads: dict[str, int] = {}
    head = np.array([heads.setdefault(w[:h], len(heads)) for w, h in zip(words.tolist(), half.tolist())], np.int64)
    mine &= ~(backwards[i] & (head[i] == head[j]))
    i, j = i[mine], j[mine]
    _, order = np.unique(words, return_inverse=True)
    n = column["n"]
    by = np.lexsort((order[j], -n[j], i))
    i, j = i[by], j[by]
    asking, first, counts = np.unique(i, return_index=True, return_counts=True)
    best = j[first]
    return pa.table({"word": words[asking], "n_near": counts.astype(np.int64), "near_n": n[best], "near": words[best]})


def halves(vocabulary: DataFrame) -> DataFrame:
    """Each word forwards and backwards for each half that it may share with a near word.

    A half that more than BLOCK_WORDS words share is cut into parts, and each part is compared with each.
    """
    sizes = F.expr("array_distinct(array((char_length(word) - 1) div 2, (greatest(char_length(word), 2) - 2) div 2))")
    sizes = F.transform(sizes, lambda size: size.cast("int"))
    sides = F.explode(F.array(F.lit(False), F.lit(True)))
    rows = vocabulary.select("word", "n", F.explode(sizes).alias("half")).select("*", sides.alias("backwards"))
    rows = rows.withColumn("text", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))).drop("word")
    key = ["half", "backwards", "shared"]
    rows = rows.withColumn("shared", F.expr("left(text, half)"))
    large = rows.groupBy(*key).count().where(F.col("count") > BLOCK_WORDS)
    # At most one row for every BLOCK_WORDS words; adaptive execution picks the join by its real size.
    large = large.select(*key, F.ceil(F.col("count") / BLOCK_WORDS).cast("int").alias("parts"))
    rows = rows.join(large, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("text"), "parts").cast("int"))
    meetings = F.expr(
        """concat(transform(sequence(0, parts - 1), p -> struct(own as part, p as list_part, true as asks, p = own as listed)),
        transform(filter(sequence(0, parts - 1), p -> p != own), p -> struct(p as part, own as list_part, false as asks, true as listed)))"""
    )
    return rows.select(*key, "text", "n", F.explode(meetings).alias("m")).select(*key, "text", "n", "m.*")


def find_near_words(vocabulary: DataFrame) -> DataFrame:
    """word, n_near, near_n and near for words with near ones; a word may have several rows, to be added up."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, letters = [], 0

        def results(block: pa.Table) -> Iterator[pa.RecordBatch]:
            if len(block):
                yield from near_words(block.combine_chunks()).cast(schema).to_batches()

        for batch in batches:
            # Blocks end where a half ends, so that no half is torn apart.
            keys = [batch[c].to_numpy(zero_copy_only=False) for c in ("half", "backwards", "shared", "part", "list_part")]
            starts = np.flatnonzero(np.append(True, np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) if len(batch) else [])
            if waiting and len(batch):
                last = waiting[-1].slice(len(waiting[-1]) - 1)
                if all(last[c][0].as_py() == batch[c][0].as_py() for c in ("half", "backwards", "shared", "part", "list_part")):
                    starts = starts[1:]
            at = 0
            for start in starts.tolist():
                piece = batch.slice(at, start - at)
                if len(piece):
                    waiting.append(piece)
                    letters += len(piece) * (2 * piece["half"][len(piece) - 1].as_py() + 5)
                at = start
                if letters > BLOCK_LETTERS:
                    yield from results(pa.Table.from_batches(waiting))
                    waiting, letters = [], 0
            rest = batch.slice(at)
            if len(rest):
                waiting.append(rest)
                letters += len(rest) * (2 * rest["half"][len(rest) - 1].as_py() + 5)
        if waiting:
            yield from results(pa.Table.from_batches(waiting))

    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])
    key = ["half", "backwards", "shared", "part", "list_part"]
    rows = halves(vocabulary).repartition(*key).sortWithinPartitions("half", "backwards", "part", "list_part", "text")
    return rows.mapInArrow(scan, "word string, n_near long, near_n long, near string")


def group_spellings(words: DataFrame, least_uses: int = 2, least_ratio: float = 10) -> DataFrame:
    """Per word its near words, the frequent form that it is a variant of, and the root that such forms lead to.

    words has a row per use and a column word; other columns are ignored. Words used less than least_uses times are left
    out. Two words are near if one inserted, deleted or replaced letter turns one into the other. A word's form is its near
    word with the most uses n (of equal ones the first in code-point order) if that has least_ratio times its own uses.
    Returns word, form, root, n, n_near and form_n; form and form_n are null for words without a form, whose root they are.

    Words of any length are compared whole. Null and empty words are left out, repeated rows are uses, and an empty table
    gives no rows.
    """
    counts = words.where("word != ''").groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialise(counts.where(F.col("n") >= least_uses))
    none = vocabulary.select("word", "n", *(F.lit(None).cast(t).alias(c) for c, t in (("n_near", "long"), ("near_n", "long"), ("near", "string"))))
    near = find_near_words(vocabulary).withColumn("n", F.lit(None).cast("long"))
    first = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    grouped = none.unionByName(near).groupBy("word").agg(
        F.max("n").alias("n"), F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"), first.alias("first")
    )
    is_form = -F.col("first.less") >= least_ratio * F.col("n")
    grouped = materialise(
        grouped.select("word", "n", "n_near", F.when(is_form, F.col("first.near")).alias("form"), F.when(is_form, -F.col("first.less")).alias("form_n"))
    )
    most = grouped.agg(F.max("n")).first()[0] or 1
    # Uses grow by least_ratio with every step, so chains are short; each round doubles the steps taken.
    longest = math.log(most, least_ratio) + 1
    roots = grouped.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = materialise(roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")))
    result = grouped.join(roots, "word", "left")
    return result.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
