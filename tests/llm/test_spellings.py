"""Spelling groups against brute force, on a small made-up vocabulary."""

import random
import re
from collections import Counter

import pytest

from retailstar.llm import spellings
from retailstar.llm.spellings import group_spellings, word_runs

SCHEMA = "word string, n int, text string, root string"


def made_up_words():
    rng = random.Random(11)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(300)]
    uses = [w for w in words for _ in range(rng.choice([1, 2, 3, 40, 500]))]
    return [*uses, None, None, "", "", "q" * 3000, "q" * 3000, "q" * 3001, "q" * 3001]


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(uses, least_uses=2):
    counts = {w: n for w, n in Counter(w for w in uses if w).items() if n >= least_uses}
    close = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(close[w], key=lambda x: (-counts[x], x)) for w in counts if close[w]}
    form = {w: x for w, x in best.items() if counts[x] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (w, form.get(w), root(w), n, len(close[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.fixture(scope="module")
def uses():
    return made_up_words()


@pytest.fixture(scope="module")
def words(spark, uses):
    return spark.createDataFrame([(w, 7, "x", "y") for w in uses], SCHEMA).repartition(5)


def test_groups_match_brute_force(words, uses):
    got = {r.word: tuple(r) for r in group_spellings(words).collect()}
    want = brute_force(uses)
    assert got == want
    assert any(w[1] not in (None, w[2]) for w in want.values()), "no chain of forms to follow"


def test_large_halves_are_compared_in_parts(words, uses, monkeypatch):
    monkeypatch.setattr(spellings, "BLOCK_WORDS", 9)
    monkeypatch.setattr(spellings, "BLOCK_LETTERS", 100)
    assert {r.word: tuple(r) for r in group_spellings(words).collect()} == brute_force(uses)


def test_word_runs_are_whole_runs_of_latin_letters(spark):
    text = "Éclair ÉCLAIRS under_scores don't OFTEN-hyphenated naïveté 12abcdefgh3"
    docs = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, word int")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = [w.translate(lower) for w in re.findall("[A-Za-zÀ-ÿ]+", text) if len(w) >= 7]
    assert [r.word for r in word_runs(docs).collect()] == want


def test_no_words_give_no_groups(spark):
    assert group_spellings(spark.createDataFrame([], SCHEMA)).isEmpty()
