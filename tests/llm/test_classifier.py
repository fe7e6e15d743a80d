"""The rule ensemble on made-up texts, judged on texts that it has not seen."""

import math
import random

import pytest

from retailstar.llm.classifier import STATISTICS, describe, fit_rules, holds, quality_scores, text_statistics, tree_rules

RANDOM = random.Random(4)
WORDS = ["".join(RANDOM.choices("aeilnorst", k=RANDOM.randint(2, 9))) for _ in range(400)]
DOCS = "doc_id long, text string, label int, score double, n_words int"


def made_up_text(good):
    words = RANDOM.choices(WORDS, k=RANDOM.randint(20, 80))
    if good:
        return " ".join(words) + "."
    return RANDOM.choice([" | ".join(words), " ".join(f"{w}***" for w in words), " ".join(w for w in words[:9] for _ in range(6))])


@pytest.fixture(scope="module")
def rows():
    odd = [(None, "no id", 0, 0.0, 0), (900, None, 0, 0.0, 0), (901, "", 0, 0.0, 0), (902, "word " * 100_000, 0, 0.0, 0)]
    return [(i, made_up_text(i % 3 > 0), 0, 0.0, 0) for i in range(300)] + odd + odd[-1:]


def test_unseen_texts_are_told_apart(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)] + [(2, None), (None, 1)], "doc_id long, label int")
    got = quality_scores(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    unseen = [r for r in got if r.doc_id is not None and r.doc_id < 300 and r.doc_id % 2]
    right = sum(r.predicted == (r.doc_id % 3 > 0) for r in unseen)
    assert right >= 0.95 * len(unseen)
    by_id = {r.doc_id: r.score for r in got}
    assert by_id[900] == by_id[901] and by_id[902] < 0.5


def test_the_compiled_score_is_the_sum_of_the_rules_that_hold(spark, rows):
    statistics = text_statistics(spark.createDataFrame(rows[:120], DOCS))
    samples = statistics.selectExpr("*", "int(doc_id % 3 > 0) as label")
    ensemble = fit_rules(samples)
    assert ensemble.weights
    values = {r[0]: dict(zip(STATISTICS, describe(r[1]))) for r in rows[:120]}
    for row in statistics.select("doc_id", ensemble.score().alias("score")).collect():
        total = ensemble.intercept
        for rule, weight in ensemble.weights.items():
            total += weight * all((values[row.doc_id][c.statistic] > c.bound) == c.above for c in rule)
        assert math.isclose(row.score, 1 / (1 + math.exp(-total)), rel_tol=1e-9)


def test_rules_are_the_paths_of_the_trees():
    forest = """RandomForestClassificationModel: uid=x, numTrees=1, numClasses=2, numFeatures=12
  Tree 0 (weight 1.0):
    If (feature 0 <= 1.5)
     If (feature 2 <= 0.25)
      Predict: 0.0
     Else (feature 2 > 0.25)
      Predict: 1.0
    Else (feature 0 > 1.5)
     Predict: 1.0
"""
    paths = {tuple(sorted((c.statistic, c.above, c.bound) for c in rule)) for rule in tree_rules(forest)}
    few, many = ("n_words", False, 1.5), ("n_words", True, 1.5)
    assert paths == {(few,), (many,), (("distinct_words", False, 0.25), few), (("distinct_words", True, 0.25), few)}
    assert "n_words" in str(holds(frozenset(tree_rules(forest)[0])))


def test_one_label_or_none_gives_one_score(spark, rows):
    docs = spark.createDataFrame(rows[:5], DOCS)
    for label, wanted in (([(0, 1)], 1.0), ([(0, 0)], 0.0), ([], 0.5)):
        labels = spark.createDataFrame(label, "doc_id long, label int")
        assert {round(r.score, 3) for r in quality_scores(docs, labels).collect()} == {wanted}
    assert quality_scores(docs.limit(0), spark.createDataFrame([], "doc_id long, label int")).isEmpty()
