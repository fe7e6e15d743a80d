"""Score text quality by a sparse ensemble of rules that is learnt from labelled documents.

Small trees are fitted to statistics of the texts. Each path from a root to a node is a rule, such as "few words differ and
many are in capitals". A logistic model with a lasso penalty weighs the rules and gives most of them no weight; the rest
become one Spark column expression.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import and_
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.common import materialise

STATISTICS = [
    "n_words", "word_length", "distinct_words", "repeated_neighbours", "repeated_lines", "line_words",
    "letters", "capitals", "digits", "marks", "symbols", "bars",
]
SYMBOLS = b"#*$%&<>@^~=+_\\/{}[]"
MARKS = b".,;:!?"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def describe(text: str | None) -> tuple[float, ...]:
    """The statistics of one text; shares are between 0 and 1, and all are 0 for a text without words."""
    text = text or ""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n = len(words)
    lines = [line for line in text.split("\n") if line.strip()]
    coded = "".join(words).encode("utf-8", "replace")

    def share(characters: bytes) -> float:
        return 1 - len(coded.translate(None, characters)) / len(coded)

    digits, marks, symbols, bars = (share(x) for x in (b"0123456789", MARKS, SYMBOLS, b"|"))
    return (
        float(n), sum(map(len, words)) / n, len(set(words)) / n, sum(map(str.__eq__, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines), n / len(lines),
        1 - digits - marks - symbols - bars, share(CAPITALS), digits, marks, symbols, bars,
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every whole text."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = pd.DataFrame([describe(t) for t in batch["text"]], columns=STATISTICS, dtype="float64")
            values.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield values

    schema = "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(read, schema)


class Condition(NamedTuple):
    statistic: str
    above: bool
    bound: float

    def holds(self) -> Column:
        value = F.col(self.statistic)
        return value > self.bound if self.above else value <= self.bound


Rule = frozenset[Condition]


def holds(rule: Rule) -> Column:
    return reduce(and_, (c.holds() for c in sorted(rule)))


class RuleEnsemble(NamedTuple):
    """Rules with weights; positive ones speak for label 1."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The probability of label 1 as an expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total += F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> list[Rule]:
    """One rule for every path from a root to a node, from the printed form of a forest."""
    rules: Counter[Rule] = Counter()
    path: list[Condition] = []
    for line in description.splitlines():
        found = re.fullmatch(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if line.lstrip().startswith("Tree "):
            path, margin = [], len(line) - len(line.lstrip()) + 2
        elif found:
            depth = len(found[1]) - margin
            path = [*path[:depth], Condition(STATISTICS[int(found[2])], found[3] == ">", float(found[4]))]
            rules[frozenset(path)] += 1
    return list(rules)


def fit_rules(samples: DataFrame, n_trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 5) -> RuleEnsemble:
    """Learn from samples: the statistics and a column label of 0 or 1.

    All samples are used; Spark fits trees and weights where the samples are. With one label alone, or none, every text
    gets the same score: that label, or 0.5.
    """
    samples = materialise(samples.select(*STATISTICS, F.col("label").cast("double").alias("label")))
    known = sorted(r.label for r in samples.select("label").distinct().collect())
    if len(known) < 2:
        return RuleEnsemble({0.0: -10.0, 1.0: 10.0}.get(known[0], 0.0) if known else 0.0, {})
    forest = RandomForestClassifier(numTrees=n_trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird")
    grown = forest.fit(samples.select(array_to_vector(F.array(*STATISTICS)).alias("features"), "label"))
    rules = tree_rules(grown.toDebugString)
    # Samples that keep the same rules count as one row with a weight, so few rows are left whatever their number.
    kept = F.array(*(holds(r).cast("double") for r in rules)).alias("kept")
    patterns = materialise(samples.select(kept, "label").groupBy("kept", "label").agg(F.count("*").cast("double").alias("weight")))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, weightCol="weight")
    model = lasso.fit(patterns.select(array_to_vector("kept").alias("features"), "label", "weight").coalesce(1))
    weights = {r: float(w) for r, w in zip(rules, model.coefficients) if w}
    return RuleEnsemble(float(model.intercept), weights)


def quality_scores(docs: DataFrame, labels: DataFrame, **settings: float) -> DataFrame:
    """doc_id, score between 0 and 1 and predicted (1 from 0.5 on) of every document, learnt from the labelled ones.

    labels has doc_id and label; rows where either is null are ignored, and repeated ones count as often as they stand.
    Neither doc_id nor any column but text bears on a score. A null text is empty; texts without words have statistics of
    0 and the score that these get. Very long texts are read whole, repeated documents get the same score, and an empty
    table gives no rows.
    """
    statistics = materialise(text_statistics(docs))
    labels = labels.where("label is not null").select(F.col("doc_id").alias("labelled"), "label")
    samples = statistics.join(labels, F.col("doc_id") == F.col("labelled"))
    score = fit_rules(samples, **settings).score()
    return statistics.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
