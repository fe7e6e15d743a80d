"""Mix sources to target weights by iterative proportional fitting."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.common import materialise

#: Up to so many (source, language, topic) cells, a few MB, are broadcast; more are joined by shuffling.
BROADCAST_CELLS = 50_000
MARGINS = ("source", "lang", "topic")


def text_topic(text: Column) -> Column:
    """A coarse topic from surface signs: legal notices, contact data, tables, or prose."""
    lower = F.lower(text)
    legal = [lower.contains(x) for x in ("license", "licence", "copyright", "rights reserved")]
    # Plain searches first: they are many times faster than patterns, which then run on few texts.
    address = text.contains("@") & text.rlike("[A-Za-z0-9._-]@[A-Za-z0-9-]+[.]")
    return (
        F.when(reduce(or_, legal), "legal")
        .when(address | text.contains("http://") | text.contains("https://"), "contact")
        .when(text.contains("|") & text.rlike("[|].*[|]"), "tabular")
        .otherwise("prose")
    )


def fit_cells(cells: DataFrame, targets: Mapping[str, Mapping[str, float]], flatten: float, rounds: int) -> DataFrame:
    """Rake the cells' token weights until the shares of each margin match its targets.

    A margin without stated targets aims at its token totals to the power of flatten, which lifts small values.
    """
    total = F.sum("n_tokens")
    for name in MARGINS:
        if name in targets:
            pairs = [F.lit(x) for pair in targets[name].items() for x in pair]
            goal = F.coalesce(F.create_map(*pairs)[F.col(name)].cast("double"), F.lit(0.0))
            shares = cells.groupBy(name).agg(total.alias("t")).select(name, goal.alias("goal"))
        else:
            shares = cells.groupBy(name).agg(total.alias("t")).select(name, F.pow("t", F.lit(flatten)).alias("goal"))
        whole = shares.agg(F.sum("goal").alias("whole"))
        shares = shares.join(F.broadcast(whole)).select(name, (F.col("goal") / F.col("whole")).alias(f"{name}_goal"))
        cells = cells.join(shares, name)
    cells = materialise(cells.withColumn("weight", F.col("n_tokens").cast("double")))
    for i in range(rounds):
        for name in MARGINS:
            held = F.sum("weight").over(Window.partitionBy(name))
            cells = cells.withColumn("weight", F.when(held > 0, F.col("weight") * F.col(f"{name}_goal") / held).otherwise(0.0))
        if i % 4 == 3:
            cells = materialise(cells)
    return cells


def mix_documents(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    token_share: float | None = None,
    flatten: float = 0.7,
    rounds: int = 8,
    seed: int = 17,
) -> DataFrame:
    """Sample documents so that tokens per source, language and topic meet the target shares.

    Returns the sampled rows with their columns and `mix`, a struct of topic, n_tokens, probability and copies; a column
    of docs with that name is replaced. Only cells with more tokens than their target share lose documents. The others are
    taken whole, and copies says how often each document counts: with it, the shares are met. token_share, if given, is a
    budget: the part of all tokens to aim at. A null source or language is a
    value of its own. Texts without words carry no tokens and are left out. Equal rows share one fate, and a
    repeated run takes the same documents.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.struct(
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        text_topic(text).alias("topic"),
    )
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("cell"), F.regexp_count(text, F.lit(r"\S+")).alias("n"))
    sums = materialise(rows.where("n > 0").groupBy("cell").agg(F.sum("n").alias("n_tokens")).select("cell.*", "n_tokens"))
    fitted = fit_cells(sums, targets or {}, flatten, rounds)
    budget = 1.0 if token_share is None else token_share
    whole = sums.agg(F.sum("n_tokens").alias("whole"))
    fitted_sum = fitted.agg(F.sum("weight").alias("fitted"))
    rates = (
        fitted.join(F.broadcast(whole))
        .join(F.broadcast(fitted_sum))
        .select(
            F.struct(*MARGINS).alias("cell"),
            (F.col("weight") / F.col("fitted") * F.col("whole") * budget / F.col("n_tokens")).alias("due"),
        )
    )
    rates = materialise(rates)
    if rates.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    draw = F.pmod(F.xxhash64("row.doc_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    due = F.col("due")
    copies = (F.floor(due) + (draw < due - F.floor(due)).cast("long")).alias("copies")
    probability = F.least(F.lit(1.0), due).alias("probability")
    mix = F.struct(F.col("cell.topic").alias("topic"), F.col("n").alias("n_tokens"), probability, copies)
    taken = rows.where("n > 0").join(rates, "cell").select("row", mix.alias("mix")).where("mix.copies > 0")
    return taken.select(*(F.col("row").getField(c).alias(c) for c in docs.columns if c != "mix"), "mix")
