"""Exact similarity join of documents on word shingles, by grouped prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.common import materialise, rows_with_ids
from retailstar.llm.components import connected_components

SHINGLE = 5
#: Two documents link when their sets overlap by at least this percentage.
PERCENT = 80
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)
#: The frequency sketch counts shingles in 2**20 cells (4 MB at any input size); it only orders prefixes.
SKETCH_BITS, BLOCK = 20, 1 << 14


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles; fewer words make one shingle, none make none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(SHINGLE, len(words))
    mixed = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        mixed += hashes[i : len(words) - n + 1 + i] * FACTORS[i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * FACTORS[0])


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """How many documents hold a shingle of each sketch cell; per-task counts are added up in fixed-size blocks."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(cells, shingles(text) >> np.uint64(64 - SKETCH_BITS), 1)
        blocks = cells.reshape(-1, BLOCK)
        yield pd.DataFrame({"block": range(len(blocks)), "cells": [b.tobytes() for b in blocks]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(BLOCK, np.uint64)
        for cells in rows["cells"]:
            total += np.frombuffer(cells, np.uint32)
        return pd.DataFrame({"block": rows["block"][:1], "cells": [np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()]})

    schema = "block int, cells binary"
    blocks = docs.select("text").mapInPandas(count, schema).groupBy("block").applyInPandas(add, schema)
    cells = np.zeros((1 << SKETCH_BITS) // BLOCK * BLOCK, np.uint32).reshape(-1, BLOCK)
    for row in blocks.collect():
        cells[row.block] = np.frombuffer(row.cells, np.uint32)
    return cells.reshape(-1)


def prefixes(docs: DataFrame) -> DataFrame:
    """Per document its set size, a digest of the set, and its rarest shingles.

    Sets that overlap by 80 % or more share one of their rarest n - ceil(0.8 n) + 1 shingles.
    """
    frequencies = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs))

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = frequencies.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                x = shingles(text)
                order = np.argsort(cells[x >> np.uint64(64 - SKETCH_BITS)], kind="stable")
                length = len(x) - -(-len(x) * PERCENT // 100) + 1 if len(x) else 0
                rows.append((doc_id, len(x), xxhash.xxh3_128_digest(x.tobytes()), x[order[:length]].view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "digest", "prefix"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(rarest, "doc_id long, n long, digest binary, prefix array<long>")


def verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets overlap enough; only the sets of candidates are moved."""
    pairs = materialise(pairs.distinct())
    ids = materialise(pairs.select("a").union(pairs.select("b")).distinct())

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["doc_id"], "shingles": [shingles(t).tobytes() for t in batch["text"]]})

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield batch.loc[linked, ["a", "b"]]

    held = rows_with_ids(docs.select("doc_id", "text"), "doc_id", ids).mapInPandas(sets, "id long, shingles binary")
    left, right = held.toDF("a", "x"), held.toDF("b", "y")
    return materialise(pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInPandas(check, "a long, b long"))


def near(x: str, y: str) -> Column:
    """Sizes that allow enough overlap."""
    return F.least(x, y) * 100 >= F.greatest(x, y) * PERCENT


def reachable(both: str = "both") -> Column:
    """Whether two sets can overlap enough, given how many shingles their prefixes share and the last places of these.

    Prefixes are in one order for all sets, so what comes before the last shared shingle and is not shared is in one set only.
    With 1 for both, it tells whether a shingle can be the first shared one; any before it stand at places that leave more room.
    """
    overlap = F.expr(f"{both} + if(p1 + p2 is null, null, least(n1 - p1, n2 - p2)) - 1")
    return F.coalesce(overlap * 100 >= (F.col("n1") + F.col("n2") - overlap) * PERCENT, F.lit(True))


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over links, for every row.

    Equal sets are collapsed first. Sets with one prefix and size form a group. Each group is checked against one
    partner group that shares a shingle, which joins most copies; then only groups of different components that share
    a prefix shingle are paired, expanded and verified, so a large set of copies never yields all its pairs.
    Documents without words link with nothing. Rows that share a doc_id count as one document, with the links of all.
    A null doc_id can be linked, but names no component.
    """
    rows = materialise(prefixes(docs))
    sets = rows.where("n > 0").groupBy("digest", "n").agg(F.min("doc_id").alias("id"), F.first("prefix").alias("prefix"))
    sets = materialise(sets.where("id is not null").withColumn("key", F.xxhash64("n", "prefix")))
    groups = sets.groupBy("key", "n").agg(F.min("id").alias("grp"), F.count("*").alias("members"), F.first("prefix").alias("prefix"))
    members = materialise(sets.select("key", "n", "id").join(groups.select("key", "n", "grp"), ["key", "n"]).select("grp", "id"))
    named = members.groupBy("id").agg((F.count("*") == 1).alias("single"), F.max(F.expr("id = grp")).alias("names")).where("names")
    tokens = sets.join(named, "id").select(F.col("id").alias("grp"), "n", "single", F.posexplode("prefix").alias("place", "token"))
    # Places of several sets under one doc_id cannot be told apart, so they rule nothing out.
    tokens = tokens.withColumn("place", F.expr("if(single, place, null)")).drop("single")
    several = members.groupBy("grp").agg(F.count("*").alias("members")).where("members > 1")
    counts = tokens.groupBy("token").agg(F.count("*").alias("groups"), F.min("grp").alias("first_grp"), F.min_by("n", "grp").alias("first_n"))
    shared = materialise(tokens.join(counts.where("groups > 1"), "token").select("token", "place", "grp", "n", "first_grp", "first_n"))

    partner = shared.where("grp <> first_grp").where(near("n", "first_n")).groupBy("grp").agg(F.min("first_grp").alias("b"))
    links = members.join(partner, "grp").select(F.col("id").alias("a"), "b")
    links = links.union(members.join(several, "grp").where("id <> grp").select("id", "grp"))
    links = verified(docs, links)

    known = connected_components(links)
    placed = members.join(known, F.col("id") == F.col("node"), "left").select("grp", "id", F.coalesce("component", "id").alias("component"))
    placed = materialise(placed)
    classes = placed.select("grp", "component").distinct()
    keyed = materialise(shared.select("token", "place", "grp", "n").join(classes, "grp"))
    mixed = keyed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    keyed = keyed.join(mixed.select("token"), "token")
    one, other = (keyed.select("token", *(F.col(c).alias(c[0] + i) for c in ("grp", "n", "component", "place"))) for i in "12")
    across = one.join(other, "token").where("c1 < c2").where(near("n1", "n2")).where(reachable("1"))
    across = across.groupBy("g1", "c1", "n1", "g2", "c2", "n2")
    across = across.agg(F.count("*").alias("both"), F.max("p1").alias("p1"), F.max("p2").alias("p2")).where(reachable()).select("g1", "c1", "g2", "c2")
    inside = classes.toDF("g1", "c1").join(classes.toDF("g2", "c2"), F.col("g1") == F.col("g2")).where("c1 < c2")
    pairs = across.union(inside.select("g1", "c1", "g2", "c2"))
    pairs = pairs.join(placed.toDF("g1", "a", "c1"), ["g1", "c1"]).join(placed.toDF("g2", "b", "c2"), ["g2", "c2"]).select("a", "b")
    final = connected_components(links.union(verified(docs, pairs)))

    named = sets.select("digest", "n", "id").join(final, F.col("id") == F.col("node"), "left")
    named = named.select("digest", "n", F.coalesce("component", "id").alias("component_id"))
    found = rows.select("doc_id", "n", "digest").join(named, ["digest", "n"], "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each component, the one that names it; documents without a doc_id stay."""
    extra = materialise(similar_documents(docs).where("component_id <> doc_id").select("doc_id").distinct())
    kept = docs.join(extra, "doc_id", "left_anti").select(docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))
