"""Remove byte passages that stand anywhere else in the corpus.

Every 400-byte string belongs to the lowest-hashed 64-byte gram inside it, its anchor. Strings that follow one another
under one anchor form a run, and a run is cut into blocks by the strings' distance to the anchor. Runs and blocks that
are equal as a whole repeat in all their strings; strings are compared one by one only in blocks that share the bytes
common to all their strings but differ elsewhere. So no group of copies is ever gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.common import materialise

PASSAGE, GRAM = 400, 64
#: Strings of a run that are compared at once.
BLOCK = 16
FACTOR = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)
RUNS = "text_key binary, start long, n long, anchor long, h1 long, h2 long"
BLOCKS = "h1 long, h2 long, start long, n long, core long, b1 long, b2 long"
#: Rows handed back to Spark at once, so that many small tables cost little and long texts no memory.
ROWS_AT_ONCE = 50_000


def gram_hashes(data: bytes) -> np.ndarray:
    """Hashes of all 64-byte grams, joined from the hashes of ever longer neighbours."""
    x = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * FACTOR
    x ^= x >> HALF
    for width in (8, 16, 32):
        x = x[:-width] * FACTOR + x[width:]
    x ^= x >> HALF
    return x * FACTOR


def window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours, from minima over doubling widths."""
    n, done = len(x) - width + 1, 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[:n], x[width - done :][:n])


def fingerprints(parts: Iterable[bytes]) -> np.ndarray:
    """Two 64-bit hashes of each part, as two columns."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, parts)), np.int64).reshape(-1, 2)


def text_key(data: bytes) -> bytes:
    return hashlib.md5(data, usedforsecurity=False).digest()


def digest(column: str) -> Column:
    """text_key of a text column."""
    return F.unhex(F.md5(F.coalesce(column, F.lit("")).cast("binary")))


def encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def runs(data: bytes) -> dict[str, np.ndarray]:
    """Place, number of strings, anchor and hashes of each run."""
    grams = gram_hashes(data)
    # The place in the low half makes the leftmost of equal grams the anchor.
    ranked = (grams >> HALF << HALF) | np.arange(len(grams), dtype=np.uint64)
    anchors = (window_minimum(ranked, PASSAGE - GRAM + 1) & np.uint64(2**32 - 1)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    counts = np.diff(np.r_[starts, len(anchors)])
    view = memoryview(data)
    h1, h2 = fingerprints(view[a : a + n - 1 + PASSAGE] for a, n in zip(starts.tolist(), counts.tolist())).T
    return {"start": starts, "n": counts, "anchor": grams[anchors[starts]].view(np.int64), "h1": h1, "h2": h2}


def joined(tables: Iterable[dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Small tables of the same columns, put together into larger ones."""
    waiting, size = [], 0
    for table in tables:
        waiting.append(table)
        size += len(next(iter(table.values())))
        if size >= ROWS_AT_ONCE:
            yield pd.DataFrame({c: np.concatenate([t[c] for t in waiting]) for c in table})
            waiting, size = [], 0
    if waiting:
        yield pd.DataFrame({c: np.concatenate([t[c] for t in waiting]) for c in waiting[0]})


def cut_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def tables() -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            for data in map(encoded, batch["text"]):
                if len(data) >= PASSAGE:
                    found = runs(data)
                    keys = np.empty(len(found["n"]), object)
                    keys[:] = text_key(data)
                    yield {"text_key": keys} | found

    return joined(tables())


def take_bodies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the listed runs."""
    for batch in batches:
        rows = []
        for text, listed in zip(batch["text"], batch["runs"]):
            data = encoded(text)
            rows += [(r["h1"], r["h2"], data[r["start"] : r["start"] + r["n"] - 1 + PASSAGE]) for r in listed]
            if len(rows) >= ROWS_AT_ONCE:
                yield pd.DataFrame(rows, columns=["h1", "h2", "body"])
                rows = []
        yield pd.DataFrame(rows, columns=["h1", "h2", "body"])


def cut_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The blocks of each run: strings whose distances to the anchor have one quotient by BLOCK.

    core hashes the bytes that all strings of a whole block have in common; equal strings lie in blocks of equal core.
    """
    for batch in batches:
        rows, parts = [], []
        for h1, h2, body in zip(batch["h1"], batch["h2"], batch["body"]):
            anchor, n = int(np.argmin(gram_hashes(body) >> HALF)), len(body) - PASSAGE + 1
            for k in range((anchor - n + 1) // BLOCK, anchor // BLOCK + 1):
                last = anchor - k * BLOCK
                first = last - BLOCK + 1
                core = xxhash.xxh3_64_intdigest(body[last : first + PASSAGE], k) - 2**63
                first, last = max(first, 0), min(last, n - 1)
                rows.append((h1, h2, first, last - first + 1, core))
                parts.append(body[first : last + PASSAGE])
        frame = pd.DataFrame(rows, columns=["h1", "h2", "start", "n", "core"])
        frame["b1"], frame["b2"] = fingerprints(parts).T
        yield frame


def hash_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of the single strings of the listed blocks."""
    for batch in batches:
        rows, parts = [], []
        for body, listed in zip(batch["body"], batch["blocks"]):
            for block in listed:
                for i in range(block["n"]):
                    rows.append((block["b1"], block["b2"], i))
                    parts.append(body[block["start"] + i : block["start"] + i + PASSAGE])
        frame = pd.DataFrame(rows, columns=["b1", "b2", "offset"])
        frame["s1"], frame["s2"] = fingerprints(parts).T
        yield frame


def span(start: Column, n: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), n.cast("long").alias("n"))


def repeated_in_runs(bodies: DataFrame) -> DataFrame:
    """(h1, h2, found): the spans of strings in each run that stand in another of these runs too."""
    blocks = materialise(bodies.mapInPandas(cut_blocks, BLOCKS))
    cores = blocks.groupBy("core").agg(F.count("*").alias("uses"), F.min("b1").alias("low"), F.max("b1").alias("high"))
    # Written first: a join with a table of its own can split a frequent key over tasks, one with an aggregate cannot.
    cores = materialise(cores.where("uses > 1").select("core", (F.col("low") < F.col("high")).alias("varied")))
    blocks = materialise(blocks.join(cores, "core").drop("core"))

    same = blocks.groupBy("b1", "b2", "n").agg(F.count("*").alias("uses"), F.max("varied").alias("varied"), F.min(F.struct("h1", "h2", "start")).alias("at"))
    same = materialise(same)
    listed = same.where("varied").select("at.*", "n", "b1", "b2")
    listed = listed.groupBy("h1", "h2").agg(F.collect_list(F.struct("start", "n", "b1", "b2")).alias("blocks"))
    strings = bodies.join(listed, ["h1", "h2"]).select("body", "blocks")
    strings = materialise(strings.mapInPandas(hash_strings, "b1 long, b2 long, offset long, s1 long, s2 long"))
    twice = materialise(strings.groupBy("s1", "s2").agg(F.count("*").alias("uses")).where("uses > 1").select("s1", "s2"))
    single = strings.join(twice, ["s1", "s2"]).groupBy("b1", "b2").agg(F.collect_list("offset").alias("offsets"))

    whole = same.where("uses > 1").select("b1", "b2", F.array(span(F.lit(0), F.col("n"))).alias("parts"))
    parts = F.transform("offsets", lambda x: span(x, F.lit(1)))
    once = same.where("uses = 1").select("b1", "b2").join(single, ["b1", "b2"]).select("b1", "b2", parts.alias("parts"))
    found = blocks.join(whole.union(once), ["b1", "b2"]).select("h1", "h2", "start", F.explode("parts").alias("x"))
    return found.groupBy("h1", "h2").agg(F.collect_list(span(F.col("start") + F.col("x.start"), F.col("x.n"))).alias("found"))


def remaining(data: bytes, spans: list | None) -> tuple[int, int, bytes]:
    """Removed bytes, removed runs and what is left when strings start at each place of the spans (start, n)."""
    if spans is None or not len(spans):
        return 0, 0, data
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, [s["start"] for s in spans], 1)
    np.add.at(edges, [s["start"] + s["n"] - 1 + PASSAGE for s in spans], -1)
    gone = np.cumsum(edges)[:-1] > 0
    pieces = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))
    return int(gone.sum()), pieces, np.frombuffer(data, np.uint8)[~gone].tobytes()


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, text without repeated passages as bytes, and n_bytes, n_removed, n_spans and kept_sha256.

    A byte goes if a 400-byte string that covers it also starts anywhere else in the corpus, in the same document or
    another. Null and short texts stay whole. Repeated rows are copies of one another and lose all such passages.
    """
    cut = materialise(docs.select("text").mapInPandas(cut_runs, RUNS))
    anchors = cut.groupBy("anchor").agg(F.count("*").alias("uses"), F.min("h1").alias("low"), F.max("h1").alias("high"))
    anchors = materialise(anchors.where("uses > 1").select("anchor", (F.col("low") < F.col("high")).alias("varied")))
    shared = materialise(cut.join(anchors, "anchor").groupBy("text_key", "start", "n", "h1", "h2", "varied").agg(F.count("*").alias("copies")))

    by_run = shared.groupBy("h1", "h2", "n").agg(F.sum("copies").alias("uses"), F.max("varied").alias("varied"), F.min(F.struct("text_key", "start")).alias("at"))
    by_run = materialise(by_run)
    listed = by_run.where("varied").select("at.*", "n", "h1", "h2")
    listed = listed.groupBy("text_key").agg(F.collect_list(F.struct("start", "n", "h1", "h2")).alias("runs"))
    texts = docs.select("text").withColumn("text_key", digest("text")).dropDuplicates(["text_key"])
    bodies = texts.join(listed, "text_key").select("text", "runs").mapInPandas(take_bodies, "h1 long, h2 long, body binary")

    whole = by_run.where("uses > 1").select("h1", "h2", F.array(span(F.lit(0), F.col("n"))).alias("found"))
    once = by_run.where("uses = 1").select("h1", "h2").join(repeated_in_runs(materialise(bodies)), ["h1", "h2"])
    spans = shared.join(whole.union(once), ["h1", "h2"]).select("text_key", "start", F.explode("found").alias("x"))
    spans = spans.select("text_key", span(F.col("start") + F.col("x.start"), F.col("x.n")).alias("span"))
    spans = materialise(spans.groupBy("text_key").agg(F.collect_list("span").alias("spans")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["spans"]):
                data = encoded(text)
                removed, pieces, kept = remaining(data, found)
                rows.append((doc_id, len(data), removed, pieces, hashlib.sha256(kept).hexdigest(), kept))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    marked = docs.select("doc_id", "text", digest("text").alias("text_key")).join(spans, "text_key", "left")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return marked.select("doc_id", "text", "spans").mapInPandas(remove, schema)
