"""Score documents by the cross-entropy difference of two bigram language models."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.common import BROADCAST_IDS, materialise, rows_with_ids

#: So many frequent pairs are looked up in one pass over the texts, 8 bytes and 8 per score each; more take more passes.
PAIRS_AT_ONCE = 1 << 21
#: Rows that a task hands over at once.
ROWS_AT_ONCE = 1 << 18
#: Stands before the first word and after the last one.
EDGE = 0
#: Stands for every word outside the vocabulary.
UNKNOWN = 1
CORPUS = "corpus"


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key in the sorted table, and whether it stands there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    places = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return places, table[places] == keys


def numbered(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """The words of each text as 4-byte numbers with EDGE at the end; nothing for a text without words."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["words"]
            places, known = find(vocabulary.value, words.flatten().to_numpy())
            numbers = np.where(known, places + UNKNOWN + 1, UNKNOWN).astype(np.int32)
            ends = np.cumsum(pc.list_value_length(words).to_numpy())
            edged = [np.append(n, np.int32(EDGE)).tobytes() if len(n) else b"" for n in np.split(numbers, ends[:-1])]
            others = [batch[c] for c in batch.schema.names if c != "words"]
            yield pa.RecordBatch.from_arrays([*others, pa.array(edged, pa.binary())], names)

    others = texts.drop("words")
    names = [*others.columns, "words"]
    return texts.select(names).mapInArrow(number, others.schema.add("words", "binary"))


def words_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all words and edges of a batch, and the row of each."""
    sizes = pc.binary_length(batch["words"]).to_numpy() // 4
    return np.frombuffer(b"".join(batch["words"].to_pylist()), np.int32), np.repeat(np.arange(batch.num_rows), sizes)


def pairs_of(words: np.ndarray) -> np.ndarray:
    """(context, word) of every word as one key; the edge after a text is also the context of the next one's first word."""
    return np.roll(words, 1).astype(np.int64) << 32 | words


def places_of(batch: pa.RecordBatch, pairs: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Place and row of every pair that stands in the sorted table pairs; without a table, number and row of every word."""
    words, rows = words_of(batch)
    if pairs is None:
        return words, rows
    places, known = find(pairs, pairs_of(words))
    return places[known], rows[known]


def in_parts(columns: list[np.ndarray], names: list[str]) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(columns[0]), ROWS_AT_ONCE):
        yield pa.RecordBatch.from_arrays([pa.array(c[at : at + ROWS_AT_ONCE]) for c in columns], names)


def pair_uses(texts: DataFrame) -> DataFrame:
    """How often each pair with a known context is used; equal pairs are added up before they are moved."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pairs_of(words_of(batch)[0])
            yield from in_parts(list(np.unique(pairs[pairs >> 32 != UNKNOWN], return_counts=True)), ["key", "uses"])

    return texts.select("words").mapInArrow(count, "key long, uses long").groupBy("key").agg(F.sum("uses").alias("uses"))


def model_counts(texts: DataFrame, names: list[str], n_keys: int, pairs: Broadcast | None = None) -> DataFrame:
    """Per word, or per pair of a sorted table, its uses in all texts and in those marked by each of the named columns."""
    columns = ["key", CORPUS, *names]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pairs and pairs.value
        totals = np.zeros((len(names) + 1, n_keys), np.int64)
        for batch in batches:
            places, rows = places_of(batch, table)
            totals[0] += np.bincount(places, minlength=n_keys)
            for total, name in zip(totals[1:], names):
                marked = pc.fill_null(batch[name], 0).to_numpy() > 0
                total += np.bincount(places[marked[rows]], minlength=n_keys)
        used = np.flatnonzero(totals[0])
        yield from in_parts([used if table is None else table[used], *totals[:, used]], columns)

    counted = texts.select("words", *names).mapInArrow(count, ", ".join(f"`{c}` long" for c in columns))
    return counted.groupBy("key").agg(*(F.sum(c).alias(c) for c in columns[1:]))


def summed_gains(texts: DataFrame, scores: list[str], gains: DataFrame, by_pair: bool) -> DataFrame:
    """Per text its number of words and edges, and per score the sum of the gains of its words or pairs."""
    held = gains.toArrow().sort_by("key")
    keys, *values = (held[c].to_numpy() for c in ["key", *scores])
    if not by_pair:
        # The words' numbers are their places.
        dense = np.zeros((len(scores), int(keys.max(initial=UNKNOWN)) + 1))
        dense[:, keys] = values
        keys, values = None, list(dense)
    model = texts.sparkSession.sparkContext.broadcast((keys, values))
    names = ["doc_id", "n_words", "n_pairs", *scores]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = model.value
        for batch in batches:
            places, rows = places_of(batch, keys)
            n = np.bincount(rows, minlength=batch.num_rows) * (keys is None)
            sums = [np.bincount(rows, v[places], minlength=batch.num_rows).astype(float) for v in values]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, [n - (n > 0), n, *sums])], names)

    schema = texts.select("doc_id").schema.add("n_words", "long").add("n_pairs", "long")
    for score in scores:
        schema = schema.add(score, "double")
    return texts.select("doc_id", "words").mapInArrow(add, schema)


def key_ranges(table: DataFrame) -> Iterator[DataFrame]:
    """The table in ranges of keys, each of about PAIRS_AT_ONCE rows at most."""
    parts = max(1, -(-table.count() // PAIRS_AT_ONCE))
    shares = [i / parts for i in range(1, parts)]
    cuts = sorted(set(table.agg(F.percentile_approx("key", shares, 100 * parts)).first()[0])) if shares else []
    for low, high in zip([None, *cuts], [*cuts, None]):
        above = F.lit(True) if low is None else F.col("key") > low
        yield table.where(above if high is None else above & (F.col("key") <= high))


def language_model_scores(
    docs: DataFrame,
    samples: DataFrame,
    scores: Mapping[str, tuple[str, str]],
    smoothing: float = 0.1,
    backing: float = 10.0,
    least_uses: int = 3,
) -> DataFrame:
    """doc_id, n_tokens and, per entry of scores, the mean loss under its second model minus that under its first.

    samples has a doc_id and a 0/1 column for each model's training documents; the model "corpus" learns from all
    documents. All models share one vocabulary: the words and the pairs of words used least_uses times in the samples.
    Rarer words, of which the samples tell nothing reliable, count as one unknown word, and rarer pairs by their second
    word. P(word | context) is (pair count + backing * P(word)) / (count of the context's pairs + backing). The counts of
    the model with more text are scaled down to the other's amount, so that smoothing weighs alike in both. Documents
    without words score null. Rows that share a doc_id are scored together.

    Texts are kept as word numbers. No row is moved per word or pair: tasks add up equal pairs first, and look up the
    frequent ones in a table that each pass holds a bounded range of. The vocabulary is held whole, 8 bytes a word.
    """
    names = [c for c in samples.columns if c != "doc_id"]
    models = [CORPUS, *names]
    context = docs.sparkSession.sparkContext
    members = samples.groupBy("doc_id").agg(*(F.max(c).cast("long").alias(c) for c in names), F.lit(True).alias("sampled"))
    members = materialise(members)
    few = members.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    hashes = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    sampled = rows_with_ids(hashes, "doc_id", members.select("doc_id"))
    known = sampled.select(F.explode("words").alias("known")).groupBy("known").count().where(F.col("count") >= least_uses)
    vocabulary = np.sort(known.select("known").toArrow()["known"].to_numpy())
    texts = hashes.join(F.broadcast(members) if few else members, "doc_id", "left")
    texts = materialise(numbered(texts, context.broadcast(vocabulary)))

    words = materialise(model_counts(texts, names, len(vocabulary) + UNKNOWN + 1))
    size = words.agg(F.count("*").alias("v"), *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in models)).first()
    frequent = materialise(pair_uses(texts.where("sampled")).where(F.col("uses") >= least_uses).select("key"))
    pairs = []
    for part in key_ranges(frequent):
        keys = np.sort(part.toArrow()["key"].to_numpy())
        pairs.append(materialise(model_counts(texts, names, len(keys), context.broadcast(keys))))

    def gain(parts: Callable[[str, float], Column], name: str) -> Column:
        """The log ratio of what parts gives for a score's two models, at equal amounts of text."""
        a, b = scores[name]
        amount = min(size[a], size[b])
        return F.log(parts(a, amount) / parts(b, amount))

    def scaled(column: str, model: str, amount: float) -> Column:
        return F.col(column) * (amount / (size[model] or 1))

    def single(model: str, amount: float) -> Column:
        return (scaled(f"{model}_word", model, amount) + smoothing) / ((amount + smoothing * size.v) or 1.0)

    def rest(model: str, amount: float) -> Column:
        """What is left of a context for words that do not form a frequent pair with it."""
        return backing / (F.coalesce(scaled(f"{model}_context", model, amount), F.lit(0.0)) + backing)

    def paired(model: str, amount: float) -> Column:
        """P(word | context) of a frequent pair, without the factor rest."""
        return scaled(model, model, amount) / backing + single(model, amount)

    words = words.select("key", *(F.col(m).alias(f"{m}_word") for m in models))
    contexts = reduce(DataFrame.union, pairs).groupBy(F.shiftright("key", 32).alias("key"))
    contexts = contexts.agg(*(F.sum(m).alias(f"{m}_context") for m in models))
    # Every word of a text is also a context there, so both parts of a word's gain are added at once.
    backed_off = words.join(contexts, "key", "left").select("key", *((gain(single, s) + gain(rest, s)).alias(s) for s in scores))
    judged = [summed_gains(texts, list(scores), backed_off, by_pair=False)]
    for part in pairs:
        part = part.join(words.withColumnRenamed("key", "word"), F.col("key").bitwiseAND(F.lit(2**32 - 1)) == F.col("word"))
        more = part.select("key", *((gain(paired, s) - gain(single, s)).alias(s) for s in scores))
        judged.append(materialise(summed_gains(texts, list(scores), more, by_pair=True)))
    return reduce(DataFrame.union, judged).groupBy("doc_id").agg(
        F.sum("n_words").alias("n_tokens"),
        *(F.when(F.sum("n_pairs") > 0, F.sum(s) / F.sum("n_pairs")).alias(s) for s in scores),
    )


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """doc_id, n_tokens and score: high scores read more like the documents in target_ids than like all documents."""
    samples = target_ids.select("doc_id", F.lit(1).alias("target"))
    return language_model_scores(docs, samples, {"score": ("target", CORPUS)}, smoothing)
