"""The corpus operators applied to whole tables; each job takes (spark, data folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.classifier import quality_scores
from retailstar.llm.common import shared_folder
from retailstar.llm.contamination import find_benchmark_passages
from retailstar.llm.licenses import find_notices
from retailstar.llm.lines import drop_site_boilerplate
from retailstar.llm.mixing import mix_documents
from retailstar.llm.passages import drop_repeated_passages
from retailstar.llm.quality import assess_quality
from retailstar.llm.scoring import CORPUS, language_model_scores
from retailstar.llm.similarity import similar_documents
from retailstar.llm.token_files import read_token_files, write_token_files
from retailstar.llm.wrappers import extract_articles


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its license labels and the places of the phrases that stand word for word."""
    found = find_notices(table(spark, folder, "documents"))
    exact = F.filter("spans", lambda s: s.exact)
    starts = F.transform(exact, lambda s: s.first_word)

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")

    score = F.array_max(F.transform("spans", lambda s: 1 / (1 + s.edits)))
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(score, F.lit(0.0)).alias("score"),
    )


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the group of near copies that it belongs to."""
    return similar_documents(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with large sources, languages and topics thinned out, so that small ones count for more."""
    mixed = mix_documents(table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "lang", "mix.*")


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how much more it reads like good clean documents than like the corpus, and like toxic than like other ones."""
    samples = table(spark, folder, "labels").selectExpr(
        "doc_id", "int(quality = 1 and toxic = 0) as good", "int(toxic = 1) as toxic", "int(toxic = 0) as harmless"
    )
    scores = {"score": ("good", CORPUS), "toxicity": ("toxic", "harmless")}
    return language_model_scores(table(spark, folder, "documents"), samples, scores)


def site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many documents of their source share."""
    return drop_site_boilerplate(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the item and its edit distance."""
    return find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def tokenizer_file() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into sequence files and digest each document's ids as read back."""
    docs = table(spark, folder, "documents")
    return read_token_files(write_token_files(docs, shared_folder(spark), tokenizer_file()))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its quality measures and whether it is kept."""
    return assess_quality(table(spark, folder, "documents")).drop("clean_text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document what is left without passages that stand elsewhere too, as counts and a digest."""
    return drop_repeated_passages(table(spark, folder, "documents")).drop("kept")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_articles(table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the probability of good quality; a third of the labels is held out for judging it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality_scores(table(spark, folder, "documents"), labels)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
