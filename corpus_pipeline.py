"""From raw documents to token files: filter, collapse copies, decontaminate, mix and encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.llm.common import materialise, shared_folder
from retailstar.llm.contamination import drop_contaminated
from retailstar.llm.jobs import table, tokenizer_file
from retailstar.llm.mixing import mix_documents
from retailstar.llm.quality import keep_good_documents
from retailstar.llm.similarity import keep_one_of_each
from retailstar.llm.token_files import read_token_files, write_token_files


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_documents(docs)


def collapse_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_documents(docs).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return read_token_files(write_token_files(docs, shared_folder(spark), tokenizer_file()))


STAGES = [
    ("filter_quality", filter_quality),
    ("collapse_copies", collapse_copies),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each stage's result is written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
