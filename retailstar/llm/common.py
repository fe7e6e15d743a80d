"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Up to so many ids, 8 bytes each, are broadcast to select rows; more are joined by shuffling.
BROADCAST_IDS = 2_000_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def plain_words(text: str | None) -> list[bytes]:
    """Words of letters and digits as UTF-8, with A-Z in lower case."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


def shared_folder(spark: SparkSession) -> str:
    """A new folder name in the checkpoint directory, or else the warehouse: both are shared by all machines."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    base = base or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write df once to the shared folder and read it back, so lost executors repeat nothing before it."""
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with_ids(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows of df whose column is in the one-column table ids, which is best materialised."""
    (name,) = ids.columns
    ids = ids.select(F.col(name).alias("wanted_id"))
    small = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if small else ids, F.col(column) == F.col("wanted_id"), "left_semi")
