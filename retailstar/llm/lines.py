"""Remove lines that many pages of one site share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.common import materialise

#: Line lists of sites are broadcast up to so many lines in all, about 8 bytes each; more are joined by shuffling.
BROADCAST_LINES = 1_000_000


def drop_site_boilerplate(docs: DataFrame, max_ratio: float = 0.1, min_pages: int = 5) -> DataFrame:
    """doc_id, source, text without boilerplate lines, n_lines and n_dropped of every document.

    A line is boilerplate if it stands on at least min_pages pages of its site and on more than max_ratio of them.
    Lines are compared trimmed; blank lines stay. A site can have at most (mean lines per page / max_ratio) such lines,
    so its list stays short however many pages it has. Null texts count as empty; a null source is a site of its own.
    """
    site = F.coalesce("source", F.lit(""))
    rows = docs.select("doc_id", "source", site.alias("site"), F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
    hashes = F.array_distinct(F.transform(F.filter("lines", lambda x: F.trim(x) != ""), lambda x: F.xxhash64(F.trim(x))))
    pages = rows.groupBy("site").agg(F.count("*").alias("pages"))
    counts = rows.select("site", F.explode(hashes).alias("line")).groupBy("site", "line").agg(F.count("*").alias("n"))
    common = counts.where(F.col("n") >= min_pages).join(pages, "site").where(F.col("n") > max_ratio * F.col("pages"))
    lists = materialise(common.groupBy("site").agg(F.collect_list("line").alias("common")))
    size = lists.agg(F.coalesce(F.sum(F.size("common") + 4), F.lit(0))).first()[0]
    joined = rows.join(F.broadcast(lists) if size <= BROADCAST_LINES else lists, "site", "left")
    common_lines = F.coalesce("common", F.array().cast("array<bigint>"))
    kept = F.filter("lines", lambda x: (F.trim(x) == "") | ~F.array_contains(common_lines, F.xxhash64(F.trim(x))))
    return joined.withColumn("kept", kept).select(
        "doc_id",
        "source",
        F.array_join("kept", "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
    )
