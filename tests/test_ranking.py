"""Distributed positions and NTILE against Spark's single-partition window functions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailstar.operators.ranking import ntile_of, with_competition_rank, with_global_position, with_ntile


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 10, 13, 60])
def test_ntile_matches_builtin(spark, n):
    # Values repeat so that ties must be broken by the id.
    df = spark.createDataFrame([(i, i % 3) for i in range(1, n + 1)], "id bigint, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    ours = with_ntile(df, order, 4, "q").select("id", "q")
    builtin = df.select("id", F.ntile(4).over(Window.orderBy(*order)).alias("q"))
    assert sorted(ours.collect()) == sorted(builtin.collect())


def test_ten_customers_split_three_three_two_two(spark):
    df = spark.range(1, 11).withColumn("v", F.lit(1))
    got = with_ntile(df, [F.col("v"), F.col("id")], 4, "q").groupBy("q").count().orderBy("q").collect()
    assert [r["count"] for r in got] == [3, 3, 2, 2]


def test_three_customers_get_scores_one_two_three(spark):
    df = spark.range(1, 4)
    got = with_ntile(df, [F.col("id")], 4, "q").orderBy("id").collect()
    assert [r["q"] for r in got] == [1, 2, 3]


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).withColumn("v", (F.col("id") * 7919) % 13)
    order = [F.col("v").asc(), F.col("id").asc()]
    a, n1 = with_global_position(df, order, "pos", partitions=1)
    b, n2 = with_global_position(df.repartition(7), order, "pos", partitions=11)
    assert n1 == n2 == 500
    assert sorted(a.select("id", "pos").collect()) == sorted(b.select("id", "pos").collect())
    assert sorted(r["pos"] for r in b.collect()) == list(range(1, 501))


def test_competition_rank_matches_builtin_rank(spark):
    df = spark.createDataFrame([(1, 40), (2, 40), (3, 20), (4, 10), (5, 20)], "id bigint, v int")
    ours, total = with_competition_rank(df, "v", "id", "r")
    builtin = df.select("id", F.rank().over(Window.orderBy("v")).alias("r"))
    assert total == 5
    assert sorted(ours.select("id", "r").collect()) == sorted(builtin.collect())


def test_ntile_of_empty_set_is_null(spark):
    df = spark.range(1).select(ntile_of(F.lit(1), 0, 4).alias("q"))
    assert df.first()["q"] is None
