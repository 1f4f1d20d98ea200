"""Dense positional ids against a brute-force global numbering."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.ranking import dense_index


@pytest.mark.parametrize("parts", [1, 3, 8, 17])
def test_dense_index_equals_global_row_number(spark, parts):
    rng = random.Random(parts)
    rows = [(rng.randint(0, 50), f"k{i:05d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "n int, key string").repartition(parts)
    got = {r["key"]: r["i"] for r in dense_index(df, [F.desc("n"), F.asc("key")], "i", num_partitions=parts).collect()}
    brute = df.withColumn("i", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("key"))) - 1)
    want = {r["key"]: r["i"] for r in brute.collect()}
    assert got == want
    assert sorted(got.values()) == list(range(len(rows)))


def test_dense_index_start_and_empty_input(spark):
    df = spark.createDataFrame([(5,), (3,), (9,)], "x int")
    assert [r["i"] for r in dense_index(df, ["x"], "i", start=10).orderBy("x").collect()] == [10, 11, 12]
    assert dense_index(df.where("x > 100"), ["x"], "i").count() == 0
