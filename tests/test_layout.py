"""What file footers answer: extremes without reading rows, and which files a filter needs."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from strata.operators import layout
from strata.operators import records as R
from strata.plans.record_search import index_records


def test_extremes_come_from_footers(spark, tmp_path):
    folder = str(tmp_path / "t")
    spark.range(100).selectExpr("id AS a", "id / 10 - 3.5D AS b").repartition(4).write.parquet(folder)
    plan = R.field_min_max(R._footer_scan(spark, folder), ["a", "b"])._jdf.queryExecution().toString()
    assert "PushedAggregation: [MIN(a), MAX(a), MIN(b), MAX(b)]" in plan
    assert [tuple(r) for r in R.stored_min_max(spark, folder, ["a", "b"]).collect()] == [("a", 0.0, 99.0, 0, 99), ("b", -3.5, 6.4, -3, 6)]


@pytest.mark.parametrize("values", [[], [None, None], [None, -2.5, None, 7.25], [0.0, -0.0], [-math.inf, 1.0]])
def test_extremes_equal_those_of_the_rows(spark, tmp_path, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    df.coalesce(1).write.parquet(str(tmp_path / "t"))
    assert spark_rows(R.stored_min_max(spark, str(tmp_path / "t"), ["x"])) == spark_rows(R.field_min_max(df, ["x"]))


def test_extremes_with_nan(spark, tmp_path):
    spark.createDataFrame([(1.0,), (math.nan,)], "x double").coalesce(1).write.parquet(str(tmp_path / "t"))
    row = R.stored_min_max(spark, str(tmp_path / "t"), ["x"]).first()
    assert row.min_double == 1.0 and math.isnan(row.max_double)


def files_that_may_match(folder, filters):
    """Number of files whose footers allow for rows within all ``filters``, and of all files."""
    found = [pq.ParquetFile(p).metadata for p in folder.glob("*.parquet")]
    kept = 0
    for meta in found:
        columns = {c.path_in_schema: c.statistics for g in range(meta.num_row_groups) for c in map(meta.row_group(g).column, range(meta.num_columns))}
        kept += all(columns[f].has_min_max and columns[f].min <= high and columns[f].max >= low for f, (low, high) in filters.items())
    return kept, len(found)


def test_filters_on_any_clustered_field_need_few_files(spark, sf001, tmp_path):
    index = index_records(spark, sf001)
    layout.write_clustered(index, str(tmp_path / "c"), ["source_id", "amount"], rows_per_file=100)
    assert spark_rows(spark.read.parquet(str(tmp_path / "c"))) == spark_rows(index)
    for filters in ({"source_id": (200, 200)}, {"amount": (100, 110)}, {"source_id": (300, 320), "amount": (20, 40)}):
        kept, files = files_that_may_match(tmp_path / "c", filters)
        assert files > 50 and kept < files / 3, (filters, kept, files)


def test_range_numbers_count_cuts(spark):
    df = spark.createDataFrame([(None,), (1,), (2,), (3,), (7,), (9,)], "x int")
    got = [r[0] for r in df.select(layout.range_number(F.col("x"), [2, 3, 8])).collect()]
    assert got == [0, 0, 1, 2, 2, 3]
    assert df.select(layout.interleaved_ranges(df.where("x < 0"), ["x"])).distinct().count() == 1
