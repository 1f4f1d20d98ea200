"""Dataset metadata: field types and existence checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def field_types(df: DataFrame) -> DataFrame:
    """``(position, field, type)`` for each top-level column, with Spark's type names."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, field string, type string")


def register_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Register datasets as temporary views under their own names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def tables_exist(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """``(name, exists)`` for each name; asking creates nothing."""
    rows = [(n, bool(spark.catalog.tableExists(n))) for n in names]
    return spark.createDataFrame(rows, "name string, exists boolean")
