"""Per-vector extremes over the ``embeddings`` table (``vec_id``, ``embedding``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.arrays import arg_max, arg_min
from strata.session import read_table


def array_arg_max(spark: SparkSession, root: str) -> DataFrame:
    """Largest element of each embedding and its first 0-based position."""
    value, pos = arg_max("embedding")
    return read_table(spark, root, "embeddings").select("vec_id", value.alias("max_value"), pos.alias("max_pos"))


def array_arg_min(spark: SparkSession, root: str) -> DataFrame:
    """Smallest element of each embedding and its first 0-based position."""
    value, pos = arg_min("embedding")
    return read_table(spark, root, "embeddings").select("vec_id", value.alias("min_value"), pos.alias("min_pos"))


# -- reference SQL (DuckDB) -------------------------------------------------------
# DuckDB orders NaN above every number, as Spark does.

EMBEDDING_MAX_SQL = """
SELECT vec_id, list_max(embedding)::DOUBLE AS max_value,
       (list_position(embedding, list_max(embedding)) - 1)::INTEGER AS max_pos
FROM embeddings
"""

EMBEDDING_MIN_SQL = """
SELECT vec_id, list_min(embedding)::DOUBLE AS min_value,
       (list_position(embedding, list_min(embedding)) - 1)::INTEGER AS min_pos
FROM embeddings
"""
