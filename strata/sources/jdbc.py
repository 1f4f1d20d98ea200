"""SQL queries over relational tables.

With a JDBC URL the query runs inside the database (Spark's ``query`` option
sends it whole) and only its result is read. Without one it runs in Spark SQL
over DataFrames registered under their table names in an isolated session, so
the same SQL text can be used against Parquet copies of the tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """The result of ``query`` run by the database at ``url``."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: Mapping[str, str] | None = None) -> None:
    """Write ``df`` to a database table in parallel batches; a failed batch raises."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run ``query`` in the database at ``url``, or in Spark SQL over ``tables``.

    Without a URL the tables are registered as temporary views of ``spark``
    under their names; pass a session of its own (``spark.newSession()``) with
    tables read in it to keep those names out of other work.
    """
    if url is not None:
        return read_jdbc_query(spark, url, query, properties)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
