"""Keyed, versioned records: current versions, filters, projections, statistics.

A record appears once per version; the row with the highest version is the
current record. Choosing it is one aggregation with map-side partial
aggregation (``max_by``), so a record with very many versions or resends is
folded inside each task before the shuffle. Filters always apply to current
records: a filter is never pushed below the version choice, because an older
version matching a filter says nothing about the current one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StructType

RECORD_KEY = "record_id"
RECORD_VERSION = "version"


def current_records(
    records: DataFrame,
    columns: Sequence[str] | None = None,
    key: str = RECORD_KEY,
    version: str = RECORD_VERSION,
) -> DataFrame:
    """Per key, the row with the highest version, projected to ``columns`` (all by default).

    Rows equal in key and version must be copies. Only the requested columns are
    read from the source.
    """
    wanted = list(columns) if columns is not None else list(records.columns)
    carried = [c for c in wanted if c != key]
    if not carried:
        return records.select(key).distinct()
    latest = records.groupBy(key).agg(F.max_by(F.struct(*carried), F.col(version)).alias("_cur"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_cur.{c}").alias(c) for c in wanted])


# -- filter specs -------------------------------------------------------------


def _is_array(schema: StructType, field: str) -> bool:
    return isinstance(schema[field].dataType, ArrayType)


def term_clause(schema: StructType, field: str, value) -> Column:
    """Exact equality; on an array field, any element equal."""
    if _is_array(schema, field):
        return F.exists(F.col(field), lambda x: x == F.lit(value))
    return F.col(field) == F.lit(value)


def range_clause(schema: StructType, field: str, low, high) -> Column:
    """Closed range ``low <= field <= high``; on an array field, any element in range."""
    if _is_array(schema, field):
        return F.exists(F.col(field), lambda x: x.between(F.lit(low), F.lit(high)))
    return F.col(field).between(F.lit(low), F.lit(high))


def filter_condition(spec: Mapping[str, Mapping], schema: StructType) -> Column:
    """AND of all clauses of ``{"term": {field: value}, "range": {field: (lo, hi)}}``.

    A missing value makes its clause null, which ``where`` and ``when`` treat as
    no match; use :func:`matches` where a strict boolean is needed. The clauses
    stay a plain conjunction so that Catalyst can push the scalar ones into the
    Parquet scan. An empty spec matches everything; other clause kinds are
    rejected.
    """
    unknown = set(spec) - {"term", "range"}
    if unknown:
        raise ValueError(f"unsupported filter clause kinds: {sorted(unknown)}")
    clauses = [term_clause(schema, f, v) for f, v in spec.get("term", {}).items()]
    clauses += [range_clause(schema, f, lo, hi) for f, (lo, hi) in spec.get("range", {}).items()]
    if not clauses:
        return F.lit(True)
    cond = clauses[0]
    for clause in clauses[1:]:
        cond = cond & clause
    return cond


def matches(spec: Mapping[str, Mapping], schema: StructType) -> Column:
    """:func:`filter_condition` as a strict boolean: missing values give false."""
    return F.coalesce(filter_condition(spec, schema), F.lit(False))


def spec_fields(spec: Mapping[str, Mapping]) -> list[str]:
    return [f for kind in ("term", "range") for f in spec.get(kind, {})]


def filter_records(df: DataFrame, spec: Mapping[str, Mapping]) -> DataFrame:
    return df.where(filter_condition(spec, df.schema))


def project_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Keep the requested fields that exist, in the requested order; skip the others."""
    present = set(df.columns)
    return df.select(*[f for f in fields if f in present])


def count_matches(df: DataFrame, spec: Mapping[str, Mapping]) -> DataFrame:
    """One row: ``matches`` and ``total``, from a single pass."""
    cond = filter_condition(spec, df.schema)
    return df.agg(
        F.count(F.when(cond, F.lit(1))).alias("matches"),
        F.count(F.lit(1)).alias("total"),
    )


# -- statistics ---------------------------------------------------------------


def field_min_max(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per field: extremes as doubles and truncated toward zero to longs (null if too large or NaN)."""
    aggs = []
    for f in fields:
        aggs += [F.min(f).alias(f"{f}__min"), F.max(f).alias(f"{f}__max")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("field"),
            F.col(f"{f}__min").cast("double").alias("min_double"),
            F.col(f"{f}__max").cast("double").alias("max_double"),
            F.col(f"{f}__min").try_cast("long").alias("min_long"),
            F.col(f"{f}__max").try_cast("long").alias("max_long"),
        )
        for f in fields
    ]
    return wide.select(F.inline(F.array(*rows)))


def stored_min_max(spark: SparkSession, folder: str, fields: Sequence[str]) -> DataFrame:
    """:func:`field_min_max` of a whole Parquet table, from its files' footers: no rows are read.

    Footers lack extremes where a part of a file has no value or holds NaN in a field; then
    the rows are read.
    """
    try:
        found = field_min_max(_footer_scan(spark, folder), fields)
        return spark.createDataFrame(found.collect(), found.schema)
    except Exception as error:
        if "No min/max found" not in str(error):
            raise
        return field_min_max(spark.read.parquet(folder), fields)


def _footer_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The table in a session of its own, whose reader answers aggregates from footers."""
    scope = spark.newSession()
    scope.conf.set("spark.sql.sources.useV1SourceList", "")
    scope.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return scope.read.parquet(folder)


def field_extended_stats(df: DataFrame, fields: Sequence[str], sigma: float = 2.0) -> DataFrame:
    """One row per field: count, min, max, avg, sum, sum of squares, population
    variance and standard deviation, and avg +/- ``sigma`` standard deviations."""
    aggs = []
    for f in fields:
        x = F.col(f).cast("double")
        if isinstance(df.schema[f].dataType, IntegralType):
            # Exact sums for integers: doubles lose digits beyond 2**53.
            total = F.sum(F.col(f).cast("decimal(20,0)")).cast("double")
        else:
            total = F.sum(x)
        aggs += [
            F.count(f).alias(f"{f}__count"),
            F.min(x).alias(f"{f}__min"),
            F.max(x).alias(f"{f}__max"),
            F.avg(x).alias(f"{f}__avg"),
            total.alias(f"{f}__sum"),
            F.sum(x * x).alias(f"{f}__sumsq"),
            F.var_pop(x).alias(f"{f}__var"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for f in fields:
        std = F.sqrt(F.col(f"{f}__var"))
        rows.append(
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"{f}__count").alias("count"),
                F.col(f"{f}__min").alias("min"),
                F.col(f"{f}__max").alias("max"),
                F.col(f"{f}__avg").alias("avg"),
                F.col(f"{f}__sum").alias("sum"),
                F.col(f"{f}__sumsq").alias("sum_of_squares"),
                F.col(f"{f}__var").alias("variance"),
                std.alias("std_deviation"),
                (F.col(f"{f}__avg") + F.lit(sigma) * std).alias("std_upper"),
                (F.col(f"{f}__avg") - F.lit(sigma) * std).alias("std_lower"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))
