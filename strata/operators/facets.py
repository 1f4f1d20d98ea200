"""Top-N facets over records, nested to any depth, and an approximate top-N.

Facet counts are numbers of records. A record counts once per distinct value
of an array field; null values and null elements form no bucket. Buckets sort
by count descending, then value ascending (code-point order for strings).

Every level is a hash aggregation with map-side combining, so a hot value or a
hot parent bucket never lands whole on one task. Per-parent top-N runs as a
window group limit (each task keeps at most N rows per parent before the
shuffle). Only the chosen parent buckets - bounded by the product of the level
sizes - are broadcast to restrict the next level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Default bucket counts: 100 on the outermost level, 10 on each inner level.
OUTER_SIZE = 100
INNER_SIZE = 10


def _values(df: DataFrame, field: str, name: str) -> DataFrame:
    """One row per record and distinct non-null value of ``field`` (other columns kept)."""
    if isinstance(df.schema[field].dataType, ArrayType):
        exploded = df.withColumn(name, F.explode(F.array_distinct(F.col(field))))
    else:
        exploded = df.withColumn(name, F.col(field))
    return exploded.where(F.col(name).isNotNull())


def facet_terms(df: DataFrame, field: str, size: int = OUTER_SIZE) -> DataFrame:
    """``(rank, value, count)``: the ``size`` values held by the most records."""
    counts = _values(df.select(field), field, "value").groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    order = [F.desc("count"), F.asc("value")]
    top = counts.orderBy(*order).limit(size)
    return top.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("rank"), "value", "count")


def facet_nested(df: DataFrame, levels: Sequence[tuple[str, int]]) -> DataFrame:
    """Facets within facets.

    ``levels`` is ``[(field, size), ...]`` from the outermost level inwards. The
    result has one row per leaf bucket with ``<field>``, ``<field>_count`` and
    ``<field>_rank`` for every level; a bucket without child buckets gives one
    row with nulls for the levels below it. A parent's count includes records
    whose child value is null or was cut, so child counts need not add up to it.
    """
    if not levels:
        raise ValueError("a facet request needs at least one level")
    # One row per record; each level's field is replaced by its distinct values
    # as the levels are walked, so deeper levels group by scalar parents.
    rows = df.select(*[f for f, _ in levels])
    prefix: list[str] = []
    result: DataFrame | None = None
    for field, size in levels:
        exploded = _values(rows, field, f"_{field}").drop(field)
        counts = exploded.groupBy(*prefix, f"_{field}").agg(F.count(F.lit(1)).alias(f"{field}_count"))
        order = [F.desc(f"{field}_count"), F.asc(f"_{field}")]
        if prefix:
            w = Window.partitionBy(*prefix).orderBy(*order)
        else:
            counts = counts.orderBy(*order).limit(size)
            w = Window.orderBy(*order)
        # Filtering on the bare row number lets Spark plan a window group limit:
        # each task keeps at most ``size`` rows per parent before the shuffle.
        ranked = (
            counts.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= size)
            .withColumn(f"{field}_rank", (F.col("_rn") - 1).cast("int"))
            .drop("_rn")
            .withColumnRenamed(f"_{field}", field)
        )
        if result is None:
            result = ranked
        else:
            result = result.join(F.broadcast(ranked), prefix, "left")
        prefix.append(field)
        # Keep only records under a chosen bucket (at most the product of the sizes).
        chosen = ranked.select(*prefix)
        rows = exploded.withColumnRenamed(f"_{field}", field).join(F.broadcast(chosen), prefix, "left_semi")
    return result


def significant_terms(df: DataFrame, group: str, field: str, size: int = INNER_SIZE, min_count: int = 3) -> DataFrame:
    """Per ``group``, the values of ``field`` that are far more common there than in all of ``df``.

    With a the value's share of the group's records and b its share of all records, the
    score is (a - b) * a / b. Values need a above b and ``min_count`` of the group's records.
    """
    group_sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("group_count"))
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = _values(df.select(group, field), field, "value").groupBy(group, "value").agg(F.count(F.lit(1)).alias("count"))
    everywhere = counts.groupBy("value").agg(F.sum("count").alias("total_count"))
    here, all_over = F.col("count") / F.col("group_count"), F.col("total_count") / total
    scored = (
        counts.where(F.col("count") >= min_count)
        .join(everywhere, "value")
        .join(group_sizes, group)
        .select("*", here.alias("here"), all_over.alias("all_over"))
        .where("here > all_over")
        .withColumn("score", F.round((F.col("here") - F.col("all_over")) * F.col("here") / F.col("all_over"), 9))
    )
    best = Window.partitionBy(group).orderBy(F.desc("score"), F.asc("value"))
    ranked = scored.withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") <= size)
    return ranked.select(
        group, (F.col("_rn") - 1).cast("int").alias("rank"), "value", "count", "group_count", "total_count", "score"
    )


# -- approximate top-N ----------------------------------------------------------


def facet_terms_approx(df: DataFrame, field: str, size: int = OUTER_SIZE, capacity: int = 100_000) -> DataFrame:
    """``(rank, value, count)``: top values by estimated record count, from one mergeable summary.

    The summary tracks ``capacity`` values at most, so memory does not grow with the
    number of distinct values. Counts are exact up to about ``capacity`` distinct
    values; beyond that they are off by a few N / ``capacity`` for N counted values.
    """
    values = _values(df.select(field), field, "value").select(F.col("value").cast("string").alias("value"))
    # All tracked values are ordered here, so that ties at the last rank go by value.
    tracked = values.agg(F.expr(f"approx_top_k(value, {int(capacity)}, {int(capacity)})").alias("top"))
    order = [F.desc("count"), F.asc("value")]
    top = tracked.select(F.inline("top").alias("value", "count")).orderBy(*order).limit(size)
    return top.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("rank"), "value", "count")


def search(
    df: DataFrame,
    spec,
    levels: Sequence[tuple[str, int]],
    order: Sequence[str],
    offset: int = 0,
    size: int = 10,
):
    """Filter, facet every match, and page the hits: ``(hits, total, facets)``.

    ``hits`` is one page of matches in ``order`` (a total order) with their
    positions, ``total`` the number of matches, ``facets`` the nested facets
    over all matches (not just the page).
    """
    from strata.operators.records import filter_records
    from strata.operators.scans import page

    matches = filter_records(df, spec)
    total = matches.count()
    return page(matches, order, offset, size), total, facet_nested(matches, levels)
