"""How keyed, versioned rows changed over time, and days of unusual volume.

A key may hold any share of all rows. Versions are therefore cut into ranges of
key and version, each range is worked through by itself, and only what one range
must know of its neighbours - at most one row for each range - is carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir, shuffle_partitions


def version_history(
    rows: DataFrame, key: str, version: str, time: str, n_ranges: int | None = None
) -> DataFrame:
    """``(key, version, valid_from, valid_to, changed_fields)``: one row for each version of each key.

    At any time the highest version that has arrived is the current one. A version is
    current from its own ``time`` to the earliest ``time`` of a higher version; both are
    null for one that arrived after a higher version. ``changed_fields`` names the other
    columns that differ from the next lower version, null for the lowest. Rows equal in
    key and version must be copies.
    """
    spark = rows.sparkSession
    shared_dir(spark)  # makes sure the checkpoint has a home
    fields = [c for c in rows.columns if c not in (key, version, time)]
    versions = (
        rows.dropDuplicates([key, version])
        .select(F.col(key).alias("k"), F.col(version).alias("v"), F.col(time).alias("t"), F.struct(*fields).alias("fields"))
        .repartitionByRange(n_ranges or shuffle_partitions(spark), "k", "v")
        .withColumn("piece", F.spark_partition_id())
        .checkpoint()
    )
    found = versions.join(F.broadcast(_carried_over(versions)), ["piece", "k"], "left")
    # From the highest version down, so that the running minimum grows row by row.
    down = Window.partitionBy("piece", "k").orderBy(F.desc("v"))
    before = F.coalesce(F.lead("fields").over(down), "fields_before")
    replaced = F.least(F.min("t").over(down.rowsBetween(Window.unboundedPreceding, -1)), "replaced_later")
    compared = found.select("k", "v", "t", "fields", before.alias("before"), replaced.alias("replaced"))
    was_current = F.col("replaced").isNull() | (F.col("replaced") > F.col("t"))
    differing = [F.when(~F.col("fields")[c].eqNullSafe(F.col("before")[c]), F.lit(c)) for c in fields]
    return compared.select(
        F.col("k").alias(key),
        F.col("v").alias(version),
        F.when(was_current, F.col("t")).alias("valid_from"),
        F.when(was_current, F.col("replaced")).alias("valid_to"),
        F.when(F.col("before").isNotNull(), F.array_compact(F.array(*differing))).alias("changed_fields"),
    )


def _carried_over(versions: DataFrame) -> DataFrame:
    """For keys cut by a range's end: the fields before each range, and the earliest time after it."""
    ends = versions.groupBy("piece").agg(F.array_distinct(F.array(F.min("k"), F.max("k"))).alias("ks"))
    cut = ends.select(F.explode("ks").alias("k")).groupBy("k").count().where("count > 1").select("k")
    parts = (
        versions.join(F.broadcast(cut), "k")
        .groupBy("piece", "k")
        .agg(F.min("t").alias("t"), F.max_by("fields", "v").alias("fields"))
    )
    down = Window.partitionBy("k").orderBy(F.desc("piece"))
    return parts.select(
        "piece",
        "k",
        F.lead("fields").over(down).alias("fields_before"),
        F.min("t").over(down.rowsBetween(Window.unboundedPreceding, -1)).alias("replaced_later"),
    )


def unusual_days(events: DataFrame, group: str, day: str, days_before: int = 28, limit: float = 3.0) -> DataFrame:
    """Rows a day of each ``group``, judged by the ``days_before`` days before.

    Every day counts from the group's first to the last of all ``events``, also those
    without rows. ``unusual`` marks a z-score beyond ``limit`` either way, or any change
    after days of equal numbers; it is null while there are too few days to judge by.
    """
    counts = events.groupBy(group, day).agg(F.count(F.lit(1)).alias("records"))
    last = events.agg(F.max(day)).scalar()
    first = counts.groupBy(group).agg(F.min(day).alias("first"))
    calendar = first.withColumn("last", last).select(group, F.explode(F.sequence("first", "last")).alias(day))
    by_day = Window.partitionBy(group).orderBy(day)
    earlier = by_day.rowsBetween(-days_before, -1)
    judged = (
        calendar.join(counts, [group, day], "left")
        .withColumn("records", F.coalesce("records", F.lit(0)))
        .select(
            group,
            day,
            "records",
            (F.row_number().over(by_day) > days_before).alias("known"),
            F.avg("records").over(earlier).alias("mean"),
            F.stddev_pop("records").over(earlier).alias("stddev"),
            (F.min("records").over(earlier) == F.max("records").over(earlier)).alias("even"),
        )
    )
    zscore = F.when(F.col("known") & ~F.col("even"), F.round((F.col("records") - F.col("mean")) / F.col("stddev"), 6))
    scored = judged.withColumn("zscore", zscore)
    unusual = F.when(F.col("even"), F.col("records") != F.col("mean")).otherwise(F.abs("zscore") > limit)
    return scored.select(
        group,
        day,
        "records",
        F.when(F.col("known"), F.col("mean")).alias("mean"),
        F.when(F.col("known"), F.col("stddev")).alias("stddev"),
        "zscore",
        F.when(F.col("known"), unusual).alias("unusual"),
    )
