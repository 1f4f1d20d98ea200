"""File layout for filters on several fields at once.

A table sorted by one column lets a scan skip files for filters on that column only. Here
each field's values are cut into 64 ranges with equally many rows, and rows are sorted by
the interleaved bits of their ranges. Rows near each other in all fields then share files,
and the least and greatest values in a file's footer rule it out for most filters on any of
the fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from strata.session import shuffle_partitions

#: Bits of a field's range number, so 64 ranges.
RANGE_BITS = 6


def range_number(value: Column, cuts: list) -> Column:
    """How many of the ascending ``cuts`` are at most ``value``, by halving; 0 for null."""
    if not cuts:
        return F.lit(0)
    middle = len(cuts) // 2
    above = range_number(value, cuts[middle + 1 :]) + F.lit(middle + 1)
    return F.when(value >= F.lit(cuts[middle]), above).otherwise(range_number(value, cuts[:middle]))


def interleaved_ranges(df: DataFrame, fields: Sequence[str]) -> Column:
    """A number whose bits come from the range numbers of all ``fields`` in turn, the highest first.

    Fields other than numbers and times are placed by a hash, which helps filters for one
    value. Only the cuts between ranges reach the driver.
    """
    sortable = [f for f in fields if isinstance(df.schema[f].dataType, (NumericType, DateType, TimestampType, TimestampNTZType))]
    parts = [i / (1 << RANGE_BITS) for i in range(1, 1 << RANGE_BITS)]
    found = df.agg(*(F.percentile_approx(f, parts).alias(f) for f in sortable)).first() if sortable else {}
    place = F.lit(0).cast("long")
    for i, f in enumerate(fields):
        number = range_number(F.col(f), sorted(set(found[f] or []))) if f in sortable else F.pmod(F.xxhash64(f), F.lit(1 << RANGE_BITS))
        for bit in range(RANGE_BITS):
            one = F.shiftright(number.cast("long"), bit).bitwiseAND(F.lit(1).cast("long"))
            place = place.bitwiseOR(F.shiftleft(one, bit * len(fields) + len(fields) - 1 - i))
    return place


def write_clustered(df: DataFrame, folder: str, fields: Sequence[str], rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` to a new folder so that filters on any of ``fields`` read few of its files."""
    placed = df.withColumn("_place", interleaved_ranges(df, fields))
    ranged = placed.repartitionByRange(shuffle_partitions(df.sparkSession), "_place").sortWithinPartitions("_place")
    ranged.drop("_place").write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
