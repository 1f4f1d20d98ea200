"""Dense positional ids.

A global ``row_number()`` without a partition key runs in a single task, and
``monotonically_increasing_id`` leaves gaps. ``dense_index`` gives the same
result as a global row number but keeps the work spread out: it range-partitions
the rows on the ordering, numbers rows inside each partition, and adds the sizes
of all earlier partitions. The ranged rows are checkpointed so that partition
boundaries cannot move between the pass that counts partition sizes and the pass
that assigns ids, even if an executor is lost and work is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir, shuffle_partitions

_ROW_TAG = "_strata_row_tag"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def dense_index(
    df: DataFrame,
    order: Sequence[Column | str],
    index_col: str,
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col``: the 0-based (plus ``start``) position of each row in ``order``.

    ``order`` must be a total order (for example it ends in a unique key) for the
    ids to be reproducible; ties are otherwise numbered in an arbitrary order.
    """
    spark = df.sparkSession
    shared_dir(spark)  # makes sure reliable checkpoints have a home
    n = num_partitions or shuffle_partitions(spark)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_ROW_TAG, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col(_ROW_TAG), _LOCAL_BITS)
    sizes = {
        r["p"]: r["n"]
        for r in ranged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    # One offset per partition: bounded by the partition count, not by the data.
    offsets, acc = [], start
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(acc)
        acc += sizes.get(p, 0)
    if not offsets:
        return ranged.drop(_ROW_TAG).withColumn(index_col, F.lit(None).cast("long"))
    offset_of = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), (part + 1).cast("int"))
    local = F.col(_ROW_TAG).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return ranged.withColumn(index_col, offset_of + local).drop(_ROW_TAG)
