"""Record patches merged into the index as they arrive on a stream.

Micro-batches log their patches (resent copies collapse by seq); the merge is
decided per record and field by the highest seq, so it does not depend on the
order or grouping of arrivals and repeats change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.operators.changes import drop_copies
from strata.plans.record_changes import apply_record_fold, fold_record_patches, merge_record_folds
from strata.streaming.common import NO_BATCH, last_whole_batch, read_log, run_to_log


def start(
    spark: SparkSession,
    source_folder: str,
    schema: StructType,
    log_folder: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    patches = reader.parquet(source_folder)
    return run_to_log(patches, lambda batch, _id: drop_copies(batch, "seq"), log_folder, checkpoint, available_now)


def _folded(
    spark: SparkSession, log_folder: str, schema: StructType, earlier: DataFrame | None, after_batch: int, through_batch: int | None = None
) -> DataFrame:
    log = read_log(spark, log_folder, after_batch, through_batch)
    folded = fold_record_patches(spark.createDataFrame([], schema) if log is None else log)
    return folded if earlier is None else merge_record_folds(earlier.unionByName(folded))


def current(
    spark: SparkSession,
    index: DataFrame,
    log_folder: str,
    schema: StructType,
    earlier: DataFrame | None = None,
    after_batch: int = NO_BATCH,
) -> DataFrame:
    """The index with every logged patch merged; ``earlier`` is a compacted log up to ``after_batch``."""
    return apply_record_fold(index, _folded(spark, log_folder, schema, earlier, after_batch))


def compact(
    spark: SparkSession,
    log_folder: str,
    schema: StructType,
    out_folder: str,
    earlier: DataFrame | None = None,
    after_batch: int = NO_BATCH,
) -> int:
    """Write the log as one row per patched record into ``out_folder`` and return the last batch it holds.

    Each field keeps the seq that set it, so patches that arrive late still lose to
    higher ones. The log's last batch stays out, as it may be unfinished.
    """
    through = last_whole_batch(spark, log_folder, after_batch)
    _folded(spark, log_folder, schema, earlier, after_batch, through).write.mode("errorifexists").parquet(out_folder)
    return through
