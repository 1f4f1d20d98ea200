"""The record index kept current while raw record rows arrive on a stream.

Each micro-batch logs its newest row per record; the index is the newest
version per record over the base index and the log, so resends, replays and
late lower versions never replace a higher one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.operators.records import current_records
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
    rows = reader.parquet(source_folder)
    return run_to_log(rows, lambda batch, _id: current_records(batch), log_folder, checkpoint, available_now)


def current(
    spark: SparkSession,
    log_folder: str,
    schema: StructType,
    base: DataFrame | None = None,
    after_batch: int = NO_BATCH,
    through_batch: int | None = None,
) -> DataFrame:
    """The index: newest version per record over ``base`` and the log.

    With ``after_batch`` only later batches are folded in; ``base`` already
    holds the earlier ones (see :func:`compact`). With ``through_batch`` later
    batches are left out.
    """
    log = read_log(spark, log_folder, after_batch, through_batch)
    rows = base
    if log is not None:
        logged = log.select(*schema.fieldNames())
        rows = logged if rows is None else rows.select(*schema.fieldNames()).unionByName(logged)
    if rows is None:
        return spark.createDataFrame([], schema)
    return current_records(rows)


def compact(
    spark: SparkSession,
    log_folder: str,
    schema: StructType,
    out_folder: str,
    base: DataFrame | None = None,
    after_batch: int = NO_BATCH,
) -> int:
    """Write base + log as a new base into ``out_folder``; the log's last batch stays out, as it may be unfinished.

    Returns the last batch id it holds; read later states with
    ``current(..., base=<out_folder table>, after_batch=<that id>)``, so reads
    stop growing with the number of micro-batches. The stream keeps running.
    """
    through = last_whole_batch(spark, log_folder, after_batch)
    current(spark, log_folder, schema, base, after_batch, through).write.mode("errorifexists").parquet(out_folder)
    return through
