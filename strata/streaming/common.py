"""Shared pieces of the log-writing streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.session import read_if_written

BATCH_COL = "batch_id"


#: Before the first batch.
NO_BATCH = -1

#: Spark's setting for the most tasks that look up files.
LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def limit_lookup_tasks(spark: SparkSession) -> None:
    """Let a few tasks per core look up arriving files, where Spark would start one task for each file.

    A stream looks up the files of every batch, and after a restart those of the last batch
    again. It reads this setting from its session while it runs, so the setting stays.
    """
    few = 4 * spark.sparkContext.defaultParallelism
    spark.conf.set(LOOKUP_TASKS, min(few, int(spark.conf.get(LOOKUP_TASKS))))


def read_log(spark: SparkSession, log_folder: str, after_batch: int = NO_BATCH, through_batch: int | None = None) -> DataFrame | None:
    """The log's batches after ``after_batch``, up to ``through_batch`` if given; None before the first batch.

    Every file of the log holds one batch, so Parquet skips the others by their statistics.
    """
    log = read_if_written(spark, log_folder)
    if log is None:
        return None
    wanted = F.col(BATCH_COL) > after_batch
    return log.where(wanted if through_batch is None else wanted & (F.col(BATCH_COL) <= through_batch))


def last_whole_batch(spark: SparkSession, log_folder: str, after_batch: int = NO_BATCH) -> int:
    """The newest batch that is surely logged whole, or ``after_batch`` if none is newer.

    The log's last batch may still be being written, or be written again after a failure,
    so a compacted log must not count it as done.
    """
    log = read_log(spark, log_folder, after_batch)
    newest = None if log is None else log.agg(F.max(BATCH_COL)).first()[0]
    if newest is None:
        return after_batch
    whole = log.where(F.col(BATCH_COL) < newest).agg(F.max(BATCH_COL)).first()[0]
    return after_batch if whole is None else whole


def append_batch(df: DataFrame, batch_id: int, log_folder: str) -> None:
    df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("append").parquet(log_folder)


def run_to_log(
    stream: DataFrame,
    to_log: Callable[[DataFrame, int], DataFrame | None],
    log_folder: str,
    checkpoint: str,
    available_now: bool = True,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``stream``; each micro-batch's ``to_log`` rows are appended to the log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = to_log(batch, batch_id)
        if rows is not None:
            append_batch(rows, batch_id, log_folder)

    limit_lookup_tasks(stream.sparkSession)
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
