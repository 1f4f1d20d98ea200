"""The task change log applied to the task table as changes arrive on a stream.

Changes logged twice are dropped by the stream's own de-duplication state on
change_id (kept in the checkpointed state store, so a copy arriving many
batches later is still recognised). Each micro-batch gives its inserts ids
after the largest id so far, in arrival order (changed_at, then change_id),
logs its changes, and records the next free id in a one-row high-water mark.
Ids depend only on earlier batches' marks, so a replayed batch logs the same
rows again, and no batch reads the log itself. The table is the base with the
whole log applied: updates by highest change_id per column, deletes, keyed
inserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.operators import changes as C
from strata.plans.task_table import apply_net_changes, merge_net_changes, net_changes
from strata.streaming.common import BATCH_COL, NO_BATCH, append_batch, last_whole_batch, read_log, run_to_log

NEXT_ID = "next_id"


def _marks_folder(log_folder: str) -> str:
    return log_folder.rstrip("/") + "_marks"


def start(
    spark: SparkSession,
    source_folder: str,
    schema: StructType,
    base: DataFrame,
    log_folder: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    base_next = C.next_key(base, "task_id")
    marks_folder = _marks_folder(log_folder)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = reader.parquet(source_folder).dropDuplicates(["change_id"])

    def to_log(batch: DataFrame, batch_id: int) -> tuple[DataFrame, int]:
        session = batch.sparkSession
        first = base_next
        marks = read_log(session, marks_folder)
        if marks is not None:
            earlier = marks.where(F.col(BATCH_COL) < F.lit(batch_id)).agg(F.max(NEXT_ID)).first()[0]
            first = max(first, earlier or 0)
        is_insert = C.normalized_op() == F.lit("insert")
        inserts = C.assign_keys(batch.where(is_insert).drop("task_id"), "task_id", ["changed_at", "change_id"], first)
        others = batch.where(~is_insert | F.col("op").isNull())
        rows = inserts.select(*schema.fieldNames()).unionByName(others.select(*schema.fieldNames()))
        next_id = C.next_key(inserts.select("task_id"), "task_id", start=first)
        # The mark is written after the batch's rows; a replay recomputes the same mark.
        return rows, next_id

    def write(batch: DataFrame, batch_id: int) -> DataFrame | None:
        batch.persist()  # numbering and logging both read it
        rows, next_id = to_log(batch, batch_id)
        append_batch(rows, batch_id, log_folder)
        batch.unpersist()
        mark = batch.sparkSession.createDataFrame([(next_id,)], f"{NEXT_ID} long")
        append_batch(mark, batch_id, marks_folder)
        return None

    return run_to_log(changes, write, log_folder, checkpoint, available_now)


def _net_changes(
    spark: SparkSession, log_folder: str, schema: StructType, earlier_folder: str | None, after_batch: int, through_batch: int | None = None
) -> dict[str, DataFrame]:
    log = read_log(spark, log_folder, after_batch, through_batch)
    net = net_changes(spark.createDataFrame([], schema) if log is None else log)
    if earlier_folder is None:
        return net
    return merge_net_changes(net, {name: spark.read.parquet(f"{earlier_folder}/{name}") for name in net})


def current(
    spark: SparkSession,
    base: DataFrame,
    log_folder: str,
    schema: StructType,
    earlier_folder: str | None = None,
    after_batch: int = NO_BATCH,
) -> DataFrame:
    """The task table with every logged change applied; ``earlier_folder`` holds a compacted log up to ``after_batch``."""
    return apply_net_changes(base, _net_changes(spark, log_folder, schema, earlier_folder, after_batch))


def compact(
    spark: SparkSession,
    log_folder: str,
    schema: StructType,
    out_folder: str,
    earlier_folder: str | None = None,
    after_batch: int = NO_BATCH,
) -> int:
    """Write the log's net edits and its inserts below ``out_folder`` and return the last batch they hold.

    The log's last batch stays out, as it may be unfinished.
    """
    through = last_whole_batch(spark, log_folder, after_batch)
    for name, rows in _net_changes(spark, log_folder, schema, earlier_folder, after_batch, through).items():
        rows.write.mode("errorifexists").parquet(f"{out_folder}/{name}")
    return through
