"""Corpus term counts kept current while text files arrive in a watched folder.

A streaming aggregation holds the running count of every term in Spark's
checkpointed state store; each micro-batch emits the new totals of the terms it
touched (update mode). Totals are absolute, so a replayed batch writes the same
rows again and the newest total per term stays right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.text import kept_file_tokens
from strata.operators.vocabulary import explode_terms
from strata.streaming.common import BATCH_COL, NO_BATCH, last_whole_batch, read_log, run_to_log


def start(
    spark: SparkSession,
    source_folder: str,
    log_folder: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Watch ``source_folder``: every new file is one document read whole."""
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(source_folder)
    counts = (
        explode_terms(files.select(kept_file_tokens("value").alias("tokens")), "tokens")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return run_to_log(counts, lambda batch, _id: batch, log_folder, checkpoint, available_now, "update")


def _newest(spark: SparkSession, log_folder: str, earlier: DataFrame | None, after_batch: int, through_batch: int | None = None) -> DataFrame:
    log = read_log(spark, log_folder, after_batch, through_batch)
    if log is None:
        log = spark.createDataFrame([], f"term string, n long, {BATCH_COL} long")
    rows = log if earlier is None else log.unionByName(earlier)
    return rows.groupBy("term").agg(F.max_by("n", BATCH_COL).alias("n"), F.max(BATCH_COL).alias(BATCH_COL))


def current(spark: SparkSession, log_folder: str, earlier: DataFrame | None = None, after_batch: int = NO_BATCH) -> DataFrame:
    """``(term, n)``: the newest total of every term; ``earlier`` is a compacted log up to ``after_batch``."""
    return _newest(spark, log_folder, earlier, after_batch).select("term", "n")


def compact(spark: SparkSession, log_folder: str, out_folder: str, earlier: DataFrame | None = None, after_batch: int = NO_BATCH) -> int:
    """Write the newest total of every term into ``out_folder`` and return the last batch it holds.

    The log's last batch stays out, as it may be unfinished.
    """
    through = last_whole_batch(spark, log_folder, after_batch)
    _newest(spark, log_folder, earlier, after_batch, through).write.mode("errorifexists").parquet(out_folder)
    return through
