"""Session helpers: the shared work folder and table reading."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WORK_SUBDIR = "strata"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder used for checkpoints and job-written tables.

    The folder comes from ``spark.checkpoint.dir`` (or a checkpoint folder set on
    the SparkContext). Only a local-mode session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every "
                "executor can reach (for example on HDFS or object storage)"
            )
        base = tempfile.mkdtemp(prefix="strata-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared folder."""
    return f"{shared_dir(spark)}/{_WORK_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, folder: str) -> DataFrame | None:
    """The Parquet table at ``folder``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def table_version(spark: SparkSession, root: str, name: str) -> tuple:
    """A value that changes when files of table ``name`` are added, removed or rewritten.

    Only the file listing is read, by Spark, so any storage it reaches will do.
    """
    files = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/{name}.parquet")
    listing = F.xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(listing)).first())


class TableMemo:
    """Keeps what was built from one table for the session, until the table's files change."""

    def __init__(self, table: str, build: Callable, release: Callable = lambda built: None):
        self.table, self.build, self.release = table, build, release
        self._kept: dict[tuple, tuple] = {}

    def get(self, spark: SparkSession, root: str, *options):
        """``build(spark, root, *options)``, or its earlier result over the same files."""
        key = (spark.sparkContext.applicationId, id(spark), root, options)
        version = table_version(spark, root, self.table)
        kept = self._kept.get(key)
        if kept is None or kept[0] != version:
            if kept is not None:
                self.release(kept[1])
            kept = self._kept[key] = (version, self.build(spark, root, *options))
        return kept[1]


def release_cached(job: object) -> None:
    """Free the cached DataFrames that ``job`` holds as attributes; they stay usable."""
    for value in vars(job).values():
        if isinstance(value, DataFrame):
            value.unpersist()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when its scan yields fewer.

    A file stored as one large row group reads as one task; spreading it once
    lets the per-row work that follows (tokenising, parsing) use every core.
    Scans that are already split are left alone, so large inputs pay nothing.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
