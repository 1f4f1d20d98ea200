"""A table of keyed documents that takes upserts and deletions in place.

Documents lie in buckets by a hash of their key. A change writes the buckets that it
touches anew, beside the old ones, and then appends to the small table ``buckets`` which
write of each bucket is current. That append is the moment when the change counts: a job
that stops before it leaves the index as it was, and readers never see half a change.
Files are never changed or removed; files of earlier writes can be archived at any time.

``folder/documents/index_write=<name>/index_bucket=<n>/`` holds the documents, and
``folder/buckets`` a row for each bucket written.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from strata.session import read_if_written

ROWS_PER_BUCKET = 1_000_000

_BUCKETS_TYPE = "bucket int, number long, write string, key string, n_buckets int, schema string"


def create_index(documents: DataFrame, folder: str, key: str, n_buckets: int | None = None) -> None:
    """Write ``documents`` as a new index with buckets of about a million rows.

    ``key`` is a column without nulls that occurs once in each document.
    """
    spark = documents.sparkSession
    if read_if_written(spark, f"{folder}/buckets") is not None:
        raise ValueError(f"there is an index in {folder} already")
    n_buckets = n_buckets or documents.count() // ROWS_PER_BUCKET + 1
    _write_buckets(documents, folder, key, n_buckets, list(range(n_buckets)), 0)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index's documents as of its last change."""
    return _documents(spark, folder, _current_writes(spark, folder))


def upsert(changed: DataFrame, folder: str, removed: DataFrame | None = None) -> None:
    """Put the documents ``changed`` in the place of those with the same key, or beside the others.

    ``removed`` lists keys whose documents go; a key that is in both keeps its changed
    document. Only buckets that hold one of these keys are read and written. One change may
    run at a time.
    """
    spark = changed.sparkSession
    current = _current_writes(spark, folder)
    first = next(iter(current.values()))
    key, n_buckets = first["key"], first["n_buckets"]
    keys = changed.select(key)
    if removed is not None:
        keys = keys.unionByName(removed.select(key))
    touched = sorted(r[0] for r in keys.select(_bucket(key, n_buckets)).distinct().collect())
    if not touched:
        return
    kept = _documents(spark, folder, {b: current[b] for b in touched}).join(keys.distinct(), key, "left_anti")
    _write_buckets(kept.unionByName(changed), folder, key, n_buckets, touched, 1 + max(r["number"] for r in current.values()))


def sync(documents: DataFrame, folder: str) -> None:
    """Make the index hold exactly ``documents``, changing only those that differ."""
    spark = documents.sparkSession
    index = read_index(spark, folder)
    key = next(iter(_current_writes(spark, folder).values()))["key"]
    whole = lambda df: F.struct(*(df[c] for c in documents.columns))
    found = documents.join(index, documents[key] == index[key], "left")
    changed = found.where(index[key].isNull() | ~whole(documents).eqNullSafe(whole(index))).select(*(documents[c] for c in documents.columns))
    upsert(changed, folder, removed=index.select(key).join(documents.select(key), key, "left_anti"))


def _bucket(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int").alias("index_bucket")


def _current_writes(spark: SparkSession, folder: str) -> dict[int, Row]:
    """The last write of each bucket; as many rows as there are buckets."""
    last = F.max_by(F.struct("number", "write", "key", "n_buckets", "schema"), "number")
    return dict(spark.read.parquet(f"{folder}/buckets").groupBy("bucket").agg(last).collect())


def _documents(spark: SparkSession, folder: str, writes: dict[int, Row]) -> DataFrame:
    """Documents of the given buckets; the scan leaves out all other folders."""
    schema = StructType.fromJson(json.loads(next(iter(writes.values()))["schema"]))
    placed = StructType([*schema, *StructType().add("index_write", StringType()).add("index_bucket", IntegerType())])
    buckets: dict[str, list[int]] = {}
    for bucket, last in writes.items():
        buckets.setdefault(last["write"], []).append(bucket)
    current = reduce(or_, ((F.col("index_write") == w) & F.col("index_bucket").isin(b) for w, b in buckets.items()))
    return spark.read.schema(placed).parquet(f"{folder}/documents").where(current).select(schema.names)


def _write_buckets(documents: DataFrame, folder: str, key: str, n_buckets: int, buckets: list[int], number: int) -> None:
    """Write ``documents``, all of which belong to ``buckets``, and make them these buckets' current content."""
    write = f"{number}-{uuid.uuid4().hex[:12]}"
    placed = documents.withColumn("index_bucket", _bucket(key, n_buckets)).repartition(len(buckets), "index_bucket")
    placed.sortWithinPartitions("index_bucket", key).write.partitionBy("index_bucket").parquet(f"{folder}/documents/index_write={write}")
    rows = [(b, number, write, key, n_buckets, documents.schema.json()) for b in buckets]
    documents.sparkSession.createDataFrame(rows, _BUCKETS_TYPE).coalesce(1).write.mode("append").parquet(f"{folder}/buckets")
