"""Ordered scans, pages, per-record functions and JSON documents.

``scan_in_key_order`` replaces a serial loop over key windows with one
range-partitioned, sorted scan: every match appears exactly once with its
0-based position, whatever the partitioning. A page is found by counting matches
per key range, so that only the ranges that hold it are sorted, however deep it lies.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from strata.operators.ranking import dense_index

# Key ranges counted at a time, and how many rows a page is sorted out of at most, its own aside.
PAGE_RANGES = 64
PAGE_CANDIDATES = 100_000

# ISO-8601 date and time with microseconds, for zone-less timestamps in JSON.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def scan_in_key_order(
    df: DataFrame,
    key: str,
    condition: Column | None = None,
    columns: Sequence[str] | None = None,
    key_range: tuple | None = None,
    pos_col: str = "pos",
) -> DataFrame:
    """Matching rows with ``pos``, their 0-based rank by ``key`` (a unique key).

    ``key_range`` (inclusive) is the caller's own range on the key; it is
    applied, never replaced.
    """
    rows = df
    if condition is not None:
        rows = rows.where(condition)
    if key_range is not None:
        low, high = key_range
        if low is not None:
            rows = rows.where(F.col(key) >= F.lit(low))
        if high is not None:
            rows = rows.where(F.col(key) <= F.lit(high))
    if columns is not None:
        rows = rows.select(*columns)
    return dense_index(rows, [key], pos_col).select(pos_col, *rows.columns)


def page(df: DataFrame, order: Sequence[str], offset: int, size: int, pos_col: str = "pos") -> DataFrame:
    """Rows at 0-based positions ``offset`` .. ``offset + size - 1`` of ``order`` (a total order).

    Ranges of the first order column are counted and narrowed until few rows besides the
    page's own are left; each step reads only the ranges that hold the page. Orders that
    begin with a column other than a number or a time sort all matches.
    """
    rows, before = df, 0
    if isinstance(df.schema[order[0]].dataType, (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType)):
        rows, before = _rows_around_page(df, order[0], offset, size)
    ranked = dense_index(rows, list(order), pos_col, start=before)
    return ranked.where(F.col(pos_col).between(offset, offset + size - 1)).select(pos_col, *df.columns)


def _rows_around_page(df: DataFrame, lead: str, offset: int, size: int) -> tuple[DataFrame, int]:
    """Whole ranges of ``lead`` that hold the page, and how many rows lie before them (nulls come first)."""
    rows, before = df, 0
    parts = [i / PAGE_RANGES for i in range(1, PAGE_RANGES)]
    while True:
        n, cuts = rows.agg(F.count(F.lit(1)), F.percentile_approx(lead, parts)).first()
        cuts = sorted(set(cuts or []))
        if n <= size + PAGE_CANDIDATES or not cuts:
            return rows, before
        place = sum((F.when(F.col(lead) >= F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
        counts = dict(rows.groupBy(place.alias("range")).count().collect())
        ends = list(accumulate((counts.get(i, 0) for i in range(len(cuts) + 1)), initial=before))
        held = [i for i in range(len(cuts) + 1) if ends[i] < offset + size and ends[i + 1] > offset]
        if not held:
            return rows.where(F.lit(False)), before
        if ends[held[-1] + 1] - ends[held[0]] == n:
            return rows, before  # one value, or the page itself, takes it all
        if held[-1] < len(cuts):
            below = F.col(lead) < F.lit(cuts[held[-1]])
            rows = rows.where(below if held[0] else below | F.col(lead).isNull())
        if held[0]:
            rows = rows.where(F.col(lead) >= F.lit(cuts[held[0] - 1]))
        before = ends[held[0]]


def page_directory(df: DataFrame, key: str, size: int) -> DataFrame:
    """``(page, first_<key>, last_<key>, records)``: where each page of ``size`` rows begins and ends.

    Pages are numbered from 0 in order of ``key``, a unique column without nulls.
    """
    placed = dense_index(df.select(key), [key], "_pos")
    return placed.groupBy(F.floor(F.col("_pos") / size).alias("page")).agg(
        F.min(key).alias(f"first_{key}"), F.max(key).alias(f"last_{key}"), F.count(F.lit(1)).alias("records")
    )


def open_page(df: DataFrame, directory: DataFrame, key: str, number: int) -> DataFrame:
    """The rows of one page of a :func:`page_directory`, by a range on ``key`` that the scan can skip to."""
    entry = directory.where(F.col("page") == number).first()
    if entry is None:
        return df.where(F.lit(False))
    return df.where(F.col(key).between(entry[f"first_{key}"], entry[f"last_{key}"]))


# -- per-record functions -------------------------------------------------------


def apply_to_records(
    df: DataFrame,
    fn: Callable[[dict], dict],
    key: str,
    input_cols: Sequence[str],
    output_schema: str,
) -> DataFrame:
    """Run ``fn`` on every row; a failure gives an error row instead of stopping the scan.

    ``fn`` receives the row's ``input_cols`` as a dict and returns a dict of the
    fields named in ``output_schema``. The result has ``key``, those fields,
    ``failed`` and ``error`` (the exception message, non-null exactly when
    failed). Rows are handed over in Arrow batches.
    """
    fields = T.StructType.fromDDL(output_schema).names
    schema = f"{key} {df.schema[key].dataType.simpleString()}, {output_schema}, failed boolean, error string"
    types = {f.name: to_arrow_type(f.dataType) for f in T.StructType.fromDDL(schema)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in types}
            inputs = batch.select(list(input_cols)).to_pylist()
            for k, rec in zip(batch.column(key).to_pylist(), inputs):
                try:
                    res = fn(rec)
                    # Typed one by one, so that a value that does not fit fails its own record only.
                    values = {f: pa.scalar(res[f], types[f]).as_py() for f in fields}
                    values |= {"failed": False, "error": None}
                except Exception as exc:  # a failing record must not stop the scan
                    values = dict.fromkeys(fields) | {"failed": True, "error": f"{type(exc).__name__}: {exc}"}
                for name, value in (values | {key: k}).items():
                    out[name].append(value)
            yield pa.record_batch([pa.array(out[name], t) for name, t in types.items()], names=list(types))

    return df.select(key, *[c for c in input_cols if c != key]).mapInArrow(run, schema)


def reject_constant(name: str):
    """Refuse NaN, Infinity and -Infinity, which Python's JSON parser would accept."""
    raise ValueError(f"{name} is not valid JSON")


def json_object_fields(rec: dict, text_col: str, fields: dict[str, type]) -> dict:
    """Parse ``rec[text_col]`` as a JSON object and return ``fields`` with checked types.

    Raises on null text, invalid JSON, a non-object, a missing member or a
    member of another type (``bool`` is not accepted as an integer).
    """
    text = rec[text_col]
    if text is None:
        raise ValueError(f"{text_col} is null")
    obj = json.loads(text, parse_constant=reject_constant)
    if not isinstance(obj, dict):
        raise TypeError(f"{text_col} is not a JSON object")
    out = {}
    for name, typ in fields.items():
        if name not in obj:
            raise KeyError(f"missing member {name}")
        value = obj[name]
        ok = isinstance(value, typ) and not (typ is int and isinstance(value, bool))
        if not ok:
            raise TypeError(f"member {name} is {type(value).__name__}, not {typ.__name__}")
        if typ is int and not -(1 << 63) <= value < (1 << 63):
            raise OverflowError(f"member {name} does not fit in 64 bits")
        out[name] = value
    return out


# -- JSON documents -------------------------------------------------------------


def to_json_documents(df: DataFrame, key: str, json_col: str = "json") -> DataFrame:
    """``(key, json)``: each row as a JSON object of its non-null columns.

    Nested structs and arrays become JSON objects and arrays; zone-less
    timestamps are ISO-8601 text with microseconds.
    """
    doc = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"timestampNTZFormat": ISO_MICROS, "ignoreNullFields": "true"})
    return df.select(F.col(key), doc.alias(json_col))


def export_json_lines(docs: DataFrame, folder: str, json_col: str = "json") -> None:
    """Write one JSON document per line into a new folder."""
    docs.select(json_col).write.mode("errorifexists").text(folder)


def read_json_lines(spark, folder: str, key: str, key_type: str = "long", json_col: str = "json") -> DataFrame:
    """Read JSON lines back as ``(key, json)``."""
    lines = spark.read.text(folder)
    return lines.select(
        F.get_json_object("value", f"$.{key}").cast(key_type).alias(key), F.col("value").alias(json_col)
    )
