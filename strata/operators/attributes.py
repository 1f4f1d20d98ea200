"""Types of open-ended fields that records carry as JSON text.

Each record yields the type of every top-level member of its JSON object. Counting
these per field merges partial counts of tasks, whatever fields turn up. Texts are read
strictly (RFC 8259); records whose text is no JSON object are told apart, not dropped
unseen.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.scans import reject_constant

# Only a number's kind matters here, so its digits are never converted.
_DECODER = json.JSONDecoder(parse_int=lambda digits: 0, parse_float=lambda digits: 0.0, parse_constant=reject_constant)
_TYPE_NAMES = {str: "string", bool: "boolean", dict: "object", list: "array", int: "long", float: "double"}


def member_types(text: str) -> dict[str, str] | None:
    """Type of each top-level member, those with value null left out; None if ``text`` is no JSON object.

    A number written without fraction and exponent is a ``long``, any other a ``double``. Of
    a repeated name the last member counts. Half of a surrogate pair in a name becomes ``?``.
    Objects nested deeper than Python's parser goes (some thousand levels) count as unreadable.
    """
    try:
        members = _DECODER.decode(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(members, dict):
        return None
    return {k.encode("utf-8", "replace").decode(): _TYPE_NAMES[type(v)] for k, v in members.items() if v is not None}


def json_member_types(text: Column) -> Column:
    """``array<struct<field, type>>`` of a JSON text's members; null for null and unreadable texts."""

    def types(texts: pa.Array) -> pa.Array:
        found = (None if t is None else member_types(t) for t in texts.to_pylist())
        rows = [None if x is None else [{"field": k, "type": v} for k, v in x.items()] for x in found]
        return pa.array(rows, pa.list_(pa.struct([("field", pa.string()), ("type", pa.string())])))

    return F.arrow_udf(types, "array<struct<field:string,type:string>>")(text)


def count_member_types(records: DataFrame, members_col: str, by: Sequence[str]) -> DataFrame:
    """``(*by, field, type, records)``: how many records hold each field with each type."""
    each = records.select(*by, F.explode(members_col).alias("_member"))
    return (
        each.select(*by, "_member.field", "_member.type")
        .groupBy(*by, "field", "type")
        .agg(F.count(F.lit(1)).alias("records"))
    )
