"""URL filtering by lists as they stood when a page was fetched.

List changes are dated: a pattern is added, taken off, and perhaps added again. They
become validity intervals, and each capture is joined to the intervals of its host and
the host's parent domains that were open at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import written


def host_of(url: Column) -> Column:
    """The host of an address in lower case, without port, user or final dot; null if it has none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.lower(F.rtrim(host, F.lit("."))), F.lit(""))


def path_of(url: Column) -> Column:
    """Path and query of an address, from the first slash after the host."""
    return F.concat(F.lit("/"), F.regexp_extract(url, r"^[^:]+://[^/?#]*/?([^#]*)", 1))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """When each pattern was on each list: ``list``, ``host``, ``path``, ``since``, ``until`` (null while listed).

    ``changes`` has ``list``, ``pattern`` (a domain, with or without a path prefix),
    ``changed_at`` and ``listed``. Of changes at one time, taking off wins. Changes
    that lack a value are ignored.
    """
    host = F.lower(F.substring_index("pattern", "/", 1))
    known = changes.select("list", "pattern", "changed_at", "listed").dropna()
    state = known.groupBy("list", "pattern", "changed_at").agg(F.min("listed").alias("listed"))
    order = Window.partitionBy("list", "pattern").orderBy("changed_at")
    turns = state.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed != before")
    return (
        turns.withColumn("until", F.lead("changed_at").over(order))
        .where("listed")
        .select("list", host.alias("host"), F.expr("substring(pattern, length(substring_index(pattern, '/', 1)) + 1)").alias("path"),
                F.col("changed_at").alias("since"), "until")
    )


def listed_captures(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """All captures with the lists that held them when fetched.

    Columns: ``capture`` (all of the capture's), ``lists`` (sorted names, empty if none),
    ``listed_since`` (start of the oldest open interval) and ``blocked``. A domain covers
    its subdomains; a path prefix covers what starts with it. Captures without a host or
    a time are never blocked.
    """
    url, time = F.col(url_col), F.col(time_col)
    capture_key = F.xxhash64(url, time)
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    fetched = captures.select(capture_key.alias("capture_key"), host_of(url).alias("host"), path_of(url).alias("address"), time.alias("at"))
    fetched = fetched.where("host is not null and at is not null").dropDuplicates(["capture_key"])
    asked = fetched.select("capture_key", "address", "at", F.explode(domains).alias("host"))
    intervals = written(validity_intervals(changes), "list-intervals")
    open_then = (F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    found = (
        asked.join(intervals, "host")
        .where(open_then & F.startswith("address", "path"))
        .groupBy("capture_key")
        .agg(F.array_sort(F.collect_set("list")).alias("lists"), F.min("since").alias("listed_since"))
    )
    packed = captures.select(F.struct("*").alias("capture"), capture_key.alias("capture_key"))
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return packed.join(found, "capture_key", "left").select("capture", lists.alias("lists"), "listed_since", (F.size(lists) > 0).alias("blocked"))
