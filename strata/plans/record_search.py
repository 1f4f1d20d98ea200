"""Search-style analytics over current records.

Each query reads ``search_records.parquet`` below ``root``, keeps the current
version of every record (only the columns it needs are read), and then filters,
facets, scans or summarises. Exact strings throughout: no trimming or
case-folding, so ``prod``, ``Prod`` and ``prod `` are different values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import attributes as A
from strata.operators import facets as FA
from strata.operators import records as R
from strata.operators import scans as S
from strata.session import TableMemo, new_work_dir, read_table

RECORDS = "search_records"

# The filter used by the filter_all, count_matches family.
ALERT_PROD_SMALL = {"term": {"kind": "alert", "tags": "prod"}, "range": {"amount": (10, 100)}}


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RECORDS)


def record_index_folder(spark: SparkSession, root: str) -> str:
    """The written record index of ``root`` for this session, built on first use.

    The index (current version per record) is computed once and written to
    the shared folder; every search query then reads that table, so column
    pruning and filter pushdown reach its Parquet scan and no query repeats
    the version aggregation. It is built anew once the records' files change.
    """
    return _INDEXES.get(spark, root)


def _build_index(spark: SparkSession, root: str) -> str:
    folder = new_work_dir(spark, "record-index")
    write_record_index(R.current_records(records(spark, root)), folder)
    return folder


_INDEXES = TableMemo(RECORDS, _build_index)


def current(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """Current records of ``root`` projected to ``columns``, read from the written index."""
    index = spark.read.parquet(record_index_folder(spark, root))
    return index if columns is None else index.select(*columns)


def index_records(spark: SparkSession, root: str) -> DataFrame:
    """The record index (current version per record), written once and read back."""
    return spark.read.parquet(record_index_folder(spark, root))


def write_record_index(index: DataFrame, folder: str) -> None:
    """Write an index hash-partitioned and sorted by ``record_id`` into a new folder.

    Files are laid out by key so later keyed reads and merges touch sorted runs.
    """
    n = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        index.repartition(n, R.RECORD_KEY)
        .sortWithinPartitions(R.RECORD_KEY)
        .write.mode("errorifexists")
        .parquet(folder)
    )


def field_types(spark: SparkSession, root: str) -> DataFrame:
    """Top-level fields of the record table with their type names."""
    from strata.sources.tables import field_types as types_of

    return types_of(records(spark, root))


def record_attr_types(spark: SparkSession, root: str) -> DataFrame:
    """Which attributes the records of each index and type hold, with which types.

    Records whose attributes are no valid JSON object are set aside in a table of their own.
    """
    folder = new_work_dir(spark, "record-attributes")
    read_attributes(current(spark, root, ["record_id", "index_name", "doc_type", "attrs_json"]), folder)
    members = spark.read.parquet(f"{folder}/members")
    return A.count_member_types(members, "members", ["index_name", "doc_type"])


def read_attributes(records: DataFrame, folder: str) -> None:
    """Write each record's attribute types to ``folder/members`` and the ids of unreadable ones to ``folder/unreadable``."""
    spark = records.sparkSession
    parsed = records.select("record_id", "index_name", "doc_type", "attrs_json", A.json_member_types(F.col("attrs_json")).alias("members"))
    parsed.where("attrs_json is not null").drop("attrs_json").write.parquet(f"{folder}/members")
    unreadable = spark.read.parquet(f"{folder}/members").where("members is null").select("record_id")
    unreadable.write.parquet(f"{folder}/unreadable")


def project_fields(spark: SparkSession, root: str) -> DataFrame:
    """Current records projected to record_id, kind, colour, amount, tags (unknown names skipped)."""
    wanted = ["record_id", "kind", "colour", "amount", "tags"]
    present = [c for c in wanted if c in records(spark, root).columns]
    return R.project_fields(current(spark, root, present), wanted)


def filter_term(spark: SparkSession, root: str) -> DataFrame:
    """Exact term matches: kind = alert, and tags holding prod, one result set each."""
    cur = current(spark, root, ["record_id", "kind", "tags"])
    clauses = {"kind": {"term": {"kind": "alert"}}, "tags": {"term": {"tags": "prod"}}}
    # One pass over the current records; each record yields the clauses it matches.
    matched = F.array(*[F.when(R.filter_condition(spec, cur.schema), F.lit(name)) for name, spec in clauses.items()])
    return cur.select(F.explode(matched).alias("clause"), "record_id").where(F.col("clause").isNotNull())


def filter_range(spark: SparkSession, root: str) -> DataFrame:
    """Records with 10 <= amount <= 100."""
    cur = current(spark, root, ["record_id", "amount"])
    return R.filter_records(cur, {"range": {"amount": (10, 100)}})


def filter_all(spark: SparkSession, root: str) -> DataFrame:
    """Records with kind = alert, tags holding prod and 10 <= amount <= 100."""
    cur = current(spark, root, ["record_id", "kind", "amount", "tags"])
    return R.filter_records(cur, ALERT_PROD_SMALL)


def count_matches(spark: SparkSession, root: str) -> DataFrame:
    """Number of records matching the filter_all spec, with the number of all records."""
    cur = current(spark, root, ["record_id", "kind", "amount", "tags"])
    return R.count_matches(cur, ALERT_PROD_SMALL)


def field_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Min and max of amount and score as doubles and truncated longs, from the index's file footers."""
    return R.stored_min_max(spark, record_index_folder(spark, root), ["amount", "score"])


def field_extended_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, extremes, mean, sums, variance, deviation and two-sigma bounds of amount and score."""
    return R.field_extended_stats(current(spark, root, ["record_id", "amount", "score"]), ["amount", "score"])


def facet_terms(spark: SparkSession, root: str) -> DataFrame:
    """The 100 tag values held by the most records."""
    return FA.facet_terms(current(spark, root, ["record_id", "tags"]), "tags", 100)


def facet_terms_approx(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 tag values from mergeable summaries, with exact counts for the candidates."""
    return FA.facet_terms_approx(current(spark, root, ["record_id", "tags"]), "tags", 100)


def facet_nested(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 data sources by records and, within each, its 10 most common tags."""
    cur = current(spark, root, ["record_id", "source_id", "tags"])
    out = FA.facet_nested(cur, [("source_id", 100), ("tags", 10)])
    return out.select(
        "source_id",
        F.col("source_id_count").alias("source_count"),
        F.col("tags").alias("tag"),
        F.col("tags_count").alias("tag_count"),
        F.col("tags_rank").alias("tag_rank"),
    )


def faceted_search(spark: SparkSession, root: str) -> DataFrame:
    """Alerts with 10 <= amount <= 1000, faceted by index and region, with the hit total."""
    cur = current(spark, root, ["record_id", "kind", "amount", "index_name", "region"])
    hits = R.filter_records(cur, {"term": {"kind": "alert"}, "range": {"amount": (10, 1000)}}).persist()
    total = hits.count()
    out = FA.facet_nested(hits, [("index_name", 100), ("region", 10)])
    return out.select(
        "index_name",
        F.col("index_name_count").alias("index_count"),
        "region",
        F.col("region_count"),
        F.lit(total).cast("long").alias("total_hits"),
    )


def page_results(spark: SparkSession, root: str) -> DataFrame:
    """Matches of region = eu-west in record order, positions 1,000 to 1,999."""
    cur = current(spark, root, ["record_id", "region", "amount"])
    matches = R.filter_records(cur, {"term": {"region": "eu-west"}})
    return S.page(matches, ["record_id"], 1000, 1000)


def search_page_directory(spark: SparkSession, root: str, size: int = 1000) -> DataFrame:
    """Where each page of all records begins and ends, in record order."""
    return S.page_directory(current(spark, root, ["record_id"]), "record_id", size)


def scan_key_range(spark: SparkSession, root: str) -> DataFrame:
    """Every metric record of source 17, once each, with its position in key order."""
    cur = current(spark, root, ["record_id", "source_id", "kind", "amount"])
    cond = R.filter_condition({"term": {"kind": "metric", "source_id": 17}}, cur.schema)
    return S.scan_in_key_order(cur, "record_id", cond, ["record_id", "source_id", "kind", "amount"])


def scan_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Records of region us-east with 0 <= amount <= 500, in no set order."""
    cur = current(spark, root, ["record_id", "region", "amount", "geo"])
    return R.filter_records(cur, {"term": {"region": "us-east"}, "range": {"amount": (0, 500)}})


def _latency_and_ok(rec: dict) -> dict:
    return S.json_object_fields(rec, "attrs_json", {"latency_ms": int, "ok": bool})


def apply_to_records(spark: SparkSession, root: str) -> DataFrame:
    """Parse latency_ms and ok from every record's attrs_json; failures give error rows."""
    cur = current(spark, root, ["record_id", "attrs_json"])
    return S.apply_to_records(cur, _latency_and_ok, "record_id", ["attrs_json"], "latency_ms long, ok boolean")


def records_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Every current record as one JSON document of its non-null fields."""
    return S.to_json_documents(current(spark, root), "record_id")


def record_scan_export_json(spark: SparkSession, root: str, source_id: int = 17) -> DataFrame:
    """Export the current records of one data source as JSON lines into a new folder."""
    cur = current(spark, root).where(F.col("source_id") == F.lit(source_id))
    folder = new_work_dir(spark, "record-export")
    S.export_json_lines(S.to_json_documents(cur, "record_id"), folder)
    return S.read_json_lines(spark, folder, "record_id")


# -- reference SQL (DuckDB) -------------------------------------------------------
# Each statement reads search_records as a view; CURRENT_RECORDS_SQL is the
# record index every other statement starts from.

CURRENT_RECORDS_SQL = """
SELECT * FROM search_records
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY version DESC) = 1
"""

PROJECTED_RECORDS_SQL = f"SELECT record_id, kind, amount, tags FROM ({CURRENT_RECORDS_SQL})"

TERM_MATCHES_SQL = f"""
WITH cur AS ({CURRENT_RECORDS_SQL})
SELECT 'kind' AS clause, record_id FROM cur WHERE kind = 'alert'
UNION ALL
SELECT 'tags' AS clause, record_id FROM cur WHERE list_contains(tags, 'prod')
"""

RANGE_MATCHES_SQL = f"SELECT record_id, amount FROM ({CURRENT_RECORDS_SQL}) WHERE amount BETWEEN 10 AND 100"

ALL_CLAUSE_MATCHES_SQL = f"""
SELECT record_id, kind, amount, tags FROM ({CURRENT_RECORDS_SQL})
WHERE kind = 'alert' AND list_contains(tags, 'prod') AND amount BETWEEN 10 AND 100
"""

MATCH_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE kind = 'alert' AND list_contains(tags, 'prod') AND amount BETWEEN 10 AND 100)::BIGINT
         AS matches,
       count(*)::BIGINT AS total
FROM ({CURRENT_RECORDS_SQL})
"""

MIN_MAX_SQL = f"""
WITH cur AS ({CURRENT_RECORDS_SQL})
SELECT 'amount' AS field, min(amount)::DOUBLE AS min_double, max(amount)::DOUBLE AS max_double,
       min(amount)::BIGINT AS min_long, max(amount)::BIGINT AS max_long FROM cur
UNION ALL
SELECT 'score', min(score), max(score), trunc(min(score))::BIGINT, trunc(max(score))::BIGINT FROM cur
"""

TAG_FACET_SQL = f"""
WITH cur AS ({CURRENT_RECORDS_SQL}),
vals AS (SELECT record_id, unnest(list_distinct(tags)) AS value FROM cur),
counts AS (SELECT value, count(*)::BIGINT AS count FROM vals WHERE value IS NOT NULL GROUP BY value)
SELECT (row_number() OVER (ORDER BY count DESC, value) - 1)::INTEGER AS rank, value, count
FROM counts ORDER BY count DESC, value LIMIT 100
"""

SOURCE_TAG_FACETS_SQL = f"""
WITH cur AS ({CURRENT_RECORDS_SQL}),
outer_counts AS (SELECT source_id, count(*)::BIGINT AS source_count FROM cur GROUP BY source_id),
outer_top AS (SELECT * FROM outer_counts ORDER BY source_count DESC, source_id LIMIT 100),
vals AS (
  SELECT c.source_id, unnest(list_distinct(c.tags)) AS tag
  FROM cur c JOIN outer_top USING (source_id)
),
inner_counts AS (
  SELECT source_id, tag, count(*)::BIGINT AS tag_count FROM vals WHERE tag IS NOT NULL GROUP BY source_id, tag
),
inner_top AS (
  SELECT *, (row_number() OVER (PARTITION BY source_id ORDER BY tag_count DESC, tag) - 1)::INTEGER AS tag_rank
  FROM inner_counts QUALIFY tag_rank < 10
)
SELECT o.source_id, o.source_count, i.tag, i.tag_count, i.tag_rank
FROM outer_top o LEFT JOIN inner_top i USING (source_id)
"""

INDEX_REGION_FACETS_SQL = f"""
WITH hits AS (SELECT * FROM ({CURRENT_RECORDS_SQL}) WHERE kind = 'alert' AND amount BETWEEN 10 AND 1000),
total AS (SELECT count(*)::BIGINT AS total_hits FROM hits),
outer_top AS (
  SELECT index_name, count(*)::BIGINT AS index_count FROM hits GROUP BY index_name
  ORDER BY index_count DESC, index_name LIMIT 100
),
inner_top AS (
  SELECT index_name, region, count(*)::BIGINT AS region_count FROM hits
  WHERE region IS NOT NULL AND index_name IN (SELECT index_name FROM outer_top)
  GROUP BY index_name, region
  QUALIFY row_number() OVER (PARTITION BY index_name ORDER BY region_count DESC, region) <= 10
)
SELECT o.index_name, o.index_count, i.region, i.region_count, total.total_hits
FROM outer_top o LEFT JOIN inner_top i USING (index_name) CROSS JOIN total
"""

EU_WEST_PAGE_SQL = f"""
WITH m AS (
  SELECT (row_number() OVER (ORDER BY record_id) - 1)::BIGINT AS pos, record_id, region, amount
  FROM ({CURRENT_RECORDS_SQL}) WHERE region = 'eu-west'
)
SELECT * FROM m WHERE pos BETWEEN 1000 AND 1999
"""

PAGE_DIRECTORY_SQL = f"""
WITH placed AS (
  SELECT record_id, (row_number() OVER (ORDER BY record_id) - 1) // 1000 AS page FROM ({CURRENT_RECORDS_SQL})
)
SELECT page::BIGINT AS page, min(record_id) AS first_record_id, max(record_id) AS last_record_id, count(*)::BIGINT AS records
FROM placed GROUP BY page
"""

SOURCE_METRIC_SCAN_SQL = f"""
SELECT (row_number() OVER (ORDER BY record_id) - 1)::BIGINT AS pos, record_id, source_id, kind, amount
FROM ({CURRENT_RECORDS_SQL}) WHERE kind = 'metric' AND source_id = 17
"""

US_EAST_SMALL_SQL = f"""
SELECT record_id, region, amount, geo FROM ({CURRENT_RECORDS_SQL})
WHERE region = 'us-east' AND amount BETWEEN 0 AND 500
"""
