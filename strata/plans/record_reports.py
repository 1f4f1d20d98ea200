"""Reports over the record index: its audit trail, volume alerts and what marks each source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.facets import significant_terms
from strata.operators.history import unusual_days, version_history
from strata.plans.record_search import CURRENT_RECORDS_SQL, current, records


def record_version_history(spark: SparkSession, root: str) -> DataFrame:
    """When each version of a record was the current one, and which fields it changed."""
    return version_history(records(spark, root), "record_id", "version", "indexed_at")


def source_volume_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Records a day of each source, with the days that stand out from the four weeks before."""
    arrived = records(spark, root).select("record_id", "version", "source_id", F.to_date("indexed_at").alias("day"))
    return unusual_days(arrived.dropDuplicates(["record_id", "version"]), "source_id", "day")


def source_significant_tags(spark: SparkSession, root: str) -> DataFrame:
    """The ten tags of each source that are most typical of it among all current records."""
    tags = significant_terms(current(spark, root, ["source_id", "tags"]), "source_id", "tags")
    return tags.withColumnsRenamed(
        {"value": "tag", "count": "tag_count", "group_count": "source_count", "total_count": "index_count"}
    )


# -- reference SQL (DuckDB), each over search_records as a view -------------------

_CHANGED = ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER up THEN '{c}' END"
    for c in "index_name doc_type source_id user_id kind region amount score tags attrs_json geo".split()
)

VERSION_HISTORY_SQL = f"""
WITH versions AS (
  SELECT * FROM search_records QUALIFY row_number() OVER (PARTITION BY record_id, version) = 1
),
compared AS (
  SELECT record_id, version, indexed_at,
         min(indexed_at) OVER (PARTITION BY record_id ORDER BY version
                               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS replaced,
         row_number() OVER up = 1 AS is_first,
         list_filter([{_CHANGED}], lambda f: f IS NOT NULL) AS changed
  FROM versions WINDOW up AS (PARTITION BY record_id ORDER BY version)
)
SELECT record_id, version,
       CASE WHEN replaced IS NULL OR replaced > indexed_at THEN indexed_at END AS valid_from,
       CASE WHEN replaced > indexed_at THEN replaced END AS valid_to,
       CASE WHEN NOT is_first THEN changed END AS changed_fields
FROM compared
"""

VOLUME_ALERTS_SQL = """
WITH arrived AS (
  SELECT record_id, version, any_value(source_id) AS source_id, any_value(indexed_at)::DATE AS day
  FROM search_records GROUP BY record_id, version
),
counts AS (SELECT source_id, day, count(*)::BIGINT AS n FROM arrived GROUP BY ALL),
calendar AS (
  SELECT source_id, unnest(generate_series(min(day), (SELECT max(day) FROM counts), INTERVAL 1 DAY))::DATE AS day
  FROM counts GROUP BY source_id
),
judged AS (
  SELECT source_id, day, coalesce(n, 0) AS records, count(*) OVER earlier = 28 AS known,
         avg(coalesce(n, 0)) OVER earlier AS mean, stddev_pop(coalesce(n, 0)) OVER earlier AS stddev,
         min(coalesce(n, 0)) OVER earlier = max(coalesce(n, 0)) OVER earlier AS even
  FROM calendar LEFT JOIN counts USING (source_id, day)
  WINDOW earlier AS (PARTITION BY source_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
),
scored AS (SELECT *, CASE WHEN known AND NOT even THEN round((records - mean) / stddev, 6) END AS zscore FROM judged)
SELECT source_id, day, records, CASE WHEN known THEN mean END AS mean, CASE WHEN known THEN stddev END AS stddev,
       zscore, CASE WHEN known THEN CASE WHEN even THEN records <> mean ELSE abs(zscore) > 3 END END AS unusual
FROM scored
"""

SIGNIFICANT_TAGS_SQL = f"""
WITH cur AS ({CURRENT_RECORDS_SQL}),
held AS (SELECT source_id, unnest(list_distinct(tags)) AS tag FROM cur),
counts AS (SELECT source_id, tag, count(*)::BIGINT AS tag_count FROM held WHERE tag IS NOT NULL GROUP BY ALL),
sized AS (
  SELECT *, sum(tag_count) OVER (PARTITION BY tag)::BIGINT AS index_count
  FROM counts JOIN (SELECT source_id, count(*)::BIGINT AS source_count FROM cur GROUP BY source_id) USING (source_id)
),
shares AS (SELECT *, tag_count / source_count AS a, index_count / (SELECT count(*) FROM cur) AS b FROM sized),
scored AS (SELECT *, round((a - b) * a / b, 9) AS score FROM shares WHERE a > b AND tag_count >= 3)
SELECT source_id, (row_number() OVER best - 1)::INTEGER AS rank, tag, tag_count, source_count, index_count, score
FROM scored WINDOW best AS (PARTITION BY source_id ORDER BY score DESC, tag)
QUALIFY row_number() OVER best <= 10
"""
