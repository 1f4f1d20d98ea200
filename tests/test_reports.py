"""Record reports and corpus wording: against reference SQL, and on small rows."""

import datetime as dt
import os

import pytest

from helpers import duck_rows, spark_rows
from pyspark.sql import functions as F
from strata.operators.facets import significant_terms
from strata.operators.history import unusual_days, version_history
from strata.operators.wording import keywords, phrases
from strata.plans import file_wording, record_reports

CASES = [
    (record_reports.record_version_history, record_reports.VERSION_HISTORY_SQL, "search_records"),
    (record_reports.source_volume_alerts, record_reports.VOLUME_ALERTS_SQL, "search_records"),
    (record_reports.source_significant_tags, record_reports.SIGNIFICANT_TAGS_SQL, "search_records"),
    (file_wording.file_keywords, file_wording.FILE_KEYWORDS_SQL, "text_files"),
    (file_wording.corpus_phrases, file_wording.CORPUS_PHRASES_SQL, "text_files"),
]


def _six_digits(rows):
    return sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in rows.elements())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,table", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, query, sql, table, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(root):
        pytest.skip("no such tables next to the test data")
    got, want = _six_digits(spark_rows(query(spark, root))), _six_digits(duck_rows(sql, root, [table]))
    assert len(got) == len(want)
    assert [(g, w) for g, w in zip(got, want) if g != w][:3] == []


def _day(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def test_late_and_resent_versions(spark):
    rows = [(1, 1, _day(1), "a", None), (1, 3, _day(2), "b", None), (1, 2, _day(5), "b", [1]), (1, 3, _day(2), "b", None)]
    df = spark.createDataFrame(rows, "id long, version long, at timestamp_ntz, kind string, tags array<int>")
    got = {r["version"]: tuple(r)[2:] for r in version_history(df, "id", "version", "at").collect()}
    assert got == {
        1: (_day(1), _day(2), None),
        2: (None, None, ["kind", "tags"]),
        3: (_day(2), None, ["tags"]),
    }


def test_history_of_a_hot_record_does_not_depend_on_the_ranges(spark):
    """One record with nearly all versions, cut into one range and into many."""
    df = spark.range(3000).select(
        F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(-1).alias("id"),
        F.col("id").alias("version"),
        F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(10_000)) + F.col("id") * 3).alias("at"),
        (F.xxhash64("id") % 3).alias("kind"),
    )
    one, many = (spark_rows(version_history(df, "id", "version", "at", n_ranges=n)) for n in (1, 16))
    assert one == many and sum(one.values()) == 3000


def test_history_and_alerts_of_empty_tables(spark):
    df = spark.createDataFrame([], "id long, version long, at timestamp_ntz, kind string, day date")
    assert version_history(df, "id", "version", "at").count() == 0
    assert unusual_days(df, "kind", "day").count() == 0


def test_alerts_after_even_days_and_silent_days(spark):
    days = [(1, _day(n).date()) for n in range(28)] + [(1, _day(29).date())] * 2 + [(2, _day(30).date())]
    got = {(r["source"], r["day"]): r for r in unusual_days(spark.createDataFrame(days, "source int, day date"), "source", "day").collect()}
    assert len(got) == 32
    assert got[1, _day(27).date()]["unusual"] is None
    silent = got[1, _day(28).date()]
    assert (silent["records"], silent["mean"], silent["stddev"], silent["zscore"], silent["unusual"]) == (0, 1.0, 0.0, None, True)
    assert got[1, _day(29).date()]["zscore"] == pytest.approx((2 - 27 / 28) / (27**0.5 / 28), abs=1e-6)


def test_a_tag_equally_common_everywhere_is_not_significant(spark):
    rows = [(s, ["all", "one"] if s == 1 else ["all", None, ""]) for s in (1, 2) for _ in range(4)]
    got = significant_terms(spark.createDataFrame(rows, "source int, tags array<string>"), "source", "tags").collect()
    assert [(r["source"], r["rank"], r["value"], r["score"]) for r in got] == [(1, 0, "one", 1.0), (2, 0, "", 1.0)]


def test_keywords_of_copies_and_empty_documents(spark):
    docs = [(0, ["oak", "elm", "oak"]), (1, ["elm", "oak", "oak"]), (2, []), (3, ["elm"])]
    got = keywords(spark.createDataFrame(docs, "doc_id long, tokens array<string>")).collect()
    by_doc = {d: [tuple(r)[1:] for r in sorted(got, key=lambda r: r["rank"]) if r["doc_id"] == d] for d in range(4)}
    assert by_doc[0] == by_doc[1] and [r[1] for r in by_doc[0]] == ["oak", "elm"]
    assert by_doc[2] == [] and len(by_doc[3]) == 1


def test_phrases_stop_at_separators(spark):
    rows = [(["new", "york", None, "new", "york"],)] * 5 + [(["york", None, "new"],)] * 50 + [(["a", "b", "c", "d"],)] * 9 + [([],), (None,)]
    got = {(r["first"], r["second"]): r["n"] for r in phrases(spark.createDataFrame(rows, "tokens array<string>")).collect()}
    assert got[("new", "york")] == 10 and ("york", "new") not in got
