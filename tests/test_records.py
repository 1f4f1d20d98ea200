"""Record filters, facets, statistics, scans and JSON on hand-made records."""

import json

import pytest
from pyspark.sql import functions as F

from strata.operators import attributes as A
from strata.operators import facets as FA
from strata.operators import records as R
from strata.operators import scans as S
from strata.plans import record_search

SCHEMA = "record_id long, kind string, region string, amount long, tags array<string>, version long"
ROWS = [
    (0, "a", "east", 10, ["x", "x", "y"], 1),
    (1, "a", "east", 20, ["y"], 1),
    (2, "a", "west", 30, [], 1),
    (3, "a", None, None, None, 1),
    (4, "b", None, 20, ["x"], 1),
    (5, None, "west", 40, ["z"], 1),
]


@pytest.fixture
def recs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def ids(df):
    return sorted(r.record_id for r in df.collect())


def test_filters(recs):
    assert ids(R.filter_records(recs, {"range": {"amount": (10, 20)}})) == [0, 1, 4]
    assert ids(R.filter_records(recs, {"range": {"amount": (10, 20)}, "term": {"kind": "a"}})) == [0, 1]
    assert ids(R.filter_records(recs, {"term": {"tags": "x"}})) == [0, 4]
    assert ids(R.filter_records(recs, {})) == [0, 1, 2, 3, 4, 5]
    with pytest.raises(ValueError):
        R.filter_records(recs, {"match": {"kind": "a"}})


def test_filter_all_is_the_intersection_in_any_clause_order(recs):
    spec = {"term": {"kind": "a", "tags": "y"}, "range": {"amount": (0, 100)}}
    flipped = {"range": {"amount": (0, 100)}, "term": {"tags": "y", "kind": "a"}}
    assert ids(R.filter_records(recs, spec)) == ids(R.filter_records(recs, flipped)) == [0, 1]


def test_current_records_keep_highest_version_and_collapse_copies(spark):
    rows = [(1, "old", 1), (1, "new", 3), (1, "mid", 2), (2, "only", 1), (2, "only", 1)]
    df = spark.createDataFrame(rows, "record_id long, kind string, version long")
    got = sorted((r.record_id, r.kind) for r in R.current_records(df).collect())
    assert got == [(1, "new"), (2, "only")]
    again = sorted((r.record_id, r.kind) for r in R.current_records(R.current_records(df)).collect())
    assert again == got


def test_facets(recs):
    tags = {(r.value, r["count"]) for r in FA.facet_terms(recs, "tags").collect()}
    assert tags == {("x", 2), ("y", 2), ("z", 1)}
    nested = FA.facet_nested(recs, [("kind", 100), ("region", 1)])
    got = {(r.kind, r.kind_count, r.region, r.region_count) for r in nested.collect()}
    assert got == {("a", 4, "east", 2), ("b", 1, None, None)}


def test_approximate_facet_is_exact_while_all_values_are_tracked(spark):
    rows = [(i, [f"v{i % 7}", f"w{i % 300}"]) for i in range(3000)]
    df = spark.createDataFrame(rows, "record_id long, tags array<string>").repartition(4)
    exact = [tuple(r) for r in FA.facet_terms(df, "tags", 5).collect()]
    approx = [tuple(r) for r in FA.facet_terms_approx(df, "tags", 5).collect()]
    assert sorted(approx) == sorted(exact)


def test_min_max_and_stats(spark):
    df = spark.createDataFrame([(1, 10, 0.97), (2, 40, -0.4), (3, None, None)], "record_id long, amount long, score double")
    got = {r.field: tuple(r)[1:] for r in R.field_min_max(df, ["amount", "score"]).collect()}
    assert got == {"amount": (10.0, 40.0, 10, 40), "score": (-0.4, 0.97, 0, 0)}
    stats = {r.field: r for r in R.field_extended_stats(df, ["amount"]).collect()}["amount"]
    assert (stats["count"], stats["sum"], stats["sum_of_squares"], stats["variance"]) == (2, 50.0, 1700.0, 225.0)
    assert stats["std_upper"] == 25.0 + 30.0
    empty = R.field_extended_stats(df.where("amount > 100"), ["amount"]).first()
    assert empty["count"] == 0 and empty["avg"] is None


def test_key_order_scan_each_match_once(spark):
    df = spark.createDataFrame([(i, "m" if i % 2 else "n") for i in range(50)], "record_id long, kind string")
    scan = S.scan_in_key_order(df, "record_id", F.col("kind") == "m")
    got = [(r.pos, r.record_id) for r in scan.orderBy("pos").collect()]
    assert got == list(enumerate(range(1, 50, 2)))
    one = S.scan_in_key_order(df.where("record_id = 7"), "record_id")
    assert [(r.pos, r.record_id) for r in one.collect()] == [(0, 7)]
    ranged = S.scan_in_key_order(df, "record_id", key_range=(10, 12))
    assert [r.record_id for r in ranged.orderBy("pos").collect()] == [10, 11, 12]


def test_pages_concatenate_to_the_whole_order(spark):
    df = spark.createDataFrame([(i * 3,) for i in range(40)], "record_id long")
    pages = [S.page(df, ["record_id"], off, 7).collect() for off in range(0, 42, 7)]
    flat = [(r.pos, r.record_id) for p in pages for r in sorted(p)]
    assert flat == [(i, i * 3) for i in range(40)]


def test_apply_to_records_turns_failures_into_rows(spark):
    rows = [
        (1, '{"latency_ms": 5, "ok": true}'),
        (2, None),
        (3, "{not json"),
        (4, "[1, 2]"),
        (5, '{"latency_ms": "5", "ok": true}'),
        (6, '{"latency_ms": true, "ok": true}'),
        (7, '{"ok": false}'),
        (8, '{"latency_ms": 100000000000000000000, "ok": true}'),
        (9, '{"latency_ms": 5.0, "ok": true}'),
        (10, '{"latency_ms": 5, "ok": true, "x": NaN}'),
        (11, '{"latency_ms": 5, "ok": true, "x": -Infinity}'),
        (12, '{"latency_ms": 9007199254740993, "ok": true}'),
        (13, '{"latency_ms": 9223372036854775807, "ok": true}'),
    ]
    df = spark.createDataFrame(rows, "record_id long, attrs_json string")
    def fn(rec):
        return S.json_object_fields(rec, "attrs_json", {"latency_ms": int, "ok": bool})

    out = {r.record_id: r for r in S.apply_to_records(df, fn, "record_id", ["attrs_json"], "latency_ms long, ok boolean").collect()}
    assert (out[1].latency_ms, out[1].ok, out[1].failed, out[1].error) == (5, True, False, None)
    for k in range(2, 12):
        assert out[k].failed and out[k].error and out[k].latency_ms is None
    assert (out[12].latency_ms, out[13].latency_ms) == (2**53 + 1, 2**63 - 1)


def test_extended_stats_of_the_largest_integers(spark):
    row = R.field_extended_stats(spark.createDataFrame([(9 * 10**18,), (9 * 10**18,)], "amount long"), ["amount"]).first()
    assert row["sum"] == 1.8e19


def test_json_documents_read_back(spark):
    df = spark.sql(
        "SELECT 1L AS record_id, CAST('2026-01-02 03:04:05.123456' AS TIMESTAMP_NTZ) AS ts, "
        "array('a', 'a') AS tags, named_struct('lat', 1.5D, 'lon', CAST(NULL AS DOUBLE)) AS geo, "
        "CAST(NULL AS STRING) AS gone, '{\"x\": 1}' AS attrs_json"
    )
    doc = json.loads(S.to_json_documents(df, "record_id").first().json)
    assert doc == {"record_id": 1, "ts": "2026-01-02T03:04:05.123456", "tags": ["a", "a"], "geo": {"lat": 1.5}, "attrs_json": '{"x": 1}'}


def test_search_pages_hits_and_facets_all_matches(recs):
    hits, total, facets = FA.search(recs, {"term": {"kind": "a"}}, [("region", 10)], ["record_id"], 1, 2)
    assert total == 4
    assert [(r.pos, r.record_id) for r in hits.orderBy("pos").collect()] == [(1, 1), (2, 2)]
    assert {(r.region, r.region_count) for r in facets.collect()} == {("east", 2), ("west", 1)}


def test_min_max_of_empty_input_is_null(spark):
    df = spark.createDataFrame([(1, None)], "record_id long, amount long")
    row = R.field_min_max(df, ["amount"]).first()
    assert (row.min_double, row.max_double, row.min_long, row.max_long) == (None, None, None, None)


def test_field_types_of_a_missing_table_raise(spark, tmp_path):
    from pyspark.errors import AnalysisException


    with pytest.raises(AnalysisException):
        record_search.field_types(spark, str(tmp_path))


@pytest.mark.parametrize("candidates", [0, 5, 1000])
def test_deep_and_shallow_pages_agree(spark, monkeypatch, candidates):
    monkeypatch.setattr(S, "PAGE_CANDIDATES", candidates)
    # Ties and nulls in the first column, which the second one orders.
    rows = sorted(((None if i % 50 == 0 else i % 40 if i < 150 else i), i) for i in range(1, 600) if i % 50) + []
    rows = [(None, i) for i in range(0, 600, 50)] + rows
    df = spark.createDataFrame(rows, "a long, b long").repartition(7)
    for offset, size in ((0, 5), (10, 7), (100, 60), (580, 100), (599, 1), (600, 5)):
        got = sorted(tuple(r) for r in S.page(df, ["a", "b"], offset, size).collect())
        assert got == [(offset + i, *r) for i, r in enumerate(rows[offset : offset + size])]


def test_page_directory_opens_each_page(spark):
    df = spark.createDataFrame([(i * i, "x") for i in range(25)], "record_id long, kind string").repartition(3)
    directory = S.page_directory(df, "record_id", 10)
    assert sorted(tuple(r) for r in directory.collect()) == [(0, 0, 81, 10), (1, 100, 361, 10), (2, 400, 576, 5)]
    for number in range(4):
        opened = {r.record_id for r in S.open_page(df, directory, "record_id", number).collect()}
        assert opened == {r.record_id for r in S.page(df, ["record_id"], 10 * number, 10).collect()}
    assert S.page_directory(df.where("record_id < 0"), "record_id", 10).count() == 0


def test_types_of_open_attributes(spark, tmp_path):
    # Made up: repeated names, escapes, numbers written in several ways, and texts that are no JSON object.
    texts = [
        '{"a": 1, "b": 1.0, "c": 1e2, "d": -0, "e": null}', ' {"a": "x", "a": 2, "A": true, "\\u0061 ": [NaN_]}'.replace("NaN_", "1"),
        '{"a": {"b": 1}, "b": false}', "{}", None, "", "null", "[1]", '{"a": NaN}', "{'a': 1}", '{"a": 1} x', '{"a": 01}', '{"a": "\t"}',
        '{"\\ud800": 1}', '{"n": ' + "9" * 5000 + "}",
    ]
    df = spark.createDataFrame([(i, "i", "t" if i else "s", t) for i, t in enumerate(texts)], "record_id long, index_name string, doc_type string, attrs_json string")
    record_search.read_attributes(df, str(tmp_path))
    members = spark.read.parquet(f"{tmp_path}/members")
    got = {tuple(r) for r in A.count_member_types(members, "members", ["doc_type"]).collect()}
    assert got == {
        ("s", "a", "long", 1), ("s", "b", "double", 1), ("s", "c", "double", 1), ("s", "d", "long", 1), ("t", "a", "long", 1), ("t", "A", "boolean", 1),
        ("t", "a ", "array", 1), ("t", "a", "object", 1), ("t", "b", "boolean", 1), ("t", "?", "long", 1), ("t", "n", "long", 1),
    }
    assert {r.record_id for r in spark.read.parquet(f"{tmp_path}/unreadable").collect()} == {5, 6, 7, 8, 9, 10, 11, 12}


def test_approximate_facet_over_many_rare_values(spark):
    # 20 frequent values among 40,000 that occur once, many more than the summary tracks
    df = spark.range(40_000).select(
        F.col("id").alias("record_id"), F.array(F.concat(F.lit("v"), F.col("id") % 20), F.concat(F.lit("u"), "id")).alias("tags")
    ).repartition(5)
    exact = {r.value: r["count"] for r in FA.facet_terms(df, "tags", 20).collect()}
    approx = FA.facet_terms_approx(df, "tags", 20, capacity=20_000)
    got = {r.value: r["count"] for r in approx.collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[v] - n) <= 0.01 * n for v, n in exact.items())
    assert "Python" not in approx._jdf.queryExecution().executedPlan().toString()


def test_search_sees_records_added_in_the_same_session(spark, tmp_path):
    table = str(tmp_path / "search_records.parquet")
    rows = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "record_id long, version long, kind string")
    rows.write.parquet(table)
    assert record_search.index_records(spark, str(tmp_path)).count() == 2
    rows.selectExpr("record_id + 1 AS record_id", "version + 1 AS version", "'c' AS kind").write.mode("append").parquet(table)
    assert {r.record_id: r.kind for r in record_search.index_records(spark, str(tmp_path)).collect()} == {1: "a", 2: "c", 3: "c"}


def test_nested_facets_with_an_array_outer_level(recs):
    nested = FA.facet_nested(recs, [("tags", 10), ("kind", 5)])
    got = {(r.tags, r.tags_count, r.kind, r.kind_count) for r in nested.collect()}
    # x: records 0 (a) and 4 (b); y: records 0 and 1 (a); z: record 5 (no kind)
    assert got == {("x", 2, "a", 1), ("x", 2, "b", 1), ("y", 2, "a", 2), ("z", 1, None, None)}
