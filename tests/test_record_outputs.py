"""Record outputs without exact SQL: checked by brute force, tolerance or round trip."""

import json
import math
import os

import duckdb
import pytest

from strata.plans import record_search as RS

FOLDERS = ["sf0.01", "odd"]


def root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def current_rows(folder, columns):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW search_records AS SELECT * FROM read_parquet('{root(folder)}/search_records.parquet')")
    sql = f"SELECT {', '.join(columns)} FROM ({RS.CURRENT_RECORDS_SQL})"
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_extended_stats_within_tolerance(spark, folder):
    got = {r.field: r for r in RS.field_extended_stats(spark, root(folder)).collect()}
    rows = current_rows(folder, ["amount", "score"])
    for i, field in enumerate(["amount", "score"]):
        xs = [float(r[i]) for r in rows if r[i] is not None]
        n = len(xs)
        mean = sum(xs) / n
        var = sum((x - mean) ** 2 for x in xs) / n
        want = {
            "count": n, "min": min(xs), "max": max(xs), "avg": mean, "sum": math.fsum(xs),
            "sum_of_squares": math.fsum(x * x for x in xs), "variance": var, "std_deviation": math.sqrt(var),
            "std_upper": mean + 2 * math.sqrt(var), "std_lower": mean - 2 * math.sqrt(var),
        }
        for name, value in want.items():
            assert math.isclose(got[field][name], value, rel_tol=1e-9, abs_tol=1e-9), (field, name)


def brute_force_latency(text):
    # The same rules as the per-record function, written out directly.
    try:
        obj = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    lat, ok = obj.get("latency_ms"), obj.get("ok")
    if type(lat) is not int or type(ok) is not bool or not -(1 << 63) <= lat < (1 << 63):
        return None
    return lat, ok


@pytest.mark.parametrize("folder", FOLDERS)
def test_apply_to_records_matches_brute_force(spark, folder):
    got = {r.record_id: r for r in RS.apply_to_records(spark, root(folder)).collect()}
    rows = current_rows(folder, ["record_id", "attrs_json"])
    assert len(got) == len(rows)
    for rid, text in rows:
        want = brute_force_latency(text)
        r = got[rid]
        if want is None:
            assert r.failed and r.error and r.latency_ms is None and r.ok is None
        else:
            assert not r.failed and r.error is None and (r.latency_ms, r.ok) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_documents_round_trip(spark, folder):
    docs = {r.record_id: json.loads(r.json) for r in RS.records_to_json(spark, root(folder)).collect()}
    cols = ["record_id", "index_name", "version", "indexed_at", "source_id", "user_id", "kind", "amount", "score", "tags", "attrs_json", "geo"]
    rows = current_rows(folder, cols)
    assert len(docs) == len(rows)
    for row in rows:
        rec = dict(zip(cols, row))
        doc = docs[rec["record_id"]]
        for c, v in rec.items():
            if v is None:
                assert c not in doc
            elif c == "indexed_at":
                assert doc[c] == v.strftime("%Y-%m-%dT%H:%M:%S.%f")
            elif c == "geo":
                assert doc[c] == {k: x for k, x in v.items() if x is not None}
            else:
                assert doc[c] == v, c


@pytest.mark.parametrize("folder", FOLDERS)
def test_exported_lines_are_the_documents_of_one_source(spark, folder):
    of_source = {rid for rid, source in current_rows(folder, ["record_id", "source_id"]) if source == 17}
    got = [(r.record_id, json.loads(r.json)) for r in RS.record_scan_export_json(spark, root(folder)).collect()]
    want = {r.record_id: json.loads(r.json) for r in RS.records_to_json(spark, root(folder)).collect() if r.record_id in of_source}
    assert len(got) == len(want) and dict(got) == want
