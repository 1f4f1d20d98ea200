"""An index in key buckets: changes in place equal a whole merge and leave other files alone."""

import os

import pytest

from helpers import spark_rows
from strata.operators import keyed_index as K
from strata.plans import task_table


def files(folder):
    found = (os.path.join(d, f) for d, _, names in os.walk(folder) for f in names)
    return {f: os.stat(f).st_mtime_ns for f in found if "part-" in f}


def docs(spark, rows):
    return spark.createDataFrame(rows, "id long, text string, index_bucket_of string")


def content(spark, folder):
    return sorted((r.id, r.text) for r in K.read_index(spark, folder).collect())


@pytest.fixture
def index(spark, tmp_path):
    folder = str(tmp_path / "index")
    K.create_index(docs(spark, [(i, f"v{i}", None) for i in range(40)]), folder, "id", n_buckets=8)
    return folder


def test_upsert_writes_only_buckets_with_changed_keys(spark, index):
    before = files(index)
    K.upsert(docs(spark, [(3, "new", "x"), (100, None, "x")]), index, removed=docs(spark, [(7, "", "")]))
    want = {i: f"v{i}" for i in range(40)} | {3: "new", 100: None}
    del want[7]
    assert content(spark, index) == sorted(want.items())
    after = files(index)
    assert {f: after[f] for f in before} == before
    written = {os.path.basename(os.path.dirname(f)) for f in after.keys() - before.keys() if "index_bucket=" in f}
    assert 1 <= len(written) <= 3


def test_upserting_again_and_nothing_changes_nothing(spark, index):
    change = docs(spark, [(3, "new", "x")])
    K.upsert(change, index)
    once = content(spark, index)
    K.upsert(change, index)
    K.upsert(change.limit(0), index)
    assert content(spark, index) == once


def test_sync_follows_the_table_and_rewrites_no_equal_documents(spark, index):
    table = docs(spark, [(i, f"v{i}" if i != 5 else "five", None) for i in range(2, 60)])
    K.sync(table, index)
    assert content(spark, index) == sorted((r.id, r.text) for r in table.collect())
    before = files(index)
    K.sync(table, index)
    assert files(index) == before


def test_stopped_change_leaves_the_index_as_it_was(spark, index, monkeypatch):
    # The documents are written, but the job stops before they are made current.
    monkeypatch.setattr(K, "_BUCKETS_TYPE", "no type")
    with pytest.raises(Exception):
        K.upsert(docs(spark, [(3, "new", "x")]), index)
    monkeypatch.undo()
    assert dict(content(spark, index))[3] == "v3"


def test_all_documents_can_go(spark, index, tmp_path):
    K.upsert(docs(spark, []), index, removed=K.read_index(spark, index).select("id"))
    assert content(spark, index) == []
    K.create_index(docs(spark, []), str(tmp_path / "empty"), "id")
    assert content(spark, str(tmp_path / "empty")) == []
    with pytest.raises(ValueError):
        K.create_index(docs(spark, []), index, "id")


def test_second_load_updates_task_documents_in_place(spark, sf0001, tmp_path):
    folder = str(tmp_path / "tasks")
    first = task_table.task_documents(spark, sf0001, task_table.tasks(spark, sf0001))
    task_table.load_task_documents(first, folder)
    changed = first.where("task_id % 7 = 0").selectExpr(*("'again' AS note" if c == "note" else c for c in first.columns))
    task_table.load_task_documents(changed, folder)
    assert spark_rows(K.read_index(spark, folder)) == spark_rows(first.where("task_id % 7 != 0").unionByName(changed))


def test_synced_index_equals_a_load_of_the_changed_table(spark, sf0001):
    table = task_table.task_change_log_apply(spark, sf0001)
    synced = task_table.task_index_sync(spark, sf0001)
    assert spark_rows(synced) == spark_rows(task_table.task_documents(spark, sf0001, table))
