"""Upserts, keyed updates, deletes and the change log on hand-made tables."""

import pytest
from pyspark.sql import functions as F

from strata.operators import changes as C
from strata.plans import record_changes as RC
from strata.plans import record_search as RS
from strata.plans import task_table as TT


def test_partial_upsert_merges_clears_and_inserts(spark):
    base = spark.createDataFrame([(1, "ann", 1.0), (2, "bob", 2.0)], "id long, name string, score double")
    patches = spark.createDataFrame(
        [(1, 1, None, 5.0, []), (2, 1, "anna", None, []), (3, 2, None, None, ["score"]), (4, 3, "cy", None, []),
         (4, 3, "cy", None, []), (5, 2, None, None, ["colour"])],
        "seq long, id long, name string, score double, set_null array<string>",
    )
    merged = C.upsert(base, C.drop_copies(patches, "seq"), "id", "seq", ["name", "score"])
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [(1, "anna", 5.0), (2, "bob", None), (3, "cy", None)]
    again = C.upsert(merged, C.drop_copies(patches, "seq"), "id", "seq", ["name", "score"])
    assert sorted(tuple(r) for r in again.collect()) == got


def test_patch_order_in_file_does_not_matter(spark):
    base = spark.createDataFrame([(1, "a")], "id long, v string")
    rows = [(i, 1, f"v{i}", []) for i in range(1, 30)]
    fwd = spark.createDataFrame(rows, "seq long, id long, v string, set_null array<string>")
    rev = spark.createDataFrame(list(reversed(rows)), "seq long, id long, v string, set_null array<string>").repartition(5)
    a = C.upsert(base, fwd, "id", "seq", ["v"]).collect()
    b = C.upsert(base, rev, "id", "seq", ["v"]).collect()
    assert a == b and a[0].v == "v29"


@pytest.fixture
def rel(spark):
    return spark.createDataFrame([(1, 1, "o'neil"), (2, 2, "b"), (3, None, None)], "id long, n int, s string")


def test_update_by_key_sets_and_never_inserts(spark, rel):
    changes = spark.createDataFrame([(10, 2, None), (11, 9, 1)], "change_id long, id long, n int")
    # a null value leaves the column as it is
    out = {r.id: r.n for r in C.update_by_key(rel, changes, "id", "change_id", ["n"]).collect()}
    assert out == {1: 1, 2: 2, 3: None}
    changes = spark.createDataFrame([(10, 2, 7), (12, 2, 8), (11, 2, 9)], "change_id long, id long, n int")
    out = {r.id: r.n for r in C.update_by_key(rel, changes, "id", "change_id", ["n"]).collect()}
    assert out == {1: 1, 2: 8, 3: None}


def test_deletes_bind_values_and_keep_unknown(spark, rel):
    assert sorted(r.id for r in C.delete_by_value(rel, "s", "o'neil").collect()) == [2, 3]
    assert sorted(r.id for r in C.delete_where(rel, "n > 1").collect()) == [1, 3]
    kept = C.delete_where(rel, "n > 1")
    removed = rel.where(F.expr("n > 1"))
    assert kept.count() + removed.count() == rel.count()


def test_append_with_keys_continues_after_largest(spark, rel):
    new = spark.createDataFrame([(100, "x"), (101, "y")], "change_id long, s string")
    keyed = C.assign_keys(new, "id", ["change_id"], C.next_key(rel, "id"))
    assert sorted((r.id, r.s) for r in keyed.collect()) == [(4, "x"), (5, "y")]
    assert C.next_key(rel.where("id > 100"), "id", start=1) == 1


def test_change_log_rerun_changes_nothing(spark, sf0001, tmp_path):
    tasks = TT.tasks(spark, sf0001)
    changes = TT.task_changes(spark, sf0001)
    first = str(tmp_path / "v1")
    TT.apply_change_log(tasks, changes, first)
    v1 = spark.read.parquet(f"{first}/table")
    second = str(tmp_path / "v2")
    TT.apply_change_log(tasks, changes, second, earlier=first)
    v2 = spark.read.parquet(f"{second}/table")
    assert sorted(map(tuple, v1.collect()), key=repr) == sorted(map(tuple, v2.collect()), key=repr)


def test_changes_in_late_batches_give_the_same_tasks(spark, sf0001, tmp_path):
    tasks, changes = TT.tasks(spark, sf0001), TT.task_changes(spark, sf0001)
    TT.apply_change_log(tasks, changes, str(tmp_path / "whole"))
    earlier = None
    for part in (2, 0, 1):  # later changes may come first
        folder = str(tmp_path / f"part{part}")
        TT.apply_change_log(tasks, changes.where(F.col("change_id") % 3 == part), folder, earlier)
        earlier = folder
    rows = [spark.read.parquet(f"{f}/table").drop("task_id") for f in (str(tmp_path / "whole"), earlier)]
    old = [spark.read.parquet(f"{f}/table").join(tasks.select("task_id"), "task_id", "left_semi") for f in (str(tmp_path / "whole"), earlier)]
    for a, b in (rows, old):
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_patches_in_late_batches_give_the_same_index(spark, sf0001, tmp_path):
    patches = spark.read.parquet(f"{sf0001}/record_patches.parquet")
    index = RS.current(spark, sf0001, RC.UPSERT_COLUMNS)
    earlier = None
    for part in (2, 0, 1):
        folder = str(tmp_path / f"part{part}")
        RC.apply_patch_batch(index, patches.where(F.col("seq") % 3 == part), folder, earlier)
        earlier = folder
    whole, split = RC.record_bulk_upsert(spark, sf0001), spark.read.parquet(f"{earlier}/index")
    assert sorted(map(tuple, whole.collect()), key=repr) == sorted(map(tuple, split.collect()), key=repr)
    folded = RC.record_patch_log_compact(spark, sf0001)
    assert sorted(map(tuple, folded.collect()), key=repr) == sorted(map(tuple, spark.read.parquet(f"{earlier}/patches").collect()), key=repr)


def test_folded_changes_apply_like_the_log(spark, sf0001, tmp_path):
    tasks, folded = TT.tasks(spark, sf0001), TT.task_change_log_compact(spark, sf0001)
    TT.apply_change_log(tasks, folded.select(*TT.task_changes(spark, sf0001).columns), str(tmp_path / "folded"))
    got, want = spark.read.parquet(str(tmp_path / "folded/table")), TT.task_change_log_apply(spark, sf0001)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_no_side_of_an_update_is_forced_to_broadcast(spark, sf0001):
    updated = C.update_by_key(TT.tasks(spark, sf0001), TT.task_changes(spark, sf0001), "task_id", "change_id", TT.UPDATABLE)
    assert "strategy=broadcast" not in updated._jdf.queryExecution().analyzed().toString()


def test_appended_rows_read_back_unchanged(spark, sf0001):
    out = TT.append_rows(spark, sf0001)
    assert out.exceptAll(TT.tasks(spark, sf0001)).count() == 0
    assert TT.tasks(spark, sf0001).exceptAll(out).count() == 0


def test_labels_round_trip(spark, sf0001):
    indexed = TT.index_labels(spark, sf0001)
    values = sorted({r.status_index for r in indexed.collect() if r.status_index is not None})
    assert values == [float(i) for i in range(len(values))]
    restored = TT.restore_labels(spark, sf0001).join(TT.tasks(spark, sf0001).select("task_id", "status"), "task_id")
    assert restored.where(~F.col("restored").eqNullSafe(F.col("status"))).count() == 0


def test_table_exists_creates_nothing(spark, sf0001):
    first = {r.name: r.exists for r in TT.table_exists(spark, sf0001).collect()}
    assert first == {"tasks": True, "task_changes": True, "search_records": True, "topic_terms": False, "missing_table": False}
    assert {r.name: r.exists for r in TT.table_exists(spark, sf0001).collect()} == first


def test_label_round_trip_with_null_and_ties(spark):
    from strata.operators import labels as LB

    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "b"), (5, "a"), (6, "c")], "id long, s string")
    indexed = LB.index_labels(df, "s", "i")
    got = {r.id: r.i for r in indexed.collect()}
    assert got == {1: 1.0, 2: 0.0, 3: None, 4: 1.0, 5: 0.0, 6: 2.0}  # equal counts ordered by label
    restored = {r.id: r.back for r in LB.restore_labels(indexed.select("id", "i"), "i", "back").collect()}
    assert restored == {1: "b", 2: "a", 3: None, 4: "b", 5: "a", 6: "c"}
