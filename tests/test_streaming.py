"""Streams over small arrivals built by the test: restart, replay and compaction."""

from pyspark.sql import functions as F

from strata.operators.records import current_records
from strata.plans.record_changes import apply_record_fold, fold_record_patches
from strata.streaming import record_index, record_patches, task_changes, term_counts
from strata.streaming.common import LOOKUP_TASKS

SCHEMA = "record_id long, version long, kind string"


def _arrive(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_record_index_stream_restart_late_versions_and_compaction(spark, tmp_path):
    source, log, ckpt = str(tmp_path / "src"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    schema = spark.createDataFrame([], SCHEMA).schema
    first = [(1, 2, "b"), (2, 1, "x"), (2, 1, "x")]
    _arrive(spark, first, source)
    record_index.start(spark, source, schema, log, ckpt).awaitTermination()
    # a lower version arriving later never replaces a higher one; a resend changes nothing
    later = [(1, 1, "a"), (3, 1, "z"), (2, 2, "y"), (1, 2, "b")]
    _arrive(spark, later, source)
    record_index.start(spark, source, schema, log, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in record_index.current(spark, log, schema).collect())
    want = sorted(tuple(r) for r in current_records(spark.createDataFrame(first + later, SCHEMA)).collect())
    assert got == want == [(1, 2, "b"), (2, 2, "y"), (3, 1, "z")]

    through = record_index.compact(spark, log, schema, str(tmp_path / "base1"))
    base = spark.read.parquet(str(tmp_path / "base1"))
    _arrive(spark, [(3, 5, "w")], source)
    record_index.start(spark, source, schema, log, ckpt).awaitTermination()
    after = sorted(tuple(r) for r in record_index.current(spark, log, schema, base=base, after_batch=through).collect())
    assert after == [(1, 2, "b"), (2, 2, "y"), (3, 5, "w")]


def test_term_count_stream_counts_each_file_once_across_restarts(spark, tmp_path):
    source, log, ckpt = tmp_path / "files", str(tmp_path / "log"), str(tmp_path / "ckpt")
    source.mkdir()
    (source / "a.txt").write_text("Word word, words\nword")
    (source / "b.txt").write_text("")
    term_counts.start(spark, str(source), log, ckpt).awaitTermination()
    (source / "c.txt").write_text("word other\tother")
    term_counts.start(spark, str(source), log, ckpt).awaitTermination()
    term_counts.start(spark, str(source), log, ckpt).awaitTermination()
    got = {r.term: r.n for r in term_counts.current(spark, log).collect()}
    assert got == {"word": 3, "words": 1, "other": 2}

    first, second = str(tmp_path / "totals1"), str(tmp_path / "totals2")
    through = term_counts.compact(spark, log, first)
    (source / "d.txt").write_text("word fresh")
    term_counts.start(spark, str(source), log, ckpt).awaitTermination()
    later = term_counts.compact(spark, log, second, spark.read.parquet(first), through)
    assert later > through
    for folder, batch in ((first, through), (second, later)):
        got = {r.term: r.n for r in term_counts.current(spark, log, spark.read.parquet(folder), batch).collect()}
        assert got == {"word": 4, "words": 1, "other": 2, "fresh": 1}


def test_patch_stream_gives_the_same_index_after_compactions(spark, tmp_path):
    source, log, ckpt = str(tmp_path / "src"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    kind = "seq long, record_id long, index_name string, kind string, region string, amount double, score double, tags array<string>, set_null array<string>"
    schema = spark.createDataFrame([], kind).schema
    patch = lambda seq, record, kind=None, region=None, cleared=None: (seq, record, "i", kind, region, None, None, None, cleared)
    arrivals = [[patch(5, 1, "new"), patch(6, 2, cleared=["kind"])], [patch(3, 1, "late", "eu")], [patch(5, 1, "new"), patch(7, 3, "added")], [patch(2, 2, "old")]]
    index = spark.createDataFrame([(1, "i", "a", "us", 1.0, None, ["t"]), (2, "i", "b", None, 2.0, 0.5, [])], "record_id long, index_name string, kind string, region string, amount double, score double, tags array<string>")
    folded, through = None, -1
    for n, rows in enumerate(arrivals):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(source)
        record_patches.start(spark, source, schema, log, ckpt, max_files_per_trigger=None).awaitTermination()
        through = record_patches.compact(spark, log, schema, str(tmp_path / f"fold{n}"), folded, through)
        folded = spark.read.parquet(str(tmp_path / f"fold{n}"))
        assert through == n - 1  # the last batch might still be being written
        got = {str(r) for r in record_patches.current(spark, index, log, schema, folded, through).collect()}
        seen = spark.createDataFrame([r for part in arrivals[: n + 1] for r in part], schema)
        assert got == {str(r) for r in apply_record_fold(index, fold_record_patches(seen)).collect()}


def test_task_stream_gives_the_same_table_after_compactions(spark, sf0001, tmp_path):
    tasks, changes = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("tasks", "task_changes"))
    source, log, ckpt = str(tmp_path / "src"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    net, through = None, -1
    for n in range(3):
        changes.where(F.pmod(F.hash("change_id"), F.lit(3)) == n).write.mode("append").parquet(source)
        task_changes.start(spark, source, changes.schema, tasks, log, ckpt, max_files_per_trigger=None).awaitTermination()
        through = task_changes.compact(spark, log, changes.schema, str(tmp_path / f"net{n}"), net, through)
        net = str(tmp_path / f"net{n}")
        rows = lambda df: sorted(map(str, df.collect()))
        assert rows(task_changes.current(spark, tasks, log, changes.schema, net, through)) == rows(task_changes.current(spark, tasks, log, changes.schema))
    assert through == 1


def test_topic_index_keeps_one_row_a_file_across_restarts(spark, tmp_path):
    from strata.operators.keyed_index import read_index
    from strata.streaming import topic_index
    from test_topics import ENGINE, FRUIT, planted_job

    source, index, ckpt = str(tmp_path / "src"), str(tmp_path / "index"), str(tmp_path / "ckpt")
    kind = "path string, content string, modified_at timestamp_ntz, size_bytes long"
    schema, model = spark.createDataFrame([], kind).schema, planted_job(spark, 24).save()

    def arrive(*files):
        rows = spark.createDataFrame([(p, text, day, 1) for p, text, day in files], "path string, text string, day string, n long")
        rows.selectExpr("path", "text content", "cast(day as timestamp_ntz) modified_at", "n size_bytes").write.mode("append").parquet(source)
        topic_index.start(spark, source, schema, model, index, ckpt).awaitTermination()
        return {r["path"]: r for r in read_index(spark, index).collect()}

    fruit, engine = " ".join(FRUIT * 5), " ".join(ENGINE * 5)
    first = arrive(("/a", fruit, "2026-01-01"), ("/b", "unknown words", "2026-01-01"), ("/c", "", "2026-01-01"), ("/d", None, "2026-01-01"))
    assert set(first) == {"/a", "/b"}
    assert set(first["/a"]["terms"][:4]) == set(FRUIT) and first["/a"]["probability"] > 0.5
    assert (first["/b"]["topic"], first["/b"]["probability"], first["/b"]["terms"]) == (None, None, None)
    second = arrive(("/b", engine, "2026-01-02"), ("/e", engine, "2026-01-02"))
    assert set(second) == {"/a", "/b", "/e"} and second["/a"] == first["/a"]
    assert set(second["/b"]["terms"][:4]) == set(ENGINE)


def test_a_stream_looks_up_many_files_in_few_tasks(spark, tmp_path):
    source = tmp_path / "files"
    source.mkdir()
    for i in range(150):
        (source / f"{i}.txt").write_text("several words")
    spark.conf.unset(LOOKUP_TASKS)
    query = term_counts.start(spark, str(source), str(tmp_path / "log"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(query.runId) for s in tracker.getJobInfo(job).stageIds]
    assert stages
    assert max(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
    got = {r.term: r.n for r in term_counts.current(spark, str(tmp_path / "log")).collect()}
    assert got == {"several": 150, "words": 150}
