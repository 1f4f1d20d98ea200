"""Changes to the task table of an analytics service.

Query functions take ``(spark, root)`` with ``root`` holding ``tasks.parquet``
and ``task_changes.parquet``. Every job writes its result into a new folder
below the session's shared folder and returns what it wrote, read back; the
table being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import changes as C
from strata.operators import keyed_index as K
from strata.operators import labels as L
from strata.session import new_work_dir, read_if_written, read_table
from strata.sources import tables as TB

TASK_COLUMNS = [
    "task_id",
    "source_id",
    "user_id",
    "algorithm",
    "status",
    "priority",
    "score",
    "params_json",
    "note",
    "payload",
    "created_at",
    "updated_at",
]
# Columns an update may change.
UPDATABLE = ["status", "priority", "params_json", "note"]
# Columns an insert supplies.
INSERTED = ["source_id", "user_id", "algorithm", "status", "priority", "params_json", "note"]
FOLDED_COLUMNS = [
    "change_id",
    "op",
    "task_id",
    "source_id",
    "user_id",
    "algorithm",
    *[name for c in UPDATABLE for name in (c, f"{c}_change_id")],
    "changed_at",
]


def tasks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tasks")


def task_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_changes")


def changes_of_kind(changes: DataFrame, kind: str) -> DataFrame:
    """Changes of one kind (insert, update, delete), exact repeats collapsed."""
    return C.drop_copies(changes, "change_id").where(C.normalized_op("op") == F.lit(kind))


def inserted_rows(changes: DataFrame, first_id: int) -> DataFrame:
    """Insert changes as task rows with ids ``first_id, first_id + 1, ...`` by change_id."""
    inserts = changes_of_kind(changes, "insert").select("change_id", *INSERTED, "changed_at")
    keyed = C.assign_keys(inserts, "task_id", ["change_id"], first_id)
    return keyed.select("task_id", "change_id", *INSERTED, "changed_at")


def as_task_rows(inserted: DataFrame, schema) -> DataFrame:
    """Inserted rows in the table's shape: created_at is the change time; score,
    payload and updated_at start empty."""
    fill = {
        "score": F.lit(None),
        "payload": F.lit(None),
        "updated_at": F.lit(None),
        "created_at": F.col("changed_at"),
    }
    return inserted.select(
        *[(fill[c] if c in fill else F.col(c)).cast(schema[c].dataType).alias(c) for c in TASK_COLUMNS]
    )


def fold_task_changes(changes: DataFrame) -> DataFrame:
    """The net changes of a log: one row per insert and one per updated or deleted task.

    For each updatable column ``<c>_change_id`` is the change that set it last. A task
    with any delete is deleted. Folding folded rows again, also of several parts of a
    log in any order, gives the fold of the whole log.
    """
    set_by = {
        c: F.when(F.col(c).isNotNull(), F.col(f"{c}_change_id" if f"{c}_change_id" in changes.columns else "change_id"))
        for c in UPDATABLE
    }
    marked = changes.withColumns({"op": C.normalized_op("op"), **{f"{c}_change_id": by for c, by in set_by.items()}})
    inserts = C.drop_copies(marked.where("op = 'insert'"), "change_id").withColumn("task_id", F.lit(None).cast("long"))
    deleted = F.bool_or(F.col("op") == "delete")
    kept = lambda value: F.when(~deleted, value)
    edits = marked.where("op IN ('update', 'delete') AND task_id IS NOT NULL").groupBy("task_id").agg(
        F.max("change_id").alias("change_id"),
        F.max_by("changed_at", "change_id").alias("changed_at"),
        F.when(deleted, "delete").otherwise("update").alias("op"),
        *[kept(F.max_by(c, f"{c}_change_id")).alias(c) for c in UPDATABLE],
        *[kept(F.max(f"{c}_change_id")).alias(f"{c}_change_id") for c in UPDATABLE],
    )
    return inserts.select(*FOLDED_COLUMNS).unionByName(edits, allowMissingColumns=True)


def apply_edits(table: DataFrame, folded: DataFrame) -> DataFrame:
    """``table`` after the updates and deletes of folded changes; those of absent tasks do nothing."""
    edits = folded.where("op <> 'insert'").select(
        "task_id", (F.col("op") == "delete").alias("_deleted"), *[F.col(c).alias(f"{c}__new") for c in UPDATABLE]
    )
    kept = table.join(edits, "task_id", "left").where("_deleted IS NOT TRUE")
    return kept.select(*[F.coalesce(f"{c}__new", c).alias(c) if c in UPDATABLE else c for c in TASK_COLUMNS])


def net_changes(changes: DataFrame) -> dict[str, DataFrame]:
    """Net edits and inserted rows of a change log whose inserts already carry their task_id."""
    return {
        "edits": fold_task_changes(changes).where("op <> 'insert'"),
        "inserts": changes_of_kind(changes, "insert").select("task_id", "change_id", *INSERTED, "changed_at"),
    }


def merge_net_changes(one: dict[str, DataFrame], other: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Net changes of two parts of a log as those of both."""
    return {
        "edits": fold_task_changes(one["edits"].unionByName(other["edits"])).where("op <> 'insert'"),
        "inserts": C.drop_copies(one["inserts"].unionByName(other["inserts"]), "change_id"),
    }


def apply_net_changes(table: DataFrame, net: dict[str, DataFrame]) -> DataFrame:
    return apply_edits(table, net["edits"]).unionByName(as_task_rows(net["inserts"], table.schema))


def apply_change_log(table: DataFrame, changes: DataFrame, folder: str, earlier: str | None = None) -> None:
    """Apply a batch of changes and write the new table version into ``folder``.

    ``table`` is the task table before any change and ``earlier`` the folder of the
    batch before. Beside ``table`` the folder holds ``edits`` (net updates and deletes
    so far, with the change that set each column), ``inserts`` (inserted rows with their
    ids) and ``applied`` (all change ids so far, so that none is applied twice). Any
    split of a log into batches, late changes included, gives the same tasks; inserts
    are numbered by change_id within their batch. Changes naming a task absent from
    ``table`` do nothing; to change inserted tasks, start again from the written table.
    """
    spark = table.sparkSession
    before = {} if earlier is None else {
        name: spark.read.parquet(f"{earlier}/{name}") for name in ("edits", "inserts", "applied")
    }
    ids = table.select("task_id")
    if before:
        changes = changes.join(before["applied"], "change_id", "left_anti")
        ids = ids.unionByName(before["inserts"].select("task_id"))
    parts = {
        "edits": fold_task_changes(changes).where("op <> 'insert'"),
        "inserts": inserted_rows(changes, C.next_key(ids, "task_id")),
        "applied": changes.select("change_id").distinct(),
    }
    for name, rows in parts.items():
        whole = rows.unionByName(before[name]) if before else rows
        if before and name == "edits":
            whole = fold_task_changes(whole)
        whole.write.mode("errorifexists").parquet(f"{folder}/{name}")
    written = {name: spark.read.parquet(f"{folder}/{name}") for name in ("edits", "inserts")}
    result = apply_edits(table, written["edits"]).unionByName(as_task_rows(written["inserts"], table.schema))
    result.write.mode("errorifexists").parquet(f"{folder}/table")


# -- query functions ------------------------------------------------------------


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """Append every task, quarter by quarter of created_at, to a new table; read it back."""
    source = tasks(spark, root)
    target = new_work_dir(spark, "tasks-appended")
    C.create_empty_table(source, target)
    quarter = F.quarter("created_at")
    batches = [quarter == q for q in (1, 2, 3, 4)] + [F.col("created_at").isNull()]
    C.append_rows(source, target, batches)
    return spark.read.parquet(target)


def append_with_ids(spark: SparkSession, root: str) -> DataFrame:
    """Append inserted tasks to a new version of the table, with ids after the largest; report the ids."""
    folder = new_work_dir(spark, "tasks-with-inserts")
    tasks(spark, root).write.mode("errorifexists").parquet(f"{folder}/table")
    append_inserts(spark, task_changes(spark, root), f"{folder}/table", f"{folder}/inserts")
    return spark.read.parquet(f"{folder}/inserts").select("task_id", "change_id", *INSERTED)


def append_inserts(spark: SparkSession, changes: DataFrame, table_folder: str, log_folder: str) -> None:
    """Append the insert changes not yet in the log to the task table at ``table_folder``.

    The log keeps each change's assigned id and is written first. A run that stopped
    before the table had its rows is completed by the next one, and ids continue after
    the largest of both, so none is used twice.
    """
    table, log = spark.read.parquet(table_folder), read_if_written(spark, log_folder)
    ids = table.select("task_id")
    if log is not None:
        ids = ids.unionByName(log.select("task_id"))
        changes = changes.join(log.select("change_id"), "change_id", "left_anti")
    inserted_rows(changes, C.next_key(ids, "task_id")).write.mode("append").parquet(log_folder)
    missing = spark.read.parquet(log_folder).join(table.select("task_id"), "task_id", "left_anti")
    as_task_rows(missing, table.schema).write.mode("append").parquet(table_folder)


def update_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Apply update changes to existing tasks and write the new table version."""
    updates = changes_of_kind(task_changes(spark, root), "update")
    result = C.update_by_key(tasks(spark, root), updates, "task_id", "change_id", UPDATABLE)
    return _write_and_read(spark, result, "tasks-updated")


def delete_by_value(spark: SparkSession, root: str, note: str = "o'neil asked for this") -> DataFrame:
    """Delete the tasks whose note equals the given text (bound as data)."""
    return _write_and_read(spark, C.delete_by_value(tasks(spark, root), "note", note), "tasks-deleted")


def delete_where(spark: SparkSession, root: str, predicate: str = "priority > 7 AND score < 0.5") -> DataFrame:
    """Delete the tasks for which the predicate is true; unknown keeps the row."""
    return _write_and_read(spark, C.delete_where(tasks(spark, root), predicate), "tasks-deleted")


def task_change_log_apply(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole change log and write the new table version with its ledger."""
    folder = new_work_dir(spark, "tasks-applied")
    apply_change_log(tasks(spark, root), task_changes(spark, root), folder)
    return spark.read.parquet(f"{folder}/table")


def task_change_log_compact(spark: SparkSession, root: str) -> DataFrame:
    """The change log folded to its net changes, so that applying it reads one row per changed task."""
    return _write_and_read(spark, fold_task_changes(task_changes(spark, root)), "task-changes-compacted")


def task_documents(spark: SparkSession, root: str, task_rows: DataFrame) -> DataFrame:
    """Tasks as self-contained search documents, with the names of their user and data source."""
    users = read_table(spark, root, "app_users").select("user_id", "user_name", F.col("role").alias("user_role"))
    sources = read_table(spark, root, "data_sources").select(
        "source_id", F.col("name").alias("source_name"), F.col("kind").alias("source_kind")
    )
    documents = task_rows.join(users, "user_id", "left").join(sources, "source_id", "left")
    return documents.select(*TASK_COLUMNS, "user_name", "user_role", "source_name", "source_kind")


def load_task_documents(documents: DataFrame, folder: str) -> None:
    """Upsert documents by task_id into the search index at ``folder``, which the first load makes."""
    if read_if_written(documents.sparkSession, f"{folder}/buckets") is None:
        K.create_index(documents, folder, "task_id")
    else:
        K.upsert(documents, folder)


def task_search_load(spark: SparkSession, root: str) -> DataFrame:
    """The search index after all tasks were loaded into it."""
    folder = new_work_dir(spark, "task-index")
    load_task_documents(task_documents(spark, root, tasks(spark, root)), folder)
    return K.read_index(spark, folder)


def task_index_sync(spark: SparkSession, root: str) -> DataFrame:
    """The search index of tasks, brought in step with the task table after its change log was applied."""
    folder = new_work_dir(spark, "task-index")
    load_task_documents(task_documents(spark, root, tasks(spark, root)), folder)
    K.sync(task_documents(spark, root, task_change_log_apply(spark, root)), folder)
    return K.read_index(spark, folder)


def _write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    folder = new_work_dir(spark, name)
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def jdbc_query(spark: SparkSession, root: str) -> DataFrame:
    """Tasks per algorithm and status with their priority sum, run as SQL over the task table."""
    from strata.sources.jdbc import run_sql

    scope = spark.newSession()  # the view name stays out of the caller's session
    return run_sql(scope, TASK_GROUPS_SQL, {"tasks": tasks(scope, root)})


# Rows and priority sum per (algorithm, status) pair, compared exactly.
TASK_GROUPS_SQL = (
    "SELECT algorithm, status, COUNT(*) AS n, SUM(priority) AS priority_sum FROM tasks GROUP BY algorithm, status"
)


def table_exists(spark: SparkSession, root: str) -> DataFrame:
    """Whether tasks, task_changes, search_records, topic_terms and missing_table exist."""
    scope = spark.newSession()  # its own temporary views, nothing else
    TB.register_tables(
        scope,
        {name: read_table(scope, root, name) for name in ("tasks", "task_changes", "search_records")},
    )
    return TB.tables_exist(scope, ["tasks", "task_changes", "search_records", "topic_terms", "missing_table"])


def index_labels(spark: SparkSession, root: str) -> DataFrame:
    """Task status labels as indexes by descending frequency."""
    return L.index_labels(tasks(spark, root).select("task_id", "status"), "status", "status_index")


def restore_labels(spark: SparkSession, root: str) -> DataFrame:
    """Status indexes turned back into labels from the label list kept with the index."""
    indexed = index_labels(spark, root)
    return L.restore_labels(indexed.select("task_id", "status_index"), "status_index", "restored")


# -- reference SQL (DuckDB) -------------------------------------------------------

_LATEST_UPDATES = """
upd AS (
  SELECT DISTINCT ON (change_id) * FROM task_changes WHERE lower(trim(op)) = 'update' AND task_id IS NOT NULL
),
latest AS (
  SELECT task_id,
    arg_max(status, change_id) FILTER (WHERE status IS NOT NULL) AS status,
    arg_max(priority, change_id) FILTER (WHERE priority IS NOT NULL) AS priority,
    arg_max(params_json, change_id) FILTER (WHERE params_json IS NOT NULL) AS params_json,
    arg_max(note, change_id) FILTER (WHERE note IS NOT NULL) AS note
  FROM upd GROUP BY task_id
)
"""

UPDATED_TASKS_SQL = f"""
WITH {_LATEST_UPDATES}
SELECT t.task_id, t.source_id, t.user_id, t.algorithm,
       coalesce(l.status, t.status) AS status, coalesce(l.priority, t.priority) AS priority, t.score,
       coalesce(l.params_json, t.params_json) AS params_json, coalesce(l.note, t.note) AS note,
       t.payload, t.created_at, t.updated_at
FROM tasks t LEFT JOIN latest l USING (task_id)
"""

ALL_TASKS_SQL = "SELECT * FROM tasks"

TASKS_WITHOUT_NOTE_SQL = "SELECT * FROM tasks WHERE note IS DISTINCT FROM 'o''neil asked for this'"

TASKS_WITHOUT_HIGH_PRIORITY_LOW_SCORE_SQL = "SELECT * FROM tasks WHERE NOT coalesce(priority > 7 AND score < 0.5, false)"

INSERTED_TASKS_SQL = """
WITH ins AS (SELECT DISTINCT ON (change_id) * FROM task_changes WHERE lower(trim(op)) = 'insert')
SELECT ((SELECT coalesce(max(task_id), 0) FROM tasks) + row_number() OVER (ORDER BY change_id))::BIGINT AS task_id,
       change_id, source_id, user_id, algorithm, status, priority, params_json, note
FROM ins
"""

APPLIED_CHANGE_LOG_SQL = f"""
WITH {_LATEST_UPDATES},
del AS (SELECT DISTINCT task_id FROM task_changes WHERE lower(trim(op)) = 'delete' AND task_id IS NOT NULL),
ins AS (SELECT DISTINCT ON (change_id) * FROM task_changes WHERE lower(trim(op)) = 'insert')
SELECT t.task_id, t.source_id, t.user_id, t.algorithm,
       coalesce(l.status, t.status) AS status, coalesce(l.priority, t.priority) AS priority, t.score,
       coalesce(l.params_json, t.params_json) AS params_json, coalesce(l.note, t.note) AS note,
       t.payload, t.created_at, t.updated_at
FROM tasks t LEFT JOIN latest l USING (task_id)
WHERE t.task_id NOT IN (SELECT task_id FROM del)
UNION ALL
SELECT ((SELECT coalesce(max(task_id), 0) FROM tasks) + row_number() OVER (ORDER BY change_id))::BIGINT,
       source_id, user_id, algorithm, status, priority, NULL::DOUBLE, params_json, note, NULL::BLOB,
       changed_at, NULL::TIMESTAMP
FROM ins
"""

STATUS_INDEX_SQL = """
WITH labels AS (
  SELECT status, (row_number() OVER (ORDER BY count(*) DESC, status) - 1)::DOUBLE AS status_index
  FROM tasks WHERE status IS NOT NULL GROUP BY status
)
SELECT t.task_id, t.status, l.status_index FROM tasks t LEFT JOIN labels l USING (status)
"""

TASK_DOCUMENTS_SQL = """
SELECT t.*, u.user_name, u.role AS user_role, s.name AS source_name, s.kind AS source_kind
FROM tasks t LEFT JOIN app_users u USING (user_id) LEFT JOIN data_sources s USING (source_id)
"""
