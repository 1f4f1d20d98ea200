"""Laws stated over whole tables, checked at sf0.01 and on the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from strata.plans import file_topics as FT
from strata.plans import task_table as TT

FOLDERS = ["sf0.01", "odd"]


def root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_whitespace_tokens_concatenate_to_the_content(spark, folder):
    tokens = FT.tokenize_whitespace(spark, root(folder))
    files = spark.read.parquet(f"{root(folder)}/text_files.parquet").select("path", "content")
    joined = tokens.join(files, "path")
    stripped = F.regexp_replace(F.lower("content"), "[ \\t\\n\\x0B\\f\\r]", "")
    assert joined.count() == files.count()
    assert joined.where(F.concat_ws("", "tokens") != stripped).count() == 0
    assert joined.where(F.exists("tokens", lambda t: t == "")).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_restarted_insert_append_reuses_no_id(spark, folder, tmp_path):
    tasks, changes = TT.tasks(spark, root(folder)), TT.task_changes(spark, root(folder))
    table, log = str(tmp_path / "tasks"), str(tmp_path / "inserts")
    tasks.write.parquet(table)
    TT.append_inserts(spark, changes, table, log)
    first = spark.read.parquet(log).collect()
    TT.append_inserts(spark, changes, table, log)
    after = spark.read.parquet(log).collect()
    assert sorted(map(tuple, after)) == sorted(map(tuple, first))
    ids = [r.task_id for r in first]
    top = tasks.agg(F.max("task_id")).first()[0]
    assert sorted(ids) == list(range(top + 1, top + 1 + len(ids)))
    stored = spark.read.parquet(table)
    assert stored.where(F.col("task_id") <= top).exceptAll(tasks).count() == 0
    assert stored.count() == tasks.count() + len(ids)
