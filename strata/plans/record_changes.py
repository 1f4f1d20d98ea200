"""Partial-update patches applied to the record index.

Reads ``search_records.parquet`` and ``record_patches.parquet`` below ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import changes as C
from strata.plans.record_search import current, write_record_index
from strata.session import new_work_dir, read_table

# Fields a patch may supply or clear.
PATCHED_FIELDS = ["kind", "region", "amount", "score", "tags"]
UPSERT_COLUMNS = ["record_id", "index_name", *PATCHED_FIELDS]
FOLDED_COLUMNS = ["record_id", "last_seq", "index_name", *[c for f in PATCHED_FIELDS for c in (f, f"{f}_seq")]]


def fold_record_patches(patches: DataFrame) -> DataFrame:
    """One row per patched record: each field's last value and the seq that set it."""
    folded = C.fold_patches(patches, "record_id", "seq", PATCHED_FIELDS, carry=["index_name"])
    return folded.select(*FOLDED_COLUMNS)


def merge_record_folds(folds: DataFrame) -> DataFrame:
    """Folds of several parts of a patch log as the fold of all of them."""
    return C.merge_folds(folds, "record_id", PATCHED_FIELDS, ["index_name"]).select(*FOLDED_COLUMNS)


def apply_record_fold(index: DataFrame, folded: DataFrame) -> DataFrame:
    return C.apply_fold(index, folded, "record_id", PATCHED_FIELDS, ["index_name"]).select(*UPSERT_COLUMNS)


def apply_patch_batch(index: DataFrame, patches: DataFrame, folder: str, earlier: str | None = None) -> None:
    """Write the index with ``patches`` merged, and the fold of all patches so far, into ``folder``.

    ``index`` is the index before any patch and ``earlier`` the folder of the batch
    before. The fold knows which patch set each field, so late and resent patches,
    and any split into batches, lead to the same index.
    """
    spark = index.sparkSession
    folded = fold_record_patches(patches)
    if earlier is not None:
        folded = merge_record_folds(folded.unionByName(spark.read.parquet(f"{earlier}/patches")))
    folded.write.mode("errorifexists").parquet(f"{folder}/patches")
    write_record_index(apply_record_fold(index, spark.read.parquet(f"{folder}/patches")), f"{folder}/index")


def record_bulk_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge all patches into the current records and write the new index version."""
    folder = new_work_dir(spark, "record-index-upserted")
    apply_patch_batch(current(spark, root, UPSERT_COLUMNS), read_table(spark, root, "record_patches"), folder)
    return spark.read.parquet(f"{folder}/index")


def record_patch_log_compact(spark: SparkSession, root: str) -> DataFrame:
    """The patch log folded to one row per record, so that later upserts need not read it again."""
    folder = new_work_dir(spark, "record-patches-compacted")
    fold_record_patches(read_table(spark, root, "record_patches")).write.parquet(folder)
    return spark.read.parquet(folder)


# -- reference SQL (DuckDB) -------------------------------------------------------
# A decided value may be null, and arg_max skips null values, so values travel
# wrapped in one-element lists.

PATCHED_INDEX_SQL = """
WITH cur AS (
  SELECT record_id, index_name, kind, region, amount, score, tags FROM search_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY version DESC) = 1
),
p AS (SELECT DISTINCT ON (seq) * FROM record_patches),
d AS (
  SELECT record_id,
    arg_max(index_name, seq) AS index_name,
    max(seq) FILTER (WHERE kind IS NOT NULL OR list_contains(set_null, 'kind')) AS kind_seq,
    (arg_max([CASE WHEN list_contains(set_null, 'kind') THEN NULL ELSE kind END], seq)
      FILTER (WHERE kind IS NOT NULL OR list_contains(set_null, 'kind')))[1] AS kind,
    max(seq) FILTER (WHERE region IS NOT NULL OR list_contains(set_null, 'region')) AS region_seq,
    (arg_max([CASE WHEN list_contains(set_null, 'region') THEN NULL ELSE region END], seq)
      FILTER (WHERE region IS NOT NULL OR list_contains(set_null, 'region')))[1] AS region,
    max(seq) FILTER (WHERE amount IS NOT NULL OR list_contains(set_null, 'amount')) AS amount_seq,
    (arg_max([CASE WHEN list_contains(set_null, 'amount') THEN NULL ELSE amount END], seq)
      FILTER (WHERE amount IS NOT NULL OR list_contains(set_null, 'amount')))[1] AS amount,
    max(seq) FILTER (WHERE score IS NOT NULL OR list_contains(set_null, 'score')) AS score_seq,
    (arg_max([CASE WHEN list_contains(set_null, 'score') THEN NULL ELSE score END], seq)
      FILTER (WHERE score IS NOT NULL OR list_contains(set_null, 'score')))[1] AS score,
    max(seq) FILTER (WHERE tags IS NOT NULL OR list_contains(set_null, 'tags')) AS tags_seq,
    (arg_max([CASE WHEN list_contains(set_null, 'tags') THEN NULL ELSE tags END], seq)
      FILTER (WHERE tags IS NOT NULL OR list_contains(set_null, 'tags')))[1] AS tags
  FROM p GROUP BY record_id
)
SELECT coalesce(cur.record_id, d.record_id) AS record_id,
       coalesce(cur.index_name, d.index_name) AS index_name,
       CASE WHEN d.kind_seq IS NOT NULL THEN d.kind ELSE cur.kind END AS kind,
       CASE WHEN d.region_seq IS NOT NULL THEN d.region ELSE cur.region END AS region,
       CASE WHEN d.amount_seq IS NOT NULL THEN d.amount ELSE cur.amount END AS amount,
       CASE WHEN d.score_seq IS NOT NULL THEN d.score ELSE cur.score END AS score,
       CASE WHEN d.tags_seq IS NOT NULL THEN d.tags ELSE cur.tags END AS tags
FROM cur FULL OUTER JOIN d ON cur.record_id = d.record_id
"""

COMPACTED_PATCHES_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM record_patches)
SELECT record_id, max(seq) AS last_seq, arg_max([index_name], seq)[1] AS index_name,
""" + ",\n".join(
    f"""  arg_max([CASE WHEN list_contains(set_null, '{f}') THEN NULL ELSE {f} END], seq)
    FILTER (WHERE {f} IS NOT NULL OR list_contains(set_null, '{f}'))[1] AS {f},
  max(seq) FILTER (WHERE {f} IS NOT NULL OR list_contains(set_null, '{f}')) AS {f}_seq"""
    for f in PATCHED_FIELDS
) + "\nFROM p GROUP BY record_id"
