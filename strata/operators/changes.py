"""Batch table changes: upserts, appends with generated keys, updates, deletes.

Each change is a DataFrame -> DataFrame operator over a whole batch; writing
the result is a separate step that always targets a new folder, never the one
being read. Change sets are folded per key with map-side partial aggregation
before they meet the table, so a key changed very often costs one row in the
join, and Spark picks the join by the folded side's size in bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import dense_index


def normalized_op(col: str = "op") -> Column:
    """The change kind, trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """Collapse rows that share ``key``; such rows are exact copies (resends)."""
    return df.dropDuplicates([key])


# -- partial-update merge (upsert) ------------------------------------------------


def fold_patches(
    patches: DataFrame,
    key: str,
    seq: str,
    fields: Sequence[str],
    set_null_col: str | None = "set_null",
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per key that remembers which patch set each field.

    Columns: ``key``; ``last_seq``, the key's highest ``seq``, with that patch's ``carry``
    columns; for each field ``<f>_seq``, the highest ``seq`` that supplies the field
    (non-null) or names it in ``set_null_col``, and ``<f>``, the value it sets (null when
    cleared). Both are null for an untouched field. Repeated patches change nothing.
    """
    aggs = [F.max(seq).alias("last_seq"), *[F.max_by(c, seq).alias(c) for c in carry]]
    for f in fields:
        named = F.array_contains(F.col(set_null_col), F.lit(f)) if set_null_col else F.lit(False)
        named = F.coalesce(named, F.lit(False))
        order = F.when(F.col(f).isNotNull() | named, F.col(seq))
        aggs += [F.max_by(F.when(~named, F.col(f)), order).alias(f), F.max(order).alias(f"{f}_seq")]
    return patches.groupBy(key).agg(*aggs)


def merge_folds(folds: DataFrame, key: str, fields: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Rows of several :func:`fold_patches` results as one, in whatever order the parts arrived."""
    return folds.groupBy(key).agg(
        F.max("last_seq").alias("last_seq"),
        *[F.max_by(c, "last_seq").alias(c) for c in carry],
        *[agg for f in fields for agg in (F.max_by(f, f"{f}_seq").alias(f), F.max(f"{f}_seq").alias(f"{f}_seq"))],
    )


def apply_fold(
    base: DataFrame, folded: DataFrame, key: str, fields: Sequence[str], keep_from_base: Sequence[str] = ()
) -> DataFrame:
    """``base`` with the fields that ``folded`` patches set; keys only in ``folded`` are inserted."""
    b = base.select(key, *keep_from_base, *fields)
    p = folded.select(
        key,
        *[F.col(c).alias(f"{c}__patch") for c in [*keep_from_base, *fields]],
        *[F.col(f"{f}_seq").isNotNull().alias(f"{f}__set") for f in fields],
    )
    return b.join(p, key, "full_outer").select(
        key,
        *[F.coalesce(F.col(c), F.col(f"{c}__patch")).alias(c) for c in keep_from_base],
        *[F.when(F.col(f"{f}__set"), F.col(f"{f}__patch")).otherwise(F.col(f)).alias(f) for f in fields],
    )


def upsert(
    base: DataFrame,
    patches: DataFrame,
    key: str,
    seq: str,
    fields: Sequence[str],
    set_null_col: str | None = "set_null",
    keep_from_base: Sequence[str] = (),
) -> DataFrame:
    """Merge one batch of partial updates into ``base``; keys only in ``patches`` are inserted.

    Per field the deciding patch (see :func:`fold_patches`) wins; without one the
    base value stays (null for a new key). Lists are replaced whole. Columns in
    ``keep_from_base`` come from the base, or for a new key from its highest-seq
    patch. Applying the same patches again changes nothing. For patches that arrive
    in several batches, keep the fold: :func:`merge_folds`, then :func:`apply_fold`.
    """
    folded = fold_patches(patches, key, seq, fields, set_null_col, keep_from_base)
    return apply_fold(base, folded, key, fields, keep_from_base)


# -- keyed updates and deletes ------------------------------------------------------


def latest_values(changes: DataFrame, key: str, order_col: str, columns: Sequence[str]) -> DataFrame:
    """Per key and column, the non-null value with the highest ``order_col``."""
    return changes.groupBy(key).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c) for c in columns]
    )


def update_by_key(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    order_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Set ``columns`` of existing rows from ``changes``; a null change value leaves
    the column as it is, and changes for absent keys add nothing."""
    latest = latest_values(changes, key, order_col, columns)
    renamed = latest.select(key, *[F.col(c).alias(f"{c}__new") for c in columns])
    joined = table.join(renamed, key, "left")
    return joined.select(
        *[F.coalesce(F.col(f"{c}__new"), F.col(c)).alias(c) if c in columns else F.col(c) for c in table.columns]
    )


def delete_by_value(table: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` does not equal ``value``; the value is bound as a literal."""
    return table.where(~F.coalesce(F.col(column) == F.lit(value), F.lit(False)))


def delete_where(table: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows for which ``predicate`` is false or unknown (SQL null logic)."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return table.where(~F.coalesce(cond, F.lit(False)))


# -- appends with generated keys ----------------------------------------------------


def next_key(table: DataFrame, key: str, start: int = 1) -> int:
    """The first free key: largest key + 1, or ``start`` for an empty table."""
    top = table.agg(F.max(key)).first()[0]
    return start if top is None else int(top) + 1


def assign_keys(rows: DataFrame, key: str, order: Sequence[str], first: int) -> DataFrame:
    """Give ``rows`` dense keys ``first, first + 1, ...`` in ``order`` (a total order)."""
    return dense_index(rows, list(order), key, start=first)


def append_rows(df: DataFrame, target: str, batches: Sequence[Column] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``target``.

    With ``batches`` (conditions that together cover every row exactly once),
    each batch is its own write; a failing write raises, so no batch is ever
    reported as written when it was not.
    """
    parts = [df] if not batches else [df.where(b) for b in batches]
    for part in parts:
        part.write.mode("append").parquet(target)


def create_empty_table(df: DataFrame, target: str) -> None:
    """Create an empty Parquet table with ``df``'s columns and types."""
    df.limit(0).write.mode("errorifexists").parquet(target)
