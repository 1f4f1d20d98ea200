"""Term counting and vocabulary construction.

Counts are distributed hash aggregates with map-side combining, so a very
common term never lands whole on one reducer. Only bounded results (the k most
frequent terms) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ranking import dense_index

# Number of most frequent terms the file topic job treats as stop words.
DEFAULT_DROPPED_TERMS = 300


class EmptyVocabularyError(ValueError):
    """Raised when dropping frequent terms leaves no vocabulary."""


def explode_terms(tokens: DataFrame, tokens_col: str, *keep: str, with_pos: bool = False) -> DataFrame:
    """One row per token, as ``term`` (and ``pos`` with ``with_pos``).

    ``explode`` lets Catalyst infer a non-empty-array filter and push it below
    an earlier repartition, which evaluates the tokeniser twice, once before the
    rows are spread. The outer form infers nothing; its null rows for empty
    arrays are dropped after.
    """
    if with_pos:
        rows = tokens.select(*keep, F.posexplode_outer(tokens_col).alias("pos", "term"))
    else:
        rows = tokens.select(*keep, F.explode_outer(tokens_col).alias("term"))
    return rows.where(F.col("term").isNotNull())


def term_counts(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``(term, n)``: occurrences of each term over all rows (not document frequency)."""
    return (
        explode_terms(tokens, tokens_col)
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _frequency_order():
    return [F.desc("n"), F.asc("term")]


def top_terms(counts: DataFrame, k: int = DEFAULT_DROPPED_TERMS) -> DataFrame:
    """``(rank, term, n)``: the k most frequent terms, ties by term (code-point order)."""
    top = counts.orderBy(*_frequency_order()).limit(k)
    # The window sees at most k rows.
    return top.select(
        (F.row_number().over(Window.orderBy(*_frequency_order())) - 1).cast("int").alias("rank"),
        "term",
        "n",
    )


def drop_frequent_terms(counts: DataFrame, k: int = DEFAULT_DROPPED_TERMS) -> DataFrame:
    """``(term, n)``: every term but the k most frequent.

    Raises :class:`EmptyVocabularyError` when k or fewer terms exist. The check
    is an action over ``counts``; persist ``counts`` when it is reused.
    """
    if counts.limit(k + 1).count() <= k:
        raise EmptyVocabularyError(
            f"the corpus has {k} or fewer distinct terms; dropping the {k} most "
            "frequent leaves an empty vocabulary"
        )
    frequent = counts.orderBy(*_frequency_order()).limit(k).select("term")
    return counts.join(F.broadcast(frequent), "term", "left_anti")


def index_vocabulary(terms: DataFrame) -> DataFrame:
    """``(term_id, term, n)``: dense 0-based ids by n descending, then term."""
    indexed = dense_index(terms.select("term", "n"), _frequency_order(), "term_id")
    return indexed.select(F.col("term_id").cast("int").alias("term_id"), "term", "n")


def fit_vocabulary(
    tokens: DataFrame,
    doc_col: str,
    tokens_col: str = "tokens",
    vocab_size: int = 20,
    min_df: float = 0.0,
) -> DataFrame:
    """``(term_id, term, n, df)``: the ``vocab_size`` most frequent terms with df >= min_df.

    ``n`` counts occurrences and ``df`` the rows holding the term; a ``min_df``
    below 1 is a fraction of the rows, as in Spark's CountVectorizer. Rows are
    pre-aggregated per (row, term) so the term-level shuffle carries one row per
    row and term, not one per token.
    """
    per_doc = (
        explode_terms(tokens, tokens_col, doc_col)
        .groupBy(doc_col, "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stats = per_doc.groupBy("term").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("df"))
    if min_df >= 1:
        stats = stats.where(F.col("df") >= F.lit(min_df))
    elif min_df > 0:
        docs = tokens.count()
        stats = stats.where(F.col("df") >= F.lit(min_df * docs))
    top = stats.orderBy(*_frequency_order()).limit(vocab_size)
    return top.select(
        (F.row_number().over(Window.orderBy(*_frequency_order())) - 1).cast("int").alias("term_id"),
        "term",
        "n",
        "df",
    )
