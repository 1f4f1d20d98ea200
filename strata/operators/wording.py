"""What sets documents apart and which words belong together, from their tokens.

All of it works on counts of (document, term) and (word, next word), grouped before
any join. The commonest terms are join keys with a row for nearly every document;
Spark's adaptive skew handling splits them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.vocabulary import explode_terms
from strata.session import shared_dir


def weighted_terms(documents: DataFrame) -> DataFrame:
    """``(doc_id, term, n, documents, weight)`` for the terms of ``(doc_id, tokens)`` documents.

    The weight is n * ln((D + 1) / (documents + 1)): n occurrences in the document,
    ``documents`` of all D documents holding the term.
    """
    counts = explode_terms(documents, "tokens", "doc_id").groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n"))
    holding = counts.groupBy("term").agg(F.count(F.lit(1)).alias("documents"))
    everything = documents.agg(F.count(F.lit(1))).scalar()
    weight = F.col("n") * F.log((everything + 1) / (F.col("documents") + 1))
    return counts.join(holding, "term").select("doc_id", "term", "n", "documents", weight.alias("weight"))


def keywords(documents: DataFrame, size: int = 10) -> DataFrame:
    """``(doc_id, rank, term, n, documents, score)``: each document's ``size`` weightiest terms."""
    scored = weighted_terms(documents).withColumn("score", F.round("weight", 6))
    best = Window.partitionBy("doc_id").orderBy(F.desc("score"), F.asc("term"))
    ranked = scored.withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") <= size)
    return ranked.select("doc_id", (F.col("_rn") - 1).cast("int").alias("rank"), "term", "n", "documents", "score")


def phrases(tokens: DataFrame, min_count: int = 5, min_score: float = 10.83) -> DataFrame:
    """``(first, second, n, expected, score)``: neighbours together more often than chance.

    ``tokens`` holds an array ``tokens`` a row, in which a null separates its neighbours.
    The score is the log-likelihood ratio of the pair's 2 x 2 table; 10.83 leaves a
    chance below 0.1 %.
    """
    following = F.slice("tokens", 2, F.greatest(F.size("tokens"), F.lit(0)))
    neighbours = F.arrays_zip(F.col("tokens").alias("first"), following.alias("second"))
    pairs = tokens.select(F.explode_outer(neighbours).alias("pair")).select("pair.first", "pair.second")
    shared_dir(tokens.sparkSession)  # makes sure the checkpoint has a home
    # Written once, so that the sums by word and in all don't split the texts again.
    counts = pairs.dropna().groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    starts = counts.groupBy("first").agg(F.sum("n").alias("starts"))
    ends = counts.groupBy("second").agg(F.sum("n").alias("ends"))
    total = F.lit(counts.agg(F.sum("n")).first()[0])
    found = counts.where(F.col("n") >= min_count).join(starts, "first").join(ends, "second").withColumn("total", total)
    n, starts_n, ends_n, total_n = (F.col(c).cast("double") for c in ("n", "starts", "ends", "total"))
    score = 2 * (
        _surprise(n, starts_n, ends_n, total_n)
        + _surprise(starts_n - n, starts_n, total_n - ends_n, total_n)
        + _surprise(ends_n - n, total_n - starts_n, ends_n, total_n)
        + _surprise(total_n - starts_n - ends_n + n, total_n - starts_n, total_n - ends_n, total_n)
    )
    scored = found.select("first", "second", "n", (starts_n * ends_n / total_n).alias("expected"), score.alias("score"))
    return scored.where((F.col("n") > F.col("expected")) & (F.col("score") > min_score))


def _surprise(observed: Column, row: Column, column: Column, total: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(0.0)
