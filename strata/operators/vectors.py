"""Documents as term ids and count vectors.

The vocabulary is joined, never collected, so it may outgrow the driver. Tokens are
grouped by document and term before the join, so the join sees one row per (document,
term) instead of one per token, and a frequent term weighs no more than its documents.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strata.operators.vocabulary import explode_terms


def _without(rows: DataFrame, excluded: DataFrame | None) -> DataFrame:
    """Drop rows whose term is in ``excluded`` (a small, bounded term list).

    The most frequent terms are the hottest join keys; removing them with a
    broadcast anti-join first keeps them out of any shuffle join that follows.
    """
    if excluded is None:
        return rows
    return rows.join(F.broadcast(excluded.select("term")), "term", "left_anti")


def encode_terms(
    docs: DataFrame,
    vocabulary: DataFrame,
    doc_col: str = "doc_id",
    tokens_col: str = "tokens",
    excluded: DataFrame | None = None,
) -> DataFrame:
    """``(doc_id, pos, term_id)`` for each in-vocabulary token; others keep their positions."""
    positions = (
        _without(explode_terms(docs, tokens_col, doc_col, with_pos=True), excluded)
        .groupBy(doc_col, "term")
        .agg(F.collect_list(F.col("pos").cast("int")).alias("at"))
    )
    return positions.join(vocabulary.select("term", "term_id"), "term").select(
        doc_col, F.explode("at").alias("pos"), "term_id"
    )


def decode_terms(encoded: DataFrame, vocabulary: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """``(doc_id, pos, term)``: the tokens of :func:`encode_terms` as terms again."""
    positions = encoded.groupBy(doc_col, "term_id").agg(F.collect_list("pos").alias("at"))
    return positions.join(vocabulary.select("term_id", "term"), "term_id").select(
        doc_col, F.explode("at").alias("pos"), "term"
    )


def doc_term_counts(
    docs: DataFrame,
    vocabulary: DataFrame,
    doc_col: str = "doc_id",
    tokens_col: str = "tokens",
    excluded: DataFrame | None = None,
) -> DataFrame:
    """``(doc_id, term_id, n)``: occurrences of each vocabulary term in each document."""
    per_doc = (
        _without(explode_terms(docs, tokens_col, doc_col), excluded)
        .groupBy(doc_col, "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_doc.join(vocabulary.select("term", "term_id"), "term").select(doc_col, "term_id", "n")


def sparse_count_arrays(
    counts: DataFrame,
    doc_ids: DataFrame,
    vocab_size: int,
    doc_col: str = "doc_id",
) -> DataFrame:
    """``(doc_id, size, indices, values)``: one sparse vector per document, as arrays.

    ``counts`` holds ``(doc_id, term_id, n)``; documents of ``doc_ids`` without
    any count get empty arrays. A document's arrays are as long as its number of
    distinct terms, so no group grows beyond one document.
    """
    per_doc = counts.groupBy(doc_col).agg(
        F.sort_array(F.collect_list(F.struct(F.col("term_id"), F.col("n").cast("double").alias("v")))).alias("cells")
    )
    joined = doc_ids.select(doc_col).join(per_doc, doc_col, "left")
    cells = F.coalesce(F.col("cells"), F.array().cast("array<struct<term_id:int,v:double>>"))
    return joined.select(
        doc_col,
        F.lit(vocab_size).cast("int").alias("size"),
        F.transform(cells, lambda c: c["term_id"]).alias("indices"),
        F.transform(cells, lambda c: c["v"]).alias("values"),
    )


def write_vectors(arrays: DataFrame, folder: str, doc_col: str = "doc_id") -> None:
    """Write the rows of :func:`sparse_count_arrays` the way MLlib stores sparse vectors."""
    sparse = F.struct(F.lit(0).cast("tinyint").alias("type"), "size", "indices", "values")
    arrays.select(doc_col, sparse.alias("features")).write.parquet(folder)


def read_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, features)`` with ``features`` as MLlib vectors, from :func:`write_vectors`."""
    doc, _ = spark.read.parquet(folder).schema
    return spark.read.schema(StructType([doc, StructField("features", VectorUDT())])).parquet(folder)


def vectorizer(terms: list[str], input_col: str = "tokens", output_col: str = "features") -> CountVectorizerModel:
    """A CountVectorizerModel whose vector index i is ``terms[i]``.

    The model keeps its vocabulary on the driver and broadcasts it: use it for
    vocabularies capped at a few terms, and :func:`write_vectors` for whole ones.
    """
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col)


def vocabulary_terms(vocabulary: DataFrame) -> list[str]:
    """A capped ``(term_id, term)`` vocabulary as a list in id order, for :func:`vectorizer`."""
    return [r["term"] for r in vocabulary.orderBy("term_id").select("term").collect()]


def vector_cells(vectors: DataFrame, doc_col: str, vector_col: str = "features") -> DataFrame:
    """``(doc_id, term_id, value)`` for every cell of each vector, zeros included."""
    return vectors.select(doc_col, F.posexplode(vector_to_array(vector_col)).alias("term_id", "value")).select(
        doc_col, F.col("term_id").cast("int").alias("term_id"), "value"
    )
