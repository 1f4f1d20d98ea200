"""Vocabulary cut, term ids and count vectors on hand-made documents."""

import pytest
from pyspark.ml.linalg import Vectors

from strata.operators import vectors as V
from strata.operators import vocabulary as voc

DOCS = [
    (0, ["alpha", "alpha", "beta", "gamma"]),
    (1, ["alpha", "beta", "gamma", "omega"]),
    (2, ["alpha"]),
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, tokens array<string>")


def test_drop_two_most_frequent_breaks_ties_by_term(spark, docs):
    counts = voc.term_counts(docs)
    vocab = voc.index_vocabulary(voc.drop_frequent_terms(counts, 2))
    assert [(r.term_id, r.term, r.n) for r in vocab.orderBy("term_id").collect()] == [(0, "gamma", 2), (1, "omega", 1)]
    top = voc.top_terms(counts, 2)
    assert [(r.rank, r.term) for r in top.orderBy("rank").collect()] == [(0, "alpha"), (1, "beta")]


def test_empty_vocabulary_is_an_error(spark, docs):
    with pytest.raises(voc.EmptyVocabularyError):
        voc.drop_frequent_terms(voc.term_counts(docs), 4)


def test_count_vectors_keep_documents_without_terms(spark, docs):
    vocab = voc.index_vocabulary(voc.drop_frequent_terms(voc.term_counts(docs), 2))
    counts = V.doc_term_counts(docs, vocab)
    arrays = V.sparse_count_arrays(counts, docs.select("doc_id"), 2)
    got = {r.doc_id: (r.size, r.indices, r["values"]) for r in arrays.collect()}
    assert got == {0: (2, [0], [1.0]), 1: (2, [0, 1], [1.0, 1.0]), 2: (2, [], [])}


def test_decode_inverts_encode(spark, docs):
    vocab = voc.index_vocabulary(voc.drop_frequent_terms(voc.term_counts(docs), 2))
    enc = V.encode_terms(docs, vocab)
    dec = {(r.doc_id, r.pos): r.term for r in V.decode_terms(enc, vocab).collect()}
    assert dec == {(0, 3): "gamma", (1, 2): "gamma", (1, 3): "omega"}


def test_fit_vocabulary_counts_occurrences_and_documents(spark):
    df = spark.createDataFrame([(0, ["a", "a", "b"]), (1, ["a", "c"]), (2, [])], "id long, tokens array<string>")
    got = [(r.term_id, r.term, r.n, r.df) for r in voc.fit_vocabulary(df, "id", vocab_size=2).orderBy("term_id").collect()]
    assert got == [(0, "a", 3, 2), (1, "b", 1, 1)]


def test_vocabulary_terms_follow_ids(spark):
    vocab = spark.createDataFrame([(2, "c"), (0, "a"), (1, "b")], "term_id int, term string")
    assert V.vocabulary_terms(vocab) == ["a", "b", "c"]


def test_written_count_arrays_read_back_as_vectors(spark, tmp_path):
    rows = [(0, 4, [1, 3], [2.0, 1.0]), (1, 4, [], [])]
    arrays = spark.createDataFrame(rows, "doc_id long, size int, indices array<int>, values array<double>")
    V.write_vectors(arrays, str(tmp_path / "vectors"))
    got = {r.doc_id: r.features for r in V.read_vectors(spark, str(tmp_path / "vectors")).collect()}
    assert got == {0: Vectors.sparse(4, [1, 3], [2.0, 1.0]), 1: Vectors.sparse(4, [], [])}
