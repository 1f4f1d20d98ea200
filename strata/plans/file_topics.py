"""Topic model of a text-file corpus, end to end.

Files are tokenised (lower-cased, split at ASCII white space, tokens longer
than three UTF-16 units made only of letters), the 300 most frequent terms are
dropped as stop words, the rest are numbered by descending count, documents
become sparse count vectors and an LDA model is fitted by EM. Each stage is a
lazily built, memoised DataFrame so that the topic queries share one fit.

The query functions at the bottom take ``(spark, root)``, where ``root`` is a
folder holding ``text_files.parquet`` (``path``, ``content`` columns).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import kept_file_tokens, keep_letters_only, keep_longer_than, whitespace_tokens
from strata.operators import topics as T
from strata.operators import vectors as V
from strata.operators import vocabulary as voc
from strata.operators.ranking import dense_index
from strata.session import (
    TableMemo,
    new_work_dir,
    read_if_written,
    read_table,
    release_cached,
    shared_dir,
    spread,
)

_log = logging.getLogger(__name__)


class FileCorpusTopics:
    """The file topic job over a ``(path, text)`` corpus.

    ``max_vocab`` keeps only the first terms of the vocabulary (by count) so the
    V x k model stays small; ``None`` keeps every term.
    """

    def __init__(
        self,
        corpus: DataFrame,
        dropped_terms: int = voc.DEFAULT_DROPPED_TERMS,
        max_vocab: int | None = None,
        settings: T.TopicSettings | None = None,
        base: "FileCorpusTopics | None" = None,
    ):
        self.spark: SparkSession = corpus.sparkSession
        shared_dir(self.spark)  # checkpoints of ids and fit inputs live there
        self.corpus = spread(corpus.select("path", "text"))
        self.dropped_terms = dropped_terms
        self.max_vocab = max_vocab
        self.settings = settings or T.TopicSettings(k=10, iterations=10)
        self._saved_folder: str | None = None
        # A job with another vocabulary cap over the same corpus shares the
        # tokens, documents, counts and full vocabulary of ``base``.
        if base is not None:
            for stage in ("kept_tokens", "doc_ids", "documents", "term_counts", "top_terms", "full_vocabulary"):
                setattr(self, stage, getattr(base, stage))

    # -- tokens and documents -------------------------------------------------
    @cached_property
    def kept_tokens(self) -> DataFrame:
        """``(path, tokens)`` for every file, empty ones included."""
        return self.corpus.select("path", kept_file_tokens("text").alias("tokens"))

    @cached_property
    def doc_ids(self) -> DataFrame:
        """``(doc_id, path)``: dense ids by path (code-point order) over non-empty files."""
        paths = self.corpus.where(F.length("text") > 0).select("path")
        return dense_index(paths, ["path"], "doc_id").select("doc_id", "path")

    @cached_property
    def documents(self) -> DataFrame:
        """``(doc_id, path, tokens)`` for every document, persisted."""
        docs = self.kept_tokens.join(self.doc_ids, "path").select("doc_id", "path", "tokens")
        return docs.persist(StorageLevel.MEMORY_AND_DISK)

    # -- vocabulary -----------------------------------------------------------
    @cached_property
    def term_counts(self) -> DataFrame:
        return voc.term_counts(self.kept_tokens).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def top_terms(self) -> DataFrame:
        return voc.top_terms(self.term_counts, self.dropped_terms)

    @cached_property
    def full_vocabulary(self) -> DataFrame:
        """``(term_id, term, n)`` after dropping the most frequent terms (checkpointed ids)."""
        remaining = voc.drop_frequent_terms(self.term_counts, self.dropped_terms)
        return voc.index_vocabulary(remaining)

    @cached_property
    def vocabulary(self) -> DataFrame:
        if self.max_vocab is None:
            return self.full_vocabulary
        return self.full_vocabulary.where(F.col("term_id") < self.max_vocab)

    @cached_property
    def vocab_size(self) -> int:
        return self.vocabulary.count()

    # -- vectors --------------------------------------------------------------
    @cached_property
    def encoded(self) -> DataFrame:
        return V.encode_terms(self.documents, self.vocabulary, excluded=self.top_terms)

    @cached_property
    def doc_term_counts(self) -> DataFrame:
        return V.doc_term_counts(self.documents, self.vocabulary, excluded=self.top_terms)

    @cached_property
    def count_arrays(self) -> DataFrame:
        return V.sparse_count_arrays(self.doc_term_counts, self.doc_ids, self.vocab_size)

    @cached_property
    def vectors(self) -> DataFrame:
        """``(doc_id, features)`` in doc_id order, checkpointed for the iterative fit.

        MLlib numbers the fit's documents by their position in the input, so
        the input is written once: a recomputation after a lost executor reads
        the same rows in the same partitions.
        """
        return ordered_vectors(self.count_arrays).checkpoint(eager=True)

    # -- model ----------------------------------------------------------------
    @cached_property
    def model(self):
        return T.fit_lda(self.vectors, self.settings)

    @cached_property
    def topics_matrix(self) -> DataFrame:
        """``(term_id, topic, weight)``: expected counts, read from the saved model's table."""
        return T.read_topic_counts(self.spark, self.save())

    @cached_property
    def described(self) -> DataFrame:
        return T.describe_topics(self.model).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def topic_terms(self) -> DataFrame:
        return T.topic_terms(self.described, self.vocabulary)

    @cached_property
    def mixtures(self) -> DataFrame:
        return T.topic_mixtures(self.model, self.vectors).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def inferred(self) -> DataFrame:
        return self.mixtures.select("doc_id", F.posexplode("mix").alias("topic", "probability")).select(
            "doc_id", F.col("topic").cast("int").alias("topic"), "probability"
        )

    @cached_property
    def extremes(self) -> DataFrame:
        return T.mixture_extremes(self.mixtures)

    def score_document(self, doc_id: int = 0) -> DataFrame:
        """Most and least likely topic of one document, scoring that document alone."""
        one = self.vectors.where(F.col("doc_id") == F.lit(doc_id))
        return T.mixture_extremes(T.topic_mixtures(self.model, one))

    def summary(self) -> DataFrame:
        """One row of corpus and vocabulary size figures."""
        kept = self.kept_tokens.agg(
            F.count(F.lit(1)).alias("files"), F.coalesce(F.sum(F.size("tokens")), F.lit(0)).alias("kept")
        ).first()
        documents = self.doc_ids.count()
        with_terms = self.doc_term_counts.select("doc_id").distinct().count()
        vocab_tokens = self.vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        row = (
            kept["files"],
            documents,
            kept["kept"],
            self.term_counts.count(),
            self.vocab_size,
            vocab_tokens,
            documents - with_terms,
        )
        return self.spark.createDataFrame(
            [row],
            "files long, documents long, kept_tokens long, distinct_terms long, vocab_size long, "
            "vocab_tokens long, empty_vector_docs long",
        )

    def fit_report(self) -> DataFrame:
        """One row: the fit's settings and size; matrix_total equals the in-vocabulary tokens."""
        s = self.settings
        total = self.topics_matrix.agg(F.sum("weight")).first()[0]
        return self.spark.createDataFrame(
            [(s.k, s.iterations, float(s.alpha), float(s.eta), self.vocab_size, self.doc_ids.count(), float(total))],
            "k int, iterations int, alpha double, eta double, vocab_size int, documents long, matrix_total double",
        )

    def avg_log_likelihood(self) -> DataFrame:
        docs = self.doc_ids.count()
        ll = self.model.trainingLogLikelihood()
        return self.spark.createDataFrame(
            [(self.settings.k, docs, float(ll), float(self.model.logPrior()), float(ll) / docs if docs else None)],
            "k int, documents long, training_log_likelihood double, log_prior double, avg_log_likelihood double",
        )

    # -- persistence ----------------------------------------------------------
    def save(self, folder: str | None = None) -> str:
        """Save model, vocabulary and topic counts into a new folder (once per job)."""
        if self._saved_folder is None:
            folder = folder or new_work_dir(self.spark, "file-topic-model")
            T.save_model(self.model, self.vocabulary, folder)
            self._saved_folder = folder
        return self._saved_folder


def ordered_vectors(count_arrays: DataFrame) -> DataFrame:
    """``(doc_id, features)`` ranged and sorted by doc_id, a fixed layout for fitting."""
    spark = count_arrays.sparkSession
    folder = new_work_dir(spark, "count-vectors")
    V.write_vectors(count_arrays, folder)
    cells = spark.read.parquet(folder).agg(F.sum(F.size("features.indices"))).first()[0] or 0
    vectors = V.read_vectors(spark, folder)
    return vectors.repartitionByRange(T.fit_partitions(cells), "doc_id").sortWithinPartitions("doc_id")


# -- query functions ----------------------------------------------------------

def text_files_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The ``text_files`` table as a ``(path, text)`` corpus."""
    return read_table(spark, root, "text_files").select("path", F.col("content").alias("text"))


def file_job(spark: SparkSession, root: str, max_vocab: int | None = None) -> FileCorpusTopics:
    """The file topic job over ``root``: one fit per session and cap until the files change."""
    return _JOBS.get(spark, root, max_vocab)


def _build_job(spark: SparkSession, root: str, max_vocab: int | None) -> FileCorpusTopics:
    base = None if max_vocab is None else file_job(spark, root)
    return FileCorpusTopics(text_files_corpus(spark, root), max_vocab=max_vocab, base=base)


_JOBS = TableMemo("text_files", _build_job, release_cached)


def tokenize_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Each file's lower-cased tokens, split at ASCII white space."""
    files = spread(read_table(spark, root, "text_files"))
    return files.select("path", whitespace_tokens("content").alias("tokens"))


def filter_token_length(spark: SparkSession, root: str) -> DataFrame:
    """Each file's tokens longer than three UTF-16 code units."""
    return tokenize_whitespace(spark, root).select("path", keep_longer_than("tokens", 3).alias("tokens"))


def filter_token_letters(spark: SparkSession, root: str) -> DataFrame:
    """Each file's long tokens made only of letters: the tokens the topic job counts."""
    return filter_token_length(spark, root).select("path", keep_letters_only("tokens").alias("tokens"))


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each kept term across all files."""
    return file_job(spark, root).term_counts


def top_terms(spark: SparkSession, root: str) -> DataFrame:
    """The 300 most frequent terms with their rank."""
    return file_job(spark, root).top_terms


def drop_frequent_terms(spark: SparkSession, root: str) -> DataFrame:
    """Every term but the 300 most frequent."""
    return file_job(spark, root).full_vocabulary.select("term", "n")


def index_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The vocabulary numbered densely by descending count, then term."""
    return file_job(spark, root).full_vocabulary


def vocabulary_summary(spark: SparkSession, root: str) -> DataFrame:
    """Corpus and vocabulary size figures used to size and check the fit."""
    return file_job(spark, root).summary()


def assign_doc_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense document ids by path over non-empty files."""
    return file_job(spark, root).doc_ids


def encode_terms(spark: SparkSession, root: str) -> DataFrame:
    """Each in-vocabulary token as ``(doc_id, pos, term_id)``."""
    return file_job(spark, root).encoded


def decode_terms(spark: SparkSession, root: str) -> DataFrame:
    """Encoded tokens turned back into terms."""
    job = file_job(spark, root)
    return V.decode_terms(job.encoded, job.vocabulary)


def doc_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each vocabulary term in each document."""
    return file_job(spark, root).doc_term_counts


def count_vectorize(spark: SparkSession, root: str) -> DataFrame:
    """Each document's sparse count vector as ``(doc_id, size, indices, values)``."""
    return file_job(spark, root).count_arrays


def lda_fit(spark: SparkSession, root: str) -> DataFrame:
    """Settings and size of the EM fit (k = 10, 10 iterations)."""
    return file_job(spark, root).fit_report()


def lda_topics_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Expected count of every term in every topic."""
    return file_job(spark, root).topics_matrix


def lda_describe_topics(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 term ids and normalised weights of each topic."""
    return file_job(spark, root).described


def lda_topic_terms(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 words of each topic."""
    return file_job(spark, root).topic_terms.select("topic", "rank", "term", "weight")


def file_corpus_topics(spark: SparkSession, root: str) -> DataFrame:
    """End to end: the 10 topics of the file corpus with their top 10 words.

    As a check on the fit, document 0's most and least likely topics are
    scored and logged.
    """
    job = file_job(spark, root)
    for row in job.score_document(0).collect():
        _log.info(
            "document 0: most likely topic %s (%.4f), least likely topic %s (%.4f)",
            row["max_topic"], row["max_prob"] or 0.0, row["min_topic"], row["min_prob"] or 0.0,
        )
    return job.topic_terms


def capped_vocab_topics(spark: SparkSession, root: str) -> DataFrame:
    """As file_corpus_topics with the vocabulary capped at its 2,000 most frequent terms."""
    return file_job(spark, root, max_vocab=2000).topic_terms


def lda_online_fit(spark: SparkSession, root: str) -> DataFrame:
    """The file corpus's topics fitted from mini-batches, for corpora too large for a document graph."""
    job = file_job(spark, root)
    if job.vocab_size == 0:
        raise ValueError("no terms remain to fit topics on")
    model = T.fit_lda_online(job.vectors)
    first = T.mixture_extremes(T.topic_mixtures(model, job.vectors.where("doc_id = 0")))
    for row in first.collect():
        _log.info("document 0: %s", row)
    return T.topic_terms(T.describe_topics(model), job.vocabulary).select(
        "topic", "rank", "term_id", "term", "weight"
    )


def compare_topic_counts(documents: DataFrame, counts: Sequence[int], heldout_one_in: int = 10, dropped_terms: int = voc.DEFAULT_DROPPED_TERMS) -> DataFrame:
    """One row per number of topics in ``counts``: how well its model predicts documents held out from it.

    ``documents`` has ``(doc_id, tokens)``. Those whose id is divisible by
    ``heldout_one_in`` are held out; vocabulary and topics come from the others alone.
    The number with the smallest perplexity is ``chosen``, of equals the smaller one.
    """
    spark = documents.sparkSession
    is_heldout = F.col("doc_id") % heldout_one_in == 0
    train, heldout = documents.where(~is_heldout), documents.where(is_heldout)
    term_counts = voc.term_counts(train).persist(StorageLevel.MEMORY_AND_DISK)
    vocabulary = voc.index_vocabulary(voc.drop_frequent_terms(term_counts, dropped_terms))
    term_counts.unpersist()
    size = vocabulary.count()

    def vectors(docs: DataFrame) -> DataFrame:
        arrays = V.sparse_count_arrays(V.doc_term_counts(docs, vocabulary), docs, size)
        return ordered_vectors(arrays).checkpoint(eager=True)

    train_vectors, heldout_vectors = vectors(train), vectors(heldout)
    tokens = V.doc_term_counts(heldout, vocabulary).agg(F.sum("n")).first()[0] or 0
    same = (size, train_vectors.count(), heldout_vectors.count(), tokens)
    rows = []
    for k in sorted(counts):
        model = T.fit_lda(train_vectors, T.TopicSettings(k=k))
        rows.append((k, *same, T.heldout_perplexity(model, heldout_vectors) if tokens else None))
    best = min(rows, key=lambda r: (math.inf if r[-1] is None else r[-1], r[0]))
    return spark.createDataFrame(
        [(*r, r is best) for r in rows],
        "k int, vocab_size int, train_documents long, heldout_documents long, heldout_tokens long, log_perplexity double, chosen boolean",
    )


def topic_count_selection(spark: SparkSession, root: str) -> DataFrame:
    """How well models of 4, 10 and 20 topics predict a tenth of the files that they have not seen."""
    return compare_topic_counts(file_job(spark, root).documents, [4, 10, 20])


def topic_coherence(spark: SparkSession, root: str) -> DataFrame:
    """How well the top 10 words of each topic go together in the files."""
    job = file_job(spark, root)
    return T.topic_coherence(job.topic_terms, job.documents)


def match_refitted_topics(new: FileCorpusTopics, old: FileCorpusTopics) -> DataFrame:
    """For each topic of ``new``, the one topic of ``old`` that it continues, and both topics' top words."""
    def weights(job: FileCorpusTopics) -> DataFrame:
        return job.topics_matrix.join(job.vocabulary, "term_id").select("term", "topic", "weight")

    def top_words(job: FileCorpusTopics) -> dict[int, list[str]]:
        words: dict[int, list[str]] = {t: [] for t in range(job.settings.k)}
        for row in job.topic_terms.orderBy("topic", "rank").collect():  # ten words a topic
            words[row["topic"]].append(row["term"])
        return words

    k = new.settings.k
    similarity = [[0.0] * k for _ in range(k)]
    for row in T.topic_similarity(weights(new), weights(old)).collect():  # k x k
        similarity[row["new_topic"]][row["old_topic"]] = row["similarity"]
    new_words, old_words = top_words(new), top_words(old)
    return new.spark.createDataFrame(
        [(n, o, similarity[n][o], new_words[n], old_words[o]) for n, o in enumerate(T.pair_topics(similarity))],
        "new_topic int, old_topic int, similarity double, new_terms array<string>, old_terms array<string>",
    )


def topic_refit_match(spark: SparkSession, root: str, refit_date: str = "2026-07-01") -> DataFrame:
    """Which topic of the files before ``refit_date`` each topic of all files continues."""
    earlier = read_table(spark, root, "text_files").where(F.col("modified_at") < F.lit(refit_date).cast("timestamp_ntz"))
    old = FileCorpusTopics(earlier.select("path", F.col("content").alias("text")))
    matched = match_refitted_topics(file_job(spark, root), old)
    release_cached(old)
    return matched


def topic_shares_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Topic trends: each topic's mean share of the files modified in a month."""
    job = file_job(spark, root)
    months = read_table(spark, root, "text_files").select("path", F.trunc("modified_at", "month").alias("month"))
    with_terms = job.mixtures.where(F.exists("mix", lambda share: share > 0))
    dated = with_terms.join(job.doc_ids, "doc_id").join(months.dropDuplicates(["path"]), "path")
    shares = dated.select("month", F.posexplode("mix").alias("topic", "share"))
    return shares.groupBy("month", "topic").agg(F.count(F.lit(1)).alias("documents"), F.avg("share").alias("share"))


def lda_infer(spark: SparkSession, root: str) -> DataFrame:
    """Topic mixture of every document."""
    return file_job(spark, root).inferred


def lda_doc_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Most and least likely topic of every document."""
    return file_job(spark, root).extremes


def dominant_topic_facets(spark: SparkSession, root: str) -> DataFrame:
    """Documents per most likely topic."""
    job = file_job(spark, root)
    return T.dominant_topic_counts(job.extremes, job.settings.k)


def lda_avg_log_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Training log-likelihood of the fit divided by the number of documents."""
    return file_job(spark, root).avg_log_likelihood()


def lda_save_load(spark: SparkSession, root: str) -> DataFrame:
    """Save the fitted model and vocabulary, load both back, report the loaded top words."""
    folder = file_job(spark, root).save()
    model, vocabulary = T.load_model(spark, folder)
    return T.topic_terms(T.describe_topics(model), vocabulary)


def lda_read_topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """The topic-count table saved beside the model, read as an ordinary table."""
    folder = file_job(spark, root).save()
    return T.read_topic_counts(spark, folder)


def lda_score_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with the saved model and its saved vocabulary."""
    job = file_job(spark, root)
    folder = job.save()
    model, vocabulary = T.load_model(spark, folder)
    counts = V.doc_term_counts(job.documents, vocabulary)
    return T.infer_topics(model, ordered_vectors(V.sparse_count_arrays(counts, job.doc_ids, vocabulary.count())))


def export_topic_terms(topic_words: DataFrame, target: str) -> DataFrame:
    """Append ``(id, topic_number, term, weight)`` records to the table at ``target``.

    topic_number counts from 1. Ids are dense in order of topic_number, then
    rank, and continue after the largest id already in ``target`` (from 0 for a
    new table), so earlier records are never overwritten. Returns this run's
    records.
    """
    spark = topic_words.sparkSession
    earlier = read_if_written(spark, target)
    top = None if earlier is None else earlier.agg(F.max("id")).first()[0]
    first = 0 if top is None else int(top) + 1
    records = topic_words.select(
        (F.col("topic") + 1).cast("int").alias("topic_number"), "rank", "term", "weight"
    )
    keyed = dense_index(records, ["topic_number", "rank"], "id", start=first)
    out = keyed.select(F.col("id").cast("long").alias("id"), "topic_number", "term", "weight")
    out.write.mode("append").parquet(target)
    return spark.read.parquet(target).where(F.col("id") >= F.lit(first))


def topic_terms_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the file model's topic words as keyed records into a new topic-term table."""
    target = new_work_dir(spark, "topic-terms")
    return export_topic_terms(file_job(spark, root).topic_terms, target)


# -- reference SQL (DuckDB) -------------------------------------------------------
# Each statement reads text_files as a view and returns the rows of the query of
# the same purpose; tests compare the two.

KEPT_TOKENS_SQL = r"""
WITH split AS (
  SELECT path, length(content) > 0 AS is_doc,
         string_split_regex(lower(content), '[ \t\n\v\f\r]+') AS words
  FROM text_files
)
SELECT path, is_doc,
       list_filter(words, lambda w: length(w) > 3 AND regexp_full_match(w, '\p{L}+')
                              AND NOT regexp_matches(w, '[\x{10000}-\x{10FFFF}]')) AS tokens
FROM split
"""

LONG_TOKENS_SQL = r"""
SELECT path,
       list_filter(string_split_regex(lower(content), '[ \t\n\v\f\r]+'),
                   lambda w: length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 3) AS tokens
FROM text_files
"""

LETTER_TOKENS_SQL = f"SELECT path, tokens FROM ({KEPT_TOKENS_SQL})"

TERM_COUNTS_SQL = f"""
WITH kept AS ({KEPT_TOKENS_SQL}), terms AS (SELECT unnest(tokens) AS term FROM kept)
SELECT term, count(*)::BIGINT AS n FROM terms GROUP BY term
"""

TOP_300_TERMS_SQL = f"""
WITH counts AS ({TERM_COUNTS_SQL})
SELECT (row_number() OVER (ORDER BY n DESC, term) - 1)::INTEGER AS rank, term, n
FROM counts ORDER BY n DESC, term LIMIT 300
"""

VOCABULARY_SQL = f"""
WITH counts AS ({TERM_COUNTS_SQL}),
ranked AS (SELECT term, n, row_number() OVER (ORDER BY n DESC, term) - 1 AS r FROM counts)
SELECT (r - 300)::INTEGER AS term_id, term, n FROM ranked WHERE r >= 300
"""

REMAINING_TERMS_SQL = f"SELECT term, n FROM ({VOCABULARY_SQL})"

DOC_IDS_SQL = """
SELECT (row_number() OVER (ORDER BY path) - 1)::BIGINT AS doc_id, path
FROM text_files WHERE length(content) > 0
"""

ENCODED_TOKENS_SQL = f"""
WITH kept AS ({KEPT_TOKENS_SQL}), ids AS ({DOC_IDS_SQL}), vocab AS ({VOCABULARY_SQL}),
pos AS (
  SELECT ids.doc_id, unnest(range(len(kept.tokens))) AS pos, unnest(kept.tokens) AS term
  FROM kept JOIN ids USING (path)
)
SELECT pos.doc_id, pos.pos::INTEGER AS pos, vocab.term_id FROM pos JOIN vocab USING (term)
"""

DECODED_TOKENS_SQL = f"""
WITH enc AS ({ENCODED_TOKENS_SQL}), vocab AS ({VOCABULARY_SQL})
SELECT enc.doc_id, enc.pos, vocab.term FROM enc JOIN vocab USING (term_id)
"""

DOC_TERM_COUNTS_SQL = f"""
WITH enc AS ({ENCODED_TOKENS_SQL})
SELECT doc_id, term_id, count(*)::BIGINT AS n FROM enc GROUP BY doc_id, term_id
"""

COUNT_VECTORS_SQL = f"""
WITH dtc AS ({DOC_TERM_COUNTS_SQL}), ids AS ({DOC_IDS_SQL}),
v AS (SELECT count(*)::INTEGER AS size FROM ({VOCABULARY_SQL})),
per_doc AS (
  SELECT doc_id, list(term_id ORDER BY term_id) AS indices,
         list(n::DOUBLE ORDER BY term_id) AS "values"
  FROM dtc GROUP BY doc_id
)
SELECT ids.doc_id, v.size,
       coalesce(per_doc.indices, []::INTEGER[]) AS indices,
       coalesce(per_doc."values", []::DOUBLE[]) AS "values"
FROM ids CROSS JOIN v LEFT JOIN per_doc USING (doc_id)
"""

VOCABULARY_SUMMARY_SQL = f"""
WITH kept AS ({KEPT_TOKENS_SQL}), counts AS ({TERM_COUNTS_SQL}), vocab AS ({VOCABULARY_SQL}),
dtc AS ({DOC_TERM_COUNTS_SQL})
SELECT
  (SELECT count(*) FROM text_files)::BIGINT AS files,
  (SELECT count(*) FROM kept WHERE is_doc)::BIGINT AS documents,
  (SELECT coalesce(sum(len(tokens)), 0) FROM kept)::BIGINT AS kept_tokens,
  (SELECT count(*) FROM counts)::BIGINT AS distinct_terms,
  (SELECT count(*) FROM vocab)::BIGINT AS vocab_size,
  (SELECT coalesce(sum(n), 0) FROM vocab)::BIGINT AS vocab_tokens,
  ((SELECT count(*) FROM kept WHERE is_doc) - (SELECT count(DISTINCT doc_id) FROM dtc))::BIGINT AS empty_vector_docs
"""
