"""Topic model bookkeeping invariants and recovery of planted topics."""

import math

import pytest
from pyspark.sql import functions as F

from strata.operators import topics as T
from strata.operators import vectors as V
from strata.plans import file_topics as FT
from strata.session import shared_dir


def test_k_below_two_is_rejected():
    with pytest.raises(ValueError):
        T.TopicSettings(k=1)


def test_a_short_fit_is_checkpointed_on_its_way(spark):
    shared_dir(spark)
    docs = spark.createDataFrame([(i, ["apple", "engine"]) for i in range(4)], "doc_id long, tokens array<string>")
    vecs = V.vectorizer(["apple", "engine"]).transform(docs)
    assert T.fit_lda(vecs, T.TopicSettings(k=2, iterations=4)).getCheckpointFiles()


@pytest.mark.parametrize("seed", [1, 7, 42])
def test_planted_topics_are_recovered(spark, seed):
    fruit = ["apple", "banana", "cherry", "grape"]
    engine = ["engine", "piston", "clutch", "brake"]
    rows = [(i, (fruit if i < 20 else engine) * 25) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, tokens array<string>")
    vocab = fruit + engine
    vecs = V.vectorizer(vocab).transform(docs).select("doc_id", "features")
    model = T.fit_lda(vecs, T.TopicSettings(k=2, iterations=30, seed=seed))
    described = T.describe_topics(model, 4).collect()
    for topic in (0, 1):
        rows = [r for r in described if r.topic == topic]
        words = {vocab[r.term_id] for r in rows}
        assert words in (set(fruit), set(engine))
        assert sum(r.weight for r in rows) > 0.99


@pytest.fixture(scope="module")
def job(spark, sf0001):
    return FT.file_job(spark, sf0001)


def test_matrix_rows_sum_to_term_counts(job):
    sums = job.topics_matrix.groupBy("term_id").agg(F.sum("weight").alias("s"))
    joined = sums.join(job.vocabulary, "term_id")
    bad = joined.where(F.abs(F.col("s") - F.col("n")) > 1e-9 * F.col("n")).count()
    assert bad == 0 and joined.count() == job.vocab_size


def test_fit_report_totals(job, spark, sf0001):
    report = job.fit_report().first()
    summary = job.summary().first()
    assert (report.k, report.iterations, report.alpha, report.eta) == (10, 10, 6.0, 1.1)
    assert report.vocab_size == summary.vocab_size == summary.distinct_terms - 300
    assert abs(report.matrix_total - summary.vocab_tokens) < 1e-6 * summary.vocab_tokens


def test_described_weights(job):
    rows = job.described.collect()
    assert len(rows) == 10 * min(10, job.vocab_size)
    for topic in range(10):
        w = [r.weight for r in sorted((r for r in rows if r.topic == topic), key=lambda r: r.rank)]
        assert all(0 < x <= 1 for x in w) and w == sorted(w, reverse=True)


def test_mixtures_sum_to_one_or_zero(job):
    sums = job.inferred.groupBy("doc_id").agg(F.sum("probability").alias("s")).collect()
    assert len(sums) == job.doc_ids.count()
    assert all(abs(r.s - 1) < 1e-9 or r.s == 0 for r in sums)
    extremes = job.extremes.collect()
    assert all(r.max_prob is None or r.max_prob >= 0.1 >= r.min_prob for r in extremes)


def test_one_document_scores_as_in_the_whole_corpus(job):
    for doc_id in (0, 3):
        alone = job.score_document(doc_id).collect()
        among_all = job.extremes.where(F.col("doc_id") == doc_id).collect()
        assert len(alone) == 1 and alone == among_all


def test_saved_model_scores_like_the_fitted_one(job, spark, sf0001):
    saved = FT.lda_score_saved_model(spark, sf0001).withColumnRenamed("probability", "p2")
    joined = saved.join(job.inferred, ["doc_id", "topic"])
    assert joined.count() == job.inferred.count()
    assert joined.where(F.abs(F.col("p2") - F.col("probability")) > 1e-9).count() == 0
    loaded = FT.lda_save_load(spark, sf0001).select("topic", "rank", "term_id", F.col("weight").alias("w2"))
    same = loaded.join(job.topic_terms, ["topic", "rank", "term_id"])
    assert same.where(F.abs(F.col("w2") - F.col("weight")) > 1e-12).count() == 0 and same.count() == loaded.count()


def test_topic_export_ids_continue(job, spark, tmp_path):
    target = str(tmp_path / "topic_terms")
    first = FT.export_topic_terms(job.topic_terms, target).collect()
    second = FT.export_topic_terms(job.topic_terms, target).collect()
    assert sorted(r.id for r in first) == list(range(100))
    assert sorted(r.id for r in second) == list(range(100, 200))
    assert all(r.topic_number == r.id // 10 + 1 for r in first)


def test_topic_count_table_equals_the_model(job):
    matrix = job.model.topicsMatrix().toArray()
    rows = job.topics_matrix.collect()
    assert len(rows) == matrix.size
    assert all(r.weight == pytest.approx(matrix[r.term_id, r.topic], rel=1e-12) for r in rows)
    totals = matrix.sum(axis=0)
    for r in job.described.collect():
        assert r.weight == pytest.approx(matrix[r.term_id, r.topic] / totals[r.topic], rel=1e-9)
        assert (matrix[:, r.topic] > matrix[r.term_id, r.topic] * (1 + 1e-9)).sum() <= r["rank"]


def topic_documents(spark, heldout_word):
    """Made up: two kinds of documents; every tenth, which is held out, also has a word of its own."""
    kinds = [["apple", "pear", "plum", "fig"], ["bolt", "nut", "gear", "cog"]]
    rows = [(i, kinds[i % 3 % 2] * 5 + ([heldout_word] * 50 if i % 10 == 0 else [])) for i in range(60)]
    return spark.createDataFrame([*rows, (60, []), (61, [])], "doc_id long, tokens array<string>")


def test_held_out_documents_leave_vocabulary_and_topics_alone(spark):
    found = [FT.compare_topic_counts(topic_documents(spark, w), [3, 2], dropped_terms=0).collect() for w in ("zinc", "other")]
    assert [r.k for r in found[0]] == [2, 3] and sum(r.chosen for r in found[0]) == 1
    best = min(found[0], key=lambda r: r.log_perplexity)
    for a, b in zip(*found):
        assert (a.vocab_size, a.train_documents, a.heldout_documents, a.heldout_tokens) == (8, 55, 7, 120)
        assert math.isfinite(a.log_perplexity) and a.log_perplexity == pytest.approx(b.log_perplexity, rel=1e-9)
        assert a.chosen == (a.k == best.k)


def test_no_held_out_tokens_choose_the_smallest_count(spark):
    docs = topic_documents(spark, "zinc").where("doc_id % 10 > 0")
    rows = FT.compare_topic_counts(docs, [2, 3], dropped_terms=0).collect()
    assert [(r.heldout_tokens, r.log_perplexity, r.chosen) for r in rows] == [(0, None, True), (0, None, False)]
    with pytest.raises(ValueError):
        FT.compare_topic_counts(docs, [2], dropped_terms=8)


def test_held_out_bound_is_that_of_mllib(job):
    some = job.vectors.where("doc_id % 3 = 0")
    assert math.isclose(T.heldout_perplexity(job.model, some), job.model.toLocal().logPerplexity(some), rel_tol=1e-5)
    assert T.heldout_perplexity(job.model, some.limit(0)) is None


def test_log_gamma_and_slope():
    x = [1e-3, 0.1, 1.0, 1.1, 2.5, 40.0, 1e5]
    value, slope = T.log_gamma_and_slope(x)
    assert value == pytest.approx([math.lgamma(v) for v in x], rel=1e-11, abs=1e-11)
    step = [v * 1e-5 for v in x]
    assert slope == pytest.approx([(math.lgamma(v + h) - math.lgamma(v - h)) / (2 * h) for v, h in zip(x, step)], rel=1e-4, abs=1e-5)


def test_large_fits_have_few_large_partitions():
    assert [T.fit_partitions(n) for n in (0, 100_000, 250_000)] == [2, 2, 5]
    assert T.fit_partitions(3_000_000) == T.fit_partitions(30_000_000) == T.FIT_TASKS
    assert T.fit_partitions(200_000_000) == 50


def test_likelihood_is_that_of_the_model(job):
    row = job.avg_log_likelihood().first()
    assert row.documents == job.doc_ids.count() and row.log_prior == job.model.logPrior()
    assert row.avg_log_likelihood == pytest.approx(job.model.trainingLogLikelihood() / row.documents) and row.avg_log_likelihood < 0


def test_documents_per_dominant_topic(job, spark, sf0001):
    counts = {r.topic: r.documents for r in FT.dominant_topic_facets(spark, sf0001).collect()}
    mixes = {}
    for r in job.inferred.collect():
        mixes.setdefault(r.doc_id, {})[r.topic] = r.probability
    best = [min(m, key=lambda t: (-m[t], t)) for m in mixes.values() if any(m.values())]
    assert counts == {t: best.count(t) for t in range(10)}


def test_coherence_follows_shared_documents(spark):
    docs = spark.createDataFrame([(0, ["a", "b", "a"]), (1, ["a"]), (2, ["b", "c"])], "doc_id long, tokens array<string>")
    words = spark.createDataFrame([(0, 0, "a"), (0, 1, "b"), (0, 2, "c"), (1, 0, "c")], "topic int, rank int, term string")
    got = {r.topic: (r.terms, r.coherence) for r in T.topic_coherence(words, docs).collect()}
    # pairs: a-b share 1 of a's 2 documents, a-c none, b-c 1 of b's 2
    assert got[0][0] == ["a", "b", "c"] and got[0][1] == pytest.approx(math.log(2 / 2) + math.log(1 / 2) + math.log(2 / 2))
    assert got[1] == (["c"], 0.0)


def test_shares_by_month_add_up(spark, sf0001):
    shares = FT.topic_shares_by_month(spark, sf0001).collect()
    summary = FT.vocabulary_summary(spark, sf0001).first()
    months = {r.month for r in shares}
    for month in months:
        assert sum(r.share for r in shares if r.month == month) == pytest.approx(1.0, abs=1e-9)
    assert sum(r.documents for r in shares if r.topic == 0) == summary.documents - summary.empty_vector_docs


def test_online_topics_are_ranked_words(spark, sf0001):
    rows = FT.lda_online_fit(spark, sf0001).collect()
    assert len(rows) == 100 and len({(r.topic, r.term) for r in rows}) == 100
    assert all(0 < r.weight <= 1 for r in rows)


FRUIT, ENGINE = ["apple", "banana", "cherry", "grape"], ["engine", "piston", "clutch", "brake"]


def planted_job(spark, n_files, extra=()):
    """Files about fruit and files about engines, in turn."""
    rows = [(f"/{i:03}.txt", " ".join((FRUIT if i % 2 else ENGINE) * 20 + list(extra))) for i in range(n_files)]
    corpus = spark.createDataFrame(rows, "path string, text string")
    return FT.FileCorpusTopics(corpus, dropped_terms=0, settings=T.TopicSettings(k=2, iterations=20))


def test_refitted_topics_keep_their_words(spark):
    new, old = planted_job(spark, 40, ["novel"]), planted_job(spark, 24)
    matched = FT.match_refitted_topics(new, old).collect()
    assert [r["new_topic"] for r in matched] == [0, 1] and {r["old_topic"] for r in matched} == {0, 1}
    for row in matched:
        assert set(row["new_terms"][:4]) == set(row["old_terms"][:4])
        assert 0.9 < row["similarity"] <= 1


def test_pairing_has_the_largest_sum():
    import itertools
    import random

    rng = random.Random(5)
    for k in (1, 2, 5, 6):
        similar = [[rng.choice([0.0, rng.random()]) for _ in range(k)] for _ in range(k)]
        total = lambda pairs: sum(similar[n][o] for n, o in enumerate(pairs))
        pairs = T.pair_topics(similar)
        assert sorted(pairs) == list(range(k))
        assert total(pairs) == pytest.approx(max(map(total, itertools.permutations(range(k)))))


def test_capped_vocabulary_holds_the_most_frequent_terms(spark, sf0001):
    from strata.plans import file_topics

    rows = file_topics.capped_vocab_topics(spark, sf0001).collect()
    counts = {r["term"]: r["n"] for r in file_topics.drop_frequent_terms(spark, sf0001).collect()}
    floor = sorted(counts.values(), reverse=True)[:2000][-1]
    assert {(r["topic"], r["rank"]) for r in rows} == {(t, k) for t in range(10) for k in range(10)}
    assert all(counts[r["term"]] >= floor for r in rows)
