import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from strata.operators import topics as T
from strata.operators.online_topics import OnlineFit, digamma_and_slope

N_TERMS = 40


@pytest.fixture(scope="module")
def planted(spark):
    """Documents about terms 0-3 and documents about terms 4-7, in turn, one without terms and a dense one."""
    rows = [(i, Vectors.sparse(N_TERMS, {4 * (i % 2) + j: 5.0 for j in range(4)})) for i in range(100)]
    rows += [(100, Vectors.sparse(N_TERMS, {})), (101, Vectors.dense([5.0] * 4 + [0.0] * (N_TERMS - 4)))]
    return spark.createDataFrame(rows, ["doc_id", "features"]).repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id")


@pytest.fixture(scope="module")
def model(planted):
    # With some seeds one topic takes all documents, as in any online fit.
    return T.fit_lda_online(planted, k=2, passes=10, batches_per_pass=4, seed=9)


def test_planted_topics_are_found(model):
    top = {}
    for r in T.describe_topics(model, 4).collect():
        top.setdefault(r.topic, []).append((r["rank"], r.term_id, r.weight))
    assert sorted(sorted(t for _, t, _ in rows) for rows in top.values()) == [[0, 1, 2, 3], [4, 5, 6, 7]]
    for rows in top.values():
        weights = [w for _, _, w in sorted(rows)]
        assert weights == sorted(weights, reverse=True) and 0.8 < sum(weights) < 1


def test_term_weights_are_a_table_of_the_whole_vocabulary(model):
    rows = model.weights.collect()
    assert sorted(r.term_id for r in rows) == list(range(N_TERMS))
    assert np.sum([r.weights for r in rows], axis=0) == pytest.approx(model.totals)
    whole = T.describe_topics(model, N_TERMS).groupBy("topic").sum("weight").collect()
    assert [r[1] for r in whole] == pytest.approx([1.0, 1.0])


def test_every_document_gets_its_topic(model, planted):
    mixes = {r.doc_id: r.mix for r in T.topic_mixtures(model, planted).collect()}
    assert len(mixes) == 102 and mixes[100] == [0.0, 0.0]
    even = int(np.argmax(mixes[0]))
    for doc, mix in mixes.items():
        if doc != 100:
            assert sum(mix) == pytest.approx(1.0)
            assert mix[even if doc % 2 == 0 or doc == 101 else 1 - even] > 0.9


def test_only_weights_of_drawn_terms_leave_their_block():
    n_terms = 100_000
    fit = OnlineFit(k=10, rate=1.0, seed=7, parts=2, documents=3, terms=n_terms)
    block = np.array([2, 1, 2]), np.array([5, 90_000, 5, 6, 70_001], np.int32), np.ones(5, np.float32)
    asked = list(fit.learn(-1)(iter([(0, ("documents", *block))])))
    sent = [m for part in range(2) for m in fit.update(-1)(part, iter(m for m in asked if m[0] == part))]
    answers = [m for m in sent if m[1][0] == "weights"]
    drawn = fit.draw(block, 0, 0)[2]
    assert len(answers) == 2 and 0 < len(drawn) <= 4
    assert sum(len(m[1][2]) for m in answers) == len(drawn)
    learned = list(fit.learn(0)(iter([(0, ("documents", *block)), *answers])))
    assert sum(len(m[1][2]) for m in learned) == len(drawn)
    # every drawn word is shared out among the topics
    assert sum(m[1][3].sum() for m in learned) == pytest.approx(fit.draw(block, 0, 0)[1].sum())


def test_digamma_and_its_slope():
    value, slope = digamma_and_slope(np.array([1.0, 0.5, 20.0]))
    euler = 0.5772156649015329
    harmonic = sum(1 / i for i in range(1, 20))
    assert value == pytest.approx([-euler, -euler - 2 * math.log(2), harmonic - euler], abs=1e-9)
    squares = sum(1 / i**2 for i in range(1, 20))
    assert slope == pytest.approx([math.pi**2 / 6, math.pi**2 / 2, math.pi**2 / 6 - squares], abs=1e-8)
