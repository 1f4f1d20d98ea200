"""Importance resampling against sums over single features, on made-up documents with odd rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from strata.llm import resampling

TARGET = ["What is the boiling point of water?", "Name the longest river of Asia.", None, ""]
TEXTS = [
    *((i, f"the longest river of this land is river {i} and " * 3) for i in range(30)),
    *((i, "buy now " * i) for i in range(30, 60)),
    (61, None), (62, ""), (63, "?! "), (64, "ÄÖ wörds, 12 words"), (65, "BOILING point " * 40_000), (None, "the boiling point " * 9),
    (66, "water of asia " * 7), (66, "water of asia " * 7), (66, "other text " * 12),
]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return len(words), [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10_000


@pytest.fixture(scope="module")
def tables(spark):
    docs = spark.createDataFrame([(i, t, 5, "clash") for i, t in TEXTS], "doc_id long, text string, rank int, weight string")
    return docs, spark.createDataFrame([(t,) for t in TARGET], "text string")


def test_draw_matches_plain_sums(tables):
    held = Counter(bucket(f) for _, t in TEXTS for f in features(t)[1])
    wanted = Counter(bucket(f) for t in TARGET for f in features(t)[1])
    n_held, n_wanted = sum(held.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda f: math.floor(1000 * math.log((wanted[bucket(f)] + 1) * n_held / ((held[bucket(f)] + 1) * n_wanted)))
    rows = []
    for i, t in TEXTS:
        n_words, found = features(t)
        weight = sum(n * gain(f) for f, n in Counter(found).items())
        uniform = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append((i, n_words, len(found), weight, None if i is None else weight + math.floor(-1000 * math.log(-math.log(uniform)))))
    order = sorted((-r[4], r[0]) for r in rows if r[4] is not None and r[1] >= 20)
    n_drawn = 40 * len(order) // 100

    got = resampling.drawn_documents(resampling.scored_documents(*tables), percent=40).collect()
    assert Counter(tuple(r[c] for c in ("id", "n_words", "n_features", "weight", "score")) for r in got) == Counter(rows)
    ranked = sorted((r["rank"], r["id"], r["score"]) for r in got if r["rank"])
    assert [r[0] for r in ranked] == list(range(1, n_drawn + 1)) and n_drawn > 10
    assert [(-score, i) for _, i, score in ranked] == order[:n_drawn]


def test_empty_tables(tables):
    docs, target = tables
    assert resampling.drawn_documents(resampling.scored_documents(docs.limit(0), target)).count() == 0
    no_target = resampling.drawn_documents(resampling.scored_documents(docs, target.limit(0))).collect()
    assert len(no_target) == len(TEXTS)


def test_planes_weigh_like_a_dot_product():
    import numpy as np

    rng = np.random.default_rng(2)
    gains, counts = rng.integers(-9000, 9000, resampling.BUCKETS), rng.integers(0, 70_000, resampling.BUCKETS)
    assert resampling.GainPlanes(gains).weigh(counts) == int(gains @ counts)
    assert resampling.GainPlanes(gains * 0).weigh(counts) == 0 == resampling.GainPlanes(gains).weigh(counts * 0)
