"""SimHash links against all pairs, on made-up documents with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import simhash

SCHEMA = "doc_id long, text string, component_id long, fingerprint string"


def text(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcé"), 4)) for _ in range(n))


def with_change(base: str, at: int) -> str:
    changed = base.split()
    changed[at] = "changed"
    return " ".join(changed)


LONG = text(1, 900)
TEXTS = [
    (20, LONG), (3, LONG.upper().replace("É", "é")), (5, with_change(LONG, 70)), (6, with_change(LONG, 400)), (7, with_change(LONG, 880)),
    (8, None), (9, ""), (2, "\t \n"), (10, "two words"), (11, "Two  Words"), (None, text(4, 50)), (12, text(4, 50)), (13, text(5, 50)),
    (13, text(6, 50)), (14, "x" * 5000), (15, text(7, 70_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "clash") for i, t in TEXTS], SCHEMA)


def jvm_fingerprints(docs, k):
    """The same fingerprints from Spark's own hash function and counting."""
    words = F.filter(F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    runs = F.expr(f"transform(sequence(1, greatest(size(words) - {k - 1}, 1)), i -> xxhash64(concat_ws(' ', slice(words, i, {k}))))")
    hashed = docs.select("doc_id", words.alias("words")).select("doc_id", F.when(F.size("words") > 0, runs).otherwise(F.expr("array()")).alias("h"))
    out = []
    for row in hashed.collect():
        h = np.array(row["h"], np.int64).view(np.uint64)
        out.append((row["doc_id"], sum(1 << b for b in range(64) if 2 * int((h >> np.uint64(b) & np.uint64(1)).sum()) > len(h))))
    return out


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_components_match_all_pairs(docs, distance):
    prints = jvm_fingerprints(docs.where("text is null or length(text) < 100000"), 3)
    reach = {i: {i} for i in range(len(prints))}
    for _ in prints:
        reach = {i: {k for j in near for k in range(len(prints)) if bin(prints[j][1] ^ prints[k][1]).count("1") <= distance} for i, near in reach.items()}
    least = lambda near: min((prints[j][0] for j in near if prints[j][0] is not None), default=None)
    want = sorted((str(i), x, least(reach[n])) for n, (i, x) in enumerate(prints))
    found = simhash.simhash_components(docs.where("text is null or length(text) < 100000"), shingle_words=3, max_distance=distance)
    assert sorted((str(r["id"]), r["fingerprint"] % (1 << 64), r["component_id"]) for r in found.collect()) == want


def test_very_long_text_is_hashed_whole(docs):
    some = docs.where("doc_id = 15")
    found = simhash.simhash_components(some, shingle_words=3).first()
    assert found["fingerprint"] % (1 << 64) == jvm_fingerprints(some, 3)[0][1]


def test_no_documents(docs):
    assert simhash.simhash_components(docs.limit(0)).count() == 0


def test_crowded_cells_are_compared_in_blocks(spark, monkeypatch):
    # Made up: many fingerprints around one, and others far away.
    rng = np.random.default_rng(3)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False)) for _ in range(400)]
    prints = sorted({0x0123456789ABCDEF ^ f for f in flips} | {int(x) for x in rng.integers(0, 1 << 63, 200)})
    df = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fingerprint long")
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 20)
    links = simhash.near_fingerprints(df).collect()
    a, b = (np.array([r[c] for r in links], np.int64) for c in "ab")
    near = [(x, y) for i, x in enumerate(prints) for y in prints[:i] if (x ^ y).bit_count() <= 3]
    want = simhash.stars(*np.array(near, np.uint64).astype(np.int64).T)
    assert set(zip(*map(np.ndarray.tolist, simhash.stars(a, b)))) == set(zip(*map(np.ndarray.tolist, want)))
