"""Importance resampling: draw the documents that read most like a target collection.

A document's features are its runs of one to three words, hashed into 10,000 buckets. A
bucket's gain is the log ratio of its share in the target to its share in the documents,
so a document's weight is the sum of gains over its features. The sum runs on bit planes:

- a document's bucket counts are written as planes of 10,000 bits, plane p holding bit p
  of every count, and the gains likewise as two's complement planes;
- for two planes p and q, the set bits of their AND, times 2**(p + q), are what they add to
  the weight (the gains' top plane counts negative).

All parts are whole numbers, so weights are exact. Corpus counts are added up from one row
per task and bucket. Gumbel noise from a hash of the id, added to the weights, turns the
highest scores into a sample without replacement, which reruns repeat.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import written
from strata.operators.ranking import dense_index
from strata.session import read_table

BUCKETS = 10_000
MAX_RUN_WORDS = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42
#: Gains are kept in thousandths.
GAIN_STEPS = 1000
#: Words whose runs are hashed at a time, which bounds the memory that a very long text takes.
_SLICE = 1 << 16

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a blank.
_PLAIN_WORDS = bytes(b + 32 if 65 <= b < 91 else b if b >= 128 or 97 <= b < 123 or 48 <= b < 58 else 32 for b in range(256))
_PLANE_BYTES = -(-BUCKETS // 64) * 8


def bucket_counts(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words, and features per bucket. A feature's words are joined by one space."""
    words = text.translate(_PLAIN_WORDS).split()
    spaced = [b" " + w for w in words]
    counts = np.zeros(BUCKETS, np.int64)
    for i in range(0, len(words), _SLICE):
        hashes = list(map(crc32, words[i : i + _SLICE]))
        features = hashes.copy()
        for k in range(1, MAX_RUN_WORDS):  # a run's checksum goes on from that of the run without its last word
            hashes = list(map(crc32, spaced[i + k : i + k + _SLICE], hashes))
            features += hashes
        counts += np.bincount(np.array(features, np.int64) % BUCKETS, minlength=BUCKETS)
    return len(words), counts


def bit_planes(values: np.ndarray, n_planes: int) -> np.ndarray:
    """Plane p holds bit p of every value, packed into 64-bit words."""
    bits = np.zeros((n_planes, _PLANE_BYTES), np.uint8)
    packed = np.packbits(values >> np.arange(n_planes)[:, None] & 1, axis=1)
    bits[:, : packed.shape[1]] = packed
    return bits.view(np.uint64)


class GainPlanes:
    """Gains as two's complement bit planes, to weigh bucket counts with."""

    def __init__(self, gains: np.ndarray):
        n = int(np.abs(gains).max()).bit_length() + 1
        self.planes = bit_planes(gains, n)
        self.values = 1 << np.arange(n)
        self.values[-1] *= -1

    def weigh(self, counts: np.ndarray) -> int:
        """The sum of gains over the counted features."""
        planes = bit_planes(counts, int(counts.max()).bit_length())
        both_set = np.bitwise_count(planes[:, None] & self.planes).sum(axis=2, dtype=np.int64)
        return int(((1 << np.arange(len(planes))) @ both_set) @ self.values)


def _total_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column(0).cast(pa.large_binary()):
            total += bucket_counts(text.as_py() or b"")[1]
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])


def corpus_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """Features per bucket over all texts. Null texts have none. Only the buckets reach the driver."""
    counted = texts.select(text_col).mapInArrow(_total_counts, "bucket bigint, n bigint")
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of its share in the target to that in the corpus, one feature added to all buckets."""
    n_corpus, n_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratio = lambda s, t: (t + 1) * n_corpus / ((s + 1) * n_target)
    return np.array([math.floor(GAIN_STEPS * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())])


def _weigh_udf(gains: np.ndarray):
    def weigh(texts: pa.Array) -> pa.Array:
        planes = GainPlanes(gains)
        out = np.zeros((3, len(texts)), np.int64)
        for i, text in enumerate(texts.cast(pa.large_binary())):
            n_words, counts = bucket_counts(text.as_py() or b"")
            out[:, i] = n_words, counts.sum(), planes.weigh(counts)
        return pa.StructArray.from_arrays([pa.array(x) for x in out], ["n_words", "n_features", "weight"])

    return F.arrow_udf(weigh, "struct<n_words:bigint, n_features:bigint, weight:bigint>").asNondeterministic()


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """Noise in thousandths, the same for equal keys: the negative logarithm of an exponential number."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    return F.floor(-GAIN_STEPS * F.ln(-F.ln(uniform))).cast("long")


def scored_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """Per document row: ``id``, ``n_words``, ``n_features``, ``weight`` and ``score``.

    ``target`` holds the texts to be like, in a column of the same name. Words are runs of
    ASCII letters (case ignored), digits and non-ASCII characters. A null or empty text has
    no features and weight 0. A null id has no score. Rows that repeat an id share its noise.
    """
    gains = bucket_gains(corpus_counts(docs, text_col), corpus_counts(target, text_col))
    weighed = docs.select(F.col(id_col).alias("id"), _weigh_udf(gains)(F.col(text_col)).alias("w"))
    return weighed.select("id", "w.*").withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed))


def drawn_documents(scored: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``rank``: 1, 2, 3, ... for the drawn documents, null for the others.

    Of the documents with a score and at least ``min_words`` words, ``percent`` of a hundred
    are drawn, those with the highest scores; of equal scores the smaller id goes first.
    """
    eligible = F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    scored = written(scored.withColumn("eligible", eligible), "scored-documents")
    n = percent * scored.where("eligible").count() // 100
    placed = dense_index(scored, [F.col("eligible").desc(), F.col("score").desc(), F.col("id")], "place")
    return placed.withColumn("rank", F.when(F.col("place") < n, F.col("place") + 1)).drop("place", "eligible")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their likeness to the benchmark's texts, and the twentieth that is drawn by it."""
    docs, benchmark = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    drawn = drawn_documents(scored_documents(docs, benchmark))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
