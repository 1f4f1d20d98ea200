"""Topic models fitted by online variational Bayes, with documents and topics spread over tasks.

The documents lie in blocks, and so do the terms with their weight in every topic. In each
step a task draws some documents of its block, gets the weights of their terms from the
blocks that hold these, and sends back what the documents add to them. Only rows of drawn
terms travel, between tasks; neither the driver nor a task holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import new_work_dir

# A step t moves the topics by (LEARNING_OFFSET + t) ** -LEARNING_DECAY towards its documents.
LEARNING_OFFSET = 1024
LEARNING_DECAY = 0.51
STEPS_PER_CHECKPOINT = 20
# Documents whose topics are inferred side by side, and updates between checks for those that are done.
DOCS_AT_ONCE = 256
UPDATES_AT_ONCE = 5


def digamma_and_slope(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The digamma function of positive numbers and its derivative, by their asymptotic series."""
    x = np.asarray(x, float)
    value, slope = np.zeros_like(x), np.zeros_like(x)
    for i in range(6):
        inverse = 1 / (x + i)
        value -= inverse
        slope += inverse * inverse
    inverse = 1 / (x + 6)
    square = inverse * inverse
    value += np.log(x + 6) - inverse / 2 - square * (1 / 12 - square * (1 / 120 - square * (1 / 252 - square / 240)))
    slope += inverse + square / 2 + inverse * square * (1 / 6 - square * (1 / 30 - square * (1 / 42 - square / 30)))
    return value, slope


def log_shares(weights: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Expected logarithms of the shares that Dirichlet ``weights`` with these ``totals`` stand for."""
    return digamma_and_slope(weights)[0] - digamma_and_slope(totals)[0]


def document_topics(sizes: np.ndarray, counts: np.ndarray, terms: np.ndarray, alpha: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Each document's weight of every topic, refined from ``start``.

    Documents have ``sizes`` different terms, at least one; ``counts`` and ``terms`` (a term's
    share in each topic) hold those of all documents in turn.
    """
    out = start.copy()
    left = np.arange(len(sizes))
    while len(left):
        mix, first, doc = out[left], np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
        for _ in range(UPDATES_AT_ONCE):
            before, share = mix, np.exp(log_shares(mix, mix.sum(axis=1, keepdims=True)))
            part = counts / (np.einsum("ij,ij->i", share[doc], terms) + 1e-100)
            mix = share * np.add.reduceat(terms * part[:, None], first, axis=0) + alpha
        out[left] = mix
        moving = np.abs(mix - before).mean(axis=1) > 1e-3
        cells = moving[doc]
        left, sizes, counts, terms = left[moving], sizes[moving], counts[cells], terms[cells]
    return out


def moved_alpha(alpha: np.ndarray, mean_log_share: np.ndarray, rate: float) -> np.ndarray:
    """The documents' topic concentration after a Newton step towards the drawn documents."""
    (value, slope), (total, total_slope) = digamma_and_slope(alpha), digamma_and_slope(alpha.sum())
    gradient = total - value + mean_log_share
    shared = (gradient / -slope).sum() / (1 / total_slope - (1 / slope).sum())
    new = alpha + rate * (gradient - shared) / slope
    return new if (new > 0).all() else alpha


def sparse_cells(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of cells of each vector, and the index and value of all cells in turn."""
    values, indices = vectors.field("values"), vectors.field("indices")
    sizes = values.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    index = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    index[np.repeat(indices.is_valid().to_numpy(zero_copy_only=False), sizes)] = indices.flatten().to_numpy()
    return sizes, index, values.flatten().to_numpy()


def _document_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sizes, terms, counts = ([np.zeros(0, t)] for t in (np.int64, np.int32, np.float32))
    for batch in batches:
        size, term, count = sparse_cells(batch.column("features"))
        doc = np.repeat(np.arange(len(size)), size)[count > 0]
        size = np.bincount(doc, minlength=len(size))
        sizes.append(size[size > 0])
        terms.append(term[count > 0].astype(np.int32))
        counts.append(count[count > 0].astype(np.float32))
    block = [pa.array([np.concatenate(x).tobytes()], pa.large_binary()).cast(pa.binary()) for x in (sizes, terms, counts)]
    yield pa.record_batch(block, ["sizes", "terms", "counts"])


@dataclass(frozen=True)
class OnlineFit:
    """What every task of a fit knows. Term t is row ``t // parts`` of block ``t % parts``."""

    k: int
    rate: float
    seed: int
    parts: int
    documents: int
    terms: int

    def draw(self, block: tuple, part: int, step: int) -> tuple[np.ndarray, ...]:
        """The documents drawn from a block in a step: sizes, counts, their different terms, and each cell's term among these."""
        sizes, terms, counts = block
        times = np.random.default_rng([self.seed, step, part]).poisson(self.rate, len(sizes))
        docs = np.repeat(np.arange(len(sizes)), times)
        first, sizes = (np.cumsum(sizes) - sizes)[docs], sizes[docs]
        cells = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        different, place = np.unique(terms[cells], return_inverse=True)
        return sizes, counts[cells].astype(float), different, place

    def learn(self, step: int):
        """What the documents of a step add to their terms' weights, sent with the terms that the next step needs."""

        def task(records: Iterator) -> Iterator:
            block, answers = None, {}
            for part, (kind, *values) in records:
                if kind == "topics":
                    yield part, (kind, *values)
                elif kind == "documents":
                    home, block = part, values
                else:
                    answers[values[0]] = values[1:]
            added, n, log_share = np.zeros((0, self.k)), 0, np.zeros(self.k)
            drawn = np.zeros(0, np.int64)
            if answers:
                sizes, counts, drawn, place = self.draw(block, home, step)
                weights = np.zeros((len(drawn), self.k))
                for other, (rows, _, alpha) in answers.items():
                    weights[drawn % self.parts == other] = rows
                totals = sum(answers[other][1] for other in sorted(answers))
                shares = np.exp(log_shares(weights, totals))
                added, n = np.zeros_like(weights), len(sizes)
                ends = np.append(0, np.cumsum(sizes))
                # Topics start out alike; uneven starts keep all documents from choosing the same one.
                starts = np.random.default_rng([self.seed, step, home, 1]).gamma(100, 1 / 100, (n, self.k))
                for a in range(0, n, DOCS_AT_ONCE):
                    b = min(a + DOCS_AT_ONCE, n)
                    cells = slice(ends[a], ends[b])
                    terms = shares[place[cells]]
                    mix = document_topics(sizes[a:b], counts[cells], terms, alpha, starts[a:b])
                    log_mix = log_shares(mix, mix.sum(axis=1, keepdims=True))
                    log_share += log_mix.sum(axis=0)
                    each = np.repeat(np.exp(log_mix), sizes[a:b], axis=0) * terms
                    each *= (counts[cells] / (each.sum(axis=1) + 1e-100))[:, None]
                    here, at = np.unique(place[cells], return_inverse=True)
                    added[here] += np.stack([np.bincount(at, x, len(here)) for x in each.T], axis=1)
            needed = self.draw(block, home, step + 1)[2]
            for other in range(self.parts):
                mine = drawn % self.parts == other
                asked = needed[needed % self.parts == other] // self.parts
                yield other, ("learned", home, drawn[mine] // self.parts, added[mine].astype(np.float32), asked, n, log_share)

        return task

    def update(self, step: int):
        """Moves a block's weights by what was learned in ``step`` and answers with those that documents need next."""

        def task(part: int, records: Iterator) -> Iterator:
            weights, learned = None, []
            for _, (kind, *values) in records:
                if kind == "topics":
                    weights, alpha = values
                else:
                    learned.append(values)
            learned.sort(key=lambda x: x[0])  # sums do not depend on which came first
            if weights is None:
                rows = len(range(part, self.terms, self.parts))
                weights = np.random.default_rng([self.seed, part]).gamma(100, 1 / 100, (rows, self.k))
                alpha = np.full(self.k, 1 / self.k)
            n = sum(x[4] for x in learned)
            if n:
                rate = (LEARNING_OFFSET + step + 1) ** -LEARNING_DECAY
                added = np.zeros_like(weights)
                for _, rows, values, *_ in learned:
                    added[rows] += values
                scale = self.documents / np.ceil(self.rate * self.documents)
                weights = (1 - rate) * weights + rate * (added * scale + 1 / self.k)
                alpha = moved_alpha(alpha, sum(x[5] for x in learned) / n, rate)
            yield part, ("topics", weights, alpha)
            for home, _, _, asked, *_ in learned:
                yield home, ("weights", part, weights[asked].astype(np.float32), weights.sum(axis=0), alpha)

        return task


@dataclass
class OnlineTopics:
    """A fitted model: ``weights`` has a row ``(term_id, weights)`` for every term, with one weight per topic."""

    weights: DataFrame
    totals: list[float]
    alpha: list[float]

    def describeTopics(self, maxTermsPerTopic: int = 10) -> DataFrame:
        """``(topic, termIndices, termWeights)``, as MLlib's models give it."""
        each = self.weights.select("term_id", F.posexplode("weights").alias("topic", "weight"))
        w = Window.partitionBy("topic").orderBy(F.desc("weight"), "term_id")
        heaviest = each.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= maxTermsPerTopic)
        share = F.col("weight") / F.array(*map(F.lit, self.totals))[F.col("topic")]
        terms = F.sort_array(F.collect_list(F.struct("rank", "term_id", share.alias("share"))))
        return heaviest.groupBy("topic").agg(terms.alias("t")).select(
            "topic", F.col("t.term_id").alias("termIndices"), F.col("t.share").alias("termWeights")
        )

    def transform(self, vectors: DataFrame) -> DataFrame:
        """``(doc_id, features)`` rows with their ``topicDistribution``, all zeros where there are no terms."""
        totals, alpha = np.array(self.totals), np.array(self.alpha)

        def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes, terms, counts = sparse_cells(batch.column("features"))
                docs = np.repeat(batch.column("doc_id").to_numpy(), sizes)
                yield pa.record_batch([pa.array(docs), pa.array(terms.astype(np.int32)), pa.array(counts)], ["doc_id", "term_id", "n"])

        def mixtures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for terms in batch.column("terms").to_pylist():
                    weights = np.array([t["weights"] for t in terms])
                    counts = np.array([t["n"] for t in terms])
                    shares = np.exp(log_shares(weights, totals))
                    mix = document_topics(np.array([len(terms)]), counts, shares, alpha, np.ones((1, len(alpha))))[0]
                    out.append((mix / mix.sum()).tolist())
                yield pa.record_batch([batch.column("doc_id"), pa.array(out, pa.list_(pa.float64()))], ["doc_id", "mix"])

        known = vectors.select("doc_id", "features").mapInArrow(cells, "doc_id long, term_id int, n double").where("n > 0")
        terms = F.sort_array(F.collect_list(F.struct("term_id", "n", "weights")))
        by_doc = known.join(self.weights, "term_id").groupBy("doc_id").agg(terms.alias("terms"))
        mixed = by_doc.mapInArrow(mixtures, "doc_id long, mix array<double>")
        none = F.array(*[F.lit(0.0)] * len(alpha))
        return vectors.join(mixed, "doc_id", "left").select(
            *(vectors[c] for c in vectors.columns), array_to_vector(F.coalesce("mix", none)).alias("topicDistribution")
        )


def fit_online(vectors: DataFrame, k: int, steps: int, rate: float, seed: int) -> OnlineTopics:
    """Fit ``k`` topics to a ``features`` column of count vectors, drawing a share ``rate`` of them in each step."""
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "online-topics")
    features = vectors.select("features")
    blocks = features.mapInArrow(_document_block, "sizes binary, terms binary, counts binary").rdd
    parts = blocks.getNumPartitions()
    fit = OnlineFit(k, rate, seed, parts, features.count(), features.first()[0].size)

    def block(part: int, rows: Iterator) -> Iterator:
        sizes, terms, counts = next(rows, (b"", b"", b""))
        arrays = np.frombuffer(sizes, np.int64), np.frombuffer(terms, np.int32), np.frombuffer(counts, np.float32)
        yield part, ("documents", *arrays)

    # Documents and what is sent to them are dealt alike, so a union brings them together without a shuffle.
    documents = blocks.mapPartitionsWithIndex(block).partitionBy(parts, int).persist(StorageLevel.MEMORY_AND_DISK)
    learned = documents.mapPartitions(fit.learn(-1))
    for step in range(steps):
        topics = learned.partitionBy(parts, int).mapPartitionsWithIndex(fit.update(step - 1))
        learned = documents.union(topics.partitionBy(parts, int)).mapPartitions(fit.learn(step))
        if (step + 1) % STEPS_PER_CHECKPOINT == 0:
            learned.checkpoint()
            learned.count()

    def rows(records: Iterator) -> Iterator:
        for part, (kind, *values) in records:
            if kind == "topics":
                weights, alpha = values
                for i, row in enumerate(weights.tolist()):
                    yield part + i * parts, row, alpha.tolist()

    last = learned.partitionBy(parts, int).mapPartitionsWithIndex(fit.update(steps - 1)).mapPartitions(rows)
    spark.createDataFrame(last, "term_id int, weights array<double>, alpha array<double>").write.parquet(folder)
    documents.unpersist()
    saved = spark.read.parquet(folder)
    totals = saved.agg(*(F.sum(F.col("weights")[i]) for i in range(k))).first()
    return OnlineTopics(saved.select("term_id", "weights"), list(totals), saved.first()["alpha"])
