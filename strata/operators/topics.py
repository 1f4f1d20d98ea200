"""LDA topic models fitted by expectation-maximization with MLlib.

The V x k topic matrix is a table: the fitted model is saved, which its executors do in
parts, and the term weights are read from there. Top words come from MLlib's own
per-partition selection. Only inference holds the matrix as a whole, on the driver and in
a broadcast, as MLlib's design has it; everything per document stays distributed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, DistributedLDAModel, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from strata.operators.online_topics import OnlineTopics, fit_online
from strata.session import new_work_dir

DEFAULT_SEED = 7
DEFAULT_ETA = 1.1


def default_alpha(k: int) -> float:
    """EM's default document concentration, 50/k + 1."""
    return 50.0 / k + 1.0


@dataclass
class TopicSettings:
    k: int = 10
    iterations: int = 10
    alpha: float | None = None
    eta: float = DEFAULT_ETA
    seed: int = DEFAULT_SEED
    # An iteration repeats graph work of all those since the last checkpoint.
    checkpoint_interval: int = 3

    def __post_init__(self):
        if self.k < 2:
            raise ValueError("an LDA model needs at least 2 topics (k >= 2)")
        if self.alpha is None:
            self.alpha = default_alpha(self.k)


# Non-zero document-term cells per partition of a small LDA fit's input, up to FIT_TASKS
# partitions, and the most cells that one partition of a large fit holds.
CELLS_PER_FIT_PARTITION = 50_000
FIT_TASKS = 12
MAX_CELLS_PER_FIT_PARTITION = 4_000_000


def fit_partitions(cells: int, per_partition: int = CELLS_PER_FIT_PARTITION) -> int:
    """Partitions for an EM fit: enough for ``cells`` non-zero counts, at least 2.

    EM runs a graph join per iteration, which sends every partition the topic weights
    of all its terms and gets as many back. Common terms are in every partition, so
    more partitions than tasks at work only repeat them.
    """
    spread = min(-(-cells // per_partition), FIT_TASKS)
    return max(2, spread, -(-cells // MAX_CELLS_PER_FIT_PARTITION))


def fit_lda(vectors: DataFrame, settings: TopicSettings, features_col: str = "features") -> DistributedLDAModel:
    """Fit LDA by EM on a ``features`` vector column.

    Rows should come in a fixed order and partitioning (for example ranged on
    the document id) so that a refit with the same seed repeats.
    """
    lda = LDA(
        k=settings.k,
        maxIter=settings.iterations,
        optimizer="em",
        seed=settings.seed,
        docConcentration=[float(settings.alpha)],
        topicConcentration=float(settings.eta),
        featuresCol=features_col,
        checkpointInterval=settings.checkpoint_interval,
    )
    return lda.fit(vectors)


def fit_lda_online(vectors: DataFrame, k: int = 10, passes: int = 10, batches_per_pass: int = 10, seed: int = DEFAULT_SEED) -> OnlineTopics:
    """Fit LDA by online variational Bayes on mini-batches drawn from all of ``vectors``.

    Each step draws one of ``batches_per_pass`` parts of the documents at random, so a
    document is seen ``passes`` times on average. No document graph is kept. MLlib's own
    online fit sends the whole V x k matrix to the driver in every step; this one keeps it
    spread over the tasks.
    """
    return fit_online(vectors, k, steps=passes * batches_per_pass, rate=1.0 / batches_per_pass, seed=seed)


def topics_matrix(spark: SparkSession, model: DistributedLDAModel) -> DataFrame:
    """``(term_id, topic, weight)``: expected counts of each term in each topic."""
    folder = new_work_dir(spark, "topic-model")
    model.save(folder)
    return saved_topics_matrix(spark, folder)


def saved_topics_matrix(spark: SparkSession, model_folder: str) -> DataFrame:
    """The matrix of a model that was fitted by EM and saved to ``model_folder``.

    MLlib saves the fit's document graph: documents have ids from 0 up, and term t is
    node ``-1 - t`` with its expected count in every topic.
    """
    node = StructType().add("id", LongType()).add("topicWeights", VectorUDT())
    terms = spark.read.schema(node).parquet(f"{model_folder}/oldModel/data/topicCounts").where("id < 0")
    return terms.select(
        (-1 - F.col("id")).cast("int").alias("term_id"),
        F.posexplode(vector_to_array("topicWeights")).alias("topic", "weight"),
    )


def describe_topics(model: LDAModel | OnlineTopics, terms_per_topic: int = 10) -> DataFrame:
    """``(topic, rank, term_id, weight)``: each topic's heaviest terms.

    Weights are normalised per topic over the whole vocabulary; ranks follow
    descending weight with ties broken by the smaller term id.
    """
    # Twice as many are asked for, so that ties across the last rank are seen.
    heaviest = model.describeTopics(2 * terms_per_topic)
    each = heaviest.select("topic", F.explode(F.arrays_zip("termIndices", "termWeights")).alias("t"))
    w = Window.partitionBy("topic").orderBy(F.desc("t.termWeights"), F.asc("t.termIndices"))
    ranked = each.withColumn("rank", F.row_number().over(w) - 1).where(F.col("rank") < terms_per_topic)
    return ranked.select("topic", "rank", F.col("t.termIndices").alias("term_id"), F.col("t.termWeights").alias("weight"))


def topic_terms(described: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(topic, rank, term_id, term, weight)``: described topics with their words."""
    # At most k x terms_per_topic rows: broadcasting this side is bounded.
    return (
        vocabulary.select("term_id", "term")
        .join(F.broadcast(described), "term_id")
        .select("topic", "rank", "term_id", "term", "weight")
    )


def local_model(model: LDAModel | OnlineTopics) -> LDAModel | OnlineTopics:
    """The model held locally for inference.

    A fitted distributed model scores documents through a local copy whose
    inference seed is drawn at random; an explicit local model carries a fixed
    seed, so scoring repeats exactly before and after a save.
    """
    return model.toLocal() if isinstance(model, DistributedLDAModel) else model


def infer_topics(model: LDAModel, vectors: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """``(doc_id, topic, probability)`` for every document and topic."""
    scored = local_model(model).transform(vectors).select(doc_col, vector_to_array("topicDistribution").alias("mix"))
    return scored.select(doc_col, F.posexplode("mix").alias("topic", "probability")).select(
        doc_col, F.col("topic").cast("int").alias("topic"), "probability"
    )


def topic_mixtures(model: LDAModel | OnlineTopics, vectors: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """``(doc_id, mix array<double>)``: the topic mixture of every document."""
    return local_model(model).transform(vectors).select(doc_col, vector_to_array("topicDistribution").alias("mix"))


def mixture_extremes(mixtures: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """Most and least likely topic per document; the smaller topic wins ties.

    An all-zero mixture (a document without vocabulary terms) gives nulls.
    """
    mix = F.col("mix")
    has_mass = F.aggregate(mix, F.lit(0.0), lambda acc, x: acc + x) > 0
    hi, lo = F.array_max(mix), F.array_min(mix)
    return mixtures.select(
        doc_col,
        F.when(has_mass, F.array_position(mix, hi) - 1).cast("int").alias("max_topic"),
        F.when(has_mass, hi).alias("max_prob"),
        F.when(has_mass, F.array_position(mix, lo) - 1).cast("int").alias("min_topic"),
        F.when(has_mass, lo).alias("min_prob"),
    )


def dominant_topic_counts(extremes: DataFrame, k: int) -> DataFrame:
    """``(topic, documents)``: documents whose most likely topic is each topic, 0 when none."""
    counts = extremes.where(F.col("max_topic").isNotNull()).groupBy("max_topic").agg(
        F.count(F.lit(1)).alias("documents")
    )
    topics = extremes.sparkSession.range(k).select(F.col("id").cast("int").alias("topic"))
    return topics.join(F.broadcast(counts), topics["topic"] == counts["max_topic"], "left").select(
        "topic", F.coalesce("documents", F.lit(0)).cast("long").alias("documents")
    )


def log_gamma_and_slope(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The logarithm of the gamma function of positive numbers, and its derivative, by Stirling's series."""
    x = np.asarray(x, float)
    shifted = x + 8  # where the series has converged
    steps = [x + i for i in range(8)]
    inverse = 1 / shifted
    square = inverse * inverse
    series = inverse * (1 / 12 - square * (1 / 360 - square * (1 / 1260 - square / 1680)))
    value = (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * math.log(2 * math.pi) + series
    slope = np.log(shifted) - inverse / 2 - square * (1 / 12 - square * (1 / 120 - square * (1 / 252 - square / 240)))
    return value - sum(np.log(s) for s in steps), slope - sum(1 / s for s in steps)


def _document_bounds(term_weights, alpha: np.ndarray):
    """Each document's part of the bound, from its terms, their counts and its topic mixture.

    ``term_weights`` is a broadcast of the expected logarithm of every term's weight in
    every topic; only the rows of a document's own terms are read.
    """

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, sizes = [], []
            for vector, mix in zip(batch.column("features").to_pylist(), batch.column("mix").to_pylist()):
                counts = np.asarray(vector["values"], float)
                terms = np.arange(len(counts)) if vector["indices"] is None else np.asarray(vector["indices"], int)
                if not counts.any():
                    continue
                # The variational weights of the topics sum to the document's tokens and alpha.
                gamma = np.asarray(mix) * (counts.sum() + alpha.sum())
                (log_gamma, slope), (log_total, total_slope) = log_gamma_and_slope(gamma), log_gamma_and_slope(gamma.sum())
                log_theta = slope - total_slope
                per_term = log_theta + term_weights.value[terms]
                highest = per_term.max(axis=1)
                likelihood = np.dot(counts, highest + np.log(np.exp(per_term - highest[:, None]).sum(axis=1)))
                out.append(likelihood + np.dot(alpha - gamma, log_theta) + log_gamma.sum() - log_total + constant)
                sizes.append(counts.sum())
            yield pa.record_batch([pa.array(out, pa.float64()), pa.array(sizes, pa.float64())], ["bound", "tokens"])

    constant = math.lgamma(alpha.sum()) - sum(map(math.lgamma, alpha))
    return bounds


def heldout_perplexity(model: DistributedLDAModel, vectors: DataFrame) -> float | None:
    """Negated variational lower bound on the log-likelihood of ``vectors``, per token; None without tokens.

    The bound is that of MLlib's ``logPerplexity``, which goes through the whole vocabulary
    for every document; here a document costs as much as it has terms.
    """
    local = local_model(model)
    weights = local.topicsMatrix().toArray()
    alpha = np.asarray(local.estimatedDocConcentration().toArray())
    eta = model.getTopicConcentration()
    log_weights, slope = log_gamma_and_slope(weights)
    log_sums, sum_slope = log_gamma_and_slope(weights.sum(axis=0))
    log_beta = slope - sum_slope
    n_terms, k = weights.shape
    topics = ((eta - weights) * log_beta).sum() + log_weights.sum() - n_terms * k * math.lgamma(eta)
    topics += k * math.lgamma(eta * n_terms) - log_sums.sum()

    term_weights = vectors.sparkSession.sparkContext.broadcast(log_beta)
    scored = local.transform(vectors).select("features", vector_to_array("topicDistribution").alias("mix"))
    each = scored.mapInArrow(_document_bounds(term_weights, alpha), "bound double, tokens double")
    bound, tokens = each.agg(F.sum("bound"), F.sum("tokens")).first()
    perplexity = -(bound + float(topics)) / tokens if tokens else math.nan
    return perplexity if math.isfinite(perplexity) else None


def topic_coherence(topic_words: DataFrame, documents: DataFrame) -> DataFrame:
    """``(topic, terms, coherence)``: how often each topic's top words share documents.

    Coherence sums ``ln((D(a, b) + 1) / D(a))`` over word pairs, ``a`` ranked above
    ``b``, where D counts the ``(doc_id, tokens)`` documents that hold all its words.
    """
    words = topic_words.select("topic", "rank", "term")
    ranks = (
        documents.select("doc_id", F.explode(F.array_distinct("tokens")).alias("term"))
        .join(F.broadcast(words), "term")  # a few words per topic
        .groupBy("doc_id", "topic")
        .agg(F.collect_list("rank").alias("ranks"))
    )
    # A word paired with itself gives the number of documents that hold it.
    together = (
        ranks.select("topic", "ranks", F.explode("ranks").alias("a"))
        .select("topic", "a", F.explode("ranks").alias("b"))
        .where("a <= b")
        .groupBy("topic", "a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    alone = together.where("a = b").select("topic", "a", F.col("n").alias("n_a"))
    pairs = words.select("topic", F.col("rank").alias("a")).join(words.select("topic", F.col("rank").alias("b")), "topic")
    scores = (
        pairs.where("a < b")
        .join(together, ["topic", "a", "b"], "left")
        .join(alone, ["topic", "a"])
        .groupBy("topic")
        .agg(F.sum(F.log((F.coalesce("n", F.lit(0)) + 1) / F.col("n_a"))).alias("coherence"))
    )
    ranked = words.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "term")))["term"].alias("terms"))
    return ranked.join(scores, "topic", "left").select("topic", "terms", F.coalesce("coherence", F.lit(0.0)).alias("coherence"))


def topic_similarity(new: DataFrame, old: DataFrame) -> DataFrame:
    """``(new_topic, old_topic, similarity)``: cosine of the term weights of two models' topics.

    Both sides hold ``(term, topic, weight)``. A term that only one model knows weighs 0 in
    the other; topics without a common term have no row.
    """
    def scaled(weights: DataFrame, name: str) -> DataFrame:
        lengths = weights.groupBy("topic").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
        share = F.col("weight") / F.col("length")
        # One length for each topic.
        return weights.join(F.broadcast(lengths), "topic").select(
            "term", F.col("topic").alias(f"{name}_topic"), share.alias(f"{name}_share")
        )

    both = scaled(new, "new").join(scaled(old, "old"), "term")
    cosine = F.least(F.sum(F.col("new_share") * F.col("old_share")), F.lit(1.0))
    return both.groupBy("new_topic", "old_topic").agg(cosine.alias("similarity"))


def pair_topics(similarity: list[list[float]]) -> list[int]:
    """The old topic for each new one, each used once, so that the similarities sum to the most.

    ``similarity[new][old]`` is square. The best sum is kept for every set of old topics,
    which suits models of up to about 20 topics.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in similarity:
        longer: dict[int, tuple[float, list[int]]] = {}
        for taken, (total, pairs) in best.items():
            for old, similar in enumerate(row):
                with_old = taken | 1 << old
                if with_old != taken and total + similar > longer.get(with_old, (-1.0, []))[0]:
                    longer[with_old] = (total + similar, [*pairs, old])
        best = longer
    (_, pairs), = best.values()
    return pairs


def save_model(model: DistributedLDAModel, vocabulary: DataFrame, folder: str) -> None:
    """Save the model, its vocabulary and its topic-count table into ``folder``.

    ``folder/model`` is MLlib's own format; ``folder/vocabulary`` and
    ``folder/topic_counts`` are ordinary Parquet tables that any job can query.
    """
    model.save(f"{folder}/model")
    vocabulary.select("term_id", "term", "n").write.parquet(f"{folder}/vocabulary")
    saved_topics_matrix(vocabulary.sparkSession, f"{folder}/model").write.parquet(f"{folder}/topic_counts")


def load_model(spark: SparkSession, folder: str) -> tuple[DistributedLDAModel, DataFrame]:
    """Load a model and its vocabulary saved by :func:`save_model`."""
    model = DistributedLDAModel.load(f"{folder}/model")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    return model, vocabulary


def read_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The ``(term_id, topic, weight)`` table written beside a saved model."""
    return spark.read.parquet(f"{folder}/topic_counts")
