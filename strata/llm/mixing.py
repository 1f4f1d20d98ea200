"""Mixing sources to target weights.

Documents get hash-random keys. Within a source, the documents in key order are
taken until the source's budget of words is reached; sources that must give more
than they hold repeat whole passes first. The place where a source is cut follows
from prefix sums over key ranges, then over the keys of the one range that holds the
cut, so no task orders a whole source. Texts are never shuffled: the cuts, one row a
source, are joined to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import written
from strata.operators.ranking import dense_index
from strata.session import read_table

MAX_REPEATS = 3
#: Keys that agree above this bit form one of 4096 ranges, over which prefix sums run first.
KEY_RANGE_SHIFT = 52


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code-point order, null last."""
    return dense_index(sources, [F.col("source").asc_nulls_last()], "rank").select(
        "source", (1 + F.col("rank") % 3).cast("double").alias("weight")
    )


def fill_targets(sources: DataFrame, total: int, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: each source's share of ``total`` by ``weight``, at most ``max_repeats`` times its ``source_size``.

    What a full source cannot take is shared among the others by weight, until
    none is above its limit. Only two sums a pass reach the driver.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    full, level = -1, 0.0
    while True:
        is_full = (F.col("weight") * F.lit(level) >= limit) if full >= 0 else F.lit(False)
        n, taken, weight = sources.agg(
            F.count(F.when(is_full, 1)), F.sum(F.when(is_full, limit)), F.sum(F.when(~is_full, F.col("weight")))
        ).first()
        if n == full or not weight:
            return sources.withColumn("target", F.when(is_full, limit).otherwise(F.col("weight") * F.lit(level)))
        full, level = n, (total - (taken or 0.0)) / weight


def source_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source is cut: whole passes, the key of the cut, and the words still wanted there of those it holds."""
    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    size, goal = F.col("source_size"), F.floor("target")
    passes = F.when(size > 0, F.floor(goal / size)).otherwise(F.lit(0))
    goals = targets.withColumn("passes", passes).withColumn("rest", goal - F.col("passes") * size)

    ranges = sized.groupBy("source", "key_range").agg(F.sum("size").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("key_range")) - F.col("n")
    ranges = ranges.withColumn("before", before)
    cut_range = ranges.join(goals.select("source", "rest"), same_source(ranges, goals)).where(
        "before < rest and rest <= before + n"
    ).select(goals["source"].alias("source"), "key_range", (F.col("rest") - F.col("before")).alias("rest_here"))

    keys = sized.join(cut_range, same_source(sized, cut_range) & (sized["key_range"] == cut_range["key_range"]))
    keys = keys.groupBy(sized["source"], "rest_here", "key").agg(F.sum("size").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("key")) - F.col("n")
    cuts = keys.withColumn("before", before).where("before < rest_here and rest_here <= before + n").select(
        "source", F.col("key").alias("cut_key"), (F.col("rest_here") - F.col("before")).alias("wanted"), F.col("n").alias("held")
    )
    return goals.join(cuts, same_source(goals, cuts), "left").select(
        goals["source"], "source_size", "target", "passes", "cut_key", "wanted", "held"
    )


def mix_sources(docs: DataFrame, weights=cyclic_weights, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """Take words from ``docs`` so that sources share the whole by weight.

    ``weights`` turns a table of sources into ``source``, ``weight``. The result has
    one row per document: ``doc`` (all its columns), ``size`` (words),
    ``source_size``, ``target`` (of its source) and ``taken`` (words, repeats
    counted). The document at a source's cut is taken in part, so a source gives
    its target to the word; rows that repeat a ``doc_id`` share that part. A null
    source is a source. Texts without words take nothing. Reruns agree, whatever
    the partitioning.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    size = word_count(F.col("text"))
    sized = docs.select(F.col("source").cast("string").alias("source"), key.alias("key"), size.alias("size"))
    sized = written(sized.withColumn("key_range", F.shiftright("key", KEY_RANGE_SHIFT)), "document-sizes")
    sources = written(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    weighted = weights(sources.select("source"))
    weighted = sources.join(weighted, sources["source"].eqNullSafe(weighted["source"])).select(sources["*"], "weight")
    cuts = written(source_cuts(sized, fill_targets(written(weighted, "weighted-sources"), total, max_repeats)), "source-cuts")

    packed = docs.select(F.struct("*").alias("doc"), key.alias("key"), size.alias("size"))
    joined = packed.join(cuts, packed["doc.source"].cast("string").eqNullSafe(cuts["source"]))
    last_pass = (
        F.when(F.col("key") < F.col("cut_key"), F.col("size"))
        .when(F.col("key") == F.col("cut_key"), F.floor(F.col("size") * F.col("wanted") / F.col("held")))
        .otherwise(0)
    )
    taken = (F.col("passes") * F.col("size") + last_pass).cast("long")
    return joined.select("doc", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with all their columns but those named as the added ones:
    ``size``, ``source_size``, ``target`` and ``taken`` as in ``mix_sources``."""
    added = ["size", "source_size", "target", "taken"]
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in added]
    return mix_sources(docs).where("taken > 0").select(*kept, *added)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the words that a mix of all documents, weighted by source, takes of it."""
    return mix_sources(read_table(spark, root, "documents")).select("doc.doc_id", "size", "source_size", "target", "taken")
