"""Document fingerprints: bottom-k sketches of word shingles, in DataFrame functions.

A fingerprint holds the ``k`` smallest hashes of a text's distinct five-word
shingles, in ascending order. Fingerprints of parts merge into that of the whole, and
two of them estimate resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import read_table

SIZE = 64
SHINGLE_WORDS = 5
#: Documents in one block when neighbours in id order are paired.
BLOCK_ROWS = 250
MAX_BLOCKS = 65_536

_LOWEST = -(1 << 63)


def word_hashes(text: Column) -> Column:
    """Hashes of the text's words, which end at ASCII white space."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return F.transform(words, lambda word: F.xxhash64(word))


def sketch(hashes: Column, k: int = SIZE) -> Column:
    """The fingerprint of a text from its ``word_hashes``; a text with fewer than five words is one shingle."""
    at = lambda i: F.get(hashes, i)
    shingles = F.transform(
        F.slice(hashes, F.lit(1), F.size(hashes) - (SHINGLE_WORDS - 1)),
        lambda first, i: F.xxhash64(first, *(at(i + n) for n in range(1, SHINGLE_WORDS))),
    )
    short = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))
    return _smallest(F.array_distinct(F.when(F.size(hashes) >= SHINGLE_WORDS, shingles).otherwise(short)), k)


def _smallest(values: Column, k: int) -> Column:
    return F.slice(F.sort_array(values), 1, k)


def merge(a: Column, b: Column, k: int = SIZE) -> Column:
    """The fingerprint of two parts' shingles together."""
    return _smallest(F.array_union(a, b), k)


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of common shingles among all of both; 1 for two texts without words."""
    both = merge(a, b, k)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_shingles(a: Column, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, -1).cast("double") - float(_LOWEST)) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """The fingerprint as 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next(docs: DataFrame, id_col: str, order_hash: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` for each of ``columns``: its value in the next row by descending ``id_col``.

    Rows with equal ids follow by descending ``order_hash``, null ids come last, and
    the first row follows the last. Rows are dealt to blocks between quantiles of
    the id; each block also gets the first row of the block after it, so rows move
    once and no task orders the whole table.
    """
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(_LOWEST))
    narrow = docs.select(place.alias("place"), F.col(order_hash).alias("tie"))
    n_blocks = min(MAX_BLOCKS, narrow.count() // BLOCK_ROWS + 1)
    shares = [i / n_blocks for i in range(1, n_blocks)]
    bounds = sorted(set(narrow.agg(F.percentile_approx("place", shares, 20 * n_blocks)).first()[0] or [])) if shares else []
    block = _bounds_below(F.col("place"), bounds)
    firsts = {
        r["block"]: r["first"]
        for r in narrow.groupBy(block.alias("block")).agg(F.max(F.struct("place", "tie")).alias("first")).collect()
    }
    if not firsts:
        return docs.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    order = sorted(firsts, reverse=True)
    before = dict(zip(order, [order[-1], *order[:-1]]))
    table = lambda values, kind: F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>")
    every = range(len(bounds) + 1)
    first_place = table([firsts[b]["place"] if b in firsts else None for b in every], "bigint")
    first_tie = table([firsts[b]["tie"] if b in firsts else None for b in every], "bigint")
    block_before = table([before.get(b) for b in every], "int")

    dealt = docs.select(F.struct("*").alias("row"), place.alias("place"), F.col(order_hash).alias("tie")).withColumn("block", block)
    is_first = (F.get(first_place, F.col("block")) == F.col("place")) & (F.get(first_tie, F.col("block")) == F.col("tie"))
    own = F.struct(F.col("block").alias("block"), F.lit(False).alias("ahead"))
    ahead = F.struct(F.get(block_before, F.col("block")).alias("block"), F.lit(True).alias("ahead"))
    dealt = dealt.select("row", "place", "tie", F.explode(F.when(is_first, F.array(own, ahead)).otherwise(F.array(own))).alias("to"))
    window = Window.partitionBy("to.block").orderBy("to.ahead", F.desc("place"), F.desc("tie"))
    following = dealt.select("row", "to", *(F.lead(F.col("row")[c]).over(window).alias(f"next_{c}") for c in columns))
    return following.where("not to.ahead").select("row.*", *(f"next_{c}" for c in columns))


def _bounds_below(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``, by binary search."""
    if not bounds:
        return F.lit(0)
    array = F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda low, step: F.when(F.get(array, low + step - 1) <= value, low + step).otherwise(low)
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of edited texts, and how alike they are.

    The edited text is the document with its last third replaced by as much of the
    start of the next document, by descending ``doc_id``. Null texts are empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select("doc_id", text.alias("text"))
    docs = docs.withColumn("tie", F.xxhash64("text"))
    sketched = docs.withColumn("words", word_hashes(F.col("text"))).withColumn("sketch", sketch(F.col("words"))).drop("words")
    n_chars = F.length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - third), F.substring("next_text", F.lit(1), third))
    paired = with_next(sketched, "doc_id", "tie", ["text", "sketch"]).select(
        "doc_id", n_chars.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited")
    )
    paired = paired.withColumn("words", word_hashes(F.col("edited"))).withColumn("edited_sketch", sketch(F.col("words")))
    return paired.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
