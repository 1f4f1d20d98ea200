"""Near-duplicate documents by SimHash fingerprints, linked at a small Hamming distance.

A fingerprint bit is set when it is set in over half of the text's shingle hashes.
Fingerprints are then joined on a grid instead of pair by pair:

1. Each fingerprint is embedded as the number of set bits in each of its 32 two-bit
   segments. Two fingerprints differ in at least as many bits as the Manhattan distance
   of their embeddings.
2. The segments form groups, so many that fingerprints within the wanted distance are at
   most 1 apart in one group. A grid cell holds the fingerprints with equal counts in one
   group. Each is resident in its own cells, and those with an even sum of counts also
   visit the cells next to theirs, which covers distances 0 and 1.
3. Residents of a cell are compared bit by bit with its residents and visitors. Large
   cells are compared in blocks, which different tasks take. A task returns enough links
   to connect what it found connected, not all pairs.

Documents with equal fingerprints are one node, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import connected_components
from strata.llm.tables import written
from strata.session import read_table, shuffle_partitions

SHINGLE_WORDS = 5
MAX_DISTANCE = 3
HASH_SEED = 42
SEGMENTS = 32
#: Rows of one cell compared in one task at a time, on each side.
BLOCK_ROWS = 2_000
#: Rows that one call compares, over many small cells.
BUCKET_ROWS = 50_000
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
_SLICE = 1 << 16

_LOW_BITS = np.uint64(0x5555555555555555)
#: For each byte value, which of its bits are set, the highest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text's word shingles, repeats counted; 0 without words."""
    words = text.lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    k = min(shingle_words, len(words))
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    after = np.cumsum(sizes)
    starts, ends = (after - sizes)[: len(words) - k + 1], after[k - 1 :] - 1
    byte_counts = np.zeros(8 * 256, np.int64)
    for i in range(0, len(starts), _SLICE):
        pairs = zip(starts[i : i + _SLICE].tolist(), ends[i : i + _SLICE].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in pairs], ">u8")
        places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 8 * 256, 256)
        byte_counts += np.bincount(places.reshape(-1), minlength=8 * 256)
    set_in = (byte_counts.reshape(8, 256) @ _BYTE_BITS).reshape(64)
    return int.from_bytes(np.packbits(2 * set_in > len(starts)).tobytes(), "big")


def _fingerprint_udf(shingle_words: int):
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = (fingerprint(t.as_py() or b"", shingle_words) for t in texts.cast(pa.large_binary()))
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return F.arrow_udf(fingerprints, "bigint").asNondeterministic()


def segment_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Set bits of each two-bit segment, packed in the segment's own place."""
    return fingerprints - (fingerprints >> np.uint64(1) & _LOW_BITS)


def segment_groups(max_distance: int) -> list[list[int]]:
    """Segments parted so that within ``max_distance`` in all means at most 1 in some group."""
    n = max_distance // 2 + 1
    return [list(range(i, SEGMENTS, n)) for i in range(n)]


def grid_cells(fingerprints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cells of each fingerprint: its position in the input, the cell, and whether it is resident there.

    A cell is named by its group's counts; 3, which no segment counts, fills the other places.
    """
    counts = segment_counts(fingerprints)
    rows = np.arange(len(counts))
    found: list[tuple[np.ndarray, np.ndarray, bool]] = []
    for group in segment_groups(max_distance):
        mask = np.uint64(sum(3 << 2 * i for i in group))
        home = counts & mask | ~mask
        found.append((rows, home, True))
        even = np.flatnonzero(np.bitwise_count(fingerprints & mask) % 2 == 0)
        for i in group:
            one = np.uint64(1 << 2 * i)
            here = home[even] >> np.uint64(2 * i) & np.uint64(3)
            found += [(even[here < 2], home[even[here < 2]] + one, False), (even[here > 0], home[even[here > 0]] - one, False)]
    resident = np.repeat([x[2] for x in found], [len(x[0]) for x in found])
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found]), resident


def _place_on_grid(max_distance: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            row, cell, resident = grid_cells(prints.view(np.uint64), max_distance)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell.view(np.int64)), pa.array(prints[row]), pa.array(resident)], ["cell", "fingerprint", "resident"]
            )

    return place


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as the links (a, b): each node with the smallest one that it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while (least[a] != least[b]).any():
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, least[a], low)
        np.minimum.at(least, least[b], low)
        least = least[least]
    own = least != np.arange(len(nodes))
    return nodes[own], nodes[least[own]]


def _compare_blocks(max_distance: int):
    """Compares, in each block (cell, i, j), every left row with every right one."""

    def compare(table: pa.Table) -> pa.Table:
        cell, i, j, prints = (table.column(c).to_numpy() for c in ("cell", "i", "j", "fingerprint"))
        left = table.column("left").to_numpy(zero_copy_only=False)
        order = np.lexsort((left, j, i, cell))
        cell, i, j, prints, left = (x[order] for x in (cell, i, j, prints, left))
        new = np.ones(len(cell), bool)
        new[1:] = (cell[1:] != cell[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])
        first = np.flatnonzero(new)  # a block's right rows come before its left ones
        block = np.cumsum(new) - 1
        n_right = np.bincount(block, weights=~left, minlength=len(first)).astype(np.int64)
        rows = np.flatnonzero(left)
        bits = prints.view(np.uint64)
        a, b = [], []
        for step in range(n_right.max(initial=0)):
            rows = rows[n_right[block[rows]] > step]
            other = first[block[rows]] + step
            near = np.bitwise_count(bits[rows] ^ bits[other]) <= max_distance
            near &= prints[rows] != prints[other]
            a.append(prints[rows[near]])
            b.append(prints[other[near]])
        a, b = stars(*(np.concatenate(x) if x else prints[:0] for x in (a, b)))
        return pa.table({"a": a, "b": b})

    return compare


def near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all values of ``fingerprint`` at most ``max_distance`` bits apart.

    ``prints`` has one row per different fingerprint, without nulls.
    """
    spark = prints.sparkSession
    cells = written(
        prints.select("fingerprint").mapInArrow(_place_on_grid(max_distance), "cell bigint, fingerprint bigint, resident boolean"),
        "grid-cells",
    )
    resident = F.sum(F.col("resident").cast("int"))
    shared = written(
        cells.groupBy("cell").agg(resident.alias("residents"), F.count(F.lit(1)).alias("members")).where("residents > 0 and members > 1"),
        "shared-cells",
    )
    rows = shared.agg(F.sum("members")).first()[0] or 0
    buckets = rows // BUCKET_ROWS + shuffle_partitions(spark)

    together = cells.join(shared, "cell")
    left_blocks, right_blocks = (F.ceil(F.col(c) / BLOCK_ROWS).cast("int") for c in ("residents", "members"))
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    own = lambda n: F.pmod(F.hash("fingerprint"), n)
    left = together.where("resident").select(
        "cell", "fingerprint", F.lit(True).alias("left"), own(left_blocks).alias("i"), every(right_blocks).alias("j")
    )
    right = together.select(
        "cell", "fingerprint", F.lit(False).alias("left"), every(left_blocks).alias("i"), own(right_blocks).alias("j")
    )
    dealt = left.union(right).withColumn("bucket", F.pmod(F.xxhash64("cell", "i", "j"), F.lit(buckets)))
    return dealt.groupBy("bucket").applyInArrow(_compare_blocks(max_distance), "a bigint, b bigint")


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Per document row: ``id``, ``fingerprint`` (64 bits as a long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id reached over links, the document's own
    included. Words end at ASCII white space, and case is ignored for ASCII letters. A
    text with fewer than ``shingle_words`` words has them all as one shingle. Null, empty
    and blank texts have fingerprint 0 and are linked like any other. A null id is never
    the smallest; rows that repeat an id are linked each by its own text.
    """
    prints = written(
        docs.select(F.col(id_col).cast("long").alias("id"), _fingerprint_udf(shingle_words)(F.col(text_col)).alias("fingerprint")),
        "fingerprints",
    )
    nodes = written(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "different-fingerprints")
    linked = connected_components(written(near_fingerprints(nodes, max_distance), "near-fingerprints"))
    parts = nodes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("part")
    )
    smallest = parts.groupBy("part").agg(F.min("first_id").alias("component_id"))
    placed = parts.join(smallest, "part").select("fingerprint", "component_id")
    return prints.join(placed, "fingerprint").select("id", "fingerprint", "component_id")


def simhash_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by three-word SimHash fingerprints that differ in three bits at most."""
    found = simhash_components(read_table(spark, root, "documents"), shingle_words=3)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
