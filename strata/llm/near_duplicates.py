"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document's set holds its distinct word shingles. The sketch keeps one register
per bucket: the number of leading zeros and a few mantissa bits of the bucket's
smallest hash. The job goes through narrow tables:

1. ``sketches``: set size, set identity and registers of every document. Documents
   with equal sets become one node, so thousands of copies cost one comparison.
2. Band keys over the registers name candidates. In every bucket of nodes that
   share a key, each node is compared with the bucket's most connected node, not
   with every other one.
3. Nodes that this leaves apart from others of their bucket are compared with the
   rest of it on their registers, in blocks.
4. A candidate is dropped when its estimated similarity stays well below the
   threshold, or when parity bits prove that the sets differ in too many shingles.
   The others are checked on the full sets, and confirmed links are followed to
   components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.hashing import SPACED_WORD, Words, mix, text_chunks
from strata.llm.tables import written
from strata.session import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8

BANDS = 32
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
#: Estimates may fall short of the true similarity; five standard errors of 160 registers.
ESTIMATE_SLACK = 0.15
#: Nodes of one bucket compared in one task at a time.
BLOCK_NODES = 2_000
#: Bits that tell of how many shingles each hashes to whether the number is odd.
PARITY_BITS = 2048

_SKETCH_TYPE = "struct<n:bigint, set_a:bigint, set_b:bigint, registers:binary, parity:binary>"


def row_shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row in ascending order: row numbers and hashes.

    A row with fewer than ``k`` words has its whole word sequence as one shingle.
    """
    hashes = words.shingles(k)
    first, n_words = words.row_first[:-1], np.diff(words.row_first)
    per_row = np.maximum(n_words - k + 1, 0)
    rows = np.repeat(np.arange(len(first)), per_row)
    starts = np.repeat(first - np.concatenate([[0], np.cumsum(per_row)[:-1]]), per_row) + np.arange(len(rows))
    hashes = hashes[starts]
    for n in range(1, k):
        short = np.flatnonzero(n_words == n)
        if len(short):
            rows = np.concatenate([rows, short])
            hashes = np.concatenate([hashes, words.shingles(n)[first[short]] ^ np.uint64(n)])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def compress(smallest: np.ndarray) -> np.ndarray:
    """A 16-bit register for each 64-bit minimum: leading zeros, then the bits after the first one."""
    exponent = np.frexp(smallest.astype(np.float64))[1]  # the number of significant bits, up to rounding
    exponent -= (smallest >> np.maximum(exponent - 1, 0).astype(np.uint64)) == 0
    zeros = np.uint64(64) - exponent.astype(np.uint64)
    shifted = np.where(zeros < 63, smallest << np.minimum(zeros + np.uint64(1), np.uint64(63)), 0).astype(np.uint64)
    return (np.minimum(zeros, 63) << np.uint64(MANTISSA_BITS) | shifted >> np.uint64(64 - MANTISSA_BITS)).astype(np.uint16)


def sketch_rows(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """Registers of each row from its distinct shingle hashes (rows ascending).

    A bucket takes the hashes whose upper half falls into it. Where a small set
    leaves a bucket empty, the register is the smallest of all the set's hashes
    under a function of that bucket's own.
    """
    out = np.zeros((n_rows, REGISTERS), np.uint16)
    if not len(rows):
        return out
    bucket = ((hashes >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    cell = rows * REGISTERS + bucket.astype(np.int64)
    order = np.argsort(cell, kind="stable")
    value, cell = mix(hashes + np.uint64(1))[order], cell[order]
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    out.reshape(-1)[cell[starts]] = compress(np.minimum.reduceat(value, starts))
    filled = np.zeros(n_rows * REGISTERS, bool)
    filled[cell[starts]] = True
    filled = filled.reshape(n_rows, REGISTERS)
    row_start = np.searchsorted(rows, np.arange(n_rows + 1))
    filled[np.diff(row_start) == 0] = True  # empty sets have no registers to fill
    for b in np.flatnonzero(~filled.all(axis=0)):
        lacking = np.flatnonzero(~filled[:, b])
        sizes = np.diff(row_start)[lacking]
        begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        take = np.repeat(row_start[lacking] - begins, sizes) + np.arange(sizes.sum())
        seeded = mix(hashes[take] ^ mix(np.full(1, b + 17, np.uint64)))
        out[lacking, b] = compress(np.minimum.reduceat(seeded, begins))
    return out


def parity_bits(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """Per row, whether an odd number of its shingles hashes to each bit.

    The bits in which two rows differ are at most as many as the shingles in which
    their sets differ.
    """
    bit = (mix(hashes + np.uint64(7)) % np.uint64(PARITY_BITS)).astype(np.int64)
    counts = np.bincount(rows * PARITY_BITS + bit, minlength=n_rows * PARITY_BITS)
    return np.packbits((counts & 1).astype(bool).reshape(n_rows, PARITY_BITS), axis=1)


def differ_too_much(parity_a: np.ndarray, parity_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the parity bits prove the similarity to be under ``percent``."""
    different = np.bitwise_count(parity_a ^ parity_b).sum(axis=-1, dtype=np.int64)
    return different * (100 + percent) > (100 - percent) * (n_a + n_b)


def _set_identity(hashes: np.ndarray, bounds: np.ndarray, seed: int) -> np.ndarray:
    """A number for each row's set that does not depend on order: the sum of its mixed hashes."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes ^ np.uint64(seed)), out=total[1:])
    return (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _sketch_udf(k: int):
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, set_a, set_b, registers, parity = [], [], [], [], []
        for _, offsets, data in text_chunks(texts):
            words = Words(offsets, data, SPACED_WORD)
            rows, hashes = row_shingles(words, k)
            n = len(offsets) - 1
            bounds = np.searchsorted(rows, np.arange(n + 1))
            sizes.append(np.diff(bounds))
            for seed, out in ((3, set_a), (5, set_b)):
                out.append(_set_identity(hashes, bounds, seed))
            registers += [r.tobytes() for r in sketch_rows(rows, hashes, n)]
            parity += [r.tobytes() for r in parity_bits(rows, hashes, n)]
        columns = [pa.array(_joined(x), pa.int64()) for x in (sizes, set_a, set_b)]
        columns += [pa.array(registers, pa.binary()), pa.array(parity, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n", "set_a", "set_b", "registers", "parity"])

    return F.arrow_udf(sketch, _SKETCH_TYPE).asNondeterministic()


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sets from their registers, less what compressed registers agree on by chance."""
    ratio = n_a / n_b
    chance = 0.16992 * 2.0**-MANTISSA_BITS * 4 * ratio / (1 + ratio) ** 2
    return ((a == b).mean(axis=-1) - chance) / (1 - chance)


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _parity(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, PARITY_BITS // 8)


def _may_link_udf(percent: int):
    def may_link(ra: pa.Array, rb: pa.Array, pa_: pa.Array, pb: pa.Array, na: pa.Array, nb: pa.Array) -> pa.Array:
        na, nb = na.to_numpy(), nb.to_numpy()
        like = estimated_similarity(_registers(ra), _registers(rb), na, nb) >= percent / 100 - ESTIMATE_SLACK
        return pa.array(like & ~differ_too_much(_parity(pa_), _parity(pb), na, nb, percent), pa.bool_())

    return F.arrow_udf(may_link, "boolean").asNondeterministic()


def _band_keys(registers: np.ndarray) -> np.ndarray:
    """A key for each band of each sketch, from the band's number and registers."""
    bands = registers.astype(np.uint64).reshape(-1, BANDS, BAND_REGISTERS)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_REGISTERS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i] + np.uint64(1))
    return out


def _band_keys_udf():
    def keys(registers: pa.Array) -> pa.Array:
        out = _band_keys(_registers(registers))
        flat = pa.array(out.reshape(-1).view(np.int64))
        return pa.ListArray.from_arrays(pa.array(np.arange(0, out.size + 1, BANDS), pa.int32()), flat)

    return F.arrow_udf(keys, "array<bigint>").asNondeterministic()


def _shingles_udf(k: int):
    def shingles(texts: pa.Array) -> pa.Array:
        sizes, set_a, lists = [[0]], [], []
        for _, offsets, data in text_chunks(texts):
            rows, hashes = row_shingles(Words(offsets, data, SPACED_WORD), k)
            bounds = np.searchsorted(rows, np.arange(len(offsets)))
            sizes.append(np.diff(bounds))
            set_a.append(_set_identity(hashes, bounds, 3))
            lists.append(hashes.view(np.int64))
        offsets = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
        sets = pa.ListArray.from_arrays(offsets, pa.array(_joined(lists), pa.int64()))
        return pa.StructArray.from_arrays([pa.array(_joined(set_a), pa.int64()), sets], ["node", "shingles"])

    return F.arrow_udf(shingles, "struct<node:bigint, shingles:array<bigint>>").asNondeterministic()


def _close_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches leave the threshold possible."""
    side = lambda s: nodes.select(F.col("node").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("n", "registers", "parity")))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .where(_may_link_udf(percent)("registers_a", "registers_b", "parity_a", "parity_b", "n_a", "n_b"))
        .select("a", "b")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    side = lambda s: sets.select(F.col("node").alias(s), F.col("shingles").alias(f"set_{s}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return both.where(100 * common >= percent * union).select("a", "b")


def _compare_apart(percent: int):
    """Compares a bucket's set-apart nodes with a block of its nodes; emits those that look linked.

    Two nodes meet in every bucket that they share, but are emitted only from that
    of their first common band.
    """

    def compare(table: pa.Table) -> pa.Table:
        node, part, n = (table.column(c).to_numpy() for c in ("node", "part", "n"))
        key = table.column("key")[0].as_py()
        registers, parity = _registers(table.column("registers")), _parity(table.column("parity"))
        bands = _band_keys(registers)
        here = int(np.flatnonzero(bands[0].view(np.int64) == key)[0])
        apart = table.column("apart").to_numpy(zero_copy_only=False)
        block = np.flatnonzero(~apart)
        a, b = [], []
        for i in np.flatnonzero(apart):
            others = block[(part[block] != part[i]) & (100 * np.minimum(n[block], n[i]) >= percent * np.maximum(n[block], n[i]))]
            others = others[~(bands[others, :here] == bands[i, :here]).any(axis=1)]
            like = estimated_similarity(registers[others], registers[i], n[others], n[i])
            others = others[like >= percent / 100 - ESTIMATE_SLACK]
            near = node[others[~differ_too_much(parity[others], parity[i], n[others], n[i], percent)]]
            a += [node[i]] * len(near)
            b += near.tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def near_duplicate_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Per document row: ``id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``part``.

    Two documents are linked when the Jaccard similarity of their shingle sets is
    at least ``similarity`` (in whole per cent). ``component_id`` is the smallest id
    reached over links, the document's own included. ``part`` numbers the group of
    linked texts. Words end at ASCII white space, and case is ignored for ASCII
    letters. A text with fewer than ``shingle_words`` words has them all as one
    shingle; null and empty texts have none, link with nothing and have no
    ``part``. A null id takes part in no link. Rows that repeat an id are linked
    each by its own text.
    """
    percent = round(100 * similarity)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = written(
        texts.select("id", F.xxhash64("text").alias("text_hash"), _sketch_udf(shingle_words)("text").alias("s"))
        .select("id", "text_hash", "s.*"),
        "document-sketches",
    )
    nodes = written(
        sketches.where("n > 0 and id is not null")
        .groupBy(F.col("set_a").alias("node"), "set_b")
        .agg(F.min("id").alias("first_id"), F.first("n").alias("n"), F.first("registers").alias("registers"), F.first("parity").alias("parity"))
        .drop("set_b"),
        "shingle-sets",
    )
    keyed = written(nodes.select("node", F.explode(_band_keys_udf()("registers")).alias("key")), "band-keys")
    shared_keys = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets = written(keyed.join(shared_keys, "key"), "shared-bands")
    sets = written(_candidate_sets(texts, nodes, buckets, shingle_words), "candidate-sets")

    # The node that shares most is the likeliest origin of its bucket's copies.
    weight = buckets.groupBy("node").agg(F.sum("members").alias("weight"))
    hubs = written(
        buckets.join(weight, "node").groupBy("key").agg(F.max_by("node", F.struct("weight", "node")).alias("hub")), "hubs"
    )
    to_hub = buckets.join(hubs, "key").where("node != hub")
    pairs = to_hub.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    links = written(_confirmed(_close_pairs(pairs, nodes, percent), sets, percent), "links-to-hubs")

    more = written(_apart_pairs(buckets, hubs, nodes, connected_components(links), percent), "pairs-apart")
    links = links.union(_confirmed(more, sets, percent))

    parts = nodes.join(connected_components(links), "node", "left").select(
        "node", "first_id", F.coalesce("component", "node").alias("part")
    )
    smallest = parts.groupBy("part").agg(F.min("first_id").alias("component_id"))
    placed = parts.join(smallest, "part").select(F.col("node").alias("set_a"), "part", "component_id")
    linked = F.col("id").isNotNull() & (F.col("n") > 0)
    return sketches.join(placed, "set_a", "left").select(
        "id",
        "text_hash",
        F.col("n").alias("n_shingles"),
        F.when(linked, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        F.when(linked, F.col("part")).alias("part"),
    )


def _candidate_sets(texts: DataFrame, nodes: DataFrame, buckets: DataFrame, k: int) -> DataFrame:
    """Full shingle sets of the nodes that share a band key with another."""
    ids = nodes.join(buckets.select("node").distinct(), "node").select(F.col("first_id").alias("id")).distinct()
    wanted = texts.join(ids, "id", "left_semi").select(_shingles_udf(k)("text").alias("s")).select("s.*")
    return wanted.dropDuplicates(["node"])


def _apart_pairs(buckets: DataFrame, hubs: DataFrame, nodes: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs that look linked although comparing with hubs left them in different components.

    Works bucket by bucket, on nodes outside the hub's component against all
    others, in blocks of bounded size whatever the bucket's size.
    """
    placed = buckets.join(parts, "node", "left").select("key", "node", "members", F.coalesce("component", "node").alias("part"))
    hub_parts = hubs.join(parts.withColumnRenamed("node", "hub"), "hub", "left").select(
        "key", F.coalesce("component", "hub").alias("hub_part")
    )
    placed = placed.join(hub_parts, "key").withColumn("apart", F.col("part") != F.col("hub_part"))
    outside = placed.where("apart").groupBy("key").agg(F.count(F.lit(1)).alias("n_apart"))
    members = placed.join(outside, "key").join(nodes.select("node", "n", "registers", "parity"), "node")
    blocks, apart_blocks = (F.ceil(F.col(c) / BLOCK_NODES).cast("int") for c in ("members", "n_apart"))
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    own = lambda n: F.pmod(F.hash("node"), n)
    columns = ["key", "node", "part", "n", "registers", "parity"]
    grid = members.select(*columns, F.lit(False).alias("apart"), own(blocks).alias("i"), every(apart_blocks).alias("j")).union(
        members.where("apart").select(*columns, "apart", every(blocks).alias("i"), own(apart_blocks).alias("j"))
    )
    found = grid.groupBy("key", "i", "j").applyInArrow(_compare_apart(percent), "a bigint, b bigint")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by at least 85 % equal three-word shingles, and which one of each group is kept."""
    docs = read_table(spark, root, "documents")
    found = near_duplicate_components(docs, shingle_words=3, similarity=0.85)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest ``doc_id``.

    All columns stay. Documents without words and those with a null id stay.
    """
    found = near_duplicate_components(docs, shingle_words=shingle_words, similarity=similarity)
    first = found.where("part is not null").groupBy("part").agg(F.min(F.struct("id", "text_hash")).alias("first"))
    packed = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash")
    )
    unlinked = found.where("part is null").select("id", "text_hash").distinct()
    grouped = packed.join(first.select("first.*"), ["id", "text_hash"], "left_semi").dropDuplicates(["id", "text_hash"])
    alone = packed.join(
        unlinked, packed["id"].eqNullSafe(unlinked["id"]) & (packed["text_hash"] == unlinked["text_hash"]), "left_semi"
    )
    return grouped.select("doc.*").unionByName(alone.select("doc.*"))
