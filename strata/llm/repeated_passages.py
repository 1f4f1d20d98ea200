"""Removal of passages that occur more than once, by suffix arrays.

Every byte covered by a 400-byte string that also starts elsewhere goes. Two equal
strings of that length choose the same anchor, the position of their smallest
100-byte hash, so repeats are looked for only around anchors whose 100 bytes occur
more than once. Equal strings also have 150 more equal bytes on one side of the anchor
at least, which rules out short common passages. The strings that chose one anchor lie
side by side; the bytes they
cover are the anchor's context. Contexts are dealt to shards by anchor, so that
equal strings meet, and equal contexts are merged first. An anchor with very many
contexts is dealt to several shards.

A shard's suffixes are sorted by Larsson-Sadakane refinement: ranks by the first 8
bytes become ranks by 16, 32 and so on, only where suffixes still tie. Suffixes that
tie at 400 bytes share them. Strings that are alone in their shard are then looked
up, by binary search, among the strings of the other shards of their anchor.

Passages can also be measured in words. The anchor of a run of words is then a shorter
run in it, and a shard's suffixes are sorted as sequences of words and the gaps between
them: those that tie over so many words share them, with all bytes in between.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.hashing import CHUNK_BYTES, PLAIN_WORD, SPACED_WORD, SubstringHashes, text_chunks
from strata.llm.tables import written
from strata.session import read_table

MATCH_BYTES = 400
ANCHOR_BYTES = 100
_GRAMS = MATCH_BYTES - ANCHOR_BYTES + 1
#: Of the bytes beside the anchor in a string, at least half lie on one side.
SIDE_BYTES = (MATCH_BYTES - ANCHOR_BYTES) // 2
#: Different contexts of one anchor that go to one shard.
SHARD_CONTEXTS = 1_000
SHARD_BYTES = 1 << 20
COMMON_KEYS = 1_000

_ANCHOR_TYPE = "array<struct<anchor:bigint, first:int, starts:int, size:int, left:bigint, right:bigint>>"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, by start, in two passes over blocks."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    to_here = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    from_here = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(from_here[:n], to_here[width - 1 : width - 1 + n])


def find_anchors(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of a chunk's rows: row, hash, start of the anchor's first string in bytes of the row, number
    of its strings, bytes that they cover, and the hashes of the anchor with the bytes on its left and on its
    right (0: too few in its strings)."""
    none = (np.zeros(0, np.int64),) * 7
    sizes = np.diff(offsets)
    if len(data) < MATCH_BYTES or not (sizes >= MATCH_BYTES).any():
        return none
    hashes = SubstringHashes(data)
    grams = hashes.windows(ANCHOR_BYTES)
    low = np.uint64(0xFFFFFFFF)
    position = np.arange(len(grams), dtype=np.uint64)
    # Of equal hashes in one string the last position wins, wherever the string stands.
    chosen = low - (sliding_minimum(grams & ~low | (low - position), _GRAMS) & low)
    rows = np.repeat(np.arange(len(sizes)), np.maximum(sizes - MATCH_BYTES + 1, 0))
    counts = np.maximum(sizes - MATCH_BYTES + 1, 0)
    starts = np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(len(rows))
    at = chosen[starts].astype(np.int64)
    head = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (rows[1:] != rows[:-1])]))
    tail = np.concatenate([head[1:], [len(rows)]]) - 1
    row, at = rows[head], at[head]
    first, last = starts[head], starts[tail]
    wide = hashes.windows(ANCHOR_BYTES + SIDE_BYTES).view(np.int64)
    left = np.where(at - first >= SIDE_BYTES, wide[np.maximum(at - SIDE_BYTES, 0)], 0)
    has_right = last + MATCH_BYTES - at - ANCHOR_BYTES >= SIDE_BYTES
    right = np.where(has_right, wide[np.minimum(at, len(wide) - 1)], 0)
    return row, grams[at].view(np.int64), first - offsets[row], last - first + 1, last - first + MATCH_BYTES, left, right


def find_anchors_by_slices(offsets: np.ndarray, data: np.ndarray, size: int = 2 * CHUNK_BYTES) -> tuple[np.ndarray, ...]:
    """``find_anchors``, with a very long row taken in slices; every string lies whole in one of them."""
    if len(offsets) != 2 or len(data) <= size + MATCH_BYTES:
        return find_anchors(offsets, data)
    found = []
    for begin in range(0, len(data) - MATCH_BYTES + 1, size):
        piece = data[begin : begin + size + MATCH_BYTES - 1]
        row, anchor, first, *others = find_anchors(np.array([0, len(piece)]), piece)
        found.append((row, anchor, first + begin, *others))
    return tuple(np.concatenate(x) for x in zip(*found))


def _anchors_udf(n_words: int | None):
    def anchors(texts: pa.Array) -> pa.Array:
        sizes, columns = [np.zeros(1, np.int64)], [[], [], [], [], [], []]
        for _, offsets, data in text_chunks(texts):
            row, *found = find_anchors_by_slices(offsets, data) if n_words is None else find_word_anchors(offsets, data, n_words)
            sizes.append(np.bincount(row, minlength=len(offsets) - 1))
            for column, x in zip(columns, found):
                column.append(x)
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        values = [pa.array(np.concatenate(c) if c else [], pa.int64()).cast(t) for c, t in zip(columns, types)]
        flat = pa.StructArray.from_arrays(values, ["anchor", "first", "starts", "size", "left", "right"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), flat)

    return F.arrow_udf(anchors, _ANCHOR_TYPE).asNondeterministic()


def suffix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Rank of every suffix by its first ``depth`` bytes; equal ranks mean equal bytes.

    Larsson-Sadakane: a suffix's rank by 2h bytes follows from the ranks by h
    bytes of itself and of the suffix h later. Suffixes alone in their rank are
    done. Bytes past the end are zeros. ``data`` may also hold other symbols, as
    numbers of more than one byte.
    """
    n = len(data)
    h = 8 if data.dtype == np.uint8 else 1
    padded = np.concatenate([data, np.zeros(8, data.dtype)])
    key = np.zeros(n, np.uint64)
    for i in range(h):
        key = key << np.uint64(8) | padded[i : n + i].astype(np.uint64)
    rank = np.zeros(n + depth, np.int64)
    order = np.argsort(key)
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    head = np.flatnonzero(new)
    rank[order] = np.repeat(head, np.diff(np.append(head, n))) + 1
    while h < depth:
        size = np.diff(np.append(head, len(order)))
        tied = np.repeat(size > 1, size)
        order = order[tied]
        if not len(order):
            break
        step = min(h, depth - h)
        key = rank[order] << 32 | rank[order + step]
        by_key = np.argsort(key)
        order, key = order[by_key], key[by_key]
        old = key >> 32
        index = np.arange(len(order))
        new = np.concatenate([[True], key[1:] != key[:-1]])
        group = np.concatenate([[True], old[1:] != old[:-1]])
        head = np.flatnonzero(new)
        group_start = np.maximum.accumulate(np.where(group, index, 0))
        value = old + np.maximum.accumulate(np.where(new, index, 0)) - group_start
        rank[order] = value
        h += step
    return rank[:n]


def word_symbols(starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> np.ndarray:
    """A number for each word and for each gap after a word, in turn; equal numbers mean equal bytes."""
    edges = np.append(np.stack([starts, ends], axis=1).reshape(-1), len(data)).astype(np.int64)
    buffers = [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)
    return pieces.dictionary_encode().indices.to_numpy().astype(np.int64)


def repeated_strings(table: pa.Table, n_words: int | None = None) -> pa.Table:
    """Finds the strings of a shard that occur at least twice in it.

    Returns for each context the byte ranges that they cover (flat [from, to) pairs) and,
    where the anchor has other shards, the hash of each different string with its first
    byte, or -1 if it is repeated here, and its end.
    """
    blobs = table.column("bytes").combine_chunks()
    copies, starts = table.column("copies").to_numpy(), table.column("starts").to_numpy().astype(np.int64)
    split = table.column("parts").to_numpy() > 1
    (_, offsets, data), *_ = text_chunks(blobs, 1 << 62)
    begins = np.concatenate([[0], np.cumsum(starts)[:-1]])
    row = np.repeat(np.arange(len(starts)), starts)
    start = np.arange(len(row)) - begins[row]
    if n_words is None:
        first = offsets[row] + start
        end = first + MATCH_BYTES
        string = suffix_ranks(data, MATCH_BYTES)[first]
    else:
        word_starts, word_ends, row_first = find_words(offsets, data)
        word = row_first[row] + start
        first, end = word_starts[word], word_ends[word + n_words - 1]
        string = suffix_ranks(word_symbols(word_starts, word_ends, data), 2 * n_words - 1)[2 * word]
    times = np.bincount(string, weights=copies[row])
    repeated = times[string] > 1
    from_row, to_row = first - offsets[row], end - offsets[row]
    runs = [covered_ranges(repeated[b : b + n], from_row[b : b + n], to_row[b : b + n]) for b, n in zip(begins, starts)]

    hashes, places, ends = ([[] for _ in runs] for _ in range(3))
    if split.any():
        some = np.flatnonzero(split[row])
        _, one = np.unique(string[some], return_index=True)
        one = some[one]
        values = SubstringHashes(data)(first[one], end[one]).view(np.int64)
        for r, s, e, alone, value in zip(row[one], from_row[one], to_row[one], ~repeated[one], values):
            hashes[r].append(int(value))
            places[r].append(int(s) if alone else -1)
            ends[r].append(int(e))
    return pa.table(
        {
            "anchor": table.column("anchor"),
            "context": table.column("context"),
            "runs": pa.array(runs, pa.list_(pa.int32())),
            "hashes": pa.array(hashes, pa.list_(pa.int64())),
            "places": pa.array(places, pa.list_(pa.int32())),
            "ends": pa.array(ends, pa.list_(pa.int32())),
        }
    )


def covered_ranges(flags: np.ndarray, begin: np.ndarray, end: np.ndarray) -> list[int]:
    """What each run of flagged strings covers, from the first one's begin to the last one's end, as flat pairs."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return np.stack([begin[edges[::2]], end[edges[1::2] - 1]], axis=1).reshape(-1).tolist()


def _merge_shards(table: pa.Table) -> pa.Table:
    """Strings alone in their shard that a binary search finds in another shard of the anchor."""
    anchor, value, place, end = (table.column(c).to_numpy() for c in ("anchor", "hash", "place", "end"))
    ordered = np.sort(value)
    found = np.searchsorted(ordered, value, "right") - np.searchsorted(ordered, value, "left") > 1
    take = np.flatnonzero(found & (place >= 0))
    return pa.table(
        {
            "anchor": anchor[take],
            "context": table.column("context").to_numpy()[take],
            "runs": pa.array([[int(p), int(e)] for p, e in zip(place[take], end[take])], pa.list_(pa.int32())),
        }
    )


def occurring_again(rows: DataFrame, key: str, copies: Column) -> DataFrame:
    """The rows whose ``key`` occurs more than once, where each row counts ``copies`` times.

    A shuffle would send all rows of a common key to one task. Keys with more than
    a share of 1 / COMMON_KEYS of these rows are fewer than COMMON_KEYS, so they are broadcast.
    """
    keys = rows.groupBy(key).agg(F.sum(copies).alias("copies"), F.count(F.lit(1)).alias("n")).where("copies > 1")
    keys = written(keys.select(key, "n"), f"repeated-{key}-keys")
    is_common = F.col("n") * COMMON_KEYS > (keys.agg(F.sum("n")).first()[0] or 0)
    common = F.broadcast(keys.where(is_common).select(key))
    others = rows.join(common, key, "left_anti").join(keys.where(~is_common).select(key), key, "left_semi")
    return rows.join(common, key, "left_semi").unionByName(others)


def _context(a: Column) -> Column:
    """The bytes that the strings of anchor ``a`` cover in ``text``."""
    cut = F.substring("text", a["first"] + 1, a["size"])
    return F.struct(a["anchor"].alias("anchor"), a["first"].alias("first"), a["starts"].alias("starts"), cut.alias("bytes"))


def repeated_spans(docs: DataFrame, n_words: int | None = None, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The texts with repeated passages and where these lie.

    Returns ``texts`` (``text_id``, ``text`` as bytes: one row per different text that
    may hold repeats) and ``spans`` (``text_id``, ``runs``: flat [from, to) pairs of
    bytes that repeated strings cover). Strings have ``n_words`` words, or 400 bytes where
    that is not given. ``text_id`` is ``xxhash64`` of the text. Equal texts in several
    rows repeat each other. Null texts and those too short for a string have no repeats.
    """
    shortest = MATCH_BYTES if n_words is None else n_words
    texts = docs.select(F.col(text_col).alias("text")).where(F.octet_length("text") >= shortest)
    anchors = written(
        texts.select(F.xxhash64("text").alias("text_id"), F.explode(_anchors_udf(n_words)("text")).alias("a")).select("text_id", "a.*"),
        "anchors",
    )
    # Equal texts have equal anchors, so each different text is looked up once, with its copies.
    different = written(
        occurring_again(anchors, "anchor", F.lit(1))
        .groupBy("text_id", "first", "anchor", "starts", "size", "left", "right")
        .agg(F.count(F.lit(1)).alias("copies")),
        "anchors-with-sides",
    )
    beside = different.select(
        "text_id", "first", "anchor", "starts", "size", "copies", F.explode(F.array("left", "right")).alias("side")
    ).where("side <> 0")
    shared = written(
        occurring_again(beside, "side", F.col("copies")).groupBy("text_id", "first").agg(
            *(F.first(c).alias(c) for c in ("anchor", "starts", "size", "copies"))
        ),
        "repeated-anchors",
    )
    by_text = shared.groupBy("text_id").agg(
        F.max("copies").alias("copies"), F.collect_list(F.struct("anchor", "first", "starts", "size")).alias("anchors")
    )
    wanted = shared.select("text_id").distinct()
    texts = written(
        texts.select(F.xxhash64("text").alias("text_id"), F.col("text").cast("binary").alias("text"))
        .join(wanted, "text_id", "left_semi")
        .dropDuplicates(["text_id"]),
        "texts-with-repeats",
    )
    contexts = written(
        texts.join(by_text, "text_id")
        .select("text_id", "copies", F.explode(F.transform("anchors", _context)).alias("c"))
        .select(
            "text_id", "copies", "c.anchor", "c.first", "c.starts", "c.bytes", F.xxhash64("c.bytes").alias("context")
        ),
        "contexts",
    )
    different = written(
        contexts.groupBy("anchor", "context").agg(
            F.first("starts").alias("starts"), F.first("bytes").alias("bytes"), F.sum("copies").alias("copies")
        ),
        "different-contexts",
    )
    parts = different.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / SHARD_CONTEXTS).alias("parts"))
    size = different.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    part = F.pmod("context", "parts")
    dealt = different.join(parts, "anchor").withColumn("shard", F.pmod(F.xxhash64("anchor", part), F.lit(shards)))
    sorted_shards = written(
        dealt.groupBy("shard").applyInArrow(
            lambda table: repeated_strings(table, n_words),
            "anchor bigint, context bigint, runs array<int>, hashes array<bigint>, places array<int>, ends array<int>",
        ),
        "sorted-shards",
    )
    strings = sorted_shards.where(F.size("hashes") > 0).select(
        "anchor",
        "context",
        F.explode(F.arrays_zip(F.col("hashes").alias("hash"), F.col("places").alias("place"), F.col("ends").alias("end"))).alias("s"),
    )
    merged = (
        strings.select("anchor", "context", "s.*").withColumn("range", F.pmod("hash", F.lit(4 * shards)))
        .groupBy("range").applyInArrow(_merge_shards, "anchor bigint, context bigint, runs array<int>")
    )
    found = sorted_shards.where(F.size("runs") > 0).select("anchor", "context", "runs").union(merged)
    placed = contexts.select("anchor", "context", "text_id", "first").join(found, ["anchor", "context"])
    moved = F.transform("runs", lambda x: x + F.col("first"))
    return texts, placed.select("text_id", moved.alias("runs")).groupBy("text_id").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def find_words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of a chunk's words in bytes, and each row's first word.

    White space parts words, punctuation at their ends is left out, and each Chinese
    or Japanese character is a word.
    """
    plain = np.flatnonzero(PLAIN_WORD[data])
    if not len(plain):
        return plain, plain, np.zeros(len(offsets), np.int64)
    parted = ~SPACED_WORD[data]
    parted[offsets[offsets < len(data)]] = True
    ideograph = np.concatenate([np.zeros(3, bool), (data >= 0xE3) & (data <= 0xE9)])
    new = np.diff(np.cumsum(parted)[plain], prepend=-1) != 0
    new |= ideograph[plain + 3] | ideograph[plain]
    first = np.flatnonzero(new)
    starts, ends = plain[first], plain[np.append(first[1:], len(plain)) - 1] + 1
    return starts, ends, np.searchsorted(starts, offsets)


def find_word_anchors(offsets: np.ndarray, data: np.ndarray, n_words: int) -> tuple[np.ndarray, ...]:
    """Like ``find_anchors``, for runs of ``n_words`` words."""
    starts, ends, row_first = find_words(offsets, data)
    counts = np.maximum(np.diff(row_first) - n_words + 1, 0)
    if not counts.any():
        return (np.zeros(0, np.int64),) * 7
    size = max(n_words // 4, 1)
    side = (n_words - size) // 2
    hashes = SubstringHashes(data)
    grams = hashes(starts[: len(starts) - size + 1], ends[size - 1 :])
    low = np.uint64(0xFFFFFFFF)
    position = np.arange(len(grams), dtype=np.uint64)
    chosen = low - (sliding_minimum(grams & ~low | (low - position), n_words - size + 1) & low)
    rows = np.repeat(np.arange(len(counts)), counts)
    run = row_first[rows] + np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = chosen[run].astype(np.int64)
    head = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (rows[1:] != rows[:-1])]))
    tail = np.append(head[1:], len(rows)) - 1
    row, at, first, last = rows[head], at[head], run[head], run[tail]
    before, after = np.maximum(at - side, 0), np.minimum(at + size + side, len(ends)) - 1
    left = np.where(at - first >= side, hashes(starts[before], ends[at + size - 1]).view(np.int64), 0)
    right = np.where(last + n_words - at - size >= side, hashes(starts[at], ends[after]).view(np.int64), 0)
    begin, end = starts[first], ends[last + n_words - 1]
    return row, grams[at].view(np.int64), begin - offsets[row], last - first + 1, end - begin, left, right


def removed_ranges(runs: list[int]) -> list[tuple[int, int]]:
    """The given byte ranges, merged and in order."""
    out: list[list[int]] = []
    for a, end in sorted(zip(runs[::2], runs[1::2])):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([a, end])
    return [(a, b) for a, b in out]


def _cut(data: bytes, ranges: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for r in ranges for x in r), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _whole_characters(data: bytes, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges without characters that they hold only in part."""
    out = []
    for a, b in ranges:
        while a < b and data[a] & 0xC0 == 0x80:
            a += 1
        while a < b < len(data) and data[b] & 0xC0 == 0x80:
            b -= 1
        if a < b:
            out.append((a, b))
    return out


def _removal_udf():
    def removal(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, runs.to_pylist()):
            data, ranges = text.as_buffer().to_pybytes(), removed_ranges(found)
            sha = hashlib.sha256(_cut(data, ranges)).hexdigest()
            out.append({"n_removed": sum(b - a for a, b in ranges), "n_spans": len(ranges), "kept_sha256": sha})
        return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))

    return F.arrow_udf(removal, "struct<n_removed:bigint, n_spans:bigint, kept_sha256:string>").asNondeterministic()


def _kept_text_udf():
    def kept(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, runs.to_pylist()):
            data = text.as_buffer().to_pybytes()
            out.append(_cut(data, _whole_characters(data, removed_ranges(found))).decode())
        return pa.array(out, pa.string())

    return F.arrow_udf(kept, "string").asNondeterministic()


def remove_repeated_passages(docs: DataFrame, n_words: int | None = None) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and ``n_chars`` counted anew where there is one.

    Passages have at least ``n_words`` words, or 400 bytes where that is not given.
    Every row stays, also one that loses its whole text; a character of which only
    some bytes repeat stays whole.
    """
    texts, spans = repeated_spans(docs, n_words)
    kept = _kept_text_udf()("text", "runs")
    cut = written(texts.join(spans, "text_id").select("text_id", kept.alias("kept")), "cut-texts")
    packed = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_id")).join(cut, "text_id", "left")
    text = F.coalesce("kept", "doc.text")
    new = {"text": text, "n_chars": F.when(F.col("kept").isNull(), F.col("doc.n_chars")).otherwise(F.length("kept"))} if (
        "n_chars" in docs.columns
    ) else {"text": text}
    return packed.select(*(new[c].alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its bytes lie in passages that occur elsewhere, and a digest of the rest."""
    docs = read_table(spark, root, "documents")
    texts, spans = repeated_spans(docs)
    cut = texts.join(spans, "text_id").select("text_id", _removal_udf()("text", "runs").alias("r")).select("text_id", "r.*")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_id"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole")
    )
    return rows.join(written(cut, "removals"), "text_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
    )
