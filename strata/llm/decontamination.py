"""Benchmark decontamination: find benchmark passages inside documents.

The benchmark's word windows are few and known, so their hashes are broadcast in
blocks of bounded size and every document is scanned once, in place, without a
shuffle. A hash hit counts only after its words have been compared.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.hashing import PLAIN_WORD, Words, text_chunks
from strata.llm.tables import written
from strata.session import read_table

WINDOW_WORDS = 13
#: A document is contaminated when at least one word in this many is hit.
CONTAMINATED_ONE_IN = 20
#: Benchmark characters in one broadcast block (about 100 MB in each worker); a larger benchmark takes several.
BLOCK_CHARS = 16_000_000

_SCAN_TYPE = "struct<n_words:bigint, spans:array<int>, items:array<string>>"


class WindowIndex:
    """Benchmark windows by word count: sorted hashes, and where each stands in the items' words.

    Takes about 25 bytes a window and the texts once, not the text of every window.
    """

    def __init__(self, items: list[tuple[object, str | None]], window: int):
        self.items = [None if i is None else str(i) for i, _ in items]
        found: dict[int, list[np.ndarray]] = defaultdict(list)
        texts, size = [], 0
        for number, (_, text) in enumerate(items):
            (_, offsets, data), *_ = text_chunks(pa.array([text], pa.string()), 1 << 62)
            words = Words(offsets, data, PLAIN_WORD)
            n = len(words.starts)
            if not n:
                continue
            k = min(window, n)
            texts.append(joined(words, 0, n))
            lengths = words.ends - words.starts + 1
            begins = size + np.cumsum(lengths) - lengths
            ends = begins[k - 1 :] + lengths[k - 1 :] - 1
            hashes = words.shingles(k)
            places = np.stack([begins[: n - k + 1], ends, np.full(n - k + 1, number)], axis=1)
            found[k].append(np.concatenate([hashes.view(np.int64)[:, None], places], axis=1))
            size += len(texts[-1])
        self._words = b"".join(texts)
        self.hashes, self._places = {}, {}
        for k, parts in found.items():
            rows = np.concatenate(parts)
            hashes = rows[:, 0].copy().view(np.uint64)
            order = np.argsort(hashes, kind="stable")
            self.hashes[k], self._places[k] = hashes[order], rows[order, 1:]
        self.seen = {k: _low_bits(v) for k, v in self.hashes.items()}

    def holders(self, k: int, value: np.uint64, text: bytes) -> set[str] | None:
        """Ids of the items with the window ``text``, whose hash is ``value``; None if no item has it."""
        first, last = np.searchsorted(self.hashes[k], value, "left"), np.searchsorted(self.hashes[k], value, "right")
        same = [n for begin, end, n in self._places[k][first:last].tolist() if self._words[begin:end] == text]
        return {self.items[n] for n in same if self.items[n] is not None} if same else None


_LOW = np.uint64((1 << 20) - 1)


def _low_bits(hashes: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << 20, bool)
    table[hashes & _LOW] = True
    return table


def joined(words: Words, first: int, k: int) -> bytes:
    return b" ".join(words.data[s:e].tobytes() for s, e in zip(words.starts[first : first + k], words.ends[first : first + k]))


def _scan(index: WindowIndex, texts: pa.Array) -> tuple[list[int], list[list[int]], list[set[str]]]:
    """Per row: number of words, merged hit word ranges as flat [from, to) pairs, and the items found."""
    n_words = np.zeros(len(texts), np.int64)
    spans: list[list[int]] = [[] for _ in range(len(texts))]
    items: list[set[str]] = [set() for _ in range(len(texts))]
    known_holders: dict[tuple[int, bytes], set[str] | None] = {}
    for row, offsets, data in text_chunks(texts):
        words = Words(offsets, data, PLAIN_WORD)
        n_words[row : row + len(offsets) - 1] = np.diff(words.row_first)
        hits: list[tuple[int, int, np.uint64]] = []
        for k, known in index.hashes.items():
            hashes = words.shingles(k)
            maybe = np.flatnonzero(index.seen[k][hashes & _LOW])
            at = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
            hits += [(int(i), k, hashes[i]) for i in maybe[known[at] == hashes[maybe]]]
        rows = np.searchsorted(words.row_first, [i for i, _, _ in hits], "right") - 1
        for (i, k, value), r in sorted(zip(hits, rows.tolist())):
            first = int(words.row_first[r])
            if i + k > words.row_first[r + 1]:
                continue
            text = joined(words, i, k)
            if (k, text) not in known_holders:
                known_holders[k, text] = index.holders(k, value, text)
            holders = known_holders[k, text]
            if holders is None:
                continue
            items[row + r] |= holders
            here = spans[row + r]
            if here and i - first <= here[-1]:
                here[-1] = max(here[-1], i - first + k)
            else:
                here += [i - first, i - first + k]
    return n_words.tolist(), spans, items


def _merge_spans(flat: list[int]) -> list[int]:
    out: list[int] = []
    for a, b in sorted(zip(flat[::2], flat[1::2])):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def _benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_chars: int):
    """Benchmark rows in blocks of about ``block_chars`` characters, one at a time."""
    total = benchmark.agg(F.sum(F.length(text_col))).first()[0] or 0
    n = total // block_chars + 1
    block = F.pmod(F.xxhash64(id_col, text_col), F.lit(n))
    for i in range(n):
        yield [(r[0], r[1]) for r in benchmark.where(block == i).select(id_col, text_col).collect()]


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs`` packed as ``doc``, with ``hits``: where benchmark windows occur in the text.

    Fields of ``hits``: ``n_words``, ``spans`` (flat [from, to) word ranges, merged) and
    ``items`` (sorted ids, as strings, of items with a window in the text).
    Words are runs of ASCII letters (case ignored), digits and non-ASCII
    characters. A window is ``window`` words of an item, or the whole of a shorter
    item. Null and empty texts have no words; items without words match nothing;
    an item without an id marks words but is not listed.

    A benchmark larger than one block takes a pass over the documents for each, so that
    a worker never holds more than one block.
    """
    sc = docs.sparkSession.sparkContext
    found = docs.select(F.struct("*").alias("doc"))
    text = F.col("doc")[text_col]
    for number, rows in enumerate(_benchmark_blocks(benchmark, id_col, item_text_col, block_chars)):
        shared = sc.broadcast(WindowIndex(rows, window))

        def scan(texts: pa.Array, before: pa.Array | None = None, shared=shared) -> pa.Array:
            n_words, spans, items = _scan(shared.value, texts)
            for i, old in enumerate(before.to_pylist() if before is not None else []):
                spans[i] = _merge_spans(old["spans"] + spans[i])
                items[i] |= set(old["items"])
            return pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(pa.int32())), pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                ["n_words", "spans", "items"],
            )

        if not number:
            hits = F.arrow_udf(lambda texts, scan=scan: scan(texts), _SCAN_TYPE).asNondeterministic()(text)
        else:
            found = written(found, "benchmark-hits")
            hits = F.arrow_udf(lambda texts, before, scan=scan: scan(texts, before), _SCAN_TYPE).asNondeterministic()(text, F.col("hits"))
        found = found.select("doc", hits.alias("hits"))
    return found


def hit_words(hits: Column) -> Column:
    """Number of words inside the hit ranges."""
    spans = hits["spans"]
    signed = F.transform(spans, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x).cast("long"))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda a, x: a + x)


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (n_hit * CONTAMINATED_ONE_IN >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without those of which at least a twentieth of the words lie in benchmark windows.

    All columns stay as they are, whatever their names; documents with a null or
    empty text stay.
    """
    packed = with_benchmark_hits(docs, benchmark)
    return packed.where(~is_contaminated(hit_words(F.col("hits")), F.col("hits.n_words"))).select("doc.*")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and whose."""
    docs, benchmark = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    found = with_benchmark_hits(docs.select("doc_id", "text"), benchmark)
    counted = found.select("doc.doc_id", "hits.n_words", hit_words(F.col("hits")).alias("n_hit"), "hits.items")
    return counted.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
