"""Token counts of whole texts, without making token ids.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with its
leading space, a run of digits, ...) and then splits each one on its own. Most
pre-tokens repeat, so every batch of documents becomes a table of pre-token
frequencies per document, and the pieces of each distinct pre-token are counted
once and joined to it. Counts are kept by the Python worker for its next batches.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.hashing import mix
from strata.session import read_table

#: Longest input that the counted model takes.
TOKEN_LIMIT = 1024
CHUNK_CHARS = 1 << 20
#: Distinct pre-tokens whose counts a worker keeps; beyond it starts anew.
KEPT_COUNTS = 4_000_000

_LETTER, _NUMBER, _OTHER, _SPACE, _UNKNOWN = range(5)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_BASE = np.uint64(0x9E3779B97F4A7C15)


class PieceCounter:
    """Counts the tokens of texts for one byte-level BPE tokenizer."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        if before.get("type") != "ByteLevel" or not before.get("use_regex", True) or before.get("add_prefix_space") or parts.get("normalizer"):
            raise ValueError("only byte-level BPE tokenizers without normalizer or prefix space are counted")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._specials = [t["content"] for t in parts.get("added_tokens", [])]
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)
        self._known = np.zeros(0, np.uint64)
        self._pieces = np.zeros(0, np.int64)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; a special token's string in a text is one token."""
        specials = np.zeros(len(texts), np.int64)
        parts, owner = [], []
        for i, text in enumerate(texts):
            cut = [text]
            for special in self._specials:
                if special in text:
                    cut = [x for part in cut for x in part.split(special)]
            specials[i] = len(cut) - 1
            parts += cut
            owner += [i] * len(cut)
        counts, first, size = [], 0, 0
        for i, part in enumerate(parts):
            size += len(part)
            if size >= CHUNK_CHARS or i == len(parts) - 1:
                counts.append(self._count_chunk(parts[first : i + 1]))
                first, size = i + 1, 0
        pieces = np.concatenate(counts) if counts else np.zeros(0)
        return specials + np.bincount(owner, weights=pieces, minlength=len(texts)).astype(np.int64)

    def _count_chunk(self, texts: list[str]) -> np.ndarray:
        joined = "".join(texts)
        code = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) for t in texts])
        starts = np.flatnonzero(self._pre_token_starts(joined, code, np.concatenate([[0], ends])))
        if not len(starts):
            return np.zeros(len(texts))
        stops = np.append(starts[1:], len(code))
        distinct, first, of = np.unique(_string_hashes(code, starts, stops), return_index=True, return_inverse=True)
        pieces = self._pieces_of(distinct, lambda new: [joined[starts[i] : stops[i]] for i in first[new]])
        return np.bincount(np.searchsorted(ends, starts, "right"), weights=pieces[of], minlength=len(texts))

    def _pieces_of(self, hashes: np.ndarray, strings) -> np.ndarray:
        at = np.searchsorted(self._known, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self._known)
        known[inside] = self._known[at[inside]] == hashes[inside]
        out = np.zeros(len(hashes), np.int64)
        out[known] = self._pieces[at[known]]
        new = np.flatnonzero(~known)
        if len(new):
            encoded = self._tokenizer.encode_batch_fast(strings(new), add_special_tokens=False)
            out[new] = [len(e) for e in encoded]
            if len(self._known) + len(new) > KEPT_COUNTS:
                self._known, self._pieces = hashes, out
            else:
                self._known = np.insert(self._known, at[new], hashes[new])
                self._pieces = np.insert(self._pieces, at[new], out[new])
        return out

    def _character_classes(self, code: np.ndarray) -> np.ndarray:
        classes = self._classes[code]
        if (unknown := classes == _UNKNOWN).any():
            together = lambda a, b: len(self._tokenizer.pre_tokenizer.pre_tokenize_str(a + b)) == 1
            for c in np.unique(code[unknown]):
                self._classes[c] = next((k for k, x in enumerate("a1.") if together(x, chr(c))), _SPACE)
            classes = self._classes[code]
        return classes

    def _pre_token_starts(self, text: str, code: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where pre-tokens start. They are runs of letters, digits or other signs, each with
        one blank before it, the white space that is left, and English contractions."""
        kind = self._character_classes(code)
        row_start = np.zeros(len(code) + 1, bool)
        row_start[bounds] = True
        space, blank = kind == _SPACE, code == 0x20
        start = row_start[:-1].copy()
        start[1:] |= (kind[1:] != kind[:-1]) & ~(blank[:-1] & ~space[1:])
        # The last of several white-space characters before a word stands by itself or with the word.
        start[:-1] |= space[:-1] & ~space[1:] & ~row_start[1:-1]
        for p in _find_all(text, "'"):
            if not row_start[p] and (kind[p - 1] == _OTHER or blank[p - 1]):
                continue
            for c in _CONTRACTIONS:
                if text.startswith(c, p) and not row_start[p + 1 : p + len(c)].any():
                    start[p + 1 : p + len(c)] = False
                    start[p + len(c) : p + len(c) + 1] = True
                    break
        return start


def _find_all(text: str, sign: str):
    at = text.find(sign)
    while at >= 0:
        yield at
        at = text.find(sign, at + 1)


def _string_hashes(code: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of character ranges, from sums of powers weighted by mixed characters."""
    index = np.arange(len(code), dtype=np.int64)
    within = index - np.repeat(starts, stops - starts)
    value = mix(mix(code.astype(np.uint64) + _BASE) + within.astype(np.uint64) * _BASE)
    return np.add.reduceat(value, starts)


_counters: dict[str, PieceCounter] = {}


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Tokens of ``text`` under the tokenizer file, without begin, end or padding tokens; 0 for null and empty texts."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())  # a file of a few MB
    name = os.path.abspath(tokenizer_path)

    def count(texts: pa.Array) -> pa.Array:
        from strata.llm import token_counts as kept

        if name not in kept._counters:
            kept._counters[name] = PieceCounter(definition.value)
        return pa.array(kept._counters[name].count([t or "" for t in texts.to_pylist()]), pa.int64())

    return F.arrow_udf(count, "bigint").asNondeterministic()(text)


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: bytes, tokens, and whether the tokens pass the limit.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, root, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
