"""Toxicity scores of whole texts, also where words are disguised.

Disguised words (1di0t, i d i o t, idiooot) are restored first: each sign may stand
for several letters, a repeated sign for one or two of them, and a spaced-out run may
hold several words. A Viterbi search takes the reading that is likeliest under a
character model counted over all documents. Plain words need no search. Signs at a word's
end may be letters (worthle$$) or decoration (w0rthless***), so both readings count.

The scorer is a short list of rules, learned from labelled documents: a word, or a start
that two different words of the text share, as the forms of one toxic word do. Copies of one toxic text count once, so that words which merely occur in
them aren't learned; weaker rules are taken only for documents that no other explains.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.hashing import ASCII_LOWER, text_chunks
from strata.llm.tables import written
from strata.session import read_table

#: Labelled documents that rules are learned from, at most.
TRAINING_DOCS = 12_000
#: Different toxic documents that a rule must explain anew.
MIN_SUPPORT = 3
MIN_PRECISION = 0.8
#: Enough of both to take a clue whatever other rules explain.
SURE_SUPPORT, SURE_PRECISION = 20, 0.95
TOXIC_FROM = 0.7
_PREFIXES = (4, 5, 6, 7)

#: Signs that stand for letters.
SIGNS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
_SIGN_COST, _REPEAT_COST, _BREAK_COST = -1.0, -1.5, -2.5
_SEPARATORS = " ._-"
#: Different signs and separators in a row at a word's end that may each be a letter or decoration.
DECORATION_SIGNS = 16

_WORD = re.compile(r"[^\W\d_]+")
_S = "[" + re.escape("".join(SIGNS)) + "]"
_L = "[a-z" + re.escape("".join(SIGNS)) + "]"
_DISGUISED = re.compile(
    rf"(?<!\w)(?:{_L}(?:[{_SEPARATORS}]{_L}){{3,}}(?!\w)|(?<!{_S})[a-z]*(?:{_S}+[a-z]|([a-z])\1\1){_L}*|[a-z]+{_S}+(?!\w))"
)


class CharacterModel:
    """Letter probabilities after the two letters before; 0 stands for everything but a-z."""

    def __init__(self, counts: np.ndarray):
        self._counts = counts
        pairs = counts.sum(axis=2, keepdims=True)
        after_one = counts.sum(axis=0) + 0.1
        backed_off = (after_one / after_one.sum(axis=1, keepdims=True))[None]
        self._log = np.log((counts + 2 * backed_off) / (pairs + 2)).tolist()
        self.restore = lru_cache(1 << 17)(self._restore)

    def __reduce__(self):
        return CharacterModel, (self._counts,)

    def _restore(self, seen: str) -> str:
        spaced = len(seen) > 2 and not any(c.isalnum() or c in SIGNS for c in seen[1::2])
        if spaced:
            seen = seen[::2]
        best: dict = {(0, 0): (0.0, ())}  # score and path, each step linked to the one before
        for run in re.finditer(r"(.)\1*", seen):
            sign, times = run[1], len(run[0])
            letters = [(c, _SIGN_COST) for c in SIGNS[sign]] if sign in SIGNS else [(sign, 0.0)]
            choices = [(c, cost + _REPEAT_COST * (times == 2)) for c, cost in letters]
            if times > 1:
                choices += [(2 * c, cost + _REPEAT_COST * (times > 2)) for c, cost in letters]
            if spaced:
                choices += [(" " + c, cost + _BREAK_COST) for c, cost in choices]
            after: dict = {}
            for (a, b), (score, path) in best.items():
                for letters, cost in choices:
                    x, y, total = a, b, score + cost
                    for c in letters:
                        z = ord(c) - 96 if c != " " else 0
                        total += self._log[x][y][z]
                        x, y = y, z
                    if (x, y) not in after or after[x, y][0] < total:
                        after[x, y] = total, (path, letters)
            best = after
        _, path = max(((score + self._log[a][b][0], path) for (a, b), (score, path) in best.items()), key=lambda x: x[0])
        read = []
        while path:
            path, letters = path
            read.append(letters)
        return "".join(reversed(read))


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    code = np.zeros(256, np.int32)
    code[97:123] = np.arange(1, 27)
    counts = np.zeros(27**3, np.int64)
    for batch in batches:
        for _, _, data in text_chunks(batch.column(0)):
            x = code[ASCII_LOWER[np.concatenate([[32, 32], data, [32, 32]]).astype(np.uint8)]]
            counts += np.bincount(x[:-2] * 729 + x[1:-1] * 27 + x[2:], minlength=27**3)
    at = np.flatnonzero(counts)
    yield pa.record_batch({"cell": pa.array(at, pa.int32()), "n": pa.array(counts[at], pa.int64())})


def character_model(docs: DataFrame, text_col: str = "text") -> CharacterModel:
    """Counts letter triples over all texts; at most 27 cubed sums reach the driver."""
    cells = docs.select(text_col).mapInArrow(_count_letters, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(27**3)
    for cell, n in cells:
        counts[cell] = n
    return CharacterModel(counts.reshape(27, 27, 27))


def _byte_table(signs: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(signs.encode())] = True
    return table


_IS_LETTER = _byte_table("abcdefghijklmnopqrstuvwxyz")
_IS_SIGN = _byte_table("".join(SIGNS))
_IS_SEPARATOR = _byte_table(_SEPARATORS)


def may_be_disguised(texts: pa.Array) -> np.ndarray:
    """False for the texts without any sign beside a letter, letter three times, or four spaced-out letters."""
    out = np.zeros(len(texts), bool)
    for row, offsets, data in text_chunks(texts):
        data = ASCII_LOWER[np.append(data, np.zeros(6, np.uint8))]
        letter, sign, gap = _IS_LETTER[data], _IS_SIGN[data], _IS_SEPARATOR[data]
        n = len(data) - 6
        found = sign[:n] & letter[1 : n + 1] | letter[:n] & sign[1 : n + 1]
        found |= letter[:n] & (data[:n] == data[1 : n + 1]) & (data[:n] == data[2 : n + 2])
        found |= gap[1 : n + 1] & gap[3 : n + 3] & gap[5 : n + 5] & (letter | sign)[2 : n + 2] & (letter | sign)[4 : n + 4]
        rows = np.searchsorted(offsets, np.flatnonzero(found), "right") - 1
        out[row + np.unique(rows)] = True
    return out


def undecorated(seen: str) -> Iterator[str]:
    """A disguised word, also without the signs at its end, as long as it stays disguised.

    The last ``DECORATION_SIGNS`` are taken off one by one, then all that are left.
    """
    yield seen
    for _ in range(DECORATION_SIGNS):
        shorter = seen.rstrip(seen[-1]) if seen[-1] in SIGNS or seen[-1] in _SEPARATORS else seen
        if shorter == seen or not _DISGUISED.match(shorter):
            return
        seen = shorter
        yield seen
    shorter = seen.rstrip("".join(SIGNS) + _SEPARATORS)
    if shorter != seen and _DISGUISED.match(shorter):
        yield shorter


def restored_words(texts: pa.Array, model: CharacterModel) -> Iterator[set[str]]:
    """Each text's distinct words in lower case, with disguised ones also as restored."""
    for text, disguised in zip(texts, may_be_disguised(texts)):
        text = (text.as_py() or "").lower()
        words = set(_WORD.findall(text))
        for found in _DISGUISED.finditer(text) if disguised else ():
            for seen in undecorated(found[0]):
                words.update(model.restore(seen).split())
        yield words


def starts(words: set[str], n: int) -> list[str]:
    """The first ``n`` letters of each longer word, marked with a dash."""
    return [w[:n] + "-" for w in words if len(w) > n]


def clues(words: set[str]) -> set[str]:
    """What rules are made of: words, and starts that at least two of the words have."""
    begun = Counter(start for n in _PREFIXES for start in starts(words, n))
    return words.union(start for start, times in begun.items() if times > 1)


def learn_rules(docs: DataFrame, labels: DataFrame, model: CharacterModel, max_docs: int = TRAINING_DOCS) -> tuple[dict[str, float], float]:
    """Rules with the share of toxic documents among those they match, and that share where no rule matches.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``. Of
    more labelled documents than ``max_docs``, those with the smallest hashed ids are
    used. Without toxic labels there are no rules.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = written(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs), "training-labels")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<string>")
    def clues_of(texts: pa.Array) -> pa.Array:
        return pa.array([list(clues(words)) for words in restored_words(texts, shared.value)], pa.list_(pa.string()))

    rows = docs.join(sample, "doc_id").select("doc_id", "toxic", clues_of.asNondeterministic()("text").alias("clues"))
    rows = written(rows, "training-clues")
    is_toxic = F.col("toxic") == 1
    n_docs, n_toxic = rows.agg(F.count(F.lit(1)), F.count(F.when(is_toxic, 1))).first()
    found = (
        rows.select("doc_id", "toxic", F.explode("clues").alias("clue"))
        .groupBy("clue")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(is_toxic, 1)).alias("n_toxic"), F.collect_set(F.when(is_toxic, F.col("doc_id"))).alias("ids"))
        .where((F.col("n_toxic") >= MIN_SUPPORT) & (F.col("n_toxic") >= MIN_PRECISION * F.col("n")))
        .select("clue", "n", "n_toxic", "ids")
        .collect()  # bounded by max_docs
    )
    # Copies of one text share most words, and so the smallest hashes of their words.
    smallest = [F.array_min(F.transform("clues", lambda c, seed=seed: F.xxhash64(c, F.lit(seed)))) for seed in range(3)]
    marks = {r[0]: r[1:] for r in rows.where(is_toxic).select("doc_id", *smallest).collect()}
    different = lambda ids: min(len({marks[i][k] for i in ids}) for k in range(3))

    prior = (n_toxic + 1) / (n_docs + 2)
    share = {r["clue"]: (r["n_toxic"] + prior) / (r["n"] + 1) for r in found}
    wrong = {r["clue"]: r["n"] - r["n_toxic"] for r in found}
    support = {r["clue"]: different(r["ids"]) for r in found}
    left = {r["clue"]: set(r["ids"]) for r in found if support[r["clue"]] >= MIN_SUPPORT}
    rules = {c: share[c] for c in left if support[c] >= SURE_SUPPORT and share[c] >= SURE_PRECISION}
    explained = set().union(*(left[c] for c in rules))
    while left := {c: rest for c, ids in left.items() if (rest := ids - explained) and different(rest) >= MIN_SUPPORT}:
        clue = max(left, key=lambda c: (len(left[c]) - 5 * wrong[c], not c.endswith("-"), len(c), c))
        rules[clue] = share[clue]
        explained |= left[clue]
    return rules, (n_toxic - len(explained) + 0.5) / (n_docs - len(explained) + 1)


def toxicity_score(spark: SparkSession, text: Column, model: CharacterModel, rules: dict[str, float], otherwise: float) -> Column:
    """A score from 0 to 1; null and empty texts score as texts that match no rule."""
    shared = spark.sparkContext.broadcast((model, rules))
    lengths = sorted({len(c) - 1 for c in rules if c.endswith("-")})

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model, rules = shared.value
        out = []
        for words in restored_words(texts, model):
            found = words & rules.keys()
            begun = Counter(start for n in lengths for start in starts(words, n) if start in rules)
            found.update(start for start, times in begun.items() if times > 1)
            clean = 1.0 - otherwise
            for clue in found:
                clean *= 1.0 - min(rules[clue], 0.999)
            out.append(1.0 - clean)
        return pa.array(out, pa.float64())

    return score.asNondeterministic()(text)


def scored_documents(docs: DataFrame, labels: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """Columns ``doc`` (all of the document's) and ``score``, learned from ``labels``.

    ``corpus`` holds the labelled documents where ``docs`` may not.
    """
    corpus = docs if corpus is None else corpus
    model = character_model(corpus)
    rules, otherwise = learn_rules(corpus.select("doc_id", "text"), labels.select("doc_id", "toxic"), model)
    score = toxicity_score(docs.sparkSession, docs["text"], model, rules, otherwise)
    return docs.select(F.struct("*").alias("doc"), score.alias("score"))


def is_held_out(doc_id: Column) -> Column:
    """One document in three, by the checksum of its id, is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score as toxic; learned from the labels that aren't held out.

    Null and empty texts stay, as do rows without an id; repeated rows stay or go
    together. An empty table gives no rows.
    """
    scored = scored_documents(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return scored.where(F.col("score") < TOXIC_FROM).select("doc.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Per document: whether it was held out from learning, its score, and the decision."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scored = scored_documents(docs.select("doc_id", "text"), labels.where(~is_held_out(F.col("doc_id"))))
    return scored.select(
        "doc.doc_id",
        is_held_out(F.col("doc.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
