"""Licence detection by diagonal voting.

Every pair of neighbouring words is hashed and joined to the word pairs of known
licence phrases. A match votes for a diagonal: the place in the document where the
phrase would start. A diagonal with all of a phrase's pairs is a whole occurrence;
neighbouring diagonals that together hold most of them are the phrase with words
added or left out. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import written
from strata.session import read_table

#: Phrases whose exact places are counted, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Well-known licence sentences, found also when a few words differ.
SENTENCES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution license": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "this work has been released into the public domain": "public-domain",
}
#: Short names of licences, found only with all their words.
NAMES = {
    "mit license": "mit",
    "apache license 2 0": "apache-2.0",
    "apache license version 2 0": "apache-2.0",
    "apache 2 0": "apache-2.0",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "gnu lgpl": "lgpl",
    "mozilla public license": "mpl",
    "creative commons attribution license": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "the public domain": "public-domain",
}
#: Share of a sentence's word pairs that a place must hold.
MIN_COVERAGE = 0.75
#: Words that may be added or left out between two matched parts of a sentence.
MAX_SHIFT = 3
#: Pairs of these words are in every text and don't vote.
_FUNCTION_WORDS = set("a and any are as be by for has in into is it of or the this to under with without you".split())


def _word_pairs(spark: SparkSession) -> DataFrame:
    """One row for each voting word pair of the phrases: a table of a few hundred rows."""
    rows = []
    for number, (text, label, exact, whole) in enumerate(
        [(t, l, True, True) for t, l in PHRASES.items()]
        + [(t, l, False, True) for t, l in NAMES.items()]
        + [(t, l, False, False) for t, l in SENTENCES.items()]
    ):
        words = text.split()
        pairs = [
            (i, a, b) for i, (a, b) in enumerate(zip(words, words[1:])) if whole or not {a, b} <= _FUNCTION_WORDS
        ]
        rows += [(number, label, exact, whole, len(pairs), i, a, b) for i, a, b in pairs]
    table = spark.createDataFrame(
        rows, "phrase int, label string, exact boolean, whole boolean, pairs int, place int, left string, right string"
    )
    return table.withColumn("pair", F.xxhash64("left", "right"))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case. Other letters may change, but never to an ASCII letter."""
    for letter in ("İ", "K"):  # their lower-case forms hold i and k
        text = F.replace(text, F.lit(letter), F.lit("ø"))
    return F.lower(text)


# Runs of letters, digits and all characters beyond ASCII. The same class written as excluded
# ranges is several times slower where many tasks share a JVM.
_WORD = r"[0-9a-z\x80-\x{10FFFF}]+"
_ANY_CASE_WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]+"


def licence_places(docs: DataFrame, row_key: Column) -> DataFrame:
    """Places of licence phrases: ``row_key``, ``label``, ``exact``, ``start`` (in words) and ``coverage``."""
    words = docs.select(row_key.alias("row_key"), F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD), F.lit(0)).alias("words"))
    after = F.slice("words", 2, F.size("words"))
    pair = F.zip_with("words", after, lambda a, b: F.struct(F.xxhash64(a, b).alias("pair"), a.alias("a"), b.alias("b")))
    pairs = words.where(F.size("words") > 1).select("row_key", F.posexplode(pair).alias("at", "p")).select("row_key", "at", "p.*")
    # The phrase table is part of this module, so its size is fixed.
    votes = pairs.join(F.broadcast(_word_pairs(docs.sparkSession)), "pair").where("a = left and b = right")
    bit = F.expr("shiftleft(1L, place)")
    diagonals = votes.groupBy("row_key", "phrase", "label", "exact", "whole", "pairs", (F.col("at") - F.col("place")).alias("start")).agg(
        F.bit_or(bit).alias("found")
    )
    diagonals = written(diagonals, "licence-diagonals")  # read twice below
    whole = diagonals.where("whole and bit_count(found) = pairs").select(
        "row_key", "label", "exact", F.col("start").cast("long").alias("start"), F.lit(1.0).alias("coverage")
    )
    order = Window.partitionBy("row_key", "phrase").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(order) > MAX_SHIFT, F.lit(True))
    spans = (
        diagonals.where("not whole")
        .withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(order))
        .groupBy("row_key", "phrase", "label", "exact", "pairs", "span")
        .agg(F.bit_or("found").alias("found"), F.min("start").cast("long").alias("start"))
        .withColumn("coverage", F.expr("bit_count(found) / pairs"))
        .where(F.col("coverage") >= MIN_COVERAGE)
    )
    return whole.union(spans.select("row_key", "label", "exact", "start", "coverage"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Per document: licence labels, the number and range of places of the exact phrases, and a score.

    The score is the best coverage of any phrase found, 0 without one. Null and
    empty texts have no words and no labels; rows that repeat both id and text
    have equal results.
    """
    docs = read_table(spark, root, "documents")
    row_key = F.xxhash64("doc_id", "text")
    exact = F.col("exact")
    found = licence_places(docs, row_key).groupBy("row_key").agg(
        F.count(F.when(exact, 1)).alias("n_base"),
        F.min(F.when(exact, F.col("start"))).alias("first_word"),
        F.max(F.when(exact, F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(exact, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("coverage").alias("score"),
    )
    n_words = F.coalesce(F.regexp_count("text", F.lit(_ANY_CASE_WORD)), F.lit(0)).cast("long")
    return (
        docs.select("doc_id", row_key.alias("row_key"), n_words.alias("n_words"))
        .join(found, "row_key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
            "first_word",
            "last_word",
            F.coalesce("base_labels", F.lit("")).alias("base_labels"),
            F.coalesce("labels", F.lit("")).alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )
