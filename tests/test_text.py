"""Tokenisers and token filters on hand-made edge cases."""

from pyspark.sql import functions as F

from strata.functions import text as TX


def _tokens(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r["x"] for r in df.select("i", expr(F.col("t")).alias("x")).orderBy("i").collect()]


EDGE_TEXTS = [
    "The Data data DATA",
    "word, word. word",
    "café naïve Straße",
    "foo_bar a1b2 don't",
    "left right tabs\there",
    "\U0001d400\U0001d401\U0001d402\U0001d403",
    "word ",
    "",
    None,
]


def test_whitespace_tokens_split_only_at_ascii_white_space(spark):
    got = _tokens(spark, EDGE_TEXTS, TX.whitespace_tokens)
    assert got[0] == ["the", "data", "data", "data"]
    assert got[1] == ["word,", "word.", "word"]
    assert got[4] == ["left right", "tabs", "here"]
    assert got[6] == ["word "]
    assert got[7] == [] and got[8] == []


def test_whitespace_tokens_lower_case_final_sigma(spark):
    assert _tokens(spark, ["ΟΔΟΣ"], TX.whitespace_tokens) == [["οδος"]]


def test_kept_file_tokens(spark):
    got = _tokens(spark, EDGE_TEXTS, TX.kept_file_tokens)
    assert got[0] == ["data", "data", "data"]
    assert got[1] == ["word"]
    assert got[2] == ["café", "naïve", "straße"]
    assert got[3] == []
    assert got[4] == ["tabs", "here"]
    assert got[5] == []  # letters above U+FFFF fail the test per UTF-16 unit
    assert got[6] == []
    assert got[7] == [] and got[8] == []


def test_length_counts_utf16_units(spark):
    # 'ab' + one supplementary character is 3 code points but 4 UTF-16 units
    got = _tokens(spark, ["ab\U0001d400 abc abcd"], lambda c: TX.keep_longer_than(TX.whitespace_tokens(c)))
    assert got == [["ab\U0001d400", "abcd"]]


def test_length_filter_is_idempotent(spark):
    once = _tokens(spark, EDGE_TEXTS[:7], lambda c: TX.keep_longer_than(TX.whitespace_tokens(c)))
    twice = _tokens(spark, EDGE_TEXTS[:7], lambda c: TX.keep_longer_than(TX.keep_longer_than(TX.whitespace_tokens(c))))
    assert once == twice


def test_regex_tokens(spark):
    got = _tokens(spark, EDGE_TEXTS, TX.regex_tokens)
    assert got[0] == ["the", "data", "data", "data"]
    assert got[1] == ["word", "word", "word"]
    assert got[2] == ["caf", "na", "ve", "stra", "e"]
    assert got[3] == ["foo_bar", "a1b2", "don", "t"]
    assert got[4] == ["left", "right", "tabs", "here"]
    assert got[5] == []
    assert got[6] == ["word"]
    assert got[7] == [] and got[8] == []
    assert _tokens(spark, [",a,,B;c_1-2,"], TX.regex_tokens) == [["a", "b", "c_1", "2"]]
