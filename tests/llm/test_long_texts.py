"""Odd and very long texts take time in proportion to their length, and encoded pages are read."""

import gzip
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import licences, toxicity, warc


def seconds(run, *args):
    began = time.thread_time()
    run(*args)
    return time.thread_time() - began


@pytest.mark.parametrize("part", ["<script>x", "<!-- x", "<p x", "<!-- x --><style>", "</script    "])
def test_unclosed_tags(part):
    assert seconds(warc.page_text, part * 40_000 + "<p>end") < 5
    assert warc.page_text(part * 3 + "<p>end").endswith("end")


def test_unseen_parts_go_and_unclosed_ones_stay():
    markup = "a<script>b</SCRIPT >c<!-- d --->e<style>f<script>g</style>h<scripted>i<noscript>j"
    assert warc.page_text(markup) == "a c e hij"


# Made up: runs of signs that might each be a letter.
@pytest.mark.parametrize("part", ["0 1 ", "01$", "$", ". ", "-a", "a$"])
def test_long_runs_of_signs(part):
    model = toxicity.CharacterModel(np.random.default_rng(1).integers(1, 9, (27, 27, 27)).astype(float))
    restore = lambda n: list(toxicity.restored_words(pa.array(["a1 " + part * n]), model))
    assert seconds(restore, 5_000) < 15


def test_licence_phrase_after_300_000_words(spark):
    text = F.concat(F.repeat(F.lit("some words and "), 100_000), F.lit("CC-BY"))
    docs = spark.range(1).select(F.lit(1).alias("doc_id"), text.alias("text"))
    began = time.time()
    assert [(r["label"], r["start"]) for r in licences.licence_places(docs, F.col("doc_id")).collect()] == [("cc-by", 300_000)]
    assert time.time() - began < 60


def response(headers: str, body: bytes) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{headers}\r\n\r\n".encode() + body
    return b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n" % len(http) + http


def chunks(data: bytes, n: int) -> bytes:
    return b"".join(b"%x;note\r\n%s\r\n" % (len(data[i : i + n]), data[i : i + n]) for i in range(0, len(data), n)) + b"0\r\n\r\n"


PAGE = "<p>café &amp; bar".encode()
RAW_DEFLATE = zlib.compress(PAGE, wbits=-15)


@pytest.mark.parametrize(
    "headers,body",
    [
        ("Transfer-Encoding: chunked", chunks(PAGE, 5)),
        ("Content-Encoding: gzip", gzip.compress(PAGE)),
        ("Transfer-Encoding: chunked\r\nContent-Encoding: GZIP", chunks(gzip.compress(PAGE), 7)),
        ("Content-Encoding: deflate", zlib.compress(PAGE)),
        ("Content-Encoding: deflate", RAW_DEFLATE),
        ("Content-Encoding: gzip", PAGE),
        ("Transfer-Encoding: chunked", PAGE),
    ],
)
def test_encoded_bodies_are_read(headers, body):
    assert warc.derive(response(headers, body))[1]["content"] == "café & bar"


def test_broken_codings_give_what_can_be_read():
    half = gzip.compress(b"<p>" + b"word " * 5000)[:40]
    assert warc.derive(response("Content-Encoding: gzip", half))[1]["content"].startswith("word")
    assert warc.derive(response("Transfer-Encoding: chunked", b"3\r\nabc\r\nzz"))[1]["content"] == "abc"
    assert warc.derive(response("Transfer-Encoding: chunked", b"0\r\n\r\n"))[1]["content"] == ""


def test_words_of_licence_search_are_found_fast(spark):
    excluded = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    text = F.concat(F.repeat(F.lit("plain wörds, 12 𝒶b\n"), 200), F.col("id").cast("string"))
    docs = spark.range(0, 4_000, 1, 8).select(text.alias("text"))

    def count(pattern):
        """The number of words and the least time of three runs."""
        times = []
        for _ in range(3):
            began = time.perf_counter()
            words = docs.agg(F.sum(F.regexp_count("text", F.lit(pattern)))).first()[0]
            times.append(time.perf_counter() - began)
        return words, min(times)

    (n_excluded, slow), (n_words, fast) = count(excluded), count(licences._WORD)
    assert n_words == n_excluded == 4_000 * 801
    assert 1.3 * fast < slow
