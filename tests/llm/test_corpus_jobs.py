"""Corpus jobs against brute-force versions on small made-up documents with odd rows."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import decontamination, fingerprints, licences, mixing, near_duplicates, repeated_passages, toxicity, url_lists, warc
from strata.llm.token_counts import PieceCounter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key string"


def words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeéß"), 6)) for _ in range(n))


# Made up for these tests: copies, near copies, a shared passage, nulls, blanks, repeated rows and ids.
BASE = words(1, 200)
TEXTS = [
    (0, BASE), (1, BASE), (1, BASE), (2, BASE.replace(BASE.split()[50], "changed")), (3, None), (4, ""), (5, " \n"),
    (6, words(2, 90) + " " + words(3, 120)), (7, words(3, 120) + words(4, 10)), (8, "one two"), (9, "One two"),
    (10, "a" * 3000), (None, words(5, 40)), (11, words(6, 30_000)), (11, "All rights reserved. CC BY 4.0"), (12, "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if n % 5 == 0 else f"s{n % 3}", None, "clash", "clash") for n, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def low(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def shingles(text, k):
    w = re.findall(r"[^\x20\x09-\x0D]+", low(text))
    return {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


def test_near_duplicates_match_all_pairs(docs):
    got = {(r["id"], r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_components(docs, shingle_words=3, similarity=0.85).collect()}
    sets = [(i, shingles(t, 3)) for i, t in TEXTS]
    linked = lambda a, b: a and b and 100 * len(a & b) >= 85 * len(a | b)
    want = {(i, len(a), i if i is None else min(j for j, b in sets if j is not None and (j == i or linked(a, b)))) for i, a in sets}
    assert got == want


def test_one_of_each_group_stays(docs, no_docs):
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([0, 3, 4, 5, 6, 7, 8, 10, None, 11, 11, 12])
    assert near_duplicates.keep_one_of_each(no_docs).count() == 0


def test_parity_bits_never_rule_out_a_link():
    rng = np.random.default_rng(4)
    for n in (7, 100, 3000):
        a = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
        b = np.unique(np.concatenate([a[: int(n * 0.93)], rng.integers(0, 1 << 63, n // 20, dtype=np.uint64)]))
        bits = [near_duplicates.parity_bits(np.zeros(len(x), int), x, 1)[0] for x in (a, b)]
        percent = int(100 * len(np.intersect1d(a, b)) / len(np.union1d(a, b)))
        assert not near_duplicates.differ_too_much(*bits, len(a), len(b), percent)


def repeated_bytes(texts):
    strings = Counter(d[i : i + 400] for d in texts for i in range(len(d) - 399))
    out = []
    for d in texts:
        covered = np.zeros(len(d), bool)
        for i in range(len(d) - 399):
            if strings[d[i : i + 400]] > 1:
                covered[i : i + 400] = True
        out.append(covered)
    return out


def test_repeated_passages_match_every_string(spark, tmp_path, docs):
    some = docs.where("doc_id is null or doc_id != 11")
    some.write.parquet(f"{tmp_path}/documents.parquet")
    got = Counter(tuple(r) for r in repeated_passages.document_repeats(spark, str(tmp_path)).collect())
    rows = [(i, (t or "").encode()) for i, t in TEXTS if i != 11]
    want = Counter()
    for (i, d), covered in zip(rows, repeated_bytes([d for _, d in rows])):
        kept = np.frombuffer(d, np.uint8)[~covered].tobytes()
        spans = int((np.diff(np.concatenate([[0], covered.astype(int)])) == 1).sum())
        want[i, len(d), int(covered.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert got == want
    assert repeated_passages.remove_repeated_passages(docs).count() == len(TEXTS)


def test_strings_apart_in_shards_still_meet(spark, docs, monkeypatch):
    some = docs.where("doc_id in (0, 1, 2, 6, 7)")
    digest = lambda df: Counter((r["doc_id"], r["text"]) for r in df.collect())
    whole = digest(repeated_passages.remove_repeated_passages(some))
    monkeypatch.setattr(repeated_passages, "SHARD_CONTEXTS", 1)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 700)
    assert digest(repeated_passages.remove_repeated_passages(some)) == whole


def test_passages_of_over_fifty_words_go(spark):
    # Made up: passages of short words, so that 51 of them have under 400 bytes.
    short = lambda seed, n: " ".join(w[:4] for w in words(seed, n).split())
    own = [short(50 + i, 70) for i in range(6)]
    long, brief, signs = short(60, 51), short(61, 50), "".join(map(chr, range(0x4E00, 0x4E00 + 60)))
    texts = [f"{own[0]} {long}. {own[1]}", f"{own[2]} ({long}", f"{own[3]} {brief} x", f"{brief} {own[4]}", f"y{signs}", f"{own[5]} {signs}", None, long[:90]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeated_passages(docs, n_words=51).collect()}
    want = [f"{own[0]} . {own[1]}", f"{own[2]} (", *texts[2:4], "y", f"{own[5]} ", *texts[6:]]
    assert len(long.encode()) < 400 and got == dict(enumerate(want))


@pytest.mark.parametrize("parts", [1, 2])
def test_equal_runs_of_words_are_found_by_their_bytes(parts):
    # Made up: few different words and gaps, so that many runs of four words repeat.
    rng = np.random.default_rng(3)
    texts = ["".join(w + g for w, g in zip(rng.choice(["ab", "a", "é", "字"], 40), rng.choice([" ", ", "], 40))).rstrip(", ") for _ in range(6)]
    contexts, want, runs = [t.encode() for t in texts], [], Counter()
    for data in contexts:
        starts, ends, _ = repeated_passages.find_words(np.array([0, len(data)]), np.frombuffer(data, np.uint8))
        want.append([(a, b, data[a:b]) for a, b in zip(starts, ends[3:])])
        runs.update(x for _, _, x in want[-1])
    table = pa.table({"anchor": range(6), "context": range(6), "bytes": contexts, "copies": [1] * 6, "starts": [len(w) for w in want], "parts": [parts] * 6})
    got = repeated_passages.repeated_strings(table, n_words=4).to_pylist()
    inside = lambda pairs: {i for a, b in pairs for i in range(a, b)}
    for row, strings in zip(got, want):
        assert inside(zip(row["runs"][::2], row["runs"][1::2])) == inside((a, b) for a, b, x in strings if runs[x] > 1)
    assert sum(len(row["hashes"]) for row in got) == (len(runs) if parts > 1 else 0)


def test_runs_of_words_apart_in_shards_still_meet(spark, docs, monkeypatch):
    some = docs.where("doc_id in (0, 1, 2, 6, 7)")
    digest = lambda: Counter((r["doc_id"], r["text"]) for r in repeated_passages.remove_repeated_passages(some, n_words=51).collect())
    whole = digest()
    monkeypatch.setattr(repeated_passages, "SHARD_CONTEXTS", 1)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 700)
    assert digest() == whole


def test_suffix_ranks_order_prefixes():
    data = np.frombuffer(b"banana bandana banana" * 3, np.uint8)
    padded = data.tobytes() + bytes(20)
    prefixes = [padded[i : i + 20] for i in range(len(data))]
    rank = repeated_passages.suffix_ranks(data, 20)
    assert all((rank[i] < rank[j]) == (prefixes[i] < prefixes[j]) for i in range(len(data)) for j in range(len(data)))


def test_contaminated_documents_go(spark, docs):
    passage = " ".join(BASE.split()[20:60])
    items = spark.createDataFrame([(7, passage), (8, None), (None, "One, TWO"), (9, "")], "item_id long, text string")
    kept = decontamination.remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([3, 4, 5, 6, 7, 10, None, 11, 11, 12])
    hits = lambda **k: Counter(str(r) for r in decontamination.with_benchmark_hits(docs, items, **k).select("doc.doc_id", "hits.*").collect())
    assert hits() == hits(block_chars=50)
    nothing = decontamination.with_benchmark_hits(docs, items.limit(0))
    assert nothing.agg(F.sum(F.size("hits.items"))).first()[0] == 0


def test_hits_match_every_window(spark, tmp_path, docs, no_docs):
    shared = " ".join(BASE.split()[20:60])
    items = [(7, shared), (8, None), (None, "One, TWO"), (9, ""), (10, shared), (11, "ALL rights reserved"), (12, words(3, 13).title()), (12, "x y")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(t))
    windows = {}
    for i, t in items:
        w = plain(t)
        k = min(13, len(w))
        for j in range(len(w) - k + 1 if w else 0):
            windows.setdefault(tuple(w[j : j + k]), set()).update([] if i is None else [str(i)])
    want = Counter()
    for i, t in TEXTS:
        w, hit, found = plain(t), set(), set()
        for k in {len(x) for x in windows}:
            for j in range(len(w) - k + 1):
                if (x := tuple(w[j : j + k])) in windows:
                    hit.update(range(j, j + k))
                    found |= windows[x]
        names = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want[i, len(w), len(hit), len(found), names, bool(hit) and 20 * len(hit) >= len(w)] += 1
    assert Counter(tuple(r) for r in decontamination.document_contamination(spark, str(tmp_path)).collect()) == want


def test_mix_reaches_each_target(docs, no_docs):
    rows = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert Counter((r["doc"]["doc_id"], r["size"], r["taken"]) for r in rows) == Counter((r["doc"]["doc_id"], r["size"], r["taken"]) for r in again)
    taken, target = Counter(), {}
    for r in rows:
        assert r["taken"] <= 3 * r["size"]
        taken[r["doc"]["source"]] += r["taken"]
        target[r["doc"]["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 2 for s, t in target.items())
    assert abs(sum(target.values()) - sum(r["size"] for r in rows)) < 1e-6
    assert mixing.mixed_documents(no_docs).count() == 0


def test_licence_phrases(spark):
    texts = ["All rights reserved, all RIGHTS reserved.", "allrights reserved", None, "", "cc by", "LİCENSED", "Licensed under the new Apache License, Version 2.0"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r["row_key"], r["label"], r["start"]) for r in licences.licence_places(rows, F.col("doc_id")).collect()}
    assert {x for x in got if x[1] != "apache-2.0"} == {(0, "reserved", 0), (0, "reserved", 3), (4, "cc-by", 0)}
    assert {x[0] for x in got if x[1] == "apache-2.0"} == {6}


def test_short_licence_names(spark):
    texts = {
        "Licensed under the MIT License": {"mit"}, "Licensed under the Apache License 2.0.": {"apache-2.0"}, "GNU GPL v3": {"gpl"},
        "under the Apache License, Version 2.0": {"apache-2.0"}, "the license of MIT": set(), "an Apache License of 2 pages": set(),
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = licences.licence_places(rows, F.col("doc_id")).collect()
    assert [{r["label"] for r in got if r["row_key"] == i} for i in range(len(texts))] == list(texts.values())
    assert not any(r["exact"] for r in got)


def test_fingerprints_estimate_and_merge(spark):
    a, b = words(8, 900), words(9, 300)
    df = spark.createDataFrame([(a, a + " " + b), ("", "x")], "a string, b string")
    s = df.select(*(fingerprints.sketch(fingerprints.word_hashes(F.col(c))).alias(c) for c in "ab"))
    near, inside, n, same = s.select(
        fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b")),
        fingerprints.distinct_shingles(F.col("b")), fingerprints.merge(F.col("a"), F.col("b")) == F.col("b"),
    ).first()
    assert abs(near - 0.75) < 0.2 and inside > 0.7 and 800 < n < 1700 and same


def test_next_document_wraps_and_orders(spark):
    rows = [(i * 7 % 1000, f"t{i * 7 % 1000}") for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("tie", F.xxhash64("text"))
    got = {r["doc_id"]: r["next_text"] for r in fingerprints.with_next(df, "doc_id", "tie", ["text"]).collect()}
    assert got == {i: f"t{(i - 1) % 1000}" for i in range(1000)}


def test_toxicity_on_held_out_and_disguised_words(spark):
    # Made up: a "toxic" word marks the documents that carry the label.
    text = lambda i: words(100 + i, 30) + (" grumbly " if i % 4 == 0 else " ") + words(900 + i, 5)
    train = spark.createDataFrame([(i, text(i)) for i in range(120)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    new = spark.createDataFrame([(1, "so grumbly"), (2, "so gr-u-m"), (3, "g r u m b l y"), (4, "grumb1y"), (5, None), (6, ""), (7, "kind")], "doc_id long, text string")
    scores = {r["doc"]["doc_id"]: r["score"] for r in toxicity.scored_documents(new, labels, train).collect()}
    assert {i for i, s in scores.items() if s >= toxicity.TOXIC_FROM} == {1, 3, 4}
    assert all(0 <= s <= 1 for s in scores.values())


def test_token_counts_equal_the_tokenizer():
    from tokenizers import Tokenizer

    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
    rng = np.random.default_rng(5)
    parts = ["a", "Zé", "12", " ", "  ", "\n", "\t", "'s", "'rest", "'", "!", "漢", "😀", "́", "<|endoftext|>", "\x1c", "\x85", "ⅷ"]
    texts = ["", *("".join(rng.choice(parts, rng.integers(0, 15))) for _ in range(5000)), "a" * 20_000]
    want = [len(e.ids) for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    assert PieceCounter(definition).count(texts).tolist() == want


def test_warc_records_refer_to_their_source():
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<p>caf\xe9<script>x</script><p>A &amp; B"
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\nContent-Length: %d\r\n\r\n"
    metadata, text = warc.derive(head % len(http) + http + b"\r\n\r\n")
    assert text["content"] == "café\nA & B" and text["refers_to"] == metadata["refers_to"] == "<urn:uuid:1>"
    assert "http-header-content-type: text/html; charset=latin-1" in metadata["content"]
    assert f"Content-Length: {len(text['content'].encode())}\r\n" in text["headers"]
    assert warc.derive(None) == warc.derive(b"") == warc.derive(b"WARC/1.1\r\nWARC-Type: request\r\n\r\n") == []


def test_url_lists_hold_at_fetch_time(spark):
    changes = spark.createDataFrame(
        [("ads", "b.example", 10, True), ("ads", "b.example", 20, False), ("ads", "b.example", 30, True), ("bad", "c.example/x", 5, True), ("bad", None, 1, True)],
        "list string, pattern string, changed_at long, listed boolean",
    )
    urls = [("http://a.B.example/", 9), ("http://a.b.example:80/", 10), ("http://b.example", 20), ("http://b.example", 35), ("http://xb.example/", 35),
            ("http://c.example/xy", 6), ("http://c.example/y", 6), (None, 6), ("no address", 6), ("http://b.example", None)]
    got = url_lists.listed_captures(spark.createDataFrame(urls, "url string, fetched_at long"), changes).collect()
    want = [[], ["ads"], [], ["ads"], [], ["bad"], [], [], [], []]
    assert Counter((*r["capture"], *r["lists"]) for r in got) == Counter((*u, *w) for u, w in zip(urls, want))


def test_forms_of_one_word_are_a_clue():
    assert toxicity.clues({"zork", "zorkling", "zorkful", "zebra"}) == {"zork", "zorkling", "zorkful", "zebra", "zork-"}


def test_words_that_end_in_signs_have_both_readings(spark):
    # Made up: disguised words, and the plain ones that the character model learns from.
    plain = ["worthless idiot glass worthless idiot grass"] * 5
    model = toxicity.character_model(spark.createDataFrame([(t,) for t in plain], "text string"))
    seen = ["worthle$$", "so idi07!", "w0rthless***", "worthle$$!", "idiooot!", "i d i 0 t !", "in 455 of 2005"]
    want = ["worthless", "idiot", "worthless", "worthless", "idiot", "idiot", "in"]
    got = list(toxicity.restored_words(pa.array(seen), model))
    assert all(w in words for w, words in zip(want, got)), got
    assert got[-1] == {"in", "of"}
