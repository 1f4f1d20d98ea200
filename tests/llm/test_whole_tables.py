"""Corpus jobs over whole tables against brute-force versions, and the pipeline stage by stage."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from test_corpus_jobs import SCHEMA, low, words

import corpus_pipeline
from strata.llm import fingerprints, licences, mixing

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Made up for these tests.
LICENCE_TEXTS = [
    None, "", "  ", "CC BY", "cc-by, cc by!", "ccby cc", "All rights reserved. all RIGHTS\nreserved all rights", "the GNU General Public License, cc by 4.0",
    "general public licensé", "general public license", "public license general public license", "no licence at all", "cc by " * 3000,
]


def write_documents(spark, rows, folder):
    """Rows of (doc_id, text, source) as a table of documents with columns that other tables have too."""
    spark.createDataFrame([(i, t, "en", s, None, "clash", "clash") for i, t, s in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")


def shared_targets(sizes: dict) -> dict:
    """Each source's share of all words by weights 1, 2, 3, repeating; none above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / free for s in order}
        over = {s for s in order if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def test_targets_are_shared_by_weight(spark, tmp_path):
    lengths = {"b": [40, 700, 0, 3], "a": [5], "￮": [2, 2], "\U0001f600": [900, 1], None: [30, 60], "": [100], "B": [0]}
    rows = [(n * 10 + i, " \x0b".join(["w"] * k), s) for n, (s, ks) in enumerate(lengths.items()) for i, k in enumerate(ks)]
    write_documents(spark, [*rows, (None, None, "b"), rows[0]], tmp_path)
    sizes = {s: sum(ks) for s, ks in lengths.items()}
    sizes["b"] += 40
    want = shared_targets(sizes)
    source = {i: s for i, _, s in rows} | {None: "b"}
    got = mixing.source_mix(spark, str(tmp_path)).collect()
    assert Counter(r["doc_id"] for r in got) == Counter([i for i, _, _ in rows] + [None, 0])
    for r in got:
        s = source[r["doc_id"]]
        assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(want[s])
        assert 0 <= r["taken"] <= 3 * r["size"]


def test_exact_licence_phrases_match_every_place(spark, tmp_path):
    write_documents(spark, [(i, t, None) for i, t in enumerate(LICENCE_TEXTS)], tmp_path)
    want = set()
    for i, text in enumerate(LICENCE_TEXTS):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(text))
        places = [(j, label) for p, label in PHRASES.items() for j in range(len(w)) if w[j : j + len(p.split())] == p.split()]
        starts = [j for j, _ in places]
        want.add((i, len(w), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    got = licences.document_licences(spark, str(tmp_path)).collect()
    assert {tuple(r)[:6] for r in got} == want and len(got) == len(LICENCE_TEXTS)
    assert all(0 <= r["score"] <= 1 and set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) | {""} for r in got)


def test_edited_texts_take_the_start_of_the_next_document(spark, tmp_path):
    texts = {0: words(1, 300), 3: None, 4: "", 7: "ab", 8: "\U0001f600é" * 50, 9: words(1, 300), 40: words(2, 5000), -5: "x y z", 41: words(2, 4000)}
    write_documents(spark, [(i, t, None) for i, t in texts.items()], tmp_path)
    order = sorted(texts, reverse=True)
    got = {r["doc_id"]: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, following in zip(order, [*order[1:], order[0]]):
        text, other = texts[i] or "", texts[following] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + other[:third]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[0]["fingerprint"] == got[9]["fingerprint"] and got[3]["fingerprint"] == got[4]["fingerprint"]
    assert got[41]["near_next"] > 0.6 > 0.1 > got[40]["near_next"]


def test_each_stage_removes_its_own_and_keeps_the_rest(spark, tmp_path):
    # Made up: a "toxic" word marks the documents that carry the label.
    rows = [(i, words(100 + i, 30) + (" grumbly " if i % 4 == 0 else " ") + words(900 + i, 5), f"s{i % 2}") for i in range(120)]
    passage = words(5, 60)
    rows += [(500, rows[1][1], "s0"), (501, None, None), (502, "", "s1"), (503, "", "s1"), (504, "g r u m b l y", None)]
    rows += [(600 + i, f"{words(700 + i, 150)} {passage} {words(800 + i, 150)}", "s1") for i in range(2)]
    write_documents(spark, rows, tmp_path)
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    seen = " ".join(rows[5][1].split()[3:23])
    spark.createDataFrame([(1, seen), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {i: t for i, t, _ in rows}
    gone = [{*range(0, 120, 4), 504}, {500}, set(), {5}]
    for (name, stage), removed in zip(corpus_pipeline.STAGES, gone):
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        left = {i: t for i, t in left.items() if i not in removed}
        if name == "repeated passages":
            left |= {i: left[i].replace(passage, "") for i in (600, 601)}
        docs = docs.checkpoint()
        assert {r["doc_id"]: r["text"] for r in docs.collect()} == left, name
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in mixed} <= set(left) and all(r["taken"] > 0 and r["text"] == left[r["doc_id"]] for r in mixed)
    assert abs(sum(r["taken"] for r in mixed) - sum(len(t.split()) for t in left.values() if t)) <= 2

    empty = str(tmp_path / "empty")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tmp_path}/{name}.parquet").where(F.lit(False)).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
