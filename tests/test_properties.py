"""Property checks: laws that hold for any input and any partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import changes as C
from strata.operators import facets as FA
from strata.operators import records as R
from strata.operators import vectors as V
from strata.operators import vocabulary as voc

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

words = st.sampled_from(["a", "b", "c", "prod", "Prod", "prod ", ""])
patch = st.tuples(
    st.integers(0, 5),  # record id
    st.one_of(st.none(), words),
    st.one_of(st.none(), st.integers(-3, 3)),
    st.lists(st.sampled_from(["kind", "amount", "colour"]), max_size=2),
)


@SETTINGS
@given(st.lists(patch, max_size=25), st.integers(1, 6))
def test_upsert_is_idempotent_and_layout_free(spark, patches, parts):
    rows = [(seq, rid, kind, amount, set_null) for seq, (rid, kind, amount, set_null) in enumerate(patches)]
    p = spark.createDataFrame(rows, "seq long, id long, kind string, amount long, set_null array<string>")
    base = spark.createDataFrame([(0, "x", 1), (1, None, None)], "id long, kind string, amount long")
    once = C.upsert(base, p, "id", "seq", ["kind", "amount"])
    twice = C.upsert(once, p, "id", "seq", ["kind", "amount"])
    shuffled = C.upsert(base.repartition(parts), p.repartition(parts), "id", "seq", ["kind", "amount"])
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 9)), st.one_of(st.none(), st.floats(0, 1))), max_size=30))
def test_kept_and_deleted_rows_partition_the_table(spark, rows):
    df = spark.createDataFrame([(i, p, s) for i, (p, s) in enumerate(rows)], "id long, priority int, score double")
    kept = C.delete_where(df, "priority > 7 AND score < 0.5")
    removed = df.where(F.expr("priority > 7 AND score < 0.5"))
    assert kept.count() + removed.count() == df.count()
    assert kept.join(removed, "id").count() == 0


@SETTINGS
@given(st.lists(st.lists(words, max_size=8), min_size=1, max_size=12), st.integers(1, 5))
def test_decode_inverts_encode(spark, docs, parts):
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, tokens array<string>").repartition(parts)
    vocab = voc.index_vocabulary(voc.term_counts(df))
    decoded = {(r.doc_id, r.pos): r.term for r in V.decode_terms(V.encode_terms(df, vocab), vocab).collect()}
    expected = {(d, i): t for d, toks in enumerate(docs) for i, t in enumerate(toks)}
    assert decoded == expected


@SETTINGS
@given(st.lists(st.lists(words, max_size=5), max_size=20), st.integers(1, 6))
def test_facets_do_not_depend_on_partitioning(spark, tag_lists, parts):
    df = spark.createDataFrame([(i, t, i % 3) for i, t in enumerate(tag_lists)], "record_id long, tags array<string>, src long")
    a = FA.facet_nested(df, [("src", 100), ("tags", 2)]).collect()
    b = FA.facet_nested(df.repartition(parts), [("src", 100), ("tags", 2)]).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)
    c = R.count_matches(df, {"term": {"tags": "prod"}}).first()
    assert c.matches == sum(1 for t in tag_lists if "prod" in t)
