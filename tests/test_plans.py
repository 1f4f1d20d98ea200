"""Physical plans: no Python in text work, pruned scans, no single-task numbering."""

import pytest

from strata.plans import file_topics, record_search


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")


@pytest.mark.parametrize(
    "query",
    [file_topics.tokenize_whitespace, file_topics.filter_token_letters, file_topics.term_counts],
)
def test_text_work_stays_in_the_jvm(spark, sf001, query):
    text = plan(query(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_record_scans_read_only_needed_columns(spark, sf001):
    text = plan(record_search.filter_range(spark, sf001))
    read_schema = text[text.index("ReadSchema:") :].split("\n")[0]
    assert "amount" in read_schema and "record_id" in read_schema
    for unused in ("tags", "attrs_json", "geo", "region"):
        assert unused not in read_schema


@pytest.mark.parametrize("query", [file_topics.index_vocabulary, file_topics.assign_doc_ids, record_search.scan_key_range])
def test_dense_numbering_uses_no_single_partition_exchange(spark, sf001, query):
    text = plan(query(spark, sf001))
    assert "SinglePartition" not in text


def test_per_parent_top_n_is_limited_before_the_shuffle(spark, sf001):
    text = plan(record_search.facet_nested(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_record_filters_reach_the_index_scan(spark, sf001):
    text = plan(record_search.filter_all(spark, sf001))
    pushed = text[text.index("PushedFilters:") :].split("]")[0]
    assert "kind" in pushed and "amount" in pushed
