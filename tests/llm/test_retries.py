"""Retrying a task that fails after processing its rows must not change any result."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from landfall.llm import jaccard, quality, warc
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose


def _fail_first_attempt(df):
    """`frame`, but the first attempt of every task that reads it fails after its last row."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test")

    return df.mapInArrow(fail_once, df.schema)


@pytest.fixture
def docs(spark):
    texts = [prose(n) for n in range(20)]
    return documents(
        spark, [*texts, *texts[:3], f"{texts[4]} more", (0, texts[0]), *EDGE_CASE_TEXTS]
    )


def test_retry_does_not_double_count_ngrams(docs):
    trusted_df = docs.where("doc_id < 5")
    assert quality.fit_log_ratios(
        _fail_first_attempt(docs), _fail_first_attempt(trusted_df)
    ) == quality.fit_log_ratios(docs, trusted_df)


def test_retry_does_not_double_count_jaccard_links(docs):
    linked_df = (
        jaccard.jaccard_join(_fail_first_attempt(docs))
        .where("n_links > 0")
        .select("doc_id", "class_id", "n_links")
    )
    pairs = [(1, 1), (21, 1), (2, 2), (22, 2), (4, 4), (23, 4)]
    assert_rows(
        linked_df, [(0, 0, 2), (0, 0, 2), (20, 0, 2), *((*pair, 1) for pair in pairs)]
    )


def test_retry_does_not_change_source_mix(spark, docs):
    expected = collect_rows(corpus_pipeline.mix_sources(spark, docs, ""))
    assert_rows(
        corpus_pipeline.mix_sources(spark, _fail_first_attempt(docs), ""), expected
    )


def test_retry_does_not_duplicate_warc_index_entries(docs, tmp_path):
    pages_df = docs.selectExpr(
        "doc_id AS page_id", "'http://a.test' AS url", "text AS html"
    )
    index_df = warc.write_archives(_fail_first_attempt(pages_df), str(tmp_path))
    expected = [
        (page_id, (html or "").encode()) for page_id, _, html in collect_rows(pages_df)
    ]
    assert_rows(
        warc.read_pages(index_df, index_df).select("page_id", "payload"), expected
    )
