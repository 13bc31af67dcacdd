"""Tests for the built-in corpus queries and the pipeline, using the sample tables."""

import re

import pytest

import corpus_pipeline
from landfall.llm import pieces, queries, queries_sql
from landfall.session import materialize
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    connect,
    documents,
    prose,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_rules, queries_sql.TEXT_METRICS),
        (queries.jaccard_join, queries_sql.NEAR_DUPLICATE_CLASSES),
        (queries.source_mix, queries_sql.SOURCE_SIZES),
        (queries.warc_round_trip, queries_sql.ARCHIVED_PAYLOADS),
    ],
    ids=["quality", "jaccard", "mix", "warc"],
)
def test_query_matches_reference_sql(spark, landing, query, sql):
    conn = connect(landing)
    assert_matches_sql(query(spark, landing).select(conn.sql(sql).columns), conn, sql)


@pytest.mark.parametrize(
    ("query", "rows", "is_right", "share"),
    [
        (
            queries.sentence_pieces,
            "true",
            "round_trip AND decoded_sha256 = sha256(text)",
            1,
        ),
        (queries.quality_rules, "NOT base_failed", "kept = (quality = 1)", 0.99),
        (queries.toxicity_scores, "held_out", "predicted = toxic", 0.97),
        (queries.language_id, "held_out", "lang_pred = lang", 0.98),
    ],
    ids=["pieces", "quality", "toxicity", "language"],
)
def test_query_meets_accuracy_threshold(spark, landing, query, rows, is_right, share):
    conn = connect(landing)
    conn.register("result", query(spark, landing).toArrow())
    counts = conn.sql("SELECT count(*), count(DISTINCT doc_id) FROM result").fetchall()
    assert counts == conn.sql("SELECT count(*), count(*) FROM documents").fetchall()
    ground_truth_join = (
        "result JOIN documents USING (doc_id) LEFT JOIN labels USING (doc_id)"
    )
    assert (
        conn.sql(
            f"SELECT avg(({is_right})::INT) FROM {ground_truth_join} WHERE {rows}"
        ).fetchall()[0][0]
        >= share
    )


def _tables(spark, folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    clean_texts = [prose(n, 20_000 if n == 29 else 120, 300) for n in range(30)]
    # The email address is synthetic, and the fourth text is deliberately corrupted.
    dirty_texts = [
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{prose(30, 120, 300)} ann@example.org",
        prose(31).replace(" ", " | "),
    ]
    rows = [
        *clean_texts,
        *dirty_texts,
        *EDGE_CASE_TEXTS,
        (2, clean_texts[2]),
        (None, clean_texts[3]),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "row key size")
    folder = _tables(spark, tmp_path, docs, [(n, 1) for n in range(20)])

    def run_stage(stage_index, input_df):
        output_df = materialize(
            corpus_pipeline.STAGES[stage_index][1](spark, input_df, folder), "stage"
        )
        assert stage_index == 4 or output_df.columns == docs.columns
        return output_df

    filtered_df = run_stage(0, docs)
    assert_rows(filtered_df.select("doc_id"), [(n,) for n in [*range(33), 2, None]])
    masked_df = run_stage(2, run_stage(1, filtered_df))
    expected_texts = [
        *clean_texts,
        dirty_texts[2].replace("ann@example.org", "[EMAIL]"),
    ]
    assert_rows(
        masked_df.select("text", "n_chars"),
        [(text, len(text)) for text in expected_texts],
    )
    mixed_df = run_stage(3, masked_df)
    decoded_rows = pieces.decode(
        run_stage(4, mixed_df), queries.piece_vocabulary()
    ).collect()
    assert_rows(
        mixed_df.select("text", "n_chars", "size"),
        [(row.text, len(row.text), row.size) for row in decoded_rows],
    )
    assert sum(len(row.text.split()) for row in decoded_rows) == int(
        1.5 * len(" ".join(expected_texts).split()) + 0.5
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, _tables(spark, tmp_path, documents(spark, []), [])
    )
    assert "piece_ids" in result_df.columns and result_df.collect() == []


def test_quality_plan_has_no_shuffles_or_python_udfs(spark, small_landing, capsys):
    queries.quality_rules(spark, small_landing).explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)
