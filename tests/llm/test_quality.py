import math
import random
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from landfall.llm import quality
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def _reference_metrics(text):
    words = regex.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\nx\r\nx\n \n \n",
        "go on " * 100_000,
    ]
    texts += ["".join(rng.choices("ab# \n", k=size)) for size in range(0, 400, 7)]
    metrics_df = documents(spark, texts).select(
        "doc_id", quality.text_metrics(F.col("text")).alias("of")
    )
    assert_rows(
        metrics_df.select("doc_id", "of.*"),
        [(n, *_reference_metrics(text)) for n, text in enumerate(texts)],
    )


def test_scores_are_mean_log_ratios_of_unigrams_and_bigrams(spark):
    texts = ["a b a", "a c!! c", "b", None]

    def extract_ngrams(text):
        tokens = regex.findall(quality.TOKEN, text or "")
        return [*tokens, *zip(tokens, [*tokens[1:], None])]

    target_counts = Counter(extract_ngrams(texts[0]))
    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    log_ratios = {
        ngram: math.log(
            (target_counts[ngram] + 1)
            / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 1)
        )
        for ngram in raw_counts
    }
    docs = documents(spark, texts)
    scored_df = quality.evaluate_quality(
        docs,
        quality.QualityRules(quality.fit_log_ratios(docs, docs.where("doc_id = 0"))),
    )
    expected = [
        sum(map(log_ratios.get, extract_ngrams(text)))
        / max(1, len(extract_ngrams(text)))
        for text in texts
    ]
    assert [row.score for row in scored_df.sort("doc_id").collect()] == pytest.approx(
        expected, abs=1e-4
    )


def test_filter_keeps_unseen_prose_and_drops_noisy_text(spark):
    clean_texts = [prose(seed, vocabulary=300) for seed in range(60)]
    # Deliberately corrupt the prose with symbols.
    noisy_texts = [
        prose(seed).replace(" ", separator)
        for seed, separator in enumerate([" | ", "!! ", "### "] * 3)
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *clean_texts,
                *noisy_texts,
                *EDGE_CASE_TEXTS,
                (None, clean_texts[0]),
                (0, clean_texts[0]),
            ],
        ),
        "score measures",
    )
    rules = quality.QualityRules(
        quality.fit_log_ratios(docs, docs.where("doc_id < 30"))
    )
    scored_df = quality.evaluate_quality(docs, rules)
    assert_rows(
        scored_df.where("NOT kept AND NOT base_failed").select("doc_id"),
        [(n,) for n in range(60, 69)],
    )
    assert_rows(
        quality.filter_by_quality(docs, rules),
        collect_rows(docs.where("doc_id < 60 OR doc_id IS NULL")),
    )


def test_base_thresholds_are_exact_and_empty_model_scores_zero(spark):
    empty_df = documents(spark, [])
    rules = quality.QualityRules(quality.fit_log_ratios(empty_df, empty_df, buckets=8))
    texts = [
        " ".join([*map(str, range(n_unique)), *["x"] * n_repeated])
        for n_unique, n_repeated in ((49, 0), (50, 0), (25, 25), (25, 26))
    ]
    scored_df = quality.evaluate_quality(documents(spark, texts), rules).select(
        "doc_id", "kept", "score"
    )
    assert_rows(
        scored_df, [(0, False, 0.0), (1, True, 0.0), (2, True, 0.0), (3, False, 0.0)]
    )
    assert quality.evaluate_quality(empty_df, rules).collect() == []
