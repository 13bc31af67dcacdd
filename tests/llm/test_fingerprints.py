from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.llm.fingerprints import WeightedSampler, estimate_similarity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


@pytest.mark.parametrize("ngram", [1, 2])
def test_sample_collision_rate_matches_weighted_jaccard_similarity(spark, ngram):
    pairs = [
        ("a a a a a", "a a"),
        ("a " * 90 + "b " * 10, "a " * 10 + "b " * 90),
        (prose(1, 500, 50), prose(2, 700, 50)),
        (prose(3), prose(3) + " " + prose(4)),
        ("all their own", "none in common"),
    ]

    def compute_weighted_jaccard(*texts):
        left, right = (
            Counter(zip(*(text.split()[n:] for n in range(ngram)))) for text in texts
        )
        return (left & right).total() / (left | right).total()

    sampler = WeightedSampler(samples=16_384, ngram=ngram)
    similarity_col = estimate_similarity(
        *(sampler.fingerprint(F.col(side)) for side in ("left", "right"))
    )
    actual = [
        similarity
        for (similarity,) in spark.createDataFrame(pairs, ["left", "right"])
        .select(similarity_col)
        .collect()
    ]
    assert actual == pytest.approx(
        [compute_weighted_jaccard(*pair) for pair in pairs], abs=0.015
    )


def test_fingerprint_uses_full_text_and_is_independent_of_other_rows(spark):
    def compute_fingerprints(texts):
        docs = with_conflicting_columns(
            documents(spark, [(None, text) for text in texts]), "fingerprint"
        )
        return [
            bytes(fingerprint)
            for (fingerprint,) in docs.select(
                WeightedSampler().fingerprint(F.col("text"))
            ).collect()
        ]

    long_text = prose(0, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "b a a",
        " a\tb a",
        long_text,
        f"{long_text} {'end ' * 50_000}",
    ]
    actual = compute_fingerprints(texts)
    assert compute_fingerprints([prose(1), *reversed(texts), *texts])[1:] == [
        *reversed(actual),
        *actual,
    ]
    assert actual[:3] == compute_fingerprints(EDGE_CASE_TEXTS[:3]) == [bytes(128)] * 3
    assert actual[-4] == actual[-3] and len(set(actual)) == len(texts) - 3
    assert compute_fingerprints([]) == []
