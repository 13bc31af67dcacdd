"""Every name, address, number and credential here is made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from landfall.llm import pii, queries, weak_labels
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def _is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


BASE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda span, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda span, digits: max(map(int, span.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda span, digits: 13 <= len(digits) <= 19 and _is_luhn_valid(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span, digits: 9 <= len(digits) <= 15,
    ),
}
MASKING_CASES = {
    "🙂 write to ann.b@mail.example.com now": "🙂 write to [EMAIL] now",
    "ann [at] example [dot] org": "[EMAIL]",
    "call +1 (414) 555-7134 or (212) 555-0187.": "call [PHONE] or [PHONE].",
    "4111 1111 1111 1111\n10.0.0.255": "[CARD]\n[IP]",
    "+4222222222222": "[PHONE]",
    "a@10.0.0.1_b@c.de": "[EMAIL][EMAIL]",
    "Dear Maria Quill, ship to 12 Mill Road": "Dear [NAME], ship to [ADDRESS]",
    "seen by Dr. Zorn Velt today": "seen by Dr. [NAME] today",
    "ssn 078-05-1120 password=0a1b2c3d4e5f6a7b8c": "ssn [SSN] password=[SECRET]",
}
NON_PII_TEXTS = [
    "the General Public License",
    "order 1234567890123456",
    "version 1.2.300.4",
    "commit 0a1b2c3d4e5f6a7b8c9d",
]


def _find_base_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii(
        documents(spark, [*MASKING_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS])
    )


def test_base_spans_match_reference_regexes(spark, model):
    fragments = ["a", "@", "b.c", ".", "+", "-", " ", "_", "🙂", "("]
    fragments += ["1.2", "0255", "256", "4111111111111111", "+49 30", "77"]
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *MASKING_CASES,
        *("".join(rng.choices(fragments, k=60)) for _ in range(400)),
        "1.1.1.1 " * 300,
    ]
    actual = pii.find_pii(documents(spark, texts), model).selectExpr(
        "doc_id", "inline(spans)"
    )
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in _find_base_spans(text)
    ]
    assert {pii_type for _, pii_type, *_ in expected} == set(BASE_RULES)
    assert_rows(actual.where("is_base").drop("is_base"), expected)


def test_redact_masks_pii_and_preserves_other_data(spark, model):
    long_texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 100_000,
        "Ab " * 50_000,
        prose(0, 50_000),
    ]
    cases = MASKING_CASES | {
        text: text for text in [*NON_PII_TEXTS, *EDGE_CASE_TEXTS, *long_texts]
    }
    cases |= {"a@b.de " * 20_000: "[EMAIL] " * 20_000, "a@b" + ".c" * 50_000: "[EMAIL]"}
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in [*cases, *MASKING_CASES]]),
        "spans candidate",
    )
    actual = pii.redact(docs, model).select("text", "spans")
    assert_rows(
        actual, [(text, "mine") for text in [*cases.values(), *MASKING_CASES.values()]]
    )


def test_falls_back_to_priors_without_training_data(spark):
    untrained_model = pii.fit_pii(documents(spark, []))
    assert set(untrained_model.reliabilities.values()) == {
        weak_labels.PRIOR_RELIABILITY
    }
    actual = pii.redact(
        documents(spark, [*MASKING_CASES, *NON_PII_TEXTS]), untrained_model
    ).select("text")
    assert_rows(actual, [(text,) for text in [*MASKING_CASES.values(), *NON_PII_TEXTS]])


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.8, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((50_000, 4)) < reliabilities, 1, -1)
        * (rng.random((50_000, 4)) < 0.7)
    )
    estimated = weak_labels.estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimated == pytest.approx(reliabilities, abs=0.02)


def test_classifier_fits_soft_labels_and_keeps_prior_for_unseen_features():
    features = np.array([[0, 1], [0, 2]])
    targets = np.array([0.9, 0.2])
    weights = weak_labels.fit_logistic(
        features, targets, np.array([1e4, 1e4]), np.array([0, 0, 0, 7.0])
    )
    assert weak_labels.sigmoid(weights[features].sum(axis=1)) == pytest.approx(
        targets, abs=0.01
    )
    assert weights[3] == 7


def test_personal_data_query_matches_reference_base_spans(spark, small_landing):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_landing}/documents.parquet").to_pylist()
    }
    rows = queries.personal_data(spark, small_landing).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = _find_base_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans) for pii_type in BASE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
