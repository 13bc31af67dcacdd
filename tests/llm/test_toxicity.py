"""Tests for toxicity scoring. Nonsense words stand in for toxic terms."""

import math
import random
from unittest import mock

import numpy as np
import pytest

from landfall.llm import toxicity
from landfall.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def _make_document(seed):
    """Return a generated text and its toxic sentence (None if the text is not toxic)."""
    rng = random.Random(seed)
    sentences = [prose(rng.random(), 8, 200) + "." for _ in range(rng.randrange(3, 30))]
    toxic_sentence = (
        f"You {rng.choice(['Grolb', 'snerk', 'vlurp'])} {sentences[0]}"
        if seed % 4 == 0
        else None
    )
    sentences.insert(rng.randrange(len(sentences)), toxic_sentence or "You there!")
    return " ".join(sentences), toxic_sentence


def test_model_trained_on_document_labels_locates_held_out_toxic_sentences(spark):
    texts, toxic_sentences = zip(*map(_make_document, range(400)))
    docs = with_conflicting_columns(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]), "toxic score found"
    )
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (400, 1),
        (401, 0),
        (None, 1),
        (1, None),
        (0, 1),
        (999, 1),
    ]
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    for doc_id, score, sentences in score_toxicity(
        docs.where("doc_id BETWEEN 300 AND 399"), model
    ).collect():
        assert (score >= 0.7) == bool(toxic_sentences[doc_id])
        assert [texts[doc_id][start:end] for start, end, _ in sentences] == list(
            filter(None, [toxic_sentences[doc_id]])
        )


def test_document_score_is_noisy_or_of_all_sentence_scores(spark):
    model = ToxicityModel({"grolb": 0}, np.array([19.0]), -20.0)
    cue_prob, baseline_prob = (1 / (1 + math.exp(-logit)) for logit in (-1, -20))
    texts = [
        "🙂 Grolb grolb! fine\ngrolb? GROLB",
        "so far so good. " * 100_000 + "grolb",
    ]
    multi_cue_doc, long_doc = (
        score_toxicity(documents(spark, texts), model).sort("doc_id").collect()
    )
    assert multi_cue_doc.score == pytest.approx(
        1 - (1 - cue_prob) ** 3 * (1 - baseline_prob)
    )
    assert [sentence[:2] for sentence in multi_cue_doc.sentences] == [
        (2, 14),
        (20, 26),
        (27, 32),
    ]
    assert (long_doc.score, long_doc.sentences) == (
        pytest.approx(1 - (1 - cue_prob) * (1 - baseline_prob) ** 100_000),
        [],
    )
    empty_text_df = documents(spark, [(None, None), (1, ""), (1, "")])
    assert_rows(
        score_toxicity(empty_text_df, model), [(None, 0.0, []), *[(1, 0.0, [])] * 2]
    )


def test_training_sample_respects_max_examples_with_duplicate_ids(spark):
    docs = documents(
        spark, [(n % 2, f"{'grolb' if n % 2 else 'fine'} {n}.") for n in range(200)]
    )
    with mock.patch.object(
        toxicity, "_maximise_likelihood", wraps=toxicity._maximise_likelihood
    ) as training_spy:
        model = fit_toxicity(
            docs,
            spark.createDataFrame([(0, 0), (1, 1)], LABELS_SCHEMA),
            max_examples=30,
        )
    assert len(training_spy.call_args.args[0]) == 30 and "grolb" in model.cues


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_scores_are_zero_without_toxic_training_examples(spark, labels):
    docs = documents(spark, ["grolb."])
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert_rows(score_toxicity(docs, model), [(0, 0.0, [])])
    assert score_toxicity(documents(spark, []), model).collect() == []
