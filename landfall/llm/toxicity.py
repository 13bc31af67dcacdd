"""Toxicity classification with multiple-instance learning (Maron and Lozano-Pérez, 1998).

A document is a bag of sentences and is toxic if any sentence is. A logistic model scores each
sentence, and the document score is the noisy-or of those scores. Training needs only document
labels; the sentence scores then locate the toxic content.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import apply_in_chunks
from landfall.llm.grouped import sample_labelled_docs
from landfall.operators.partitions import repartition_small_input
from landfall.session import materialize_measured

STEM_LETTERS = 5
# To be a cue (a model feature), a term's ratio of toxic to clean document frequency must exceed this.
MIN_LIFT = 1.5
# Fraction of sentences masked in each training step, so one toxic sentence cannot explain away another.
DROPOUT = 0.3

_SENTENCE = re.compile(r"\w[^.!?\n。！？]*[.!?。！？]*")
_WORD = re.compile(r"\w+")
_START_BIAS = -6.0
_STEP = 0.2
_CHUNK_BYTES = 1 << 21


def _terms(text: str) -> set[str]:
    """Return the distinct words and stems in a text. Stems let inflected forms share a feature."""
    words = set(_WORD.findall(text.casefold()))
    return words | {
        word[:STEM_LETTERS] + "-" for word in words if len(word) >= STEM_LETTERS
    }


def _sentences(
    text: str | None, cues: Mapping[str, int]
) -> Iterator[tuple[tuple[int, int], list[int]]]:
    """Yield each sentence's span and the indices of the cues it contains."""
    for match in _SENTENCE.finditer(text or ""):
        yield match.span(), sorted(
            cues[term] for term in cues.keys() & _terms(match[0])
        )


@dataclass(frozen=True)
class _Bags:
    """Documents as flat arrays mapping each cue occurrence to a sentence and each sentence to a document."""

    cue: np.ndarray
    sentence: np.ndarray
    document: np.ndarray
    size: int

    @classmethod
    def of(cls, nested_cues: pa.ListArray) -> "_Bags":
        sentences = nested_cues.flatten()
        arrays = (
            sentences.flatten(),
            pc.list_parent_indices(sentences),
            pc.list_parent_indices(nested_cues),
        )
        return cls(*(array.to_numpy() for array in arrays), len(nested_cues))

    def logits(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.sentence, weights[self.cue], len(self.document)) + bias

    def hazards(self, logits: np.ndarray) -> np.ndarray:
        """Return each document's negative log probability of having no toxic sentence."""
        return np.bincount(self.document, np.logaddexp(0, logits), self.size)


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model in which a sentence's logit is `bias` plus the `weights` of its distinct cues."""

    cues: dict[str, int]
    weights: np.ndarray
    bias: float

    def assess(self, texts: pa.Array, min_sentence_score: float) -> pa.StructArray:
        """Return the toxicity score and flagged sentences for each text."""
        parsed_docs = [list(_sentences(text, self.cues)) for text in texts.to_pylist()]
        bags = _Bags.of(
            pa.array(
                [[cues for _, cues in doc] for doc in parsed_docs],
                pa.list_(pa.list_(pa.int32())),
            )
        )
        spans = np.array(
            [span for doc in parsed_docs for span, _ in doc], np.int32
        ).reshape(-1, 2)
        logits = bags.logits(self.weights, self.bias)
        doc_scores = -np.expm1(-bags.hazards(logits).astype(float))
        sentence_scores = _sigmoid(logits)

        max_scores = np.zeros(bags.size)
        np.maximum.at(max_scores, bags.document, sentence_scores)
        thresholds = np.where(
            doc_scores >= min_sentence_score,
            np.minimum(max_scores, min_sentence_score),
            np.inf,
        )
        is_flagged = sentence_scores >= thresholds[bags.document]
        flagged_sentences = pa.StructArray.from_arrays(
            [*spans[is_flagged].T, sentence_scores[is_flagged]],
            ["start", "end", "score"],
        )
        offsets = np.searchsorted(
            bags.document[is_flagged], np.arange(bags.size + 1)
        ).astype(np.int32)
        return pa.StructArray.from_arrays(
            [np.abs(doc_scores), pa.ListArray.from_arrays(offsets, flagged_sentences)],
            ["score", "sentences"],
        )


def _select_cues(
    examples: DataFrame, toxic: int, clean: int, max_cues: int
) -> dict[str, int]:
    """Select the terms most associated with toxicity by chi-squared and return a term-to-index mapping."""

    @F.arrow_udf("array<string>")
    def distinct_terms(texts: pa.Array) -> pa.Array:
        return pa.array(
            (list(_terms(text.as_py() or "")) for text in texts), pa.list_(pa.string())
        )

    term_counts = (
        examples.select("toxic", F.explode(distinct_terms("text")).alias("term"))
        .groupBy("term")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("clean"),
        )
    )
    toxic_rate = F.col("toxic") / max(toxic, 1)
    clean_rate = F.col("clean") / max(clean, 1)
    pooled_rate = (F.col("toxic") + F.col("clean")) / (toxic + clean + 1)
    chi2_score = (toxic_rate - clean_rate) ** 2 / (pooled_rate * (1 - pooled_rate))
    top_terms = (
        term_counts.where(toxic_rate > MIN_LIFT * clean_rate)
        .orderBy(chi2_score.desc(), "term")
        .limit(max_cues)
    )
    return {row.term: index for index, row in enumerate(top_terms.collect())}


def _collect_bags(
    examples: DataFrame, cues: dict[str, int], max_examples: int
) -> pa.Table:
    """Collect each example's label, its sentences with cues, and a count of its sentences without cues.

    A duplicate id can join one label to many texts, so `max_examples` is enforced again here.
    """

    @F.arrow_udf("array<array<int>>")
    def cues_by_sentence(texts: pa.Array) -> pa.Array:
        bags = (
            [cue_ids for _, cue_ids in _sentences(text.as_py(), cues)] for text in texts
        )
        return pa.array(bags, pa.list_(pa.list_(pa.int32())))

    with_cues = F.filter("bag", lambda sentence: F.size(sentence) > 0)
    bags = examples.select(
        "toxic", F.xxhash64("text").alias("draw"), cues_by_sentence("text").alias("bag")
    )
    features = bags.select(
        "toxic",
        "draw",
        with_cues.alias("cued"),
        (F.size("bag") - F.size(with_cues)).alias("plain"),
    )
    return features.orderBy("draw", "toxic").limit(max_examples).toArrow()


def _maximise_likelihood(
    table: pa.Table, cues: int, penalty: float, steps: int
) -> np.ndarray:
    """Fit non-negative, L1-regularised cue weights with Adam and return them followed by the bias."""
    bags = _Bags.of(table["cued"].combine_chunks())
    is_toxic = table["toxic"].to_numpy()
    no_cue_counts = table["plain"].to_numpy()
    params = np.append(np.zeros(cues), _START_BIAS)
    first_moment, second_moment = np.zeros((2, cues + 1))
    rng = np.random.default_rng(0)
    for step in range(1, steps + 1):
        bias = params[-1]
        logits = np.where(
            rng.random(len(bags.document)) < DROPOUT, -np.inf, bags.logits(params, bias)
        )
        hazards = np.clip(
            bags.hazards(logits) + no_cue_counts * np.logaddexp(0, bias), 1e-12, 50
        )
        hazard_grad = np.where(is_toxic, -1 / np.expm1(hazards), 1.0)
        logit_grad = hazard_grad[bags.document] * _sigmoid(logits)
        bias_grad = logit_grad.sum() + (hazard_grad * no_cue_counts).sum() * _sigmoid(
            bias
        )
        gradient = np.append(
            np.bincount(bags.cue, logit_grad[bags.sentence], cues) + penalty, bias_grad
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        params -= (
            _STEP
            * (first_moment / (1 - 0.9**step))
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_cues: int = 2_000,
    penalty: float = 0.05,
    steps: int = 400,
) -> ToxicityModel:
    """Train a model on the `text` of documents whose `toxic` value in `labels` is 0 or 1.

    At most `max_examples` labels are sampled by a hash of `doc_id`, and examples are deduplicated by
    text and label. Executors select the top `max_cues` terms and encode each example with them, so
    only the encoded features are collected. With no toxic examples, the model scores every text 0.
    """
    valid_labels = labels.where(F.col("toxic").isin(0, 1)).select(
        "doc_id", (F.col("toxic") == 1).alias("toxic")
    )
    sample = (
        sample_labelled_docs(docs, valid_labels, max_examples)
        .select("text", "toxic")
        .distinct()
    )
    examples, counts = materialize_measured(
        sample, "examples", toxic=F.count_if("toxic"), clean=F.count_if(~F.col("toxic"))
    )
    cues = _select_cues(
        repartition_small_input(examples), counts["toxic"], counts["clean"], max_cues
    )
    if not cues:
        return ToxicityModel({}, np.zeros(0), -np.inf)
    params = _maximise_likelihood(
        _collect_bags(repartition_small_input(examples), cues, max_examples),
        len(cues),
        penalty,
        steps,
    )
    active_terms = [term for term, index in cues.items() if params[index] > 0]
    weights = np.array([params[cues[term]] for term in active_terms])
    return ToxicityModel(
        {term: index for index, term in enumerate(active_terms)},
        weights,
        float(params[-1]),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.5
) -> DataFrame:
    """Return `doc_id`, a toxicity `score` from 0 to 1, and the flagged `sentences` for each input row.

    Scores depend only on the row's full `text`, so no shuffle is needed. `sentences` holds the
    `start`, `end` (code points, exclusive) and `score` of each sentence scoring at least
    `min_sentence_score`. If only the document reaches that threshold, its highest-scoring sentences
    are listed. Null text and text without words score 0. Null ids and duplicate rows are preserved,
    other columns are not read, and empty input gives empty output.
    """

    @F.arrow_udf(
        "struct<score double, sentences array<struct<start int, end int, score double>>>"
    )
    def noisy_or(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(
            lambda chunk: model.assess(chunk, min_sentence_score), texts, _CHUNK_BYTES
        )

    return docs.select("doc_id", noisy_or("text").alias("found")).select(
        "doc_id", "found.*"
    )
