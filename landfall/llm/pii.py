"""PII detection and masking using weak supervision.

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on
them. Expectation-maximisation estimates each labeler's reliability from the votes across the corpus.
The resulting soft labels train a span classifier that also uses shape, word and context features.
The classifier is embedded in the query plan as a literal, so inference requires no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import any_of, bind, or_default
from landfall.llm.columns import find_all, sum_of_weights, exclusive_prefix_sums
from landfall.llm.pii_labelers import FINDERS, KINDS, LABELERS, SpanFinder
from landfall.llm.weak_labels import (
    estimate_reliabilities,
    fit_logistic,
    logit,
    sigmoid,
)
from landfall.session import materialize

CONTEXT_CHARS = 40
FEATURE_BUCKETS = 1 << 13
# The soft label used when all labelers abstain, and the prior log odds that a span is PII.
UNSUPPORTED_PROBABILITY = 0.05
PRIOR_LOG_ODDS = -0.75

# The classifier's first weights are reserved for the three possible votes of each labeler.
_VOTE_WEIGHTS = 3 * len(LABELERS)


def _find_candidate_spans(text: Column, finder: SpanFinder) -> Column:
    """Return each match's `span`, its `start` in code points, and the context `before` and `after` it."""

    def locate_spans(parts: Column) -> Column:
        spans, gaps = parts[0], parts[1]
        strides = F.transform(spans, lambda span, i: F.length(gaps[i]) + F.length(span))

        def build_match(offset: Column, i: Column) -> Column:
            return F.struct(
                spans[i].alias("span"),
                (offset + F.length(gaps[i])).alias("start"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        return F.transform(exclusive_prefix_sums(strides), build_match)

    def add_context(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0,
            bind(F.array(spans, F.split(text, finder.pattern)), locate_spans),
        )

    may_match = any_of(text.contains(substring) for substring in finder.needs)
    return F.coalesce(
        F.when(may_match, bind(find_all(text, finder.pattern), add_context)), F.array()
    )


def candidates(text: Column) -> Column:
    """Return all candidate spans in a text as structs of `kind`, `found`, `votes` and `is_base`."""

    def make_annotator(finder: SpanFinder) -> Callable[[Column], Column]:
        return lambda found: F.struct(
            F.lit(KINDS.index(finder.kind)).alias("kind"),
            found.alias("found"),
            F.array(*(labeler(finder, found) for labeler in LABELERS.values())).alias(
                "votes"
            ),
            (finder.is_valid(found["span"]) if finder.is_base else F.lit(False)).alias(
                "is_base"
            ),
        )

    return F.concat(
        *(
            F.transform(_find_candidate_spans(text, finder), make_annotator(finder))
            for finder in FINDERS
        )
    )


def _feature_indexes(candidate: Column) -> Column:
    """Return the indexes of a candidate's active features in the classifier's weight vector."""
    span, before, after = (
        candidate["found"][name] for name in ("span", "before", "after")
    )
    features = (
        F.lit(""),
        F.regexp_replace(F.regexp_replace(span, r"\p{L}+", "a"), "[0-9]+", "0"),
        F.length(span),
        F.regexp_substr(span, F.lit(r"^\p{L}+")),
        F.lower(F.get(F.reverse(find_all(before, r"\p{L}+")), 0)),
        F.lower(F.regexp_substr(after, F.lit(r"\p{L}+"))),
    )
    hashed_features = (
        F.pmod(F.hash(candidate["kind"], F.lit(i), feature), F.lit(FEATURE_BUCKETS))
        + _VOTE_WEIGHTS
        for i, feature in enumerate(features)
    )
    return F.concat(
        F.transform(candidate["votes"], lambda vote, i: 3 * i + vote + 1),
        F.array(*hashed_features),
    )


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler reliabilities and span classifier weights."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]

    def spans(self, text: Column) -> Column:
        """Return a text's PII spans (`kind`, `start`, `end`, `is_base`), sorted by kind and start.

        Offsets are zero-based code point positions with exclusive ends. Base spans are always included.
        Other candidates are included if their predicted probability exceeds 0.5, unless they are
        contained in the preceding span. Null text has no spans.
        """

        def is_pii(candidate: Column) -> Column:
            return candidate["is_base"] | (
                sum_of_weights(_feature_indexes(candidate), self.weights) > 0
            )

        def to_interval(candidate: Column) -> Column:
            start = candidate["found"]["start"]
            length = F.length(candidate["found"]["span"])
            return F.struct(
                start.alias("start"),
                (-length).alias("longest_first"),
                (start + length).alias("end"),
                *(candidate[name].alias(name) for name in ("kind", "is_base")),
            )

        def drop_nested(sorted_spans: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span["is_base"]
                | (span["end"] > or_default(F.get(sorted_spans, i - 1)["end"], 0)),
            )

        def to_output_span(span: Column) -> Column:
            return F.struct(
                *(
                    span[name].alias(name)
                    for name in ("kind", "start", "end", "is_base")
                )
            )

        accepted = bind(
            F.sort_array(F.transform(F.filter(candidates(text), is_pii), to_interval)),
            drop_nested,
        )
        return F.transform(
            F.sort_array(F.transform(accepted, to_output_span)),
            lambda span: span.withField(
                "kind", F.get(F.lit(list(KINDS)), span["kind"])
            ),
        )


def fit_pii(docs: DataFrame, max_examples: int = 20_000) -> PiiModel:
    """Fit a PII model on the unlabelled `text` column of `docs`.

    Reliabilities are estimated from all candidates' votes, which form at most 3 ** 7 distinct patterns.
    The classifier is initialised from those reliabilities and trained on at most `max_examples`
    distinct candidates, sampled by hash. With no candidates, the model keeps its priors.
    """
    candidates_df = docs.select(F.explode(candidates(F.col("text"))).alias("candidate"))
    features_df = candidates_df.select(
        "candidate.votes", _feature_indexes(F.col("candidate")).alias("features")
    )
    candidate_counts = materialize(
        features_df.groupBy("votes", "features").count(), "candidates"
    )

    def collect_arrays(df: DataFrame, *column_names: str) -> list[np.ndarray]:
        rows = df.collect()
        return [
            np.array([row[name] for row in rows], np.int64) for name in column_names
        ]

    vote_patterns = candidate_counts.groupBy("votes").agg(F.sum("count").alias("count"))
    votes, counts = collect_arrays(vote_patterns, "votes", "count")
    reliabilities = estimate_reliabilities(
        votes.reshape(-1, len(LABELERS)), counts
    ).round(6)
    vote_weights = np.outer(logit(reliabilities), [-1, 0, 1]) + PRIOR_LOG_ODDS / len(
        LABELERS
    )
    weights = np.append(vote_weights, np.zeros(FEATURE_BUCKETS))

    sample = candidate_counts.orderBy(F.xxhash64("features")).limit(max_examples)
    votes, features, counts = collect_arrays(sample, "votes", "features", "count")
    if len(counts):
        soft_labels = np.where(
            votes.any(axis=1),
            sigmoid(votes @ logit(reliabilities)),
            UNSUPPORTED_PROBABILITY,
        )
        # Log-scale the counts so that a heavily duplicated document cannot dominate the fit.
        weights = fit_logistic(features, soft_labels, 1 + np.log(counts), weights)
    return PiiModel(
        dict(zip(LABELERS, reliabilities.tolist())), tuple(weights.round(4).tolist())
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's `doc_id` and the PII `spans` in its `text`, regardless of text length.

    Null or empty text has no spans. Null ids and duplicate rows are preserved, other columns are not
    read, and empty input produces empty output.
    """
    return docs.select("doc_id", model.spans(F.col("text")).alias("spans"))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the kind of the earliest, with ties broken alphabetically.
    """

    def to_boundaries(span: Column) -> Column:
        def make_boundary(field: str, delta: int) -> Column:
            return F.struct(
                span[field].alias("at"),
                F.lit(delta).alias("step"),
                span["kind"].alias("kind"),
            )

        return F.array(make_boundary("start", 1), make_boundary("end", -1))

    def build_masked_text(parts: Column) -> Column:
        chars = parts["letters"]
        boundaries = parts["edges"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(depth: Column, i: Column) -> Column:
            unmasked = slice_text(
                or_default(F.get(boundaries, i - 1)["at"], 0), boundaries[i]["at"]
            )
            return F.when(
                depth == 0, F.format_string("%s[%S]", unmasked, boundaries[i]["kind"])
            )

        segments = F.transform(
            exclusive_prefix_sums(boundaries["step"]), render_segment
        )
        return F.concat_ws(
            "", segments, slice_text(F.element_at(boundaries, -1)["at"], F.size(chars))
        )

    def mask_if_needed(boundaries: Column) -> Column:
        parts = F.struct(F.split(text, "").alias("letters"), boundaries.alias("edges"))
        return F.when(F.size(boundaries) > 0, bind(parts, build_masked_text)).otherwise(
            text
        )

    return bind(
        F.sort_array(F.flatten(F.transform(spans, to_boundaries))), mask_if_needed
    )


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Mask the PII throughout each document's `text` using `mask_spans`.

    All rows are kept, including duplicates. Null, empty and PII-free texts and all other columns are
    unchanged.
    """
    return docs.withColumn(
        "text", mask_spans(F.col("text"), model.spans(F.col("text")))
    )
