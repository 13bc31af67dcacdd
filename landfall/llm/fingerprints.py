"""Document fingerprinting using consistent weighted sampling (Ioffe, 2010).

Each text is treated as a bag of terms weighted by term frequency. A fingerprint holds independent
samples from that bag. The probability that two texts match on a sample equals their weighted
Jaccard similarity: the sum of per-term minimum weights divided by the sum of maximum weights.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.basics import bind
from landfall.llm.batches import (
    GOLDEN_GAMMA,
    apply_in_chunks,
    ngram_hashes,
    mix64,
    generate_seeds,
)

# Samples are stored as 16-bit hashes, so the collision probability is 1 in 65,536.
SAMPLE_BYTES = 2

_UNIFORM_BITS = 21
_CHUNK_BYTES = 1 << 22


def _uniforms(bits: np.ndarray, count: int) -> list[np.ndarray]:
    """Extract up to three uniform values in the open interval (0, 1) from each 64-bit value."""
    scale = 1 << _UNIFORM_BITS
    bit_fields = (
        (bits >> (_UNIFORM_BITS * i)).astype(np.int32) & (scale - 1)
        for i in range(count)
    )
    return [(field.astype(np.float32) + 0.5) / scale for field in bit_fields]


def _draw_weighted_samples(
    terms: np.ndarray, log_weights: np.ndarray, seed: np.uint64
) -> np.ndarray:
    """Draw one value per weighted term, packing its rank in the high bits and its sample in the low bits.

    The random numbers depend only on the term and the seed, so draws are consistent across texts
    without a shared vocabulary.
    """
    bits = mix64(terms ^ seed)
    r1, r2, beta = _uniforms(bits, 3)
    c1, c2 = _uniforms(mix64(bits + GOLDEN_GAMMA), 2)
    # The negative log of the product of two uniform variables follows Gamma(2, 1).
    r, c = -np.log(r1 * r2), -np.log(c1 * c2)
    level = np.floor(log_weights / r + beta)
    rank = c * np.exp(-r * (level - beta + 1))
    sample = ((bits + level.astype(np.uint64)) * GOLDEN_GAMMA) >> (
        64 - 8 * SAMPLE_BYTES
    )
    # Positive floats have the same sort order as their bit patterns.
    return (rank.view(np.uint32).astype(np.uint64) << 32) | sample


@dataclass(frozen=True)
class WeightedSampler:
    """Draws `samples` weighted samples from a text's word n-grams of length `ngram`.

    The standard error of `estimate_similarity` is at most 0.5 / sqrt(samples). Fingerprints are only
    comparable if they come from samplers with identical settings.
    """

    samples: int = 64
    ngram: int = 1
    seed: int = 0

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        row_ids, hashes = ngram_hashes(texts, self.ngram)
        term_ids, terms = pd.factorize(hashes)
        row_term_keys, weights = np.unique(
            row_ids * len(terms) + term_ids, return_counts=True
        )
        non_empty_rows, offsets = np.unique(
            row_term_keys // len(terms), return_index=True
        )
        # Many texts share the same (term, weight) pair, so draw once per distinct pair.
        pair_ids, pair_keys = pd.factorize(
            weights * len(terms) + row_term_keys % len(terms)
        )
        terms, log_weights = terms[pair_keys % len(terms)], np.log(
            pair_keys // len(terms), dtype=np.float32
        )

        samples = np.zeros((len(texts), self.samples), f">u{SAMPLE_BYTES}")
        for i, seed in enumerate(generate_seeds(self.samples, self.seed)):
            min_draws = np.minimum.reduceat(
                _draw_weighted_samples(terms, log_weights, seed).take(pair_ids), offsets
            )
            samples[non_empty_rows, i] = min_draws.astype(samples.dtype)
        return pa.array([row.tobytes() for row in samples], pa.binary())

    def fingerprint(self, text: Column) -> Column:
        """Compute a binary fingerprint of the full text, based only on its bag of terms.

        Null, empty and blank texts produce an all-zero fingerprint. Identical texts produce identical
        fingerprints, regardless of other rows or columns.
        """

        @F.arrow_udf("binary")
        def sample_terms(texts: pa.Array) -> pa.Array:
            return apply_in_chunks(self._fingerprints, texts, _CHUNK_BYTES)

        return sample_terms(text)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""

    def compute_match_ratio(pair: Column) -> Column:
        def samples_match(start: Column) -> Column:
            return F.substring(pair[0], start, SAMPLE_BYTES) == F.substring(
                pair[1], start, SAMPLE_BYTES
            )

        starts = F.sequence(F.lit(1), F.length(pair[0]), F.lit(SAMPLE_BYTES))
        return (
            F.array_size(F.filter(starts, samples_match))
            * SAMPLE_BYTES
            / F.length(pair[1])
        )

    return bind(F.array(left, right), compute_match_ratio)
