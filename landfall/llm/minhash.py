"""Task-local computations for the Jaccard join: MinHash band hashes and similarities within a tile."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from landfall.llm.batches import (
    GOLDEN_GAMMA,
    ngram_hashes,
    lengths_to_offsets,
    mix64,
    generate_seeds,
)

_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two texts are candidates if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that finds a pair at `threshold` with probability at least `recall`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with the given Jaccard similarity become candidates."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text."""
    row_ids, hashes = ngram_hashes(texts, n)
    offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
    sorted_hashes = (np.sort(hashes[start:stop]) for start, stop in pairwise(offsets))
    return [
        np.concatenate((ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]))
        for ngrams in sorted_hashes
    ]


def sketch(texts: pa.Array, n: int, banding: Banding) -> pa.StructArray:
    """Compute the 128-bit `digest`, `size` and LSH `buckets` (one per band) of each text's n-gram set.

    Texts with no n-grams produce null.
    """
    sets = ngram_sets(texts, n)
    sizes = np.array([len(ngrams) for ngrams in sets], np.int64)
    offsets = lengths_to_offsets(sizes)[:-1][sizes > 0]
    hashes = (np.concatenate(sets) >> 32).astype(np.uint32)
    # Multiplying by an odd number permutes the 32-bit values.
    multipliers = generate_seeds(banding.bands * banding.rows, 0).astype(np.uint32) | 1

    buckets = np.zeros((len(texts), banding.bands), np.uint64)
    for band, band_multipliers in enumerate(
        multipliers.reshape(banding.bands, banding.rows)
    ):
        band_hashes = np.full(len(offsets), band, np.uint64)
        for multiplier in band_multipliers:
            band_hashes = band_hashes * GOLDEN_GAMMA + np.minimum.reduceat(
                hashes * multiplier, offsets
            )
        buckets[sizes > 0, band] = mix64(band_hashes)
    fields = {
        "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        "size": sizes,
        "buckets": pa.array(list(buckets.view(np.int64)), pa.list_(pa.int64())),
    }
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=pa.array(sizes == 0)
    )


def jaccard_matrix(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity between the sets in `left` and `right`.

    Intersection sizes come from multiplying incidence matrices over the n-grams present on both sides.
    """
    sizes = np.array([len(ngrams) for ngrams in left + right])
    ngrams = np.concatenate(left + right)
    order = np.argsort(ngrams)
    ngrams, set_ids = ngrams[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    ngram_ids = np.cumsum(np.append(False, ngrams[1:] != ngrams[:-1]))
    left_counts = np.bincount(ngram_ids, set_ids < len(left))
    is_common = (left_counts > 0) & (left_counts < np.bincount(ngram_ids))
    set_ids = set_ids[is_common[ngram_ids]]
    columns = (np.cumsum(is_common) - 1)[ngram_ids[is_common[ngram_ids]]]

    intersection_sizes = np.zeros((len(left), len(right)))
    for first_col in range(0, is_common.sum(), _MATRIX_COLUMNS):
        start, stop = np.searchsorted(columns, [first_col, first_col + _MATRIX_COLUMNS])
        incidence = np.zeros(
            (len(sizes), columns[stop - 1] - first_col + 1), np.float32
        )
        incidence[set_ids[start:stop], columns[start:stop] - first_col] = 1
        intersection_sizes += incidence[: len(left)] @ incidence[len(left) :].T
    return intersection_sizes / (
        sizes[: len(left), None] + sizes[len(left) :] - intersection_sizes
    )


def majority_values(sets: list[np.ndarray]) -> np.ndarray:
    """Return the sorted values that occur in more than half of the sets."""
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    return values[2 * counts > len(sets)]


def in_core(sets: list[np.ndarray], centre: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of the sets close enough to `centre` that any two are guaranteed to meet `threshold`.

    All sets must be non-empty. The intersection of two sets is at least the centre minus the values
    missing from either, and their union is at most the centre plus the extra values in either. That
    ratio is at least the smaller of the two per-set bounds, which count a set's own differences twice.
    """
    sizes = np.array([len(ngrams) for ngrams in sets])
    num_shared = np.add.reduceat(
        np.isin(np.concatenate(sets), centre),
        lengths_to_offsets(sizes)[:-1],
        dtype=np.int64,
    )
    num_missing = len(centre) - num_shared
    num_extra = sizes - num_shared
    return (len(centre) - 2 * num_missing) / (len(centre) + 2 * num_extra) >= threshold


def min_connected_nodes(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, given edges as index pairs into the sorted `nodes`."""
    labels = np.arange(len(nodes))
    while (needs_merge := labels[left] != labels[right]).any():
        left = left[needs_merge]
        right = right[needs_merge]
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return nodes[labels]
