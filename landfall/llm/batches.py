"""NumPy helpers for processing the Arrow batches passed to Python UDFs."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values deterministically with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def generate_seeds(count: int, seed: int) -> np.ndarray:
    """Generate `count` independent 64-bit seeds, reproducible across machines."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA + np.uint64(seed)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def chunks(values: pa.Array, chunk_size: int) -> Iterator[pa.Array]:
    """Split `values` at row boundaries into chunks of about `chunk_size` bytes or list elements."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    chunk_ids = (
        lengths_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
        // chunk_size
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    return (values[start:stop] for start, stop in pairwise(boundaries))


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array], values: pa.Array, chunk_size: int
) -> pa.Array:
    """Apply `func` to each chunk of `values` and concatenate the results.

    Working memory scales with `chunk_size` or the longest row, rather than Spark's batch size.
    """
    return pa.concat_arrays(list(map(func, chunks(values, chunk_size))))


def ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of every word n-gram, in input order.

    A text with fewer than `n` words yields one n-gram of all its words. A text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    row_indexes = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    words = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded_hashes = np.pad(word_hashes[words.indices.to_numpy()], (0, n))

    word_counts = np.bincount(row_indexes, minlength=len(texts))
    remaining_words = np.cumsum(word_counts)[row_indexes] - np.arange(len(row_indexes))
    hashes = np.zeros(len(row_indexes), np.uint64)
    for offset in range(n):
        hashes = hashes * GOLDEN_GAMMA + padded_hashes[
            offset : offset + len(row_indexes)
        ] * (remaining_words > offset)
    is_complete = remaining_words >= np.minimum(word_counts, n)[row_indexes]
    return row_indexes[is_complete], mix64(hashes[is_complete])
