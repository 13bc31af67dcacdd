"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

A text is encoded as the sequence of pieces with the highest total log score. Out-of-vocabulary
characters fall back to byte pieces. Text is not normalised, so the round trip is lossless. Both
directions run row by row and require no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from landfall.functions.basics import column
from landfall.llm.batches import chunks, apply_in_chunks, lengths_to_offsets
from landfall.llm.trie import DoubleArrayTrie

# SentencePiece's whitespace marker, and the surface form and score penalty of an unknown piece.
WHITESPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "
UNKNOWN_PENALTY = 10.0

# Encoding uses about 50 bytes of working memory per byte of text.
_CHUNK_SIZE = 1 << 20


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert the scores of a vocabulary's normal pieces to log probabilities.

    Unigram scores are already log probabilities. BPE scores are integers that only rank the merges,
    so they are converted using Zipf's law.
    """
    if (scores != np.round(scores)).any():
        return scores
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
    return -np.log(ranks * (1 / ranks).sum())


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a SentencePiece model, indexed for encoding and decoding.

    The trie stores pieces with spaces in place of whitespace markers, so a literal marker in the
    input falls back to bytes and survives the round trip. `adjacent[a, b]` is true if any piece
    contains byte `a` immediately followed by byte `b`.
    """

    trie: DoubleArrayTrie
    adjacent: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.LargeBinaryArray
    unknown_id: int

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a `.model` file with byte fallback. The file is only needed on the driver."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, byte_ids.tolist())):
            raise ValueError(f"{path} has no byte pieces to fall back on")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(i).replace(WHITESPACE_MARKER, " ").encode(): i
            for i in ids
            if not any(is_special(i) for is_special in special_checks)
        }

        scores = np.zeros(len(ids))
        normal_ids = list(pieces.values())
        scores[normal_ids] = to_log_probabilities(
            np.array([model.get_score(i) for i in normal_ids])
        )
        # Penalise an out-of-vocabulary character only once, on its leading byte.
        scores[byte_ids[~_is_continuation_byte(np.arange(256))]] = (
            scores.min() - UNKNOWN_PENALTY
        )

        adjacent = np.zeros((256, 256), bool)
        for pair in {pair for piece in pieces for pair in pairwise(piece)}:
            adjacent[pair] = True
        id_to_surface = {i: piece for piece, i in pieces.items()} | {
            model.unk_id(): UNKNOWN_SURFACE.encode()
        }
        id_to_surface |= {i: bytes([byte]) for byte, i in enumerate(byte_ids.tolist())}
        surfaces = pa.array([id_to_surface.get(i, b"") for i in ids], pa.large_binary())
        return cls(
            DoubleArrayTrie.build(pieces),
            adjacent,
            scores,
            byte_ids,
            surfaces,
            model.unk_id(),
        )

    def _lattice(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the start offsets, end offsets and ids of all candidate pieces."""
        positions = np.arange(len(data))
        single_byte_ids = self.byte_ids[data]
        edges = [(positions, positions + 1, single_byte_ids)]
        for length, starts, ids in self.trie.occurrences(data, limits):
            if length == 1:
                single_byte_ids[starts] = ids
            else:
                edges.append((starts, starts + length, ids))
        return [np.concatenate(part) for part in zip(*edges)]

    def _viterbi(self, segments: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Find each segment's best piece sequence, vectorised across segments, one byte per step."""
        lengths = pc.binary_length(segments).to_numpy()
        offsets = lengths_to_offsets(lengths)
        data = np.frombuffer(segments.buffers()[2], np.uint8, offsets[-1])
        starts, ends, ids = self._lattice(data, np.repeat(offsets[1:], lengths))
        steps = starts - np.repeat(offsets[:-1], lengths)[starts]
        edge_order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )

        best_scores = np.full(len(data) + 1, -np.inf)
        backpointers = np.zeros(len(data) + 1, np.int64)
        for step, (start, stop) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(steps)))
        ):
            edges = edge_order[start:stop]
            edge_ends = ends[edges]
            path_scores = self.scores[ids[edges]] + (
                best_scores[starts[edges]] if step else 0.0
            )
            is_better = path_scores > best_scores[edge_ends]
            best_scores[edge_ends[is_better]] = path_scores[is_better]
            backpointers[edge_ends[is_better]] = edges[is_better]

        is_piece_end = np.zeros(len(data) + 1, bool)
        positions, origins = offsets[1:], offsets[:-1]
        while len(positions):
            is_piece_end[positions] = True
            positions = starts[backpointers[positions]]
            positions, origins = (
                positions[positions > origins],
                origins[positions > origins],
            )
        return pa.LargeListArray.from_arrays(
            np.cumsum(is_piece_end)[offsets], ids[backpointers[is_piece_end]]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids.

        Texts are split at boundaries that no piece can span, mostly between words, which does not
        affect the result. Each distinct segment is then encoded only once.
        """
        prefixed = [
            b" " + text if text else b""
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        text_offsets = lengths_to_offsets(
            np.fromiter(map(len, prefixed), np.int64, len(prefixed))
        )
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.adjacent[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        encoded = self._viterbi(segments.dictionary).take(segments.indices)
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), encoded.values, mask=texts.is_null()
        )

    def encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Encode batches of any size, yielding chunks because the ids use more memory than the text."""
        for texts in batches:
            yield from map(self.encode, chunks(texts, _CHUNK_SIZE))

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        offsets = lengths_to_offsets(
            pc.list_value_length(encoded).fill_null(0).to_numpy()
        )
        surfaces = pa.LargeListArray.from_arrays(offsets, self.surfaces.take(ids))
        joined = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist()
        texts = [text.removeprefix(b" ").decode(errors="replace") for text in joined]
        return pc.if_else(encoded.is_null(), None, pa.array(texts, pa.string()))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    source: str = "text",
    target: str = "piece_ids",
) -> DataFrame:
    """Encode the `source` column as piece ids, without truncation, adding or replacing `target`.

    A space is prepended to each text so that its first word is tokenised like any other. Null text
    yields null and empty text yields no pieces. Ties are broken in favour of the longest final piece.
    All rows, including duplicates, and all other columns are preserved. Empty input produces empty
    output.
    """

    @F.arrow_udf("array<int>")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return vocabulary.encode_batches(batches)

    return docs.withColumn(target, encode_pieces(column(source)))


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    source: str = "piece_ids",
    target: str = "text",
) -> DataFrame:
    """Decode the piece ids in the `source` column to text, adding or replacing `target`.

    Whitespace markers become spaces, and the leading one is dropped. Control pieces are skipped, null
    or unknown ids decode to `UNKNOWN_SURFACE`, and invalid UTF-8 decodes to U+FFFD. A null list yields
    null. All rows and all other columns are preserved.
    """

    @F.arrow_udf("string")
    def decode_pieces(encoded: pa.Array) -> pa.Array:
        return apply_in_chunks(vocabulary.decode, encoded, _CHUNK_SIZE)

    return docs.withColumn(target, decode_pieces(column(source)))
