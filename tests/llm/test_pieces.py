import os
import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from landfall.llm import pieces
from landfall.llm.queries import PIECE_MODEL, piece_vocabulary
from landfall.llm.trie import DoubleArrayTrie
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

MANY_EXAMPLES = settings(deadline=None, derandomize=True, database=None)


@MANY_EXAMPLES
@given(st.sets(st.binary(min_size=1, max_size=4)), st.binary(max_size=20))
def test_trie_finds_all_occurrences(keys, noise):
    entries = {key: i for i, key in enumerate(keys)}
    text = noise + b"".join(keys)
    matches = DoubleArrayTrie.build(entries).occurrences(
        np.frombuffer(text, np.uint8), np.full(len(text), len(text))
    )
    assert {
        (offset, length, value)
        for length, *hits in matches
        for offset, value in zip(*hits)
    } == {
        (offset, len(key), value)
        for key, value in entries.items()
        for offset in range(len(text))
        if text.startswith(key, offset)
    }


@MANY_EXAMPLES
@given(st.lists(st.none() | st.text() | st.text(" ▁ab\n<s>")))
def test_encode_decode_round_trip_is_lossless(texts):
    vocabulary = piece_vocabulary()
    assert (
        vocabulary.decode(vocabulary.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_encoding_large_batch_uses_bounded_memory():
    vocabulary = piece_vocabulary()
    text = prose(0, 1000)
    texts = pa.array([text] * ((24 << 20) // len(text)))
    expected = vocabulary.encode(pa.array([text]))[0]
    row_count = 0
    baseline_bytes = pa.total_allocated_bytes()
    for encoded in vocabulary.encode_batches(iter([texts])):
        assert pa.total_allocated_bytes() - baseline_bytes < texts.nbytes // 4
        assert all(ids == expected for ids in encoded)
        row_count += len(encoded)
    assert row_count == len(texts)


def _build_unigram_model(vocabulary):
    """Build a reference SentencePiece unigram encoder with the same pieces and scores as `vocabulary`."""
    model = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )

    def serialize_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(piece_id):
        piece_type = (
            2
            if model.is_unknown(piece_id)
            else (
                3 if model.is_control(piece_id) else 6 if model.is_byte(piece_id) else 1
            )
        )
        score_and_type = struct.pack(
            "<BfBB", 21, vocabulary.scores[piece_id], 24, piece_type
        )
        return serialize_field(
            1, serialize_field(1, model.id_to_piece(piece_id).encode()) + score_and_type
        )

    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    keep_whitespace = b"\x20\x00"
    proto = (
        b"".join(map(serialize_piece, range(len(model))))
        + serialize_field(2, unigram_with_byte_fallback)
        + serialize_field(3, keep_whitespace)
    )
    return SentencePieceProcessor(model_proto=proto)


def test_encoding_scores_match_sentencepiece(small_landing):
    vocabulary = piece_vocabulary()
    lines = "\n".join(
        pq.read_table(f"{small_landing}/documents.parquet")["text"].to_pylist()
    ).split("\n")
    lines += [
        "   indented    code();",
        "𒀀 rare ꙮ signs",
        "internationalization",
        "日本語のテキスト",
    ]
    actual = vocabulary.encode(pa.array(lines)).to_pylist()
    expected = _build_unigram_model(vocabulary).encode(lines)
    assert [vocabulary.scores[ids].sum() for ids in actual] == pytest.approx(
        [vocabulary.scores[ids].sum() for ids in expected], abs=0.01
    )
    assert np.mean([left == right for left, right in zip(actual, expected)]) > 0.99


def test_stored_log_probabilities_are_preserved():
    assert pieces.to_log_probabilities(np.array([-1.5, -0.25])).tolist() == [
        -1.5,
        -0.25,
    ]
    assert np.exp(pieces.to_log_probabilities(np.array([-7.0, 0.0]))) == pytest.approx(
        [1 / 3, 2 / 3]
    )


def test_round_trip_preserves_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, prose(0, 60_000), "a" * 20_000]
    rows = [(None, text) for text in texts + texts[:4]]
    docs = with_conflicting_columns(documents(spark, rows), "piece_ids decoded other")
    vocabulary = piece_vocabulary()
    decoded = pieces.decode(
        pieces.encode(docs, vocabulary), vocabulary, target="decoded"
    )
    actual = decoded.selectExpr("decoded", "array_size(piece_ids) > 0", "other")
    assert_rows(
        actual,
        [(text, None if text is None else text != "", "mine") for _, text in rows],
    )
    assert (
        pieces.decode(pieces.encode(docs.limit(0), vocabulary), vocabulary).collect()
        == []
    )


def test_decode_handles_control_and_invalid_ids(spark):
    vocabulary = piece_vocabulary()
    ids = spark.createDataFrame(
        [([1, 2],), ([int(vocabulary.byte_ids[0xFF]), None, 10**6],)],
        "piece_ids array<int>",
    )
    assert_rows(
        pieces.decode(ids, vocabulary).select("text"),
        [("",), ("�" + 2 * pieces.UNKNOWN_SURFACE,)],
    )
