"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text, using
a suffix automaton with one transition per byte. Each phrase costs the bits needed to encode an
offset in that reference. The language with the lowest total cost is predicted.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.batches import apply_in_chunks
from landfall.llm.columns import find_all
from landfall.llm.grouped import broadcast_if_small

UNDETERMINED = "und"
PASSAGE_CHARS = 256
# Texts are split into lanes of this many bytes for vectorized parsing. Phrases cannot span lanes.
LANE_BYTES = 256

# Neither byte occurs in UTF-8.
_SEPARATOR, _PADDING = b"\xfe", b"\xff"
_CHUNK_BYTES = 1 << 24


def normalize_letters(text: Column) -> Column:
    """Lowercase and space-pad text, collapsing non-letter runs to one space; return "" if it has no letters."""
    letters_only = F.regexp_replace(
        F.concat(F.lit(" "), text, F.lit(" ")), r"[^\p{L}\p{M}]+", " "
    )
    return F.when(text.rlike(r"\p{L}"), F.lower(letters_only)).otherwise("")


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts the substrings of a reference text. `edges` holds (source, byte, target) rows; the initial state is 0."""

    edges: np.ndarray
    reference_bytes: int

    @classmethod
    def build(cls, reference: bytes) -> "SuffixAutomaton":
        """Build the automaton with the online algorithm of Blumer et al. (1985), using at most two states per byte."""
        transitions = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last = 0
        for byte in reference:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][byte]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]
        edges = [
            (source, *edge)
            for source, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(np.array(edges, np.int32), len(reference))

    def _parser(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return a complete flat transition table, a byte-to-column map and the first phrase-start state's offset.

        A missing transition in the automaton starts a new phrase by moving to a copy of the state
        reached by the phrase's first byte. Counting visits to these copies gives the phrase count.
        """
        sources, labels, targets = self.edges.T
        alphabet = np.unique(labels)
        num_states = int(targets.max()) + 1
        width = len(alphabet) + 2
        byte_to_column = np.full(256, width - 2)
        byte_to_column[alphabet], byte_to_column[_PADDING[0]] = (
            np.arange(len(alphabet)),
            width - 1,
        )

        table = np.empty((num_states + width, width), np.int32)
        table[:] = np.append(num_states + np.arange(width - 1), 0) * width
        is_initial = sources == 0
        table[sources[~is_initial], byte_to_column[labels[~is_initial]]] = (
            targets[~is_initial] * width
        )
        table[num_states + byte_to_column[labels[is_initial]]] = table[
            targets[is_initial]
        ]
        return table.ravel(), byte_to_column, num_states * width

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of `lanes`. A byte absent from the reference counts as one phrase."""
        table, byte_to_column, phrase_start_offset = self._parser()
        state_offsets, phrase_counts = np.zeros((2, lanes.shape[1]), np.int32)
        for current_bytes in lanes:
            state_offsets = table.take(
                state_offsets + byte_to_column.take(current_bytes)
            )
            phrase_counts += state_offsets >= phrase_start_offset
        return phrase_counts


@dataclass(frozen=True)
class LanguageModel:
    """Holds one suffix automaton per language, ordered by language name."""

    automata: dict[str, SuffixAutomaton]

    def count_phrases(self, texts: list[bytes]) -> np.ndarray:
        """Return a matrix of phrase counts with one row per language and one column per text."""
        lane_counts = [math.ceil(len(text) / LANE_BYTES) for text in texts]
        padded = b"".join(
            text.ljust(count * LANE_BYTES, _PADDING)
            for text, count in zip(texts, lane_counts)
        )
        lanes = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.copy()
        text_ids = np.repeat(np.arange(len(texts)), lane_counts)
        phrase_counts = (
            automaton.count_phrases(lanes) for automaton in self.automata.values()
        )
        return np.array(
            [np.bincount(text_ids, counts, len(texts)) for counts in phrase_counts]
        )

    def identify(self, normalized_texts: pa.Array) -> pa.StructArray:
        """Return the predicted language, score and bits per byte for each text from `normalize_letters`."""
        texts = normalized_texts.cast(pa.large_binary()).to_pylist()
        sizes = np.array([len(text) for text in texts])
        phrase_bits = np.log2(
            [automaton.reference_bytes for automaton in self.automata.values()]
        )
        # A phrase costs at least as much as one literal byte, even with a very short reference.
        phrase_bits = np.maximum(phrase_bits, 8.0)
        bits = self.count_phrases(texts) * phrase_bits[:, None]
        min_bits = bits.min(axis=0)
        fields = {
            "lang_pred": pa.array(list(self.automata)).take(bits.argmin(axis=0)),
            "score": 1 / np.exp((min_bits - bits) / phrase_bits.mean()).sum(axis=0),
            "bits_per_byte": min_bits / np.maximum(sizes, 1),
        }
        return pa.StructArray.from_arrays(
            list(fields.values()), list(fields), mask=pa.array(sizes == 0)
        )


def fit_languages(labelled_docs: DataFrame, max_passages: int = 512) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and at least one letter in `text`.

    Each language's reference is a sample of up to `max_passages` passages of `PASSAGE_CHARS`
    characters. Texts are hashed into `max_passages` buckets, and each bucket keeps the text with the
    minimum hash. Passages are taken from those texts round-robin, so duplicates and long texts
    cannot dominate the sample. The model uses about 30 bytes per reference byte.
    """
    valid_docs = labelled_docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    texts = valid_docs.select("lang", "text", F.xxhash64("text").alias("draw"))
    min_hashes = texts.groupBy("lang", F.pmod("draw", F.lit(max_passages))).agg(
        F.min("draw").alias("draw")
    )
    sampled_texts = texts.join(
        broadcast_if_small(min_hashes.select("lang", "draw")), ["lang", "draw"]
    ).distinct()
    passages = F.slice(
        find_all(normalize_letters(F.col("text")), f".{{1,{PASSAGE_CHARS}}}"),
        1,
        max_passages,
    )
    references = (
        sampled_texts.select(
            "lang", "draw", F.posexplode(passages).alias("turn", "passage")
        )
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("lang").orderBy("turn", "draw")),
        )
        .where(F.col("place") <= max_passages)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_set("passage")))
        .collect()
    )
    return LanguageModel(
        {
            lang: SuffixAutomaton.build(
                _SEPARATOR.join(passage.encode() for passage in sample)
            )
            for lang, sample in sorted(references)
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `lang_pred`, `score` and `bits_per_byte`.

    Predictions depend only on the full `text`. `score` is the predicted language's softmax
    probability, where each extra phrase makes a language e times less likely. Ties go to the first
    language by name. If the text is null or has no letters, or the model has no languages, the
    result is `und` with a score of 0 and null `bits_per_byte`.
    """
    result_schema = "struct<lang_pred string, score double, bits_per_byte double>"

    @F.arrow_udf(result_schema)
    def cross_parse(normalized_texts: pa.Array) -> pa.Array:
        return apply_in_chunks(model.identify, normalized_texts, _CHUNK_BYTES)

    prediction = (
        cross_parse(normalize_letters(F.col("text")))
        if model.automata
        else F.lit(None).cast(result_schema)
    )
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        F.coalesce("found.lang_pred", F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce("found.score", F.lit(0.0)).alias("score"),
        "found.bits_per_byte",
    )
