import random
from itertools import combinations, compress

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import jaccard
from landfall.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from landfall.llm.minhash import Banding, in_core, sketch
from tests.compare import assert_rows
from tests.llm.corpora import documents, prose, with_conflicting_columns


def _mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def _brute_force_clusters(texts):
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(str.split, texts)
    ]
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if len(left & right) / len(left | right) >= 0.8
        ]
        for left in shingle_sets
    ]
    labels = list(range(len(texts)))
    while labels != (
        next_labels := [min(labels[j] for j in neighbors) for neighbors in adjacency]
    ):
        labels = next_labels
    return [
        (
            i,
            label,
            len(adjacency[i]) - 1,
            labels.count(label),
            shingle_sets.index(shingle_sets[i]),
        )
        for i, label in enumerate(labels)
    ]


def _make_near_duplicate_corpus():
    """Build a near-duplicate cluster, a chain of overlapping texts, exact duplicates, and unrelated texts sharing a long passage."""
    near_duplicates = [
        _mutate_text(prose("crowd", 150), seed, seed % 5) for seed in range(70)
    ]
    words = prose("chain", 400).split()
    chain = [" ".join(words[start : start + 104]) for start in range(0, 120, 10)]
    shared_passage_texts = [
        f"{prose('passage', 90)} {prose(seed, 30)}" for seed in range(40)
    ]
    texts = [
        *near_duplicates,
        *chain,
        *shared_passage_texts,
        *[near_duplicates[7]] * 30,
        *map(prose, range(20)),
    ]
    return random.Random(0).sample(texts, len(texts))


@pytest.mark.parametrize("block_nodes", [8, 1024])
def test_links_and_clusters_match_brute_force_at_any_block_size(spark, block_nodes):
    texts = _make_near_duplicate_corpus()
    assert_rows(
        jaccard_join(
            documents(spark, texts), SimilarityConfig(block_nodes=block_nodes)
        ),
        _brute_force_clusters(texts),
    )


def test_deduplication_keeps_one_document_per_cluster(spark):
    texts = _make_near_duplicate_corpus()
    deduplicated = drop_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_nodes=8)
    ).select("doc_id")
    assert_rows(
        deduplicated,
        {(cluster_id,) for _, cluster_id, *_ in _brute_force_clusters(texts)},
    )


@pytest.fixture
def sent(monkeypatch):
    """Record the number of texts sent to comparison tiles in each verification pass."""
    original_verify, counts = jaccard._verified, []
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda tiles, config: counts.append(tiles.count())
        or original_verify(tiles, config),
    )
    return counts


def test_deduplicating_large_cluster_sends_each_text_to_few_tiles(spark, sent):
    docs = documents(spark, [f"{prose('crowd')} copy{n}" for n in range(400)])
    assert_rows(
        drop_near_duplicates(docs, SimilarityConfig(block_nodes=10)).select("doc_id"),
        [(0,)],
    )
    assert sum(sent) < 6 * 400


def test_counts_links_in_large_cluster_without_comparing_all_pairs(spark, sent):
    near_duplicates = [f"{prose('crowd')} copy{n}" for n in range(400)]
    texts = [
        *near_duplicates,
        *near_duplicates[:3],
        *(_mutate_text(prose("crowd"), seed, 2) for seed in range(3)),
    ]
    assert_rows(
        jaccard_join(documents(spark, texts), SimilarityConfig(block_nodes=10)),
        _brute_force_clusters(texts),
    )
    assert sum(sent) < 2 * 400


def test_texts_that_only_share_a_passage_are_not_compared(spark, sent):
    shared_passage_texts = [
        f"{prose('passage', 150)} {prose(seed, 45)}" for seed in range(400)
    ]
    texts = [
        *shared_passage_texts,
        shared_passage_texts[0],
        f"{shared_passage_texts[1]} more",
        prose("passage", 150),
    ]
    assert_rows(
        jaccard_join(documents(spark, texts), SimilarityConfig(block_nodes=4)),
        _brute_force_clusters(texts),
    )
    assert sum(sent) < 400


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sets(st.integers(0, 60), max_size=8), min_size=2),
    st.sampled_from([0.5, 0.8, 0.9, 1.0]),
)
def test_all_pairs_in_core_meet_similarity_threshold(differences, threshold):
    shingle_sets = [set(range(40)) ^ difference for difference in [set(), *differences]]
    core_mask = in_core(
        [np.array(sorted(shingles), np.uint64) for shingles in shingle_sets],
        np.arange(40, dtype=np.uint64),
        threshold,
    )
    assert core_mask[0] and all(
        len(a & b) / len(a | b) >= threshold
        for a, b in combinations(compress(shingle_sets, core_mask), 2)
    )


def _make_number_sequence(start, stop):
    return " ".join(map(str, range(start, stop)))


EDGE_CASE_ROWS = [
    (1, None),
    (2, None),
    (3, " \n"),
    (4, "too short"),
    (5, "too\tshort "),
    (None, "too short"),
    (6, _make_number_sequence(0, 14)),
    (7, _make_number_sequence(0, 12)),
    (8, _make_number_sequence(3, 14)),
    (9, "twice"),
    (9, "twice"),
    (9, "same id"),
    (10, _make_number_sequence(0, 90_000)),
    (11, _make_number_sequence(5_000, 95_000)),
]


def test_jaccard_join_handles_edge_cases_and_exact_threshold(spark):
    actual = jaccard_join(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "key node class_id")
    )
    singletons = [(doc_id, doc_id, 0) for doc_id in (1, 2, 3, 8, 9)]
    pairs = [(6, 6, 1), (7, 6, 1), (9, 9, 1), (9, 9, 1), (10, 10, 1), (11, 10, 1)]
    assert_rows(
        actual.select("doc_id", "class_id", "n_links"),
        [*singletons, *pairs, (4, 4, 2), (5, 4, 2), (None, 4, 2)],
    )


def test_deduplication_preserves_extra_columns_and_drops_duplicate_rows(spark):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "key row leads")
    )
    assert_rows(
        deduplicated.select("doc_id", "row"),
        [(doc_id, "mine") for doc_id in (1, 2, 3, 4, 6, 8, 9, 9, 10)],
    )


def test_jaccard_join_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_lsh_band_collision_rate_matches_expected_probability():
    banding = Banding.for_recall(0.8, 0.9999, 192)
    assert banding == Banding(31, 6)
    texts = [
        _make_number_sequence(1000 * n + shift, 1000 * n + shift + 94)
        for n in range(1000)
        for shift in (0, 10)
    ]
    buckets = np.array(sketch(pa.array(texts), 5, banding).field("buckets").to_pylist())
    collisions = buckets[::2] == buckets[1::2]
    assert (
        collisions.mean() == pytest.approx(0.8**6, abs=0.01)
        and collisions.any(axis=1).all()
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)
