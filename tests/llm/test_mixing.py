from collections import Counter

from landfall.llm import mixing
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import documents, prose, with_conflicting_columns


def _reference_targets(sizes, weights):
    """Compute expected targets by repeatedly capping over-allocated sources and redistributing the remaining budget."""
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        allocations = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        if not (
            newly_capped := {
                source: 2.0 * sizes[source]
                for source in allocations
                if allocations[source] > 2 * sizes[source]
            }
        ):
            return capped | allocations
        capped |= newly_capped


SOURCES = ["B", "a", "hot", "idle", "é", "￮", "🙂", None]
ROWS = [
    *((n, prose(n, 5 + n % 40), None, "hot") for n in range(150)),
    *(
        (200 + n, prose(n, 3 + n * n), None, source)
        for n, source in enumerate(SOURCES * 4)
        if source != "idle"
    ),
    (300, None, None, "idle"),
    (301, " ", None, "hot"),
    (None, "no id", None, "a"),
    *[(400, " one\ttwo \n three four five six seven ", None, "￮")] * 300,
]


def test_each_source_contributes_exact_target_word_count(spark, many_blocks):
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len((text or "").split())
    targets = _reference_targets(sizes, dict(zip(SOURCES, [5, 2, 1] * 3)))
    docs = with_conflicting_columns(documents(spark, ROWS), "size place row end epochs")
    plan = mixing.plan_cycled_mix(docs)
    source_totals = plan.groupBy("source", "source_size", "target").sum("taken")
    assert_rows(
        source_totals,
        [
            (source, sizes[source], target, int(target + 0.5))
            for source, target in targets.items()
        ],
    )
    assert plan.count() == len(ROWS) and plan.where("taken > 2 * size").isEmpty()
    assert (
        max(
            Counter(
                row.source for row in plan.where("try_mod(taken, size) > 0").collect()
            ).values()
        )
        == 1
    )
    assert_rows(mixing.plan_cycled_mix(docs.repartition(5)), collect_rows(plan))

    mixed = mixing.apply_mix(docs, plan)
    word_counts = Counter()
    for row in mixed.collect():
        word_counts[row.doc_id] += len(row.text.split())
        assert row.end == "mine" and dict(input_row[:2] for input_row in ROWS)[
            row.doc_id
        ].startswith(row.text)
    assert mixed.columns == docs.columns
    assert_rows(
        plan.where("taken > 0").groupBy("doc_id").sum("taken"), word_counts.items()
    )


def test_long_text_is_repeated_and_truncated_to_exact_word_count(spark):
    text = prose(0, 100_000)
    docs = documents(
        spark, [(1, text, None, "kept"), (2, "some words", None, "unwanted")]
    )
    sizes = mixing.measure(docs, seed=7)
    weighted_sources = mixing.source_sizes(sizes).selectExpr(
        "*", "IF(source = 'kept', 0.3, NULL) AS weight"
    )
    plan = mixing.plan_mix(
        sizes, mixing.with_targets(weighted_sources, total_share=2.5, max_epochs=4)
    )
    mixed = mixing.apply_mix(docs, plan, seed=7).select("text")
    assert_rows(mixed, [(text,), (text,), (" ".join(text.split()[:50_005]),)])


def test_mixing_handles_empty_input(spark):
    empty_docs = documents(spark, [])
    assert (
        mixing.apply_mix(empty_docs, mixing.plan_cycled_mix(empty_docs)).collect() == []
    )
