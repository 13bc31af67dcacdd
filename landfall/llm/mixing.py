"""Mix sources according to target weights, with exact word budgets.

Each source's documents are ordered by a seeded hash. The source is repeated for as many full epochs
as its budget allows, and a final partial epoch follows that order until the budget is exhausted,
possibly mid-document. Only ids and sizes are sorted, which avoids shuffling the texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import ceil_div, floor_div, integer_range, or_default
from landfall.llm.columns import SPACES, word_count
from landfall.llm.grouped import with_running_aggregates
from landfall.operators.joins import join_small_lookup
from landfall.session import materialize


def _place(seed: int) -> Column:
    """Return a document's pseudorandom sort key. Only duplicate rows share a key."""
    text_hash = F.xxhash64("text")
    seeded_hash = F.xxhash64(F.lit(seed), "doc_id", text_hash)
    return F.struct(
        seeded_hash.alias("draw"),
        F.col("doc_id").alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def _join_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join the per-source columns onto `df`. Wrapping the join key in a struct makes it null-safe."""
    join_key = F.struct("source")
    lookup = sources.withColumn("_source", join_key).drop("source")
    return join_small_lookup(
        df.withColumn("_source", join_key), lookup, ["_source"], ["place"]
    ).drop("_source")


def measure(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row's `doc_id`, `source`, word count (`size`) and seeded sort key (`place`)."""
    sizes = docs.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        _place(seed).alias("place"),
    )
    return materialize(sizes, "sizes")


def source_sizes(sizes: DataFrame) -> DataFrame:
    """Sum the document sizes per `source` as `source_size`."""
    return materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )


def with_cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add `weight` by assigning `weights` round-robin to sources in code point order, nulls last."""
    ranked = with_running_aggregates(
        sources, [], [F.asc_nulls_last("source")], {"weight": (F.sum, F.lit(1))}
    )
    weight_index = (or_default("weight", 0) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
    )


def with_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Return each `source` with its `source_size` and `target` word count.

    The total budget, `total_share` times the corpus word count, is allocated by `weight`. Each target
    is capped at `max_epochs` times its source size, and the excess is redistributed to the other
    sources. A source with a null or non-positive weight gets a target of 0.

    This is water-filling: sources saturate in order of cap / weight. Assuming that all sources before
    a given one are saturated yields a level (words per unit of weight) for the rest. The true level
    is the maximum of these.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = materialize(
        sources.select("source", "source_size", weight.alias("weight")), "weights"
    )
    total_words, total_weight = sources.agg(
        *(or_default(F.sum(name), 0) for name in ("source_size", "weight"))
    ).first()
    cap = F.col("source_size") * float(max_epochs)
    running_totals = with_running_aggregates(
        sources.where("weight > 0"),
        [],
        [cap / F.col("weight"), "source"],
        {"full_words": (F.sum, "source_size"), "full_weight": (F.sum, "weight")},
    )
    remaining = total_share * total_words - or_default("full_words", 0) * float(
        max_epochs
    )
    (level,) = running_totals.agg(
        F.max(F.try_divide(remaining, total_weight - or_default("full_weight", 0)))
    ).first()
    target = F.least(cap, F.col("weight") * (level or 0.0))
    return sources.select("source", "source_size", target.alias("target"))


def plan_mix(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join the output of `measure` to `targets` by source, and add `epochs` and `taken`.

    `epochs` is the number of full passes over the source, and `taken` is the number of words sampled
    from the document, including repeats. Per source, `taken` sums exactly to the rounded target.
    Documents without words are never sampled, duplicate rows count separately, and null is a valid
    source. Null ids are ordered like any other, and empty input produces an empty plan.
    """
    ordered = with_running_aggregates(
        sizes, ["source"], ["place"], {"before": (F.sum, "size")}
    )
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    last_epoch_words = F.least(
        "size", F.greatest(budget % epoch_size - or_default("before", 0), F.lit(0))
    )
    plan = _join_source(ordered, targets).withColumn(
        "epochs", floor_div(budget, epoch_size)
    )
    return plan.withColumn(
        "taken", F.col("epochs") * F.col("size") + last_epoch_words
    ).drop("before")


def _truncate_words(text: Column, count: Column) -> Column:
    pattern = F.format_string(f"^(?:[{SPACES}]*+[^{SPACES}]++){{%d}}+", count)
    return F.regexp_substr(text, pattern)


def apply_mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Build the mixed corpus by repeating each row of `docs` as `plan` specifies, keeping its columns.

    The document that exhausts a source's budget is truncated after its last sampled word. `seed` must
    match the one passed to `measure`. Each row only needs the cutoff of its source's last epoch, so
    the texts are joined to one row per source. Other columns are preserved, whatever their names.
    """
    plan = materialize(plan, "mix")
    is_in_last_epoch = F.col("taken") > F.col("epochs") * F.col("size")
    cutoffs = plan.groupBy("source").agg(
        F.max("epochs").alias("epochs"),
        F.max(F.when(is_in_last_epoch, F.col("place"))).alias("end"),
    )
    cutoff_totals = (
        _join_source(plan.drop("epochs"), cutoffs)
        .groupBy("source", "epochs", "end")
        .agg(
            F.sum(F.when(F.col("place") == F.col("end"), F.col("taken"))).alias(
                "taken_at_end"
            )
        )
    )
    rows = docs.select(
        F.struct("*").alias("row"), "source", _place(seed).alias("place")
    )
    rows = _join_source(
        rows.where(F.col("row.text").rlike(f"[^{SPACES}]")), cutoff_totals
    )
    is_cutoff = F.col("place").eqNullSafe(F.col("end"))

    num_copies = F.col("epochs") + or_default(
        (F.col("place") < F.col("end")).cast("long"), 0
    )
    full_docs = rows.where(~is_cutoff).select(
        "row", F.explode(integer_range(F.lit(0), num_copies))
    )

    # Duplicates of the cutoff row share one word budget, so deduplicate before expanding it.
    cutoff_docs = (
        rows.where(is_cutoff)
        .dropDuplicates(["source"])
        .withColumn("size", word_count(F.col("row.text")))
    )
    size = F.col("size")
    budget = F.col("taken_at_end")
    text = F.col("row.text")
    cutoff_docs = cutoff_docs.withColumn(
        "copy", F.explode(integer_range(F.lit(0), ceil_div(budget, size)))
    )
    remaining = budget - F.col("copy") * size
    truncated = F.col("row").withField(
        "text",
        F.when(remaining < size, _truncate_words(text, remaining)).otherwise(text),
    )
    return full_docs.select("row").union(cutoff_docs.select(truncated)).select("row.*")


def plan_cycled_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    max_epochs: float = 2,
) -> DataFrame:
    """Run `plan_mix` on all documents, assigning `weights` to the sources round-robin."""
    sizes = measure(docs)
    weighted_sources = with_cycled_weights(source_sizes(sizes), weights)
    return plan_mix(sizes, with_targets(weighted_sources, total_share, max_epochs))
