"""Skew-resistant group aggregates, running aggregates and joins that never need a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.joins import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS
from landfall.session import estimate_size_bytes, materialize, materialize_measured

# An aggregate function that can also merge its own partial results: `F.sum`, `F.min` or `F.max`.
AggregateFunction = Callable[[Column | str], Column]


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it is within the row and size limits.

    This avoids shuffling the corpus on the other side of the join where possible.
    """
    lookup_df, metrics = materialize_measured(df, "lookup", rows=F.count("*"))
    is_small = (
        metrics["rows"] <= MAX_BROADCAST_ROWS
        and estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES
    )
    return F.broadcast(lookup_df) if is_small else lookup_df


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` label rows by a hash of `doc_id` and join them to their document `text`."""
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), *labels.columns).limit(
        max_rows
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggs: Mapping[str, tuple[AggregateFunction, Column | str]],
    having: Column | None = None,
) -> DataFrame:
    """Add per-`key` aggregates to each row, keeping only the groups that satisfy `having`.

    Each group is salted by a hash of `salt_by`, using as many salt values as shuffle partitions.
    Only the partial aggregates are merged in a single task. Rows with a null key are dropped.
    """
    salted_df = df.withColumn(
        "_share", F.pmod(F.xxhash64(salt_by), F.lit(shuffle_partitions(df)))
    )
    subtotals = salted_df.groupBy(key, "_share").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    window = Window.partitionBy(key)
    totals = subtotals.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted_df.join(
        totals if having is None else totals.where(having), [key, "_share"]
    ).drop("_share")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggs: Mapping[str, tuple[AggregateFunction, Column | str]],
) -> DataFrame:
    """Add aggregates over the preceding rows in each row's group, or null if there are none.

    This is a distributed prefix scan. Rows are range-partitioned by `keys` and `order_by`, so a large
    group spans many blocks. Each block is aggregated, the subtotals are scanned, and each block's
    scan starts from the total of the preceding blocks. Blocks are materialized so that the sampled
    partition boundaries stay stable across task retries. `df` is read twice.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_block", F.spark_partition_id()
    )
    input_cols = {
        name: F.col(value) if isinstance(value, str) else value
        for name, (_, value) in aggs.items()
    }
    blocks = materialize(partitioned_df, "blocks").withColumns(input_cols)

    def aggregate_preceding(
        rows: DataFrame, group_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return rows.withColumns(
            {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
        )

    subtotals = blocks.groupBy(*keys, "_block").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items())
    )
    block_offsets = aggregate_preceding(subtotals, keys, ["_block"]).dropna(
        "all", subset=list(aggs)
    )
    combined_df = blocks.withColumn("_is_row", F.lit(True)).unionByName(
        block_offsets, allowMissingColumns=True
    )
    scanned_df = aggregate_preceding(
        combined_df, [*keys, "_block"], [F.asc_nulls_first("_is_row"), *order_by]
    )
    return scanned_df.where("_is_row").drop("_block", "_is_row")
