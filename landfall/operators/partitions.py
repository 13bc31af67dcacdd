"""Partitioning helpers that balance work across tasks for skewed keys and small inputs."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import evaluate_once
from landfall.session import estimate_size_bytes

MIN_ROWS_PER_BLOCK = 10_000
BLOCKS_PER_PARTITION = 4
MAX_BLOCKS = 8192
_SAMPLES_PER_BLOCK = 20

# Below the minimum, parsing is faster than shuffling. Above the per-core target, the scan splits the input.
MIN_REPARTITION_BYTES = 1 << 19
_TARGET_BYTES_PER_CORE = 1 << 23


def compute_block_bounds(df: DataFrame, position: Column) -> list:
    """Compute boundaries that range-partition rows by `position` into blocks of roughly equal size.

    Partitioning a window by key and block then limits each partition to one block, even if a hot key
    has most of the rows or they all fall within one second. The bounds are sampled and affect only
    load balancing, never results. `position` must be numeric or a string.
    """
    positions_df = df.select(position).dropna()
    row_count = positions_df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(
        row_count // MIN_ROWS_PER_BLOCK,
        BLOCKS_PER_PARTITION * num_partitions,
        MAX_BLOCKS,
    )
    if num_blocks < 2:
        return []
    sample = positions_df.sample(
        _SAMPLES_PER_BLOCK * num_blocks / row_count, seed=0
    ).collect()
    return sorted(
        {value for (value,) in sorted(sample)[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]}
    )


def with_block(
    df: DataFrame, block_col: str, position: Column, bounds: Sequence
) -> DataFrame:
    """Add the block index as `block_col`: the number of sorted `bounds` at or before `position`.

    Uses a binary search with one projection per step, because projections support code generation
    and higher-order function lambdas do not.
    """
    # One JSON string constant-folded into an array is much faster to plan than thousands of literals.
    dtype = df.select(position).dtypes[0][1]
    bounds_json = F.lit(json.dumps([str(bound) for bound in bounds]))
    bounds_array = F.variant_get(F.parse_json(bounds_json), "$", f"array<{dtype}>")
    df = df.withColumn(block_col, F.lit(0))
    block_index = F.col(block_col)
    for power in reversed(range(len(bounds).bit_length())):
        candidate = block_index + (1 << power)
        next_index = F.when(
            F.get(bounds_array, candidate - 1) <= position, candidate
        ).otherwise(block_index)
        df = df.withColumn(
            block_col, next_index if power else evaluate_once(next_index)
        )
    return df


def repartition_small_input(
    df: DataFrame, min_bytes: int = MIN_REPARTITION_BYTES
) -> DataFrame:
    """Repartition `df` across all cores if its files are too small for the scan to parallelize.

    Intended for rows that are expensive to parse: a few compressed megabytes can keep one core busy
    for a minute. Larger inputs, inputs below `min_bytes` and streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        min_bytes <= estimate_size_bytes(df) < num_cores * _TARGET_BYTES_PER_CORE
    )
    return df.repartition(num_cores) if should_repartition else df
