"""First-row, top-N and row-numbering operators that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.session import materialize

RANK = "rank_no"

Columns = Sequence[Column | str]

# Spark's default threshold for applying a window group limit on the map side.
_MAP_SIDE_LIMIT = 1000
_SALTS_PER_GROUP = 256
# Number of low bits in `monotonically_increasing_id` that hold the row's position within its partition.
_POSITION_BITS = 33


def _rank_and_limit(
    df: DataFrame, keys: Columns, order_by: Columns, limit: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {limit:d}")


def first_per_group(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the first row of each group according to `order_by`.

    Spark plans this as a window group limit that also runs before the shuffle, so each map task emits
    one row per group regardless of group size. Unlike `max_by` over a struct of the whole row, it
    allows column pruning in the scan.
    """
    return _rank_and_limit(df, keys, order_by, 1, "_rank").drop("_rank")


def top_per_group(
    df: DataFrame, keys: Columns, order_by: Columns, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, ranked in `rank_no`. `order_by` must have no ties.

    If `limit` exceeds the map-side group limit threshold, each group is first salted and the limit
    is applied per salt.
    """
    if limit > _MAP_SIDE_LIMIT:
        salt = F.pmod(F.xxhash64(F.to_json(F.struct("*"))), F.lit(_SALTS_PER_GROUP))
        df = _rank_and_limit(df, [*keys, salt], order_by, limit, RANK)
    return _rank_and_limit(df, keys, order_by, limit, RANK)


def top_rows(df: DataFrame, order_by: Columns, limit: int) -> DataFrame:
    """Return the top `limit` rows overall, computing `rank_no` only after the limit is applied."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn(RANK, F.row_number().over(Window.orderBy(*order_by)))


def number_rows(df: DataFrame, order_by: Columns) -> DataFrame:
    """Add a global, 1-based row number as `rank_no`.

    Rows are range-partitioned and sorted in parallel. Each partition is then offset by the total size
    of the preceding ones, so only one count per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id()),
        "numbered",
    ).withColumn("_range", F.shiftright("_place", _POSITION_BITS))
    offsets, rows_before = [], 0
    for partition_id, row_count in sorted(
        sorted_df.groupBy("_range").count().collect()
    ) or [(0, 0)]:
        offsets += [F.lit(partition_id), F.lit(rows_before)]
        rows_before += row_count
    offset = F.element_at(F.create_map(*offsets), F.col("_range").cast("int"))
    position = F.col("_place") % (1 << _POSITION_BITS)
    return sorted_df.withColumn(RANK, offset + position + 1).drop("_place", "_range")
