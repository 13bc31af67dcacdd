"""Append-only time series, corrected by writing new revisions of short time blocks.

A block is a single row with its periods packed into arrays, so it adds little storage or shuffle
overhead beyond the values themselves. A correction neither reads nor copies existing blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.series import VALUE

PERIOD = "period_start"
# Block metadata columns: start time, revision, and whether it is the on-time original or a correction.
BLOCK_START = "_block_start"
REVISION = "_block_revision"
IS_ORIGINAL = "_block_is_original"

_PERIODS = "_block_periods"


def pack_period_blocks(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack each key's periods into one row.

    `period_start` is relative to the block start, expressed as an offset from the Unix epoch.
    """
    period_cols = [
        PERIOD,
        *(name for name in periods.columns if name not in (*keys, PERIOD)),
    ]
    blocks = periods.groupBy(*keys).agg(
        F.collect_list(F.struct(*period_cols)).alias(_PERIODS)
    )
    return blocks.withColumn(
        _PERIODS, F.struct(*(F.col(_PERIODS)[name].alias(name) for name in period_cols))
    )


def get_latest_periods(blocks: DataFrame, may_repeat: bool = True) -> DataFrame:
    """Unpack each block's latest revision into one row per period, with the original value in `first_value`.

    Deduplicating revisions requires a shuffle, which is skipped when `may_repeat` is false.
    """
    keys = [
        name
        for name in blocks.columns
        if name not in (BLOCK_START, REVISION, IS_ORIGINAL, _PERIODS)
    ]
    latest_df = blocks.withColumn(
        "_original", F.when(F.col(IS_ORIGINAL), F.col(_PERIODS))
    )
    if may_repeat:
        window = Window.partitionBy(*keys, BLOCK_START).orderBy(REVISION)
        original = F.last("_original", ignorenulls=True).over(window)
        next_revision = F.lead(REVISION).over(window)
        latest_df = latest_df.withColumns(
            {"_original": original, "_next": next_revision}
        ).where(F.isnull("_next"))
    arrays = (
        F.col(_PERIODS)[name].alias(name)
        for name in blocks.schema[_PERIODS].dataType.names
    )
    periods = latest_df.select(
        *keys, BLOCK_START, "_original", F.inline(F.arrays_zip(*arrays))
    )
    original_position = F.array_position(f"_original.{PERIOD}", F.col(PERIOD)).cast(
        "int"
    )
    output_cols = {
        PERIOD: F.timestamp_micros(F.unix_micros(BLOCK_START) + F.unix_micros(PERIOD)),
        "first_value": F.get(f"_original.{VALUE}", original_position - 1),
    }
    return periods.withColumns(output_cols).drop(BLOCK_START, "_original")
