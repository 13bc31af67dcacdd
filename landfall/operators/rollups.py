"""Aggregations of survey responses and metered load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.joins import salted_join
from landfall.operators.partitions import compute_block_bounds, with_block
from landfall.session import materialize


def compute_choice_shares(
    df: DataFrame, question_keys: Sequence[str], respondent_col: str, choice_col: str
) -> DataFrame:
    """Compute the share of respondents who selected each choice of each question.

    `choice_count` is the number of distinct respondents who selected the choice, `answered` the number
    who answered the question, and `percentage` the former as a percentage of the latter.
    """
    df = (
        df.select(*question_keys, respondent_col, choice_col)
        .dropna(subset=[choice_col])
        .distinct()
    )
    choice_counts = df.groupBy(*question_keys, choice_col).agg(
        F.count("*").alias("choice_count")
    )
    respondent_counts = df.groupBy(*question_keys).agg(
        F.count_distinct(respondent_col).alias("answered")
    )
    return salted_join(
        choice_counts, respondent_counts, question_keys, [choice_col], "inner", salts=4
    ).withColumn("percentage", F.col("choice_count") * 100.0 / F.col("answered"))


def numeric_summary(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute `value_count`, `min_value`, `max_value`, `mean_value` and the exact `median_value` per group.

    Spark's built-in exact median holds a whole group in memory. To avoid that, this counts each distinct
    value, then ranks within value-range blocks, offsetting each block by the size of the preceding ones.
    """
    counts_df = materialize(
        df.dropna(subset=[value_col]).groupBy(*keys, value_col).count(), "value-counts"
    )
    counts_df = with_block(
        counts_df,
        "_block",
        F.col(value_col),
        compute_block_bounds(counts_df, F.col(value_col)),
    )
    group_window = Window.partitionBy(*keys)
    block_offsets_df = (
        counts_df.groupBy(*keys, "_block")
        .agg(F.sum("count").alias("_size"))
        .withColumn(
            "_below",
            F.sum("_size").over(group_window.orderBy("_block")) - F.col("_size"),
        )
        .withColumn("_all", F.sum("_size").over(group_window))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(value_col)
    ranked_df = counts_df.join(block_offsets_df, [*keys, "_block"]).withColumn(
        "_up_to", F.col("_below") + F.sum("count").over(block_window)
    )
    lower_median = F.min(F.when(F.expr("2 * _up_to >= _all"), F.col(value_col)))
    upper_median = F.min(F.when(F.expr("2 * _up_to > _all"), F.col(value_col)))
    return ranked_df.groupBy(*keys).agg(
        F.sum("count").alias("value_count"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
        (F.sum(F.col(value_col) * F.col("count")) / F.sum("count")).alias("mean_value"),
        (lower_median / 2 + upper_median / 2).alias("median_value"),
    )


def compute_peaks_and_valleys(
    df: DataFrame,
    day_keys: Sequence[str],
    component_col: str,
    time_col: str,
    load_col: str,
) -> DataFrame:
    """Compute each day's highest and lowest total load, and each component's load at those times.

    Returns `peak`, `peak_at`, `valley`, `valley_at`, `part_peak` and `part_valley` per day and component.
    Ties go to the earliest timestamp. Each window partition covers a single day, with one row per
    component and timestamp.
    """
    day_window = Window.partitionBy(*day_keys)
    timestamp_window = day_window.orderBy(time_col).rangeBetween(
        Window.currentRow, Window.currentRow
    )

    def find_daily_extreme(sort_value: Column) -> Column:
        sort_key = F.when(F.isnotnull("_sum"), F.struct(sort_value, time_col))
        return F.min_by(F.struct("_sum", time_col), sort_key).over(day_window)

    def get_load_at(extreme_col: str) -> Column:
        return F.max(
            F.when(F.col(time_col) == F.col(extreme_col)[time_col], F.col(load_col))
        )

    return (
        df.groupBy(*day_keys, component_col, time_col)
        .agg(F.sum(load_col).alias(load_col))
        .withColumn("_sum", F.sum(load_col).over(timestamp_window))
        .withColumns(
            {
                "_peak": find_daily_extreme(F.negative("_sum")),
                "_valley": find_daily_extreme(F.col("_sum")),
            }
        )
        .groupBy(*day_keys, component_col)
        .agg(
            F.max("_peak._sum").alias("peak"),
            F.max(F.col("_peak")[time_col]).alias("peak_at"),
            F.max("_valley._sum").alias("valley"),
            F.max(F.col("_valley")[time_col]).alias("valley_at"),
            get_load_at("_peak").alias("part_peak"),
            get_load_at("_valley").alias("part_valley"),
        )
    )


def month_totals(
    df: DataFrame, keys: Sequence[str], date_col: str, amount_col: str
) -> DataFrame:
    """Compute `row_count` and `month_total` for each group and `month_start`."""
    return df.groupBy(*keys, F.trunc(date_col, "month").alias("month_start")).agg(
        F.count("*").alias("row_count"), F.sum(amount_col).alias("month_total")
    )


def with_year_totals(monthly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `year_total` and `monthly_index` to the output of `month_totals`.

    The index baseline (100) is the mean monthly total of the group's earliest year. The index is null
    if that mean is zero.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(F.year("month_start"))
    year_window = ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
    monthly_mean = F.col("year_total").cast("double") / F.col("_months")
    monthly_index = F.try_divide(
        F.col("month_total").cast("double") * 100,
        F.first(monthly_mean).over(ordered_window),
    )
    return (
        monthly_df.withColumn("year_total", F.sum("month_total").over(year_window))
        .withColumn("_months", F.count("*").over(year_window))
        .withColumn("monthly_index", monthly_index)
        .drop("_months")
    )
