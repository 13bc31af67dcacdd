"""Queries over the plant's asset hierarchy and event frames."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.times import bucket_start, utc
from landfall.operators import intervals
from landfall.packs import plant
from landfall.sinks.tables import Warehouse
from landfall.sources.landing import read_landing


def flatten_hierarchy(spark: SparkSession, landing: str) -> DataFrame:
    """Return each element with its parent, root, depth and full path."""
    hierarchy_df = plant.hierarchy(read_landing(spark, landing, "plant_assets"))
    return Warehouse.scratch(spark).publish("historian.hierarchy", hierarchy_df)


def hierarchy_rollup(spark: SparkSession, landing: str) -> DataFrame:
    """Aggregate sensor coverage and freshness for each subtree of the asset hierarchy."""
    assets_df = read_landing(spark, landing, "plant_assets")
    return plant.compute_sensor_coverage(
        assets_df, read_landing(spark, landing, "sensor_readings")
    )


def join_intervals(spark: SparkSession, landing: str) -> DataFrame:
    """Return the event frames that overlap, start in or end in each of 105 eight-hour shifts."""
    first_shift_start = utc("2024-10-01")
    shift_duration = timedelta(hours=8)
    shifts_df = spark.range(105).select(
        bucket_start(F.col("id"), shift_duration, first_shift_start).alias(
            "range_start"
        ),
        bucket_start(
            F.col("id"), shift_duration, first_shift_start + shift_duration
        ).alias("range_end"),
    )
    event_frames_df = plant.get_latest_frames(
        read_landing(spark, landing, "event_frames")
    )
    return intervals.join_intervals(event_frames_df, shifts_df, shift_duration).select(
        "range_start",
        "frame_webid",
        "start_time",
        "end_time",
        "is_overlapping",
        "starts_in",
        "ends_in",
    )


def union_references(spark: SparkSession, landing: str) -> DataFrame:
    """Return the primary and referenced elements of each event frame."""
    return plant.frame_elements(read_landing(spark, landing, "event_frames"))


def explode_map(spark: SparkSession, landing: str) -> DataFrame:
    """Explode each asset's links into one row per link."""
    return plant.links(read_landing(spark, landing, "plant_assets"))


def type_catalog(spark: SparkSession, landing: str) -> DataFrame:
    """Count measurement points by type and unit, ranked by descending count."""
    return plant.point_types(read_landing(spark, landing, "plant_assets"))
