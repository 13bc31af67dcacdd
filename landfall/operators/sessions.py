"""Sessionization: group a visitor's events into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.basics import or_default
from landfall.functions.times import to_micros, time_bucket


def session_slots(
    events: DataFrame,
    visitor_keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate events per visitor and time `slot`, assigning each slot a 1-based `session_no`.

    A slot is `time_bucket(time_col, gap)`, so its events always belong to one session. A new session
    starts when a slot's `started_at` is more than `gap` after the previous `ended_at`. Sorting only
    slots per visitor limits skew: a crawler with a billion hits a day still has 48 half-hour slots.
    `first_seen_at` is the time of the visitor's first event.
    """
    slots = events.groupBy(*visitor_keys, time_bucket(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *aggregates
    )
    visitor_window = Window.partitionBy(*visitor_keys).orderBy("slot")
    idle_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(visitor_window)
    )
    return (
        slots.withColumn("_starts", or_default(idle_micros > to_micros(gap), True))
        .withColumn("session_no", F.count_if("_starts").over(visitor_window))
        .withColumn("first_seen_at", F.first("started_at").over(visitor_window))
        .drop("_starts")
    )
