"""Aggregate a stream of readings into summaries per tag and period."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import is_true
from landfall.functions.times import floor_time, to_micros
from landfall.operators import series
from landfall.operators.changes import ChangeOrder, get_latest_changes
from landfall.operators.joins import union_by_name
from landfall.operators.series import TAG, TIME
from landfall.plans.loads import Load, SyncJob
from landfall.sinks.layouts import PartitionLayout
from landfall.sinks.tables import Warehouse

_PERIOD_KEYS = [TAG, "period_start"]
_DAILY_LAYOUT = PartitionLayout(time="period_start")


def _summarize_readings(readings: DataFrame, order: ChangeOrder) -> DataFrame:
    return (
        get_latest_changes(readings, order)
        .groupBy(*_PERIOD_KEYS)
        .agg(*series.statistics_aggregates())
    )


def maintain_summaries(
    readings: DataFrame,
    order: ChangeOrder,
    warehouse: Warehouse,
    table: str,
    period: timedelta = timedelta(hours=1),
) -> None:
    """Maintain exact summaries as late readings and corrections arrive.

    A corrected minimum cannot be retracted from an aggregate, so readings are stored in
    `TABLE_readings`, and the periods affected by a batch are recomputed from that table. Both
    tables are partitioned by day, and a batch reads and writes only the affected partitions. The
    source is read and parsed once.
    """
    readings_table = warehouse.table(f"{table}_readings")

    def process_batch(load: Load) -> None:
        batch = load.rows.withColumn("period_start", floor_time(TIME, period))
        load.append(f"{table}_readings", batch, _DAILY_LAYOUT)
        load.wait()
        new_readings = readings_table.added_since(load.number)
        load.update(
            table,
            new_readings,
            _PERIOD_KEYS,
            lambda scope: _summarize_readings(scope.of(readings_table), order),
            _DAILY_LAYOUT,
        )

    SyncJob(table, process_batch).run(readings, warehouse)


def append_closed_periods(
    readings: DataFrame,
    order: ChangeOrder,
    warehouse: Warehouse,
    table: str,
    period: timedelta = timedelta(hours=1),
    allowed_lateness: timedelta = timedelta(hours=1),
) -> None:
    """Append each period's summary once, when the maximum event time is `allowed_lateness` past its end.

    Until then, readings are buffered in `TABLE_open`, where they can still be corrected. Readings for
    a period that closed in an earlier batch go to `TABLE_late`. The latest reading always belongs to
    an open period, so the watermark can be derived from `TABLE_open`.
    """

    def get_max_event_time(df: DataFrame | None) -> Column:
        return F.lit(
            None if df is None else df.agg(F.max(F.unix_micros(TIME))).first()[0]
        ).cast("bigint")

    def is_closed(max_event_time: Column) -> Column:
        return is_true(
            F.unix_micros("period_start") + to_micros(period + allowed_lateness)
            <= max_event_time
        )

    def process_batch(load: Load) -> None:
        batch = load.rows.withColumn("period_start", floor_time(TIME, period))
        buffered = warehouse.table(f"{table}_open").stored(before=load.number)
        previous_max_time = get_max_event_time(buffered)
        was_closed = is_closed(previous_max_time)
        is_now_closed = is_closed(
            F.greatest(previous_max_time, get_max_event_time(batch))
        )
        pending = union_by_name([batch.where(~was_closed), buffered])
        load.append(f"{table}_late", batch.where(was_closed))
        load.append(table, _summarize_readings(pending.where(is_now_closed), order))
        load.replace(f"{table}_open", pending.where(~is_now_closed))

    SyncJob(table, process_batch).run(readings, warehouse)


def read_closed_periods_with_late_counts(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the summaries from `append_closed_periods`, adding the number of late readings as `late_count`.

    A period with only late readings has a `reading_count` of 0.
    """
    late_counts = (
        warehouse.read(f"{table}_late")
        .groupBy(*_PERIOD_KEYS)
        .agg(F.count("*").alias("late_count"))
    )
    return (
        warehouse.read(table)
        .join(late_counts, _PERIOD_KEYS, "full")
        .fillna(0, ["reading_count", "late_count"])
    )


def aggregate_closed_periods(
    readings: DataFrame, period: timedelta, allowed_lateness: timedelta
) -> DataFrame:
    """Return a stream with one summary per tag and tumbling window, finalized after `allowed_lateness`.

    Readings are not stored, so this suits sources without corrections. Readings for closed windows are dropped.
    """
    window = F.window(TIME, f"{to_micros(period)} microseconds")
    return (
        readings.withWatermark(TIME, f"{to_micros(allowed_lateness)} microseconds")
        .groupBy(TAG, window)
        .agg(*series.statistics_aggregates())
        .withColumn("period_start", F.col("window.start"))
        .drop("window")
    )
