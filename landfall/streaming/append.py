"""Streaming writes to append-only tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import anti_join
from landfall.plans.loads import Load, SyncJob
from landfall.sinks.tables import Warehouse
from landfall.streaming.running import run_available_now


def append_stream(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append new rows from `stream` to a Parquet table exactly once, and return the table.

    Spark's file sink logs the files of each committed batch, and readers see only those files.
    """
    run_available_now(
        stream.writeStream.format("parquet").option("path", path), checkpoint
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def append_deduplicated(
    stream: DataFrame,
    keys: Sequence[str],
    time_col: str,
    warehouse: Warehouse,
    table: str,
) -> DataFrame:
    """Append rows whose key is not already in the table, and return the table.

    Batches are deduplicated against the target table, so late data is never lost or duplicated.
    Duplicates must have the same `time_col` value, because only the batch's time range is searched.
    """

    def process_batch(load: Load) -> None:
        new_rows = load.rows.dropDuplicates(list(keys))
        if (
            existing_rows := warehouse.table(table).stored(before=load.number)
        ) is not None:
            time_bounds = load.rows.agg(
                *(F.unix_micros(agg_fn(time_col)) for agg_fn in (F.min, F.max))
            ).first()
            in_time_range = F.col(time_col).between(
                *(
                    F.timestamp_micros(F.lit(bound).cast("bigint"))
                    for bound in time_bounds
                )
            )
            new_rows = anti_join(
                new_rows, existing_rows.where(in_time_range | F.isnull(time_col)), keys
            )
        load.append(table, new_rows)

    SyncJob(table, process_batch).run(stream, warehouse)
    return warehouse.read(table)


def deduplicate_stream(
    stream: DataFrame,
    keys: Sequence[str],
    arrival_time_col: str,
    watermark_delay: str | None = "1 day",
) -> DataFrame:
    """Deduplicate a stream by key, for use with any sink.

    Keys are retained for `watermark_delay`, which bounds the state. The watermark uses arrival time
    rather than event time, so events may be any age, but the source must not deliver rows more than
    `watermark_delay` out of arrival order. If it can, pass None to retain all keys.
    """
    if watermark_delay is None:
        return stream.dropDuplicates(list(keys))
    return stream.withWatermark(
        arrival_time_col, watermark_delay
    ).dropDuplicatesWithinWatermark(list(keys))
