"""Run streaming queries with the available-now trigger."""

from pyspark.sql.streaming import DataStreamWriter


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data that has arrived since the checkpoint, then stop the query."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
