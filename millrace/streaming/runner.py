"""Start streaming queries that commit each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.sinks.batches import BatchedOutput


def start(
    writer: DataStreamWriter, target: str, interval: str | None
) -> StreamingQuery:
    """Trigger a micro-batch every ``interval`` (e.g. ``"1 minute"``); without one, process available data and stop.

    The checkpoint is stored under ``target`` so both are deleted together. Keeping only one would replay or skip input.
    """
    writer = writer.option("checkpointLocation", f"{target}/_checkpoint")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def start_micro_batch_query(
    stream_df: DataFrame,
    target: str,
    stage: Callable[[DataFrame, BatchedOutput, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch's outputs with ``stage`` and commits them together.

    After a failure Spark replays the last micro-batch with the same batch ID. It is skipped if already committed,
    and staged again otherwise.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = BatchedOutput(batch_df.sparkSession, target)
        if not store.is_committed(batch_id):
            stage(batch_df, store, batch_id)
            store.commit(batch_id)

    return start(stream_df.writeStream.foreachBatch(process_batch), target, interval)
