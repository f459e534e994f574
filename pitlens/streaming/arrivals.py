"""Tells the floor when a recently flagged player sits down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitlens.operators.casework import flagged_arrivals
from pitlens.sinks.tables import append_new
from pitlens.sources import tables
from pitlens.streaming.jobs import _each_batch


def start_arrivals(seats: DataFrame, alerts: DataFrame, arrivals_path: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Check each seat of the stream against the stored ``alerts`` and keep each arrival once.

    Every batch reads the alerts anew. Late seats count like others; copies and batches written
    again after a restart add nothing.
    """
    def write(batch: DataFrame) -> None:
        found = flagged_arrivals(tables.distinct_events(batch, tables.SEAT_COLUMNS), alerts)
        append_new(batch.sparkSession, found, arrivals_path, ["event_id"], "seated_at")

    writer = seats.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_each_batch(write))
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()
