"""Continuous jobs: the detectors into the anomaly table, the feed into the event log.

Each job is a Structured Streaming query whose transformations are the batch
operators of :mod:`pitlens.operators`, applied to streaming DataFrames. State
(window aggregates, de-duplication) and source offsets live in the query's
checkpoint folder, and every sink write is an idempotent merge, so a query
stopped at any point and restarted from its checkpoint ends with the same
table as one that never stopped.

Sources are folders of Parquet files with the topics' declared schemas (the
shape a Kafka topic takes once landed); :func:`kafka_frames` reads the
broker directly where the Kafka connector is on the classpath.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitlens.operators import detectors, feed
from pitlens.sinks.tables import append_new, insert_new_events, quarantine_rejects, upsert_anomalies
from pitlens.sources import tables
from pitlens.sources.frames import decode_frames, reject_frames

WATERMARK_DELAY = "5 seconds"


def topic_stream(spark: SparkSession, path: str, schema, max_files: int | None = None
                 ) -> DataFrame:
    """A landed topic folder (files at any depth) read as a stream with its declared schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def kafka_frames(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "latest") -> DataFrame:
    """Raw frames straight from a broker: ``topic, partition, offset, key, value, broker_ts``.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                      "value", F.col("timestamp").alias("broker_ts"))


def bet_ingest_stream(spark: SparkSession, path: str, delay: str = WATERMARK_DELAY,
                      max_files: int | None = None) -> DataFrame:
    """The bet topic as typed bets with a whole-second event time and its watermark.

    Stateless, so late bets come through like any other; redelivered copies
    do too and are left to a keyed sink such as :func:`start_ingest`.
    """
    bets = topic_stream(spark, path, tables.BET_SCHEMA, max_files)
    return tables.typed_bets(bets).withWatermark("event_time", delay)


def seat_ingest_stream(spark: SparkSession, path: str, delay: str = WATERMARK_DELAY,
                       max_files: int | None = None) -> DataFrame:
    """The seat topic as typed seats, late ones and copies included, with its watermark."""
    seats = topic_stream(spark, path, tables.SEAT_SCHEMA, max_files)
    return tables.typed_seats(seats).withWatermark("event_time", delay)


def start_ingest(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
                 ) -> StreamingQuery:
    """Store an ingest stream's events at ``path``, each ``event_id`` once, however late."""
    def write(batch: DataFrame) -> None:
        append_new(batch.sparkSession, batch, path, ["event_id"], "event_time")

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_each_batch(write))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def window_stats_stream(bets: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Sliding-window bet statistics of a bet stream, each delivered bet counted once.

    Copies are dropped per (player, table, window, event) rather than per
    event: the de-duplication state then expires with the window, and a late
    bet is judged late per window, so it still joins the windows that are
    open and misses only those already closed.
    """
    typed = tables.typed_bets(bets).withWatermark("event_time", delay)
    windowed = detectors.windowed_bets(typed).dropDuplicates(
        ["player_id", "table_id", "window", "event_id"])
    return detectors.aggregate_window_stats(windowed)


def _each_batch(write: Callable[[DataFrame], None]) -> Callable[[DataFrame, int], None]:
    """A batch function that computes each non-empty micro-batch once and passes it to ``write``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                write(batch)
        finally:
            batch.unpersist()
    return run


def _anomaly_writer(table_path: str) -> Callable[[DataFrame, int], None]:
    return _each_batch(lambda batch: upsert_anomalies(batch.sparkSession, batch, table_path))


def start_window_detectors(bets: DataFrame, table_path: str, checkpoint: str,
                           trigger: dict | None = None,
                           delay: str = WATERMARK_DELAY) -> StreamingQuery:
    """Counting and spread detectors over one shared windowed aggregate.

    Append mode emits each window once, when the watermark passes its end;
    rows later than that miss the window, as a stream run should.
    """
    candidates = detectors.window_candidates(window_stats_stream(bets, delay))
    writer = (candidates.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_anomaly_writer(table_path)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_wonging_detector(seats: DataFrame, table_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """The stateless seat detector; late seats still count, and the upsert merges copies."""
    candidates = detectors.anomaly_candidates(
        None, None, detectors.detect_wonging(tables.typed_seats(seats)))
    writer = (candidates.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_anomaly_writer(table_path)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_detectors(spark: SparkSession, bets_path: str, seats_path: str, table_path: str,
                  checkpoint_dir: str, max_files: int | None = None) -> None:
    """Process every landed bet and seat file once and stop (a catch-up run).

    The two queries write disjoint partitions of the anomaly table (one per
    detector type), so they may run at the same time.
    """
    bets = topic_stream(spark, bets_path, tables.BET_SCHEMA, max_files)
    seats = topic_stream(spark, seats_path, tables.SEAT_SCHEMA, max_files)
    window_q = start_window_detectors(bets, table_path, f"{checkpoint_dir}/windows")
    seat_q = start_wonging_detector(seats, table_path, f"{checkpoint_dir}/seats")
    window_q.awaitTermination()
    seat_q.awaitTermination()


def feed_stream(spark: SparkSession, bets: DataFrame, seats: DataFrame, outcomes: DataFrame,
                messages: DataFrame, registry: DataFrame) -> DataFrame:
    """All four topics as one stream of event-log rows."""
    decoded = decode_frames(messages, registry).filter(
        ~F.col("event_type").isin(*feed.SKIPPED_TYPES))
    parts = [feed.to_wide(bets, "bet"), feed.to_wide(seats, "seat"),
             feed.to_wide(outcomes, "outcome"), feed.to_wide(decoded)]
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part)
    return feed.feed_rows(events)


def start_feed(rows: DataFrame, log_path: str, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Write event-log rows, each event once; flushed every 2 seconds by default."""
    write = _each_batch(lambda batch: insert_new_events(batch.sparkSession, batch, log_path))
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def run_feed(spark: SparkSession, landed: dict[str, str], registry: DataFrame, log_path: str,
             checkpoint: str, max_files: int | None = None) -> None:
    """Catch-up run of the feed over landed topic folders, then stop.

    ``landed`` maps ``bet_events``, ``seat_events``, ``outcome_events`` and
    ``blackjack`` to their folders.
    """
    rows = feed_stream(
        spark,
        topic_stream(spark, landed["bet_events"], tables.BET_SCHEMA, max_files),
        topic_stream(spark, landed["seat_events"], tables.SEAT_SCHEMA, max_files),
        topic_stream(spark, landed["outcome_events"], tables.OUTCOME_SCHEMA, max_files),
        topic_stream(spark, landed["blackjack"], tables.MESSAGE_SCHEMA, max_files),
        registry)
    start_feed(rows, log_path, checkpoint, {"availableNow": True}).awaitTermination()


def start_quarantine(messages: DataFrame, registry: DataFrame, quarantine_path: str,
                     checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write every undecodable frame of the shared topic to the quarantine table.

    Decoding skips these frames without stopping; this query keeps them, with
    the reason, so they can be inspected and replayed.
    """
    rejects = reject_frames(messages, registry, with_arrival=True)

    write = _each_batch(lambda batch: quarantine_rejects(batch.sparkSession, batch, quarantine_path))
    writer = rejects.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()
