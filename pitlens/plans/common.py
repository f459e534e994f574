"""Shared inputs of the query plans: typed events, the event log, stored alerts.

Each plan takes ``(spark, base)`` where ``base`` is the folder holding the
tables, and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlens.functions.columns import to_timestamp_utc
from pitlens.operators import detectors, feed
from pitlens.sources import tables
from pitlens.sources.frames import decode_frames

# Reference time of the reports and team job when none is given: the end of
# the logged casino day.
DEFAULT_AS_OF = dt.datetime(2025, 3, 15, 0, 0, 0)


def as_of_column(as_of=None) -> F.Column:
    return to_timestamp_utc(as_of or DEFAULT_AS_OF)


def minus(ts: F.Column, interval: str) -> F.Column:
    return ts - F.expr(f"INTERVAL {interval}")


def typed_bets(spark: SparkSession, base: str, columns: list[str] | None = None
               ) -> DataFrame:
    """Distinct bets with a whole-second event time; all fields unless narrowed."""
    return tables.typed_bets(tables.bets(spark, base, columns))


def typed_seats(spark: SparkSession, base: str, columns: list[str] | None = None
                ) -> DataFrame:
    return tables.typed_seats(tables.seats(spark, base, columns))


def detector_bets(spark: SparkSession, base: str) -> DataFrame:
    """Distinct bets narrowed to what the window detectors read."""
    return typed_bets(spark, base, tables.DETECTOR_BET_COLUMNS)


def detector_seats(spark: SparkSession, base: str) -> DataFrame:
    return typed_seats(spark, base, tables.DETECTOR_SEAT_COLUMNS)


def frames(spark: SparkSession, base: str) -> DataFrame:
    """Decoded frames of the shared topic (redelivered copies included)."""
    return decode_frames(tables.read_table(spark, base, "blackjack_messages"),
                         tables.read_table(spark, base, "schema_registry"))


def frame_events(spark: SparkSession, base: str, event_types: tuple[str, ...]) -> DataFrame:
    """Distinct decoded events of the given types."""
    return tables.distinct_events(frames(spark, base).filter(
        F.col("event_type").isin(*event_types)))


def all_events(spark: SparkSession, base: str, skip_types: tuple[str, ...] = (),
               slice_minutes: int | None = None) -> DataFrame:
    """Every event of every topic as a wide row, one per ``event_id``.

    Skipped frame types are filtered before the union and de-duplication. For ``slice_minutes``
    see :func:`pitlens.operators.feed.union_events`.
    """
    decoded = frames(spark, base)
    if skip_types:
        decoded = decoded.filter(~F.col("event_type").isin(*skip_types))
    parts = [
        feed.to_wide(tables.read_table(spark, base, "bet_events"), "bet"),
        feed.to_wide(tables.read_table(spark, base, "seat_events"), "seat"),
        feed.to_wide(tables.read_table(spark, base, "outcome_events"), "outcome"),
        feed.to_wide(decoded),
    ]
    return feed.union_events(parts, slice_minutes)


def event_log(spark: SparkSession, base: str) -> DataFrame:
    """The stored event log: every non-card, non-action event, once."""
    return feed.feed_rows(all_events(spark, base, feed.SKIPPED_TYPES))


def stored_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """The anomaly table as the three detectors would leave it after a full replay."""
    return detectors.all_detectors(detector_bets(spark, base), detector_seats(spark, base))


def report_alerts(spark: SparkSession, base: str, as_of=None,
                  span: str = "24 HOURS") -> DataFrame:
    """Stored alerts in the report range ``[as_of - span, as_of]``."""
    end = as_of_column(as_of)
    return stored_anomalies(spark, base).filter(
        F.col("anomaly_detected_at").between(minus(end, span), end))
