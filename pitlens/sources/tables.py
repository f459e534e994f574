"""Readers for the stored tables and the decoded topics.

Each table is one Parquet dataset ``<base>/<name>.parquet``. Readers select
only the columns a job needs before any shuffle, so the scan's ReadSchema
stays narrow, and de-duplicate delivered events on ``event_id``: copies of an
event share its payload, so any copy may be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlens.functions.columns import event_time_micros, event_time_seconds

# Declared schemas of the three typed topics, as the producer writes them.
BET_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType(), False),
    T.StructField("timestamp", T.LongType(), False),
    T.StructField("table_id", T.StringType(), False),
    T.StructField("round_id", T.StringType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("player_id", T.StringType(), False),
    T.StructField("team_id", T.StringType(), True),
    T.StructField("bet_amount", T.DoubleType(), False),
    T.StructField("bankroll_after", T.DoubleType(), False),
    T.StructField("true_count", T.DoubleType(), False),
    T.StructField("cards_remaining", T.LongType(), False),
    T.StructField("is_shuffle", T.BooleanType(), False),
    T.StructField("ingest_ts", T.TimestampType(), False),
])

SEAT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType(), False),
    T.StructField("timestamp", T.LongType(), False),
    T.StructField("table_id", T.StringType(), False),
    T.StructField("round_id", T.StringType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("player_id", T.StringType(), False),
    T.StructField("team_id", T.StringType(), True),
    T.StructField("true_count", T.DoubleType(), False),
    T.StructField("cards_remaining", T.LongType(), False),
    T.StructField("ingest_ts", T.TimestampType(), False),
])

OUTCOME_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType(), False),
    T.StructField("timestamp", T.LongType(), False),
    T.StructField("table_id", T.StringType(), False),
    T.StructField("round_id", T.StringType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("player_id", T.StringType(), False),
    T.StructField("result", T.StringType(), False),
    T.StructField("payout", T.DoubleType(), False),
    T.StructField("player_hand_value", T.LongType(), True),
    T.StructField("dealer_upcard_value", T.LongType(), True),
    T.StructField("bankroll_after", T.DoubleType(), False),
    T.StructField("ingest_ts", T.TimestampType(), False),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("broker_ts", T.TimestampType(), False),
])

BET_COLUMNS = [f.name for f in BET_SCHEMA.fields if f.name not in ("ingest_ts", "event_type")]
SEAT_COLUMNS = [f.name for f in SEAT_SCHEMA.fields if f.name not in ("ingest_ts", "event_type")]
OUTCOME_COLUMNS = [f.name for f in OUTCOME_SCHEMA.fields if f.name not in ("ingest_ts", "event_type")]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


# Columns that describe a delivery rather than the event; they differ between
# copies of one event.
DELIVERY_COLUMNS = ("ingest_ts", "broker_ts", "topic", "partition", "offset", "key")


def distinct_events(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``event_id``, keeping only ``columns`` (default: the payload).

    Copies of an event share its payload and differ only in delivery
    columns, so a ``distinct`` over payload columns removes them. It plans as
    a hash aggregate with a map-side partial step (no sort), and its shuffle
    hashes the random event id along with the rest, so it spreads evenly even
    when one table or player holds a large share of the rows.
    """
    if columns is None:
        columns = [c for c in df.columns if c not in DELIVERY_COLUMNS]
    elif "event_id" not in columns:
        columns = ["event_id", *columns]
    return df.select(*columns).distinct()


def bets(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct bets with the topic's declared fields."""
    return distinct_events(read_table(spark, base, "bet_events"), columns or BET_COLUMNS)


def seats(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return distinct_events(read_table(spark, base, "seat_events"), columns or SEAT_COLUMNS)


def outcomes(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return distinct_events(read_table(spark, base, "outcome_events"), columns or OUTCOME_COLUMNS)


def with_event_time(df: DataFrame, micros: bool = False) -> DataFrame:
    """Add ``event_time``: whole seconds for detectors, microseconds for the log."""
    make = event_time_micros if micros else event_time_seconds
    return df.withColumn("event_time", make(F.col("timestamp")))


TYPED_BET_COLUMNS = ["event_id", "event_time", "table_id", "round_id", "player_id", "team_id",
                     "bet_amount", "bankroll_after", "true_count", "cards_remaining",
                     "is_shuffle"]
TYPED_SEAT_COLUMNS = ["event_id", "event_time", "table_id", "round_id", "player_id", "team_id",
                      "true_count", "cards_remaining"]

# What the detectors read; narrower than the topic, so the scan reads less.
DETECTOR_BET_COLUMNS = ["timestamp", "table_id", "player_id", "bet_amount", "true_count",
                        "is_shuffle"]
DETECTOR_SEAT_COLUMNS = ["timestamp", "table_id", "player_id", "true_count"]


def typed_bets(df: DataFrame) -> DataFrame:
    """Bets with a whole-second ``event_time``, in the declared field order.

    Fields ``df`` does not carry are left out, so callers can narrow the
    scan before de-duplication.
    """
    timed = with_event_time(df)
    return timed.select(*[c for c in TYPED_BET_COLUMNS if c in timed.columns])


def typed_seats(df: DataFrame) -> DataFrame:
    timed = with_event_time(df)
    return timed.select(*[c for c in TYPED_SEAT_COLUMNS if c in timed.columns])
