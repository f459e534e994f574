"""Decoding framed messages of the shared topic.

A frame is one magic byte 0, a four-byte big-endian schema id and a UTF-8 JSON
object. Decoding is a scan plus a join to the schema registry: the registry
holds one row per schema version, so it is broadcast behind a row-count check.
Nothing here is a UDF; bytes are cut with ``substring`` and the id is read
with ``conv(hex(..))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlens.operators.joins import bounded_broadcast

# Every field a default-topic event may carry, with the wire types.
FRAME_FIELDS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("table_id", T.StringType()),
    T.StructField("round_id", T.StringType()),
    T.StructField("player_id", T.StringType()),
    T.StructField("team_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("player_hand_value", T.LongType()),
    T.StructField("dealer_upcard_value", T.LongType()),
    T.StructField("true_count", T.DoubleType()),
    T.StructField("cards_remaining", T.LongType()),
    T.StructField("recipient_type", T.StringType()),
    T.StructField("recipient_id", T.StringType()),
    T.StructField("hand_index", T.LongType()),
    T.StructField("card_rank", T.StringType()),
    T.StructField("card_suit", T.StringType()),
    T.StructField("hand_value_after", T.LongType()),
    T.StructField("is_hidden", T.BooleanType()),
    T.StructField("round_number", T.LongType()),
    T.StructField("active_player_ids", T.ArrayType(T.StringType())),
])

_LISTED = T.StructType([T.StructField("all", T.ArrayType(FRAME_FIELDS)), T.StructField("broken", T.StringType())])

DECODED_COLUMNS = ["topic", "partition", "offset", "schema_id", "event_type"] + [
    f.name for f in FRAME_FIELDS.fields]

REJECT_COLUMNS = ["topic", "partition", "offset", "key", "value_length", "schema_id", "reason"]


def _framed(messages: DataFrame) -> DataFrame:
    value = F.col("value")
    size = F.coalesce(F.length(value), F.lit(0))
    magic_ok = (size >= 5) & (F.substring(value, 1, 1) == F.lit(bytearray([0])))
    schema_id = F.when(magic_ok, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint"))
    payload = F.when(size >= 6, F.substring(value, 6, 2_147_483_647).cast("string"))
    return messages.select(
        "topic", "partition", "offset", "key", "broker_ts",
        size.cast("int").alias("value_length"),
        magic_ok.alias("magic_ok"),
        schema_id.alias("schema_id"),
        payload.alias("payload"),
    )


def _classified(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Frames with their registered type, their parsed fields in ``body`` and why bad ones are bad in ``reason``."""
    framed = _framed(messages)
    reg = bounded_broadcast(registry.select(
        F.col("schema_id").alias("registry_id"), F.col("event_type").alias("registry_type")))
    joined = framed.join(reg, framed.schema_id == reg.registry_id, "left")
    # Parsers stop behind the first value; in a list, what follows it shows.
    listed = F.concat(F.lit('{"all":['), "payload", F.lit("]}"))
    # Exploded, each payload is parsed once; a filter on a plain column would parse it again.
    df = joined.select("*", F.explode_outer(F.array(F.from_json(
        listed, _LISTED, {"columnNameOfCorruptRecord": "broken"}))).alias("parsed"))
    # The parser keeps what it can of a broken message and takes bare NaN; a bracket may end the list early.
    doubtful = F.col("parsed.broken").isNotNull() | F.rlike("payload", F.lit(r"\]|NaN|INF|Infinity"))
    whole = F.when(doubtful, F.size(F.json_object_keys(listed)) == 1).otherwise(True)
    df = df.withColumn("body", F.get("parsed.all", F.lit(0)))
    is_object = F.col("body").isNotNull() & (F.size("parsed.all") == 1) & whole
    reason = (
        F.when(F.col("value_length") == 0, F.lit("empty"))
        .when(~F.col("magic_ok"), F.lit("bad_magic"))
        .when(F.col("registry_id").isNull(), F.lit("unknown_schema"))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit("bad_payload"))
    )
    return df.withColumn("reason", reason)


def sorted_frames(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Every frame in one pass: decoded fields where it is good, ``reason`` where it is not."""
    body = F.when(F.col("reason").isNull(), F.col("body"))
    return _classified(messages, registry).withColumn("body", body).select(
        "topic", "partition", "offset", F.col("key").alias("frame_key"), "broker_ts", "value_length", "schema_id",
        F.col("registry_type").alias("event_type"), "reason",
        *[F.col(f"body.{f.name}").alias(f.name) for f in FRAME_FIELDS.fields])


def decode_frames(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Good frames as wide typed events; redelivered copies stay separate rows."""
    good = _classified(messages, registry).filter(F.col("reason").isNull())
    return good.select(
        "topic", "partition", "offset", "schema_id",
        F.col("registry_type").alias("event_type"),
        *[F.col(f"body.{f.name}").alias(f.name) for f in FRAME_FIELDS.fields],
        "broker_ts",
    )


def reject_frames(messages: DataFrame, registry: DataFrame,
                  with_arrival: bool = False) -> DataFrame:
    """Every frame that cannot be decoded, with the first reason that applies."""
    bad = _classified(messages, registry).filter(F.col("reason").isNotNull())
    extra = ["broker_ts"] if with_arrival else []
    return bad.select(
        "topic", "partition", "offset", "key", "value_length",
        F.when(F.col("reason").isin("empty", "bad_magic"), F.lit(None).cast("bigint"))
        .otherwise(F.col("schema_id")).alias("schema_id"),
        "reason", *extra,
    )
