"""Whole rounds as single records, for surveillance to look up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CARD = ["hand_index", "card_rank", "card_suit"]
_ORDER = ["timestamp", "event_id"]


def _in_order(kind: str, *fields: str) -> Column:
    """The fields of the events of one kind, by time; an empty list where there are none."""
    rows = F.sort_array(F.collect_list(F.when(
        F.col("event_type") == kind, F.struct(*_ORDER, *fields))))
    return F.transform(rows, lambda row: row[fields[0]] if len(fields) == 1 else F.struct(
        *[row[field].alias(field) for field in fields]))


def round_records(bets: DataFrame, outcomes: DataFrame, play: DataFrame) -> DataFrame:
    """One row per table and round with the dealer's cards and what each player did.

    ``play`` holds the dealt cards and the decisions. Events without an id, a time, a place or a
    player are left out; only the dealer's cards need no player. Each round is gathered once: its
    events meet in one task, in which players and then the round are put together.
    """
    dealer = F.coalesce(F.col("recipient_type") == "DEALER", F.lit(False)) & (F.col("event_type") == "card_dealt")
    cards = play.withColumn("player_id", F.when(dealer, F.lit(None)).when(
        F.col("event_type") == "card_dealt", F.col("recipient_id")).otherwise(F.col("player_id"))).withColumn(
        "dealer", dealer)
    events = (bets.withColumn("event_type", F.lit("bet"))
              .unionByName(outcomes.withColumn("event_type", F.lit("outcome")), allowMissingColumns=True)
              .unionByName(cards, allowMissingColumns=True)
              .withColumn("dealer", F.coalesce("dealer", F.lit(False)))
              .filter(F.col("player_id").isNotNull() | F.col("dealer"))
              .dropna(subset=["event_id", "timestamp", "table_id", "round_id"]))
    seats = events.repartition("table_id", "round_id").groupBy("table_id", "round_id", "dealer", "player_id").agg(
        F.min("timestamp").alias("first_us"), F.max("timestamp").alias("last_us"),
        F.sum("bet_amount").alias("bet_amount"), F.sum("payout").alias("payout"),
        _in_order("card_dealt", *_CARD).alias("cards"), _in_order("action", "action").alias("actions"),
        _in_order("outcome", "result").alias("results"))
    seat = F.struct("player_id", "bet_amount", "payout", "cards", "actions", "results")
    return seats.groupBy("table_id", "round_id").agg(
        F.timestamp_micros(F.min("first_us")).alias("started_at"), F.timestamp_micros(F.max("last_us")).alias("ended_at"),
        F.flatten(F.collect_list(F.when(F.col("dealer"), F.col("cards")))).alias("dealer_cards"),
        F.sort_array(F.collect_list(F.when(~F.col("dealer"), seat))).alias("seats"))
