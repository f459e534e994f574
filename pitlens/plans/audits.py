"""Audit plans: recorded play checked against the rules of the game."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pitlens.operators import audits, cards, play, sessions
from pitlens.plans.common import frame_events
from pitlens.plans.detection import bet_spread_alerts, card_counting_alerts, wonging_alerts
from pitlens.session import checkpoint_root
from pitlens.sources import tables

CARD_COLUMNS = ["event_id", "timestamp", "table_id", "round_id", "recipient_type",
                "recipient_id", "hand_index", "card_rank", "hand_value_after", "true_count",
                "cards_remaining"]


def dealt_cards(spark: SparkSession, base: str) -> DataFrame:
    return frame_events(spark, base, ("card_dealt",)).select(*CARD_COLUMNS)


def logged_actions(spark: SparkSession, base: str) -> DataFrame:
    return frame_events(spark, base, ("action",)).select(
        "event_id", "timestamp", "table_id", "round_id", "player_id", "action",
        "player_hand_value", "dealer_upcard_value", "true_count")


def _game_tables(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "game_tables")


def _players(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "players")


def shoe_segments(spark: SparkSession, base: str) -> DataFrame:
    """Each dealt card's shoe, penetration and whether a shuffle was due."""
    seg = cards.shoe_segments(dealt_cards(spark, base), _game_tables(spark, base))
    return seg.select("event_id", "table_id", "shoe_number", "cards_remaining", "penetration",
                      "shuffle_due")


def running_true_count(spark: SparkSession, base: str) -> DataFrame:
    """Recomputed running and true count per card against the logged count."""
    seg = cards.shoe_segments(dealt_cards(spark, base), _game_tables(spark, base))
    return cards.running_true_count(seg)


def count_drift_by_shoe(spark: SparkSession, base: str) -> DataFrame:
    """Per shoe, how far the logged count drifts from the recomputed one."""
    return cards.count_drift_by_shoe(running_true_count(spark, base))


def hand_totals(spark: SparkSession, base: str) -> DataFrame:
    """Value, soft, blackjack, bust and pair for every dealt hand."""
    return cards.hand_totals(dealt_cards(spark, base))


def dealer_rule_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rounds where the dealer broke the stand-on-17 rule."""
    return cards.dealer_rule_audit(
        dealt_cards(spark, base),
        tables.outcomes(spark, base, ["table_id", "round_id", "result"]))


def card_gap_audit(spark: SparkSession, base: str) -> DataFrame:
    """Hands where a dealt card was lost in transit."""
    return cards.card_gap_audit(dealt_cards(spark, base))


def dealer_upcard_bust_rate(spark: SparkSession, base: str) -> DataFrame:
    """Dealer bust rate per up-card value."""
    return cards.dealer_upcard_bust_rate(dealt_cards(spark, base))


def settlement_audit(spark: SparkSession, base: str) -> DataFrame:
    """Expected result and payout per seat against the logged outcome."""
    return play.settlement_audit(
        dealt_cards(spark, base), logged_actions(spark, base),
        tables.bets(spark, base, ["timestamp", "table_id", "round_id", "player_id",
                                  "bet_amount"]),
        tables.outcomes(spark, base, ["timestamp", "table_id", "round_id", "player_id",
                                      "result", "payout"]))


def strategy_audit(spark: SparkSession, base: str) -> DataFrame:
    """Each decision against the basic-strategy chart, with player adherence."""
    return play.strategy_audit(dealt_cards(spark, base), logged_actions(spark, base))


def strategy_adherence_by_role(spark: SparkSession, base: str) -> DataFrame:
    """Per player role, the share of logged decisions that follow the basic-strategy chart."""
    bets = tables.bets(spark, base, ["table_id", "round_id", "player_id", "bet_amount", "bankroll_after"])
    decisions = play.strategy_audit(dealt_cards(spark, base), logged_actions(spark, base), bets)
    return play.adherence_by_role(decisions, tables.read_table(spark, base, "players"))


def house_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The house's result per table from logged outcomes."""
    return audits.house_ledger(tables.outcomes(spark, base, ["table_id", "result", "payout"]))


def player_session_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per player and table: results, win rate, wagered, profit, last bankroll."""
    return audits.player_session_stats(
        tables.bets(spark, base, ["player_id", "table_id", "bet_amount"]),
        tables.outcomes(spark, base, ["timestamp", "player_id", "table_id", "result",
                                      "payout", "bankroll_after"]))


def session_limit_breaches(spark: SparkSession, base: str) -> DataFrame:
    """First outcome per player and table past a session limit."""
    return audits.session_limit_breaches(
        tables.outcomes(spark, base, ["timestamp", "player_id", "table_id",
                                      "bankroll_after"]),
        _players(spark, base))


def seat_rule_audit(spark: SparkSession, base: str) -> DataFrame:
    """Seated spells against the players' stored entry and exit counts."""
    cols = ["event_id", "timestamp", "player_id", "table_id", "true_count"]
    return audits.seat_rule_audit(
        tables.seats(spark, base, cols[1:]),
        frame_events(spark, base, ("unseat",)).select(*cols),
        _players(spark, base))


def round_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per round: bets, outcomes, round end and bettors without an outcome."""
    return audits.round_completeness(
        tables.bets(spark, base, ["table_id", "round_id", "player_id"]),
        tables.outcomes(spark, base, ["table_id", "round_id", "player_id"]),
        frame_events(spark, base, ("round_end",)).select("table_id", "round_id"))


def bankroll_chain_audit(spark: SparkSession, base: str) -> DataFrame:
    """Each outcome's bankroll against the bet's bankroll, stake and payout."""
    return audits.bankroll_chain_audit(
        tables.bets(spark, base, ["timestamp", "table_id", "round_id", "player_id",
                                  "bet_amount", "bankroll_after"]),
        tables.outcomes(spark, base, ["table_id", "round_id", "player_id", "payout",
                                      "bankroll_after"]))


def shuffle_timing_audit(spark: SparkSession, base: str) -> DataFrame:
    """Whether each shoe was reshuffled at the table's penetration."""
    return audits.shuffle_timing_audit(
        tables.bets(spark, base, ["timestamp", "table_id", "round_id", "cards_remaining",
                                  "is_shuffle"]),
        _game_tables(spark, base))


def bet_ramp_audit(spark: SparkSession, base: str) -> DataFrame:
    """Expected bet from each player's ramp and the residual of the logged bet."""
    return audits.bet_ramp_audit(
        tables.bets(spark, base, ["player_id", "table_id", "bet_amount", "bankroll_after",
                                  "true_count"]),
        _players(spark, base), _game_tables(spark, base))


def edge_by_true_count(spark: SparkSession, base: str) -> DataFrame:
    """Player result per unit bet by the true count at the bet."""
    return audits.edge_by_true_count(
        tables.bets(spark, base, ["table_id", "round_id", "player_id", "bet_amount",
                                  "true_count"]),
        tables.outcomes(spark, base, ["table_id", "round_id", "player_id", "payout"]))


def action_mix_by_role(spark: SparkSession, base: str) -> DataFrame:
    """Share of each playing decision per role."""
    return audits.action_mix_by_role(logged_actions(spark, base), _players(spark, base))


def game_sessions(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The games table: one row per game, written to ``path`` and read back.

    Without a path it is written to a new folder below ``spark.checkpoint.dir``.
    """
    starts = frame_events(spark, base, ("round_start",)).filter("round_number = 1")
    alerts = [alert(spark, base).select("table_id", "anomaly_detected_at")
              for alert in (card_counting_alerts, bet_spread_alerts, wonging_alerts)]
    games = sessions.game_sessions(
        starts, tables.bets(spark, base, ["event_id", "timestamp", "table_id", "round_id", "player_id",
                                          "bet_amount", "is_shuffle"]),
        tables.outcomes(spark, base, ["event_id", "timestamp", "table_id", "round_id", "payout"]),
        alerts[0].union(alerts[1]).union(alerts[2]), _game_tables(spark, base))
    path = path or f"{checkpoint_root(spark)}/games-{uuid.uuid4().hex}"
    games.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
