"""Boundary cases worked out by hand from the rules of each operator.

All inputs here are small rows made up for the tests.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pitlens.operators import audits, cards, detectors, play, reports
from pitlens.sources import tables
from pitlens.sources.dimensions import dimension_load

T0 = 1_741_910_400_000_000  # 2025-03-14 00:00:00 UTC in epoch microseconds
MIN = 60_000_000

BET_COLS = ("event_id string, timestamp bigint, table_id string, round_id string, "
            "player_id string, team_id string, bet_amount double, bankroll_after double, "
            "true_count double, cards_remaining bigint, is_shuffle boolean")


def bets_df(spark, rows):
    """rows: (bet_amount, true_count[, is_shuffle[, player[, offset_us]]])."""
    out = []
    for i, r in enumerate(rows):
        amount, count = r[0], r[1]
        shuffle = r[2] if len(r) > 2 else False
        player = r[3] if len(r) > 3 else "P1"
        offset = r[4] if len(r) > 4 else i * 1_000_000
        out.append((f"b{i}", T0 + MIN + offset, "T1", f"r{i}", player, None, float(amount),
                    1000.0, float(count), 300, shuffle))
    return tables.typed_bets(spark.createDataFrame(out, BET_COLS))


def test_counting_perfect_correlation_alerts_in_six_windows(spark):
    counts = [-2, -1, 0, 1, 2] * 4
    rows = detectors.detect_card_counting(
        bets_df(spark, [(100 + 25 * c, c) for c in counts])).collect()
    assert len(rows) == 6
    assert all(abs(r.count_corr - 1.0) < 1e-12 and r.anomaly_confidence == 1.0 for r in rows)


def test_counting_needs_twenty_non_shuffle_bets_and_variance(spark):
    counts = [-2, -1, 0, 1, 2] * 4
    one_shuffle = [(100 + 25 * c, c, i == 3) for i, c in enumerate(counts)]
    assert detectors.detect_card_counting(bets_df(spark, one_shuffle)).count() == 0
    flat = [(100, c) for c in counts]
    assert detectors.detect_card_counting(bets_df(spark, flat)).count() == 0


def test_counting_nan_count_gives_no_row(spark):
    counts = [-2, -1, 0, 1, 2] * 4
    rows = [(100 + 25 * c, c) for c in counts] + [(100, float("nan"))]
    assert detectors.detect_card_counting(bets_df(spark, rows)).count() == 0


def test_spread_boundaries(spark):
    hit = detectors.detect_bet_spread(
        bets_df(spark, [(25, 0)] * 4 + [(200, 0)])).collect()
    assert len(hit) == 6
    assert hit[0].bet_spread == 8.0 and hit[0].anomaly_confidence == pytest.approx(0.4)
    assert hit[0].z_score == 8.0
    for rows in ([(25, 0)] * 4 + [(199, 0)], [(25, 0)] * 3 + [(200, 0)],
                 [(0, 0)] + [(25, 0)] * 3 + [(200, 0)]):
        assert detectors.detect_bet_spread(bets_df(spark, rows)).count() == 0


def seats_df(spark, counts):
    rows = [(f"s{i}", T0 + i * MIN + 123_456, "T1", "", "P1", None, float(c), 300)
            for i, c in enumerate(counts)]
    return tables.typed_seats(spark.createDataFrame(
        rows, "event_id string, timestamp bigint, table_id string, round_id string, "
              "player_id string, team_id string, true_count double, cards_remaining bigint"))


def test_wonging_threshold_and_storage(spark):
    seats = seats_df(spark, [0.99, 1.0, 1.5, 12.0, float("nan")])
    rows = sorted(detectors.detect_wonging(seats).collect(), key=lambda r: r.wonging_score)
    assert [r.anomaly_confidence for r in rows] == [0.5, 0.75, 1.0]
    assert rows[0].anomaly_detected_at == datetime(2025, 3, 14, 0, 1, 0)
    stored = detectors.anomaly_rows(None, None, detectors.detect_wonging(seats)).collect()
    assert sorted(r.wonging_score for r in stored) == [Decimal("1.00"), Decimal("1.50"),
                                                       Decimal("12.00")]


def test_high_confidence_counts_stored_value(spark):
    alerts = spark.createDataFrame(
        [("P1", "HIGH_BET_SPREAD", datetime(2025, 3, 14, 1), 0.804, 1.0),
         ("P2", "HIGH_BET_SPREAD", datetime(2025, 3, 14, 1), 0.806, 1.0)],
        "player_id string, anomaly_type string, anomaly_detected_at timestamp, "
        "anomaly_confidence double, bet_spread double").withColumn("table_id", F.lit("T1")) \
        .withColumn("z_score", F.col("bet_spread"))
    stored = detectors.anomaly_rows(None, alerts, None)
    assert reports.high_confidence_alerts(stored).first().alerts == 1


def test_anomaly_key_keeps_highest_confidence_then_metric(spark):
    at = datetime(2025, 3, 14, 1)
    alerts = spark.createDataFrame(
        [("P1", "T1", at, 0.5, 10.0), ("P1", "T2", at, 0.5, 12.0), ("P1", "T3", at, 0.45, 9.0)],
        "player_id string, table_id string, anomaly_detected_at timestamp, "
        "anomaly_confidence double, bet_spread double").withColumn(
        "anomaly_type", F.lit("HIGH_BET_SPREAD")).withColumn("z_score", F.col("bet_spread"))
    rows = detectors.anomaly_rows(None, alerts, None).collect()
    assert len(rows) == 1 and rows[0].bet_spread == Decimal("12.00")


def pairs_df(spark, rows):
    return spark.createDataFrame(rows, "player_1 string, player_2 string, shared_rounds bigint")


def test_threat_score_uses_newest_bankroll(spark):
    at = datetime(2025, 3, 14, 1)
    alerts = spark.createDataFrame(
        [("P1", "CARD_COUNTING", at, Decimal("0.80"))] * 5,
        "player_id string, anomaly_type string, anomaly_detected_at timestamp, "
        "anomaly_confidence decimal(3,2)")
    players = spark.createDataFrame([("P1", "Made Up", Decimal("10000.00"))],
                                    "player_id string, player_name string, "
                                    "initial_bankroll decimal(12,2)")
    won = spark.createDataFrame([("P1", "T1", Decimal("12500.00"))],
                                "player_id string, current_table string, "
                                "bankroll_after decimal(12,2)")
    row = reports.threat_queue(alerts, players, won).first()
    assert row.net_profit == Decimal("2500.00") and row.threat_score == 4.0
    unknown = won.withColumn("bankroll_after", F.lit(None).cast("decimal(12,2)"))
    row = reports.threat_queue(alerts, players, unknown).first()
    assert row.net_profit is None and row.threat_score == 0.0


CARD_COLS = ("event_id string, timestamp bigint, table_id string, round_id string, "
             "recipient_type string, recipient_id string, hand_index bigint, card_rank string, "
             "true_count double, cards_remaining bigint")


def cards_df(spark, hands):
    """hands: list of (round_id, recipient, ranks, cards_remaining_start)."""
    rows, n = [], 0
    for rnd, who, ranks, left in hands:
        kind = "DEALER" if who == "HOUSE" else "PLAYER"
        for i, rank in enumerate(ranks):
            rows.append((f"c{n:04d}", T0 + n * 1000, "T1", rnd, kind, who, 0, rank, 0.0,
                         left - i))
            n += 1
    return spark.createDataFrame(rows, CARD_COLS)


def test_running_and_true_count(spark):
    dealt = cards_df(spark, [("r1", "P1", ["TWO", "FIVE", "KING", "ACE", "SIX"], 311)])
    tables_df = spark.createDataFrame([("T1", 6, Decimal("0.75"))],
                                      "table_id string, num_decks int, penetration decimal(3,2)")
    rows = cards.running_true_count(cards.shoe_segments(dealt, tables_df)).orderBy(
        "event_id").collect()
    last = rows[-1]
    assert last.running_count == 1 and last.decks_left == 6.0
    assert last.true_count == pytest.approx(1 / 6)
    assert {r.shoe_number for r in rows} == {1}


@pytest.mark.parametrize("left,decks", [(13, 0.0), (39, 1.0), (65, 1.0)])
def test_decks_left_rounds_half_to_even(spark, left, decks):
    dealt = cards_df(spark, [("r1", "P1", ["TWO"], left)])
    tables_df = spark.createDataFrame([("T1", 6, Decimal("0.75"))],
                                      "table_id string, num_decks int, penetration decimal(3,2)")
    row = cards.running_true_count(cards.shoe_segments(dealt, tables_df)).first()
    assert row.decks_left == decks
    if decks == 0:
        assert row.true_count == 0.0


def test_shoe_restarts_when_cards_remaining_rises(spark):
    dealt = cards_df(spark, [("r1", "P1", ["TWO", "FIVE"], 20), ("r2", "P1", ["TWO"], 312)])
    tables_df = spark.createDataFrame([("T2", 6, Decimal("0.75"))],
                                      "table_id string, num_decks int, penetration decimal(3,2)")
    rows = cards.shoe_segments(dealt, tables_df).orderBy("event_id").collect()
    assert [r.shoe_number for r in rows] == [1, 1, 2]
    assert rows[0].penetration is None  # table unknown to the dimension


def test_hand_totals(spark):
    dealt = cards_df(spark, [("r1", "P1", ["ACE", "KING"], 300),
                             ("r2", "P1", ["ACE", "ACE", "NINE"], 300),
                             ("r3", "P1", ["ACE", "SIX", "TEN"], 300),
                             ("r4", "P1", ["KING", "QUEEN"], 300),
                             ("r5", "P1", ["EIGHT", "EIGHT"], 300)])
    got = {r.round_id: r for r in cards.hand_totals(dealt).collect()}
    assert (got["r1"].value, got["r1"].blackjack) == (21, True)
    assert (got["r2"].value, got["r2"].soft, got["r2"].blackjack) == (21, True, False)
    assert (got["r3"].value, got["r3"].soft) == (17, False)
    assert (got["r4"].value, got["r4"].pair) == (20, False)
    assert got["r5"].pair is True


def test_basic_strategy_chart(spark):
    rows = [(16, False, 16, None, True, True, 10), (16, False, 16, 8, True, True, 10),
            (18, True, 7, None, False, False, 3), (18, True, 7, None, True, True, 3),
            (12, False, 12, None, True, True, 4), (11, False, 11, None, False, False, 5)]
    df = spark.createDataFrame(rows, "total int, soft boolean, aceless int, pair int, "
                                     "two boolean, first boolean, up int")
    chart = play.basic_strategy(F.col("total"), F.col("soft"), F.col("aceless"),
                                F.col("pair"), F.col("two"), F.col("first"), F.col("up"))
    got = [r[0] for r in df.select(chart).collect()]
    assert got == ["SURRENDER", "SPLIT", "HIT", "DOUBLE", "STAND", "HIT"]


def test_bet_ramp_expected_bets(spark):
    bets = spark.createDataFrame(
        [(f"e{i}", "P1", "T1", 25.0, 5000.0, tc) for i, tc in enumerate([-3.0, 2.5, 2.6])],
        "event_id string, player_id string, table_id string, bet_amount double, "
        "bankroll_after double, true_count double")
    players = spark.createDataFrame(
        [("P1", '{"1": 1, "2": "4", "3": 8}', Decimal("10000.00"), Decimal("0.0000"))],
        "player_id string, bet_spread string, initial_bankroll decimal(12,2), "
        "kelly_unit decimal(5,4)")
    tables_df = spark.createDataFrame([("T1", Decimal("25.00"), Decimal("5000.00"))],
                                      "table_id string, table_min decimal(10,2), "
                                      "table_max decimal(10,2)")
    got = audits.bet_ramp_audit(bets, players, tables_df).orderBy("event_id").collect()
    assert [r.expected_bet for r in got] == [25.0, 100.0, 200.0]


def test_house_ledger_edge(spark):
    outcomes = spark.createDataFrame(
        [("T1", "loss", -100.0), ("T1", "win", 50.0), ("T1", "blackjack", 75.0),
         ("T1", "push", 0.0)], "table_id string, result string, payout double")
    row = audits.house_ledger(outcomes).first()
    assert (row.house_wins, row.house_losses, row.hands, row.blackjacks) == (100, 125, 4, 1)
    assert round(row.edge_pct, 2) == -11.11


def test_session_loss_limit_boundary(spark):
    players = spark.createDataFrame(
        [("P1", Decimal("1000.00"), Decimal("0.50"), Decimal("1.00"))],
        "player_id string, initial_bankroll decimal(12,2), max_session_loss_pct decimal(3,2), "
        "max_session_win_pct decimal(3,2)")
    outcomes = spark.createDataFrame(
        [("o1", T0, "P1", "T1", 500.0), ("o2", T0 + 1, "P1", "T1", 499.0)],
        "event_id string, timestamp bigint, player_id string, table_id string, "
        "bankroll_after double")
    row = audits.session_limit_breaches(outcomes, players).first()
    assert (row.event_id, row.reason, row.profit) == ("o2", "loss_limit", -501.0)


def test_dimension_load_cleans_names_and_parses_ramps(spark):
    # Made-up player rows with dirty names and ramps.
    players = spark.createDataFrame(
        [("P1", "Ana\tBel\n", '{"1": 1, "2": "4.5"}'), ("P2", None, None),
         ("P3", "  Ċora  ", "{}")], "player_id string, player_name string, bet_spread string")
    got = {r.player_id: r for r in dimension_load(players).collect()}
    assert got["P1"].player_name == "Ana Bel " and got["P1"].bet_ramp == {1: 1.0, 2: 4.5}
    assert got["P2"].bet_ramp is None and got["P2"].player_name is None
    assert got["P3"].player_name == "  Ċora  " and got["P3"].bet_ramp == {}


SUMMARY_CASES = [
    ({"event_type": "bet", "bet_amount": 25.0, "bankroll_after": 975.0},
     "Bet $25  (bankroll: $975)"),
    ({"event_type": "card_dealt", "card_rank": "KING", "card_suit": "SPADES",
      "hand_value_after": 20, "is_hidden": False}, "KING♠  →  hand: 20"),
    ({"event_type": "card_dealt", "card_rank": "ACE", "card_suit": "HEARTS",
      "hand_value_after": 21, "is_hidden": True}, "ACE♥ [hole]  →  hand: 21"),
    ({"event_type": "action", "action": "HIT", "player_hand_value": 12,
      "dealer_upcard_value": 10}, "HIT  (hand: 12  vs dealer: 10)"),
    ({"event_type": "action", "action": None, "player_hand_value": 12,
      "dealer_upcard_value": None}, "?  (hand: 12  vs dealer: ?)"),
    ({"event_type": "outcome", "result": "win", "payout": 25.0, "player_hand_value": 20,
      "dealer_upcard_value": 18}, "WIN  +$25  (hand: 20 vs dealer: 18)"),
    ({"event_type": "outcome", "result": "bust", "payout": -25.0, "player_hand_value": 23},
     "BUST  $-25"),
    ({"event_type": "outcome", "result": "surrender", "payout": -12.5,
      "player_hand_value": 16, "dealer_upcard_value": 10},
     "SURRENDER  $-12  (hand: 16 vs dealer: 10)"),
    ({"event_type": "outcome", "result": "push", "payout": 0.0}, "PUSH  +$0"),
    ({"event_type": "round_start", "round_number": 3,
      "active_player_ids": ["a", "b", "c", "d"]}, "Round 3 started  (4 players)"),
    ({"event_type": "round_end", "round_number": 3}, "Round 3 ended"),
    ({"event_type": "seat", "true_count": 1.25}, "Wonged in  (true count: 1.2)"),
    ({"event_type": "unseat", "true_count": -0.5}, "Wonged out  (true count: -0.5)"),
    ({"event_type": "bet", "bet_amount": 2.5, "bankroll_after": 12.5},
     "Bet $2  (bankroll: $12)"),
    ({"event_type": "mystery"}, ""),
]


def test_strategy_soft_eighteen_three_cards_hits(spark):
    dealt = cards_df(spark, [("r1", "P1", ["ACE", "THREE", "FOUR"], 300)])
    actions = spark.createDataFrame(
        [("a1", T0 + 10_000, "T1", "r1", "P1", "HIT", 18, 3, 0.0)],
        "event_id string, timestamp bigint, table_id string, round_id string, "
        "player_id string, action string, player_hand_value bigint, "
        "dealer_upcard_value bigint, true_count double")
    row = play.strategy_audit(dealt, actions).first()
    assert row.chart_action == "HIT" and row.follows_chart


def test_alert_incidents_split_after_the_gap(spark):
    rows = [("p", "t", "A", 0, 0.5), ("p", "t", "B", 0, 0.7), ("p", "t", "A", 30, 0.6),
            ("p", "t", "A", 61, 0.9), ("p", "u", "A", 10, 0.4)]
    alerts = spark.createDataFrame(rows, "player_id string, table_id string, anomaly_type string,"
                                         " minute int, anomaly_confidence double").withColumn(
        "anomaly_detected_at", F.timestamp_seconds(F.col("minute") * 60))
    found = reports.alert_incidents(alerts).withColumn(
        "minute", (F.unix_timestamp("started_at") / 60).cast("int")).collect()
    assert sorted((r.table_id, r.minute, r.alerts, r.anomaly_types, r.peak_confidence) for r in found) == [
        ("t", 0, 3, ["A", "B"], 0.7), ("t", 61, 1, ["A"], 0.9), ("u", 10, 1, ["A"], 0.4)]
