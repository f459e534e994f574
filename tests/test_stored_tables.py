"""Jobs over stored tables against brute force, and replacements that a failure leaves undone."""

from __future__ import annotations

import json
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from pitlens.operators import detectors
from pitlens.sources import frames, tables
from pitlens.streaming import alert_feed, jobs
from tests.conftest import assert_same_rows, spark_rows
from tests.test_plans import physical_plan


def scratch() -> str:
    return tempfile.mkdtemp(prefix="pitlens-stored-", dir="/tmp")


def _plain_teams(alerts, bets, as_of):
    """Clusters of one refresh: root, partners and shared rounds."""
    since = as_of - timedelta(hours=2)
    flagged = {a.player_id for a in alerts if since <= a.anomaly_detected_at <= as_of
               and a.anomaly_type in ("CARD_COUNTING", "WONGING_ENTRY_ANOMALY")}
    present, recent = defaultdict(set), defaultdict(set)
    for bet in bets:
        if bet.player_id in flagged and bet.event_time <= as_of:
            present[bet.table_id, bet.round_id].add(bet.player_id)
            if bet.event_time >= since:
                recent[bet.table_id, bet.round_id].add(bet.player_id)
    shared = defaultdict(set)
    for place, players in recent.items():
        for one in players:
            for other in present[place]:
                if one < other:
                    shared[one, other].add(place[1])
    clusters = defaultdict(list)
    for (one, other), rounds in shared.items():
        if len(rounds) >= 10:
            clusters[one].append(other)
    return {f"TEAM_{one}": [one, *sorted(others)] for one, others in clusters.items()}


def test_frames_with_more_than_one_object_are_rejected(spark):
    registry = spark.createDataFrame([(7, "round_end")], "schema_id bigint, event_type string")
    # Made-up payloads; only the first and the seventh are one JSON object alone.
    bodies = [b'{"event_id":"a"}', b'{"event_id":"a"} junk', b'{"event_id":"a"}{"b":2}', b'{"event_id":"a"},{"b":2}',
              b'{"event_id":"a"}]', b'[{"event_id":"a"}]', b' {"event_id":"a"} ', b'{"event_id":"a"}],"b":[1', b'{"event_id":"a","b":NaN}']
    rows = [("t", 0, i, "k", b"\0\0\0\0\7" + body, datetime(2025, 3, 14)) for i, body in enumerate(bodies)]
    messages = spark.createDataFrame(rows, tables.MESSAGE_SCHEMA)
    assert sorted(r.offset for r in frames.decode_frames(messages, registry).collect()) == [0, 6]
    assert {r.reason for r in frames.reject_frames(messages, registry).collect()} == {"bad_payload"}


@pytest.mark.parametrize("read", [frames.decode_frames, frames.sorted_frames, frames.reject_frames])
def test_each_frame_is_parsed_once(spark, sf001, read):
    plan = physical_plan(read(tables.read_table(spark, sf001, "blackjack_messages"),
                              tables.read_table(spark, sf001, "schema_registry")))
    assert plan.count("from_json(") == 1


def _late_bets():
    """Made-up bets of three players, some of them arriving up to 50 minutes late, some twice."""
    start = datetime(2025, 3, 14, 9, tzinfo=timezone.utc)
    rows = []
    for i in range(400):
        at = start + timedelta(seconds=37 * i)
        late = timedelta(minutes=(0, 0, 0, 0, 12, 50)[i % 6] if i % 4 else 0, milliseconds=i % 7)
        amount = 10.0 + 20 * (i * 7 % 5) if i % 3 else 25.0 * (1 + 9 * (i % 60 == 0))
        row = (f"e{i}", int(at.timestamp()) * 1_000_000 + i, f"T{i % 2}", f"r{i}", "bet", f"P{i % 3}", None, amount, 1.0,
               float(i * 7 % 5) if i % 3 else 1.0, 300, i % 11 == 0)
        rows.append((*row, at + late))
        if i % 9 == 0:
            rows.append((*row, at + late + timedelta(minutes=20)))
    return sorted(rows, key=lambda r: r[-1])


def _plain_window_bets(rows):
    """Every bet once per window that it still joins, by walking through the arrivals."""
    out, seen, latest, waiting = [], set(), None, []
    for row in rows:
        while waiting and waiting[0][-1] < row[-1]:
            done = waiting.pop(0)
            latest = max(latest or 0, done[1] // 1_000_000)
        waiting.append(row)
        if row[0] in seen:
            continue
        seen.add(row[0])
        second = row[1] // 1_000_000
        for end in range(second // 300 * 300 + 300, second + 1801, 300):
            if not row[11] and (latest is None or end > latest - 5):
                out.append((row[0], row[5], row[2], row[7], row[9], end))
    return out


def test_late_alerts_do_not_depend_on_the_batches(spark):
    rows = _late_bets()
    counted = spark.createDataFrame(_plain_window_bets(rows),
                                    "event_id string, player_id string, table_id string, bet_amount double,"
                                    " true_count double, end bigint").withColumn(
        "window", F.struct((F.timestamp_seconds("end") - F.expr("INTERVAL 30 MINUTES")).alias("start"),
                           F.timestamp_seconds("end").alias("end")))
    expected = spark_rows(detectors.reduce_candidates(detectors.window_candidates(
        detectors.aggregate_window_stats(counted))))
    on_time = spark_rows(detectors.reduce_candidates(detectors.window_candidates(detectors.window_bet_stats(
        tables.typed_bets(tables.distinct_events(spark.createDataFrame(rows, tables.BET_SCHEMA)))))))
    assert expected and expected != on_time  # late bets matter here
    for cuts in ((), (150,), (60, 61, 300)):
        root = scratch()
        for i, (first, last) in enumerate(zip((0, *cuts), (*cuts, len(rows)))):
            spark.createDataFrame(rows[first:last], tables.BET_SCHEMA).write.parquet(f"{root}/landed/{i}")
            stream = jobs.topic_stream(spark, f"{root}/landed", tables.BET_SCHEMA)
            alert_feed.start_alert_feed(stream, "bets", f"{root}/store", f"{root}/checkpoint").awaitTermination()
        assert_same_rows(spark_rows(alert_feed.read_alerts(spark, f"{root}/store")), expected)


def test_corrections_of_alerts_that_late_bets_made_wrong(spark):
    start = datetime(2025, 3, 14, 10, tzinfo=timezone.utc)
    rows = []

    def bet(player, amount, minute, arrives=None):  # made up for the test
        at = start + timedelta(minutes=minute)
        rows.append((f"e{len(rows)}", int(at.timestamp()) * 1_000_000, "T", "r", "bet", player, None, float(amount), 1.0,
                     1.0, 300, False, start + timedelta(minutes=arrives or minute)))

    late = {"right": None, "higher": 150, "zero": 0, "unseen": 100}
    for player in late:
        for amount in (10, 10, 10, 10, 10 if player == "unseen" else 100):
            bet(player, amount, 1)
    bet("clock", 10, 120)
    for player, amount in late.items():
        if amount is not None:
            bet(player, amount, 2, arrives=121)
    root = scratch()
    bets = spark.createDataFrame(rows, tables.BET_SCHEMA)
    bets.write.parquet(f"{root}/landed/0")
    alert_feed.start_alert_feed(jobs.topic_stream(spark, f"{root}/landed", tables.BET_SCHEMA), "bets",
                                f"{root}/store", f"{root}/checkpoint").awaitTermination()
    live = spark_rows(alert_feed.read_alerts(spark, f"{root}/store"))
    complete = spark_rows(detectors.reduce_candidates(detectors.window_candidates(
        detectors.window_bet_stats(tables.typed_bets(bets)))))

    assert alert_feed.correct_alerts(spark, f"{root}/store", since=start + timedelta(days=1)).count() == 0
    assert_same_rows(spark_rows(alert_feed.read_alerts(spark, f"{root}/store")), live)
    found = alert_feed.correct_alerts(spark, f"{root}/store").collect()
    assert len(found) == 4 * 6  # six windows hold the bets
    assert {(r.player_id, r.status, str(r.live_confidence), str(r.correct_confidence)) for r in found} == {
        ("right", "confirmed", "0.50", "0.50"), ("higher", "changed", "0.50", "0.75"),
        ("zero", "false", "0.50", "None"), ("unseen", "missed", "None", "0.50")}
    assert_same_rows(spark_rows(alert_feed.read_alerts(spark, f"{root}/store")), complete)
    again = alert_feed.correct_alerts(spark, f"{root}/store").collect()
    assert len(again) == 3 * 6 and {r.status for r in again} == {"confirmed"}
