"""Sinks are idempotent and streaming runs end where batch replays do.

Inputs are small rows made up for the tests, landed as Parquet files in a
fresh folder per test.
"""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from pitlens.operators import detectors
from pitlens.sinks import tables as sinks
from pitlens.sources import tables
from pitlens.streaming import jobs

T0 = 1_741_910_400_000_000  # 2025-03-14 00:00:00 UTC
SEC = 1_000_000


def scratch() -> str:
    return tempfile.mkdtemp(prefix="pitlens-test-", dir="/tmp")


def bet_rows(start_s: int, player: str, counts, shuffle_at=(), step: int = 20):
    rows = []
    for i, c in enumerate(counts):
        ts = T0 + (start_s + i * step) * SEC
        arrival = datetime(2025, 3, 14) + timedelta(seconds=start_s + i * step, milliseconds=200)
        rows.append((f"{player}-{start_s}-{i}", ts, "T1", f"r{start_s}-{i}", "bet", player, None,
                     100.0 + 25 * c, 1000.0, float(c), 300, i in shuffle_at, arrival))
    return rows


def bets_frame(spark, rows):
    return spark.createDataFrame(rows, tables.BET_SCHEMA)


def seat_rows(start_s: int, counts):
    return [(f"seat-{start_s}-{i}", T0 + (start_s + 60 * i) * SEC, "T1", "", "seat", "P1", None,
             float(c), 300,
             datetime(2025, 3, 14) + timedelta(seconds=start_s + 60 * i, milliseconds=100))
            for i, c in enumerate(counts)]


def closing_bet(spark, at_s: int):
    return bets_frame(spark, [("closing", T0 + at_s * SEC, "T9", "x", "bet", "nobody", None,
                               1.0, 0.0, 0.0, 0, False,
                               datetime(2025, 3, 14) + timedelta(seconds=at_s))])


def test_anomaly_upsert_is_idempotent_and_keeps_best(spark):
    path = f"{scratch()}/anomalies"
    at = datetime(2025, 3, 14, 1)
    spread = spark.createDataFrame(
        [("P1", "T1", at, 0.5, 10.0), ("P2", "T1", at, 0.6, 12.0)],
        "player_id string, table_id string, anomaly_detected_at timestamp, "
        "anomaly_confidence double, bet_spread double").withColumn(
        "anomaly_type", F.lit("HIGH_BET_SPREAD")).withColumn("z_score", F.col("bet_spread"))
    batch = detectors.anomaly_candidates(None, spread, None)
    sinks.upsert_anomalies(spark, batch, path)
    sinks.upsert_anomalies(spark, batch, path)
    first = sorted(tuple(r) for r in sinks.read_anomalies(spark, path).collect())
    assert len(first) == 2
    better = spread.filter("player_id = 'P1'").withColumn("anomaly_confidence", F.lit(0.55)) \
        .withColumn("table_id", F.lit("T2"))
    worse = spread.filter("player_id = 'P2'").withColumn("anomaly_confidence", F.lit(0.4))
    sinks.upsert_anomalies(spark, detectors.anomaly_candidates(None, better.unionByName(worse),
                                                               None), path)
    got = {r.player_id: r.anomaly_confidence for r in sinks.read_anomalies(spark, path).collect()}
    assert got == {"P1": Decimal("0.55"), "P2": Decimal("0.60")}


def test_event_log_insert_writes_each_event_once(spark):
    path = f"{scratch()}/events"
    rows = spark.createDataFrame(
        [("e1", datetime(2025, 3, 14, 1), "T1", "r1", "BET", "P1", "Bet $25  (bankroll: $975)",
          Decimal("975.00"))],
        "event_id string, event_time timestamp, table_id string, round_id string, "
        "event_type string, player_id string, summary string, bankroll_after decimal(12,2)")
    sinks.insert_new_events(spark, rows.unionByName(rows), path)
    before = set(spark.read.parquet(path).inputFiles())
    changed = rows.withColumn("summary", F.lit("changed"))
    sinks.insert_new_events(spark, changed, path)
    stored = spark.read.parquet(path).collect()
    assert len(stored) == 1 and stored[0].summary.startswith("Bet $25")
    sinks.insert_new_events(spark, changed.withColumn("event_id", F.lit("e2")), path)
    assert before <= set(spark.read.parquet(path).inputFiles())  # nothing stored was rewritten
    assert spark.read.parquet(path).count() == 2


def test_late_seat_still_raises_its_alert(spark):
    root = scratch()
    table, checkpoint = f"{root}/anomalies", f"{root}/checkpoint"
    for name, start in (("part1", 7200), ("part2", 10)):
        spark.createDataFrame(seat_rows(start, [2.5]), tables.SEAT_SCHEMA).write.parquet(f"{root}/seats/{name}")
        seats = jobs.topic_stream(spark, f"{root}/seats", tables.SEAT_SCHEMA)
        jobs.start_wonging_detector(seats, table, checkpoint).awaitTermination()
    assert sinks.read_anomalies(spark, table).count() == 2


def test_team_upsert_keeps_name_and_replaces_nulls(spark):
    path = f"{scratch()}/teams"
    schema = ("detected_team_id string, member_count int, actual_team_ids array<string>, "
              "team_name string")
    sinks.upsert_teams(spark, spark.createDataFrame(
        [("TEAM_A", 2, ["X"], "Custom name"), ("TEAM_B", 3, None, "AP_CLUSTER_B")], schema), path)
    sinks.upsert_teams(spark, spark.createDataFrame(
        [("TEAM_A", 4, None, "AP_CLUSTER_A"), ("TEAM_C", 2, None, "AP_CLUSTER_C")], schema), path)
    got = {r.detected_team_id: r for r in spark.read.parquet(path).collect()}
    assert set(got) == {"TEAM_A", "TEAM_B", "TEAM_C"}
    assert got["TEAM_A"].team_name == "Custom name" and got["TEAM_A"].member_count == 4
    assert got["TEAM_A"].actual_team_ids is None


def test_pair_upsert_latest_values_win(spark):
    path = f"{scratch()}/pairs"
    schema = "player_id_1 string, player_id_2 string, window_end timestamp, shared_rounds bigint"
    end = datetime(2025, 3, 15)
    sinks.upsert_pairs(spark, spark.createDataFrame([("A", "B", end, 10)], schema), path)
    sinks.upsert_pairs(spark, spark.createDataFrame([("A", "B", end, 12)], schema), path)
    rows = spark.read.parquet(path).collect()
    assert len(rows) == 1 and rows[0].shared_rounds == 12


def test_stream_with_restart_equals_batch(spark):
    root = scratch()
    bets_dir, seats_dir = f"{root}/bets", f"{root}/seats"
    table, checkpoint = f"{root}/anomalies", f"{root}/checkpoint"
    counts = [-2, -1, 0, 1, 2] * 6
    first = bet_rows(0, "P1", counts) + bet_rows(0, "P2", [0] * 5)
    second = bet_rows(600, "P1", counts, shuffle_at=(4,))
    bets_frame(spark, first).write.parquet(f"{bets_dir}/part1")
    spark.createDataFrame(seat_rows(10, [0.5, 1.5]), tables.SEAT_SCHEMA).write.parquet(
        f"{seats_dir}/part1")
    jobs.run_detectors(spark, bets_dir, seats_dir, table, checkpoint)
    bets_frame(spark, second).unionByName(closing_bet(spark, 86_400)).write.parquet(
        f"{bets_dir}/part2")
    spark.createDataFrame(seat_rows(1200, [2.5]), tables.SEAT_SCHEMA).write.parquet(
        f"{seats_dir}/part2")
    jobs.run_detectors(spark, bets_dir, seats_dir, table, checkpoint)
    jobs.run_detectors(spark, bets_dir, seats_dir, table, checkpoint)  # nothing new: no change

    streamed = sorted(tuple(r) for r in sinks.read_anomalies(spark, table).collect())
    all_bets = tables.typed_bets(bets_frame(spark, first + second))
    all_seats = tables.typed_seats(spark.createDataFrame(
        seat_rows(10, [0.5, 1.5]) + seat_rows(1200, [2.5]), tables.SEAT_SCHEMA))
    batch = sorted(tuple(r) for r in detectors.all_detectors(all_bets, all_seats).collect())
    assert streamed == batch
    assert {r[1] for r in batch} == {"CARD_COUNTING", "WONGING_ENTRY_ANOMALY"}


def test_late_bet_misses_closed_windows(spark):
    root = scratch()
    bets_dir, table, checkpoint = f"{root}/bets", f"{root}/anomalies", f"{root}/checkpoint"
    counts = [-2, -1, 0, 1, 2] * 4
    # 20 counting bets between 00:00 and 00:03:10, then the watermark moves to 00:11:56.
    bets_frame(spark, bet_rows(0, "P1", counts, step=10) + [
        ("tick", T0 + 721 * SEC, "T1", "t", "bet", "P9", None, 5.0, 0.0, 0.0, 300, False,
         datetime(2025, 3, 14, 0, 12, 1))]).write.parquet(f"{bets_dir}/part1")
    seats_dir = f"{root}/seats"
    spark.createDataFrame([], tables.SEAT_SCHEMA).write.parquet(f"{seats_dir}/part1")
    jobs.run_detectors(spark, bets_dir, seats_dir, table, checkpoint)
    # A 21st bet at 00:02:00 arrives after the windows ending 00:05 and 00:10 closed.
    late = [("late", T0 + 120 * SEC, "T1", "rl", "bet", "P1", None, 75.0, 1000.0, -2.0, 300,
             False, datetime(2025, 3, 14, 0, 12, 5))]
    bets_frame(spark, late).unionByName(closing_bet(spark, 86_400)).write.parquet(
        f"{bets_dir}/part2")
    jobs.run_detectors(spark, bets_dir, seats_dir, table, checkpoint)
    ends = sorted(r.anomaly_detected_at for r in sinks.read_anomalies(spark, table).collect())
    assert len(ends) == 6
    assert ends[0] == datetime(2025, 3, 14, 0, 5)
    # The windows still open when the late bet came took it in (21 bets); the two
    # closed windows kept 20 bets: their correlation stays exactly 1.
    stored = {r.anomaly_detected_at: r.count_corr for r in
              sinks.read_anomalies(spark, table).collect()}
    assert stored[datetime(2025, 3, 14, 0, 5)] == Decimal("1.0000")
    assert stored[datetime(2025, 3, 14, 0, 15)] < Decimal("1.0000")


def test_feed_stream_writes_each_event_once_across_restart(spark):
    root = scratch()
    landed = {t: f"{root}/{t}" for t in ("bet_events", "seat_events", "outcome_events",
                                         "blackjack")}
    bets = bet_rows(0, "P1", [0, 1])
    bets_frame(spark, bets + bets[:1]).write.parquet(f"{landed['bet_events']}/p1")
    spark.createDataFrame(seat_rows(5, [1.25]), tables.SEAT_SCHEMA).write.parquet(
        f"{landed['seat_events']}/p1")
    spark.createDataFrame([], tables.OUTCOME_SCHEMA).write.parquet(
        f"{landed['outcome_events']}/p1")
    payload = ('{"event_id":"f1","timestamp":%d,"table_id":"T1","round_id":"r0",'
               '"event_type":"round_end","round_number":3}' % (T0 + 99 * SEC)).encode()
    frame = bytes([0, 0, 0, 0, 45]) + payload
    # The second frame is deliberately damaged (wrong first byte), made up for the test.
    messages = spark.createDataFrame(
        [("blackjack", 0, 0, "T1", bytearray(frame), datetime(2025, 3, 14, 0, 2)),
         ("blackjack", 0, 1, "T1", bytearray(b"\x01broken"), datetime(2025, 3, 14, 0, 2))],
        tables.MESSAGE_SCHEMA)
    messages.write.parquet(f"{landed['blackjack']}/p1")
    registry = spark.createDataFrame([(45, "blackjack-value", 1, "round_end", "{}")],
                                     "schema_id bigint, subject string, version int, "
                                     "event_type string, schema_text string")
    log, checkpoint = f"{root}/log", f"{root}/checkpoint"
    jobs.run_feed(spark, landed, registry, log, checkpoint)
    bets_frame(spark, bets[1:]).write.parquet(f"{landed['bet_events']}/p2")  # redelivery
    jobs.run_feed(spark, landed, registry, log, checkpoint)
    got = {r.event_id: r.summary for r in spark.read.parquet(log).collect()}
    assert got == {
        "P1-0-0": "Bet $100  (bankroll: $1000)", "P1-0-1": "Bet $125  (bankroll: $1000)",
        "seat-5-0": "Wonged in  (true count: 1.2)", "f1": "Round 3 ended"}


def test_team_refresh_is_repeatable(spark):
    import os

    from pitlens.plans.teams import refresh_teams, team_detection

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    path = f"{scratch()}/teams"
    refresh_teams(spark, base, path)
    refresh_teams(spark, base, path)
    stored = sorted(tuple(r) for r in spark.read.parquet(path).select(
        "detected_team_id", "member_count", "team_name").collect())
    fresh = sorted(tuple(r) for r in team_detection(spark, base).select(
        "detected_team_id", "member_count", "team_name").collect())
    assert stored == fresh and stored


def test_quarantine_keeps_each_rejected_frame_once(spark):
    root = scratch()
    payload = b'{"event_id":"f1","timestamp":1,"table_id":"T1","round_id":"r0"}'
    # Made-up frames: one good, one with a wrong first byte, one empty.
    rows = [("blackjack", 0, 0, "T1", bytearray(bytes([0, 0, 0, 0, 45]) + payload),
             datetime(2025, 3, 14, 0, 2)),
            ("blackjack", 0, 1, "T1", bytearray(b"\x07junk"), datetime(2025, 3, 14, 0, 2)),
            ("blackjack", 0, 2, "T1", bytearray(b""), datetime(2025, 3, 14, 0, 3))]
    spark.createDataFrame(rows, tables.MESSAGE_SCHEMA).write.parquet(f"{root}/frames/p1")
    registry = spark.createDataFrame([(45, "blackjack-value", 1, "round_end", "{}")],
                                     "schema_id bigint, subject string, version int, "
                                     "event_type string, schema_text string")
    for _ in range(2):
        q = jobs.start_quarantine(
            jobs.topic_stream(spark, f"{root}/frames", tables.MESSAGE_SCHEMA), registry,
            f"{root}/quarantine", f"{root}/checkpoint", {"availableNow": True})
        q.awaitTermination()
    spark.createDataFrame(rows[1:2], tables.MESSAGE_SCHEMA).write.parquet(f"{root}/frames/p2")
    q = jobs.start_quarantine(
        jobs.topic_stream(spark, f"{root}/frames", tables.MESSAGE_SCHEMA), registry,
        f"{root}/quarantine", f"{root}/checkpoint", {"availableNow": True})
    q.awaitTermination()
    got = sorted((r.offset, r.reason) for r in spark.read.parquet(f"{root}/quarantine").collect())
    assert got == [(1, "bad_magic"), (2, "empty")]


def test_teams_from_stored_tables_match_replay(spark):
    import os

    from pitlens.plans.common import event_log
    from pitlens.plans.teams import team_detection, teams_from_store

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    root = scratch()
    all_bets = tables.typed_bets(tables.bets(spark, base))
    all_seats = tables.typed_seats(tables.seats(spark, base))
    stats = detectors.window_bet_stats(all_bets)
    candidates = detectors.window_candidates(stats).unionByName(
        detectors.anomaly_candidates(None, None, detectors.detect_wonging(all_seats)))
    sinks.upsert_anomalies(spark, candidates, f"{root}/anomalies")
    sinks.insert_new_events(spark, event_log(spark, base), f"{root}/log")
    players = tables.read_table(spark, base, "players")
    stored = teams_from_store(spark, f"{root}/anomalies", f"{root}/log", players)
    replay = team_detection(spark, base)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, replay.collect()))
    assert stored.count() > 0


def test_bet_ingest_stream_matches_batch_ingest(spark):
    root = scratch()
    late = bet_rows(0, "P1", [0, 1, 2]) + bet_rows(0, "P1", [0])  # the last row is a copy
    rows = late + bet_rows(7200, "P2", [1])
    out = f"{root}/ingested"
    # The later bet moves the watermark past the others, which arrive after a restart.
    for name, part in (("p1", rows[-1:]), ("p2", late), ("p3", late[:1])):
        bets_frame(spark, part).write.parquet(f"{root}/bets/{name}")
        jobs.start_ingest(jobs.bet_ingest_stream(spark, f"{root}/bets"), out,
                          f"{root}/checkpoint").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).drop("event_date").collect())
    batch = sorted(tuple(r) for r in tables.typed_bets(
        tables.distinct_events(bets_frame(spark, rows), tables.BET_COLUMNS)).collect())
    assert got == batch and len(got) == 4
