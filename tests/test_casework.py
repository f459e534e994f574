"""Stored rounds, arrivals of flagged players and settled bankrolls."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pitlens.operators import rounds
from pitlens.plans import common
from pitlens.sources import tables
from pitlens.streaming import arrivals
from tests.test_plans import physical_plan


def scratch() -> str:
    return tempfile.mkdtemp(prefix="pitlens-casework-", dir="/tmp")


def _plain_rounds(spark, base):
    """Every round as nested dictionaries, event by event in order of time."""
    events = []
    for kind, rows in (("bet", tables.bets(spark, base)), ("outcome", tables.outcomes(spark, base)),
                       ("card_dealt", common.frame_events(spark, base, ("card_dealt",))),
                       ("action", common.frame_events(spark, base, ("action",)))):
        events += [{**row.asDict(), "kind": kind} for row in rows.collect()]
    whole = [e for e in events if None not in (e["event_id"], e["timestamp"], e["table_id"], e["round_id"])]
    rounds = {}
    for e in sorted(whole, key=lambda e: (e["timestamp"], e["event_id"])):
        card = (e.get("hand_index"), e.get("card_rank"), e.get("card_suit"))
        dealer = e["kind"] == "card_dealt" and e["recipient_type"] == "DEALER"
        player = e["recipient_id"] if e["kind"] == "card_dealt" else e["player_id"]
        if player is None and not dealer:
            continue
        at = e["timestamp"]
        found = rounds.setdefault((e["table_id"], e["round_id"]), {"from": at, "dealer": [], "seats": {}})
        found["to"] = at
        if dealer:
            found["dealer"].append(card)
            continue
        seat = found["seats"].setdefault(player, {"bet": None, "payout": None, "cards": [], "actions": [], "results": []})
        if e["kind"] == "card_dealt":
            seat["cards"].append(card)
        elif e["kind"] == "action":
            seat["actions"].append(e["action"])
        elif e["kind"] == "bet":
            seat["bet"] = (seat["bet"] or 0) + e["bet_amount"]
        else:
            seat["payout"] = (seat["payout"] or 0) + e["payout"]
            seat["results"].append(e["result"])
    start = datetime(1970, 1, 1)
    return [(table, number, start + timedelta(microseconds=r["from"]), start + timedelta(microseconds=r["to"]), r["dealer"],
             [(player, *seat.values()) for player, seat in sorted(r["seats"].items())])
            for (table, number), r in rounds.items()]


def test_lists_of_a_round_are_sorted_without_a_comparison_function(spark, sf001):
    bets, outcomes = tables.bets(spark, sf001), tables.outcomes(spark, sf001)
    records = rounds.round_records(bets, outcomes, common.frame_events(spark, sf001, ("card_dealt", "action")))
    assert "lambdafunction(if" not in physical_plan(records)


def _plain_arrivals(seats, alerts):
    by_player = defaultdict(list)
    for a in alerts:
        if a.anomaly_type != "HIGH_BET_SPREAD":
            by_player[a.player_id].append(a)
    for seat in seats:
        at = datetime(1970, 1, 1) + timedelta(seconds=seat.timestamp // 1_000_000)
        recent = [a for a in by_player[seat.player_id] if timedelta(0) < at - a.anomaly_detected_at <= timedelta(hours=2)]
        if recent:
            yield (seat.event_id, len(recent), sorted({a.anomaly_type for a in recent}),
                   max(a.anomaly_detected_at for a in recent))
