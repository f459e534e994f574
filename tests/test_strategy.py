"""Adherence to basic strategy against a plain walk through each seat's log."""

from __future__ import annotations

from collections import defaultdict

from pitlens.functions.columns import RANK_VALUES
from pitlens.plans import audits
from pitlens.sources import tables


def _chart(ranks, up, poor):
    values = [RANK_VALUES[rank] for rank in ranks]
    others = sum(value for value in values if value != 1)
    hard, two = sum(values), len(ranks) == 2
    soft = 1 in values and hard + 10 <= 21
    if two and not soft and ranks[0] != ranks[1] and (hard == 16 and up in (9, 10, 1) or hard == 15 and up == 10):
        return "SURRENDER"
    double = "DOUBLE" if two and not poor else "HIT"
    if soft:
        if others >= 9:
            return "STAND"
        if others == 8:
            return double if up == 6 and double == "DOUBLE" else "HIT" if up == 6 else "STAND"
        if others == 7:
            return double if 2 <= up <= 6 else "STAND" if up in (7, 8) else "HIT"
        lowest = {6: 3, 5: 4, 4: 4, 3: 5, 2: 5}.get(others, 7)
        return double if lowest <= up <= 6 else "HIT"
    if hard >= 17 or 13 <= hard <= 16 and 2 <= up <= 6 or hard == 12 and 4 <= up <= 6:
        return "STAND"
    return double if hard == 11 or hard == 10 and 2 <= up <= 9 or hard == 9 and 3 <= up <= 6 else "HIT"


def test_adherence_by_role_matches_a_plain_walk(spark, sf001):
    cards, poor = defaultdict(list), set()
    for card in audits.dealt_cards(spark, sf001).collect():
        if card.recipient_type == "PLAYER":
            cards[card.table_id, card.round_id, card.recipient_id].append((card.timestamp, card.card_rank))
    for bet in tables.bets(spark, sf001).collect():
        if bet.bankroll_after < bet.bet_amount:
            poor.add((bet.table_id, bet.round_id, bet.player_id))
    roles = {p.player_id: p.role for p in tables.read_table(spark, sf001, "players").collect()}
    counts = defaultdict(lambda: [0, 0, 0])
    for act in audits.logged_actions(spark, sf001).collect():
        seat, count = (act.table_id, act.round_id, act.player_id), counts[roles.get(act.player_id)]
        held = [rank for at, rank in sorted(cards[seat]) if at < act.timestamp]
        total = sum(RANK_VALUES[rank] for rank in held)
        total += 10 * ("ACE" in held and total + 10 <= 21)
        if not held or total != act.player_hand_value or act.dealer_upcard_value is None:
            count[2] += 1
        else:
            count[0] += 1
            count[1] += act.action == _chart(held, act.dealer_upcard_value, seat in poor)
    found = {row.role: [row.decisions, row.followed, row.unjudged]
             for row in audits.strategy_adherence_by_role(spark, sf001).collect()}
    assert found == dict(counts) and sum(count[2] for count in found.values()) > 0
