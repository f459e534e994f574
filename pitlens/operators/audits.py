"""Audits and roll-ups of recorded play against the rules of the game.

Inputs are distinct typed events. Per-player "first" and "last" rows use
``min``/``max`` over structs: partial aggregates combined on the map side,
so a hot player is reduced before the shuffle instead of landing whole in
one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlens.functions.columns import earliest, latest
from pitlens.operators.joins import bounded_broadcast
from pitlens.operators.sequence import with_previous
from pitlens.sources.dimensions import default_ramp, parse_bet_ramp

ROUND = ["table_id", "round_id"]
SEAT = ["table_id", "round_id", "player_id"]


def house_ledger(outcomes: DataFrame) -> DataFrame:
    """Per table: the house's wins, losses, hands, blackjacks, profit and edge."""
    p = F.col("payout")
    agg = outcomes.groupBy("table_id").agg(
        F.coalesce(F.sum(F.when(p < 0, -p)), F.lit(0.0)).alias("house_wins"),
        F.coalesce(F.sum(F.when(p > 0, p)), F.lit(0.0)).alias("house_losses"),
        F.count(F.lit(1)).alias("hands"),
        F.count_if(F.col("result") == "blackjack").alias("blackjacks"),
    )
    moved = F.col("house_wins") + F.col("house_losses")
    return agg.withColumn("profit", F.col("house_wins") - F.col("house_losses")).withColumn(
        "edge_pct", F.when(moved == 0, F.lit(0.0)).otherwise(100 * F.col("profit") / moved))


def player_session_stats(bets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per player and table: results, win rate, amount wagered, profit, last bankroll."""
    b = F.col("bet_amount")
    staked = bets.groupBy("player_id", "table_id").agg(
        F.sum(F.when(~F.isnan(b), b)).alias("wagered"))
    r = F.col("result")
    settled = outcomes.groupBy("player_id", "table_id").agg(
        F.count_if(r.isin("win", "blackjack")).alias("won"),
        F.count_if(r.isin("loss", "bust", "surrender")).alias("lost"),
        F.count_if(r == "push").alias("pushed"),
        F.sum("payout").alias("net_profit"),
        latest("bankroll_after").alias("last"),
    )
    joined = staked.join(settled, ["player_id", "table_id"], "full")
    won, lost, pushed = (F.coalesce(F.col(c), F.lit(0)).cast("bigint")
                         for c in ("won", "lost", "pushed"))
    hands = won + lost + pushed
    return joined.select(
        "player_id", "table_id", won.alias("won"), lost.alias("lost"), pushed.alias("pushed"),
        F.when(hands > 0, won / hands).otherwise(F.lit(0.0)).alias("win_rate"),
        F.coalesce(F.col("wagered"), F.lit(0.0)).alias("wagered"),
        F.coalesce(F.col("net_profit"), F.lit(0.0)).alias("net_profit"),
        F.col("last.bankroll_after").alias("last_bankroll"),
    )


def session_limit_breaches(outcomes: DataFrame, players: DataFrame) -> DataFrame:
    """First outcome per player and table past a session limit, with the reason."""
    dims = bounded_broadcast(players.select(
        "player_id", F.col("initial_bankroll").cast("double").alias("initial"),
        F.col("max_session_loss_pct").cast("double").alias("loss_pct"),
        F.col("max_session_win_pct").cast("double").alias("win_pct")))
    df = outcomes.join(dims, "player_id")
    profit = F.col("bankroll_after") - F.col("initial")
    reason = (F.when(F.col("bankroll_after") <= 0, F.lit("bankrupt"))
              .when(profit < -F.col("initial") * F.col("loss_pct"), F.lit("loss_limit"))
              .when(profit > F.col("initial") * F.col("win_pct"), F.lit("win_limit")))
    breaches = df.withColumn("reason", reason).withColumn("profit", profit).filter(
        F.col("reason").isNotNull())
    first = breaches.groupBy("player_id", "table_id").agg(
        earliest("reason", "profit").alias("first"))
    return first.select(
        "player_id", "table_id", F.col("first.event_id").alias("event_id"),
        F.timestamp_micros(F.col("first.timestamp")).alias("breached_at"),
        F.col("first.reason").alias("reason"), F.col("first.profit").alias("profit"))


def seat_rule_audit(seats: DataFrame, unseats: DataFrame, players: DataFrame) -> DataFrame:
    """Seated spells and whether entry and exit respected the stored thresholds.

    The window is per player and table over seat and unseat events only,
    which are a few per sitting.
    """
    cols = ["event_id", "timestamp", "player_id", "table_id", "true_count"]
    moves = (seats.select(*cols, F.lit("seat").alias("kind"))
             .unionByName(unseats.select(*cols, F.lit("unseat").alias("kind"))))
    order = Window.partitionBy("player_id", "table_id").orderBy("timestamp", "event_id")
    nxt = moves.withColumn("next", F.lead(F.struct("kind", "timestamp", "true_count"))
                           .over(order))
    spells = nxt.filter(F.col("kind") == "seat").withColumn(
        "closing", F.when(F.col("next.kind") == "unseat", F.col("next")))
    dims = bounded_broadcast(players.select(
        "player_id", F.col("entry_tc").cast("double").alias("entry_tc"),
        F.col("exit_tc").cast("double").alias("exit_tc")))
    joined = spells.join(dims, "player_id", "left")
    return joined.select(
        F.col("event_id").alias("seat_event_id"), "player_id", "table_id",
        F.timestamp_micros("timestamp").alias("seated_at"),
        F.timestamp_micros(F.col("closing.timestamp")).alias("unseated_at"),
        F.col("true_count").alias("entry_count"),
        F.col("closing.true_count").alias("exit_count"),
        (F.col("true_count") >= F.col("entry_tc")).alias("entry_ok"),
        (F.col("closing.true_count") <= F.col("exit_tc")).alias("exit_ok"),
    )


def round_completeness(bets: DataFrame, outcomes: DataFrame, round_ends: DataFrame) -> DataFrame:
    """Per round: bets, outcomes, whether it ended, and bettors with no outcome."""
    b = bets.groupBy(*ROUND).agg(F.count(F.lit(1)).alias("bets"))
    o = outcomes.groupBy(*ROUND).agg(F.count(F.lit(1)).alias("outcomes"))
    e = round_ends.select(*ROUND).distinct().withColumn("has_round_end", F.lit(True))
    missing = (bets.select(*SEAT).distinct()
               .join(outcomes.select(*SEAT), SEAT, "left_anti")
               .groupBy(*ROUND).agg(F.count(F.lit(1)).alias("missing_outcomes")))
    rounds = b.join(o, ROUND, "full").join(e, ROUND, "full").join(missing, ROUND, "left")
    return rounds.select(
        *ROUND,
        F.coalesce(F.col("bets"), F.lit(0)).cast("bigint").alias("bets"),
        F.coalesce(F.col("outcomes"), F.lit(0)).cast("bigint").alias("outcomes"),
        F.coalesce(F.col("has_round_end"), F.lit(False)).alias("has_round_end"),
        F.coalesce(F.col("missing_outcomes"), F.lit(0)).cast("bigint").alias("missing_outcomes"),
    )


def bankroll_chain_audit(bets: DataFrame, outcomes: DataFrame,
                         tolerance: float = 0.005) -> DataFrame:
    """Each outcome's bankroll against the bet's bankroll plus stake and payout."""
    first_bet = bets.groupBy(*SEAT).agg(earliest("bankroll_after", "bet_amount").alias("bet"))
    joined = outcomes.join(first_bet, SEAT, "left")
    expected = F.col("bet.bankroll_after") + F.col("bet.bet_amount") + F.col("payout")
    status = (F.when(F.col("bet").isNull(), F.lit("no_bet"))
              .when(F.abs(F.col("bankroll_after") - expected) <= tolerance, F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return joined.select(
        F.col("event_id").alias("outcome_event_id"), "player_id", "table_id", "round_id",
        "bankroll_after", expected.alias("expected_bankroll"), status.alias("status"))


def round_first_bets(bets: DataFrame) -> DataFrame:
    """Each round's first bet: its time, shoe position and shuffle flag."""
    first = bets.groupBy(*ROUND).agg(earliest("cards_remaining", "is_shuffle").alias("f"))
    return first.select(*ROUND, F.col("f.timestamp").alias("timestamp"),
                        F.col("f.event_id").alias("event_id"),
                        F.col("f.cards_remaining").alias("cards_remaining"),
                        F.col("f.is_shuffle").alias("is_shuffle"))


def shuffle_timing_audit(bets: DataFrame, game_tables: DataFrame) -> DataFrame:
    """Whether each round's shuffle flag matches the table's penetration setting."""
    rounds = with_previous(round_first_bets(bets), ["table_id"], "cards_remaining",
                           "prev_remaining")
    rounds = rounds.filter(F.col("prev_remaining").isNotNull())
    dims = bounded_broadcast(game_tables.select("table_id", "num_decks", "penetration"))
    joined = rounds.join(dims, "table_id", "left")
    size = F.col("num_decks") * 52
    before = ((size - F.col("prev_remaining")) / size).cast("double")
    due = before >= F.col("penetration").cast("double")
    status = (F.when(due.isNull(), F.lit(None).cast("string"))
              .when(due & ~F.col("is_shuffle"), F.lit("late"))
              .when(F.col("is_shuffle") & ~due, F.lit("early"))
              .otherwise(F.lit("ok")))
    return joined.select(*ROUND, before.alias("penetration_before"), due.alias("due"),
                         "is_shuffle", status.alias("status"))


def edge_by_true_count(bets: DataFrame, outcomes: DataFrame, clamp: int = 5) -> DataFrame:
    """Player result per unit bet by the true count at the bet."""
    b = bets.filter(~F.isnan("true_count")).select(*SEAT, "bet_amount", "true_count")
    joined = b.join(outcomes.select(*SEAT, "payout"), SEAT)
    bucket = F.greatest(F.least(F.bround("true_count", 0), F.lit(clamp)), F.lit(-clamp))
    agg = joined.groupBy(bucket.cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("hands"),
        F.sum("bet_amount").alias("wagered"),
        F.sum("payout").alias("net"))
    return agg.withColumn(
        "edge_pct", F.when(F.col("wagered") != 0, 100 * F.col("net") / F.col("wagered"))
    ).orderBy("bucket")


def action_mix_by_role(actions: DataFrame, players: DataFrame) -> DataFrame:
    """Share of each playing decision within each role."""
    roles = bounded_broadcast(players.select("player_id", "role"))
    counts = (actions.join(roles, "player_id", "left")
              .groupBy("role", "action").agg(F.count(F.lit(1)).alias("actions")))
    # One row per role and action: the per-role window is tiny.
    per_role = Window.partitionBy("role")
    return counts.withColumn("share", F.col("actions") / F.sum("actions").over(per_role))


def bet_ramp_audit(bets: DataFrame, players: DataFrame, game_tables: DataFrame) -> DataFrame:
    """Expected bet from the player's ramp, unit and limits, and the residual.

    Players without a stored ramp (or with an empty one) follow the default
    ramp. The count is rounded half to even and clamped to the ramp's keys;
    the unit is the table minimum or, if larger, the Kelly-sized unit that
    makes the top bet a ``kelly_unit`` share of the bankroll's edge.
    """
    ramp = parse_bet_ramp(F.col("bet_spread"))
    dims = bounded_broadcast(players.select(
        "player_id", F.when(F.size(ramp) > 0, ramp).otherwise(default_ramp()).alias("ramp"),
        F.col("initial_bankroll").cast("double").alias("initial"),
        F.col("kelly_unit").cast("double").alias("kelly"),
        F.lit(True).alias("known_player")))
    limits = bounded_broadcast(game_tables.select(
        "table_id", F.col("table_min").cast("double").alias("table_min"),
        F.col("table_max").cast("double").alias("table_max"),
        F.lit(True).alias("known_table")))
    df = bets.join(dims, "player_id", "left").join(limits, "table_id", "left")
    keys = F.map_keys("ramp")
    low, high = F.array_min(keys), F.array_max(keys)
    key = F.least(F.greatest(F.bround("true_count", 0).cast("int"), low), high)
    mult = F.coalesce(F.try_element_at("ramp", key), F.lit(1.0))
    top_mult = F.array_max(F.map_values("ramp"))
    edge = F.greatest(F.lit(0.0), (high - 1) * F.lit(0.005))
    dynamic = F.col("initial") * F.col("kelly") * edge / F.lit(1.3) / top_mult
    unit = F.greatest(F.col("table_min"), F.coalesce(dynamic, F.lit(0.0)))
    pre = F.col("bankroll_after") + F.col("bet_amount")
    expected = F.when(pre <= 0, F.lit(0.0)).otherwise(
        F.least(unit * mult, F.col("table_max"), pre))
    valid = (F.col("known_player") & F.col("known_table") & ~F.isnan("true_count"))
    expected = F.when(F.coalesce(valid, F.lit(False)), expected)
    return df.select("event_id", "player_id", "table_id", "bet_amount",
                     expected.alias("expected_bet"),
                     (F.col("bet_amount") - expected).alias("residual"))
