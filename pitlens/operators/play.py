"""Settlement and basic-strategy audits of recorded hands.

Player state at a decision is rebuilt from the cards dealt to that player in
the round before the decision, ordered within (table, round, player), so each
group is one seat in one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlens.functions.columns import card_value, earliest
from pitlens.operators.cards import hand_totals
from pitlens.operators.joins import bounded_broadcast

SEAT = ["table_id", "round_id", "player_id"]

HIT, STAND, DOUBLE, SPLIT, SURRENDER = "HIT", "STAND", "DOUBLE", "SPLIT", "SURRENDER"


def _seat_hands(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    hands = hand_totals(cards)
    dealer = hands.filter(F.col("recipient_id") == "HOUSE").select(
        "table_id", "round_id", F.col("value").alias("dealer_value"),
        F.col("blackjack").alias("dealer_blackjack"), F.col("bust").alias("dealer_bust"))
    player = (hands.filter(F.col("recipient_id") != "HOUSE")
              .withColumnRenamed("recipient_id", "player_id")
              .groupBy(*SEAT).agg(
                  F.count(F.lit(1)).alias("hands"),
                  F.min(F.struct("hand_index", "value", "blackjack", "bust")).alias("h")))
    return player, dealer


def settlement_audit(cards: DataFrame, actions: DataFrame, bets: DataFrame,
                     outcomes: DataFrame, blackjack_pays: float = 1.5) -> DataFrame:
    """Expected result and net payout per seat and round, against the logged outcome."""
    player, dealer = _seat_hands(cards)
    a = F.col("action")
    acts = actions.groupBy(*SEAT).agg(
        F.max((a == DOUBLE).cast("int")).alias("doubled"),
        F.max((a == SURRENDER).cast("int")).alias("surrendered"),
        F.max((a == SPLIT).cast("int")).alias("split"))
    staked = bets.groupBy(*SEAT).agg(earliest("bet_amount").alias("b"))
    logged = outcomes.groupBy(*SEAT).agg(earliest("result", "payout").alias("o"))
    df = (staked.join(player, SEAT, "left").join(dealer, ["table_id", "round_id"], "left")
          .join(acts, SEAT, "left").join(logged, SEAT, "left"))

    bet = F.col("b.bet_amount")
    stake = F.when(F.coalesce(F.col("doubled"), F.lit(0)) == 1, bet * 2).otherwise(bet)
    p_value, p_bj, p_bust = F.col("h.value"), F.col("h.blackjack"), F.col("h.bust")
    d_value, d_bj = F.col("dealer_value"), F.col("dealer_blackjack")
    zero = F.lit(0.0)

    def res(result: str, payout: Column) -> Column:
        return F.struct(F.lit(result).alias("r"), payout.cast("double").alias("p"))

    expected = (
        F.when(d_bj & p_bj, res("push", zero))
        .when(d_bj, res("loss", -stake))
        .when(p_bj, res("blackjack", bet * blackjack_pays))
        .when(F.coalesce(F.col("surrendered"), F.lit(0)) == 1, res("surrender", -bet * 0.5))
        .when(p_bust, res("bust", -stake))
        .when(F.col("dealer_bust") | (p_value > d_value), res("win", stake))
        .when(p_value < d_value, res("loss", -stake))
        .otherwise(res("push", zero)))
    df = df.withColumn("e", expected)
    not_audited = F.coalesce(
        (F.col("hands") > 1) | (F.coalesce(F.col("split"), F.lit(0)) == 1)
        | F.col("hands").isNull() | d_value.isNull(), F.lit(True))
    status = (F.when(not_audited, F.lit("not_audited"))
              .when(F.col("o").isNull(), F.lit("missing_outcome"))
              .when((F.col("o.result") == F.col("e.r"))
                    & (F.abs(F.col("o.payout") - F.col("e.p")) < 0.005), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return df.select(
        *SEAT,
        F.when(~not_audited, F.col("e.r")).alias("expected_result"),
        F.when(~not_audited, F.col("e.p")).cast("double").alias("expected_payout"),
        F.col("o.result").alias("logged_result"),
        F.col("o.payout").alias("logged_payout"),
        status.alias("status"),
    )


def _vs(up: Column, *values: int) -> Column:
    return up.isin(*values)


def basic_strategy(total: Column, soft: Column, aceless: Column, pair_value: Column,
                   two_cards: Column, first_decision: Column, up: Column,
                   double_after_split: bool = True, soft_doubles: bool = True,
                   late_surrender: bool = True, splits: bool = True,
                   can_afford_double: Column | None = None) -> Column:
    """The chart's action for a hand; ``up`` is the dealer's up-card, ace as 1.

    ``pair_value`` is the rank value of a two-card pair (ace 1), NULL when
    the hand is not a pair; ten-valued pairs never split.
    """
    can_double = two_cards if can_afford_double is None else two_cards & can_afford_double
    hard = ~soft

    surrender = ((hard & two_cards & first_decision & pair_value.isNull())
                 & (((total == 16) & _vs(up, 9, 10, 1)) | ((total == 15) & (up == 10))))
    if not late_surrender:
        surrender = F.lit(False)

    pv = pair_value
    if double_after_split:
        split_low = ((pv == 6) & up.between(2, 6)) | ((pv == 4) & up.between(5, 6)) \
            | (pv.isin(2, 3) & up.between(2, 7))
    else:
        split_low = ((pv == 6) & up.between(3, 6)) | (pv.isin(2, 3) & up.between(4, 7))
    split = (pv.isin(1, 8) | ((pv == 9) & (up.between(2, 6) | _vs(up, 8, 9)))
             | ((pv == 7) & up.between(2, 7)) | split_low)

    if soft_doubles:
        soft_action = (
            F.when(aceless >= 9, F.lit(STAND))
            .when(aceless == 8, F.when(up == 6, F.lit(DOUBLE)).otherwise(F.lit(STAND)))
            .when(aceless == 7, F.when(up.between(2, 6), F.lit(DOUBLE))
                  .when(up.between(7, 8), F.lit(STAND)).otherwise(F.lit(HIT)))
            .when(aceless == 6, F.when(up.between(3, 6), F.lit(DOUBLE)).otherwise(F.lit(HIT)))
            .when(aceless.isin(4, 5), F.when(up.between(4, 6), F.lit(DOUBLE))
                  .otherwise(F.lit(HIT)))
            .when(aceless.isin(2, 3), F.when(up.between(5, 6), F.lit(DOUBLE))
                  .otherwise(F.lit(HIT)))
            .otherwise(F.lit(HIT)))
    else:
        soft_action = (F.when(aceless >= 8, F.lit(STAND))
                       .when((aceless == 7) & up.between(2, 8), F.lit(STAND))
                       .otherwise(F.lit(HIT)))

    hard_action = (
        F.when(total <= 8, F.lit(HIT))
        .when(total >= 17, F.lit(STAND))
        .when(total >= 13, F.when(up.between(2, 6), F.lit(STAND)).otherwise(F.lit(HIT)))
        .when(total == 12, F.when(up.between(4, 6), F.lit(STAND)).otherwise(F.lit(HIT)))
        .when(total == 11, F.lit(DOUBLE))
        .when(total == 10, F.when(up.between(2, 9), F.lit(DOUBLE)).otherwise(F.lit(HIT)))
        .when(total == 9, F.when(up.between(3, 6), F.lit(DOUBLE)).otherwise(F.lit(HIT)))
        .otherwise(F.lit(HIT)))

    chosen = F.when(soft & (aceless <= 10), soft_action).otherwise(hard_action)
    chosen = F.when((chosen == DOUBLE) & ~can_double, F.lit(HIT)).otherwise(chosen)
    return (F.when(surrender, F.lit(SURRENDER))
            .when(F.coalesce(split, F.lit(False)) & F.lit(splits), F.lit(SPLIT))
            .otherwise(chosen))


def decision_states(cards: DataFrame, actions: DataFrame, bets: DataFrame | None = None) -> DataFrame:
    """Each decision with the player's hand just before it, from one ordered pass over each seat.

    Cards and decisions of a player in a round are merged by time, and the hand is a running
    value over them. ``short_of_money`` is true if the player's bet there left less than
    another such bet; without ``bets`` it is false.
    """
    rank = F.col("card_rank")
    value = card_value(rank)
    rows = actions.select("event_id", *SEAT, "timestamp", "action", "player_hand_value", "dealer_upcard_value",
                          "true_count").unionByName(
        cards.filter(F.col("recipient_type") == "PLAYER").select(
            "table_id", "round_id", F.col("recipient_id").alias("player_id"), "timestamp", "card_rank"),
        allowMissingColumns=True).withColumn("short", F.lit(False))
    if bets is not None:
        rows = rows.unionByName(bets.select(*SEAT, (F.col("bankroll_after") < F.col("bet_amount")).alias("short")),
                                allowMissingColumns=True)
    seat = Window.partitionBy(*SEAT)
    before = seat.orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    running = {
        "cards": F.count("card_rank"), "hard": F.sum(value), "aceless": F.sum(F.when(rank != "ACE", value).otherwise(0)),
        "aces": F.max((rank == "ACE").cast("int")), "low_rank": F.min("card_rank"), "high_rank": F.max("card_rank"),
        "prior_actions": F.count("action")}
    return (rows.withColumns({name: found.over(before) for name, found in running.items()})
            .withColumn("short_of_money", F.max("short").over(seat))
            .filter(F.col("action").isNotNull()).drop("card_rank", "short"))


def strategy_audit(cards: DataFrame, actions: DataFrame, bets: DataFrame | None = None, splits: bool = False
                   ) -> DataFrame:
    """Each decision against the basic-strategy chart, with the player's adherence.

    A decision is not ``judged``, and has no chart action, if the rebuilt hand differs from the
    logged value, as when a card was lost in transit, or if the dealer's up-card is unknown.
    Pairs are split only where ``splits`` are offered.
    """
    st = decision_states(cards, actions, bets)
    soft = (F.col("aces") == 1) & (F.col("hard") + 10 <= 21)
    total = F.when(soft, F.col("hard") + 10).otherwise(F.col("hard"))
    two = F.col("cards") == 2
    pair = two & (F.col("low_rank") == F.col("high_rank"))
    pair_value = F.when(pair, card_value(F.col("low_rank")))
    pair_value = F.when(pair_value < 10, pair_value)
    chart = basic_strategy(total, soft, F.col("aceless"), pair_value, two,
                           F.col("prior_actions") == 0, F.col("dealer_upcard_value"), splits=splits,
                           can_afford_double=~F.col("short_of_money"))
    judged = F.coalesce((total == F.col("player_hand_value")) & F.col("dealer_upcard_value").isNotNull(), F.lit(False))
    rows = st.select(
        "event_id", "player_id", "table_id", "round_id",
        total.cast("int").alias("hand_value"), soft.alias("soft"), pair.alias("pair"),
        "dealer_upcard_value", "true_count", F.col("action").alias("logged_action"), judged.alias("judged"),
        F.when(judged, chart).alias("chart_action"))
    rows = rows.withColumn("follows_chart", F.col("logged_action") == F.col("chart_action"))
    adherence = rows.groupBy("player_id").agg(
        F.avg(F.col("follows_chart").cast("double")).alias("player_adherence"),
        F.count("follows_chart").alias("player_decisions"))
    return rows.join(adherence, "player_id")


def adherence_by_role(decisions: DataFrame, players: DataFrame) -> DataFrame:
    """Per player role: judged decisions, those that follow the chart, their share, and unjudged ones."""
    roles = bounded_broadcast(players.select("player_id", "role"))
    return decisions.join(roles, "player_id", "left").groupBy("role").agg(
        F.count("follows_chart").alias("decisions"), F.count_if("follows_chart").alias("followed"),
        F.avg(F.col("follows_chart").cast("double")).alias("adherence"),
        F.count_if(~F.col("judged")).alias("unjudged"))
