"""Card-level audits: shoes, the running count, hand values and dealer play.

Cards are ``card_dealt`` events with ``timestamp`` (epoch microseconds),
``table_id``, ``round_id``, ``recipient_type``, ``recipient_id``,
``hand_index``, ``card_rank``, ``hand_value_after``, ``true_count`` and
``cards_remaining``. Work per shoe or per round runs in windows keyed by
shoe or round, which are bounded by the size of a shoe; work per table goes
through the bucketed helpers in :mod:`pitlens.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlens.functions.columns import card_value, hilo_tag, latest
from pitlens.operators.joins import bounded_broadcast
from pitlens.operators.sequence import with_previous, with_running_count

CARDS_PER_DECK = 52
HAND = ["table_id", "round_id", "recipient_id", "hand_index"]


def shoe_segments(cards: DataFrame, game_tables: DataFrame) -> DataFrame:
    """Shoe number, penetration and whether a shuffle was due, per card.

    A shoe starts at a table's first card and wherever ``cards_remaining``
    rises over the card before it.
    """
    seq = with_previous(cards, ["table_id"], "cards_remaining", "prev_remaining")
    seq = seq.withColumn(
        "new_shoe", F.col("prev_remaining").isNull()
        | (F.col("cards_remaining") > F.col("prev_remaining")))
    seq = with_running_count(seq, ["table_id"], "new_shoe", "shoe_number")
    dims = bounded_broadcast(game_tables.select("table_id", "num_decks", "penetration"))
    joined = seq.join(dims, "table_id", "left")
    size = F.col("num_decks") * CARDS_PER_DECK
    pen = (size - F.col("cards_remaining")) / size
    return joined.withColumn("penetration_setting", F.col("penetration")).withColumn(
        "penetration", pen.cast("double")).withColumn(
        "shuffle_due", F.col("penetration") >= F.col("penetration_setting").cast("double"))


def running_true_count(segments: DataFrame) -> DataFrame:
    """High-low running and true count per card, against the logged count."""
    shoe = (Window.partitionBy("table_id", "shoe_number").orderBy("timestamp", "event_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    decks = F.bround(F.col("cards_remaining") / F.lit(26.0), 0) / F.lit(2.0)
    df = segments.withColumn("running_count", F.sum(hilo_tag(F.col("card_rank"))).over(shoe)
                             .cast("bigint")).withColumn("decks_left", decks)
    true = F.when(F.col("decks_left") == 0, F.lit(0.0)).otherwise(
        F.col("running_count") / F.col("decks_left"))
    return df.withColumn("recomputed_true_count", true).select(
        "event_id", "table_id", "shoe_number", "running_count", "decks_left",
        F.col("recomputed_true_count").alias("true_count"),
        F.col("true_count").alias("logged_true_count"),
        (F.col("true_count") - F.col("recomputed_true_count")).alias("count_diff"),
    )


def count_drift_by_shoe(counts: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Per shoe: cards, largest and mean absolute drift of the logged count."""
    diff = F.abs(F.col("count_diff"))
    agg = counts.groupBy("table_id", "shoe_number").agg(
        F.count(F.lit(1)).alias("cards"),
        F.max(diff).alias("max_abs_diff"),
        F.avg(diff).alias("mean_abs_diff"),
    )
    return agg.withColumn("drifted",
                          F.coalesce(F.col("max_abs_diff") > tolerance, F.lit(False)))


def _hand_value(hard: F.Column, has_ace: F.Column) -> tuple[F.Column, F.Column]:
    soft = has_ace & (hard + 10 <= 21)
    return F.when(soft, hard + 10).otherwise(hard).cast("int"), soft


def hand_totals(cards: DataFrame, **more: Column) -> DataFrame:
    """Value, soft, blackjack, bust and pair for each dealt hand, then ``more`` aggregates of its cards."""
    agg = cards.groupBy(*HAND).agg(
        F.count(F.lit(1)).alias("cards"),
        F.sum(card_value(F.col("card_rank"))).alias("hard"),
        F.max((F.col("card_rank") == "ACE").cast("int")).alias("aces"),
        F.min("card_rank").alias("low_rank"),
        F.max("card_rank").alias("high_rank"),
        *[column.alias(name) for name, column in more.items()],
    )
    value, soft = _hand_value(F.col("hard"), F.col("aces") == 1)
    return agg.select(
        *HAND, "cards",
        value.alias("value"), soft.alias("soft"),
        ((F.col("cards") == 2) & (value == 21) & (F.col("hand_index") == 0)).alias("blackjack"),
        (value > 21).alias("bust"),
        ((F.col("cards") == 2) & (F.col("low_rank") == F.col("high_rank"))).alias("pair"),
        *more,
    )


def dealer_rule_audit(cards: DataFrame, outcomes: DataFrame, stand_on: int = 17) -> DataFrame:
    """Rounds where the dealer drew at ``stand_on`` or more, or stopped short.

    Stopping short means finishing below ``stand_on`` while some player hand
    was still live (an outcome other than bust, surrender or blackjack).
    """
    dealer = cards.filter(F.col("recipient_type") == "DEALER")
    order = Window.partitionBy("table_id", "round_id").orderBy("timestamp", "event_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    v = card_value(F.col("card_rank"))
    df = (dealer.withColumn("card_no", F.row_number().over(order))
          .withColumn("hard_before", F.coalesce(F.sum(v).over(before), F.lit(0)))
          .withColumn("ace_before", F.coalesce(
              F.max((F.col("card_rank") == "ACE").cast("int")).over(before), F.lit(0)) == 1))
    value_before, _ = _hand_value(F.col("hard_before"), F.col("ace_before"))
    df = df.withColumn("value_before", value_before)
    rounds = df.groupBy("table_id", "round_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.sum(v).alias("hard"),
        F.max((F.col("card_rank") == "ACE").cast("int")).alias("aces"),
        F.max(((F.col("card_no") >= 3) & (F.col("value_before") >= stand_on)).cast("int"))
        .alias("drew_high"),
    )
    final, _ = _hand_value(F.col("hard"), F.col("aces") == 1)
    live = (outcomes.filter(~F.col("result").isin("bust", "surrender", "blackjack"))
            .select("table_id", "round_id").distinct().withColumn("live", F.lit(True)))
    joined = rounds.join(live, ["table_id", "round_id"], "left")
    blackjack = (F.col("cards") == 2) & (final == 21)
    out = joined.select(
        "table_id", "round_id", final.alias("final_value"),
        (F.col("drew_high") == 1).alias("drew_at_or_above"),
        (F.coalesce(F.col("live"), F.lit(False)) & (final < stand_on) & ~blackjack)
        .alias("stopped_below"),
    )
    return out.filter(F.col("drew_at_or_above") | F.col("stopped_below"))


def dealer_upcard_bust_rate(cards: DataFrame) -> DataFrame:
    """How often the dealer busts for each up-card, over hands of three or more cards."""
    dealer = cards.filter(F.col("recipient_id") == "HOUSE")
    hands = hand_totals(dealer).filter(F.col("cards") >= 3)
    upcards = dealer.groupBy("table_id", "round_id").agg(
        F.min(F.struct("timestamp", "event_id", "card_rank")).alias("first"))
    ups = upcards.select("table_id", "round_id",
                         card_value(F.col("first.card_rank")).alias("upcard_value"))
    joined = hands.join(ups, ["table_id", "round_id"])
    return (joined.groupBy("upcard_value").agg(
        F.count(F.lit(1)).alias("hands"), F.count_if("bust").alias("busts"))
        .withColumn("bust_rate", F.col("busts") / F.col("hands"))
        .filter(F.col("upcard_value").isNotNull())
        .orderBy("upcard_value"))


def card_gap_audit(cards: DataFrame) -> DataFrame:
    """Hands whose recomputed total disagrees with the last logged running total.

    Each dealt card logs the hand's value after it; when a frame is lost in
    transit, the cards that did arrive add up to less than the last logged
    value. Such hands cannot be settled or audited from the cards alone, and
    their count per table shows how much of the shared topic is lost.
    """
    hands = hand_totals(cards, last=latest("hand_value_after")).dropna(subset=HAND)
    logged = F.col("last.hand_value_after")
    return hands.filter(logged.isNotNull() & (logged != F.col("value"))).select(
        *HAND, "cards",
        F.col("value").alias("recomputed_value"), logged.cast("int").alias("logged_value"),
        (logged - F.col("value")).cast("int").alias("value_gap"))
