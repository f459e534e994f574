"""Advantage-play detectors and the merged anomaly table.

The counting and spread detectors share one sliding-window aggregate per
player, table and window. ``window`` fans each bet into its six windows
before the partial aggregate, so the shuffle carries one partial row per
group and map task, not six copies of each bet, and a busy table is combined
map-side. Correlation uses population moments (``covar_pop``/``var_pop``),
which are numerically stable and mergeable, and never ``corr``, which fails on
flat bettors under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlens.functions.columns import is_finite, pearson, stored_decimal

CARD_COUNTING = "CARD_COUNTING"
HIGH_BET_SPREAD = "HIGH_BET_SPREAD"
WONGING = "WONGING_ENTRY_ANOMALY"

WINDOW_LENGTH = "30 minutes"
WINDOW_SLIDE = "5 minutes"


def windowed_bets(bets: DataFrame, length: str = WINDOW_LENGTH,
                  slide: str = WINDOW_SLIDE) -> DataFrame:
    """Non-shuffle bets fanned out to each sliding window that holds them."""
    return bets.filter(~F.col("is_shuffle")).select(
        "event_id", "player_id", "table_id", "bet_amount", "true_count",
        F.window("event_time", length, slide).alias("window"))


def aggregate_window_stats(windowed: DataFrame) -> DataFrame:
    """Count, moments, extremes and NaN flags per player, table and window."""
    bet, count = F.col("bet_amount"), F.col("true_count")
    return windowed.groupBy("player_id", "table_id", "window").agg(
        F.count(F.lit(1)).alias("bets"),
        F.covar_pop(bet, count).alias("cov"),
        F.var_pop(bet).alias("var_bet"),
        F.var_pop(count).alias("var_count"),
        F.max(bet).alias("max_bet"),
        F.min(bet).alias("min_bet"),
        F.max(F.isnan(bet).cast("int")).alias("nan_bet"),
        F.max(F.isnan(count).cast("int")).alias("nan_count"),
    )


def window_bet_stats(bets: DataFrame, length: str = WINDOW_LENGTH,
                     slide: str = WINDOW_SLIDE) -> DataFrame:
    """Per player, table and sliding window: count, moments, extremes, NaN flags.

    ``bets`` are distinct and carry ``event_time`` (whole seconds); shuffle
    bets are dropped before the window fan-out.
    """
    return aggregate_window_stats(windowed_bets(bets, length, slide))


def card_counting_from_stats(stats: DataFrame, min_bets: int = 20,
                             threshold: float = 0.5) -> DataFrame:
    r = pearson(F.col("cov"), F.col("var_bet"), F.col("var_count"))
    return (
        stats.filter((F.col("bets") >= min_bets) & (F.col("nan_bet") == 0)
                     & (F.col("nan_count") == 0))
        .withColumn("r", r)
        .filter(is_finite(F.col("r")) & (F.col("r") > threshold))
        .select(
            "player_id", "table_id",
            F.lit(CARD_COUNTING).alias("anomaly_type"),
            F.least((F.col("r") - F.lit(threshold)) / F.lit(0.3), F.lit(1.0))
            .alias("anomaly_confidence"),
            F.col("window.end").alias("anomaly_detected_at"),
            F.col("r").alias("count_corr"),
        )
    )


def bet_spread_from_stats(stats: DataFrame, min_bets: int = 5, threshold: float = 8.0,
                          divisor: float = 20.0) -> DataFrame:
    spread = F.when(F.col("min_bet") != 0, F.col("max_bet") / F.col("min_bet"))
    return (
        stats.filter((F.col("bets") >= min_bets) & (F.col("nan_bet") == 0))
        .withColumn("spread", spread)
        .filter(is_finite(F.col("spread")) & (F.col("spread") >= threshold))
        .select(
            "player_id", "table_id",
            F.lit(HIGH_BET_SPREAD).alias("anomaly_type"),
            F.least(F.col("spread") / F.lit(divisor), F.lit(1.0)).alias("anomaly_confidence"),
            F.col("window.end").alias("anomaly_detected_at"),
            F.col("spread").alias("bet_spread"),
            F.col("spread").alias("z_score"),
        )
    )


def detect_card_counting(bets: DataFrame, length: str = WINDOW_LENGTH,
                         slide: str = WINDOW_SLIDE, min_bets: int = 20,
                         threshold: float = 0.5) -> DataFrame:
    """Players whose bet follows the true count within a window at one table."""
    return card_counting_from_stats(window_bet_stats(bets, length, slide), min_bets, threshold)


def detect_bet_spread(bets: DataFrame, length: str = WINDOW_LENGTH,
                      slide: str = WINDOW_SLIDE, min_bets: int = 5,
                      threshold: float = 8.0, divisor: float = 20.0) -> DataFrame:
    """Players whose largest bet is many times their smallest within a window."""
    return bet_spread_from_stats(window_bet_stats(bets, length, slide), min_bets, threshold,
                                 divisor)


def detect_wonging(seats: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Each seat taken at a favourable true count; stateless, so late rows count."""
    tc = F.col("true_count")
    return seats.filter(~F.isnan(tc) & (tc >= threshold)).select(
        "event_id", "player_id", "table_id",
        F.lit(WONGING).alias("anomaly_type"),
        F.least(tc / F.lit(2.0), F.lit(1.0)).alias("anomaly_confidence"),
        F.col("event_time").alias("anomaly_detected_at"),
        tc.alias("wonging_score"),
    )


ANOMALY_KEY = ["player_id", "anomaly_type", "anomaly_detected_at"]

ANOMALY_COLUMNS = [
    "player_id", "anomaly_type", "anomaly_detected_at", "anomaly_confidence", "bet_spread",
    "z_score", "bet_change_rate", "wonging_score", "count_corr", "team_correlation",
]


def anomaly_candidates(counting: DataFrame | None, spread: DataFrame | None,
                       wonging: DataFrame | None) -> DataFrame:
    """Detector rows in one shape: key, confidence, ranking metric, tie-breaker, metrics."""
    parts = []
    if counting is not None:
        parts.append(counting.select(
            *ANOMALY_KEY, "anomaly_confidence", F.col("count_corr").alias("metric"),
            F.col("table_id").alias("tie"), "count_corr",
            F.lit(None).cast("double").alias("bet_spread"),
            F.lit(None).cast("double").alias("z_score"),
            F.lit(None).cast("double").alias("wonging_score")))
    if spread is not None:
        parts.append(spread.select(
            *ANOMALY_KEY, "anomaly_confidence", F.col("bet_spread").alias("metric"),
            F.col("table_id").alias("tie"),
            F.lit(None).cast("double").alias("count_corr"), "bet_spread", "z_score",
            F.lit(None).cast("double").alias("wonging_score")))
    if wonging is not None:
        parts.append(wonging.select(
            *ANOMALY_KEY, "anomaly_confidence", F.col("wonging_score").alias("metric"),
            F.concat_ws("/", "table_id", "event_id").alias("tie"),
            F.lit(None).cast("double").alias("count_corr"),
            F.lit(None).cast("double").alias("bet_spread"),
            F.lit(None).cast("double").alias("z_score"), "wonging_score"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def window_candidates(stats: DataFrame, min_counting_bets: int = 20,
                      counting_threshold: float = 0.5, min_spread_bets: int = 5,
                      spread_threshold: float = 8.0, spread_divisor: float = 20.0) -> DataFrame:
    """Counting and spread alerts of one window aggregate, in the candidate shape.

    Both detectors read the same aggregate row; the alerts it raises are
    built as an array and exploded, so the bets are scanned and aggregated
    once for the two detectors.
    """
    clean = (F.col("nan_bet") == 0)
    r = pearson(F.col("cov"), F.col("var_bet"), F.col("var_count"))
    counting_ok = ((F.col("bets") >= min_counting_bets) & clean & (F.col("nan_count") == 0)
                   & is_finite(r) & (r > counting_threshold))
    spread = F.when(F.col("min_bet") != 0, F.col("max_bet") / F.col("min_bet"))
    spread_ok = ((F.col("bets") >= min_spread_bets) & clean & is_finite(spread)
                 & (spread >= spread_threshold))
    none = F.lit(None).cast("double")

    def alert(kind: str, confidence, metric, count_corr, bet_spread):
        return F.struct(F.lit(kind).alias("anomaly_type"),
                        confidence.alias("anomaly_confidence"), metric.alias("metric"),
                        count_corr.alias("count_corr"), bet_spread.alias("bet_spread"))

    alerts = F.filter(F.array(
        F.when(F.coalesce(counting_ok, F.lit(False)), alert(
            CARD_COUNTING,
            F.least((r - F.lit(counting_threshold)) / F.lit(0.3), F.lit(1.0)), r, r, none)),
        F.when(F.coalesce(spread_ok, F.lit(False)), alert(
            HIGH_BET_SPREAD, F.least(spread / F.lit(spread_divisor), F.lit(1.0)), spread,
            none, spread)),
    ), lambda a: a.isNotNull())
    exploded = stats.select("player_id", "table_id",
                            F.col("window.end").alias("anomaly_detected_at"),
                            F.explode(alerts).alias("a"))
    return exploded.select(
        "player_id", F.col("a.anomaly_type").alias("anomaly_type"), "anomaly_detected_at",
        F.col("a.anomaly_confidence").alias("anomaly_confidence"),
        F.col("a.metric").alias("metric"), F.col("table_id").alias("tie"),
        F.col("a.count_corr").alias("count_corr"), F.col("a.bet_spread").alias("bet_spread"),
        F.col("a.bet_spread").alias("z_score"), none.alias("wonging_score"))


def reduce_candidates(candidates: DataFrame) -> DataFrame:
    """One stored row per (player, type, detection time), with storage precision.

    Where several tables or seats share a key, the highest confidence wins,
    then the highest metric. The reduction is a ``max`` over a struct: a
    partial aggregate, so a hot key is combined on the map side.
    """
    best = candidates.groupBy(*ANOMALY_KEY).agg(
        F.max(F.struct("anomaly_confidence", "metric", "tie", "count_corr", "bet_spread",
                       "z_score", "wonging_score")).alias("best"))
    return to_storage(best.select(*ANOMALY_KEY, "best.*"))


def anomaly_rows(counting: DataFrame | None, spread: DataFrame | None,
                 wonging: DataFrame | None) -> DataFrame:
    """Detector alerts reduced to the stored anomaly table's key and precision."""
    return reduce_candidates(anomaly_candidates(counting, spread, wonging))


def to_storage(df: DataFrame) -> DataFrame:
    """Cast detector doubles to the anomaly table's decimals, half away from zero."""
    return df.select(
        "player_id", "anomaly_type", "anomaly_detected_at",
        stored_decimal(F.col("anomaly_confidence"), 3, 2).alias("anomaly_confidence"),
        stored_decimal(F.col("bet_spread"), 8, 2).alias("bet_spread"),
        stored_decimal(F.col("z_score"), 10, 4).alias("z_score"),
        F.lit(None).cast("decimal(5,4)").alias("bet_change_rate"),
        stored_decimal(F.col("wonging_score"), 5, 2).alias("wonging_score"),
        stored_decimal(F.col("count_corr"), 8, 4).alias("count_corr"),
        F.lit(None).cast("decimal(3,2)").alias("team_correlation"),
    )


def all_detectors(bets: DataFrame, seats: DataFrame) -> DataFrame:
    """The three detectors over typed bets and seats, merged for storage.

    The two window detectors read a single shared aggregate.
    """
    candidates = window_candidates(window_bet_stats(bets)).unionByName(
        anomaly_candidates(None, None, detect_wonging(seats)))
    return reduce_candidates(candidates)
