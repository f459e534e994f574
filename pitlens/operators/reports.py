"""Dashboard reports over the stored anomaly table, the event log and players."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitlens.operators.detectors import CARD_COUNTING, HIGH_BET_SPREAD, WONGING

# Roles a correct alert of each type may point at.
CORRECT_ROLES = {
    CARD_COUNTING: ("advantage", "back_counter", "spotter", "big_player"),
    HIGH_BET_SPREAD: ("advantage", "back_counter"),
    WONGING: ("advantage", "big_player", "back_counter"),
}


def in_range(anomalies: DataFrame, start, end) -> DataFrame:
    """Stored alerts detected in ``[start, end]``."""
    return anomalies.filter(F.col("anomaly_detected_at").between(start, end))


def total_anomalies(alerts: DataFrame) -> DataFrame:
    return alerts.agg(F.count(F.lit(1)).alias("total"))


def unique_flagged_players(alerts: DataFrame) -> DataFrame:
    return alerts.agg(F.countDistinct("player_id").alias("players"))


def high_confidence_alerts(alerts: DataFrame, above: float = 0.8) -> DataFrame:
    return alerts.agg(
        F.count_if(F.col("anomaly_confidence") > F.lit(above).cast("decimal(3,2)"))
        .alias("alerts"))


def average_confidence(alerts: DataFrame) -> DataFrame:
    return alerts.agg(
        (F.avg(F.col("anomaly_confidence").cast("double")) * 100).alias("avg_confidence_pct"))


def anomalies_by_type(alerts: DataFrame) -> DataFrame:
    t = F.col("anomaly_type")
    return alerts.agg(
        F.count_if(t == CARD_COUNTING).alias("card_counting"),
        F.count_if(t == HIGH_BET_SPREAD).alias("bet_spread"),
        F.count_if(t == WONGING).alias("wonging"),
    )


def correct_role(anomaly_type: F.Column, role: F.Column) -> F.Column:
    """Whether an alert of ``anomaly_type`` points at a player of a matching role."""
    expr = F.lit(False)
    for kind, roles in CORRECT_ROLES.items():
        expr = F.when(anomaly_type == kind, F.coalesce(role.isin(*roles), F.lit(False))) \
            .otherwise(expr)
    return expr


def detection_accuracy(alerts: DataFrame, players: DataFrame) -> DataFrame:
    """Precision of each detector against known roles, as percentages."""
    roles = players.select("player_id", "role")
    joined = alerts.join(roles, "player_id", "left").withColumn(
        "correct", correct_role(F.col("anomaly_type"), F.col("role")))

    def precision(kind: str) -> F.Column:
        total = F.count_if(F.col("anomaly_type") == kind)
        right = F.count_if((F.col("anomaly_type") == kind) & F.col("correct"))
        pct = F.when(total > 0, F.round(right.cast("decimal(20,0)") * 100 / total, 2))
        return pct.cast("decimal(5,2)")

    return joined.agg(
        precision(CARD_COUNTING).alias("card_counting_precision"),
        precision(HIGH_BET_SPREAD).alias("bet_spread_precision"),
        precision(WONGING).alias("wonging_precision"),
    )


def threat_queue(alerts: DataFrame, players: DataFrame, state: DataFrame) -> DataFrame:
    """Flagged known players ranked by alert count, top confidence and winnings."""
    per_player = alerts.groupBy("player_id").agg(
        F.array_join(F.array_sort(F.collect_set("anomaly_type")), ", ").alias("anomaly_types"),
        F.count(F.lit(1)).alias("anomaly_count"),
        F.max("anomaly_confidence").alias("highest_confidence"),
    )
    dims = players.select("player_id", "player_name", "initial_bankroll")
    joined = (per_player.join(dims, "player_id")
              .join(state.select("player_id", "current_table", "bankroll_after"),
                    "player_id", "left"))
    profit = (F.col("bankroll_after") - F.col("initial_bankroll")).cast("decimal(13,2)")
    raw = (F.col("highest_confidence").cast("double") * F.col("anomaly_count")
           * F.greatest(F.coalesce(F.col("net_profit").cast("double"), F.lit(0.0)), F.lit(0.0)))
    return (joined.withColumn("net_profit", profit)
            .withColumn("threat_score", F.round(F.log10(F.greatest(raw, F.lit(1.0))), 2))
            .select("player_id", "player_name", "current_table", "anomaly_types",
                    "anomaly_count", "highest_confidence", "net_profit", "threat_score")
            .orderBy(F.col("threat_score").desc(), F.col("player_id")))


def top_threats(queue: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` rows of the threat queue with their rank.

    ``limit`` after ``orderBy`` plans as a top-k: each task keeps its best
    ``k`` rows and only those reach the final merge.
    """
    top = queue.select("player_id", "threat_score", "anomaly_count").limit(k)
    # The window sees at most k rows, so ranking them in one task is bounded.
    order = Window.orderBy(F.col("threat_score").desc(), F.col("player_id"))
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", "player_id", "threat_score", "anomaly_count")


def team_report(teams: DataFrame) -> DataFrame:
    return teams.select(
        "detected_team_id", "team_detection_accuracy", "member_count", "team_correlation",
        F.array_join("actual_team_names", ", ").alias("actual_teams"),
        F.array_join("player_ids", ", ").alias("members"),
    )


def detection_recall(anomalies: DataFrame, players: DataFrame) -> DataFrame:
    """Per known role: players, and how many drew at least one alert of each type."""
    kinds = anomalies.select("player_id", "anomaly_type").distinct()
    flags = kinds.groupBy("player_id").agg(
        F.max((F.col("anomaly_type") == CARD_COUNTING).cast("int")).alias("cc"),
        F.max((F.col("anomaly_type") == HIGH_BET_SPREAD).cast("int")).alias("bs"),
        F.max((F.col("anomaly_type") == WONGING).cast("int")).alias("wg"),
    )
    joined = players.select("player_id", "role").join(flags, "player_id", "left")
    return joined.groupBy("role").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("cc") == 1).alias("flagged_card_counting"),
        F.count_if(F.col("bs") == 1).alias("flagged_bet_spread"),
        F.count_if(F.col("wg") == 1).alias("flagged_wonging"),
    )


def numbered_incidents(alerts: DataFrame, gap: str = "30 MINUTES") -> DataFrame:
    """Alerts with the number of their incident at the player's table, from 1.

    An alert detected at most ``gap`` after the one before it belongs to the same incident.
    """
    order = Window.partitionBy("player_id", "table_id").orderBy("anomaly_detected_at")
    at = F.col("anomaly_detected_at")
    starts = F.coalesce(at > F.lag(at).over(order) + F.expr(f"INTERVAL {gap}"), F.lit(True))
    return alerts.withColumn("starts", starts.cast("int")).withColumn("incident", F.sum("starts").over(order)).drop(
        "starts")


def alert_incidents(alerts: DataFrame, gap: str = "30 MINUTES") -> DataFrame:
    """Alerts of one player at one table merged into incidents."""
    at = F.col("anomaly_detected_at")
    return (numbered_incidents(alerts, gap)
            .groupBy("player_id", "table_id", "incident").agg(
                F.min(at).alias("started_at"), F.max(at).alias("ended_at"),
                F.count(F.lit(1)).alias("alerts"),
                F.array_sort(F.collect_set("anomaly_type")).alias("anomaly_types"),
                F.max("anomaly_confidence").alias("peak_confidence"))
            .drop("incident"))
