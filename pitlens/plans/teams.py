"""Team detection plans for a reference time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlens.operators import teams
from pitlens.plans.common import as_of_column, minus, stored_anomalies
from pitlens.sinks.tables import upsert_teams
from pitlens.sources import tables

LOOKBACK = "2 HOURS"


def _micro_bets(spark: SparkSession, base: str) -> DataFrame:
    return tables.with_event_time(
        tables.bets(spark, base, ["table_id", "round_id", "player_id", "timestamp"]),
        micros=True)


def flagged_players(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Players with a counting or wonging alert in the two hours before ``as_of``."""
    since = minus(as_of_column(as_of), LOOKBACK)
    return teams.flagged_players(stored_anomalies(spark, base), since)


def co_presence_pairs(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Flagged pairs sharing at least ten rounds at one table."""
    since = minus(as_of_column(as_of), LOOKBACK)
    return teams.co_presence_pairs(_micro_bets(spark, base),
                                   flagged_players(spark, base, as_of), since)


def team_clusters(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """One-hop star clusters of co-present flagged players."""
    return teams.team_clusters(co_presence_pairs(spark, base, as_of), as_of_column(as_of))


def team_accuracy(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Share of each cluster's members on a real team."""
    return teams.team_accuracy(team_clusters(spark, base, as_of),
                               tables.read_table(spark, base, "players"))


def team_detection(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The nine stored columns of each detected team for ``as_of``."""
    clusters = team_clusters(spark, base, as_of)
    accuracy = teams.team_accuracy(clusters, tables.read_table(spark, base, "players"))
    return teams.detected_teams(clusters, accuracy)


def team_components(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Connected teams over the co-presence graph."""
    return teams.team_components(co_presence_pairs(spark, base, as_of))


def team_recall(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Per real team, how many members one cluster placed together."""
    return teams.team_recall(tables.read_table(spark, base, "players"),
                             team_clusters(spark, base, as_of))


def spotter_call_ins(spark: SparkSession, base: str) -> DataFrame:
    """Who was playing each time a player sat down at a favourable count."""
    return teams.spotter_call_ins(
        tables.seats(spark, base, ["table_id", "round_id", "player_id", "true_count"]),
        tables.read_table(spark, base, "bet_events"), tables.read_table(spark, base, "players"))


def pair_correlation_upsert(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Co-presence pairs keyed by pair and window end, as the pair sink stores them."""
    end = as_of_column(as_of)
    return co_presence_pairs(spark, base, as_of).select(
        F.col("player_1").alias("player_id_1"), F.col("player_2").alias("player_id_2"),
        end.alias("window_end"), "shared_rounds")


def refresh_teams(spark: SparkSession, base: str, teams_path: str, as_of=None) -> None:
    """The periodic team job: detect teams for ``as_of`` and upsert them.

    Running it twice for the same ``as_of`` leaves the same table; a
    scheduler calls it every 30 minutes with the new reference time.
    """
    upsert_teams(spark, team_detection(spark, base, as_of), teams_path)


def teams_from_store(spark: SparkSession, anomalies_path: str, event_log_path: str,
                     players: DataFrame, as_of=None) -> DataFrame:
    """Team detection from the stored anomaly table and event log.

    This is the periodic job's input in production: the tables the
    continuous detectors and the feed keep up to date. Bets are the log's
    BET rows, with their microsecond event times.
    """
    end = as_of_column(as_of)
    since = minus(end, LOOKBACK)
    anomalies = spark.read.parquet(anomalies_path)
    log = spark.read.parquet(event_log_path).filter(F.col("event_type") == "BET")
    flagged = teams.flagged_players(anomalies, since)
    pairs = teams.co_presence_pairs(log.select("table_id", "round_id", "player_id",
                                               "event_time"), flagged, since)
    clusters = teams.team_clusters(pairs, end)
    return teams.detected_teams(clusters, teams.team_accuracy(clusters, players))
