"""Dashboard report plans over the anomaly table, the event log and players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlens.operators import feed, reports
from pitlens.plans.common import event_log, report_alerts, stored_anomalies
from pitlens.plans.teams import team_detection
from pitlens.sources import tables


def total_anomalies(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Number of stored alerts in the last 24 hours."""
    return reports.total_anomalies(report_alerts(spark, base, as_of))


def unique_flagged_players(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Distinct players with a stored alert in the last 24 hours."""
    return reports.unique_flagged_players(report_alerts(spark, base, as_of))


def high_confidence_alerts(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Stored alerts above 0.80 confidence in the last 24 hours."""
    return reports.high_confidence_alerts(report_alerts(spark, base, as_of))


def average_confidence(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Mean stored confidence in the last 24 hours, as a percentage."""
    return reports.average_confidence(report_alerts(spark, base, as_of))


def anomalies_by_type(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Alert counts per detector in the last 24 hours, in one row."""
    return reports.anomalies_by_type(report_alerts(spark, base, as_of))


def detection_accuracy(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Precision of each detector against the players' known roles."""
    return reports.detection_accuracy(report_alerts(spark, base, as_of),
                                      tables.read_table(spark, base, "players"))


def threat_queue(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Flagged players ranked by threat score."""
    state = feed.latest_player_state(event_log(spark, base))
    return reports.threat_queue(report_alerts(spark, base, as_of),
                                tables.read_table(spark, base, "players"), state)


def top_threats(spark: SparkSession, base: str, k: int = 20, as_of=None) -> DataFrame:
    """The ``k`` highest threat scores with their rank."""
    return reports.top_threats(threat_queue(spark, base, as_of), k)


def team_report(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Detected teams with readable lists of real teams and members."""
    return reports.team_report(team_detection(spark, base, as_of))


def detection_recall(spark: SparkSession, base: str) -> DataFrame:
    """Per known role, how many players drew each type of alert."""
    return reports.detection_recall(stored_anomalies(spark, base),
                                    tables.read_table(spark, base, "players"))
