"""Alerts that stay right when bets arrive late, however the stream is cut into batches.

Spark's own watermark moves between batches, so which windows a late bet still joins depends
on where a batch ends. Here every event meets the watermark of its own arrival: the latest
event time that arrived before it. Each event is stored once with that watermark, by the hour
of its event time; the hours that a batch touches are then evaluated anew and replace their
alerts. So a late bet can also change or remove an alert, a repeated batch changes nothing,
and a batch costs as much in the evening as in the morning.

Bets that arrive too late for a window are missing from its alerts. A nightly run of
:func:`correct_alerts` finds the windows that missed a bet and corrects their alerts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitlens.functions.columns import event_time_seconds
from pitlens.operators import detectors
from pitlens.operators.monitoring import with_watermark
from pitlens.session import checkpoint_root
from pitlens.sinks.tables import publish, read_if_exists

HOUR = "event_hour"
_EVENT = ["event_id", "event_time", "table_id", "player_id", "true_count"]
_FIELDS = {"bets": [*_EVENT, "bet_amount", "is_shuffle"], "seats": _EVENT}


def _hour(time: F.Column) -> F.Column:
    return F.floor(F.unix_seconds(time) / 3600).cast("int")


def _arrivals(batch: DataFrame, milestones: str, batch_id: int) -> DataFrame:
    """The batch's deliveries with the watermark each of them met.

    What arrived in earlier batches is summed up in two milestones: the latest event time of
    the last arrival, and that of all before it, as rows arriving together don't see each other.
    """
    spark = batch.sparkSession
    rows = batch.withColumns({"arrived_us": F.unix_micros("ingest_ts"),
                              "event_time": event_time_seconds(F.col("timestamp"))})
    known = read_if_exists(spark, milestones)
    if known is not None:
        earlier = known.filter(F.col("batch") < batch_id)
        last = earlier.agg(F.max("batch")).first()[0]
        rows = rows.unionByName(earlier.filter(F.col("batch") == last).drop("batch"), allowMissingColumns=True)
    seen = rows.select("arrived_us", "event_time")
    last_arrival = seen.agg(F.max("arrived_us")).first()[0]
    ends = (seen.groupBy((F.col("arrived_us") == last_arrival).alias("last"))
            .agg(F.max("arrived_us").alias("arrived_us"), F.max("event_time").alias("event_time"))
            .select("arrived_us", "event_time", F.lit(batch_id).alias("batch")))
    publish(spark, ends, milestones, ["batch"])
    return with_watermark(rows).filter(F.col("event_id").isNotNull())


def _store_first_arrivals(arrivals: DataFrame, path: str, fields: list[str]) -> list[int]:
    """Store each event as it first arrived; returns the hours of all events delivered."""
    spark = arrivals.sparkSession
    first = arrivals.groupBy("event_id").agg(
        F.min(F.struct("arrived_us", "watermark", *fields[1:])).alias("e")).select(
        "event_id", "e.watermark", *[f"e.{c}" for c in fields[1:]]).withColumn(HOUR, _hour(F.col("event_time")))
    hours = [row[0] for row in first.select(HOUR).distinct().collect()]  # few, however many events
    stored = read_if_exists(spark, path)
    if stored is not None:  # copies of an event have its time, hence its hour
        first = first.join(stored.filter(F.col(HOUR).isin(hours)).select("event_id"), "event_id", "left_anti")
    first.write.mode("append").partitionBy(HOUR).parquet(path)
    return hours


def _windowed(bets: DataFrame) -> DataFrame:
    """The bets in each of their windows, and whether they came ``in_time`` for it."""
    return bets.filter(~F.col("is_shuffle")).withColumn(
        "window", F.window("event_time", detectors.WINDOW_LENGTH, detectors.WINDOW_SLIDE)).withColumn(
        "in_time", F.col("watermark").isNull() | (F.col("window.end") > F.col("watermark")))


def _evaluate(spark: SparkSession, kind: str, events_path: str, hours: list[int], with_late: bool = False) -> DataFrame:
    """The alerts of the given hours from the stored events, by ``alert_hour``."""
    # A window ends up to half an hour after its first bet, so an hour's alerts need the hour before too.
    events = spark.read.parquet(events_path).filter(F.col(HOUR).isin(sorted({h - back for h in hours for back in (0, 1)})))
    if kind == "seats":
        candidates = detectors.anomaly_candidates(None, None, detectors.detect_wonging(events))
    else:
        windowed = _windowed(events)
        candidates = detectors.window_candidates(detectors.aggregate_window_stats(
            windowed if with_late else windowed.filter("in_time")))
    return detectors.reduce_candidates(candidates).withColumn(
        "alert_hour", _hour(F.col("anomaly_detected_at"))).filter(F.col("alert_hour").isin(hours))


def _store_alerts(alerts: DataFrame, kind: str, alerts_path: str, hours: list[int]) -> None:
    """Replace the stored alerts of the given hours."""
    spark = alerts.sparkSession
    # A row without a player for each hour, so that an hour whose last alert went is replaced too.
    marks = spark.createDataFrame([(h,) for h in hours], "alert_hour int")
    rows = alerts.unionByName(marks, allowMissingColumns=True).withColumn("source", F.lit(kind))
    publish(spark, rows.repartition("alert_hour"), alerts_path, ["source", "alert_hour"])


def start_alert_feed(deliveries: DataFrame, kind: str, store: str, checkpoint: str, trigger: dict | None = None
                     ) -> StreamingQuery:
    """Keep the alerts of a topic up to date; ``kind`` is ``bets`` or ``seats``.

    ``deliveries`` is the topic as a stream with its declared schema, batch after batch in
    order of arrival. Read the alerts of both topics with :func:`read_alerts`.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        folder = f"{checkpoint_root(spark)}/arrivals-{uuid.uuid4().hex}"
        _arrivals(batch, f"{store}/{kind}_milestones", batch_id).write.parquet(folder)
        hours = _store_first_arrivals(spark.read.parquet(folder), f"{store}/{kind}", _FIELDS[kind])
        touched = sorted({h + more for h in hours for more in ((0, 1) if kind == "bets" else (0,))})
        _store_alerts(_evaluate(spark, kind, f"{store}/{kind}", touched), kind, f"{store}/alerts", touched)

    writer = deliveries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    """The anomaly table of both topics."""
    return spark.read.parquet(f"{store}/alerts").filter("player_id IS NOT NULL").select(*detectors.ANOMALY_COLUMNS)


def correct_alerts(spark: SparkSession, store: str, since: dt.datetime | None = None) -> DataFrame:
    """Correct the stored alerts that late bets made wrong; returns every alert with its ``status``.

    ``confirmed`` alerts were right, ``changed`` ones had other values, ``missed`` ones were not
    raised and ``false`` ones should not have been. Only hours in which a bet came too late for a
    window are evaluated anew, and only those with a wrong alert are written, so a second run
    changes nothing. ``since`` leaves out the hours before it. If a later batch brings events of a
    corrected hour, the feed judges that hour by arrival again until the next run.
    """
    first = int(since.replace(tzinfo=since.tzinfo or dt.timezone.utc).timestamp()) // 3600 if since else None
    live = spark.read.parquet(f"{store}/alerts").filter("player_id IS NOT NULL")
    bets = spark.read.parquet(f"{store}/bets").filter("watermark > event_time")  # others missed no window
    if first is not None:
        live, bets = live.filter(F.col("alert_hour") >= first), bets.filter(F.col(HOUR) >= first - 1)
    ends = _windowed(bets).filter("NOT in_time").select(_hour(F.col("window.end")).alias("hour")).distinct()
    hours = sorted(row.hour for row in ends.collect() if first is None or row.hour >= first)

    key = detectors.ANOMALY_KEY
    values = F.struct(*[c for c in detectors.ANOMALY_COLUMNS if c not in key])
    doubtful = (F.col("source") == "bets") & F.col("alert_hour").isin(hours)
    columns = [*key, "alert_hour"]
    right = live.filter(~doubtful).select(*columns, values.alias("correct")).union(
        _evaluate(spark, "bets", f"{store}/bets", hours, with_late=True).select(*columns, values.alias("correct")))
    both = live.select(*columns, values.alias("live")).unionByName(right, allowMissingColumns=True)
    compared = both.groupBy(*columns).agg(F.max("live").alias("live"), F.max("correct").alias("correct")).withColumn(
        "status", F.when(F.col("live").isNull(), "missed").when(F.col("correct").isNull(), "false")
        .when(F.col("live").eqNullSafe(F.col("correct")), "confirmed").otherwise("changed"))
    folder = f"{checkpoint_root(spark)}/corrections-{uuid.uuid4().hex}"
    compared.write.parquet(folder)  # the stored alerts are about to change
    compared = spark.read.parquet(folder)

    wrong = sorted(row[0] for row in compared.filter("status != 'confirmed'").select("alert_hour").distinct().collect())
    if wrong:
        corrected = compared.filter(F.col("alert_hour").isin(wrong) & F.col("correct").isNotNull()
                                    & (F.col("anomaly_type") != detectors.WONGING))
        _store_alerts(corrected.select(*key, "correct.*", "alert_hour"), "bets", f"{store}/alerts", wrong)
    return compared.select(*key, "status", F.col("live.anomaly_confidence").alias("live_confidence"),
                           F.col("correct.anomaly_confidence").alias("correct_confidence"))
