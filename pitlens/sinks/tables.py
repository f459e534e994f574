"""Keyed Parquet tables: upserts and insert-if-absent, safe to replay.

The event log and the quarantine only grow: a batch adds the rows whose key is not
stored yet, and stored files stay as they are. For the other tables, as
Parquet has no MERGE, each write reads the stored rows of the partitions
a batch touches, merges them with the batch, stages the result (cutting
the lineage to the files about to be replaced) and overwrites just those
partitions (dynamic partition overwrite). Every merge is a deterministic
reduction of stored and new rows, so writing the same batch twice leaves the
table as writing it once, which is what a stream restarted from its
checkpoint does with its last uncommitted batch.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlens.operators.detectors import ANOMALY_COLUMNS, ANOMALY_KEY, to_storage
from pitlens.session import checkpoint_root


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None while nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _touched(stored: DataFrame, batch: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Stored rows of the partitions present in ``batch``.

    A batch touches a few partition values (detector types, days), so they
    are read on the driver and applied as a literal filter: the scan is
    pruned when planned and never opens files of other partitions, which a
    concurrent writer of another detector type may be replacing.
    """
    values = [tuple(r) for r in batch.select(*partition_cols).distinct().collect()]
    if not values:
        return stored.limit(0)
    cond = None
    for value in values:
        match = None
        for col, v in zip(partition_cols, value):
            term = F.col(col) == F.lit(v)
            match = term if match is None else match & term
        cond = match if cond is None else cond | match
    return stored.filter(cond)


def publish(spark: SparkSession, merged: DataFrame, path: str,
            partition_cols: list[str] | None) -> None:
    """Replace the partitions of ``merged`` (or the whole table) at ``path``."""
    staged = f"{checkpoint_root(spark)}/staged-{uuid.uuid4().hex}"
    merged.write.parquet(staged)
    writer = spark.read.schema(merged.schema).parquet(staged).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(staged)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str], time: str,
               day: str = "event_date") -> None:
    """Append the rows whose ``key`` is not stored yet, in partitions by the day of ``time``.

    Stored files are never rewritten, and a batch written again adds nothing.
    Rows with equal keys must fall on the same day.
    """
    new = rows.dropDuplicates(key).withColumn(day, F.to_date(time))
    stored = read_if_exists(spark, path)
    if stored is not None:
        new = new.join(_touched(stored, new, [day]).select(*key), key, "left_anti").select(*new.columns)
    new.write.mode("append").partitionBy(day).parquet(path)


# Stored anomaly rows keep the raw ranking values next to the rounded
# decimals, so merges across batches choose the same winner a full replay does.
ANOMALY_RANK = ["rank_confidence", "rank_metric", "rank_tie"]
ANOMALY_PARTITIONS = ["anomaly_type", "detected_date"]


def upsert_anomalies(spark: SparkSession, candidates: DataFrame, path: str) -> None:
    """Merge detector rows into the anomaly table at ``path``.

    ``candidates`` comes from :func:`pitlens.operators.detectors.anomaly_candidates`.

    One row per (player, type, detection time): the highest confidence wins,
    then the highest metric, whichever batch it came in.
    """
    new = candidates.select(
        *ANOMALY_KEY,
        F.struct(F.col("anomaly_confidence").alias("rank_confidence"),
                 F.col("metric").alias("rank_metric"), F.col("tie").alias("rank_tie"),
                 "count_corr", "bet_spread", "z_score", "wonging_score").alias("best"),
    ).withColumn("detected_date", F.to_date("anomaly_detected_at"))
    stored = read_if_exists(spark, path)
    if stored is not None:
        old = _touched(stored, new, ANOMALY_PARTITIONS).select(
            *ANOMALY_KEY,
            F.struct(*[F.col(c) for c in ANOMALY_RANK],
                     F.col("raw_count_corr").alias("count_corr"),
                     F.col("raw_bet_spread").alias("bet_spread"),
                     F.col("raw_z_score").alias("z_score"),
                     F.col("raw_wonging_score").alias("wonging_score")).alias("best"),
            "detected_date")
        new = new.unionByName(old)
    best = new.groupBy(*ANOMALY_KEY, "detected_date").agg(F.max("best").alias("best"))
    flat = best.select(*ANOMALY_KEY, "detected_date",
                       F.col("best.rank_confidence").alias("anomaly_confidence"),
                       *[F.col(f"best.{c}").alias(c) for c in ANOMALY_RANK],
                       *[F.col(f"best.{c}").alias(c) for c in
                         ("count_corr", "bet_spread", "z_score", "wonging_score")])
    stored_cols = to_storage(flat.select(*ANOMALY_KEY, "anomaly_confidence", "count_corr",
                                         "bet_spread", "z_score", "wonging_score"))
    out = flat.select(
        *ANOMALY_KEY, "detected_date", *ANOMALY_RANK,
        *[F.col(c).alias(f"raw_{c}") for c in
          ("count_corr", "bet_spread", "z_score", "wonging_score")],
    ).join(stored_cols, ANOMALY_KEY)
    publish(spark, out, path, ANOMALY_PARTITIONS)


def read_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """The anomaly table's stored columns."""
    return spark.read.parquet(path).select(*ANOMALY_COLUMNS)


EVENT_LOG_KEY = ["event_id", "event_time"]


def insert_new_events(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append event-log rows whose (event_id, event_time) is not stored yet.

    The first write of an event wins; a batch written again adds nothing.
    """
    append_new(spark, rows, path, EVENT_LOG_KEY, "event_time")


def upsert_teams(spark: SparkSession, teams: DataFrame, path: str) -> None:
    """Upsert detected teams on ``detected_team_id``.

    A new team inserts; an existing one gets every column replaced, NULLs
    included, except its name; no team is deleted. The table holds one row
    per detected team, so it is rewritten whole.
    """
    stored = read_if_exists(spark, path)
    if stored is None:
        publish(spark, teams, path, None)
        return
    cols = teams.columns
    old = stored.select(*cols).alias("old")
    new = teams.select(*cols).alias("new")
    joined = old.join(new, F.col("old.detected_team_id") == F.col("new.detected_team_id"),
                      "full")
    present = F.col("new.detected_team_id").isNotNull()
    merged = []
    for c in cols:
        if c == "team_name":
            pick = F.when(F.col("old.detected_team_id").isNotNull(), F.col("old.team_name")) \
                .otherwise(F.col("new.team_name"))
        else:
            pick = F.when(present, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}"))
        merged.append(pick.alias(c))
    publish(spark, joined.select(*merged), path, None)


PAIR_KEY = ["player_id_1", "player_id_2", "window_end"]


def upsert_pairs(spark: SparkSession, pairs: DataFrame, path: str) -> None:
    """Upsert co-presence pairs on (pair, window end); the newest values win."""
    new = pairs.dropDuplicates(PAIR_KEY).withColumn("window_date", F.to_date("window_end"))
    stored = read_if_exists(spark, path)
    if stored is not None:
        old = _touched(stored, new, ["window_date"])
        new = new.unionByName(old.join(new.select(*PAIR_KEY), PAIR_KEY, "left_anti"))
    publish(spark, new, path, ["window_date"])


QUARANTINE_KEY = ["topic", "partition", "offset"]


def quarantine_rejects(spark: SparkSession, rejects: DataFrame, path: str) -> None:
    """Keep undecodable frames, once per (topic, partition, offset), by day of arrival.

    ``rejects`` carries ``broker_ts`` for the day partition. A frame written
    again (a replayed batch) is not added twice.
    """
    append_new(spark, rejects, path, QUARANTINE_KEY, "broker_ts", "arrival_date")
