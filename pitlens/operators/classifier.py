"""A per-player card-counting score learned from betting behaviour.

Features come only from bets and seats: how closely bets follow the true
count, how far bets spread, how much larger bets are at high counts, how
much bets vary, typical bet size, and how often the player sits down at a
favourable count. Known roles label the players (counters 1, casual players
0); spotters, whose flat bets hide their counting, are left out. The model is
a logistic regression trained with Spark MLlib on one row per player, so the
features are built by distributed aggregates and training is distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlens.functions.columns import pearson

COUNTER_ROLES = ("advantage", "back_counter", "big_player")
CASUAL_ROLES = ("casual",)

FEATURES = ["count_corr", "log_spread", "log_ramp", "bet_cv", "log_mean_bet",
            "high_count_seat_share"]


def betting_features(bets: DataFrame, seats: DataFrame, min_bets: int = 20) -> DataFrame:
    """One row per player with at least ``min_bets`` bets.

    Bets without a positive stake or a count add to the number of bets only; a
    feature that no bet defines is 0.
    """
    usable = ~F.isnan("bet_amount") & ~F.isnan("true_count") & (F.col("bet_amount") > 0)
    bet, tc = F.when(usable, F.col("bet_amount")), F.when(usable, F.col("true_count"))
    per_player = bets.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("bets"),
        F.covar_pop(bet, tc).alias("cov"), F.var_pop(bet).alias("vb"),
        F.var_pop(tc).alias("vc"), F.avg(bet).alias("mean_bet"),
        F.stddev_pop(bet).alias("sd_bet"),
        F.max(bet).alias("max_bet"), F.min(bet).alias("min_bet"),
        F.avg(F.when(tc >= 2, bet)).alias("high_bet"),
        F.avg(F.when(tc <= 0, bet)).alias("low_bet"),
    ).filter(F.col("bets") >= min_bets)
    seat_share = seats.filter(~F.isnan("true_count")).groupBy("player_id").agg(
        F.avg((F.col("true_count") >= 1).cast("double")).alias("high_count_seat_share"))
    joined = per_player.join(seat_share, "player_id", "left")
    features = joined.select(
        "player_id",
        F.coalesce(pearson(F.col("cov"), F.col("vb"), F.col("vc")), F.lit(0.0))
        .alias("count_corr"),
        F.log(F.col("max_bet") / F.col("min_bet")).alias("log_spread"),
        F.coalesce(F.log(F.col("high_bet") / F.col("low_bet")), F.lit(0.0)).alias("log_ramp"),
        (F.col("sd_bet") / F.col("mean_bet")).alias("bet_cv"),
        F.log(F.col("mean_bet")).alias("log_mean_bet"),
        F.coalesce(F.col("high_count_seat_share"), F.lit(0.0)).alias("high_count_seat_share"),
    )
    return features.fillna(0.0, FEATURES)


def held_out_flag(player_id: F.Column) -> F.Column:
    """Players whose id ends in an even digit are held out of training."""
    return F.substring(player_id, -1, 1).isin("0", "2", "4", "6", "8")


def counter_scores(bets: DataFrame, seats: DataFrame, players: DataFrame,
                   min_bets: int = 20) -> DataFrame:
    """``player_id, score, held_out`` for every labelled player with enough bets."""
    labels = players.filter(F.col("role").isin(*COUNTER_ROLES, *CASUAL_ROLES)).select(
        "player_id", F.col("role").isin(*COUNTER_ROLES).cast("double").alias("label"))
    data = (betting_features(bets, seats, min_bets).join(labels, "player_id")
            .withColumn("held_out", held_out_flag(F.col("player_id"))))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           maxIter=100),
    ]).fit(data.filter(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select("player_id", vector_to_array("probability")[1].alias("score"),
                         "held_out")
