"""Dimension plans: tables and players as the session runner loads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlens.sources import dimensions, tables


def table_scan(spark: SparkSession, base: str) -> DataFrame:
    """All game tables with limits, decks and penetration."""
    return dimensions.table_scan(tables.read_table(spark, base, "game_tables"))


def player_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every player's profile columns."""
    return dimensions.player_scan(tables.read_table(spark, base, "players"))


def dimension_load(spark: SparkSession, base: str) -> DataFrame:
    """Players with cleaned names and parsed bet ramps, ready to replace the dimension."""
    return dimensions.dimension_load(tables.read_table(spark, base, "players"))
