"""Shuffled shards of a corpus by a two-pass external shuffle.

The first pass scatters records over buckets that fit in a task's memory, by
seeded hashes of their ids; the second shuffles each bucket in memory
(Fisher-Yates) and numbers its records within their shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


def _draw(seed: int, shard: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), F.col("record.doc_id"), F.lit(shard)).alias("draw"),
                    F.lit(shard).alias("shard"))


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 29,
                        bucket_bytes: int = 16 << 20) -> DataFrame:
    """``record, size, shard, slot, grown_shard`` for every row of ``docs``.

    ``record`` holds the row with all its columns, so none can clash with the
    others; ``size`` is the text's UTF-8 length plus 1. Each document draws a
    number for every shard from its doc_id and goes where it draws highest,
    so with one more shard a document stays or moves to the new one:
    ``grown_shard`` says which. ``slot`` is its place in the shuffled
    shard, from 0 without gaps. The same rows, seed and bucket size give the
    same order whichever way the input is partitioned.

    ``bucket_bytes`` is the average text volume of a bucket; a bucket is the
    most that one task holds. A NULL text counts as empty. Rows with a NULL
    or repeated doc_id are kept and share a shard; their buckets depend on
    the text too, so many of them spread over the shard's buckets.
    """
    size = F.coalesce(F.octet_length("record.text"), F.lit(0)).cast("bigint") + 1
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"))
    total = rows.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))

    home = F.greatest(*[_draw(seed, i) for i in range(shards)])
    new = _draw(seed, shards)
    placed = rows.select(
        "record", size.alias("size"), home.alias("home"), new.alias("new"),
        F.xxhash64(F.lit(seed + 1), "record.doc_id", "record.text").alias("draw"),
    ).select("record", "size", F.col("home.shard").alias("shard"),
             F.when(F.col("new") > F.col("home"), F.lit(shards)).otherwise(F.col("home.shard"))
             .alias("grown_shard"), "draw", F.pmod("draw", F.lit(buckets)).alias("bucket"))
    return _shuffled(placed, seed)


def _shuffled(placed: DataFrame, seed: int) -> DataFrame:
    """Shuffle each bucket in memory and number the records of each shard."""
    kept = ["record", "size", "shard", "grown_shard"]

    def fisher_yates(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        order = np.argsort(bucket["draw"].to_numpy(), kind="stable")  # not as they arrived
        draws = np.random.default_rng([seed, *(k.as_py() for k in key)])
        return bucket.select([*kept, "bucket"]).take(draws.permutation(order)).append_column(
            "place", pa.array(np.arange(len(order))))

    shuffled = placed.groupBy("shard", "bucket").applyInArrow(
        fisher_yates, placed.select(*kept, "bucket").schema.add("place", LongType()))
    # One row for each bucket: where its records start within the shard.
    counts = placed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    starts = counts.selectExpr(
        "shard", "bucket", "sum(n) OVER (PARTITION BY shard ORDER BY bucket) - n AS start")
    return shuffled.join(starts, ["shard", "bucket"]).select(
        "record", "size", "shard", (F.col("start") + F.col("place")).alias("slot"), "grown_shard")


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write one folder for each shard below ``path``, which must not exist yet."""
    shuffled.select("record", "slot", "shard").write.partitionBy("shard").parquet(path)
