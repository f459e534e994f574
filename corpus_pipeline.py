"""From raw documents to packed token sequences, in five stages.

Each stage takes ``(spark, docs, base)`` and returns the documents it keeps, with
the columns of ``docs``; the last one returns packed pieces. ``run`` writes every
stage's result below ``spark.checkpoint.dir`` and reads it back, so a lost
executor never repeats earlier stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlens.llm import decontamination, near_duplicates, packing, pseudonyms, quality_classifier
from pitlens.llm.queries import vocabulary_path
from pitlens.session import checkpoint_root


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_classifier.good_documents(docs, spark.read.parquet(f"{base}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest doc_id.

    Rows are told apart by numbers of their own, stored so that they stay the same:
    a row needs no doc_id to be kept, and rows that repeat one are compared too.
    """
    folder = f"{checkpoint_root(spark)}/numbered-{uuid.uuid4().hex}"
    docs.withColumn("row_id", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("row_id").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id"))
    kept = (rows.select("row_id", "doc_id")
            .join(groups.select(F.col("doc_id").alias("row_id"), "component_id"), "row_id")
            .groupBy("component_id").agg(first.alias("first")).select("first.row_id"))
    return rows.join(kept, "row_id", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data by pseudonyms and count the characters anew."""
    return pseudonyms.with_pseudonyms(docs, key=pseudonyms.session_key(spark)).withColumn(
        "n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of ``base``."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
