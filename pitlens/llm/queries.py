"""The corpus jobs over a folder of tables, each ``(spark, base) -> DataFrame``.

Token vocabularies are read from the folder in the environment variable
``TOKENIZER_DIR`` unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlens.llm import (collocations, decontamination, dialogues, main_text, near_duplicates, packing, pseudonyms,
                         quality_classifier, quality_rules, sharding, token_counts)

#: Rank file of the vocabulary that documents are tokenised with.
VOCABULARY = "byte_bpe_50k.tiktoken"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents at least 80 % alike in four-word shingles, one kept of each."""
    return near_duplicates.near_duplicate_groups(
        _table(spark, base, "documents"), near_duplicates.Similarity(words=4))


def speaker_perspectives(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation as a training example from the side of each speaker."""
    return dialogues.speaker_perspectives(_table(spark, base, "conversations"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page and its length."""
    return main_text.main_texts(_table(spark, base, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def document_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality_rules.judge_documents(_table(spark, base, "documents"), _table(spark, base, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "severity", "cutoff")


def shuffled_shards(spark: SparkSession, base: str) -> DataFrame:
    """Where each document lands in 16 shuffled shards, and with one more."""
    return sharding.shuffle_into_shards(_table(spark, base, "documents")).select(
        "record.doc_id", "size", F.crc32(F.coalesce("record.text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def packed_sequences(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's tokens in sequences of 2048, one row per piece."""
    return packing.pack_documents(_table(spark, base, "documents"), vocabulary or vocabulary_path())


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document lies inside ten-word passages of the benchmark."""
    found = decontamination.contamination(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """A learnt quality score for every document."""
    return quality_classifier.score_documents(_table(spark, base, "documents"), _table(spark, base, "labels"))


def pseudonymous_documents(spark: SparkSession, base: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced by keyed pseudonyms."""
    return pseudonyms.with_pseudonyms(_table(spark, base, "documents"), key or pseudonyms.session_key(spark))


def document_tokens(spark: SparkSession, base: str, vocabulary: str | None = None, limit: int = 512) -> DataFrame:
    """How many tokens every document has, and whether that is over ``limit``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, base, "documents"), path).withColumn(
        "over_limit", F.col("n_tokens") > limit)


def run_digests(found: DataFrame) -> DataFrame:
    """The strongest run of each document, and digests of all its runs and of its collapsed text."""
    strongest = F.expr("""array_max(transform(runs, r -> struct(
        r.length / r.period AS exponent, -r.start AS start, -r.period AS period, r.length AS length)))""")
    listed = F.expr("""array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')""")
    return found.withColumn("best", strongest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("best.start")).alias("start"),
        "best.length", (-F.col("best.period")).alias("period"),
        F.expr("(1000 * best.length) DIV -best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")


def common_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, base, "documents"))
