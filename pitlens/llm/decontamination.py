"""Documents that hold passages of an evaluation benchmark.

The benchmark's word windows are hashed into a set that every task receives;
each document's windows are looked up there, and a hit counts only if a second,
independent hash agrees, 96 bits in all. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlens.operators.joins import bounded_broadcast

#: Characters that end a word: ASCII other than digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: The most benchmark windows sent to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000


def normalised_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; none for NULL."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                        "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _window_hashes(words: str, span: str) -> Column:
    """``hash, check`` for each run of ``span`` words, in order."""
    return F.expr(f"""
        CASE WHEN size({words}) >= {span} THEN
            transform(sequence(1, size({words}) - {span} + 1),
                      i -> named_struct(
                          'hash', xxhash64(slice({words}, i, {span})), 'check', hash(slice({words}, i, {span}))))
        ELSE array() END""")


def benchmark_windows(benchmark: DataFrame, span: int = 10) -> DataFrame:
    """``hash, check, span, item_ids`` of every distinct window of the items.

    An item of fewer than ``span`` words is one window; one without words has none.
    """
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                              normalised_words(F.col("text")).alias("words"))
             .filter("size(words) > 0")
             .withColumn("span", F.least(F.size("words"), F.lit(span))))
    return (items.select("item_id", "span", F.explode_outer(_window_hashes("words", "span")).alias("window"))
            .groupBy("window.hash", "window.check", "span")
            .agg(F.collect_set("item_id").alias("item_ids")))


def contamination(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` for every row of ``docs``.

    ``n_hit`` counts the document's words inside any benchmark window,
    ``item_ids`` are the sorted items whose windows occur. Documents without
    words, NULL texts and an empty benchmark give 0 and no items. Rows that
    repeat a doc_id share their hits; a NULL doc_id has none. Other columns
    are not read.
    """
    windows = benchmark_windows(benchmark, span)
    spans = [r.span for r in windows.select("span").distinct().collect()]  # at most ``span`` numbers
    # The outer form of posexplode keeps the optimizer from filtering on the window
    # array first, which would split the text again for each window.
    texts = docs.select("doc_id", normalised_words(F.col("text")).alias("words"))
    scanned = [texts.select("doc_id", F.posexplode_outer(_window_hashes("words", str(n))).alias("start", "window"))
               .select("doc_id", "start", "window.hash", "window.check", F.lit(n).alias("span"))
               for n in sorted(spans)]
    totals = docs.select("doc_id", F.size(normalised_words(F.col("text"))).cast("bigint").alias("n_words"))
    if not scanned:
        return totals.select("*", F.lit(0).cast("bigint").alias("n_hit"),
                             F.array().cast("array<string>").alias("item_ids"))
    rows = scanned[0]
    for more in scanned[1:]:
        rows = rows.union(more)
    hits = (rows.join(bounded_broadcast(windows, BROADCAST_WINDOWS), ["hash", "check", "span"])
            .select("doc_id", "start", "span", "item_ids"))
    found = hits.groupBy("doc_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(
            F.expr("sequence(start, start + span - 1)"))))).cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
    return totals.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, unchanged.

    Texts are told apart by their hashes, so rows without a doc_id or with a repeated one
    are judged by their own text.
    """
    text_key = F.sha2("text", 256)
    texts = docs.select(text_key.alias("doc_id"), "text")
    hit = contamination(texts, benchmark, span).filter("n_hit > 0").select(F.col("doc_id").alias("hit_key"))
    return docs.join(hit, text_key == F.col("hit_key"), "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
