"""Rules that reject low-quality documents, with a proven limit on false rejections.

Fixed base rules reject very short and very repetitive texts. Beyond them, a
document's worst measure gives its severity, and each language gets the
severity cutoff that rejects the most bad documents among those certified on
labelled ones: an exact binomial bound shows that a cutoff rejects no more
than a set share of good documents. Everything is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlens.session import checkpoint_root

#: What a clean text seldom exceeds: each measure divided by this is its severity.
USUAL_LIMITS = {
    "n_symbols / n_words": 0.1,          # characters of # * $ % & | < >
    "n_marks / n_words": 0.1,            # exclamation and question marks
    "n_capitals / word_chars": 0.2,      # letters A-Z
    "n_dup_lines / n_lines": 0.3,        # lines seen before in the text
    "n_repeat_words / n_words": 0.3,     # words in repeated three-word runs
}

#: Severity cutoffs from loose to strict, in the order they are tested.
CUTOFFS = [8.0, 6.0, 5.0, 4.0, 3.5, 3.0, 2.5, 2.0, 1.75, 1.5, 1.25, 1.0, 0.75, 0.5]


@dataclass(frozen=True)
class Risk:
    """At most ``share`` of a stratum's good documents are rejected by its
    cutoff, with at least ``confidence`` for all strata together."""

    share: float = 0.02
    confidence: float = 0.95


def _without(text: str, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(F.col(text), characters, ""))


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id, lang`` and the counts the rules use, for every row of ``docs``.

    Words end at ASCII white space. ``n_repeat_words`` counts the words inside
    three-word runs that occur at least twice in the text: the runs' hashes
    are sorted together with their places, so equal runs become neighbours
    and a text of n words takes n log n steps. A NULL text counts as empty.
    """
    texts = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.select(
        "doc_id", "lang",
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.expr(r"filter(split(text, '\n'), line -> line RLIKE '[^\\x20\\x09-\\x0D]')").alias("lines"),
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).alias("word_chars"),
        _without("text", "#*$%&|<>").alias("n_symbols"), _without("text", "!?").alias("n_marks"),
        _without("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"))
    # Low bits hold the run's place, high bits its hash; low_bits leaves room for every place.
    runs = (counted.withColumn("low_bits", F.expr("length(bin(size(words)))"))
            .withColumn("runs", F.expr("""
                CASE WHEN size(words) > 3 THEN sort_array(transform(sequence(0, size(words) - 3),
                    i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), low_bits) | i))
                ELSE array() END""")))
    places = (runs.withColumn("mask", F.expr("shiftleft(1L, low_bits) - 1"))
              .withColumn("twins", F.expr("""
                CASE WHEN size(runs) > 1 THEN filter(sequence(1, size(runs) - 1), i ->
                    shiftrightunsigned(runs[i - 1] ^ runs[i], low_bits) = 0
                    AND slice(words, int(runs[i - 1] & mask) + 1, 3) = slice(words, int(runs[i] & mask) + 1, 3))
                ELSE array() END""")))
    repeated = F.expr("""size(array_distinct(flatten(transform(twins, i -> array(
        runs[i - 1] & mask, (runs[i - 1] & mask) + 1, (runs[i - 1] & mask) + 2,
        runs[i] & mask, (runs[i] & mask) + 1, (runs[i] & mask) + 2)))))""")
    counts = {"n_words": F.size("words"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"),
              "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
              "n_repeat_words": repeated, "n_lines": F.size("lines"),
              "n_marks": F.col("n_marks"), "n_capitals": F.col("n_capitals")}
    return places.select("doc_id", "lang", *[c.cast("bigint").alias(n) for n, c in counts.items()])


def with_verdicts(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``severity``, 0 for a text without words."""
    worst = F.greatest(*[F.expr(f"coalesce(try_divide({m.replace(' / ', ', ')}), 0.0D) / {limit}D")
                         for m, limit in USUAL_LIMITS.items()])
    return measured.withColumns({
        "base_failed": F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"),
        "severity": worst, "stratum": F.coalesce("lang", F.lit(""))})


def certified_cutoffs(labelled: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """``stratum, cutoff`` of each stratum with a certified cutoff.

    ``labelled`` has ``stratum, severity, quality``. A cutoff is certified
    when so few of the stratum's good documents exceed it that their share
    could be above ``risk.share`` only with a probability (a binomial tail) of
    ``(1 - risk.confidence) / strata``: Bonferroni's correction over strata.
    Within one, cutoffs are tested from loose to strict up to the first
    failure, which needs no correction. Strata with few labels get none.
    """
    tried = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(c).alias("cutoff"), *[
        F.count_if((F.col("severity") > c) & (F.col("quality") == q)).alias(name)
        for q, name in ((1, "good_out"), (0, "bad_out"))]) for i, c in enumerate(CUTOFFS)])
    counts = labelled.groupBy("stratum").agg(F.count_if(F.col("quality") == 1).alias("good"),
                                             tried.alias("tried"))
    # ln P(X <= good_out) for X ~ Binomial(good, share), summed term by term.
    rows = counts.select("stratum", "good", F.inline("tried")).withColumn("log_tail", F.expr(f"""
        CASE WHEN good_out >= good * {risk.share}D THEN 0.0D
             WHEN good_out = 0 THEN good * ln(1 - {risk.share}D)
        ELSE aggregate(sequence(1L, good_out),
            named_struct('term', good * ln(1 - {risk.share}D), 'total', good * ln(1 - {risk.share}D)),
            (a, i) -> named_struct(
                'term', a.term + ln((good - i + 1) / i * {risk.share}D / (1 - {risk.share}D)),
                'total', a.total + ln(1 + exp(a.term + ln((good - i + 1) / i * {risk.share}D
                                                          / (1 - {risk.share}D)) - a.total))),
            a -> a.total) END"""))
    strata = max(1, counts.count())
    judged = rows.withColumn("certified", F.expr(f"log_tail <= ln({1 - risk.confidence}D / {strata})"))
    return (judged.groupBy("stratum").agg(
        F.min(F.when(~F.col("certified"), F.col("step"))).alias("failed"),
        F.collect_list(F.struct((F.col("bad_out") - F.col("good_out")).alias("gain"), "cutoff", "step"))
        .alias("steps"))
        .select("stratum", F.expr("""array_max(filter(steps,
            s -> failed IS NULL OR s.step < failed)).cutoff""").alias("cutoff"))
        .filter("cutoff IS NOT NULL"))


def judge_documents(docs: DataFrame, labels: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """The measures of every document, ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id, quality``; the documents it covers, other than
    those the base rules reject anyway, choose the cutoffs. Documents in a
    language without a certified cutoff are judged by the base rules alone.
    """
    checkpoint_root(docs.sparkSession)
    judged = with_verdicts(text_measures(docs)).checkpoint()
    known = labels.filter("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = judged.filter("NOT base_failed").select("doc_id", "stratum", "severity").join(known, "doc_id")
    cutoffs = certified_cutoffs(labelled, risk)
    return judged.join(F.broadcast(cutoffs), "stratum", "left").withColumn(
        "kept", F.expr("NOT base_failed AND (cutoff IS NULL OR severity <= cutoff)")).drop("stratum")
