"""A quality score learnt from trusted good documents and unlabelled web text.

Positive-unlabelled learning: the risk of a classifier is estimated from good
documents, unlabelled ones and the share of good ones among those, without
trusting any text to be bad; that share is estimated from the same two samples.
The part of the risk that stands for bad documents is kept from falling below
zero, where a model would only memorise.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Left out of words.
PUNCTUATION = ".,;:\"'()"

#: Words are hashed into this many buckets; each bucket has a weight of its own.
BUCKETS = 1024

#: Further inputs of the score, each between 0 and 1, from counts over the whole text.
FEATURES = {
    "length": "ln(1 + n_words) / (5 + ln(1 + n_words))",
    "few_words": "10 / (10 + n_words)",
    "word_length": "word_chars / (5 * n_words + word_chars)",
    "symbols": "n_symbols / (0.2 * n_words + n_symbols)",
    "marks": "n_marks / (0.2 * n_words + n_marks)",
    "capitals": "n_capitals / (0.2 * word_chars + n_capitals)",
    "repeated_words": "1 - n_distinct / n_words",
    "mostly_repeated": "greatest(0, 1 - 4 * n_distinct / n_words)",
    "repeated_lines": "1 - n_distinct_lines / n_lines",
}


@dataclass(frozen=True)
class Model:
    """Weights of ``FEATURES``, then of the word buckets."""

    weights: tuple[float, ...] = (0.0,) * (len(FEATURES) + BUCKETS)
    bias: float = 0.0

    def score(self) -> Column:
        """Probability of good quality from the columns of :func:`features`."""
        of_bucket = F.from_json(F.lit(json.dumps(self.weights[len(FEATURES):])), "array<double>")
        words = F.aggregate("buckets", F.lit(0.0), lambda total, b: total + F.get(of_bucket, b))
        total = F.lit(self.bias) + words / F.sqrt(F.greatest(F.size("buckets"), F.lit(1)))
        for name, weight in zip(FEATURES, self.weights):
            total = total + F.col(name) * weight
        return 1 / (1 + F.exp(-total))


def features(docs: DataFrame) -> DataFrame:
    """``doc_id``, the features of every whole text and the ``buckets`` of its words.

    They come from the text alone. Words are compared in lower case and without
    punctuation. A NULL text counts as empty, and a text without words has 0
    everywhere and no buckets.
    """
    def count(characters: str) -> Column:
        return F.length("text") - F.length(F.translate("text", characters, ""))

    counts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.array_remove(F.split(F.lower(F.translate("text", PUNCTUATION, "")), r"[\x20\x09-\x0D]+"), "")
        .alias("words"),
        F.split("text", "\n").alias("lines"),
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).alias("word_chars"),
        count("#*$%&|<>").alias("n_symbols"), count("!?").alias("n_marks"),
        count("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
    ).select("*", F.size("words").alias("n_words"), F.array_distinct("words").alias("different"),
             F.size("lines").alias("n_lines"), F.size(F.array_distinct("lines")).alias("n_distinct_lines")
             ).withColumn("n_distinct", F.size("different"))
    buckets = F.array_distinct(F.transform("different", lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")))
    return counts.select("doc_id", buckets.alias("buckets"), *[
        F.expr(f"CASE WHEN n_words > 0 THEN double({f}) ELSE 0.0D END").alias(name)
        for name, f in FEATURES.items()])


#: The inputs of one document: its features, and a bit for each word bucket.
INPUTS = np.dtype([("features", np.float32, len(FEATURES)), ("buckets", np.uint8, BUCKETS // 8)])


def _matrix(rows) -> np.ndarray:
    """The ``INPUTS`` of each document, some 160 bytes however long its text is."""
    inputs = np.zeros(len(rows), INPUTS)
    inputs["features"] = rows[list(FEATURES)]
    for bits, buckets in zip(inputs["buckets"], rows["buckets"]):
        present = np.zeros(BUCKETS, bool)
        present[np.asarray(buckets, int)] = True
        bits[:] = np.packbits(present)
    return inputs


def _unpacked(inputs: np.ndarray) -> np.ndarray:
    """A row of numbers for each document: features, word buckets (of length 1 together) and a constant 1."""
    numbers = np.ones((len(inputs), len(FEATURES) + BUCKETS + 1), np.float32)
    numbers[:, :len(FEATURES)] = inputs["features"]
    for row, bits in zip(numbers[:, len(FEATURES):-1], inputs["buckets"]):
        present = np.unpackbits(bits)
        row[:] = present / np.sqrt(max(np.count_nonzero(present), 1))
    return numbers


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1000,
        rate: float = 0.02, decay: float = 1e-3, word_decay: float = 30.0) -> Model:
    """Minimise the non-negative unbiased risk of a logistic model (Adam steps).

    ``word_decay`` is divided by the number of good documents, so that words count for little
    until there are enough documents to judge them by.
    """
    both = _unpacked(np.concatenate([positive, unlabelled]))  # the only copy: it is scaled in place
    inputs = both[:, :-1]
    centre = inputs.mean(0)
    scale = np.full_like(centre, 1 / np.sqrt(BUCKETS))  # rare words must not weigh more than common ones
    scale[:len(FEATURES)] = inputs[:, :len(FEATURES)].std(0) + 1e-6
    inputs -= centre
    inputs /= scale
    p, u = both[:len(positive)], both[len(positive):]
    w = np.zeros(p.shape[1], np.float32)
    first, second = np.zeros_like(w), np.zeros_like(w)
    shrink = np.full_like(w, decay)
    shrink[len(FEATURES):-1] = max(decay, word_decay / len(p))
    for step in range(1, steps + 1):
        good, mixed = p @ w, u @ w
        at_p, at_u = 1 / (1 + np.exp(-good)), 1 / (1 + np.exp(-mixed))
        # Risk on bad documents: all unlabelled taken as bad, less the good among them.
        bad_risk = np.logaddexp(0, mixed).mean() - prior * np.logaddexp(0, good).mean()
        bad_slope = at_u @ u / len(u) - prior * (at_p @ p) / len(p)
        good_slope = -prior * ((1 - at_p) @ p) / len(p)
        slope = good_slope + bad_slope + shrink * w if bad_risk >= 0 else -bad_slope
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        w -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    weights = w[:-1] / scale
    return Model(tuple(map(float, weights)), float(w[-1] - weights @ centre))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, doubt: float = 0.1) -> float:
    """The share of good documents among unlabelled ones, without any bad example.

    A model fitted on one half of both samples ranks the other half. Above any score lies a
    share of the good documents and one of the unlabelled ones; where only good ones remain,
    the quotient of the two is the prior, and elsewhere it is larger. So the smallest quotient
    counts, after an allowance for how few documents lie above a score (best bin estimation;
    ``doubt`` is the chance that the allowance is too small).
    """
    model = fit(positive[::2], unlabelled[::2], 0.5)
    good, mixed = (np.sort(_unpacked(x[1::2])[:, :-1] @ np.array(model.weights, np.float32))
                   for x in (positive, unlabelled))
    if not len(good) or not len(mixed):
        return 0.5
    above_good = 1 - np.arange(len(good)) / len(good)
    above_mixed = 1 - np.searchsorted(mixed, good) / len(mixed)
    allowance = sum(np.sqrt(np.log(4 / doubt) / (2 * len(x))) for x in (good, mixed))
    best = np.argmin((above_mixed + allowance) / above_good)
    return float(np.clip(above_mixed[best] / above_good[best], 0.01, 0.99))


def held_out(folds: int = 5) -> Column:
    """Whether a document's labels are kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def train(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> Model:
    """Fit the model on at most ``sample`` good and ``sample`` unlabelled documents.

    ``labels`` has ``doc_id, quality``; only rows with quality 1 that are not held out
    are read. Unlabelled documents are drawn from all that are not held out, whatever
    their label. The samples are those with the smallest hashes of their ids. Without
    any good document the model gives every text 0.5.
    """
    good = labels.filter((F.col("quality") == 1) & ~held_out()).select("doc_id").distinct()
    mixed = docs.select("doc_id").filter(~held_out()).distinct()
    drawn = [ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for ids in (good, mixed)]
    chosen = drawn[0].withColumn("good", F.lit(True)).union(drawn[1].withColumn("good", F.lit(False)))
    rows = features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")).join(
        F.broadcast(chosen), "doc_id").toArrow().to_pandas()  # at most 2 * sample rows of numbers
    rows = rows.sort_values(["doc_id", "good"])  # the halves of the samples don't depend on row order
    positive, unlabelled = _matrix(rows[rows["good"]]), _matrix(rows[~rows["good"]])
    if not len(positive):
        return Model()
    return fit(positive, unlabelled, estimate_prior(positive, unlabelled))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                    sample: int = 10_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``."""
    model = train(docs, labels, sample)
    return features(docs).select("doc_id", held_out().alias("held_out"), model.score().alias("score")
                                 ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                   sample: int = 10_000) -> DataFrame:
    """The rows of ``docs`` whose score reaches the threshold, unchanged."""
    model = train(docs, labels, sample)
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_id")  # carried as it is
    # A row number keeps the optimizer from moving the filter below the features,
    # where each of them would split the text again.
    numbered = features(docs.select(record, "text")).withColumn("row", F.monotonically_increasing_id())
    scored = numbered.filter((F.col("row") >= 0) & (model.score() >= threshold))
    return scored.select("doc_id.*")
