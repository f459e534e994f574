"""Token sequences of a fixed length with little padding, by cutting stock.

Documents are tokenised and cut at the sequence length; what is left over at
an end is cut once at half and once at a quarter of it, if long enough, so that
pieces combine well. A histogram of the pieces' lengths goes into a linear
program over patterns (sets of lengths that fit one sequence). Its
dual prices value each length, and a knapsack over those prices finds the next
pattern worth adding. The rounded pattern counts are then dealt to the pieces,
ranked within their length.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitlens.llm.token_counts import PARTS
from pitlens.session import checkpoint_root

#: How a byte-level vocabulary cuts text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"

_encoders: dict[str, Callable[[str], np.ndarray]] = {}


def encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from text to token ids for a ``.tiktoken`` rank file, kept per process.

    The ``.json`` file of the same name beside it states the same vocabulary with its
    added tokens, such as ``<|endoftext|>``. Its library is slower, but finds those tokens
    and copes with a million characters without a cut, so it encodes such parts of a text.

    No token reaches from a visible character into white space behind it, so texts are
    cut there and the ids of each part are remembered; the result equals encoding the
    text at once.
    """
    if path in _encoders:
        return _encoders[path]
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    full_path = os.path.splitext(path)[0] + ".json"
    with open(full_path, encoding="utf-8") as vocabulary:
        added = [token["content"] for token in json.load(vocabulary)["added_tokens"]]
    full = Tokenizer.from_file(full_path)
    encode = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                               special_tokens={}).encode_ordinary
    known: dict[str, bytes] = {}

    def ids(text: str) -> np.ndarray:
        parts = PARTS.findall(text)
        if len(known) > 1_000_000:
            known.clear()
        special = any(token in text for token in added)
        for part in set(parts).difference(known):
            found = full.encode(part, add_special_tokens=False).ids if special or len(part) > 1000 else encode(part)
            known[part] = np.array(found, np.uint32).tobytes()
        return np.frombuffer(b"".join([known[part] for part in parts]), np.uint32)

    return _encoders.setdefault(path, ids)


def tokenised_pieces(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1,
                     keep_ids: bool = False) -> DataFrame:
    """Pieces of every document: of ``length`` tokens, its half, its quarter, and a rest.

    A document is its text's ids and then ``end_id``; a NULL text is empty.
    ``ids_crc32`` is the checksum of a piece's ids as little-endian unsigned
    32-bit numbers. With ``keep_ids`` those bytes are in a column ``ids``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                start = 0
                while start < len(ids):
                    left = len(ids) - start
                    size = next((s for s in (length, length // 2, length // 4) if 0 < s <= left), left)
                    part = ids[start:start + size].tobytes()
                    rows.append((doc_id, start, size, zlib.crc32(part), len(ids), part))
                    start += size
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
            used = len(names) - (not keep_ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns[:used], types)], names[:used])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, PIECE + (", ids binary" if keep_ids else ""))


def size_classes(length: int) -> np.ndarray:
    """Upper ends of the length classes: every length up to 64, then steps of 1/256 of ``length``."""
    step = max(1, length // 256)
    return np.unique(np.r_[np.arange(1, min(64, length) + 1), np.arange(64, length, step), length])


def _knapsack(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, dict[int, int]]:
    """The most valuable set of classes, each as often as it fits, by dynamic programming.

    A class enters as bundles of 1, 2, 4, ... pieces, which add up to any number.
    """
    best, bundles = np.zeros(room + 1), []
    for i in np.flatnonzero(prices > 1e-12):
        times = 1
        while (weight := times * int(sizes[i])) <= room:
            offered = best[:-weight] + times * prices[i]
            taken = offered > best[weight:] + 1e-12
            best[weight:][taken] = offered[taken]
            bundles.append((int(i), times, weight, taken))
            times *= 2
    pattern, space = Counter(), room
    for i, times, weight, taken in reversed(bundles):
        if space >= weight and taken[space - weight]:
            pattern[i] += times
            space -= weight
    return float(best[room]), dict(pattern)


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, length: int, rounds: int = 400
                     ) -> list[tuple[dict[int, int], int]]:
    """Patterns ``{class: times}`` and how many sequences use each, covering ``demand``.

    Column generation with a revised simplex: the basis starts with one class
    per pattern, and each round the knapsack's best pattern enters. The counts are
    rounded down and the few pieces left are packed largest first.
    """
    used = np.flatnonzero(demand)
    if not len(used):
        return []
    size, wanted = sizes[used], demand[used].astype(float)
    patterns: list[dict[int, int]] = [{i: int(length // s)} for i, s in enumerate(size)]
    inverse = np.diag(1.0 / (length // size))
    amounts = inverse @ wanted
    for _ in range(rounds):
        value, pattern = _knapsack(size, inverse.sum(axis=0), length)
        if value <= 1.001:  # no pattern can save another 0.1 % of the sequences
            break
        column = np.zeros(len(size))
        column[list(pattern)] = list(pattern.values())
        change = inverse @ column
        ratios = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratios.argmin())
        amounts = np.maximum(amounts - ratios[leaving] * change, 0)
        amounts[leaving] = ratios[leaving]
        inverse[leaving] /= change[leaving]
        others = np.arange(len(size)) != leaving
        inverse[others] -= np.outer(change[others], inverse[leaving])
        patterns[leaving] = pattern
    left, plan = demand[used].astype(int).copy(), []
    for pattern, amount in zip(patterns, np.floor(amounts + 1e-6).astype(int)):
        amount = min([amount, *(left[i] // n for i, n in pattern.items())])
        if amount > 0:
            plan.append((pattern, int(amount)))
            for i, n in pattern.items():
                left[i] -= n * amount
    while left.any():  # at most about one sequence for each class
        space, pattern = length, {}
        for i in np.flatnonzero(left)[::-1]:
            if n := min(int(left[i]), int(space // size[i])):
                pattern[int(i)] = n
                space -= n * int(size[i])
        amount = min(int(left[i]) // n for i, n in pattern.items())
        plan.append((pattern, amount))
        for i, n in pattern.items():
            left[i] -= n * amount
    return [({int(used[i]): n for i, n in pattern.items()}, amount) for pattern, amount in plan]


def _deal(plan: list[tuple[dict[int, int], int]], classes: int) -> list[np.ndarray]:
    """For each class, rows ``first rank, first sequence, pieces per sequence``."""
    ranges: list[list[tuple[int, int, int]]] = [[] for _ in range(classes)]
    ranks, sequence = [0] * classes, 0
    for pattern, amount in plan:
        for i, n in pattern.items():
            ranges[i].append((ranks[i], sequence, n))
            ranks[i] += n * amount
        sequence += amount
    return [np.array(r, np.int64).reshape(-1, 3) for r in ranges]


def pack(pieces: DataFrame, length: int = 2048, group_rows: int = 250_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` tokens.

    Every piece lies in one sequence, and pieces follow each other there from
    offset 0 without gaps. Only the histogram of lengths, a few hundred
    counts for each group, reaches the driver. Pieces are ranked within their
    length class in groups whose first ranks come from those counts; there is one
    for each ``group_rows`` pieces, so a very common length is not ranked in one task.
    """
    sizes = size_classes(length)
    groups = 1 + pieces.count() // group_rows
    classed = pieces.withColumns({
        "size_class": F.expr(f"""CASE WHEN length <= 64 THEN length - 1
            ELSE int(63 + ceil((length - 64) / {max(1, length // 256)})) END"""),
        "part": F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))})
    counts = classed.groupBy("size_class", "part").agg(F.count(F.lit(1)).alias("n")).toPandas()
    demand = np.zeros((len(sizes), groups), np.int64)
    demand[counts["size_class"], counts["part"]] = counts["n"]
    starts = demand.cumsum(axis=1) - demand
    ranges = _deal(cutting_patterns(sizes, demand.sum(axis=1), length), len(sizes))

    def place(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        kind, group = (k.as_py() for k in key)
        rows = rows.sort_by([(c, "ascending") for c in ("doc_id", "start", "ids_crc32")])
        rank = starts[kind, group] + np.arange(len(rows))
        first, sequence, times = ranges[kind][
            np.searchsorted(ranges[kind][:, 0], rank, side="right") - 1].T
        return rows.drop_columns(["size_class", "part"]).append_column(
            "sequence_id", pa.array(sequence + (rank - first) // times))

    placed = classed.groupBy("size_class", "part").applyInArrow(
        place, StructType([*pieces.schema.fields, StructField("sequence_id", LongType())]))
    return placed.withColumn("offset", F.expr("""
        sum(length) OVER (PARTITION BY sequence_id ORDER BY length DESC, doc_id, start, ids_crc32
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - length"""))


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise ``docs`` and pack them: one row per piece, with its place."""
    checkpoint_root(docs.sparkSession)
    return pack(tokenised_pieces(docs, vocabulary, length, end_id).checkpoint(), length)
