"""Phrases whose words keep company more often than their parts would by chance.

The phrases of a shard are counted in an acyclic automaton: its states are sorted
phrases, an arc adds a word, and every state carries its phrase's count. Automata of
all shards are cut into the same ranges of prefixes, and those of a range are united
by adding the counts of equal phrases. The frequent phrases that remain are then
looked up part by part.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlens.session import checkpoint_root

#: What ends a piece of text, within which phrases lie: punctuation and line ends.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_LOWER = bytes.maketrans(bytes(range(65, 91)) + PIECE_ENDS + b"\t", bytes(range(97, 123)) + b"\n" * 10 + b" ")
_MIX = np.uint64(0x9E3779B97F4A7C15)

#: One depth of an automaton: for each state the state before it, the arc's word, and the count.
Level = tuple[np.ndarray, np.ndarray, np.ndarray]
AUTOMATON = "part bigint, shard bigint, n_bytes bigint, words binary, sizes array<bigint>, states binary"


def _numbers() -> defaultdict[bytes, int]:
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def _level(before: np.ndarray, word: np.ndarray, counts: np.ndarray | None, words: int) -> tuple[Level, np.ndarray]:
    """The sorted states behind ``before`` by ``word``, and which of them each row reaches."""
    states, reached = np.unique(before * words + word, return_inverse=True)
    # Sums of doubles are exact up to 2 ** 53.
    counts = np.bincount(reached, counts, len(states)).astype(np.int64)
    return (states // words, states % words, counts), reached


def _counted(texts: Iterable[tuple[str | None, str | None]], longest: int) -> tuple[list[bytes], list[Level]]:
    """The automaton of some ``lang, text`` rows; the first arc of each phrase is its language, in hexadecimal."""
    numbers, ids, langs, pieces = _numbers(), [], [], []
    for lang, text in texts:
        found = [piece.split(b" ") for piece in (text or "").encode().translate(_LOWER).split(b"\n")]
        found = [[word for word in piece if word] for piece in found]
        pieces += [len(piece) for piece in found]
        size = len(ids)
        ids += map(numbers.__getitem__, chain.from_iterable(found))
        langs.append((numbers[b"\n" + ("und" if lang is None else lang).encode().hex().encode()], len(ids) - size))
    word = np.array(ids, np.int64)
    left = np.repeat(np.cumsum(pieces, dtype=np.int64), pieces) - np.arange(len(word))  # words up to the piece's end
    root = np.zeros(len(word), np.int64)
    level, state = _level(root, np.repeat(*np.array(langs, np.int64).reshape(-1, 2).T), None, len(numbers))
    levels, at = [level], np.arange(len(word))
    for depth in range(longest):
        fits = left[at] > depth
        at, state = at[fits], state[fits]
        level, state = _level(state, word[at + depth], None, len(numbers))
        levels.append(level)
    return list(numbers), levels


def _parts(words: list[bytes], levels: list[Level], parts: int) -> list[np.ndarray]:
    """The range of prefixes that each state belongs to: up to two words count."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    prefix, out = np.zeros(1, np.uint64), []
    for depth, (before, word, _) in enumerate(levels):
        prefix = (prefix[before] ^ hashes[word]) * _MIX if depth < 3 else prefix[before]
        out.append(((prefix >> np.uint64(20)) % np.uint64(parts)).astype(np.int64))
    return out


def _stored(words: list[bytes], levels: list[Level], parts: int, shard: int) -> Iterator[dict[str, object]]:
    """The automaton cut into ranges: each with its own states and, uncounted, those before them."""
    owners = _parts(words, levels, parts)
    orders = [np.argsort(owner, kind="stable") for owner in owners]
    bounds = [np.searchsorted(owner[order], np.arange(parts + 1)) for owner, order in zip(owners, orders)]
    for part in range(parts):
        needed, kept = np.empty(0, np.int64), []
        for (before, word, count), order, bound in zip(levels[::-1], orders[::-1], bounds[::-1]):
            own = order[bound[part]:bound[part + 1]]
            states = np.union1d(own, needed)
            counts = np.zeros(len(states), np.int64)
            counts[np.searchsorted(states, own)] = count[own]
            if kept:
                kept[-1][0] = np.searchsorted(states, kept[-1][0])
            kept.append([before[states], word[states], counts])
            needed = np.unique(before[states])
        if not len(kept[-1][0]):
            continue
        used, renamed = np.unique(np.concatenate([level[1] for level in kept]), return_inverse=True)
        ends = np.cumsum([len(level[1]) for level in kept])
        rows = [np.concatenate([level[0] for level in kept[::-1]]),
                np.concatenate(np.split(renamed, ends[:-1])[::-1]),
                np.concatenate([level[2] for level in kept[::-1]])]
        listed = b" ".join([words[i] for i in used.tolist()])
        yield {"part": part, "shard": shard, "n_bytes": len(listed), "words": pa.compress(listed, "zstd", asbytes=True),
               "sizes": [len(level[1]) for level in kept[::-1]],
               "states": pa.compress(np.concatenate(rows).tobytes(), "zstd", asbytes=True)}


def _united(rows: Iterable[dict[str, object]]) -> tuple[list[bytes], list[Level]]:
    """One automaton for several of a range: equal phrases meet in one state, with the sum of their counts."""
    numbers, gathered = _numbers(), []
    for row in rows:
        listed = pa.decompress(row["words"], row["n_bytes"], "zstd", asbytes=True)
        renamed = np.fromiter(map(numbers.__getitem__, listed.split(b" ")), np.int64)
        total = sum(row["sizes"])
        states = np.frombuffer(pa.decompress(row["states"], 24 * total, "zstd"), np.int64).reshape(3, total)
        gathered.append([(level[0], renamed[level[1]], level[2])
                         for level in np.split(states, np.cumsum(row["sizes"])[:-1], axis=1)])
    levels, reached = [], [np.zeros(1, np.int64)] * len(gathered)
    for depth in zip(*gathered):
        before = np.concatenate([state[level[0]] for state, level in zip(reached, depth)])
        level, state = _level(before, np.concatenate([level[1] for level in depth]),
                              np.concatenate([level[2] for level in depth]), len(numbers))
        levels.append(level)
        reached = np.split(state, np.cumsum([len(level[1]) for level in depth])[:-1])
    return list(numbers), levels


def _phrases(words: list[bytes], levels: list[Level], least: int) -> Iterator[pa.Table]:
    """``lang, size, phrase, count`` of the states counted at least ``least`` times; of size 0, all."""
    for size, (_, _, counts) in enumerate(levels):
        state = np.flatnonzero(counts >= (least if size else 1))
        columns, count = [], counts[state]
        for before, word, _ in levels[size::-1]:
            columns.append([words[i] for i in word[state].tolist()])
            state = before[state]
        phrases = [b" ".join(phrase).decode() for phrase in zip(*columns[-2::-1])] if size else [""] * len(count)
        yield pa.table({"lang": pa.array([bytes.fromhex(lang[1:].decode()).decode() for lang in columns[-1]], pa.string()),
                        "size": pa.array([size] * len(count), pa.int32()),
                        "phrase": pa.array(phrases, pa.string()), "count": pa.array(count)})


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, block_chars: int = 6_000_000,
                     part_chars: int = 12_000_000, fan_in: int = 512) -> DataFrame:
    """``lang, size, phrase, count`` of all phrases of up to ``longest`` words found ``least`` times.

    The phrase of size 0 counts all words of a language. A shard is counted in blocks of
    about ``block_chars`` characters. There is one range of prefixes for each
    ``part_chars`` of the corpus, and automata are united in rounds of up to ``fan_in``
    shards, so what a task holds doesn't grow with the corpus.
    """
    docs = docs.select("lang", "text")
    chars, shards = docs.select(F.length("text").alias("chars"), F.spark_partition_id().alias("shard")).selectExpr(
        "coalesce(sum(chars), 0)", "coalesce(max(shard), 0) + 1").first()
    parts = 1 + chars // part_chars

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, waiting, size = TaskContext.get().partitionId(), [], 0

        def automata() -> Iterator[pa.RecordBatch]:
            for row in _stored(*_counted(waiting, longest), parts, shard):
                yield pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                waiting.append((lang, text.as_py()))
                size += len(waiting[-1][1] or "")
                if size >= block_chars:
                    yield from automata()
                    waiting, size = [], 0
        yield from automata()

    schema = pa.schema([("part", pa.int64()), ("shard", pa.int64()), ("n_bytes", pa.int64()),
                        ("words", pa.binary()), ("sizes", pa.list_(pa.int64())), ("states", pa.binary())])

    def unite(rows: pa.Table) -> pa.Table:
        part, shard = rows["part"][0].as_py(), rows["shard"][0].as_py()
        words, levels = _united(rows.to_pylist())
        return pa.Table.from_pylist([row | {"part": part} for row in _stored(words, levels, 1, shard)], schema)

    def finish(rows: pa.Table) -> pa.Table:
        return pa.concat_tables(_phrases(*_united(rows.to_pylist()), least))

    automata, span = docs.mapInArrow(count, AUTOMATON), fan_in
    while span < shards:
        automata = automata.groupBy("part", F.floor(F.col("shard") / span)).applyInArrow(unite, AUTOMATON)
        span *= fan_in
    return automata.groupBy("part").applyInArrow(finish, "lang string, size int, phrase string, count bigint")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000
                 ) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    A phrase of 2 to ``longest`` words found ``a`` times is cut in two where its parts,
    found ``l`` and ``r`` times, make it least surprising: its score is a million times
    ``a * a / (l * r)``, rounded down. A phrase goes if a longer one that holds it is found at
    least ``covered_percent`` % as often. ``n`` counts all words of the language. Equal
    scores are ordered by ``a``, then by phrase.

    Letters A-Z are lower-cased, and phrases don't reach over punctuation or line ends.
    A NULL language is ``und``; NULL and blank texts add nothing; repeated rows count each
    time. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    found = frequent_phrases(docs, longest, least).checkpoint()
    counts = found.select("lang", "phrase", "count")
    phrases = found.filter("size > 1").select(
        "lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words"), "size")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("head"),
        F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("rest"))
    scored = (cuts.join(counts.toDF("lang", "head", "l"), ["lang", "head"])
              .join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
              # Squares of counts pass 64 bits; decimals of 38 digits hold them.
              .withColumn("score", F.expr("""(CAST(1000000 AS decimal(7, 0)) * CAST(a AS decimal(15, 0))
                  * CAST(a AS decimal(15, 0))) DIV (CAST(l AS decimal(19, 0)) * CAST(r AS decimal(19, 0)))""")))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.filter("size > 2").select("lang", F.col("a").alias("longer"), F.explode(F.expr("""
        flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1),
            i -> array_join(slice(words, i, s), ' '))))""")).alias("phrase"))
    longest_found = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(longest_found, ["lang", "phrase"], "left").filter(
        f"longer IS NULL OR 100 * longer < {int(covered_percent)} * a")
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.expr("row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)"))
    words = found.filter("size = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    return ranked.filter(F.col("rank") <= top).join(words, "lang").select(
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
