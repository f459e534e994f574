"""Stretches of a text that repeat with a period, found on a grammar of its words.

Pairs of neighbouring symbols that occur often are replaced by new symbols, round by
round, for a batch of documents at once; what is left of a document is paired up
into a balanced tree. Each symbol so stands for a stretch of words, and equal symbols
for equal stretches. A run that lies in a text crosses the middle of the smallest
symbol that covers it. So every symbol is searched once, for runs across its middle,
and what it holds is carried to all places where the symbol stands.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PRIME = np.int64(2 ** 31 - 1)
RESULT = ("n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def _spread(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of ``counts`` numbers from ``first``: each number's range, and the numbers."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner] + first[owner]


def _symbols(words: np.ndarray, doc: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """All symbols made of two others: ``start, middle, end, name`` of every place they stand.

    Positions count the words of the batch; ``name`` tells the symbols of one round apart.
    """
    symbol, start, end = words.astype(np.int64), np.arange(len(words)), np.arange(1, len(words) + 1)
    by_count = True
    while True:
        inner = np.flatnonzero(doc[1:] == doc[:-1])
        if not len(inner):
            return
        weight = np.zeros(len(symbol) + 1, np.int64)  # of the pair that ends at a symbol
        if by_count:
            pairs = symbol[inner] * (symbol.max() + 1) + symbol[inner + 1]
            _, name, times = np.unique(pairs, return_inverse=True, return_counts=True)
            weight[inner + 1] = np.where(times[name] > 1, times[name] * len(times) + name + 1, 0)
        else:
            weight[inner + 1] = 1
        # Of equal pairs in a row every second one counts, of different ones the more frequent.
        changed = np.r_[True, weight[1:] != weight[:-1]]
        weight[(np.arange(len(weight)) - np.flatnonzero(changed)[np.cumsum(changed) - 1]) % 2 == 1] = 0
        taken = np.flatnonzero((weight[1:-1] > weight[:-2]) & (weight[1:-1] > weight[2:]))
        if by_count and len(taken) * 32 < len(symbol):
            by_count = False  # hardly anything repeats; the rest is paired up as it stands
            continue
        names = weight[taken + 1] if by_count else np.arange(len(taken))
        yield start[taken], start[taken + 1], end[taken + 1], names
        symbol[taken] = symbol.max() + 1 + (np.unique(names, return_inverse=True)[1] if by_count else names)
        end[taken] = end[taken + 1]
        kept = np.ones(len(symbol), bool)
        kept[taken + 1] = False
        symbol, start, end, doc = symbol[kept], start[kept], end[kept], doc[kept]


class _Repeats:
    """Where stretches of a batch's words occur again, and how far they agree."""

    def __init__(self, words: np.ndarray, gram: int, seed: int) -> None:
        self.words, self.gram, count = words, gram, max(len(words) - gram + 1, 0)
        draw = np.random.default_rng(seed)
        hashes = np.zeros(count, np.uint64)
        for i in range(gram):
            hashes = (hashes ^ words[i:i + count].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        order = np.argsort(hashes, kind="stable")
        new = np.r_[True, hashes[order[1:]] != hashes[order[:-1]]][:count]
        self.kind = np.empty(count, np.int64)
        self.kind[order] = np.cumsum(new)
        self.places = self.kind[order] * len(words) + order
        distance = np.where(new[1:], len(words), np.diff(order))
        self.nearest = np.empty(count, np.int64)  # distance to the next equal stretch
        self.nearest[order] = np.minimum(np.r_[len(words), distance][:count], np.r_[distance, len(words)][:count])
        self.base = int(draw.integers(2 ** 20, 2 ** 30))
        self.prefix = self.power = np.zeros(0, np.int64)

    def _hash_prefixes(self) -> None:
        power = np.ones(1, np.int64)
        while len(power) <= len(self.words):
            power = np.r_[power, power * pow(self.base, len(power), int(_PRIME)) % _PRIME]
        self.power = power
        terms = (self.words.astype(np.int64) + 1) % _PRIME * power[:len(self.words)] % _PRIME
        self.prefix = np.r_[0, np.cumsum(terms)] % _PRIME

    def _agree(self, left: np.ndarray, right: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """For how many words two places agree, forwards or ``back``, up to ``most``."""
        low, high = np.zeros(len(left), np.int64), most.copy()
        while (low < high).any():
            size = (low + high + 1) // 2
            a, b = (left - size, right - size) if back else (left, right)
            same = ((self.prefix[a + size] - self.prefix[a]) % _PRIME * self.power[b - a] % _PRIME
                    == (self.prefix[b + size] - self.prefix[b]) % _PRIME)
            low, high = np.where(same, size, low), np.where(same, high, size - 1)
        return low

    def runs_across(self, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
        """``symbol, start, end, period`` of runs of three periods or more across each middle.

        Such a run of at least ``3 * gram`` words holds the ``gram`` words behind or
        before the middle once more, a period away. Hence their other places within a
        third of the symbol give all periods to try.
        """
        found = [np.empty((0, 4), np.int64)]
        reach = (end - start) // 3
        for at in (middle, middle - self.gram):
            open_ = np.flatnonzero((at >= start) & (at + self.gram <= end))
            open_ = open_[self.nearest[at[open_]] <= reach[open_]]
            if not len(open_):
                continue
            if not len(self.prefix):
                self._hash_prefixes()
            kind = self.kind[at[open_]] * len(self.words)
            first = np.searchsorted(self.places, kind + np.maximum(start, at - reach)[open_])
            last = np.searchsorted(self.places, kind + np.minimum(end - self.gram, at + reach)[open_], "right")
            sizes = np.cumsum(last - first) // 2_000_000
            for block in range(int(sizes[-1]) + 1):  # a few million periods at a time
                some = np.flatnonzero(sizes == block)
                owner, place = _spread(first[some], (last - first)[some])
                owner = open_[some[owner]]
                other = self.places[place] % len(self.words)
                left, right = np.minimum(at[owner], other), np.maximum(at[owner], other)
                true = left < right
                owner, left, right = owner[true], left[true], right[true]
                begin = left - self._agree(left, right, left - start[owner], True)
                stop = right + self._agree(left, right, end[owner] - right, False)
                period = right - left
                long = (stop - begin >= 3 * self.gram) & (stop - begin >= 3 * period)
                found.append(_smallest_periods(np.stack([owner, begin, stop, period], axis=1)[long]))
        return _smallest_periods(np.concatenate(found))


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of equal stretches, the one with the smallest period; the period comes last in a row."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.r_[True, (runs[1:, :-1] != runs[:-1, :-1]).any(axis=1)][:len(runs)]]


def find_runs(words: np.ndarray, doc: np.ndarray, shortest: int = 24) -> np.ndarray:
    """``start, end, period`` of all runs of a batch of documents, by start and period.

    ``words`` are numbers for words, ``doc`` tells the documents apart. A run has at
    least ``shortest`` words and three periods, and does not grow at either end.
    """
    for seed in itertools.count():
        repeats, found, exact = _Repeats(words, shortest // 3, seed), [np.empty((0, 3), np.int64)], True
        for start, middle, end, name in _symbols(words, doc):
            long = np.flatnonzero(end - start >= shortest)
            _, first, name = np.unique(name[long], return_index=True, return_inverse=True)
            one = long[first]
            runs = repeats.runs_across(start[one], middle[one], end[one])
            # Hashes only propose; a chance match is seen here, and other hashes are drawn.
            exact = exact and all(np.array_equal(words[a:b - q], words[a + q:b]) for _, a, b, q in runs)
            order = np.argsort(name, kind="stable")
            places = np.bincount(name, minlength=len(one))
            owner, place = _spread((np.cumsum(places) - places)[runs[:, 0]], places[runs[:, 0]])
            moved = start[long[order[place]]] - start[one[runs[owner, 0]]]
            begin, stop, period = runs[owner, 1] + moved, runs[owner, 2] + moved, runs[owner, 3]
            before, behind = np.maximum(begin - 1, 0), np.minimum(stop, len(words) - 1)
            grows = (begin > 0) & (doc[before] == doc[begin]) & (words[before] == words[before + period])
            grows |= (stop < len(words)) & (doc[behind] == doc[begin]) & (words[behind] == words[behind - period])
            found.append(np.stack([begin, stop, period], axis=1)[~grows])
        if exact:
            runs = _smallest_periods(np.concatenate(found))
            return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _described(texts: list[bytes | None], shortest: int) -> pa.RecordBatch:
    """The words, runs and collapsed text of each text, all of them searched together."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    words = [(text or b"").split() for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(sizes)
    ids = np.fromiter(map(numbers.__getitem__, itertools.chain.from_iterable(words)), np.int64, sizes.sum())
    runs = find_runs(ids, np.repeat(np.arange(len(texts)), sizes), shortest)
    bounds = np.searchsorted(runs[:, 0], np.r_[0, ends])
    listed, collapsed = [], []
    for i, own in enumerate(words):
        first = int(ends[i] - sizes[i])
        listed.append([{"start": a - first, "length": b - a, "period": q}
                       for a, b, q in runs[bounds[i]:bounds[i + 1]].tolist()])
        if listed[-1]:
            kept = np.ones(len(own), bool)
            for run in listed[-1]:
                kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
            own = list(itertools.compress(own, kept.tolist()))
        collapsed.append(b" ".join(own))
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    return pa.RecordBatch.from_arrays(
        [pa.array(sizes), pa.array(listed, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())],
        ["n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, shortest: int = 24, batch_bytes: int = 4_000_000) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs``.

    Words end at ASCII white space and are numbered from 0. ``runs`` lists every
    longest stretch of at least ``shortest`` words that repeats with its smallest
    period at least three times, by start and period. ``collapsed`` is the text without
    the words behind the first period of a run, joined by single spaces. Texts are
    searched whole, about ``batch_bytes`` of them together.

    A NULL or blank text has no words and no runs, and an empty ``collapsed``. Repeated
    rows and rows without a doc_id are described like others; other columns are not read.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(text.as_buffer() or b"") for text in batch["text"]], np.int64)
            parts = np.cumsum(sizes) // batch_bytes
            edges = np.r_[0, np.flatnonzero(np.diff(parts)) + 1, len(batch)]
            for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if first < last:
                    found = _described(batch["text"][first:last].to_pylist(), shortest)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"][first:last], *found.columns], ["doc_id", *found.schema.names])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(describe, f"doc_id {kind}, {RESULT}")
