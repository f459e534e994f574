"""Near-duplicate documents by min-max hashing.

A document's signature keeps both the smallest and the largest value of its
shingles under each permutation, so half as many permutations are evaluated
as for plain min-hashing of the same length. Each kept value agrees between
two documents with the probability of their Jaccard similarity. Bands of the
signature are hashed into bucket keys; documents that share a bucket are
candidates, and a candidate counts only after the full shingle sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlens.operators.components import connected_components
from pitlens.operators.joins import bounded_broadcast
from pitlens.session import checkpoint_root

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """What counts as a near duplicate, and how widely to look for one.

    Two documents are linked when ``intersection / union`` of their sets of
    ``words``-word shingles is at least ``percent`` / 100. With 102
    permutations and bands of 6 values, a pair at 80 % similarity shares no
    bucket with a probability of about 3 in 100,000, one at 85 % of 3 in 10 million.
    """

    words: int = 5
    percent: int = 80
    permutations: int = 102
    band: int = 6
    seed: int = 17


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles.

    Letters A-Z are lower-cased and words end at ASCII white space. A text
    with fewer words than a shingle is one shingle as a whole; without words
    there is none.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    memo: dict[bytes, int] = {}
    hashes = np.fromiter((memo.get(t) or memo.setdefault(t, xxhash.xxh3_64_intdigest(t))
                          for t in tokens), np.uint64, len(tokens))
    span = min(words, len(tokens))
    count = len(tokens) - span + 1
    mixed = np.full(count, span, np.uint64)
    for i in range(span):
        mixed = (mixed ^ hashes[i:i + count]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _signature(shingles: np.ndarray, multipliers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest, then the largest value under each permutation."""
    low = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    high = np.zeros(len(multipliers), np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 4096):  # a long text stays small in memory
        permuted = multipliers * values[None, start:start + 4096]
        permuted += offsets
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return np.concatenate([low, high])


def _bands(signature: np.ndarray, band: int) -> list[int]:
    """Bucket keys of the signature's bands."""
    return [xxhash.xxh3_64_intdigest(row.tobytes(), seed=i) - 2 ** 63
            for i, row in enumerate(signature.reshape(-1, band))]


def _sketch(signature: np.ndarray) -> bytes:
    """One byte for each value of the signature."""
    return (signature * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes()


def _numbered(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` of the rows that have an id, and what ranks repeated ids.

    Of rows that repeat a doc_id, the one with the longest text stands.
    """
    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text",
                           "coalesce(length(text), -1) AS n_chars",
                           "xxhash64(text) AS text_hash").filter("doc_id IS NOT NULL")


def signatures(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands, sketch``, one row for each doc_id.

    ``set_key`` is a 128-bit hash of the whole shingle set; a document
    without shingles has its own id there and no bands. The share of equal
    bytes in two sketches estimates the documents' similarity.
    """
    draw = np.random.default_rng(like.seed)
    multipliers = (draw.integers(0, 2 ** 32, like.permutations, np.uint32) | 1)[:, None]
    offsets = draw.integers(0, 2 ** 32, like.permutations, np.uint32)[:, None]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, sketches = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                shingles = shingle_hashes(text.as_py(), like.words)
                sizes.append(len(shingles))
                if len(shingles):
                    keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    signature = _signature(shingles, multipliers, offsets)
                    bands.append(_bands(signature, like.band))
                    sketches.append(_sketch(signature))
                else:
                    keys.append(doc_id.to_bytes(8, "big", signed=True))
                    bands.append([])
                    sketches.append(b"")
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "n_chars", "text_hash")),
                 pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "n_chars", "text_hash", "n_shingles", "set_key", "bands", "sketch"])

    signed = _numbered(docs).mapInArrow(
        sign, "doc_id bigint, n_chars int, text_hash bigint, n_shingles bigint, set_key binary,"
              " bands array<bigint>, sketch binary")
    kept = F.max(F.struct("n_chars", "text_hash", "n_shingles", "set_key", "bands", "sketch")).alias("s")
    return signed.groupBy("doc_id").agg(kept).select(
        "doc_id", "s.n_shingles", "s.set_key", "s.bands", "s.sketch")


def _similar(left: np.ndarray, right: np.ndarray, like: Similarity) -> bool:
    both = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * both >= like.percent * (len(left) + len(right) - both)


def _texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id, text`` of the documents whose ``doc_id`` is in ``ids``.

    Only their texts are shuffled, as long as the ids are few enough to broadcast.
    """
    return (_numbered(docs).join(bounded_broadcast(ids.distinct()), "doc_id", "left_semi")
            .groupBy("doc_id").agg(F.max(F.struct("n_chars", "text_hash", "text")).alias("s"))
            .select("doc_id", "s.text"))


def confirmed_links(pairs: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """The ``src, dst`` pairs whose full shingle sets are similar enough."""
    pairs = pairs.checkpoint()
    texts = _texts_of(pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")), docs)
    sides = (pairs.join(texts.toDF("src", "src_text"), "src")
             .join(texts.toDF("dst", "dst_text"), "dst")
             .select("src", "dst", "src_text", "dst_text"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, left = [], None, None
            for src, a, b in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if src != last or left is None:
                    last, left = src, shingle_hashes(a.as_py(), like.words)
                right = shingle_hashes(b.as_py(), like.words)
                keep.append(_similar(left, right, like))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return sides.mapInArrow(confirm, "src bigint, dst bigint")


def _candidates(members: DataFrame) -> DataFrame:
    """One ``src, dst`` pair per document: the bucket lead it meets most often.

    ``members`` has ``bucket, doc_id``. Each bucket's lead is its smallest
    document, found by a partial aggregate, so no bucket is gathered anywhere.
    """
    leads = (members.groupBy("bucket").agg(F.min("doc_id").alias("lead"),
                                           F.max("doc_id").alias("last"))
             .filter("lead < last").drop("last"))
    met = (members.join(leads, "bucket").filter("doc_id > lead")
           .groupBy("doc_id", "lead").agg(F.count(F.lit(1)).alias("times")))
    best = met.groupBy("doc_id").agg(F.max(F.struct("times", -F.col("lead"))).alias("best"))
    return best.select((-F.col("best.col2")).alias("src"), F.col("doc_id").alias("dst"))


def _placed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with the group each document is in so far."""
    return members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("group"))


def _open_candidates(members: DataFrame, groups: DataFrame, leads: int) -> DataFrame:
    """One pair per document to try, in buckets whose documents are not all in one group yet.

    ``leads`` documents are drawn anew for each bucket. A document tries the one of
    another group that it meets in most of its buckets, so there are never more pairs than
    documents, however large a group is; what stays apart is compared in full later.
    """
    placed = _placed(members, groups)
    draws = [F.min(F.struct(F.xxhash64("doc_id", "bucket", F.lit(i)).alias("draw"), "doc_id", "group"))
             for i in range(leads)]
    mixed = (placed.groupBy("bucket").agg(F.min("group").alias("first"), F.max("group").alias("last"),
                                          F.array(*draws).alias("leads"))
             .filter("first < last").select("bucket", "leads"))
    met = (placed.join(mixed, "bucket")
           .select("doc_id", "group", F.explode(F.array_distinct("leads")).alias("lead"))
           .filter(F.col("group") != F.col("lead.group"))
           .groupBy("doc_id", F.col("lead.doc_id").alias("lead")).agg(F.count(F.lit(1)).alias("times")))
    best = met.groupBy("doc_id").agg(F.max(F.struct("times", F.xxhash64("doc_id", "lead"), "lead")).alias("best"))
    return best.select(F.least("doc_id", "best.lead").alias("src"),
                       F.greatest("doc_id", "best.lead").alias("dst")).distinct()


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``block`` in tables that end where a block ends."""
    waiting: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        waiting.append(batch)
        last = batch["block"][-1].as_py()
        if waiting[0]["block"][0].as_py() != last:
            table = pa.Table.from_batches(waiting)
            end = int(np.argmax(table["block"].to_numpy() == last))
            yield table.slice(0, end)
            waiting = table.slice(end).to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting)


def _open_pairs(table: pa.Table, least: float) -> np.ndarray:
    """Row numbers of the pairs to compare, of whole blocks.

    A pair is in one block but in different groups, its sketches agree in a share of
    at least ``least``, and the block belongs to the first bucket the two share.
    """
    block, bucket, part, group = (table[c].to_numpy() for c in ("block", "bucket", "part", "group"))
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(table), -1)
    bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    found = [np.empty((0, 2), np.int64)]
    starts = np.r_[0, np.flatnonzero(block[1:] != block[:-1]) + 1]
    for start, end in zip(starts, np.r_[starts[1:], len(table)]):
        names, sizes = np.unique(group[start:end], return_counts=True)
        # Every pair sought has an end outside the largest group.
        rows = start + np.flatnonzero(group[start:end] != names[sizes.argmax()])
        step = max(1, 8_000_000 // sketches[start:end].size)
        for i in range(0, len(rows), step):
            some = rows[i:i + step]
            alike = (sketches[some, None] == sketches[None, start:end]).mean(axis=2) >= least
            alike &= group[some, None] != group[None, start:end]
            if part[start] != part[end - 1]:  # of two parts, only pairs across them
                alike &= part[some, None] != part[None, start:end]
            left, right = np.nonzero(alike)
            found.append(np.sort(np.stack([some[left], start + right], axis=1), axis=1))
    pairs = np.unique(np.concatenate(found), axis=0)
    first = (bands[pairs[:, 0]] == bands[pairs[:, 1]]).argmax(axis=1)
    return pairs[bands[pairs[:, 0], first] == bucket[pairs[:, 0]]]


def _remaining_links(members: DataFrame, groups: DataFrame, signed: DataFrame, docs: DataFrame,
                     like: Similarity, part_rows: int = 1024) -> DataFrame:
    """``src, dst`` links that join all groups with similar documents in a shared bucket.

    A bucket of many documents is cut into parts of about ``part_rows``, and each
    two parts are a block, compared inside a task: first by sketches, to find the
    documents whose texts are needed, then by full shingle sets. Only links leave the
    task, and none between groups that its earlier links have joined: a document next to
    a large group gives one link, not one for each member. The limit for sketches lies
    over four standard errors below the wanted similarity.
    """
    placed = _placed(members, groups)
    mixed = (placed.groupBy("bucket").agg(F.min("group").alias("first"), F.max("group").alias("last"),
                                          F.count(F.lit(1)).alias("n"))
             .filter("first < last").selectExpr("bucket", f"int(ceil(n / {part_rows})) AS parts"))
    dealt = (placed.join(mixed, "bucket").join(signed.select("doc_id", "sketch", "bands"), "doc_id")
             .withColumn("part", F.expr("int(pmod(xxhash64(doc_id), parts))"))
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .select(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
                     "bucket", "part", "doc_id", "group", "sketch", "bands"))
    share = like.percent / 100
    least = share - 4.3 * (share * (1 - share) / (2 * like.permutations)) ** 0.5

    def with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            yield from table.take(np.unique(_open_pairs(table, least))).to_batches()

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined_to: dict[int, int] = {}

        def joined(group: int) -> int:
            while group in joined_to:
                above = joined_to[group]
                joined_to[group] = joined_to.get(above, above)  # a shorter way next time
                group = joined_to[group]
            return group

        for table in _whole_blocks(batches):
            ids, group, links, sets = table["doc_id"].to_pylist(), table["group"].to_pylist(), [], {}
            for pair in _open_pairs(table, least).tolist():
                left, right = (joined(group[row]) for row in pair)
                if left == right:
                    continue
                for row in pair:
                    if row not in sets:
                        sets[row] = shingle_hashes(table["text"][row].as_py(), like.words)
                if _similar(sets[pair[0]], sets[pair[1]], like):
                    links.append(sorted(ids[row] for row in pair))
                    joined_to[left] = right
            yield pa.RecordBatch.from_arrays(
                [pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["src", "dst"])

    def by_block(rows: DataFrame) -> DataFrame:
        return rows.repartition("block").sortWithinPartitions("block", "part")

    needed = by_block(dealt).mapInArrow(with_partner, dealt.schema).checkpoint()
    texts = _texts_of(needed.select("doc_id"), docs)
    return by_block(needed.join(texts, "doc_id")).mapInArrow(confirm, "src bigint, dst bigint")


def near_duplicate_groups(docs: DataFrame, like: Similarity = Similarity(), rounds: int = 1,
                          leads: int = 3) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each document of ``docs``.

    ``component_id`` is the smallest document reachable over links, ``kept``
    marks that document. Documents with equal shingle sets form one class and
    only its smallest member looks for partners. Each class first tries the
    bucket lead it meets most often; then, ``rounds`` times, buckets that
    still hold several groups try further leads. That joins large groups with few
    comparisons. At last every pair that shares a bucket and is still apart is
    compared, so groups joined only through one outlying copy are found too.

    Rows without a doc_id are left out; rows that repeat a doc_id count as
    one document with the longest text. NULL and blank texts have no
    shingles and stay alone. Other columns of ``docs`` are not read.
    """
    checkpoint_root(docs.sparkSession)
    signed = signatures(docs, like).checkpoint()
    classes = signed.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("class_id"))
    # Buckets with a single class cannot link anything; they go before any join.
    entries = (signed.join(classes, (signed.set_key == classes.set_key)
                           & (signed.doc_id == classes.class_id), "left_semi")
               .select("doc_id", F.explode("bands").alias("bucket")))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = entries.join(shared, "bucket", "left_semi").checkpoint()

    links = confirmed_links(_candidates(members), docs, like).checkpoint()
    groups = connected_components(links)
    for _ in range(rounds):
        more = confirmed_links(_open_candidates(members, groups, leads), docs, like).checkpoint()
        if more.isEmpty():
            break
        links = links.union(more)
        groups = connected_components(links)
    last = _remaining_links(members, groups, signed, docs, like).checkpoint()
    if not last.isEmpty():
        groups = connected_components(links.union(last))

    labelled = classes.join(groups, classes.class_id == groups.node, "left").select(
        "set_key", F.coalesce("component", "class_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(labelled, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"))
