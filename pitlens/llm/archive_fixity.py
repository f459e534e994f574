"""Damage in copies of web archives, located by comparing hash trees.

Every record is hashed, the hashes of a range of offsets are hashed together,
then those of neighbouring ranges, up to one root per archive file. Equal
roots settle a file; below unequal ones only the branches that differ are read.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlens.session import checkpoint_root

RECORD = "archive string, offset bigint, record binary"


#: How a gzip member begins.
_GZIP = b"\x1f\x8b\x08"


def _member_end(data: bytes, start: int) -> int:
    """Where the gzip member at ``start`` ends; a damaged one ends where the next record begins."""
    member, at = zlib.decompressobj(31), start
    try:
        while at < len(data) and not member.eof:
            member.decompress(data[at:at + 65_536])
            at = min(at + 65_536, len(data))
        if member.eof:
            return at - len(member.unused_data)
    except zlib.error:
        pass
    at = data.find(_GZIP, start + 1)
    while at >= 0:
        try:
            if zlib.decompressobj(31).decompress(data[at:at + 1024], 5) == b"WARC/":
                return at
        except zlib.error:
            pass
        at = data.find(_GZIP, at + 1)
    return len(data)


def _record_end(data: bytes, start: int) -> int:
    """Where the record at ``start`` ends: by its stated length, if a record or the end follows there.

    Otherwise its length is damaged, and it ends before the next line that starts a record.
    """
    head = data.find(b"\r\n\r\n", start)
    size = re.search(rb"\r\ncontent-length:[ \t]*(\d{1,18})\r\n", data[start:head + 2].lower()) if head >= 0 else None
    if size:
        end = head + 8 + int(size[1])
        if end == len(data) or data.startswith(b"WARC/", end):
            return end
    following = data.find(b"\r\n\r\nWARC/", start)
    return following + 4 if following >= 0 else len(data)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``archive, offset, record`` of all records in the WARC files at ``path``.

    A record runs from its version line to the blank lines after its content.
    Bytes that start no record form one up to the next record. In a compressed file
    each gzip member is a record, as it is stored. A file is read as one value, so it
    must stay below 2 GB.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, start = content.as_py(), 0
                compressed = name.endswith(".gz") or data.startswith(_GZIP)
                while start < len(data):
                    end = _member_end(data, start) if compressed else _record_end(data, start)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name]), pa.array([start]), pa.array([data[start:end]], pa.binary())],
                        ["archive", "offset", "record"])
                    start = end

    files = spark.read.format("binaryFile").load(path).select(
        F.element_at(F.split("path", "/"), -1).alias("archive"), "content")
    return files.mapInArrow(split, RECORD)


def archive_pages(pages: DataFrame, pages_per_file: int = 1000) -> DataFrame:
    """``archive, offset, record``: ``page_id, url, html`` rows as WARC resource records.

    Each file holds a range of page ids, so offsets are summed within a bounded
    number of records. A NULL url or page is an empty one; a NULL page_id counts as 0.
    """
    page_id = F.coalesce("page_id", F.lit(0))
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                    F.lit("\r\nWARC-Record-ID: <urn:page:"), page_id.cast("string"),
                    F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"))
    records = pages.select(
        page_id.alias("page_id"), F.format_string("pages-%08d.warc", F.floor(page_id / pages_per_file)).alias("archive"),
        F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))
    return records.selectExpr("archive", """sum(octet_length(record)) OVER (PARTITION BY archive
        ORDER BY page_id, record ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - octet_length(record)
        AS offset""", "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """The tree's leaves: ``archive, node, hash``, where ``node`` is the record's offset."""
    return records.select(F.coalesce("archive", F.lit("")).alias("archive"),
                          F.coalesce("offset", F.lit(-1)).cast("bigint").alias("node"),
                          F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """Hash the ordered nodes of every ``width`` numbers together."""
    return nodes.groupBy("archive", F.floor(F.col("node") / width).alias("node")).agg(
        F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("node", "hash"))),
                                        lambda n: F.concat_ws(":", n["node"], n["hash"])), ","), 256).alias("hash"))


def damaged_records(copies: tuple[DataFrame, DataFrame], range_bytes: int = 1 << 20, fanout: int = 16
                    ) -> DataFrame:
    """``archive, offset, damage, first_hash, second_hash`` of every record that differs.

    ``copies`` are two sets of ``archive, offset, record`` rows. ``damage`` is
    ``altered``, ``missing`` (only in the first) or ``added`` (only in the
    second). A node stands for at most ``range_bytes`` of a file or
    ``fanout`` nodes, so none gathers more than that. Copies of a row
    with the same archive and offset are compared as a set.
    """
    checkpoint_root(copies[0].sparkSession)
    trees = [[record_hashes(copy).groupBy("archive", "node").agg(
        F.array_join(F.array_sort(F.collect_set("hash")), "+").alias("hash")).checkpoint()] for copy in copies]
    last = max(tree[0].agg(F.max("node")).first()[0] or 0 for tree in trees)
    widths = [range_bytes]
    while last // range_bytes >= fanout ** (len(widths) - 1):
        widths.append(fanout)
    for tree in trees:
        for width in widths:
            tree.append(_parents(tree[-1], width).checkpoint())

    differing = None
    for level in range(len(widths), -1, -1):
        sides = [tree[level] for tree in trees]
        if differing is not None:
            above = differing.select("archive", F.col("node").alias("above"))
            sides = [side.withColumn("above", F.floor(F.col("node") / widths[level]))
                     .join(above, ["archive", "above"], "left_semi").drop("above") for side in sides]
        first, second = (side.withColumnRenamed("hash", name)
                         for side, name in zip(sides, ("first_hash", "second_hash")))
        differing = first.join(second, ["archive", "node"], "full").filter("NOT first_hash <=> second_hash")
    return differing.select("archive", F.col("node").alias("offset"), F.expr("""
        CASE WHEN second_hash IS NULL THEN 'missing' WHEN first_hash IS NULL THEN 'added'
        ELSE 'altered' END""").alias("damage"), "first_hash", "second_hash")
