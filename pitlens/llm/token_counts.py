"""Token counts of documents of any length.

A huge document is cut into overlapping chunks that are encoded apart from each
other, on as many executors as there are chunks. Every chunk reports where its
tokens may safely be cut; two neighbours are spliced at a cut that both found in
their overlap. Where they share none, as in a run of a million spaces, the
document is cut anew with longer chunks and wider overlaps.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlens.session import checkpoint_root

#: Text between stable cuts: white space, then what follows up to the next white space.
#: A byte-level vocabulary never joins a visible character with white space behind it,
#: so each part has the same tokens alone as in the text. The separators 1C to 1F are
#: white space in Python only and count as visible.
PARTS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


class PartTokens(dict):
    """How many tokens each part of a text has, encoded once and then remembered."""

    def __init__(self, path: str, remembered: int = 1_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as vocabulary:
            cutter = json.load(vocabulary)["pre_tokenizer"]
        if cutter != cutter | {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            raise ValueError(f"{path} is no byte-level vocabulary that splits at white space")
        self._tokenizer, self._remembered = Tokenizer.from_file(path), remembered
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __missing__(self, part: str) -> int:
        if len(self) >= self._remembered:
            self.clear()
        tokens = self[part] = len(self._tokenizer.encode(part, add_special_tokens=False))
        return tokens

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, PARTS.findall(text)))

    def cuts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where each part of ``text`` ends, and the number of tokens up to there."""
        parts = PARTS.findall(text)
        return (np.cumsum([len(part) for part in parts], dtype=np.int64),
                np.cumsum([self[part] for part in parts], dtype=np.int64))


_counters: dict[str, PartTokens] = {}


def _counter(path: str) -> PartTokens:
    if path not in _counters:
        _counters[path] = PartTokens(path)
    return _counters[path]


def _whole_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            tokens = pa.array([counter.count(text.as_py() or "") for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], tokens],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return docs.mapInArrow(count, docs.select("doc_id", "n_bytes").withColumn(
        "n_tokens", F.lit(0).cast("bigint")).schema)


def _chunks(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``text_key, number, last, part``: each text in chunks that reach ``overlap`` into the next."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["text_key"].to_pylist(), batch["text"]):
                text = text.as_py()
                for number in range(max(1, -(-(len(text) - overlap) // chunk))):
                    start, end = number * chunk, (number + 1) * chunk + overlap
                    yield pa.RecordBatch.from_pylist([{
                        "text_key": key, "number": number, "last": end >= len(text),
                        "part": text[start:end]}])

    # Copies of a text give the same chunks, which are encoded once.
    return texts.mapInArrow(cut, "text_key string, number bigint, last boolean, part string").dropDuplicates(
        ["text_key", "number"])


def _chunk_seams(chunks: DataFrame, vocabulary: str, chunk: int, overlap: int) -> DataFrame:
    """What each chunk knows about the seams at its start and at its end.

    ``tail`` and ``head`` map the stable cuts in a seam's overlap to the tokens that the
    chunk before and the chunk behind it have up to there.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                ends, tokens = counter.cuts(row["part"])
                ends, tokens, total = ends[:-1], tokens[:-1], int(tokens[-1])

                def within(start: int) -> list[tuple[int, int]]:
                    inside = (ends >= start) & (ends < start + overlap)
                    return list(zip((ends[inside] - start).tolist(), tokens[inside].tolist()))

                rows.append({"text_key": row["text_key"], "seam": row["number"], "head": within(0),
                             "total": total if row["last"] else None})
                if not row["last"]:
                    rows.append({"text_key": row["text_key"], "seam": row["number"] + 1, "tail": within(chunk)})
            yield pa.RecordBatch.from_pylist(rows, schema)

    cuts = pa.map_(pa.int64(), pa.int64())
    schema = pa.schema([("text_key", pa.string()), ("seam", pa.int64()), ("head", cuts), ("tail", cuts),
                        ("total", pa.int64())])
    return chunks.mapInArrow(encode, "text_key string, seam bigint, head map<bigint,bigint>,"
                                     " tail map<bigint,bigint>, total bigint")


def _spliced_counts(texts: DataFrame, vocabulary: str, chunk: int, overlap: int) -> DataFrame:
    """``text_key, n_tokens``, which is NULL where two neighbours share no cut.

    From a shared cut on, the chunk behind it is right, up to the cut that it shares
    with the next one. So each seam adds the tokens that the chunk before it has up to
    the cut and takes off those of the chunk behind it; the last chunk adds all it has.
    """
    seams = (_chunk_seams(_chunks(texts, chunk, overlap), vocabulary, chunk, overlap)
             .groupBy("text_key", "seam").agg(
                 F.first("head", True).alias("head"), F.first("tail", True).alias("tail"),
                 F.max("total").alias("total")))
    at = F.array_min(F.array_intersect(F.map_keys("head"), F.map_keys("tail")))
    moved = F.when(F.col("seam") == 0, 0).otherwise(
        F.try_element_at("tail", at) - F.try_element_at("head", at))
    return seams.select("text_key", "total", moved.alias("moved")).groupBy("text_key").agg(
        F.when(F.count("moved") == F.count(F.lit(1)), F.sum("moved") + F.max("total")).alias("n_tokens"))


def count_tokens(docs: DataFrame, vocabulary: str, chunk: int = 65_536, overlap: int = 1_024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    ``vocabulary`` is the ``.json`` file of a byte-level vocabulary. Counts are those
    of its library for the whole text, without tokens added at the ends; a special
    token's string inside a text is that token. Documents of more than ``chunk``
    characters are counted in chunks. A NULL text is empty; repeated rows and rows
    without a doc_id are counted like others. Other columns are not read.
    """
    if not 0 < overlap <= chunk:
        raise ValueError("chunks must be at least as long as their overlap")
    docs = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    whole = _whole_counts(docs.filter(~is_long), vocabulary)
    # Equal texts have equal counts, so a long text is known by its hash and not by its row.
    long_docs = docs.filter(is_long).withColumn("text_key", F.sha2("text", 256))
    left = long_docs.select("text_key", "text")
    checkpoint_root(docs.sparkSession)
    counted = None
    while True:
        found = _spliced_counts(left, vocabulary, chunk, overlap).checkpoint()
        done = found.filter("n_tokens IS NOT NULL")
        counted = done if counted is None else counted.union(done)
        open_texts = found.filter("n_tokens IS NULL").select("text_key")
        if open_texts.isEmpty():
            break
        left = left.join(open_texts, "text_key", "left_semi")
        chunk, overlap = 8 * chunk, 8 * overlap
    return whole.union(long_docs.join(counted, "text_key").select("doc_id", "n_bytes", "n_tokens"))
