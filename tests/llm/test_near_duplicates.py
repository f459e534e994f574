"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

from pitlens.llm import near_duplicates
from pitlens.llm.near_duplicates import Similarity, near_duplicate_groups


def _made_up_documents():
    """Texts invented for the test: copies with growing edits, blanks and short ones."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    docs = {}
    for family in range(6):
        base = [rng.choice(words) for _ in range(rng.choice([30, 120, 700]))]
        for _ in range(9):
            copy = list(base)
            for _ in range(int(len(copy) * rng.choice([0, 0, 0.02, 0.04, 0.06]))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            docs[len(docs)] = rng.choice([" ", "\n", "  "]).join(copy)
    for text in ["", None, " \t\n", "One two", "one  TWO", "one two three", "Ä b c d", "ä b c d"]:
        docs[len(docs)] = text
    return docs


def _expected(docs, words, percent):
    sets = {}
    for doc, text in docs.items():
        tokens = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        span = min(words, len(tokens))
        sets[doc] = {tuple(tokens[i:i + span]) for i in range(len(tokens) - span + 1)} if tokens else set()
    label = {d: d for d in docs}
    for _ in docs:
        for a in docs:
            for b in docs:
                if sets[a] and sets[b] and label[a] > label[b] and (
                        100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])):
                    label[a] = label[b]
    return {d: (len(sets[d]), label[d], label[d] == d) for d in docs}


def _labels(ids, links):
    """The smallest id that each one reaches over the links."""
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_matches_brute_force(spark):
    docs = _made_up_documents()
    df = spark.createDataFrame([(d, t, "x", "y") for d, t in docs.items()],
                               "doc_id long, text string, component string, bucket string")
    for words in (4, 5):
        rows = near_duplicate_groups(df, Similarity(words=words)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == _expected(docs, words, 80)
        assert len(rows) == len(docs)


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, None), (2, "a b c d e f"), (None, "a b c d e f")]
    found = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [(1, 1, True), (2, 1, False)]


def test_pairs_left_apart_are_all_compared(spark):
    """Buckets join all that is linked, whole and cut into blocks, over several batches."""
    docs = _made_up_documents()
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    signed = near_duplicates.signatures(df).filter("n_shingles > 0").checkpoint()
    members = signed.selectExpr("explode(bands) AS bucket", "doc_id")
    groups = spark.createDataFrame([(1, 0), (0, 0)], "node long, component long")
    sets = {d: set(near_duplicates.shingle_hashes(t, 5).tolist()) for d, t in docs.items()}
    alike = {(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        for part_rows in (1024, 3):
            links = near_duplicates._remaining_links(
                members, groups, signed, df, Similarity(), part_rows).collect()
            found = {(r.src, r.dst) for r in links}
            assert found <= alike - {(0, 1)}
            assert _labels(docs, found | {(0, 1)}) == _labels(docs, alike | {(0, 1)})
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_links_to_a_large_group_do_not_grow_with_it(spark):
    base = [f"w{i}" for i in range(200)]
    docs = {i: " ".join(base[:i % 200] + [f"new{i}"] + base[i % 200 + 1:]) for i in range(400)}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    signed = near_duplicates.signatures(df).checkpoint()
    members = signed.selectExpr("explode(bands) AS bucket", "doc_id")
    groups = spark.createDataFrame([(i, 0) for i in range(395)], "node long, component long")
    found = {(r.src, r.dst) for r in near_duplicates._remaining_links(
        members, groups, signed, df, Similarity()).collect()}
    assert set(_labels(docs, found | {(0, i) for i in range(395)}).values()) == {0}
    assert len(found) < 400  # the five documents apart are similar to all 395 others
