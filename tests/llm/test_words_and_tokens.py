"""Token counts, periodic runs and collocations against plain recomputation, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitlens.llm import collocations, periodic_runs, queries, token_counts

DOCS = "doc_id long, text string, lang string, n_tokens string, runs string, words string"


def _docs(spark, texts, langs=("en", None, "fr", "zh Hant\n", "")):
    rows = [(i if i % 7 else None, text, langs[i % len(langs)], "x", "y", "z") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_those_of_whole_texts(spark):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    signs = list("aäb7'!.|<> \n\t \x1c​漢") + ["the", " word", "  ", "'re", "<|endoftext|>", "\r\n"]
    texts = [None, "", " ", "one", "x" * 900, " " * 900, "漢" * 700, "<|endoftext|>" * 60, "same text " * 50, "same text " * 50]
    texts += ["".join(rng.choices(signs, k=rng.randint(1, 400))) for _ in range(60)]
    whole = Tokenizer.from_file(_vocabulary())
    expected = Counter((len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False))) for t in texts)
    for chunk, overlap in ((64, 16), (200, 3), (65_536, 1_024)):
        found = token_counts.count_tokens(_docs(spark, texts), _vocabulary(), chunk, overlap).collect()
        assert Counter((row.n_bytes, row.n_tokens) for row in found) == expected
    assert token_counts.count_tokens(_docs(spark, []), _vocabulary()).count() == 0


def test_token_counts_refuse_other_kinds_of_vocabulary():
    with pytest.raises(ValueError):
        token_counts.PartTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _plain_runs(words, shortest):
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(shortest, 3 * period):
                runs.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def _repetitive(rng):
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 9]))}" for _ in range(rng.randint(0, 70))]
    for _ in range(rng.randint(0, 2)):
        unit = [f"u{rng.randrange(20)}" for _ in range(rng.randint(1, 14))]
        at = rng.randint(0, len(words))
        words[at:at] = (unit * 9)[:rng.randint(len(unit), 8 * len(unit))]
    return words


def test_runs_match_brute_force(spark):
    rng = random.Random(3)
    words = [_repetitive(rng) for _ in range(250)]
    texts = [None, "", " \n "] + [rng.choice([" ", "\n", " \t"]).join(w) for w in words]
    for shortest in (6, 24):
        found = periodic_runs.periodic_runs(_docs(spark, texts), shortest, batch_bytes=5_000).collect()
        plain = Counter()
        for own in [[], [], [], *words]:
            runs = _plain_runs(own, shortest)
            gone = {i for start, length, period in runs for i in range(start + period, start + length)}
            plain[len(own), tuple(runs), " ".join(w for i, w in enumerate(own) if i not in gone)] += 1
        assert Counter((r.n_words, tuple(tuple(run) for run in r.runs), r.collapsed) for r in found) == plain


def test_runs_of_one_word_and_of_no_order():
    assert periodic_runs.find_runs(np.zeros(50_000, np.int64), np.zeros(50_000, np.int64)).tolist() == [[0, 50_000, 1]]
    # The order of two words in which no stretch comes three times in a row, though halves look alike to weak hashes.
    order = np.array([i.bit_count() % 2 for i in range(2 ** 14)], np.int64)
    assert len(periodic_runs.find_runs(order, np.zeros(len(order), np.int64))) == 0


def test_strongest_run_and_digests(spark):
    text = " ".join(["a"] * 30 + ["b", "c", "d"] * 10 + ["end"])
    row = queries.run_digests(periodic_runs.periodic_runs(_docs(spark, [text]))).first()
    listed = "0,30,1\n30,30,3\n"
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 30, 1, 30_000)
    assert row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"a b c d end").hexdigest()
    empty = queries.run_digests(periodic_runs.periodic_runs(_docs(spark, [None]))).first()
    assert (empty.n_runs, empty.start, empty.exponent_milli) == (0, None, None)
    assert empty.runs_sha256 == empty.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def _plain_collocations(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        ranked = []
        for phrase, a in frequent.items():
            if len(phrase) == 2 and any(100 * b >= 50 * a for p, b in frequent.items()
                                        if len(p) == 3 and phrase in (p[:2], p[1:])):
                continue
            score, _, left, right = min((10 ** 6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k,
                                         found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def test_collocations_match_brute_force(spark):
    rng = random.Random(11)
    words = ["The", "the", "of", "cat", "sat", "É", "é", "x-y", " "]
    ends = [" ", " ", " ", " ", "\t", ", ", ".\n", "  ", "!"]
    texts = [None, "", " ,. "] + ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(1, 120)))
                                  for _ in range(120)]
    docs = _docs(spark, texts).repartition(7)
    rows = [(row.lang, row.text) for row in docs.collect()]
    found = sorted(tuple(row) for row in collocations.collocations(docs, top=40).collect())
    assert found == _plain_collocations(rows, 10, 40)
    assert collocations.collocations(_docs(spark, [])).count() == 0

    def counted(**sizes):
        return Counter(tuple(row) for row in collocations.frequent_phrases(docs, **sizes).collect() if row.size)

    whole = counted()
    assert whole and whole == counted(block_chars=900, part_chars=4_000, fan_in=2)
