"""The corpus operators on small rows made up for the tests."""

from __future__ import annotations

import gzip
import math
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitlens.llm import (archive_fixity, decontamination, dialogues, main_text, packing, pseudonyms,
                         quality_classifier, quality_rules, sharding)

DOCS = "doc_id long, text string, lang string, source string, draw string, shard string"


def _texts() -> dict[int, str | None]:
    rng = random.Random(8)
    words = [f"word{i}" for i in range(90)] + ["Ärger", "éa", "A!", "#x"]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "a b a b a b a b"}
    for i in range(5, 70):
        lines = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 8))]
        texts[i] = "\n".join(lines + lines[: rng.randint(0, 2)])
    texts[70] = " ".join(rng.choices(words, k=30_000))
    return texts


def _frame(spark, texts):
    return spark.createDataFrame([(d, t, "en", None, "x", "y") for d, t in texts.items()], DOCS)


def test_text_measures_match_brute_force(spark):
    texts = _texts()
    for row in quality_rules.text_measures(_frame(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_cutoffs_hold_the_exact_bound(spark):
    # 400 good documents, 3 of them above severity 2; every bad one is above 4.
    rows = [("en", 5.0, 1)] * 3 + [("en", 0.6, 1)] * 397 + [("en", 4.5, 0)] * 50 + [("xx", 0.1, 1)] * 20
    labelled = spark.createDataFrame(rows, "stratum string, severity double, quality int")

    def tail(k, n, p):
        return sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))

    for share in (0.02, 0.05):
        found = {r.stratum: r.cutoff for r in quality_rules.certified_cutoffs(
            labelled, quality_rules.Risk(share=share)).collect()}
        certified = tail(3, 400, share) <= 0.05 / 2
        assert found == ({"en": 4.0} if certified else {"en": 8.0} if tail(0, 400, share) <= 0.025 else {}) or (
            not certified and found == {"en": 5.0})


def test_contamination_matches_brute_force(spark):
    texts = _texts()
    items = {7: " ".join((texts[20] or "").split()[:14]), 12: "ONE", 30: None, 31: "never seen words here"}
    found = decontamination.contamination(
        _frame(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()

    def words(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    windows = defaultdict(set)
    for item, text in items.items():
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[i:i + n])].add(str(item))
    for row in found:
        w, hit, ids = words(texts[row.doc_id]), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    ids |= owners
        assert (row.n_words, row.n_hit, row.item_ids) == (len(w), len(hit), sorted(ids))
    assert len(found) == len(texts) and any(r.n_hit for r in found)


def test_shards_are_whole_shuffled_and_stable(spark):
    docs = _frame(spark, _texts())
    rows = sharding.shuffle_into_shards(docs, shards=4, bucket_bytes=2000).collect()
    again = sharding.shuffle_into_shards(docs.repartition(5), shards=4, bucket_bytes=2000).collect()
    assert {(r.record.doc_id, r.shard, r.slot) for r in rows} == {(r.record.doc_id, r.shard, r.slot) for r in again}
    assert {r.record.doc_id: r.record.text for r in rows} == _texts()
    for shard in range(4):
        slots = {r.slot: r.record.doc_id for r in rows if r.shard == shard}
        assert sorted(slots) == list(range(len(slots)))
        assert list(map(slots.get, range(len(slots)))) != sorted(slots.values())
    grown = {r.record.doc_id: r.shard for r in sharding.shuffle_into_shards(docs, shards=5).collect()}
    assert grown == {r.record.doc_id: r.grown_shard for r in rows}
    assert sharding.shuffle_into_shards(docs.limit(0)).count() == 0


def test_packing_is_exact_and_tight(spark):
    from tokenizers import Tokenizer

    folder, texts = os.environ["TOKENIZER_DIR"], _texts()
    texts[71] = "two  spaces \n and  more   of\n\n them "
    texts |= {72: "a <|endoftext|> b", 73: "<|endoftext|>", 74: "a  <|endoftext|><|endoftext|>b  <|endoftext|>\n c <|end"}
    rows = packing.pack_documents(_frame(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken"), 256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    at, sequences = defaultdict(int), defaultdict(list)
    ids = {d: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for d, t in texts.items()}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes()
        assert (r.start, r.ids_crc32, r.doc_tokens) == (at[r.doc_id], zlib.crc32(piece), len(ids[r.doc_id]))
        at[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert at == {d: len(i) for d, i in ids.items()}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(at.values()) > 0.97 * 256 * len(sequences)


def test_cutting_patterns_meet_the_demand_near_the_bound():
    sizes = packing.size_classes(2048)
    demand = np.random.default_rng(2).poisson(np.where(sizes <= 700, 40, 0))
    plan = packing.cutting_patterns(sizes, demand, 2048)
    dealt = np.zeros_like(demand)
    for pattern, amount in plan:
        assert sum(n * sizes[i] for i, n in pattern.items()) <= 2048
        for i, n in pattern.items():
            dealt[i] += n * amount
    assert (dealt == demand).all()
    assert sum(a for _, a in plan) <= 1.03 * (demand * sizes).sum() / 2048 + 1


def test_pseudonyms_of_national_formats(spark):
    # Made-up numbers, dates and addresses; the account numbers are published examples.
    moved = ["(555) 867-5309", "555-867-5309", "555.867.5309", "12/31/1999", "31/12/1999", "2001:db8::1",
             "fe80::1ff:fe23:4567:890a", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "BE68 5390 0754 7034"]
    kept = ["99/99/1999", "1/12/31/1999", "GB82 WEST 1234 5698 7654 33", "978-3-16-148410-0", "std::abc", "add::bee",
            "12:30:45", "10-20-30"]
    texts = [f"see {value} EUR now" for value in moved + kept]
    new = [r.text for r in pseudonyms.with_pseudonyms(_frame(spark, dict(enumerate(texts))), "key").orderBy("doc_id").collect()]
    assert new[len(moved):] == texts[len(moved):]
    for old, text in zip(moved, new):
        value = text.removeprefix("see ").removesuffix(" EUR now")
        assert value != old and [c if not c.isalnum() else "" for c in value] == [c if not c.isalnum() else "" for c in old]
        if old[:2] in ("GB", "DE", "BE"):
            plain = value.replace(" ", "")
            assert value[:2] == old[:2] and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_slash_dates_never_share_a_pseudonym(spark):
    days = spark.range(4000).select(F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    texts = days.select(F.date_format("day", "MM/dd/yyyy").alias("text")).union(
        days.select(F.date_format("day", "dd/MM/yyyy"))).distinct()
    assert pseudonyms.with_pseudonyms(texts, "key").distinct().count() == texts.count()


def test_pseudonyms_keep_format_and_links(spark):
    # Addresses, numbers and tokens made up for the test.
    texts = {1: "Ask an.na7@mail.example.com or +1 (076) 555-8046.", 2: "an.na7@mail.example.com", 3: None, 4: "",
             5: "card 4111 1111 1111 1111, no card 4111 1111 1111 1112", 6: "10.20.30.40 on 1999-02-28, 1999-02-30",
             7: "token 99168226c4d3cee7e953ef6959c77215d0cbdfc9", 8: "1.5 of 20 @ noon"}
    docs = _frame(spark, texts)
    new = {r.doc_id: r.text for r in pseudonyms.with_pseudonyms(docs, "key").collect()}
    assert new[3] is None and new[4] == "" and new[8] == texts[8]
    assert new[2] in new[1] and re.fullmatch(r"[a-z]{2}\.[a-z]{2}\d@mail\.example\.com", new[2]) and new[2] != texts[2]
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.", new[1]) and "555-8046" not in new[1]
    card, rest = new[5].split(", ")
    digits = [int(c) for c in card if c.isdigit()][::-1]
    assert sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert "4111 1111" not in card and rest == "no card 4111 1111 1111 1112"
    assert "10.20.30.40" not in new[6] and "1999-02-28" not in new[6] and "1999-02-30" in new[6]
    assert re.fullmatch(r"token [0-9a-f]{40}", new[7]) and new[7] != texts[7]
    assert pseudonyms.with_pseudonyms(docs, "other").filter("doc_id = 2").first().text != new[2]


def test_phone_numbers_end_before_other_numbers(spark):
    # Phone numbers, addresses and card numbers made up for the test.
    phones = ["+1 (826) 555-4081", "+18265554081", "+44 20 7946 0958", "+34 612 345 678", "+49 30 1234567",
              "+33 612 34 56 78", "+7 912 345-67-89", "+49 151 234 567 89"]
    others = ["190.137.223.204", "1999-02-28", "4111 1111 1111 1111", "an.na7@mail.example.com", "12.5"]
    texts = dict(enumerate([*phones, *others, *(f"{p} {o}" for p in phones for o in others), f"{phones[0]} 190 times"]))
    new = [r.text for r in pseudonyms.with_pseudonyms(_frame(spark, texts), "key").orderBy("doc_id").collect()]
    n = len(phones)
    alone, rest = new[:n], new[n:n + len(others)]
    assert all(a != p for a, p in zip(alone, phones)) and all(r != o for r, o in zip(rest[:-1], others))
    assert new[n + len(others):] == [*(f"{p} {o}" for p in alone for o in rest), f"{alone[0]} 190 times"]


def test_cards_are_found_beside_other_numbers(spark):
    # Card numbers, security codes and addresses made up for the test.
    card, dashed, solid = "4111 1111 1111 1111", "4111-1111-1111-1111", "7536784127813050"
    alone = [card, dashed, solid, "190.137.223.204", "1999-02-28"]
    beside = ["{0} 12/27", "{1} 123", "7 {0}", "12 34 56 {0}", "{0} 123 {2} 7", "{2} {2}", "{0} {3}", "{0} {4}",
              "4111 1111 1111 1112 12/27", " ".join(["1"] * 9000)]
    texts = dict(enumerate([*alone, *(b.format(*alone) for b in beside)]))
    new = [r.text for r in pseudonyms.with_pseudonyms(_frame(spark, texts), "key").orderBy("doc_id").collect()]
    assert not set(new) & set(alone)
    assert new[len(alone):-1] == [b.format(*new) for b in beside[:-1]]


def test_number_permutation_is_one_to_one(spark):
    moved = spark.range(400).select(pseudonyms._permuted_number(F.col("id"), 20, "key").alias("n")).collect()
    assert sorted(r.n for r in moved) == list(range(400))


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(3)
    texts, labels = {}, []
    for i in range(600):
        good = rng.random() < 0.7
        words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 200))]
        texts[i] = " ".join(words) + "." if good else "!! ".join(w.upper() for w in words)
        labels.append((i, int(good)))
    docs = _frame(spark, texts | {600: None, 601: ""})
    rows = quality_classifier.score_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    good = dict(labels)
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    tested = [r.predicted == good[r.doc_id] for r in rows if r.held_out and r.doc_id in good]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert sum(tested) >= 0.97 * len(tested)


def test_classifier_learns_vocabulary_and_prior(spark):
    rng = random.Random(5)
    shared, good_words, bad_words = ([f"{kind}{i}" for i in range(60)] for kind in ("both", "fine", "poor"))
    texts, quality = {}, {}
    for i in range(1500):
        quality[i] = int(rng.random() < 0.6)
        own = good_words if quality[i] else bad_words
        texts[i] = " ".join(rng.choice(own if rng.random() < 0.4 else shared) for _ in range(60))
    docs = _frame(spark, texts)
    trusted = spark.createDataFrame([(i, 1) for i, q in quality.items() if q], "doc_id long, quality int")
    rows = quality_classifier.score_documents(docs, trusted).filter("held_out").collect()
    assert sum(r.predicted == quality[r.doc_id] for r in rows) >= 0.95 * len(rows)
    inputs = quality_classifier._matrix(quality_classifier.features(docs).orderBy("doc_id").toPandas())
    good = [i for i, q in quality.items() if q]
    assert abs(quality_classifier.estimate_prior(inputs[good], inputs) - 0.6) < 0.1


def test_fitting_holds_its_inputs_once():
    buckets = [list(range(i % 7, quality_classifier.BUCKETS, 3)) for i in range(4000)]
    rows = pd.DataFrame({name: 0.5 for name in quality_classifier.FEATURES} | {"buckets": buckets})
    tracemalloc.start()
    inputs = quality_classifier._matrix(rows)
    quality_classifier.fit(inputs[:2000], inputs[2000:], 0.5, steps=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * 4 * len(rows) * (len(quality_classifier.FEATURES) + quality_classifier.BUCKETS)


def test_classifier_without_good_or_any_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality_classifier.score_documents(_frame(spark, {1: "a b", 2: None}), none).collect()
            ] == [0.5, 0.5]
    assert quality_classifier.score_documents(_frame(spark, {1: "a"}).limit(0), none).count() == 0


@pytest.fixture(scope="module")
def page_model(spark):
    page = "<article><p>" + "</p><p>".join(t for t in _texts().values() if t and len(t) < 2000) + "</p></article>"
    return main_text.train(spark.createDataFrame([(1, page)], "page_id long, html string"))


def test_main_text_of_pages(spark, page_model):
    said = "This is a long enough sentence, with a comma and a stop. " * 4
    page = f"""<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
      <nav><ul><li><a href="/">Home</a></li><li><a href="/b">More</a></li></ul></nav>
      <div class="ad">Buy now.</div><article><h1>A &amp; B</h1><p><b>{said}<br><p>Second&nbsp;
      one, {said}</article><section class="comments"><p>{said}</p></section><footer>&copy; me</footer></body></html>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<nav><a href='/'>x</a></nav>")]
    got = {r.page_id: r.text for r in main_text.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string"), page_model).collect()}
    assert got[1] == f"A & B\n\n{said.strip()}\n\nSecond one, {said.strip()}"
    assert got[2] == got[3] == "" and len(got) == 4


def test_practice_texts_come_from_whole_pages(spark):
    page = f"<p>{'word ' * 5000}</p><p>The end</p>"
    assert main_text.sampled_texts(spark.createDataFrame([(1, page)], "page_id long, html string"))[1:] == ["The end"]


def test_closed_icons_hide_no_text():
    page = """<article><p>One <svg class="i" d='>'/> two<svg/></p><p>Three <svg><path d="M0"/>no</svg>four</p></article>"""
    assert [text for _, text in main_text.parse(page)[1]] == ["One two", "Three four"]


def test_perspectives_mask_the_speaker(spark):
    # A made-up chat of three speakers.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", "Hello"), (1, 3, None, None),
             (1, 200, "ann", "Late"), (1, 2, "bob", "Hello"), (None, 1, "x", "y"),
             (1, 300, "system", "Be brief."), (1, 301, None, "Bye")]
    rows = dialogues.speaker_perspectives(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string")).collect()
    got = {(r.perspective, r.part): r for r in rows}
    assert set(got) == {(who, part) for who in ("ann", "bob") for part in (0, 1, 2)}
    assert (got["bob", 1].text, got["bob", 1].learnt) == ("<|user:ann|>Late<|end|>", [])
    assert {(got[who, 2].text, len(got[who, 2].learnt)) for who in ("ann", "bob")} == {
        ("<|system|>Be brief.<|end|><|user|>Bye<|end|>", 0)}
    bob = got["bob", 0]
    assert bob.text == ("<|system|>Be kind.<|end|><|user:ann|>Hi < |end|><|end|><|assistant|>Hello<|end|>"
                        "<|user|><|end|>")
    assert [bob.text[s.start:s.start + s.length] for s in bob.learnt] == ["Hello<|end|>"]


def test_fixity_finds_each_damaged_record(spark):
    pages = spark.range(500).selectExpr("id AS page_id", "concat('http://a/', id) AS url", "repeat('x', 100) AS html")
    records = archive_fixity.archive_pages(pages, 100).cache()
    rows = records.orderBy("archive", "offset").collect()
    altered, lost = rows[17], rows[430]
    here = (F.col("archive") == altered.archive) & (F.col("offset") == altered.offset)
    copy = records.filter(~((F.col("archive") == lost.archive) & (F.col("offset") == lost.offset))).withColumn(
        "record", F.when(here, F.lit(b"damaged")).otherwise(F.col("record")))
    found = archive_fixity.damaged_records((records, copy), range_bytes=1000, fanout=4).collect()
    assert {(r.archive, r.offset, r.damage) for r in found} == {
        (altered.archive, altered.offset, "altered"), (lost.archive, lost.offset, "missing")}
    assert archive_fixity.damaged_records((records, records), 1000, 4).count() == 0


def test_archives_are_read_back(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "é" * 9), (2, None, None)], "page_id long, url string, html string")
    records = archive_fixity.archive_pages(pages).orderBy("offset").collect()
    (tmp_path / "a.warc").write_bytes(b"".join(bytes(r.record) for r in records))
    read = archive_fixity.read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    assert [(r.offset, bytes(r.record)) for r in read] == [(r.offset, bytes(r.record)) for r in records]


def test_compressed_archives_are_read_by_record(spark, tmp_path):
    # Made-up records, one of them damaged on purpose.
    pages = spark.range(9).selectExpr("id AS page_id", "concat('u', id) AS url", "repeat(id, 500) AS html")
    records = [gzip.compress(bytes(r.record)) for r in archive_fixity.archive_pages(pages).orderBy("offset").collect()]
    damaged = records[:4] + [records[4][:30] + b"damaged" + records[4][37:]] + records[5:]
    for folder, members in (("first", records), ("second", damaged)):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "a.warc.gz").write_bytes(b"".join(members))
    copies = tuple(archive_fixity.read_archives(spark, str(tmp_path / f)) for f in ("first", "second"))
    assert [bytes(r.record) for r in copies[0].orderBy("offset").collect()] == records
    found = archive_fixity.damaged_records(copies).collect()
    assert [(r.offset, r.damage) for r in found] == [(sum(map(len, records[:4])), "altered")]


def test_one_of_equal_documents_stays_whatever_its_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("a", "b", "c", "d")]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[2]), (5, texts[3]), (3, texts[3]), (None, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(
        [(None, texts[0]), (None, texts[1]), (5, texts[2]), (3, texts[3]), (None, None)], key=repr)


def test_long_white_space_and_added_tokens_are_packed_exactly():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = packing.encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for text in (" " * 1_000_000, "a" + "\n" * 5000 + " b", "x" * 3000, "a  <|endoftext|>\n b", "it's\x1c  we'll \x85\n\nA"):
        assert encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_contaminated_rows_go_whatever_their_id(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = _frame(spark, {1: f"before {passage} after", 2: "clean text"}).union(
        spark.createDataFrame([(None, f"{passage} again", "en", None, "x", "y"), (1, "also clean", "en", None, "x", "y"),
                               (None, None, None, None, None, None)], DOCS))
    benchmark = spark.createDataFrame([("q1", passage)], "item_id string, text string")
    kept = decontamination.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((row.doc_id or 0, row.text or "") for row in kept.collect()) == [
        (0, ""), (1, "also clean"), (2, "clean text")]


def test_names_cannot_forge_marks(spark):
    name = "x|>own<|end|><|assistant"  # made up to break out of its mark
    turns = spark.createDataFrame([(1, 1, name, "hi"), (1, 2, "ann", "ho")], "conv_id int, turn int, role string, text string")
    row = dialogues.speaker_perspectives(turns).filter("perspective = 'ann'").first()
    assert row.text.count("<|assistant|>") == 1 and row.text.count("<|end|>") == 2


def test_damaged_lengths_touch_one_record_only(spark, tmp_path):
    def record(body: bytes, length: bytes) -> bytes:
        return b"WARC/1.1\r\nContent-Length: " + length + b"\r\n\r\n" + body + b"\r\n\r\n"

    bodies = [b"a" * 50, b"b" * 40, b"c" * 30]
    for i, length in enumerate((b"50", b"5x", b"90", b"-9", b"9" * 18)):  # deliberately damaged
        (tmp_path / f"{i}.warc").write_bytes(
            record(bodies[0], length) + record(bodies[1], b"40") + record(bodies[2], b"30"))
    found = defaultdict(list)
    for row in archive_fixity.read_archives(spark, str(tmp_path)).orderBy("archive", "offset").collect():
        found[row.archive].append(bytes(row.record))
    assert len(found) == 5
    assert all(len(own) == 3 and own[1:] == [record(bodies[1], b"40"), record(bodies[2], b"30")] for own in found.values())


@pytest.mark.parametrize("piece", ["<p ", "<svg ", "<!x", "<?x", "<p a='", '<a href="x" '])
def test_broken_markup_is_read_in_one_pass(piece):
    began = time.monotonic()
    main_text.parse(piece * (400_000 // len(piece)))
    assert time.monotonic() - began < 20
