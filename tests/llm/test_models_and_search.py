"""Learned operators by held-out accuracy, searches and near copies by brute force."""

import math
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import char_tagger, near_copies, personal_data, quality_model, vector_search

WORDS = [a + b for a in "ba ke li mo nu ra se ti vo zu".split() for b in "lan mir pos tek vun sar dol".split()]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_quality_is_learned_from_the_text_alone(spark):
    rng, rows = random.Random(4), []
    for i in range(600):
        bad = i % 3 == 0
        rows.append((i, "".join(w + "*** " for w in prose(rng, 80).split()) if bad else prose(rng, 80), int(not bad)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(700, None), (701, ""), (None, "x y")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (800, None)], "doc_id long, quality int")
    scored = quality_model.score_quality(docs, labels, ~quality_model.held_out()).withColumn("held", quality_model.held_out()).collect()
    assert len(scored) == 603 and all(0 <= r["score"] <= 1 for r in scored)
    held = [(r["score"] >= 0.5) == bool(rows[r["doc_id"]][2]) for r in scored if r["held"] and r["doc_id"] is not None and r["doc_id"] < 600]
    assert len(held) > 60 and np.mean(held) > 0.95


def test_tagger_gradients_match_differences():
    rng = np.random.default_rng(0)
    tagger = char_tagger.CharTagger(3, hidden=4)
    codes, tags = rng.integers(0, 98, (5, 7)), rng.integers(0, 3, (5, 7))
    _, grads = tagger.gradients(codes, tags)
    for name, at in (("xf", (codes[0, 0], 2)), ("ub", (1, 5)), ("out", (3, 1)), ("step", (0, 2)), ("start", (1,)), ("bias", (2,))):
        old, losses = tagger.p[name][at], []
        for step in (1e-5, -1e-5):
            tagger.p[name][at] = old + step
            losses.append(tagger.gradients(codes, tags)[0])
        tagger.p[name][at] = old
        assert math.isclose((losses[0] - losses[1]) / 2e-5, grads[name][at], rel_tol=1e-3, abs_tol=1e-6), name


PATTERNS = (re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"))


def test_patterns_find_what_a_plain_scan_finds():
    # All addresses and numbers here are made up for the test.
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "b.", "@", "x@y.z", ".", "1", "25", "255.", "256", " ", "-", "+", "é"]) for _ in range(rng.randrange(25)))
        found = {(a, k, b) for a, k, b in personal_data.pattern_spans(text)[0] if k < 2}
        mails = {(m.start(), 0, m.end()) for m in PATTERNS[0].finditer(text)}
        ips = {(m.start(), 1, m.end()) for m in PATTERNS[1].finditer(text) if all(int(p) < 256 for p in m.group().split("."))}
        assert found == mails | ips, text
    text = "é 4111 1111-1111 1111, 4111111111111112 +1 (555) 010-9999. +12 34"
    assert personal_data.pattern_spans(text)[0] == [(2, 2, 21), (40, 3, 57)]


class DigitTagger:
    """Tags every digit as part of a phone number."""

    def decode(self, codes):
        return np.where((codes > 16) & (codes < 27), 4, 0)


def test_tagger_parts_numbers_that_stand_in_a_row():
    # All numbers here are made up for the test.
    text = "x +1 (555) 010-9999 4111111111111111 y +1 (555) 010-9998 10.1.2.3, 4111111111111112 on 2021-03-04"
    base, spans = personal_data.all_spans(text, DigitTagger())
    assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in base] == [("ip", "10.1.2.3")]
    assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in spans] == [
        ("phone", "+1 (555) 010-9999"), ("card", "4111111111111111"), ("phone", "+1 (555) 010-9998"), ("ip", "10.1.2.3")]


class NumberTagger:
    """Tags everything but letters and commas as part of a phone number."""

    def decode(self, codes):
        return np.where((codes > 0) & (codes < 34) & (codes != 13), 4, 0)


def test_tagged_numbers_count_in_any_form():
    # All numbers here are made up for the test.
    text = "call 15551234567, 49 170 1234567 or 1 (555) 010-9999 not 12 34"
    assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.all_spans(text, NumberTagger())[1]] == [
        ("phone", "15551234567"), ("phone", "49 170 1234567"), ("phone", "1 (555) 010-9999")]


class RestlessTagger:
    """Changes its mind every other character, so any text is full of short spans."""

    def decode(self, codes):
        return np.where(np.arange(codes.shape[1]) % 4 < 2, 4, 3)[None].repeat(len(codes), 0)


@pytest.mark.parametrize("part", ["1", "12 ", "a1.", "1@"])
def test_time_grows_with_the_length_of_a_text(part):
    def seconds(n):
        text, began = part * (n // len(part)), time.process_time()
        personal_data.all_spans(text, RestlessTagger())
        return time.process_time() - began

    assert seconds(400_000) < 40 * seconds(40_000) + 1


def test_personal_data_in_odd_texts(spark):
    # All addresses and numbers here are made up for the test.
    rows = [(i, f"{prose(random.Random(i), 9)} mail{i}@example.org or +1 (555) 010-{1000 + i} ok") for i in range(80)]
    rows += [(100, None), (101, ""), (102, "9" * 50_000), (103, "a" * 50_000 + "@"), (None, "x@y.org")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs, personal_data.train_tagger(docs, 200)).collect()}
    assert len(found) == len(rows)
    assert [s["kind"] for s in found[3]["base"]] == ["email", "phone"]
    assert all(set(r["base"]) <= set(r["spans"]) for r in found.values())
    assert not found[100]["spans"] and not found[102]["base"] and not found[103]["base"]


def test_search_finds_nine_tenths_of_the_nearest(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 16)).round(3) * rng.uniform(0.5, 2, (1500, 1))
    x[1:40] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] + [1.0] * 15), (5004, [None] + [1.0] * 15),
           (5005, [float("inf")] * 16), (5006, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict = {}
    for r in vector_search.nearest(vectors, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = []
    assert set(found) == set(range(0, 1500, 20))
    for q, got in found.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -scores.round(9)))[:10]
        hits.append(len({v for v, _ in got} & set(best.tolist())) / 10)
        assert len(got) == 10 and all(math.isclose(s, float(x[v] @ x[q]), rel_tol=1e-9, abs_tol=1e-9) for v, s in got)
        assert got == sorted(got, key=lambda p: (-p[1], p[0]))
    assert np.mean(hits) >= 0.9


def test_near_copies_share_a_class(spark):
    rng = random.Random(8)
    texts = {i: prose(rng, 150).split() for i in range(0, 400, 10)}
    rows = []
    for i, words in texts.items():
        rows.append((i, " ".join(words)))
        for k in range(1, i // 100 + 1):
            copy = list(words)
            copy[rng.randrange(150)] = "changed"
            rows.append((i + k, " ".join(copy)))
    rows += [(1000, None), (1001, ""), (1002, "two words"), (1003, "two words"), (1004, "two wordz"), (None, "null id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(docs).collect()}
    assert len(classes) == len(rows)
    assert all(c == (k // 10 * 10 if k < 1000 else {1001: 1000, 1003: 1002}.get(k, k)) for k, c in classes.items() if k is not None)
    kept = near_copies.one_of_each(docs.withColumn("class_id", F.lit("own")))
    assert kept.columns == ["doc_id", "text", "class_id"] and kept.count() == len(texts) + 4


def test_repeated_rows_leave_one_document(spark):
    texts = [prose(random.Random(i), 40) for i in range(3)]
    docs = spark.createDataFrame([(i, texts[i]) for i in range(3)] * 4 + [(None, None)] * 2, "doc_id long, text string")
    kept = near_copies.one_of_each(docs).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept if r["text"]) == list(enumerate(texts)) and len(kept) == 4


def test_alignment_equals_the_shared_ordered_shingles():
    a = [str(i) for i in range(100)]
    b = a[:50] + ["new"] + a[51:]
    assert math.isclose(near_copies.aligned_similarity(a, b), 91 / 101)
    assert near_copies.aligned_similarity(a, a[50:] + a[:50], 0.8) == 0.0
    assert near_copies.aligned_similarity([], []) == 1.0
