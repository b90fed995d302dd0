"""Hard negatives, spelling variants and URL rules against plain versions of them, on rows made up for these tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from tests.conftest import assert_same_rows
from pyspark.sql import functions as F

from strata.llm import hard_negatives, spelling
from strata.llm.hard_negatives import mine
from strata.llm.spelling import spelling_groups
from strata.llm.url_rules import SITE_RULES, URL_VERDICTS_SQL, UrlRule, judge, judged_pages

VECTORS = "vec_id bigint, embedding array<float>, label int"


def negatives_by_hand(rows, anchor):
    """Every pair compared, in whole numbers."""
    rows = [(i, [int(np.floor(256 * float(x))) for x in v], y) for i, v, y in rows]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, v, y in rows:
        if anchor(i):
            scored = sorted((-dot(v, w), j, z == y) for j, w, z in rows if j != i)
            for p, j, _ in [s for s in scored if s[2]][:5]:
                inside = [(n, m) for n, m, same in scored if not same and 30 * -p <= 100 * -n <= 90 * -p]
                out += [(i, j, rank, m, -p, -n) for rank, (n, m) in enumerate(inside[:10], 1)]
    return sorted(out)


def clustered(rng, n):
    centers = rng.normal(size=(12, 8))
    return [(i, (centers[i % 12] + rng.normal(scale=0.2, size=8)).astype(np.float32).tolist(), int(rng.integers(3))) for i in range(n)]


def test_hard_negatives_equal_all_pairs(spark, monkeypatch):
    # Small tiles, leaves and samples, so that trees have three levels and hot leaves are divided.
    for name, size in {"SAMPLE": 300, "LEAF": 4, "TILE": 50, "WAYS": 4}.items():
        monkeypatch.setattr(hard_negatives, name, size)
    rows = clustered(np.random.default_rng(1), 600)
    rows += [(i, rows[0][1], i % 3) for i in range(600, 800)]  # one vector many times over: ties
    rows += [(800, [1.0], 0), (801, [], 1)]
    got = mine(spark.createDataFrame(rows, VECTORS).repartition(5), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == negatives_by_hand(rows, lambda i: i % 20 == 0)


def test_hard_negatives_leave_out_far_leaves():
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(c, 1, size=(200, 6)).round() for c in rng.normal(scale=60, size=(16, 6))])
    squares = (x ** 2).sum(1)
    tree = hard_negatives.choose_points(x, squares.max(), 1)
    *_, (_, leaf, away) = tree.descend(x, squares)
    ways = hard_negatives.WAYS
    tree.near, tree.far = [np.full((1, ways, ways), np.inf)], [np.full((1, ways, ways), -np.inf)]
    np.minimum.at(tree.near[0][0], leaf, away)
    np.maximum.at(tree.far[0][0], leaf, away)
    scores = x[:50] @ x.T
    low = np.sort(scores, 1)[:, -10:-9]
    visited = tree.open_leaves(x[:50], squares[:50], low, np.full((50, 1), np.inf))
    assert all(visited[q, leaf[i]] for q, i in zip(*np.nonzero(scores >= low)))
    compared = (visited * np.bincount(leaf, minlength=ways)).sum(1).mean()
    assert compared < len(x) / 2


def test_hard_negatives_of_odd_rows(spark):
    good = clustered(np.random.default_rng(3), 60)
    odd = [(100, None, 1), (101, [float("nan")] * 8, 1), (102, [None, 1.0], 1), (103, [float("inf")] * 8, 0), (104, good[0][1], None),
           (None, good[0][1], 1)]
    df = spark.createDataFrame(good + odd + good[:30], VECTORS).withColumn("score", F.lit("x")).withColumn("rank", F.lit(0))
    got = mine(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == negatives_by_hand(good, lambda i: i % 10 == 0)
    empty = mine(df.where("vec_id > 99"), F.col("vec_id") % 10 == 0)
    assert empty.collect() == [] and empty.columns == got.columns


def groups_by_hand(texts, ratio=10):
    """Every pair of words compared."""
    counts = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m.group().lower(), t)))
    n = {w: c for w, c in counts.items() if len(w) >= 7 and c >= 2}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    form, found = {}, {w: [u for u in n if near(w, u)] for w in n}
    for w in n:
        best = min(found[w], key=lambda u: (-n[u], u), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(found[w]), n[form[w]] if form[w] else None))
    return sorted(out)


def test_spelling_groups_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    words = []
    for _ in range(40):
        word = "".join(rng.choice(list("abcé"), rng.integers(7, 11)))
        words += [word] * int(rng.choice([3, 30, 400]))
        for _ in range(12):
            at, letter = rng.integers(len(word)), rng.choice(list("abcÉ"))
            variant = [word[:at] + letter + word[at:], word[:at] + word[at + 1:], word[:at] + letter + word[at + 1:]][rng.integers(3)]
            words += [variant] * int(rng.choice([2, 3, 40]))
            word = variant if rng.random() < 0.3 else word
    rng.shuffle(words)
    texts = [" ".join(words[i::50]).title() for i in range(50)] + [None, "", "123 . -", "aaaaaaa aaaaaaaa aaaaaaaa aaaaaaa"]
    texts += ["b" * 20_000 + " " + "b" * 20_001] * 2
    df = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    for tile in (spelling.TILE, 60):  # all words in one tile, and hot buckets divided
        monkeypatch.setattr(spelling, "TILE", tile)
        got = sorted(map(tuple, spelling_groups(df).collect()))
        assert got == groups_by_hand(texts)
    assert any(r[1] != r[2] for r in got if r[1]), "no chain of forms was made"


def test_spelling_groups_of_no_words(spark):
    got = spelling_groups(spark.createDataFrame([(None,), ("",), ("rarely",)], "text string"))
    assert got.collect() == [] and got.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_url_verdicts_equal_sql(spark, sf001, duck):
    duck.execute(f"CREATE OR REPLACE VIEW pages AS SELECT * FROM read_parquet('{sf001}/pages.parquet')")
    assert_same_rows(judged_pages(spark, sf001), URL_VERDICTS_SQL, duck)


@pytest.mark.parametrize("url, expected", [
    ("https://WWW.Example.com/en/1?x=/de/", ("www.example.com", "/en/1", "www.example.com/en/", "allow", None)),
    ("http://a.example.com/en/", ("a.example.com", "/en/", "example.com/en/", "block", None)),
    ("http://example.com/EN/", ("example.com", "/EN/", "com/", "allow", None)),
    ("http://notexample.com/en/", ("notexample.com", "/en/", "com/", "allow", None)),
    ("http://example.com", ("example.com", "", None, "allow", None)),
    ("http://example.com:80/en/", ("example.com:80", "/en/", None, "allow", None)),
    ("x://y.net/fr/?u=http://a.com/", ("y.net", "/fr/", "net/fr/", "block", None)),
    ("http://my-casino.org/", ("my-casino.org", "/", None, "block", "*^casino^*/")),
    ("http://casinos.org/", ("casinos.org", "/", None, "allow", None)),
    ("http://a.org/img/Banner12.png", ("a.org", "/img/Banner12.png", None, "block", "*/img/Banner*")),
    ("no address", ("", "", None, "allow", None)),
    ("", ("", "", None, "allow", None)),
    (None, ("", "", None, "allow", None)),
])
def test_url_rules(spark, url, expected):
    # The last rule has a word that fitting URLs needn't contain whole, besides one that they must.
    rules = [UrlRule("*^casino^*/", "block"), UrlRule("*/img/Banner*", "block")]
    df = spark.createDataFrame([(1, url), (1, url), (None, url)], "page_id int, url string").withColumn("rule", F.lit(0))
    rows = judge(df, SITE_RULES, rules).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(1, *expected), (1, *expected), (None, *expected)], key=str)


def test_url_rules_of_empty_inputs(spark):
    assert judge(spark.createDataFrame([], "page_id int, url string"), SITE_RULES).collect() == []
    long = "http://a.org/" + "a/" * 100_000
    df = spark.createDataFrame([(1, long)], "page_id int, url string")
    assert judge(df, [UrlRule("a*", "block")]).first()["verdict"] == "block"
