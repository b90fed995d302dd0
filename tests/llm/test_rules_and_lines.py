"""Quality rules, line templates and source mixing on small tables, odd rows included."""

import random
import re
from collections import Counter

import pytest

from strata.llm import line_templates, mixing, quality_rules

PROSE = "the river runs past seven old mills before it meets the wide sea at last " * 5
ODD = [
    (1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, "a b c a b c"), (6, PROSE), (7, "x\nx\ny\n\n x"), (7, "x\nx\ny\n\n x"),
    (8, "é#* $%&|<> ünï\x0bcode \U0001f600"), (None, "no id here"), (9, "w " * 30_000), (10, " ".join(f"w{i}" for i in range(60))),
]


def measured(text):
    text = text or ""
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measurements_match_a_direct_count(spark):
    docs = spark.createDataFrame([(i, t, "kept", 5) for i, t in ODD], "doc_id long, text string, lang string, n_words int")
    rows = quality_rules.ledger(docs).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r["doc_id"], r["lang"], *(r[n] for n in names)) for r in rows) == Counter((i, "kept", *measured(t)) for i, t in ODD)


def test_policies_and_ablation_read_the_stored_bits(spark):
    docs = spark.createDataFrame([(i, t) for i, t in ODD], "doc_id long, text string")
    entries = quality_rules.ledger(docs)
    base = {r["doc_id"]: r[0] for r in entries.select(quality_rules.fails(quality_rules.BASE), "doc_id").collect()}
    assert base[1] and base[6] and base[9] and not base[10]
    cost = {r["rule"]: (r["n_failed"], r["n_only_this"]) for r in quality_rules.ablation(entries, quality_rules.BASE).collect()}
    few = sum(measured(t)[0] < 50 for _, t in ODD)
    many = [t for _, t in ODD if 100 * measured(t)[4] > 50 * measured(t)[0]]
    both = sum(measured(t)[0] < 50 for t in many)
    assert cost == {"few_words": (few, few - both), "repeated_windows": (len(many), len(many) - both)}


def test_recurring_lines_go_also_with_variable_fields(spark):
    own = lambda i: "\n".join(" ".join(f"d{i}k{k}n{j}" for j in range(12)) for k in range(8))
    rows = [(i, f"Page served to visitor {i} by the old mill server today\n{own(i)}\nThe", i) for i in range(6)]
    rows += [(20, None, 0), (21, "", 0), (22, "short", 0), (None, own(50), 1)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, n_dropped int")
    out = line_templates.drop_recurring_lines(spark, docs).collect()
    assert len(out) == len(rows) + 1
    for r in out:
        if r["doc_id"] is not None and r["doc_id"] < 6:
            assert r["text"] == own(r["doc_id"]) and r["n_dropped"] == 2
        else:
            assert (r["doc_id"], r["text"]) in {(a, b) for a, b, _ in rows} and r["n_dropped"] == 0


def own_text(i, lines=8):
    return "\n".join(" ".join(f"{a}{b}{chr(97 + i % 26)}{chr(97 + i // 26)}" for a in "kmprt" for b in "aeo") + f" {chr(97 + k)}" for k in range(lines))


def test_a_new_line_of_common_words_stays(spark):
    seen = ["He looked at the moon and wept", "He looked at a door or smiled", "He looked at her bag and smiled"]
    new = "He looked at the door and smiled"
    rows = [(i, f"{seen[i % 3].replace('wept', f'wept{i}').replace('moon', f'moon{i}').replace('bag', f'bag{i}')}\n{own_text(i)}") for i in range(12)]
    docs = spark.createDataFrame(rows + [(50, f"{new}\n{own_text(50)}")], "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark, docs).collect()}
    assert out[50] == f"{new}\n{own_text(50)}"


def test_templates_of_any_length_go(spark):
    names = ["Ada", "Bo", "Cy", "Di", "Ed", "Flo"]
    licence = [f"{a}{b}" for a in "bcdfghjklm" for b in "aeiouwxyzq"]
    rows = []
    for i, name in enumerate(names):
        words = list(licence)
        words[10], words[50], words[90] = name, name + "son", name + "ville"
        rows.append((i, "\n".join(["Home", f"Sold by the {name}", f"Last seen here on day {i} at {i}:00", " ".join(words), own_text(i)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark, docs).collect()} == {i: own_text(i) for i in range(6)}


def test_shared_passages_go_from_short_documents_but_not_from_copies(spark):
    passage = " ".join(f"{a}{b}" for a in "bcdfgh" for b in "aeiouwxyzq")
    rows = [(i, f"{passage}\n{own_text(i, 1)}") for i in range(6)]
    copies = [(20 + i, own_text(30, 8).replace(" a\n", f" {'pqrst'[i]}\n")) for i in range(5)]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark, docs).collect()}
    assert out == {i: own_text(i, 1) for i in range(6)} | dict(copies)


def test_shared_lines_go_from_copies_too(spark):
    # Twenty texts share a footer, ten of them exist twice, and one line ends in a carriage return here and there.
    rows = [(i, f"{own_text(i)}\nAll rights reserved by the mill" + "\r" * (i % 2)) for i in range(20)]
    rows += [(100 + i, text) for i, text in rows[:10]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark, docs).collect()}
    assert out == {i: own_text(i % 100) for i, _ in rows}


def test_lines_that_only_near_copies_share_go_once_three_groups_have_them(spark):
    footer = "All rights reserved by the mill"
    copy = lambda i, k: own_text(i).replace(" a\n", f" {'pqr'[k]}\n")
    rows = [(10 * i + k, copy(i, k)) for i in range(5) for k in range(3)]
    docs = spark.createDataFrame([(i, f"{t}\n{footer}" if i < 30 else f"{t}\nOnly two groups end like this") for i, t in rows],
                                 "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark, docs).collect()}
    assert out == {i: t if i < 30 else f"{t}\nOnly two groups end like this" for i, t in rows}


def test_exact_lines_equal_a_plain_count(spark):
    rng = random.Random(5)
    shared = [" ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('klmnp')}{rng.randrange(9)}x"[:3] + c for c in "abcdefg")
              for _ in range(30)]
    rows = [(i, "\n".join([*own_text(i).split("\n"), *rng.sample(shared, rng.randrange(4))])) for i in range(60)]
    uses = Counter(x for _, t in rows for x in set(t.split("\n")))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark, docs, constant=1.1).collect()}
    assert out == {i: "\n".join(x for x in t.split("\n") if uses[x] < 3) for i, t in rows}


def test_copies_stay_whole_for_document_dedup(spark):
    docs = spark.createDataFrame([(i, PROSE) for i in range(5)], "doc_id long, text string")
    assert {r["text"] for r in line_templates.drop_recurring_lines(spark, docs).collect()} == {PROSE}


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share the budget by weight, stop full sources, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    out, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    while left > 1e-9 and (able := [s for s in order if out[s] < most * sizes[s] - 1e-9]):
        given = {s: left * weight[s] / sum(weight[x] for x in able) for s in able}
        left = 0.0
        for s in able:
            out[s] += given[s]
            left += max(0.0, out[s] - most * sizes[s])
            out[s] = min(out[s], most * sizes[s])
    return out


def test_mix_meets_its_targets_on_every_run(spark):
    rows = [(i, "w " * (i % 13), f"s{i % 7}" if i % 11 else None, "x") for i in range(3000)] + [(9999, None, "empty", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string").repartition(5)
    sized = mixing.store_sizes(spark, docs)
    first, again = ({r["doc_id"]: r for r in mixing.apply_mix(sized, mixing.mix_plan(sized), sized["doc_id"]).collect()} for _ in range(2))
    assert {k: r["copies"] for k, r in first.items()} == {k: r["copies"] for k, r in again.items()}
    sizes = Counter()
    for i, t, s, _ in rows:
        sizes[s] += len((t or "").split())
    expected, taken = targets(sizes), Counter()
    for r in first.values():
        taken[r["source"]] += r["size"] * r["copies"]
        assert r["copies"] <= 2 and r["target"] == pytest.approx(expected[r["source"]])
    assert all(abs(taken[s] - expected[s]) <= 12 for s in sizes)
    mixed = mixing.mix_documents(spark, docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in first.values())


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert quality_rules.ledger(docs).count() == 0
    assert line_templates.drop_recurring_lines(spark, docs).count() == 0
    assert mixing.mix_documents(spark, docs).count() == 0
