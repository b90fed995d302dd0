"""Quality rules as a ledger: every rule is evaluated once per document and its failure kept as one bit.

The ledger holds the measurements and the failure bits. Policies are masks over
those bits, so a new policy version, or the question what one rule costs, needs
no second look at the texts.

Defined results: a null or empty text has no words and fails ``few_words``.
Rows with a null or repeated id are judged like any other row. Columns of the
input that share a ledger column's name are replaced by the ledger's.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import let, words


@dataclass(frozen=True)
class Rule:
    """A named test over the measurements; true means the document fails it."""

    name: str
    fails: str


#: Bit i of ``failed_bits`` belongs to rule i. Append new rules at the end, so stored bits keep their meaning.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("capitals", "2 * n_capital_pairs > n_words"),
    Rule("word_length", "word_chars > 20 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A version of the acceptance policy: documents that fail any of ``rules`` are rejected."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: tuple[Rule, ...] = RULES) -> int:
        names = [r.name for r in rules]
        return sum(1 << names.index(name) for name in set(self.rules))


BASE = Policy("base", ("few_words", "repeated_windows"))
STRICT = Policy("strict-1", tuple(r.name for r in RULES))


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a three-word window found at least twice.

    Windows are compared by 64-bit hashes. Texts without a repeated window, nearly all
    of them, stop at the distinct count; for the others, sorting brings equal windows together.
    """
    windows = F.when(F.size(tokens) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)),
    )).otherwise(F.array().cast("array<bigint>"))

    def covered(ordered: Column) -> Column:
        same = F.filter(ordered, lambda e, k: (
            (F.get(ordered, k - 1)["h"] == e["h"]) | (F.get(ordered, k + 1)["h"] == e["h"])))
        return F.size(F.array_distinct(F.flatten(F.transform(same, lambda e: F.array(e["i"], e["i"] + 1, e["i"] + 2)))))

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(
        let(F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with one column per measurement.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with a
    word), ``n_dup_lines`` (those equal to an earlier line), ``n_repeat_words`` and
    ``n_capital_pairs`` (pairs of adjacent capital letters).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    measured = let(words(body), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    by_line = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ))
    new = {
        "n_words": F.col("_words.n_words"), "word_chars": F.col("_words.word_chars"),
        "n_symbols": F.col("_symbols"), "n_lines": F.col("_lines.n_lines"),
        "n_dup_lines": F.col("_lines.n_dup_lines"), "n_repeat_words": F.col("_words.n_repeat_words"),
        "n_capital_pairs": F.col("_capitals"),
    }
    kept = [c for c in docs.columns if c != text and c not in new]
    return docs.select(
        *kept, measured.alias("_words"), by_line.alias("_lines"),
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("_symbols"),
        F.regexp_count(body, F.lit("\\p{Lu}{2}")).cast("long").alias("_capitals"),
    ).select(*kept, *(c.alias(name) for name, c in new.items()))


def ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The measurements of each document with ``failed_bits``, one bit per rule (63 rules at most)."""
    bits = [F.when(F.expr(r.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, r in enumerate(rules)]
    return measure(docs, text).withColumn("failed_bits", reduce(lambda a, b: a.bitwiseOR(b), bits))


def fails(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger row fails ``policy``."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy.mask(rules)).cast("long")) != 0


def ablation(entries: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only this rule rejects.

    The ledger is first counted by its bits, so the rules are compared over at most one row
    per combination of failures, whatever the corpus size.
    """
    names = [r.name for r in rules]
    masked = F.col("failed_bits").bitwiseAND(F.lit(policy.mask(rules)).cast("long")).alias("bits")
    counts = entries.groupBy(masked).agg(F.count("*").alias("n"))
    each = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(1 << names.index(n)).cast("long").alias("bit"))
                               for n in policy.rules)))
    return (counts.select("bits", "n", each.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this")))


def document_quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ledger of every document with the verdicts of the base and the strict policy."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(BASE).alias("base_failed"), (~fails(STRICT)).alias("kept"), "failed_bits", "n_lines", "n_capital_pairs")
