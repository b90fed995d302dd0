"""Judges URLs by pattern rules, of which only those that share a token with the URL are tried.

A rule is a host and a path, such as ``example.com/docs/``. It fits that host and its
subdomains if the URL's path starts with the rule's. ``*`` stands for any characters but
a slash, and ``^`` for the edge of a word of letters and digits: ``*^casino^*/`` fits
every host with that word in it.

Each rule is filed under the rarest, in the URLs at hand, of the words that any fitting
URL must contain. The words of a URL fetch its candidate rules, and only these run as
regular expressions. Rules without such a word are tried on every URL.

The host runs from the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
lower case; the path follows up to ``?``, ``#`` or the end. For a null URL, or one
without ``://``, both are empty and no rule fits. Repeated and null ids stay rows of
their own; an empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WORD = "[A-Za-z0-9]"
_EDGE = f"(?:(?<!{_WORD})(?={_WORD})|(?<={_WORD})(?!{_WORD}))"


@dataclass(frozen=True)
class UrlRule:
    """``text`` is the rule as written, ``verdict`` what it says of the URLs that it fits."""

    text: str
    verdict: str

    @property
    def pattern(self) -> str:
        """A regular expression over host and path."""
        parts = {"*": "[^/]*", "^": _EDGE}
        return r"^(?:[^/]*\.)?" + "".join(parts.get(c) or re.escape(c) for c in self.text)

    @property
    def words(self) -> list[str]:
        """Words that every fitting URL contains whole: no other letter or digit can touch them."""
        found = re.finditer("[A-Za-z0-9]+", self.text)
        whole = lambda m: self.text[m.start() - 1:m.start()] != "*" and self.text[m.end():m.end() + 1] not in ("*", "")
        return sorted({m.group().lower() for m in found if whole(m)})


#: Sites to take or leave.
SITE_RULES = [
    UrlRule("com/", "allow"),
    UrlRule("example.com/en/", "block"),
    UrlRule("www.example.com/en/", "allow"),
    UrlRule("net/es/", "block"),
    UrlRule("net/fr/", "block"),
]

#: Words in host names of gambling, adult, medicine and link spam, and of pirated files.
SPAM_WORDS = ["adult", "bet", "bets", "betting", "casino", "escort", "jackpot", "pharmacy", "pills", "poker", "porn", "sex", "slots",
              "spam", "torrent", "viagra", "warez", "xxx"]

SPAM_RULES = [UrlRule(f"*^{word}^*/", "block") for word in SPAM_WORDS]


def _words(text) -> F.Column:
    """The distinct words of a host and path, and an empty one for the rules that have none."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_distinct(F.array_append(F.regexp_extract_all(lowered, F.lit("[a-z0-9]+"), F.lit(0)), F.lit("")))


def judge(pages: DataFrame, first: Sequence[UrlRule], then: Sequence[UrlRule] = (), otherwise: str = "allow",
          id_col: str = "page_id") -> DataFrame:
    """The id, ``host, path, rule, verdict`` and ``pattern_rule`` of each row of ``pages``, which has ``url``.

    The longest fitting rule of ``first`` decides (of equally long ones the last listed); if none fits, the
    longest of ``then``, which ``pattern_rule`` names; else the verdict is ``otherwise``.
    """
    spark = pages.sparkSession
    ranked = sorted(then, key=lambda r: len(r.text)) + sorted(first, key=lambda r: len(r.text))
    listed = [{"no": no, "text": r.text, "verdict": r.verdict, "pattern": r.pattern, "words": r.words, "site": no >= len(then)}
              for no, r in enumerate(ranked)]
    rules = spark.sql(
        "SELECT inline(from_json(:rules, 'array<struct<no int, text string, verdict string, pattern string, "
        "words array<string>, site boolean>>'))", args={"rules": json.dumps(listed)})
    part = lambda n: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    urls = pages.select(F.col(id_col), F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase).alias("host"),
                        part(2).alias("path"))
    address = F.concat("host", "path")

    wanted = rules.select("no", F.explode_outer("words").alias("word")).fillna({"word": ""})
    uses = urls.select(F.explode(_words(address)).alias("word")).join(wanted.select("word").distinct(), "word").groupBy("word").agg(
        F.count("*").alias("uses"))
    rarest = F.min_by("word", F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word")).alias("word")
    index = wanted.join(uses, "word", "left").groupBy("no").agg(rarest).join(rules.select("no", "pattern"), "no").withColumnRenamed(
        "word", "filed")

    tried = urls.withColumn("row", F.monotonically_increasing_id()).withColumn("word", F.explode(_words(address)))
    fits = (F.col("word") == F.col("filed")) & F.rlike(F.concat("host", "path"), F.col("pattern"))
    best = tried.join(index, fits, "left").groupBy("row", id_col, "host", "path").agg(F.max("no").alias("no"))
    return best.join(rules.select("no", "text", "verdict", "site"), "no", "left").select(
        id_col, "host", "path", F.when(F.col("site"), F.col("text")).alias("rule"),
        F.coalesce("verdict", F.lit(otherwise)).alias("verdict"), F.when(~F.col("site"), F.col("text")).alias("pattern_rule"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's URL judged by the site rules, then by the spam rules."""
    return judge(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url"), SITE_RULES, SPAM_RULES)


#: The same rows with every rule tried on every URL.
URL_VERDICTS_SQL = rf"""
WITH parts AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), ''),
                   '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host,
         coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages),
site AS (
  SELECT *, CASE
    WHEN (host = 'www.example.com' OR host LIKE '%.www.example.com') AND path LIKE '/en/%' THEN 'www.example.com/en/'
    WHEN (host = 'example.com' OR host LIKE '%.example.com') AND path LIKE '/en/%' THEN 'example.com/en/'
    WHEN (host = 'net' OR host LIKE '%.net') AND path LIKE '/es/%' THEN 'net/es/'
    WHEN (host = 'net' OR host LIKE '%.net') AND path LIKE '/fr/%' THEN 'net/fr/'
    WHEN (host = 'com' OR host LIKE '%.com') AND path LIKE '/%' THEN 'com/' END AS rule
  FROM parts),
spam AS (
  SELECT *, CASE WHEN rule IS NULL AND path LIKE '/%' THEN
    (SELECT '*^' || w || '^*/' FROM (SELECT unnest({SPAM_WORDS!r}) AS w, unnest(range({len(SPAM_WORDS)})) AS i)
     WHERE regexp_matches(host, '(^|[^a-z0-9])' || w || '([^a-z0-9]|$)') ORDER BY length(w) DESC, i DESC LIMIT 1) END AS pattern_rule
  FROM site)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('com/', 'www.example.com/en/') THEN 'allow' WHEN rule IS NOT NULL OR pattern_rule IS NOT NULL
            THEN 'block' ELSE 'allow' END AS verdict, pattern_rule
FROM spam"""
