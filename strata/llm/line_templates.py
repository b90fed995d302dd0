"""Drop lines that recur across documents, found through a tree of line templates.

A line is parsed to a fixed depth: its word count, then its leading words, with
words that hold digits read as variable fields. Lines with the same path share a
leaf. Inside a leaf, lines are compared word by word: values that few documents
have at their place are masked as variable. A line recurs if enough documents
share what is left of it as a whole, so a line made of common words in a new
order stays. Where one template fills a leaf, its variable fields can have common
values too; so values that less than half of the leaf's documents have are masked
in a second try, and half of the documents must then share the masked line.

Copies of one document don't make its lines recur: exact copies count as one
document, and so does each group of near copies, since document dedup keeps one of
each. What recurs is taken out of every document, copies too. Near copies are found
by the smallest hashes of their five-word shingles: documents that share three of
them in a row are compared, and those linked through others are in one group.

Defined results: null texts stay null, and lines of fewer than ``min_words``
words recur only as they are, blank lines never. Repeated rows count as one
document. A carriage return at a line's end doesn't make it another line. Other
columns pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import let
from strata.operators.graph import connected_components
from strata.session import run_dir

#: Leading words on the path to a leaf.
DEPTH = 3
#: The field value of words that hold digits.
VARIABLE = 0
#: Words of a shingle, smallest shingle hashes kept of a text, and runs of three of them by which texts meet.
SHINGLE, SMALLEST, RUNS = 5, 64, 16
#: Twice the standard error of a similarity that two sketches tell.
ERROR = 0.1
#: Bits of the filter that picks the texts to be read again: one megabyte, however many texts there are.
FILTER_BITS = 1 << 23

_SPACE = "[\\x20\\x09-\\x0D]+"


def _tokens(line: Column) -> Column:
    """The words of a line; none if it is blank."""
    return F.filter(F.split(line, _SPACE), lambda t: t != "")


def _fields(token: Column) -> Column:
    return F.transform(token, lambda t: F.when(t.rlike("[0-9]"), VARIABLE).otherwise(F.hash(t)))


def parsed_documents(docs: DataFrame) -> DataFrame:
    """``doc, sketch, lines`` of each text, parsed once: the smallest distinct shingle hashes, and per line its hash, leaf and word count."""
    line = lambda text, words: F.struct(
        F.xxhash64(F.array_join(words, " ")).alias("line"), F.size(words).alias("n"),
        F.xxhash64(F.size(words), _fields(F.slice(words, 1, DEPTH))).alias("leaf"),
        F.transform(words, lambda t: F.hash(t)).alias("hashes"))
    lines = F.transform(F.split("text", "\n"), lambda text: let(_tokens(text), lambda words: line(text, words)))
    shingles = lambda w: F.slice(F.transform(w, lambda _, i: F.hash(*[F.get(w, i + k) for k in range(SHINGLE)])),
                                 1, F.greatest(F.size(w) - SHINGLE + 1, F.lit(1)))
    sketch = lambda parsed: F.slice(F.sort_array(F.array_distinct(let(F.flatten(F.transform(parsed, lambda x: x["hashes"])), shingles))), 1, SMALLEST)
    both = let(lines, lambda parsed: F.struct(
        sketch(parsed).alias("sketch"), F.transform(parsed, lambda x, i: F.struct(
            i.alias("line_no"), x["line"].alias("line"), x["leaf"].alias("leaf"), x["n"].alias("n"))).alias("lines")))
    return docs.where("text IS NOT NULL").select(F.xxhash64("doc_id", "text").alias("doc"), both.alias("p")).select("doc", "p.*")


def _documents(rows: DataFrame, *by: str) -> DataFrame:
    """``by`` with ``n_docs``, the number of distinct texts in which each stands."""
    return rows.select(*by, "node").distinct().groupBy(*by).agg(F.count("*").alias("n_docs"))


def _with_fields(docs: DataFrame, picked: DataFrame) -> DataFrame:
    """``picked`` lines (``doc``, ``line_no``) with their ``fields``, parsed from the texts.

    A bitmap of fixed size sifts out nearly all texts that hold none of them before any is split or shuffled.
    """
    at = F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS))
    wanted = picked.groupBy("doc").agg(F.collect_set("line_no").alias("wanted"))
    bitmaps = wanted.select(at.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    texts = docs.where("text IS NOT NULL").select(F.xxhash64("doc_id", "text").alias("doc"), "text").withColumn("at", at)
    bit = F.bitmap_bit_position("at")
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = texts.join(F.broadcast(bitmaps), F.bitmap_bucket_number("at") == F.col("part")).where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    parsed = let(F.split("text", "\n"), lambda lines: F.transform("wanted", lambda i: F.struct(
        i.alias("line_no"), _fields(_tokens(F.get(lines, i))).alias("fields"))))
    return likely.join(wanted, "doc").select("doc", parsed.alias("lines")).select("doc", F.inline("lines")).join(picked, ["doc", "line_no"])


def recurring_lines(docs: DataFrame, lines: DataFrame, min_docs: int, min_words: int, constant: float, folder: str) -> DataFrame:
    """The hashes, ``line``, of the lines that recur as they are or as instances of a template.

    Counts are taken over distinct texts, with partial sums before every shuffle. A line that
    recurs as it is takes part in the search for templates once, with the number of its documents.
    Only lines of leaves that enough documents share are parsed whole. What several steps read is stored in ``folder``.
    """
    spark = docs.sparkSession
    _documents(lines, "line").where(F.col("n_docs") >= min_docs).write.parquet(f"{folder}/same")
    same = spark.read.parquet(f"{folder}/same")
    long = lines.where(F.col("n") >= min_words)
    leaves = _documents(long, "leaf").where(F.col("n_docs") >= min_docs)
    long.join(leaves, "leaf").join(same.withColumnRenamed("n_docs", "n_same"), "line", "left").select(
        "leaf", "n_docs", "line", "n_same", "node", "doc", "line_no").write.parquet(f"{folder}/inside")
    inside = spark.read.parquet(f"{folder}/inside")
    open_leaves = inside.where("n_same IS NULL").select("leaf").distinct()
    inside.join(open_leaves, "leaf", "left_semi").withColumn("node", F.when(F.col("n_same").isNull(), F.col("node"))).dropDuplicates(
        ["line", "node"]).write.parquet(f"{folder}/picked")
    fields = _with_fields(docs, spark.read.parquet(f"{folder}/picked")).select(
        "leaf", "n_docs", "line", F.coalesce("node", "line").alias("node"), F.coalesce("n_same", F.lit(1)).alias("weight"),
        F.size("fields").alias("n"), F.posexplode("fields").alias("at", "value")).where(F.col("value") != VARIABLE)
    values = fields.select("leaf", "at", "value", "node", "weight").distinct().groupBy(
        "leaf", "at", "value").agg(F.sum("weight").alias("seen")).where(F.col("seen") >= min_docs)
    shapes = fields.join(values, ["leaf", "at", "value"]).groupBy("leaf", "line", "n", "n_docs").agg(
        F.array_sort(F.collect_set(F.struct("at", "value", "seen"))).alias("known"))
    least = F.array_distinct(F.array(F.lit(min_docs).cast("long"), F.greatest(F.lit(min_docs), F.ceil(F.col("n_docs") / 2))))
    masked = shapes.select("leaf", "line", "n", "known", F.explode(least).alias("least")).withColumn(
        "known", F.filter("known", lambda v: v["seen"] >= F.col("least"))).where(F.size("known") >= constant * F.col("n")).select(
        "line", "least", F.xxhash64("leaf", "least", "known").alias("mask"))
    shared = _documents(masked.join(inside.select("line", "node"), "line"), "mask", "least").where("n_docs >= least")
    return same.select("line").union(masked.join(shared.select("mask"), "mask").select("line")).distinct()


def near_copies(texts: DataFrame, similarity: float) -> DataFrame:
    """``node, other, share``: different texts and the share of their shingles, ``similarity`` or more, that they have in common, as the sketches tell.

    Each text is compared with one text of every group that shares a run with it, another one for each run.
    """
    runs = F.transform(F.sequence(F.lit(1), F.least(F.greatest(F.size("sketch") - 2, F.lit(1)), F.lit(RUNS))),
                       lambda i: F.xxhash64(F.slice("sketch", i, 3)))
    met = texts.select("node", F.explode(runs).alias("run")).distinct()
    others = met.groupBy("run").agg(F.count("*").alias("n"), F.min_by("node", F.xxhash64("node", "run")).alias("other")).where("n > 1")
    pairs = met.join(others, "run").where("node != other").select("node", "other").distinct()
    ends = pairs.select(F.explode(F.array("node", "other")).alias("node")).distinct()
    bodies = texts.select("node", "sketch").join(ends, "node", "left_semi").dropDuplicates(["node"])
    both = pairs.join(bodies, "node").join(bodies.select(F.col("node").alias("other"), F.col("sketch").alias("sketch2")), "other")
    least = F.slice(F.sort_array(F.array_union("sketch", "sketch2")), 1, SMALLEST)
    share = let(least, lambda x: F.size(F.array_intersect(F.array_intersect(x, "sketch"), F.col("sketch2"))) / F.size(x))
    return both.select("node", "other", share.alias("share")).where(F.col("share") >= similarity)


def as_one_text(lines: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """``lines`` with one ``node`` for all texts that ``pairs`` (``node``, ``other``, ``share``) of ``similarity`` link, directly or through others.

    A text that falls short of a group's member by no more than ``pairs`` allow belongs to the group too: the
    share is an estimate, and a few copies left outside would make all lines of the group recur.
    """
    both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other"), "share"))
    links = both.join(both.where(F.col("share") >= similarity).select("node").distinct(), "node", "left_semi")
    ends = links.select(F.explode(F.array("node", "other")).alias("node")).distinct()
    groups = connected_components(ends.select("node", F.col("node").alias("label")),
                                  links.select(F.col("node").alias("src"), F.col("other").alias("dst")))
    return lines.join(groups, "node", "left").withColumn("node", F.coalesce("label", "node")).drop("label")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, min_docs: int = 3, min_words: int = 3,
                         constant: float = 0.7, similarity: float = 0.8) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) with recurring lines taken out of ``text``.

    Adds ``n_dropped``, the number of lines taken out. A line recurs if ``min_docs`` documents
    share it, or share its form with variable fields masked, of which at least ``constant`` is left.
    Texts of ``similarity`` to each other count as one. Parsed texts are stored once, as hashes.
    """
    folder = run_dir(spark, "line_templates")
    parsed_documents(docs).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed").withColumn("node", F.xxhash64("sketch"))
    lines = parsed.select("doc", "node", F.inline("lines")).where("n > 0")
    near_copies(parsed.select("node", "sketch"), similarity - ERROR).write.parquet(f"{folder}/copies")
    counted = as_one_text(lines, spark.read.parquet(f"{folder}/copies"), similarity)
    found = lines.join(recurring_lines(docs, counted, min_docs, min_words, constant, folder), "line").groupBy(F.col("doc").alias("_doc")).agg(
        F.collect_set("line_no").alias("_drop"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_drop", i)), "\n")
    cut = F.col("_drop").isNotNull()
    columns = [c for c in docs.columns if c != "n_dropped"]
    return (docs.select(*columns)
            .join(found, F.xxhash64("doc_id", "text") == F.col("_doc"), "left")
            .select(*(F.when(cut, kept).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c)
                      for c in columns),
                    F.when(cut, F.size("_drop")).otherwise(0).alias("n_dropped")))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(spark, docs)
