"""Personal data in texts: exact patterns, and a trained character tagger for what they don't cover.

The patterns find email and IP addresses, card numbers and phone numbers. Their
matches in the corpus are the labelled spans from which the tagger learns, some
of them rewritten to forms that the patterns miss (a phone number without its
plus sign, say). The tagger reads overlapping windows around every digit and
at-sign, since no kind does without one; each character takes its tag from the
window in which it lies nearest the middle, and runs of a tag over the whole
text become spans. A tagged span counts, in whatever form, if it passes the kind's exact check and
touches nothing that the patterns have accepted, nor an address or a full card
number that failed its check. A match of another length doesn't block: it may be several
items in a row, such as a phone number and a card number, which the tagger tells apart.

Defined results: null and empty texts hold no spans. Positions are code points
with an exclusive end.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.char_tagger import CharTagger, char_codes

KINDS = ("email", "ip", "card", "phone")
#: Characters of a window, and those in its middle whose tags it decides.
WINDOW, OWN = 64, 32
#: Largest number of labelled windows from which the tagger learns.
TRAINING_WINDOWS = 600

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: A match can't begin inside a run of digits: if the run's start fails, so does the rest of it.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SEED = re.compile(r"[0-9@]+")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2]) % 10 == -sum(sum(divmod(2 * v, 10)) for v in values[1::2]) % 10


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from their at-signs outwards: the same matches as a scan from the left, in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """``(start, kind, end)`` of the accepted and of the rejected matches of all patterns, in order."""
    found, failed = [(a, 0, b) for a, b in _emails(text)], []
    for kind, pattern, valid in (
        (1, _IP, lambda s: all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in s.split("."))),
        (2, _CARD, lambda s: 14 <= len(d := _digits(s)) <= 19 and luhn(d)),
        (3, _PHONE, lambda s: 10 <= len(_digits(s)) <= 15),
    ):
        for m in pattern.finditer(text):
            (found if valid(m.group()) else failed).append((m.start(), kind, m.end()))
    return sorted(found), failed


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The starts of the windows near digits and at-signs, and the codes in each window."""
    blocks = set()
    for m in _SEED.finditer(text):
        blocks.update(range(max(0, m.start() - OWN) // OWN, (m.end() + OWN) // OWN + 1))
    last = max(0, len(text) - 1) // OWN
    starts = np.array(sorted(b for b in blocks if b <= last), np.int64) * OWN - (WINDOW - OWN) // 2
    padded = np.concatenate([np.zeros(WINDOW, np.int16), char_codes(text), np.zeros(2 * WINDOW, np.int16)])
    return starts, padded[(starts + WINDOW)[:, None] + np.arange(WINDOW)]


def tagged_spans(text: str, tagger: CharTagger) -> list[Span]:
    """Runs of one tag over the whole text, each window deciding the characters in its middle."""
    starts, codes = windows(text)
    if not len(starts):
        return []
    edge = (WINDOW - OWN) // 2
    own = np.concatenate([tagger.decode(codes[i:i + 512])[:, edge:edge + OWN] for i in range(0, len(codes), 512)])
    places, tags = ((starts + edge)[:, None] + np.arange(OWN)).ravel(), own.ravel()
    places, tags = places[tags > 0], tags[tags > 0]
    cut = np.flatnonzero((np.diff(places) != 1) | (np.diff(tags) != 0)) + 1
    return [(int(p[0]), int(t[0]) - 1, int(p[-1]) + 1) for p, t in zip(np.split(places, cut), np.split(tags, cut)) if len(p)]


#: Forms that part tagged items standing in a row, the most clearly marked first.
_MORE = (
    (3, re.compile(r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ /.-][0-9]{3,4}[ .-][0-9]{3,5}")),
    (2, re.compile(r"[0-9]{4}(?:[ ./-]?[0-9]{3,6}){2,4}")),
    (3, re.compile(r"\(?[0-9]{2,4}\)?[ /.-][0-9]{3,4}[ .-][0-9]{3,5}")),
    (0, re.compile(r"(?<![^\s\0@<>()\[\],;:\"])[^\s\0@<>()\[\],;:\"]++@[^\s\0@<>()\[\],;:\"]+\.\w{2,}")),
)
#: No number of any kind has more digits.
MOST_DIGITS = 19


def tagged_regions(spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Stretches of tagged characters, whatever their tags, with room for a prefix such as ``+1 (``."""
    start, end = 0, -1
    for a, _, b in spans:
        if end >= 0 and a > end + 2:
            yield max(0, start - 4), end + 2
        if end < 0 or a > end + 2:
            start = a
        end = b
    if end >= 0:
        yield max(0, start - 4), end + 2


def _holds(kind: int, found: str) -> bool:
    """Whether ``found`` passes the exact check of its kind; valid IP addresses are all exact matches."""
    digits = _digits(found)
    return (kind == 0 and re.fullmatch(r"[^\s\0@]+@[^\s\0@]+\.\w{2,}", found) is not None or kind == 3 and 10 <= len(digits) <= 15
            or kind == 2 and 14 <= len(digits) <= 19 and luhn(digits))


def _trimmed(text: str, start: int, kind: int, end: int) -> Span:
    """A tagged span from its first to its last character that can belong to it, with cut numbers made whole.

    A number grows by one digit more than any may have, at most: then its check fails, however long the run is.
    """
    first, last = ("+(0123456789", "0123456789") if kind > 1 else (_LOCAL, _LOCAL)
    end = min(end, len(text))
    while start < end and text[start] not in first:
        start += 1
    while end > start and text[end - 1] not in last:
        end -= 1
    if start < end and kind > 1:
        lowest, highest = start - MOST_DIGITS - 1, end + MOST_DIGITS + 1
        while start > lowest and text[start - 1:start] in tuple("0123456789"):
            start -= 1
        while end < highest and text[end:end + 1] in tuple("0123456789"):
            end += 1
    return start, kind, end


def all_spans(text: str, tagger: CharTagger | None) -> tuple[list[Span], list[Span]]:
    """The accepted pattern spans, and those with the tagger's further ones."""
    base, failed = pattern_spans(text)
    if tagger is None or not _SEED.search(text):
        return base, base
    free, more = list(text), []
    for a, kind, b in base + [(a, k, b) for a, k, b in failed if k == 1 or k == 2 and 14 <= len(_digits(text[a:b])) <= 19]:
        free[a:b] = "\0" * (b - a)

    def take(a: int, kind: int, b: int) -> None:
        apart = not text[max(0, a - 1):a].isalnum() and not text[b:b + 1].isalnum()
        if a < b and apart and "\0" not in free[a:b] and _holds(kind, text[a:b]):
            more.append((a, kind, b))
            free[a:b] = "\0" * (b - a)

    spans = tagged_spans(text, tagger)
    regions = list(tagged_regions(spans))
    for forms in (_MORE[:1], None, _MORE[1:]):
        if forms is None:
            for span in spans:
                take(*_trimmed(text, *span))
            continue
        for start, end in regions:
            for kind, pattern in forms:
                for m in pattern.finditer("".join(free[start:end])):
                    take(start + m.start(), kind, start + m.end())
    return base, sorted(base + more)


def _examples(text: str) -> Iterator[tuple[bytes, bytes]]:
    """Windows of ``text`` with their tags, in its own form and with plus signs taken out."""
    for body in (text, text.replace("+", "")) if "+" in text else (text,):
        base = pattern_spans(text)[0]
        if body is not text:
            plus = np.cumsum([c == "+" for c in text])
            base = [(int(a + (k == 3) - plus[a]), k, int(b - plus[b - 1])) for a, k, b in base if k != 0]
        tags = np.zeros(len(body) + 3 * WINDOW, np.int8)
        for a, kind, b in base:
            tags[WINDOW + a:WINDOW + b] = kind + 1
        starts, codes = windows(body)
        for start, window in zip(starts, codes):
            yield window.astype(np.int8).tobytes(), tags[start + WINDOW:start + 2 * WINDOW].tobytes()


def train_tagger(docs: DataFrame, limit: int = TRAINING_WINDOWS) -> CharTagger | None:
    """A tagger trained on at most ``limit`` windows that the patterns label, chosen by hash; None without any."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = {}
            for text in batch.column(0).to_pylist():
                made |= dict(_examples(text))
            chosen = sorted((hashlib.md5(codes).digest()[:8], codes, tags) for codes, tags in made.items())[:limit]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in chosen], pa.binary()) for i in range(3)],
                                             names=["k", "codes", "tags"])

    rows = (docs.where(F.col("text").rlike("[0-9@]")).select("text").mapInArrow(label, "k binary, codes binary, tags binary")
            .distinct().orderBy("k", "codes", "tags").limit(limit).collect())
    if not rows:
        return None
    codes, tags = (np.stack([np.frombuffer(r[name], np.int8) for r in rows]).astype(np.int64) for name in ("codes", "tags"))
    tagger = CharTagger(len(KINDS) + 1)
    tagger.fit(codes, tags)
    return tagger


def find_personal_data(docs: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """``doc_id`` with the ``base`` and ``all`` spans of each text, as arrays of ``start, kind, end``."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
    named = lambda spans: [{"start": a, "kind": KINDS[k], "end": b} for a, k, b in spans]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(text or "", tagger) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([named(b) for b, _ in found], span), pa.array([named(a) for _, a in found], span)],
                names=["doc_id", "base", "spans"])

    kind = "array<struct<start: bigint, kind: string, end: bigint>>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id bigint, base {kind}, spans {kind}")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train_tagger(docs))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS), F.sha2(text("base"), 256).alias("base_sha256"), text("spans").alias("spans"))
