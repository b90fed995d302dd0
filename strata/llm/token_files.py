"""Token ids of a corpus in directly addressable binary files.

An id is cut into 8-bit chunks. Level 0 holds the low chunk of every id, and a
bitmap says which ids continue; level 1 holds the next chunk of those alone, and
so on. A rank directory counts the bitmap's ones before every block of 512 bits,
so the place of an id's next chunk, and with it any single token, is found
without decoding its neighbours.

File layout, little-endian: the magic ``DAC1``, then int64 counts of documents,
tokens and levels; the documents' first-token offsets (int64, one more than
documents); then per level its int64 count, chunks, bitmap and rank directory.

Defined results: null and empty texts hold the end id alone. Documents are
ordered by id, null ids first, repeated ids by text.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from strata.llm.files import open_file, spread, write_new
from strata.session import run_dir

MAGIC, BLOCK = b"DAC1", 512
#: A file is closed after this many tokens; one document is never split.
FILE_TOKENS = 4_000_000
#: Words a worker remembers with their ids, about 200 bytes each.
KNOWN_WORDS = 800_000
#: Documents in one batch of a file's rows.
ROWS = 1_000


def is_latin(text: str) -> bool:
    """Whether ``text`` holds characters up to U+00FF only."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class WordEncoder:
    """Encodes texts with a tokenizer, each distinct word once.

    The tokenizer's patterns never reach across a space or a line break, so a text's ids are its
    words' ids in a row. In texts of Latin-1 characters, lower-casing before the lookup changes
    nothing for a tokenizer that lower-cases anyway; other texts keep their form.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        probe = self.tokenizer.encode_batch(["Éa B", "éa b"], add_special_tokens=False)
        self.folds_case = probe[0].ids == probe[1].ids
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit integers."""
        if self.folds_case and is_latin(text):
            text = text.lower()
        words = text.replace("\n", " ").split(" ")
        known = self.known
        new = [w for w in set(words) if w not in known]
        if new:
            if len(known) + len(new) > KNOWN_WORDS:
                known.clear()
                new = list(set(words))
            for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                known[word] = np.array(found.ids, dtype="<u4").tobytes()
        return b"".join([known[w] for w in words])



def pack(ids: np.ndarray, starts: np.ndarray) -> bytes:
    """The file content for ``ids`` of documents that begin at ``starts`` (with the end as last entry)."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.int64) if len(more) else np.zeros(0, np.int64)
        ranks = np.concatenate([[0], np.cumsum(blocks)]).astype("<i8")
        levels.append((len(rest), (rest & 255).astype(np.uint8).tobytes(), bits.tobytes(), ranks.tobytes()))
        if not more.any():
            break
        rest = rest[more] >> 8
    head = MAGIC + np.array([len(starts) - 1, len(ids), len(levels)], dtype="<i8").tobytes()
    body = b"".join(np.int64(n).tobytes() + chunks + bits + ranks for n, chunks, bits, ranks in levels)
    return head + starts.astype("<i8").tobytes() + body


class TokenFile:
    """Reads a file of :func:`pack`, whole or one token at a time."""

    def __init__(self, source):
        self.source = source
        source.seek(0)
        if source.read(4) != MAGIC:
            raise ValueError("not a token file")
        self.n_docs, self.n_tokens, n_levels = np.frombuffer(source.read(24), dtype="<i8").tolist()
        self.starts = np.frombuffer(source.read(8 * (self.n_docs + 1)), dtype="<i8")
        self.levels, at = [], 28 + 8 * (self.n_docs + 1)
        for _ in range(n_levels):
            source.seek(at)
            n = int(np.frombuffer(source.read(8), dtype="<i8")[0])
            chunks, bits = at + 8, at + 8 + n
            ranks = bits + (n + 7) // 8
            at = ranks + 8 * (-(-n // BLOCK) + 1)
            self.levels.append((n, chunks, bits, ranks))

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def token(self, i: int) -> int:
        """The id at position ``i``; reads a chunk, a rank and part of one block for each level."""
        if not 0 <= i < self.n_tokens:
            raise IndexError(i)
        value, shift = 0, 0
        for _, chunks, bits, ranks in self.levels:
            value |= self._read(chunks + i, 1)[0] << shift
            block = i // BLOCK
            run = np.unpackbits(np.frombuffer(self._read(bits + block * BLOCK // 8, i % BLOCK // 8 + 1), np.uint8),
                                bitorder="little")
            if not run[i % BLOCK]:
                return value
            i = int(np.frombuffer(self._read(ranks + 8 * block, 8), dtype="<i8")[0]) + int(run[: i % BLOCK].sum())
            shift += 8
        return value

    def ids(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.n_tokens, dtype=np.uint32)
        at = slice(None)
        for level, (n, chunks, bits, _) in enumerate(self.levels):
            part = np.frombuffer(self._read(chunks, n), np.uint8).astype(np.uint32) << np.uint32(8 * level)
            values[at] |= part
            more = np.unpackbits(np.frombuffer(self._read(bits, (n + 7) // 8), np.uint8), count=n, bitorder="little")
            ahead = np.flatnonzero(more)
            at = ahead if level == 0 else at[ahead]
        return values


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) to token files under ``folder`` and return their manifest.

    One sorted range of ids goes to each task. The manifest, stored beside the files, has a row
    per file: its order (``part``, ``seq``), ``name``, ``doc_ids`` and ``n_tokens``.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    files = f"{folder}/files"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, seq = TaskContext.get().partitionId(), 0
        encoder = worker_encoder(tokenizer)
        ids, keys, held = [], [], 0

        def close() -> pa.RecordBatch:
            starts = np.cumsum([0] + [len(x) // 4 for x in ids])
            name = write_new(files, ".dac", [pack(np.frombuffer(b"".join(ids), dtype="<u4"), starts)])
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([seq], pa.int32()), pa.array([name]),
                 pa.array([keys], pa.list_(pa.int64())), pa.array([int(starts[-1])], pa.int64())],
                names=["part", "seq", "name", "doc_ids", "n_tokens"])

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(encoder.encode(text or "") + end)
                keys.append(key)
                held += len(ids[-1]) // 4
                if held >= FILE_TOKENS:
                    yield close()
                    ids, keys, held, seq = [], [], 0, seq + 1
        if ids:
            yield close()

    (docs.select("doc_id", F.col("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, "part int, seq int, name string, doc_ids array<bigint>, n_tokens bigint")
     .write.parquet(f"{folder}/manifest"))
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


_encoders: dict[str, WordEncoder] = {}


def worker_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task with the words it knows."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def map_token_files(spark: SparkSession, folder: str, each: Callable[[np.ndarray], tuple], fields: pa.Schema,
                    schema: str) -> DataFrame:
    """One row per document of the files under ``folder``: ``doc_id``, ``start`` and what ``each`` makes of its ids.

    ``fields`` and ``schema`` name the same columns for Arrow and for Spark. ``start`` counts the tokens of all documents before it. The running sum
    takes a few numbers per file, never the ids of its documents.
    """
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.parquet(f"{folder}/manifest")
    manifest = manifest.join(manifest.select("name", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first")), "name")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                with open_file(f"{folder}/files", file["name"]) as source:
                    stored = TokenFile(source)
                    ids, starts = stored.ids(), stored.starts
                for i in range(0, len(starts) - 1, ROWS):
                    made = list(zip(*(each(ids[a:b]) for a, b in zip(starts[i:i + ROWS], starts[i + 1:]))))
                    places = [pa.array(file["doc_ids"][i:i + ROWS], pa.int64()),
                              pa.array(file["first"] + starts[i:i + ROWS][: len(made[0])], pa.int64())]
                    yield pa.RecordBatch.from_arrays(places + [pa.array(v, f.type) for v, f in zip(made, fields)],
                                                     names=["doc_id", "start", *fields.names])

    return spread(manifest).mapInArrow(read, f"doc_id bigint, start bigint, {schema}")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document stored under ``folder``."""
    return map_token_files(spark, folder, lambda ids: (ids.astype(np.int64),),
                           pa.schema([("ids", pa.list_(pa.int64()))]), "ids array<bigint>")


def tokenized_corpus(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as token files, read them back, and give each document's place, length and checksum."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = run_dir(spark, "tokens")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_token_files(docs, folder, path, end_id=2)
    return map_token_files(
        spark, folder, lambda ids: (len(ids), zlib.crc32(ids.astype("<u4").tobytes())),
        pa.schema([("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]), "n_tokens bigint, ids_crc32 bigint")
