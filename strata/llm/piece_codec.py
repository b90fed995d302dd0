"""SentencePiece encoding by a Viterbi search that words with a common beginning share.

A text is cut into marked words: a word with the space before it. Every distinct
word is encoded once. In sorted order, words are the leaves of a trie walked
depth first: the best scores of a word's beginning stand already where the word
before has the same beginning, so only the rest of it is searched. Pieces score
their log probability: as the model file has it, or, where the file has merge
ranks instead, by Zipf's law from the rank. Characters outside the vocabulary are spelt
in bytes, so decoding gives back every text exactly.

Defined results: a null text has null ids and decodes to null; an empty text has
no ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

#: No piece reaches across a line break or from a word into the space after it.
MARKED_WORD = re.compile(" *[^ \n]+|\n| +")
#: Distinct words that a worker remembers with their ids, and documents in one batch of results.
KNOWN_WORDS, ROWS = 700_000, 500


class PieceCodec:
    """Encodes and decodes with the pieces and scores of a SentencePiece model file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.pieces: dict[str, tuple[float, int]] = {}
        self.bytes = [0] * 256
        self.spelling: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.spelling.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.spelling.append(b"")
            else:
                plain = piece.replace("▁", " ")
                self.pieces[plain] = (model.get_score(i), i)
                self.spelling.append(plain.encode())
        if all(score.is_integer() for score, _ in self.pieces.values()):
            self.pieces = {piece: (-log(2 - score) - log(log(len(self.spelling))), i) for piece, (score, i) in self.pieces.items()}
        #: Lengths of the pieces that end in each character, so no impossible piece is looked up.
        lengths: dict[str, set[int]] = {}
        for piece in self.pieces:
            lengths.setdefault(piece[-1], set()).add(len(piece))
        self.lengths = {c: tuple(sorted(n)) for c, n in lengths.items()}
        #: A character spelt in bytes costs more than any piece.
        self.spelt = min(score for score, _ in self.pieces.values()) - 10.0
        self.known: dict[str, bytes] = {}

    def search(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each of ``words``, in sorted order, with the ids of its best segmentation."""
        score, back, before = [0.0], [(0, -1)], ""
        pieces, lengths = self.pieces, self.lengths
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del score[shared + 1:], back[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                best, came = score[end - 1] + self.spelt, (end - 1, -1)
                for n in lengths.get(word[end - 1], ()):
                    if n > end:
                        break
                    found = pieces.get(word[end - n:end])
                    if found is not None and score[end - n] + found[0] > best:
                        best, came = score[end - n] + found[0], (end - n, found[1])
                score.append(best)
                back.append(came)
            ids, end = [], len(word)
            while end:
                start, i = back[end]
                if i < 0:
                    ids += [self.bytes[b] for b in reversed(word[start].encode("utf-8", "surrogatepass"))]
                else:
                    ids.append(i)
                end = start
            yield word, ids[::-1]
            before = word

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """The ids of each text; its first word is marked like all others."""
        cut = [MARKED_WORD.findall(" " + t) if t else [] for t in texts]
        known, words = self.known, set().union(*cut)
        new = [w for w in words if w not in known]
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = words
        for word, ids in self.search(new):
            known[word] = np.array(ids, np.int32).tobytes()
        return [None if t is None else np.frombuffer(b"".join([known[w] for w in c]), np.int32) for t, c in zip(texts, cut)]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell, without the first word's mark."""
        return b"".join([self.spelling[i] for i in ids.tolist()]).decode("utf-8", "surrogatepass")[1:]


_codecs: dict[str, PieceCodec] = {}


def worker_codec(path: str) -> PieceCodec:
    """The codec of this Python worker, kept from task to task with the words it knows."""
    if path not in _codecs:
        _codecs[path] = PieceCodec(path)
    return _codecs[path]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, decoded`` of ``docs`` (``doc_id``, ``text``): the piece ids and the text they decode to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(model)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = codec.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())),
                     pa.array([None if i is None else codec.decode(i) for i in ids], pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The piece ids of every document and the text that they decode to."""
    return encode_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_model())
