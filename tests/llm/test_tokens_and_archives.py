"""Exact round trips: token files, piece ids and archives."""

import io
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import piece_codec, token_files, warc
from strata.session import run_dir

TEXTS = [
    (3, "The river's mills, ROW on row.\nÉté déjà vu  — Ünder"), (1, None), (2, ""), (7, " \t\x1c odd\x85spaces　here "), (None, "no id"),
    (5, "<|endoftext|> isn't special?! 'tis ▁marked▁ \U0001f600 日本語 İstanbul"), (5, "same id, other text"), (9, "word " * 20_000),
    (11, "é combining ͅ ΣΑΣ ΟΔΟΣ"),
]


def test_token_files_hold_what_the_tokenizer_gives(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = run_dir(spark, "test_tokens")
    token_files.write_token_files(spark.createDataFrame(TEXTS, "doc_id long, text string"), folder, path, end_id=2)
    got = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r["start"])
    tokenizer, start = Tokenizer.from_file(path), 0
    ordered = sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert len(got) == len(ordered)
    for row, (key, text) in zip(got, ordered):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row["doc_id"], row["start"], row["ids"]) == (key, start, ids)
        start += len(ids)


def test_any_token_can_be_read_alone():
    ids = np.random.default_rng(1).choice([3, 255, 256, 49_407, 70_000, 2 ** 31], 3000).astype(np.uint32)
    file = token_files.TokenFile(io.BytesIO(token_files.pack(ids, np.array([0, 10, len(ids)]))))
    assert (file.ids() == ids).all()
    assert [file.token(i) for i in range(0, 3000, 7)] == ids[::7].tolist()
    with pytest.raises(IndexError):
        file.token(3000)
    none = token_files.TokenFile(io.BytesIO(token_files.pack(ids[:0], np.array([0]))))
    assert none.n_docs == 0 and len(none.ids()) == 0


def test_pieces_decode_to_every_text(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    rows = piece_codec.encode_pieces(docs, piece_codec.default_model()).collect()
    assert sorted((str(r["doc_id"]), str(r["decoded"])) for r in rows) == sorted((str(i), str(t)) for i, t in TEXTS)
    assert {r["doc_id"]: r["ids"] for r in rows}[1] is None and {r["doc_id"]: r["ids"] for r in rows}[2] == []


def test_shared_search_finds_the_best_segmentation():
    codec = piece_codec.PieceCodec(piece_codec.default_model())
    score = {i: s for s, i in codec.pieces.values()}

    def best(word):
        """The best score of ``word`` over all ways to cut it."""
        if not word:
            return 0.0
        ways = [codec.pieces[word[:n]][0] + best(word[n:]) for n in range(1, len(word) + 1) if word[:n] in codec.pieces]
        return max(ways + [codec.spelt + best(word[1:])])

    words = [" then", " there", " the", " thermal", "theré", " a日b", "  x", " thermals"]
    for word, ids in codec.search(words):
        spelt = sum(i in codec.bytes for i in ids)
        found = sum(score.get(i, 0.0) for i in ids) + (codec.spelt if spelt else 0)
        assert found == pytest.approx(best(word)), word


def arc(version, records):
    """An archive made up for the test, in either version of the format."""
    fields = "URL IP-address Archive-date Content-type " + ("Result-code Checksum Location Offset Filename " if version == 2 else "") + "Archive-length"
    extra = b"404 - - 0 a.arc " if version == 2 else b""
    block = f"{version} 0 crawler\n{fields}\n".encode()
    out = b"filedesc://a.arc 0.0.0.0 19990102030405 text/plain " + (b"200 - - 0 a.arc " if version == 2 else b"") + str(len(block)).encode() + b"\n" + block
    for url, body in records:
        out += b"\n" + url.encode() + b" 192.0.2.7 19990102030405 text/html " + extra + str(len(body)).encode() + b"\n" + body
    return out + b"\n"


def test_archives_keep_each_payload_once(spark):
    tricky = b"line\n\nhttp://x/ 1.1.1.1 19990101000000 text/html 5\n\r\n\r\n\x00\xff"
    rows = [(10, arc(1, [("http://a/ b", b"same"), ("http://c/", b"")])), (5, arc(2, [("http://d/", b"same")])),
            (30, arc(2, [("http://e/", tricky)])), (40, arc(1, []))]
    records = {r["key"]: r for r in warc.convert_archives(spark, spark.createDataFrame(rows, "key long, arc binary")).collect()}
    assert {k: (r["record_type"], r["refers_to"], r["payload_bytes"]) for k, r in records.items()} == {
        5: ("response", None, 4), 10: ("revisit", 5, 4), 11: ("response", None, 0), 30: ("response", None, len(tricky))}
    assert records[10]["payload_digest"] == warc.payload_digest(b"same") and records[10]["url"] == "http://a/ b"
    assert records[30]["date"] == "1999-01-02T03:04:05Z" and bytes(records[30]["payload"]) == tricky


def test_a_wrong_length_is_an_error():
    with pytest.raises(ValueError, match="longer than its archive"):
        list(warc.parse_arc(arc(1, [("http://a/", b"body")])[:-4]))


def test_members_are_read_across_blocks():
    packed = b"".join(warc.warc_record("resource", {"N": i}, bytes([65 + i]) * 1000) for i in range(5))
    assert [warc.parse_warc(m)[1][:1] for m in warc.gzip_members(io.BytesIO(packed), 7)] == [b"A", b"B", b"C", b"D", b"E"]
    assert zlib.crc32(packed) and not list(warc.gzip_members(io.BytesIO(b"")))
