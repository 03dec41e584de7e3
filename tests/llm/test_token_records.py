"""Token record files: the round trip, the framing and the order, over invented rows."""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from credence.llm import token_records
from credence.llm.tokens import word_encoder

# Made up for the test: odd white space, scripts, contractions, numbers and a special token's name inside a text.
TEXTS = ["Hello, wörld! It's 42 o'clock.", None, "", " \t\n ", "été ÉTÉ İstanbul ΣΑΣ", "日本語 テスト 12", "a<|endoftext|>b c",
         "é combined", "don't can't we'll x'y", "same text", "same text", "word " * 5000, "x" * 3000, "½ ² µ §5   z"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked(crc: int) -> int:
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_checksums_follow_the_definition():
    assert crc32c(b"123456789") == 0xE3069283
    parts = [bytes(i * 7 % 256 for i in range(n)) for n in (4, 5, 63, 64, 65, 128, 1000, 4096)]
    assert token_records.masked_crc32c(parts).tolist() == [masked(crc32c(p)) for p in parts]
    assert len(token_records.masked_crc32c([])) == 0


def test_words_are_encoded_as_by_the_tokenizer(tokenizer):
    encoded = Tokenizer.from_file(tokenizer).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    found = word_encoder(tokenizer).encode([(t or "").encode() for t in TEXTS])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [e.ids for e in encoded]


def test_latin_words_are_merged_by_rank(tokenizer, monkeypatch):
    # Made up for the test: all letters up to U+00FF at the start, inside and at the end of words, with signs after them.
    letters = [chr(c) for c in range(0xC0, 0x100)]
    words = [f"{a}{b}n{c}{sign}" for a, b, c, sign in zip(letters, letters[7:] + letters, letters[11:] + letters, ["", ".", "###", ",&&&"] * 16)]
    words += [f"garç{c}" for c in letters] + ["groß", "Straße,", "ciÓn", "été's", "naïve-é"]
    encoder = word_encoder(tokenizer)
    encoder.ids.clear()
    text = " ".join(words)
    expected = Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids
    by_tokenizer = []
    monkeypatch.setattr(encoder, "_encode", lambda t, encode=encoder._encode: (by_tokenizer.append(t), encode(t))[1])
    assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == expected
    assert not any("groß" in t or "Straße" in t or "ciÓn" in t for t in by_tokenizer)


def test_documents_come_back_in_order(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_records, "FILE_BYTES", 8_000)
    rows = [(i * 3, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "no id", "x", 1), (6, "id again", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, tokens int").repartition(5)
    folder = f"file://{tmp_path}"
    token_records.write_records(docs, folder, tokenizer).write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    assert files.count() > 1
    found = token_records.with_checksum(token_records.read_records(files, folder)).orderBy("start").collect()
    plain = Tokenizer.from_file(tokenizer)
    expected = sorted((i if i is not None else -1, [*plain.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, _, _ in rows)
    ids = [np.frombuffer(r["ids"], "<u4").tolist() for r in found]
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, i) for r, i in zip(found, ids, strict=True)) == expected
    assert [r["doc_id"] for r in found] == sorted((r["doc_id"] for r in found), key=lambda i: (i is not None, i))
    assert [r["start"] for r in found] == np.cumsum([0, *map(len, ids)]).tolist()[:-1]
    assert [r["ids_crc32"] for r in found] == [zlib.crc32(r["ids"]) for r in found]
    assert [r["n_tokens"] for r in found] == list(map(len, ids))


def test_no_documents_give_no_files(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = token_records.write_records(docs, f"file://{tmp_path}", tokenizer)
    assert token_records.read_records(files, f"file://{tmp_path}").count() == 0


def test_damage_is_noticed():
    parts = [struct.pack("<qI", 1, 5), struct.pack("<q2I", 2, 5, 6)]
    framed = list(token_records.frames(parts))
    data, ends = b"".join(framed), np.cumsum(list(map(len, framed))).tolist()
    assert token_records.unframed(data, ends) == parts
    for place in (0, 9, 20, 26):
        damaged = bytearray(data)
        damaged[place] ^= 1
        with pytest.raises(ValueError):
            token_records.unframed(bytes(damaged), ends)
