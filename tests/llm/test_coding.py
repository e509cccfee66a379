"""Encoders agree with the tokenizers library, and stored ids come back as they went in."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm import bpe, token_store

# Made-up odd texts: control strings, white space of all kinds, long runs.
TEXTS = ["", None, "Hello world", "a  b\n\n c \t d e", "x<|endoftext|>y <|startoftext|>", "é́ ÀÉ ǅ İ ß ΑΣ",
         "z" * 3000, "it's we'll 'S", "\0 \x1c \x85", "१२३ 漢字 😀😀", " \n", "same text", "same text"]


@pytest.fixture(scope="module")
def libraries():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    return [Tokenizer.from_file(os.path.join(folder, f)) for f in (bpe.VOCABULARY, token_store.VOCABULARY)]


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n'.aAstS<|>")), max_size=60))
def test_any_text_codes_as_the_library_does(libraries, text):
    if not hasattr(test_any_text_codes_as_the_library_does, "coders"):
        test_any_text_codes_as_the_library_does.coders = (
            bpe.Coder(bpe.definition_of()), token_store.WordEncoder(
                bpe.definition_of(os.path.join(os.environ["TOKENIZER_DIR"], token_store.VOCABULARY))))
    coder, words = test_any_text_codes_as_the_library_does.coders
    ids = coder.encode(text)
    assert ids == libraries[0].encode(text, add_special_tokens=False).ids
    assert coder.decode(ids) == text
    assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == libraries[1].encode(
        text, add_special_tokens=False).ids


def test_digests_and_ids(spark, libraries):
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids array<int>")
    want = {i: libraries[0].encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    assert {r["doc_id"]: r["ids"] for r in bpe.encode_documents(docs).collect()} == want
    for r in bpe.encoding_digests(docs).collect():
        ids = want[r["doc_id"]]
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256((TEXTS[r["doc_id"]] or "").encode()).hexdigest()


def test_store_round_trip(spark, libraries, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_BYTES", 100)
    docs = spark.createDataFrame([(i * 3 - 4, t) for i, t in enumerate(TEXTS * 5)], "doc_id long, text string")
    token_store.write_store(docs, str(tmp_path / "s"), bpe.definition_of(
        os.path.join(os.environ["TOKENIZER_DIR"], token_store.VOCABULARY)))
    start, want = 0, []
    for i, t in enumerate(TEXTS * 5):
        ids = np.array([*libraries[1].encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        want.append((i * 3 - 4, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    row = lambda r: (r["doc_id"], r["start"], r["n_tokens"], zlib.crc32(bytes(r["ids"])))
    assert sorted(map(row, token_store.read_store(spark, str(tmp_path / "s")).collect())) == want
    assert sorted(map(row, token_store.read_store(spark, str(tmp_path / "s"), [-4, 5, 6]).collect())) == [want[0], want[3]]


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encoding_digests(none).count() == 0
    token_store.write_store(none, str(tmp_path / "s"), bpe.definition_of(
        os.path.join(os.environ["TOKENIZER_DIR"], token_store.VOCABULARY)))
    assert token_store.read_store(spark, str(tmp_path / "s")).count() == 0
