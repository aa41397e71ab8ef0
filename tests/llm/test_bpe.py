"""Encoding against the public tokenizer library, and the round trip of its identifiers."""

import hashlib
import os

import pytest
from tokenizers import Tokenizer

from loadsurge.llm import bpe

# Texts made up for the test: empty, odd white space, special tokens, marks, long words.
ODD = ["", "   ", "It's WE'LL don't 12,345 $$$!", "ΑΣ ΟΔΟΣ İstanbul", "á ́x é", "x\x1cy\x85z w",
       "<|endoftext|> hi<|startoftext|>x <|END", "the " * 500, "a" * 900 + "é" * 700, "漢字 \U0001f600\U0001f600 ñandú"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(bpe.vocabulary_path())


@pytest.fixture(scope="module")
def encoder():
    with open(bpe.vocabulary_path(), encoding="utf-8") as file:
        return bpe.WordBpe(file.read(), entries=50)


def test_identifiers_equal_the_library(tokenizer, encoder):
    for text in ODD:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == expected
        assert encoder.decode(expected) == tokenizer.decode(expected, skip_special_tokens=False)


def test_heap_and_list_merge_alike(encoder):
    for word in ("thethethe", "aaaaaaaaaaaaa", "bananabandana", "ééééèé"):
        parts = [encoder.inner[b] for b in word.encode()]
        parts[-1] = encoder.last[word.encode()[-1]]
        assert encoder._long_word(parts) == encoder.word(word)


def test_columns_kept_and_nulls_defined(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "To be", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = bpe.decode(bpe.encode(df, bpe.vocabulary_path()), bpe.vocabulary_path())
    assert out.columns == ["doc_id", "text", "ids", "decoded"]
    assert sorted((r.decoded, len(r.ids)) for r in out.collect()) == [("", 0), ("", 0), ("to</w> be</w>", 2)]
    assert bpe.encode(df.limit(0), bpe.vocabulary_path()).count() == 0


def test_digests_of_documents(spark, sf001, tokenizer):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    found = {r.doc_id: r for r in bpe.token_digests(spark, sf001).collect()}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert found[key].n_tokens == len(ids)
        assert found[key].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert found[key].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
