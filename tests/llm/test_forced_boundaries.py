"""Encoding by certain cuts against the tokenizers library itself."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketlake.llm.forced_boundaries import FragmentEncoder, decode_texts, encode_texts, token_bytes
from marketlake.llm.queries import tokenizer

# Made up: parts that meet in ways where cutting is hard.
PARTS = [*"abZs''  \n\n\t.,!12éß漢字Σİ̇ \x85\xa0　\x00\x1c_²½Ġ。、", "<|endoftext|>", "<|endof", "text|>", "'ll", "'re", " the", "don't"]


@pytest.fixture(scope="module")
def definition():
    return tokenizer("byte_bpe_50k.json")


def test_ids_equal_the_library(definition):
    pick, library = random.Random(3), Tokenizer.from_str(definition)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 16))) for _ in range(20_000)]
    texts += ["ab" * 40_000, "漢" * 9_000, " " * 9_000 + "x", "\n\nword " * 3_000]
    encoder = FragmentEncoder(definition)
    ids, bounds = encoder.encode(pa.array(texts))
    found = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert found == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    tokens, _ = token_bytes(definition)
    assert [b"".join(tokens[i] for i in own).decode() for own in found] == texts


def test_a_special_token_does_not_reach_across_texts(definition):
    encoder = FragmentEncoder(definition)
    ids, bounds = encoder.encode(pa.array(["<|endof", None, "text|>", "<|endoftext|>"]))
    assert bounds.tolist()[1:3] == [bounds[1]] * 2
    assert ids[bounds[3] :].tolist() == [50256] and 50256 not in ids[: bounds[3]]


def test_every_row_comes_back(spark, definition):
    texts = {0: None, 1: "", 2: "Two words", 3: "é" * 200_000}
    rows = [(i, text, [i], "x") for i, text in texts.items()] + [(2, texts[2], [2], "x"), (None, "no id", [0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>, `a.b` string").repartition(3)
    found = decode_texts(encode_texts(docs, definition), definition)
    assert found.columns == ["doc_id", "ids", "text"]
    assert sorted(((row.doc_id, row.text) for row in found.collect()), key=str) == sorted(((row[0], row[1] or "") for row in rows), key=str)
    assert decode_texts(encode_texts(docs.limit(0), definition), definition).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="certain"):
        FragmentEncoder(tokenizer("word_bpe_49k.json"))
