"""Byte-pair encoding of texts that are first cut where no token can reach across.

A token can hold two neighbouring bytes only if some vocabulary entry does.
Every other pair of bytes marks a certain cut: merges on one side never depend
on the other, so the fragments are encoded by themselves and their ids put one
after the other. Texts are mostly made of few fragments, such as a space and a
word, and each one is encoded once. Like the tokenizer itself, this leaves the
strings of special tokens whole.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.words import slices, text_bytes

# Remembered fragments; about 250 bytes each.
MOST_FRAGMENTS = 250_000
_JOINED = 2000
# Texts decoded at a time.
_DECODED = 500
# Endings that the pre-tokenizer keeps apart from the word before them.
_CONTRACTIONS = [b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"]
# First bytes of characters that may be white space beyond ASCII, by how many more bytes follow them.
_SPACES = {b"\xc2\x85": 0, b"\xc2\xa0": 0, b"\xe1\x9a": 1, b"\xe2\x80": 1, b"\xe2\x81": 1, b"\xe3\x80": 1}


def _byte_of() -> dict[str, int]:
    """The byte for each character of byte-level vocabularies.

    Printable bytes stand for themselves, the others for characters from 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


@functools.lru_cache(maxsize=2)
def token_bytes(definition: str) -> tuple[list[bytes], list[bytes]]:
    """The bytes that each id of a byte-level tokenizer stands for, and its special tokens."""
    tokenizer, byte_of = json.loads(definition), _byte_of()
    added = {token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]}
    tokens = {i: bytes(map(byte_of.__getitem__, text)) for text, i in tokenizer["model"]["vocab"].items() if i not in added}
    tokens |= added
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)], [*added.values()]


class FragmentEncoder:
    """Encodes with one byte-level tokenizer, given as the text of its JSON file."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        split = json.loads(definition).get("pre_tokenizer") or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("cuts are certain only for byte-level tokenizers that split words in the usual way")
        self._tokenizer = Tokenizer.from_str(definition)
        if self._tokenizer.normalizer:
            raise ValueError("cuts are certain only for tokenizers that leave texts as they are")
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        tokens, special = token_bytes(definition)
        self._special = re.compile(b"|".join(map(re.escape, special)) or b"(?!)")
        self._lengths = np.array([len(token) for token in tokens])
        self._cuts = _certain_cuts(set(tokens) - set(special))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (null counts as empty), and where each text's begin and end."""
        data, edges = text_bytes(texts)
        bounds = self._bounds(data, edges)
        fragments = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        found = fragments.dictionary_encode()
        distinct, which = found.dictionary.to_numpy(zero_copy_only=False).tolist(), np.asarray(found.indices)
        if len(self._known) > MOST_FRAGMENTS:
            self._known.clear()
        self._learn([fragment for fragment in distinct if fragment not in self._known])
        ids = [self._known[fragment] for fragment in distinct]

        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        counts = lengths[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat((np.cumsum(lengths) - lengths)[which] - ends[:-1], counts) + np.arange(ends[-1])
        return np.frombuffer(b"".join(ids), np.int32)[places], ends[np.searchsorted(bounds, edges)]

    def _bounds(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Where fragments begin and end, the ends of texts included."""
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            pairs = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
            cut[1:-1] = pairs & 1
            # Which white space belongs to which word depends on what follows, so no cut is made after it.
            for more in (0, 1):
                cut[np.flatnonzero(pairs & (2 << more)) + 2 + more] = False
        # Special tokens stay whole and apart. Texts end in between, so a match never counts across two of them.
        for match in self._special.finditer(data.tobytes()):
            if np.searchsorted(edges, match.start(), "right") == np.searchsorted(edges, match.end(), "left"):
                cut[match.start() : match.end() + 1] = False
                cut[[match.start(), match.end()]] = True
        cut[edges] = True
        return np.flatnonzero(cut)

    def _learn(self, fragments: list[bytes]) -> None:
        """Remember the ids of new fragments.

        Most begin with a space and end in something else. Where one such
        fragment follows another there is a certain cut again, so they are
        encoded as one text, and its ids dealt out by the bytes they stand for.
        """
        alone, chain = [], []
        for fragment in fragments:
            follows = fragment[:1] == b" " and len(fragment) > 1 and self._cuts[fragment[-1] << 8 | 0x20] & 1 and fragment[-1] < 0x80
            (chain if follows and not self._special.search(fragment) else alone).append(fragment)
        parts = [chain[i : i + _JOINED] for i in range(0, len(chain), _JOINED)]
        for part, ids in zip(parts, self._library([b"".join(part) for part in parts])):
            ends = np.searchsorted(np.cumsum(self._lengths[ids]), np.cumsum([len(fragment) for fragment in part])) + 1
            self._known.update(zip(part, [own.tobytes() for own in np.split(ids, ends[:-1])]))
        self._known.update(zip(alone, [ids.tobytes() for ids in self._library(alone)]))

    def _library(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast([text.decode() for text in texts], add_special_tokens=False)
        return [np.array(encoding.ids, np.int32) for encoding in found]


def _certain_cuts(tokens: set[bytes]) -> np.ndarray:
    """For each pair of bytes: 1 if a text can be cut between them; 2 or 4 if white space may end there or a byte later."""
    cuts = np.ones((256, 256), np.uint8)
    for token in [*tokens, *_CONTRACTIONS]:
        for pair in zip(token, token[1:]):
            cuts[pair] = 0
    cuts[:0x21] = 0
    cuts[:, 0x80:0xC0] = 0  # inside a character
    cuts[:, ord("'")] = 0  # might begin a contraction, but not after other marks
    for pair, more in _SPACES.items():
        cuts[*pair] |= 2 << more
    return cuts.ravel()


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> FragmentEncoder:
    """One encoder for each tokenizer and Python process."""
    return FragmentEncoder(definition)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The token ids of every text: ``doc_id`` and ``ids``, one row for each row of ``docs``.

    ``tokenizer`` is the text of a byte-level tokenizer's JSON file. No special
    tokens are added; a null text has no ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, bounds = _encoder(tokenizer).encode(batch["text"])
            yield pa.record_batch([batch["doc_id"], pa.ListArray.from_arrays(bounds.astype(np.int32), ids)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add to ``doc_id`` and ``ids`` the ``text`` that the ids stand for.

    Bytes that are no valid UTF-8 become replacement characters.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only the table of tokens is needed here, not the tokenizer with its memory.
        token = token_bytes(tokenizer)[0].__getitem__
        for batch in (batch.slice(start, _DECODED) for batch in batches for start in range(0, batch.num_rows, _DECODED)):
            found = (ids.values.to_pylist() if ids.is_valid else [] for ids in batch["ids"])
            texts = [b"".join(map(token, ids)).decode(errors="replace") for ids in found]
            yield pa.record_batch([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
