"""Token ids of whole texts, as the ``tokenizers`` library gives them.

Tokenizers of this kind never join text across the start of white space, so
the ids of a text are those of its pieces, cut before single spaces and line
ends. Each new piece goes through the library once and its ids are remembered,
which saves most of the work on natural text. Most pieces are one word, with or
without marks after it. New words go through the library as one long text,
whose ids are cut again where a word begins or ends.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Remembered pieces; about 200 bytes each.
MOST_PIECES = 1_200_000
# ASCII marks that can follow a word; an apostrophe may belong to the word.
_MARKS = "".join(chr(i) for i in range(0x21, 0x7F) if not chr(i).isalnum() and chr(i) not in "'_")
# What byte-level vocabularies write for a space.
_SPACE = "\u0120"
_WORDS_A_CALL = 2000


class Encoder:
    """Encodes texts with one tokenizer, given as the text of its JSON file.

    The strings of special tokens that occur in a text are those tokens.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        added = [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(added) or r"(?!)").search
        self._known: dict[str, bytes | None] = {}
        self._words: dict[str, bytes] = {}
        self._marks = {"": b""}
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._cut_after = suffix is not None
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._cuts = np.zeros(max(vocabulary.values()) + 1, bool)
        self._cuts[[i for token, i in vocabulary.items() if (token.endswith(suffix) if suffix else token[0] == _SPACE)]] = True

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text (null counts as empty) as 32-bit integers."""
        if not len(texts):
            return []
        texts = pc.fill_null(pa.array(texts, pa.large_string()), "")
        # Every piece but the first is preceded by a space or begins with a line end.
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        bounds = np.asarray(split.offsets)
        found = split.flatten().dictionary_encode()
        which, pieces = np.asarray(found.indices).astype(np.int64), found.dictionary.to_numpy(zero_copy_only=False).tolist()
        heads = [pieces[i] for i in which[bounds[:-1]]]
        which[bounds[:-1]] = np.arange(len(pieces), len(pieces) + len(heads))
        if len(self._known) > MOST_PIECES:
            self._known.clear()
            self._words.clear()
        self._learn([piece for piece in pieces if piece not in self._known])

        ids = [*map(self._known.__getitem__, pieces), *self._library(heads)]
        unsafe = np.array([i is None for i in ids])
        whole = np.add.reduceat(unsafe[which], bounds[:-1]) > 0
        whole |= [head[-1:].isspace() for head in heads]
        whole |= np.array([self._special(text) is not None for text in texts.to_numpy(zero_copy_only=False)])
        joined = _gather([i or b"" for i in ids], which)
        ends = [0, *np.cumsum(joined[1])[bounds[1:] - 1].tolist()]
        out = [joined[0][a:b].tobytes() for a, b in zip(ends, ends[1:])]
        rest = np.flatnonzero(whole)
        for i, own in zip(rest, self._library(texts.take(pa.array(rest)).to_pylist())):
            out[i] = own
        return out

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces."""
        known, marks, rest, words = self._known, self._marks, [], []
        for piece in pieces:
            word = piece.rstrip(_MARKS)
            if word.isalpha() and (word.isascii() or word.lower().isalpha()):
                words.append((piece, word, piece[len(word) :]))
            elif not piece or piece[-1].isspace() or piece[0] != "\n" and piece[0].isspace():
                # Cuts next to more white space could change the ids.
                known[piece] = None
            else:
                rest.append(piece)
        self._learn_words(list({word for _, word, _ in words}.difference(self._words)))
        new = list({after for _, _, after in words}.difference(marks))
        marks.update(zip(new, self._library(new)))
        for piece, word, after in words:
            known[piece] = self._words[word] + marks[after]
        known.update(zip(rest, self._library([p if p[0] == "\n" else f" {p}" for p in rest])))

    def _learn_words(self, words: list[str]) -> None:
        """Remember the ids of new words that follow a space."""
        parts = [words[i : i + _WORDS_A_CALL] for i in range(0, len(words), _WORDS_A_CALL)]
        for part, ids in zip(parts, self._library([" " + " ".join(part) for part in parts])):
            cuts = np.flatnonzero(self._cuts[np.frombuffer(ids, np.uint32)]) + self._cut_after
            bounds = [0, *(cuts * 4).tolist()] if self._cut_after else [*(cuts * 4).tolist(), len(ids)]
            if len(bounds) == len(part) + 1 and bounds[0] == 0 and bounds[-1] == len(ids):
                self._words.update(zip(part, [ids[a:b] for a, b in zip(bounds, bounds[1:])]))
            else:  # a word that the tokenizer does not see whole
                self._words.update(zip(part, self._library([f" {word}" for word in part])))

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]


def _gather(values: list[bytes], which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the chosen values, one value after the other, and how many each has."""
    lengths = np.fromiter(map(len, values), np.int64, len(values)) // 4
    starts = np.cumsum(lengths) - lengths
    counts = lengths[which]
    shift = np.repeat(starts[which] - np.cumsum(counts) + counts, counts)
    return np.frombuffer(b"".join(values), np.uint32)[shift + np.arange(len(shift))], counts


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for each tokenizer and Python process."""
    return Encoder(definition)
