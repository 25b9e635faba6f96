"""Words of whole text columns, found and hashed with numpy.

A word is a run of bytes that are not separators, in the UTF-8 form of the
text with A-Z lowered. Words are known by 64-bit hashes, which depend only on
their bytes, so equal words have equal hashes in every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII but digits and letters.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_STEP, _LONG = 8, 64
# The first n of eight bytes.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    hashes: np.ndarray  # one per word, documents one after the other
    bounds: np.ndarray  # the words of document i are those from bounds[i] to bounds[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def document(self) -> np.ndarray:
        """The row that each word comes from."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null counts as empty), and where each begins and ends."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches to about ``size`` bytes of text each, however long a single text is."""
    for batch in batches:
        if batch.num_rows:
            ends = text_bytes(batch[column])[1][1:]
            cuts = np.flatnonzero(np.diff(ends // size)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                yield batch.slice(start, end - start)


def split_words(column: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Hash every word of every text; words never run on into the next text."""
    data, edges = text_bytes(column)
    size = len(data)
    low = np.zeros(size + _STEP, np.uint8)
    low[:size] = _LOWER[data]
    keep = np.ones(256, bool)
    keep[list(separators)] = False
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = keep[low[:size]]
    here = inside[1:-1]
    first, last = here & ~inside[:-2], here & ~inside[2:]
    filled = np.flatnonzero(np.diff(edges))
    first[edges[filled]] = here[edges[filled]]
    last[edges[filled + 1] - 1] = here[edges[filled + 1] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(_hashes(low, starts, ends - starts), np.searchsorted(starts, edges))


def _hashes(low: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Take in eight bytes of every word at a time; words over 64 bytes are hashed one by one."""
    eight = np.ndarray(len(low) - _STEP + 1, np.dtype("<u8"), low, strides=(1,))
    out = lengths.astype(np.uint64)
    live = np.arange(len(starts))
    for done in range(0, _LONG, _STEP):
        if done:
            live = live[lengths[live] > done]
        if not len(live):
            return out
        part = eight[starts[live] + done] & _FIRST[np.minimum(lengths[live] - done, _STEP)]
        out[live] = mix(out[live] * np.uint64(0x9E3779B97F4A7C15) ^ part)
    for i in live[lengths[live] > _LONG]:
        word = low[starts[i] : starts[i] + lengths[i]].tobytes()
        out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return out


def join_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each sequence of hashes given column by column; order counts."""
    out = np.full(len(parts[0]), len(parts), np.uint64)
    for part in parts:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + part)
    return out


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``width`` words of each text, and the row each belongs to.

    A text with fewer words, but not none, has its whole sequence as its only
    run. Both results are ordered by row, then hash.
    """
    counts, document = words.counts, words.document
    left = np.repeat(words.bounds[1:], counts) - np.arange(len(document))
    whole = np.flatnonzero(left >= width)
    found = [join_hashes([words.hashes[whole + i] for i in range(width)])]
    rows = [document[whole]]
    for short in range(1, width):
        rows.append(np.flatnonzero(counts == short))
        found.append(join_hashes([words.hashes[words.bounds[rows[-1]] + i] for i in range(short)]))
    hashes, rows = np.concatenate(found), np.concatenate(rows)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]
