"""Packing token sequences of fixed size by bounded-space online best fit.

Pieces come in one by one and go into the open sequence that they fill best.
A fixed number of sequences is open at a time; when one more is needed, the
fullest closes. Open sequences are found through a bitset with a bit for each
amount of free space, so a placement costs the same however many are open.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import stored
from marketlake.llm.tokens import encoder
from marketlake.llm.words import slices

OPEN = 2048
# Tokens packed by one task, some 8,000 sequences; a task leaves a few of
# them partly filled.
TOKENS_A_TASK = 32_000_000
_ID_BYTES = 4


class OpenSequences:
    """At most ``most`` open sequences of ``size`` tokens."""

    def __init__(self, size: int, most: int = OPEN):
        self.size, self.most = size, most
        self._by_room: list[list[int]] = [[] for _ in range(size + 1)]
        self._rooms = 0  # bit n is set if an open sequence has room for n tokens
        self._open = self._next = 0

    def place(self, length: int) -> tuple[int, int]:
        """Put ``length`` tokens somewhere; returns the sequence and the offset in it."""
        fitting = self._rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.size, self._next
            self._next += 1
        if room > length:
            if self._open == self.most:
                self._take((self._rooms & -self._rooms).bit_length() - 1)
            self._by_room[room - length].append(sequence)
            self._rooms |= 1 << (room - length)
            self._open += 1
        return sequence, self.size - room

    def _take(self, room: int) -> int:
        sequence = self._by_room[room].pop()
        if not self._by_room[room]:
            self._rooms ^= 1 << room
        self._open -= 1
        return sequence


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096) -> DataFrame:
    """Pack the token ids of all texts into sequences of at most ``size`` ids.

    ``tokenizer`` is the text of a tokenizer's JSON file. Every text (null
    counts as empty) gives its ids and ``end_id``; only longer ones are cut,
    into pieces of ``size`` ids and a rest. Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the text before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``sequence_id`` and ``offset`` (its place there; places have no gaps).
    Repeated rows are packed as often as they occur.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(_ID_BYTES, "little")
        for batch in slices(batches):
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder(tokenizer).encode(batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), size * _ID_BYTES)):
                    own = ids[at : at + size * _ID_BYTES]
                    rows.append((doc, piece, at // _ID_BYTES, len(own) // _ID_BYTES, zlib.crc32(own)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first = OpenSequences(size), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [sequences.place(n) for n in batch["length"].to_pylist()]
            ids = pa.array([first + sequence for sequence, _ in placed], pa.int64())
            offsets = pa.array([offset for _, offset in placed], pa.int64())
            yield pa.record_batch([*batch.columns, ids, offsets], [*batch.schema.names, "sequence_id", "offset"])

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = stored(docs.mapInArrow(cut, columns), "pieces")
    tasks = (pieces.agg(F.sum("length")).first()[0] or 0) // TOKENS_A_TASK + 1
    # Best fit with few open sequences wants long and short pieces mixed, so
    # they come in the order of a hash.
    mixed = F.xxhash64("doc_id", "piece", "ids_crc32")
    order = pieces.repartition(tasks, mixed).sortWithinPartitions(mixed, "doc_id", "piece")
    return order.mapInArrow(pack, f"{columns}, sequence_id long, offset long")
