"""The trie of all beginnings that conversations share.

Every distinct sequence of first turns is a node. Conversations are sorted by
their turns, so those that begin alike stand together, and two neighbours part
at the node of the turns they share. Taking these meeting points from the
deepest up, a union-find joins neighbours into subtrees: each union is a node
where conversations part, and the nodes between two unions have one child.

The sorted conversations are cut into blocks. Only the first and the last
conversation of a block can share turns with other blocks, so all nodes off
their two paths are complete. What is left of a block are these paths with the
sums of what hangs on them; they are sorted and joined in the same way, until
one block holds them all.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import stored

# Paths joined at a time.
BLOCK = 10_000
# Ids of equal conversations are passed on in pieces of about this many characters.
_PIECE = 1 << 20
_KEY = 16
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")

_SUMS = pa.struct(
    [
        ("depth", pa.int32()),
        ("n_convs", pa.int64()),
        ("conv_id", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()),
        ("ends_sha256", pa.string()),
    ]
)
# Complete nodes have no path, unfinished paths no depth.
_TREE = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("depth", pa.int64()),
        ("parent_conv_id", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()),
        ("ends_sha256", pa.string()),
        ("key", pa.binary()),
        ("parent", pa.binary()),
        ("path", pa.binary()),
        ("words", pa.list_(pa.int32())),
        ("sums", pa.list_(_SUMS)),
    ]
)
_SUMS_SQL = "struct<depth: int, n_convs: long, conv_id: long, n_children: long, n_leaves: long, saved_tokens: long, ends_sha256: string>"
_TREE_SQL = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    f"ends_sha256 string, key binary, parent binary, path binary, words array<int>, sums array<{_SUMS_SQL}>"
)
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODE = _TREE.names[:8]


def conversation_trie(conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with
    ``role`` and ``text`` (null counts as empty, also for the whole array).
    Conversations without turns belong to the root alone; repeated rows count
    as often as they occur, and rows without an id count but are not named. A task
    joins ``block`` (4 or more) paths at a time.

    Returns ``conv_id`` (the smallest of the conversations that begin with the
    node's turns), ``depth`` (its number of turns), ``parent_conv_id`` (null for
    the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children
    in its subtree, itself included), ``saved_tokens`` (words that need no
    second reading if every node of the subtree is read once) and
    ``ends_sha256`` (of the ids of the conversations that end here, ascending and
    joined by commas). An empty table has no nodes.
    """
    paths = conversations.select(F.col("conv_id").cast("long"), F.col("turns").cast("array<struct<role: string, text: string>>"))
    paths = stored(paths.mapInArrow(_paths, "path binary, words array<int>, conv_id long"), "paths")
    # Copies of one conversation can be many, so their ids are first joined in order, a piece in each task.
    members = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    rows = stored(members.mapInArrow(_members, "path binary, words array<int>, n_convs long, conv_id long, ids string"), "members")
    rows = rows.repartitionByRange("path").sortWithinPartitions("path", F.col("conv_id").asc_nulls_first())
    done = stored(rows.mapInArrow(lambda batches: _blocks(_joined(batches), block), _TREE_SQL), "nodes")
    nodes, upper = done, None
    while left := done.where("path IS NOT NULL").count():
        last = left <= block
        rows = done.where("path IS NOT NULL").select("path", "words", "sums")
        rows = rows.repartition(1) if last else rows.repartitionByRange(-(-left // block), "path")
        rows = rows.sortWithinPartitions("path")
        size = None if last else block
        done = stored(rows.mapInArrow(lambda batches, size=size: _blocks(_unfinished(batches), size), _TREE_SQL), "nodes")
        nodes, upper = nodes.unionByName(done), done if upper is None else upper.unionByName(done)
    nodes = nodes.where("path IS NULL")
    if upper is None:
        return nodes.select(*_NODE)
    # The parents on unfinished paths became known later than their children.
    later = upper.where("path IS NULL").select(F.col("key").alias("parent"), F.col("conv_id").alias("later"))
    named = nodes.where("parent IS NOT NULL").join(later, "parent").withColumn("parent_conv_id", F.col("later"))
    return nodes.where("parent IS NULL").select(*_NODE).unionByName(named.select(*_NODE))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path of each conversation: a key for every beginning, the shortest first."""
    for batch in batches:
        paths, words = [], []
        for turns in batch["turns"]:
            seen, keys, counts = hashlib.blake2b(digest_size=_KEY), [], []
            for turn in turns.as_py() or []:
                role, text = ((turn or {}).get(part) or "" for part in ("role", "text"))
                role, text = role.encode(), text.encode()
                seen.update(b"%d %d " % (len(role), len(text)) + role + text)
                keys.append(seen.digest())
                counts.append(len(_WORD.findall(text)))
            paths.append(b"".join(keys))
            words.append(counts)
        yield pa.record_batch([pa.array(paths, pa.binary()), pa.array(words, pa.list_(pa.int32())), batch["conv_id"]], ["path", "words", "conv_id"])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring rows of the same path, and their ids."""
    names, kinds = ["path", "words", "n_convs", "conv_id", "ids"], [pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
    path, words, count, ids, size = None, None, 0, [], 0

    def row():
        return path, words, count, int(ids[0]) if ids else None, ",".join(ids)

    for batch in batches:
        rows = []
        for own, own_words, conv in zip(*(batch[name].to_pylist() for name in ("path", "words", "conv_id"))):
            if own != path or size > _PIECE:
                if count:
                    rows.append(row())
                path, words, count, ids, size = own, own_words, 0, [], 0
            count += 1
            if conv is not None:
                ids.append(str(conv))
                size += len(ids[-1]) + 1
        if rows:
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)
    if count:
        yield pa.record_batch([pa.array([x], kind) for x, kind in zip(row(), kinds)], names)


@dataclass(slots=True)
class _Node:
    """What is known of a node: sums over the conversations and complete children below it."""

    n_convs: int = 0
    conv_id: int | None = None
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends_sha256: str | None = None
    # Rows of complete children, which still lack the id of this node.
    children: list[dict] = field(default_factory=list)

    def add(self, other: _Node) -> None:
        self.n_convs += other.n_convs
        if self.conv_id is None or other.conv_id is not None and other.conv_id < self.conv_id:
            self.conv_id = other.conv_id
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.ends_sha256 = self.ends_sha256 or other.ends_sha256
        if len(self.children) < len(other.children):
            self.children, other.children = other.children, self.children
        self.children += other.children


# A path: its keys, the words of each turn, and what is known of its nodes by depth.
_Path = tuple[bytes, list[int], dict[int, _Node]]


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[_Path]:
    """One path for each distinct conversation, from rows in order of path and ids."""
    path, words, node, digest = None, [], _Node(), hashlib.sha256()

    def finished() -> _Path:
        node.ends_sha256 = digest.hexdigest()
        return path, words, {len(words): node}

    for batch in batches:
        for own, own_words, count, conv, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if own != path:
                if path is not None:
                    yield finished()
                path, words, node, digest = own, own_words, _Node(), hashlib.sha256()
            if ids:
                digest.update(b"," * (node.conv_id is not None) + ids.encode())
            node.add(_Node(count, conv))
    if path is not None:
        yield finished()


def _unfinished(batches: Iterator[pa.RecordBatch]) -> Iterator[_Path]:
    for batch in batches:
        for path, words, sums in zip(*(column.to_pylist() for column in batch.columns)):
            yield path, words, {known.pop("depth"): _Node(**known) for known in sums}


def _blocks(paths: Iterator[_Path], size: int | None) -> Iterator[pa.RecordBatch]:
    """Join paths in blocks; without a size all at once, which completes every node."""
    block: list[_Path] = []
    for path in paths:
        block.append(path)
        if len(block) == size:
            yield _block(block, last=False)
            block = []
    if block:
        yield _block(block, last=size is None)


def _block(paths: list[_Path], last: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(join_paths(paths, last), _TREE)


class _Subtrees:
    """Union-find over neighbouring paths; each set is a subtree known up to its top node."""

    def __init__(self, paths: list[_Path], last: bool):
        self.paths, self.rows = paths, []
        self.sets = list(range(len(paths)))
        self.depth = [len(words) for _, words, _ in paths]
        self.known = [known for _, _, known in paths]
        self.top = [known.pop(depth, None) or _Node() for known, depth in zip(self.known, self.depth)]
        # Which path takes up what is unfinished in a set.
        self.open: list[int | None] = [None] * len(paths)
        self.sums: dict[int, list[dict]] = {}
        if not last:
            self.open[0], self.open[-1] = 0, len(paths) - 1

    def find(self, i: int) -> int:
        while self.sets[i] != i:
            self.sets[i] = i = self.sets[self.sets[i]]
        return i

    def climb(self, i: int, depth: int) -> None:
        """Finish the nodes of set ``i`` below ``depth``."""
        keys, words, _ = self.paths[i]
        while (at := self.depth[i]) > depth:
            node, above = self.top[i], self.known[i].pop(at - 1, None) or _Node()
            key = keys[(at - 1) * _KEY : at * _KEY] if at else b""
            if self.open[i] is not None:
                for child in node.children:
                    child["parent"] = key
                if node.n_convs:
                    sums = {name: getattr(node, name) for name in _SUMS.names[1:]}
                    self.sums.setdefault(self.open[i], []).append({"depth": at, **sums})
            else:
                leaves = node.n_leaves or 1
                saved = node.saved_tokens + ((node.n_convs - 1) * words[at - 1] if at else 0)
                for child in node.children:
                    child["parent_conv_id"] = node.conv_id
                row = dict(
                    conv_id=node.conv_id, depth=at, n_convs=node.n_convs, n_children=node.n_children, n_leaves=leaves,
                    saved_tokens=saved, ends_sha256=node.ends_sha256 or _NO_ENDS, key=key,
                )
                self.rows.append(row)
                above.add(_Node(node.n_convs, node.conv_id, 1, leaves, saved, None, [row]))
            self.top[i], self.depth[i] = above, at - 1

    def unite(self, i: int, j: int, depth: int) -> None:
        """Join two sets at the node of the first ``depth`` turns, which they share."""
        i, j = self.find(i), self.find(j)
        self.climb(i, depth)
        self.climb(j, depth)
        if len(self.known[i]) < len(self.known[j]):
            i, j = j, i
        self.sets[j] = i
        self.top[i].add(self.top[j])
        for at, node in self.known[j].items():
            self.known[i].setdefault(at, _Node()).add(node)
        self.open[i] = max((x for x in (self.open[i], self.open[j]) if x is not None), default=None)


def join_paths(paths: list[_Path], last: bool) -> list[dict]:
    """The rows of a block of sorted, distinct paths: complete nodes, and at most two unfinished paths."""
    trees = _Subtrees(paths, last)
    shared = [_shared(a[0], b[0]) for a, b in zip(paths, paths[1:])]
    for i in sorted(range(len(shared)), key=shared.__getitem__, reverse=True):
        trees.unite(i, i + 1, shared[i])
    trees.climb(trees.find(0), -1)
    left = [{"path": paths[i][0], "words": paths[i][1], "sums": sums} for i, sums in trees.sums.items()]
    return trees.rows + left


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths share: a key stands for all turns up to its own."""
    most = min(len(a), len(b)) // _KEY
    return bisect_left(range(most), True, key=lambda i: a[i * _KEY : (i + 1) * _KEY] != b[i * _KEY : (i + 1) * _KEY])
