"""Near duplicates by an LSH forest over MinHash signatures.

Every text is the set of its word shingles, and a signature holds the minima
of that set under many hash functions. The forest keeps several sorted orders
of the signatures, each starting at different functions. In a sorted order
the longest common prefixes lie side by side, so similar texts are found among
the rows just before a row: where a region of the order is crowded they share
long prefixes, where it is sparse short ones, and no depth has to be chosen.
Candidates are confirmed on full shingle sets before they count as links.

Where a region is so crowded that some of its pairs are not looked at, its
texts are also searched exactly: two sets that overlap enough share one of
their rarest shingles (prefix filter). A template that many texts have in
common is not rare, so it brings none of them together.

Crowded groups are never expanded into all pairs. Links are confirmed in
passes, and each passes over pairs that earlier links already connect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import stored, without
from marketlake.llm.words import mix, shingles, slices, split_words

# Two texts of similarity 0.8 share the first PREFIX values of a given order
# with probability 0.41, and of at least one of TREES orders with 0.999997.
TREES, PREFIX = 24, 4
VALUES = TREES * PREFIX
_FACTORS = (mix(np.arange(1, VALUES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

# Rows looked back at in a sorted order, and how many of them a row may name.
# Rows with more neighbours than that are crowded and are searched exactly.
LOOK_BACK, NAMED = 16, 4
# Estimates from VALUES minima deviate by about 0.04; this far below the
# wanted similarity, a pair is not worth confirming.
MARGIN = 0.18
# The exact search passes over a pair only this far below: at the wanted
# similarity of 0.8, estimates are that low less than once in 10^9 pairs.
WIDE_MARGIN = 0.3
# Shingles are ranked by how often they occur in this many crowded texts,
# counted in cells of their hashes. Any ranking finds all pairs; a good one
# brings few others.
COUNTED, CELL_BITS = 20_000, 22
# Pairs whose ids are sent to every executor at once (about 50 bytes each).
MOST_SENT = 1_000_000


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group texts whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (distinct runs
    of ``width`` words; a shorter text is one run), ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (whether
    that is its own id). Texts that are null or have no words are linked with
    nothing. A row without an id is linked with nothing and kept. Ids should
    be unique: rows that share one count as one document.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = stored(
        docs.mapInArrow(
            lambda batches: _sketch(batches, width),
            "id long, n_shingles long, set_a long, set_b long, signature binary",
        ),
        "sketches",
    )
    classes = stored(
        sketches.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("set_a", "set_b")
        .agg(F.min("id").alias("class"), F.min("signature").alias("signature")),
        "classes",
    )
    found = _candidates(classes, percent)
    crowded = found.where("a = b").select(F.col("a").alias("id"))
    if crowded.count() <= MOST_SENT:
        crowded = F.broadcast(crowded)
    entries = stored(_rarest(docs.join(crowded, "id", "left_semi"), width, percent), "rarest")
    roots = _link(docs, found.where("a < b"), entries, classes, width, percent)
    members = classes.join(roots, F.col("class") == F.col("high"), "left").select(
        "set_a", "set_b", F.coalesce("low", "class").alias("root")
    )
    alone = F.col("n_shingles") == 0
    component = F.when(alone | F.col("id").isNull(), F.col("id")).otherwise(F.col("root"))
    return sketches.join(members, ["set_a", "set_b"], "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` of which no near duplicate has a smaller ``doc_id``."""
    return without(docs, near_duplicates(docs, width, percent).where("NOT kept"))


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Set size, two hashes that name the set, and the minima, one byte of each."""
    for batch in slices(batches):
        hashes, rows = shingles(split_words(batch["text"]), width)
        sizes = np.bincount(rows, minlength=batch.num_rows)
        filled = np.flatnonzero(sizes)
        names = np.zeros((2, batch.num_rows), np.uint64)
        least = np.zeros((batch.num_rows, VALUES), np.uint8)
        if len(filled):
            starts = (np.cumsum(sizes) - sizes)[filled]
            names[0, filled] = np.add.reduceat(hashes, starts)
            names[1, filled] = np.add.reduceat(mix(hashes), starts)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            for i, factor in enumerate(_FACTORS):
                lowest = np.minimum.reduceat(short * factor, starts)
                least[filled, i] = lowest * np.uint32(0x9E3779B1) >> np.uint32(24)
        yield pa.record_batch(
            [batch["id"], pa.array(sizes), *(pa.array(n.view(np.int64)) for n in names), _binary(least)],
            ["id", "n_shingles", "set_a", "set_b", "signature"],
        )


def _binary(rows: np.ndarray) -> pa.Array:
    """A binary column with one value for each row of a byte matrix."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, VALUES)


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes that lie close in a sorted order and have similar signatures.

    A class paired with itself is crowded: it may have partners that were not
    looked at or not named. Both ends of every such pair are marked.
    """

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch["signature"])
            for tree in range(TREES if len(values) else 0):
                order = _binary(np.roll(values, -tree * PREFIX, axis=1))
                yield pa.record_batch([pa.array(np.full(len(values), tree, np.int32)), order, batch["class"]], ["tree", "order", "id"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = max(0.0, percent / 100 - MARGIN) * VALUES
        before = (np.zeros(0, np.int64), np.zeros((0, VALUES), np.uint8), np.zeros(0, np.int64))

        def marked(ids: np.ndarray) -> pa.RecordBatch:
            ids = np.unique(ids)
            return pa.record_batch([pa.array(ids), pa.array(ids), pa.array(np.zeros(len(ids), np.int32))], ["a", "b", "alike"])

        for batch in batches:
            if not batch.num_rows:
                continue
            new = (batch["tree"].to_numpy(), _matrix(batch["order"]), batch["id"].to_numpy())
            tree, order, ids = (np.concatenate(x) for x in zip(before, new))
            region = tree.astype(np.uint64) << np.uint64(32) | np.ascontiguousarray(order[:, :PREFIX]).view(np.uint32)[:, 0]
            found, crowded = [], []
            if len(before[0]) < LOOK_BACK:
                # The region may have begun in the partition before.
                crowded.append(ids[:LOOK_BACK][region[:LOOK_BACK] == region[0]])
            for back in range(1, min(LOOK_BACK, len(ids) - 1) + 1):
                here = np.flatnonzero(region[back:] == region[:-back]) + back
                here = here[here >= len(before[0])]
                if back == LOOK_BACK:
                    crowded += [ids[here], ids[here - back]]
                alike = np.count_nonzero(order[here] == order[here - back], axis=1)
                near = alike >= least
                found.append((here[near], here[near] - back, alike[near]))
            if found:
                row, other, alike = (np.concatenate(x) for x in zip(*found))
                by = np.lexsort((row - other, -alike, row))
                row, other, alike = row[by], other[by], alike[by]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                crowded += [ids[row[place >= NAMED]], ids[other[place >= NAMED]]]
                row, other, alike = (x[place < NAMED] for x in (row, other, alike))
                a, b = np.minimum(ids[row], ids[other]), np.maximum(ids[row], ids[other])
                yield pa.record_batch([pa.array(a), pa.array(b), pa.array(alike.astype(np.int32))], ["a", "b", "alike"])
            if crowded:
                yield marked(np.concatenate(crowded))
            before = tuple(x[-LOOK_BACK:] for x in (tree, order, ids))
        if len(before[0]):
            # The region may go on in the next partition.
            tree, order, ids = before
            yield marked(ids[(tree == tree[-1]) & (order[:, :PREFIX] == order[-1, :PREFIX]).all(axis=1)])

    parts = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forest = classes.select("class", "signature").mapInArrow(plant, "tree int, order binary, id long")
    found = (
        forest.repartitionByRange(parts, "tree", "order")
        .sortWithinPartitions("tree", "order")
        .mapInArrow(neighbours, "a long, b long, alike int")
    )
    return stored(found.groupBy("a", "b").agg(F.max("alike").alias("alike")), "candidates")


def _link(docs: DataFrame, pairs: DataFrame, entries: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirm candidates until each is a link, no link, or inside a component.

    Returns (high, low): every id that is not the smallest of its component,
    and that smallest id.
    """
    # First the smallest partner among very similar ones, which gathers large
    # groups around few ids; then the best pair between two components; then
    # all that still lie between components, with one representative of each
    # rare shingle's texts; then all other pairs that share a rare shingle.
    strong = F.struct((F.col("alike") >= 0.9 * VALUES).alias("strong"), (-F.col("a")).alias("a"), "alike")
    links = _confirmed(docs, pairs.groupBy("b").agg((-F.max(strong)["a"]).alias("a")).select("a", "b"), width, percent)
    roots = components(links)
    for step in ("best", "rest", "crowded"):
        if step == "best":
            best = F.max(F.struct("alike", "a", "b")).alias("best")
            open_pairs = _between(pairs, roots).groupBy("root_a", "root_b").agg(best).select("best.a", "best.b")
        elif step == "rest":
            open_pairs = _between(pairs, roots).select("a", "b").unionByName(_sharing(entries, classes, roots, percent, False)).distinct()
        else:
            open_pairs = _sharing(entries, classes, roots, percent, True)
        open_pairs = stored(open_pairs, "open-pairs")
        if open_pairs.isEmpty():
            continue
        links = _confirmed(docs, open_pairs, width, percent)
        if not links.isEmpty():
            roots = components(roots.select(F.col("low").alias("a"), F.col("high").alias("b")).unionByName(links))
    return roots


def _sharing(entries: DataFrame, classes: DataFrame, roots: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs of crowded texts that share a rare shingle and lie between components.

    Either every such pair, or those with one representative of each shingle's
    texts, which are few however large a group is.
    """
    # What two sets can still share from a common shingle on must be enough.
    enough = f"{100 + percent} * least(x.rest, y.rest) >= {percent} * (x.size + y.size)"

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = max(0.0, percent / 100 - WIDE_MARGIN) * VALUES
        for batch in batches:
            same = np.count_nonzero(_matrix(batch["one"]) == _matrix(batch["two"]), axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(same >= least))

    placed = entries.join(roots.select(F.col("high").alias("id"), F.col("low").alias("root")), "id", "left")
    placed = placed.withColumn("root", F.coalesce("root", "id"))
    chosen = F.min(F.struct("root", "id", "size", "rest")).alias("chosen")
    mixed = stored(placed.groupBy("shingle").agg(chosen, F.max("root").alias("top")).where("chosen.root < top"), "mixed")
    if every:
        placed = others = stored(placed.join(mixed, "shingle", "left_semi"), "placed")
    else:
        others = mixed.select("shingle", "chosen.*")
    pairs = others.alias("x").join(placed.alias("y"), F.expr(f"x.shingle = y.shingle AND x.root < y.root AND {enough}"))
    pairs = pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    for end, name in (("a", "one"), ("b", "two")):
        pairs = pairs.join(classes.select(F.col("class").alias(end), F.col("signature").alias(name)), end)
    return pairs.select("a", "b", "one", "two").mapInArrow(alike, "a long, b long")


def _rarest(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The rarest shingles of each text, as many as similar texts cannot all lack.

    ``rest`` is the number of the text's shingles from this one on, the rarest
    first, and ``size`` that of all.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            cells, times = np.unique(_cells(shingles(split_words(batch["text"]), width)[0]), return_counts=True)
            yield pa.record_batch([pa.array(cells), pa.array(times)], ["cell", "times"])

    some = docs.select("id").orderBy(F.xxhash64("id"), "id").limit(COUNTED)
    counts = docs.join(F.broadcast(some), "id", "left_semi").select("text").mapInArrow(count, "cell long, times long")
    counts = counts.groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(1 << CELL_BITS, np.int32)
    times[counts["cell"].to_numpy()] = counts["times"].to_numpy()
    sent = docs.sparkSession.sparkContext.broadcast(times)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, rows = shingles(split_words(batch["text"]), width)
            by = np.lexsort((hashes, sent.value[_cells(hashes)], rows))
            hashes, rows = hashes[by], rows[by]
            sizes = np.bincount(rows, minlength=batch.num_rows)
            rest = np.cumsum(sizes)[rows] - np.arange(len(rows))
            kept = 100 * rest >= percent * sizes[rows]
            hashes, rows, rest = hashes[kept], rows[kept], rest[kept]
            yield pa.record_batch(
                [batch["id"].take(pa.array(rows)), pa.array(hashes.view(np.int64)), pa.array(sizes[rows]), pa.array(rest)],
                ["id", "shingle", "size", "rest"],
            )

    return docs.select("id", "text").mapInArrow(choose, "id long, shingle long, size long, rest long")


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _between(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs whose ends are in different components, with both components' ids."""
    for end in ("a", "b"):
        root = roots.select(F.col("high").alias(end), F.col("low").alias(f"found_{end}"))
        pairs = pairs.join(root, end, "left").withColumn(f"root_{end}", F.coalesce(f"found_{end}", end))
    low, high = F.least("root_a", "root_b"), F.greatest("root_a", "root_b")
    return pairs.where("root_a != root_b").select("a", "b", "alike", low.alias("root_a"), high.alias("root_b"))


def _confirmed(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "left"):
            one, row = shingles(split_words(batch["left"]), width)
            two, row_two = shingles(split_words(batch["right"]), width)
            both = np.concatenate([one, two])
            rows = np.concatenate([row, row_two])
            by = np.lexsort((both, rows))
            both, rows = both[by], rows[by]
            twice = (both[1:] == both[:-1]) & (rows[1:] == rows[:-1])
            shared = np.bincount(rows[1:][twice], minlength=batch.num_rows)
            union = np.bincount(rows, minlength=batch.num_rows) - shared
            yield batch.select(["a", "b"]).filter(pa.array(100 * shared >= percent * union))

    pairs = stored(pairs, "pairs")
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("id"))
    if pairs.count() <= MOST_SENT:
        ends = F.broadcast(ends)

    def side(end: str) -> Column:
        return F.max(F.when(F.col("id") == F.col(end), F.col("text")))

    texts = docs.join(ends, "id").groupBy("a", "b").agg(side("a").alias("left"), side("b").alias("right"))
    return stored(texts.mapInArrow(compare, "a long, b long"), "links")


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b) between ids.

    Returns (high, low): every id that is not the smallest of its component,
    and that smallest id. Each step hangs every id on its smallest neighbour,
    passes its other neighbours on to that one, and follows one more link
    upwards, so long chains halve.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct(), "edges")
    while True:
        parent = edges.groupBy("high").agg(F.min("low").alias("low"))
        above = parent.select(F.col("high").alias("low"), F.col("low").alias("next"))
        raised = parent.join(above, "low", "left").select(
            "high", F.coalesce("next", "low").alias("low"), F.col("next").isNotNull().alias("moved")
        )
        handed = (
            edges.join(parent.withColumnRenamed("low", "top"), "high")
            .where("low != top")
            .select(F.col("low").alias("high"), F.col("top").alias("low"), F.lit(True).alias("moved"))
        )
        edges = stored(raised.unionByName(handed).groupBy("high", "low").agg(F.max("moved").alias("moved")), "edges")
        if edges.where("moved").isEmpty():
            return edges.select("high", "low")
