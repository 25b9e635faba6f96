"""Exact duplicates by two passes over a Bloom filter.

The first pass finds the filter's cells that more than one row hits, which
moves only cell numbers between executors. In the second pass a row all of
whose cells were hit more than once may have a copy; only such rows are
grouped, and all others pass straight through. A filter that is small for the
table lets more rows be grouped than need be, but never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import stored

# Cells of the filter. What is broadcast has at most one row of about 40
# bytes for every 64 cells, so 80 MB.
CELLS = 1 << 27
HASHES = 2


def _cell(text: Column, number: int) -> Column:
    return F.pmod(F.xxhash64(text, F.lit(number)), F.lit(CELLS))


def _may_repeat(docs: DataFrame, text: Column) -> DataFrame:
    """Add ``may_repeat``: false only for rows whose text occurs once."""
    cells = docs.select(F.explode(F.array(*[_cell(text, i) for i in range(HASHES)])).alias("cell"))
    often = cells.groupBy("cell").count().where("count > 1")
    bits = F.expr("bit_or(shiftleft(1L, cast(cell % 64 AS int)))").alias("bits")
    hit = stored(often.groupBy(F.expr("cell div 64").alias("word")).agg(bits), "bloom")
    columns, found = docs.columns, F.lit(True)
    for i in range(HASHES):
        word, bits = f"bloom_word_{i}", f"bloom_bits_{i}"
        filled = F.broadcast(hit.select(F.col("word").alias(word), F.col("bits").alias(bits)))
        cell = _cell(text, i)
        docs = docs.join(filled, F.floor(cell / 64) == F.col(word), "left")
        found &= F.coalesce(F.getbit(bits, (cell % 64).cast("int")) == 1, F.lit(False))
    return docs.select(*columns, found.alias("may_repeat"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Of rows with identical texts (null counts as empty), keep the one with the largest ``doc_id``.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the id that
    stays), ``group_size`` (rows with this text), ``kept`` and
    ``text_sha256``. Texts are compared by that hash. Rows that repeat both
    text and id are one document, marked alike; a missing id is smaller than
    any other.
    """
    text = F.coalesce("text", F.lit(""))
    marked = _may_repeat(docs.select("doc_id", text.alias("text")), F.col("text"))
    marked = stored(marked.select("doc_id", F.sha2("text", 256).alias("text_sha256"), "may_repeat"), "marked")
    single = marked.where("NOT may_repeat").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    rest = marked.where("may_repeat").drop("may_repeat")
    groups = rest.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = rest.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
    return single.unionByName(grouped)


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with distinct texts: of equal ones, that with the largest ``doc_id``.

    Of rows that repeat both text and id, one stays.
    """
    # Each row travels as one value, so its columns may have any name.
    rows = docs.select(F.struct("*").alias("row"))
    text = F.coalesce("row.text", F.lit(""))
    marked = _may_repeat(rows, text)
    rest = marked.where("may_repeat").select("row", F.sha2(text, 256).alias("text_key"))
    # As a struct, a missing id is smaller than any other instead of being passed over.
    stays = rest.groupBy("text_key").agg(F.max_by("row", F.struct("row.doc_id")).alias("row"))
    return marked.where("NOT may_repeat").select("row.*").union(stays.select("row.*"))
