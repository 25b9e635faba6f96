"""Language identification with string kernels.

Two texts are as similar as the share of byte n-grams of one to SPAN bytes
that occur in both (how often does not count). A bounded sample of labelled
texts is compared with some of its own texts, the landmarks, which stand for
the whole kernel matrix (Nystroem's method), and ridge regression fits one
score for each language. Texts are scored block by block with matrix products.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.words import mix, slices, text_bytes

SPAN = 3
CELLS = 1 << 14
# The model is fitted on this many labelled texts at most: of each language
# those whose ids have the smallest hashes, as many from each as there are.
SAMPLED = 3000
LANDMARKS = 200
RIDGE = 1e-2
UNKNOWN = "und"
# Letters, but also numerals such as fractions.
_LETTERS = re.compile(r"[^\W\d_]").finditer


class Model(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray  # normalised n-gram presence, one column for each
    weights: np.ndarray  # one column for each language


def presence(column: pa.Array) -> np.ndarray:
    """Which n-grams each text has, hashed, as rows of length 1."""
    data, edges = text_bytes(column)
    found = np.zeros((len(column), CELLS), np.float32)
    row = np.repeat(np.arange(len(column), dtype=np.int64), np.diff(edges))
    grams = np.zeros(len(data), np.uint64)
    for size in range(1, SPAN + 1):
        # An n-gram must end in the text it begins in.
        last = len(data) - size + 1
        if last <= 0:
            break
        grams = grams[:last] << np.uint64(8) | data[size - 1 :]
        inside = row[:last] == row[size - 1 :]
        cells = (mix(grams + np.uint64(size << 32)) % np.uint64(CELLS)).astype(np.int64)
        found[row[:last][inside], cells[inside]] = 1
    return _normal(found)


def _normal(found: np.ndarray) -> np.ndarray:
    return found.astype(np.float32) / np.sqrt(np.maximum(found.sum(axis=1, dtype=np.float32, keepdims=True), 1))


def _packed_presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit for each n-gram of whole texts."""
    for batch in slices(batches, size=1 << 20):
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            bits = np.packbits(presence(part["text"]) > 0, axis=1)
            yield pa.record_batch([part["doc_id"].cast(pa.int64()), part["lang"], pa.array([row.tobytes() for row in bits], pa.binary())], ["doc_id", "lang", "grams"])


def has_letter(text: str | None) -> bool:
    return any(found[0].isalpha() for found in _LETTERS(text or ""))


def fit(docs: DataFrame, usable: Column) -> Model:
    """Learn from the ``text`` and ``lang`` of usable rows that have both."""
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    first = labelled.select("doc_id", "lang", rank.alias("rank")).where(F.col("rank") <= SAMPLED)
    chosen = first.orderBy("rank", *order, "lang").limit(SAMPLED).select("doc_id", "lang").distinct()
    sample = labelled.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select("doc_id", "text", "lang")
    # Whole texts are read where they lie; what comes back has one size for all.
    sample = sample.mapInArrow(_packed_presence, "doc_id long, lang string, grams binary").limit(SAMPLED).toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("lang", "ascending"), ("grams", "ascending")]).combine_chunks()
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return Model([], np.zeros((CELLS, 0), np.float32), np.zeros((0, 0), np.float32))
    bits = np.frombuffer(b"".join(sample["grams"].to_pylist()), np.uint8).reshape(-1, CELLS // 8)
    features = _normal(np.unpackbits(bits, axis=1))
    wanted = np.array(sample["lang"].to_pylist())[:, None] == np.array(languages)
    # As many landmarks from each language as there are.
    rank = np.cumsum(wanted, axis=0)[wanted]
    landmarks = features[np.argsort(rank, kind="stable")[:LANDMARKS]]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    large = values > 1e-6 * values[-1]
    root = vectors[:, large] / np.sqrt(values[large])
    mapped = (features @ landmarks.T) @ root
    inner = mapped.T @ mapped + RIDGE * len(mapped) * np.eye(mapped.shape[1]) / 100
    weights = root @ np.linalg.solve(inner, mapped.T @ wanted)
    return Model(languages, landmarks.T.copy(), weights.astype(np.float32))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    Texts that are null or have no letters, and all texts if nothing could be
    learned, are ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        # The regression weights of the n-grams themselves.
        weights = model.landmarks @ model.weights
        languages = np.array([*model.languages, UNKNOWN], object)
        for batch in slices(batches, size=1 << 20):
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                letters = np.array([has_letter(text) for text in part["text"].to_pylist()], bool)
                scores = presence(part["text"]) @ weights if model.languages else np.zeros((part.num_rows, 1))
                best = np.where(letters & bool(model.languages), scores.argmax(axis=1), len(model.languages))
                value = np.where(best < len(model.languages), scores.max(axis=1).clip(0, 1), 0.0)
                yield pa.record_batch([part["doc_id"], pa.array(languages[best], pa.string()), pa.array(value, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, lang_pred string, score double")
