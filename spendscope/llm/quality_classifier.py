"""Quality scores by the votes of the most similar labelled documents.

Texts are described by pairs of neighbouring bytes and by words that repeat the
word before them, weighted by rarity and reduced to a few latent dimensions. Each
document is compared with all labelled vectors at once, in blocks, and the labels
of the nearest count in proportion to a power of their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import text_of
from spendscope.llm.encoding import bounded
from spendscope.llm.shingles import split_words

#: Pairs of bytes fall into so many terms; one more counts repeated words, in bytes.
PAIR_TERMS = 2048
TERMS = PAIR_TERMS + 1


def term_counts(texts: pa.Array) -> np.ndarray:
    """A row of term counts for each text; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data, offsets = data[offsets[0] : offsets[-1]].astype(np.uint32), offsets - offsets[0]
    counts = np.zeros((len(texts), TERMS), dtype=np.float32)
    pairs = ((data[:-1] << 8 | data[1:]) * np.uint32(2654435761)) >> np.uint32(32 - PAIR_TERMS.bit_length() + 1)
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        counts[i, :PAIR_TERMS] = np.bincount(pairs[start : max(start, end - 1)], minlength=PAIR_TERMS)
    words, ends = split_words(texts)
    codes = words.indices.to_numpy()
    same = np.concatenate([[False], codes[1:] == codes[:-1]])[: len(codes)]
    same[ends[:-1][ends[:-1] < len(codes)]] = False
    total = np.concatenate([[0], np.cumsum(same)])
    counts[:, PAIR_TERMS] = 6 * (total[ends[1:]] - total[ends[:-1]])
    return counts


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return _unit(np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * rarity)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Neighbours:
    """Labelled vectors and what brings a new text into their space."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def votes(self, counts: np.ndarray, nearest: int, sharpness: int) -> np.ndarray:
        """The weighted share of label 1 among the nearest vectors; without any, that among all labels."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(counts), prior)
        cosine = _unit(_weighted(counts, self.rarity) @ self.axes) @ self.vectors.T
        k = min(nearest, cosine.shape[1])
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0).astype(np.float64) ** sharpness
        total = weight.sum(axis=1)
        return np.where(total > 0, (weight * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-300), prior)


def fit(labelled: DataFrame, dimensions: int = 16) -> Neighbours:
    """Learns from rows of ``text`` and ``label``, which must be few enough for the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in bounded(batch)):
            rows = [x.tobytes() for x in term_counts(part["text"])]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), part["label"]], ["counts", "label"])

    rows = labelled.select("text", F.col("label").cast("double")).mapInArrow(run, "counts binary, label double").toArrow()
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), dtype=np.float32).reshape(-1, TERMS)
    rarity = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    terms = _weighted(counts, rarity)
    # The leading directions, by repeated multiplication from a fixed start.
    axes = np.random.default_rng(5).standard_normal((TERMS, min(dimensions, TERMS))).astype(np.float32)
    for _ in range(12):
        axes = np.linalg.qr(terms.T @ (terms @ axes))[0].astype(np.float32) if len(terms) else axes
    return Neighbours(rarity, axes, _unit(terms @ axes), rows["label"].to_numpy())


def training_rows(docs: DataFrame, labels: DataFrame, allowed: Column, label: str, most: int = 8192) -> DataFrame:
    """Texts and labels of at most ``most`` labelled documents for which ``allowed`` holds.

    A fixed order by hash of ``doc_id`` chooses them. Rows without an id or label
    are passed over.
    """
    usable = labels.where(allowed & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    chosen = usable.select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    # No more than ``most`` ids and labels are broadcast.
    return docs.select("doc_id", text_of(docs).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")


def score(docs: DataFrame, model: Neighbours, nearest: int = 20, sharpness: int = 8) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 is likelier) for every whole text.

    A null or empty text has no neighbours and gets the share of label 1 in the
    training rows. Rows are scored one by one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the number of training rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in bounded(batch, size=2 << 20)):
            for i in range(0, len(part), 1024):
                rows = part.slice(i, 1024)
                votes = shared.value.votes(term_counts(rows["text"]), nearest, sharpness)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(votes)], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double")
