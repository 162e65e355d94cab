"""Repeated passages by content-defined chunking.

A gear rolling hash runs over the bytes of a text, and a chunk ends where the hash
is the greatest for some way to both sides. Ends depend on the text around them
alone, so text put in before a passage doesn't shift its chunks. Chunks that occurred
before, in the same order at one place, are found by digest and removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import text_of
from spendscope.llm.encoding import bounded
from spendscope.llm.shingles import mixed

_GEAR = np.random.default_rng(64).integers(1 << 32, size=256, dtype=np.uint32)
#: The hash covers so many bytes, and is the greatest among so many to each side of a chunk's end.
_COVERED, REACH = 32, 24
#: Bytes after which a chunk without an end in its content is cut.
_LONGEST = 4096


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of a text given as bytes; the last is its length. No character is cut."""
    size = len(data)
    if size == 0:
        return np.empty(0, dtype=np.int64)
    gear = _GEAR[data]
    span = 1
    while span < _COVERED:  # the hashes of two neighbouring spans make that of both
        joined = gear.copy()
        joined[span:] += gear[:-span] << np.uint32(span) if span < size else 0
        gear, span = joined, 2 * span
    # Greater than all before it in reach, and no smaller than any after it.
    window = np.zeros(size + 2 * REACH, dtype=np.uint32)
    window[REACH : REACH + size] = gear
    best, covered = window, 1
    while 2 * covered <= REACH:
        best, covered = np.maximum(best[:-covered], best[covered:]), 2 * covered
    most = np.maximum(best[: len(window) - REACH + 1 - 0][: size + REACH + 1], best[REACH - covered :][: size + REACH + 1])
    before, after = most[:size], most[REACH + 1 : REACH + 1 + size]
    after = np.pad(after, (0, size - len(after)))
    peak = (gear > before) & (gear >= after)
    peak[: min(size, _COVERED)] = False  # the hash doesn't cover enough text yet
    ends = np.flatnonzero(peak) + 1
    for _ in range(3):
        inside = (data[np.minimum(ends, size - 1)] & 0xC0) == 0x80
        ends = ends + (inside & (ends < size))
    ends = np.unique(np.append(ends[ends < size], size))
    gaps = np.diff(ends, prepend=0)
    if gaps.max() > _LONGEST:
        extra = [np.arange(e - g + _LONGEST, e, _LONGEST) for e, g in zip(ends, gaps, strict=True) if g > _LONGEST]
        cuts = np.concatenate(extra)
        for _ in range(3):
            cuts = cuts + ((data[np.minimum(cuts, size - 1)] & 0xC0) == 0x80)
        ends = np.unique(np.append(ends, cuts[cuts < size]))
    return ends


def _chunks(least: int):
    """Every two neighbouring chunks as one row, and each chunk of at least ``least`` bytes alone."""
    digest = xxhash.xxh3_64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in bounded(batch, size=4 << 20)):
            counts, found = [], [[np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.uint64)]]
            for text in part["text"].to_pylist():
                raw = text.encode()
                ends = chunk_ends(np.frombuffer(raw, dtype=np.uint8))
                starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
                digests = np.array([digest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], dtype=np.uint64)
                long = ends - starts >= least
                for column, pairs, alone in zip(
                    found,
                    (starts[:-1], ends[1:] - starts[:-1], mixed(digests[:-1] + np.uint64(1)) + digests[1:]),
                    (starts[long], (ends - starts)[long], digests[long]),
                    strict=True,
                ):
                    column += [pairs, alone]
                counts.append(max(0, len(ends) - 1) + int(long.sum()))
            ids = part["doc_id"].take(pa.array(np.repeat(np.arange(len(part)), counts)))
            starts, sizes, digests = map(np.concatenate, found)
            columns = [ids, pa.array(starts), pa.array(sizes.astype(np.int32)), pa.array(digests.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "size", "digest"])

    return run


def repeated_spans(docs: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Passages that occur earlier: in a document with a smaller ``doc_id``, or further up.

    Returns doc_id, start and length in bytes of the UTF-8 text, and first_doc_id, a
    document that has the whole passage. A passage is a run of whole chunks that stand
    together there too and make up at least ``least_bytes``. Chunks are some 50 bytes
    long and end inside the repeated text, so up to a few dozen bytes at its ends remain,
    and text must repeat over some 250 bytes to be found for sure. What a passage shares
    with one before it is left out. Null and empty texts and null ids have no spans.
    Rows that share ``doc_id`` and text are the same occurrence. Other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), text_of(docs).alias("text"))
    chunks = texts.mapInArrow(_chunks(least_bytes), "doc_id long, start long, size int, digest long")
    place = F.struct("doc_id", "start")
    firsts = chunks.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    again = chunks.join(firsts.select("digest", "first"), "digest").where(place > F.col("first"))
    match = F.struct(F.col("first.doc_id").alias("source"), (F.col("first.start") - F.col("start")).alias("shift"), "start", "size")
    runs = again.groupBy("doc_id").agg(F.sort_array(F.collect_set(match)).alias("chunks"))
    return runs.mapInArrow(_merged(least_bytes), "doc_id long, start long, length long, first_doc_id long")


def _merged(least: int):
    """Chunks that follow each other in a document and at its source as one span; they are no more than its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, chunks in zip(batch["doc_id"].to_pylist(), batch["chunks"], strict=True):
                source, shift, start, size = (chunks.values.field(i).to_numpy().astype(np.int64) for i in range(4))
                # Matches with one place come in order; no chunk reaches further than the next but one.
                ends = start + size
                apart = (source[1:] != source[:-1]) | (shift[1:] != shift[:-1]) | (start[1:] > ends[:-1])
                first = np.flatnonzero(np.append(True, apart))
                last = np.maximum.reduceat(ends, first)
                spans = sorted((int(a), int(b), int(source[i])) for i, a, b in zip(first, start[first], last, strict=True) if b - a >= least)
                reached = 0
                for a, b, origin in spans:
                    if b > reached:
                        rows.append((doc, max(a, reached), b - max(a, reached), origin))
                        reached = b
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["doc_id", "start", "length", "first_doc_id"])

    return run


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the repeated passages of their texts, with their own columns in order.

    Every document stays, even if nothing of its text is left.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"))
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    joined = docs.select("doc_id", "text", row.alias("row")).join(spans, "doc_id", "left")
    # What lies between the spans, cut as bytes.
    raw = F.col("text").cast("binary")
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda x: x["start"] + x["length"]))
    ends = F.concat(F.transform("spans", lambda x: x["start"]), F.array(F.octet_length("text").cast("long")))
    pieces = F.zip_with(begins, ends, lambda a, b: F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    return joined.select(*[text.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])
