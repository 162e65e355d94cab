"""Exact links among documents that may be alike, from keys that they share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import stored
from spendscope.llm.encoding import bounded
from spendscope.llm.shingles import shingle_sets


def _units(postings: DataFrame) -> DataFrame:
    """Documents (``id``) by the units in which they are compared; two that share a ``key`` share a unit.

    A document's home is the smallest one that it reaches in a few steps over shared
    keys. Most groups have one home and are compared once, however many keys they
    share; keys whose documents have several homes are units of their own. So a long
    chain of documents that are a little alike falls into many small units.
    """
    met = postings.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    shared = stored(postings.join(met, "key").select("key", "id", "low"), "shared-keys")
    homes = shared.groupBy("id").agg(F.min("low").alias("home"))
    for _ in range(2):
        lows = shared.join(homes, "id").groupBy("key").agg(F.min("home").alias("least"))
        homes = shared.join(lows, "key").groupBy("id").agg(F.min("least").alias("home"))
    homes = stored(homes, "homes")
    several = shared.join(homes, "id").groupBy("key").agg(F.min("home").alias("a"), F.max("home").alias("b")).where("a < b")
    apart = shared.join(several, "key").select("id", F.xxhash64(F.lit("key"), "key").alias("unit"))
    return homes.select("id", F.xxhash64(F.lit("home"), "home").alias("unit")).unionByName(apart.distinct())


#: Up to so many places of documents in units are sent to every task; beyond that, the texts are shuffled to them.
BROADCAST_ROWS = 1_000_000


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is linked to directly or through others, by exact intersection sizes."""
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(places, minlength=len(values))[places] > 1
    columns, rows = np.unique(places[shared], return_inverse=True)[1], rows[shared]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(columns, kind="stable")
    columns, rows = columns[order], rows[order]
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, 2048):
        a, b = np.searchsorted(columns, [start, start + 2048])
        present = np.zeros((len(sets), 2048), dtype=np.float32)
        present[rows[a:b], columns[a:b] - start] = 1
        common += present @ present.T
    common = np.rint(common).astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:  # each takes the smallest number among its links
        lower = np.where(linked, first[None, :], len(sets)).min(axis=1)
        if (lower == first).all():
            return first
        first = lower


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in bounded(batch)):
            rows = [x.tobytes() for x in shingle_sets(part["text"], words)]
            yield pa.RecordBatch.from_arrays([part["id"], part["units"], pa.array(rows, pa.binary())], ["id", "units", "shingles"])

    return run


def _compared(percent: int):
    def run(group: pa.Table) -> pa.Table:
        first = linked_sets([np.frombuffer(x, dtype=np.uint64) for x in group["shingles"].to_pylist()], percent)
        moved = np.flatnonzero(first != np.arange(len(first)))
        ids = group["id"].to_numpy()
        return pa.table({"a": ids[moved], "b": ids[first[moved]]})

    return run


def links(postings: DataFrame, texts: DataFrame, words: int, percent: int, block_rows: int = 400) -> DataFrame:
    """Pairs (a, b) that connect what is similar among documents that share a key.

    ``postings`` has a row for each ``key`` of each document ``id``, ``texts`` the whole
    text of each. Two documents are similar if the intersection of their sets of
    ``words``-word shingles is at least ``percent`` hundredths of the union. A large
    unit is compared block by block, so no task holds more than two blocks of sets.
    """
    units = stored(_units(postings), "units")
    sizes = units.groupBy("unit").agg(F.count("*").alias("n")).where("n > 1").select("unit", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks"))
    chosen = units.join(sizes, "unit").groupBy("id").agg(F.collect_list(F.struct("unit", "blocks")).alias("units"))
    few = units.count() <= BROADCAST_ROWS
    sets = texts.join(F.broadcast(chosen) if few else chosen, "id").mapInArrow(_sets(words), "id long, units array<struct<unit: long, blocks: int>>, shingles binary")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = sets.select("id", "shingles", F.inline("units")).withColumn("block", block)
    keyed = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = keyed.select("unit", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "shingles")
    return groups.groupBy("unit", "low", "high").applyInArrow(_compared(percent), "a long, b long")
