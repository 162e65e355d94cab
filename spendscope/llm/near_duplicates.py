"""Near-duplicate documents by min-max hashing.

Each permutation of the shingles gives two signature values, its minimum and its
maximum, so half as many hashes are computed. Documents that agree in a band of
values are candidates. Candidates that share a band are compared on their full sets,
and what is similar enough is linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.candidates import links
from spendscope.llm.common import stored, text_of
from spendscope.llm.components import components
from spendscope.llm.encoding import bounded
from spendscope.llm.shingles import mixed, shingle_sets

#: 35 bands of 5 values miss a pair of similarity 0.8 once in a million times, and unrelated texts hardly ever meet.
BANDS, BAND_VALUES = 35, 5


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers, and which minimum or maximum goes to which place of which band."""
    rng = np.random.default_rng(20)
    count = -(-BANDS * BAND_VALUES // 2)
    return rng.integers(1 << 63, size=count, dtype=np.uint64) * np.uint64(2) + np.uint64(1), rng.permutation(2 * count)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of the min-max signature of a set that isn't empty."""
    multipliers, order = _permutations()
    low, high = None, None
    for i in range(0, len(shingles), 4096):
        values = shingles[i : i + 4096, None] * multipliers
        low = values.min(axis=0) if low is None else np.minimum(low, values.min(axis=0))
        high = values.max(axis=0) if high is None else np.maximum(high, values.max(axis=0))
    values = np.concatenate([low, high])[order][: BANDS * BAND_VALUES].reshape(BANDS, BAND_VALUES)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_VALUES):
        keys = mixed(keys + values[:, k])
    return keys.view(np.int64)


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in bounded(batch)):
            sets = shingle_sets(part["text"], words)
            # Two independent 64-bit sums stand for the whole set.
            digests = [
                (int(mixed(x).sum()).to_bytes(8, "little") + int(mixed(x ^ np.uint64(0x9E3779B97F4A7C15)).sum()).to_bytes(8, "little"))
                for x in sets
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    part["id"],
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array([band_keys(x) if len(x) else [] for x in sets], pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "digest", "bands"],
            )

    return run


def find(docs: DataFrame, words: int = 5, percent: int = 80, block_rows: int = 400) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two documents are linked if the intersection of their sets of ``words``-word
    shingles is at least ``percent`` hundredths of the union. Returns doc_id,
    n_shingles, component_id (smallest doc_id reached by links) and kept (whether
    that is this document). A document without words is linked with nothing. A null
    ``doc_id`` is never linked and stays. Rows that share a ``doc_id`` count as one
    document for links. Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), text_of(docs).alias("text"))
    signed = stored(texts.mapInArrow(_signatures(words), "id long, n_shingles long, digest binary, bands array<long>"), "signatures")
    usable = signed.where("n_shingles > 0 and id is not null")
    # Documents with equal sets are one class from here on, named by the smallest id.
    classes = usable.groupBy("digest").agg(F.min("id").alias("class"))
    different = usable.join(classes.select(F.col("class").alias("id"), "digest"), ["id", "digest"], "left_semi")
    found = links(different.select("id", F.explode("bands").alias("key")), texts, words, percent, block_rows)
    named = classes.join(components(found).withColumnRenamed("node", "class"), "class", "left")
    named = named.select("digest", F.coalesce("component", "class").alias("component_id"))
    alone = signed.where("n_shingles = 0 or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    grouped = usable.join(named, "digest").select("id", "n_shingles", "component_id").unionByName(alone)
    return grouped.withColumnRenamed("id", "doc_id").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the first document of each group that :func:`find` gives, with their own columns."""
    dropped = find(docs, words, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])
