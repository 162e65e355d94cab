"""Documents with similar sets of word n-grams, by a join that treats small and large sets apart.

Small sets are joined by enumerating their subsets of the size that a similar pair must
share: whoever has one of them in common is similar, and nothing else needs to be
compared. Large sets have too many subsets. They are cut into slices, one more than the
elements in which two similar sets can differ, so that one slice is the same in both; the
inverted lists of slices are scanned, and what stands in one list is compared in full.
Where small ends and large begins follows from the cost of both on the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.candidates import links
from spendscope.llm.common import stored, text_of
from spendscope.llm.components import components
from spendscope.llm.encoding import bounded
from spendscope.llm.shingles import mixed, shingle_sets

#: A set with more subsets than this to enumerate is always large.
MOST_SUBSETS = 1000
_LOW_HALF = np.uint64(0xFFFFFFFF)


def partners(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """Sizes that a different, similar set can have, with the least number of elements in common."""
    for other in range(-(-percent * size // 100), 100 * size // percent + 1):
        common = -(-percent * (size + other) // (100 + percent))
        if common <= min(size, other) and (common < size or other != size):
            yield other, common


def subset_count(size: int, percent: int) -> int:
    return sum(comb(size, common) for _, common in partners(size, percent))


@lru_cache(maxsize=4)
def largest_small(percent: int) -> int:
    """The greatest size whose subsets can be enumerated."""
    size = 1
    while subset_count(size + 1, percent) <= MOST_SUBSETS:
        size += 1
    return size


@lru_cache(maxsize=256)
def _left_out(size: int, count: int) -> np.ndarray:
    return np.array(list(combinations(range(size), count)), dtype=np.int64).reshape(comb(size, count), count)


def subset_keys(shingles: np.ndarray, percent: int, boundary: int) -> Iterator[tuple[np.ndarray, bool, bool]]:
    """Keys of the subsets that a set shares with similar ones of up to ``boundary`` elements.

    With them, whether the set is the smaller and whether it is the larger one of such
    a pair; of two equally large sets each is both.
    """
    size, values = len(shingles), mixed(shingles)
    for other, common in partners(size, percent):
        if other <= boundary:
            sums = values.sum() - values[_left_out(size, size - common)].sum(axis=1, dtype=np.uint64)
            pair = np.uint64((min(size, other) << 32) + max(size, other))
            yield mixed(sums + mixed(np.array([pair]))), size <= other, size >= other


@lru_cache(maxsize=4)
def _levels(percent: int) -> np.ndarray:
    """The least size of each level; similar sets are at most one level apart."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, -(-starts[-1] * 5 // 4), -(-starts[-1] * 100 // percent)))
    return np.array(starts)


def slice_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the slices of all sets, and the set that each belongs to, in order of sets."""
    starts, sizes = _levels(percent), np.array([len(x) for x in sets], dtype=np.int64)
    tokens = mixed(np.concatenate([np.empty(0, dtype=np.uint64), *sets]))
    own = np.searchsorted(starts, sizes, side="right") - 1
    found, owners = [], []
    for above in (0, 1):
        # A set also goes to the next level if it can have a partner there.
        there = (sizes > 0) & ((above == 0) | (100 * sizes >= percent * starts[own + 1]))
        levels = own[there] + above
        slices = 2 * (starts[levels + 1] - 1) * (100 - percent) // (100 + percent) + 1
        first = np.cumsum(slices) - slices
        mine = tokens[np.repeat(there, sizes)]
        in_set = np.repeat(np.arange(len(slices)), sizes[there])
        at = first[in_set] + ((mine >> np.uint64(20)) % slices[in_set].astype(np.uint64)).astype(np.int64)
        total, key = int(slices.sum()), mixed(mine)
        # Sums of halves are exact as floating-point numbers.
        low, high = (np.bincount(at, weights=half.astype(np.float64), minlength=total).astype(np.uint64) for half in (key & _LOW_HALF, key >> np.uint64(32)))
        place = np.arange(total) - np.repeat(first, slices)
        label = mixed((np.repeat(levels, slices).astype(np.uint64) << np.uint64(40)) + place.astype(np.uint64))
        found.append(mixed(mixed(low + label) + high))
        owners.append(np.repeat(np.flatnonzero(there), slices))
    keys, owner = np.concatenate(found), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return keys[order], owner[order]


def _sized(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = largest_small(percent)
        for part in (part for batch in batches for part in bounded(batch, size=2 << 20)):
            sets = shingle_sets(part["text"], words)
            keys, owner = slice_keys(sets, percent)
            offsets = np.searchsorted(owner, np.arange(len(sets) + 1)).astype(np.int32)
            # Two independent sums stand for the whole set.
            digests = [mixed(x).sum().tobytes() + mixed(x ^ np.uint64(0x9E3779B97F4A7C15)).sum().tobytes() for x in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    part["id"],
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array([x.tobytes() if len(x) <= small else None for x in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64))),
                ],
                ["id", "n_shingles", "digest", "shingles", "slices"],
            )

    return run


def _enumerated(percent: int, boundary: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids, keys, smaller, larger = [], [np.empty(0, dtype=np.uint64)], [], []
                for i, raw in zip(part["id"].to_pylist(), part["shingles"].to_pylist(), strict=True):
                    for found, is_smaller, is_larger in subset_keys(np.frombuffer(raw, dtype=np.uint64), percent, boundary):
                        keys.append(found)
                        ids += [i] * len(found)
                        smaller += [is_smaller] * len(found)
                        larger += [is_larger] * len(found)
                columns = [pa.array(ids, pa.int64()), pa.array(np.concatenate(keys).view(np.int64)), pa.array(smaller, pa.bool_()), pa.array(larger, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "key", "smaller", "larger"])

    return run


def cheapest_boundary(sets: DataFrame, percent: int) -> int:
    """The size up to which enumerating subsets costs less than scanning the lists of slices.

    Each subset costs one entry; a list costs as many as it has pairs of entries.
    """
    small = sets.where(F.col("n_shingles") <= largest_small(percent))
    lists = small.select("n_shingles", F.explode("slices").alias("key")).groupBy("n_shingles", "key").agg(F.count("*").alias("n"))
    scanned = {r.n_shingles: r.cost for r in lists.groupBy("n_shingles").agg(F.sum(F.col("n").cast("double") * F.col("n")).alias("cost")).collect()}
    enumerated = {r.n_shingles: r["count"] * subset_count(r.n_shingles, percent) for r in small.groupBy("n_shingles").count().collect()}

    def cost(boundary: int) -> float:
        return sum(enumerated[n] if n <= boundary else scanned[n] for n in enumerated)

    return min([0, *sorted(enumerated)], key=cost)


def join(docs: DataFrame, words: int = 3, percent: int = 90, boundary: int | None = None) -> DataFrame:
    """The group of similar documents that each document belongs to.

    Two documents are linked if the intersection of their sets of ``words``-word
    n-grams is at least ``percent`` hundredths of the union; no link is missed. A text
    with fewer words is one n-gram; A-Z count as lower case. Sets of up to ``boundary``
    elements are treated as small; by default the cheapest size is chosen, and the
    result is the same for every size.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reached by links.
    Documents without words are linked with nothing, nor are rows with a null
    ``doc_id``. Rows that share a ``doc_id`` count as one document for links. Other
    columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), text_of(docs).alias("text"))
    sized = stored(texts.mapInArrow(_sized(words, percent), "id long, n_shingles long, digest binary, shingles binary, slices array<long>"), "sized-sets")
    usable = sized.where("n_shingles > 0 and id is not null")
    # Equal sets are one from here on, named by the smallest id.
    classes = usable.groupBy("digest").agg(F.min("id").alias("class"))
    sets = usable.join(classes.select(F.col("class").alias("id"), "digest"), ["id", "digest"], "left_semi")
    boundary = min(largest_small(percent), cheapest_boundary(sets, percent) if boundary is None else boundary)

    small = sets.where(F.col("n_shingles") <= boundary).select("id", "shingles")
    subsets = small.mapInArrow(_enumerated(percent, boundary), "id long, key long, smaller boolean, larger boolean")
    both = subsets.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.bool_or("smaller").alias("x"), F.bool_or("larger").alias("y"))
    alike = subsets.join(both.where("x and y and low < high"), "key").select(F.col("id").alias("a"), F.col("low").alias("b"))

    # Small sets that can be similar to a large one stand in its lists too.
    large = sets.where(100 * F.col("n_shingles") >= percent * (boundary + 1))
    found = links(large.select("id", F.explode("slices").alias("key")), texts, words, percent)
    groups = components(alike.unionByName(found)).withColumnRenamed("node", "class")
    named = classes.join(groups, "class", "left").select("digest", F.coalesce("component", "class").alias("component_id"))
    alone = sized.where("n_shingles = 0 or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    rows = usable.join(named, "digest").select("id", "n_shingles", "component_id").unionByName(alone)
    return rows.withColumnRenamed("id", "doc_id")
