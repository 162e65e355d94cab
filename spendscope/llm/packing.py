"""Packing documents into training sequences of a fixed length.

Documents become token ids with an end id. Only those longer than a sequence are
cut. What is shorter than a sequence is packed by a grouping genetic algorithm: a
child takes over whole well-filled sequences from one parent, sequences of the
other parent that hold the same documents are dissolved, and the documents that
this displaces go where they fit best. Documents are dealt into blocks of bounded
size; several islands evolve each block apart from each other, and between epochs
the best packing of each island migrates to the next.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.common import stored, text_of
from spendscope.llm.encoding import bounded, byte_level_encoder

#: Text encoded at once: its words and ids take over ten times as much memory, in every task.
SLICE_BYTES = 2 << 20
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenised_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Pieces of at most ``length`` ids of every document; only the first may be shorter."""
    texts = docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text"))
    return texts.mapInArrow(_tokenised(tokenizer, length, end_id), _PIECE)


def _tokenised(tokenizer: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        for part in (part for batch in batches for part in bounded(batch, size=SLICE_BYTES)):
            ids, sizes = encoder.encode(part["text"])
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            sizes = sizes + 1
            first = np.cumsum(sizes) - sizes
            counts = -(-sizes // length)
            doc = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            short = sizes - (counts - 1) * length
            start = np.where(piece == 0, 0, short[doc] + (piece - 1) * length)
            size = np.where(piece == 0, short[doc], length)
            data, at = memoryview(ids.astype("<u4").view(np.uint8)), (first[doc] + start) * 4
            sums = [zlib.crc32(data[a:b]) for a, b in zip(at, at + size * 4, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def pack(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0,
    block_rows: int = 8000, islands: int = 3, epochs: int = 2, generations: int = 12,
) -> DataFrame:
    """A place in a sequence for every piece of every document.

    Returns doc_id, piece, start (ids of the document before the piece), length,
    ids_crc32, sequence_id and offset (place in the sequence, without gaps). A null
    or empty text is its end id alone. Rows with a null or repeated ``doc_id`` are
    packed like any other. Other columns are ignored; an empty table gives no rows.
    """
    pieces = stored(tokenised_pieces(docs, tokenizer, length, end_id), "packing-pieces")
    short = pieces.where(F.col("length") < length)
    blocks = max(1, -(-short.count() // block_rows))
    # Dealt in turn, so a block holds no more than its share whatever the rows are.
    dealt = short.withColumn("block", F.monotonically_increasing_id() % blocks)
    fields = ["length", "doc_id", "piece", "start", "ids_crc32"]
    items = dealt.groupBy("block").agg(F.sort_array(F.collect_list(F.struct(*fields)), asc=False).alias("items"))
    items = stored(items, "packing-blocks")
    population = items.select(
        "block",
        F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
        F.col("items.length").alias("lengths"),
        F.lit(None).cast("array<int>").alias("own"),
        F.lit(None).cast("array<int>").alias("migrant"),
    )
    schema = "block long, island int, lengths array<long>, own array<int>, sequences int"
    ring = Window.partitionBy("block").orderBy("island")
    everyone = Window.partitionBy("block")
    for epoch in range(epochs):
        if epoch:
            last = F.max_by("own", "island").over(everyone)
            population = population.withColumn("migrant", F.coalesce(F.lag("own").over(ring), last))
        population = population.repartition("block", "island").mapInArrow(_epoch(length, generations, epoch), schema)
    best = population.groupBy("block").agg(F.min_by("own", F.struct("sequences", "island")).alias("own"))
    packed = items.join(best, "block").mapInArrow(_places, f"{_PIECE}, sequence_id long, offset long")
    full = pieces.where(F.col("length") == length).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return packed.unionByName(full)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each piece, with the number of its sequence and the pieces before it there."""
    for batch in batches:
        for i in range(len(batch)):
            items, own = batch["items"][i].values, batch["own"][i].values.to_numpy()
            order = np.argsort(own, kind="stable")
            size, sequence = items.field("length").to_numpy()[order], own[order]
            before = np.cumsum(size) - size
            _, first, count = np.unique(sequence, return_index=True, return_counts=True)
            items = items.take(pa.array(order))
            yield pa.RecordBatch.from_arrays(
                [items.field(name) for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
                + [pa.array((batch["block"][i].as_py() << 32) + sequence.astype(np.int64)), pa.array(before - np.repeat(before[first], count))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )


def _epoch(capacity: int, generations: int, epoch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            rng = random.Random(f"{row['block']}/{row['island']}/{epoch}")
            lengths = np.array(row["lengths"], dtype=np.int64)
            parents = [np.array(x) for x in (row["own"], row["migrant"]) if x is not None]
            own = evolve(lengths, capacity, parents, generations, rng)
            row |= {"own": own.tolist(), "sequences": int(own.max()) + 1}
            row.pop("migrant")
            yield pa.RecordBatch.from_pylist(
                [row],
                schema=pa.schema(
                    [("block", pa.int64()), ("island", pa.int32()), ("lengths", pa.list_(pa.int64())), ("own", pa.list_(pa.int32())), ("sequences", pa.int32())]
                ),
            )

    return run


def evolve(
    lengths: np.ndarray, capacity: int, parents: list[np.ndarray], generations: int, rng: random.Random, size: int = 4
) -> np.ndarray:
    """The best packing found: for each item the number of its sequence, from 0 without gaps.

    ``parents`` are packings to start from; new ones fill the population up. The
    search ends early at the least possible number of sequences.
    """
    least = -(-int(lengths.sum()) // capacity)
    nothing = np.full(len(lengths), -1, dtype=np.int64)
    population = list(parents)
    while len(population) < size and (not population or min(p.max() for p in population) + 1 > least):
        # The first new packing is best fit by falling length, the others start with some items in any order.
        early = rng.sample(range(len(lengths)), len(lengths) // 20) if population else []
        population.append(_best_fit(lengths, capacity, nothing, early))

    def quality(packing: np.ndarray) -> tuple[int, float]:
        """Lower is better: few sequences, and then room left in few of them."""
        return int(packing.max()), -float((np.bincount(packing, weights=lengths) ** 2).sum())

    population.sort(key=quality)
    for _ in range(generations):
        if population[0].max() + 1 <= least:
            break
        giver, taker = rng.sample(population, 2)
        child = _crossed(lengths, capacity, taker, giver, rng)
        if quality(child) < quality(population[-1]):
            population[-1] = child
            population.sort(key=quality)
    return population[0]


def _crossed(lengths: np.ndarray, capacity: int, taker: np.ndarray, giver: np.ndarray, rng: random.Random) -> np.ndarray:
    """``taker`` with some of the fullest sequences of ``giver``; what they displace goes where it fits best."""
    fill = np.bincount(giver, weights=lengths)
    fullest = np.argsort(-fill, kind="stable")[: max(1, len(fill) * 3 // 4)]
    given = np.zeros(len(fill), dtype=bool)
    given[rng.sample(fullest.tolist(), max(1, len(fullest) // 8))] = True
    moved = given[giver]
    dissolved = np.zeros(int(taker.max()) + 1, dtype=bool)
    dissolved[taker[moved]] = True
    # The worst filled sequence goes as well, else no child could need fewer.
    dissolved[np.argmin(np.bincount(taker, weights=lengths))] = True
    child = np.where(dissolved[taker], -1, taker)
    child[moved] = giver[moved] + len(dissolved)
    numbers = np.unique(child[child >= 0], return_inverse=True)[1]
    child[child >= 0] = numbers
    return _best_fit(lengths, capacity, child, [])


def _best_fit(lengths: np.ndarray, capacity: int, placed: np.ndarray, early: list[int]) -> np.ndarray:
    """Puts items without a sequence (-1), ``early`` ones first and then by falling length, where least room is left."""
    out = placed.copy()
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a sequence has room for exactly r more
    used = int(placed.max()) + 1
    if used:
        for sequence, fill in enumerate(np.bincount(placed[placed >= 0], weights=lengths[placed >= 0]).astype(int).tolist()):
            free[capacity - fill].append(sequence)
            rooms |= 1 << (capacity - fill)
    waiting = np.flatnonzero(placed < 0)
    waiting = waiting[np.argsort(-lengths[waiting], kind="stable")].tolist()
    if early:
        late = set(early)
        waiting = early + [i for i in waiting if i not in late]
    sizes = lengths.tolist()
    for i in waiting:
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room, sequence, used = capacity, used, used + 1
        out[i] = sequence
        free[room - size].append(sequence)
        rooms |= 1 << (room - size)
    return out
