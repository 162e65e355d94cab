"""Token ids of documents as compact files that give back single documents.

A store is a folder with two Parquet tables. ``dictionary`` has one row: a
zstandard dictionary trained on serialised id arrays, and its SHA-256. ``blocks``
has a row for each few megabytes of ids: every document's ids are compressed
separately with the shared dictionary and lie one after the other in ``frames``;
``doc_ids``, ``offsets`` and ``sizes`` say whose ids begin where, so one short
document is read without its neighbours. Documents lie in ascending order of
``doc_id``: all of a shard before the next shard, and in a shard by ``block``.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.common import text_of
from spendscope.llm.encoding import bounded, byte_level_encoder

_BLOCKS = (
    "shard int, block int, dictionary_sha256 string, width int, first_token long, "
    "doc_ids array<long>, sizes array<long>, offsets array<long>, frames binary"
)
_DOCUMENTS = "doc_id long, shard int, start_in_shard long, n_tokens long, ids_crc32 long"


def train_dictionary(docs: DataFrame, tokenizer: str, sample_rows: int = 2000, size: int = 64 << 10) -> bytes:
    """A zstandard dictionary from the ids of about ``sample_rows`` documents.

    The sample only affects how small the files get, never what they hold. With
    too little text for training, the dictionary is empty.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    texts = docs.select(text_of(docs).alias("text")).sample(share, seed=7)
    rows = texts.mapInArrow(_serialised(tokenizer), "ids binary").toArrow()
    samples = [x for x in rows["ids"].to_pylist() if x]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _serialised(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        for part in (part for batch in batches for part in bounded(batch)):
            ids, sizes = encoder.encode(part["text"])
            raw = ids.astype(_width(encoder.vocab_size))
            ends = np.cumsum(sizes)
            # A dictionary holds short strings, so the start of a very long array teaches it enough.
            starts = ends - sizes
            samples = [raw[a : min(b, a + 50_000)].tobytes() for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(samples, pa.binary())], ["ids"])

    return run


def _width(vocab_size: int) -> np.dtype:
    return np.dtype("<u2") if vocab_size <= 1 << 16 else np.dtype("<u4")


@lru_cache(maxsize=4)
def _codec(dictionary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    return zstandard.ZstdCompressor(level=1, **shared), zstandard.ZstdDecompressor(**shared)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encodes every whole text, ends it with ``end_id`` and writes a new store at ``path``.

    Null texts count as empty and hold the end only; a null ``doc_id`` comes
    first; rows with the same ``doc_id`` are kept side by side. Only ``doc_id``
    and ``text`` are read. An empty table gives a store without blocks.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "sha256 string, dictionary binary").coalesce(
        1
    ).write.parquet(f"{path}/dictionary")
    texts = docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text"))
    (
        texts.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(_blocks(tokenizer, end_id, dictionary, digest), _BLOCKS)
        .write.option("compression", "none")
        .parquet(f"{path}/blocks")
    )


def _blocks(tokenizer: str, end_id: int, dictionary: bytes, digest: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (compressor, _) = byte_level_encoder(tokenizer), _codec(dictionary)
        width = _width(max(encoder.vocab_size, end_id + 1))
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for part in bounded(batch):
                ids, sizes = encoder.encode(part["text"])
                ends = np.cumsum(sizes)
                raw = np.insert(ids.astype(width), ends, end_id)
                sizes = sizes + 1
                ends = np.cumsum(sizes)
                data = memoryview(raw.view(np.uint8))
                k = width.itemsize
                frames = [compressor.compress(data[(e - n) * k : e * k]) for e, n in zip(ends, sizes, strict=True)]
                lengths = np.fromiter(map(len, frames), np.int64, len(frames))
                row = {
                    "shard": shard, "block": block, "dictionary_sha256": digest, "width": k, "first_token": first,
                    "doc_ids": part["doc_id"].to_pylist(), "sizes": sizes, "offsets": np.cumsum(lengths) - lengths,
                    "frames": b"".join(frames),
                }
                yield pa.RecordBatch.from_pylist([row], schema=_arrow_blocks())
                block, first = block + 1, first + int(ends[-1])

    return run


def _arrow_blocks() -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema(
        [("shard", pa.int32()), ("block", pa.int32()), ("dictionary_sha256", pa.string()), ("width", pa.int32())]
        + [("first_token", pa.int64()), ("doc_ids", longs), ("sizes", longs), ("offsets", longs), ("frames", pa.binary())]
    )


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    return row["sha256"], bytes(row["dictionary"])


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of the wanted documents; only their own frames are decompressed."""
    digest, dictionary = _dictionary(spark, path)
    wanted = frozenset(doc_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            found = [i for i, x in enumerate(block["doc_ids"]) if x in wanted]
            ids = [_decompressed(block, i, digest, dictionary) for i in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block["doc_ids"][i] for i in found], pa.int64()), pa.array(ids, pa.list_(pa.int64()))],
                ["doc_id", "ids"],
            )

    blocks = spark.read.parquet(f"{path}/blocks")
    hit = F.arrays_overlap("doc_ids", F.array(*[F.lit(x).cast("long") for x in doc_ids]))
    return blocks.where(hit).mapInArrow(run, "doc_id long, ids array<long>")


def _decompressed(block: dict, i: int, digest: str, dictionary: bytes) -> np.ndarray:
    if block["dictionary_sha256"] != digest:
        raise ValueError(f"block {block['shard']}/{block['block']} was written with another dictionary")
    offsets, frames = block["offsets"], block["frames"]
    end = offsets[i + 1] if i + 1 < len(offsets) else len(frames)
    raw = _codec(dictionary)[1].decompress(memoryview(frames)[offsets[i] : end])
    return np.frombuffer(raw, dtype=f"<u{block['width']}").astype("<u4")


def summarise_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: how many ids lie before it, its number of ids and their CRC-32.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    Everything is computed from the files.
    """
    digest, dictionary = _dictionary(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            ids = [_decompressed(block, i, digest, dictionary) for i in range(len(block["doc_ids"]))]
            sizes = np.array([len(x) for x in ids], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array(np.full(len(ids), block["shard"], np.int32)),
                    pa.array(block["first_token"] + np.cumsum(sizes) - sizes),
                    pa.array(sizes),
                    pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                ],
                ["doc_id", "shard", "start_in_shard", "n_tokens", "ids_crc32"],
            )

    blocks = spark.read.parquet(f"{path}/blocks")
    # A row for each shard, so one task orders them easily.
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = shards.select(
        "shard", F.expr("coalesce(sum(n) over (order by shard rows between unbounded preceding and 1 preceding), 0)").alias("before")
    )
    found = blocks.mapInArrow(run, _DOCUMENTS).join(before, "shard")
    return found.select("doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32")
