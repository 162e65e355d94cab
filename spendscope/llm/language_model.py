"""Log probabilities of texts by a language model of word pairs in log-frequency Bloom filters.

How often one word follows another is kept on a logarithmic scale: a count of level
q is stored as q entries of a Bloom filter, and it is read back by asking for one
level after the other until one is missing. All pairs of the corpus are kept. They
are dealt over as many shards as the corpus needs, each with a filter of bounded
size, and the pairs of a text are sent to the shards to be looked up. Only the most
frequent words and pairs are broadcast, so that no shard is asked for them time and
again; a pair has the same count on the logarithmic scale wherever it is looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import stored, text_of
from spendscope.llm.encoding import bounded
from spendscope.llm.shingles import mixed, word_hashes

#: Words whose counts are broadcast, and the greatest number of such pairs.
FREQUENT = 1 << 16
#: Tokens learned from for each shard; it has no more entries than that.
SHARD_TOKENS = 1 << 21
#: Bytes of text that a task works on at a time.
SLICE_BYTES = 1 << 20
#: So many occurrences of a word are spread over what follows it by the frequency of words alone.
WEIGHT = 100.0
_PROBES, _BITS_PER_ENTRY = 6, 10
#: Stands for the end of a text among the hashes of words.
_END = np.uint64(0)


class FrequencyFilter:
    """A Bloom filter that gives back the order of magnitude of each key's count, and rarely too much."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        levels = np.frexp(counts.astype(np.float64))[1]  # 1 for 1, 2 for 2 and 3, 3 for 4 to 7
        entries = int(levels.sum())
        self.size = max(64, entries * _BITS_PER_ENTRY)
        self.bits = np.zeros(self.size // 8 + 1, dtype=np.uint8)
        self.highest = int(levels.max()) if len(levels) else 0
        for level in range(1, self.highest + 1):
            for at in self._places(keys[levels >= level], level):
                np.bitwise_or.at(self.bits, at >> 3, (1 << (at & 7)).astype(np.uint8))

    def _places(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        first = mixed(keys.astype(np.uint64) * np.uint64(64) + np.uint64(level))
        step = mixed(first) | np.uint64(1)
        for k in range(_PROBES):
            yield ((first + np.uint64(k) * step) % np.uint64(self.size)).astype(np.int64)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The least count of each key's level; 0 if it was never counted."""
        found = np.zeros(len(keys))
        left = np.arange(len(keys))
        for level in range(1, self.highest + 1):
            hit = np.ones(len(left), dtype=bool)
            for at in self._places(keys[left], level):
                hit &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1) == 1
            left = left[hit]
            found[left] = 2.0 ** (level - 1)
        return found

    def packed(self) -> bytes:
        return np.array([self.size, self.highest]).tobytes() + self.bits.tobytes()

    @classmethod
    def unpacked(cls, data: bytes) -> FrequencyFilter:
        made = cls.__new__(cls)
        made.size, made.highest = np.frombuffer(data, dtype=np.int64, count=2).tolist()
        made.bits = np.frombuffer(data, dtype=np.uint8, offset=16)
        return made


@dataclass(frozen=True)
class Model:
    """What every worker needs to score texts; its size doesn't depend on the corpus."""

    keys: np.ndarray  # of frequent words and the end, sorted
    counts: np.ndarray
    tokens: int
    words: int  # different tokens, the end included
    shards: int
    pairs: np.ndarray  # frequent ones, sorted
    pair_counts: np.ndarray

    def pairs_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For all tokens with their ends: hash, place among the frequent words (-1: none) and pair; and each text's first token.

        A pair is numbered by its shard, whether its second word is rare, and 32 bits
        of its hash. All pairs that end in the same rare word are in one shard.
        """
        hashes, places = word_hashes(texts)
        tokens = np.insert(hashes, places[1:], _END)
        at = np.minimum(np.searchsorted(self.keys, tokens), len(self.keys) - 1)
        found = np.where(self.keys[at] == tokens, at, -1)
        before = np.concatenate([[_END], tokens[:-1]])  # the end of one text stands before the next
        pair = mixed(mixed(before + np.uint64(1)) + tokens)
        rare = found < 0
        shard = (np.where(rare, mixed(tokens), pair) >> np.uint64(32)) % np.uint64(self.shards)
        pair = (shard << np.uint64(33)) | (rare.astype(np.uint64) << np.uint64(32)) | (pair & np.uint64(0xFFFFFFFF))
        return tokens, found, pair, places[:-1] + np.arange(len(places) - 1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each task's words, combined until they are a million."""
    keys, counts = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    for part in (part for batch in batches for part in bounded(batch, size=SLICE_BYTES)):
        new, times = np.unique(word_hashes(part["text"])[0], return_counts=True)
        keys, places = np.unique(np.concatenate([keys, new]), return_inverse=True)
        counts = np.bincount(places, weights=np.concatenate([counts, times]), minlength=len(keys)).astype(np.int64)
        if len(keys) > 1_000_000:
            yield rows()
            keys, counts = keys[:0], counts[:0]
    yield rows()


#: Rows that are sent to a shard: its filter, results so far, and pairs to look up; the arrays depend on the kind.
_ROWS = "shard long, part long, kind int, ids array<long>, data array<binary>"
_FILTER, _RESULT, _PAIRS, _FREQUENT = range(4)


def _packed(values: np.ndarray, kind: type) -> bytes:
    """The first bytes of all values, then the second ones and so on, which compresses well."""
    values = np.ascontiguousarray(values, dtype=kind)
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, dtype=np.uint8).reshape(size, len(data) // size).T.copy().view(kind).ravel()


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.binary())]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["shard", "part", "kind", "ids", "data"])


def _by_shard(pairs: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Each shard with its first pair, its first one with a rare word, and its end; ``pairs`` are in order of shards."""
    if len(pairs) == 0:
        return
    shards, first = np.unique(pairs >> np.uint64(33), return_index=True)
    rare = np.searchsorted(pairs >> np.uint64(32), shards * np.uint64(2) + np.uint64(1))
    yield from zip(shards.tolist(), first.tolist(), rare.tolist(), [*first[1:].tolist(), len(pairs)], strict=True)


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order with the sums of their counts."""
    keys, places = np.unique(keys, return_inverse=True)
    return keys, np.bincount(places, weights=counts, minlength=len(keys)).astype(np.int64)


def _filters(least: float):
    """One filter for each shard from the pairs counted in parts of the corpus, which arrive in order of shards."""

    def finished(shard: int, pairs: tuple, words: tuple) -> pa.RecordBatch:
        often = pairs[1] > least
        followed = FrequencyFilter(*pairs)
        data = [followed.packed(), _packed(words[0], np.uint64), _packed(words[1], np.int64)]
        frequent = [_packed(pairs[0][often], np.uint64), _packed(pairs[1][often], np.int64)]
        return _rows([(shard, 0, _FILTER, None, data), (shard, 0, _FREQUENT, None, frequent)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting, size = None, [], 0

        def merged() -> list[tuple]:
            return [_sums(*(np.concatenate(x) for x in zip(*(w[k] for w in waiting), strict=True))) for k in range(2)]

        for batch in batches:
            for number, data in zip(batch["shard"].to_pylist(), batch["data"], strict=True):
                if number != shard:
                    if waiting:
                        yield finished(shard, *merged())
                    shard, waiting, size = number, [], 0
                pairs, counts, words = (_unpacked(x.as_py(), kind) for x, kind in zip(data, (np.uint64, np.int64, np.uint64), strict=True))
                waiting.append(((pairs, counts), (words, counts[len(counts) - len(words) :])))
                size += len(pairs)
                if size > SHARD_TOKENS:
                    waiting, size = [tuple(merged())], 0
        if waiting:
            yield finished(shard, *merged())

    return run


def train(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> tuple[Model, DataFrame]:
    """Learns from every whole text of ``docs``: the model, and the filters of its shards."""
    texts = docs.select(text_of(docs).alias("text"))
    counts = texts.mapInArrow(_counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    ends = docs.count()
    words, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = counts.orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow()
    keys = np.append(top["key"].to_numpy().view(np.uint64), _END)
    sizes = np.append(top["n"].to_numpy(), ends).astype(np.int64)
    order, none = np.argsort(keys), np.empty(0, dtype=np.uint64)
    tokens += ends
    known = (keys[order], sizes[order], tokens, words + (ends > 0), -(-tokens // SHARD_TOKENS) or 1)
    shared = docs.sparkSession.sparkContext.broadcast(Model(*known, none, none))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in bounded(batch, size=slice_bytes)):
            hashes, _, every, _ = shared.value.pairs_of(part["text"])
            each, at, times = np.unique(every, return_index=True, return_counts=True)
            yield _rows([
                (shard, 0, _PAIRS, None, [_packed(each[a:c], np.uint64), _packed(times[a:c], np.int64), _packed(hashes[at[b:c]], np.uint64)])
                for shard, a, b, c in _by_shard(each)
            ])

    dealt = texts.mapInArrow(pairs, _ROWS).repartition("shard").sortWithinPartitions("shard")
    # A pair above this count ends in a frequent word, and there are fewer than FREQUENT of them.
    filters = stored(dealt.mapInArrow(_filters(tokens / FREQUENT), _ROWS), "pair-filters")
    often = [r.data for r in filters.where(F.col("kind") == _FREQUENT).select("data").toLocalIterator()]
    frequent = np.concatenate([none, *(_unpacked(x[0], np.uint64) for x in often)])
    times = np.concatenate([np.empty(0, dtype=np.int64), *(_unpacked(x[1], np.int64) for x in often)])
    order = np.argsort(frequent)
    return Model(*known, frequent[order], _least_of_level(times[order])), filters.where(F.col("kind") == _FILTER)


def _least_of_level(counts: np.ndarray) -> np.ndarray:
    """The least count of each count's level, so that what follows a word never adds up to more than it."""
    return 2 ** (np.frexp(counts.astype(np.float64))[1].astype(np.int64) - 1)


def _places(keys: np.ndarray, wanted: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The counts of the ``wanted`` among the sorted ``keys``; 0 if missing."""
    if len(keys) == 0:
        return np.zeros(len(wanted), dtype=np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, counts[at], 0)


def score(docs: DataFrame, model: Model, filters: DataFrame, *keep: Column, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Log10 probabilities of every whole text, and the ``keep`` columns, which may use doc_id.

    ``base_score`` adds up the tokens' own smoothed frequencies, ``score`` is the
    model's: each token's probability after the one before it. A text's tokens are
    its words and one end; null counts as empty. Rows are scored one by one, whatever
    their ids; an empty table gives no rows. ``slice_bytes`` only bounds the memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    every = model.tokens + model.words + 1

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, number = shared.value, TaskContext.get().partitionId() << 32
        for part in (part for batch in batches for part in bounded(batch, size=slice_bytes)):
            number += 1
            hashes, found, pairs, first = model.pairs_of(part["text"])
            known = found >= 0
            n = np.where(known, model.counts[found], 0)
            times = _places(model.pairs, pairs, model.pair_counts)
            step = np.where(times > 0, np.log10(times + WEIGHT * (n + 1) / every), 0) - np.where(known, np.log10(n + WEIGHT), 0)
            sizes = np.diff(np.append(first, len(hashes)))
            sums = [np.add.reduceat(x, first) for x in ((n > 0).astype(np.int64), np.log10(n + 1.0) - np.log10(every), step)]
            data = [_packed(x, kind) for x, kind in zip([sizes, *sums], (np.int64, np.int64, np.float64, np.float64), strict=True)]
            rows = [(number % model.shards, number, _RESULT, part["doc_id"].to_pylist(), data)]
            left = np.flatnonzero(times == 0)
            left = left[np.argsort(pairs[left] >> np.uint64(32), kind="stable")]
            texts = np.repeat(np.arange(len(part)), sizes)[left]
            for shard, a, b, c in _by_shard(pairs[left]):
                data = [_packed(pairs[left[a:c]], np.uint32), _packed(found[left[a:b]], np.uint32), _packed(hashes[left[b:c]], np.uint64), _packed(texts[a:c], np.uint32)]
                rows.append((shard, number, _PAIRS, None, data))
            yield _rows(rows)

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, current = shared.value, None
        for batch in batches:
            for shard, part, kind, ids, data in zip(*(batch[x] for x in ("shard", "part", "kind", "ids", "data")), strict=True):
                shard, part, kind, data = shard.as_py(), part.as_py(), kind.as_py(), data.as_py()
                if kind == _FILTER:
                    current = shard, FrequencyFilter.unpacked(data[0]), _unpacked(data[1], np.uint64), _unpacked(data[2], np.int64)
                elif kind == _RESULT:
                    yield _rows([(shard, part, kind, ids.as_py(), data)])
                else:
                    low, found, words, texts = (_unpacked(x, t) for x, t in zip(data, (np.uint32, np.uint32, np.uint64, np.uint32), strict=True))
                    times, n = np.zeros(len(low)), np.zeros(len(words), dtype=np.int64)
                    if current and current[0] == shard:
                        pairs = low | np.uint64(shard << 33)
                        pairs[len(found) :] |= np.uint64(1 << 32)
                        times = current[1].counts(pairs)
                        n = _places(current[2], words, current[3])
                    step = np.log10(times + WEIGHT * (np.concatenate([model.counts[found], n]) + 1) / every)
                    step[len(found) :] -= np.log10(n + WEIGHT)
                    each, places = np.unique(texts, return_inverse=True)
                    sums = np.bincount(places, weights=step, minlength=len(each))
                    data = [_packed(each, np.uint32), _packed(sums, np.float32), _packed(texts[len(found) :], np.uint32), _packed(n, np.int64)]
                    yield _rows([(shard, part, kind, None, data)])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sums = None, []

        def scores() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([ids, *map(pa.array, sums)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

        for batch in batches:
            for kind, these, data in zip(batch["kind"].to_pylist(), batch["ids"], batch["data"], strict=True):
                data = data.as_py()
                if kind == _RESULT:  # the first row of each part
                    if ids is not None:
                        yield scores()
                    ids = these.values
                    sums = [_unpacked(x, t) for x, t in zip(data, (np.int64, np.int64, np.float64, np.float64), strict=True)]
                else:
                    each, more, texts, n = (_unpacked(x, t) for x, t in zip(data, (np.uint32, np.float32, np.uint32, np.int64), strict=True))
                    sums[3][each] += more
                    np.add.at(sums[1], texts, (n > 0).astype(np.int64))
                    np.add.at(sums[2], texts, np.log10(n + 1.0))
        if ids is not None:
            yield scores()

    texts = docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text"))
    sent = filters.union(texts.mapInArrow(asked, _ROWS)).repartition("shard").sortWithinPartitions("shard", "kind")
    back = sent.mapInArrow(answered, _ROWS).repartition("part").sortWithinPartitions("part", "kind")
    scored = back.mapInArrow(summed, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scored.select("doc_id", *keep, "n_tokens", "n_known", tokens, "base_score", "score")
