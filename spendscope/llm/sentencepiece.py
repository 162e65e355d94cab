"""SentencePiece models run by the tokenizers library.

The model file is read directly: its normaliser, the marker for spaces, piece
scores and byte fallback are rebuilt as parts of a tokenizer. The sentencepiece
library also encodes every word that is new to the cache and every text that isn't
cut into words, and a difference stops the job. Texts are only cut where no piece
can reach across, so equal words make equal texts.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from spendscope.llm.common import text_of
from spendscope.llm.encoding import WordEncoder, bounded

#: The character that stands for a space in pieces.
MARKER = "▁"
#: Kinds of pieces and of models, as the file numbers them.
_NORMAL, _UNKNOWN, _CONTROL, _USER, _UNUSED, _BYTE = 1, 2, 3, 4, 5, 6
_UNIGRAM, _BPE = 1, 2
#: The settings that add no space before a text and remove none, as they stand in a model file.
_AS_IT_IS = b"\x1a\x04\x18\x00\x20\x00"


@dataclass
class PieceModel:
    """What a model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = _UNIGRAM
    character_map: bytes = b""
    add_prefix: bool = True
    squeeze_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a protobuf message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            shift, at = shift + 7, at + 1
            if data[at - 1] < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = varint(at)
        if key & 7 == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


def read_model(path: str) -> PieceModel:
    """The pieces and settings in a SentencePiece model file."""
    model = PieceModel()
    with open(path, "rb") as f:
        for number, value in _fields(f.read()):
            if number == 1:
                piece = {1: b"", 2: b"\0\0\0\0", 3: _NORMAL} | dict(_fields(value))
                model.pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]))
            elif number == 2:
                model.kind = dict(_fields(value)).get(3, _UNIGRAM)
            elif number == 3:
                rules = {2: b"", 3: 1, 4: 1} | dict(_fields(value))
                model.character_map, model.add_prefix, model.squeeze_spaces = rules[2], bool(rules[3]), bool(rules[4])
    return model


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Pairs of pieces that make a piece, the best scored result first."""
    ids = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind in (_NORMAL, _USER)}
    found = []
    for piece, i in ids.items():
        pairs = [(piece[:k], piece[k:]) for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids]
        found += [(-pieces[i][1], i, ids[a], ids[b], (a, b)) for a, b in pairs]
    return [pair for *_, pair in sorted(found)]


class PieceEncoder(WordEncoder):
    """Encodes and decodes like the model in the file ``path``."""

    #: Runs of spaces can be pieces of their own; the marker counts as a space.
    uncut = f"^$|^ |  |{MARKER}"

    def __init__(self, path: str):
        super().__init__()
        model = read_model(path)
        unknown = next((piece for piece, _, kind in model.pieces if kind == _UNKNOWN), None)
        fallback = any(kind == _BYTE for *_, kind in model.pieces)
        ids = {piece: i for i, (piece, *_) in enumerate(model.pieces)}
        if model.kind == _BPE:
            rules = models.BPE(
                vocab=ids, merges=_merges(model.pieces), unk_token=unknown, fuse_unk=True, byte_fallback=fallback, cache_capacity=0
            )
        elif model.kind == _UNIGRAM:
            scores = [(piece, score) for piece, score, _ in model.pieces]
            rules = models.Unigram(scores, unk_id=ids.get(unknown), byte_fallback=fallback)
        else:
            raise ValueError(f"{path}: only unigram and BPE models are supported")
        self.tokenizer = Tokenizer(rules)
        self.start = " " if model.add_prefix else ""
        steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
        if model.squeeze_spaces:
            # Only spaces go, not other white space; at the end, their marker counts as one.
            steps += [normalizers.Replace(Regex(rule), to) for rule, to in ((" {2,}", " "), (f"\\A |[ {MARKER}]+\\z", ""))]
        joins = any(MARKER in piece.lstrip(MARKER) or "\n" in piece[1:] for piece, *_ in model.pieces)
        if steps or joins or not fallback:  # neighbouring unknown characters are one piece
            self.uncut = "(?s)^.*$"  # the model may join words
        self._clean = normalizers.Sequence(steps) if steps else None
        self.tokenizer.normalizer = normalizers.Replace(" ", MARKER)
        parts = [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()]
        self._squeezed = model.squeeze_spaces
        if model.add_prefix and not self._squeezed:
            parts.append(decoders.Strip(" ", 1, 0))
        self.tokenizer.decoder = decoders.Sequence(parts)
        self.original = sentencepiece.SentencePieceProcessor(model_file=path)
        # For words with what stands before them: later settings in a file override the ones above.
        with open(path, "rb") as f:
            self._inside = sentencepiece.SentencePieceProcessor(model_proto=f.read() + _AS_IT_IS)

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        clean = [self._clean.normalize_str(text) for text in texts] if self._clean else texts
        return self._checked(self.original, texts, self._encoded([self.start + text if text else "" for text in clean]))

    def encode_words(self, words: list[str]) -> list[bytes]:
        out = [self.cache.get(word) for word in words]
        new = [i for i, ids in enumerate(out) if ids is None]
        for k in range(0, len(new), 20_000):
            part = new[k : k + 20_000]
            texts = [words[i] for i in part]
            for i, ids in zip(part, self._checked(self._inside, texts, self._encoded(texts)), strict=True):
                out[i] = ids
                self.cache.put(words[i], ids)
        return out

    def decode(self, ids: list[list[int]]) -> list[str]:
        texts = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        return [text[self._spaces_before(x) :] for text, x in zip(texts, ids, strict=True)] if self._squeezed else texts

    def _spaces_before(self, ids: list[int]) -> int:
        """Spaces that a model without extra spaces drops: one from each piece up to the first with other text."""
        found = 0
        for piece in map(self.tokenizer.id_to_token, ids):
            found += piece.startswith(MARKER)
            if piece != MARKER:
                break
        return found

    @staticmethod
    def _checked(library: sentencepiece.SentencePieceProcessor, texts: list[str], ids: list[bytes]) -> list[bytes]:
        """The ``ids``; raises ValueError unless the sentencepiece library gives the same for all texts."""
        for text, ours, theirs in zip(texts, ids, library.encode(texts, num_threads=1), strict=True):
            if ours != struct.pack(f"<{len(theirs)}I", *theirs):
                raise ValueError(f"ids differ from those of the sentencepiece library for a text that begins {text[:60]!r}")
        return ids


@lru_cache(maxsize=2)
def piece_encoder(path: str, threads: int = 1) -> PieceEncoder:
    """One encoder for each worker process; batches use ``threads`` threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
    return PieceEncoder(path)


def encode(docs: DataFrame, model: str, threads: int = 1) -> DataFrame:
    """``doc_id`` and the piece ``ids`` of every whole text; null texts count as empty and have none.

    ``threads`` should be ``spark.task.cpus``. Only ``doc_id`` and ``text`` are
    read; rows are treated one by one, so repeated ones give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model, threads)
        for part, ids, sizes in _encoded_parts(batches, encoder):
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))], ["doc_id", "ids"]
            )

    return _columns(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: str, threads: int = 1) -> DataFrame:
    """``doc_id`` and ``text`` for rows of ``doc_id`` and piece ``ids``; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model, threads)
        for batch in batches:
            texts = encoder.decode([x or [] for x in batch["ids"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")


def round_trips(docs: DataFrame, model: str, threads: int = 1) -> DataFrame:
    """Encodes and decodes every whole text: doc_id, n_tokens, ids_crc32 and whether the text came back.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model, threads)
        for part, ids, sizes in _encoded_parts(batches, encoder):
            ends = np.cumsum(sizes)
            each = [ids[e - n : e] for e, n in zip(ends, sizes, strict=True)]
            same = [a == b for a, b in zip(encoder.decode([x.tolist() for x in each]), part["text"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes), pa.array([zlib.crc32(x) for x in each], pa.int64()), pa.array(same)],
                ["doc_id", "n_tokens", "ids_crc32", "restored"],
            )

    return _columns(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long, restored boolean")


def _columns(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text"))


def _encoded_parts(
    batches: Iterator[pa.RecordBatch], encoder: PieceEncoder
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for part in (part for batch in batches for part in bounded(batch)):
        ids, sizes = encoder.encode(part["text"])
        yield part, ids, sizes
