"""Token ids for columns of text, made with the tokenizers library.

Text repeats its words, so a batch is cut at white space, each different word is
encoded once and the ids are put back in the places where the word stands. The
result equals encoding every text whole; texts whose white space doesn't allow
the cut are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

#: White space as any of the regular expression dialects involved may see it.
_SPACE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"
#: A run of three, or of two at the end, can become one token across the cut.
_LONG_RUN = f"{_SPACE}{{3}}|{_SPACE}{{2}}$"
_ANY_SPACE = re.compile(r"\s")
_ID = np.dtype("<u4")


class WordCache:
    """Ids of recent words in two generations, so that its size stays bounded.

    A dictionary doubles its table at some 350,000 words; ``size`` stays below that.
    """

    def __init__(self, size: int = 340_000, longest: int = 64):
        self.size, self.longest = size, longest
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def get(self, word: str) -> bytes | None:
        return self.young.get(word) or self.old.get(word)

    def put(self, word: str, ids: bytes) -> None:
        if len(word) <= self.longest:
            if len(self.young) >= self.size:
                self.old, self.young = self.young, {}
            self.young[word] = ids


class WordEncoder:
    """Encodes texts word by word; a subclass says how words and whole texts are encoded.

    A word is what stands between single spaces, with the space before it; a line
    break also begins one. ``start`` is put before the first word of a text, and
    texts that match ``uncut`` are encoded whole.
    """

    start = ""
    uncut: str

    def __init__(self):
        self.cache = WordCache()

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        raise NotImplementedError

    def encode_words(self, words: list[str]) -> list[bytes]:
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (null: empty) in a row, and how many each text has."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if len(texts) == 0:
            return np.empty(0, dtype=_ID), np.empty(0, dtype=np.int64)
        odd = pc.match_substring_regex(texts, self.uncut)
        cut = pc.split_pattern(pc.replace_substring(pc.if_else(odd, "", texts), "\n", " \n"), " ")
        offsets = cut.offsets.to_numpy()
        pieces = cut.values.slice(offsets[0], offsets[-1] - offsets[0])
        offsets = offsets - offsets[0]
        coded = pieces.dictionary_encode()
        first = pieces.take(pa.array(offsets[:-1])).dictionary_encode()
        words = [w if w[:1] == "\n" else " " + w for w in coded.dictionary.to_numpy(zero_copy_only=False)]
        heads = [self.start + w for w in first.dictionary.to_numpy(zero_copy_only=False)]
        codes = coded.indices.to_numpy().astype(np.int64)
        codes[offsets[:-1]] = first.indices.to_numpy() + len(words)
        places = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        codes[offsets[places]] = len(words) + len(heads) + np.arange(len(places))
        whole = [ids for text in texts.filter(odd).to_pylist() for ids in self.encode_whole([text])]
        return _spread(self.encode_words(words) + self.encode_words(heads) + whole, codes, offsets)


def _spread(ids: list[bytes], codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each code in turn, and how many lie between the ``offsets``."""
    table = np.frombuffer(b"".join(ids), dtype=_ID)
    sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
    starts = np.cumsum(sizes) - sizes
    size = sizes[codes]
    ends = np.cumsum(size)
    kind = np.int32 if max(len(table), ends[-1]) < 1 << 30 else np.int64
    at = np.repeat((starts[codes] - (ends - size)).astype(kind), size)
    at += np.arange(ends[-1], dtype=kind)
    return table[at], np.diff(np.concatenate([[0], ends])[offsets])


class ByteLevelEncoder(WordEncoder):
    """Encodes with a byte-level BPE file whose words start at single spaces.

    The string of a special token in a text becomes that token, as in the library; such
    texts are encoded whole. No token is added.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            text = f.read()
        parts = json.loads(text)
        model = parts["model"]
        self.uncut = "|".join([_LONG_RUN, *(re.escape(token["content"]) for token in parts["added_tokens"])])
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.tokenizer = Tokenizer.from_str(text)
        # The library's own word cache only costs time when each word comes once.
        self.tokenizer.model = BPE(vocab=model["vocab"], merges=merges, cache_capacity=0)
        self.vocab_size = self.tokenizer.get_vocab_size()
        self._newline_id = int(np.frombuffer(self.encode_whole(["\n"])[0], dtype=_ID)[0])
        self.marks = {mark: self.encode_whole([mark])[0] for mark in ",."}

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=_ID).tobytes() for e in found]

    def _joined(self, words: list[str]) -> list[bytes]:
        """Ids of words of the form " word": a hundred at a time, a line break between them."""
        out: list[bytes] = []
        lines = ["\n".join(words[i : i + 100]) for i in range(0, len(words), 100)]
        for i in range(0, len(lines), 50):
            for e in self.tokenizer.encode_batch_fast(lines[i : i + 50], add_special_tokens=False):
                ids = np.array(e.ids, dtype=_ID)
                buffer, start = ids.tobytes(), 0
                for end in (np.flatnonzero(ids == self._newline_id) * 4).tolist():
                    out.append(buffer[start:end])
                    start = end + 4
                out.append(buffer[start:])
        return out

    def _letters(self, word: str) -> bytes:
        """Ids of a space and ASCII letters, which the pre-tokenizer never cuts."""
        return np.array([t.id for t in self.tokenizer.model.tokenize("\u0120" + word[1:])], dtype=_ID).tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word; a letter and then a comma or full stop are always different tokens."""
        get, put, out = self.cache.get, self.cache.put, []
        plain, other = [], []
        for i, word in enumerate(words):
            ids = get(word)
            if ids is None and word[:1] == " ":
                marked = word[-1] in self.marks and word[-2].isalpha()
                stem, end = (word[:-1], self.marks[word[-1]]) if marked else (word, b"")
                letters = stem[1:]
                if letters.isalpha() and letters.isascii():
                    if (ids := get(stem)) is None:
                        put(stem, ids := self._letters(stem))
                    ids += end
                elif letters and not _ANY_SPACE.search(letters):
                    plain.append(i)
                else:
                    other.append(i)
            elif ids is None:
                other.append(i)
            out.append(ids)
        for places, encode in ((plain, self._joined), (other, self.encode_whole)):
            for k in range(0, len(places), 20_000):
                part = places[k : k + 20_000]
                for i, ids in zip(part, encode([words[i] for i in part]), strict=True):
                    out[i] = ids
                    put(words[i], ids)
        return out


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """One encoder for each worker process, kept between its tasks."""
    # One task has one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteLevelEncoder(path)


def bounded(batch: pa.RecordBatch, column: str = "text", size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes of text; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, end - start)
        start = end
