"""Sets of word shingles as 64-bit numbers, for whole columns of text at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number spread over all of its bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Every byte as it is, but A-Z in lower case and ASCII white space as a space.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[9:14] = 32


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words in a row, and each text's first place among them, with the end.

    Words lie between ASCII white space; A-Z are made lower case; null is empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return pa.array([], pa.large_string()).dictionary_encode(), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    plain = _PLAIN[np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]]
    texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(plain))
    words = pc.split_pattern(texts, " ")
    ends = words.offsets.to_numpy().astype(np.int64)
    words = words.values.slice(ends[0], ends[-1] - ends[0])
    real = pc.not_equal(words, "")
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return words.filter(real).dictionary_encode(), before[ends - ends[0]]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words that ``split_words`` gives, and its places."""
    words, places = split_words(texts)
    hashes = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return (hashes[words.indices.to_numpy()] if len(hashes) else np.empty(0, dtype=np.uint64)), places


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted set of shingles of each text.

    A text with fewer words than a shingle has them all as its only shingle; one
    without words has an empty set.
    """
    hashes, places = word_hashes(texts)
    chained = hashes.copy()
    for k in range(1, words):
        n = max(0, len(hashes) - k)
        chained[:n] = mixed(chained[:n] + np.uint64(k)) + hashes[k:]
    chained = mixed(chained)
    out = []
    for start, end in zip(places[:-1].tolist(), places[1:].tolist(), strict=True):
        if end - start >= words:
            out.append(np.unique(chained[start : end - words + 1]))
        else:
            whole = np.uint64(end - start)
            for x in hashes[start:end]:
                whole = mixed(np.array([whole + x]))[0]
            out.append(np.array([whole] if end > start else [], dtype=np.uint64))
    return out
