"""Unigram models against the sentencepiece library. Pieces and scores are set by hand, not trained."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import sentencepiece_model_pb2

from spendscope.llm import sentencepiece

PARTS = ["a", "b", "ab", "ba", "c", " ", "  ", "\n", "é", "漢", "🙂", "▁", "aab", "cab"]


def write_model(path: str, fallback: bool, prefix: bool, squeeze: bool) -> str:
    """A model of all texts of up to three of the letters a, b and c, alone and after a space."""
    rng = random.Random(7)
    model = sentencepiece_model_pb2.ModelProto()
    kinds = model.SentencePiece
    for piece, kind in (("<unk>", kinds.UNKNOWN), ("<s>", kinds.CONTROL), ("</s>", kinds.CONTROL)):
        model.pieces.add(piece=piece, score=0.0, type=kind)
    for i in range(256 if fallback else 0):
        model.pieces.add(piece=f"<0x{i:02X}>", score=0.0, type=kinds.BYTE)
    words = ["".join(x) for n in (1, 2, 3) for x in product("abc", repeat=n)]
    for piece in ["▁", *words, *("▁" + w for w in words)]:
        model.pieces.add(piece=piece, score=-rng.uniform(1, 4) * len(piece) ** 0.7, type=kinds.NORMAL)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.trainer_spec.byte_fallback = fallback
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = prefix
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    with open(path, "wb") as f:
        f.write(model.SerializeToString())
    return path


@pytest.mark.parametrize(("fallback", "prefix", "squeeze"), product([True, False], repeat=3))
def test_ids_equal_the_library(scratch, fallback, prefix, squeeze):
    encoder = sentencepiece.PieceEncoder(write_model(f"{scratch}/unigram.model", fallback, prefix, squeeze))
    rng = random.Random(8)
    texts = ["", " ", *("".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(2000))]
    ids, sizes = encoder.encode(pa.array(texts))
    found = [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == encoder.original.encode(texts)
    if fallback:
        assert encoder.decode(found) == [encoder.original.decode(x) for x in found]


def test_round_trips_of_odd_texts(spark, odd, scratch):
    path = write_model(f"{scratch}/unigram.model", fallback=True, prefix=True, squeeze=False)
    rows = sentencepiece.round_trips(odd, path).collect()
    assert len(rows) == odd.count() and all(r["restored"] for r in rows)
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (None, 0)} == {0}
    assert sentencepiece.round_trips(odd.limit(0), path).collect() == []
    back = sentencepiece.decode(sentencepiece.encode(odd, path), path)
    assert sorted(r["text"] for r in back.collect()) == sorted(r["text"] or "" for r in odd.collect())
