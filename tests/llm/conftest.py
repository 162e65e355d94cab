"""Small tables for the document operators."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture()
def table(spark):
    """Documents from texts, numbered from 0, with a column whose name the operators use inside."""

    def build(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, None, "s", None if t is None else len(t), "r") for i, t in zip(ids, texts, strict=True)]
        return spark.createDataFrame(rows, SCHEMA)

    return build


#: Null, empty, white space only, repeated, accented and long texts.
ODD_TEXTS = [None, "", " \n\t ", "One", "one", "one two", "É é 漢字 🙂", "a  b\n\n\nc ", "x" * 5000, "word " * 3000, "<|endoftext|> end"]


@pytest.fixture()
def odd(table):
    return table([*ODD_TEXTS, *ODD_TEXTS], [None, *range(2 * len(ODD_TEXTS) - 1)])
