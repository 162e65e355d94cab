"""The preparation of a training corpus, stage by stage.

Documents that the quality rules reject go first; then repeated runs of lines,
near-duplicate documents and repeated passages are removed, and what is left is
packed into training sequences. Every stage but the last gives back documents with
the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import near_duplicates, packing, quality_rules, repeated_lines, substrings
from spendscope.llm.common import WORD
from spendscope.sources.storage import new_run_folder


def with_text(docs: DataFrame) -> DataFrame:
    """Documents with a word in their text."""
    return docs.where(F.col("text").rlike(WORD))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines that an earlier one has; one that has no other text goes."""
    return with_text(repeated_lines.remove_repeats(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Little is left of near copies once their common lines are gone, so word pairs are
    compared: longer shingles would hardly find them any more.
    """
    return near_duplicates.keep_one(docs, words=2)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; one that has no other text goes."""
    return with_text(substrings.remove_repeats(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents in sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), length=2048, end_id=0)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("passage dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
