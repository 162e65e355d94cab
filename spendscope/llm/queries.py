"""The document operators as queries over the tables in a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import (
    exact,
    filter_audit,
    jaccard_join,
    language_model,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_lines,
    sentencepiece,
    substrings,
    token_store,
)
from spendscope.llm.common import documents
from spendscope.sources.storage import new_run_folder


def _tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(count: int) -> Column:
    """Remainder of the CRC-32 of the document's id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return packing.pack(documents(spark, base), _tokenizer(), length=2048, end_id=0)


def stored_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Writes the token ids of all documents to a new store and sums up what it holds."""
    path = new_run_folder(spark, "token-store")
    token_store.write_tokens(documents(spark, base), path, _tokenizer(), end_id=2)
    return token_store.summarise_tokens(spark, path)


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The document that stays of each group of equal texts."""
    return exact.deduplicate(documents(spark, base))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    found = quality_rules.judged(documents(spark, base))
    return found.select("row.doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def piece_round_trips(spark: SparkSession, base: str) -> DataFrame:
    """SentencePiece ids of all documents, and whether decoding gives the text back."""
    threads = int(spark.conf.get("spark.task.cpus", "1"))
    return sentencepiece.round_trips(documents(spark, base), _tokenizer("piece_bpe_32k.model"), threads)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document by its nearest labelled neighbours; a fifth of the labels is held out."""
    docs = documents(spark, base)
    labels = spark.read.parquet(f"{base}/labels.parquet")
    held_out = _fold(5) == 0
    model = quality_classifier.fit(quality_classifier.training_rows(docs, labels, ~held_out, "quality"))
    scored = quality_classifier.score(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return near_duplicates.find(documents(spark, base), words=2, percent=80)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of documents that occur earlier in the corpus."""
    return substrings.repeated_spans(documents(spark, base))


def repeated_line_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs of lines of documents that occur earlier in the corpus."""
    return repeated_lines.repeated_runs(documents(spark, base))


def text_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Log probabilities of all documents; a seventh of them is not learned from."""
    docs = documents(spark, base)
    held_out = F.coalesce(_fold(7) == 2, F.lit(True))
    model, counts = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model, counts, held_out.alias("held_out"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What each of five filters removes in every order they could run in, for each source."""
    return filter_audit.interactions(documents(spark, base), spark.read.parquet(f"{base}/labels.parquet"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.join(documents(spark, base), words=3, percent=90)
