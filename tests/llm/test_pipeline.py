"""The whole corpus pipeline over documents with planted copies. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from spendscope.llm import near_duplicates


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n)]


def test_copies_go_and_every_other_text_is_packed(spark, table, scratch):
    rng = random.Random(13)
    clean = [" ".join(prose(rng, 120)) for _ in range(60)]
    near = []
    for text in clean[:30]:
        copy = text.split()
        for place in rng.sample(range(120), 4):
            copy[place] = "changed"
        near.append(" ".join(copy))
    lines = "\n".join(" ".join(prose(rng, 12)) for _ in range(9))
    junk = ["", None, "too short", "$ # & " * 60]
    texts = [*clean, *near, *clean[30:50], lines, lines, *junk]
    table(texts).write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert kept == {*range(60), texts.index(lines)}

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, scratch)
        assert docs.columns == before.columns
        if name == "near-duplicate removal":
            dropped = near_duplicates.find(before, words=2).where("not kept").count()
            assert before.count() - docs.count() == dropped == len(near)
    assert docs.where("trim(text) = ''").count() == 0


def test_no_documents_give_no_sequences(spark, table, scratch):
    table([]).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
