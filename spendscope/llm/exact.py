"""Exact duplicates by naming blocks of text with integers.

Texts are cut into blocks of fixed size. Equal blocks get one integer name,
different blocks never share one: the name comes from comparing the blocks
themselves, sorted together, not from a digest. Neighbouring names are then named
in pairs, again and again, until each document has a single name. Two documents
are equal exactly if they end with the same name on the same level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import ascii_lower, stored, text_of


def _named(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``rows`` with one integer for each different combination of ``keys``, which are dropped.

    The integer is the smallest number of a row with those keys. Names are found
    after combining equal keys in each task, and the join back can be split, so a
    block that very many documents share does not end in one task.
    """
    numbered = rows.withColumn("number", F.monotonically_increasing_id())
    names = numbered.groupBy(*keys).agg(F.min("number").alias(name))
    return rows.join(names, keys).drop(*keys)


def name_documents(docs: DataFrame, text: Column, *keep: Column, block_bytes: int = 4096) -> DataFrame:
    """A row for each document with the ``keep`` columns, ``row`` (its number), ``level`` and ``name``."""
    sliced = docs.select(F.monotonically_increasing_id().alias("row"), text.cast("binary").alias("bytes"), F.struct(*keep).alias("kept"))
    count = F.greatest(F.lit(1), F.ceil(F.octet_length("bytes") / block_bytes)).cast("int")
    blocks = sliced.withColumn("blocks", count).select(
        "row",
        "blocks",
        "kept",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.substring("bytes", i * block_bytes + 1, F.lit(block_bytes)))
        ).alias("place", "block"),
    )
    # One row of a document carries its columns.
    blocks = blocks.withColumn("kept", F.when(F.col("place") == 0, F.col("kept")))
    names = stored(_named(blocks, ["block"], "name"), "block-names")
    done = names.where("blocks = 1").select("row", "kept", F.lit(0).alias("level"), "name")
    longer = names.where("blocks > 1 and place = 0").select("row", "kept")
    most = names.agg(F.max("blocks")).first()[0] or 1
    ends, level, rest = [], 0, names.where("blocks > 1").select("row", "blocks", "place", "name")
    while most > 1:
        most, level = -(-most // 2), level + 1
        left = F.max(F.when(F.col("place") % 2 == 0, F.col("name")))
        right = F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1))
        pairs = (
            rest.groupBy("row", F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"), F.floor(F.col("place") / 2).alias("place"))
            .agg(left.alias("left"), right.alias("right"))
        )
        # Numbers hold only for rows that come in the same order again, so the pairs are stored first.
        rest = stored(_named(stored(pairs, "pairs"), ["left", "right"], "name"), "pair-names")
        ends.append(rest.where("blocks = 1").select("row", F.lit(level).alias("level"), "name"))
        rest = rest.where("blocks > 1")
    for end in ends:
        done = done.unionByName(longer.join(end, "row"))
    return done.select("row", "kept.*", "level", "name")


def deduplicate(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """For every document the one that stays of those with an equal text.

    Texts are equal if they are identical once A-Z are lower case; null counts as
    empty. Of equal texts the row with the largest ``doc_id`` stays, a null one
    being smallest; of rows with that ``doc_id`` the last read stays. Returns doc_id,
    keep_id, group_size, kept and text_sha256 (of the text in lower case). Other
    columns are ignored; an empty table gives no rows.
    """
    text = ascii_lower(text_of(docs))
    named = name_documents(
        docs, text, F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text.cast("binary"), 256).alias("text_sha256"), block_bytes=block_bytes
    )
    groups = named.groupBy("level", "name").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"),
        "text_sha256",
    )
