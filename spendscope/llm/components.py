"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import stored


def _handed_on(pairs: DataFrame, keep: Column, name: str, tasks: int) -> DataFrame:
    """Stored pairs (a, b) after each a of ``pairs`` hands what it knows to the smallest node that it knows."""
    lows = pairs.groupBy("a").agg(F.min("b").alias("low"))
    known = pairs.join(lows, "a").withColumn("low", F.least("a", "low")).coalesce(tasks)
    return stored(known.select(F.inline(keep)).where("a != b").distinct().coalesce(tasks), name)


def _pair(a: str, b: str) -> Column:
    return F.struct(F.col(a).alias("a"), F.col(b).alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges (a, b).

    Neighbours are handed to the smallest node known, in turn those above and those
    below each node, until every node points to the smallest of its component. The
    number of passes grows with the logarithm of the longest chain, and hot nodes
    are only aggregated and joined, never gathered.
    """
    now = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        tasks = 6 + state[0] // 500_000  # small graphs need few tasks and files
        both = now.select(F.inline(F.array(_pair("a", "b"), _pair("b", "a"))))
        above = _handed_on(both, F.when(F.col("b") > F.col("a"), F.array(_pair("b", "low"))), "components-above", tasks)
        now = _handed_on(above, F.array(_pair("b", "low"), _pair("a", "low")), "components", tasks)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
