"""How document filters interact: what each one removes in every order they could run in.

A document's verdicts are one bit for each filter, so a whole table comes down to a few
cells of counts for each part of it. Every cell is folded along every order of the
filters; the results are added up place by place.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.common import text_of

#: What is counted at each step of each order.
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_filters() -> dict[str, Column]:
    """Conditions, by letter, under which a document fails; over its ``text`` and ``words``."""
    words = F.size("words")
    capitals = F.regexp_count("text", F.lit("[A-Z]"))
    return {
        "A": words < 50,
        "B": 100 * F.size(F.array_distinct("words")) < 65 * words,
        "C": 100 * capitals > 5 * F.char_length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def _mask_cells(docs: DataFrame, labels: DataFrame, part: str, filters: dict[str, Column]) -> DataFrame:
    """Documents, good and toxic ones for each ``part`` and ``mask``; the bit above those of ``filters`` marks repeated texts."""
    words = F.filter(F.split(F.translate("text", "\t\n\x0b\x0c\r", " " * 5), " "), lambda word: word != "")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(part, F.lit("")).alias("part"), text_of(docs).alias("text"))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())]
    judged = texts.withColumn("words", words).select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), reduce(Column.__add__, bits).alias("mask"))
    rows = judged.groupBy("doc_id", "part", "digest", "mask").agg(F.count("*").alias("n"))
    marks = [F.coalesce(F.max((F.col(name) == 1).cast("int")), F.lit(0)).alias(name) for name in ("quality", "toxic")]
    marked = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*marks)
    known = rows.where("doc_id is not null").join(marked, "doc_id", "left").fillna(0, ["quality", "toxic"])
    nameless = rows.where("doc_id is null").withColumns({"quality": F.lit(0), "toxic": F.lit(0)})
    # Equal texts are added up before they meet, so that no number of copies fills one task.
    copies = known.unionByName(nameless).groupBy("digest", "part", "mask", "quality", "toxic").agg(
        F.sum("n").alias("n"),
        F.min("doc_id").alias("least"),
        F.min_by("n", "doc_id").alias("n_least"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_nameless"),
    )
    first = F.col("least") == F.min("least").over(Window.partitionBy("digest"))
    fresh = copies.withColumn("fresh", F.col("n_nameless") + F.when(first, F.col("n_least")).otherwise(0))
    both = F.array(
        F.struct("mask", F.col("fresh").alias("n")),
        F.struct((F.col("mask") + (1 << len(filters))).alias("mask"), (F.col("n") - F.col("fresh")).alias("n")),
    )
    cells = fresh.select("part", "quality", "toxic", F.inline(both))
    return cells.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("quality")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def _folded(orders: Column, letters: str) -> Column:
    """For a cell, one struct of counts for each step of each order."""

    def along(order: Column) -> Column:
        def step(so_far: Column, place: Column) -> Column:
            letter = F.substring(order, place, F.lit(1))
            bit = F.instr(F.lit(letters), letter) - 1
            fails = F.getbit("mask", bit) == 1
            here = fails & ~so_far["gone"]
            gone = so_far["gone"] | fails
            alone = fails & (F.bit_count("mask") == 1)
            conditions = [(~gone, "n"), (here, "n"), (fails & so_far["gone"], "n"), (alone, "n"), (here, "good"), (here, "toxic")]
            counts = [F.when(c, F.col(weight)).otherwise(0).alias(name) for name, (c, weight) in zip(COUNTS, conditions, strict=True)]
            found = F.struct(order.alias("filter_order"), place.alias("step"), letter.alias("letter"), *counts)
            return F.struct(gone.alias("gone"), F.concat(so_far["steps"], F.array(found)).alias("steps"))

        kinds = "filter_order: string, step: int, letter: string, " + ", ".join(f"{name}: bigint" for name in COUNTS)
        start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<struct<{kinds}>>").alias("steps"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(len(letters))), start, step, lambda end: end["steps"])

    return F.flatten(F.transform(orders, along))


def _added(a: Column, b: Column) -> Column:
    return F.struct(a["filter_order"].alias("filter_order"), a["step"].alias("step"), a["letter"].alias("letter"), *[(a[x] + b[x]).alias(x) for x in COUNTS])


def interactions(docs: DataFrame, labels: DataFrame, part: str = "source", filters: dict[str, Column] | None = None, repeats: str = "E") -> DataFrame:
    """Counts for every value of ``part``, every order of the filters and every step in it.

    ``filters`` are conditions under which a text fails, by letter; one more, ``repeats``,
    fails a document whose text a smaller ``doc_id`` has, anywhere in the table. Filters
    run from left to right in ``filter_order``. Returns part, filter_order, step (from 1)
    and the numbers of documents kept after the step, removed by it, redundant (they fail
    its filter but are gone already), unique_fails (they fail no other filter), good_lost
    and toxic_lost (removed, with that label), and shapley (what the filter removes, added
    up over all orders).

    A null text counts as empty and a null part as an empty string. A row without
    ``doc_id`` repeats nothing and has no labels; rows that share a ``doc_id`` don't
    repeat each other. Of several labels of a document, one that is 1 counts. Other
    columns are ignored; an empty table gives no rows.
    """
    filters = text_filters() if filters is None else filters
    letters = "".join(filters) + repeats
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    folded = _mask_cells(docs, labels, part, filters).select("part", _folded(orders, letters).alias("steps"))
    # A part has no more cells than there are combinations of verdicts.
    cells = folded.groupBy("part").agg(F.collect_list("steps").alias("cells"))
    merged = F.aggregate(F.slice("cells", 2, 1 << len(letters)), F.get("cells", F.lit(0)), lambda a, b: F.zip_with(a, b, _added))
    of_filter = F.transform(
        F.split(F.lit(letters), ""),
        lambda letter: F.aggregate(F.filter("steps", lambda x: x["letter"] == letter), F.lit(0).cast("long"), lambda total, x: total + x["removed"]),
    )
    totals = cells.select("part", merged.alias("steps")).withColumn("totals", of_filter)
    rows = totals.select("part", "totals", F.inline("steps"))
    shapley = F.get("totals", F.instr(F.lit(letters), F.col("letter")) - 1)
    return rows.select("part", "filter_order", "step", *COUNTS, shapley.alias("shapley"))
