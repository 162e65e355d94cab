"""Rules that reject poor documents, written as column expressions only.

The rules form a cascade: the first that rejects a document ends its check. Their
order comes from a sample, on which each rule's share of rejections is set against
what it has to read. The order changes the work, never the verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import WORD, text_of

#: Rough nanoseconds for each character that a pattern reads, each word or line that an expression visits, and each number.
_CHARACTER, _ITEM, _NUMBER = 10.0, 60.0, 5.0


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a condition over the columns of ``measured``; ``cost`` the nanoseconds it takes for a row."""

    name: str
    rejects: Column
    cost: Column


#: Words among which different ones are counted.
WINDOW = 500

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured(docs: DataFrame) -> DataFrame:
    """Each document's columns in ``row``, beside them ``text``, ``words``, ``lines`` and the measures.

    Arrays that an expression visits item by item are columns of their own, so
    that they are made once for a row and not once for an item.
    """
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), text_of(docs).alias("text"))
    rows = rows.select(
        "row",
        "text",
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    # Three neighbouring words at a time, from the hashes of single words.
    rest = F.lit(1 << 30)
    two = F.zip_with("hashes", F.slice("hashes", F.lit(2), rest), lambda a, b: F.xxhash64(a, b))
    three = F.zip_with(two, F.slice("hashes", F.lit(3), rest), lambda a, b: F.xxhash64(a, b))
    windows = F.slice(three, F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0)))
    numbered = F.sort_array(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("place"))))
    none = F.expr("cast(array() as array<struct<window: bigint, place: int>>)")
    # Most documents repeat no window and need no sorting.
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    twice = F.filter(
        "numbered",
        lambda x, i: (x["window"] == F.get("numbered", i - 1)["window"]) | (x["window"] == F.get("numbered", i + 1)["window"]),
    )
    # Words in a repeated window: three for each, without those that the one before also has.
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["place"])),
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).alias("last")),
        lambda so_far, place: F.struct(
            (so_far["words"] + F.least(F.lit(3), place - so_far["last"])).alias("words"), place.alias("last")
        ),
        lambda so_far: so_far["words"],
    )
    return (
        rows.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("windows", windows)
        .withColumn("numbered", F.when(some, numbered).otherwise(none))
        .select(
            "row",
            "text",
            "words",
            "lines",
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            covered.alias("n_repeat_words"),
        )
    )


def base_failed() -> Column:
    """Too short, or more than half of the words stand in three-word windows that come again."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def default_rules() -> list[Rule]:
    """Rules that hold for prose in any language written with spaces."""
    n = F.col("n_words")
    upper = F.regexp_count("text", F.lit(r"\p{Lu}"))
    lettered = F.size(F.filter("words", lambda word: word.rlike(r"\p{L}")))
    # A long text repeats more of its words than a short one, so they are counted in windows of one size.
    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(WINDOW))
    different = F.aggregate(starts, F.lit(0), lambda total, start: total + F.size(F.array_distinct(F.slice("words", start, WINDOW))))
    number = F.lit(_NUMBER)
    return [
        Rule("symbols", 10 * F.col("n_symbols") > n, number),
        Rule("repeated_lines", 2 * F.col("n_dup_lines") > F.size("lines"), number),
        Rule("word_length", ~F.col("word_chars").between(2 * n, 15 * n), number),
        Rule("capitals", 10 * upper > 3 * F.col("word_chars"), _CHARACTER * F.char_length("text")),
        Rule("words_without_letters", 10 * lettered < 7 * n, _ITEM * n),
        Rule("few_different_words", 10 * different < 2 * n, _ITEM * n),
    ]


def ordered_rules(rows: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules by falling rejections per cost, both estimated on the measured ``rows`` of a sample."""
    figures = rows.agg(
        *[F.avg(F.when(~base_failed(), rule.rejects.cast("int"))).alias(f"{rule.name}_rejected") for rule in rules],
        *[F.avg(F.when(~base_failed(), rule.cost)).alias(f"{rule.name}_cost") for rule in rules],
    ).first()
    worth = {rule.name: (figures[f"{rule.name}_rejected"] or 0) / (figures[f"{rule.name}_cost"] or 1) for rule in rules}
    return sorted(rules, key=lambda rule: -worth[rule.name])


def judged(docs: DataFrame, rules: list[Rule] | None = None, sample_rows: int = 2000) -> DataFrame:
    """``row`` (the document's own columns), the measures, ``base_failed`` and ``kept`` for each document.

    A null or empty text has no words and is rejected. Rows are judged one by one,
    so null ids, repeated rows and other columns make no difference; an empty
    table gives no rows.
    """
    rules = default_rules() if rules is None else rules
    share = min(1.0, sample_rows / max(1, docs.count()))
    rows = measured(docs)
    # A chain of conditions stops at the first that holds.
    verdict = F.when(base_failed(), False)
    for rule in ordered_rules(measured(docs.sample(share, seed=11)), rules):
        verdict = verdict.when(rule.rejects, False)
    return rows.select("row", *MEASURES, base_failed().alias("base_failed"), verdict.otherwise(True).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    # Rows are numbered so that the optimizer can't move the filter, and with it a copy of every measure, below them.
    numbered = judged(docs).withColumn("number", F.monotonically_increasing_id())
    return numbered.where(F.col("kept") & (F.col("number") >= 0)).select("row.*")
