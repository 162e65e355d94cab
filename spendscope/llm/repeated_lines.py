"""Repeated runs of lines by winnowing.

A window slides over the lines of a text, and the line with the least hash in each
window is its fingerprint. Equal windows choose equal lines, so a repeated run always
shares fingerprints with its first occurrence, and lines whose fingerprint stands
nowhere else are out of the question after one small aggregate. From the places of a
repeated fingerprint, matches are extended both ways: over the window that chose it, and
from there over all windows that follow each other at the first occurrence too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.common import WORD, stored, text_of

#: A line of so many words, or of so many characters where a script has no spaces, counts alone.
LONG_WORDS, LONG_CHARACTERS = 10, 100


def _is_long(line: Column) -> Column:
    begins = rf"^(?:[\x20\x09-\x0D]*+{WORD}+){{{LONG_WORDS}}}"  # possessive, so that it never steps back
    return (F.length(line) >= LONG_CHARACTERS) | line.rlike(begins)


def repeated_runs(docs: DataFrame, lines: int = 2) -> DataFrame:
    """Runs of lines that occur earlier, in a document with a smaller ``doc_id`` or further up.

    Returns doc_id, first_line (from 0), n_lines, source_doc_id and source_line.
    Every shared run of at least ``lines`` lines is found, and every shared line of
    at least ``LONG_WORDS`` words or ``LONG_CHARACTERS`` characters. The source is the
    first occurrence; parts of a run that occur first in different places have a row
    each, and these can overlap. Lines are compared without spaces around them; a null
    or empty text is one empty line. Rows with a null ``doc_id`` have no runs, and rows
    that share ``doc_id`` and text count once. Other columns are ignored.
    """
    split = F.transform(F.split(text_of(docs), "\n"), F.trim)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), split.alias("lines"))
    hashes, long = F.transform("lines", lambda line: F.xxhash64(line)), F.transform("lines", _is_long)
    hashed = stored(texts.select("doc_id", hashes.alias("hashes"), long.alias("long")), "line-hashes")

    def window(start: Column) -> Column:
        inside = F.slice("hashes", start + 1, lines)
        least = F.array_min(inside)
        chosen = start + F.array_position(inside, least).cast("int") - 1
        return F.struct(start.alias("place"), F.lit(lines).alias("n"), F.xxhash64(inside).alias("print"), least.alias("fingerprint"), chosen.alias("chosen"))

    # A long line is a window of its own.
    windows = F.slice(F.transform("hashes", lambda _, i: window(i)), 1, F.greatest(F.size("hashes") - lines + 1, F.lit(0)))
    alone = F.transform("hashes", lambda x, i: F.struct(i.alias("place"), F.lit(1).alias("n"), x.alias("print"), x.alias("fingerprint"), i.alias("chosen")))
    alone = F.filter(alone, lambda x: F.get("long", x["place"]))
    winnowed = hashed.select("doc_id", F.explode(F.concat(windows, alone)).alias("x")).select("doc_id", "x.*")
    chosen = F.struct("doc_id", "chosen")
    # Stored, so that a join can split the places of a very common line over tasks.
    again = winnowed.groupBy("fingerprint").agg(F.min(chosen).alias("first"), F.max(chosen).alias("last")).where("first < last")
    again = stored(again.select("fingerprint"), "common-lines")
    prints = stored(winnowed.join(again, "fingerprint", "left_semi").select("doc_id", "place", "n", "print"), "repeated-fingerprints")

    where = F.struct("doc_id", "place")
    firsts = prints.groupBy("print", "n").agg(F.min(where).alias("first"), F.max(where).alias("last")).where("first < last")
    firsts = stored(firsts.select("print", "n", "first"), "first-runs")
    matches = prints.join(firsts, ["print", "n"]).where(where > F.col("first"))
    matches = matches.select(
        "doc_id", "place", (F.col("place") + F.col("n")).alias("end"), F.col("first.doc_id").alias("source"), (F.col("first.place") - F.col("place")).alias("shift")
    )
    # What a document shares with one place is no more than its lines.
    shared = Window.partitionBy("doc_id", "source", "shift").orderBy("place", "end")
    reached = F.max("end").over(shared.rowsBetween(Window.unboundedPreceding, -1))
    begins = matches.withColumn("begins", F.when(F.col("place") <= reached, 0).otherwise(1))
    numbered = begins.withColumn("run", F.sum("begins").over(shared.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy("doc_id", "source", "shift", "run").agg(F.min("place").alias("first_line"), F.max("end").alias("end"))
    return runs.select(
        "doc_id",
        "first_line",
        (F.col("end") - F.col("first_line")).alias("n_lines"),
        F.col("source").alias("source_doc_id"),
        (F.col("first_line") + F.col("shift")).alias("source_line"),
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the repeated runs of lines in their texts, with their own columns in order.

    Every document stays, even if no line of its text is left.
    """
    numbers = F.explode(F.sequence(F.col("first_line"), F.col("first_line") + F.col("n_lines") - 1))
    gone = repeated_runs(docs).select("doc_id", numbers.alias("line")).groupBy("doc_id").agg(F.collect_set("line").alias("gone"))
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    joined = docs.select("doc_id", "text", row.alias("row")).join(gone, "doc_id", "left")
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("number"), line.alias("line")))
    # Matching lines by hash lookups keeps very long documents linear.
    kept = F.array_except(F.sequence(F.lit(0), F.size(F.split("text", "\n")) - 1), F.col("gone"))
    joined = joined.withColumn("numbered", numbered).withColumn("kept", kept)
    rest = F.array_join(F.transform("kept", lambda i: F.get("numbered", i)["line"]), "\n")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(rest)
    return joined.select(*[text.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])
