"""Raw logs and staff directory in a form that may leave the company.

Email addresses become pseudonyms: keyed hashes (HMAC-SHA-256) that nobody can compute
without the secret. Everything that validation and typing don't read is removed, so
reports give the same figures on the copy.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators.validation import TYPED_KEYS
from spendscope.sources.directory import read_employees
from spendscope.sources.logs import json_object, with_documents

#: What stands for a line or message that is not a JSON object.
REMOVED = "removed"
_BLOCK = 64  # bytes that SHA-256 hashes at a time


def _with_keys(df: DataFrame, secret: bytes) -> DataFrame:
    """``df`` with the two keys of the hash, which come from a table so that no printed plan shows them."""
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    pads = [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))]
    keys = df.sparkSession.createDataFrame(pads, "inner binary, outer binary")
    return df.withColumns({"_inner": keys.select("inner").scalar(), "_outer": keys.select("outer").scalar()})


def _pseudonym(text: str) -> str:
    """SQL for the pseudonym of the SQL expression ``text``; null and the empty text stay."""
    inner = f"unhex(sha2(concat(_inner, CAST({text} AS BINARY)), 256))"
    return f"CASE WHEN {text} = '' THEN '' ELSE sha2(concat(_outer, {inner}), 256) END"


def shareable_lines(lines: DataFrame, secret: bytes) -> DataFrame:
    """``line_id, file_name, line`` of every line, without people, machines and prompt texts.

    A line that is not a JSON object becomes ``removed``, and so does such a message. Blank
    lines and absent, null or empty messages stay. Of a batch only its events stay, of an
    event ``id``, ``timestamp`` and ``message``, of a message ``body`` and ``attributes``.
    Attributes keep their keys, and as text the values that reports use; other values become
    null, as do events that are no array, a body that is no text and attributes that are no
    object. Equal emails get equal pseudonyms, and case counts.
    """
    used = ", ".join(f"'{key}'" for key in TYPED_KEYS)
    attributes = f"""
        transform_values(
          try_variant_get(d.doc, '$.attributes', 'map<string,string>'),
          (k, v) -> CASE WHEN k = 'user.email' THEN {_pseudonym("v")} WHEN k IN ({used}) THEN v END)"""
    message = f"""
        to_json(named_struct(
          'body', CASE WHEN schema_of_variant(variant_get(d.doc, '$.body')) = 'STRING' THEN variant_get(d.doc, '$.body')
                       WHEN variant_get(d.doc, '$.body') IS NOT NULL THEN parse_json('null') END,
          'attributes', CASE WHEN variant_get(d.doc, '$.attributes') IS NOT NULL
                             THEN coalesce(to_variant_object({attributes}), parse_json('null')) END))"""
    events = f"""
        transform(
          transform(
            transform(
              try_variant_get(document, '$.logEvents', 'array<variant>'),
              e -> named_struct('event', e, 'text', try_variant_get(e, '$.message', 'string'))),
            m -> named_struct('event', m.event, 'text', m.text, 'doc', {json_object("m.text")})),
          d -> named_struct(
                 'id', variant_get(d.event, '$.id'),
                 'timestamp', variant_get(d.event, '$.timestamp'),
                 'message', CASE WHEN coalesce(d.text, '') = '' THEN variant_get(d.event, '$.message')
                                 WHEN d.doc IS NULL THEN CAST('{REMOVED}' AS VARIANT)
                                 ELSE CAST({message} AS VARIANT) END))"""
    parsed = with_documents(_with_keys(lines.select("line_id", "file_name", "line"), secret))
    rewritten = parsed.withColumn("_events", F.expr(events))
    return rewritten.select(
        "line_id",
        "file_name",
        F.when(F.col("is_blank"), F.col("line"))
        .when(F.col("document").isNull(), F.lit(REMOVED))
        .when(F.col("_events").isNotNull(), F.to_json(F.struct(F.col("_events").alias("logEvents"))))
        .when(F.expr("variant_get(document, '$.logEvents')").isNotNull(), F.lit('{"logEvents":null}'))
        .otherwise(F.lit("{}"))
        .alias("line"),
    )


def shareable_staff(directory: DataFrame, secret: bytes) -> DataFrame:
    """``email, practice, level, location`` of every row of the staff directory, with the pseudonyms of the logs."""
    employees = _with_keys(read_employees(directory), secret)
    return employees.select(F.expr(_pseudonym("email")).alias("email"), "practice", "level", "location")


def share_logs(spark: SparkSession, lines: DataFrame, directory: DataFrame, root: str, secret: bytes | None = None) -> DataFrame:
    """Write the shareable copy below the new folder ``root`` and return its lines as a table.

    ``root/logs`` holds JSONL files, in a folder for each log file and in order of arrival;
    ``root/staff`` holds CSV files with a header. Without a ``secret``, a new one is drawn and
    forgotten, so that pseudonyms of different copies can't be linked.
    """
    secret = secrets.token_bytes(32) if secret is None else secret
    if not secret:
        raise ValueError("the secret must not be empty")
    shareable_lines(lines, secret).write.parquet(f"{root}/lines")
    shared = spark.read.parquet(f"{root}/lines")
    # A blank line can hold line breaks.
    text = F.regexp_replace("line", r"[\r\n]", "").alias("line")
    in_order = shared.repartitionByRange("file_name", "line_id").sortWithinPartitions("file_name", "line_id")
    in_order.select("file_name", text).write.partitionBy("file_name").text(f"{root}/logs")
    shareable_staff(directory, secret).write.csv(f"{root}/staff", header=True, escape='"')
    return shared
