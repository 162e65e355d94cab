"""Raw telemetry log scan: lines -> batches -> events.

A log line holds one batch envelope whose ``logEvents`` array carries events,
each event being JSON text inside ``message``. Lines and messages are parsed
once each, into Spark variants; every later field is read from the variant.

The input is a DataFrame of lines ``(line_id BIGINT, file_name STRING, line
STRING)`` where ``line_id`` is the order of arrival. :func:`read_jsonl_lines`
builds that frame from JSONL files; a landed table of lines can be used as is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.sources.storage import new_run_folder

# Declared schema of a table of raw lines.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line", T.StringType(), True),
    ]
)

# Surrounding white space of a line, Unicode spaces included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Any visible character, Unicode included: a line without one is blank.
_VISIBLE = r"(?U)\S"
# Up to this many slices of files, some 20 MB of names and numbers, are sent to every task.
_MAX_BROADCAST_SLICES = 100_000


def read_jsonl_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read JSONL log files as a table of lines in arrival order.

    ``line_id`` counts the lines of all files from 0, in the order of the files' paths,
    blank lines included. It doesn't depend on how the files are split over tasks. The
    files are read once here, to count the lines of each slice, and again with the
    result. A missing path is an error.
    """
    raw = spark.read.text(paths if isinstance(paths, list) else [paths], wholetext=False)
    scanned = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_slice"),
        # Grows by one from line to line of a slice.
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line"),
    )
    slices = scanned.groupBy("file_name", "_slice").agg(F.count(F.lit(1)).alias("_lines"), F.min("_at").alias("_first"))
    # One row for each slice, as the driver lists them for every scan.
    before = F.sum("_lines").over(Window.orderBy("file_name", "_slice")) - F.col("_lines")
    path = new_run_folder(spark, "line-counts")
    slices.select("file_name", "_slice", (before - F.col("_first")).alias("_shift")).write.parquet(path)
    numbered = spark.read.schema("file_name string, _slice long, _shift long").parquet(path)
    if numbered.count() <= _MAX_BROADCAST_SLICES:
        numbered = F.broadcast(numbered)
    return scanned.join(numbered, ["file_name", "_slice"]).select(
        (F.col("_at") + F.col("_shift")).alias("line_id"), "file_name", "line"
    )


def spread(lines: DataFrame, tasks: int | None) -> DataFrame:
    """``lines`` dealt over ``tasks`` tasks, or as they are for None.

    Parsing is much dearer than reading. A table stored in very few row groups is parsed
    faster after one cheap shuffle; a table that many tasks read anyway gains nothing.
    """
    return lines if tasks is None else lines.repartition(tasks)


def _is_object_text(text: Column) -> Column:
    """Cheap shape test: the text starts with ``{`` and ends with ``}``."""
    return text.startswith("{") & text.endswith("}")


def _whole_value(text: str) -> str:
    """SQL for the one JSON value that fills the SQL expression ``text``, else null.

    The parser ignores text after a complete value. Here the text is read as the first
    of exactly two elements of an array, the second being a random mark. Joined objects,
    trailing characters and text that closes the array by itself make it malformed, as
    no text can hold the mark.
    """
    mark = uuid.uuid4().hex
    parsed = f"from_json(concat('[', {text}, ',\"{mark}\"]'), 'array<variant>')"
    whole = f"size(found) = 2 AND try_variant_get(found[1], '$', 'string') = '{mark}'"
    return f"get(filter(array({parsed}), found -> {whole}), 0)[0]"


def json_object(text: str) -> str:
    """SQL for the JSON object that fills the SQL expression ``text``, white space around it aside, else null."""
    bare = f"trim(BOTH ' \t\n\r' FROM {text})"
    return f"CASE WHEN startswith({bare}, '{{') AND endswith({bare}, '}}') THEN {_whole_value(text)} END"


def with_documents(lines: DataFrame) -> DataFrame:
    """All ``lines`` with ``is_blank`` and the parsed ``document``, which is null unless the line is a JSON object."""
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.regexp_replace(F.col("line"), _EDGE_SPACE, "")
    is_blank = ~F.coalesce(F.col("line").rlike(_VISIBLE), F.lit(False))
    return lines.withColumns({"_text": text, "is_blank": is_blank}).withColumn("document", _line_document()).drop("_text")


def _strip_line(lines: DataFrame) -> DataFrame:
    # Of a key that an object repeats, the last value counts; by default Spark rejects the object.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The blank test stops at the first visible character; only the lines
    # that pass are stripped, once.
    kept = lines.where(F.col("line").rlike(_VISIBLE))
    return kept.select("line_id", "file_name", F.regexp_replace(F.col("line"), _EDGE_SPACE, "").alias("_text"))


def _line_document() -> Column:
    return F.when(_is_object_text(F.col("_text")), F.expr(_whole_value("_text")))


def read_log_batches(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: ``line_id, file_name, parsed, n_log_events``.

    ``parsed`` is true only for a whole-line JSON object. ``n_log_events`` is
    the length of its ``logEvents`` array (0 when absent, null or not an
    array) and null for a line that did not parse.
    """
    doc = _line_document()
    events = F.expr("try_variant_get(_doc, '$.logEvents', 'array<variant>')")
    return (
        _strip_line(lines)
        .select("line_id", "file_name", doc.alias("_doc"))
        .select(
            "line_id",
            "file_name",
            F.col("_doc").isNotNull().alias("parsed"),
            F.when(F.col("_doc").isNotNull(), F.coalesce(F.size(events), F.lit(0))).alias("n_log_events"),
        )
    )


def _message_entries(lines: DataFrame) -> DataFrame:
    """All log events of all non-blank lines, outer-exploded.

    Each non-blank line yields its events (``pos`` 0..n-1), or one row with a
    null ``pos`` when it has none or did not parse. Every event field is read
    inside the generator's input: the message is parsed once and only
    ``id``, ``present``, ``parsed``, ``body``, ``attributes`` and
    ``has_attributes`` leave the generator. Filters above it then refer to
    plain columns, so the optimizer cannot copy the parse or the attribute
    map into them, and the message text is not carried further.
    """
    parsed = _strip_line(lines).select("line_id", "file_name", _line_document().alias("_doc"))
    entries = F.expr(
        f"""
        transform(
          transform(
            transform(
              try_variant_get(_doc, '$.logEvents', 'array<variant>'),
              e -> named_struct('id', try_variant_get(e, '$.id', 'string'),
                                'message', try_variant_get(e, '$.message', 'string'))),
            m -> named_struct(
                   'id', m.id,
                   'present', m.message IS NOT NULL AND m.message != '',
                   'doc', {json_object('m.message')})),
          d -> named_struct(
                 'id', d.id,
                 'present', d.present,
                 'parsed', d.doc IS NOT NULL,
                 'body', CASE WHEN schema_of_variant(variant_get(d.doc, '$.body')) = 'STRING'
                              THEN variant_get(d.doc, '$.body', 'string') END,
                 'attributes', try_variant_get(d.doc, '$.attributes', 'map<string,string>'),
                 'has_attributes', variant_get(d.doc, '$.attributes') IS NOT NULL))
        """
    )
    return parsed.select(
        "line_id",
        "file_name",
        F.col("_doc").isNotNull().alias("_line_parsed"),
        F.posexplode_outer(entries).alias("pos", "_entry"),
    )


def _event_columns() -> list[Column]:
    return [
        F.col("line_id"),
        F.col("pos"),
        F.col("_entry.id").alias("log_event_id"),
        F.col("_entry.body").alias("body"),
        F.col("_entry.attributes").alias("attributes"),
        F.col("_entry.has_attributes").alias("has_attributes"),
    ]


def _is_event() -> Column:
    return F.coalesce(F.col("_entry.parsed"), F.lit(False))


def _is_bad_message() -> Column:
    return F.coalesce(F.col("_entry.present") & ~F.col("_entry.parsed"), F.lit(False))


def unpack_events(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per telemetry event of every parsed line, in array order.

    Columns ``line_id, pos, log_event_id, body, attributes, has_attributes``.
    Absent, null or empty messages are skipped; messages that are not a JSON
    object are malformed and give no row. Replayed lines are not collapsed.
    ``keep`` may name ``file_name`` to carry it along.
    """
    return _message_entries(lines).where(_is_event()).select(*_event_columns(), *keep)


def ingest_stats(lines: DataFrame) -> DataFrame:
    """One row ``batches, events, errors`` over a scan of raw lines.

    ``batches`` counts non-blank lines, malformed ones included; ``errors``
    counts non-blank lines that are not a JSON object plus present, non-empty
    messages that are not a JSON object.
    """
    first_of_line = F.col("pos").isNull() | (F.col("pos") == 0)
    return _message_entries(lines).agg(
        F.count_if(first_of_line).alias("batches"),
        F.count_if(_is_event()).alias("events"),
        (F.count_if(first_of_line & ~F.col("_line_parsed")) + F.count_if(_is_bad_message())).alias("errors"),
    )


def ingest_counters(lines: DataFrame) -> DataFrame:
    """Per-row counter contributions of a line scan, for running totals.

    Each output row carries ``batch, event, ingest_error`` as 0/1 longs and the
    event's ``body`` and ``attributes`` when it is one. Summing the counters
    gives :func:`ingest_stats`; the rows with ``event = 1`` are the events of
    :func:`unpack_events`. Usable on a stream, since it keeps no state.
    """
    first_of_line = F.col("pos").isNull() | (F.col("pos") == 0)
    entries = _message_entries(lines)
    return entries.select(
        *_event_columns(),
        first_of_line.cast("long").alias("batch"),
        _is_event().cast("long").alias("event"),
        ((first_of_line & ~F.col("_line_parsed")).cast("long") + _is_bad_message().cast("long")).alias("ingest_error"),
    )
