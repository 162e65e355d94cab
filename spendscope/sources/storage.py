"""Shared storage helpers: the job folder, atomic markers and pointers.

Jobs that write (loads, merges, streams) place their output under the shared
folder named by ``spark.checkpoint.dir``, so that any executor and any rerun
sees it. File operations go through Hadoop's FileSystem API, which works the
same on HDFS, object stores and local disks.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, from the session's checkpoint setting.

    When the setting is absent on a local master (a laptop or a test), a new
    private folder is created and registered as the checkpoint folder. On a
    cluster the setting is required, because a machine-local folder would not
    be visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
    folder = tempfile.mkdtemp(prefix="spendscope-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def input_folder(spark: SparkSession, job: str, base: str) -> str:
    """The folder of all runs of ``job`` on the tables in ``base``, so that a new run finds the last one's result."""
    return f"{shared_root(spark)}/{job}/input-{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def write_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file that readers see whole or not at all.

    The text goes to a unique temporary name beside ``path`` and is renamed
    to ``path``. An existing file is never replaced: if ``path`` already
    exists the call leaves it as it is and returns False.
    """
    fs, target = _fs(spark, path)
    if fs.exists(target):
        return False
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    moved = bool(fs.rename(tmp, target))
    if not moved:
        fs.delete(tmp, False)
    return moved


def advance_pointer(spark: SparkSession, folder: str, value: str, order: int | None = None) -> None:
    """Append a new entry to the pointer ``folder``; the newest entry is current.

    Entries are named by ``order`` (a batch id, say) or else by the clock,
    zero-padded so that names sort in time. Nothing is overwritten or removed:
    switching to a new value adds a file, and a replayed ``order`` finds its
    entry already written.
    """
    key = f"{order:020d}" if order is not None else f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write_text_atomically(spark, f"{folder}/{key}", value)


def _pointer_entries(spark: SparkSession, folder: str) -> list[str]:
    return sorted(n for n in list_children(spark, folder) if n[:1].isdigit() and not n.endswith(".tmp"))


def read_pointer(spark: SparkSession, folder: str) -> str | None:
    """Value of the newest entry of the pointer ``folder``, or None."""
    entries = _pointer_entries(spark, folder)
    if not entries:
        return None
    text = read_text(spark, f"{folder}/{entries[-1]}")
    return text.strip() if text is not None else None


def read_pointers(spark: SparkSession, folder: str) -> list[str]:
    """Values of all entries of the pointer ``folder``, the newest last."""
    return [(read_text(spark, f"{folder}/{entry}") or "").strip() for entry in _pointer_entries(spark, folder)]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run.

    Only for a job's own scratch output (a staging copy it no longer needs);
    never for a path that came from an argument, a setting or the data.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
