"""Versioned folders published by commit markers.

Plain Parquet has no transactions, so every write of a table goes to a new
folder ``<table>/data/<version>`` and becomes visible only when its marker
``<table>/_commits/<version>`` is created after the write job committed.
Creating one small file is atomic, so readers see either the old or the new
state, never a half-written one; nothing is deleted or overwritten. A marker
says whether the version replaces the table (``full``) or adds rows to the
previous state (``append``). Versions sort by creation time.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_marker(spark: SparkSession, path: str, payload: dict) -> bool:
    """Create ``path`` holding ``payload``; False if it already exists.

    The content is written under a hidden name first, so a marker is never seen half written.
    """
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        return False
    folder, _, name = path.rpartition("/")
    _, hidden = _fs(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(json.dumps(payload).encode()))
    finally:
        out.close()
    return bool(fs.rename(hidden, hpath))


def read_marker(spark: SparkSession, path: str) -> dict | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream))
        text = reader.readLine()
    finally:
        stream.close()
    return json.loads(text) if text else {}


def list_markers(spark: SparkSession, folder: str) -> list[tuple[str, dict]]:
    """(name, payload) of every marker in ``folder``, sorted by name; empty files are no markers."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath))
    found = [(n, read_marker(spark, f"{folder}/{n}")) for n in names if not n.startswith(".")]
    return [(n, payload) for n, payload in found if payload]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))
