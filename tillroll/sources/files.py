"""File listing and path helpers for drops on any Hadoop-compatible filesystem.

Listing goes through the Hadoop ``FileSystem`` API, as Spark's own file index
does: it returns metadata only (path, size), never file contents, and it sees
zero-byte files, which Spark's scans skip silently.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = "path string, size bigint"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists (one filesystem call)."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = _hadoop_path(spark, path)
    return bool(p.getFileSystem(conf).exists(p))


def list_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """All files under ``root`` as (path, size); ``path`` is the qualified path
    as plain text (no percent-escapes), as ``binaryFile`` scans report it.

    Hidden entries (names starting with ``.`` or ``_``) are listed too; the
    caller decides what to try.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root_path = _hadoop_path(spark, root)
    fs = root_path.getFileSystem(conf)
    if fs.getScheme() == "file":
        local = fs.makeQualified(root_path).toString().removeprefix("file:")
        if os.path.isdir(local):
            return spark.createDataFrame(_local_files(local, recursive), LISTING_SCHEMA)
    rows, folders = [], [root_path] if fs.exists(root_path) else []
    while folders:
        # Not listFiles: it also asks for each file's owner, on local disks by a process per file.
        for status in fs.listStatus(folders.pop()):
            if not status.isDirectory():
                rows.append((status.getPath().toString(), int(status.getLen())))
            elif recursive:
                folders.append(status.getPath())
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def _local_files(root: str, recursive: bool) -> list[tuple[str, int]]:
    """The files Hadoop lists under a folder of a mounted disk, without calls to the JVM for each."""
    rows, folders = [], [root.rstrip("/")]
    while folders:
        folder = folders.pop()
        with os.scandir(folder or "/") as entries:
            for entry in entries:
                if entry.is_dir():
                    folders += [entry.path] if recursive else []
                elif os.path.exists(entry.path) and not re.fullmatch(r"\..*\.crc", entry.name, re.DOTALL):
                    rows.append((f"file:{folder}/{entry.name}", entry.stat().st_size))
    return rows


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern."""
    path = _hadoop_path(spark, pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def escaped(path: str) -> str:
    """A path whose own brackets, stars and the like are not taken for a pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` fully qualified, as plain text, the form the listing uses."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = _hadoop_path(spark, path)
    return p.getFileSystem(conf).makeQualified(p).toString().rstrip("/")


def relative_path(path: Column, root_uri: str) -> Column:
    """``path`` relative to ``root_uri`` (both qualified plain paths)."""
    prefix = root_uri.rstrip("/") + "/"
    return F.when(F.startswith(path, F.lit(prefix)),
                  F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def decoded_path(uri: Column) -> Column:
    """A file URI with percent-escapes decoded (a literal ``+`` is kept)."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
