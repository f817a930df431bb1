"""File system utilities for metadata and small files, using the session's Hadoop connectors."""

import re

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto a folder path or URI."""
    return "/".join([folder.rstrip("/"), *names])


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = hadoop_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    fs, path = hadoop_path(spark, location)
    return fs.isFile(path)


def qualified(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path: absolute and including the scheme."""
    fs, path = hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def contains(spark: SparkSession, folder: str, location: str) -> bool:
    """Return whether `location` equals or is under `folder`, comparing fully qualified paths."""
    return join_path(qualified(spark, location), "").startswith(
        join_path(qualified(spark, folder), "")
    )


def literal(location: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def glob_relative(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under a folder that match a glob pattern, relative to that folder."""
    fs, path = hadoop_path(spark, join_path(literal(folder), pattern))
    split_paths = (
        status.getPath().toString().split("/") for status in fs.globStatus(path) or []
    )
    return ["/".join(segments[-1 - pattern.count("/") :]) for segments in split_paths]


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a single file, within or across file systems."""
    copy_args = (*hadoop_path(spark, source), *hadoop_path(spark, target))
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def paths_to_strings(spark: SparkSession, paths) -> list[str]:
    """Convert a Java path array to strings, joining in the JVM to avoid slow per-element calls."""
    joined = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path for path in joined.split("\0") if path]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, path = hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    entries = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
    return [entry.rpartition("/")[2] for entry in paths_to_strings(spark, entries)]


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, path = hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def modified_at(spark: SparkSession, location: str) -> int | None:
    """Return a file's modification time in epoch milliseconds, or None if it does not exist."""
    fs, path = hadoop_path(spark, location)
    return fs.getFileStatus(path).getModificationTime() if fs.exists(path) else None


def completed_at(spark: SparkSession, table: str) -> int | None:
    """Return when Spark finished writing a table, or None if it is missing or incomplete."""
    return modified_at(spark, join_path(table, _SUCCESS_MARKER))


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a single small file at exactly this path, overwriting any existing file."""
    fs, path = hadoop_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 text file with `write_bytes`."""
    write_bytes(spark, location, text.encode("utf-8"))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 text file."""
    fs, path = hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
