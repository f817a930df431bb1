"""Read landed files as deliveries, with one row per file whether or not it can be loaded."""

import logging
from collections.abc import Container, Iterator, Sequence
from functools import cache, partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    when,
    xxhash64,
)

from txlens.sources import files
from txlens.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

_SUPPORTED_EXTENSIONS = {".zip", ".csv"}
_HIDDEN_PREFIXES = ("_", ".")


def _scan(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    patterns = list(map(files.literal, locations))
    return spark.read.load(patterns, format="binaryFile", recursiveFileLookup=True)


def _readable_path(spark: SparkSession, archive: str) -> str:
    """Return the archive's path, or a scratch copy's if it is hidden, as Spark skips hidden files."""
    if not archive.rpartition("/")[2].startswith(_HIDDEN_PREFIXES):
        return archive
    copy_path = files.qualified(spark, new_scratch_path(spark, "archive"))
    files.copy(spark, archive, copy_path)
    return copy_path


def _find_hidden_files(
    spark: SparkSession, location: str, scanned_files: Container[str]
) -> Iterator[str]:
    """Yield the files at or under a location that are missing from Spark's `scanned_files`."""
    if location in scanned_files:
        return
    if files.is_file(spark, location):
        yield location
        return
    for name in files.list_names(spark, location):
        yield from _find_hidden_files(
            spark, files.join_path(location, name), scanned_files
        )


def _get_scanned_files(scan: DataFrame) -> dict[str, str]:
    """Map each input file of a scan to its file name as encoded in the scan's metadata."""
    uris = files.paths_to_strings(scan.sparkSession, scan._jdf.inputFiles())
    return {
        unquote(uri).replace(":///", ":/", 1): uri.rpartition("/")[2] for uri in uris
    }


def _resolve_archive_paths(
    spark: SparkSession, archives: Sequence[str], scanned_files: Container[str]
) -> dict[str, str]:
    """Map each archive to a readable path, querying storage only if it is not in `scanned_files`."""
    readable_paths = {}
    qualify_folder = cache(partial(files.qualified, spark))
    for location in archives:
        parent, slash, name = location.rpartition("/")
        archive = files.join_path(qualify_folder(parent + slash or "."), name)
        if archive in scanned_files:
            readable_paths[archive] = archive
        elif files.exists(spark, archive := files.qualified(spark, location)):
            readable_paths[archive] = _readable_path(spark, archive)
        else:
            log.warning(
                "no archive at %s; a plain CSV file beside it is read instead", archive
            )
    return readable_paths


def _get_suffix(name: str) -> str:
    return name[name.rindex(".") :].lower() if "." in name else ""


def _is_loadable(
    scanned_files: dict[str, str], explicit_archives: Container[str]
) -> Column:
    """Build a file metadata filter for archives and CSV files, so that no other file is opened.

    Explicit archives are matched either by suffix, excluding other files with the same suffix, or
    by file name, whichever needs the shorter list of values.
    """
    other_files = {
        file: name
        for file, name in scanned_files.items()
        if _get_suffix(name) not in _SUPPORTED_EXTENSIONS
    }
    included_names = {
        name for file, name in other_files.items() if file in explicit_archives
    }
    suffixes = set(map(_get_suffix, included_names))
    excluded_names = {
        name for name in other_files.values() if _get_suffix(name) in suffixes
    } - included_names
    name = col("_metadata.file_name")
    suffix = lower(regexp_extract(name, r"\.[^.]*\z", 0))
    if len(included_names) < len(suffixes) + len(excluded_names):
        return suffix.isin(_SUPPORTED_EXTENSIONS) | name.isin(included_names)
    return suffix.isin(_SUPPORTED_EXTENSIONS | suffixes) & ~name.isin(excluded_names)


def _has_suffix(suffix: str) -> Column:
    return lower("file").endswith(suffix)


def _classify_files(
    spark: SparkSession,
    listed_files: dict[str, str | None],
    explicit_archives: dict[str, str],
) -> DataFrame:
    """Return each `file` with its `file_kind`, readable `path` and `skipped` reason, if any.

    Both dictionaries map files to paths that Spark can read; hidden files map to None.
    """
    paths = listed_files | explicit_archives
    columns = [
        list(paths),
        list(paths.values()),
        [file in explicit_archives for file in paths],
    ]
    arrow_schema = pa.schema(
        {"file": pa.string(), "path": pa.string(), "is_named": pa.bool_()}
    )
    is_archive = col("is_named") | _has_suffix(".zip")
    kind = (
        when(is_archive, "archive")
        .when(_has_suffix(".csv"), "plain")
        .otherwise("other")
    )
    stem = regexp_replace("file", r"(?<!/)\.[^./]*\z", "")
    files_df = spark.createDataFrame(pa.table(columns, schema=arrow_schema))
    classified_df = files_df.withColumns({"file_kind": kind, "stem": stem})

    archive_stems_df = (
        classified_df.filter(is_archive)
        .select("stem", lit("superseded").alias("skipped"))
        .distinct()
    )
    skip_reason = (
        when(kind == "other", "unknown_kind")
        .when(isnull("path"), "hidden")
        .when(kind == "plain", col("skipped"))
    )
    joined_df = classified_df.join(archive_stems_df, "stem", "left")
    return joined_df.select("file", "path", "file_kind", skip_reason.alias("skipped"))


def read_landed_files(
    spark: SparkSession, folder: str | None, archives: Sequence[str] = ()
) -> DataFrame:
    """Read the files under a folder, recursively, and the explicit `archives` as deliveries.

    An explicit archive is opened at its exact path, regardless of its name. Other files are
    classified by suffix, ignoring case. A CSV file next to an archive with the same stem is skipped
    as `superseded`, and any other file type as `unknown_kind`. Following Spark's convention, a name
    starting with `_` or `.` marks an in-progress write. Archives and CSV files with such a name, or
    in such a folder, are skipped as `hidden` unless listed in `archives`.

    Spark loads each file whole, up to 2 GiB; larger exports need multiple archives or `read_csv`.
    """
    folder_df = _scan(spark, [] if folder is None else [folder])
    scanned_files = _get_scanned_files(folder_df)
    explicit_archives = _resolve_archive_paths(spark, archives, scanned_files)
    listed_files = {file: file for file in sorted(scanned_files)}
    contents_df = _scan(
        spark,
        [path for file, path in explicit_archives.items() if file not in scanned_files],
    )
    if folder is not None:
        listed_files |= dict.fromkeys(
            _find_hidden_files(spark, files.qualified(spark, folder), scanned_files)
        )
        contents_df = contents_df.union(
            folder_df.filter(_is_loadable(scanned_files, explicit_archives))
        )

    classified_df = _classify_files(spark, listed_files, explicit_archives)
    should_load = isnull("skipped")
    loaded_df = classified_df.filter(should_load).join(contents_df, "path")
    # Spark's scan returns no row for a zero-byte file.
    unread_df = classified_df.join(loaded_df.select("path"), "path", "anti")
    content = when(should_load, coalesce("content", lit(b"")))
    return loaded_df.unionByName(unread_df, allowMissingColumns=True).select(
        xxhash64("file").alias("delivery_id"),
        col("modificationTime").alias("landed_at"),
        when(col("file_kind") == "archive", content).alias("zip_bytes"),
        when(col("file_kind") == "plain", content.cast("string")).alias("plain_csv"),
        "file",
        "file_kind",
        "skipped",
    )
