"""Helpers for running vectorised text functions on executors in size-bounded slices."""

import functools
import io
import itertools
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import txlens
from txlens.sources import files
from txlens.sources.scratch import new_scratch_path

SLICE_BYTES = 512 << 10
# Fixed overhead added to each row's size, so that slices of empty texts are also bounded.
_ROW_BYTES = 256


@functools.cache
def share_package(spark: SparkSession) -> None:
    """Ship this package to the executors so that they do not need it installed."""
    root = Path(txlens.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as package:
        for module in root.rglob("*.py"):
            package.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    archive_path = new_scratch_path(spark, "package") + ".zip"
    files.write_bytes(spark, archive_path, archive.getvalue())
    spark.sparkContext.addPyFile(archive_path)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices, each exceeding `limit` in size by at most one item."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(sizes)]))


def row_slices(*columns: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split string or binary columns into row slices of about `max_bytes` each."""
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in columns
    )
    return slice_by_size(sizes + _ROW_BYTES, max_bytes)


def sliced_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to each slice of non-null string or binary columns.

    A task's working memory depends on `max_bytes` and its longest value, not on the batch size.
    """
    share_package(spark)

    def apply_to_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in row_slices(*columns, max_bytes=max_bytes):
                yield func(*(column[row_slice] for column in columns))

    return arrow_udf(apply_to_slices, return_type)
