"""Decompress deliveries inside a task, since Spark has no ZIP reader.

Python only validates each file and splits it into blocks of whole lines, holding at most a few
blocks in memory. Lines and fields are parsed in the JVM.
"""

import csv
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import IO

import pyarrow as pa

from txlens.schema import RAW_COLUMNS

CONTENT_COLUMNS = ["zip_bytes", "plain_csv"]
BLOCK_SCHEMA = pa.schema(
    [
        ("origin", pa.string()),
        ("status", pa.string()),
        ("member_count", pa.int32()),
        ("missing_columns", pa.string()),
        ("members", pa.list_(pa.string())),
        ("positions", pa.list_(pa.int32())),
        ("raw_lines", pa.int64()),
        ("text", pa.string()),
    ]
)

_BATCH_CHARS = 8 << 20
# Exceptions raised by zipfile and its decompressors for corrupt, encrypted or unsupported archives.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _next_non_blank_line(text: IO[str]) -> tuple[str | None, int]:
    """Return the next non-blank line (None at EOF) and the number of blank lines skipped."""
    skipped = 0
    while line := text.readline():
        if line.strip(" \n"):
            return line, skipped
        skipped += 1
    return None, skipped


def _parse_header(header: str) -> list[str]:
    try:
        return next(csv.reader([header.lstrip("\ufeff").lower()]))
    except csv.Error:
        return []


def _read_csv_blocks(content: IO[bytes], block_chars: int | None) -> Iterator[dict]:
    """Yield the file's validation status, followed by blocks of data lines if it is valid."""
    text = io.TextIOWrapper(content, encoding="utf-8-sig", errors="replace")
    header, blanks_before_header = _next_non_blank_line(text)
    block, blanks_after_header = _next_non_blank_line(text)
    if block is None:
        yield {"status": "empty"}
        return
    column_names = _parse_header(header)
    if missing := sorted(set(RAW_COLUMNS) - set(column_names)):
        yield {"status": "missing_column", "missing_columns": ",".join(missing)}
        return
    yield {"status": "ok", "raw_lines": blanks_before_header + blanks_after_header}
    positions = [column_names.index(column) for column in RAW_COLUMNS]
    while block_chars and (block := block + text.read(block_chars) + text.readline()):
        lines = block.removesuffix("\n")
        yield {
            "positions": positions,
            "raw_lines": lines.count("\n") + 1,
            "text": lines,
        }
        block = ""


def _has_valid_checksum(archive: zipfile.ZipFile, member: str) -> bool:
    """Verify the member's checksum up front so that a partial file is never emitted."""
    try:
        with archive.open(member) as content:
            while content.read(_BATCH_CHARS):
                pass
    except _ARCHIVE_READ_ERRORS:
        return False
    return True


def _read_archive_blocks(
    content: bytes, member: str, block_chars: int | None
) -> Iterator[dict]:
    """Apply `_read_csv_blocks` to a ZIP member. Only it and the ZIP directory must be readable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except _ARCHIVE_READ_ERRORS:
        yield {"status": "bad_archive"}
        return
    member_names = [entry.orig_filename for entry in archive.infolist()]
    metadata = {"members": member_names, "member_count": len(member_names)}
    if member not in archive.namelist():
        yield {**metadata, "status": "missing_member"}
    elif not _has_valid_checksum(archive, member):
        yield {"members": member_names, "status": "bad_archive"}
    else:
        blocks = _read_csv_blocks(archive.open(member), block_chars)
        yield {**metadata, **next(blocks)}
        yield from blocks


def _read_delivery_blocks(
    zipped: bytes | None, plain: bytes | None, member: str, block_chars: int | None
) -> Iterator[dict]:
    if zipped is None and plain is None:
        yield {"status": "no_file"}
    elif zipped is None:
        for block in _read_csv_blocks(io.BytesIO(plain), block_chars):
            yield {"origin": "plain", **block}
    else:
        for block in _read_archive_blocks(zipped, member, block_chars):
            yield {"origin": "archive", **block}


def _build_output_batch(
    passthrough: pa.RecordBatch, blocks: list[dict]
) -> pa.RecordBatch:
    source_rows = passthrough.take([block["row"] for block in blocks])
    block_rows = pa.RecordBatch.from_pylist(blocks, schema=BLOCK_SCHEMA)
    return pa.record_batch(
        source_rows.columns + block_rows.columns,
        source_rows.column_names + block_rows.column_names,
    )


def unpack_batches(
    batches: Iterable[pa.RecordBatch], member: str, block_chars: int | None
) -> Iterator[pa.RecordBatch]:
    """Expand each delivery's content columns into `BLOCK_SCHEMA` rows, keeping other columns."""
    for batch in batches:
        passthrough = batch.drop_columns(CONTENT_COLUMNS)
        buffer, buffered_chars = [], 0
        for row_index, (zipped, plain) in enumerate(
            zip(*batch.select(CONTENT_COLUMNS).columns)
        ):
            for block in _read_delivery_blocks(
                zipped.as_py(), plain.as_py(), member, block_chars
            ):
                buffer.append({"row": row_index, **block})
                buffered_chars += len(block.get("text", ""))
                if buffered_chars >= _BATCH_CHARS:
                    yield _build_output_batch(passthrough, buffer)
                    buffer, buffered_chars = [], 0
        if buffer:
            yield _build_output_batch(passthrough, buffer)
