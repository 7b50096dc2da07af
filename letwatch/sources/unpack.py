"""Decompress files on executors, since Spark SQL has no built-in function for it.

Files are streamed and returned in blocks, so a task holds only the prefetched compressed files and
one decompressed block in memory, regardless of the uncompressed size.
"""

from __future__ import annotations

import codecs
import csv
import gzip
import io
import lzma
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, islice

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from letwatch.tasks import Batches, joined, prefetch_batches

# Bytes of CSV text parsed at a time. A block grows to fit a longer record.
CSV_BLOCK_BYTES = 4 << 20
_ROWS_PER_BATCH = 10_000

# Matches a CSV line and its line break. A double quote opens quoting only at the start of a field.
_LINE = rb'(?:[^"\r\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+"|(?<=[^,\r\n])")*+[\r\n]'
_COMPLETE_LINES = re.compile(b"(?:%s)*+" % _LINE)
_FIRST_RECORD = re.compile(rb"[\r\n]*+(?:%s|.*)" % _LINE, re.DOTALL)

_READ_ERRORS = (
    OSError,
    EOFError,
    IndexError,
    ValueError,
    RuntimeError,
    csv.Error,
    lzma.LZMAError,
    zipfile.BadZipFile,
    zlib.error,
)


def unpack_files(
    files: DataFrame,
    reader: Callable[..., Batches],
    reader_schema: StructType,
    **options: object,
) -> DataFrame:
    """Apply `reader` to replace the last column (file content) with the `reader_schema` columns."""
    schema = StructType(files.schema.fields[:-1] + reader_schema.fields).toNullable()
    return files.mapInArrow(
        partial(reader, schema=to_arrow_schema(schema), **options), schema
    )


def read_gzip_csv(
    batches: Batches, schema: pa.Schema, keep_records: bool = True
) -> Batches:
    """Parse each file into one row per block of records, followed by a row with its outcome.

    The outcome holds the header and record count, or an error that invalidates the file's blocks.
    Blocks are serialized as compressed Arrow, so materializing them has no per-record overhead.
    """
    single_row_batches = (
        pa.record_batch([[value] for value in (*passthrough, *row)], schema=schema)
        for *passthrough, data in iter_rows(batches)
        for row in _parse_gzip_csv(data, keep_records)
    )
    return joined(single_row_batches, CSV_BLOCK_BYTES)


def read_record_blocks(
    batches: Batches, schema: pa.Schema, names: Sequence[str]
) -> Batches:
    """Deserialize blocks from `read_gzip_csv` into numbered records with the columns in `names`."""

    def deserialize_block(*passthrough: object, block: bytes) -> pa.RecordBatch:
        (batch,) = pa.ipc.open_stream(block)
        header = batch.column_names[1:]
        nulls = pa.nulls(len(batch), pa.string())
        constants = (
            pa.repeat(value, len(batch))
            for value in map(pa.scalar, passthrough, schema.types)
        )
        columns = (
            batch[header.index(name) + 1] if name in header else nulls for name in names
        )
        string_columns = (column.cast(pa.string()) for column in columns)
        return pa.record_batch([*constants, batch[0], *string_columns], schema=schema)

    blocks = (
        deserialize_block(*passthrough, block=block)
        for *passthrough, block in iter_rows(batches)
    )
    return joined(blocks, CSV_BLOCK_BYTES)


def read_line_blocks(
    batches: Batches, schema: pa.Schema, block_lines: int, head_lines: int
) -> Batches:
    """Emit one row per block of non-blank lines: encoding, error, head, line offset and lines.

    Blocks after the first include the file's first `head_lines` lines, so they can be parsed
    independently. An empty or unreadable file produces one block with no lines.
    """
    pending_rows, pending_lines = [], 0
    for *passthrough, data in iter_rows(batches):
        for block in _iter_line_blocks(data, max(block_lines, head_lines), head_lines):
            pending_rows.append((*passthrough, *block))
            pending_lines += len(block[-1]) + 1
            if pending_lines >= _ROWS_PER_BATCH:
                yield from _to_record_batches(pending_rows, schema)
                pending_rows, pending_lines = [], 0
    yield from _to_record_batches(pending_rows, schema)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield each row of the batches as a tuple of Python values."""
    for batch in prefetch_batches(batches):
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _to_record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _describe(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _parse_gzip_csv(data: bytes, keep_records: bool) -> Iterator[tuple]:
    try:
        (header, texts), record_count = _open_csv(data), 0
        for block in _parse_csv_blocks(texts, len(header)):
            if keep_records:
                record_numbers = pa.arange(
                    record_count + 1, record_count + len(block) + 1
                )
                # Dictionary indices compress much better than string offsets.
                columns = (column.dictionary_encode() for column in block.columns)
                yield None, _serialize_batch(
                    pa.record_batch([record_numbers, *columns], ["", *header])
                )
            record_count += len(block)
        yield (header, record_count, None), None
    except _READ_ERRORS as error:
        yield (None, 0, _describe(error)), None


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _open_csv(data: bytes) -> tuple[list[str], Iterator[bytes]]:
    """Return a gzip CSV file's header and the remaining text in blocks of complete records."""
    texts = _iter_record_blocks(gzip.open(io.BytesIO(data)))
    first_block = next((text for text in texts if text.strip(b"\r\n")), None)
    if first_block is None:
        raise ValueError("the file has no header")
    end = _FIRST_RECORD.match(first_block).end()
    csv.field_size_limit(sys.maxsize)
    return next(csv.reader([first_block[:end].decode().lstrip("\r\n")])), chain(
        [first_block[end:]], texts
    )


def _iter_record_blocks(stream: gzip.GzipFile) -> Iterator[bytes]:
    buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    while chunk := stream.read(max(CSV_BLOCK_BYTES, len(buffer))):
        buffer += chunk
        if stream.peek(1):
            end = _find_last_record_end(buffer)
            yield buffer[:end]
            buffer = buffer[end:]
    yield buffer


def _find_last_record_end(text: bytes) -> int:
    """Return the end offset of the last complete record in `text`, or 0 if there is none."""
    data = np.frombuffer(b"\n" + text, np.uint8)
    quotes = np.flatnonzero(data == ord('"'))
    if data[quotes[::2] - 1].tobytes().translate(None, b',\r\n"'):
        # A quote in the middle of a field is literal, so quote parity is unreliable here.
        return _COMPLETE_LINES.match(text).end()
    newlines = np.flatnonzero(data == ord("\n"))
    return int(newlines[np.searchsorted(quotes, newlines) % 2 == 0][-1])


def _parse_csv_blocks(texts: Iterable[bytes], width: int) -> Batches:
    """Parse blocks of CSV text into batches of string columns, skipping blank lines."""
    column_names = [str(position) for position in range(width)]
    parse_options = arrow_csv.ParseOptions(newlines_in_values=True)
    convert_options = arrow_csv.ConvertOptions(
        column_types=dict.fromkeys(column_names, pa.string())
    )
    for text in texts:
        # Prepend a newline so Arrow does not treat a leading U+FEFF as a byte-order mark.
        block = pa.BufferReader(b"\n" + text)
        read_options = arrow_csv.ReadOptions(
            column_names=column_names, block_size=block.size() + 1, use_threads=False
        )
        yield from arrow_csv.read_csv(
            block, read_options, parse_options, convert_options
        ).to_batches()


def _iter_line_blocks(
    data: bytes, block_lines: int, head_lines: int
) -> Iterator[tuple]:
    try:
        encoding = _detect_encoding(data)
    except _READ_ERRORS as error:
        yield None, _describe(error), None, 0, []
        return
    lines = (
        line.removesuffix("\n")
        for line in _open_text(data, encoding)
        if not line.isspace()
    )
    first_block = list(islice(lines, block_lines))
    yield encoding, None, None, 0, first_block
    for block_index, block in enumerate(batched(lines, block_lines), 1):
        yield encoding, None, first_block[:head_lines], block_index * block_lines, block


def _detect_encoding(data: bytes) -> str:
    """Detect UTF-8, falling back to Latin-1. Reading to the end also checks archive integrity."""
    try:
        sum(map(len, _open_text(data, "utf-8")))
        return "utf-8"
    except UnicodeDecodeError:
        sum(map(len, _open_text(data, "latin-1")))
        return "latin-1"


def _open_text(data: bytes, encoding: str) -> io.TextIOWrapper:
    """Open a plain file, or the first member of a ZIP archive, as a text stream."""
    stream = io.BytesIO(data)
    if data.startswith(b"PK"):
        archive = zipfile.ZipFile(stream)
        stream = archive.open(archive.infolist()[0])
    return io.TextIOWrapper(stream, "utf-8-sig" if encoding == "utf-8" else encoding)
