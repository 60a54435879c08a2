"""Executor-side decoding and CSV parsing of export files.

Spark's CSV reader maps columns by position and needs one encoding per scan, while every export
has its own header and encoding and must be rejected entirely if any part is malformed. This is
the only ingestion step that runs in Python; the parsed cells are returned directly to Spark.
"""

import csv
import io
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa

from studytrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_SCHEMA = (
    "encoding string, defect string, header array<string>, records bigint, "
    "records_before bigint, block array<array<string>>"
)
_RECORD_TYPE = pa.list_(pa.string())
_BLOCK_METADATA_SCHEMA = pa.schema(
    {
        "encoding": pa.string(),
        "defect": pa.string(),
        "header": _RECORD_TYPE,
        "records": pa.int64(),
        "records_before": pa.int64(),
    }
)
RECORDS_PER_BLOCK = 4096
_BYTES_PER_BATCH = 16 << 20

# Encodings in the order they are tried, mapped to their Python codecs.
_CODECS = {"utf-8": "utf-8-sig", "windows-31j": "cp932"}

# Python decodes the bytes 80, A0 and FD to FF to these characters, but they aren't valid Windows-31J.
_INVALID_BYTE_PATTERN = re.compile(r"[\x80\uf8f0-\uf8f3]")

# Decoded text never contains a lone surrogate, so these are safe to use as sentinels.
_END_SENTINEL = "\ud800"
_CR_SENTINEL = "\ud801"
_LONE_CR = re.compile(r"\r(?!\n)")


def decode(data: bytes) -> tuple[str, str] | tuple[None, None]:
    """Return the first valid encoding and the decoded text, or `(None, None)` if all fail."""
    for encoding, codec in _CODECS.items():
        try:
            text = data.decode(codec)
        except UnicodeDecodeError:
            continue
        if codec != "cp932" or not _INVALID_BYTE_PATTERN.search(text):
            return encoding, text
    return None, None


def split_records(text: str) -> Iterator[list[str]]:
    """Yield the cells of each non-empty record. Raise `csv.Error` on an unclosed quote."""
    csv.field_size_limit(2**31 - 1)
    # Only LF and CRLF terminate a record, but the csv module would also stop at a lone CR.
    text, lone_cr_count = _LONE_CR.subn(_CR_SENTINEL, text)
    for cells in filter(
        None, csv.reader(io.StringIO(f"{text}\n{_END_SENTINEL}", newline="\n"))
    ):
        if cells[-1].endswith(_END_SENTINEL):
            if cells != [_END_SENTINEL]:
                raise csv.Error("unclosed quote")
            return
        yield (
            [cell.replace(_CR_SENTINEL, "\r") for cell in cells]
            if lone_cr_count
            else cells
        )


def parse_file(data: bytes, with_cells: bool = True) -> tuple[dict, list[pa.Array]]:
    """Parse a file into metadata and record blocks. A file with a defect has no blocks."""
    encoding, text = decode(data)
    if text is None:
        return {"defect": "undecodable"}, []
    records = split_records(text)
    blocks = []
    record_count = 0
    try:
        header = next(records, None)
        while block := list(islice(records, RECORDS_PER_BLOCK)):
            if max(map(len, block)) > len(header):
                raise csv.Error("more cells than the header")
            record_count += len(block)
            if with_cells:
                blocks.append(pa.array(block, _RECORD_TYPE))
    except csv.Error:
        return {"encoding": encoding, "defect": "malformed"}, []
    if header is None:
        return {"encoding": encoding, "defect": "empty"}, []
    return {"encoding": encoding, "header": header, "records": record_count}, blocks


def _to_batch(
    batch: pa.RecordBatch, rows: list[tuple[int, dict, pa.Array]]
) -> pa.RecordBatch:
    file_indices, metadata_rows, blocks = zip(*rows)
    passthrough = batch.drop_columns("file_bytes").take(list(file_indices))
    metadata = pa.RecordBatch.from_pylist(list(metadata_rows), _BLOCK_METADATA_SCHEMA)
    offsets = [0]
    for block in blocks:
        offsets.append(offsets[-1] + len(block))
    block_array = pa.ListArray.from_arrays(offsets, pa.concat_arrays(blocks))
    return pa.record_batch(
        [*passthrough.columns, *metadata.columns, block_array],
        names=[*passthrough.schema.names, *metadata.schema.names, "block"],
    )


def parse_files(
    with_cells: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse `file_bytes` into one row per record block, emitting at least one row per file."""
    empty_block = pa.array([], _RECORD_TYPE)
    for batch in batches:
        rows, buffered_bytes = [], 0
        for file_index, data in enumerate(batch["file_bytes"]):
            metadata, blocks = parse_file(data.as_py(), with_cells)
            for block_index, block in enumerate(blocks or [empty_block]):
                block_offset = {"records_before": block_index * RECORDS_PER_BLOCK}
                rows.append((file_index, metadata | block_offset, block))
                buffered_bytes += block.nbytes
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield _to_batch(batch, rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield _to_batch(batch, rows)
