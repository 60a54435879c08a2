"""Write pages to WARC 1.1 files (ISO 28500) with per-record gzip compression.

Each page is stored as an HTTP response with chunked transfer encoding. Oversized responses are
split into `continuation` records, and duplicate payloads are written as `revisit` records.
"""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, md5, sha2, struct, to_json

from studytrail.functions.counts import row_count
from studytrail.llm.corpus import to_utf8_bytes
from studytrail.operators.joins import skew_aware_left_join
from studytrail.session import register_pickle_by_value
from studytrail.storage import paths
from studytrail.storage.scratch import materialize
from studytrail.storage.task_files import resolve_file_system

register_pickle_by_value(__name__)

PAGE_ID_FIELD = "Page-ID"

# The HTTP status line and headers of every response, and the WARC profile for duplicate payloads.
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size thresholds in bytes for chunking, segmentation, deduplication and file rollover."""

    chunk_bytes: int = 4096
    segment_bytes: int = 1 << 20
    min_revisit_bytes: int = 1000
    file_bytes: int = 1 << 30
    captured_at: datetime = field(default_factory=partial(datetime.now, UTC))


def _encode_chunks(payload: bytes, size: int) -> bytes:
    chunks = [payload[start : start + size] for start in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def _record(fields: dict, block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(
        b"%s%s\r\n\r\n" % (header.encode(), block), compresslevel=3, mtime=0
    )


def _record_id(page_key: str, segment: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_key}.{segment}').urn}>"


def _build_page_records(layout: ArchiveLayout, page: dict) -> Iterator[bytes]:
    target_uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    digest = base64.b32encode(hashlib.sha1(page["html"]).digest()).decode()
    origin_id = _record_id(page["key"])
    common_headers = {
        "WARC-Date": f"{layout.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": target_uri,
    }
    headers = {
        "WARC-Type": "response" if page["original"] is None else "revisit",
        "WARC-Record-ID": origin_id,
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original"] is not None:
        revisit_headers = {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(page["original"]),
        }
        yield _record(headers | revisit_headers, _HTTP_HEAD)
        return

    block = _HTTP_HEAD + _encode_chunks(page["html"], layout.chunk_bytes)
    size = layout.segment_bytes
    yield _record(
        headers | {"WARC-Segment-Number": 1 if len(block) > size else None},
        block[:size],
    )
    for segment, start in enumerate(range(size, len(block), size), 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page["key"], segment),
            **common_headers,
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield _record(continuation_headers, block[start : start + size])


def _write_partition(
    folder: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write to temporary files and rename them when complete. Task retries reuse the final names."""
    file_system, root = resolve_file_system(folder)
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    records = chain.from_iterable(map(partial(_build_page_records, layout), pages))
    for file_index, first_record in enumerate(records):
        file_name = (
            f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        )
        temp_path = f"{root}/.{uuid.uuid4().hex}.tmp"
        bytes_written = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for record in chain([first_record], records):
                bytes_written += stream.write(record)
                if bytes_written >= layout.file_bytes:
                    break
        file_system.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch(
            {"path": [f"{folder}/{file_name}"], "length": [bytes_written]}
        )


def write_archives(
    pages: DataFrame, folder: str, layout: ArchiveLayout | None = None
) -> DataFrame:
    """Write (`page_id`, `url`, `html`) into a new folder; return each file's `path` and `length`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest `page_id`
    (nulls sort lowest) becomes the `response` record and the rest become `revisit` records. Null
    html becomes an empty payload, a null or empty url becomes `about:blank`, and a null `page_id`
    is omitted from the record. Duplicate rows share a record ID. Other columns are ignored, and
    empty input produces no files.
    """
    spark = pages.sparkSession
    layout = layout or ArchiveLayout()
    if paths.exists(spark, folder):
        raise FileExistsError(folder)
    paths.make_folder(spark, folder)

    keyed_pages = (
        pages.select(
            col("page_id").cast("bigint"),
            col("url").cast("string"),
            to_utf8_bytes("html"),
        )
        .withColumn("sha256", sha2("html", 256))
        .withColumn("key", md5(to_json(struct("page_id", "url", "sha256"))))
    )
    canonical_keys = (
        keyed_pages.filter(length("html") >= layout.min_revisit_bytes)
        .groupBy("sha256")
        .agg(
            F.max(struct("page_id", "key"))["key"].alias("original"),
            row_count("weight"),
        )
        .filter("weight > 1")
    )
    output_pages = skew_aware_left_join(
        keyed_pages, canonical_keys, ["sha256"]
    ).selectExpr("page_id", "url", "html", "key", "nullif(original, key) AS original")
    write = partial(_write_partition, paths.qualify_path(spark, folder), layout)
    return materialize(output_pages.mapInArrow(write, "path string, length bigint"))
