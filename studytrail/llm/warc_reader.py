"""Read payloads from WARC files, reassembling segmented records.

Tasks stream the files record by record. Only segments are shuffled: they are grouped by origin
record, validated against the declared total length, and concatenated in segment number order.
Corrupt records are never dropped or treated as valid; they are returned with a `defect` and no
content.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, isnull, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studytrail.functions.counts import row_count
from studytrail.llm.batches import elementwise_udf
from studytrail.operators.joins import skew_aware_left_join
from studytrail.session import register_pickle_by_value
from studytrail.storage.scratch import spool
from studytrail.storage.task_files import resolve_file_system

register_pickle_by_value(__name__)

# Spark values must be under 2 GB, and a row needs room for two copies of a block during reassembly.
MAX_BLOCK_BYTES = 1 << 30

_RECORD_SCHEMA = "path string, headers map<string, string>, block binary, defect string"
_BATCH_BYTES = 8 << 20
_TASK_BYTES = 128 << 20
_MAX_LINE_BYTES = 16 << 20

_HEAD_END = re.compile(rb"\r?\n\r?\n")
_STATUS = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked[ \t]*\r?$")
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` and `length` of all `.warc` and `.warc.gz` files in a folder."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    return spark.read.load(folder, "binaryFile", **options).select("path", "length")


def _read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Parse headers up to the next blank line, unfolding indented continuation lines."""
    headers, name = {}, ""
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name in headers:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers


def _read_file_records(path: str) -> Iterator[dict]:
    file_system, location = resolve_file_system(path)
    with file_system.open_input_stream(
        location, compression=None, buffer_size=1 << 20
    ) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if path.endswith(".gz")
            else io.BufferedReader(raw)
        )
        headers = {}
        try:
            while line := stream.readline(_MAX_LINE_BYTES):
                if line.isspace():
                    continue
                if not line.startswith(b"WARC/"):
                    raise ValueError("no record starts here")
                headers = _read_headers(stream)
                length = int(headers["content-length"])
                if (
                    not 0 <= length <= MAX_BLOCK_BYTES
                    or len(block := stream.read(length)) < length
                ):
                    raise EOFError
                yield {"path": path, "headers": headers, "block": block}
                headers = {}
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error):
            yield {
                "path": path,
                "headers": headers,
                "block": None,
                "defect": "damaged archive",
            }


def _scan(
    segments: bool, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for record in _read_file_records(path):
            is_valid = record["block"] is not None
            if segments == (is_valid and "warc-segment-number" in record["headers"]):
                records.append(record)
                buffered_bytes += 1000 + len(record["block"] or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _find_segment_defects(segments: DataFrame, max_block_bytes: int) -> DataFrame:
    """Return the origins that can't be reassembled and their defects, without shuffling blocks."""
    # A segment may have been delivered more than once.
    segment_stats = segments.groupBy("origin", "number").agg(
        expr("max(length) AS length"),
        expr("max(total) AS total"),
        expr("min(checksum) != max(checksum) AS conflicts"),
        row_count("weight"),
    )
    defect = expr(f"""CASE
        WHEN bool_or(conflicts) THEN 'conflicting segments'
        WHEN count(number) < count(*) OR min(number) != 1 OR max(number) != count(*)
            OR max_by(total, number) IS NULL THEN 'missing segments'
        WHEN sum(length) != max_by(total, number) THEN 'wrong total length'
        WHEN sum(length) > {max_block_bytes} THEN 'too large for one value'
    END AS defect""")
    validated = segment_stats.groupBy("origin").agg(
        defect, expr("sum(weight) AS weight")
    )
    return validated.where("defect IS NOT NULL")


def reassemble_segments(
    segments: DataFrame, max_block_bytes: int = MAX_BLOCK_BYTES
) -> DataFrame:
    """Reassemble segments (`path`, `headers`, `block`) into one record per origin.

    Segments may be in any order and span files. Each record takes the path and headers of its
    lowest-numbered segment, and identical segments are deduplicated. Missing or conflicting
    segments, a total length mismatch or a size over `max_block_bytes` produce a `defect`.
    """
    segments = spool(
        segments.selectExpr(
            "coalesce(headers['warc-segment-origin-id'], headers['warc-record-id'], '') AS origin",
            "try_cast(headers['warc-segment-number'] AS bigint) AS number",
            "try_cast(headers['warc-segment-total-length'] AS bigint) AS total",
            "length(block) AS length",
            "xxhash64(block) AS checksum",
            "path",
            "headers",
            "block",
        )
    )
    validated = skew_aware_left_join(
        segments, _find_segment_defects(segments, max_block_bytes), ["origin"]
    )
    # array_join only accepts strings; casting to string and back preserves the bytes.
    grouped = validated.groupBy("origin", "defect").agg(
        expr("min_by(struct(path, headers), struct(number, path)) AS first"),
        expr(
            "collect_set(IF(defect IS NULL, struct(number, string(block) b), NULL)) AS parts"
        ),
    )
    return grouped.selectExpr(
        "first.path",
        "first.headers",
        "IF(defect IS NULL, binary(array_join(sort_array(parts).b, '')), NULL) AS block",
        "defect",
    )


def read_records(archives: DataFrame) -> DataFrame:
    """Read logical records (`path`, `headers`, `block`, `defect`) from files (`path`, `length`).

    Header names are lowercased. A truncated or corrupt file yields the records before the error,
    plus one row with the defect "damaged archive". Empty input gives no rows.
    """
    num_files, size = archives.agg(count("*"), expr("coalesce(sum(length), 0)")).first()
    num_tasks = max(
        2 * archives.sparkSession.sparkContext.defaultParallelism, size // _TASK_BYTES
    )
    files = archives.select("path").repartition(max(1, min(num_files, num_tasks)))
    schema = StructType.fromDDL(_RECORD_SCHEMA)

    def scan(segments: bool) -> DataFrame:
        return files.mapInArrow(
            partial(_scan, segments, to_arrow_schema(schema)), schema
        )

    return scan(segments=False).unionByName(reassemble_segments(scan(segments=True)))


def decode_chunks(body: bytes) -> bytes | None:
    """Decode a chunked HTTP body, dropping extensions and trailers. Return None if malformed."""
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if not (terminator := _LINE_END.match(body, end)):
            break
        chunks.append(body[size_line.end() : end])
        position = terminator.end()
    return None


def _has_digest_mismatch(declared_digest: str | None, *contents: bytes) -> bool:
    """Return True if a SHA-1 digest (Base32 or hex) is declared and matches none of `contents`."""
    algorithm, _, value = (declared_digest or "").upper().partition(":")
    digests = (hashlib.sha1(content).digest() for content in contents)
    return algorithm == "SHA1" and all(
        value not in (base64.b32encode(digest).decode(), digest.hex().upper())
        for digest in digests
    )


def _decode_response(response: dict | None) -> dict:
    if response is None:
        return {}
    block = response["block"]
    if not (
        (status := _STATUS.match(block)) and (header_end := _HEAD_END.search(block))
    ):
        return {"defect": "not an HTTP response"}
    body = block[header_end.end() :]
    payload = (
        decode_chunks(body) if _CHUNKED.search(block, 0, header_end.start()) else body
    )
    if payload is None:
        return {"status": int(status[1]), "defect": "broken chunks"}
    # Crawlers differ on whether the digest is computed before or after decoding.
    if _has_digest_mismatch(response["digest"], payload, body):
        return {"status": int(status[1]), "defect": "wrong payload digest"}
    return {"status": int(status[1]), "payload": payload}


def read_captures(archives: DataFrame) -> DataFrame:
    """Read responses, revisits and all records with a defect from files (`path`, `length`).

    Columns: `record_id`, `record_type`, `url`, `refers_to`, `headers`, `status`, `payload` and
    `defect`. The payload has chunked transfer encoding removed and is verified against its declared
    SHA-1. It is null for defective records and for revisits, which `resolve_revisits` can populate.
    """
    records = read_records(archives).withColumn(
        "record_type", col("headers")["warc-type"]
    )
    decode_udf = elementwise_udf(
        _decode_response, "status int, payload binary, defect string"
    )
    response = expr("""IF(record_type = 'response' AND defect IS NULL,
        struct(block, headers['warc-payload-digest'] AS digest), NULL)""")
    return (
        records.where("record_type IN ('response', 'revisit') OR defect IS NOT NULL")
        .withColumn("http", decode_udf(response))
        .selectExpr(
            "headers['warc-record-id'] AS record_id",
            "record_type",
            "headers['warc-target-uri'] AS url",
            "IF(record_type = 'revisit', headers['warc-refers-to'], NULL) AS refers_to",
            "headers",
            "http.status",
            "http.payload",
            "coalesce(defect, http.defect) AS defect",
        )
    )


def resolve_revisits(captures: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each revisit's `columns` from the valid response it refers to, or else set a defect.

    The captures are written to scratch storage once, so omit the payload if a digest is enough.
    """
    captures = spool(captures)
    reference_counts = captures.groupBy("refers_to").agg(row_count("weight"))
    originals = (
        captures.where("record_type = 'response' AND defect IS NULL")
        .select(
            col("record_id").alias("refers_to"), struct(*columns).alias("_original")
        )
        .join(reference_counts, "refers_to")
        .dropDuplicates(["refers_to"])
    )
    is_revisit = col("record_type") == "revisit"
    resolved = {
        c: when(is_revisit, col("_original")[c]).otherwise(col(c)) for c in columns
    }
    orphan_defect = when(is_revisit & isnull("_original"), "original not found")
    return (
        skew_aware_left_join(captures, originals, ["refers_to"])
        .withColumns({**resolved, "defect": coalesce("defect", orphan_defect)})
        .drop("_original")
    )
