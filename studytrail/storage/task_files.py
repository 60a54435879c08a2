"""Read and write individual files inside Spark tasks using PyArrow file systems.

Spark's file source skips empty files and names that start with an underscore, and its writers
cannot set output file names. Folders must be fully qualified URIs, including the scheme.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext

from studytrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

LISTING_SCHEMA = "file_path string, modified_at timestamp_ntz, size_bytes bigint"
WRITTEN_SCHEMA = "file_path string, size_bytes bigint"

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_COPY_CHUNK_BYTES = 8 << 20


def resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to an Arrow file system and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([\w+.-]+):(?://([^/]*))?(.*)", folder
    ).groups("")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )


def list_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each `file_path` folder non-recursively. Subfolders have a null timestamp and size."""
    file_system, root = resolve_file_system(folder)
    for batch in batches:
        for subfolder in batch["file_path"].to_pylist():
            entries = file_system.get_file_info(
                fs.FileSelector(posixpath.join(root, subfolder))
            )
            files = [entry for entry in entries if entry.is_file]
            folders = [
                entry for entry in entries if entry.type == fs.FileType.Directory
            ]
            relative_paths = [
                posixpath.relpath(entry.path, root) for entry in files + folders
            ]
            null_padding = [None] * len(folders)
            modified_times = [entry.mtime_ns // 1000 for entry in files] + null_padding
            yield pa.record_batch(
                {
                    "file_path": pa.array(relative_paths, "string"),
                    "modified_at": pa.array(modified_times, pa.timestamp("us")),
                    "size_bytes": pa.array(
                        [entry.size for entry in files] + null_padding, "int64"
                    ),
                }
            )


def read_files(folder: str, file_paths: pa.Array) -> pa.Array:
    """Read the binary contents of each file. Paths are relative to `folder`."""
    file_system, root = resolve_file_system(folder)
    contents = []
    for file_path in file_paths.to_pylist():
        with file_system.open_input_stream(
            f"{root}/{file_path}", compression=None
        ) as stream:
            contents.append(stream.read())
    return pa.array(contents, pa.binary())


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Buffer]]:
    """Concatenate each batch's chunks by file and yield (file path, buffer) pairs."""
    file_path = None
    for batch in batches:
        file_starts = pc.indices_nonzero(batch["file_path"].is_valid()).to_pylist()
        offsets = sorted({0, *file_starts})
        chunks = pa.ListArray.from_arrays(
            [*offsets, len(batch)], batch["content"].cast(pa.binary())
        )
        for start_path, content in zip(
            batch["file_path"].take(offsets), pc.binary_join(chunks, b"")
        ):
            file_path = start_path.as_py() if start_path.is_valid else file_path
            yield file_path, content.as_buffer()


def _write_atomically(
    file_system: fs.FileSystem, target_path: str, chunks: Iterable
) -> int:
    """Write to a temporary file and rename it, so a task retry cannot leave a truncated file."""
    temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}.tmp"
    with file_system.open_output_stream(temp_path) as stream:
        size = sum(map(stream.write, chunks))
    file_system.move(temp_path, target_path)
    return size


def write_files(
    folder: str, batches: Iterator[pa.RecordBatch], fragments: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Write `content` chunks in order, starting a new file at each non-null `file_path`.

    Chunks before the first path belong to a file started by another task. They are written to the
    `fragments` folder under this task's partition ID and reported with a null path.
    """
    file_system, root = resolve_file_system(folder)
    make_folder = cache(file_system.create_dir)
    sizes = {}
    for file_path, group in groupby(_runs(batches), key=itemgetter(0)):
        chunks = map(itemgetter(1), group)
        if file_path is None:
            fragment_location = resolve_file_system(
                f"{fragments}/{TaskContext.get().partitionId()}"
            )
            sizes[None] = _write_atomically(*fragment_location, chunks)
        elif {"", ".", ".."} & set(file_path.split("/")):
            raise ValueError(f"{file_path!r} is not a path inside the output folder")
        else:
            make_folder(posixpath.dirname(f"{root}/{file_path}"))
            sizes[file_path] = _write_atomically(
                file_system, f"{root}/{file_path}", chunks
            )
    yield pa.record_batch(
        {
            "file_path": pa.array(sizes, "string"),
            "size_bytes": pa.array(sizes.values(), "int64"),
        }
    )


def _read_prefix_chunks(uri: str, size: int) -> Iterator[bytes]:
    file_system, path = resolve_file_system(uri)
    with file_system.open_input_file(path) as file:
        for offset in range(0, size, _COPY_CHUNK_BYTES):
            yield file.read_at(min(_COPY_CHUNK_BYTES, size - offset), offset)


def stitch_files(
    folder: str, fragments: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append the (task, size) fragments in `rest` to the first `size_bytes` of each `file_path`."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        target_uri = f"{folder}/{row['file_path']}"
        readers = [
            _read_prefix_chunks(f"{fragments}/{frag['task']}", frag["size"])
            for frag in row["rest"]
        ]
        chunks = chain(_read_prefix_chunks(target_uri, row["size_bytes"]), *readers)
        size = _write_atomically(*resolve_file_system(target_uri), chunks)
        yield pa.record_batch({"file_path": [row["file_path"]], "size_bytes": [size]})
