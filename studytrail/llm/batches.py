"""Utilities for processing Arrow batches and ragged NumPy arrays in Python workers."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from studytrail.session import session_settings, register_pickle_by_value

register_pickle_by_value(__name__)

_ARROW_BATCH_SIZE = 64


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap Arrow batches at 2 MB, since the JVM and Python both hold copies of each."""
    return session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"})


def elementwise_udf(
    func: Callable, return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to each value of a column."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(values: pa.Array) -> pa.Array:
        # Convert in small chunks to limit the memory overhead of Python objects.
        chunks = (
            values[i : i + _ARROW_BATCH_SIZE]
            for i in range(0, len(values), _ARROW_BATCH_SIZE)
        )
        results = [
            pa.array(map(func, chunk.to_pylist()), arrow_type) for chunk in chunks
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark as nondeterministic so Spark doesn't inline it into a later filter and evaluate it twice.
    return arrow_udf(apply, data_type).asNondeterministic()


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most `max_size`. An oversized item gets its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        cutoff = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, side="right")
        )
        stop = max(cutoff, start + 1)
        yield slice(start, stop)
        start = stop


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each one that differs from the previous."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def index_in_run(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of consecutive equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(np.where(is_run_start(values), indices, 0))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
