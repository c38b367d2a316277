"""Utilities for processing Arrow batches within a task using bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_RECORD_BATCH_SIZE = 256


def map_records(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, converted in small chunks to bound memory."""
    return map_batches(df, lambda batches: func(_iter_records(batches)), schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``map_records``, but ``func`` receives Arrow batches."""
    record_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(batches: Batches) -> Batches:
        for results in batched(func(batches), _RECORD_BATCH_SIZE):
            yield pa.RecordBatch.from_struct_array(pa.array(results, record_type))

    return df.mapInArrow(process_partition, schema)


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition. Each Python worker deserializes it only once."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def coalesce_batches(batches: Batches, target_bytes: int) -> Batches:
    """Concatenate consecutive batches, flushing whenever the buffer reaches ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_weight``; oversized items get their own slice."""
    cumulative_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(weights):
        upper_bound = cumulative_weights[start] - weights[start] + max_weight
        stop = max(
            start + 1, int(np.searchsorted(cumulative_weights, upper_bound, "right"))
        )
        yield slice(start, stop)
        start = stop


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair into a single array."""
    indices = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    indices += np.arange(len(indices))
    return indices


def _iter_records(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _RECORD_BATCH_SIZE):
            columns = batch.slice(start, _RECORD_BATCH_SIZE).columns
            yield from zip(*(column.to_pylist() for column in columns), strict=True)
