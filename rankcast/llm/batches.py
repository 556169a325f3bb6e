"""Apply vectorized functions to Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankcast.session import limit_arrow_batches
from rankcast.sources.workspace import ship_package

# String bytes or list elements per slice. Temporary arrays can be tens of times this size.
SLICE_SIZE = 2 << 20


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    by: str = "text",
    size: int = SLICE_SIZE,
    gather: bool = False,
) -> DataFrame:
    """Slice rows by the size of column ``by`` and map each slice to output columns with ``func``.

    With ``gather``, small batches are coalesced up to ``size`` to amortize per-slice overhead.
    """
    ship_package(df.sparkSession)
    limit_arrow_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in split_batch(batch, by, size))
        for chunk in _coalesce_batches(chunks, by, size) if gather else chunks:
            yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def apply_sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    column: Column | str,
    kind: str,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply ``func`` to slices of ``column`` as an Arrow UDF with return type ``kind``."""
    ship_package(SparkSession.active())
    limit_arrow_batches(SparkSession.active())

    def run(batch: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(batch[bounds]) for bounds in _iter_slices(batch, size)]
        )
        release_memory()
        return results

    return F.arrow_udf(run, kind)(column)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, so idle workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for null."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def split_batch(batch: pa.RecordBatch, by: str, size: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with about ``size`` bytes or elements in column ``by``."""
    return (batch[bounds] for bounds in _iter_slices(batch[by], size))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], by: str, size: int
) -> Iterator[pa.RecordBatch]:
    def flush() -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer).combine_chunks()
        buffer.clear()
        return table.to_batches()[0]

    buffer, buffered_size = [], 0
    for batch in batches:
        batch_size = value_sizes(batch[by]).sum()
        if buffer and buffered_size + batch_size > size:
            buffered_size = 0
            yield flush()
        buffer.append(batch)
        buffered_size += batch_size
    if buffer:
        yield flush()


def _iter_slices(values: pa.Array, size: int) -> Iterator[slice]:
    split_points = np.flatnonzero(np.diff(np.cumsum(value_sizes(values)) // size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(values)])
    )
