"""Vectors of whole numbers, packed into bytes for the vector operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With up to 64 components below this, squared distances fit 64 bits.
COMPONENT_LIMIT = 1 << 27


def packed(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    data = np.ascontiguousarray(rows)
    width = data.shape[1] * data.itemsize
    ends = np.arange(len(data) + 1, dtype=np.int64) * width
    return pa.Array.from_buffers(pa.large_binary(), len(data), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def unpacked(column: pa.Array, dtype: str, width: int) -> np.ndarray:
    """The matrix whose rows :func:`packed` made one binary value each."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def whole_vectors(df: DataFrame, vector: str, scale: int, width: int) -> DataFrame:
    """``df`` with ``vector`` as ``width`` packed 32-bit numbers ``floor(scale * x)``.

    Rows are left out if their vector is null, has another width, or holds a
    component that is null, not finite, or reaches ``COMPONENT_LIMIT``.
    """
    schema = df.withColumn(vector, F.lit(b"")).schema

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(vector)
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(at)), width), False))
            parts = pc.list_flatten(batch.column(at)).cast(pa.float64()).to_numpy(zero_copy_only=False)
            values = np.floor(parts.reshape(-1, width) * scale)
            usable = (np.abs(values) < COMPONENT_LIMIT).all(axis=1)
            columns = [c.filter(pa.array(usable)) for c in batch.columns]
            columns[at] = packed(values[usable].astype("<i4")).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return df.mapInArrow(pack, schema)


def summed(sums: DataFrame, keys: list[str], width: int) -> list:
    """Rows ``(*keys, n, total)`` of partial ``(*keys, n, sums array<bigint>)``; the keys must have a fixed number of values."""
    total = F.array(*[F.sum(F.col("sums")[i]) for i in range(width)])
    return sums.groupBy(*keys).agg(F.sum("n").alias("n"), total.alias("total")).collect()
