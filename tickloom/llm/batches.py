"""Helpers for running vectorised code in Spark tasks on blocks of text with bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

BLOCK_BYTES = 2**20

TextFunction = Callable[[Column | str], Column]


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Slice non-null texts into consecutive blocks, exceeding ``block_bytes`` by at most one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [
        *np.flatnonzero(np.diff(end_offsets // block_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def make_text_udf(
    func: Callable[[pa.Array], object], return_type: str, block_bytes: int = BLOCK_BYTES
) -> TextFunction:
    """Create an Arrow UDF from ``func``, which maps a block of texts to one value per text.

    Nulls are passed as empty strings, and invalid UTF-8 is replaced with U+FFFD.

    Args:
        func: Returns an Arrow array or a sequence, with structs represented as tuples.
        return_type: The UDF's return type, as a DDL string.
        block_bytes: Approximate number of bytes of text passed to each ``func`` call.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.fill_null("")
            for block in iter_block_slices(texts, block_bytes):
                yield pa.array(func(texts[block]), arrow_type)

    udf = F.arrow_udf(apply, return_type)
    return lambda text: udf(F.make_valid_utf8(text))


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield each output batch as a list of columns."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches):
        for columns in func(batches):
            if columns:
                yield pa.record_batch(columns, schema=arrow_schema)

    apply.__name__ = func.__name__
    return df.mapInArrow(apply, schema)


def iter_rows(
    batches: Iterator[pa.RecordBatch], chunk_size: int = 512
) -> Iterator[tuple]:
    """Yield a partition's rows as Python tuples, converting ``chunk_size`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, chunk_size))
            )


def batch_row_groups(
    groups: Iterable[Iterable[tuple]], block_size: int
) -> Iterator[list[tuple]]:
    """Combine row groups into batches without splitting a group, and yield each batch's columns.

    A batch is flushed once the total length of the values in its last column reaches ``block_size``.
    """
    rows, size = [], 0
    for group in groups:
        for row in group:
            rows.append(row)
            size += len(row[-1])
        if size >= block_size:
            yield list(zip(*rows))
            rows, size = [], 0
    if rows:
        yield list(zip(*rows))
