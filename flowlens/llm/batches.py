"""Apply NumPy and Arrow functions to text columns in batches of about one megabyte."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowlens.functions.rows import unique_column_name
from flowlens.functions.sql import quote_identifier
from flowlens.shipping import ship_package

# Bounds worker memory: intermediate arrays take roughly 40 times the size of the input text.
SLICE_BYTES = 2**20

# Maps column names to Arrow arrays or values convertible to Arrow arrays.
Columns = Mapping[str, Any]


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quote_identifier(name))


def text_column(name: str) -> Column:
    """Cast a column to a string that Python can decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a numeric list array. Null lists are treated as empty."""
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        pc.list_value_length(lists).fill_null(0).to_numpy(),
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(values: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Split an array of strings or numeric lists into slices of about ``slice_bytes`` bytes."""
    if pa.types.is_list(values.type):
        return bounded_slices(
            8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64),
            slice_bytes,
        )
    return bounded_slices(pc.binary_length(values).fill_null(0).to_numpy(), slice_bytes)


def with_arrow_columns(
    df: DataFrame, compute: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` on slices of the inputs, passed as Arrow arrays.

    The first input determines the slice size. Columns that are not inputs stay in the JVM. A computed column
    replaces any existing column with the same name.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in slice_by_bytes(arrays[0], SLICE_BYTES):
                yield _to_record_batch(
                    compute(*(array[row_slice] for array in arrays)), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in every filter on its result.
    compute_udf = arrow_udf(compute_batches, spark_schema).asNondeterministic()
    result_col = unique_column_name("_computed", df)
    input_struct = struct(*(col.alias(f"_{index}") for index, col in enumerate(inputs)))
    result_df = df.withColumn(result_col, compute_udf(input_struct))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's record batches, producing any number of rows matching ``schema``."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(cols, arrow_schema) for cols in transform(batches)
        ),
        schema,
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``slice_bytes`` bytes in its ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], slice_bytes):
            yield batch[row_slice]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )
