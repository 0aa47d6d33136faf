"""Helpers for Parquet tables, intermediate results and DataFrames built from local Python data."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from flowlens.sources.storage import Folder, scratch_folder

_MIN_REPARTITION_BYTES = 2 * 2**20
_TARGET_BYTES_PER_CORE = 32 * 2**20


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate a batch DataFrame's input size in bytes from plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def repartition_small_source(
    rows: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Repartition expensive-to-parse rows across all cores if the source is too small to use them all.

    A few highly compressed megabytes are read by a single task and can be slow to parse. Large sources already
    have enough partitions and are never shuffled.

    Args:
        source: The batch DataFrame used to estimate the input size. Defaults to ``rows``.
    """
    source = rows if source is None else source
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        source.isStreaming
        or not _MIN_REPARTITION_BYTES
        < estimate_source_bytes(source)
        < num_cores * _TARGET_BYTES_PER_CORE
    ):
        return rows
    return rows.repartition(num_cores) if len(source.inputFiles()) < num_cores else rows


def repartition_by_size(
    rows: DataFrame, partition_key: Column, total_bytes: int, max_partition_bytes: int
) -> DataFrame:
    """Repartition by key across all cores, up to roughly ``max_partition_bytes`` per partition. Skip small inputs."""
    if total_bytes <= _MIN_REPARTITION_BYTES:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        num_cores * math.ceil(total_bytes / (num_cores * max_partition_bytes)),
        partition_key,
    )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it. Fails if the path exists."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared working folder and read it back, computing it once and truncating its lineage."""
    return write_table(rows, f"{scratch_folder(rows.sparkSession, prefix)}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on local disk within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def append_part(rows: DataFrame, path: str, part: str) -> None:
    """Atomically append rows to a table as a named part. Idempotent: does nothing if the part already exists."""
    folder = Folder(rows.sparkSession, path)
    if not folder.exists(part):
        staging_name = folder.new_name("_staged")
        rows.write.parquet(folder.child(staging_name))
        folder.reveal(staging_name, part)


def read_parts(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a table written by ``append_part``. The table may be empty if a schema is provided."""
    reader = spark.read.option("recursiveFileLookup", True)
    return (reader.schema(schema) if schema else reader).parquet(path)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up existing and new files, regardless of their modification time."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parts(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream."""
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)
    )


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Convert Python rows to an Arrow table using a Spark DDL schema."""
    struct_type = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow. The data is embedded in the plan, so no job runs."""
    return spark.createDataFrame(
        to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialize a small Arrow table to Parquet bytes, avoiding the overhead of a Spark job."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    return buffer.getvalue().to_pybytes()
