"""Readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.models.registry import DetectorRegistry
from flowlens.sources.tables import repartition_small_source
from flowlens.streaming.replay import Replay

# Arrival timestamp column that orders each table when it is replayed as a stream.
_ARRIVAL_COLUMNS = {
    "packets": "received_at",
    "flow_messages": "appended_at",
    "record_messages": "appended_at",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(_table_path(data_dir, table))


def read_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flow topic as a batch DataFrame."""
    return repartition_small_source(read_table(spark, data_dir, "flow_messages"))


def open_detector_registry(spark: SparkSession, data_dir: str) -> DetectorRegistry:
    return DetectorRegistry(spark, _table_path(data_dir, "detectors"))


def replay_table(
    spark: SparkSession, data_dir: str, table: str, deliveries: int
) -> Replay:
    """Create a ``Replay`` that uses a stored table as a streaming source."""
    return Replay(
        spark, _table_path(data_dir, table), _ARRIVAL_COLUMNS[table], deliveries
    )


def _table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"
