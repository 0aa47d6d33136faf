"""Replay stored data through a streaming job, for backfills and restart testing."""

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowlens.sources.storage import Folder, scratch_folder
from flowlens.sources.tables import append_part
from flowlens.sources.topics import FolderTopic
from flowlens.streaming.sinks import Schedule


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_parts: int
) -> list[DataFrame]:
    """Split rows into equal-width ranges of a non-null timestamp column, in chronological order."""
    min_us, max_us = df.selectExpr(
        f"unix_micros(min({arrival_col}))", f"unix_micros(max({arrival_col}))"
    ).first()
    if min_us is None:
        return [df]
    bounds = [
        f"timestamp_micros({min_us + (max_us + 1 - min_us) * i // num_parts}L)"
        for i in range(num_parts + 1)
    ]
    return [
        df.filter(f"{arrival_col} >= {start} AND {arrival_col} < {end}")
        for start, end in pairwise(bounds)
    ]


class Replay:
    """Expose a stored table as a streaming ``source``, with a fresh checkpoint and output directory.

    With a single delivery, the job reads the table in place. Otherwise, the table is split into ``deliveries`` time
    ranges on ``arrival_col``, which are copied to a new directory one at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        arrival_col: str,
        deliveries: int = 1,
    ):
        if not Folder(spark, table_path).exists():
            raise FileNotFoundError(f"there is no table to replay at {table_path}")
        self._spark = spark
        self._table = table_path
        self._arrival = arrival_col
        self._deliveries = deliveries
        self.folder = scratch_folder(spark, "replay")
        self.source = table_path if deliveries == 1 else f"{self.folder}/source"
        self.topic = FolderTopic(self.source)
        self.output = f"{self.folder}/output"
        self.schedule = Schedule(f"{self.folder}/checkpoint", interval=None)
        Folder(spark, self.output).create()

    def deliver(self) -> Iterator[bool]:
        """Make each delivery available in the source, then yield whether it was the last one."""
        if self._deliveries == 1:
            yield True
            return
        parts = split_by_arrival(
            self._spark.read.parquet(self._table), self._arrival, self._deliveries
        )
        for part_number, part_df in enumerate(parts, 1):
            append_part(part_df, self.source, f"delivery-{part_number}")
            yield part_number == len(parts)

    def run(self, start_job: Callable[[], StreamingQuery]) -> None:
        """Restart the job after each delivery and wait for it to process the available data."""
        for _ in self.deliver():
            start_job().awaitTermination()
