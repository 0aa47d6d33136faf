"""Triggers, checkpoint settings and sinks for streaming queries."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flowlens.functions.sql import quote_identifiers
from flowlens.session import temporary_conf
from flowlens.sources.reports import print_preview, print_rows
from flowlens.sources.snapshots import SnapshotStore
from flowlens.sources.storage import Folder, scratch_scope
from flowlens.sources.tables import append_part, read_parts

DEFAULT_INTERVAL = "2 seconds"


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger. If ``interval`` is None, the job processes all available data and stops."""

    checkpoint: str
    interval: str | None = DEFAULT_INTERVAL

    def stream_id(self, spark: SparkSession) -> str:
        """Return an ID persisted in the checkpoint, used to distinguish batches from jobs that share an output."""
        return Folder(spark, self.checkpoint).remember(
            "stream-id.json", lambda: uuid.uuid4().hex
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` on each micro-batch. A restart may replay the last batch.

        Intermediate tables created by ``process_batch`` are removed after each batch.
        """
        return self.start(
            stream_df.writeStream.outputMode(mode).foreachBatch(
                scratch_scope()(process_batch)
            )
        )


class Sink(Protocol):
    """Output destination for an append-only stream."""

    def start(self, stream_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start writing the stream."""


@dataclass(frozen=True)
class FileSink:
    """Append rows to files. Spark's metadata log ensures that readers of ``path`` see every row exactly once."""

    path: str
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()

    def start(self, stream_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        writer = stream_df.writeStream.format(self.file_format).option(
            "path", self.path
        )
        return schedule.start(
            writer.partitionBy(*self.partition_by) if self.partition_by else writer
        )


@dataclass(frozen=True)
class ConsoleSink:
    """Print every row untruncated. Unlike Spark's console sink, this never collects a whole batch on the driver.

    If ``keep_at`` is set, write all rows there for ``tables.read_parts`` and print only a preview of each batch.
    """

    keep_at: str | None = None

    def start(self, stream_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        stream_id = schedule.stream_id(stream_df.sparkSession)

        def print_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.keep_at is None:
                print_rows(f"Batch {batch_id}", batch_df)
            else:
                part_name = f"rows-{stream_id}-{batch_id:012}"
                append_part(batch_df, self.keep_at, part_name)
                stored_df = read_parts(
                    batch_df.sparkSession, f"{self.keep_at}/{part_name}"
                )
                print_preview(f"Batch {batch_id}", stored_df, self.keep_at)

        return schedule.for_each_batch(stream_df, print_batch)


class SummaryTable:
    """A persisted table of streaming aggregates, upserted by key, typically with one row per time bucket.

    Args:
        state_partitions: Number of state store partitions, each of which is committed in every batch. Few are needed
            because partial aggregation has already reduced the messages to a few rows. Fixed at the first start.
    """

    def __init__(self, spark: SparkSession, path: str, state_partitions: int = 4):
        self._snapshots = SnapshotStore(spark, path)
        self._state_partitions = state_partitions

    def start(
        self, aggregates: DataFrame, key_cols: Sequence[str], schedule: Schedule
    ) -> StreamingQuery:
        """Start upserting a streaming aggregation. Updated rows contain full totals, so batch writes are idempotent."""
        if self._snapshots.latest() is None:
            self._snapshots.commit(
                {"folders": [], "schema": aggregates.schema.jsonValue()}
            )
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(quote_identifiers(key_cols))} ORDER BY _is_new DESC)"

        def upsert_batch(df: DataFrame, _batch_id: int) -> None:
            state = self._snapshots.latest()
            if state["folders"]:
                combined_df = df.selectExpr("*", "true AS _is_new").union(
                    self.read().selectExpr("*", "false")
                )
                df = (
                    combined_df.selectExpr("*", f"{rank_sql} AS _rank")
                    .filter("_rank = 1")
                    .drop("_is_new", "_rank")
                )
            state["folders"] = [self._snapshots.write(df, "rows")]
            self._snapshots.commit(state, state["folders"])

        with temporary_conf(
            aggregates.sparkSession,
            "spark.sql.shuffle.partitions",
            self._state_partitions,
        ):
            return schedule.for_each_batch(aggregates, upsert_batch, mode="update")

    def read(self) -> DataFrame:
        state = self._snapshots.latest()
        if state is None:
            raise FileNotFoundError(
                f"there is no summary table at {self._snapshots.folder.path}"
            )
        return self._snapshots.read(
            state["folders"], StructType.fromJson(state["schema"])
        )
