"""Aggregate an unbounded packet stream into flows, emitting each flow once when it closes.

A packet is *late* if it was received more than the allowed lateness after its capture. Since packets arrive in
``received_at`` order, no future on-time packet can be older than the latest arrival time minus that lateness: the
*watermark*. Packets before the watermark are aggregated into flow summaries. The rest are buffered until it passes
them. Late packets, and any that arrive out of order behind the watermark, go to a separate table for ``FlowTable``.

Spark's keyed state would route all packets of a connection through a single task, and through Python. Instead, each
micro-batch runs the batch operator, which splits skewed connections. Buffered packets and open flow summaries are
persisted between micro-batches as Parquet directories inside the checkpoint.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flowlens.operators.flows import LAST_MS, FlowMeter
from flowlens.operators.messages import encode_messages
from flowlens.operators.sessions import with_connection
from flowlens.schema import PACKET_TYPES, to_ddl
from flowlens.session import run_concurrently
from flowlens.sources.snapshots import SnapshotStore
from flowlens.sources.tables import append_part, stream_parts
from flowlens.sources.topics import Topic
from flowlens.streaming.sinks import Schedule

logger = logging.getLogger(__name__)

DEFAULT_LATENESS_MS = 600_000

_AHEAD = "ahead"

# Receives closed flows and a batch name. After a restart, the same flows may be redelivered under the same name.
FlowSink = Callable[[DataFrame, str], None]


def create_table_sink(path: str) -> FlowSink:
    """Create a sink that appends flows to a table readable with ``tables.read_parts``."""
    return lambda flows, name: append_part(flows, path, name)


def create_topic_sink(topic: Topic) -> FlowSink:
    """Create a sink that publishes each flow as a message containing all its columns."""
    return lambda flows, name: topic.publish(encode_messages(flows), name)


def read_packet_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream packets from the directory where a collector writes Parquet files.

    If ``files_per_batch`` is set, each file must contain later arrivals than the files written before it.
    """
    return stream_parts(spark, path, to_ddl(PACKET_TYPES), files_per_batch)


@dataclass
class _Progress:
    batch_id: int = -1
    horizon_ms: int = -(2**62)  # The current watermark.
    late_packets: int = 0
    # Maps each directory of buffered packets to its latest packet timestamp.
    held: dict[str, int] = field(default_factory=dict)
    # Directory and schema of the latest flow summaries. Flows that had not ended by the watermark are still open.
    summaries: str | None = None
    summary_schema: dict | None = None
    is_closing: bool = False


class FlowStream:
    """Streaming job that aggregates packets into flows. A new instance resumes from an existing checkpoint.

    Args:
        late_path: Table for late packets, readable with ``tables.read_parts``. Defaults to a path in the checkpoint.
    """

    def __init__(
        self,
        packets: DataFrame,
        output: FlowSink,
        schedule: Schedule,
        meter: FlowMeter = FlowMeter(),
        lateness_ms: int = DEFAULT_LATENESS_MS,
        late_path: str | None = None,
    ):
        self.late_path = late_path or f"{schedule.checkpoint}/late-packets"
        self._packets = packets
        self._output = output
        self._schedule = schedule
        self._meter = meter
        self._lateness_ms = lateness_ms
        self._held_schema = self._keyed(packets).schema
        self._state = SnapshotStore(
            packets.sparkSession, f"{schedule.checkpoint}/open-flows"
        )
        self._state.require_settings(meter.settings)
        self._stream_id = schedule.stream_id(packets.sparkSession)

    @property
    def late_packets(self) -> int:
        """Total number of late packet rows since the stream first started."""
        return self._progress().late_packets

    def start(self) -> StreamingQuery:
        """Start or resume the stream. Stopping the query does not close open flows."""
        return self._start(self._schedule)

    def run_to_end(self) -> None:
        """Process the remaining data from a finished source, then close and emit all open flows."""
        self._start(replace(self._schedule, interval=None)).awaitTermination()
        progress = replace(self._progress(), is_closing=True)
        self._commit(progress)
        self._close(progress)

    def _start(self, schedule: Schedule) -> StreamingQuery:
        if (progress := self._progress()).is_closing:
            self._close(progress)
        return schedule.for_each_batch(self._packets, self._take_batch)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        progress = self._progress()
        if batch_id <= progress.batch_id:
            return
        progress.batch_id = batch_id
        # Persist the processing time of the first attempt so that a retried batch computes the same watermark.
        clock_file = f"clock-{batch_id:012}.json"
        now_ms = self._state.folder.remember(
            clock_file, lambda: time.time_ns() // 1_000_000
        )
        watermark_ms, late_df = self._hold(batch_df, progress, now_ms)
        ready_df = self._held(progress).filter(f"ts_ms < {watermark_ms}")
        summaries = self._meter.summarise(ready_df, self._open_flows(progress))
        writes = [partial(self._state.write, summaries, "summaries")]
        if late_df is not None:
            writes.append(
                partial(
                    append_part,
                    late_df,
                    self.late_path,
                    f"late-{self._stream_id}-{batch_id:012}",
                )
            )

        progress.horizon_ms = watermark_ms
        progress.summaries, *_ = run_concurrently(batch_df.sparkSession, *writes)
        progress.summary_schema = summaries.schema.jsonValue()
        expired_dirs = [
            name
            for name, max_ts_ms in progress.held.items()
            if max_ts_ms < watermark_ms
        ]
        progress.held = {
            name: max_ts_ms
            for name, max_ts_ms in progress.held.items()
            if name not in expired_dirs
        }
        self._emit(
            self._summaries(progress).filter(f"NOT {self._is_open(progress)}"),
            f"{batch_id:012}",
        )
        self._commit(progress, expired_dirs)
        self._state.folder.discard(clock_file)

    def _hold(
        self, batch_df: DataFrame, progress: _Progress, now_ms: int
    ) -> tuple[int, DataFrame | None]:
        """Buffer the batch and return the new watermark and the late packets, if any.

        The batch is scanned once, and rescanned only if it contains late or future-dated packets.
        """
        # The watermark only affects this check if the source delivers packets out of arrival order.
        received_ceil_ms = "unix_millis(received_at + INTERVAL 999 MICROSECONDS)"
        is_late = f"(ts_ms < greatest({received_ceil_ms} - {self._lateness_ms}, {progress.horizon_ms}))"
        is_future = f"(ts_ms > least({received_ceil_ms}, {now_ms}) + {self._lateness_ms} AND NOT {is_late})"
        has_valid_time = (
            f"NOT {is_future} AND {received_ceil_ms} <= {now_ms + self._lateness_ms}"
        )
        observation = Observation()
        observed_df = batch_df.observe(
            observation,
            expr(f"count_if{is_late} AS late"),
            expr(f"max(IF({is_future}, NULL, ts_ms)) AS last_ms"),
            expr(f"max(IF({is_future}, ts_ms, NULL)) AS last_ahead_ms"),
            expr(
                f"max(IF({has_valid_time}, unix_millis(received_at), NULL)) - {self._lateness_ms} AS horizon_ms"
            ),
        )
        batch_dir = self._state.write(
            self._keyed(observed_df.filter(f"NOT {is_late} AND NOT {is_future}")),
            "arrived",
        )
        metrics = {
            name: value for name, value in observation.get.items() if value is not None
        }
        progress.held[batch_dir] = metrics.get("last_ms", progress.horizon_ms - 1)

        if metrics["late"]:
            progress.late_packets += metrics["late"]
            logger.info(
                "%d late packets set aside, %d so far",
                metrics["late"],
                progress.late_packets,
            )
        if "last_ahead_ms" in metrics:
            # Future-dated packets may wait for years. Compact them into one directory so they don't block cleanup.
            future_dirs = {
                name: progress.held.pop(name)
                for name in list(progress.held)
                if name.startswith(_AHEAD)
            }
            pending_df = self._state.read(future_dirs, self._held_schema).filter(
                f"ts_ms >= {progress.horizon_ms}"
            )
            name = self._state.write(
                pending_df.unionByName(self._keyed(batch_df.filter(is_future))), _AHEAD
            )
            progress.held[name] = max([metrics["last_ahead_ms"], *future_dirs.values()])
        watermark_ms = max(
            progress.horizon_ms, metrics.get("horizon_ms", progress.horizon_ms)
        )
        return watermark_ms, batch_df.filter(is_late) if metrics["late"] else None

    def _close(self, progress: _Progress) -> None:
        if progress.summaries:
            remaining_df = self._meter.summarise(
                self._held(progress), self._open_flows(progress)
            )
            self._emit(remaining_df, f"{progress.batch_id:012}-end")
        self._commit(replace(progress, held={}, summaries=None, is_closing=False))

    def _keyed(self, packets: DataFrame) -> DataFrame:
        return self._meter.needed_columns(with_connection(packets))

    def _held(self, progress: _Progress) -> DataFrame:
        return self._state.read(progress.held, self._held_schema).filter(
            f"ts_ms >= {progress.horizon_ms}"
        )

    def _summaries(self, progress: _Progress) -> DataFrame:
        return self._state.read(
            [progress.summaries], StructType.fromJson(progress.summary_schema)
        )

    def _open_flows(self, progress: _Progress) -> DataFrame | None:
        return (
            self._summaries(progress).filter(self._is_open(progress))
            if progress.summaries
            else None
        )

    def _is_open(self, progress: _Progress) -> str:
        """Return a SQL predicate matching flows whose session a packet at the watermark could still extend."""
        return f"({LAST_MS} >= {progress.horizon_ms - self._meter.limits.idle_ms})"

    def _emit(self, summaries: DataFrame, batch_suffix: str) -> None:
        self._output(
            self._meter.records(summaries), f"flows-{self._stream_id}-{batch_suffix}"
        )

    def _progress(self) -> _Progress:
        return _Progress(**(self._state.latest() or {}))

    def _commit(self, progress: _Progress, expired_dirs: Sequence[str] = ()) -> None:
        """Commit a progress snapshot, listing newly expired directories so they are cleaned up along with it."""
        self._state.commit(
            asdict(progress),
            filter(None, [progress.summaries, *progress.held, *expired_dirs]),
        )
