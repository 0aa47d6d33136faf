"""Queries that run a streaming job over a stored table and return the job's output.

By default the job processes the whole table as its backlog. When ``deliveries`` is greater than one, the table is
replayed in that many batches and the job is stopped and restarted between them. The result is the same.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from flowlens.jobs.train import train_detector
from flowlens.models.components import Projection
from flowlens.models.registry import DetectorRegistry
from flowlens.operators.cleaning import finite_rows
from flowlens.operators.flows import FlowMeter
from flowlens.plans.inputs import read_table, replay_table, open_detector_registry
from flowlens.plans.messages import read_published
from flowlens.schema import (
    APPLICATION,
    BASIC_FEATURES,
    FEATURES,
    LABEL,
    ORIGIN_COLUMNS,
    to_ddl,
    get_flow_types,
)
from flowlens.sources.storage import scratch_folder
from flowlens.sources.tables import append_part, read_parts
from flowlens.sources.topics import LATEST, FolderTopic
from flowlens.streaming import landing, monitoring, scoring
from flowlens.streaming.flows import (
    FlowSink,
    FlowStream,
    read_packet_stream,
    create_table_sink,
    create_topic_sink,
)
from flowlens.streaming.replay import Replay, split_by_arrival
from flowlens.streaming.sinks import ConsoleSink, FileSink, Schedule, SummaryTable

logger = logging.getLogger(__name__)

_PREDICTION_COLUMNS = ("anomaly_probability", "prediction")


def stream_flow_features(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Aggregate the packet stream into flows with all 42 features, emitting each flow once it has ended."""
    replay = replay_table(spark, data_dir, "packets", deliveries)
    for is_last in replay.deliver():
        _meter_packets(
            spark, replay, FlowMeter(), create_table_sink(replay.output), is_last
        )
    return read_parts(
        spark,
        replay.output,
        to_ddl(get_flow_types("flow_id", *ORIGIN_COLUMNS, *FEATURES)),
    )


def stream_publish_live_flows(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Run a live producer that publishes each completed flow with its application and basic features."""
    replay = replay_table(spark, data_dir, "packets", deliveries)
    topic = FolderTopic(replay.output)
    for is_last in replay.deliver():
        _meter_packets(
            spark,
            replay,
            FlowMeter(statistics=False, application=True),
            create_topic_sink(topic),
            is_last,
        )
    return read_published(spark, topic, [*ORIGIN_COLUMNS, APPLICATION, *BASIC_FEATURES])


def stream_detect_from_packets(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Run the streaming pipeline end to end: one job publishes flows built from packets, and another scores them."""
    replay = replay_table(spark, data_dir, "packets", deliveries)
    topic = FolderTopic(f"{replay.folder}/topic")
    registry = open_detector_registry(spark, data_dir)
    scoring_schedule = Schedule(f"{replay.folder}/scorer-checkpoint", interval=None)
    passthrough_columns = ["flow_id", *ORIGIN_COLUMNS]
    for is_last in replay.deliver():
        _meter_packets(spark, replay, FlowMeter(), create_topic_sink(topic), is_last)
        scoring.score_stream(
            spark,
            topic,
            registry,
            FileSink(replay.output),
            scoring_schedule,
            carry=passthrough_columns,
        ).awaitTermination()
    return scoring.read_verdicts(spark, replay.output, passthrough_columns).select(
        *passthrough_columns, *_PREDICTION_COLUMNS
    )


def stream_ingest(spark: SparkSession, data_dir: str, deliveries: int = 1) -> DataFrame:
    """Ingest the ``record_messages`` topic into JSON files."""
    replay = replay_table(spark, data_dir, "record_messages", deliveries)
    replay.run(
        lambda: landing.ingest_records(
            spark, replay.topic, replay.output, replay.schedule
        )
    )
    return landing.read_records(spark, replay.output)


def stream_archive_flows(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Archive the flow topic by day, quarantine corrupt messages, and return audit counts covering every message."""
    replay = replay_table(spark, data_dir, "flow_messages", deliveries)
    replay.run(
        lambda: landing.archive_flows(
            spark, replay.topic, replay.output, replay.schedule
        )
    )
    return landing.audit_archive(landing.read_archive(spark, replay.output))


def stream_score(spark: SparkSession, data_dir: str, deliveries: int = 1) -> DataFrame:
    """Score every flow message with the latest detector."""
    predictions_df = _score_messages(
        spark, data_dir, open_detector_registry(spark, data_dir), deliveries
    )
    return predictions_df.select(
        "message_id", "is_corrupt", "n_filled", LABEL, *_PREDICTION_COLUMNS
    )


def stream_score_to_console(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Score as in ``stream_score``, printing each micro-batch's first rows and saving all predictions."""
    replay = replay_table(spark, data_dir, "flow_messages", deliveries)
    registry = open_detector_registry(spark, data_dir)
    replay.run(
        lambda: scoring.score_stream(
            spark, replay.topic, registry, ConsoleSink(replay.output), replay.schedule
        )
    )
    predictions_df = read_parts(spark, replay.output, to_ddl(scoring.PREDICTION_TYPES))
    return predictions_df.select(
        "message_id", "is_corrupt", "n_filled", LABEL, *_PREDICTION_COLUMNS
    )


def train_then_stream_score(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Train and save a detector, then score the flow messages in a separate job given only the model path."""
    model_path = scratch_folder(spark, "detectors")
    train_detector(
        read_table(spark, data_dir, "labelled_flows"),
        DetectorRegistry(spark, model_path),
    )
    predictions_df = _score_messages(
        spark, data_dir, DetectorRegistry(spark, model_path), deliveries
    )
    return predictions_df.select("message_id", "n_filled", LABEL, *_PREDICTION_COLUMNS)


def stream_score_from_latest(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Score messages starting from the topic's end offsets at the time the latest detector was saved.

    The backlog is skipped. Later messages arrive in ``deliveries`` batches, each while the job is stopped.
    """
    registry = open_detector_registry(spark, data_dir)
    messages_df = read_table(spark, data_dir, "flow_messages")
    replay_dir = scratch_folder(spark, "replay")
    topic = FolderTopic(f"{replay_dir}/topic")
    sink = FileSink(f"{replay_dir}/output")
    schedule = Schedule(f"{replay_dir}/checkpoint", interval=None)
    is_backlog = f"appended_at <= timestamp_micros({registry.newest().saved_at_us}L)"
    new_batches = split_by_arrival(
        messages_df.filter(f"NOT {is_backlog}"), "appended_at", deliveries
    )
    for batch_index, batch_df in enumerate(
        [messages_df.filter(is_backlog), *new_batches]
    ):
        append_part(batch_df, topic.path, f"delivery-{batch_index}")
        scoring.score_stream(
            spark, topic, registry, sink, schedule, start=LATEST
        ).awaitTermination()
    return scoring.read_verdicts(spark, sink.path).select(
        "message_id", "partition_no", "offset_no", *_PREDICTION_COLUMNS
    )


def stream_score_model_rollover(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Score each flow message with the detector that was active when the message was appended."""
    replay = replay_table(spark, data_dir, "flow_messages", deliveries)
    registry = open_detector_registry(spark, data_dir)
    replay.run(
        lambda: scoring.score_stream_with_rollover(
            spark, replay.topic, registry, replay.output, replay.schedule
        )
    )
    return scoring.read_rollover_verdicts(spark, replay.output).select(
        "message_id", "detector_id", *_PREDICTION_COLUMNS
    )


def stream_pca_project(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Project every flow message onto three principal components fitted on the labelled flows."""
    replay = replay_table(spark, data_dir, "flow_messages", deliveries)
    model_path = f"{replay.folder}/projection"
    sink = FileSink(replay.output)
    labelled_df = finite_rows(read_table(spark, data_dir, "labelled_flows"), FEATURES)
    Projection.fit(labelled_df, FEATURES).save(spark, model_path)
    replay.run(
        lambda: scoring.project_stream(
            spark, replay.topic, model_path, sink, replay.schedule
        )
    )
    return spark.read.schema(
        "message_id bigint, pc1 double, pc2 double, pc3 double"
    ).parquet(sink.path)


def stream_verdict_counts(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Count messages and anomalies in five-minute tumbling windows."""
    return _run_monitor(
        spark,
        data_dir,
        monitoring.verdict_counts(open_detector_registry(spark, data_dir).newest()),
        deliveries,
    )


def stream_detector_metrics(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Compute the latest detector's hourly accuracy and weighted F1 on labelled messages."""
    return _run_monitor(
        spark,
        data_dir,
        monitoring.detector_metrics(open_detector_registry(spark, data_dir).newest()),
        deliveries,
    )


def stream_fill_counts(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Count the values filled with defaults per feature and day."""
    return _run_monitor(spark, data_dir, monitoring.fill_counts(), deliveries)


def stream_quartiles_approx(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Compute approximate hourly quartiles of the five volume features."""
    return _run_monitor(spark, data_dir, monitoring.volume_quartiles(), deliveries)


def _meter_packets(
    spark: SparkSession, replay: Replay, meter: FlowMeter, sink: FlowSink, is_last: bool
) -> None:
    stream = FlowStream(
        read_packet_stream(spark, replay.source), sink, replay.schedule, meter
    )
    if is_last:
        stream.run_to_end()
        logger.info(
            "the packet stream has ended; %d late packets are in %s",
            stream.late_packets,
            stream.late_path,
        )
    else:
        stream.start().awaitTermination()


def _score_messages(
    spark: SparkSession, data_dir: str, registry: DetectorRegistry, deliveries: int
) -> DataFrame:
    replay = replay_table(spark, data_dir, "flow_messages", deliveries)
    replay.run(
        lambda: scoring.score_stream(
            spark, replay.topic, registry, FileSink(replay.output), replay.schedule
        )
    )
    return scoring.read_verdicts(spark, replay.output)


def _run_monitor(
    spark: SparkSession, data_dir: str, monitor: monitoring.Monitor, deliveries: int
) -> DataFrame:
    replay = replay_table(spark, data_dir, "flow_messages", deliveries)
    table = SummaryTable(spark, replay.output)
    replay.run(lambda: monitor.start(spark, replay.topic, table, replay.schedule))
    return table.read()
