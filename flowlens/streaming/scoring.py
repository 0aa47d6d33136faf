"""Apply saved models to streaming flow messages. Messages are scored independently, so the jobs are stateless."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions.missing import is_infinite
from flowlens.functions.sql import quote_identifiers, any_of
from flowlens.models.components import Projection
from flowlens.models.detector import Detector, batch_detectors, prediction_expr
from flowlens.models.registry import DetectorRegistry
from flowlens.operators.cleaning import build_column_conditions, fill_defaults
from flowlens.operators.messages import decode_flow_messages, get_decoded_types
from flowlens.schema import LABEL, MESSAGE_TYPES, to_ddl
from flowlens.sources.storage import Folder
from flowlens.sources.tables import append_part, read_parts
from flowlens.sources.topics import EARLIEST, Topic
from flowlens.streaming.sinks import Schedule, Sink

_ENVELOPE_TYPES = {
    column: data_type
    for column, data_type in MESSAGE_TYPES.items()
    if column != "value"
}
PREDICTION_TYPES = {
    **_ENVELOPE_TYPES,
    "is_corrupt": "boolean",
    "n_filled": "int",
    LABEL: "string",
    "detector_id": "bigint",
    "anomaly_probability": "double",
    "prediction": "string",
}


def prepare_model_input(
    messages: DataFrame, detectors: Sequence[Detector] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Decode messages, including the detectors' categorical columns and the ``carry`` columns, and impute defaults."""
    categorical_cols = [
        column for detector in detectors for column in detector.categorical
    ]
    return fill_defaults(
        decode_flow_messages(messages, extra=[*carry, *categorical_cols])
    )


def score_messages(
    messages: DataFrame, detector: Detector, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one prediction per message in a batch or streaming DataFrame.

    Corrupt messages are scored on default values only. ``is_corrupt`` and ``n_filled`` indicate prediction reliability.
    """
    scored_df = detector.score(prepare_model_input(messages, [detector], carry))
    return scored_df.selectExpr(*PREDICTION_TYPES, *quote_identifiers(carry))


def score_stream(
    spark: SparkSession,
    topic: Topic,
    registry: DetectorRegistry,
    sink: Sink,
    schedule: Schedule,
    start: str = EARLIEST,
    carry: Sequence[str] = (),
) -> StreamingQuery:
    """Load the latest detector, failing if none exists, and append a prediction for every message to the sink.

    Args:
        start: Starting offset for the first run, which determines whether the topic's backlog is read or skipped.
        carry: Flow columns, such as endpoints or features, to pass through to the output.
    """
    detector = registry.newest()
    return sink.start(
        score_messages(
            topic.subscribe(spark, schedule.checkpoint, start), detector, carry
        ),
        schedule,
    )


def read_verdicts(
    spark: SparkSession, path: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Read the predictions that ``score_stream`` wrote to a Parquet ``FileSink``."""
    return spark.read.schema(
        to_ddl(PREDICTION_TYPES | get_decoded_types(carry))
    ).parquet(path)


def score_stream_with_rollover(
    spark: SparkSession,
    topic: Topic,
    registry: DetectorRegistry,
    path: str,
    schedule: Schedule,
    start: str = EARLIEST,
) -> StreamingQuery:
    """Score each message with the detector active at its append time, loading new detectors without a restart.

    Detector selection does not depend on processing time, so a backlog gets the same predictions as it would have
    in real time. Use ``read_rollover_verdicts`` to read the output.
    """
    Folder(spark, path).create()
    stream_id = schedule.stream_id(spark)

    def score_batch(messages: DataFrame, batch_id: int) -> None:
        since_us = messages.selectExpr("unix_micros(min(appended_at))").first()[0]
        if since_us is not None:
            predictions = score_as_of_append_time(messages, registry.history(since_us))
            append_part(predictions, path, f"verdicts-{stream_id}-{batch_id:012}")

    return schedule.for_each_batch(
        topic.subscribe(spark, schedule.checkpoint, start), score_batch
    )


def read_rollover_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Read the predictions written by ``score_stream_with_rollover``."""
    return read_parts(spark, path, to_ddl(PREDICTION_TYPES))


def score_as_of_append_time(
    messages: DataFrame, history: Sequence[Detector]
) -> DataFrame:
    """Score each message with the latest detector in ``history`` as of its ``appended_at``; null if none existed."""
    when_clauses = (
        f"WHEN unix_micros(appended_at) >= {detector.saved_at_us}L THEN {detector.detector_id}"
        for detector in reversed(history)
    )
    active_detector_sql = f"CASE {' '.join(when_clauses)} END" if history else "NULL"
    assigned_df = messages.selectExpr(
        "*", f"bigint({active_detector_sql}) AS detector_id"
    )

    def score_with(
        detectors: Sequence[Detector], include_unassigned: bool
    ) -> DataFrame:
        cases = {
            f"detector_id = {detector.detector_id}": detector.probability()
            for detector in detectors
        }
        if include_unassigned:
            cases["detector_id IS NULL"] = "double(NULL)"
        flows = prepare_model_input(assigned_df.filter(any_of(cases)), detectors)
        probability_clauses = " ".join(
            f"WHEN {condition} THEN {value}" for condition, value in cases.items()
        )
        return (
            (detectors[0].encode(flows) if detectors else flows)
            .selectExpr("*", f"CASE {probability_clauses} END AS anomaly_probability")
            .selectExpr("*", f"{prediction_expr('anomaly_probability')} AS prediction")
            .selectExpr(*PREDICTION_TYPES)
        )

    scored_dfs = (
        score_with(detectors, i == 0)
        for i, detectors in enumerate(batch_detectors(history) or [[]])
    )
    return reduce(DataFrame.union, scored_dfs)


def project_stream(
    spark: SparkSession, topic: Topic, model_path: str, sink: Sink, schedule: Schedule
) -> StreamingQuery:
    """Load a saved projection and append each message's components, or nulls if any feature is infinite."""
    projection = Projection.load(spark, model_path)
    flows = prepare_model_input(topic.subscribe(spark, schedule.checkpoint))
    has_infinity = any_of(
        build_column_conditions(flows, is_infinite, projection.scaler.columns)
    )
    projected_df = projection.apply(
        flows.selectExpr("*", f"{has_infinity} AS has_infinity")
    )
    component_exprs = (
        f"IF(has_infinity, NULL, {name}) AS {name}" for name in projection.outputs
    )
    return sink.start(
        projected_df.selectExpr(*_ENVELOPE_TYPES, *component_exprs), schedule
    )
