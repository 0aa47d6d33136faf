"""Time-series metrics for monitoring the flow stream and the detector.

Each monitor aggregates batch or streaming messages by ``sent_at``. There is no watermark, so late messages are always
counted. The state is a few numbers per time bucket, so it grows with elapsed time rather than traffic volume.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions.json_text import object_keys
from flowlens.functions.missing import is_missing
from flowlens.functions.sql import array_of_strings, text
from flowlens.functions.times import (
    HOUR_SECONDS,
    MINUTE_SECONDS,
    period_start,
    utc_date,
)
from flowlens.models.detector import Detector
from flowlens.operators.cleaning import binarize_label, build_column_conditions
from flowlens.operators.messages import decode_flow_messages
from flowlens.operators.metrics import compute_binary_metrics
from flowlens.operators.quantiles import (
    approximate_quartiles,
    feature_name_sql,
    unpivot_finite_values,
)
from flowlens.schema import ANOMALY, FEATURES, LABEL, UNKNOWN_LABEL, VOLUME_FEATURES
from flowlens.sources.topics import Topic
from flowlens.streaming.scoring import score_messages
from flowlens.streaming.sinks import Schedule, SummaryTable


class Monitor(NamedTuple):
    """A message aggregation and the key columns of its result."""

    aggregate: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]

    def start(
        self, spark: SparkSession, topic: Topic, table: SummaryTable, schedule: Schedule
    ) -> StreamingQuery:
        return table.start(
            self.aggregate(topic.subscribe(spark, schedule.checkpoint)),
            self.key,
            schedule,
        )


def verdict_counts(
    detector: Detector, window_seconds: int = 5 * MINUTE_SECONDS
) -> Monitor:
    """Create a monitor that counts messages, anomalies and corrupt messages per window."""

    def aggregate(messages: DataFrame) -> DataFrame:
        return (
            score_messages(messages, detector)
            .groupBy(expr(f"{period_start('sent_at', window_seconds)} AS window_start"))
            .agg(
                expr("count(*) AS message_count"),
                expr(f"count_if(prediction = '{ANOMALY}') AS anomaly_count"),
                expr("count_if(is_corrupt) AS corrupt_count"),
            )
            .selectExpr("*", "anomaly_count / message_count AS anomaly_rate")
        )

    return Monitor(aggregate, ("window_start",))


def detector_metrics(detector: Detector) -> Monitor:
    """Create a monitor for hourly accuracy and weighted F1 on messages with a ground-truth label."""

    def aggregate(messages: DataFrame) -> DataFrame:
        labelled = score_messages(messages, detector).filter(
            f"{LABEL} != {text(UNKNOWN_LABEL)}"
        )
        hourly = binarize_label(labelled).selectExpr(
            "*", f"{period_start('sent_at', HOUR_SECONDS)} AS hour_start"
        )
        metrics = compute_binary_metrics(hourly, ["hour_start"])
        return metrics.selectExpr(
            "hour_start", "row_count AS message_count", "accuracy", "weighted_f1"
        )

    return Monitor(aggregate, ("hour_start",))


def fill_counts() -> Monitor:
    """Create a monitor that counts values imputed with defaults during scoring, by day, feature and cause."""

    def aggregate(messages: DataFrame) -> DataFrame:
        flows = decode_flow_messages(
            messages.selectExpr("sent_at", "value", "string(value) AS json")
        )
        missing_flags = (
            f"array({', '.join(build_column_conditions(flows, is_missing, FEATURES))})"
        )
        # Only messages with missing values are parsed again, to distinguish absent keys from invalid values.
        absent_keys = (
            f"array_except({array_of_strings(FEATURES)}, {object_keys('json')})"
        )
        return (
            flows.selectExpr(
                f"{utc_date('sent_at')} AS sent_date",
                "is_corrupt",
                "json",
                f"{missing_flags} AS missing",
            )
            .selectExpr(
                "*",
                f"IF(NOT is_corrupt AND array_contains(missing, true), {absent_keys}, array()) AS absent",
            )
            .selectExpr("*", "posexplode(missing) AS (slot, is_filled)")
            .groupBy("sent_date", "slot")
            .agg(
                expr("count(*) AS message_count"),
                expr("count_if(is_corrupt) AS corrupt_count"),
                expr(
                    f"count_if(is_filled AND array_contains(absent, {feature_name_sql(FEATURES)})) AS absent_count"
                ),
                expr("count_if(is_filled) AS filled_count"),
            )
            .selectExpr(
                "sent_date",
                f"{feature_name_sql(FEATURES)} AS feature",
                "message_count",
                "corrupt_count",
                "absent_count",
                "filled_count - corrupt_count - absent_count AS unusable_count",
                "filled_count / message_count AS fill_rate",
            )
        )

    return Monitor(aggregate, ("sent_date", "feature"))


def volume_quartiles(rank_error: float = 0.01) -> Monitor:
    """Create a monitor for the hourly min, max and approximate quartiles of the five raw volume features."""

    def aggregate(messages: DataFrame) -> DataFrame:
        flows = decode_flow_messages(messages, VOLUME_FEATURES)
        values = unpivot_finite_values(
            flows,
            VOLUME_FEATURES,
            f"{period_start('sent_at', HOUR_SECONDS)} AS hour_start",
        )
        quartiles = approximate_quartiles(values, ["hour_start", "slot"], rank_error)
        return quartiles.selectExpr(
            "hour_start",
            f"{feature_name_sql(VOLUME_FEATURES)} AS feature",
            "* EXCEPT (hour_start, slot)",
        )

    return Monitor(aggregate, ("hour_start", "feature"))
