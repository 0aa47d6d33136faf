"""The scoring queries in DuckDB SQL, which traverse each detector's stored decision tree level by level."""

from flowlens.plans.cleaning_sql import (
    ALL_FINITE,
    FEATURE_NAMES,
    FEATURE_VALUES,
    TRAINING_FLOWS,
    BINARY_LABEL,
)
from flowlens.plans.messages_sql import FILLED_MESSAGES, fill_features_sql
from flowlens.schema import STATISTIC_FEATURES

LATEST_DETECTOR = "(SELECT detector_id FROM detectors ORDER BY saved_at DESC, detector_id DESC LIMIT 1)"

_ALL_DETECTORS = "unnest((SELECT list(detector_id) FROM detectors))"
_MAX_DEPTH = 5
_SLOT = "nodes[here].slot + 1"
_NEXT_NODE = f"""CASE WHEN nodes[here].slot IS NULL THEN here
    WHEN CASE WHEN deviations[{_SLOT}] = 0 THEN 0 ELSE x[{_SLOT}] / deviations[{_SLOT}] END <= nodes[here].threshold
    THEN nodes[here].left_pos + 1 ELSE nodes[here].right_pos + 1 END"""


def scored(table: str, detector_id_expr: str = LATEST_DETECTOR) -> str:
    """Build SQL that scores a table or subquery with the detector selected by ``detector_id_expr``."""
    return f"""(
    WITH vectors AS MATERIALIZED (
        SELECT *, {FEATURE_VALUES} AS x, {detector_id_expr} AS detector_id FROM {table}
    ), leaves AS MATERIALIZED (
        SELECT * EXCLUDE (nodes, deviations, x),
            nodes[list_reduce(range({_MAX_DEPTH}), lambda here, step: {_NEXT_NODE}, 1)] AS leaf
        FROM vectors LEFT JOIN detectors USING (detector_id))
    SELECT *, leaf.anomaly_rows / (leaf.benign_rows + leaf.anomaly_rows) AS anomaly_probability,
        CASE WHEN anomaly_probability > 0.5 THEN 'ANOMALY' WHEN anomaly_probability <= 0.5 THEN 'BENIGN' END
            AS prediction
    FROM leaves)"""


def f1_per_class_sql(predictions: str, group_by: str) -> str:
    """Build SQL that computes support, precision, recall, F1 and true positives per group and true class."""
    return f"""(
    WITH verdicts AS (SELECT {group_by}, {BINARY_LABEL} AS label, prediction FROM {predictions}),
    truths AS (
        SELECT {group_by}, label, count(*) AS support, count(*) FILTER (WHERE label = prediction) AS hits
        FROM verdicts GROUP BY ALL
    ), guesses AS (SELECT {group_by}, prediction AS label, count(*) AS predicted FROM verdicts GROUP BY ALL)
    SELECT {group_by}, label, support, coalesce(hits / predicted, 0) AS "precision", hits / support AS recall,
        CASE WHEN hits > 0 THEN 2 / (predicted / hits + support / hits) ELSE 0 END AS f1, hits
    FROM truths LEFT JOIN guesses USING ({group_by}, label))"""


_PREDICTIONS = scored(TRAINING_FLOWS, _ALL_DETECTORS)
_WITHOUT_STATISTICS = f"""(
    SELECT * REPLACE ({", ".join(f"0 AS {feature}" for feature in STATISTIC_FEATURES)}) FROM {TRAINING_FLOWS})"""
_ANOMALY_AGGREGATES = """count(*) AS flow_count, count(*) FILTER (WHERE prediction = 'ANOMALY') AS anomaly_count,
    anomaly_count / flow_count AS anomaly_rate"""

SCORE_FLOWS_SQL = f"""
    SELECT flow_id, detector_id, n_filled, anomaly_probability, prediction FROM {scored(fill_features_sql("flows"))}"""
EXPORT_DETECTORS_SQL = f"""
    SELECT detector_id, flow_id, anomaly_probability, prediction
    FROM {scored(f"(FROM flows WHERE {ALL_FINITE})", _ALL_DETECTORS)}"""
ANOMALIES_BY_APPLICATION_SQL = f"""
    SELECT application_name, {_ANOMALY_AGGREGATES},
        count(DISTINCT src_ip) FILTER (WHERE prediction = 'ANOMALY') AS anomaly_sources
    FROM {scored(fill_features_sql("flows"))} GROUP BY application_name"""
DETECTOR_ACCURACY_SQL = f"""
    SELECT detector_id, count(*) AS flow_count,
        count(*) FILTER (WHERE label = 'BENIGN' AND prediction = 'BENIGN') AS benign_as_benign,
        count(*) FILTER (WHERE label = 'BENIGN' AND prediction = 'ANOMALY') AS benign_as_anomaly,
        count(*) FILTER (WHERE label != 'BENIGN' AND prediction = 'BENIGN') AS anomaly_as_benign,
        count(*) FILTER (WHERE label != 'BENIGN' AND prediction = 'ANOMALY') AS anomaly_as_anomaly,
        (benign_as_benign + anomaly_as_anomaly) / flow_count AS accuracy
    FROM {_PREDICTIONS} GROUP BY detector_id"""
DETECTOR_WEIGHTED_F1_SQL = f"""
    SELECT * EXCLUDE (hits), sum(f1 * support) OVER detector / sum(support) OVER detector AS weighted_f1
    FROM {f1_per_class_sql(_PREDICTIONS, "detector_id")} WINDOW detector AS (PARTITION BY detector_id)"""
DETECTION_BY_ATTACK_TYPE_SQL = f"SELECT detector_id, label, {_ANOMALY_AGGREGATES} FROM {_PREDICTIONS} GROUP BY detector_id, label"
MISSING_STATISTICS_IMPACT_SQL = f"""
    SELECT detector_id, count(*) AS flow_count,
        count(*) FILTER (WHERE whole = 'ANOMALY' AND basic = 'BENIGN') AS alarms_lost,
        count(*) FILTER (WHERE whole = 'BENIGN' AND basic = 'ANOMALY') AS alarms_gained,
        avg((whole = truth)::INT) AS accuracy_full, avg((basic = truth)::INT) AS accuracy_basic
    FROM (SELECT flow_id, detector_id, {BINARY_LABEL} AS truth, prediction AS whole FROM {_PREDICTIONS})
    JOIN (SELECT flow_id, detector_id, prediction AS basic FROM {scored(_WITHOUT_STATISTICS, _ALL_DETECTORS)})
        USING (flow_id, detector_id)
    GROUP BY detector_id"""
TRAIN_SERVE_FEATURE_SHIFT_SQL = f"""
    WITH trained AS (
        SELECT feature, avg(x) AS train_mean,
            CASE WHEN count(*) > 1 AND min(x) = max(x) THEN 0 ELSE stddev_samp(x) END AS train_deviation
        FROM (SELECT unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_VALUES}) AS x FROM {TRAINING_FLOWS})
        GROUP BY feature
    ), served AS (
        SELECT feature, avg(x) FILTER (WHERE isfinite(x)) AS served_mean
        FROM (SELECT unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_VALUES}) AS x FROM {FILLED_MESSAGES})
        GROUP BY feature)
    SELECT *, (served_mean - train_mean) / nullif(train_deviation, 0) AS scaled_shift
    FROM (SELECT unnest({FEATURE_NAMES}) AS feature)
    LEFT JOIN trained USING (feature) LEFT JOIN served USING (feature)"""
