"""DuckDB batch queries for the expected output of the streaming jobs once all input is processed."""

from flowlens.plans.cleaning_sql import FEATURE_NAMES, FEATURE_VALUES
from flowlens.plans.flows_sql import ORIGIN, flow_records_sql
from flowlens.plans.messages_sql import (
    DECODED_MESSAGES,
    FILLED_MESSAGES,
    parse_members_sql,
)
from flowlens.plans.scoring_sql import f1_per_class_sql, scored

_ON_TIME_PACKETS = (
    "(SELECT * FROM packets WHERE epoch_us(received_at) <= (ts_ms + 600000) * 1000)"
)
_PREDICTION_COLUMNS = "anomaly_probability, prediction"
_SCORED_MESSAGES = scored(FILLED_MESSAGES)
_ACTIVE_DETECTOR = """(
    SELECT detector_id FROM detectors WHERE saved_at <= appended_at ORDER BY saved_at DESC, detector_id DESC LIMIT 1)"""


def _window_start_sql(seconds: int) -> str:
    return f"make_timestamp(epoch_us(sent_at) // {seconds * 1_000_000} * {seconds * 1_000_000})"


_LABELLED_BY_HOUR = f"(SELECT *, {_window_start_sql(3600)} AS hour_start FROM {_SCORED_MESSAGES} WHERE label != 'unknown')"

STREAM_FLOW_FEATURES_SQL = (
    f"SELECT * EXCLUDE (application_name) FROM ({flow_records_sql(_ON_TIME_PACKETS)})"
)
STREAM_DETECT_FROM_PACKETS_SQL = f"SELECT flow_id, {ORIGIN}, {_PREDICTION_COLUMNS} FROM {scored(f'({STREAM_FLOW_FEATURES_SQL})')}"
STREAM_INGEST_SQL = f"""
    SELECT message_id, CASE WHEN members['id'].kind LIKE '%BIGINT' THEN try_cast(members['id'].text AS INT) END AS id,
        members['value'].text AS value
    FROM {parse_members_sql("record_messages")}"""
STREAM_ARCHIVE_FLOWS_SQL = f"""
    SELECT partition_no, {_window_start_sql(86400)}::DATE AS sent_date,
        count(*) FILTER (WHERE NOT is_corrupt) AS archived_rows, count(*) FILTER (WHERE is_corrupt) AS quarantined_rows,
        min(offset_no) AS first_offset, max(offset_no) AS last_offset
    FROM {parse_members_sql("flow_messages")} GROUP BY ALL"""
STREAM_SCORE_SQL = f"SELECT message_id, is_corrupt, n_filled, label, {_PREDICTION_COLUMNS} FROM {_SCORED_MESSAGES}"
STREAM_SCORE_FROM_LATEST_SQL = f"""
    SELECT message_id, partition_no, offset_no, {_PREDICTION_COLUMNS} FROM {_SCORED_MESSAGES} WHERE appended_at > saved_at"""
STREAM_SCORE_MODEL_ROLLOVER_SQL = f"""
    SELECT message_id, detector_id, {_PREDICTION_COLUMNS} FROM {scored(FILLED_MESSAGES, _ACTIVE_DETECTOR)}"""
STREAM_VERDICT_COUNTS_SQL = f"""
    SELECT {_window_start_sql(300)} AS window_start, count(*) AS message_count,
        count(*) FILTER (WHERE prediction = 'ANOMALY') AS anomaly_count,
        count(*) FILTER (WHERE is_corrupt) AS corrupt_count, anomaly_count / message_count AS anomaly_rate
    FROM {_SCORED_MESSAGES} GROUP BY window_start"""
STREAM_DETECTOR_METRICS_SQL = f"""
    SELECT hour_start, sum(support)::BIGINT AS message_count, sum(hits) / sum(support) AS accuracy,
        sum(f1 * support) / sum(support) AS weighted_f1
    FROM {f1_per_class_sql(_LABELLED_BY_HOUR, "hour_start")} GROUP BY hour_start"""
STREAM_FILL_COUNTS_SQL = f"""
    WITH cells AS (
        SELECT {_window_start_sql(86400)}::DATE AS sent_date, is_corrupt, coalesce(map_keys(members), []) AS sent_keys,
            unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_VALUES}) AS x
        FROM {DECODED_MESSAGES})
    SELECT sent_date, feature, count(*) AS message_count, count(*) FILTER (WHERE is_corrupt) AS corrupt_count,
        count(*) FILTER (WHERE NOT is_corrupt AND NOT list_contains(sent_keys, feature)) AS absent_count,
        count(*) FILTER (WHERE list_contains(sent_keys, feature) AND (x IS NULL OR isnan(x))) AS unusable_count,
        (corrupt_count + absent_count + unusable_count) / message_count AS fill_rate
    FROM cells GROUP BY sent_date, feature"""
