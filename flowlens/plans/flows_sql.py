"""The flow queries in DuckDB SQL, using window functions ordered over each entire connection."""

from flowlens.schema import (
    BASIC_FEATURES,
    FEATURES,
    FLAG_FEATURES,
    INTERARRIVAL_FEATURES,
    ORIGIN_COLUMNS,
    SIZE_FEATURES,
    TCP_FLAGS,
)

ORIGIN = ", ".join(ORIGIN_COLUMNS)

_SCOPES = {
    "bidirectional": "true",
    "src2dst": "direction = 'src2dst'",
    "dst2src": "direction = 'dst2src'",
}
_STATISTICS = {"min": "min", "max": "max", "mean": "avg", "stddev": "stddev_samp"}


def _aggregate_sql(feature: str) -> str:
    scope, _, metric = feature.partition("_")
    filter_clause = f"FILTER (WHERE {_SCOPES[scope]})"
    kind, _, unit = metric.partition("_")
    if kind in _STATISTICS:
        return f"coalesce({_STATISTICS[kind]}({'size::BIGINT' if unit == 'ps' else f'{scope}_gap'}) {filter_clause}, 0)"
    if kind in TCP_FLAGS:
        return f"count(*) FILTER (WHERE {_SCOPES[scope]} AND tcp_flags & {TCP_FLAGS[kind]} != 0)"
    return {
        "packets": f"count(*) {filter_clause}",
        "bytes": f"coalesce(sum(size) {filter_clause}, 0)::BIGINT",
        "duration": "max(ts_ms) - min(ts_ms)",
    }[kind]


def assigned_packets_sql(packets: str) -> str:
    """Build SQL that adds the flow ID, direction and inter-arrival times to a table or subquery of packets."""
    return f"""
    WITH usable AS (
        SELECT DISTINCT * REPLACE (coalesce(src_port, 0) AS src_port, coalesce(dst_port, 0) AS dst_port)
        FROM {packets} WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND protocol IS NOT NULL
    ), keyed AS (
        SELECT *, src_port || ' ' || src_ip AS sender,
            list_sort([src_port || ' ' || src_ip, dst_port || ' ' || dst_ip]) AS ends
        FROM usable
    ), paused AS (
        SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY protocol, ends ORDER BY ts_ms, packet_id) AS pause FROM keyed
    ), sessions AS (
        SELECT *, max(CASE WHEN pause IS NULL OR pause > 120000 THEN ts_ms END)
            OVER (PARTITION BY protocol, ends ORDER BY ts_ms, packet_id) AS session_ms
        FROM paused
    ), directed AS (
        SELECT *, first_value(packet_id) OVER flow AS flow_id,
            CASE WHEN sender = first_value(sender) OVER flow THEN 'src2dst' ELSE 'dst2src' END AS direction
        FROM sessions
        WINDOW flow AS (
            PARTITION BY protocol, ends, session_ms, (ts_ms - session_ms) // 1800000 ORDER BY ts_ms, packet_id)
    )
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY flow_id ORDER BY ts_ms, packet_id) AS bidirectional_gap,
        ts_ms - lag(ts_ms) OVER one_way AS src2dst_gap, ts_ms - lag(ts_ms) OVER one_way AS dst2src_gap
    FROM directed WINDOW one_way AS (PARTITION BY flow_id, direction ORDER BY ts_ms, packet_id)"""


def flow_records_sql(packets: str) -> str:
    """Build SQL that aggregates a table or subquery of packets into flow records with all features."""
    endpoint_columns = ", ".join(
        f"max({column}) FILTER (WHERE packet_id = flow_id) AS {column}"
        for column in ("src_ip", "src_port", "dst_ip", "dst_port")
    )
    return f"""
    SELECT flow_id, {endpoint_columns}, min(ts_ms) AS first_seen_ms,
        coalesce(last(application_name ORDER BY ts_ms, packet_id) FILTER (WHERE application_name IS NOT NULL),
            'Unknown') AS application_name,
        max(protocol) AS protocol, {", ".join(f"{_aggregate_sql(feature)} AS {feature}" for feature in FEATURES[1:])}
    FROM ({assigned_packets_sql(packets)}) GROUP BY flow_id"""


FLOW_ASSIGN_SQL = (
    f"SELECT packet_id, flow_id, direction FROM ({assigned_packets_sql('packets')})"
)
FLOW_FEATURES_SQL = flow_records_sql("packets")
FLOW_VOLUME_SQL = (
    f"SELECT flow_id, {ORIGIN}, {', '.join(BASIC_FEATURES)} FROM ({FLOW_FEATURES_SQL})"
)
FLOW_SIZE_STATS_SQL = (
    f"SELECT flow_id, {', '.join(SIZE_FEATURES)} FROM ({FLOW_FEATURES_SQL})"
)
FLOW_INTERARRIVAL_STATS_SQL = (
    f"SELECT flow_id, {', '.join(INTERARRIVAL_FEATURES)} FROM ({FLOW_FEATURES_SQL})"
)
FLOW_FLAG_COUNTS_SQL = (
    f"SELECT flow_id, {', '.join(FLAG_FEATURES)} FROM ({FLOW_FEATURES_SQL})"
)
APPLICATION_TRAFFIC_SQL = f"""
    SELECT application_name, count(*) AS flow_count,
        sum(src2dst_packets + dst2src_packets)::BIGINT AS packet_count,
        sum(src2dst_bytes + dst2src_bytes)::BIGINT AS byte_count,
        100 * count(*) / sum(count(*)) OVER () AS percent
    FROM ({FLOW_FEATURES_SQL}) GROUP BY application_name"""
