"""Flow feature names, ordering and data types, shared by extraction, training and scoring."""

from collections.abc import Mapping

from flowlens.functions.sql import quote_identifier

# The 42 flow features in vector order. Saved detectors reference them by index, so the order must not change.
BASIC_FEATURES = (
    "protocol",
    "src2dst_packets",
    "dst2src_packets",
    "src2dst_bytes",
    "dst2src_bytes",
    "bidirectional_duration_ms",
)
SIZE_FEATURES = (
    "bidirectional_min_ps",
    "bidirectional_max_ps",
    "bidirectional_mean_ps",
    "bidirectional_stddev_ps",
    "src2dst_max_ps",
    "src2dst_min_ps",
    "src2dst_mean_ps",
    "src2dst_stddev_ps",
    "dst2src_max_ps",
    "dst2src_min_ps",
    "dst2src_mean_ps",
    "dst2src_stddev_ps",
)
INTERARRIVAL_FEATURES = (
    "bidirectional_mean_piat_ms",
    "bidirectional_stddev_piat_ms",
    "bidirectional_max_piat_ms",
    "bidirectional_min_piat_ms",
    "src2dst_mean_piat_ms",
    "src2dst_stddev_piat_ms",
    "src2dst_max_piat_ms",
    "src2dst_min_piat_ms",
    "dst2src_mean_piat_ms",
    "dst2src_stddev_piat_ms",
    "dst2src_max_piat_ms",
    "dst2src_min_piat_ms",
)
FLAG_FEATURES = (
    "bidirectional_fin_packets",
    "bidirectional_syn_packets",
    "bidirectional_rst_packets",
    "bidirectional_psh_packets",
    "bidirectional_ack_packets",
    "bidirectional_urg_packets",
    "bidirectional_cwr_packets",
    "bidirectional_ece_packets",
    "src2dst_psh_packets",
    "dst2src_psh_packets",
    "src2dst_urg_packets",
    "dst2src_urg_packets",
)
STATISTIC_FEATURES = SIZE_FEATURES + INTERARRIVAL_FEATURES + FLAG_FEATURES
FEATURES = BASIC_FEATURES + STATISTIC_FEATURES
VOLUME_FEATURES = BASIC_FEATURES[1:]

# Bitmasks for the TCP flags byte.
TCP_FLAGS = {
    "fin": 1,
    "syn": 2,
    "rst": 4,
    "psh": 8,
    "ack": 16,
    "urg": 32,
    "ece": 64,
    "cwr": 128,
}

APPLICATION = "application_name"
UNKNOWN_APPLICATION = "Unknown"
# Preprocessing input columns: the features, with the application name as the second column.
MODEL_COLUMNS = (FEATURES[0], APPLICATION, *FEATURES[1:])

LABEL = "label"
BENIGN = "BENIGN"
ANOMALY = "ANOMALY"
UNKNOWN_LABEL = "unknown"

# Fill values for missing features at scoring time. Protocol 0 is valid, so a missing protocol is -1.
FEATURE_DEFAULTS = {**dict.fromkeys(FEATURES, 0.0), "protocol": -1.0}


def _feature_type(feature: str) -> str:
    if feature == "protocol":
        return "int"
    return "double" if "_mean_" in feature or "_stddev_" in feature else "bigint"


FEATURE_TYPES = {feature: _feature_type(feature) for feature in FEATURES}

# A flow's source (initiator), destination and start time.
ORIGIN_TYPES = {
    "src_ip": "string",
    "src_port": "int",
    "dst_ip": "string",
    "dst_port": "int",
    "first_seen_ms": "bigint",
}
ORIGIN_COLUMNS = tuple(ORIGIN_TYPES)

# Every column that a flow record may have.
FLOW_TYPES = {
    "flow_id": "bigint",
    **ORIGIN_TYPES,
    APPLICATION: "string",
    "requested_server_name": "string",
    **FEATURE_TYPES,
    "user_agent": "string",
    LABEL: "string",
}

PACKET_TYPES = {
    "packet_id": "bigint",
    "ts_ms": "bigint",
    "src_ip": "string",
    "dst_ip": "string",
    "src_port": "int",
    "dst_port": "int",
    "protocol": "int",
    "size": "int",
    "tcp_flags": "int",
    APPLICATION: "string",
    "received_at": "timestamp",
}

MESSAGE_TYPES = {
    "message_id": "bigint",
    "partition_no": "int",
    "offset_no": "bigint",
    "sent_at": "timestamp",
    "appended_at": "timestamp",
    "value": "binary",
}


def get_flow_types(*columns: str) -> dict[str, str]:
    """Return the data types of the given flow columns, preserving their order."""
    return {column: FLOW_TYPES[column] for column in columns}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(
        f"{quote_identifier(column)} {data_type}"
        for column, data_type in column_types.items()
    )
