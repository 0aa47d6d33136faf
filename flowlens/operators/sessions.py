"""Sessionize packets into flows.

A *connection* is a protocol and an unordered pair of (address, port) endpoints, called ``a`` and ``b``. A gap
longer than the idle timeout starts a new *session*. A session is split into *flows* at every multiple of the active
timeout after its start, so a flow is identified by its connection and the start of its window, ``window_ms``.

Traffic can be heavily skewed towards one connection, so a whole connection is never sorted in a single task.
Packets are only sorted within short time *slices*. State from preceding slices is joined in from a second, much
smaller table with one row per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.operators.slices import with_slices

# The hash is logically redundant, but as the leading sort column it resolves nearly every comparison.
CONNECTION_KEY = ("connection_hash", "protocol", "a_ip", "a_port", "b_ip", "b_port")

_ENDPOINTS = ("src_ip", "src_port", "dst_ip", "dst_port")
_FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class FlowLimits:
    """Flow timeouts and the slice duration used to partition a connection.

    ``slice_ms`` is the longest time span of a connection sorted by one task. It does not affect results.
    """

    idle_ms: int = 120_000
    active_ms: int = 1_800_000
    slice_ms: int = 120_000

    def __post_init__(self):
        if min(self.idle_ms, self.active_ms, self.slice_ms) <= 0:
            raise ValueError(f"flow limits must be positive: {self}")


def with_connection(packets: DataFrame) -> DataFrame:
    """Replace the endpoints of IP packets with the connection key and ``from_a``, true if ``a`` is the sender."""
    other_columns = [column for column in packets.columns if column not in _ENDPOINTS]
    return (
        packets.filter(
            "src_ip IS NOT NULL AND dst_ip IS NOT NULL AND protocol IS NOT NULL"
        )
        .selectExpr(
            *other_columns,
            "src_ip",
            "dst_ip",
            "nvl(src_port, 0) AS src_port",
            "nvl(dst_port, 0) AS dst_port",
        )
        .selectExpr(
            "*",
            "src_ip < dst_ip OR (src_ip = dst_ip AND src_port <= dst_port) AS from_a",
        )
        .selectExpr(
            *other_columns,
            "from_a",
            "IF(from_a, src_ip, dst_ip) AS a_ip",
            "IF(from_a, src_port, dst_port) AS a_port",
            "IF(from_a, dst_ip, src_ip) AS b_ip",
            "IF(from_a, dst_port, src_port) AS b_port",
        )
        .selectExpr(
            "*", "xxhash64(protocol, a_ip, a_port, b_ip, b_port) AS connection_hash"
        )
    )


def sessionize_packets(
    packets: DataFrame,
    limits: FlowLimits,
    key_columns: Sequence[str] = CONNECTION_KEY,
    prior_flows: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate packets and add each packet's flow window and inter-arrival times.

    ``packets`` is the output of ``with_connection``. The added columns are ``slice_no``, ``slice_row`` (the row number
    within the slice), ``window_ms``, ``gap_ms`` (the time since the flow's previous packet, null for its first)
    and ``side_gap_ms`` (the same, per direction).

    ``prior_flows`` holds summaries of flows that the packets may continue. Each must end before its connection's
    first packet in ``packets``.
    """
    # Cap slices at the idle timeout so that no gap within a slice can end a session.
    sliced_packets = with_slices(packets, min(limits.slice_ms, limits.idle_ms))
    slice_window = _slice_window_sql(key_columns)
    deduplicated = sliced_packets.selectExpr(
        "*",
        f"row_number() OVER ({slice_window}) AS slice_row",
        f"lag(packet_id) OVER ({slice_window}) AS previous_id",
        f"min(ts_ms) OVER ({slice_window} {_FRAME_BEFORE_CURRENT_ROW}) AS slice_first_ms",
        f"max(IF(from_a, ts_ms, NULL)) OVER ({slice_window} {_FRAME_BEFORE_CURRENT_ROW}) AS a_previous_ms",
        f"max(IF(from_a, NULL, ts_ms)) OVER ({slice_window} {_FRAME_BEFORE_CURRENT_ROW}) AS b_previous_ms",
    ).filter("NOT packet_id <=> previous_id")
    passthrough_columns = [*sliced_packets.columns, "slice_row"]
    return (
        deduplicated.join(
            _find_continuation_slices(sliced_packets, limits, key_columns, prior_flows),
            [*key_columns, "slice_no"],
            "left",
        )
        .selectExpr(
            *passthrough_columns,
            f"ts_ms - (ts_ms - coalesce(anchor_ms, slice_first_ms, ts_ms)) % {limits.active_ms} AS window_ms",
            "nvl(a_previous_ms, a_before_ms) AS a_ms",
            "nvl(b_previous_ms, b_before_ms) AS b_ms",
        )
        .selectExpr(
            "*", "greatest(a_ms, b_ms) AS any_ms", "IF(from_a, a_ms, b_ms) AS own_ms"
        )
        .selectExpr(
            *passthrough_columns,
            "window_ms",
            "IF(any_ms >= window_ms, ts_ms - any_ms, NULL) AS gap_ms",
            "IF(own_ms >= window_ms, ts_ms - own_ms, NULL) AS side_gap_ms",
        )
    )


def assign_flows(packets: DataFrame, limits: FlowLimits = FlowLimits()) -> DataFrame:
    """Assign a ``flow_id`` and ``direction`` to every IP packet.

    The flow ID is the ID of the flow's first packet, and that packet's sender is the flow's source.
    """
    sessionized = sessionize_packets(with_connection(packets), limits).selectExpr(
        "*",
        "IF(gap_ms IS NULL, packet_id, NULL) AS opener_id",
        "IF(gap_ms IS NULL, from_a, NULL) AS a_opened",
    )
    flow_window = f"PARTITION BY {', '.join(CONNECTION_KEY)}, window_ms"
    # Only a slice's first flow can have started before the slice, so there is at most one row per slice.
    continued_flows = (
        sessionized.groupBy(*CONNECTION_KEY, "slice_no", "window_ms")
        .agg(expr("max(opener_id) AS opener_id"), expr("max(a_opened) AS a_opened"))
        .selectExpr(
            "*",
            f"max(opener_id) OVER ({flow_window}) AS inherited_id",
            f"max(a_opened) OVER ({flow_window}) AS inherited_side",
        )
        .filter("opener_id IS NULL")
        .selectExpr(*CONNECTION_KEY, "slice_no", "inherited_id", "inherited_side")
    )
    running_window = f"{_slice_window_sql(CONNECTION_KEY)} {_FRAME_THROUGH_CURRENT_ROW}"
    return (
        sessionized.selectExpr(
            "*",
            f"last(opener_id, true) OVER ({running_window}) AS own_id",
            f"last(a_opened, true) OVER ({running_window}) AS own_side",
        )
        .join(continued_flows, [*CONNECTION_KEY, "slice_no"], "left")
        .selectExpr(
            "packet_id",
            "nvl(own_id, inherited_id) AS flow_id",
            "IF(from_a = nvl(own_side, inherited_side), 'src2dst', 'dst2src') AS direction",
        )
    )


def first_non_null_per_flow(
    packets: DataFrame,
    columns: Sequence[str],
    limits: FlowLimits = FlowLimits(),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per flow with ``within``, ``flow_id`` and the first non-null value of each of ``columns``.

    ``within`` lists extra key columns, so packets that differ in them belong to separate flows.
    """
    key_columns = [*CONNECTION_KEY, *within]
    # Only a flow's first packet and packets with a non-null value affect the aggregation.
    is_relevant = " OR ".join(
        ["gap_ms IS NULL", *(f"{column} IS NOT NULL" for column in columns)]
    )
    first_value_exprs = (
        f"min(nvl2({name}, struct(ts_ms, packet_id, {name}), NULL)).{name} AS {name}"
        for name in columns
    )
    return (
        sessionize_packets(with_connection(packets), limits, key_columns)
        .filter(is_relevant)
        .groupBy(*key_columns, "window_ms")
        .agg(
            expr("max(IF(gap_ms IS NULL, packet_id, NULL)) AS flow_id"),
            *map(expr, first_value_exprs),
        )
        .select(*within, "flow_id", *columns)
    )


def _slice_window_sql(key_columns: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(key_columns)}, slice_no ORDER BY ts_ms, packet_id"


def _find_continuation_slices(
    sliced_packets: DataFrame,
    limits: FlowLimits,
    key_columns: Sequence[str],
    prior_flows: DataFrame | None,
) -> DataFrame:
    """Return slices that continue a session, with a flow window boundary and each endpoint's previous send time."""
    slice_summaries = sliced_packets.groupBy(*key_columns, "slice_no").agg(
        expr("min(ts_ms) AS first_ms"),
        expr("max(IF(from_a, ts_ms, NULL)) AS a_last_ms"),
        expr("max(IF(from_a, NULL, ts_ms)) AS b_last_ms"),
        expr("bigint(NULL) AS window_ms"),
    )
    if prior_flows is not None:
        slice_summaries = slice_summaries.unionByName(
            prior_flows.selectExpr(
                *key_columns,
                "bigint(NULL) AS slice_no",
                "least(a_first_ms, b_first_ms) AS first_ms",
                "a_last_ms",
                "b_last_ms",
                "window_ms",
            )
        )
    connection_window = (
        f"PARTITION BY {', '.join(key_columns)} ORDER BY first_ms, slice_no"
    )
    return (
        slice_summaries.selectExpr(
            "*",
            f"max(a_last_ms) OVER ({connection_window} {_FRAME_BEFORE_CURRENT_ROW}) AS a_before_ms",
            f"max(b_last_ms) OVER ({connection_window} {_FRAME_BEFORE_CURRENT_ROW}) AS b_before_ms",
        )
        .selectExpr(
            "*",
            f"first_ms - greatest(a_before_ms, b_before_ms) <= {limits.idle_ms} AS continues",
        )
        .selectExpr(
            "*",
            f"max(nvl(window_ms, IF(continues, NULL, first_ms))) OVER ({connection_window} {_FRAME_THROUGH_CURRENT_ROW}) AS anchor_ms",
        )
        .filter("continues AND slice_no IS NOT NULL")
        .selectExpr(*key_columns, "slice_no", "anchor_ms", "a_before_ms", "b_before_ms")
    )
