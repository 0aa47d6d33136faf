"""Synthetic packets and pcap files, plus a brute-force reference implementation of flow aggregation."""

import ipaddress
import random
import statistics
import struct
from collections import defaultdict
from itertools import pairwise

from flowlens.operators.sessions import FlowLimits
from flowlens.schema import FEATURES, PACKET_TYPES, TCP_FLAGS
from flowlens.sources.tables import create_local_dataframe
from tests.support import create_df

CLIENT = {
    "src_ip": "10.0.0.9",
    "src_port": 40000,
    "dst_ip": "10.0.0.1",
    "dst_port": 443,
}
SERVER = {
    "src_ip": "10.0.0.1",
    "src_port": 443,
    "dst_ip": "10.0.0.9",
    "dst_port": 40000,
}
SHORT_LIMITS = FlowLimits(idle_ms=20, active_ms=70, slice_ms=8)


def create_packet(packet_id, ts_ms, sender=CLIENT, **overrides) -> dict:
    defaults = {
        "protocol": 6,
        "size": 100,
        "tcp_flags": None,
        "application_name": None,
        "received_at": ts_ms * 1000,
    }
    return {"packet_id": packet_id, "ts_ms": ts_ms, **sender, **defaults, **overrides}


def create_packets_df(spark, packets):
    return create_df(spark, packets, PACKET_TYPES)


def generate_packets(seed: int, count: int = 1500) -> list[dict]:
    """Generate random packets for ``SHORT_LIMITS``, skewed towards one connection.

    Includes timestamp ties, duplicates, nulls, late arrivals and timestamps on both sides of the epoch.
    """
    rng = random.Random(seed)
    packet_ids = rng.sample(range(-count, count), count)
    packets = []
    for packet_id in packet_ids:
        edge_case_connection = {
            "src_ip": rng.choice(["a", "a", "b", "", None]),
            "dst_ip": rng.choice(["a", "b"]),
            "src_port": rng.choice([0, 1, None]),
            "dst_port": rng.choice([0, 1, None]),
            "protocol": rng.choice([6, 6, 6, 17, None]),
        }
        ts_ms = rng.randrange(-1000, 1000)
        packets.append(
            create_packet(
                packet_id,
                ts_ms,
                size=rng.choice([60, 60, 1500, rng.randrange(9000)]),
                tcp_flags=rng.choice([None, rng.randrange(256)]),
                application_name=rng.choice([None, None, "TLS", "DNS", ""]),
                received_at=(ts_ms + rng.choice([0, 0, 0, 5, 40, 41, 700])) * 1000,
            )
            | rng.choice(
                [
                    CLIENT,
                    SERVER,
                    edge_case_connection,
                    edge_case_connection,
                    edge_case_connection,
                    edge_case_connection,
                ]
            )
        )
    return packets + rng.sample(packets, count // 10)


def split_into_flows(packets, limits=FlowLimits()) -> list[list[dict]]:
    packets_by_connection = defaultdict(list)
    for packet in sorted(
        {packet["packet_id"]: packet for packet in packets}.values(),
        key=lambda p: (p["ts_ms"], p["packet_id"]),
    ):
        if None not in (packet["src_ip"], packet["dst_ip"], packet["protocol"]):
            endpoints = {
                "src": (packet["src_ip"], packet["src_port"] or 0),
                "dst": (packet["dst_ip"], packet["dst_port"] or 0),
            }
            packets_by_connection[
                packet["protocol"], frozenset(endpoints.values())
            ].append(packet | endpoints)
    flows = defaultdict(list)
    for connection_key, connection_packets in packets_by_connection.items():
        session_start_ms = previous_ts_ms = connection_packets[0]["ts_ms"]
        for packet in connection_packets:
            if packet["ts_ms"] - previous_ts_ms > limits.idle_ms:
                session_start_ms = packet["ts_ms"]
            previous_ts_ms = packet["ts_ms"]
            flows[
                connection_key,
                session_start_ms,
                (packet["ts_ms"] - session_start_ms) // limits.active_ms,
            ].append(packet)
    return list(flows.values())


def expected_flows(packets, limits=FlowLimits()) -> list[dict]:
    return [
        _build_flow_record(flow_packets)
        for flow_packets in split_into_flows(packets, limits)
    ]


def _build_flow_record(packets) -> dict:
    first_packet = packets[0]
    features = {
        "protocol": first_packet["protocol"],
        "bidirectional_duration_ms": packets[-1]["ts_ms"] - first_packet["ts_ms"],
    }
    packets_by_direction = {
        "bidirectional": packets,
        "src2dst": [
            packet for packet in packets if packet["src"] == first_packet["src"]
        ],
        "dst2src": [
            packet for packet in packets if packet["src"] != first_packet["src"]
        ],
    }
    for direction, direction_packets in packets_by_direction.items():
        sizes = [packet["size"] for packet in direction_packets]
        inter_arrival_ms = [
            current["ts_ms"] - previous["ts_ms"]
            for previous, current in pairwise(direction_packets)
        ]
        features |= {
            f"{direction}_packets": len(direction_packets),
            f"{direction}_bytes": sum(sizes),
        }
        for metric, values in (("ps", sizes), ("piat_ms", inter_arrival_ms)):
            features[f"{direction}_min_{metric}"] = min(values, default=0)
            features[f"{direction}_max_{metric}"] = max(values, default=0)
            features[f"{direction}_mean_{metric}"] = statistics.fmean(values or [0])
            features[f"{direction}_stddev_{metric}"] = (
                statistics.stdev(values) if len(values) > 1 else 0.0
            )
        for flag, mask in TCP_FLAGS.items():
            features[f"{direction}_{flag}_packets"] = sum(
                bool((packet["tcp_flags"] or 0) & mask) for packet in direction_packets
            )
    app_names = [
        "Unknown",
        *(
            packet["application_name"]
            for packet in packets
            if packet["application_name"] is not None
        ),
    ]
    return {
        "flow_id": first_packet["packet_id"],
        **dict(
            zip(
                ("src_ip", "src_port", "dst_ip", "dst_port"),
                first_packet["src"] + first_packet["dst"],
                strict=True,
            )
        ),
        "first_seen_ms": first_packet["ts_ms"],
        "application_name": app_names[-1],
        **{feature: features[feature] for feature in FEATURES},
    }


def tcp(src_port, dst_port, flags=16, payload=b"", options=b"") -> bytes:
    header_words = 5 + len(options) // 4
    return (
        struct.pack(
            ">HHIIBBHHH", src_port, dst_port, 0, 0, header_words << 4, flags, 0, 0, 0
        )
        + options
        + payload
    )


def udp(src_port, dst_port, payload=b"") -> bytes:
    return struct.pack(">HHHH", src_port, dst_port, 8 + len(payload), 0) + payload


def ipv4(
    protocol, payload, src="10.0.0.9", dst="192.0.2.200", options=b"", fragment=0
) -> bytes:
    header_length = 20 + len(options)
    header = struct.pack(
        ">BBHHHBBH",
        0x40 | header_length // 4,
        0,
        header_length + len(payload),
        0,
        fragment,
        64,
        protocol,
        0,
    )
    return (
        header
        + ipaddress.ip_address(src).packed
        + ipaddress.ip_address(dst).packed
        + options
        + payload
    )


def ipv6(protocol, payload, src="2001:db8::1", dst="ff02::fb") -> bytes:
    header = struct.pack(">IHBB", 6 << 28, len(payload), protocol, 64)
    return (
        header
        + ipaddress.IPv6Address(src).packed
        + ipaddress.IPv6Address(dst).packed
        + payload
    )


def gtp(inner_packet, flags=0x30, optional=b"", message_type=255) -> bytes:
    """Build an IPv4 packet between two gateways that encapsulates ``inner_packet`` in GTP-U."""
    header = (
        struct.pack(">BBHI", flags, message_type, len(optional + inner_packet), 7)
        + optional
    )
    return ipv4(17, udp(2152, 2152, header + inner_packet), "172.16.0.1", "172.16.0.2")


def ethernet(ip_packet, vlan_tag_count=0, ether_type=None) -> bytes:
    ether_type = ether_type or (b"\x08\x00" if ip_packet[0] >> 4 == 4 else b"\x86\xdd")
    return bytes(12) + b"\x81\x00\x00\x05" * vlan_tag_count + ether_type + ip_packet


def pcap(frames, byte_order="<", nanoseconds=False, link_type=1, seconds=None) -> bytes:
    """Serialize ``frames`` as a pcap file.

    Frame n (1-based) has an original length of 1000 + n bytes. Its timestamp is 1.999 ms after
    ``seconds[n - 1]``, or after second n by default.
    """
    magic, ts_fraction = (0xA1B23C4D, 1_999_000) if nanoseconds else (0xA1B2C3D4, 1_999)
    record_header = struct.Struct(f"{byte_order}4I")
    records = (
        record_header.pack(
            seconds[n - 1] if seconds else n, ts_fraction, len(frame), 1000 + n
        )
        + frame
        for n, frame in enumerate(frames, 1)
    )
    return struct.pack(
        f"{byte_order}IHHiIII", magic, 2, 4, 0, 0, 65535, link_type
    ) + b"".join(records)


def create_captures_df(spark, contents):
    rows = [
        (capture_id, f"{capture_id}.pcap", content)
        for capture_id, content in enumerate(contents)
    ]
    return create_local_dataframe(
        spark, rows, "capture_id bigint, file_name string, content binary"
    )
