import ipaddress
import struct
from collections import Counter, defaultdict

import pytest

from flowlens.jobs.collect import extract_flows
from flowlens.operators.applications import SIGNATURES, recognise_payloads
from flowlens.plans import captures
from flowlens.plans.inputs import read_table, open_detector_registry
from flowlens.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, index_by_key, collect_records
from tests.traffic import (
    create_captures_df,
    ethernet,
    expected_flows,
    gtp,
    ipv4,
    ipv6,
    pcap,
    tcp,
    udp,
)

HTTPS_PACKET = ipv4(6, tcp(50000, 443, flags=0xC2))


def test_application_detection_prefers_payloads_over_ports(spark):
    # Synthetic protocol messages.
    dns_query = b"\x12\x34\x01\x00\x00\x01\x00\x00\x00\x00\x00\x00\x03www\x07example\x00\x00\x01\x00\x01"
    client_hello = b"\x16\x03\x01\x02\x00\x01\x00\x01\xfc\x03\x03"
    cases = {
        (
            ipv4(6, tcp(1, 443, payload=b"SSH-2.0-test\r\n", options=bytes(12))),
            ipv4(6, tcp(1, 443)),
        ): ("SSH", False),
        (ipv4(6, tcp(2, 9999)), ipv4(6, tcp(2, 9999, payload=b"GET / HTTP/1.1\r\n"))): (
            "HTTP",
            False,
        ),
        (ipv6(6, tcp(3, 9999, payload=client_hello)),): ("TLS", False),
        (gtp(ipv4(17, udp(4, 9999, dns_query))),): ("DNS", False),
        (ipv4(17, udp(5, 9999, b"\xc3\x00\x00\x00\x01\x08")),): ("QUIC", False),
        (ipv4(6, tcp(22, 443, payload=b"\x8f\x90 unreadable")),): ("TLS", True),
        (ipv4(17, udp(123, 50000)),): ("NTP", True),
        (ipv4(1, bytes(8)),): ("ICMP", True),
        (ipv4(17, udp(6, 9999, b"GET / HTTP/1.1\r\n")),): ("Unknown", False),
    }
    captures_df = create_captures_df(
        spark, [pcap(map(ethernet, packets)) for packets in cases]
    )
    flows = index_by_key(
        extract_flows(captures_df, statistics=False, application=True), "capture_id"
    )
    actual = [
        (flow["application_name"], flow["application_is_guessed"])
        for _, flow in sorted(flows.items())
    ]
    assert actual == list(cases.values())


def test_every_signature_recognises_its_protocol(spark):
    # Synthetic payload prefixes for each protocol.
    tcp_payloads = {
        "TLS": b"\x17\x03\x03\x00\x20",
        "HTTP": b"HTTP/1.1 200 OK\r\n",
        "HTTP2": b"PRI * HTTP/2.0\r\n\r\nSM\r\n\r\n",
        "SSH": b"SSH-2.0-test\r\n",
        "SMTP": b"220 mail.example ESMTP\r\n",
        "FTP": b"220 files.example FTP server\r\n",
        "IMAP": b"* OK ready\r\n",
        "POP3": b"+OK POP3 server\r\n",
        "MQTT": b"\x10\x0c\x00\x04MQTT\x04",
        "SMB": b"\x00\x00\x00\x66\xfeSMB",
        "RDP": b"\x03\x00\x00\x2b\x26\xe0" + bytes(5) + b"Cookie: mstshash=test",
        "NFS": struct.pack(">5I", 0x80000064, 10, 0, 2, 100_003),
        "Rsync": b"@RSYNCD: 31.0\n",
        "BitTorrent": b"\x13BitTorrent protocol",
        None: bytes(300),
    }
    udp_payloads = {
        "QUIC": b"\xd0\x6b\x33\x43\xcf\x08",
        "STUN": b"\x00\x01\x00\x00\x21\x12\xa4\x42",
        "DTLS": b"\x16\xfe\xfd\x00\x00",
        "DHCP": b"\x01\x01\x06".ljust(236, b"\x00") + b"\x63\x82\x53\x63",
        "SSDP": b"M-SEARCH * HTTP/1.1\r\n",
        "SIP": b"INVITE sip:desk@example SIP/2.0\r\n",
        "Syslog": b"<34>Oct 11 host app: started",
        "DNS": struct.pack(">6H", 10, 0x8180, 1, 2, 0, 0)
        + b"\x07example\x00\x00\x1c\x00\x01",
        None: bytes(300),
    }
    rows = [
        (name, protocol, data)
        for protocol, payloads in ((6, tcp_payloads), (17, udp_payloads))
        for name, data in payloads.items()
    ]
    results = recognise_payloads(
        create_local_dataframe(spark, rows, "sent string, protocol int, payload binary")
    ).collect()
    assert [row.application_name for row in results] == [row.sent for row in results]
    assert {row.sent for row in results} == {None, *(name for name, _, _ in SIGNATURES)}


@pytest.fixture(scope="module")
def collected(spark, data_dir):
    return captures.collect_flows(spark, data_dir)


def test_collected_flows_match_brute_force_on_decoded_packets(
    spark, data_dir, collected
):
    packets_by_capture = defaultdict(list)
    for packet in collect_records(captures.decode_capture_files(spark, data_dir)):
        packets_by_capture[packet["capture_id"]].append(
            packet | {"packet_id": packet["frame_no"], "application_name": None}
        )
    expected = []
    for capture_id, packets in packets_by_capture.items():
        for flow in expected_flows(packets):
            del flow["application_name"]
            expected.append(
                {
                    "capture_id": capture_id,
                    "first_frame_no": flow.pop("flow_id"),
                    **flow,
                }
            )
    assert expected
    assert_same_rows(collected, expected)


def test_every_collected_flow_has_an_application_name(spark, data_dir, collected):
    detected_df = captures.detect_applications(spark, data_dir).filter(
        "application_name IS NOT NULL"
    )
    key_columns = ["capture_id", "first_frame_no"]
    assert_same_rows(
        detected_df.select(key_columns), collect_records(collected.select(key_columns))
    )


def test_scoring_aggregates_predictions_per_capture(spark, data_dir, collected):
    scored_flows = collect_records(
        open_detector_registry(spark, data_dir).newest().score(collected)
    )
    flow_counts = Counter(flow["capture_id"] for flow in scored_flows)
    expected = []
    for capture_id, file_name in (
        read_table(spark, data_dir, "capture_files").drop("content").collect()
    ):
        anomalies = [
            flow
            for flow in scored_flows
            if flow["capture_id"] == capture_id and flow["prediction"] == "ANOMALY"
        ]
        expected.append(
            {
                "capture_id": capture_id,
                "file_name": file_name,
                "flow_count": flow_counts[capture_id],
                "anomaly_count": len(anomalies),
                "anomaly_bytes": sum(
                    flow["src2dst_bytes"] + flow["dst2src_bytes"] for flow in anomalies
                ),
                "first_anomaly_ms": min(
                    (flow["first_seen_ms"] for flow in anomalies), default=None
                ),
            }
        )
    assert_same_rows(captures.score_capture_files(spark, data_dir), expected)
