"""Tests for server name and user agent extraction and application rules. All protocol messages are synthetic."""

import struct
from collections import Counter

import numpy as np
import pytest

from flowlens.jobs.collect import extract_flows, capture_server_names
from flowlens.operators.application_rules import ApplicationRules
from flowlens.plans import captures
from flowlens.sources.tables import create_local_dataframe
from tests.support import index_by_key, collect_records
from tests.traffic import create_captures_df, ethernet, gtp, ipv4, ipv6, pcap, tcp, udp

NULL_METADATA = (None, None, None)
RULE_SCHEMA = (
    "rule_id bigint, application_name string, protocol int, port int,"
    " signature array<struct<position int, low int, high int>>"
)


def add_length_prefix(content: bytes, width: int = 2) -> bytes:
    return len(content).to_bytes(width, "big") + content


def build_client_hello(hostname: bytes | None) -> bytes:
    sni_extension = (
        b""
        if hostname is None
        else bytes(2)
        + add_length_prefix(add_length_prefix(b"\x00" + add_length_prefix(hostname)))
    )
    extensions = (
        b"\x00\x15"
        + add_length_prefix(bytes(40))
        + b"\x00\x17\x00\x00"
        + sni_extension
        + b"\x00\x0b\x00\x02\x01\x00"
    )
    fields = (
        add_length_prefix(bytes(32), 1)
        + add_length_prefix(b"\x13\x01\x13\x02")
        + b"\x01\x00"
        + add_length_prefix(extensions)
    )
    return b"\x16\x03\x01" + add_length_prefix(
        b"\x01" + add_length_prefix(b"\x03\x03" + bytes(32) + fields, 3)
    )


def build_dns_query(
    *labels: bytes, count: int = 1, end: bytes = b"\x00\x00\x01\x00\x01"
) -> bytes:
    return (
        struct.pack(">6H", 7, 0x0100, count, 0, 0, 0)
        + b"".join(add_length_prefix(label, 1) for label in labels)
        + end
    )


def build_tcp_frame(payload: bytes, port: int = 80) -> bytes:
    return ethernet(ipv4(6, tcp(50_000, port, payload=payload)))


def build_udp_frame(payload: bytes, port: int = 53) -> bytes:
    return ethernet(ipv4(17, udp(port, 50_000, payload)))


def extract_payload_metadata(spark, files) -> list[tuple]:
    """Return (server name, name source, user agent) for each single-flow capture."""
    flows = index_by_key(
        capture_server_names(create_captures_df(spark, files)), "capture_id"
    )
    return [tuple(flows[capture_id].values())[2:] for capture_id in range(len(files))]


def test_extracts_metadata_from_tls_http_and_dns_payloads(spark):
    request_line = b"GET / HTTP/1.1\r\n"
    mixed_headers = (
        b"user-AGENT:\t Tool/1 \r\nX-Host: no\r\nhOsT: Site:8080 \r\nHost: b\r\n"
    )
    invalid_offset_frame = bytearray(build_tcp_frame(request_line + b"Host: a\r\n"))
    invalid_offset_frame[46] = 0x40
    cases = {
        build_tcp_frame(build_client_hello("WWW.Éxample.org".encode()), 9): (
            "www.Éxample.org",
            "TLS",
            None,
        ),
        ethernet(gtp(ipv6(6, tcp(1, 2, payload=build_client_hello(b"inner"))))): (
            "inner",
            "TLS",
            None,
        ),
        **{
            build_tcp_frame(build_client_hello(name)): NULL_METADATA
            for name in (None, b"", b"\xff")
        },
        build_udp_frame(build_client_hello(b"not.tcp"), 443): NULL_METADATA,
        build_tcp_frame(request_line + mixed_headers): ("site", "HTTP", "Tool/1"),
        build_tcp_frame(
            request_line
            + b"Host: [::1]:80\r\nUser-Agent: \r\nUser-Agent: \xc3\xa9\r\n\r\n"
        ): ("[::1]", "HTTP", "é"),
        build_tcp_frame(request_line + b"Host: \xff\r\nUser-Agent: cut"): NULL_METADATA,
        build_tcp_frame(
            request_line + b"\r\nHost: body\r\nUser-Agent: body\r\n"
        ): NULL_METADATA,
        build_tcp_frame(b"HTTP/1.1 200 OK\r\nHost: response\r\n"): NULL_METADATA,
        build_tcp_frame(request_line + b"Host: padded") + b"\r\n": NULL_METADATA,
        bytes(invalid_offset_frame): NULL_METADATA,
        build_udp_frame(build_dns_query(b"Mail", b"example")): (
            "mail.example",
            "DNS",
            None,
        ),
        build_udp_frame(build_dns_query(b"x" * 63, end=b"\x00"), 5353): (
            "x" * 63,
            "DNS",
            None,
        ),
        build_udp_frame(build_dns_query(b"other", b"port"), 54): NULL_METADATA,
        build_udp_frame(build_dns_query(b"none", count=0)): NULL_METADATA,
        build_udp_frame(
            build_dns_query(b"pointer", end=b"\xc0\x0c\x00")
        ): NULL_METADATA,
        build_udp_frame(build_dns_query()): NULL_METADATA,
    }
    assert extract_payload_metadata(spark, [pcap([frame]) for frame in cases]) == list(
        cases.values()
    )


def test_truncated_frame_yields_server_name_only_if_name_is_complete(spark):
    end_markers = {
        build_tcp_frame(build_client_hello(b"name")): b"name",
        build_tcp_frame(
            b"PUT /x HTTP/1.0\r\nHost: name\r\nAccept: */*\r\n\r\n"
        ): b"name\r\n",
        build_udp_frame(build_dns_query(b"name")): b"name\x00",
    }
    cases = [
        (frame[:length], marker)
        for frame, marker in end_markers.items()
        for length in range(34, len(frame) + 1)
    ]
    actual = extract_payload_metadata(spark, [pcap([frame]) for frame, _ in cases])
    assert [name for name, _, _ in actual] == [
        "name" if marker in frame else None for frame, marker in cases
    ]


def test_flow_uses_earliest_server_name_and_user_agent(spark):
    request_headers = [
        b"Host: late\r\nUser-Agent: b\r\n",
        b"Host: early\r\n",
        b"Host: tied\r\n",
        b"User-Agent: z\r\n",
    ]
    frames = [
        build_tcp_frame(b"GET / HTTP/1.1\r\n" + headers) for headers in request_headers
    ]
    assert extract_payload_metadata(spark, [pcap(frames, seconds=[9, 2, 2, 3])]) == [
        ("early", "HTTP", "z")
    ]


def test_rules_prefer_signature_match_then_lowest_rule_id(spark):
    starts_with_a = [(0, 97, 97)]
    rules = [
        (9, "Any A", None, None, starts_with_a),
        (1, "Web guess", 6, 80, []),
        (2, "Long A on 81", 6, 81, [*starts_with_a, (3, -5, 999)]),
        (3, "High", 17, None, [(0, 128, 255)]),
        *(
            (4, "Never", None, None, [condition])
            for condition in (None, (0, None, 255), (-1, 0, 255), (0, 9, 1))
        ),
        (5, "UDP guess", 17, None, None),
    ]
    cases = {
        build_tcp_frame(b"abcd", 81): ("Long A on 81", False),
        build_tcp_frame(b"abc", 81) + b"padding": ("Any A", False),
        build_tcp_frame(b"a", 80): ("Any A", False),
        build_tcp_frame(b"b", 80): ("Web guess", True),
        build_udp_frame(b"\x80"): ("High", False),
        build_udp_frame(b"\x7f"): ("UDP guess", True),
        build_tcp_frame(b"\x80", 82): ("Unknown", False),
    }
    captures_df = create_captures_df(spark, [pcap([frame]) for frame in cases])
    flows_df = extract_flows(
        captures_df,
        application=True,
        rules=ApplicationRules.of(create_local_dataframe(spark, rules, RULE_SCHEMA)),
    )
    actual = (
        flows_df.orderBy("capture_id")
        .select("application_name", "application_is_guessed")
        .collect()
    )
    assert actual == list(cases.values())


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_payload_capture_queries_are_consistent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    queries = (
        captures.detect_applications_by_rules,
        captures.extract_server_names,
        captures.preprocess_capture_files,
    )
    app_flows, server_flows, pca_flows = (
        {
            (row["capture_id"], row["first_frame_no"]): row
            for row in collect_records(query(spark, input_dir))
        }
        for query in queries
    )
    assert app_flows.keys() == server_flows.keys() == pca_flows.keys()
    assert {flow["name_source"] for flow in server_flows.values()} == {
        "TLS",
        "HTTP",
        "DNS",
        None,
    }
    counts = Counter(flow["application_name"] for flow in app_flows.values())
    ranking = sorted(counts, key=lambda name: (-counts[name], name))
    assert all(
        ranking[flow["application_name_idx"]] == app_flows[key]["application_name"]
        for key, flow in pca_flows.items()
    )
    covariance = np.cov(
        [[flow[f"pc{component}"] for flow in pca_flows.values()] for component in "123"]
    )
    assert covariance == pytest.approx(
        np.diag(sorted(np.diagonal(covariance), reverse=True)), abs=1e-8
    )
