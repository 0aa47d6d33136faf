"""Extract the requested server name (TLS, HTTP or DNS) and the HTTP user agent from packet payloads.

Payloads are parsed individually, without reassembly. Empty, truncated or invalid UTF-8 values become null;
truncation after the end of a value does not affect it.
"""

from pyspark.sql import DataFrame

from flowlens.functions.sql import ascii_lower, with_pushdown_barrier, text
from flowlens.functions.wire import bytes_at, unsigned
from flowlens.operators.packets import TCP, UDP

_DNS_PORTS = "(53, 5353)"
_DNS_QUESTION_OFFSET = 12
_MAX_DNS_LABEL_LENGTH = 63
_TLS_SESSION_ID_OFFSET = 43
_REQUEST_LINE = r"\A[!#$%&'*+.^_`|~0-9A-Za-z-]++ [^ \r\n]++ HTTP/1\.[0-9]\r\n"
_LINE_END = text("\r\n")
_EMPTY_LINE = text("\r\n\r\n")
_BLANKS = text(" \t")


def with_server_names(packets: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``user_agent`` and ``server``, a struct of the lowercase ``name`` and its ``source``."""
    source_expr = f"""CASE
        WHEN protocol = {UDP} THEN IF(
            (src_port IN {_DNS_PORTS} OR dst_port IN {_DNS_PORTS}) AND {unsigned("payload", 4, 2)} > 0, 'DNS', NULL)
        WHEN protocol != {TCP} THEN NULL
        WHEN {bytes_at("payload", 0, 2)} = X'1603' AND {bytes_at("payload", 5, 1)} = X'01' THEN 'TLS'
        WHEN {_decode_latin1_sql("payload")} RLIKE {text(_REQUEST_LINE)} THEN 'HTTP' END"""
    http_host = _encode_latin1_sql(
        f"regexp_replace(get({_header_values_sql('host')}, 0), ':[0-9]*+\\\\z', '')"
    )
    server_name = f"CASE source WHEN 'DNS' THEN {_dns_query_name_sql()} WHEN 'TLS' THEN {_tls_sni_sql()} WHEN 'HTTP' THEN {http_host} END"
    user_agents = f"transform({_header_values_sql('user-agent')}, agent -> {_valid_utf8_sql(_encode_latin1_sql('agent'))})"
    other_columns = [column for column in packets.columns if column != "payload"]
    return (
        packets.selectExpr("*", f"{source_expr} AS source")
        .selectExpr(
            *other_columns,
            "source",
            with_pushdown_barrier(
                f"{ascii_lower(_valid_utf8_sql(server_name))} AS name",
                f"IF(source = 'HTTP', get(array_compact({user_agents}), 0), NULL) AS user_agent",
            ),
        )
        .selectExpr(
            *other_columns,
            "nvl2(name, struct(name, source), NULL) AS server",
            "user_agent",
        )
    )


def _decode_latin1_sql(binary_expr: str) -> str:
    """Build SQL that decodes one character per byte, so regexes can match arbitrary binary data."""
    return f"decode({binary_expr}, 'ISO-8859-1')"


def _encode_latin1_sql(string_expr: str) -> str:
    return f"encode({string_expr}, 'ISO-8859-1')"


def _valid_utf8_sql(binary_expr: str) -> str:
    return f"nullif(try_validate_utf8(string({binary_expr})), '')"


def _header_values_sql(header_name: str) -> str:
    """Build SQL that extracts all values of an HTTP request header, ignoring truncated lines."""
    request = _decode_latin1_sql("payload")
    header_block = f"substring_index({request}, {_EMPTY_LINE}, 1) || IF(contains({request}, {_EMPTY_LINE}), {_LINE_END}, '')"
    header_pattern = text(rf"(?is)\r\n{header_name}:(.*?)(?=\r\n)")
    return f"transform(regexp_extract_all({header_block}, {header_pattern}), value -> btrim(value, {_BLANKS}))"


def _tls_sni_sql() -> str:
    """Build SQL that extracts the hostname from a ClientHello's server_name (SNI) extension, type 0."""
    # The session ID, cipher suites and compression methods are all length-prefixed.
    next_field_offset = f"place + width + {unsigned('payload', 'place', 'width')}"
    next_extension_offset = f"place + 4 + {unsigned('payload', 'place + 2', 2)}"
    is_server_name = f"{bytes_at('payload', 'place', 2)} = X'0000'"
    name_length = unsigned("payload", "place + 7", 2)
    end_offset = f"least(length(payload), 5 + {unsigned('payload', 3, 2)}, list + 2 + {unsigned('payload', 'list', 2)})"
    is_complete = f"{is_server_name} AND {bytes_at('payload', 'place + 6', 1)} = X'00' AND place + 9 + {name_length} <= {end_offset}"
    hostname_expr = f"""aggregate(
        sequence(0, length(payload) DIV 4), list + 2,
        (place, step) -> IF(place IS NULL OR {is_server_name}, place, {next_extension_offset}),
        place -> IF({is_complete}, {bytes_at("payload", "place + 9", name_length)}, NULL))"""
    return f"aggregate(array(1, 2, 1), {_TLS_SESSION_ID_OFFSET}, (place, width) -> {next_field_offset}, list -> {hostname_expr})"


def _dns_query_name_sql() -> str:
    """Build SQL that joins the first DNS question's length-prefixed labels with dots. A zero length ends the name."""
    label_length = unsigned("payload", "done.place")
    next_state = (
        f"named_struct('place', done.place + 1 + {label_length},"
        f" 'name', concat(done.name, X'2E', {bytes_at('payload', 'done.place + 1', label_length)}))"
    )
    is_label = f"{bytes_at('payload', 'done.place', 1)} BETWEEN X'01' AND X'{_MAX_DNS_LABEL_LENGTH:02X}'"
    return f"""aggregate(
        sequence(0, length(payload) DIV 2), named_struct('place', {_DNS_QUESTION_OFFSET}, 'name', X''),
        (done, step) -> IF({is_label}, {next_state}, done),
        done -> IF({bytes_at("payload", "done.place", 1)} = X'00', substring(done.name, 2), NULL))"""
