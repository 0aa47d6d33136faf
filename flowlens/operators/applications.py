"""Application classification for flows, by payload signature with a port-based fallback."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.functions.sql import text
from flowlens.operators.packets import TCP, UDP
from flowlens.schema import APPLICATION, UNKNOWN_APPLICATION

# Payload signatures of common protocols, based on their public specifications: (name, transport, pattern). Each
# pattern is anchored at the start of the payload, decoded as one character per byte. The first match is used.
SIGNATURES = (
    (
        "TLS",
        TCP,
        r"\x16\x03[\x00-\x04]..[\x01\x02]...\x03[\x00-\x04]|\x17\x03[\x01-\x03][\x00-\x48]",
    ),
    (
        "HTTP",
        TCP,
        r"(?:GET|HEAD|POST|PUT|PATCH|DELETE|OPTIONS) (?:/|https?://|\* )|CONNECT \S+:\d+ ",
    ),
    ("HTTP", TCP, r"HTTP/1\.[01] \d{3}"),
    ("HTTP2", TCP, r"PRI \* HTTP/2\.0\r\n"),
    ("SSH", TCP, r"SSH-[12]\.\d+-"),
    ("SMTP", TCP, r"(?i:EHLO |HELO |MAIL FROM:|RCPT TO:)|220[ -][^\r\n]*SMTP"),
    ("FTP", TCP, r"220[ -][^\r\n]*FTP|(?:PASV|EPSV|SYST)\r\n"),
    ("IMAP", TCP, r"\* (?:OK|PREAUTH|CAPABILITY) "),
    ("POP3", TCP, r"\+OK [^\r\n]*(?i:POP|ready)|CAPA\r\n"),
    ("MQTT", TCP, r"\x10.{1,4}\x00(?:\x04MQTT|\x06MQIsdp)"),
    ("SMB", TCP, r"\x00...[\xfd-\xff]SMB"),
    ("RDP", TCP, r"\x03\x00...\xe0.{5}Cookie: msts"),
    ("NFS", TCP, r".{8}\x00{7}\x02\x00\x01\x86\xa3"),
    ("Rsync", TCP, r"@RSYNCD: \d"),
    ("BitTorrent", TCP, r"\x13BitTorrent protocol"),
    ("QUIC", UDP, r"[\xc0-\xff](?:\x00\x00\x00\x01|\x6b\x33\x43\xcf)[\x00-\x14]"),
    ("STUN", UDP, r"[\x00\x01]...\x21\x12\xa4\x42"),
    ("DTLS", UDP, r"[\x14-\x17]\xfe[\xfd\xff]\x00"),
    ("DHCP", UDP, r"[\x01\x02]\x01\x06.{233}\x63\x82\x53\x63"),
    ("SSDP", UDP, r"(?:M-SEARCH|NOTIFY) \* HTTP/1\.1"),
    ("SIP", UDP, r"(?:INVITE|REGISTER|OPTIONS|ACK|BYE) sips?:|SIP/2\.0 \d{3}"),
    ("Syslog", UDP, r"<\d{1,3}>[ -~]{4}"),
    (
        "DNS",
        UDP,
        r"..[\x00\x01\x80-\x87].\x00\x01(?:\x00.){3}[\x01-\x3f][!-~\x01-\x20]{1,253}\x00...\x01",
    ),
)

# Registered services by (transport, port).
SERVICE_PORTS = {
    (TCP, 21): "FTP",
    (TCP, 22): "SSH",
    (TCP, 23): "Telnet",
    (TCP, 25): "SMTP",
    (TCP, 53): "DNS",
    (TCP, 80): "HTTP",
    (TCP, 110): "POP3",
    (TCP, 143): "IMAP",
    (TCP, 179): "BGP",
    (TCP, 389): "LDAP",
    (TCP, 443): "TLS",
    (TCP, 445): "SMB",
    (TCP, 465): "SMTPS",
    (TCP, 587): "SMTP",
    (TCP, 873): "Rsync",
    (TCP, 993): "IMAPS",
    (TCP, 995): "POP3S",
    (TCP, 1883): "MQTT",
    (TCP, 2049): "NFS",
    (TCP, 3306): "MySQL",
    (TCP, 3389): "RDP",
    (TCP, 5432): "PostgreSQL",
    (TCP, 8080): "HTTP",
    (TCP, 8443): "TLS",
    (UDP, 53): "DNS",
    (UDP, 67): "DHCP",
    (UDP, 68): "DHCP",
    (UDP, 69): "TFTP",
    (UDP, 123): "NTP",
    (UDP, 161): "SNMP",
    (UDP, 443): "QUIC",
    (UDP, 500): "IKE",
    (UDP, 514): "Syslog",
    (UDP, 1900): "SSDP",
    (UDP, 2049): "NFS",
    (UDP, 2152): "GTP",
    (UDP, 3478): "STUN",
    (UDP, 5004): "RTP",
    (UDP, 5060): "SIP",
    (UDP, 5353): "MDNS",
}

# IP protocols without ports, by protocol number.
PORTLESS_PROTOCOLS = {
    1: "ICMP",
    2: "IGMP",
    47: "GRE",
    50: "ESP",
    51: "AH",
    58: "ICMPv6",
    89: "OSPF",
    132: "SCTP",
}


def recognise_payloads(packets: DataFrame) -> DataFrame:
    """Replace ``payload`` with the matching ``application_name``, or null if no signature matches."""

    def match_prefix(pattern: str) -> str:
        return "payload RLIKE " + text(rf"(?s)\A(?:{pattern})")

    def match_signatures(transport: int) -> str:
        signatures = [
            (name, pattern)
            for name, protocol, pattern in SIGNATURES
            if protocol == transport
        ]
        # Most packets are mid-conversation and match no signature. One combined regex short-circuits those.
        no_match_condition = (
            f"NOT {match_prefix('|'.join(pattern for _, pattern in signatures))}"
        )
        when_clauses = " ".join(
            f"WHEN {match_prefix(pattern)} THEN {text(name)}"
            for name, pattern in signatures
        )
        return f"CASE WHEN {no_match_condition} THEN NULL {when_clauses} END"

    return (
        packets.withColumn("payload", expr("decode(payload, 'ISO-8859-1')"))
        .withColumn(
            APPLICATION,
            expr(
                f"IF(protocol = {TCP}, {match_signatures(TCP)}, {match_signatures(UDP)})"
            ),
        )
        .drop("payload")
    )


def guess_unknown_applications(flows: DataFrame) -> DataFrame:
    """Infer the application of unclassified flows from their ports or protocol and flag the matches as guessed.

    The destination port takes precedence, since that is where the service usually listens.
    """
    service_entries = ", ".join(
        f"'{protocol}/{port}', {text(name)}"
        for (protocol, port), name in SERVICE_PORTS.items()
    )
    protocol_entries = ", ".join(
        f"{number}, {text(name)}" for number, name in PORTLESS_PROTOCOLS.items()
    )
    port_lookups = [
        f"try_element_at(map({service_entries}), protocol || '/' || {port})"
        for port in ("dst_port", "src_port")
    ]
    return with_guessed_applications(
        flows,
        f"coalesce({', '.join(port_lookups)}, try_element_at(map({protocol_entries}), protocol))",
    )


def with_guessed_applications(flows: DataFrame, guess_expr: str) -> DataFrame:
    """Fill in unknown applications from a SQL expression and add ``application_is_guessed``."""
    return (
        flows.selectExpr(
            "*",
            f"IF({APPLICATION} = {text(UNKNOWN_APPLICATION)}, {guess_expr}, NULL) AS guess",
        )
        .withColumns(
            {
                APPLICATION: expr(f"nvl(guess, {APPLICATION})"),
                "application_is_guessed": expr("guess IS NOT NULL"),
            }
        )
        .drop("guess")
    )
