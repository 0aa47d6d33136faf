import json
import random

import pytest

from flowlens.operators.cleaning import fill_defaults
from flowlens.operators.messages import (
    RECORD_FIELDS,
    decode_flow_messages,
    decode_messages,
    encode_messages,
)
from flowlens.plans import messages
from flowlens.plans.flows_sql import FLOW_FEATURES_SQL
from flowlens.schema import FEATURES
from flowlens.sources.tables import create_local_dataframe
from flowlens.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.support import (
    INFINITY,
    NAN,
    assert_same_rows,
    create_flows_df,
    index_by_key,
    create_messages_df,
    collect_records,
    run_sql,
)

SPECIAL_NUMBERS = {"NaN": NAN, "Infinity": INFINITY, "-Infinity": -INFINITY}

# Synthetic JSON fragments that deliberately include edge cases and malformed input.
KEYS = [
    "protocol",
    "src2dst_bytes",
    "Label",
    "label",
    "Protocol",
    "id",
    "value",
    "proto\\u0063ol",
    ":",
]
VALUES = [
    *(
        "6",
        "-0",
        "2.5",
        "6.0",
        "1e3",
        "2147483648",
        "-2147483648",
        "1" + "0" * 30,
        "true",
        "null",
        "[]",
        "[1, [2]]",
    ),
    *(
        "NaN",
        "Infinity",
        "-Infinity",
        '"NaN"',
        '"Infinity"',
        '"-Infinity"',
        '"+INF"',
        '"+Infinity"',
        '"nan"',
    ),
    *(
        '"17"',
        '""',
        '" BENIGN"',
        '"}"',
        '"a\\"b\\\\"',
        '"é\\n\\u6e2c"',
        '", \\":"',
        '"INFILTRATION"',
    ),
    *(
        "12345678.5",
        "0.0001",
        "3.141592653589793238462643",
        "[NaN, 1]",
        '{"a 1": [-1.50E+2, "2.50", -Infinity]}',
    ),
    *('{"protocol": 99, "id": 5}', '{"x": {"value": "deep"}}'),
]
MALFORMED_VALUES = [
    "+INF",
    "-INF",
    "+Infinity",
    "01",
    "1.",
    "'x'",
    "nan",
    '"\t"',
    '"\\q"',
    "tru",
    "",
    "[1,]",
]
JSON_WRAPPER_TEMPLATES = [
    " %s\n",
    "%s x",
    "%s}",
    "%s]",
    "%s{}",
    "%s,{}",
    "[%s]",
    "﻿%s",
    "%s\x00",
    '%s,"x"',
]


def generate_edge_case_messages(count=4000) -> list[bytes | None]:
    rng = random.Random(7)
    payloads = [
        None,
        b"",
        b"  ",
        b"null",
        b"7",
        b'"text"',
        b"{}",
        b'{"protocol": 6,}',
        b'{"Label": "\xff"}',
        b"\xc3(",
    ]
    payloads.append(b'{"_parse_error": "x", "protocol": 6}')
    payloads.append(
        json.dumps(
            {"extra": {"note": '\\"' * 30_000}, "protocol": "x", "src2dst_bytes": 5}
        ).encode()
    )
    for _ in range(count):
        values = [
            rng.choice(MALFORMED_VALUES if rng.random() < 0.04 else VALUES)
            for _ in range(rng.randrange(1, 6))
        ]
        members = (
            f'"{rng.choice(KEYS)}"' + rng.choice([":", " : "]) + value
            for value in values
        )
        text = "{" + ", ".join(members) + "}"
        if rng.random() < 0.15:
            text = rng.choice(JSON_WRAPPER_TEMPLATES) % text
        payloads.append(
            text.encode()[: rng.randrange(len(text)) if rng.random() < 0.05 else None]
        )
    return payloads


def parse_json_object(value, **parsers) -> dict | None:
    try:
        parsed = json.loads(value.decode(), **parsers)
    except (AttributeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def to_float_or_none(value) -> float | None:
    if isinstance(value, str):
        return SPECIAL_NUMBERS.get(value)
    return float(value) if type(value) in (int, float) else None


def test_flow_message_decoding_matches_strict_json_parser(spark):
    values = generate_edge_case_messages()
    features = ["protocol", "src2dst_bytes"]
    expected = []
    for message_id, value in enumerate(values):
        parsed = parse_json_object(value)
        label = (parsed or {}).get("Label")
        expected.append(
            {
                "message_id": message_id,
                "is_corrupt": parsed is None,
                **{
                    feature: to_float_or_none((parsed or {}).get(feature))
                    for feature in features
                },
                "label": label if isinstance(label, str) else None,
            }
        )
    assert_same_rows(
        decode_flow_messages(create_messages_df(spark, values)).select(
            list(expected[0])
        ),
        expected,
    )


def test_record_decoding_matches_strict_json_parser(spark):
    values = generate_edge_case_messages()
    expected = []
    for message_id, value in enumerate(values):
        record_id, record_value = (
            (parse_json_object(value) or {}).get(key) for key in RECORD_FIELDS
        )
        raw_number_parsers = dict.fromkeys(
            ("parse_int", "parse_float", "parse_constant"), "<{}>".format
        )
        tagged_json = json.dumps(
            (parse_json_object(value, **raw_number_parsers) or {}).get("value"),
            separators=(",", ":"),
        )
        compact_json = tagged_json.replace('"<', "").replace('>"', "")
        expected.append(
            {
                "message_id": message_id,
                "id": (
                    record_id
                    if type(record_id) is int and -(2**31) <= record_id < 2**31
                    else None
                ),
                "value": (
                    record_value
                    if record_value is None or isinstance(record_value, str)
                    else compact_json
                ),
            }
        )
    assert_same_rows(
        decode_messages(create_messages_df(spark, values), RECORD_FIELDS).select(
            list(expected[0])
        ),
        expected,
    )


def test_fill_defaults_preserves_infinities_and_uses_string_default_for_label(spark):
    values = [
        "broken",
        '{"protocol": NaN, "src2dst_bytes": "-Infinity", "dst2src_bytes": -3, "Label": ""}',
    ]
    filled = index_by_key(
        fill_defaults(decode_flow_messages(create_messages_df(spark, values))),
        "message_id",
    )
    columns = ("n_filled", "protocol", "src2dst_bytes", "dst2src_bytes", "label")
    assert [
        tuple(filled[message_id][column] for column in columns) for message_id in (0, 1)
    ] == [
        (42, -1, 0, 0, "unknown"),
        (40, -1, -INFINITY, -3, ""),
    ]


def test_encoding_preserves_field_order_and_includes_null_and_missing_fields(spark):
    flows_df = create_flows_df(
        spark,
        [{"protocol": None, "src2dst_mean_ps": 0.1 + 0.2, "application_name": 'é\n"'}],
    )
    (message,) = encode_messages(
        flows_df, ["src2dst_mean_ps", "protocol", "absent", "application_name"]
    ).collect()
    assert b"\n" not in message.value
    assert list(json.loads(message.value).items()) == [
        ("src2dst_mean_ps", 0.1 + 0.2),
        ("protocol", None),
        ("absent", None),
        ("application_name", 'é\n"'),
    ]


@pytest.mark.parametrize(
    ("query", "fields", "source"),
    [
        (
            messages.json_encode_flows,
            [*FEATURES, "application_name", "label"],
            "SELECT *, NULL AS label FROM flows",
        ),
        (messages.publish_capture_flows, list(FEATURES), FLOW_FEATURES_SQL),
    ],
    ids=["stored flows", "flows of packets"],
)
def test_published_flows_round_trip_through_json(
    spark, data_dir, query, fields, source
):
    published = collect_records(query(spark, data_dir))
    assert all(
        list(json.loads(message.pop("value"))) == fields for message in published
    )
    assert_same_rows(
        published,
        run_sql(f"SELECT flow_id, {', '.join(fields)} FROM ({source})", data_dir),
    )


def test_folder_topic_publish_is_idempotent(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    batch_df = create_messages_df(spark, ["{}", "{}"])
    for batch_id in ("first", "first", "second"):
        topic.publish(batch_df, batch_id)
    assert (
        topic.read(spark).count()
        == topic.read(spark).select("partition_no", "offset_no").distinct().count()
        == 4
    )


def test_parses_and_validates_topic_uris():
    topic = open_topic("kafka://one:9092,two:9092/flows?maxOffsetsPerTrigger=500")
    assert topic == KafkaTopic(
        "one:9092,two:9092", "flows", {"maxOffsetsPerTrigger": "500"}
    )
    assert (
        topic.source_options("latest").items()
        >= {"subscribe": "flows", "startingOffsets": "latest"}.items()
    )
    assert (
        topic.sink_options().items()
        >= {"topic": "flows", "kafka.bootstrap.servers": topic.servers}.items()
    )
    assert open_topic("hdfs://host/topics/flows") == FolderTopic(
        "hdfs://host/topics/flows"
    )
    with pytest.raises(ValueError, match="kafka://host"):
        open_topic("kafka://only-a-host")
    with pytest.raises(ValueError, match="start must be"):
        topic.source_options("yesterday")


def test_kafka_records_have_no_key_and_store_message_id_in_header(spark):
    produced_df = to_kafka_records(
        create_local_dataframe(spark, [(77, b"{}")], "message_id bigint, value binary")
    )
    assert produced_df.columns == ["value", "headers"]
    headerless_df = produced_df.selectExpr("value", "NULL AS headers")
    kafka_df = produced_df.union(headerless_df).selectExpr(
        "*", "1 AS partition", "5L AS offset", "timestamp_seconds(0) AS timestamp"
    )
    assert sorted(
        message.message_id for message in from_kafka_records(kafka_df).collect()
    ) == [77, 2**48 + 5]
