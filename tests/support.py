"""Helpers for building small test DataFrames and comparing results."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from flowlens.models.detector import Detector
from flowlens.models.scaler import Scaler
from flowlens.models.tree import Node, Tree
from flowlens.schema import FEATURE_TYPES, FLOW_TYPES, MESSAGE_TYPES, to_ddl
from flowlens.sources.tables import create_local_dataframe

NAN = float("nan")
INFINITY = float("inf")


def create_df(spark, records, column_types) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return create_local_dataframe(
        spark,
        ([record.get(column) for column in column_types] for record in records),
        to_ddl(column_types),
    )


def create_flows_df(spark, records) -> DataFrame:
    """Create a flows DataFrame. Unless a record overrides them, flow IDs start at 0 and every feature is 1."""
    defaults = {
        **dict.fromkeys(FEATURE_TYPES, 1),
        "application_name": "TLS",
        "label": "BENIGN",
        "first_seen_ms": 0,
    }
    return create_df(
        spark,
        [
            {**defaults, "flow_id": flow_id, **record}
            for flow_id, record in enumerate(records)
        ],
        FLOW_TYPES,
    )


def create_messages_df(spark, values, first_id=0, at_us=0) -> DataFrame:
    records = [
        {
            "message_id": message_id,
            "partition_no": 0,
            "offset_no": message_id,
            "sent_at": at_us,
            "appended_at": at_us,
            "value": value.encode() if isinstance(value, str) else value,
        }
        for message_id, value in enumerate(values, first_id)
    ]
    return create_df(spark, records, MESSAGE_TYPES)


def create_stump_detector(
    feature: str, threshold: float, deviation: float = 1.0
) -> Detector:
    """Create a decision stump detector that flags flows whose scaled feature exceeds the threshold."""
    nodes = (Node((10, 10), 0, threshold, 1, 2), Node((9, 1)), Node((1, 9)))
    return Detector(Scaler((feature,), (deviation,)), Tree(nodes))


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC."""

    def normalize_timestamp(value):
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [
        {column: normalize_timestamp(value) for column, value in record.items()}
        for record in df.toArrow().to_pylist()
    ]


def index_by_key(df: DataFrame, key: str) -> dict:
    records = collect_records(df)
    by_key = {record[key]: record for record in records}
    assert len(by_key) == len(records), f"{key} repeats"
    return by_key


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run SQL in DuckDB with each Parquet table in data_dir registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows match, ignoring order. The non-float, non-array columns must uniquely identify each row."""
    actual = collect_records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    key_columns = [
        column
        for column in actual[0]
        if not any(isinstance(row[column], float | list) for row in actual)
    ]

    def sort_key(row):
        return [repr(row[column]) for column in key_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        mismatches = {
            column: (actual_row[column], expected_row[column])
            for column in actual_row
            if not _values_match(actual_row[column], expected_row[column])
        }
        assert (
            not mismatches
        ), f"(actual, expected) differ in {mismatches} for the row {sort_key(actual_row)[:3]}"
