"""Parsing of flow CSV files with different schemas from a single DataFrame of raw lines.

Spark's CSV reader applies one header to all files. This module joins each line to its own file's header without
collecting any file into a single task. The input has ``line_id``, ``file_id``, ``line_no`` and ``line_text``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.functions import csv_text
from flowlens.functions.sql import (
    array_of_strings,
    ascii_lower,
    with_pushdown_barrier,
    text,
)
from flowlens.operators.columns import NUMERIC_TYPES
from flowlens.operators.side_tables import SideTable
from flowlens.schema import APPLICATION, FEATURES, LABEL
from flowlens.sources.tables import repartition_small_source

FLOW_FILE_COLUMNS = {
    **dict.fromkeys(FEATURES, "double"),
    APPLICATION: "string",
    LABEL: "string",
}


def parse_lines(
    lines: DataFrame, column_types: Mapping[str, str] = FLOW_FILE_COLUMNS
) -> DataFrame:
    """Parse data lines into the requested typed columns and add an ``is_malformed`` flag.

    Column names match case-insensitively. Columns missing from a file, empty fields, values that cannot be cast,
    and all fields of a malformed line are null.
    """
    return parse_records(lines, column_types).selectExpr(
        "* EXCEPT (record)", "record.*"
    )


def parse_records(lines: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Parse like ``parse_lines``, but nest the columns in a ``record`` struct to avoid name collisions."""
    requested_names = array_of_strings(column.lower() for column in column_types)
    positions_expr = f"transform({requested_names}, name -> int(array_position(lower_names, name)) - 1)"
    headers = _parse_headers(lines).selectExpr(
        "file_id", "header_text", "width", f"{positions_expr} AS places"
    )

    def build_value_expr(index: int, data_type: str) -> str:
        field_expr = f"nullif(get(fields, places[{index}]), '')"
        return (
            f"get(numbers, {index})"
            if data_type == "double"
            else f"try_cast({field_expr} AS {data_type})"
        )

    # Use a single transform(): one expression per field would generate more code than the JVM will compile.
    numbers_expr = (
        f"transform(places, place -> {csv_text.to_number('get(fields, place)')})"
    )
    struct_args = ", ".join(
        f"{text(column)}, {build_value_expr(index, data_type)}"
        for index, (column, data_type) in enumerate(column_types.items())
    )
    return (
        _parse_data_lines(lines, SideTable.store(headers, "headers"))
        .selectExpr("*", f"{numbers_expr} AS numbers")
        .selectExpr(
            *lines.columns,
            "fields IS NULL AS is_malformed",
            f"named_struct({struct_args}) AS record",
        )
    )


def get_header_names(lines: DataFrame) -> DataFrame:
    """Return the distinct lowercase header names for each ``file_id`` as ``column_names``."""
    return _parse_headers(lines).selectExpr(
        "file_id", "array_distinct(lower_names) AS column_names"
    )


def infer_types(lines: DataFrame) -> dict[str, str]:
    """Infer the narrowest type for each column across all files, keyed by lowercase column name."""
    headers = SideTable.store(_parse_headers(lines).drop("names"), "headers")
    header_columns = headers.rows.selectExpr(
        "*", "posexplode(lower_names) AS (position, column_name)"
    )
    # If a file has duplicate column names, keep the first occurrence.
    deduplicated_columns = header_columns.filter(
        "array_position(lower_names, column_name) = position + 1"
    )
    grouped_by_name = deduplicated_columns.join(
        _count_type_mismatches(lines, headers), ["file_id", "position"]
    ).groupBy("column_name")
    return dict(
        grouped_by_name.agg(
            expr(csv_text.infer_narrowest_type("bit_or(misfits)"))
        ).collect()
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the non-empty values for each file and column."""
    headers = SideTable.store(_parse_headers(lines).drop("lower_names"), "headers")
    return (
        headers.rows.selectExpr(
            "file_id", "posexplode(names) AS (position, column_name)"
        )
        .join(_count_type_mismatches(lines, headers), ["file_id", "position"], "left")
        .selectExpr(
            "file_id",
            "position",
            "column_name",
            f"{csv_text.infer_narrowest_type('misfits')} AS data_type",
            "nvl(filled_values, 0) AS filled_values",
        )
    )


def assign_roles(schemas: DataFrame) -> DataFrame:
    """Assign each column from ``infer_schemas`` a ``role`` and a ``slot``, its index in the file's feature vector."""
    role_expr = f"""CASE
        WHEN {ascii_lower("column_name")} = '{LABEL}' THEN 'label'
        WHEN data_type = 'string' THEN 'categorical'
        WHEN data_type IN ({", ".join(map(text, NUMERIC_TYPES))}) THEN 'numeric'
        ELSE 'unused' END"""
    rank_expr = (
        "row_number() OVER (PARTITION BY file_id ORDER BY part NULLS LAST, position)"
    )
    return (
        schemas.selectExpr("*", f"{role_expr} AS role")
        .selectExpr(
            "*", "CASE role WHEN 'categorical' THEN 0 WHEN 'numeric' THEN 1 END AS part"
        )
        .selectExpr(
            "file_id",
            "position",
            "column_name",
            "data_type",
            "role",
            f"nvl2(part, {rank_expr} - 1, NULL) AS slot",
        )
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Report each file's missing features and whether its header is valid for preprocessing and training."""
    line_counts = lines.groupBy("file_id").agg(
        expr("count_if(line_no != 1) AS other_lines")
    )
    missing_features_expr = f"array_except({array_of_strings(FEATURES)}, names)"
    return (
        line_counts.join(_parse_headers(lines), "file_id", "left")
        .selectExpr("file_id", "other_lines", "nvl(lower_names, array()) AS names")
        .selectExpr(
            "*",
            f"{missing_features_expr} AS absent",
            f"array_contains(names, '{LABEL}') AS has_label",
        )
        .selectExpr(
            "file_id",
            f"{len(FEATURES)} - size(absent) AS present_features",
            "array_join(absent, ',') AS missing_features",
            "has_label",
            f"size(absent) = 0 AND array_contains(names, '{APPLICATION}') AS strict_ok",
            f"has_label AND size(absent) < {len(FEATURES)} AS trainable",
            "other_lines",
        )
    )


def _count_type_mismatches(lines: DataFrame, headers: SideTable) -> DataFrame:
    """Return a bitmask of incompatible types and the non-empty value count for each file and column position."""
    return (
        _parse_data_lines(lines, headers)
        .selectExpr("file_id", "posexplode(fields) AS (position, field)")
        .filter("field != ''")
        .groupBy("file_id", "position")
        .agg(
            expr(f"bit_or({csv_text.misfits('field')}) AS misfits"),
            expr("count(*) AS filled_values"),
        )
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    lowercase_expr = (
        f"IF(length(name) = octet_length(name), {ascii_lower('name')}, lower(name))"
    )
    return (
        lines.filter("line_no = 1")
        .selectExpr(
            "file_id",
            "line_text AS header_text",
            f"{csv_text.split_fields('line_text')} AS names",
        )
        .selectExpr(
            "*",
            "size(names) AS width",
            with_pushdown_barrier(
                f"transform(names, name -> {lowercase_expr}) AS lower_names"
            ),
        )
    )


def _parse_data_lines(lines: DataFrame, headers: SideTable) -> DataFrame:
    """Split lines into ``fields`` (null if malformed), skipping empty lines and lines equal to their header.

    A line is malformed if it has an unclosed quote or its field count differs from the header's.
    """
    is_well_formed = (
        f"size(parts) = width AND NOT {csv_text.has_open_quote('line_text')}"
    )
    return (
        _join_headers(repartition_small_source(lines), headers)
        .filter("line_text != '' AND line_text != header_text")
        .selectExpr(
            "*", with_pushdown_barrier(f"{csv_text.split_fields('line_text')} AS parts")
        )
        .selectExpr("* EXCEPT (parts)", f"IF({is_well_formed}, parts, NULL) AS fields")
    )


def _join_headers(lines: DataFrame, headers: SideTable) -> DataFrame:
    """Join lines to their headers. If there are too many to broadcast, join through the few distinct layouts."""
    if headers.is_small:
        return headers.attach_to(lines, ["file_id"])
    hashed_headers = headers.rows.withColumn("layout", expr("unhex(md5(header_text))"))
    file_layouts = SideTable.store(
        hashed_headers.select("file_id", "layout"), "file-layouts"
    )
    layouts = SideTable.store(hashed_headers.drop("file_id").distinct(), "layouts")
    return layouts.attach_to(
        file_layouts.attach_to(lines, ["file_id"]), ["layout"]
    ).drop("layout")
