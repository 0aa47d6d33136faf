"""Loads a folder of CSV files, each with its own header, into one typed table with line counts for reconciliation.

Each record is a single line, so large files are splittable and a malformed line does not affect other records.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import csv_text
from flowlens.functions.sql import array_of_strings, quote_identifier
from flowlens.operators.csv_lines import get_header_names, infer_types, parse_records
from flowlens.sources.csv_files import read_lines
from flowlens.sources.storage import scratch_scope
from flowlens.sources.tables import write_table


@dataclass(frozen=True)
class CsvFolder:
    """The result of loading a folder of CSV files.

    Attributes:
        records: One row per data line: ``line_id``, ``file_name``, ``line_no``, ``is_malformed``, and either the
            typed ``record`` or, if malformed, the raw ``line_text``. ``record`` is a struct to avoid name collisions.
        files: One row per ``file_name``, with ``column_names`` and the counts ``kept_lines``, ``quarantined_lines``
            and ``skipped_lines``, which sum to its line count. Empty lines and all header lines are skipped.
        types: Data types by lowercase column name.
    """

    records: DataFrame
    files: DataFrame
    types: Mapping[str, str]

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        output_path: str,
        column_types: Mapping[str, str] | None = None,
    ) -> "CsvFolder":
        """Write new ``records`` and ``files`` tables under ``output_path``, merging columns by case-insensitive name.

        Args:
            column_types: Data types by lowercase column name. Failed casts yield null, and unlisted columns stay
                strings. If omitted, the narrowest type for each column is inferred, which takes an extra pass.
        """
        with scratch_scope():
            lines_df = read_lines(spark, path)
            headers_df = get_header_names(lines_df)
            column_names = sorted(
                name
                for (name,) in headers_df.selectExpr("explode(column_names)")
                .distinct()
                .collect()
            )
            if not column_names:
                raise FileNotFoundError(f"there is no CSV file with a header at {path}")
            known_types = (
                infer_types(lines_df) if column_types is None else column_types
            )
            column_types = {
                name: known_types.get(name, "string") for name in column_names
            }

            parsed_df = parse_records(lines_df, column_types).withColumn(
                "line_text", F.expr("IF(is_malformed, line_text, NULL)")
            )
            records_df = write_table(
                parsed_df.drop("file_id"),
                f"{output_path}/records",
                partition_by="is_malformed",
            )
            line_counts_df = records_df.groupBy("file_name").agg(
                F.expr("count_if(NOT is_malformed) AS kept_lines"),
                F.expr("count_if(is_malformed) AS quarantined_lines"),
            )
            files_df = (
                lines_df.groupBy("file_id", "file_name")
                .count()
                .join(headers_df, "file_id")
                .join(line_counts_df, "file_name", "left")
                .fillna(0)
                .selectExpr(
                    "* EXCEPT (file_id, count)",
                    "count - kept_lines - quarantined_lines AS skipped_lines",
                )
            )
            return cls(
                records_df, write_table(files_df, f"{output_path}/files"), column_types
            )

    @property
    def kept(self) -> DataFrame:
        """The well-formed records."""
        return self.records.filter("NOT is_malformed").drop("is_malformed", "line_text")

    @property
    def quarantine(self) -> DataFrame:
        """The malformed lines: those with an unclosed quote or a field count that differs from the header."""
        return self.records.filter("is_malformed").select(
            "file_name", "line_no", "line_text"
        )

    def column_totals(self) -> DataFrame:
        """Return control totals per file and column: data type, non-null count and sum of finite numeric values."""

        def build_value_exprs(index: int, name: str) -> tuple[str, str]:
            value_expr = f"record.{quote_identifier(name)}"
            numeric_expr = {
                "string": csv_text.to_number(value_expr),
                "boolean": "NULL",
            }.get(self.types[name], value_expr)
            return (
                f"{value_expr} IS NOT NULL AS is_filled_{index}",
                f"double({numeric_expr}) AS number_{index}",
            )

        def build_agg_expr(index: int) -> str:
            finite_expr = (
                f"IF(abs(number_{index}) < double('inf'), number_{index}, NULL)"
            )
            return f"struct(count_if(is_filled_{index}) AS filled_values, sum({finite_expr}) AS value_sum)"

        column_names_expr = array_of_strings(self.types)
        value_exprs = (
            expr
            for indexed_column in enumerate(self.types)
            for expr in build_value_exprs(*indexed_column)
        )
        # Unpivot after aggregating, so the explode runs once per file instead of once per line.
        totals_df = (
            self.kept.selectExpr("file_name", *value_exprs)
            .groupBy("file_name")
            .agg(
                F.expr(
                    f"array({', '.join(map(build_agg_expr, range(len(self.types))))}) AS totals"
                )
            )
            .selectExpr("file_name", "posexplode(totals) AS (slot, total)")
            .selectExpr("file_name", "slot", "total.*")
        )
        return (
            self.files.selectExpr("*", "explode(column_names) AS column_name")
            .selectExpr(
                "*",
                f"int(array_position({column_names_expr}, column_name)) - 1 AS slot",
            )
            .join(totals_df, ["file_name", "slot"], "left")
            .selectExpr(
                "file_name",
                "column_name",
                f"{array_of_strings(self.types.values())}[slot] AS data_type",
                "nvl(filled_values, 0) AS filled_values",
                "value_sum",
                "kept_lines",
                "quarantined_lines",
                "skipped_lines",
            )
        )
