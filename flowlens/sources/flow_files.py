"""Reads flow records from CSV or Parquet in the form the jobs expect."""

import logging

from pyspark.sql import DataFrame, SparkSession

from flowlens.schema import FEATURES, ORIGIN_TYPES
from flowlens.sources.csv_files import read_multiline_csv
from flowlens.sources.csv_folders import CsvFolder
from flowlens.sources.storage import scratch_folder
from flowlens.sources.tables import materialize, write_table

logger = logging.getLogger(__name__)

FORMATS = ("csv", "multiline-csv", "parquet")

# Read features as doubles, since some tools write integer columns that contain nulls as floats (e.g. 6.0).
_CSV_TYPES = {**ORIGIN_TYPES, **dict.fromkeys(FEATURES, "double")}


def read_flows(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    quarantine: str | None = None,
) -> DataFrame:
    """Read flow records, generating a ``flow_id`` if it is missing.

    Model fitting takes several passes, so CSV is parsed once and materialized in the shared working folder. Any
    table with generated IDs is also materialized, to keep the IDs stable across passes.

    Args:
        file_format: ``csv`` reads one record per line using each file's own header, and drops and counts malformed
            lines. ``multiline-csv`` allows newlines in quoted fields, but fails on any malformed input.
        quarantine: Path of a new table to write the malformed lines to.
    """
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")
    if file_format == "csv":
        return _read_csv_by_line(spark, path, quarantine)
    flows_df = (
        spark.read.parquet(path)
        if file_format == "parquet"
        else read_multiline_csv(spark, path, _CSV_TYPES)
    )
    if "flow_id" not in (column.lower() for column in flows_df.columns):
        return materialize(
            flows_df.selectExpr("monotonically_increasing_id() AS flow_id", "*"),
            "flows",
        )
    return flows_df if file_format == "parquet" else materialize(flows_df, "flows")


def _read_csv_by_line(
    spark: SparkSession, path: str, quarantine: str | None
) -> DataFrame:
    csv_folder = CsvFolder.load(spark, path, scratch_folder(spark, "csv"), _CSV_TYPES)
    line_counts = csv_folder.files.selectExpr(
        "sum(kept_lines)", "sum(quarantined_lines)", "sum(skipped_lines)"
    ).first()
    log_level = logging.WARNING if line_counts[1] else logging.INFO
    logger.log(
        log_level, "%s: %d lines kept, %d malformed, %d skipped", path, *line_counts
    )
    if quarantine:
        write_table(csv_folder.quarantine, quarantine)
    if "flow_id" not in csv_folder.types:
        return csv_folder.kept.selectExpr("line_id AS flow_id", "record.*")
    flow_id_expr = "nvl(record.flow_id, 'line-' || line_id) AS _id"
    return (
        csv_folder.kept.selectExpr(flow_id_expr, "record.*")
        .drop("flow_id")
        .withColumnRenamed("_id", "flow_id")
    )
