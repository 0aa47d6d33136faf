"""Queries that read the CSV files in ``flow_csv_lines`` or write flows as CSV."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.jobs.collect import export_csv
from flowlens.jobs.load_csv import LoadedCsv, load_csv_lines
from flowlens.jobs.train import count_lines_by_status
from flowlens.operators.csv_lines import (
    FLOW_FILE_COLUMNS,
    assign_roles,
    check_headers,
    infer_schemas,
    parse_lines,
)
from flowlens.plans.inputs import read_table
from flowlens.sources.storage import scratch_folder


def load_flow_files(spark: SparkSession, data_dir: str) -> LoadedCsv:
    """Load the files into a typed table and a quarantine table in the shared scratch folder."""
    return load_csv_lines(
        read_table(spark, data_dir, "flow_csv_lines"),
        f"{scratch_folder(spark, 'csv')}/flows",
    )


def csv_scan_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files and read back every data line as a typed row, with malformed lines flagged."""
    return load_flow_files(spark, data_dir).lines.selectExpr(
        "line_id", "file_id", "is_malformed", *FLOW_FILE_COLUMNS
    )


def csv_excluded_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's data lines by status: valid for training, incomplete or malformed."""
    return count_lines_by_status(
        parse_lines(read_table(spark, data_dir, "flow_csv_lines"))
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its lines."""
    return infer_schemas(read_table(spark, data_dir, "flow_csv_lines"))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a model role (label, categorical, numeric or unused) to each file's columns."""
    return assign_roles(csv_infer_schema(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file has the columns required for preprocessing and training."""
    return check_headers(read_table(spark, data_dir, "flow_csv_lines"))


def flow_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full ``flows`` table to CSV with a header and read it back."""
    return export_csv(
        read_table(spark, data_dir, "flows"), scratch_folder(spark, "export")
    )
