"""CSV I/O that preserves special characters and non-finite numbers, and a text reader that adds line numbers."""

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, replace
from pyspark.sql.types import StructType

from flowlens.functions.sql import quote_identifier
from flowlens.operators.side_tables import SideTable
from flowlens.sources.storage import Folder
from flowlens.sources.tables import (
    repartition_by_size,
    materialize,
    estimate_source_bytes,
)

# RFC 4180 quoting with no whitespace trimming. By default Spark escapes with a backslash and trims on write.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap the number of rows per file.
_ROWS_PER_FILE = 1_000_000
_EXPORT_ENTRIES = "{part-*.csv,_SUCCESS,_temporary,_staged-*,_replaced}"
_TEXT_BYTES_PER_TASK = 16 * 2**20
_LINES_PER_RUN = 128


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a folder of UTF-8 CSV files, replacing any previous export. Empty strings are read back as null.

    The previous export stays in place until the new one is fully written. It is then moved to the ``_replaced``
    subfolder, which Spark ignores and which must be cleaned up manually. Raises ``FileExistsError`` if the path
    contains anything other than an export.
    """
    folder = Folder(df.sparkSession, path)
    if not folder.holds_only(_EXPORT_ENTRIES):
        raise FileExistsError(
            f"{path} holds something other than an earlier export and is left as it is"
        )
    writer = df.write.options(
        **_DIALECT, header=header, maxRecordsPerFile=_ROWS_PER_FILE
    )
    # An unquoted string at the start of a file could be mistaken for a byte-order mark (BOM).
    starts_with_string = not header and df.dtypes[0][1] == "string"
    staging_name = folder.new_name("_staged")
    try:
        writer.csv(
            folder.child(staging_name), lineSep="\n", quoteAll=starts_with_string
        )
        _commit_staged_files(folder, staging_name)
    finally:
        folder.discard(staging_name)


def _commit_staged_files(folder: Folder, staging_name: str) -> None:
    """Swap in the staged files. ``_SUCCESS`` is moved out first and in last, so it only marks a complete export."""
    if previous_files := [
        name for name in folder.names() if name.startswith(("_SUCCESS", "part-"))
    ]:
        backup_dir = f"_replaced/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
        folder.create(backup_dir)
        for name in previous_files:
            folder.move(name, f"{backup_dir}/{name}")
    for name in reversed(folder.names(staging_name)):
        folder.move(f"{staging_name}/{name}", name)


def read_export(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = True
) -> DataFrame:
    """Read an export written by ``write_csv``, failing on any value that does not match the schema."""
    reader = spark.read.schema(schema).options(
        **_DIALECT, header=header, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path, lineSep="\n")


def read_multiline_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read CSV files that share a header and may have newlines in quoted fields. Each file is read by a single task.

    An unclosed quote would consume the following lines, so any malformed input is an error: unbalanced or
    unescaped quotes, a record with the wrong number of fields, or a mismatched header.

    Args:
        column_types: Data types by lowercase column name. Failed casts yield null, and unlisted columns stay strings.
    """
    quote_count = F.sum(
        octet_length("value") - octet_length(replace("value", lit('"')))
    )
    quote_counts_df = (
        spark.read.text(path)
        .groupBy(col("_metadata.file_path"))
        .agg(quote_count.alias("quotes"))
    )
    if malformed_file := quote_counts_df.filter("quotes % 2 = 1").first():
        raise ValueError(f"{malformed_file.file_path} has a quote that is never closed")
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    df = spark.read.options(
        **_DIALECT, **strict_options, header=True, multiLine=True
    ).csv(path)
    return df.selectExpr(
        *(
            f"try_cast({quote_identifier(name)} AS {column_types.get(name.lower(), 'string')}) AS {quote_identifier(name)}"
            for name in df.columns
        )
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files under a path as ``line_id``, ``file_id``, ``file_name``, ``line_no`` and ``line_text``.

    Large files are split into blocks and read in parallel. Lines are numbered within each block, then offset by
    the total line count of the preceding blocks.

    With many small files, Spark packs the largest into the same partition, which skews the parsing work. Lines
    are therefore repartitioned evenly, in small chunks that keep adjacent lines together.
    """
    text_df = spark.read.option("recursiveFileLookup", True).text(path)
    lines_df = text_df.selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )
    lines_df = materialize(lines_df, "lines")
    preceding_lines_expr = "sum(line_count) OVER (PARTITION BY file_name ORDER BY block_start) - line_count"
    block_offsets_df = (
        lines_df.groupBy("file_name", "block_start")
        .agg(expr("count(*) AS line_count"), expr("min(line_id) AS first_id"))
        .selectExpr(
            "file_name",
            "block_start",
            f"{preceding_lines_expr} + 1 - first_id AS shift",
        )
    )
    numbered_df = SideTable.store(block_offsets_df, "blocks").attach_to(
        lines_df, ["file_name", "block_start"], hot_keys=False
    )
    numbered_df = numbered_df.selectExpr(
        "line_id",
        "xxhash64(file_name) AS file_id",
        "file_name",
        "line_id + shift AS line_no",
        "line_text",
    )
    return repartition_by_size(
        numbered_df,
        expr(f"line_id DIV {_LINES_PER_RUN}"),
        estimate_source_bytes(text_df),
        _TEXT_BYTES_PER_TASK,
    )
