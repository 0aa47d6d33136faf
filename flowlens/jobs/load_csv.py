"""Load flow CSV files with different schemas into a single typed table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.operators.csv_lines import FLOW_FILE_COLUMNS, parse_lines
from flowlens.sources.tables import write_table


@dataclass(frozen=True)
class LoadedCsv:
    """Result of a CSV load: all persisted data lines, including malformed ones."""

    lines: DataFrame

    @property
    def flows(self) -> DataFrame:
        """Well-formed lines, parsed into typed columns."""
        return self.lines.filter("NOT is_malformed").drop("is_malformed", "line_text")

    @property
    def quarantine(self) -> DataFrame:
        """Malformed lines, with their source location and raw text."""
        return self.lines.filter("is_malformed").selectExpr(
            f"* EXCEPT (is_malformed, {', '.join(FLOW_FILE_COLUMNS)})"
        )


def load_csv_lines(lines: DataFrame, path: str) -> LoadedCsv:
    """Parse each line once, using its source file's header, and write the result to a new Parquet table.

    Typed flows are written to the ``is_malformed=false`` partition and quarantined lines to ``is_malformed=true``.
    """
    parsed_df = parse_lines(lines).withColumn(
        "line_text", expr("IF(is_malformed, line_text, NULL)")
    )
    return LoadedCsv(write_table(parsed_df, path, partition_by="is_malformed"))
