"""Helpers for writing and printing reports, which are DataFrames keyed by title."""

import logging
import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from flowlens.session import run_concurrently
from flowlens.sources.tables import write_table

logger = logging.getLogger(__name__)


def write_reports(reports: Mapping[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Write the reports concurrently to new Parquet tables named after their titles, and return the written tables."""
    write_actions = [
        partial(write_table, df, f"{path}/{re.sub('[^a-z0-9]+', '-', title.lower())}")
        for title, df in reports.items()
    ]
    written_reports = dict(
        zip(
            reports,
            run_concurrently(next(iter(reports.values())).sparkSession, *write_actions),
            strict=True,
        )
    )
    logger.info("the reports are in %s", path)
    return written_reports


def print_rows(title: str, df: DataFrame) -> None:
    """Print all rows without truncation, fetching one partition at a time."""
    print(title)
    print(f"|{'|'.join(df.columns)}|")
    for row in df.toLocalIterator():
        print(f"|{'|'.join('NULL' if value is None else str(value) for value in row)}|")


def print_preview(title: str, df: DataFrame, path: str, max_rows: int = 20) -> None:
    """Print the first rows of a saved table, along with its total row count and path."""
    row_count = df.count()
    print_rows(
        f"{title}: {min(max_rows, row_count)} of {row_count} rows; all are in {path}",
        df.limit(max_rows),
    )
