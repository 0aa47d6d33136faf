"""Indexes the values of string columns by frequency.

MLlib's ``StringIndexer`` holds all values in one process, which does not scale to high-cardinality columns such as
server names and user agents. This index is a table instead: it is ranked by Spark and applied with a join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, expr, lit

from flowlens.functions.sql import quote_identifier, text
from flowlens.operators.columns import infer_column_roles
from flowlens.operators.side_tables import SideTable
from flowlens.schema import LABEL
from flowlens.sources.tables import create_local_dataframe, materialize


def index_column(column: str) -> str:
    return f"{column}_idx"


@dataclass(frozen=True)
class CategoryIndex:
    """A lookup ``table`` with ``column_name``, ``category``, ``flow_count`` and ``idx`` for every observed value."""

    columns: tuple[str, ...]
    table: SideTable

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "CategoryIndex":
        """Indexes each column's non-null values from 0 in one pass, by descending frequency, then code point order."""
        stack_args = ", ".join(
            f"{text(column)}, string({quote_identifier(column)})" for column in columns
        )
        counts = SideTable.store(
            df.selectExpr(
                f"stack({len(columns)}, {stack_args}) AS (column_name, category)"
            )
            .filter("category IS NOT NULL")
            .groupBy("column_name", "category")
            .agg(expr("count(*) AS flow_count")),
            "categories",
        )
        ranked = counts.with_running_total(
            "column_name", [desc("flow_count"), asc("category")], lit(1)
        )
        indexed = ranked.selectExpr(
            "column_name", "category", "flow_count", "int(weight_before) AS idx"
        )
        return cls(
            tuple(columns), replace(counts, rows=materialize(indexed, "category-index"))
        )

    @classmethod
    def from_lists(
        cls, spark: SparkSession, values: Mapping[str, Sequence[str]]
    ) -> "CategoryIndex":
        """Rebuilds an externally fitted index from each column's ordered values. Counts are unknown and left null."""
        rows = (
            (column, value, None, idx)
            for column in values
            for idx, value in enumerate(values[column])
        )
        table = create_local_dataframe(
            spark,
            rows,
            "column_name string, category string, flow_count bigint, idx int",
        )
        return cls(tuple(values), SideTable.store(table, "category-index"))

    def values(self, column: str) -> list[str]:
        """Returns a column's values in index order, for formats that store them as a single list."""
        categories = self.table.rows.filter(f"column_name = {text(column)}")
        return [row.category for row in categories.orderBy("idx").toLocalIterator()]

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The number of known categories in each column."""
        return {
            **dict.fromkeys(self.columns, 0),
            **dict(self.table.rows.groupBy("column_name").count().collect()),
        }

    def apply(self, df: DataFrame, keep_unseen: bool = False) -> DataFrame:
        """Adds ``<column>_idx`` for each column.

        A null or unseen value fails the job, unless ``keep_unseen`` is set, which maps it to the first unused index.
        """
        for column in self.columns:
            lookup = self.table.rows.filter(f"column_name = {text(column)}").selectExpr(
                f"category AS {quote_identifier(column)}", "idx AS _idx"
            )
            error_message = f"{text(f'unseen value in {column}: ')} || nvl({quote_identifier(column)}, 'null')"
            fallback = (
                self.sizes[column] if keep_unseen else f"raise_error({error_message})"
            )
            df = (
                replace(self.table, rows=lookup)
                .attach_to(df, [column], "left")
                .selectExpr(
                    "* EXCEPT (_idx)",
                    f"coalesce(_idx, {fallback}) AS {quote_identifier(index_column(column))}",
                )
            )
        return df


def index_label(df: DataFrame) -> DataFrame:
    """Adds ``label_idx`` as a double: the frequency-based index of a string label, or the value of a numeric one.

    Returns the input unchanged if it has no label column.
    """
    label_col = infer_column_roles(df).label
    if label_col is None:
        return df
    df = df.withColumnRenamed(label_col, LABEL)
    if dict(df.dtypes)[LABEL] != "string":
        return df.selectExpr("*", f"double({LABEL}) AS label_idx")
    return (
        CategoryIndex.fit(df, [LABEL])
        .apply(df)
        .withColumn("label_idx", expr("double(label_idx)"))
    )
