"""Derived tables that are usually small but unbounded, such as file headers, category counts and value histograms.

Each table is materialized once and its size is measured during the write. Only small tables are broadcast or sorted
in a single task. Larger ones produce the same results using salted joins and range partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from flowlens.functions.rows import row_hash, unique_column_name
from flowlens.functions.sql import quote_identifiers, quote_identifier
from flowlens.session import get_shuffle_partitions
from flowlens.sources.tables import materialize

SMALL_BYTES_SETTING = "spark.flowlens.smallTableBytes"
DEFAULT_SMALL_BYTES = 32 * 1024 * 1024

_FIELD_OVERHEAD_BYTES = 16
# The sample used to estimate key frequencies targets twice this many rows per shuffle partition.
_SAMPLED_ROWS_PER_SALT = 100


def get_small_table_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast or processed in a single task."""
    return int(spark.conf.get(SMALL_BYTES_SETTING, str(DEFAULT_SMALL_BYTES)))


@dataclass(frozen=True)
class SideTable:
    """A materialized DataFrame and whether its measured size is within the small-table threshold."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def store(cls, df: DataFrame, purpose: str) -> "SideTable":
        """Materialize ``df`` in the shared scratch folder and compare its uncompressed size with the threshold."""
        row_bytes = (
            f"octet_length(string(struct({', '.join(quote_identifiers(df.columns))})))"
        )
        overhead = _FIELD_OVERHEAD_BYTES * len(df.columns)
        observation = Observation()
        materialized_df = materialize(
            df.observe(
                observation, expr(f"nvl(sum({row_bytes} + {overhead}), 0) AS bytes")
            ),
            purpose,
        )
        return cls(
            materialized_df,
            observation.get["bytes"] <= get_small_table_bytes(df.sparkSession),
        )

    def attach_to(
        self,
        fact_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        hot_keys: bool = True,
    ) -> DataFrame:
        """Join this table to a large fact table whose join keys may be skewed.

        Args:
            hot_keys: Set to False to skip hot key detection when each key represents a single record.
        """
        if self.is_small:
            return fact_df.join(broadcast(self.rows), list(on), how)
        if hot_keys:
            return salted_join(fact_df, self.rows, on, how)
        return fact_df.join(self.rows.hint("merge"), list(on), how)

    def renamed(self, **new_names: str) -> "SideTable":
        """Return the same materialized table with its columns renamed."""
        return SideTable(self.rows.withColumnsRenamed(new_names), self.is_small)

    def with_running_total(
        self, group_column: str, order_by: Sequence[Column], weight: Column
    ) -> DataFrame:
        """Add ``weight_before``, the exclusive running sum of ``weight`` per group, and ``group_weight``, the total.

        ``order_by`` must have no ties within a group.
        """
        if self.is_small:
            group_window = Window.partitionBy(group_column)
            return self.rows.withColumns(
                {
                    "weight_before": _exclusive_running_sum(
                        weight, group_window.orderBy(*order_by)
                    ),
                    "group_weight": F.sum(weight).over(group_window),
                }
            )
        # Range boundaries are sampled, so materialize the result to give both downstream plans the same ranges.
        partitioned_df = self.rows.repartitionByRange(
            group_column, *order_by
        ).withColumn("_range", spark_partition_id())
        partitioned_df = materialize(partitioned_df, "ranges")
        # The row count is at most the number of ranges plus the number of groups.
        offsets = (
            partitioned_df.groupBy(group_column, "_range")
            .agg(F.sum(weight).alias("_weight"))
            .select(
                group_column,
                "_range",
                _exclusive_running_sum(
                    col("_weight"), Window.partitionBy(group_column).orderBy("_range")
                ).alias("_offset"),
                F.sum("_weight")
                .over(Window.partitionBy(group_column))
                .alias("group_weight"),
            )
        )
        range_window = Window.partitionBy(group_column, "_range").orderBy(*order_by)
        return (
            SideTable.store(offsets, "range-totals")
            .attach_to(partitioned_df, [group_column, "_range"], hot_keys=False)
            .withColumn(
                "weight_before",
                col("_offset") + _exclusive_running_sum(weight, range_window),
            )
            .drop("_range", "_offset")
        )


def salted_join(
    fact_df: DataFrame, side_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, salting each hot key of ``fact_df`` in proportion to its frequency.

    Only the ``side_df`` rows with a hot key are replicated. Frequencies are estimated from a sample, which affects
    the partitioning but never the result.
    """
    hash_column, salt_count_column, salt_column = (
        unique_column_name(name, fact_df, side_df)
        for name in ("_key", "_salts", "_salt")
    )
    key_hash = xxhash64(
        *(
            col(quote_identifier(name)).try_cast(fact_df.schema[name].dataType)
            for name in on
        )
    )
    sample_size = (
        2 * _SAMPLED_ROWS_PER_SALT * get_shuffle_partitions(fact_df.sparkSession)
    )
    sampled_keys = fact_df.select(key_hash.alias(hash_column)).sample(
        min(1.0, sample_size / max(fact_df.count(), 1)), seed=0
    )
    salt_counts = sampled_keys.groupBy(hash_column).agg(
        ceil(count("*") / _SAMPLED_ROWS_PER_SALT).alias(salt_count_column)
    )
    # At most about two rows per task. Materialize them so both sides of the join see the same hot keys.
    hot_keys_df = broadcast(
        materialize(salt_counts.filter(col(salt_count_column) > 1), "heavy-keys")
    )

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        return (
            df.withColumn(hash_column, key_hash)
            .join(hot_keys_df, hash_column, "left")
            .withColumn(salt_column, salt_expr)
            .drop(hash_column, salt_count_column)
        )

    # Include the input partition ID so that exact duplicate rows are also spread across salts.
    fact_salt = coalesce(
        pmod(xxhash64(spark_partition_id(), row_hash(fact_df)), salt_count_column),
        lit(0),
    )
    exploded_salts = explode(sequence(lit(0), coalesce(salt_count_column, lit(1)) - 1))
    return (
        add_salt(fact_df, fact_salt)
        .join(add_salt(side_df, exploded_salts).hint("merge"), [*on, salt_column], how)
        .drop(salt_column)
    )


def _exclusive_running_sum(weight: Column, window: WindowSpec) -> Column:
    return (
        F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - weight
    )
