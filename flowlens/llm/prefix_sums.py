"""Running totals over groups that are too large for one task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, spark_partition_id, struct

from flowlens.functions.rows import unique_column_name
from flowlens.llm.batches import column
from flowlens.operators.side_tables import SideTable
from flowlens.shipping import ship_package
from flowlens.sources.tables import materialize


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order_by: Sequence[Column],
    group: str | None = None,
) -> DataFrame:
    """Adds ``output_col``, the exclusive prefix sum of ``weight`` within each ``group``, or over the whole table.

    The rows are range-partitioned and sorted, so a large group spreads over many tasks. Each task computes local
    prefix sums while materializing its partition, and one offset per partition and group then accounts for the
    preceding partitions. Null is treated as a regular group. Rows that tie on ``order_by`` are ordered arbitrarily
    and may span several partitions.

    Args:
        df: The input rows. They are scanned twice, first to sample range boundaries, so materialize expensive inputs.
        weight: A non-null, non-negative integer expression.
    """
    ship_package(df.sparkSession)
    segment_col, local_sum_col, offset_col = (
        unique_column_name(base_name, df)
        for base_name in ("_piece", "_within", "_shift")
    )
    sort_keys = [column(group), *order_by] if group else list(order_by)
    partitioned = (
        df.withColumn(segment_col, spark_partition_id())
        .repartitionByRange(*sort_keys, segment_col)
        .sortWithinPartitions(*sort_keys)
    )
    segment_key = struct(
        (column(group) if group else lit(0)).alias("group"),
        spark_partition_id().alias("range"),
    )
    prefix_sum_udf = arrow_udf(_exclusive_prefix_sum, "long").asNondeterministic()
    local_sums = materialize(
        partitioned.withColumns(
            {
                segment_col: segment_key,
                local_sum_col: prefix_sum_udf(weight.cast("long")),
            }
        ),
        "ranges",
    )

    window = Window.partitionBy(f"{segment_col}.group").orderBy(f"{segment_col}.range")
    segment_totals = local_sums.groupBy(segment_col).agg(
        F.sum(weight).alias("weight"), F.min(local_sum_col).alias("first")
    )
    offsets = segment_totals.select(
        segment_col,
        (F.sum("weight").over(window) - col("weight") - col("first")).alias(offset_col),
    )
    joined = SideTable.store(offsets, "range-totals").attach_to(
        local_sums, [segment_col]
    )
    return joined.withColumn(output_col, col(local_sum_col) + col(offset_col)).drop(
        segment_col, local_sum_col, offset_col
    )


def _exclusive_prefix_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    total = 0
    for batch in batches:
        weights = batch.to_numpy()
        yield pa.array(total + np.cumsum(weights) - weights)
        total += int(weights.sum())
