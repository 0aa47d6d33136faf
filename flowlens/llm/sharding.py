"""Rendezvous hashing over weighted shards (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each record gets a score per shard, derived from a hash of the record key and the shard id. Scores are exponentially
distributed with the shard's weight as the rate. The record goes to the lowest-scoring shard, so each shard's expected
share of keys is proportional to its weight. Scores are independent across shards: adding a shard only moves records
into that shard, and retiring one (by setting its weight to 0) only moves the records it held.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    ln,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from flowlens.functions.rows import unique_column_name
from flowlens.llm.batches import column
from flowlens.llm.prefix_sums import with_prefix_sum

_MANTISSA_BITS = 52


@dataclass(frozen=True)
class ShardLayout:
    """A set of weighted shards, numbered from 0.

    Shard assignment depends only on the record key, which is cast to string so that its type does not matter. Other
    columns may contain anything, including null, empty or very long text. Rows with the same key go to the same shard,
    as do all rows with a null key. Empty input produces empty output.
    """

    weights: Sequence[float]
    key_col: str = "doc_id"

    def __post_init__(self):
        if not any(self.weights) or not all(
            0 <= weight < math.inf for weight in self.weights
        ):
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )

    @classmethod
    def even(cls, n_shards: int, key_col: str = "doc_id") -> "ShardLayout":
        """Create a layout of equally weighted shards."""
        return cls((1.0,) * n_shards, key_col)

    def grown(self, *weights: float) -> "ShardLayout":
        """Return a new layout with shards of the given weights appended."""
        return ShardLayout((*self.weights, *weights), self.key_col)

    def shard(self) -> Column:
        """Return a column expression for each row's shard id. No shuffle is required."""
        key = column(self.key_col).cast("string")

        def score_shard(weight: Column, shard_id: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key, shard_id), 64 - _MANTISSA_BITS) + 0.5
            ) / 2.0**_MANTISSA_BITS
            return when(
                weight > 0,
                struct((-ln(uniform) / weight).alias("time"), shard_id.alias("shard")),
            )

        return array_min(
            transform(lit([float(weight) for weight in self.weights]), score_shard)
        )["shard"]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add or replace ``shard`` and ``slot``, a contiguous zero-based row number within the shard, ordered by key.

        Null keys sort first, and rows with duplicate keys get consecutive slots in arbitrary order.
        """
        sharded_df = df.withColumn("shard", self.shard())
        return with_prefix_sum(
            sharded_df, "slot", lit(1), [column(self.key_col)], group="shard"
        )

    def moves(self, df: DataFrame, new_layout: "ShardLayout") -> DataFrame:
        """Return the rows whose shard changes under ``new_layout``, with ``old_shard`` and ``new_shard`` columns."""
        sharded_df = df.withColumns(
            {"old_shard": self.shard(), "new_shard": new_layout.shard()}
        )
        return sharded_df.filter("old_shard != new_shard")

    def write(self, df: DataFrame, path: str) -> None:
        """Write a new Parquet table partitioned by shard. Large shards are split across tasks by key range."""
        sort_cols = [col("shard"), column(self.key_col)]
        partition_id_col = unique_column_name("_origin", df)
        # Salt with the input partition id so that even a heavily skewed key can span several range partitions.
        sharded_df = df.withColumns(
            {"shard": self.shard(), partition_id_col: spark_partition_id()}
        )
        sorted_df = (
            sharded_df.repartitionByRange(*sort_cols, partition_id_col)
            .drop(partition_id_col)
            .sortWithinPartitions(*sort_cols)
        )
        sorted_df.write.partitionBy("shard").parquet(path)
