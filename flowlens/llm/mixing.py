"""Mixes sources to target weights, downsampling or repeating each source to meet its exact budget.

Documents get a hash-based sort key, and each source is range-partitioned and sorted by it. Distributed prefix sums of
the sizes locate the cutoff where the source's budget is exhausted. The cutoff is one row per source and fully
determines how much of each document is sampled, so the texts themselves are never sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from flowlens.functions.rows import unique_column_name
from flowlens.llm.batches import column, text_column
from flowlens.llm.prefix_sums import with_prefix_sum
from flowlens.llm.words import WORD_PATTERN, word_count
from flowlens.operators.side_tables import SideTable
from flowlens.sources.tables import create_local_dataframe, materialize


@dataclass(frozen=True)
class SourceMix:
    """Configuration for a training mix. Sampling is deterministic and independent of the input partitioning.

    Null is treated as a regular source. A null or blank text has size 0 and is never sampled. Rows of one source
    with the same id (including null) and size share a sort key and are treated identically: if the cutoff falls on
    them, each contributes the same amount, rounded down. Empty input produces an empty result.

    Attributes:
        weights: A mapping from source to weight, where unlisted sources default to 0, or a list of weights assigned
            round-robin to the sources in code point order, nulls last.
        total_share: The size of the mix, as a multiple of the total corpus size.
        max_epochs: Caps a source's target at this multiple of its size. The excess is redistributed among the other
            sources by weight until none exceeds its cap.
        seed: The hash seed that determines which documents are sampled.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_col: str = "doc_id"
    source_col: str = "source"

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.total_share < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "give at least one weight and one epoch, and no negative weight or total_share"
            )

    def plan(self, df: DataFrame, size_col: str = "size") -> DataFrame:
        """Adds ``source_size``, the source's ``target`` and ``taken``, replacing any columns with those names.

        ``taken`` is the amount sampled from the row, including repeats. Its sum over a source equals the target,
        rounded to an integer.

        Args:
            df: The input rows. They are scanned more than once, so materialize sizes that are expensive to compute.
            size_col: The column with each row's word or token count. Null and negative values count as 0.
        """
        size = greatest(column(size_col).cast("long"), lit(0))
        cutoff_col = unique_column_name("_cut", df)
        output_cols = {
            "source_size": col(cutoff_col).source_size,
            "target": col(cutoff_col).target,
            "taken": self._taken(cutoff_col, size),
        }
        return (
            self._with_cut(df, size, cutoff_col)
            .withColumns(output_cols)
            .drop(cutoff_col)
        )

    def apply(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Samples by word count, returning one row per document and zero-based ``epoch``, with all input columns.

        The document that exhausts a source's budget is truncated after the last sampled word; all others are kept
        intact, regardless of length. An existing ``epoch`` column is replaced.
        """
        size_col, cutoff_col, taken_col = (
            unique_column_name(base_name, documents)
            for base_name in ("_size", "_cut", "_taken")
        )
        planned = self._with_cut(
            documents.withColumn(size_col, word_count(text_col)),
            col(size_col),
            cutoff_col,
        )
        planned = planned.withColumn(taken_col, self._taken(cutoff_col, col(size_col)))
        epochs = when(
            col(taken_col) > 0,
            sequence(lit(0), expr(f"int(({taken_col} - 1) div {size_col})")),
        )
        remaining_words = col(taken_col) - col("epoch") * col(size_col)
        words_with_whitespace = regexp_extract_all(
            text_column(text_col), lit(rf"\G[\x20\x09-\x0D]*{WORD_PATTERN}"), 0
        )
        truncated_text = array_join(
            F.slice(words_with_whitespace, 1, remaining_words.cast("int")), ""
        )
        return (
            planned.withColumn("epoch", explode(epochs))
            .withColumn(
                text_col,
                when(remaining_words < col(size_col), truncated_text).otherwise(
                    column(text_col)
                ),
            )
            .drop(size_col, cutoff_col, taken_col)
        )

    def _source(self) -> Column:
        """Wraps the source in a struct to make it a null-safe join key."""
        return struct(column(self.source_col).cast("string").alias("name"))

    def _place(self, size: Column) -> Column:
        """Returns the sort key that orders a row pseudorandomly within its source."""
        return struct(
            xxhash64(lit(self.seed), column(self.id_col), size).alias("key"),
            size.alias("size"),
        )

    def _taken(self, cutoff_col: str, size: Column) -> Column:
        cutoff = col(cutoff_col)
        sort_key = self._place(size)
        return cutoff.epochs * size + when(sort_key < cutoff.place, size).when(
            sort_key == cutoff.place, cutoff.part
        ).otherwise(0)

    def _with_cut(self, df: DataFrame, size: Column, cutoff_col: str) -> DataFrame:
        """Adds the source's target, full ``epochs``, cutoff key (``place``) and amount sampled there (``part``)."""
        key_counts = df.groupBy(
            self._source().alias("source"), self._place(size).alias("place")
        ).count()
        weighted = key_counts.withColumn("amount", col("place.size") * col("count"))
        prefix_sums = with_prefix_sum(
            weighted, "before", col("amount"), [col("place")], group="source"
        )

        source_sizes = materialize(
            prefix_sums.groupBy("source").agg(F.sum("amount").alias("source_size")),
            "sources",
        )
        budgets = self._targets(source_sizes).selectExpr(
            "*",
            "bigint(round(target)) div greatest(source_size, 1) AS epochs",
            "bigint(round(target)) % greatest(source_size, 1) AS rest",
        )
        budgets = SideTable.store(budgets, "budgets")
        cutoff_keys = (
            budgets.attach_to(prefix_sums, ["source"])
            .filter("before <= rest AND rest < before + amount")
            .selectExpr("source", "place", "(rest - before) div count AS part")
        )
        join_key = unique_column_name("_source", df)
        cutoffs = budgets.rows.join(cutoff_keys, "source", "left").select(
            col("source").alias(join_key),
            struct("source_size", "target", "epochs", "place", "part").alias(
                cutoff_col
            ),
        )
        return (
            SideTable.store(cutoffs, "cuts")
            .attach_to(df.withColumn(join_key, self._source()), [join_key])
            .drop(join_key)
        )

    def _targets(self, source_sizes: DataFrame) -> DataFrame:
        """Computes targets by raising the amount per unit of weight until the uncapped sources fill the total."""
        sources = materialize(self._with_weights(source_sizes), "weights")
        cap = col("source_size") * self.max_epochs
        weight = col("weight")
        amount_per_weight, prev_capped_count = 0.0, -1
        while True:
            is_capped = weight * amount_per_weight > cap
            total_size, capped_count, capped_amount, uncapped_weight = sources.agg(
                F.sum("source_size"),
                count_if(is_capped),
                F.sum(when(is_capped, cap)),
                F.sum(when(~is_capped, weight)),
            ).first()
            if capped_count <= prev_capped_count or not uncapped_weight:
                return sources.select(
                    "source",
                    "source_size",
                    least(weight * amount_per_weight, cap).alias("target"),
                )
            amount_per_weight = (
                self.total_share * total_size - (capped_amount or 0)
            ) / uncapped_weight
            prev_capped_count = capped_count

    def _with_weights(self, source_sizes: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            weight_rows = [
                ({"name": name}, float(weight)) for name, weight in self.weights.items()
            ]
            weights = create_local_dataframe(
                source_sizes.sparkSession,
                weight_rows,
                "source struct<name: string>, weight double",
            )
            return source_sizes.join(broadcast(weights), "source", "left").fillna(
                {"weight": 0.0}
            )
        weight_array = array(*(lit(float(weight)) for weight in self.weights))
        indexed_sources = with_prefix_sum(
            source_sizes, "number", lit(1), [col("source.name").asc_nulls_last()]
        )
        return indexed_sources.withColumn(
            "weight", weight_array[(col("number") % len(self.weights)).cast("int")]
        )
