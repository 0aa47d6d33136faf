"""Exact and approximate box plot statistics over entire DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from flowlens.functions.missing import is_finite
from flowlens.functions.sql import quote_identifiers, array_of_doubles, array_of_strings
from flowlens.operators.side_tables import SideTable

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_IS_OUTLIER = "(value < q1 - 1.5D * (q3 - q1) OR value > q3 + 1.5D * (q3 - q1))"


def unpivot_finite_values(
    df: DataFrame, features: Sequence[str], *passthrough_exprs: str
) -> DataFrame:
    """Unpivot features to one row per finite ``value``, with the feature index (``slot``) and passthrough columns."""
    return (
        df.selectExpr(
            *passthrough_exprs,
            f"{array_of_doubles(quote_identifiers(features))} AS _values",
        )
        .selectExpr("* EXCEPT (_values)", "posexplode(_values) AS (slot, value)")
        .filter(is_finite("value", "double"))
    )


def feature_name_sql(features: Sequence[str]) -> str:
    """Build a SQL expression that maps a ``slot`` from ``unpivot_finite_values`` to its feature name."""
    return f"{array_of_strings(features)}[slot]"


def compute_box_stats(
    df: DataFrame, features: Sequence[str], scaled: bool = False
) -> DataFrame:
    """Compute exact quartiles, 1.5 IQR whiskers and the outlier count for each feature.

    Spark's ``percentile`` collects a whole column in one task. To avoid that, this builds a histogram in a single
    scan and locates the quartiles from its cumulative counts.

    If ``scaled`` is set, quartiles and whiskers are divided by the feature's sample standard deviation. Scaling is
    applied last, so rounding never moves a value across an outlier threshold.
    """
    counts = (
        unpivot_finite_values(df, features)
        .groupBy("slot", "value")
        .agg(expr("count(*) AS copies"))
    )
    histogram = SideTable.store(counts, "histogram")
    box_stats = (
        histogram.rows.join(broadcast(_compute_exact_quartiles(histogram)), "slot")
        .groupBy("slot", "value_count", *QUARTILES)
        .agg(
            expr(f"min(value) FILTER (WHERE NOT {_IS_OUTLIER}) AS lower_whisker"),
            expr(f"max(value) FILTER (WHERE NOT {_IS_OUTLIER}) AS upper_whisker"),
            expr(f"sum(IF({_IS_OUTLIER}, copies, 0)) AS outliers"),
            # The median is within one standard deviation of the mean, so centring on it avoids catastrophic cancellation.
            expr("sum(copies * (value - median)) AS offsets"),
            expr("sum(copies * pow(value - median, 2)) AS squares"),
        )
        .selectExpr(
            "*",
            "sqrt(try_divide(squares - offsets * offsets / value_count, value_count - 1)) AS deviation",
        )
    )
    stat_columns = [*QUARTILES, "lower_whisker", "upper_whisker"]
    if scaled:
        features = [f"{feature}_scaled" for feature in features]
        stat_columns = [
            f"IF(deviation > 0, {column} / deviation, 0D) AS {column}"
            for column in stat_columns
        ]
    return box_stats.selectExpr(
        f"{feature_name_sql(features)} AS feature",
        "value_count",
        *stat_columns,
        "outliers",
    )


def approximate_quartiles(
    values_df: DataFrame, group_columns: Sequence[str], relative_error: float
) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of ``value`` per group, for a batch or a stream.

    The quartiles come from a mergeable sketch. Their rank error is less than ``relative_error`` times the count.
    """
    probabilities = ", ".join(f"{probability}D" for probability in QUARTILES.values())
    return (
        values_df.groupBy(*group_columns)
        .agg(
            expr("count(*) AS value_count"),
            expr("min(value) AS min_value"),
            # Double the requested accuracy to allow for the error introduced by merging sketches.
            expr(
                f"percentile_approx(value, array({probabilities}), {round(2 / relative_error)}) AS quartiles"
            ),
            expr("max(value) AS max_value"),
        )
        .selectExpr(
            *group_columns,
            "value_count",
            "min_value",
            *(f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)),
            "max_value",
        )
    )


def approximate_box_stats(
    df: DataFrame, features: Sequence[str], by: str, relative_error: float = 0.001
) -> DataFrame:
    """Compute approximate quartiles per feature and non-null ``by`` value, and exact outlier counts based on them."""
    values_df = unpivot_finite_values(df, features, by)
    # Sketch results depend on merge order. Materialize them so that outlier counts match the reported quartiles.
    quartiles = SideTable.store(
        approximate_quartiles(values_df, [by, "slot"], relative_error), "quartiles"
    )
    stat_columns = ["value_count", "min_value", *QUARTILES, "max_value"]
    return (
        quartiles.attach_to(values_df, [by, "slot"])
        .groupBy(by, "slot")
        .agg(
            *(expr(f"first({name}) AS {name}") for name in stat_columns),
            expr(f"count_if{_IS_OUTLIER} AS outliers"),
        )
        .selectExpr(
            by, f"{feature_name_sql(features)} AS feature", *stat_columns, "outliers"
        )
    )


def _compute_exact_quartiles(histogram: SideTable) -> DataFrame:
    """Return one row of quartiles per feature, interpolating linearly between the values at adjacent ranks."""

    def build_rank_lookup(rank_expr: str) -> str:
        return f"max(value) FILTER (WHERE weight_before <= {rank_expr})"

    def build_quantile_expr(probability: float) -> str:
        lower, upper = (
            build_rank_lookup(f"{round_func}({probability}D * (group_weight - 1))")
            for round_func in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({probability}D * (max(group_weight) - 1) % 1)"

    return (
        histogram.with_running_total("slot", [col("value")], col("copies"))
        .groupBy("slot")
        .agg(
            expr("max(group_weight) AS value_count"),
            *(
                expr(f"{build_quantile_expr(probability)} AS {name}")
                for name, probability in QUARTILES.items()
            ),
        )
    )
