"""Classification metrics derived from the confusion matrix of the ``label`` and ``prediction`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.schema import ANOMALY, BENIGN

# Binary confusion matrix cells, named <actual>_as_<predicted>.
CONFUSION_CELLS = {
    "benign_as_benign": (BENIGN, BENIGN),
    "benign_as_anomaly": (BENIGN, ANOMALY),
    "anomaly_as_benign": (ANOMALY, BENIGN),
    "anomaly_as_anomaly": (ANOMALY, ANOMALY),
}


def compute_binary_metrics(
    predictions: DataFrame, group_columns: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute ``row_count``, the four confusion matrix counts, ``accuracy`` and ``weighted_f1`` per group.

    ``weight`` is a SQL expression for each row's frequency. This is a single aggregation, so it also works on a stream.
    """
    cell_exprs = (
        expr(
            f"sum(IF(label = '{actual}' AND prediction = '{predicted}', {weight}, 0)) AS {cell}"
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )

    def build_weighted_f1_term(true_positives: str, false_negatives: str) -> str:
        f1 = f"2 * {true_positives} / (2 * {true_positives} + benign_as_anomaly + anomaly_as_benign)"
        return f"IF({true_positives} > 0, {f1} * ({true_positives} + {false_negatives}), 0D)"

    benign_term = build_weighted_f1_term("benign_as_benign", "benign_as_anomaly")
    anomaly_term = build_weighted_f1_term("anomaly_as_anomaly", "anomaly_as_benign")
    return (
        predictions.groupBy(*group_columns)
        .agg(expr(f"sum({weight}) AS row_count"), *cell_exprs)
        .selectExpr(
            "*",
            "try_divide(benign_as_benign + anomaly_as_anomaly, row_count) AS accuracy",
            f"try_divide({benign_term} + {anomaly_term}, row_count) AS weighted_f1",
        )
    )


def compute_class_metrics(
    predictions: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute multiclass ``support``, ``precision``, ``recall`` and ``f1`` per group and true class.

    Each row also includes its group's ``accuracy`` and ``weighted_f1``, the mean F1 weighted by support.
    """
    # Explode each confusion matrix cell into one row for its true class and one for its predicted class.
    class_counts_expr = """inline(array(
        named_struct('label', label, 'support', n, 'predicted', 0L, 'hits', IF(label <=> prediction, n, 0L)),
        named_struct('label', prediction, 'support', 0L, 'predicted', n, 'hits', 0L)))"""
    group_window = (
        f"OVER ({'PARTITION BY ' + ', '.join(group_columns) if group_columns else ''})"
    )
    return (
        predictions.groupBy(*group_columns, "label", "prediction")
        .agg(expr("count(*) AS n"))
        .selectExpr(*group_columns, class_counts_expr)
        .groupBy(*group_columns, "label")
        .agg(
            *(
                expr(f"sum({column}) AS {column}")
                for column in ("support", "predicted", "hits")
            )
        )
        .filter("support > 0")
        .selectExpr("*", "2 * hits / (support + predicted) AS f1")
        .selectExpr(
            *group_columns,
            "label",
            "support",
            "IF(hits > 0, hits / predicted, 0D) AS precision",
            "hits / support AS recall",
            "f1",
            f"sum(hits) {group_window} / sum(support) {group_window} AS accuracy",
            f"sum(f1 * support) {group_window} / sum(support) {group_window} AS weighted_f1",
        )
    )
