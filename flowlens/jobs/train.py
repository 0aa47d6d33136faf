"""Train the detector and save it for the scoring jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.functions.missing import is_finite
from flowlens.functions.sql import all_of
from flowlens.models.detector import Detector, DetectorDefinition
from flowlens.models.registry import DetectorRegistry
from flowlens.models.tree import TreeSettings
from flowlens.operators.cleaning import (
    binarize_label,
    build_column_conditions,
    finite_rows,
)
from flowlens.operators.columns import (
    MissingColumnsError,
    select_present,
    select_strict,
)
from flowlens.schema import FEATURES, LABEL
from flowlens.sources.tables import materialize


@dataclass(frozen=True)
class TrainingResult:
    """The trained detector, reloaded from the registry, and its training data."""

    detector: Detector
    rows: DataFrame

    def scored(self) -> DataFrame:
        return self.detector.score(self.rows)


def select_training_rows(labelled_df: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Select the ``kept`` columns, available features and label from the rows that are valid for training.

    A row is valid if its features are finite and its label is not missing. Raises an error if the input has no label
    column or no feature columns.
    """
    features = select_present(labelled_df, FEATURES).columns
    if not features:
        raise MissingColumnsError(FEATURES)
    return finite_rows(
        select_strict(labelled_df, [*kept, *features, LABEL]), [*features, LABEL]
    )


def train_detector(
    labelled_df: DataFrame,
    registry: DetectorRegistry,
    categorical: Sequence[str] = (),
    kept: Sequence[str] = (),
    tree: TreeSettings = TreeSettings(),
) -> TrainingResult:
    """Train on all valid rows and save the detector and its definition, superseding earlier versions.

    Rows are cleaned before the label is binarized, so a missing label is never treated as an anomaly.

    Args:
        categorical: String columns to use as model inputs in addition to the numeric features.
        kept: Passthrough columns, such as IDs, included in the returned rows but not used for training.
    """
    train_df = binarize_label(select_training_rows(labelled_df, [*kept, *categorical]))
    features = tuple(feature for feature in FEATURES if feature in train_df.columns)
    definition = DetectorDefinition(features, tuple(categorical), tree=tree)
    registry.save(definition.fit(train_df))
    registry.save_definition(definition)
    return TrainingResult(registry.newest(), train_df)


def union_labelled_messages(labelled_df: DataFrame, decoded_df: DataFrame) -> DataFrame:
    """Union labelled flows with the decoded messages valid for training, keyed by ``table_name`` and ``row_id``."""
    # Training makes several passes over the data, so materialize the messages to parse them only once.
    messages = materialize(
        select_training_rows(decoded_df, ["message_id"]), "labelled-messages"
    )
    flows = select_strict(labelled_df, ["flow_id", *FEATURES, LABEL])
    return flows.selectExpr(
        "'labelled_flows' AS table_name", "flow_id AS row_id", *FEATURES, LABEL
    ).union(messages.selectExpr("'flow_messages'", "message_id", *FEATURES, LABEL))


def count_lines_by_status(
    parsed_lines: DataFrame, file_col: str = "file_id"
) -> DataFrame:
    """Count the data lines in each CSV file that are valid for training, incomplete or malformed."""
    is_valid = all_of(
        build_column_conditions(parsed_lines, is_finite, [*FEATURES, LABEL])
    )
    return (
        parsed_lines.selectExpr(file_col, "is_malformed", f"{is_valid} AS is_fit")
        .groupBy(file_col)
        .agg(
            expr("count_if(is_fit) AS training_lines"),
            expr("count_if(NOT is_fit AND NOT is_malformed) AS incomplete_lines"),
            expr("count_if(is_malformed) AS malformed_lines"),
        )
    )
