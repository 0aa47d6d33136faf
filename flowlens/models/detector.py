"""The anomaly detector: an optional category index, a scaler and a binary decision tree classifier."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from flowlens.functions.sql import double, quote_identifier
from flowlens.models.categories import CategoryIndex, index_column
from flowlens.models.scaler import Moments, NoTrainingRowsError, Scaler
from flowlens.models.tree import Node, Tree, TreeSettings
from flowlens.schema import ANOMALY, BENIGN, FEATURES, LABEL
from flowlens.sources.tables import create_local_dataframe

# Class names by index. The indices are fixed, so they do not swap when anomalies are the majority class.
CLASS_NAMES = (BENIGN, ANOMALY)
_ANOMALY_CLASS = CLASS_NAMES.index(ANOMALY)
# More trees than this in one expression would exceed the JVM's size limit for compiling a method.
_DETECTORS_PER_PASS = 16


@dataclass(frozen=True)
class DetectorDefinition:
    """An unfitted detector: its input features and tree hyperparameters.

    Scaling does not change which rows a tree can separate. Without it, thresholds stay in the original feature units.
    """

    numeric: tuple[str, ...] = FEATURES
    categorical: tuple[str, ...] = ()
    scale: bool = True
    tree: TreeSettings = TreeSettings()

    def fit(self, df: DataFrame, moments: Moments | None = None) -> "Detector":
        """Fit a detector. Numeric columns must be finite and ``label`` must be BENIGN or ANOMALY.

        Supply precomputed ``moments`` of the input columns to save a pass over the data.
        """
        category_index = (
            CategoryIndex.fit(df, self.categorical) if self.categorical else None
        )
        if category_index:
            df = category_index.apply(df, keep_unseen=True)
        input_cols = (*map(index_column, self.categorical), *self.numeric)
        moments = moments or Moments.of(df, input_cols)
        if moments.row_count == 0:
            raise NoTrainingRowsError(
                "no complete labelled flow is left to train the detector on"
            )
        scaler = (
            moments.scaler
            if self.scale
            else Scaler(input_cols, (1.0,) * len(input_cols))
        )
        tree = Tree.fit(
            df,
            scaler.scaled(),
            f"int({LABEL} = '{ANOMALY}')",
            len(CLASS_NAMES),
            self.tree,
        )
        return Detector(scaler, tree, category_index)


@dataclass(frozen=True)
class Detector:
    """A fitted detector. Its id and timestamp (epoch microseconds) are assigned when it is saved."""

    scaler: Scaler
    tree: Tree
    categories: CategoryIndex | None = None
    detector_id: int | None = None
    saved_at_us: int | None = None

    @property
    def categorical(self) -> tuple[str, ...]:
        """The names of the categorical input columns."""
        return self.categories.columns if self.categories else ()

    def encode(self, flows_df: DataFrame) -> DataFrame:
        """Add the category index columns that the ``probability`` expression references."""
        return (
            self.categories.apply(flows_df, keep_unseen=True)
            if self.categories
            else flows_df
        )

    def score(self, flows_df: DataFrame) -> DataFrame:
        """Add ``detector_id``, ``anomaly_probability`` and ``prediction``. Features must not be null or NaN."""
        return (
            self.encode(flows_df)
            .withColumn("detector_id", lit(self.detector_id).cast("bigint"))
            .withColumn("anomaly_probability", expr(self.probability()))
            .withColumn("prediction", expr(prediction_expr("anomaly_probability")))
        )

    def probability(self, overrides: Mapping[str, str] | None = None) -> str:
        """Return SQL for the anomaly probability at a flow's leaf. ``overrides`` maps columns to replacement SQL."""
        exprs = [
            (overrides or {}).get(column, quote_identifier(column))
            for column in self.scaler.columns
        ]
        return self.tree.leaf_value(
            self.scaler.scaled(exprs), lambda leaf: double(leaf.share(_ANOMALY_CLASS))
        )

    def rules(self, spark: SparkSession) -> DataFrame:
        """Return one row per node with its path, its split in unscaled units and its training row counts."""

        def get_split(node: Node) -> tuple[str | None, float | None]:
            if node.is_leaf:
                return None, None
            return (
                self.scaler.columns[node.slot],
                node.threshold * self.scaler.deviations[node.slot],
            )

        rows = [
            (path, *get_split(node), *node.class_rows)
            for path, node in self.tree.paths()
        ]
        schema = "path string, feature string, threshold double, benign_rows bigint, anomaly_rows bigint"
        return create_local_dataframe(spark, rows, schema)


def batch_detectors(detectors: Sequence[Detector]) -> list[list[Detector]]:
    """Group detectors into batches that can score in one expression, using the first detector's encoding."""
    numeric = [detector for detector in detectors if not detector.categories]
    batches = [
        numeric[start : start + _DETECTORS_PER_PASS]
        for start in range(0, len(numeric), _DETECTORS_PER_PASS)
    ]
    return batches + [[detector] for detector in detectors if detector.categories]


def prediction_expr(probability_expr: str) -> str:
    """Return SQL that maps an anomaly probability to a class name, preserving nulls."""
    return f"CASE {probability_expr} > 0.5D WHEN true THEN '{ANOMALY}' WHEN false THEN '{BENIGN}' END"
