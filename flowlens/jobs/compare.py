"""Model evaluation on held-out flows."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from flowlens.jobs.train import select_training_rows
from flowlens.models.attack_types import AttackClassifier
from flowlens.models.detector import Detector, DetectorDefinition
from flowlens.models.mixture import Mixture, MixtureSettings
from flowlens.models.scaler import Moments, NoTrainingRowsError
from flowlens.models.tree import TreeSettings
from flowlens.operators.cleaning import binarize_label, finite_rows
from flowlens.operators.columns import MissingColumnsError, select_present
from flowlens.operators.metrics import CONFUSION_CELLS, compute_binary_metrics
from flowlens.operators.profiling import value_counts
from flowlens.operators.sampling import DEFAULT_SEED, TEST, TRAIN, with_split
from flowlens.schema import ANOMALY, BENIGN, FEATURES, LABEL
from flowlens.session import run_concurrently
from flowlens.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class ModelComparison:
    """Compares a Gaussian mixture and a decision tree fitted on the same scaled features and training split.

    Uses the feature columns present in the input. Without a label column, only the mixture is available.
    """

    flows: DataFrame
    train_share: float = 0.7
    seed: int = DEFAULT_SEED

    @cached_property
    def _selected(self) -> DataFrame:
        return select_present(self.flows, ["flow_id", *FEATURES, LABEL])

    @property
    def has_label(self) -> bool:
        return LABEL in self._selected.columns

    @property
    def features(self) -> tuple[str, ...]:
        feature_columns = tuple(
            column for column in self._selected.columns if column in FEATURES
        )
        if not feature_columns:
            raise MissingColumnsError(FEATURES)
        return feature_columns

    @cached_property
    def rows(self) -> DataFrame:
        """Flows with finite features, with a ``split`` column added and the label, if any, binarized."""
        valid_df = finite_rows(self._selected, self.features)
        return with_split(
            binarize_label(valid_df) if self.has_label else valid_df,
            "flow_id",
            self.train_share,
            self.seed,
        )

    @cached_property
    def _moments(self) -> Moments:
        return Moments.of(self._part(TRAIN), self.features)

    @cached_property
    def tree(self) -> Detector:
        if not self.has_label:
            raise MissingColumnsError([LABEL])
        definition = DetectorDefinition(
            self.features, tree=TreeSettings(seed=self.seed)
        )
        return definition.fit(self._part(TRAIN), self._moments)

    @cached_property
    def mixture(self) -> Mixture:
        # Exclude constant features: they carry no information and would make the covariance matrices singular.
        feature_exprs = self._moments.scaler.varying.scaled() or ["0D"]
        return Mixture.fit(
            self._part(TRAIN),
            feature_exprs,
            MixtureSettings(seed=self.seed, per_point=True),
        )

    def clusters(self) -> DataFrame:
        """Return each test flow with its ``component``, membership ``probability`` and ``log_likelihood``."""
        return self.mixture.assign(self._part(TEST)).selectExpr(
            f"* EXCEPT (split, {', '.join(self.features)})"
        )

    def scores(self) -> DataFrame:
        """Compute confusion counts, accuracy and weighted F1 for both models on the test split.

        Mixture components are unlabelled, so they are mapped to BENIGN and ANOMALY to maximize training accuracy.
        ``unnamed_accuracy`` is the mixture's accuracy if the component with the larger weight is assumed to be BENIGN.
        If the test split is empty, the counts are 0 and the metrics are null.
        """
        if not self._moments.row_count:
            raise NoTrainingRowsError("no complete flow is left to fit the models on")
        tree, mixture = run_concurrently(
            self.flows.sparkSession, lambda: self.tree, lambda: self.mixture
        )
        group_columns = ["split", LABEL, "prediction", "component"]
        # Safe to collect: grouping by four binary columns yields at most 16 rows.
        counts = (
            mixture.assign(tree.score(self.rows))
            .groupBy(*group_columns)
            .count()
            .collect()
        )
        train_counts = [row for row in counts if row.split == TRAIN]
        num_train, num_valid = (
            sum(row["count"] for row in subset) for subset in (train_counts, counts)
        )
        num_matches = sum(
            row["count"]
            for row in train_counts
            if (row.component == 0) == (row.label == BENIGN)
        )
        benign_component = 0 if 2 * num_matches >= num_train else 1
        schema = "split string, label string, tree string, component int, n bigint"
        predictions = (
            create_local_dataframe(
                self.flows.sparkSession, [*counts, (TEST, BENIGN, BENIGN, 0, 0)], schema
            )
            .filter(f"split = '{TEST}'")
            .selectExpr(
                "*",
                f"IF(component = {benign_component}, '{BENIGN}', '{ANOMALY}') AS gmm",
            )
            .unpivot([LABEL, "n"], ["gmm", "tree"], "model", "prediction")
        )
        return compute_binary_metrics(predictions, ["model"], weight="n").selectExpr(
            "model",
            f"{num_valid}L AS kept_rows",
            f"{num_train}L AS train_rows",
            "row_count AS test_rows",
            *CONFUSION_CELLS,
            "accuracy",
            "weighted_f1",
            f"IF(model = 'gmm', {'1 - accuracy' if benign_component else 'accuracy'}, NULL) AS unnamed_accuracy",
        )

    def class_counts(self) -> dict[str, DataFrame]:
        """Return class distribution reports for all flows before cleaning, keyed by title."""
        return {
            "Flows per class": value_counts(self._selected, LABEL).orderBy(
                desc("flow_count")
            ),
            "Flows per class after relabelling": value_counts(
                binarize_label(self._selected), LABEL
            ),
        }

    def reports(self) -> dict[str, DataFrame]:
        """Return reports keyed by title: class counts and metrics, or only cluster sizes for unlabelled flows."""
        if not self.has_label:
            return {
                "Test flows per cluster": value_counts(self.clusters(), "component")
            }
        return {**self.class_counts(), "Scores on the test flows": self.scores()}

    def _part(self, split: str) -> DataFrame:
        return self.rows.filter(f"split = '{split}'")


def classify_attack_types(
    labelled_df: DataFrame, train_share: float = 0.7, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a classifier on the original labels of the training split, then classify the flows of both splits."""
    df = with_split(
        select_training_rows(labelled_df, ["flow_id"]), "flow_id", train_share, seed
    )
    features = [column for column in df.columns if column in FEATURES]
    return AttackClassifier.fit(
        df.filter(f"split = '{TRAIN}'"), features, TreeSettings(seed=seed)
    ).classify(df)
