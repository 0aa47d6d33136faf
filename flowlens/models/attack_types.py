"""A decision tree classifier that predicts the attack type, with one class per distinct label."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flowlens.functions.sql import quote_identifiers, double, text
from flowlens.models.categories import CategoryIndex, index_column
from flowlens.models.scaler import NoTrainingRowsError
from flowlens.models.tree import Tree, TreeSettings
from flowlens.schema import FEATURES, LABEL


@dataclass(frozen=True)
class AttackClassifier:
    """Predicts attack types. ``class_names`` maps class index to label for the classes that any leaf predicts."""

    features: tuple[str, ...]
    tree: Tree
    class_names: dict[int, str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] = FEATURES,
        settings: TreeSettings = TreeSettings(),
    ) -> "AttackClassifier":
        """Fits the classifier. Rows must have finite features and a non-null string ``label``."""
        label_index = CategoryIndex.fit(df, [LABEL])
        if label_index.sizes[LABEL] == 0:
            raise NoTrainingRowsError(
                "no complete labelled flow is left to learn attack types from"
            )
        tree = Tree.fit(
            label_index.apply(df),
            quote_identifiers(features),
            index_column(LABEL),
            label_index.sizes[LABEL],
            settings,
        )
        leaf_classes = ", ".join(
            str(node.commonest_class) for node in tree.nodes if node.is_leaf
        )
        class_names = (
            label_index.table.rows.filter(f"idx IN ({leaf_classes})")
            .select("idx", "category")
            .collect()
        )
        return cls(tuple(features), tree, dict(class_names))

    def classify(self, flows: DataFrame) -> DataFrame:
        """Adds ``prediction``, the most frequent training label in a flow's leaf, and ``probability``, its fraction."""
        feature_cols = quote_identifiers(self.features)
        prediction = self.tree.leaf_value(
            feature_cols, lambda leaf: text(self.class_names[leaf.commonest_class])
        )
        probability = self.tree.leaf_value(
            feature_cols, lambda leaf: double(leaf.share(leaf.commonest_class))
        )
        return flows.selectExpr(
            "*", f"{prediction} AS prediction", f"{probability} AS probability"
        )
