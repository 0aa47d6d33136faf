"""Import a detector that was trained and saved as an MLlib ``PipelineModel``."""

from collections import defaultdict
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import (
    IndexToString,
    StandardScalerModel,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import SparkSession

from flowlens.models.categories import CategoryIndex, index_column
from flowlens.models.detector import Detector
from flowlens.models.scaler import Scaler
from flowlens.models.tree import Tree
from flowlens.schema import BENIGN

_SUPPORTED_STAGES = (
    StringIndexerModel,
    VectorAssembler,
    StandardScalerModel,
    DecisionTreeClassificationModel,
    IndexToString,
)


def detector_from_pipeline(spark: SparkSession, path: str) -> Detector:
    """Load a pipeline of string indexers, an assembler, an optional standard scaler and a decision tree.

    Every class except BENIGN maps to ANOMALY, regardless of its label index. MLlib scales by multiplication and a
    detector by division, which can differ in the last bit and send a flow at a threshold down the other branch.
    Scaling is therefore folded exactly into the thresholds.
    """
    stages = defaultdict(list)
    for stage in PipelineModel.load(path).stages:
        stages[type(stage)].append(stage)
    indexers, assemblers, scalers, classifiers, label_converters = (
        stages.pop(cls, []) for cls in _SUPPORTED_STAGES
    )
    if stages or len(assemblers) != 1 or len(scalers) > 1 or len(classifiers) != 1:
        raise ValueError(
            f"{path} is not a pipeline of string indexers, an assembler, a scaler and a decision tree"
        )

    mappings = {
        column: mapping
        for indexer in indexers
        for column, mapping in _get_indexer_mappings(indexer).items()
    }
    _, labels = mappings.get(
        classifiers[0].getLabelCol(),
        (None, label_converters and label_converters[0].getLabels()),
    )
    if not labels:
        raise ValueError(f"{path} does not name its classes")
    feature_cols = assemblers[0].getInputCols()
    categories = dict(mappings[column] for column in feature_cols if column in mappings)
    input_cols = tuple(
        index_column(mappings[column][0]) if column in mappings else column
        for column in feature_cols
    )

    tree = _binarize_tree(Tree.from_mllib(classifiers[0]), labels)
    if scalers and scalers[0].getOutputCol() == classifiers[0].getFeaturesCol():
        tree = _unscale_thresholds(tree, scalers[0])
    category_index = CategoryIndex.from_lists(spark, categories) if categories else None
    return Detector(Scaler(input_cols, (1.0,) * len(input_cols)), tree, category_index)


def _get_indexer_mappings(
    indexer: StringIndexerModel,
) -> dict[str, tuple[str, list[str]]]:
    """Map each output column to its input column and its labels in index order."""
    if indexer.isSet("inputCols"):
        input_cols = indexer.getInputCols()
        output_cols = indexer.getOutputCols()
    else:
        input_cols = [indexer.getInputCol()]
        output_cols = [indexer.getOutputCol()]
    return dict(
        zip(
            output_cols,
            zip(input_cols, map(list, indexer.labelsArray), strict=True),
            strict=True,
        )
    )


def _binarize_tree(tree: Tree, labels: list[str]) -> Tree:
    def binarize_counts(class_counts: tuple[int, ...]) -> tuple[int, int]:
        benign_count = class_counts[labels.index(BENIGN)] if BENIGN in labels else 0
        return benign_count, sum(class_counts) - benign_count

    return Tree(
        tuple(
            replace(node, class_rows=binarize_counts(node.class_rows))
            for node in tree.nodes
        )
    )


def _unscale_thresholds(tree: Tree, scaler: StandardScalerModel) -> Tree:
    means = scaler.mean.toArray().tolist()
    stddevs = scaler.std.toArray().tolist()
    shifts = means if scaler.getWithMean() else [0.0] * len(means)
    factors = (
        [stddev and 1 / stddev for stddev in stddevs]
        if scaler.getWithStd()
        else [1.0] * len(means)
    )
    return tree.unscaled(
        lambda slot, value: factors[slot] and (value - shifts[slot]) * factors[slot]
    )
