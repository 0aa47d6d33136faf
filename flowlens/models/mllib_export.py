"""Export a detector as an MLlib ``PipelineModel`` that plain Spark can load and apply.

MLlib has no API for building a tree from existing nodes, so this module writes its persistence format directly.
"""

import json
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import SparkSession

from flowlens.models.categories import index_column
from flowlens.models.detector import CLASS_NAMES, Detector
from flowlens.models.tree import Node, Tree
from flowlens.sources.storage import Folder
from flowlens.sources.tables import to_arrow_table, to_parquet_bytes

_METADATA_PATH = "metadata/part-00000"
_NODE_SCHEMA = (
    "id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double,"
    " leftChild int, rightChild int,"
    " split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>"
)
_NONE = -1


@dataclass(frozen=True)
class _ExportedStage:
    """A pipeline or stage to export: its class name under ``org.apache.spark.ml``, parameters and model data."""

    class_name: str
    parameters: dict
    data: pa.Table | None = None
    extras: dict = field(default_factory=dict)
    uid: str = field(default_factory=lambda: f"flowlens_{uuid.uuid4().hex[:12]}")

    def write(self, folder: Folder) -> None:
        if self.data is not None:
            folder.create("data")
            folder.write_bytes("data/part-00000.parquet", to_parquet_bytes(self.data))
        metadata = {
            "class": f"org.apache.spark.ml.{self.class_name}",
            "timestamp": time.time_ns() // 1_000_000,
            "sparkVersion": folder.spark.version,
            "uid": self.uid,
            "paramMap": self.parameters,
            "defaultParamMap": {},
        }
        folder.overwrite(_METADATA_PATH, json.dumps(metadata | self.extras).encode())


def export_detector(spark: SparkSession, detector: Detector, path: str) -> None:
    """Save the detector as a pipeline over its unscaled input columns, replacing any previous export.

    The pipeline adds ``probability`` (a vector for BENIGN and ANOMALY) and ``prediction`` (the class name). Scaling
    is folded into the thresholds, so predictions match the detector's exactly. New stages are written alongside any
    previous ones, and the pipeline metadata last. Raises ``FileExistsError`` if the path contains anything else.
    """
    folder = Folder(spark, path)
    is_export = folder.exists(_METADATA_PATH) and folder.read_json(_METADATA_PATH)[
        "uid"
    ].startswith("flowlens_")
    if not (is_export or folder.holds_only("stages")):
        raise FileExistsError(
            f"{path} holds something other than an earlier export and is left as it is"
        )
    stages = list(_build_stages(detector))
    for index, stage in enumerate(stages):
        stage.write(
            Folder(
                spark,
                folder.child(f"stages/{index:0{len(str(len(stages)))}}_{stage.uid}"),
            )
        )
    _ExportedStage(
        "PipelineModel", {"stageUids": [stage.uid for stage in stages]}
    ).write(folder)


def _build_stages(detector: Detector) -> Iterator[_ExportedStage]:
    for column in detector.categorical:
        indexer_params = {
            "inputCol": column,
            "outputCol": index_column(column),
            "handleInvalid": "keep",
        }
        labels = to_arrow_table(
            [([detector.categories.values(column)],)],
            "labelsArray array<array<string>>",
        )
        yield _ExportedStage("feature.StringIndexerModel", indexer_params, labels)
    input_cols = detector.scaler.columns
    stddevs = detector.scaler.deviations
    yield _ExportedStage(
        "feature.VectorAssembler", {"inputCols": input_cols, "outputCol": "features"}
    )
    tree = detector.tree.unscaled(
        lambda slot, value: stddevs[slot] and value / stddevs[slot]
    )
    yield _ExportedStage(
        "classification.DecisionTreeClassificationModel",
        {"predictionCol": "class_number", "impurity": "gini"},
        _build_node_table(tree),
        {"numFeatures": len(input_cols), "numClasses": len(CLASS_NAMES)},
    )
    converter_params = {
        "inputCol": "class_number",
        "outputCol": "prediction",
        "labels": CLASS_NAMES,
    }
    yield _ExportedStage("feature.IndexToString", converter_params)


def _build_node_table(tree: Tree) -> pa.Table:
    """Build the tree's node table, assigning ids in depth-first order as MLlib does."""
    nodes = dict(tree.paths())
    ids = {path: node_id for node_id, path in enumerate(nodes)}
    rows = []
    for path, node in nodes.items():
        base_fields = (
            ids[path],
            node.commonest_class,
            _gini(node),
            node.class_rows,
            sum(node.class_rows),
        )
        if node.is_leaf:
            rows.append((*base_fields, _NONE, _NONE, _NONE, (_NONE, [], _NONE)))
            continue
        weighted_child_impurity = sum(
            _gini(nodes[path + side]) * sum(nodes[path + side].class_rows)
            for side in "LR"
        )
        gain = _gini(node) - weighted_child_impurity / sum(node.class_rows)
        rows.append(
            (
                *base_fields,
                gain,
                ids[path + "L"],
                ids[path + "R"],
                (node.slot, [node.threshold], _NONE),
            )
        )
    return to_arrow_table(rows, _NODE_SCHEMA)


def _gini(node: Node) -> float:
    return 1 - sum(
        node.share(class_index) ** 2 for class_index in range(len(node.class_rows))
    )
