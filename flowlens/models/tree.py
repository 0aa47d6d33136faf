"""Decision trees trained with MLlib and evaluated as a single nested SQL expression.

As an expression, a tree benefits from code generation and column pruning, and needs no per-row feature vector.
"""

import json
import math
import struct
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession

from flowlens.functions.sql import double
from flowlens.operators.sampling import DEFAULT_SEED
from flowlens.operators.vectors import to_mllib_examples
from flowlens.sources.tables import cached


@dataclass(frozen=True)
class TreeSettings:
    """Decision tree hyperparameters. The defaults match MLlib's, with a fixed seed."""

    max_depth: int = 5
    max_bins: int = 32
    impurity: str = "gini"
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class Node:
    """A tree node with per-class training row counts and, for internal nodes, the split and child positions.

    A row goes left if its feature at index ``slot`` is less than or equal to ``threshold``.
    """

    class_rows: tuple[int, ...]
    slot: int | None = None
    threshold: float | None = None
    left_pos: int | None = None
    right_pos: int | None = None

    @property
    def is_leaf(self) -> bool:
        return self.slot is None

    @property
    def commonest_class(self) -> int:
        return self.class_rows.index(max(self.class_rows))

    def share(self, class_index: int) -> float:
        return self.class_rows[class_index] / sum(self.class_rows)


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as a flat tuple of nodes, root first. Nodes reference their children by position."""

    nodes: tuple[Node, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        inputs: Sequence[str],
        target: str,
        num_classes: int,
        settings: TreeSettings,
    ) -> "Tree":
        """Train a tree on SQL expressions: numeric ``inputs`` and a ``target`` from 0 to ``num_classes - 1``."""
        classifier = DecisionTreeClassifier(
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            impurity=settings.impurity,
            seed=settings.seed,
        )
        with cached(to_mllib_examples(df, inputs, target, num_classes)) as training_df:
            return cls.from_mllib(classifier.fit(training_df))

    @classmethod
    def from_mllib(cls, model) -> "Tree":
        """Convert a ``DecisionTreeClassificationModel``. Only splits on continuous features are supported.

        PySpark does not expose tree nodes, so they are read from the JVM model, fetching each node's counts in bulk.
        """
        to_json = SparkSession.active()._jvm.java.util.Arrays.toString
        queue, nodes = [model._java_obj.rootNode()], []
        while len(nodes) < len(queue):
            java_node = queue[len(nodes)]
            class_counts = tuple(
                map(int, json.loads(to_json(java_node.impurityStats().stats())))
            )
            if java_node.numDescendants() == 0:
                nodes.append(Node(class_counts))
                continue
            split = java_node.split()
            if split.getClass().getSimpleName() != "ContinuousSplit":
                raise ValueError(
                    "trees that split on sets of categories are not supported"
                )
            nodes.append(
                Node(
                    class_counts,
                    split.featureIndex(),
                    split.threshold(),
                    len(queue),
                    len(queue) + 1,
                )
            )
            queue += [java_node.leftChild(), java_node.rightChild()]
        return cls(tuple(nodes))

    def unscaled(self, scale_fn: Callable[[int, float], float]) -> "Tree":
        """Return an equivalent tree for finite, unscaled values. ``scale_fn(slot, value)`` must be non-decreasing."""

        def unscale(node: Node) -> float:
            return _find_max_double(
                lambda value: scale_fn(node.slot, value) <= node.threshold
            )

        return Tree(
            tuple(
                node if node.is_leaf else replace(node, threshold=unscale(node))
                for node in self.nodes
            )
        )

    def leaf_value(
        self, inputs: Sequence[str], value_fn: Callable[[Node], str], position: int = 0
    ) -> str:
        """Return SQL that routes a row to its leaf and evaluates to ``value_fn(leaf)``."""
        node = self.nodes[position]
        if node.is_leaf:
            return value_fn(node)
        left, right = (
            self.leaf_value(inputs, value_fn, child)
            for child in (node.left_pos, node.right_pos)
        )
        return (
            left
            if left == right
            else f"IF({inputs[node.slot]} <= {double(node.threshold)}, {left}, {right})"
        )

    def paths(self, position: int = 0, path: str = "T") -> Iterator[tuple[str, Node]]:
        """Yield ``(path, node)`` pairs in pre-order. A path is T for the root, then L or R for each branch."""
        node = self.nodes[position]
        yield path, node
        if not node.is_leaf:
            yield from self.paths(node.left_pos, path + "L")
            yield from self.paths(node.right_pos, path + "R")


def _find_max_double(predicate: Callable[[float], bool]) -> float:
    """Return the largest finite double satisfying a predicate that is true up to some cutoff, or -inf if none does."""

    def rank_to_double(rank: int) -> float:
        """Convert a signed rank to a double. Positive doubles sort in the same order as their bit patterns."""
        return math.copysign(struct.unpack("<d", struct.pack("<q", abs(rank)))[0], rank)

    (high,) = struct.unpack("<q", struct.pack("<d", sys.float_info.max))
    low = -high - 1
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if predicate(rank_to_double(mid)) else (low, mid - 1)
    return rank_to_double(low)
