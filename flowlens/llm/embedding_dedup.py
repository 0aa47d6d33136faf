"""Deduplicate embeddings using spherical k-means cells and blocked cosine similarity, with one representative per group.

Each vector is assigned to the cell of its nearest centroid, its home cell. Two matching vectors can have different
home cells only if one is within half the distance threshold of the boundary between them, so each vector is also
replicated to cells whose boundary is within that margin. This finds every match, regardless of centroid placement.

Most replicas have no match, so candidates are first filtered using a quantized sketch of one byte per dimension. The
full vector is shuffled only to tiles where its sketch is close enough to another for a match to be possible.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    lit,
    monotonically_increasing_id,
)

from flowlens.llm.batches import (
    Columns,
    column,
    flatten_lists,
    lengths_to_offsets,
    expand_ranges,
    with_arrow_columns,
)
from flowlens.llm.components import (
    compute_spanning_edges,
    with_component_ids,
    with_roots,
)
from flowlens.llm.tiles import TILE_KEY, with_tiles
from flowlens.operators.side_tables import SideTable
from flowlens.session import get_shuffle_partitions
from flowlens.sources.tables import materialize

# NaN is greater than infinity in Spark, so this also rules out NaN.
_IS_COMPARABLE = "label IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> nvl(abs(x) < double('inf'), false))"
_CONTENT_HASH_COLUMNS = ["content", "content_2"]
_CELL_KEY = ["label", "dimensions", "cell"]
_ROUTING_SCHEMA = "dimensions int, home int, cells array<int>, sketch binary"
_PRODUCTS_PER_BLOCK = 2**20
_ROUNDING_TOLERANCE = 1e-7
_QUANTIZATION_SCALE = 127
_KMEANS_ITERATIONS = 15
_MIN_BLOCK_ROWS = 128


@dataclass(frozen=True)
class EmbeddingDedup:
    """Matches vectors with the same label and dimension whose double-precision cosine similarity meets a threshold.

    A row has no matches if its label is null, or if its vector is null, empty, all zeros or has a null or non-finite
    element. Identical vectors are deduplicated before the search and match each other. Each input row is treated as
    a separate record, even if its ID is duplicated or null. Empty input produces an empty result.

    Attributes:
        min_cosine: Minimum cosine similarity for a match.
        sample_rows: Maximum number of distinct vectors, sampled by hash, used to fit the centroids.
        max_cells: Cap on the number of centroids, which is otherwise the square root of the largest label's size.
        block_rows: Cells with more vectors than this, or than half the average per task, are split across tasks.
        reach: Fraction of the exact boundary margin within which vectors are replicated to a neighbouring cell.
            Values below 1 shuffle fewer replicas but may miss matches. ``sample_rows``, ``max_cells`` and
            ``block_rows`` do not affect the result.
        label_col: Column to group comparisons by. If None, all vectors are compared with each other.
    """

    min_cosine: float = 0.98
    sample_rows: int = 32_768
    max_cells: int = 4096
    block_rows: int = 16_384
    reach: float = 1.0
    id_col: str = "vec_id"
    vector_col: str = "embedding"
    label_col: str | None = "label"

    def groups(self, vectors: DataFrame) -> DataFrame:
        """Assign each row to a near-duplicate group. Only the ID, vector and label columns are used.

        Returns:
            One row per input row, with the ID; ``n_links``, the number of other rows it matches directly;
            ``component_id``, the smallest ID in its connected component, including its own; and ``kept``, whether
            the row has that ID and therefore represents its group.
        """
        label = column(self.label_col) if self.label_col else lit(0)
        input_df = vectors.select(
            column(self.id_col), column(self.vector_col), label
        ).toDF("id", "vector", "label")
        hashed_df = input_df.selectExpr(
            "*",
            f"IF({_IS_COMPARABLE}, xxhash64(label, vector), NULL) AS content",
            "xxhash64(vector, label) AS content_2",
        )
        distinct_vectors = (
            hashed_df.filter("content IS NOT NULL")
            .groupBy(*_CONTENT_HASH_COLUMNS, "label")
            .agg(any_value("vector").alias("vector"), count("*").alias("copies"))
        )
        nodes = materialize(
            distinct_vectors.withColumn("node", monotonically_increasing_id()),
            "vectors",
        )
        matches = materialize(self._search(nodes), "vector-links")

        neighbour_counts = matches.select("node", "neighbours").union(
            nodes.selectExpr("node", "copies - 1")
        )
        degrees = (
            neighbour_counts.filter("neighbours > 0")
            .groupBy("node")
            .agg(F.sum("neighbours").alias("n_links"))
        )
        node_lookup = SideTable.store(
            degrees.join(nodes.select("node", *_CONTENT_HASH_COLUMNS), "node"),
            "linked-vectors",
        )
        joined_df = node_lookup.attach_to(
            materialize(hashed_df.select("id", *_CONTENT_HASH_COLUMNS), "vector-ids"),
            _CONTENT_HASH_COLUMNS,
            "left",
        )
        joined_df = materialize(
            joined_df.select("id", "node", "n_links"), "vector-members"
        )

        roots_df = with_roots(
            joined_df.filter("node IS NOT NULL"), matches.filter("other IS NOT NULL")
        )
        matched_df = with_component_ids(roots_df, "id").select(
            "id", "n_links", "component_id"
        )
        unmatched_df = joined_df.filter("node IS NULL").selectExpr("id", "0L", "id")
        result_df = matched_df.union(unmatched_df).selectExpr(
            "*", "id <=> component_id AS kept"
        )
        return result_df.withColumnRenamed("id", self.id_col)

    def _search(self, nodes: DataFrame) -> DataFrame:
        """Find matches per tile, returning each ``node``, its ``neighbours`` count and a connected ``other`` node."""
        centroids = nodes.sparkSession.sparkContext.broadcast(
            self._fit_centroids(nodes)
        )
        route = partial(self._route, centroids)
        routed_df = materialize(
            with_arrow_columns(
                nodes.drop(*_CONTENT_HASH_COLUMNS),
                route,
                _ROUTING_SCHEMA,
                col("vector"),
            ),
            "cells",
        )

        def find_matches(tile: pa.Table) -> pa.Table:
            return _compare_tile(tile, self.min_cosine)

        candidates = SideTable.store(self._suspects(routed_df), "suspects")
        tiles = candidates.attach_to(
            routed_df.drop("sketch"), ["node"], hot_keys=False
        ).groupBy(*_CELL_KEY, *TILE_KEY)
        return tiles.applyInArrow(
            find_matches, "node long, neighbours long, other long"
        )

    def _suspects(self, routed_df: DataFrame) -> DataFrame:
        """Return each candidate ``node`` and its ``block``, once per cell and tile where its sketch allows a match."""

        def filter_candidates(tile: pa.Table) -> pa.Table:
            return tile.select(["node", "cell", "block", *TILE_KEY]).filter(
                _candidate_mask(tile, self.min_cosine)
            )

        assignments = routed_df.selectExpr(
            "node", "label", "dimensions", "home", "sketch", "explode(cells) AS cell"
        )
        rows_per_partition = assignments.count() // get_shuffle_partitions(
            routed_df.sparkSession
        )
        block_rows = min(self.block_rows, max(rows_per_partition // 2, _MIN_BLOCK_ROWS))
        tiles = with_tiles(
            assignments, _CELL_KEY, block_rows, leads="cell = home"
        ).groupBy(*_CELL_KEY, *TILE_KEY)
        return tiles.applyInArrow(
            filter_candidates,
            "node long, cell int, block int, low_block int, high_block int",
        )

    def _fit_centroids(self, nodes: DataFrame) -> np.ndarray:
        num_nodes, max_label_count = (
            nodes.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
        )
        if not num_nodes:
            return np.ones((1, 1))
        num_cells = min(self.max_cells, math.ceil(math.sqrt(max_label_count)))
        sample_size = min(self.sample_rows, 64 * num_cells)
        # The hash filter keeps each task's output small, and the limit enforces a hard cap on the sample size.
        sample_df = (
            nodes.filter(col("content") / 2.0**64 + 0.5 <= 2 * sample_size / num_nodes)
            .orderBy(*_CONTENT_HASH_COLUMNS)
            .limit(sample_size)
        )
        sample = sample_df.select("vector").toArrow()["vector"].combine_chunks()
        return spherical_kmeans(
            normalize_vectors(sample, np.bincount(flatten_lists(sample)[1]).argmax()),
            num_cells,
        )

    def _route(self, centroids: Broadcast, vectors: pa.Array) -> Columns:
        points = normalize_vectors(vectors, centroids.value.shape[1])
        margin = self.reach * math.sqrt(max(2 - 2 * self.min_cosine, 0)) / 2
        home_cells, cells, cell_counts = [], [], []
        for block in _split_row_blocks(points, len(centroids.value)):
            similarities = block @ centroids.value.T
            nearest_cells = similarities.argmax(axis=1)
            # The similarity gap between two centroids, divided by their distance, is the distance to their boundary.
            similarity_gaps = similarities.max(axis=1, keepdims=True) - similarities
            centroid_distances = np.sqrt(
                np.maximum(
                    2 - 2 * centroids.value[nearest_cells] @ centroids.value.T, 0
                )
            )
            is_assigned = (
                similarity_gaps <= margin * centroid_distances + _ROUNDING_TOLERANCE
            )
            home_cells.append(nearest_cells)
            cells.append(np.nonzero(is_assigned)[1])
            cell_counts.append(is_assigned.sum(axis=1))
        return {
            "dimensions": vectors.value_lengths(),
            "home": np.concatenate(home_cells),
            "cells": pa.ListArray.from_arrays(
                lengths_to_offsets(np.concatenate(cell_counts)), np.concatenate(cells)
            ),
            "sketch": _quantize_vectors(vectors),
        }


def normalize_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalize non-zero vectors, then truncate or zero-pad to ``dimensions``, which never increases distances."""
    # Scale by the maximum absolute value first to avoid overflow or underflow when squaring.
    values, lengths = _scale_by_max_abs(vectors)
    starts = lengths_to_offsets(lengths)[:-1]
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values[
        expand_ranges(starts, np.minimum(lengths, dimensions))
    ]
    return matrix


def spherical_kmeans(points: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit up to ``num_cells`` centroids using Lloyd's algorithm with cosine similarity.

    Centroids are initialized from the first points, so ``points`` should be in random order.
    """
    centroids = points[:num_cells].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for block in _split_row_blocks(points, num_cells):
            np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _split_row_blocks(rows: np.ndarray, num_columns: int) -> list[np.ndarray]:
    """Split rows into blocks to bound the size of each block's matrix product with ``num_columns`` columns."""
    return np.array_split(rows, len(rows) * num_columns // _PRODUCTS_PER_BLOCK + 1)


def _scale_by_max_abs(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Divide each non-zero vector by its maximum absolute value. Return the flattened values and list lengths."""
    values, lengths = flatten_lists(vectors)
    values = values.astype(np.float64)
    return (
        values
        / np.repeat(
            np.maximum.reduceat(np.abs(values), lengths_to_offsets(lengths)[:-1]),
            lengths,
        ),
        lengths,
    )


def _quantize_vectors(vectors: pa.Array) -> pa.Array:
    """Quantize each vector's direction to one signed byte per dimension."""
    values, lengths = _scale_by_max_abs(vectors)
    quantized = np.rint(values * _QUANTIZATION_SCALE).astype(np.int8)
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(quantized)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def _candidate_mask(tile: pa.Table, min_cosine: float) -> np.ndarray:
    """Return a mask of the rows that, based on their sketches, may match a row they are compared with in this tile."""
    home_cells, blocks = (tile[name].to_numpy() for name in ("home", "block"))
    cell, dimensions, low_block, high_block = (
        tile[name][0].as_py() for name in ("cell", "dimensions", *TILE_KEY)
    )
    points = (
        np.frombuffer(b"".join(tile["sketch"].to_numpy()), np.int8)
        .reshape(-1, dimensions)
        .astype(np.float32)
    )
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    points /= norms
    # Quantization error is at most half a step per dimension, which bounds the angle between a vector and its sketch.
    max_angle_error = math.asin(min(math.sqrt(dimensions) / 2 / norms.min(), 1))
    max_angle = min(
        math.acos(np.clip(min_cosine, -1, 1)) + 2 * max_angle_error, math.pi
    )
    min_sketch_cosine = math.cos(max_angle) - 4 * dimensions * np.finfo(np.float32).eps
    col_indices = np.flatnonzero(blocks == high_block)
    col_points = points[col_indices].T

    is_candidate = np.zeros(len(tile), bool)
    for row_indices in _split_row_blocks(
        np.flatnonzero((blocks == low_block) & (home_cells == cell)), len(col_indices)
    ):
        is_similar = (points[row_indices] @ col_points >= min_sketch_cosine) & (
            row_indices[:, None] != col_indices
        )
        is_candidate[row_indices] |= is_similar.any(axis=1)
        is_candidate[col_indices] |= is_similar.any(axis=0)
    return is_candidate


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare the low block's home-cell vectors with the high block. Each match is counted in exactly one tile."""
    nodes, home_cells, blocks, copies = (
        tile[name].to_numpy() for name in ("node", "home", "block", "copies")
    )
    cell, dimensions, low_block, high_block = (
        tile[name][0].as_py() for name in ("cell", "dimensions", *TILE_KEY)
    )
    points = normalize_vectors(tile["vector"].combine_chunks(), dimensions)
    assigned_cells, cell_counts = flatten_lists(tile["cells"].combine_chunks())
    assignment_keys = np.sort(
        np.repeat(np.arange(len(nodes)), cell_counts) << 32 | assigned_cells
    )
    col_indices = np.flatnonzero(blocks == high_block)
    col_points = points[col_indices].T
    neighbour_counts = np.zeros(len(nodes), np.int64)
    spanning_edges = np.empty((2, 0), np.int64)

    for row_indices in _split_row_blocks(
        np.flatnonzero((blocks == low_block) & (home_cells == cell)), len(col_indices)
    ):
        left, right = np.nonzero(points[row_indices] @ col_points >= min_cosine)
        left = row_indices[left]
        right = col_indices[right]
        # Vectors replicated to each other's home cells are compared twice, so count the pair only in the lower cell.
        reverse_keys = left << 32 | home_cells[right]
        is_mutual = (
            assignment_keys.take(
                np.searchsorted(assignment_keys, reverse_keys), mode="clip"
            )
            == reverse_keys
        )
        is_canonical_pair = (low_block < high_block) | (left < right)
        should_count = np.where(
            home_cells[right] == cell,
            is_canonical_pair,
            ~is_mutual | (cell < home_cells[right]),
        )
        left = left[should_count]
        right = right[should_count]
        np.add.at(neighbour_counts, left, copies[right])
        np.add.at(neighbour_counts, right, copies[left])
        spanning_edges = compute_spanning_edges(
            *np.hstack([spanning_edges, (nodes[left], nodes[right])])
        )

    root_by_node = dict(zip(*spanning_edges))
    matched_nodes = nodes[neighbour_counts > 0]
    return pa.table(
        {
            "node": matched_nodes,
            "neighbours": neighbour_counts[neighbour_counts > 0],
            "other": pa.array(
                [root_by_node.get(node) for node in matched_nodes], pa.int64()
            ),
        }
    )
