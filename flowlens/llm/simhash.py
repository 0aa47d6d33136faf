"""SimHash near-duplicate detection using a byte-position inverted index and a count filter.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` byte positions. The index maps each
(position, byte) to a posting list of fingerprints. A pair's match count is the number of posting lists it shares;
pairs that reach the minimum count are verified by their exact Hamming distance.

A single corpus-wide index would have only 2,048 posting lists, each growing linearly with the corpus. The index is
therefore sharded by anchors: sets of byte positions chosen so that every near-duplicate pair matches on at least one
set. A shard holds the fingerprints with identical anchor bytes, which count as matches, and indexes the other bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)

from flowlens.functions.rows import row_hash, unique_column_name
from flowlens.llm.batches import (
    Columns,
    bounded_slices,
    column,
    flatten_lists,
    map_batches,
    expand_ranges,
    text_column,
    with_arrow_columns,
)
from flowlens.llm.components import (
    compute_spanning_edges,
    with_component_ids,
    with_roots,
)
from flowlens.llm.tiles import TILE_KEY, with_tiles
from flowlens.sources.tables import materialize

_POSITIONS = 8
_SHINGLE_SEED = 42
_SHINGLES_PER_BATCH = 2**16
_PAIRS_PER_BATCH = 2**19


@dataclass(frozen=True)
class SimHashDedup:
    """Groups documents into connected components of near-duplicate fingerprints.

    Null or blank text has fingerprint zero and is matched like any other. Text is never truncated. Fingerprints are
    deduplicated before the search, so any number of exact copies costs a single entry. Each row is a separate group
    member, even if its id is duplicated or null. Empty input produces empty output.

    Attributes:
        shingle_words: Number of words per shingle, after ASCII lowercasing. Shorter text forms a single shingle.
        max_distance: Maximum Hamming distance between matching fingerprints, from 0 to 7.
        block_rows: Shards with more fingerprints than this are split across tasks. Does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    block_rows: int = 512
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < _POSITIONS:
            raise ValueError(
                "shingle_words must be positive and max_distance from 0 to 7"
            )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return one row per document with its id, ``fingerprint`` and ``component_id`` (its group's smallest id).

        Other columns are ignored. ``component_id`` is null only if every id in the group is null.
        """
        components_df = with_component_ids(self._rooted(documents), "id")
        return components_df.select(
            col("id").alias(self.id_col),
            col("node").alias("fingerprint"),
            "component_id",
        )

    def drop_duplicates(self, documents: DataFrame) -> DataFrame:
        """Keep exactly one row per group, choosing the smallest id (nulls last) and preserving all columns."""
        join_key = unique_column_name("_key", documents)
        rank_col = unique_column_name("_place", documents)
        key_expr = concat_ws(":", column(self.id_col), xxhash64(column(self.text_col)))
        first_member = F.min(struct(isnull("id"), "id", "text_hash")).alias("first")
        canonical_df = self._rooted(documents).groupBy("root").agg(first_member)
        canonical_keys_df = canonical_df.select(
            concat_ws(":", "first.id", "first.text_hash").alias(join_key)
        )
        # Spark drops duplicate rows map-side before the shuffle, and the join reuses that shuffle.
        row_num = row_number().over(
            Window.partitionBy(join_key).orderBy(row_hash(documents))
        )
        deduped_df = (
            documents.withColumn(join_key, key_expr)
            .withColumn(rank_col, row_num)
            .filter(col(rank_col) == 1)
        )
        return deduped_df.join(canonical_keys_df, join_key, "left_semi").drop(
            join_key, rank_col
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return (``node``, ``other``) edges connecting all near-duplicate fingerprints in input column ``node``."""
        masks = array(
            *(lit(mask).cast("long") for mask in anchor_masks(self.max_distance))
        )
        nodes_df = materialize(fingerprints.select("node").distinct(), "fingerprints")
        sharded_df = nodes_df.select("node", explode(masks).alias("anchor")).selectExpr(
            "*", "node & anchor AS shard"
        )
        tiles_df = (
            with_tiles(sharded_df, ["anchor", "shard"], self.block_rows)
            .groupBy("anchor", "shard", *TILE_KEY)
            .agg(
                expr("collect_list(node) FILTER (WHERE block = low_block) AS probes"),
                expr("collect_list(node) FILTER (WHERE block = high_block) AS indexed"),
                expr("count(*) AS members"),
            )
            .filter("members > 1")
            .selectExpr(
                "anchor", "low_block = high_block AS one_block", "probes", "indexed"
            )
        )
        return map_batches(tiles_df, self._search, "node long, other long")

    def _rooted(self, documents: DataFrame) -> DataFrame:
        texts_df = documents.select(
            column(self.id_col).alias("id"), column(self.text_col).alias("text")
        )
        hashed_df = with_arrow_columns(
            texts_df,
            self._fingerprints,
            "fingerprint long",
            text_column("text").cast("binary"),
        )
        nodes_df = materialize(
            hashed_df.selectExpr(
                "id", "xxhash64(text) AS text_hash", "fingerprint AS node"
            ),
            "simhash",
        )
        return with_roots(nodes_df, self.links(nodes_df))

    def _fingerprints(self, texts: pa.Array) -> Columns:
        return {
            "fingerprint": [
                fingerprint(text, self.shingle_words) for text in texts.to_pylist()
            ]
        }

    def _search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            pair_counts = (
                flatten_lists(batch["probes"])[1].astype(np.int64)
                * flatten_lists(batch["indexed"])[1]
            )
            for chunk in bounded_slices(pair_counts, _PAIRS_PER_BATCH):
                left, right = _find_candidate_pairs(
                    batch[chunk], _POSITIONS - self.max_distance
                )
                is_near_duplicate = (
                    np.bitwise_count((left ^ right).view(np.uint64))
                    <= self.max_distance
                )
                src_nodes, dst_nodes = compute_spanning_edges(
                    left[is_near_duplicate], right[is_near_duplicate]
                )
                yield {"node": src_nodes, "other": dst_nodes}


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed SimHash of UTF-8 text. A bit is set if over half of the shingles' XXH64 hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8"
    )
    bit_counts = sum(
        np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        .reshape(-1, 64)
        .sum(0, dtype=np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def anchor_masks(max_distance: int) -> list[int]:
    """Return bit masks over byte positions such that any near-duplicate pair is equal under at least one mask.

    With the positions split into ``max_distance + 2`` bands, at least two bands match exactly. An anchor leaves out at
    least one guaranteed matching byte, so a near-duplicate pair also shares a posting list within its shard.
    """
    bands = np.array_split(np.arange(_POSITIONS), min(max_distance + 2, _POSITIONS))
    masks = set()
    for matching_bands in combinations(bands, len(bands) - max_distance):
        mask = np.zeros(_POSITIONS, np.uint8)
        mask[np.concatenate(matching_bands)[: _POSITIONS - max_distance - 1]] = 0xFF
        masks.add(int.from_bytes(mask.tobytes(), "little", signed=True))
    return sorted(masks)


def _find_candidate_pairs(
    tiles: pa.RecordBatch, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (probe, indexed) fingerprint pairs within each tile that match in at least ``min_matches`` bytes."""
    anchors = tiles["anchor"].to_numpy()
    is_self_join = tiles["one_block"].to_numpy(zero_copy_only=False)
    (probes, probe_counts), (indexed, indexed_counts) = flatten_lists(
        tiles["probes"]
    ), flatten_lists(tiles["indexed"])
    probe_tiles, indexed_tiles = (
        np.repeat(np.arange(len(tiles)), n) for n in (probe_counts, indexed_counts)
    )

    packed_pairs = []
    for shift in range(0, 8 * _POSITIONS, 8):
        index_keys = indexed_tiles << 8 | indexed >> shift & 0xFF
        postings = np.argsort(index_keys)
        active_idx = np.flatnonzero(anchors[probe_tiles] >> shift & 0xFF == 0)
        probe_keys = probe_tiles[active_idx] << 8 | probes[active_idx] >> shift & 0xFF
        starts, ends = (
            np.searchsorted(index_keys[postings], probe_keys, side)
            for side in ("left", "right")
        )
        probe_idx = np.repeat(active_idx, ends - starts)
        match_idx = postings[expand_ranges(starts, ends - starts)]
        is_canonical_pair = ~is_self_join[probe_tiles[probe_idx]] | (
            probes[probe_idx] < indexed[match_idx]
        )
        packed_pairs.append(
            probe_idx[is_canonical_pair] << 32 | match_idx[is_canonical_pair]
        )

    pairs, match_counts = np.unique(np.concatenate(packed_pairs), return_counts=True)
    probe_idx = pairs >> 32
    match_idx = pairs & 0xFFFFFFFF
    n_anchor_bytes = np.bitwise_count(anchors.view(np.uint64)) // 8
    is_candidate = match_counts + n_anchor_bytes[probe_tiles[probe_idx]] >= min_matches
    return probes[probe_idx[is_candidate]], indexed[match_idx[is_candidate]]
