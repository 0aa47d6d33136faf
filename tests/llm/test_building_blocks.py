import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from flowlens.llm.batches import bounded_slices, text_column, with_arrow_columns
from flowlens.llm.components import compute_spanning_edges, with_roots
from flowlens.llm.prefix_sums import with_prefix_sum
from flowlens.llm.tiles import with_tiles
from flowlens.llm.words import WordCache, Words, word_count
from flowlens.session import temporary_conf
from flowlens.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    components,
    create_documents_df,
    split_words,
)


def test_word_splitting_matches_in_sql_and_arrow(spark):
    expected = [split_words(text) for text in EDGE_CASE_TEXTS]
    words = Words.of(pa.array([text or "" for text in EDGE_CASE_TEXTS]))
    assert [
        words.distinct.take(codes).to_pylist()
        for codes in np.split(words.codes, words.offsets[1:-1])
    ] == expected
    word_counts = (
        create_documents_df(spark, EDGE_CASE_TEXTS).select(word_count("text")).collect()
    )
    assert [count for (count,) in word_counts] == list(map(len, expected))


def test_word_cache_encodes_each_word_once_until_full():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([list(word.encode()) for word in words.to_pylist()])

    for max_bytes, expected in ((1000, ["ab", "c", "d"]), (0, ["ab", "c", "c", "d"])):
        cache_misses.clear()
        cache = WordCache(encode, max_bytes)
        assert cache.ids(Words.of(pa.array(["ab c ab", ""]))).to_pylist() == [
            list(b"abcab"),
            [],
        ]
        assert cache.ids(Words.of(pa.array(["c d"]))).to_pylist() == [list(b"cd")]
        assert cache_misses == expected


def test_bounded_slices_respect_limit_and_isolate_oversized_rows():
    assert list(bounded_slices(np.array([2, 2, 9, 0, 3, 2]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_arrow_columns_overwrite_existing_columns_and_handle_invalid_utf8(spark):
    df = spark.sql(
        "SELECT string(X'61FF') AS `a.b`, 'old' AS LENGTH, map(1, 2) AS _computed"
    )

    def compute_lengths(texts):
        return {"length": list(map(len, texts.to_pylist()))}

    assert with_arrow_columns(
        df, compute_lengths, "length int", text_column("a.b")
    ).drop("a.b").collect() == [(2, {1: 2})]


def test_connected_components_match_brute_force_on_path_star_and_random_graphs(
    spark, either_join
):
    rng = random.Random(1)
    path = rng.sample(range(12), 12)
    edges = [*zip(path, path[1:]), *((299, leaf) for leaf in range(12, 200)), (7, 7)]
    edges += [(rng.randrange(200, 299), rng.randrange(200, 299)) for _ in range(40)]
    result = with_roots(
        spark.range(300).toDF("node"),
        create_local_dataframe(spark, edges * 2, "node long, other long"),
    )
    assert [
        root for _, root in sorted(result.select("node", "root").collect())
    ] == components(300, edges)


def test_spanning_edges_connect_each_node_to_its_component_root():
    edges = np.random.default_rng(2).integers(0, 300, (260, 2))
    expected = {
        node: root
        for node, root in enumerate(components(300, edges.tolist()))
        if node != root
    }
    assert dict(zip(*compute_spanning_edges(edges[:, 0], edges[:, 1]))) == expected


def test_tiles_stay_small_and_cover_each_pair_once_in_skewed_groups(spark):
    nodes_df = spark.range(130).selectExpr(
        "id AS node", "IF(id < 120, 0, id % 2 + 1) AS group"
    )
    tiles = defaultdict(list)
    for row in with_tiles(nodes_df, ["group"], block_rows=20).collect():
        tiles[row.group, row.low_block, row.high_block].append(row)
    pair_counts = Counter(
        frozenset((a.node, b.node))
        for (_, low, high), tile in tiles.items()
        for a, b in combinations(tile, 2)
        if {a.block, b.block} == {low, high}
    )
    assert len(pair_counts) == 120 * 119 // 2 + 2 * 10 and set(
        pair_counts.values()
    ) == {1}
    assert max(map(len, tiles.values())) < 60


def test_prefix_sums_span_partitions_with_skewed_groups_null_keys_and_ties(
    spark, either_join
):
    rows = [
        (
            ("hot", "hot", None, "cold")[n % 4],
            n if n < 400 else None,
            n % 5 if n < 400 else 2,
        )
        for n in range(800)
    ]
    df = create_local_dataframe(
        spark, rows, "`the.group` string, place int, _within int"
    )
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        result = with_prefix_sum(
            df, "before", col("_within"), [col("place")], "the.group"
        ).collect()
    for group in ("hot", "cold", None):
        group_rows = sorted(
            (row for row in result if row[0] == group),
            key=lambda r: (r[1] is not None, r[1], r[3]),
        )
        assert len(group_rows) == sum(row[0] == group for row in rows)
        assert [row.before for row in group_rows] == [
            0,
            *accumulate(row[2] for row in group_rows),
        ][:-1]
