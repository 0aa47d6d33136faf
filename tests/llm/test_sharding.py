import math
import struct
import zlib
from collections import defaultdict

import pytest
import xxhash

from flowlens.llm import queries
from flowlens.llm.sharding import ShardLayout
from tests.llm.support import EDGE_CASE_TEXTS, sort_rows_by_repr, create_documents_df
from tests.support import assert_same_rows, collect_records


def expected_shard(key, weights) -> int:
    key_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    shard_hashes = [
        xxhash.xxh64_intdigest(struct.pack("<i", shard), key_hash) >> 12
        for shard in range(len(weights))
    ]
    return min(
        (-math.log((shard_hashes[shard] + 0.5) / 2**52) / weight, shard)
        for shard, weight in enumerate(weights)
        if weight
    )[1]


def test_assign_shards_matches_brute_force(spark, data_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "é" * 3_000_000,
        *(
            row["text"]
            for row in collect_records(queries.read_documents(spark, data_dir))
        ),
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected, shard_counts = [], defaultdict(int)
    for doc_id, text in enumerate(texts):
        content = (text or "").encode()
        shard = expected_shard(doc_id, [1] * 40)
        expected.append(
            {
                "doc_id": doc_id,
                "size": len(content) + 16,
                "text_crc32": zlib.crc32(content),
                "law": "key",
                "shard": shard,
                "slot": shard_counts[shard],
                "grown_shard": expected_shard(doc_id, [1] * 41),
            }
        )
        shard_counts[shard] += 1
    assert_same_rows(queries.assign_shards(spark, str(tmp_path)), expected)


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        spark.range(80_000)
        .groupBy(ShardLayout([1, 0, 2, 5], "id").shard())
        .count()
        .collect()
    )
    assert counts == pytest.approx({0: 10_000, 2: 20_000, 3: 50_000}, rel=0.03)


def test_resharding_minimizes_row_movement(spark):
    df = spark.range(44_000)
    layout = ShardLayout.even(10, "id")
    moves_on_add = dict(
        layout.moves(df, layout.grown(1)).groupBy("new_shard").count().collect()
    )
    moves_on_remove = dict(
        layout.moves(df, ShardLayout([1, 1, 0, *[1] * 7], "id"))
        .groupBy("old_shard")
        .count()
        .collect()
    )
    assert moves_on_add == pytest.approx(
        {10: 4000}, rel=0.06
    ) and moves_on_remove == pytest.approx({2: 4400}, rel=0.06)


def test_assigns_unique_slots_to_null_and_duplicate_keys_and_overwrites_conflicting_columns(
    spark,
):
    keys = [None] * 300 + [7] * 5 + list(range(50))
    df = create_documents_df(spark, [(key, None) for key in keys])
    df = df.selectExpr("*", "'x' AS shard", "1 AS slot", "2 AS _piece")
    assignments = ShardLayout.even(3).assign(df).collect()
    assert sort_rows_by_repr(
        (row.doc_id, row.shard, row["_piece"]) for row in assignments
    ) == sort_rows_by_repr((key, expected_shard(key, [1] * 3), 2) for key in keys)
    for shard in range(3):
        slots = sorted(row.slot for row in assignments if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_write_partitions_output_by_shard(spark, tmp_path):
    ShardLayout.even(3, "id").write(spark.range(100), str(tmp_path / "shards"))
    stored_ids = sorted(
        row.id
        for row in spark.read.parquet(str(tmp_path / "shards" / "shard=1")).collect()
    )
    assert stored_ids == [
        key for key in range(100) if expected_shard(key, [1] * 3) == 1
    ]


def test_empty_input_returns_no_assignments(spark):
    assert ShardLayout.even(3).assign(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [math.nan]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        ShardLayout(weights)
