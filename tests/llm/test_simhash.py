import random
from itertools import combinations

import pytest
import xxhash

from flowlens.llm import queries
from flowlens.llm.simhash import SimHashDedup, anchor_masks
from flowlens.session import temporary_conf
from flowlens.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows_by_repr,
    components,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import collect_records

ASCII_LOWERCASE_MAP = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def expected_fingerprint(text) -> int:
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits))
        or "0",
        2,
    )


def find_near_duplicate_pairs(fingerprints, max_distance: int):
    indexed_pairs = combinations(enumerate(fingerprints), 2)
    return [
        (a, b)
        for (a, x), (b, y) in indexed_pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


def test_group_by_simhash_matches_brute_force(spark, data_dir, tmp_path):
    texts = [
        row["text"] for row in collect_records(queries.read_documents(spark, data_dir))
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        generate_text(1, 70_000),
        *(f"{generate_text(2, 400)} {n}" for n in range(60)),
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = list(map(expected_fingerprint, texts))
    roots = components(len(texts), find_near_duplicate_pairs(fingerprints, 2))
    expected = [
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, (fingerprint, root) in enumerate(zip(fingerprints, roots))
    ]
    assert sorted(queries.group_by_simhash(spark, str(tmp_path)).collect()) == expected


@pytest.mark.parametrize(
    ("max_distance", "block_rows"), [(1, 512), (2, 512), (2, 8), (4, 30), (7, 100)]
)
def test_splitting_hot_shards_preserves_connected_components(
    spark, max_distance, block_rows
):
    rng, fingerprints = random.Random(max_distance), set()
    for bits in [range(64)] * 40 + [range(24)] * 3:
        fingerprint = rng.getrandbits(64)
        for _ in range(8 if len(bits) == 64 else 60):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(
                    bits, rng.choice([max_distance, max_distance + 1])
                )
            )
            fingerprints.add(fingerprint - 2**63)
    fingerprints = sorted(fingerprints)
    dedup = SimHashDedup(max_distance=max_distance, block_rows=block_rows)
    edges = dedup.links(
        create_local_dataframe(spark, zip(fingerprints), "node long")
    ).collect()
    actual = components(
        len(fingerprints),
        [(fingerprints.index(src), fingerprints.index(dst)) for src, dst in edges],
    )
    assert actual == components(
        len(fingerprints), find_near_duplicate_pairs(fingerprints, max_distance)
    )


@pytest.mark.parametrize("max_distance", range(8))
def test_at_least_one_anchor_mask_excludes_all_differing_bytes(max_distance):
    for differing_bytes in combinations(range(8), max_distance):
        diff_mask = sum(0xFF << 8 * position for position in differing_bytes)
        assert any(mask & diff_mask == 0 for mask in anchor_masks(max_distance))


def test_drop_duplicates_keeps_one_row_per_group(spark, either_join):
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (None, first),
        *[(4, first.upper())] * 200,
        (9, first),
        (4, second),
        (None, third),
        (None, third),
    ]
    rows += [(7, None), (6, " ")]
    df = create_documents_df(spark, rows).selectExpr(
        "*", "map(1, 2) AS _key", "'x' AS id", "3 AS fingerprint"
    )
    deduplicated_df = SimHashDedup().drop_duplicates(df)
    assert deduplicated_df.schema == df.schema
    expected = [(4, first.upper()), (4, second), (None, third), (6, " ")]
    assert sort_rows_by_repr(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sort_rows_by_repr(expected)


def test_drop_duplicates_shuffles_texts_once(spark, capsys):
    with temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        SimHashDedup().drop_duplicates(create_documents_df(spark, ["a", "b"])).explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange hash" in line and "_key" in line
    ]
    # One shuffle for the documents and one for the keys of the rows to retain.
    assert len(shuffles) == 2


def test_component_id_is_min_non_null_doc_id(spark):
    rows = [(None, "a b c"), (3, "a b c"), (3, "a b c"), (None, "quite another text")]
    groups_df = SimHashDedup().groups(
        create_documents_df(spark, rows).selectExpr("*", "0 AS component_id")
    )
    expected = [(None, 3), (3, 3), (3, 3), (None, None)]
    assert sort_rows_by_repr(
        groups_df.select("doc_id", "component_id").collect()
    ) == sort_rows_by_repr(expected)


def test_empty_input_returns_no_groups(spark):
    assert SimHashDedup().groups(create_documents_df(spark, [])).collect() == []
