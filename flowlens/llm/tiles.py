"""Splits a group's pairwise comparisons into tiles of bounded size, so no task processes an entire skewed group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.operators.side_tables import SideTable

TILE_KEY = ("low_block", "high_block")


def with_tiles(
    members: DataFrame, group_cols: Sequence[str], block_rows: int, leads: str = "true"
) -> DataFrame:
    """Assigns each row a ``block`` and replicates it to every tile that needs it, identified by ``TILE_KEY``.

    Each group is hash-partitioned on ``node``, which must be unique within the group, into blocks of about
    ``block_rows`` rows. A tile is a pair of blocks, so two rows are compared in exactly one tile: the one that pairs
    their blocks. A group of at most ``block_rows`` rows is a single tile.

    Args:
        leads: A SQL predicate. Two rows that both fail it do not need to be compared. In a split group, such rows go
            to separate, higher-numbered blocks that are not paired with each other.
    """
    group_sizes = members.groupBy(*group_cols).agg(
        expr("count(*) AS size"), expr(f"count_if({leads}) AS leaders")
    )
    block_counts = (
        group_sizes.filter(f"size > {block_rows}")
        .selectExpr("*", f"int(ceil(leaders / {block_rows})) AS lead_blocks")
        .selectExpr(
            *group_cols,
            "lead_blocks",
            f"int(ceil((size - leaders) / {block_rows})) AS other_blocks",
        )
    )
    block_sql = f"IF({leads}, pmod(xxhash64(node), lead_blocks), lead_blocks + pmod(xxhash64(node), other_blocks))"
    tile_count_sql = f"nvl(lead_blocks + IF({leads}, other_blocks, 0), 1)"
    return (
        SideTable.store(block_counts, "crowded")
        .attach_to(members, group_cols, "left")
        .selectExpr(
            "*",
            f"int(nvl({block_sql}, 0)) AS block",
            f"posexplode(array_repeat(0, {tile_count_sql})) AS (partner, _)",
        )
        .selectExpr(
            "*",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )
        .select(*members.columns, "block", *TILE_KEY)
    )
