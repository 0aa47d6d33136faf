"""Deterministic previews, samples and train/test splits, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.functions.sql import quote_identifiers, quote_identifier

DEFAULT_SEED = 42
TRAIN = "train"
TEST = "test"

_HASH_BUCKETS = 1_000_000


def _seeded_hash_sql(key_column: str, seed: int) -> str:
    """Build SQL for a pseudorandom hash that depends only on the row's key and the seed."""
    return f"xxhash64({seed}L, {quote_identifier(key_column)})"


def preview(df: DataFrame, num_rows: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``num_rows`` rows in the given order, with a 1-based ``position`` column."""
    sort_columns = quote_identifiers(order_by)
    first_rows = df.orderBy(*sort_columns).limit(num_rows)
    return first_rows.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(sort_columns)}) AS position", "*"
    )


def sample_rows(
    df: DataFrame, num_rows: int, key_column: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``num_rows`` rows, or all rows if there are fewer."""
    return df.orderBy(
        expr(_seeded_hash_sql(key_column, seed)), quote_identifier(key_column)
    ).limit(num_rows)


def with_split(
    df: DataFrame, key_column: str, train_share: float = 0.7, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column that is ``train`` with probability ``train_share`` and ``test`` otherwise.

    Unlike ``randomSplit``, the assignment is stable across task retries and repartitioning.
    """
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    is_train = f"pmod({_seeded_hash_sql(key_column, seed)}, {_HASH_BUCKETS}) < {round(train_share * _HASH_BUCKETS)}"
    return df.selectExpr("*", f"IF({is_train}, '{TRAIN}', '{TEST}') AS split")
