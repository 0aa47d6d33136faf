"""Single-pass covariance of numeric columns."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.sql import quote_identifiers, array_of_doubles
from flowlens.shipping import ship_package


def sample_covariance(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Return the sample covariance matrix of non-null, finite columns, or all zeros for fewer than two rows.

    Values are shifted by a reference row, which avoids catastrophic cancellation and gives constant columns a
    covariance of exactly 0. Each task emits one small matrix of partial sums, which Spark aggregates element-wise.
    """
    ship_package(df.sparkSession)
    points_df = df.selectExpr(
        f"{array_of_doubles(quote_identifiers(columns))} AS point"
    )
    sums = np.zeros((len(columns) + 1,) * 2)
    if origin := points_df.first():
        partials_df = points_df.mapInArrow(
            partial(_product_sums, np.array(origin.point)), "cell long, total double"
        )
        for flat_index, total in (
            partials_df.groupBy("cell").agg(F.sum("total")).collect()
        ):
            sums.flat[flat_index] = total
    count = sums[0, 0]
    column_sums = sums[0, 1:]
    cross_products = sums[1:, 1:]
    return (cross_products - np.outer(column_sums, column_sums) / max(count, 1)) / max(
        count - 1, 1
    )


def _product_sums(
    origin: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's count, sums and cross-products. A leading column of ones gives all three in one product."""
    sums = np.zeros((len(origin) + 1,) * 2)
    for batch in batches:
        offsets = np.insert(
            batch["point"].flatten().to_numpy().reshape(-1, len(origin)) - origin,
            0,
            1.0,
            axis=1,
        )
        sums += offsets.T @ offsets
    yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})
