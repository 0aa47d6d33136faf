"""Split connections into slices small enough to sort in a single task.

Slice boundaries only affect load balancing, never the resulting flows.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from flowlens.functions.times import floor_to
from flowlens.operators.side_tables import get_small_table_bytes
from flowlens.session import get_shuffle_partitions
from flowlens.sources.storage import scratch_scope
from flowlens.sources.tables import (
    create_local_dataframe,
    materialize,
    estimate_source_bytes,
)

_SLICE_KEY = ["connection_hash", "slice_no"]
_SAMPLE_FRACTION = 0.002
# A slice with at most this many sampled packets is never considered skewed, regardless of the task count.
_MIN_SAMPLED_ROWS = 10
# Split a skewed slice this many times per average task's worth of packets, so hash partitioning balances the load.
_SPLITS_PER_TASK = 16

# A position in a connection's packet order: (timestamp, packet ID).
SplitPoint = tuple[int, int]


def with_slices(packets: DataFrame, slice_ms: int) -> DataFrame:
    """Add ``slice_no``. A slice is a run of consecutive packets in a connection, spanning at most ``slice_ms``.

    Fixed-duration slices distribute a long-running busy connection, but not a flood lasting a few seconds or a
    heavily duplicated packet. Large inputs are therefore sampled first to detect skewed slices. These are split
    further at sampled packets, so boundaries follow packet density and can fall within a millisecond. Skewed
    slices made up of duplicates are deduplicated before the duplicates can be shuffled to a single task.

    Time-based slices have even numbers and splits of skewed slices have odd numbers. If two slices start in the
    same millisecond, the earlier one has the smaller number.
    """
    sliced_packets = packets.selectExpr(
        "*", f"{floor_to('ts_ms', slice_ms)} DIV {slice_ms} * 2 AS slice_no"
    )
    if estimate_source_bytes(packets) <= get_small_table_bytes(
        packets.sparkSession
    ) or not (skewed_slices := _find_skewed_slices(sliced_packets)):
        return sliced_packets

    # Flatten the split points into one list. A padding entry after each slice keeps split indices from colliding.
    all_split_points, ranges = [], []
    for slice_key, split_points in skewed_slices.items():
        ranges.append(
            (
                *slice_key,
                len(all_split_points),
                len(all_split_points) + len(split_points),
                len(set(split_points)) < len(split_points),
            )
        )
        all_split_points += [*split_points, split_points[-1]]
    schema = "connection_hash bigint, slice_no bigint, first_cut int, stop_cut int, is_repetitive boolean"
    packets_with_ranges = sliced_packets.join(
        broadcast(create_local_dataframe(packets.sparkSession, ranges, schema)),
        _SLICE_KEY,
        "left",
    )
    split_index = _split_index_sql(all_split_points, dict(packets.dtypes)["packet_id"])
    resliced = packets_with_ranges.withColumn(
        "slice_no", expr(f"IF(first_cut IS NULL, slice_no, 2 * {split_index} + 1)")
    )
    if any(has_duplicates for *_, has_duplicates in ranges):
        resliced = (
            resliced.filter("is_repetitive")
            .distinct()
            .union(resliced.filter("is_repetitive IS NOT TRUE"))
        )
    return resliced.drop("first_cut", "stop_cut", "is_repetitive")


def _find_skewed_slices(
    sliced_packets: DataFrame,
) -> dict[tuple[int, int], list[SplitPoint]]:
    """Return split points for slices above half the average task size, about ``_SPLITS_PER_TASK`` per task."""
    with scratch_scope():
        sample_df = sliced_packets.sample(_SAMPLE_FRACTION, seed=0).select(
            *_SLICE_KEY, "ts_ms", "packet_id"
        )
        sample_df = materialize(sample_df, "packet-sample")
        samples_per_task = sample_df.count() / get_shuffle_partitions(
            sliced_packets.sparkSession
        )
        skewed_keys = (
            sample_df.groupBy(*_SLICE_KEY)
            .count()
            .filter(f"count > {max(samples_per_task / 2, _MIN_SAMPLED_ROWS)}")
        )
        split_candidates = sample_df.sample(
            _SPLITS_PER_TASK / max(samples_per_task, _SPLITS_PER_TASK), seed=1
        )
        split_rows = split_candidates.join(
            broadcast(skewed_keys), _SLICE_KEY, "left_semi"
        ).collect()
    split_points_by_slice = defaultdict(list)
    for connection_hash, slice_no, ts_ms, packet_id in sorted(split_rows):
        split_points_by_slice[connection_hash, slice_no].append((ts_ms, packet_id))
    return split_points_by_slice


def _split_index_sql(split_points: Sequence[SplitPoint], id_type: str) -> str:
    """Build a SQL binary search for the index after the slice's last split point at or before a packet."""
    # Spark constant-folds each array into a single literal, regardless of the number of split points.
    split_ts, split_id = (
        f"CAST(split('{','.join(map(str, values))}', ',') AS array<{data_type}>)[place + step - 1]"
        for values, data_type in zip(
            zip(*split_points), ("bigint", id_type), strict=True
        )
    )
    should_advance = f"place + step <= stop_cut AND ({split_ts} < ts_ms OR ({split_ts} = ts_ms AND {split_id} <= packet_id))"
    steps = ", ".join(
        str(2**power) for power in reversed(range(len(split_points).bit_length()))
    )
    return f"aggregate(array({steps}), first_cut, (place, step) -> IF({should_advance}, place + step, place))"
