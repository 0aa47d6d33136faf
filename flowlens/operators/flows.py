"""Aggregation of packets into bidirectional flow records.

Packets are first aggregated into one *summary* per flow. A summary holds only sums, minima and maxima, so it can be
merged from partial aggregates in any order, persisted, and updated with later packets. The batch job, the packet
stream and the incremental flow table all share this format. ``records`` derives the features from it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.functions.sql import text
from flowlens.operators.sessions import (
    CONNECTION_KEY,
    FlowLimits,
    sessionize_packets,
    with_connection,
)
from flowlens.schema import (
    APPLICATION,
    BASIC_FEATURES,
    FEATURES,
    TCP_FLAGS,
    UNKNOWN_APPLICATION,
)

# Timestamps of the first and last packet in a summary.
FIRST_MS = "least(a_first_ms, b_first_ms)"
LAST_MS = "greatest(a_last_ms, b_last_ms)"

_FLAGS_PER_DIRECTION = ("psh", "urg")


class _Measure(NamedTuple):
    """A summary column, defined by a per-packet expression and the aggregate function that merges its values."""

    name: str
    merge: str
    of_packet: str


class _Series(NamedTuple):
    """Packet sizes or inter-arrival times for one scope, with their measure prefix and SQL for their count and sum."""

    scope: str
    unit: str
    prefix: str
    length: str
    total: str


_SCOPES = ("bidirectional", "src2dst", "dst2src")
_SERIES = (
    *(
        _Series(scope, "ps", f"{scope}_size", f"{scope}_packets", f"{scope}_bytes")
        for scope in _SCOPES
    ),
    *(
        _Series(
            scope,
            "piat_ms",
            f"{scope}_gap",
            f"({scope}_packets - 1)",
            f"({scope}_last_ms - {scope}_first_ms)",
        )
        for scope in _SCOPES
    ),
)


@dataclass(frozen=True)
class FlowMeter:
    """Builds flows from a DataFrame of decoded packets.

    Args:
        limits: Idle and active timeouts that end a flow.
        statistics: Whether records have all 42 features or only the six basic ones.
        application: Whether records include the last application detected in their packets.
        within: Additional grouping columns, such as the source capture. Packet IDs only need to be
            unique within each group.
    """

    limits: FlowLimits = FlowLimits()
    statistics: bool = True
    application: bool = False
    within: tuple[str, ...] = ()

    @property
    def key(self) -> list[str]:
        """The columns that identify a connection."""
        return [*CONNECTION_KEY, *self.within]

    @property
    def features(self) -> tuple[str, ...]:
        return FEATURES if self.statistics else BASIC_FEATURES

    @property
    def settings(self) -> dict:
        """JSON-serializable settings that must stay the same across incremental updates to stored summaries."""
        return {
            "idle_ms": self.limits.idle_ms,
            "active_ms": self.limits.active_ms,
            "statistics": self.statistics,
            "application": self.application,
            "within": list(self.within),
        }

    @classmethod
    def from_settings(cls, settings: dict) -> "FlowMeter":
        limits = FlowLimits(settings["idle_ms"], settings["active_ms"])
        return cls(
            limits,
            settings["statistics"],
            settings["application"],
            tuple(settings["within"]),
        )

    def needed_columns(self, packets: DataFrame) -> DataFrame:
        """Prune the output of ``with_connection`` for storage, keeping only the columns ``summarise`` reads."""
        optional_columns = ["tcp_flags"] * self.statistics + [
            APPLICATION
        ] * self.application
        return packets.selectExpr(
            *self.key, "from_a", "packet_id", "ts_ms", "size", *optional_columns
        )

    def flows(self, packets: DataFrame) -> DataFrame:
        """Return one record per flow, excluding non-IP frames and deduplicating packets."""
        return self.records(self.summarise(with_connection(packets)))

    def summarise(
        self, packets: DataFrame, previous_summaries: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate the output of ``with_connection`` into one summary per flow.

        The result includes ``previous_summaries``, merged with any packets that continue those flows. Each previous
        summary must end before the first new packet of its connection.
        """
        measures = list(self._measures())
        agg_exprs = [
            expr(f"{measure.merge}({measure.name}) AS {measure.name}")
            for measure in measures
        ]
        flow_key = [*self.key, "window_ms"]
        application_columns = (
            ["slice_no", "slice_row", APPLICATION] if self.application else []
        )
        partial_summaries = sessionize_packets(
            packets, self.limits, self.key, previous_summaries
        ).selectExpr(
            *flow_key,
            *application_columns,
            *(f"{measure.of_packet} AS {measure.name}" for measure in measures),
        )
        if self.application:
            # Aggregating a string would force a sort-based aggregation over all packets. Grouping by it avoids
            # the extra sort, and the latest application is then selected from a few rows per slice.
            ordering_fields = f"{LAST_MS} AS ts_ms, slice_no, slice_row"
            partial_summaries = (
                partial_summaries.groupBy(*flow_key, "slice_no", APPLICATION)
                .agg(*agg_exprs, expr("max(slice_row) AS slice_row"))
                .selectExpr(
                    *flow_key,
                    *(measure.name for measure in measures),
                    f"nvl2({APPLICATION}, struct({ordering_fields}, {APPLICATION}), NULL) AS named",
                )
            )
            agg_exprs.append(expr("max(named) AS named"))
        if previous_summaries is not None:
            partial_summaries = partial_summaries.unionByName(previous_summaries)
        return partial_summaries.groupBy(*flow_key).agg(*agg_exprs)

    def records(self, summaries: DataFrame) -> DataFrame:
        """Convert summaries to flow records. The endpoint that sent the first packet becomes ``src``."""
        directional_df = summaries.selectExpr(
            "*",
            *(
                f"IF(a_opened, a_{name}, b_{name}) AS src2dst_{name}"
                for name, _, _ in self._side_measures()
            ),
            *(
                f"IF(a_opened, b_{name}, a_{name}) AS dst2src_{name}"
                for name, _, _ in self._side_measures()
            ),
            *(
                f"{_merge_directions_sql(measure)} AS bidirectional_{measure.name}"
                for measure in self._additive_measures()
            ),
        )
        if self.statistics:
            directional_df = directional_df.selectExpr(
                "*", f"{_stddevs_sql()} AS deviations"
            )
        feature_exprs = {
            "bidirectional_duration_ms": f"{LAST_MS} - {FIRST_MS}",
            **dict(_statistic_expressions()),
        }
        application_exprs = [
            f"nvl(named.{APPLICATION}, {text(UNKNOWN_APPLICATION)}) AS {APPLICATION}"
        ]
        return directional_df.selectExpr(
            *self.within,
            "flow_id",
            "IF(a_opened, a_ip, b_ip) AS src_ip",
            "IF(a_opened, a_port, b_port) AS src_port",
            "IF(a_opened, b_ip, a_ip) AS dst_ip",
            "IF(a_opened, b_port, a_port) AS dst_port",
            f"{FIRST_MS} AS first_seen_ms",
            *(application_exprs if self.application else []),
            *(
                f"{feature_exprs.get(feature, feature)} AS {feature}"
                for feature in self.features
            ),
        )

    def _additive_measures(self) -> Iterator[_Measure]:
        """Yield the per-direction measures that can be merged into bidirectional values."""
        yield _Measure("packets", "sum", "1L")
        yield _Measure("bytes", "sum", "bigint(size)")
        yield _Measure("first_ms", "min", "ts_ms")
        yield _Measure("last_ms", "max", "ts_ms")
        if self.statistics:
            yield from _dispersion_measures("size", "bigint(size)")
            yield from (_flag_measure(flag) for flag in _FLAGS_PER_DIRECTION)

    def _side_measures(self) -> Iterator[_Measure]:
        yield from self._additive_measures()
        if self.statistics:
            yield from _dispersion_measures("gap", "side_gap_ms")

    def _measures(self) -> Iterator[_Measure]:
        yield _Measure("flow_id", "max", "IF(gap_ms IS NULL, packet_id, NULL)")
        yield _Measure("a_opened", "max", "IF(gap_ms IS NULL, from_a, NULL)")
        for name, agg_func, value_expr in self._side_measures():
            neutral_value = "0" if agg_func == "sum" else "NULL"
            yield _Measure(
                f"a_{name}", agg_func, f"IF(from_a, {value_expr}, {neutral_value})"
            )
            yield _Measure(
                f"b_{name}", agg_func, f"IF(from_a, {neutral_value}, {value_expr})"
            )
        if self.statistics:
            yield from _dispersion_measures("bidirectional_gap", "gap_ms")
            for flag in TCP_FLAGS:
                if flag not in _FLAGS_PER_DIRECTION:
                    yield _flag_measure(flag, "bidirectional_")


def _dispersion_measures(name: str, value_expr: str) -> Iterator[_Measure]:
    yield _Measure(f"{name}_min", "min", value_expr)
    yield _Measure(f"{name}_max", "max", value_expr)
    yield _Measure(f"{name}_squares", "sum", f"double({value_expr}) * {value_expr}")


def _flag_measure(flag: str, prefix: str = "") -> _Measure:
    return _Measure(
        f"{prefix}{flag}_packets",
        "sum",
        f"IF((tcp_flags & {TCP_FLAGS[flag]}) != 0, 1L, 0L)",
    )


def _merge_directions_sql(measure: _Measure) -> str:
    a, b = f"a_{measure.name}", f"b_{measure.name}"
    return {
        "sum": f"{a} + {b}",
        "min": f"least({a}, {b})",
        "max": f"greatest({a}, {b})",
    }[measure.merge]


def _statistic_expressions() -> Iterator[tuple[str, str]]:
    """Yield (feature, SQL) pairs for the min, max, mean and stddev of each series; 0 if there are too few packets."""
    for index, (scope, unit, prefix, count, total) in enumerate(_SERIES):
        yield f"{scope}_min_{unit}", f"nvl({prefix}_min, 0)"
        yield f"{scope}_max_{unit}", f"nvl({prefix}_max, 0)"
        yield f"{scope}_mean_{unit}", f"nvl(try_divide({total}, {count}), 0D)"
        yield f"{scope}_stddev_{unit}", f"get(deviations, {index})"


def _stddevs_sql() -> str:
    """Build a SQL array of the sample standard deviation of each series.

    Uses a single ``transform`` because six separate expressions would generate more code than the JVM will compile.
    ``total ** 2 / n`` is subtracted from the sum of squares as an integer part and a small remainder. The integer
    part cancels exactly, which preserves precision for nearly equal values.
    """
    series_structs = ", ".join(
        f"struct({count} AS n, {total} AS total, {prefix}_squares AS squares, {prefix}_min < {prefix}_max AS varies)"
        for _, _, prefix, count, total in _SERIES
    )
    remainder = "double(s.total % s.n)"
    sum_squared_deviations = f"s.squares - (s.total DIV s.n) * (s.total + {remainder}) - {remainder} * {remainder} / s.n"
    return f"transform(array({series_structs}), s -> IF(s.varies, sqrt(greatest({sum_squared_deviations}, 0D) / (s.n - 1)), 0D))"
