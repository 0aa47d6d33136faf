from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from flowlens.operators.flows import FlowMeter
from flowlens.operators.sessions import (
    CONNECTION_KEY,
    FlowLimits,
    assign_flows,
    with_connection,
)
from flowlens.operators.side_tables import SMALL_BYTES_SETTING
from flowlens.operators.slices import with_slices
from flowlens.session import get_shuffle_partitions, temporary_conf
from flowlens.sources.tables import write_table
from tests.support import assert_same_rows, index_by_key
from tests.traffic import (
    CLIENT,
    SERVER,
    SHORT_LIMITS,
    expected_flows,
    create_packet,
    create_packets_df,
    generate_packets,
    split_into_flows,
)

LIMITS = [
    SHORT_LIMITS,
    replace(SHORT_LIMITS, slice_ms=1),
    replace(SHORT_LIMITS, slice_ms=10_000),
    FlowLimits(idle_ms=50, active_ms=7, slice_ms=50),
]


@pytest.mark.parametrize("limits", LIMITS, ids=str)
def test_flow_records_match_brute_force_for_any_slice_size(spark, limits):
    packets = generate_packets(seed=1)
    flows_df = FlowMeter(limits, application=True).flows(
        create_packets_df(spark, packets)
    )
    assert_same_rows(flows_df, expected_flows(packets, limits))


@pytest.mark.parametrize("limits", LIMITS, ids=str)
def test_flow_assignment_matches_brute_force(spark, limits):
    packets = generate_packets(seed=2)
    expected = [
        {
            "packet_id": packet["packet_id"],
            "flow_id": flow_packets[0]["packet_id"],
            "direction": (
                "src2dst" if packet["src"] == flow_packets[0]["src"] else "dst2src"
            ),
        }
        for flow_packets in split_into_flows(packets, limits)
        for packet in flow_packets
    ]
    assert_same_rows(assign_flows(create_packets_df(spark, packets), limits), expected)


def test_flow_continues_at_exact_idle_timeout_and_splits_at_exact_active_timeout(spark):
    periodic_packets = [create_packet(step, 5 + step * 120_000) for step in range(15)]
    packets = [
        *periodic_packets,
        create_packet(15, 1_800_005, SERVER),
        create_packet(16, 1_920_006),
    ]
    flows = index_by_key(
        FlowMeter(statistics=False).flows(create_packets_df(spark, packets)), "flow_id"
    )
    assert {flow_id: flow["src2dst_packets"] for flow_id, flow in flows.items()} == {
        0: 15,
        15: 1,
        16: 1,
    }
    assert flows[15]["src_port"] == SERVER["src_port"]


def test_stddev_is_numerically_stable_for_nearly_equal_packet_sizes(spark):
    packets = [create_packet(n, n, size=65_535 - (n == 7)) for n in range(20_000)]
    assert_same_rows(
        FlowMeter(application=True).flows(create_packets_df(spark, packets)),
        expected_flows(packets),
    )


@pytest.mark.parametrize(
    "heavy_packet",
    [
        pytest.param(lambda n: create_packet(n, n * 1_000), id="busy for hours"),
        pytest.param(
            lambda n: create_packet(n, 5_000 + n // 50, SERVER if n % 7 else CLIENT),
            id="a flood of one second",
        ),
        pytest.param(
            lambda n: create_packet(
                n, 5_000, SERVER if n % 7 else CLIENT, application_name=f"app {n % 9}"
            ),
            id="a flood within one millisecond",
        ),
        pytest.param(
            lambda n: create_packet(n, 5_000 + n % 100 + n // 25_000 * 90_000),
            id="two bursts in one slice",
        ),
        pytest.param(lambda n: create_packet(0, 5_000), id="copies of one packet"),
    ],
)
def test_skewed_connection_is_split_across_partitions_with_exact_results(
    spark, tmp_path, heavy_packet
):
    background_packets = [
        create_packet(-n, n * 90, src_port=n % 50) for n in range(1, 30_001)
    ]
    packets = background_packets + [heavy_packet(n) for n in range(50_000)]
    packets_df = write_table(
        create_packets_df(spark, packets), str(tmp_path / "packets")
    )
    with temporary_conf(spark, SMALL_BYTES_SETTING, -1), temporary_conf(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        sliced_df = with_slices(
            with_connection(packets_df), FlowLimits.slice_ms
        ).repartition(*CONNECTION_KEY, "slice_no")
        max_slice_rows = (
            sliced_df.groupBy(*CONNECTION_KEY, "slice_no")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        assert max_slice_rows < len(packets) / get_shuffle_partitions(spark)
        partition_sizes = [
            size
            for _, size in sliced_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert max(partition_sizes) < sum(partition_sizes) / 4
        assert_same_rows(
            FlowMeter(application=True).flows(packets_df), expected_flows(packets)
        )


def test_empty_input_produces_no_flows(spark):
    assert (
        FlowMeter(application=True).flows(create_packets_df(spark, [])).collect() == []
    )


def test_limits_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        FlowLimits(idle_ms=0)
