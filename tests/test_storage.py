from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count, count_if, expr, spark_partition_id

from flowlens.operators.side_tables import SMALL_BYTES_SETTING, SideTable, salted_join
from flowlens.session import temporary_conf
from flowlens.sources.snapshots import SnapshotStore
from flowlens.sources.storage import Folder, scratch_folder, scratch_scope


def test_folder_deletes_only_paths_it_created(spark, tmp_path):
    (tmp_path / "theirs").write_text("keep")
    folder = Folder(spark, str(tmp_path))
    folder.write_json("ours", [1])
    for name in ("theirs", "ours", ""):
        folder.discard(name)
    assert folder.names() == ["theirs"]


def test_cached_value_is_computed_once(spark, tmp_path):
    assert [
        Folder(spark, str(tmp_path)).remember("n.json", lambda n=n: n) for n in (1, 2)
    ] == [1, 1]


def test_old_snapshots_expire_unless_referenced_by_recent_commit(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    expired_name, retained_name = (
        store.write(spark.range(1), kind) for kind in ("outdated", "lasting")
    )
    store.commit({"step": 0}, [expired_name, retained_name])
    for step in range(1, 30):
        store.commit({"step": step}, [retained_name])
    assert store.latest() == {"step": 29}
    assert store.folder.names() == [retained_name, "notes"]
    assert len(store.folder.names("notes")) == 10


def test_expired_paths_from_previous_runs_are_listed_but_not_deleted(spark, tmp_path):
    for name in ("outdated", "lasting", "uncommitted"):
        (tmp_path / name).mkdir()
    for step in range(11):
        SnapshotStore(spark, str(tmp_path)).commit(
            {}, ["lasting"] if step else ["lasting", "outdated"]
        )
    expired_paths = SnapshotStore(spark, str(tmp_path)).outdated()
    assert (
        expired_paths == [f"{tmp_path}/outdated", f"{tmp_path}/notes/{0:012}.json"]
        and (tmp_path / "outdated").exists()
    )


def test_scratch_folders_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        outer = Folder(spark, scratch_folder(spark, "outer"))
        with scratch_scope():
            inner = Folder(spark, scratch_folder(spark, "inner"))
        assert outer.exists() and not inner.exists()
    assert (
        not outer.exists() and Folder(spark, scratch_folder(spark, "lasting")).exists()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "anything")


@pytest.mark.parametrize(("width", "is_small"), [(10, True), (10_000, False)])
def test_side_table_size_is_measured_in_uncompressed_bytes(spark, width, is_small):
    with temporary_conf(spark, SMALL_BYTES_SETTING, 100_000):
        df = spark.range(100).selectExpr("id", f"repeat('x', {width}) AS filler")
        assert SideTable.store(df, "test").is_small == is_small


def test_salted_join_balances_skewed_keys_across_partitions(spark):
    fact_df = spark.range(60_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN int(id) END AS key"
    )
    lookup_df = spark.range(60_000).selectExpr("id AS key", "id * 2 AS doubled")
    shuffle_partitions_conf = temporary_conf(spark, "spark.sql.shuffle.partitions", 64)
    with shuffle_partitions_conf, temporary_conf(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        joined_df = salted_join(fact_df, lookup_df, ["key"], "left")
        counts_df = joined_df.groupBy(spark_partition_id()).agg(
            count("*"), count_if(expr("doubled <=> key * 2"))
        )
        partition_counts = [
            (total, correct) for _, total, correct in counts_df.collect()
        ]
    assert (
        all(total == correct for total, correct in partition_counts)
        and sum(total for total, _ in partition_counts) == 60_000
    )
    assert max(partition_counts)[0] < 4 * 60_000 / 64
