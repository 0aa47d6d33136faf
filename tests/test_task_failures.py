"""Test that results are complete and correct when Spark tasks fail partway through and are retried."""

from pyspark import TaskContext
from flowlens.models.categories import CategoryIndex
from flowlens.sources.topics import FolderTopic
from tests.support import create_messages_df


def inject_task_failures(df):
    """Return the same rows, but make each task's first attempt fail after emitting a partial batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise OSError("this attempt is lost")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_category_index_is_correct_after_task_retries(spark, either_join):
    df = inject_task_failures(
        spark.range(100).selectExpr("string(int(sqrt(id))) AS root")
    )
    encoded_rows = CategoryIndex.fit(df, ["root"]).apply(df).collect()
    assert len(encoded_rows) == 100
    assert all(row.root_idx == 9 - int(row.root) for row in encoded_rows)


def test_messages_are_published_exactly_once_despite_task_retries(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    topic.publish(
        inject_task_failures(create_messages_df(spark, ["{}"] * 100)), "first"
    )
    assert sorted(
        message.message_id for message in topic.read(spark).collect()
    ) == list(range(100))
