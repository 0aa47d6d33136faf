"""Spark session helpers and tuning for wide numeric tables. None of these settings affects query results."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    # Whole-stage codegen fuses a stage into one method. With 42 columns it often exceeds HotSpot's 8000-byte JIT
    # limit and runs interpreted. This setting makes Spark fall back to per-operator codegen for such stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Constraint propagation takes exponential time in the number of aliased columns an expression references.
    "spark.sql.constraintPropagation.enabled": "false",
    # The two-level aggregate hash map helps with low-cardinality keys, but flow keys have high cardinality.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}

_STARTUP_SETTINGS = {
    # Each job runs in its own application, so isolation would only make each stream recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the plan description after every stage, and the verbose format is slow for wide plans.
    "spark.sql.ui.explainMode": "simple",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply each config in ``DEFAULTS`` that is not already set on the session."""
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_conf(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Override a session config within a ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def read_with_defaults(
    spark: SparkSession,
    defaults: Mapping[str, int],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Read files with custom file listing and split defaults, without modifying the session config.

    Spark rereads these configs from the reading session on every micro-batch, so ``temporary_conf`` would not work.
    A separate session reads the files. The returned DataFrame, and any stream started on it, is bound to ``spark``.
    """
    reader_session = spark.newSession()
    for key, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - reader_session.conf.getAll.items():
        reader_session.conf.set(key, value)
    plan = read_fn(reader_session)._jdf.queryExecution().analyzed()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, plan
        ),
        spark,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so their Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def create_session(
    app_name: str = "flowlens", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """The session for a job. The master, sizing and ``spark.checkpoint.dir`` come from the cluster or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(conf or {})}
    )
    return apply_defaults(builder.getOrCreate())
