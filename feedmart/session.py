"""Helpers for creating and inspecting a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of each expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and iterative jobs reuse generated code, but need more than the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Defaults that apply only if the cluster or the caller has not set a value.
_PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Use a shuffled hash join to avoid sorting when one side's partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for feedmart jobs.

    Results do not depend on this tuning, the time zone or ANSI mode, so callers can also use
    their own session.
    """
    builder = SparkSession.builder.appName("feedmart").config(map=_STARTUP_SETTINGS)
    builder = builder.config(map=config or {})
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_default_settings(spark, _PREFERRED_SETTINGS)
    return spark


@contextmanager
def unless_configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all tasks run on the driver's machine."""
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` from file sizes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark puts ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``action`` concurrently on a small number of items so their jobs share the cluster.

    Jobs inherit the caller's job group and scheduler pool. Errors are raised only after all calls
    have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_actions_concurrently(
    spark: SparkSession, *actions: Callable[[], object]
) -> None:
    """Run independent zero-argument callables using :func:`run_concurrently`."""
    run_concurrently(spark, lambda action: action(), actions)


def _apply_default_settings(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
