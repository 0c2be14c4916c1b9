"""Spark session setup and job submission helpers. The library also works with sessions created elsewhere."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # An import generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression triples the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Count rows compress so well that Spark's default skew thresholds leave two million rows of one barcode in one task.
SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}

# Maps (session, config key) to the original value and the number of active overrides.
_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("stocktally").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_skew_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_skew_settings(spark: SparkSession) -> SparkSession:
    """Lower the AQE skew join thresholds to split hot keys sooner. Existing settings are preserved."""
    for key, value in SKEW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Override a session config value, restoring it when the last active override of that key exits.

    The override is visible to other threads, so query results must not depend on it.
    """
    with _overrides_lock:
        original_value, ref_count = _overrides.get((spark, key)) or (
            spark.conf.get(key, None),
            0,
        )
        spark.conf.set(key, value)
        _overrides[spark, key] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _overrides_lock:
            original_value, ref_count = _overrides.pop((spark, key))
            if ref_count > 1:
                _overrides[spark, key] = original_value, ref_count - 1
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
