"""SparkSession setup and helpers for the jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import current_thread

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
CONCURRENT_STEP = "travel_mart-step"


def build_session(
    app_name: str = "travel_mart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the jobs.

    Master and resources are left to ``spark-submit``, so the same code runs locally and on a
    cluster. The jobs produce the same results in any other session.
    """
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key in _find_unset_settings(spark, PREFERRED_SETTINGS):
        spark.conf.set(key, PREFERRED_SETTINGS[key])
    return spark


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the tuning settings that are not already set on the session.

    This is a no-op inside :func:`run_concurrently` steps, because they share the session.
    """
    unset_keys = (
        []
        if current_thread().name.startswith(CONCURRENT_STEP)
        else _find_unset_settings(spark, settings)
    )
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that straggler tasks do not leave executors idle.

    Waits for all steps, then returns their results or raises the first failure.
    """
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps), CONCURRENT_STEP) as pool:
        futures = [pool.submit(with_session(step)) for step in steps]
    return [future.result() for future in futures]


def _find_unset_settings(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    return [key for key in settings if spark.conf.get(key, None) is None]
