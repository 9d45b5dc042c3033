"""Spark session setup, temporary config overrides and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Results do not depend on these settings; they only make the jobs faster.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Loads write a few partitions at once; one open writer per partition avoids sorting all rows.
    MAX_FILE_WRITERS_KEY: "8",
    # Loads reuse the same few hundred generated classes. Compile each once across all sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value, followed by each active `tuned` override.
_conf_overrides: dict[tuple[SparkSession, str], list[str | int]] = {}
_conf_lock = Lock()


def build_session(
    app_name: str = "starloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session tuned for the warehouse jobs. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def tuned(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a setting. Concurrent jobs see it too, so results must not depend on it.

    Contexts may exit in any order; the original value is restored when the last one exits.
    """
    with _conf_lock:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        values = _conf_overrides.setdefault((spark, name), [previous_value])
        values.append(value)
    try:
        yield
    finally:
        with _conf_lock:
            del values[values.index(value, 1)]
            if len(values) == 1:
                del _conf_overrides[spark, name]
            spark.conf.set(name, values[-1])


def concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently and return their results in submission order.

    Every job runs to completion even if another fails; the first failure is then raised.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(job)) for job in jobs
        ]
    return [future.result() for future in futures]
