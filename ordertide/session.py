"""Spark session creation, temporary configuration and concurrent actions."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8
LOCAL_GIB_PER_CORE = 1

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up this session's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates more classes than the default codegen cache holds, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# Number of active ``unless_configured`` blocks using each (session, config key) pair.
_CONF_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_CONF_LOCK = Lock()


def build_session(
    app_name: str = "ordertide", local_cores: int | None = None
) -> SparkSession:
    """Return the session configured by ``spark-submit``, or a local one on ``local_cores`` threads.

    These settings do not affect results, so any existing session can be used instead.
    """
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.driver.memory", f"{local_cores * LOCAL_GIB_PER_CORE}g")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
        )
    return builder.getOrCreate()


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session.

    A write can fail if a setting is unset between planning and execution. Settings are therefore
    reference-counted across threads and unset only when the last block using them exits.
    """
    with _CONF_LOCK:
        managed_keys = [
            key
            for key in settings
            if _CONF_REF_COUNTS[spark, key] or not spark.conf.get(key, None)
        ]
        for key in managed_keys:
            if not _CONF_REF_COUNTS[spark, key]:
                spark.conf.set(key, settings[key])
            _CONF_REF_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _CONF_LOCK:
            for key in managed_keys:
                _CONF_REF_COUNTS[spark, key] -= 1
                if not _CONF_REF_COUNTS[spark, key]:
                    del _CONF_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run actions concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. Exceptions are raised only after all actions finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
