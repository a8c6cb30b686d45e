"""Run an operation across many tables, isolating failures per table."""

import logging
import time
from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.errors import JobFailedError, TargetCollisionError

logger = logging.getLogger(__name__)

# A small table cannot saturate a cluster, so jobs for several tables are submitted concurrently.
MAX_CONCURRENT_TABLES = 8


class RetryPolicy(NamedTuple):
    attempts: int = 3
    delay_seconds: float = 3.0


NO_RETRY = RetryPolicy(attempts=1)


class Outcome[T](NamedTuple):
    """An operation's return value, or the error message from its last attempt."""

    result: T | None
    attempts: int
    error: str | None

    def status(self, success_status: str) -> str:
        """Return ``failed`` on error, ``skipped`` if the result is ``None``, and ``success_status`` otherwise."""
        if self.error:
            return "failed"
        return "skipped" if self.result is None else success_status


def run_with_retry[T](
    label: str, func: Callable[[], T], retry: RetryPolicy = NO_RETRY
) -> Outcome[T]:
    """Call ``func`` until it succeeds or all attempts are exhausted. Only retry idempotent operations."""
    attempts = 0
    while True:
        attempts += 1
        try:
            return Outcome(func(), attempts, None)
        except Exception as error:
            message = _summarize_error(error)
            logger.warning(
                "%s failed on attempt %d of %d: %s",
                label,
                attempts,
                retry.attempts,
                message,
            )
            if attempts >= retry.attempts:
                return Outcome(None, attempts, message)
            time.sleep(retry.delay_seconds)


def map_concurrently[Item, T](
    spark: SparkSession, func: Callable[[Item], T], items: Iterable[Item]
) -> list[T]:
    """Map ``func`` over items in threads, preserving order. Jobs inherit the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(MAX_CONCURRENT_TABLES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def require_unique_targets(sources_and_targets: Iterable[tuple[str, str]]) -> None:
    """Raise if two sources share a target name. The check ignores case, as many systems are case-insensitive."""
    sources = defaultdict(list)
    for source, target in sources_and_targets:
        sources[target.lower()].append(source)
    collisions = [
        f"{' and '.join(names)} map to {target}"
        for target, names in sources.items()
        if len(names) > 1
    ]
    if collisions:
        raise TargetCollisionError(
            "Nothing was written, because " + "; ".join(collisions)
        )


def raise_on_failure(report: DataFrame) -> DataFrame:
    """Return a job's report, or raise if it contains a failure. Use this when every table must succeed."""
    failure = report.filter(F.col("status") == "failed").first()
    if failure:
        raise JobFailedError(f"{failure[0]} failed: {failure.error}")
    return report


def _summarize_error(error: Exception) -> str:
    text = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else f"{type(error).__name__}: {error}"
    )
    return text.partition("\n\tat ")[0].strip()
