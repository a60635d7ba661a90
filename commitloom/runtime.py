"""Spark runtime helpers for serialization, concurrent actions and session configuration."""

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession


def make_portable(func: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors don't need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return func


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets one action use the cores left idle while another waits on a stage's last tasks.
    """
    # Each thread gets its own copy of the caller's job group and other local properties.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


_settings_lock = Lock()
_values_to_restore: dict[tuple[SparkSession, str], list[str | None]] = {}


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config, restoring the original when the last context for the key exits."""
    with _settings_lock:
        restore_stack = _values_to_restore.setdefault((spark, key), [])
        restore_stack.append(spark.conf.get(key, None))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            if (previous_value := restore_stack.pop()) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)
            if not restore_stack:
                del _values_to_restore[spark, key]
