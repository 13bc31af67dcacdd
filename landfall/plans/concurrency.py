"""Run independent Spark actions concurrently so that small writes do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


class ConcurrentActions:
    """Context manager that waits for all submitted actions on exit, then raises the first failure."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
        self._running: list[Future] = []

    def start(self, action: Callable[..., object], *args: object) -> None:
        """Run `action(*args)` in a background thread that inherits the caller's job group."""
        thread_target = inheritable_thread_target(self._spark)(action)
        self._running.append(self._pool.submit(thread_target, *args))

    def wait(self) -> None:
        """Wait for the actions started so far."""
        while self._running:
            self._running.pop(0).result()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._pool.shutdown(cancel_futures=exc_type is not None)
        if exc_type is None:
            self.wait()
