"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SubmitFn = Callable[..., Future]


@contextmanager
def side_jobs(spark: SparkSession) -> Iterator[SubmitFn]:
    """Yield a function that submits an action to a thread pool, in the caller's job group.

    On exit, wait for all submitted actions and re-raise the first failure.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:

        def submit(action: Callable, *args) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
