"""Support for the few functions that run in Python on the executors."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def shipped(function: Callable) -> Callable:
    """Pickle the function's module by value, so executors do not need this package installed.

    The decorated function may depend only on its own module and installed libraries.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
