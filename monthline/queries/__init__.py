"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data folder is treated as read-only. Queries that write use a new folder under
``spark.checkpoint.dir``. The ``sql`` folder contains reference implementations in DuckDB SQL,
and the tests compare each query with its reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from monthline.queries import (
    analysis,
    audits,
    extraction,
    loads,
    models,
    quality,
    views,
)

Query = Callable[[SparkSession, str], DataFrame]
