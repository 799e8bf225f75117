"""Salted join for skewed data.

A single join key, such as a line, a URL or a fingerprint, may account for a third of the rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.session import task_count

HOT_KEY_ROWS = 10_000
# Caps the broadcast size. Any key beyond the cap has less than 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    sizes: DataFrame,
    how: str = "inner",
    hint: str | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to spread their rows across tasks.

    ``sizes`` holds the join keys and their row ``count``; a wrong or missing count affects only
    performance. A key gets one salt per ``HOT_KEY_ROWS`` rows, and its lookup rows are replicated
    for each salt. A row's salt is derived from its input partition id, which spreads even identical
    rows and is stable across task retries. Without a ``hint``, Spark chooses the join strategy
    based on the size of ``lookup_df``.
    """
    required_salts = F.least(
        F.ceil(F.max("count") / HOT_KEY_ROWS), F.lit(task_count(skewed_df.sparkSession))
    )
    key_hash = F.xxhash64(*join_keys)
    hot_keys = (
        sizes.filter(F.col("count") > HOT_KEY_ROWS)
        .groupBy(key_hash.alias("_code"))
        .agg(F.max("count").alias("count"), required_salts.cast("int").alias("_salts"))
        .sort(F.desc("count"), "_code")
        .limit(MAX_HOT_KEYS)
        .drop("count")
    )
    skewed_df, lookup_df = (
        df.withColumn("_code", key_hash).join(F.broadcast(hot_keys), "_code", "left")
        for df in (skewed_df, lookup_df)
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted = skewed_df.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted, replicated = (df.drop("_code", "_salts") for df in (salted, replicated))
    joined = salted.join(
        replicated.hint(hint) if hint else replicated, [*join_keys, "_salt"], how
    )
    return joined.drop("_salt")
