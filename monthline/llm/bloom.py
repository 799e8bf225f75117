"""A join that prefilters rows with a blocked Bloom filter to reduce the shuffle.

A key sets one bit in each of the eight words of a single 512-bit block, so a probe costs one
lookup. See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.llm.skew import salted_join
from monthline.storage import materialize

WORDS_PER_BLOCK = 8
BITS_PER_KEY = 16
# Caps the broadcast bitset at 64 MiB. Beyond 33 million keys, the false positive rate increases
# and more rows are shuffled, but results are unaffected.
MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter stored as a DataFrame of its non-empty blocks."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS) -> "BloomFilter":
        """Build a filter from the ``key`` column, sized by the row count of ``df``."""
        n_blocks = min(
            max_blocks,
            math.ceil(df.count() * BITS_PER_KEY / (64 * WORDS_PER_BLOCK)) or 1,
        )
        word_aggs = (
            F.expr(f"bit_or({_bit_mask_sql(i)}) AS _word{i}")
            for i in range(WORDS_PER_BLOCK)
        )
        return cls(
            _with_bloom_hashes(df, key, n_blocks).groupBy("_block").agg(*word_aggs),
            n_blocks,
        )

    def probe(self, df: DataFrame, key: str) -> DataFrame:
        """Add a ``possible`` column, which is false only if the key is definitely absent."""
        all_bits_set = " AND ".join(
            f"(_word{i} & {_bit_mask_sql(i)}) != 0" for i in range(WORDS_PER_BLOCK)
        )
        joined_df = _with_bloom_hashes(df, key, self.n_blocks).join(
            F.broadcast(self.blocks), "_block", "left"
        )
        return joined_df.select(
            *df.columns, F.expr(f"coalesce({all_bits_set}, false) AS possible")
        )


def bloom_filter_join(
    probe_df: DataFrame,
    build_df: DataFrame,
    join_key: str,
    how: str = "inner",
    max_blocks: int = MAX_BLOCKS,
    copies: Column | None = None,
) -> DataFrame:
    """Run an exact inner or left join of a wide or large ``probe_df`` to a narrower ``build_df``.

    Candidate matches go through a salted hash join, which removes the false positives. If
    ``build_df`` already holds the number of probe rows per key, pass it as ``copies`` to skip a
    counting pass. A left join rescans ``probe_df`` for definite misses, which are not shuffled.
    """
    build_df = materialize(build_df)
    flagged_df = BloomFilter.of(build_df, join_key, max_blocks).probe(
        probe_df, join_key
    )
    candidates_df = flagged_df.filter("possible")
    if copies is None:
        key_counts_df = candidates_df.groupBy(join_key).count()
    else:
        key_counts_df = build_df.select(join_key, copies.alias("count"))
    joined_df = salted_join(
        candidates_df, build_df, [join_key], key_counts_df, how, hint="shuffle_hash"
    )
    if how == "left":
        joined_df = joined_df.unionByName(
            flagged_df.filter("NOT possible"), allowMissingColumns=True
        )
    return joined_df.drop("possible")


def _with_bloom_hashes(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    hashed_df = df.withColumn("_hash", F.xxhash64(key))
    return hashed_df.withColumns(
        {"_block": F.pmod("_hash", n_blocks), "_bits": F.xxhash64("_hash")}
    )


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(_bits, {6 * word_index}) & 63))"
