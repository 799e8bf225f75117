import math
import random
from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthline.llm.vector_search import top_k_by_upper_bound, quantize, top_k
from tests.llm.corpus import records, table, with_colliding_columns
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    neighbors = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbors)


@pytest.mark.parametrize(
    "n_components, reach", [(3, 2), (4, 1_000), (24, 5_000), (3, 10**9)]
)
def test_search_matches_brute_force_across_blocks(spark, n_components, reach):
    rng = random.Random(reach)
    rows = [
        (n, [rng.randint(-reach, reach) for _ in range(n_components)])
        for n in range(900)
    ]
    rows = [(n, vector if n % 3 else rows[0][1]) for n, vector in rows]
    queries = rows[::20]
    neighbors = top_k(
        table(spark, queries, VECTORS_SCHEMA),
        table(spark, rows, VECTORS_SCHEMA),
        5,
        block_rows=300,
    )
    assert collect_sorted_rows(neighbors) == brute_force_top_k(queries, rows, 5)


def test_scoring_stops_early_when_upper_bounds_fall_below_top_k():
    scores = np.random.default_rng(1).permutation(10_000)
    scored_indices = []

    def score(indices):
        scored_indices.extend(indices)
        return scores[indices]

    _, top_scores = top_k_by_upper_bound(scores + 50.0, score, 3)
    assert top_scores.tolist() == [9_999, 9_998, 9_997] and len(scored_indices) < 100


def test_search_handles_nulls_duplicates_and_mixed_dimensions(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [0, 1, 5]), (4, [0, 1, 5])]
    df = with_colliding_columns(
        table(
            spark, [*valid_rows, (5, None), (6, [1, None]), (None, [9])], VECTORS_SCHEMA
        )
    )
    assert collect_sorted_rows(top_k(df, df, 10)) == brute_force_top_k(
        valid_rows[:-1], valid_rows, 10
    )


def test_self_matches_can_be_enabled_and_overflowing_scores_are_clamped(spark):
    df = table(spark, [(1, [2**62])], VECTORS_SCHEMA)
    assert collect_sorted_rows(top_k(df, df, 1, skip_own_id=False)) == [
        (1, 1, 1, 2**63 - 1)
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1])], VECTORS_SCHEMA)
    assert (
        collect_sorted_rows(top_k(single_row_df, empty_df, 3))
        == collect_sorted_rows(top_k(empty_df, single_row_df, 3))
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.01], [math.nan], [1.0, -math.inf], [None], None]
    df = table(spark, list(enumerate(vectors)), "n int, raw array<float>")
    result = records(df.select("n", quantize(F.col("raw"), 64).alias("vector")), "n")
    assert [row["vector"] for row in result] == [[32, -1], None, None, None, None]
