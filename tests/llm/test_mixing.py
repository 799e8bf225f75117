import random
from collections import Counter

import numpy as np
import pytest

from monthline.llm import mixing
from tests.llm.corpus import (
    colliding_columns_preserved,
    documents,
    records,
    table,
    with_colliding_columns,
)

PROFILE_SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
TARGETS = {
    "source": {"web": 0.5, "books": 0.3, "news": 0.2},
    "lang": {"en": 0.5, "de": 0.3},
    "topic": {"0": 0.4, "1": 0.6},
}


def test_sample_matches_all_target_marginals(spark):
    rng, rows = random.Random(1), []
    for n in range(20_000):
        source = rng.choices(["web", "books", "news"], [7, 2, 1])[0]
        lang = rng.choices(
            ["en", "de", "fr", None], [9 if source == "web" else 3, 2, 1, 1]
        )[0]
        rows.append(
            (n, source, lang, rng.randint(0, 1), rng.randint(1, 50 * len(source)))
        )
    docs = table(spark, rows, PROFILE_SCHEMA)
    mixture = mixing.calibrate(docs, TARGETS, token_share=0.4)
    decisions = records(mixture.decide(docs))
    token_budget = 0.4 * sum(row[-1] for row in rows)

    assert mixture.converged and mixture.shares["lang"][None] == pytest.approx(0.2)
    for column, shares in TARGETS.items():
        expected, sampled = Counter(), Counter()
        for row in decisions:
            expected[str(row[column])] += (
                row["n_tokens"] * row["probability"] / token_budget
            )
            sampled[str(row[column])] += (
                row["n_tokens"] * row["selected"] / token_budget
            )
        assert {value: expected[value] for value in shares} == pytest.approx(shares)
        assert {value: sampled[value] for value in shares} == pytest.approx(
            shares, abs=0.02
        )

    selected_ids = [row["doc_id"] for row in decisions if row["selected"]]
    assert [
        row["doc_id"] for row in records(mixture.sample(docs.repartition(7)))
    ] == selected_ids
    assert [
        row["doc_id"] for row in records(mixture.sample(docs, seed=1))
    ] != selected_ids


def test_raking_uniform_table_returns_product_of_marginals():
    values = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    marginals = [np.array([25.0, 75.0]), np.array([40.0, 60.0])]
    probabilities, converged = mixing.rake(np.full(4, 100.0), values, marginals)
    assert converged and probabilities == pytest.approx([0.1, 0.15, 0.3, 0.45])


def test_undersized_source_is_fully_sampled_and_shortfall_is_reported(spark):
    rows = [(1, "web", None, None, 450)] * 2 + [(2, "books", None, None, 100)]
    docs = with_colliding_columns(
        table(spark, [(None, None, None, None, None), *rows], PROFILE_SCHEMA)
    )
    mixture = mixing.calibrate(
        docs, {"source": {"web": 0.5, "books": 0.5}}, token_share=0.6
    )
    decisions = records(mixture.decide(docs))
    assert [row["probability"] for row in decisions] == pytest.approx(
        [0, 1 / 3, 1 / 3, 1]
    )
    assert not mixture.converged and mixture.shares["source"]["books"] == pytest.approx(
        0.25
    )
    assert decisions[1] == decisions[2] and colliding_columns_preserved(decisions)


def test_tempering_upweights_rare_values_and_pools_unlisted_values(spark):
    token_counts = [("web", 1_600), ("books", 400), ("news", 400), (None, 400)]
    docs = table(
        spark,
        [(1, source, None, None, n) for source, n in token_counts],
        PROFILE_SCHEMA,
    )
    targets = mixing.tempered_targets(docs, ["source"], exponent=0.5, named_values=2)
    assert targets == {"source": pytest.approx({"web": 0.4, "books": 0.2})}


def test_texts_with_same_key_term_share_topic(spark):
    texts = ["Rivers and rivers and stones", "rivers stones", "of rivers " * 200_000]
    texts += ["a b", "", None]
    result = records(
        mixing.with_tokens_and_topic(with_colliding_columns(documents(spark, texts)))
    )
    assert [row["n_tokens"] for row in result] == [5, 2, 400_000, 2, 0, 0]
    assert [row["topic"] for row in result] == [result[0]["topic"]] * 3 + [None] * 3
    assert result[0]["topic"] is not None and colliding_columns_preserved(result)


def test_empty_table_returns_empty_sample(spark):
    docs = table(spark, [], PROFILE_SCHEMA)
    assert (
        records(mixing.calibrate(docs, mixing.tempered_targets(docs)).sample(docs))
        == []
    )


def test_rejects_target_shares_summing_above_one(spark):
    with pytest.raises(ValueError, match="shares of lang"):
        mixing.calibrate(
            table(spark, [], PROFILE_SCHEMA), {"lang": {"en": 0.7, "de": 0.7}}
        )
