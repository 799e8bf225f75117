"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Spark sums the tokens in each *cell*, a combination of one value per dimension. That small table is
then calibrated by iterative proportional fitting (raking): each value has a factor, a cell's
sampling probability is the product of its factors capped at 1, and the factors are adjusted one
dimension at a time until every marginal is met. Documents are sampled by a seeded hash, so no text
is shuffled.
"""

import math
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.functions.workers import shipped
from monthline.llm.rows import for_each_value, pack_rows, unpack_rows

# Maps column -> value (as a string) -> target share of the sample's tokens. Nulls and unlisted
# values form one extra category, which gets the remaining share.
Targets = Mapping[str, Mapping[str, float]]

DIMENSIONS = ("source", "lang", "topic")
MAX_CELLS = 2_000_000
MAX_ITERATIONS = 500
TOLERANCE = 1e-9
KEY_TERM_BYTES = 5


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling probabilities for the observed cells (at most ``MAX_CELLS``).

    ``shares`` holds each value's expected share of the sample, with nulls and unlisted values under
    None. If the corpus cannot meet the targets, it differs from them and ``converged`` is false.
    """

    targets: Targets
    cells: np.ndarray
    probabilities: np.ndarray
    shares: dict[str, dict[str | None, float]]
    converged: bool

    def decide(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add the sampling ``probability`` and a ``selected`` flag to each row.

        The random draw depends only on the seed and ``doc_id``, so task retries are deterministic
        and rows with the same id (including null) share a draw. Cells not seen during calibration
        get probability 0.
        """
        table = pa.table({"cell": self.cells, "probability": self.probabilities})
        rates = F.broadcast(docs.sparkSession.createDataFrame(table))
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53
        joined = pack_rows(docs, cell=_cell_id(self.targets), draw=draw).join(
            rates, "cell", "left"
        )
        probability = F.coalesce("probability", F.lit(0.0))
        return unpack_rows(
            joined, probability=probability, selected=F.col("draw") < probability
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the selected rows with their sampling ``probability``."""
        return self.decide(docs, seed).filter("selected").drop("selected")


def calibrate(docs: DataFrame, targets: Targets, token_share: float = 0.5) -> Mixture:
    """Fit sampling probabilities that meet the targets using ``token_share`` of all ``n_tokens``.

    Duplicate rows are each counted. Null or negative token counts are treated as 0. A value with
    too few tokens for its target is included in full, without oversampling.
    """
    shape = [len(shares) + 1 for shares in targets.values()]
    if math.prod(shape) > MAX_CELLS:
        raise ValueError(
            f"the targets make more than {MAX_CELLS} cells; name fewer values"
        )
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1")
    target_shares = [
        _with_remainder_share(column, shares) for column, shares in targets.items()
    ]

    totals = (
        docs.groupBy(_cell_id(targets).alias("cell"))
        .agg(_sum_tokens())
        .toArrow()
        .sort_by("cell")
    )
    cells = totals["cell"].to_numpy()
    tokens = totals["tokens"].to_numpy().astype(float)
    value_indices = np.unravel_index(cells, shape)
    budget = token_share * tokens.sum()
    probabilities, converged = rake(
        tokens, value_indices, [budget * shares for shares in target_shares]
    )

    cell_shares = tokens * probabilities / (tokens @ probabilities or 1)
    shares = {
        column: dict(
            zip(
                [None, *values],
                np.bincount(indices, cell_shares, len(values) + 1).tolist(),
            )
        )
        for (column, values), indices in zip(targets.items(), value_indices)
    }
    return Mixture(targets, cells, probabilities, shares, converged)


def rake(
    tokens: np.ndarray,
    value_indices: Sequence[np.ndarray],
    marginals: Sequence[np.ndarray],
) -> tuple[np.ndarray, bool]:
    """Run iterative proportional fitting and return the cell probabilities and a convergence flag.

    Per dimension, ``value_indices`` holds the index of each cell's value and ``marginals`` holds
    the target token counts.
    """
    weights = np.ones(len(tokens))
    for _ in range(MAX_ITERATIONS):
        error = 0.0
        for indices, target in zip(value_indices, marginals):
            current = np.bincount(indices, tokens * np.minimum(weights, 1), len(target))
            error = max(error, np.abs(current - target).max())
            factors = np.divide(target, current, out=np.sign(target), where=current > 0)
            # Cap the weights, which would grow unbounded for a value that cannot meet its target.
            weights = np.minimum(weights * factors[indices], 1e100)
        if error <= TOLERANCE * tokens.sum():
            return np.minimum(weights, 1), True
    return np.minimum(weights, 1), False


def tempered_targets(
    docs: DataFrame,
    columns: Sequence[str] = DIMENSIONS,
    exponent: float = 0.7,
    max_lift: float = 1.5,
    named_values: int = 120,
) -> Targets:
    """Compute targets proportional to token counts raised to ``exponent``, upweighting rare values.

    Each target is capped at ``max_lift`` times the value's share of the corpus to keep it feasible.
    The top ``named_values`` values of a column by token count get individual targets, with ties
    broken by ascending value. The remaining values and nulls share one combined target.
    """
    targets = {}
    for column in columns:
        totals = docs.groupBy(F.col(column).cast("string").alias("value")).agg(
            _sum_tokens()
        )
        totals = totals.filter("tokens > 0").withColumn(
            "weight", F.pow("tokens", exponent)
        )
        top_values = totals.dropna().sort(F.desc("tokens"), "value").take(named_values)
        grand_totals = totals.agg(F.sum("tokens"), F.sum("weight")).fillna(1).first()
        fractions = np.reshape([row[1:] for row in top_values], (-1, 2)) / np.array(
            grand_totals
        )
        corpus_shares, shares = (
            np.vstack([fractions, 1 - fractions.sum(axis=0)]).clip(min=0).T
        )
        for _ in range(MAX_ITERATIONS):
            shares = np.minimum(shares / shares.sum(), max_lift * corpus_shares)
        targets[column] = {
            row["value"]: float(share) for row, share in zip(top_values, shares)
        }
    return targets


def with_tokens_and_topic(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` to a corpus that lacks token counts and topic labels.

    Text is tokenized on ASCII whitespace. The topic is a hash bucket of the text's key term: its
    most frequent long word, with ties broken by first occurrence. Null or empty text has no tokens,
    and text without a long word has a null topic.
    """
    return_type = pa.struct({"n_tokens": pa.int64(), "topic": pa.int32()})
    annotate_udf = for_each_value(
        lambda: partial(_token_count_and_topic, n_topics), return_type
    )
    annotated = pack_rows(docs, about=annotate_udf(F.col("text").cast("binary")))
    return unpack_rows(
        annotated, n_tokens=F.col("about.n_tokens"), topic=F.col("about.topic")
    )


@shipped
def _token_count_and_topic(n_topics: int, text: bytes | None) -> tuple[int, int | None]:
    words = (text or b"").lower().split()
    terms = Counter([word for word in words if len(word) >= KEY_TERM_BYTES])
    return len(words), (
        zlib.crc32(max(terms, key=terms.get)) % n_topics if terms else None
    )


def _sum_tokens() -> Column:
    return F.sum(F.greatest("n_tokens", F.lit(0))).alias("tokens")


def _cell_id(targets: Targets) -> Column:
    """Encode a row's cell as a mixed-radix number: one digit per dimension, 0 if null or unlisted."""
    cell = F.lit(0).cast("long")
    for column, shares in targets.items():
        values = F.lit(list(shares)).cast("array<string>")
        digit = F.array_position(values, F.col(column).cast("string"))
        cell = cell * (len(shares) + 1) + F.coalesce(digit, F.lit(0))
    return cell


def _with_remainder_share(column: str, shares: Mapping[str, float]) -> np.ndarray:
    all_shares = np.array([1 - math.fsum(shares.values()), *shares.values()])
    if all_shares.min() < -TOLERANCE:
        raise ValueError(
            f"the shares of {column} must not be negative or add up to more than 1"
        )
    return all_shares.clip(min=0)
