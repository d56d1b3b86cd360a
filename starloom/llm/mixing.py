"""Corpus sampling that meets target token shares across several columns at once.

Token counts are summed per *cell*, a combination of values such as source, language and topic.
Iterative proportional fitting (raking) then finds one factor per value, such that the cells,
weighted by the product of their factors, meet every column's targets. That product, capped at 1, is
the sampling probability of each document in the cell. No text is shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starloom.functions.columns import all_of
from starloom.llm.columns import let, unused_column_names, coalesce_text, word_count
from starloom.llm.shuffles import checkpoint

# Limit the number of cells, since they are fitted on the driver and then broadcast.
MAX_CELLS = 500_000
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TemperatureTarget:
    """Target shares proportional to each value's token count raised to ``power``.

    A power of 1 preserves the corpus distribution, and 0 makes it uniform.
    """

    power: float


Target = Mapping[Any, float] | TemperatureTarget

# Lower-case keywords for a few broad topics.
TOPIC_KEYWORDS = {
    "legal": ("licens", "licenc", "copyright", "rights reserved"),
    "technical": ("token", "password", "server", "software"),
    "contact": ("@", "phone", "address"),
}


def infer_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Infer a topic for unlabelled text: the first with a matching keyword, or else ``general``."""

    def match_first_topic(lowered: Column) -> Column:
        matches = [
            when(reduce(or_, map(lowered.contains, keywords[topic])), topic)
            for topic in keywords
        ]
        return coalesce(*matches, lit("general"))

    return let(lower(text), match_first_topic)


def calibrate_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    *,
    tokens: Column | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each document's sampling ``probability`` and a ``sampled`` flag.

    ``targets`` maps each column to relative weights by value or to a ``TemperatureTarget``. The
    expected sample size is ``token_share`` of all ``tokens``, which defaults to the word count of
    the full text. Sampling is without replacement: a value with too few tokens is included in full
    and its shortfall is redistributed to the others. If targets conflict, the last column takes
    precedence.

    Null is treated as a regular value, and values without a weight are never sampled. Null and
    empty texts have no tokens and get their cell's probability; cells with no tokens are never
    sampled. Sampling is based on a hash of the seed, id and text, so it is reproducible and
    duplicate rows get the same result.
    """
    (probability_column,) = unused_column_names(docs, "chance")
    weighted_docs = _with_sampling_probability(
        docs, probability_column, targets, token_share, tokens, text_column
    )
    is_sampled = _deterministic_uniform(seed, id_column, text_column) < col(
        probability_column
    )
    return weighted_docs.withColumns(
        {"probability": col(probability_column), "sampled": is_sampled}
    ).drop(probability_column)


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    *,
    tokens: Column | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``calibrate_mixture`` flags as sampled, with their columns unchanged."""
    (probability_column,) = unused_column_names(docs, "chance")
    weighted_docs = _with_sampling_probability(
        docs, probability_column, targets, token_share, tokens, text_column
    )
    return weighted_docs.filter(
        _deterministic_uniform(seed, id_column, text_column) < col(probability_column)
    ).drop(probability_column)


def rake_probabilities(
    tokens: np.ndarray, margins: Sequence[tuple[np.ndarray, np.ndarray]], start: float
) -> np.ndarray:
    """Compute per-cell sampling probabilities by iterative proportional fitting.

    Each margin holds the category code of each cell and the target token count of each category.
    """
    weights = np.where(tokens > 0, start, 0.0)
    for _ in range(_MAX_ITERATIONS):
        previous_weights = weights
        for codes, target_totals in margins:
            totals = np.bincount(
                codes, tokens * np.minimum(weights, 1), len(target_totals)
            )
            factors = np.divide(
                target_totals,
                totals,
                out=np.zeros(len(target_totals)),
                where=totals > 0,
            )
            weights = np.minimum(weights * factors[codes], 1 / _TOLERANCE)
        if np.allclose(weights, previous_weights, rtol=_TOLERANCE, atol=0):
            break
    return np.minimum(weights, 1)


def _with_sampling_probability(
    docs: DataFrame,
    output_column: str,
    targets: Mapping[str, Target],
    token_share: float,
    tokens: Column | None,
    text_column: str,
) -> DataFrame:
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "needs targets for a column, and a token share above 0 and at most 1"
        )
    tokens = word_count(coalesce_text(text_column)) if tokens is None else tokens
    keys = unused_column_names(docs, *(f"value_{i}" for i in range(len(targets))))
    token_counts = docs.select(*targets, greatest(tokens, lit(0))).toDF(*keys, "tokens")
    cell_totals = checkpoint(
        token_counts.groupBy(*keys).agg(
            F.sum("tokens").cast("double").alias(output_column)
        )
    )
    if cell_totals.count() > MAX_CELLS:
        raise ValueError(
            f"{list(targets)} form over {MAX_CELLS} cells; group rare values first"
        )

    cells = cell_totals.toArrow()
    cell_tokens = cells[output_column].to_numpy()
    margins = [
        _margin(cells[key], cell_tokens, target)
        for key, target in zip(keys, targets.values())
    ]
    eligible_tokens = cell_tokens * np.all(
        [weights[codes] > 0 for codes, weights in margins], axis=0
    )
    budget = token_share * cell_tokens.sum()
    target_margins = [
        (
            codes,
            _allocate_budget(
                budget, weights, np.bincount(codes, eligible_tokens, len(weights))
            ),
        )
        for codes, weights in margins
    ]
    fitted = cells.set_column(
        len(keys),
        output_column,
        pa.array(rake_probabilities(eligible_tokens, target_margins, token_share)),
    )
    probabilities = docs.sparkSession.createDataFrame(fitted, cell_totals.schema)
    same_cell = all_of(
        col(name).eqNullSafe(col(key)) for name, key in zip(targets, keys)
    )
    return docs.join(broadcast(probabilities), same_cell).drop(*keys)


def _margin(
    column: pa.ChunkedArray, tokens: np.ndarray, target: Target
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's category code for one column, and each category's relative weight."""
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    if isinstance(target, TemperatureTarget):
        return codes, np.bincount(codes, tokens) ** target.power
    return codes, np.array(
        [target.get(value, 0) for value in encoded.dictionary.to_pylist()], float
    )


def _allocate_budget(
    budget: float, weights: np.ndarray, available: np.ndarray
) -> np.ndarray:
    """Split ``budget`` in proportion to ``weights``, capping each allocation at ``available``."""
    allocations = np.zeros(len(weights))
    has_capacity = (weights > 0) & (available > 0)
    while has_capacity.any():
        remaining = budget - allocations[~has_capacity].sum()
        allocations[has_capacity] = (
            remaining * weights[has_capacity] / weights[has_capacity].sum()
        )
        over_capacity = allocations > available
        if not over_capacity.any():
            break
        allocations[over_capacity] = available[over_capacity]
        has_capacity &= ~over_capacity
    return allocations


def _deterministic_uniform(seed: int, id_column: str, text_column: str) -> Column:
    """Hash the seed, id and text to a reproducible uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), id_column, text_column), 11) / 2.0**53
