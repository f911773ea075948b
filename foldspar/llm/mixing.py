"""Samples a corpus to match target token proportions along several dimensions at once.

Tokens are summed per *cell*, a combination of values such as source, language and topic. Iterative
proportional fitting then scales the cell weights to each dimension's targets in turn until they
converge. A weight is the sampling probability of the cell's documents, so it is capped at 1 and
the other cells cover the shortfall. Documents are never shuffled or oversampled.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from foldspar.llm import arrays
from foldspar.llm.corpus import doc_id_col, apply_text_udf, spare_name, text_col
from foldspar.llm.words import NOT_BLANK, WordSpans

log = logging.getLogger(__name__)

# Limit the number of cells, because the cell table is fitted in driver memory and broadcast.
MOST_CELLS = 500_000

_MOST_SWEEPS = 2000
_TOLERANCE = 1e-9
_LARGEST_FACTOR = 1e30
_KEYWORD_BYTES = 6


@dataclass(frozen=True)
class Marginal:
    """The target distribution over one column's values, which are compared as strings.

    ``weights`` need not sum to 1. Unlisted values get zero weight, and the share of values missing
    from the corpus is redistributed. Without ``weights``, a value's share is proportional to its
    token count raised to ``smoothing``: 1 preserves the distribution and 0 makes it uniform,
    subject to each value's available tokens. Null is a regular value, with the key ``None``.
    """

    column: Column | str
    weights: Mapping[str | None, float] | None = None
    smoothing: float = 0.5

    def __post_init__(self) -> None:
        if not all(0 <= weight < math.inf for weight in (self.weights or {}).values()):
            raise ValueError("target weights must be finite and not negative")

    @property
    def value(self) -> Column:
        return (col(self.column) if isinstance(self.column, str) else self.column).cast(
            "string"
        )

    def targets(
        self, values: list[str | None], token_counts: np.ndarray, total: float
    ) -> np.ndarray:
        """Allocate ``total`` tokens across the values and return each value's target count."""
        if self.weights is None:
            allocation = token_counts**self.smoothing * (token_counts > 0)
        else:
            allocation = np.array(
                [self.weights.get(value, 0.0) for value in values]
            ) * (token_counts > 0)
        if not allocation.any():
            raise ValueError(
                f"no value of {self.column} that has a target weight has any tokens"
            )
        allocation = allocation * (total / allocation.sum())
        while self.weights is None and (allocation > token_counts).any():
            has_capacity = allocation < token_counts
            allocation = np.minimum(allocation, token_counts)
            if has_capacity.any():
                allocation[has_capacity] *= (
                    total - allocation[~has_capacity].sum()
                ) / allocation[has_capacity].sum()
        return allocation


def calibrate(
    docs: DataFrame,
    marginals: Mapping[str, Marginal],
    token_count: Column,
    budget: float,
) -> DataFrame:
    """Return one row per cell with its marginal values, ``tokens`` and sampling ``probability``.

    ``budget`` is the fraction of all tokens to sample. If a value has too few tokens to meet its
    target, all of its documents are sampled and a warning reports the gap.
    """
    if (
        not 0 < budget <= 1
        or not marginals
        or {"tokens", "probability"} & set(marginals)
    ):
        raise ValueError(
            "give a budget above 0 and up to 1, and marginals with names of their own"
        )
    value_cols = [marginal.value.alias(name) for name, marginal in marginals.items()]
    doc_tokens = docs.select(
        *value_cols, greatest(token_count.cast("long"), lit(0)).alias("tokens")
    )
    cell_totals = doc_tokens.groupBy(*marginals).agg(F.sum("tokens").alias("tokens"))
    cells = cell_totals.orderBy(*marginals).limit(MOST_CELLS + 1).toArrow()
    if len(cells) > MOST_CELLS:
        raise ValueError(
            f"there are over {MOST_CELLS} cells; group the values more coarsely"
        )
    probability = _rake(cells, marginals, budget)
    return docs.sparkSession.createDataFrame(
        cells.append_column("probability", [probability])
    )


def mix(
    docs: DataFrame,
    marginals: Mapping[str, Marginal],
    token_count: Column,
    budget: float,
    seed: int = 0,
) -> DataFrame:
    """Add each row's calibrated ``probability`` and a ``sampled`` flag.

    The random draw depends only on id, text and seed, so it is stable across retries, allows null
    ids, and treats duplicate rows identically. Null or negative token counts are treated as zero;
    those rows are sampled at the same rate as the rest of their cell.
    """
    weighted_docs, probability_col = _with_probability(
        docs, marginals, token_count, budget
    )
    output_cols = {
        "probability": col(probability_col),
        "sampled": _uniform_hash(seed) < col(probability_col),
    }
    return weighted_docs.withColumns(output_cols).drop(probability_col)


def sample_mix(
    docs: DataFrame,
    marginals: Mapping[str, Marginal],
    token_count: Column,
    budget: float,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that ``mix`` marks as sampled, with the input schema unchanged."""
    weighted_docs, probability_col = _with_probability(
        docs, marginals, token_count, budget
    )
    return weighted_docs.filter(_uniform_hash(seed) < col(probability_col)).drop(
        probability_col
    )


def estimate_tokens_and_topic(spark: SparkSession, topics: int) -> Column:
    """Estimate ``n_tokens`` and ``topic`` for a corpus without token counts or topic labels.

    Tokens are whitespace-separated words. The topic is the hash bucket of the text's most frequent
    long word, so texts on the same subject tend to share it. Texts with no long word get topic 0.
    """

    def estimate_batch(texts: pa.Array) -> pa.Array:
        data, offsets = arrays.flat(pc.ascii_lower(texts))
        words = WordSpans.find(NOT_BLANK.take(data), offsets)
        is_long = words.stop - words.start >= _KEYWORD_BYTES
        keys = words.rows << 32 | (words.hashes(data) >> 32).view(np.int64)
        keys, counts = np.unique(keys[is_long], return_counts=True)
        top_keyword = np.zeros(len(texts), np.int64)
        np.maximum.at(top_keyword, keys >> 32, counts << 32 | keys % 2**32)
        topic = (top_keyword % 2**32 % topics).astype(np.int32)
        return pa.StructArray.from_arrays([words.counts, topic], ["n_tokens", "topic"])

    return apply_text_udf(spark, estimate_batch, "struct<n_tokens: long, topic: int>")


def _with_probability(
    docs: DataFrame,
    marginals: Mapping[str, Marginal],
    token_count: Column,
    budget: float,
) -> tuple[DataFrame, str]:
    join_keys = [spare_name("value") for _ in marginals]
    probability_col = spare_name("probability")
    cells = (
        calibrate(docs, marginals, token_count, budget)
        .drop("tokens")
        .toDF(*join_keys, probability_col)
    )
    join_conditions = [
        marginal.value.eqNullSafe(col(key))
        for marginal, key in zip(marginals.values(), join_keys)
    ]
    return (
        docs.join(broadcast(cells), join_conditions, "left").drop(*join_keys),
        probability_col,
    )


def _uniform_hash(seed: int) -> Column:
    return (
        shiftrightunsigned(xxhash64(doc_id_col(), text_col(), lit(f"mix:{seed}")), 11)
        / 2**53
    )


def _rake(
    cells: pa.Table, marginals: Mapping[str, Marginal], budget: float
) -> np.ndarray:
    token_counts = cells["tokens"].to_numpy().astype(float)
    weights = np.full(len(cells), float(budget))
    total = budget * token_counts.sum()
    if not total:
        return weights
    margins = []
    for name, marginal in marginals.items():
        values = cells[name].combine_chunks().dictionary_encode(null_encoding="encode")
        codes = values.indices.to_numpy()
        available_tokens = np.bincount(codes, token_counts)
        margins.append(
            (
                codes,
                marginal.targets(
                    values.dictionary.to_pylist(), available_tokens, total
                ),
            )
        )

    for _ in range(_MOST_SWEEPS):
        max_error = 0.0
        for codes, target_tokens in margins:
            expected_tokens = np.bincount(codes, token_counts * np.minimum(weights, 1))
            factors = np.divide(
                target_tokens,
                expected_tokens,
                out=np.zeros_like(expected_tokens),
                where=expected_tokens > 0,
            )
            weights = np.minimum(weights * factors[codes], _LARGEST_FACTOR)
            max_error = max(
                max_error, np.abs(expected_tokens - target_tokens).max() / total
            )
        if max_error < _TOLERANCE:
            break
    else:
        log.warning(
            "the targets cannot all be met; one is off by %.3g of the budget", max_error
        )
    return np.minimum(weights, 1)
