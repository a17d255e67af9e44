"""Sample a corpus so that its token distribution matches target weights on several attributes.

Documents are aggregated into cells, one per combination of attributes such as source, language and
topic. Iterative proportional fitting (raking) scales the cells' sampling rates to each margin in
turn until all targets are met, capping probabilities at 1. Documents are then sampled by a hash of
their id and text. Only built-in Spark expressions are used.
"""

import math
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    greatest,
    least,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    regexp_count,
    regexp_extract,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cabtally.operators.keys import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS, join_salted
from cabtally.workspace import materialize

_CELLS_PER_TASK = 200_000
_ITERATIONS_PER_JOB = 5
# Initial rate for cells that must be sampled in full, and the upper bound on all rates.
_SATURATION_RATE = 1e12


class MarginalTarget(NamedTuple):
    """The target distribution of tokens over the values of one attribute.

    If ``weights`` is set, shares are proportional to it and unlisted values are excluded.
    Otherwise, the corpus's shares are raised to the power ``exponent``: 1 preserves them and 0
    makes them uniform. Null is treated as a regular value.
    """

    value: Column
    weights: Mapping[object, float] | None = None
    exponent: float = 1.0


class MixtureConfig(NamedTuple):
    """Marginal targets by name, a token count expression, and the fraction of tokens to keep.

    A value with fewer tokens than its weight requires is sampled in full, and the shortfall is
    redistributed proportionally. If margins conflict, the first takes priority. Fitting stops
    when all targets are within the relative ``tolerance`` or the probabilities stop changing.
    """

    margins: Mapping[str, MarginalTarget]
    tokens: Column
    keep: float
    seed: int = 0
    tolerance: float = 1e-3
    max_sweeps: int = 100


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, as a token count that needs no tokenizer."""
    return regexp_count(text, lit(r"\S+"))


def keyword_topic(text: Column | str, keywords: Mapping[str, Sequence[str]]) -> Column:
    """Return the topic of the first case-insensitive keyword match, or ``general`` if none."""
    topic_by_keyword = {
        word.lower(): topic for topic, words in keywords.items() for word in words
    }
    keyword_pattern = "|".join(map(re.escape, topic_by_keyword))
    matched_keyword = lower(
        regexp_extract(text, rf"(?<!\w)(?i:{keyword_pattern})(?!\w)", 0)
    )
    topic_map = map_from_arrays(
        lit([*topic_by_keyword]), lit([*topic_by_keyword.values()])
    )
    return coalesce(try_element_at(topic_map, matched_keyword), lit("general"))


def calibrate_mixture(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return ``tokens`` and sampling ``probability`` per ``cell`` (a struct of margin values).

    ``target`` and ``achieved`` hold the target and expected token counts for the cell's value in
    each margin.
    """
    return _rake_cells(_with_sampling_inputs(docs, mixture), mixture)


def flag_sampled(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return ``doc_id``, ``cell``, ``tokens``, ``probability`` and ``selected`` for each row.

    The random draw depends only on the seed, ``doc_id`` and text, so reruns and duplicate rows get
    the same result. Null or negative token counts are treated as 0, and those rows are sampled at
    their cell's rate. Empty input gives an empty result; other columns are ignored.
    """
    sampling_inputs = _with_sampling_inputs(docs, mixture).select(
        "row.doc_id", "cell", "tokens", "lot"
    )
    flagged = _with_selection_flag(materialize(sampling_inputs, "described"), mixture)
    return flagged.select("doc_id", "cell", "tokens", "probability", "selected")


def sample_mixture(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the rows that ``flag_sampled`` selects, preserving all columns."""
    return (
        _with_selection_flag(_with_sampling_inputs(docs, mixture), mixture)
        .filter("selected")
        .select("row.*")
    )


def _with_sampling_inputs(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each ``row`` with its ``cell``, ``tokens`` and ``lot`` (a hash scaled to [0, 1))."""
    if not mixture.margins or not 0 <= mixture.keep <= 1:
        raise ValueError(
            "A mixture needs a margin, and a share to keep between 0 and 1"
        )
    cell = struct(
        *(margin.value.alias(name) for name, margin in mixture.margins.items())
    )
    tokens = greatest(mixture.tokens.cast("long"), lit(0))
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit(mixture.seed), "doc_id", "text"), 11) / 2.0**53
    )
    return docs.select(struct("*"), cell, tokens, uniform_hash).toDF(
        "row", "cell", "tokens", "lot"
    )


def _with_selection_flag(df: DataFrame, mixture: MixtureConfig) -> DataFrame:
    cells = _rake_cells(df, mixture).select("cell", "probability")
    num_cells, size_bytes = cells.agg(
        count("*"), F.sum(octet_length(to_json("cell")))
    ).first()
    if num_cells <= BROADCAST_MAX_ROWS and (size_bytes or 0) <= BROADCAST_MAX_BYTES:
        joined = df.join(broadcast(cells), "cell", "left")
    else:
        joined = join_salted(df, cells, ["cell"], "left")
    return joined.withColumn("selected", col("lot") < col("probability"))


def _rake_cells(df: DataFrame, mixture: MixtureConfig) -> DataFrame:
    cell_totals = df.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    cells = materialize(cell_totals, "cells")
    num_partitions = max(math.ceil(cells.count() / _CELLS_PER_TASK), 1)
    cells = materialize(
        _with_targets(cells.coalesce(num_partitions), mixture), "targets"
    )
    with_total = _with_total_by_window if num_partitions == 1 else _with_total_by_join

    rate = col("rate")
    margin_names = list(mixture.margins)
    tolerance = mixture.tolerance
    probability = least(rate, lit(1.0))
    expected_tokens = F.sum(col("tokens") * probability)
    achieved_columns = {name: f"achieved_{i}" for i, name in enumerate(margin_names)}
    achieved_struct = struct(
        *(col(total).alias(name) for name, total in achieved_columns.items())
    )
    targets = {name: col("target")[name] for name in margin_names}
    exceeds_tolerance = [
        F.abs(col(achieved_columns[n]) - targets[n]) > tolerance * targets[n]
        for n in margin_names
    ]
    has_changed = F.abs(probability - col("before")) > tolerance / 10
    for _ in range(0, mixture.max_sweeps, _ITERATIONS_PER_JOB):
        cells = (
            cells.drop(*achieved_columns.values())
            .coalesce(num_partitions)
            .withColumn("before", probability)
        )
        for name in margin_names[::-1] * _ITERATIONS_PER_JOB:
            cells = with_total(cells, col("cell")[name], expected_tokens, "total")
            factor = coalesce(try_divide(targets[name], "total"), lit(1.0))
            cells = cells.withColumn(
                "rate", least(rate * factor, lit(_SATURATION_RATE))
            ).drop("total")
        for name in margin_names:
            cells = with_total(
                cells, col("cell")[name], expected_tokens, achieved_columns[name]
            )
        cells = materialize(cells, "raked")
        if not cells.agg(
            bool_or(array_max(array(*exceeds_tolerance))) & bool_or(has_changed)
        ).first()[0]:
            break
    return cells.select(
        "cell",
        "tokens",
        probability.alias("probability"),
        "target",
        achieved_struct.alias("achieved"),
    )


def _with_total_by_window(
    cells: DataFrame, value: Column, total: Column, name: str
) -> DataFrame:
    """Add the ``total`` per ``value`` using a window, for cells that fit in one partition."""
    return cells.withColumn(name, total.over(Window.partitionBy(value)))


def _with_total_by_join(
    cells: DataFrame, value: Column, total: Column, name: str
) -> DataFrame:
    """Add the ``total`` per ``value`` using a salted join, for any number of cells.

    This avoids shuffling all cells with the same value, such as a language, into one partition.
    """
    cells = materialize(cells, "raked").withColumn("value", value)
    totals = cells.groupBy("value").agg(total.alias(name))
    return join_salted(cells, totals, ["value"], "inner").drop("value")


def _with_targets(cells: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add each margin's ``target`` for the cell's value, and an initial ``rate``."""
    result, allocations = cells, {}
    for i, (name, margin) in enumerate(mixture.margins.items()):
        value = col("cell")[name]
        value_totals = cells.groupBy(value.alias("value")).agg(
            F.sum("tokens").alias("supply")
        )
        margin_allocations = _allocate_token_budget(
            value_totals, margin, mixture.keep
        ).toDF("value", f"goal_{i}")
        result = result.join(margin_allocations, value.eqNullSafe(col("value"))).drop(
            "value"
        )
        allocations[name] = col(f"goal_{i}")
    allocation_array = array(*allocations.values())
    rate = (
        when(exists(allocation_array, lambda allocation: allocation.excluded), 0.0)
        .when(
            exists(allocation_array, lambda allocation: allocation.exhausted),
            _SATURATION_RATE,
        )
        .otherwise(float(mixture.keep))
    )
    target = struct(
        *(allocation.tokens.alias(name) for name, allocation in allocations.items())
    )
    return result.select("cell", "tokens", target.alias("target"), rate.alias("rate"))


def _allocate_token_budget(
    value_totals: DataFrame, margin: MarginalTarget, keep_fraction: float
) -> DataFrame:
    """Allocate the token budget by weight, capping each value at its available tokens."""
    available_tokens = col("supply")
    weight = col("weight")
    weighted_totals = value_totals.withColumn("weight", _margin_weight(margin))
    quota = _solve_tokens_per_weight(weighted_totals, keep_fraction) * weight
    allocation = struct(
        least(quota, available_tokens).alias("tokens"),
        (weight == 0).alias("excluded"),
        ((quota >= available_tokens) & (available_tokens > 0)).alias("exhausted"),
    )
    return weighted_totals.select("value", allocation)


def _solve_tokens_per_weight(weighted_totals: DataFrame, keep_fraction: float) -> float:
    """Compute tokens per unit of weight by water-filling, without sorting or collecting values.

    Values exhausted at the current level contribute all their tokens, and the others split the
    remaining budget. This raises the level and repeats until no more values are exhausted.
    """
    available_tokens = col("supply")
    weight = col("weight")
    level = 0.0
    while True:
        is_exhausted = available_tokens <= level * weight
        remaining_budget = keep_fraction * F.sum(available_tokens) - F.sum(
            when(is_exhausted, available_tokens).otherwise(0)
        )
        (next_level,) = weighted_totals.agg(
            try_divide(remaining_budget, F.sum(when(~is_exhausted, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _margin_weight(margin: MarginalTarget) -> Column:
    if margin.weights is None:
        return F.pow(greatest("supply", lit(1)), margin.exponent)
    if not all(0 <= weight < math.inf for weight in margin.weights.values()):
        raise ValueError("Weights must be finite and not negative")
    weight_cases = (
        when(col("value").eqNullSafe(v), float(w)) for v, w in margin.weights.items()
    )
    return coalesce(*weight_cases, lit(0.0))
