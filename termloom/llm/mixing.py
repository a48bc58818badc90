"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Spark sums the tokens in each cell, a combination of the three. Iterative proportional fitting, or
raking (Deming and Stephan, 1940), then finds one factor per source, language and topic whose
products, capped at 1, match every marginal target. These products are the sampling probabilities.
Sampling uses a hash of the document, so it is deterministic and documents are never shuffled.
If there are too many cells to collect to the driver, raking runs on the cluster with the same
result.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    least,
    lit,
    make_valid_utf8,
    struct,
    try_divide,
    when,
)

from termloom.llm.rows import hash_uniform, pack_row
from termloom.llm.topics import Topics, profile_text
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import materialize_as_table, measure

log = logging.getLogger(__name__)

DIMENSIONS = ("source", "lang", "topic")
UNKNOWN, OTHER = "(unknown)", "(other)"
TOLERANCE = 1e-9
# Raking stops early after more than this many iterations without a 1% reduction in error.
PATIENCE = 50
LOG_FACTOR_RANGE = 60.0


@dataclass(frozen=True)
class TemperatureTarget:
    """Temperature sampling: shares are proportional to token counts raised to ``exponent``.

    Every level gets its own target, however small, capped at its available tokens.
    """

    exponent: float


Target = Mapping[str, float] | TemperatureTarget
DEFAULT_TARGETS = {
    "source": TemperatureTarget(0.5),
    "lang": TemperatureTarget(0.7),
    "topic": TemperatureTarget(0.9),
}


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling probabilities. ``miss`` is the largest deviation from a target share."""

    topic: Column | Topics
    targets: Mapping[str, Target]
    probabilities: Lookup
    miss: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        targets: Mapping[str, Target] = DEFAULT_TARGETS,
        token_share: float = 0.6,
        topic: Column | None = None,
        n_topics: int = 8,
    ) -> "Mixture":
        """Calibrate a sample of ``token_share`` of all tokens from ``text``, ``source`` and ``lang``.

        A dimension's target may be a mapping from its levels to weights. Unlisted levels share the
        weight of ``OTHER`` (0 by default), and nulls map to the level ``UNKNOWN``. If topics have a
        target but no ``topic`` column is given, ``n_topics`` topics are learned from the texts. If
        the targets conflict or exceed the available tokens, a warning is logged and the closest
        mixture that raking reaches is used, with source targets taking precedence.
        """
        if not 0 < token_share <= 1 or not set(targets) <= set(DIMENSIONS):
            raise ValueError(
                f"Need a share above 0 and up to 1, and targets among {DIMENSIONS}"
            )
        token_sum = F.sum("n_tokens").alias("n_tokens")
        if topic is None and "topic" in targets:
            rows, topic = _with_learned_topics(docs, n_topics)
        else:
            topic = lit(None) if topic is None else topic
            rows = _select_mixing_columns(docs, topic)
        cells = measure(rows.groupBy(_cell(targets).alias("cell")).agg(token_sum))
        calibrate = _calibrate_on_driver if cells.fits else _calibrate_distributed
        probabilities, max_error = calibrate(cells.table, targets, token_share)
        if max_error > 1e-4:
            log.warning(
                "The targets cannot all be met; a share is off by %.4f", max_error
            )
        return cls(topic, targets, Lookup(probabilities, "cell"), max_error)

    def decide(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return every row's ``doc_id``, levels, ``n_tokens``, ``probability`` and ``selected``.

        Very long texts are counted in full, and texts with no tokens are sampled like the rest of
        their cell. Duplicate rows get the same decision, and cells not seen during fitting have
        probability 0.
        """
        columns = [*DIMENSIONS, "n_tokens", "probability", "selected"]
        return self._drawn(docs, seed).select("row.doc_id", *columns)

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the selected rows with all their columns."""
        return self._drawn(docs, seed).filter("selected").select("row.*")

    def _drawn(self, docs: DataFrame, seed: int) -> DataFrame:
        rows = _select_mixing_columns(docs, self.topic).withColumn(
            "cell", _cell(self.targets)
        )
        rows = self.probabilities.join(rows, "left").fillna(0.0, ["probability"])
        uniform_draw = hash_uniform(lit(seed), "row.doc_id", "row.text")
        return rows.withColumn("selected", uniform_draw < col("probability"))


@dataclass
class _ConvergenceMonitor:
    """Tracks the error across iterations to detect convergence or a plateau."""

    best: float = np.inf
    n_idle: int = 0

    def ends_with(self, error: float) -> bool:
        improved = error < 0.99 * self.best
        self.best, self.n_idle = (
            (error, 0) if improved else (self.best, self.n_idle + 1)
        )
        return error <= TOLERANCE or self.n_idle > PATIENCE


Margin = tuple[np.ndarray, np.ndarray]


def rake(
    cell_tokens: np.ndarray, margins: list[Margin], token_share: float
) -> tuple[np.ndarray, float]:
    """Return each cell's probability, and the maximum marginal error as a share of the sample.

    A margin pairs each cell's level with each level's target token count. Factors may exceed 1
    during raking, but probabilities are capped at 1, so the level's other cells cover the shortfall.
    """
    factors, monitor = (
        np.full(len(cell_tokens), float(token_share)),
        _ConvergenceMonitor(),
    )
    max_factor = np.exp(LOG_FACTOR_RANGE)

    def compute_marginal(levels: np.ndarray, target_tokens: np.ndarray) -> np.ndarray:
        return np.bincount(
            levels, cell_tokens * np.minimum(factors, 1), len(target_tokens)
        )

    while True:
        errors = [
            np.abs(compute_marginal(*margin) - margin[1]).max(initial=0)
            for margin in margins
        ]
        max_error = max(errors, default=0) / max(token_share * cell_tokens.sum(), 1)
        if monitor.ends_with(max_error):
            return np.minimum(factors, 1), float(max_error)
        for levels, target_tokens in margins:
            current = compute_marginal(levels, target_tokens)
            ratios = np.divide(
                target_tokens,
                current,
                out=np.ones(len(target_tokens)),
                where=current > 0,
            )
            factors = np.minimum(factors * ratios[levels], max_factor)


def _calibrate_on_driver(
    cells: DataFrame, targets: Mapping[str, Target], share: float
) -> tuple[DataFrame, float]:
    """Return each ``cell`` with its ``probability``, and the maximum marginal error."""
    collected = cells.toArrow()
    cell_tokens = collected["n_tokens"].to_numpy().astype(float)
    margins = []
    for dimension, levels in zip(
        DIMENSIONS, collected["cell"].combine_chunks().flatten()
    ):
        if dimension in targets:
            dict_encoded = levels.dictionary_encode()
            level_names = dict_encoded.dictionary.to_pylist()
            level_codes = dict_encoded.indices.to_numpy()
            target_tokens = _allocate_tokens(
                targets[dimension],
                level_names,
                level_codes,
                cell_tokens,
                share * cell_tokens.sum(),
            )
            margins.append((level_codes, target_tokens))
    probabilities, max_error = rake(cell_tokens, margins[::-1], share)
    table = pa.table({"cell": collected["cell"], "probability": probabilities})
    return cells.sparkSession.createDataFrame(table), max_error


def _calibrate_distributed(
    cells: DataFrame, targets: Mapping[str, Target], share: float
) -> tuple[DataFrame, float]:
    """Run the ``rake`` algorithm as aggregations and joins, collecting only scalar results."""
    cells = materialize_as_table(cells.withColumn("factor", lit(float(share))))
    budget = share * cells.agg(F.sum("n_tokens")).first()[0]
    dimensions = [
        dimension for dimension in reversed(DIMENSIONS) if dimension in targets
    ]
    allocations = {
        dimension: _build_allocation_table(targets[dimension], cells, dimension, budget)
        for dimension in dimensions
    }
    probability = least("factor", lit(1.0))
    monitor = _ConvergenceMonitor()
    expected_tokens = F.sum(col("n_tokens") * probability).alias("reached")
    max_abs_diff = F.max(F.abs(col("reached") - col("wanted")))
    ratio = coalesce(try_divide("wanted", "reached"), lit(1.0))
    updated_factor = least(col("factor") * ratio, exp(lit(LOG_FACTOR_RANGE))).alias(
        "factor"
    )

    def compute_marginal(dimension: str) -> DataFrame:
        level_totals = cells.groupBy(col("cell")[dimension].alias("level")).agg(
            expected_tokens
        )
        return level_totals.join(allocations[dimension], "level", "full").fillna(0.0)

    while True:
        errors = [
            compute_marginal(dimension).agg(max_abs_diff).first()[0]
            for dimension in dimensions
        ]
        max_error = max(errors, default=0) / max(budget, 1)
        if monitor.ends_with(max_error):
            return cells.select("cell", probability.alias("probability")), max_error
        for dimension in dimensions:
            # Materialize both sides so Spark can broadcast a small table or split a skewed join key.
            marginal = materialize_as_table(compute_marginal(dimension))
            joined = cells.join(marginal, col("cell")[dimension] == col("level"))
            cells = materialize_as_table(
                joined.select("cell", "n_tokens", updated_factor)
            )


def _with_learned_topics(docs: DataFrame, n_topics: int) -> tuple[DataFrame, Topics]:
    dimension_columns = (col(name).cast("string") for name in ("source", "lang"))
    profiled_docs = docs.select(*dimension_columns, profile_text().alias("profile"))
    profiles = materialize_as_table(profiled_docs.select("source", "lang", "profile.*"))
    topics = Topics.fit(profiles, n_topics)
    return profiles.withColumn("topic", topics.of_profile()), topics


def _select_mixing_columns(docs: DataFrame, topic: Column | Topics) -> DataFrame:
    base_columns = {"source": col("source"), "lang": col("lang")}
    if isinstance(topic, Topics):
        rows = pack_row(docs, **base_columns, profile=profile_text(topic)).select(
            "*", "profile.topic"
        )
    else:
        rows = pack_row(docs, **base_columns, profile=profile_text(), topic=topic)
    dimension_columns = (col(name).cast("string") for name in DIMENSIONS)
    return rows.select("row", *dimension_columns, "profile.n_tokens")


def _level(dimension: str, target: Target) -> Column:
    """Return a row's level in ``dimension``, or ``OTHER`` if a target mapping omits it."""
    level = coalesce(dimension, lit(UNKNOWN))
    if isinstance(target, TemperatureTarget):
        return make_valid_utf8(level)
    return when(level.isin(list(target)), level).otherwise(OTHER)


def _cell(targets: Mapping[str, Target]) -> Column:
    return struct(
        *(_level(name, targets.get(name, {})).alias(name) for name in DIMENSIONS)
    )


def _split_budget(target: Mapping[str, float], budget: float) -> dict[str, float]:
    weights = np.array(list(target.values()), float)
    if weights.min(initial=0) < 0 or not weights.sum() > 0:
        raise ValueError(f"Weights must not be negative, nor all 0: {target}")
    return dict(zip(target, (budget * weights / weights.sum()).tolist()))


def _allocate_tokens(
    target: Target,
    level_names: list[str],
    level_codes: np.ndarray,
    cell_tokens: np.ndarray,
    budget: float,
) -> np.ndarray:
    """Allocate the token budget to the corpus's levels, followed by levels only in the target."""
    if not isinstance(target, TemperatureTarget):
        return np.array(
            list(
                (
                    dict.fromkeys(level_names, 0.0) | _split_budget(target, budget)
                ).values()
            )
        )
    available = np.bincount(level_codes, cell_tokens, len(level_names)).astype(float)
    weights = available**target.exponent
    is_capped = available == 0
    while not is_capped.all():
        allocation = (
            (budget - available[is_capped].sum()) * weights / weights[~is_capped].sum()
        )
        if not (allocation > available)[~is_capped].any():
            return np.where(is_capped, available, allocation)
        is_capped |= allocation > available
    return available


def _build_allocation_table(
    target: Target, cells: DataFrame, dimension: str, budget: float
) -> DataFrame:
    """Allocate the budget like ``_allocate_tokens``, as a table of ``level`` and ``wanted``."""
    if not isinstance(target, TemperatureTarget):
        allocation = _split_budget(target, budget)
        table = pa.table(
            {"level": list(allocation), "wanted": list(allocation.values())}
        )
        return cells.sparkSession.createDataFrame(table)
    levels = cells.filter(col("n_tokens") > 0).groupBy(
        col("cell")[dimension].alias("level")
    )
    levels = materialize_as_table(levels.agg(F.sum("n_tokens").alias("available")))
    available = col("available")
    weight = F.pow("available", float(target.exponent))
    scale = 0.0
    while True:
        is_capped = scale * weight > available
        remaining_budget = budget - F.sum(when(is_capped, available).otherwise(0))
        next_scale = levels.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return levels.select(
                "level", least(scale * weight, available).alias("wanted")
            )
        scale = next_scale
