"""Audit quality filter overlap: what each filter removes in every ordering, and at what cost.

Each text is scanned once by ``transducer`` and reduced to the set of filters it fails. The ordering
only determines which filter in that set applies first, so documents are counted per failure set
and all orderings are evaluated from that small aggregate. No text is shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    when,
)

from termloom.llm import words
from termloom.llm.rows import text_digest, text_or_empty
from termloom.llm.transducer import COUNTS, Transducer
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import materialize_as_table

SYMBOLS = "#$%&*|"


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds for the standard filters."""

    least_words: int = 100
    least_distinct_percent: int = 80
    most_capitals_percent: int = 10

    def filters(self) -> dict[str, Column]:
        """Map each filter's letter to its failure condition on the ``profile_texts`` columns."""
        n_words, n_distinct, n_code_points, n_capitals, n_symbols = map(col, COUNTS)
        return {
            "A": n_words < self.least_words,
            "B": 100 * n_distinct < self.least_distinct_percent * n_words,
            "C": 100 * n_capitals > self.most_capitals_percent * n_code_points,
            "D": n_symbols > 0,
            "E": col("is_copy"),
        }


def profile_texts(
    docs: DataFrame, part: str = "lang", symbols: str = SYMBOLS
) -> DataFrame:
    """Return ``doc_id``, ``part``, the transducer's ``COUNTS`` and ``is_copy`` for each row.

    Words are case-sensitive and delimited by ASCII whitespace. Texts are never truncated, and null
    text is treated as empty. ``part`` is the named column cast to string, with nulls replaced by
    the empty string.

    ``is_copy`` flags rows that duplicate the text of a row with a smaller ID, in any part. Rows
    tied for the smallest ID are not flagged, and duplicate detection ignores rows with a null ID.
    """
    schema = ", ".join(f"{name} long" for name in COUNTS)
    counts_df = docs.select(
        "doc_id",
        coalesce(col(part).cast("string"), lit("")).alias("part"),
        text_digest().alias("digest"),
        words.map_texts(
            text_or_empty().cast("binary"), Transducer(symbols).count, schema
        ).alias("n"),
    )
    stats = materialize_as_table(counts_df.select("doc_id", "part", "digest", "n.*"))
    ids = stats.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    originals = Lookup(ids.filter(col("first") < col("last")).drop("last"), "digest")
    is_copy = coalesce(col("doc_id") > col("first"), lit(False))
    return originals.join(stats, "left").select(
        "doc_id", "part", *COUNTS, is_copy.alias("is_copy")
    )


def audit_filters(
    profiles: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return document counts for each ``part``, ``filter_order`` and ``step``.

    ``kept``            remaining after this step
    ``removed``         removed at this step; ``good_lost`` and ``toxic_lost`` count these by label
    ``redundant``       failing this step's filter, but removed by an earlier step
    ``unique_fails``    failing only this step's filter
    ``shapley``         removed by this filter, summed over all orderings

    ``filters`` maps letters to failure conditions, and a null condition counts as a pass.
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; an ID is good or toxic if any of its rows
    has 1 in the corresponding column. Duplicate documents are counted separately, zero counts are
    included, and empty input produces no rows.
    """
    filters = FilterThresholds().filters() if filters is None else filters
    if not filters or any(
        len(letter) != 1 or not letter.isalnum() for letter in filters
    ):
        raise ValueError(
            "There must be a filter, and each must be named by one letter or digit"
        )
    is_good, is_toxic = (bool_or(col(name) == 1) for name in ("quality", "toxic"))
    doc_labels_df = labels.groupBy("doc_id").agg(
        is_good.alias("good"), is_toxic.alias("toxic")
    )
    fail_mask = sum(
        when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())
    )
    mask_counts_df = (
        Lookup(doc_labels_df.filter("good OR toxic"), "doc_id")
        .join(profiles.select("doc_id", "part", fail_mask.alias("failed")), "left")
        .groupBy("part", "failed")
        .agg(
            count("*").alias("n"),
            *(count_if(c).alias(f"n_{c}") for c in ("good", "toxic")),
        )
    )
    fails_step = col("failed").bitwiseAND(col("own")) != 0
    reaches_step = col("failed").bitwiseAND(col("earlier")) == 0
    # Each filter that a document fails is the first to reject it in an equal number of orderings.
    shapley_count = expr(f"n * ({math.factorial(len(filters))} div bit_count(failed))")
    metrics = {
        "kept": (reaches_step & ~fails_step, col("n")),
        "removed": (reaches_step & fails_step, col("n")),
        "redundant": (~reaches_step & fails_step, col("n")),
        "unique_fails": (col("failed") == col("own"), col("n")),
        "good_lost": (reaches_step & fails_step, col("n_good")),
        "toxic_lost": (reaches_step & fails_step, col("n_toxic")),
        "shapley": (fails_step, shapley_count),
    }
    return (
        mask_counts_df.select("*", inline(_build_filter_steps(list(filters))))
        .groupBy("part", "filter_order", "step")
        .agg(
            *(
                F.sum(when(*case).otherwise(0)).alias(name)
                for name, case in metrics.items()
            )
        )
    )


def _build_filter_steps(letters: Sequence[str]) -> Column:
    """Build an array of every ordering's steps, with ``own`` and ``earlier`` filter bitmasks."""
    bits = {letter: 1 << i for i, letter in enumerate(letters)}
    steps = (
        f"struct('{''.join(order)}' AS filter_order, {i + 1} AS step, {bits[letter]} AS own,"
        f" {sum(map(bits.get, order[:i]))} AS earlier)"
        for order in permutations(letters)
        for i, letter in enumerate(order)
    )
    return expr(f"array({', '.join(steps)})")
