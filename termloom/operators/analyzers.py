"""Analyzers: functions that convert a text column to a token array column.

Any ``Column -> Column`` function is an analyzer; ``python_analyzer`` wraps a plain Python function.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pandas_udf

from termloom.functions.arrays import empty_if_null
from termloom.functions.stemming import stem_tokens
from termloom.functions.text import is_stop_word, markup_tokens, remove_stop_words
from termloom.scaling.workspace import (
    limit_arrow_batch_size,
    run_concurrently,
    materialize,
    materialize_as_table,
)

Analyzer = Callable[[Column], Column]


@dataclass(frozen=True)
class AnalyzerVariant:
    """A built-in analyzer with optional stemming and stop-word removal.

    Stemming runs before stop-word removal, so with both enabled "this" is kept as "thi", while
    "being" is stemmed to "be" and removed.
    """

    name: str
    stems: bool = False
    drops_stop_words: bool = False

    def __call__(self, text: Column) -> Column:
        tokens = markup_tokens(text)
        if self.stems:
            tokens = stem_tokens(tokens)
        return remove_stop_words(tokens) if self.drops_stop_words else tokens


DEFAULT = AnalyzerVariant("default")
STEM = AnalyzerVariant("stem", stems=True)
STOP = AnalyzerVariant("stop", drops_stop_words=True)
STEM_STOP = AnalyzerVariant("stemStop", stems=True, drops_stop_words=True)
VARIANTS = (DEFAULT, STEM, STOP, STEM_STOP)


def python_analyzer(tokenizer: Callable[[str], Iterable[str]]) -> Analyzer:
    """Wrap a Python tokenizer in a pandas UDF. The tokenizer is never called on null text."""

    def tokenize_batch(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[] if text is None else list(tokenizer(text)) for text in texts]
        )

    return lambda text: pandas_udf(tokenize_batch, "array<string>")(text)


def tokenize(
    documents: DataFrame, analyzer: Analyzer = DEFAULT, text: str = "record"
) -> DataFrame:
    """Replace the column named by ``text`` with a non-null ``tokens`` column."""
    other_cols = [name for name in documents.columns if name not in (text, "tokens")]
    return documents.select(
        *other_cols, empty_if_null(analyzer(col(text))).alias("tokens")
    )


def store_analyzed(
    tokenized: DataFrame, variants: Sequence[AnalyzerVariant]
) -> DataFrame:
    """Materialize the default ``tokens`` and their ``stems`` in one pass, as ``variants`` require.

    Both are columns of one Parquet table, so each later pass reads only the column it uses.
    """
    if any(variant.stems for variant in variants):
        limit_arrow_batch_size(tokenized.sparkSession)
        tokenized = tokenized.withColumn("stems", stem_tokens("tokens"))
    if all(variant.stems for variant in variants):
        tokenized = tokenized.drop("tokens")
    return materialize_as_table(tokenized)


def for_each_variant(
    analyzed: DataFrame,
    variants: Sequence[AnalyzerVariant],
    count: Callable[[DataFrame], DataFrame],
    job: Callable[[AnalyzerVariant, DataFrame, DataFrame], Any],
) -> list[Any]:
    """Run ``job(variant, tokenized, counts)`` for each variant, sharing the expensive passes.

    ``analyzed`` is the output of ``store_analyzed``. ``count`` returns a DataFrame keyed by
    ``term`` and runs at most once on the tokens and once on the stems. Stop-word removal does not
    affect other terms' counts, so variants that remove stop words receive the unfiltered tokens,
    with stop words filtered out of the counts only.
    """
    spark = analyzed.sparkSession

    def run_variant_group(stemmed: bool) -> list[tuple[AnalyzerVariant, Any]]:
        tokenized = analyzed.withColumn(
            "tokens", col("stems" if stemmed else "tokens")
        ).drop("stems")
        counts = materialize(count(tokenized))
        content_counts = counts.where(~is_stop_word(col("term")))
        group = [variant for variant in variants if variant.stems == stemmed]
        jobs = [
            partial(
                job,
                variant,
                tokenized,
                content_counts if variant.drops_stop_words else counts,
            )
            for variant in group
        ]
        return list(zip(group, run_concurrently(spark, *jobs)))

    stem_flags = sorted({variant.stems for variant in variants})
    outputs = run_concurrently(
        spark, *(partial(run_variant_group, flag) for flag in stem_flags)
    )
    results = {
        variant: result
        for group_results in outputs
        for variant, result in group_results
    }
    return [results[variant] for variant in variants]
