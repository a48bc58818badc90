"""Exact corpus statistics for choosing an analyzer and a document-frequency threshold."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    least,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from termloom.functions.stemming import stem_tokens
from termloom.operators.analyzers import (
    VARIANTS,
    AnalyzerVariant,
    for_each_variant,
    store_analyzed,
)
from termloom.operators.vocabulary import MIN_DF, count_in_both, prune, term_frequencies
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import materialize, materialize_as_table

THRESHOLDS = (0, 1, 5, 10, 50, 100, 500, 1000)


def compare_analyzers(
    tokenized: DataFrame,
    variants: Sequence[AnalyzerVariant] = VARIANTS,
    min_df: int = MIN_DF,
) -> DataFrame:
    """Return one row per variant with the sizes of its token stream, vocabulary and matrix.

    ``tokenized`` holds the default analyzer's tokens.
    """

    def profile_variant(
        variant: AnalyzerVariant, documents: DataFrame, frequencies: DataFrame
    ) -> DataFrame:
        in_vocabulary = col("df") >= min_df
        return _terms_and_documents(documents, frequencies, min_df).agg(
            lit(variant.name).alias("variant"),
            _sum_if(lit(True), "n_occurrences").alias("n_tokens"),
            count("df").alias("n_terms"),
            count_if(in_vocabulary).alias("vocabulary_size"),
            _sum_if(in_vocabulary, "n_occurrences").alias("n_known_tokens"),
            _sum_if(in_vocabulary, "df").alias("n_cells"),
            count_if(col("best_df") < min_df).alias("n_empty_docs"),
        )

    analyzed = store_analyzed(tokenized.select("tokens"), variants)
    profiles = for_each_variant(analyzed, variants, term_frequencies, profile_variant)
    return reduce(DataFrame.unionByName, profiles)


def threshold_sweep(
    tokenized: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Return corpus statistics for each threshold, keeping only terms with ``df > threshold``."""

    def build_threshold_stats(threshold: int) -> Column:
        above_threshold = col("df") > threshold
        return struct(
            lit(threshold).alias("threshold"),
            count_if(above_threshold).alias("vocabulary_size"),
            _sum_if(above_threshold, "df").alias("n_cells"),
            _sum_if(above_threshold, "n_occurrences").alias("n_tokens"),
            count_if(col("best_df") <= threshold).alias("n_empty_docs"),
        )

    documents = materialize_as_table(tokenized.select("tokens"))
    min_df = min(
        (threshold + 1 for threshold in thresholds if threshold > 0), default=2
    )
    rows = _terms_and_documents(
        documents, materialize(term_frequencies(documents)), min_df
    )
    return rows.agg(array(*map(build_threshold_stats, thresholds)).alias("all")).select(
        inline("all")
    )


def stem_groups(tokenized: DataFrame) -> DataFrame:
    """Return each stem's word forms, most frequent form and document frequency.

    The stemmer's suffix rules bound the number of forms that one stem can have.
    """
    forms = tokenized.select(array_distinct("tokens").alias("forms"))
    counts = materialize(
        count_in_both(
            forms, as_form=col("forms"), as_stem=array_distinct(stem_tokens("forms"))
        )
    )
    forms_by_stem = (
        counts.filter(col("as_form") > 0)
        .withColumn("stem", stem_tokens(array("term"))[0])
        .groupBy("stem")
        .agg(
            count("*").alias("n_forms"),
            sort_array(collect_list("term")).alias("forms"),
            min_by("term", struct(-col("as_form"), "term")).alias("top_form"),
        )
    )
    stems = counts.filter(col("as_stem") > 0)
    return forms_by_stem.join(
        stems.select("term", "as_stem").toDF("stem", "df"), "stem"
    )


def _terms_and_documents(
    tokenized: DataFrame, frequencies: DataFrame, min_df: int
) -> DataFrame:
    """Union the term rows with one row per document holding its maximum ``df`` as ``best_df``.

    Only terms in at least ``min_df`` documents are looked up; the others count as 1.
    """
    frequent_terms = Lookup(prune(frequencies, min_df).select("term", "df"), "term")
    documents = frequent_terms.translate(tokenized, "tokens", "df", into="dfs")
    fallback = least(size("tokens"), lit(min(min_df - 1, 1)))
    doc_stats = documents.select(coalesce(array_max("dfs"), fallback).alias("best_df"))
    return frequencies.select("df", "n_occurrences").unionByName(
        doc_stats, allowMissingColumns=True
    )


def _sum_if(condition: Column, value_col: str) -> Column:
    return coalesce(F.sum(when(condition, col(value_col))), lit(0))
