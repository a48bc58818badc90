"""Approximate corpus statistics from fixed-size sketches, in one pass without shuffling terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    posexplode_outer,
    spark_partition_id,
)

from termloom.functions.arrays import length
from termloom.functions.text import is_stop_word
from termloom.scaling.workspace import materialize

# 2^15 HyperLogLog registers give a standard error of 0.6% in 16 KB.
DISTINCT_SKETCH_BITS = 15
# With this many counters, the error of a count is below 0.011% of the total token count.
TRACKED_TERMS = 24_000
# Partition sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 64
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERCENTS = (1, 25, 50, 75, 90, 99)


def distinct_term_estimates(
    tokenized: DataFrame, source_col: str = "file_name"
) -> DataFrame:
    """Estimate distinct term counts per ``source_col`` (scope ``file``) and overall (``all``)."""
    tokens = tokenized.select(
        source_col, posexplode_outer("tokens").alias("position", "term")
    )
    source_sketches = materialize(
        tokens.groupBy(source_col).agg(
            count_if(coalesce("position", lit(0)) == 0).alias("n_records"),
            count("term").alias("n_tokens"),
            hll_sketch_agg("term", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    overall = source_sketches.agg(
        lit("all").alias("scope"),
        lit("").alias(source_col),
        coalesce(F.sum("n_records"), lit(0)).alias("n_records"),
        coalesce(F.sum("n_tokens"), lit(0)).alias("n_tokens"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return (
        overall.unionByName(source_sketches.withColumn("scope", lit("file")))
        .withColumn("approx_terms", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def frequent_terms(tokenized: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the terms that make up at least ``min_share`` of all tokens, with estimated counts.

    There are no false negatives, and no term below 80% of that share is reported.
    """
    max_tracked = int(TRACKED_TERMS * 0.001 / min_share)
    tokens = tokenized.select(explode_outer("tokens").alias("term")).dropna()
    partial_sketches = tokens.groupBy(
        pmod(spark_partition_id(), lit(MERGE_GROUPS))
    ).agg(
        expr(f"approx_top_k_accumulate(term, {max_tracked})").alias("sketch"),
        count("*").alias("n_tokens"),
    )
    # Unlike a global aggregate, grouping by a constant returns no row for an empty corpus.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    top_terms = expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})")
    return (
        merged.select(inline(top_terms).alias("term", "approx_count"), "n_tokens")
        .filter(col("approx_count") >= min_share * col("n_tokens"))
        .withColumn("is_stop_word", is_stop_word(col("term")))
    )


def length_quantiles(
    encoded: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of document length (``tokens``) and bag size (``terms``)."""
    measures = {
        "tokens": length("term_ids"),
        "terms": length(array_distinct("term_ids")),
    }
    quantiles = [percent / 100 for percent in percents]
    summary = encoded.agg(
        count("*").alias("n_docs"),
        *(
            percentile_approx(v, quantiles, QUANTILE_ACCURACY).alias(k)
            for k, v in measures.items()
        ),
    )
    estimates = summary.unpivot("n_docs", list(measures), "measure", "values").select(
        "measure", posexplode("values").alias("position", "approx_value"), "n_docs"
    )
    percent = lit(list(percents))[col("position")].alias("percent")
    return estimates.select("measure", percent, "approx_value", "n_docs")
