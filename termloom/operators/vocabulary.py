"""Build vocabularies from a tokenized corpus: count terms, prune rare ones and assign ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    posexplode_outer,
    size,
    when,
)

from termloom.scaling.ranking import add_row_number, add_running_total

# By default a term must occur in more than 50 documents.
MIN_DF = 51


def distinct_terms(tokenized: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per document and distinct ``term``, with the document's ``key_cols``."""
    return tokenized.select(*key_cols, explode(array_distinct("tokens")).alias("term"))


def document_frequencies(tokenized: DataFrame) -> DataFrame:
    """Compute ``df``, the number of documents that contain each ``term``."""
    terms = distinct_terms(tokenized).filter(col("term").isNotNull())
    return terms.groupBy("term").agg(count("*").alias("df"))


def count_in_both(documents: DataFrame, **arrays: Column) -> DataFrame:
    """Count each ``term`` in each of two named arrays, in one pass over ``documents``."""
    (first_name, first), (second_name, second) = arrays.items()
    projected = documents.select(first.alias("first"), second.alias("second"))
    terms = projected.select(
        size("first").alias("n_first"), concat("first", "second").alias("all")
    )
    in_first = col("position") < col("n_first")
    return (
        terms.select("n_first", posexplode_outer("all").alias("position", "term"))
        .filter(col("term").isNotNull())
        .groupBy("term")
        .agg(
            count_if(in_first).alias(first_name), count_if(~in_first).alias(second_name)
        )
    )


def term_frequencies(tokenized: DataFrame) -> DataFrame:
    """Compute each term's document frequency (``df``) and total count (``n_occurrences``)."""
    return count_in_both(
        tokenized, df=array_distinct("tokens"), n_occurrences=col("tokens")
    )


def prune(frequencies: DataFrame, min_df: int = MIN_DF) -> DataFrame:
    """Keep the terms that occur in at least ``min_df`` documents."""
    return frequencies.filter(col("df") >= min_df)


def rank_terms(frequencies: DataFrame, output_col: str = "term_rank") -> DataFrame:
    """Sort terms by descending ``df`` and add a zero-based rank.

    Ties are broken by term, so the ranks do not depend on how the data was partitioned.
    """
    return add_row_number(frequencies, [desc("df"), "term"], output_col)


def with_cumulative_df(ranked: DataFrame) -> DataFrame:
    """Add the running total of ``df``: the number of matrix cells kept by a cutoff at each rank."""
    return add_running_total(ranked, "term_rank", "df", "cumulative_df")


def assign_ids(frequencies: DataFrame, first_id: int = 0) -> DataFrame:
    """Assign consecutive ``term_id`` values by descending ``df``, returning rows in id order."""
    ranked = rank_terms(frequencies, "term_id")
    term_id = (col("term_id") + first_id).cast("int")
    return ranked.select(term_id.alias("term_id"), *frequencies.columns)


def build_vocabulary(tokenized: DataFrame, min_df: int = MIN_DF) -> DataFrame:
    """Return ``(term_id, term, df)``, in id order, for terms in at least ``min_df`` documents."""
    return assign_ids(prune(document_frequencies(tokenized), min_df))


def frequency_changes(
    before: DataFrame, after: DataFrame, min_df: int = MIN_DF
) -> DataFrame:
    """Diff two unpruned ``(term, df)`` tables and flag terms that enter or leave the vocabulary."""
    joined = before.select("term", col("df").alias("df_before")).join(
        after.select("term", col("df").alias("df_after")), "term", "full"
    )
    in_old = col("df_before") >= min_df
    in_new = col("df_after") >= min_df
    status = (
        when(in_old & in_new, "stayed").when(in_new, "entered").when(in_old, "left")
    )
    return joined.fillna(0).withColumn("status", status.otherwise("outside"))
