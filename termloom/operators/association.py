"""Term-term and term-category association measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    posexplode,
)

from termloom.operators.matrix import positive
from termloom.scaling.lookup import Lookup
from termloom.scaling.ranking import round_score, top_n_per_group
from termloom.scaling.workspace import run_concurrently, materialize_with_aggregates

# Scores that are equal when rounded to this many decimal places are treated as ties.
SCORE_DECIMALS = 6


def term_cooccurrence(
    encoded: DataFrame, reach: int = 2, min_occurrences: int = 5
) -> DataFrame:
    """Count co-occurrences of different term ids within ``reach`` positions and compute their PMI.

    Returns ``(term_a, term_b, n_occurrences, pmi)``, where ``term_a`` is the lower id. Pairs below
    ``min_occurrences`` are filtered out but still contribute to the totals.
    """
    positions = encoded.select(
        "term_ids", posexplode("term_ids").alias("position", "one")
    )
    next_ids = [
        get("term_ids", col("position") + offset) for offset in range(1, reach + 1)
    ]
    lower_id = least("one", "other")
    higher_id = greatest("one", "other")
    pairs = (
        positions.select("one", explode(array(*next_ids)).alias("other"))
        .filter(col("one") != col("other"))
        .groupBy(lower_id.alias("term_a"), higher_id.alias("term_b"))
        .agg(count("*").alias("n_occurrences"))
    )
    pairs, totals = materialize_with_aggregates(pairs, n=F.sum("n_occurrences"))
    marginals = (
        pairs.select(explode(array("term_a", "term_b")).alias("term"), "n_occurrences")
        .groupBy("term")
        .agg(F.sum("n_occurrences").cast("double").alias("margin"))
    )
    frequent_pairs = pairs.filter(col("n_occurrences") >= min_occurrences)
    expected = col("margin_a") * col("margin_b") / (2.0 * (totals["n"] or 1))
    pmi = log(col("n_occurrences") / expected).alias("pmi")
    return (
        Lookup(marginals, "term").join_pairs(frequent_pairs).select(*pairs.columns, pmi)
    )


def label_sets(labels: DataFrame) -> DataFrame:
    """Aggregate ``(doc_id, category)`` rows into distinct ``categories`` per labelled document."""
    non_null_labels = labels.filter(col("category").isNotNull())
    return non_null_labels.groupBy("doc_id").agg(
        collect_set("category").alias("categories")
    )


def indicative_terms(matrix: DataFrame, labels: DataFrame, n: int = 50) -> DataFrame:
    """Return the top ``n`` term ids per category by chi-square over the labelled documents."""
    labelled = positive(matrix).join(label_sets(labels), "doc_id")
    counts = _find_overrepresented_terms(
        labelled.select("categories", col("cells.term_id").alias("terms"))
    )
    total, size, df = (col(name).cast("double") for name in ("total", "size", "df"))
    chi_square = (
        total
        * F.pow(_scaled_residual(), 2)
        / (df * (total - df) * size * (total - size))
    )
    ranked = _rank_top_terms(counts, chi_square, "chi_square", n)
    return ranked.withColumnRenamed("term", "term_id")


def characteristic_terms(
    tokenized: DataFrame, n: int = 10, min_documents: int = 2
) -> DataFrame:
    """Return the ``n`` most overrepresented terms per category.

    ``tokenized`` must have ``tokens`` and distinct ``categories``. A term's ``score`` is its
    document count in the category times the log of its lift over the whole corpus.
    """
    documents = tokenized.select("categories", array_distinct("tokens").alias("terms"))
    counts = _find_overrepresented_terms(documents, min_documents)
    n_docs, total, size, df = (
        col(c).cast("double") for c in ("n_docs", "total", "size", "df")
    )
    return _rank_top_terms(
        counts, n_docs * log(n_docs * total / (size * df)), "score", n
    )


def _find_overrepresented_terms(
    documents: DataFrame, min_documents: int = 1
) -> DataFrame:
    """Return counts and marginals for category-term pairs that co-occur more often than chance."""
    materialized, totals = materialize_with_aggregates(documents, n=count("*"))
    categories = materialized.select(explode("categories").alias("category"), "terms")
    sizes = categories.groupBy("category").agg(count("*").alias("size"))
    frequencies = (
        materialized.select(explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("df"))
        .filter(col("df") >= min_documents)
    )
    size_lookup, frequency_lookup = run_concurrently(
        materialized.sparkSession,
        lambda: Lookup(sizes, "category"),
        lambda: Lookup(frequencies, "term"),
    )
    pairs = (
        categories.select("category", explode("terms").alias("term"))
        .groupBy("category", "term")
        .agg(count("*").alias("n_docs"))
        .filter(col("n_docs") >= min_documents)
    )
    counts = size_lookup.join(frequency_lookup.join(pairs)).withColumn(
        "total", lit(totals["n"])
    )
    return counts.filter(_scaled_residual() > 0)


def _scaled_residual() -> Column:
    """Return ``(observed - expected) * total``, using exact decimals to avoid 64-bit overflow."""
    n_docs, total, size, df = (
        col(name).cast("decimal(18, 0)") for name in ("n_docs", "total", "size", "df")
    )
    return n_docs * total - size * df


def _rank_top_terms(
    counts: DataFrame, score: Column, score_col: str, n: int
) -> DataFrame:
    order = [round_score(score_col, SCORE_DECIMALS).desc(), col("term")]
    ranked = top_n_per_group(
        counts.withColumn(score_col, score), "category", order, n, "term_rank"
    )
    return ranked.select("category", "term_rank", "term", "n_docs", score_col)
