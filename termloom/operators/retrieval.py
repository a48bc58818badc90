"""Keyword search over a document-term matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from termloom.functions.bags import to_cells
from termloom.operators import encoding
from termloom.operators.analyzers import DEFAULT, Analyzer, tokenize
from termloom.operators.weighting import (
    TIE_DECIMALS,
    fit_transform_tfidf,
    explode_weights,
)
from termloom.scaling.lookup import Lookup
from termloom.scaling.ranking import round_score, top_n_per_group
from termloom.scaling.workspace import materialize, materialize_as_table


def search(
    matrix: DataFrame,
    queries: DataFrame,
    ids: Lookup,
    n: int = 10,
    analyzer: Analyzer = DEFAULT,
) -> DataFrame:
    """Rank the top ``n`` documents by TF-IDF cosine similarity to each ``(search_id, text)`` query.

    Out-of-vocabulary terms are ignored. All queries are scored in one pass, and only cells matching
    a query term are shuffled, after partial aggregation by query and document.

    Spark starts a Python worker for each vectorized step of a task. The matrix and the queries are
    materialized between these steps, so each core needs one worker and the matrix is computed once.
    """
    model, documents = fit_transform_tfidf(
        materialize_as_table(matrix.select("doc_id", "cells"))
    )
    query_tokens = tokenize(
        queries.select(col("search_id").alias("doc_id"), "text"), analyzer, "text"
    )
    query_bags = encoding.to_bags(materialize(encoding.encode(query_tokens, ids)))
    query_matrix = materialize(
        query_bags.select("doc_id", to_cells("pairs").alias("cells"))
    )
    cells = explode_weights(model.weigh(query_matrix))
    query_weights = cells.select("doc_id", "term_id", "weight").toDF(
        "search_id", "term_id", "wanted"
    )
    scores = (
        Lookup(query_weights.filter(col("wanted") > 0), "term_id")
        .join(explode_weights(documents))
        .groupBy("search_id", "doc_id")
        .agg(F.sum(col("wanted") * col("weight")).alias("similarity"))
    )
    order = [round_score("similarity", TIE_DECIMALS).desc(), "doc_id"]
    top_matches = top_n_per_group(scores, "search_id", order, n, "doc_rank")
    return top_matches.select("search_id", "doc_rank", "doc_id", "similarity")
