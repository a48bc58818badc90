"""DuckDB SQL for the deterministic models."""

from termloom.queries.features_sql import SAVED_VOCABULARY
from termloom.queries.matrices_sql import (
    DOCUMENTS,
    EXAMPLES,
    POSITIVE_CELLS,
    TFIDF_WEIGHTS,
)


def nearest_centroids(vectors_table: str, centroids_table: str) -> str:
    """Build SQL that assigns each document to its nearest centroid by cosine similarity.

    Both tables hold weights by ``term_id``. The query returns ``(doc_id, cluster_id, similarity)``.
    """
    return f"""
    WITH units AS (
        SELECT cluster_id, term_id,
            weight / sqrt(sum(weight ^ 2) OVER (PARTITION BY cluster_id)) AS unit
        FROM {centroids_table} WHERE weight <> 0),
    products AS (
        SELECT doc_id, cluster_id, weight * unit AS product
        FROM {vectors_table} JOIN units USING (term_id)
        UNION ALL
        SELECT doc_id, unnest((SELECT list(cluster_id) FROM start_centroids)), 0
        FROM (SELECT DISTINCT doc_id FROM {vectors_table})),
    best AS (
        SELECT doc_id, cluster_id, sum(product) AS cosine FROM products GROUP BY doc_id, cluster_id
        QUALIFY cosine >= max(cosine) OVER (PARTITION BY doc_id) - 1e-12)
    SELECT doc_id, min(cluster_id) AS cluster_id, arg_min(cosine, cluster_id) AS similarity
    FROM best GROUP BY doc_id"""


def moved(step: int) -> str:
    """Build the ``centroids_N`` and ``members_N`` CTEs for one k-means iteration."""
    return f"""
    centroids_{step} AS MATERIALIZED (
        SELECT cluster_id, term_id, sum(weight) AS weight
        FROM members_{step - 1} JOIN vectors USING (doc_id) GROUP BY ALL
        UNION ALL
        FROM centroids_{step - 1} ANTI JOIN members_{step - 1} USING (cluster_id)),
    members_{step} AS MATERIALIZED ({nearest_centroids("vectors", f"centroids_{step}")})"""


START_CENTROIDS = """
    SELECT cluster_id, generate_subscripts(vec, 1) - 1 AS term_id, unnest(vec) AS weight
    FROM start_centroids"""

CLUSTER_TABLES = f"""
    WITH vectors AS MATERIALIZED (FROM ({TFIDF_WEIGHTS}) WHERE weight > 0),
    centroids_0 AS MATERIALIZED (FROM ({START_CENTROIDS}) WHERE weight <> 0),
    members_0 AS MATERIALIZED ({nearest_centroids("vectors", "centroids_0")}),
    members AS (
        SELECT doc_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS n_docs
        FROM members_0),
    means AS (
        SELECT cluster_id, term_id, sum(weight) / n_docs AS mean_weight, n_docs
        FROM members JOIN vectors USING (doc_id) GROUP BY cluster_id, term_id, n_docs)"""

ASSIGNMENTS = (
    f"{CLUSTER_TABLES} SELECT * FROM ({DOCUMENTS}) LEFT JOIN members_0 USING (doc_id)"
)

REFINED_ASSIGNMENTS = f"""
    {CLUSTER_TABLES}, {", ".join(map(moved, range(1, 11)))}
    SELECT * FROM ({DOCUMENTS}) LEFT JOIN members_10 USING (doc_id)"""

CLUSTER_TOP_TERMS = f"""
    {CLUSTER_TABLES}
    SELECT cluster_id,
        (row_number() OVER (
            PARTITION BY cluster_id ORDER BY round(mean_weight, 9) DESC, term_id))::INT
            AS term_rank,
        term_id, term, mean_weight, n_docs
    FROM means LEFT JOIN ({SAVED_VOCABULARY}) USING (term_id) QUALIFY term_rank <= 10"""

CLUSTER_EXEMPLARS = f"""
    {CLUSTER_TABLES},
    directions AS (
        SELECT *, mean_weight / sqrt(sum(mean_weight ^ 2) OVER (PARTITION BY cluster_id)) AS unit
        FROM means),
    scored AS (
        SELECT cluster_id, doc_id, sum(weight * unit) AS similarity
        FROM members JOIN vectors USING (doc_id) JOIN directions USING (cluster_id, term_id)
        GROUP BY ALL)
    SELECT cluster_id,
        (row_number() OVER (
            PARTITION BY cluster_id ORDER BY round(similarity, 9) DESC, doc_id))::INT AS doc_rank,
        doc_id, similarity
    FROM scored QUALIFY doc_rank <= 5"""

CLUSTER_CATEGORY_AGREEMENT = f"""
    {CLUSTER_TABLES},
    observed AS (
        SELECT cluster_id, category, count(*) OVER () AS total,
            count(*) OVER (PARTITION BY cluster_id) AS in_cluster,
            count(*) OVER (PARTITION BY category) AS in_category,
            count(*) OVER (PARTITION BY cluster_id, category) AS in_both
        FROM members JOIN ({EXAMPLES}) USING (doc_id)),
    judged AS (SELECT *, max(in_both) OVER (PARTITION BY cluster_id) AS commonest FROM observed)
    SELECT count(*) AS n_observations, count(DISTINCT cluster_id) AS n_clusters,
        count(DISTINCT category) AS n_categories, avg(commonest / in_cluster) AS purity,
        avg(ln(in_both * total / (in_cluster * in_category)))
            / greatest(avg(ln(total / in_cluster) + ln(total / in_category)) / 2, 1e-300) AS nmi
    FROM judged"""

NAIVE_BAYES_CTES = f"""
    WITH cells AS MATERIALIZED ({POSITIVE_CELLS}),
    examples AS MATERIALIZED ({EXAMPLES}),
    counts AS (
        SELECT category, term_id, sum(tf) AS n
        FROM examples JOIN cells USING (doc_id) GROUP BY ALL),
    priors AS (
        SELECT category, count(*) AS size, ln(size / (SELECT count(*) FROM examples)) AS log_prior,
            (SELECT coalesce(sum(n), 0) FROM counts WHERE counts.category = examples.category)
                + (SELECT count(DISTINCT term_id) FROM cells) AS smoothed_total
        FROM examples GROUP BY category),
    choices AS (
        SELECT doc_id, unnest((SELECT list(category) FROM priors)) AS category
        FROM ({DOCUMENTS}))"""

NAIVE_BAYES_PREDICTIONS = f"""
    {NAIVE_BAYES_CTES},
    best AS (
        SELECT doc_id, category,
            log_prior + coalesce(sum(tf * ln((coalesce(n, 0) + 1) / smoothed_total)), 0) AS score
        FROM choices JOIN priors USING (category) LEFT JOIN cells USING (doc_id)
        LEFT JOIN counts USING (category, term_id) GROUP BY doc_id, category, log_prior
        QUALIFY score >= max(score) OVER (PARTITION BY doc_id) - 1e-9)
    SELECT doc_id, min(category) AS category, arg_min(score, category) AS log_score,
        doc_id IN (SELECT doc_id FROM examples) AS labelled
    FROM ({DOCUMENTS}) LEFT JOIN best USING (doc_id) GROUP BY doc_id"""

HELD_OUT_PREDICTIONS = f"""
    {NAIVE_BAYES_CTES},
    marked AS (
        SELECT doc_id, category, (examples.doc_id IS NOT NULL)::INT AS own
        FROM choices LEFT JOIN examples USING (doc_id, category)),
    sized AS (SELECT *, sum(tf) OVER (PARTITION BY doc_id) AS n_tokens FROM cells),
    best AS (
        SELECT doc_id, category, own, ln(size - own) + coalesce(sum(
            tf * ln((coalesce(n, 0) + 1 - own * tf) / (smoothed_total - own * n_tokens))
        ), 0) AS score
        FROM marked JOIN priors USING (category) LEFT JOIN sized USING (doc_id)
        LEFT JOIN counts USING (category, term_id)
        WHERE size > own GROUP BY doc_id, category, own, size
        QUALIFY score >= max(score) OVER (PARTITION BY doc_id) - 1e-9)
    SELECT doc_id, min(category) AS category, arg_min(own, category) = 1 AS agrees
    FROM (SELECT DISTINCT doc_id FROM examples) LEFT JOIN best USING (doc_id) GROUP BY doc_id"""
