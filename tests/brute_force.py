"""Single-node NumPy validators for jobs whose results cannot be checked exactly with SQL.

Each validator takes the job's result as a pandas DataFrame and the job's input data directory.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from termloom.functions.text import STOP_WORDS
from termloom.queries import (
    changes,
    dumps_sql,
    matrices,
    matrices_sql,
    models,
    models_sql,
    text,
)
from termloom.queries.features_sql import SAVED_VOCABULARY, encoded
from termloom.queries.records_sql import TOP_CATEGORIES
from termloom.queries.text_sql import (
    PAGE_TOKENS,
    count_term_frequencies,
    build_analyzer_variants,
)
from tests.helpers import run_sql


def sql(data_dir, statement):
    return run_sql(data_dir, statement).to_pandas()


@dataclass
class Dense:
    """Dense TF-IDF matrix with rows sorted by document id and columns sorted by term id."""

    ids: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, data_dir, bags_sql=matrices_sql.LAST_BAGS):
        rows = run_sql(
            data_dir, f"SELECT doc_id, pairs FROM ({bags_sql}) ORDER BY doc_id"
        )
        pairs = [
            list(zip(p[::2], p[1::2])) if p else [] for p in rows["pairs"].to_pylist()
        ]
        terms = sorted({term for bag in pairs for term, _ in bag})
        term_index = {term: j for j, term in enumerate(terms)}
        counts = np.zeros((len(pairs), len(terms)))
        for i, bag in enumerate(pairs):
            for term, count in bag:
                counts[i, term_index[term]] += count
        is_present = (counts > 0).any(axis=0)
        counts = counts[:, is_present].clip(0)
        vectors = counts * np.log(len(counts) / (counts > 0).sum(axis=0))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-300)
        return cls(
            rows["doc_id"].to_numpy(), np.array(terms)[is_present], counts, vectors
        )

    @property
    def nonzero_ids(self):
        return self.ids[self.vectors.any(axis=1)].tolist()

    def rows(self, ids):
        return self.vectors[self.ids.searchsorted(ids)]


def squared_distances_to_centroids(points, labels):
    """Return each point's squared distance to its assigned centroid and to the nearest centroid."""
    clusters, assignments = np.unique(labels, return_inverse=True)
    centroids = (
        points[assignments == cluster].mean(axis=0) for cluster in range(len(clusters))
    )
    offsets = (points - centroid for centroid in centroids)
    distances = np.column_stack(
        [np.einsum("ij,ij->i", offset, offset) for offset in offsets]
    )
    return distances[np.arange(len(points)), assignments], distances.min(axis=1)


def assert_explains_variance(points, labels, k):
    """Assert that explained variance is at least 75% of a baseline seeded by the first k points."""
    total_sse = squared_distances_to_centroids(points, np.zeros(len(points)))[0].sum()
    baseline_sse = squared_distances_to_centroids(
        points, (points @ points[:k].T).argmax(axis=1)
    )[0].sum()
    assert (
        total_sse - squared_distances_to_centroids(points, labels)[0].sum()
        >= 0.75 * (total_sse - baseline_sse) - 1e-9
    )


def assert_converged(points, labels, min_fraction):
    assigned_distances, nearest_distances = squared_distances_to_centroids(
        points, labels
    )
    assert np.mean(assigned_distances <= nearest_distances + 1e-9) >= min_fraction
    return assigned_distances


def assert_valid_clustering(tfidf, found, k):
    found = found.dropna(subset="cluster_id").sort_values("doc_id")
    assert found["doc_id"].tolist() == tfidf.nonzero_ids
    if found.empty:
        return
    assert found["cluster_id"].between(0, k - 1).all()
    points = tfidf.rows(found["doc_id"])
    assigned_distances = assert_converged(points, found["cluster_id"], 0.98)
    assert_explains_variance(points, found["cluster_id"], k)
    if "distance" in found:
        np.testing.assert_allclose(found["distance"], assigned_distances, atol=1e-9)


def purity(cluster_ids, labels):
    return labels.groupby(cluster_ids).agg(
        lambda x: x.value_counts().max()
    ).sum() / len(labels)


def check_cluster_documents(found, data_dir):
    tfidf = Dense.of(data_dir)
    assert set(found["k"]) == {5, 10, 20, 40}
    for k, run in found.groupby("k"):
        assert_valid_clustering(tfidf, run, k)


def check_cluster_dump_pages(found, data_dir):
    tfidf = Dense.of(
        data_dir, dumps_sql.last_pages(dumps_sql.VARIANT_TOKENS["stemStop"])
    )
    found = found.sort_values("doc_id")
    assert found["doc_id"].tolist() == tfidf.ids.tolist()
    assert found["n_terms"].tolist() == (tfidf.counts > 0).sum(axis=1).tolist()
    assert_valid_clustering(tfidf, found, 20)


def check_compare_analyzer_clusters(found, data_dir):
    top_categories = sql(data_dir, f"{TOP_CATEGORIES} ORDER BY record_id")
    for variant, tokens in build_analyzer_variants(PAGE_TOKENS).items():
        run = found[found["variant"] == variant].sort_values("record_id")
        assert run["top_category"].tolist() == top_categories["top_category"].tolist()
        bags_sql = f"SELECT record_id AS doc_id, bag AS pairs FROM ({encoded(tokens)})"
        assert_valid_clustering(
            Dense.of(data_dir, bags_sql),
            run.rename(columns={"record_id": "doc_id"}),
            20,
        )
        labeled = run.dropna(subset=["cluster_id", "top_category"])
        expected = (
            purity(labeled["cluster_id"], labeled["top_category"])
            if len(labeled)
            else np.nan
        )
        np.testing.assert_allclose(run["purity"], expected)


def check_cluster_hierarchy(found, data_dir):
    tfidf = Dense.of(data_dir)
    found = found.sort_values("doc_id")
    assert found["doc_id"].tolist() == tfidf.nonzero_ids
    points = tfidf.rows(found["doc_id"])
    paths = found["path"]
    assert paths.str.fullmatch("[01]{0,4}").all()
    for node in {path[:depth] for path in paths for depth in range(4)}:
        in_subtree = paths.str.startswith(node).to_numpy()
        branches = paths[in_subtree].str[len(node) : len(node) + 1]
        all_identical = np.ptp(points[in_subtree], axis=0).max() <= 1e-9
        assert set(branches) == ({""} if all_identical else {"0", "1"})
        assert_converged(points[in_subtree], branches, 0.95)
    assert_explains_variance(points, paths, 8)
    np.testing.assert_allclose(
        found["distance"], squared_distances_to_centroids(points, paths)[0], atol=1e-9
    )


def check_kmeans_dense_vectors(found, data_dir):
    vectors = sql(data_dir, "FROM dense_vectors ORDER BY vec_id")
    is_valid = [
        v is not None and len(v) == 8 and np.isfinite(v).all() for v in vectors["vec"]
    ]
    found = found.sort_values("vec_id")
    assert found["vec_id"].tolist() == vectors["vec_id"].tolist()
    assert found["usable"].tolist() == found["cluster_id"].notna().tolist() == is_valid
    points = np.stack(vectors["vec"][is_valid].tolist())
    found = found[is_valid]
    assert found["cluster_id"].between(0, 9).all()
    assigned_distances = assert_converged(points, found["cluster_id"], 0.98)
    np.testing.assert_allclose(found["distance"], assigned_distances, atol=1e-9)
    baseline_labels = ((points[:, None] - points[:10]) ** 2).sum(axis=2).argmin(axis=1)
    assert (
        assigned_distances.sum()
        <= 1.1 * squared_distances_to_centroids(points, baseline_labels)[0].sum()
    )
    assert len(set(zip(map(tuple, points), found["cluster_id"]))) == len(
        set(map(tuple, points))
    )


def check_cluster_silhouette(found, data_dir):
    members = sql(
        data_dir, f"FROM ({models_sql.ASSIGNMENTS}) WHERE cluster_id IS NOT NULL"
    )
    points = Dense.of(data_dir).rows(members["doc_id"])
    labels = members["cluster_id"].to_numpy()

    def silhouette_score(distances, label):
        in_cluster = labels == label
        other_means = [
            distances[labels == other].mean()
            for other in set(found["cluster_id"]) - {label}
        ]
        if in_cluster.sum() == 1 or not other_means:
            return 0.0
        a = distances[in_cluster].sum() / (in_cluster.sum() - 1)
        b = min(other_means)
        return (b - a) / max(a, b) if max(a, b) >= 1e-12 else 0.0

    members["silhouette"] = list(map(silhouette_score, 1 - points @ points.T, labels))
    expected = (
        members.groupby("cluster_id")["silhouette"].agg(["size", "mean"]).reset_index()
    )
    np.testing.assert_allclose(
        found.sort_values("cluster_id"), expected, rtol=0, atol=1e-9
    )


def check_nearest_documents(found, data_dir):
    tfidf = Dense.of(data_dir)
    similarities = tfidf.vectors @ tfidf.vectors.T
    np.fill_diagonal(similarities, 0)
    pair_indices = tuple(
        tfidf.ids.searchsorted(found[name]) for name in ("doc_id", "neighbor_id")
    )
    assert (found["similarity"] > 0).all()
    assert not found.duplicated(["doc_id", "neighbor_id"]).any()
    np.testing.assert_allclose(
        found["similarity"], similarities[pair_indices], atol=1e-12
    )
    found = found.assign(key=-found["similarity"].round(9)).sort_values(
        ["key", "neighbor_id"]
    )
    assert (found.groupby("doc_id").cumcount() + 1 == found["neighbor_rank"]).all()
    assert found["neighbor_rank"].max() <= 10
    assert found["similarity"].sum() >= 0.9 * np.sort(similarities)[:, -10:].sum()


def check_project_documents(found, data_dir):
    def pairwise_squared_distances(points):
        gram = points @ points.T
        return gram.diagonal()[:, None] - 2 * gram + gram.diagonal()

    tfidf = Dense.of(data_dir)
    found = found.sort_values("doc_id")
    projected = np.stack(found["vec"].tolist())
    assert found["doc_id"].tolist() == tfidf.ids.tolist()
    assert projected.shape[1] == 128
    assert not projected[~tfidf.vectors.any(axis=1)].any()
    before = pairwise_squared_distances(tfidf.vectors)
    after = pairwise_squared_distances(projected)
    is_distinct = before > 1e-12
    assert np.mean(np.abs(after[is_distinct] / before[is_distinct] - 1) <= 0.35) >= 0.95
    assert np.abs(after[~is_distinct]).max() < 1e-12


def check_latent_semantic_terms(found, data_dir):
    tfidf = Dense.of(data_dir)
    loadings = found.pivot(index="term_id", columns="component", values="loading")
    singular_values = found.groupby("component")["singular_value"].first().to_numpy()
    eigenvalues = np.linalg.eigvalsh(tfidf.vectors @ tfidf.vectors.T)[::-1][:10]
    assert loadings.index.tolist() == tfidf.terms.tolist()
    assert loadings.columns.tolist() == list(range(1, len(singular_values) + 1))
    assert (np.diff(singular_values) <= 0).all()
    np.testing.assert_allclose(
        loadings.T @ loadings, np.eye(len(singular_values)), atol=1e-9
    )
    np.testing.assert_allclose(
        np.linalg.norm(tfidf.vectors @ loadings.values, axis=0), singular_values
    )
    np.testing.assert_allclose(
        singular_values, np.sqrt(eigenvalues[eigenvalues > 1e-10]), rtol=0.02
    )


def check_linear_category_model(found, data_dir):
    tfidf = Dense.of(data_dir)
    examples = sql(data_dir, matrices_sql.EXAMPLES)
    categories, labels = np.unique(examples["category"], return_inverse=True)
    features = tfidf.rows(examples["doc_id"])
    targets = np.eye(len(categories))[labels]

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)

    # Batch gradient descent in dual form: the weights are a linear combination of the examples.
    kernel = features @ features.T
    dual_coefs = np.zeros_like(targets)
    intercepts = np.zeros(len(categories))
    step_size = 1 / (np.linalg.norm(kernel) / len(kernel) + 0.001)
    gradient = np.ones(1)
    while np.abs(gradient).sum() > 1e-7:
        errors = (softmax(kernel @ dual_coefs + intercepts) - targets) / len(targets)
        gradient = errors + 0.001 * dual_coefs
        dual_coefs = dual_coefs - step_size * gradient
        intercepts = intercepts - 2 * errors.sum(axis=0)
    reference_probs = softmax(tfidf.vectors @ (features.T @ dual_coefs) + intercepts)

    found = found.sort_values("doc_id")
    assert found["doc_id"].tolist() == tfidf.ids.tolist()
    assert (found["labelled"] == found["doc_id"].isin(examples["doc_id"])).all()
    expected_probs = reference_probs[
        np.arange(len(reference_probs)), categories.searchsorted(found["category"])
    ]
    assert (expected_probs >= reference_probs.max(axis=1) - 0.02).all()
    np.testing.assert_allclose(found["probability"], expected_probs, rtol=0, atol=0.02)


def check_topic_model(found, data_dir):
    topic_terms = found[found["kind"] == "term"]
    doc_topics = found[found["kind"] == "document"]
    mixtures = doc_topics.pivot(index="doc_id", columns="topic_id", values="weight")
    assert mixtures.index.tolist() == sorted(
        sql(data_dir, matrices_sql.DOCUMENTS)["doc_id"]
    )
    assert (
        mixtures.columns.tolist()
        == sorted(set(topic_terms["topic_id"]))
        == list(range(20))
    )
    np.testing.assert_allclose(mixtures.sum(axis=1), 1)
    np.testing.assert_allclose(topic_terms.groupby("topic_id")["weight"].sum(), 1)
    assert (
        topic_terms.sort_values("term_rank")
        .groupby("topic_id")["weight"]
        .diff()
        .dropna()
        <= 0
    ).all()
    assert (found["weight"] > 0).all()
    assert set(topic_terms["term"]) <= set(
        sql(data_dir, SAVED_VOCABULARY)["term"]
    ) - set(STOP_WORDS)


def check_term_vectors(found, data_dir):
    corpus_term_ids = set(sql(data_dir, matrices_sql.TERM_COUNTS)["term_id"])
    assert found["term_id"].is_unique
    assert set(found["term_id"]) <= corpus_term_ids
    assert len(found) >= 0.99 * len(corpus_term_ids)
    np.testing.assert_allclose(
        np.linalg.norm(np.stack(found["vec"].tolist()), axis=1), 1
    )


def check_term_clusters(found, data_dir):
    embeddings = (
        models.term_vectors(SparkSession.active(), data_dir)
        .toArrow()
        .sort_by("term_id")
    )
    found = found.sort_values("term_id")
    assert found["term_id"].tolist() == embeddings["term_id"].to_pylist()
    assigned_distances = assert_converged(
        np.array(embeddings["vec"].to_pylist()), found["cluster_id"], 0.98
    )
    np.testing.assert_allclose(found["distance"], assigned_distances, atol=1e-6)


def check_stream_cluster_refit(found, data_dir):
    tfidf = Dense.of(data_dir)
    initial_assignments = sql(data_dir, models_sql.ASSIGNMENTS)
    weights = found.pivot(
        index="term_id", columns="cluster_id", values="weight"
    ).fillna(0)
    centroids = (
        (weights / np.linalg.norm(weights, axis=0))
        .reindex(tfidf.terms, fill_value=0)
        .values
    )
    assert (tfidf.vectors @ centroids).max(axis=1).sum() > initial_assignments[
        "similarity"
    ].sum()
    n_assigned_docs = found.groupby("cluster_id")["n_docs"].first().sum()
    assert n_assigned_docs == len(tfidf.nonzero_ids)


def check_distinct_terms(found, data_dir):
    exact_counts_sql = f"""
        SELECT if(grouping(file_name) = 1, 'all', 'file') AS scope, coalesce(file_name, '') AS name,
            count(*), sum(len(tokens))::BIGINT, len(list_distinct(flatten(list(tokens)))) AS n_terms
        FROM ({PAGE_TOKENS}) GROUP BY ROLLUP (file_name) ORDER BY scope, name"""
    expected = sql(data_dir, exact_counts_sql)
    found = found.sort_values(["scope", "file_name"])
    assert found.values[:, :4].tolist() == expected.values[:, :4].tolist()
    exact_counts = expected["n_terms"].to_numpy()
    assert (
        abs(found["approx_terms"] - exact_counts)
        <= np.maximum(0.05 * exact_counts, 2 * (exact_counts > 0))
    ).all()


def check_frequent_terms(found, data_dir):
    counts = sql(data_dir, count_term_frequencies(PAGE_TOKENS)).set_index("term")[
        "n_occurrences"
    ]
    relative_freqs = counts / counts.sum()
    assert set(relative_freqs[relative_freqs >= 0.001].index) <= set(found["term"])
    assert found["term"].is_unique
    assert (relative_freqs[found["term"]] >= 0.0008).all()
    assert (found["n_tokens"] == counts.sum()).all()
    errors = abs(found["approx_count"] - counts[found["term"]].values)
    assert (errors <= 0.0002 * counts.sum()).all()
    assert (found["is_stop_word"] == found["term"].isin(STOP_WORDS)).all()


def check_length_quantiles(found, data_dir):
    docs = [
        ids or []
        for ids in run_sql(data_dir, "FROM encoded_docs")["term_ids"].to_pylist()
    ]
    lengths = {
        "tokens": np.array([*map(len, docs)]),
        "terms": np.array([len({*doc}) for doc in docs]),
    }
    assert len(found) == len(set(zip(found["measure"], found["percent"]))) == 12
    for measure, percent, value, n_docs in found.itertuples(index=False):
        assert n_docs == len(docs)
        assert value in lengths[measure]
        assert 100 * np.mean(lengths[measure] <= value) >= percent - 0.5
        assert 100 * np.mean(lengths[measure] < value) <= percent + 0.5


QUERY_VALIDATORS = {
    text.approx_distinct_terms: check_distinct_terms,
    text.approx_frequent_terms: check_frequent_terms,
    matrices.approx_length_quantiles: check_length_quantiles,
    models.cluster_documents: check_cluster_documents,
    models.cluster_dump_pages: check_cluster_dump_pages,
    models.compare_analyzer_clusters: check_compare_analyzer_clusters,
    models.cluster_hierarchy: check_cluster_hierarchy,
    models.kmeans_dense_vectors: check_kmeans_dense_vectors,
    models.cluster_silhouette: check_cluster_silhouette,
    models.approx_nearest_documents: check_nearest_documents,
    models.project_documents: check_project_documents,
    models.latent_semantic_terms: check_latent_semantic_terms,
    models.linear_category_model: check_linear_category_model,
    models.topic_model: check_topic_model,
    models.term_vectors: check_term_vectors,
    models.term_clusters: check_term_clusters,
    changes.stream_cluster_refit: check_stream_cluster_refit,
}
