"""Test job results and persisted output against hand-computed values for a small synthetic corpus."""

from math import log, sqrt

import numpy as np
import pytest

from termloom.queries import changes, features, matrices, models, records, text
from termloom.sources import stores
from tests.awkward import write_tables
from tests.brute_force import Dense
from tests.helpers import read_text_output, collect_sorted

MAY_TIMESTAMP = "<timestamp>2011-05-01T00:00:00Z</timestamp>"
# 53 records. The tokens of the first are 1, al, 2011-05-01t00, 00, 00z, cat, runs, a and b.
RECORDS = [
    f"<id>1</id><username>Al</username>{MAY_TIMESTAMP} cat runs [[Category:A]] [[Category:B]]",
    "<id>1</id> running [[Category:A|k]] [[Category:A]]",
    *["the cats"] * 51,
]
DICTIONARY = ["0\tthe\t90", "1\tcat\t80", "2\tcats\t70", "3\tdog\t60"]
# Four documents. Terms 1 and 3 each appear in two of them, so both have an IDF of ln 2.
BAGS = [
    (10, "f", 0, [1, 1, 1, 1, 9, 0, 5]),
    (10, "f", 1, [1, 3, 3, 4]),
    (11, "f", 2, [1, 2]),
    (12, "f", 3, [3, 1]),
    (13, "f", 4, None),
]
TABLES = {
    "page_records": [(i, "f", record) for i, record in enumerate(RECORDS)],
    "page_updates": [(7, None, "<id>5</id> cat dog dog newt")] * 2
    + [(8, None, "<id>6</id> the")],
    "dictionary_lines": [(line,) for line in DICTIONARY],
    "encoded_docs": [(0, 1, [1, 2, 1, 2, 1, 2]), (1, 1, [1, 7]), (2, 2, None)],
    "stored_bags": BAGS,
    "doc_categories": [(10, "x"), (11, "x"), (12, "y"), (13, "y"), (13, None)],
    "start_centroids": [(0, [0.0, 1.0]), (1, [0.0, 0.0, 0.0, 2.0])],
}
ENTROPY = log(3) - 2 / 3 * log(2)
RARE_TERMS = ["00", "00z", "2011-05-01t00", "al", "b", "k"]

EXPECTED = {
    records.author_activity: [("", "", 52, 1, 107, 6), ("Al", "2011-05", 1, 1, 9, 9)],
    records.category_sizes: [("A", 2, 1, 1), ("B", 1, 1, 1)],
    records.category_top_terms: [
        ("A", 1, "1", 2, 2 * log(26.5)),
        ("A", 2, "run", 2, 2 * log(26.5)),
    ],
    records.category_cooccurrence: [("A", "B", 1, 0.5)],
    text.compare_analyzers: [
        ("default", 116, 13, 2, 102, 102, 2),
        ("stem", 116, 11, 2, 103, 103, 1),
        ("stemStop", 62, 9, 1, 52, 52, 1),
        ("stop", 62, 11, 1, 51, 51, 2),
    ],
    text.stem_groups: [
        *((term, 1, term, term, 1) for term in RARE_TERMS),
        ("1", 1, "1", "1", 2),
        ("a", 1, "a", "a", 2),
        ("cat", 2, "cat cats", "cats", 52),
        ("run", 2, "running runs", "running", 2),
        ("the", 1, "the", "the", 51),
    ],
    text.min_df_sweep: [
        (0, 13, 115, 116, 0),
        (1, 4, 106, 107, 0),
        *((threshold, 2, 102, 102, 2) for threshold in (5, 10, 50)),
        *((threshold, 0, 0, 0, 53) for threshold in (100, 500, 1000)),
    ],
    features.vocabulary_drift: [
        ("cat", "gone", 1, None, 80, 1),
        ("cats", "kept", 2, 0, 70, 51),
        ("dog", "gone", 3, None, 60, 0),
        ("the", "kept", 0, 1, 90, 51),
    ],
    features.df_by_term_id: [
        (0, "the", 90, 0),
        (1, "cat", 80, 2),
        (2, "cats", 70, 1),
        (3, "dog", 60, 0),
        (7, None, None, 1),
    ],
    features.drop_unknown_tokens: [
        (0, "cat", 1, 8, 1 / 9),
        (1, "", 0, 5, 0),
        *((i, "the cats", 2, 0, 1) for i in range(2, 53)),
    ],
    matrices.select_terms: [("x", 1, 1, 2, 4)],
    matrices.term_cooccurrence: [(1, 2, 5, log(2))],
    matrices.validate_stored_bags: [
        ("f", 0, 10, False, True, 1, 1, 1),
        ("f", 4, 13, True, False, 0, 0, 0),
    ],
    matrices.inverted_index: [(1, 0, "10:3 11:2", 2, 2), (3, 0, "10:4 12:1", 2, 2)],
    models.cluster_exemplars: [
        (0, 1, 11, 1),
        (1, 1, 10, sqrt(0.9)),
        (1, 2, 12, sqrt(0.9)),
    ],
    models.cluster_category_agreement: [
        (3, 2, 2, 2 / 3, (2 * ENTROPY - log(3)) / ENTROPY)
    ],
    models.held_out_categories: [
        (10, "y", False),
        (11, "y", False),
        (12, "x", False),
        (13, "x", False),
    ],
    changes.stream_cluster_assignment: [(7, 5, 1, 2 / sqrt(5)), (8, 6, None, None)],
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tiny"), TABLES)


def assert_rows_approx_equal(actual_df, expected):
    assert collect_sorted(actual_df) == [pytest.approx(row) for row in sorted(expected)]


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, tiny_dir, job):
    assert_rows_approx_equal(job(spark, tiny_dir), EXPECTED[job])


def test_search_ignores_case_term_order_and_unknown_terms(spark, tiny_dir):
    result_df = matrices.search_documents(
        spark, tiny_dir, ["newt the", "DOG newt", "dog cat"]
    )
    two_term_hits = [
        (3, 1, 10, 1.4 / sqrt(2)),
        (3, 2, 11, sqrt(0.5)),
        (3, 3, 12, sqrt(0.5)),
    ]
    assert_rows_approx_equal(
        result_df, [(2, 1, 12, 1), (2, 2, 10, 0.8), *two_term_hits]
    )


def test_resolves_redirect_chains_and_flags_broken_links_and_loops(spark, tmp_path):
    pages = [("Step 0", ""), *((f"Step {i}", f"Step {i - 1}") for i in range(1, 12))]
    pages += [
        ("Step 0", "Lost"),
        ("Lost", "step 0"),
        ("Ring", "Ring"),
        ("Tail", "Ring"),
    ]
    rows = [
        (
            i,
            "f",
            f"<title>{title}</title><id>{i}</id>"
            + (target and f"#REDIRECT [[{target}]]"),
        )
        for i, (title, target) in enumerate(pages)
    ]
    data_dir = write_tables(tmp_path, {"page_records": rows})
    result_df = records.resolve_redirects(spark, data_dir, f"{tmp_path}/out").drop(
        "title"
    )
    assert collect_sorted(result_df) == [
        (0, "article", 0, 0, 11),
        *((i, "resolved", 0, i, 0) for i in range(1, 12)),
        *((i, "broken" if i < 14 else "loop", None, None, 0) for i in range(12, 16)),
    ]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out/articles")) == rows[:1]


@pytest.mark.parametrize(
    ("job", "dictionary", "pairs"),
    [
        (matrices.recode_matrix, "0\tcat\t51\n1\tcats\t51\n", [0, 2, 1, 3]),
        (matrices.stem_matrix, "0\tcat\t51\n", [0, 5]),
        (matrices.migrate_bags, "0\tcats\t51\n1\tthe\t51\n", [0, 3, 1, 1]),
    ],
)
def test_writes_recoded_bags_and_dictionary(spark, tmp_path, job, dictionary, pairs):
    bags = [(i, "f", i, [0, 1, 1, 2, 2, 3] if i else [3, 1]) for i in range(52)]
    result_df = job(
        spark,
        write_tables(tmp_path, {**TABLES, "stored_bags": bags}),
        f"{tmp_path}/out",
    )
    store = stores.FeatureFolder(f"{tmp_path}/out")
    expected = [(i, pairs if i else []) for i in range(52)]
    assert read_text_output(store.dictionary) == dictionary
    assert (
        collect_sorted(stores.read_bags(spark, store.bags), "doc_id", "pairs")
        == expected
    )
    assert collect_sorted(result_df) == [
        (i, " ".join(map(str, bag)), len(bag) // 2) for i, bag in expected
    ]


def test_writes_terms_sorted_by_document_frequency(spark, tiny_dir, tmp_path):
    text.terms_by_frequency(spark, tiny_dir, str(tmp_path))
    rare_lines = "".join(
        f"{term}\t1\n" for term in sorted([*RARE_TERMS, "cat", "running", "runs"])
    )
    assert (
        read_text_output(tmp_path / "term-df.txt")
        == f"cats\t51\nthe\t51\n1\t2\na\t2\n{rare_lines}"
    )


def test_compaction_keeps_latest_bag_per_document(spark, tiny_dir, tmp_path):
    matrices.last_bag_per_doc(spark, tiny_dir, str(tmp_path))
    assert (
        collect_sorted(spark.read.parquet(stores.FeatureFolder(str(tmp_path)).bags))
        == BAGS[1:]
    )


def test_stored_coordinates_equal_vectors_projected_onto_loadings(
    spark, tiny_dir, tmp_path
):
    result_pdf = models.latent_semantic_terms(spark, tiny_dir, str(tmp_path)).toPandas()
    loadings = result_pdf.pivot(
        index="term_id", columns="component", values="loading"
    ).values
    coordinates = [
        vec for _, vec in collect_sorted(spark.read.parquet(f"{tmp_path}/coordinates"))
    ]
    np.testing.assert_allclose(
        coordinates, [[0.6, 0.8], [1, 0], [0, 1], [0, 0]] @ loadings, atol=1e-12
    )


def test_stored_centroids_and_costs_match_cluster_assignments(
    spark, awkward_dir, tmp_path
):
    result_pdf = models.cluster_documents(spark, awkward_dir, str(tmp_path)).toPandas()
    tfidf = Dense.of(awkward_dir)
    centroids_pdf = spark.read.parquet(f"{tmp_path}/centroids").toPandas()
    centroids = centroids_pdf.pivot(
        index=["k", "cluster_id"], columns="term_id", values="weight"
    )
    clusters = result_pdf.groupby(["k", "cluster_id"])["doc_id"]
    expected = [tfidf.rows(doc_ids).mean(axis=0) for _, doc_ids in clusters]
    np.testing.assert_allclose(
        centroids.reindex(columns=tfidf.terms).fillna(0), expected, atol=1e-12
    )
    assert_rows_approx_equal(
        spark.read.parquet(f"{tmp_path}/costs"),
        result_pdf.groupby("k")["distance"].sum().items(),
    )
