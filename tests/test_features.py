"""Tests for featurization: vocabulary, document encoding, bags of words and the document-term matrix."""

import random
from collections import Counter
from math import inf, nan

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PySparkException

from termloom.functions.bags import count_ids, to_cells
from termloom.operators import encoding, matrix, vectors, weighting
from termloom.operators.analyzers import python_analyzer, tokenize
from termloom.operators.vocabulary import build_vocabulary
from termloom.plans import featurize, maintenance
from termloom.queries.features import word_pairs
from termloom.sources import stores
from tests.helpers import (
    make_arrow_table,
    simulate_large_data,
    make_df,
    count_shuffled_rows,
    get_physical_plan,
    read_text_output,
    collect_sorted,
)

# "cat" and "dog" have the same document frequency, but "dog" has the higher term frequency.
PET_DOCS = [
    (1, "dog cat dog dog fish"),
    (2, "cat fish bird"),
    (3, "fish dog"),
    (4, "newt newt newt"),
    (5, None),
]
VOCABULARY_SCHEMA = "term_id int, term string, df bigint"
INT32_MAX = 2**31 - 1


def test_featurizes_small_corpus(spark, tmp_path, either_size):
    documents_df = make_df(
        spark, [*PET_DOCS, (None, "fish")], "key bigint, words string"
    )
    result = featurize.fit_and_encode(
        documents_df, str(tmp_path), id_column="key", text="words", min_df=2
    )
    store = stores.FeatureFolder(str(tmp_path))
    bags_df = featurize.convert_to_bags(spark, store.encoded, store.bags)

    assert read_text_output(store.dictionary) == "0\tfish\t4\n1\tcat\t2\n2\tdog\t2\n"
    assert result.n_without_id == 1
    term_ids_by_doc = dict(collect_sorted(result.documents))
    assert term_ids_by_doc == {1: [2, 1, 2, 2, 0], 2: [1, 0], 3: [0, 2], 4: [], 5: []}
    assert collect_sorted(bags_df, "doc_id", "pairs") == [
        (1, [0, 1, 1, 1, 2, 3]),
        (2, [0, 1, 1, 1]),
        (3, [0, 1, 2, 1]),
        (4, []),
        (5, []),
    ]


def test_task_retries_do_not_affect_results(spark, tmp_path, either_size):
    def flaky_split(text):
        if "newt" in text and TaskContext.get().attemptNumber() == 0:
            raise OSError("Made-up failure of a first attempt")
        return text.split()

    documents_df = make_df(spark, PET_DOCS, "documents")
    analyzer = python_analyzer(flaky_split)
    result = featurize.fit_and_bag(
        documents_df, str(tmp_path), analyzer, text="text", min_df=3
    )
    assert collect_sorted(result.vocabulary) == [(0, "fish", 3)]
    assert dict(collect_sorted(result.documents, "doc_id", "n_tokens")) == {
        1: 5,
        2: 3,
        3: 2,
        4: 3,
        5: 0,
    }


def test_default_min_df_requires_more_than_fifty_documents(spark):
    texts = ["keep edge"] * 50 + ["keep" + " burst" * 100]
    tokenized_df = tokenize(
        make_df(spark, list(enumerate(texts)), "documents"), text="text"
    )
    assert collect_sorted(build_vocabulary(tokenized_df)) == [(0, "keep", 51)]


def test_decode_returns_in_vocabulary_tokens_in_order(spark, either_size):
    tokenized_df = tokenize(make_df(spark, PET_DOCS, "documents"), text="text")
    vocabulary_df = build_vocabulary(tokenized_df, min_df=2)
    encoded_df = encoding.encode(tokenized_df, encoding.ids_by_term(vocabulary_df))
    decoded_df = encoding.decode(encoded_df, encoding.terms_by_id(vocabulary_df))
    expected = ["dog cat dog dog fish", "cat fish", "fish dog", "", ""]
    assert [
        " ".join(tokens) for _, tokens in collect_sorted(decoded_df, "doc_id", "tokens")
    ] == expected


def test_encodes_with_saved_dictionary_and_custom_analyzer(spark, tmp_path):
    vocabulary_df = make_df(
        spark, [(7, "dog+dog", 1), (9, "cat+dog", 1)], VOCABULARY_SCHEMA
    )
    documents_df = make_df(spark, PET_DOCS[:2], "documents").repartition(2)
    result = featurize.encode_documents(
        documents_df, vocabulary_df, str(tmp_path), word_pairs, text="text"
    )
    assert collect_sorted(result.documents) == [(1, [9, 7]), (2, [])]


def test_encoding_reads_each_document_once(spark, tmp_path):
    n_reads = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            n_reads.add(len(batch))
            yield batch

    source_df = make_df(spark, [*PET_DOCS, (None, "cat")], "documents")
    documents_df = source_df.mapInArrow(count_reads, source_df.schema)
    vocabulary_df = make_df(spark, [], VOCABULARY_SCHEMA)
    result = featurize.encode_documents(
        documents_df, vocabulary_df, str(tmp_path), text="text"
    )
    assert (n_reads.value, result.documents.count(), result.n_without_id) == (6, 5, 1)
    assert spark.read.parquet(stores.FeatureFolder(str(tmp_path)).rejected).count() == 1


@pytest.mark.parametrize(
    ("bags", "frequencies"),
    [
        ([[1, 2, 3, 1], [1, 1, 4, 0], [], None], [(1, 2), (3, 1)]),
        ([[], None], []),
        ([], []),
    ],
    ids=["mixed", "no terms", "no documents"],
)
def test_tfidf_counts_all_documents_and_excludes_zero_count_terms(
    spark, bags, frequencies
):
    rows = [(i, "a", i, pairs) for i, pairs in enumerate(bags)]
    model, _ = weighting.fit_transform_tfidf(
        matrix.from_bags(make_df(spark, rows, "stored_bags"))
    )
    assert model.n_documents == len(bags)
    assert collect_sorted(model.frequencies.table) == frequencies


def test_loading_matrix_scans_bags_once_without_shuffle(spark, tmp_path):
    rows = [(1, "a", 0, [1, 1]), (1, "a", 1, []), (2, "a", 2, None)]
    bags_df = stores.write_table(
        make_df(spark, rows, "stored_bags"), str(tmp_path / "bags")
    )
    for result_df in (matrix.deduplicate_bags(bags_df), matrix.from_bags(bags_df)):
        assert get_physical_plan(result_df).count("FileScan") == 1
        assert count_shuffled_rows(result_df) == 0


def test_deduplication_above_broadcast_limit_shuffles_mostly_duplicate_ids(spark):
    rows = [(i % 2000, "a", i, [i, 1]) for i in range(2100)]
    with simulate_large_data(spark, 1000):
        deduplicated_df = matrix.deduplicate_bags(make_df(spark, rows, "stored_bags"))
        assert 0 < count_shuffled_rows(deduplicated_df) < 400
        assert collect_sorted(deduplicated_df, "row_no") == [
            (i,) for i in range(100, 2100)
        ]


def test_deduplication_keeps_latest_bag_with_skewed_ids_and_exact_duplicates(
    spark, either_size
):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, rng.randrange(90)]), rng.choice("aBé"), i, [i, 1])
        for i in range(200)
    ]
    rows += rng.choices(rows, k=60)
    latest_by_id = {row[0]: row for row in sorted(rows, key=lambda row: row[1:3])}
    n_bags = Counter(row[0] for row in rows)
    deduplicated_df = matrix.deduplicate_bags(
        make_df(spark, rows, "stored_bags").repartition(3)
    )
    assert collect_sorted(deduplicated_df) == sorted(
        (*row, n_bags[row[0]] - 1) for row in latest_by_id.values()
    )


def test_encoding_and_counting_do_not_shuffle_documents(spark):
    term_id_lookup = encoding.ids_by_term(
        make_df(spark, [(0, "1", 1)], VOCABULARY_SCHEMA)
    )
    tokenized_df = tokenize(spark.range(3).selectExpr("string(id) AS record"))
    plan = get_physical_plan(
        encoding.to_bags(encoding.encode_with_coverage(tokenized_df, term_id_lookup))
    )
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_bag_conversions_match_python_counter(spark):
    rng = random.Random(7)
    numbers = [-INT32_MAX - 1, -1, 0, 1, 2, 3, INT32_MAX]
    arrays = [None] + [rng.choices(numbers, k=rng.randrange(12)) for _ in range(300)]
    df = make_df(spark, list(enumerate(arrays)), "i int, list array<int>")
    for i, pairs, cells in df.select(
        "i", count_ids("list"), to_cells("list")
    ).collect():
        values, tf_by_term = arrays[i] or [], Counter()
        for term_id, tf in zip(values[::2], values[1::2]):
            tf_by_term[term_id] += tf
        assert list(zip(pairs[::2], pairs[1::2])) == sorted(Counter(values).items())
        assert [tuple(cell) for cell in cells] == sorted(tf_by_term.items())


def test_counts_above_int32_max_round_trip(spark):
    bags_df = make_df(
        spark, [(1, "f", 0, [4, INT32_MAX, 4, INT32_MAX, 4, 5])], "stored_bags"
    )
    cells = (
        matrix.to_bags(matrix.from_bags(bags_df)).select(to_cells("pairs")).first()[0]
    )
    assert [tuple(cell) for cell in cells] == [(4, 2 * INT32_MAX + 5)]


def test_remap_term_ids_drops_and_merges_terms(spark, either_size):
    counts = [
        (1, 5, 2),
        (1, 6, -INT32_MAX),
        (1, 7, -3),
        (1, 5, 1),
        (1, 9, 1),
        (2, 9, 4),
    ]
    matrix_df = matrix.from_counts(
        make_df(spark, counts, "doc_id bigint, term_id int, tf bigint")
    )
    remapped_df = matrix.remap_term_ids(
        matrix_df, make_df(spark, [(5, 1), (6, 0), (7, 0)], "old_id int, term_id int")
    )
    assert collect_sorted(matrix.to_bags(remapped_df)) == [
        (1, [0, -INT32_MAX, 0, -3, 1, 3]),
        (2, []),
    ]


def test_top_terms_treats_nearly_equal_weights_as_tied_at_cutoff(spark):
    rows = [
        (1, [1, 2, 3, 4], [0.5 - 1e-10, 0.5, 0.7, 0.1]),
        (2, [1], [1.0]),
        (3, [1], [0.0]),
    ]
    weighted_df = make_df(
        spark, rows, "doc_id bigint, term_ids array<int>, weights array<double>"
    )
    top_terms_df = weighting.top_terms(weighted_df, 2)
    assert collect_sorted(top_terms_df, "doc_id", "term_rank", "term_id") == [
        (1, 1, 3),
        (1, 2, 1),
        (2, 1, 1),
    ]


def test_latest_bag_replaces_earlier_bags(spark, tmp_path):
    rows_by_file = {
        "a": [
            (1, [0, 2, 1, 1]),
            (2, [9, 9]),
            (2, [3, 1, 3, 4]),
            (3, [5, 2, 9]),
            (4, [1, 1]),
        ],
        "b": [(4, []), (1, [7, 1])],
    }
    for name, rows in rows_by_file.items():
        pq.write_table(
            make_arrow_table(rows, "doc_id bigint, pairs array<int>"), tmp_path / name
        )
    (tmp_path / "_SUCCESS").touch()
    term_counts_df = matrix.as_maps(
        matrix.from_bags(stores.read_bags(spark, str(tmp_path)))
    )
    assert collect_sorted(term_counts_df) == [
        (1, {7: 1}),
        (2, {3: 5}),
        (3, {5: 2}),
        (4, {}),
    ]
    assert collect_sorted(maintenance.measure_bag_folder(spark, str(tmp_path))) == [
        (2, 7, 4)
    ]


def test_later_store_replaces_bags_from_same_named_file(spark, tmp_path):
    rows_by_folder = {
        "2011": [(1, [0, 2]), (2, [0, 1, 1, 1]), (3, [5, 2]), (4, [1, 1]), (5, [1, 1])],
        "2012": [(4, []), (3, [6, 1]), (2, [1, 3, 2, 1]), (1, [0, 1, 0, 1])],
    }
    for name, rows in rows_by_folder.items():
        (tmp_path / name).mkdir()
        pq.write_table(
            make_arrow_table(rows, "doc_id bigint, pairs array<int>"),
            tmp_path / name / "a",
        )
    bags_df = stores.read_bags(spark, f"{tmp_path}/2012", f"{tmp_path}/2011")
    term_counts_by_doc = dict(collect_sorted(matrix.as_maps(matrix.from_bags(bags_df))))
    assert term_counts_by_doc == {
        1: {0: 2},
        2: {1: 3, 2: 1},
        3: {6: 1},
        4: {},
        5: {1: 1},
    }
    assert collect_sorted(
        matrix.diff_replaced_bags(bags_df), "doc_id", "kind", "delta"
    ) == [
        (1, "same", []),
        (2, "edited", [(0, -1), (1, 2), (2, 1)]),
        (3, "unrelated", [(5, -2), (6, 1)]),
        (4, "emptied", [(1, -1)]),
    ]


def test_export_assigns_row_indices_to_empty_documents(spark, tmp_path):
    rows = [(30, "f", 0, [2, -1, 1, 0]), (10, "f", 1, [5, 2]), (20, "f", 2, None)]
    maintenance.export_triples(make_df(spark, rows, "stored_bags"), str(tmp_path))
    assert read_text_output(tmp_path / "triples.tsv") == "0\t5\t2\n2\t2\t-1\n"
    assert read_text_output(tmp_path / "rows.tsv") == "0\t10\n1\t20\n2\t30\n"


def test_invalid_dictionary_lines_are_quarantined(spark, tmp_path):
    # Synthetic lines with intentionally duplicate, ambiguous and malformed entries.
    lines = [("0\tnull\t5",), ("0\tnull\t5",), ("1\ta\t4",), ("2\ta\t4",), ("3 b 1",)]
    lines_df = make_df(spark, lines, "dictionary_lines")
    assert collect_sorted(
        maintenance.quarantine_dictionary_lines(lines_df, str(tmp_path))
    ) == [(0, "null", 5)]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        ("1\ta\t4", "ambiguous"),
        ("2\ta\t4", "ambiguous"),
        ("3 b 1", "malformed"),
    ]


def test_extend_dictionary_is_idempotent(spark, tmp_path):
    tokenized_df = tokenize(make_df(spark, PET_DOCS, "documents"), text="text")
    lines_df = make_df(
        spark, [("3\tcat\t9",), ("8\tx\t1",), ("8\ty\t1",)], "dictionary_lines"
    )
    for run in ("first", "second"):
        maintenance.extend_dictionary(
            lines_df, tokenized_df, str(tmp_path / run), min_df=2
        )
        path = stores.FeatureFolder(str(tmp_path / run)).dictionary
        assert read_text_output(path) == "3\tcat\t9\n9\tfish\t3\n10\tdog\t2\n"
        lines_df = stores.read_lines(spark, path)


def test_write_dictionary_rejects_existing_path_and_terms_with_tabs(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        stores.write_dictionary(
            make_df(spark, [(0, "a", 1)], VOCABULARY_SCHEMA), str(tmp_path)
        )
    with pytest.raises(PySparkException, match="holds a tab"):
        stores.write_dictionary(
            make_df(spark, [(0, "a\tb", 1)], VOCABULARY_SCHEMA), str(tmp_path / "new")
        )


def test_vectors_sort_by_length_then_by_element(spark):
    sorted_vectors = [
        None,
        [],
        [9.0],
        [0.0, 1.0],
        [-0.0, 1.0],
        [inf, 0.0],
        [nan, 0.0],
        [nan, 0.0],
    ]
    df = make_df(spark, list(enumerate(sorted_vectors))[::-1], "dense_vectors")
    ranked_df = vectors.sort_vectors(df, allow_unequal_lengths=True)
    distinct_df = vectors.distinct_vectors(df, allow_unequal_lengths=True)
    assert collect_sorted(ranked_df, "vec_id", "sort_rank") == [
        (i, i) for i in range(8)
    ]
    assert collect_sorted(distinct_df, "vec_id", "n_vectors") == [
        (0, 2),
        (2, 1),
        (3, 2),
        (5, 1),
        (6, 2),
    ]


@pytest.mark.parametrize("operator", [vectors.sort_vectors, vectors.distinct_vectors])
def test_rejects_unequal_vector_lengths_by_default(spark, operator):
    df = make_df(spark, [(1, [1.0, 2.0]), (2, [1.0, 1.0]), (3, [9.0])], "dense_vectors")
    assert operator(df.filter("vec_id < 3")).count() == 2
    with pytest.raises(ValueError, match="unequal lengths"):
        operator(df)
