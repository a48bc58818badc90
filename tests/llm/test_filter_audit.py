"""Test the filter audit against sequential filtering in every possible order."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from termloom.llm import queries, queries_sql
from termloom.llm.filter_audit import SYMBOLS, audit_filters, profile_texts
from termloom.llm.transducer import SpanTable, Transducer
from tests.helpers import assert_same_rows, make_df, collect_sorted
from tests.llm.corpora import BLANK_TEXTS, documents, run_reference_sql

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
ALPHABET = "aAZ[é日😀\0 \t\n\v\f\r\x1c\x85\xa0#|"
TRANSDUCER = Transducer(SYMBOLS)


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    char_counts = (len(re.findall(pattern, text)) for pattern in ("[A-Z]", r"[#$%&*|]"))
    return len(words), len(set(words)), len(text), *char_counts


def compute_text_counts(texts):
    return [
        tuple(row.values()) for row in TRANSDUCER.count(pa.array(texts)).to_pylist()
    ]


def get_failed_filters(row, rows):
    doc_id, text = row[0], row[1] or ""
    n_words, n_distinct, n_code_points, n_capitals, n_symbols = plain_counts(text)
    same_text_ids = [
        other[0] for other in rows if (other[1] or "") == text and other[0] is not None
    ]
    failures = (
        n_words < 100,
        100 * n_distinct < 80 * n_words,
        100 * n_capitals > 10 * n_code_points,
        n_symbols > 0,
        doc_id is not None and min(same_text_ids) < doc_id,
    )
    return {filter_id for filter_id, failed in zip("ABCDE", failures) if failed}


def reference_audit(rows, labels):
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    filter_results = [
        (row[2] or "", row[0], get_failed_filters(row, rows)) for row in rows
    ]
    steps, shapley = [], Counter()
    for group in {group for group, *_ in filter_results}:
        group_docs = [
            (doc_id, failed) for name, doc_id, failed in filter_results if name == group
        ]
        for order in permutations("ABCDE"):
            remaining = group_docs
            for step, filter_id in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                n_redundant = sum(
                    filter_id in failed for _, failed in group_docs
                ) - len(removed_ids)
                n_unique = sum(failed == {filter_id} for _, failed in group_docs)
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (quality_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed_ids),
                    n_redundant,
                    n_unique,
                    *removed_by_label,
                )
                steps.append((group, "".join(order), step, *counts))
                shapley[group, filter_id] += len(removed_ids)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


def generate_borderline_text(rng):
    """Generate a text at or near the filter thresholds."""
    boundary_values = [99, 100, 100], [79, 80, 100], [0, 50, 51]
    n_words, n_distinct, n_capitals = map(rng.choice, boundary_values)
    words = [f"é{i % n_distinct:03}" for i in range(n_words)]
    return " ".join(words).replace("é", "Q", n_capitals) + rng.choice(" \n#|")


@settings(deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=200), min_size=1, max_size=5))
def test_counts_match_regex_reference(texts):
    assert compute_text_counts(texts) == list(map(plain_counts, texts))


def test_distinct_word_counts_handle_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        SpanTable, "_hashes", lambda table: ~np.zeros_like(table._heads)
    )
    affixes = ["w" * n for n in (0, 7, 8, 9, 16, 40)]
    text = " ".join(
        affix + middle + affix for affix in affixes * 2 for middle in ("a", "b", "a\0")
    )
    assert compute_text_counts([text, "a", text]) == list(
        map(plain_counts, [text, "a", text])
    )


def test_invalid_utf8_sequences_count_as_one_code_point_each():
    # Synthetic invalid UTF-8: unexpected continuation bytes and truncated sequences.
    texts = [b"a\x80\x80 b", b"\xe6\x97 \xf0\x9f\x98", b"\x97A"]
    assert compute_text_counts(texts) == [
        (2, 2, 5, 0, 0),
        (2, 2, 3, 0, 0),
        (1, 1, 2, 1, 0),
    ]


def test_audit_matches_sequential_filtering_in_every_order(spark, either_size):
    rng = random.Random(5)
    texts = [generate_borderline_text(rng) for _ in range(60)] + BLANK_TEXTS
    ids = [None, *range(90)]
    languages = ["en", "de", "", None]
    rows = [tuple(map(rng.choice, (ids, texts, languages))) for _ in range(120)]
    rows += [*rows[:10], (None, texts[0], "alone")]
    labels = [(rng.choice(ids), *rng.choices([0, 1, None], k=2)) for _ in range(100)]
    actual = audit_filters(
        profile_texts(documents(spark, rows)), make_df(spark, labels, LABEL_SCHEMA)
    )
    assert collect_sorted(actual) == reference_audit(rows, labels)


def test_long_texts_and_words_are_counted_without_truncation(spark):
    texts = [
        " ".join(map(str, range(300_000))) + " 7 #",
        "x" * 2_000_000 + " " + "x" * 2_000_000,
    ]
    actual = collect_sorted(profile_texts(documents(spark, enumerate(texts))))
    assert actual == [
        (i, "", *plain_counts(text), False) for i, text in enumerate(texts)
    ]


def test_supports_custom_filters_and_grouping_column(spark):
    rows = [(1, "a", None, "web"), (2, "a ?", None, "web"), (3, "b c d", None, "web")]
    filters = {"S": col("n_words") < 3, "Q": col("n_symbols") > 0}
    profiles = profile_texts(documents(spark, rows), part="source", symbols="?")
    actual = audit_filters(profiles, make_df(spark, [], LABEL_SCHEMA), filters)
    assert collect_sorted(
        actual, "part", "filter_order", "step", "kept", "shapley"
    ) == [
        ("web", "QS", 1, 2, 1),
        ("web", "QS", 2, 1, 3),
        ("web", "SQ", 1, 1, 3),
        ("web", "SQ", 2, 1, 1),
    ]
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(
            profiles, make_df(spark, [], LABEL_SCHEMA), {"short": filters["S"]}
        )


def test_empty_table_returns_empty_audit(spark):
    assert audit_filters(
        profile_texts(documents(spark, [])), make_df(spark, [], LABEL_SCHEMA)
    ).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    actual = queries.count_filter_interactions(spark, sample_dir).toArrow()
    assert_same_rows(
        actual, run_reference_sql(sample_dir, queries_sql.FILTER_INTERACTIONS)
    )
