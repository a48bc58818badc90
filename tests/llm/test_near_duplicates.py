"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from termloom.llm import near_duplicates, odd_sketches, queries, queries_sql
from termloom.llm.components import connected_components
from termloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from termloom.llm.odd_sketches import Sketcher
from tests.helpers import simulate_large_data, assert_same_rows, make_df, collect_sorted
from tests.llm.corpora import (
    BLANK_TEXTS,
    documents,
    replace_words,
    generate_text,
    run_reference_sql,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_near_duplicates(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingle_sets[i]), min(groups[i]), i == min(groups[i]))
        for i in sorted(shingle_sets)
    ]


@pytest.mark.parametrize("n_edits", [0, 2, 10, 22, 60])
def test_sketch_distance_estimates_jaccard_similarity(n_edits):
    texts = [
        generate_text(1, 1000),
        replace_words(generate_text(1, 1000), range(5, 5 + 10 * n_edits, 10)),
    ]
    shingles_a, shingles_b = map(shingles, texts)
    similarity = len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
    sketcher = Sketcher()
    _, sketches = sketcher.sign(*sketcher.shingle_sets(pa.array(texts)))
    n_odd = odd_sketches.popcount(sketches[0] ^ sketches[1])
    n_bits = odd_sketches.SKETCH_BITS
    estimate = 1 + n_bits / (4 * odd_sketches.N_SAMPLES) * np.log(
        1 - 2 * n_odd / n_bits
    )
    assert estimate == pytest.approx(similarity, abs=0.01 + (1 - similarity) / 5)
    assert (n_odd <= sketcher.most_odd_bits) == (similarity > 0.7)


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 120)),
        (7, 7),
        (200, 100),
    ]
    expected = [(i, 0) for i in range(1, 40)] + [
        (i, 100) for i in [*range(101, 120), 200]
    ]
    assert (
        collect_sorted(connected_components(make_df(spark, edges, "a int, b int")))
        == expected
    )


def test_groups_chains_clusters_and_borderline_pairs_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(near_duplicates, "TILE_SKETCHES", 16)
    rng = random.Random(2)
    base = generate_text(1, 150)
    chain = [
        replace_words(generate_text(2, 200), range(0, 14 * step, 7))
        for step in range(14)
    ]
    cluster = [
        replace_words(base, rng.sample(range(150), rng.randint(1, 5)))
        for _ in range(150)
    ]
    borderline = [
        generate_text(3, 84),
        generate_text(3, 104),
        generate_text(4, 83),
        generate_text(4, 104),
    ]
    boilerplate = [
        f"{generate_text(5, 100)} {generate_text(100 + i, 30)}" for i in range(30)
    ]
    edge_cases = [
        "A b\tC",
        "a B c",
        "É",
        "é",
        generate_text(6, 60_000),
        generate_text(6, 59_000),
        base,
        base,
    ]
    texts = [
        *chain,
        *cluster,
        *borderline,
        *boilerplate,
        *edge_cases,
        *BLANK_TEXTS,
        *BLANK_TEXTS,
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    with simulate_large_data(spark):
        actual = group_near_duplicates(documents(spark, rows))
        assert collect_sorted(actual.drop("digest")) == brute_force_near_duplicates(
            rows
        )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    retained_rows = [(1, text_a, "de"), (None, text_c), (5, None), (6, None)]
    tied_rows = [(1, text_b), (1, replace_words(text_b, {0}))]
    duplicate_rows = [
        (1, text_a, "en"),
        (None, text_a),
        (2, text_a),
        (None, text_c),
        (5, None),
    ]
    actual = drop_near_duplicates(
        documents(spark, duplicate_rows + tied_rows + retained_rows)
    )
    assert collect_sorted(actual) in [
        collect_sorted(documents(spark, [*retained_rows, row])) for row in tied_rows
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    actual = queries.find_near_duplicate_groups(spark, sample_dir).toArrow()
    assert_same_rows(
        actual, run_reference_sql(sample_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
    )
