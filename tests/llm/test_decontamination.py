"""Tests for benchmark contamination detection using only built-in Spark functions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, lit, xxhash64

from termloom.llm import decontamination, queries
from termloom.llm.decontamination import STRIDES, drop_contaminated, flag_contaminated
from tests.helpers import (
    simulate_large_data,
    make_df,
    get_physical_plan,
    collect_sorted,
)
from tests.llm.corpora import BLANK_TEXTS, documents, replace_words, generate_text

ITEM_SCHEMA = "item_id bigint, text string"


def test_simhash_is_bitwise_majority_of_word_hashes(spark):
    words = generate_text(0, 70).split()
    words_df = make_df(spark, [(words,)], "words array<string>")
    bigrams_df = make_df(
        spark, zip(words, [*words[1:], None]), "word string, next string"
    )
    word_hashes, bigram_hashes = np.array(
        bigrams_df.select(xxhash64("word"), xxhash64("*")).collect()
    ).T
    feature_hashes = np.where(
        [len(word) <= 3 for word in words], bigram_hashes, word_hashes
    )
    actual = collect_sorted(
        decontamination.fingerprint_document_windows(words_df, STRIDES),
        "size",
        "start",
        "simhash",
    )
    assert [row[:2] for row in actual] == [
        (size, start)
        for size, stride in STRIDES.items()
        for start in [*range(0, 70 - size, stride), 70 - size]
    ]
    for size, start, simhash in actual:
        window_hashes = np.append(
            feature_hashes[start : start + size - 1], word_hashes[start + size - 1]
        )
        bits = np.unpackbits(window_hashes.view(np.uint8)).reshape(-1, 64)
        assert simhash == np.packbits(bits.mean(axis=0) >= 0.5).view(np.int64)


@pytest.mark.parametrize(
    "radius, broadcast_bytes",
    [
        (0, 10**6),
        (1, 10**4),
        (4, 10**6),
        (7, 10**6),
        (7, 500),
        (8, 30_000),
        (11, 10**6),
    ],
)
def test_join_returns_each_match_within_hamming_radius_once(
    spark, radius, broadcast_bytes
):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(60)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), i % 10)) for i in range(60)
    ]
    signed = np.array([fingerprints, flip_masks], np.uint64).view(np.int64).tolist()
    window_rows = [(i, 5, bits ^ mask) for i, (bits, mask) in enumerate(zip(*signed))]
    index_rows = [(i, 0, 5, bits) for i, bits in enumerate(signed[0])]
    with simulate_large_data(spark, broadcast_bytes):
        matches_df = decontamination.join_similar_windows(
            make_df(spark, window_rows, "start int, size int, simhash bigint"),
            make_df(
                spark,
                index_rows,
                "item int, offset int, item_size int, item_simhash bigint",
            ),
            radius,
        )
        assert collect_sorted(matches_df, "start", "item") == [
            (i, i) for i in range(60) if i % 10 <= radius
        ]
    assert not any(
        node in get_physical_plan(matches_df) for node in ("Python", "NestedLoop")
    )
    assert (
        "hashpartition" not in get_physical_plan(matches_df) or broadcast_bytes < 1000
    )


def test_windows_are_computed_once_regardless_of_index_size(spark):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    fingerprints = [(i, 5, random.Random(i).getrandbits(63)) for i in range(50)]
    windows_df = make_df(spark, fingerprints, "start int, size int, simhash bigint")
    index_df = make_df(
        spark, fingerprints, "item int, item_size int, item_simhash bigint"
    )
    with simulate_large_data(spark, 5000):
        matches_df = decontamination.join_similar_windows(
            windows_df.mapInArrow(count_rows, windows_df.schema), index_df, 7
        )
        assert (matches_df.count(), n_computed.value) == (50, 50)


@pytest.mark.parametrize(
    "broadcast_bytes", [10**6, 1000], ids=["broadcast", "shuffled"]
)
def test_join_matches_block_with_one_flipped_bit_at_any_position(
    spark, broadcast_bytes
):
    # Three blocks differ by two bits each, so the pair can only match on the fourth block.
    flip_masks = [
        1 << bit | sum(3 << 16 * i for i in range(4) if i != bit // 16)
        for bit in range(64)
    ]
    signed = np.array(flip_masks, np.uint64).view(np.int64).tolist()
    window_rows = [(i, size, ~bits) for i, bits in enumerate(signed) for size in (5, 7)]
    with simulate_large_data(spark, broadcast_bytes):
        matches_df = decontamination.join_similar_windows(
            make_df(spark, window_rows, "start int, size int, simhash bigint"),
            make_df(
                spark,
                [(0, 0, 5, -1)],
                "item int, offset int, item_size int, item_simhash long",
            ),
            radius=7,
        )
        assert collect_sorted(matches_df, "start", "size") == [
            (i, 5) for i in range(64)
        ]


def test_flags_copies_at_any_length_and_offset_and_handles_edge_cases(spark):
    items = {n: generate_text(n, n) for n in [*range(5, 70, 3), 400]}
    rows = [
        (
            100 * n + offset,
            f"{generate_text(-1, offset)} {reformatted}! {generate_text(-2, offset % 3)}",
        )
        for n, item in items.items()
        for reformatted in [item.upper().replace(" ", ", ")]
        for offset in range(15)
    ]
    expected = [(doc_id, True, doc_id // 100, 1.0) for doc_id, _ in rows]
    partial_copy = " ".join(items[68].split()[:40])
    clean_rows = list(
        enumerate([*BLANK_TEXTS, generate_text(-3, 200), partial_copy, "short too"])
    )
    edge_case_rows = [
        (None, items[20]),
        (7, f"{generate_text(-4, 50_000)} {items[23]}"),
        (8, items[26]),
        (8, items[26]),
    ]
    expected += [(doc_id, False, None, 0.0) for doc_id, _ in clean_rows]
    expected += [
        (None, True, 20, 1.0),
        (7, True, 23, 1.0),
        (8, True, 26, 1.0),
        (8, True, 26, 1.0),
    ]
    edge_case_items = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (26, items[26]),
        (999, items[26]),
    ]
    benchmark = make_df(spark, [*items.items(), *edge_case_items], ITEM_SCHEMA)
    actual = flag_contaminated(
        documents(spark, rows + clean_rows + edge_case_rows), benchmark
    )
    columns = "doc_id", "contaminated", "item_id", "similarity"
    assert collect_sorted(actual, *columns) == sorted(
        expected, key=lambda row: (row[0] is not None, row[0])
    )


@pytest.mark.parametrize("exhaustive", [False, True])
def test_short_item_is_matched_as_single_shingle(spark, exhaustive):
    items = [
        (1, "Why?"),
        (2, "who won"),
        (3, "name a prime"),
        (4, "what is two squared"),
    ]
    rows = [
        (i, f"{generate_text(i, 9)} {text} {generate_text(-i, i - 1)}")
        for i, text in items
    ]
    rows += [(5, "won who name a what is two")]
    benchmark = make_df(spark, items, ITEM_SCHEMA)
    actual = flag_contaminated(documents(spark, rows), benchmark, exhaustive=exhaustive)
    assert collect_sorted(actual, "doc_id", "item_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, None),
    ]


def test_similarity_weights_shingles_by_idf(spark):
    template = generate_text(1, 60)
    item = generate_text(2, 104)
    templated_items = [
        (10 + i, f"{template} {generate_text(10 + i, 12)}") for i in range(9)
    ]
    docs = documents(
        spark,
        [(1, replace_words(item, {95})), (2, f"{template} {generate_text(3, 12)}")],
    )
    benchmark = make_df(spark, [(None, item), *templated_items], ITEM_SCHEMA)
    actual = flag_contaminated(docs, benchmark, threshold=0.1)
    shared_weight = 56 * np.log1p(10 / 9)
    unique_weight = 12 * np.log1p(10)
    assert collect_sorted(actual, "doc_id", "n_items", "item_id") == [
        (1, 1, None),
        (2, 9, 10),
    ]
    similarities = [
        value for _, value in collect_sorted(actual, "doc_id", "similarity")
    ]
    assert similarities == pytest.approx(
        [0.95, shared_weight / (shared_weight + unique_weight)], abs=0.01
    )
    assert collect_sorted(drop_contaminated(docs, benchmark)) == collect_sorted(
        docs.filter("doc_id = 2")
    )


def brute_force_max_similarities(texts, items, shingle_words):
    """Yield each text's maximum weighted shingle overlap across all items and windows."""

    def get_shingles(words):
        return {
            tuple(words[i : i + shingle_words])
            for i in range(len(words) - shingle_words + 1)
        }

    shingles_by_item = {
        item_id: get_shingles(item.split()) for item_id, item in items.items()
    }
    counts = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in item_shingles
    )
    weights = {
        shingle: round(1e6 * np.log1p(len(items) / n)) for shingle, n in counts.items()
    }
    for words in map(str.split, texts):
        scores, doc_shingles = [0.0], get_shingles(words)
        for item_id, item_shingles in shingles_by_item.items():
            n = len(items[item_id].split())
            for start in range(len(words) if item_shingles & doc_shingles else 0):
                shared = item_shingles & get_shingles(
                    words[start : start + n + 2 * (n // 8 + 1)]
                )
                scores.append(
                    sum(map(weights.get, shared)) / sum(map(weights.get, item_shingles))
                )
        yield max(scores)


def make_edited_copies():
    """Generate items and texts containing them with words replaced, inserted, deleted or moved."""
    items = {n: generate_text(n, n) for n in range(14, 75, 5)}
    texts = []
    for n, item in items.items():
        words = item.split()
        for pos in range(0, n, 3):
            copies = [
                *(replace_words(item, range(pos, pos + width)) for width in (1, 2, 3)),
                *(
                    " ".join([*words[:pos], generate_text(pos, width), *words[pos:]])
                    for width in (3, 14)
                ),
                " ".join(words[:pos] + words[pos + 2 :]),
                " ".join(words[pos:] + words[:pos]),
                " ".join(words[: pos + 7] + words[pos:]),
            ]
            texts += [
                f"{generate_text(-1, 3 * pos)} {copy} {generate_text(-2, pos % 7)}"
                for copy in copies
            ]
    return items, texts


def compute_similarities(spark, items, texts, **options):
    docs = documents(spark, enumerate(texts))
    benchmark = make_df(spark, items.items(), ITEM_SCHEMA)
    rows = collect_sorted(
        flag_contaminated(docs, benchmark, **options), "doc_id", "similarity"
    )
    return [similarity for _, similarity in rows]


@pytest.mark.parametrize("threshold, shingle_words", [(0.8, 5), (0.6, 2)])
def test_exhaustive_search_matches_brute_force(spark, threshold, shingle_words):
    items, texts = make_edited_copies()
    expected = [
        score * (score >= threshold)
        for score in brute_force_max_similarities(texts, items, shingle_words)
    ]
    options = {
        "threshold": threshold,
        "shingle_words": shingle_words,
        "exhaustive": True,
    }
    assert compute_similarities(spark, items, texts, **options) == expected
    assert 0 < expected.count(0) < len(expected)


def test_hamming_radius_improves_recall_over_exact_matching(spark):
    items, texts = make_edited_copies()
    is_leak = np.array(list(brute_force_max_similarities(texts, items, 5))) >= 0.8
    exact_matches = np.array(compute_similarities(spark, items, texts, radius=0)) > 0
    near_matches = np.array(compute_similarities(spark, items, texts)) > 0
    assert not near_matches[~is_leak].any() and near_matches[exact_matches].all()
    assert exact_matches[is_leak].mean() < 0.9 < 0.97 < near_matches[is_leak].mean()


def test_empty_tables(spark):
    docs = documents(spark, [(1, generate_text(1, 30))])
    benchmark = make_df(spark, [(1, generate_text(1, 30))], ITEM_SCHEMA)
    assert flag_contaminated(docs.limit(0), benchmark).isEmpty()
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    def collect_normalized_texts(table, id_column):
        padded_text = concat_ws(
            " ", lit(""), decontamination.extract_words(col("text")), lit("")
        )
        return (
            queries.read(spark, sample_dir, table)
            .select(id_column, padded_text)
            .collect()
        )

    items = collect_normalized_texts("benchmark", "item_id")
    expected = [
        (i, any(item in text for _, item in items))
        for i, text in collect_normalized_texts("documents", "doc_id")
    ]
    actual = queries.detect_benchmark_contamination(spark, sample_dir)
    assert collect_sorted(actual, "doc_id", "contaminated") == sorted(expected)
    assert any(flag for _, flag in expected)
