"""Tests for the class-based language model: class recovery, normalization and exact word counts."""

import random
from collections import Counter
from itertools import pairwise
from math import log, log10

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termloom.llm import lexicon, moves, parcels, queries
from termloom.llm.bigrams import Layout, Side, build_neighbor_blocks
from termloom.llm.class_model import SMOOTHING_STRENGTHS, ClassModel
from tests.helpers import simulate_large_data, collect_sorted
from tests.llm.corpora import BLANK_TEXTS, documents, fold_of, generate_text

# Synthetic grammar: each sentence takes one word from each list.
PARTS_OF_SPEECH = [
    "the a some every".split(),
    "cat dog owl fox".split(),
    "runs sleeps eats sings".split(),
]


def generate_sentences(seed, n_sentences):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(words) for _ in range(n_sentences) for words in PARTS_OF_SPEECH
    )


def tokens(text):
    return [*(word.decode() for word in (text or "").encode().lower().split()), ""]


def compute_unigram_stats(counts, text):
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    token_counts = [counts[token] for token in tokens(text)]
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        sum(log10((count + 0.5) / smoothed_total) for count in token_counts),
    )


def fit_ngram_model(ngram_counts, n_classes):
    """Fit an interpolated n-gram model, tuning smoothing strength by leave-one-out likelihood."""
    context_counts = Counter()
    lower_order_counts = Counter()
    for ngram, n in ngram_counts.items():
        context_counts[ngram[:-1]] += n
        lower_order_counts[ngram[1:]] += n
    lower_order_prob = (
        (lambda _: 1 / n_classes)
        if () in lower_order_counts
        else fit_ngram_model(lower_order_counts, n_classes)
    )

    def smoothed_prob(ngram, strength, n_held_out=0):
        smoothed_count = (
            ngram_counts[ngram] - n_held_out + strength * lower_order_prob(ngram[1:])
        )
        return smoothed_count / (context_counts[ngram[:-1]] - n_held_out + strength)

    def leave_one_out_log_likelihood(strength):
        return sum(
            n * log(smoothed_prob(ngram, strength, 1))
            for ngram, n in ngram_counts.items()
        )

    best_strength = max(SMOOTHING_STRENGTHS, key=leave_one_out_log_likelihood)
    return lambda ngram: smoothed_prob(ngram, best_strength)


@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_pack_unpack_round_trip(segments):
    values = np.array(sum(segments, []), np.int64)
    packed = parcels.pack(values, np.cumsum([0, *map(len, segments)]))
    assert [
        parcels.unpack(packed[i : i + 1]).tolist() for i in range(len(packed))
    ] == segments


@pytest.mark.parametrize("seed", range(20))
def test_best_moves_match_brute_force_search(seed):
    rng = np.random.default_rng(seed)
    word_ids = np.minimum(rng.zipf(1.4, 20 + 40 * seed), 12) - 1
    classes = rng.integers(1, 5, 12)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (word_ids, np.roll(word_ids, -1)), 1)

    def count_class_bigrams(word=0, target=classes[0]):
        membership = np.eye(6)[np.where(np.arange(12) == word, target, classes)]
        return membership.T @ bigrams @ membership

    membership = np.eye(6)[classes]
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    profiles = moves.Profiles(
        classes,
        off_diagonal.T @ membership,
        off_diagonal @ membership,
        bigrams.diagonal(),
    )
    moved_words, targets, gains = moves.find_best_moves(count_class_bigrams(), profiles)
    all_gains = np.array(
        [
            [moves.class_log_likelihood(count_class_bigrams(w, c)) for c in range(1, 6)]
            for w in range(12)
        ]
    )
    all_gains -= moves.class_log_likelihood(count_class_bigrams())
    assert (
        moved_words.tolist()
        == np.flatnonzero(all_gains.max(axis=1) > moves.MIN_GAIN).tolist()
    )
    np.testing.assert_allclose(
        [gains, all_gains[moved_words, targets - 1]],
        [all_gains[moved_words].max(axis=1)] * 2,
    )

    new_classes, counts = moves.exchange_sequentially(np.pad(bigrams, (0, 6)), classes)
    np.testing.assert_allclose(
        counts, np.eye(6)[new_classes].T @ bigrams @ np.eye(6)[new_classes]
    )
    assert moves.class_log_likelihood(counts) >= moves.class_log_likelihood(
        count_class_bigrams()
    )


def test_skewed_word_is_split_into_bounded_blocks(spark):
    def generate_sequences(batches):
        for batch in batches:
            yield np.append(
                np.column_stack([np.zeros(len(batch), int), batch["id"]]), 0
            )

    layout = Layout.of(
        np.array([1, 3000]), np.array([600_000, 600_000]), block_tokens=30_000
    )
    word_ids_df = spark.range(0, 600_000, numPartitions=3).selectExpr(
        "1 + id % 3000 AS id"
    )
    actual = Counter()
    for block in (
        build_neighbor_blocks(word_ids_df, generate_sequences, layout, 3001)
        .toArrow()
        .to_struct_array()
    ):
        sizes, neighbor_ids, counts = Side.read(block["after"])
        word_ids = np.repeat(np.frombuffer(block["members"].as_py(), np.int64), sizes)
        actual.update(dict(zip(zip(word_ids, neighbor_ids), counts.tolist())))
        assert len(neighbor_ids) < 300
    assert actual == {
        pair: 200 for word in range(1, 3001) for pair in pairwise([0, word, 0])
    }


def test_recovers_true_classes_and_matches_reference_scores(spark):
    train_texts = [
        *(generate_sentences(seed, 10) for seed in range(60)),
        "The\trare WORD",
        *BLANK_TEXTS,
    ]
    docs_df = documents(spark, list(enumerate(train_texts)))
    model = ClassModel.fit(docs_df, n_classes=4, broadcast_words=12)
    classes = dict(collect_sorted(model.word_classes(), "word", "class"))
    assert sorted(
        tuple({classes[word] for word in words}) for words in PARTS_OF_SPEECH
    ) == [(1,), (2,), (3,)]
    np.testing.assert_allclose((10**model.transitions).sum(axis=-1), 1)
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    class_totals = Counter(dict.fromkeys([1, 2, 3], 0.5))
    for word, count in counts.items():
        class_totals[classes[word]] += count + 0.5

    def get_class_trigrams(text):
        class_ids = [0, 0, *map(classes.get, tokens(text))]
        return zip(class_ids, class_ids[1:], class_ids[2:])

    transition_prob = fit_ngram_model(
        Counter(ngram for text in train_texts for ngram in get_class_trigrams(text)), 4
    )

    def reference_score(text):
        emissions = (
            log10((counts[word] + 0.5) / class_totals[classes[word]])
            for word in tokens(text)
        )
        return sum(emissions) + sum(
            log10(transition_prob(ngram)) for ngram in get_class_trigrams(text)
        )

    texts = [
        "the cat runs",
        "runs cat the",
        "rare word rare",
        generate_sentences(0, 60_000),
        *BLANK_TEXTS,
    ]
    rows = [
        (None, "a dog"),
        *enumerate(texts),
        (8, "never seen cat"),
        (8, "never seen cat"),
    ]
    actual = collect_sorted(model.score(documents(spark, rows)))
    for (doc_id, text), row in zip(rows, actual, strict=True):
        assert row[:4] == pytest.approx((doc_id, *compute_unigram_stats(counts, text)))
        assert (
            row[4] < 0
            if doc_id == 8
            else row[4] == pytest.approx(reference_score(text))
        )
    assert actual[1][4] > actual[1][3] > actual[2][4]


def test_frequent_words_in_large_vocabulary_are_clustered_by_context(spark):
    # The synthetic words all share a suffix, so only context distinguishes nouns from verbs.
    templates = ["the {}ing runs ", "we {}ing it "]
    rows = [(i, templates[i % 2].format(i) * 20) for i in range(17_000)]
    model = ClassModel.fit(documents(spark, rows), n_classes=8, broadcast_words=100)
    classes = dict(collect_sorted(model.word_classes(), "word", "class"))
    noun_classes, verb_classes = (
        {classes[f"{i}ing"] for i in range(parity, 17_000, 2)} for parity in (0, 1)
    )
    assert not noun_classes & verb_classes
    assert model.classifier.lexicon.n_single == 17_004
    assert len(model.classifier.near) < 3000


def test_model_is_unchanged_by_broadcast_limit_and_block_size(spark):
    docs_df = documents(
        spark,
        [(i, generate_text(i, 300)) for i in range(30)] + [*enumerate(BLANK_TEXTS)],
    )
    options = {"n_classes": 4, "least_count": 2, "tolerance": 0.03}
    model = ClassModel.fit(docs_df, **options)
    with simulate_large_data(spark, 2000):
        distributed_model = ClassModel.fit(docs_df, block_tokens=130, **options)
        scores = collect_sorted(distributed_model.score(docs_df))
        assert collect_sorted(distributed_model.word_classes()) == collect_sorted(
            model.word_classes()
        )
    assert len(distributed_model.classifier.near) < len(model.classifier.near)
    assert len(distributed_model.classifier.lexicon.common.value[0]) <= 50
    np.testing.assert_allclose(scores, collect_sorted(model.score(docs_df)))


@pytest.mark.parametrize("before", [[], ["cat", "a"]])
def test_handles_end_token_at_end_of_batch(before):
    suffixes = lexicon._endings(pa.array([*before, lexicon.END]))
    assert (
        suffixes[:-1].tolist()
        == lexicon._endings(pa.array([lexicon.END, *before]))[1:].tolist()
    )


def test_empty_tables(spark):
    model = ClassModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    (row,) = model.score(documents(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert -np.inf < row.score < 0


def test_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    scores_df = queries.compute_language_model_scores(spark, sample_dir)
    rows = scores_df.join(
        queries.read(spark, sample_dir, "documents"), "doc_id"
    ).toPandas()
    assert rows.held_out.tolist() == [fold_of(doc_id) == 1 for doc_id in rows.doc_id]
    counts = Counter(
        token for text in rows.text[~rows.held_out] for token in tokens(text)
    )
    expected = [compute_unigram_stats(counts, text) for text in rows.text]
    np.testing.assert_allclose(
        rows[["n_tokens", "n_known", "base_score"]], expected, rtol=1e-10
    )
    assert set(rows.train_tokens) == {counts.total()}
    assert (rows.score > rows.base_score)[rows.held_out].mean() > 0.9
