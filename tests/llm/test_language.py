"""Tests for language identification accuracy and score calibration on held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from termloom.llm import queries, words
from termloom.llm.ftrl import Features, Ftrl, Weights
from termloom.llm.language import (
    TEMPERATURES,
    CharNgramHasher,
    LanguageIdentifier,
    TfIdf,
)
from tests.helpers import collect_sorted
from tests.llm import dense
from tests.llm.corpora import SYLLABLES, documents, fold_of, generate_text

# Syllables for each synthetic language.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "ch sch ung keit ß ei".split(),
    "cc": "жи ло на ст 日 本".split(),
}


@pytest.mark.parametrize("chunk_bytes", [2, 1000])
def test_ngrams_are_counted_per_text(monkeypatch, chunk_bytes):
    monkeypatch.setattr(words, "CHUNK_BYTES", chunk_bytes)
    texts = ["Abab ÄB", "", "日本語 😀😀😀", "a"]
    actual = CharNgramHasher(3, 24).counts(pa.array(texts))
    for row, text in enumerate(f" {text.lower()} " for text in texts):
        ngram_counts = Counter(
            text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)
        )
        assert sorted(actual.values[actual.rows == row]) == sorted(
            ngram_counts.values()
        )


def test_ftrl_step_follows_update_rule_and_l1_zeroes_small_weights():
    learner = Ftrl(alpha=0.5, beta=1, l1=0.1, l2=2)
    state = np.zeros((2, 2, 3))
    features = Features(1, np.array([0, 0]), np.array([0, 1]), np.array([2, 0.1]))
    learner.step(state, features, np.array([[1.0, 0.0]]))
    np.testing.assert_allclose(state[:, 0], [[-1, -0.05, -0.5], [1, 0.0025, 0.25]])
    np.testing.assert_allclose(learner.weights(*state)[0], [0.9 / 6, 0, 0.4 / 5])


def test_identifies_unseen_texts_and_handles_edge_cases(spark):
    train_rows = [
        (i, generate_text(i, 30, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for i in range(30)
    ]
    edge_case_rows = [
        (None, None, "zz"),
        (1, "123", "zz"),
        (2, generate_text(2, 9), None),
        train_rows[0],
        train_rows[0],
    ]
    model = LanguageIdentifier.fit(
        documents(spark, train_rows + edge_case_rows), learner=Ftrl(shard_bytes=10_000)
    )
    test_rows = [
        (i, generate_text(-i, 8, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for i in (1, 2)
    ]
    test_rows += [(None, generate_text(0, 300_000), "aa"), test_rows[0]]
    test_rows += [(3, None, "und"), (4, "", "und"), (5, "12 !? 😀", "und")]
    docs = documents(spark, test_rows)
    predictions = model.identify(docs)
    assert model.languages == tuple(LANGUAGES)
    assert collect_sorted(predictions, "doc_id", "lang_pred") == collect_sorted(
        docs, "doc_id", "lang"
    )
    assert all(
        (row.score == 0) if row.lang_pred == "und" else row.score > 0.5
        for row in predictions.collect()
    )
    assert (np.array([*model.weights.rows()]) == 0).mean() > 0.99


def test_scores_match_dense_reference(spark):
    def count_ngrams(text):
        padded, row = f" {text.lower()} ", np.zeros(1024)
        for start in range(len(padded)):
            state = 0
            for character in padded[start : start + 3]:
                code = (ord(character) + 1) * 0x85EBCA6B % 2**32
                state = (state + (code ^ code >> 15)) * 0x9E3779B1 % 2**32
                row[state >> 22] += 1
        return row

    def compute_tfidf(texts):
        counts = np.array([count_ngrams(text) for text in texts])
        weighted = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
        return weighted / np.linalg.norm(weighted, axis=1, keepdims=True)

    languages, train_examples = list(LANGUAGES), []
    rows = [
        (
            i,
            generate_text(i, 6, LANGUAGES[languages[i % 3]] + SYLLABLES),
            languages[i % 3],
        )
        for i in range(150)
    ]
    docs, (_, texts, _) = documents(spark, rows), zip(*rows)
    model = LanguageIdentifier.fit(
        docs,
        feature_bits=10,
        learner=dense.make_recording_learner(Ftrl(), train_examples),
    )
    idf = 1 + np.log(151 / (1 + sum(count_ngrams(text) > 0 for text in texts)))
    train_texts, targets = zip(*train_examples)
    logits = dense.add_intercept(compute_tfidf(texts)) @ dense.fit_ftrl(
        Ftrl(), compute_tfidf(train_texts), targets
    )
    held_out = np.flatnonzero([text not in train_texts for text in texts])
    soft_labels = (len(held_out) * np.eye(3)[held_out % 3] + 1 / 3) / (
        len(held_out) + 1
    )
    temperature = max(
        TEMPERATURES,
        key=lambda t: (
            soft_labels * np.log(dense.logits_to_probabilities(logits[held_out] / t))
        ).sum(),
    )
    _, predictions, scores = zip(*collect_sorted(model.identify(docs)))
    assert list(predictions) == [languages[i] for i in logits.argmax(axis=1)]
    np.testing.assert_allclose(
        scores,
        dense.logits_to_probabilities(logits / temperature).max(axis=1),
        atol=1e-4,
    )


def test_two_hundred_languages_use_full_feature_space(spark):
    # Each synthetic language has a disjoint three-character alphabet.
    alphabets = {
        f"l{i}": [chr(0x4E00 + 3 * i + j) for j in range(3)] for i in range(200)
    }
    rows = [
        (i, generate_text(i, 8, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for i in range(3)
    ]
    docs = documents(spark, rows)
    model = LanguageIdentifier.fit(docs.where("doc_id > 0"), learner=Ftrl(passes=1))
    assert model.weights.shape == (200, 2**18 + 1)
    assert len(model.weights.values) < 0.001 * 200 * 2**18
    assert collect_sorted(
        model.identify(docs), "doc_id", "lang_pred"
    ) == collect_sorted(docs, "doc_id", "lang")


def test_ties_resolve_to_first_language(spark):
    features = TfIdf(CharNgramHasher(1, 4), np.ones(16))
    model = LanguageIdentifier(("aa", "bb"), features, Weights((2, 17)))
    assert collect_sorted(model.identify(documents(spark, [(1, "word")]))) == [
        (1, "aa", 0.5)
    ]


def test_job_excludes_held_out_labels_from_training(spark, tmp_path):
    rows = [
        (i, generate_text(i, 9), "aa" if fold_of(i) else "secret") for i in range(60)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = queries.predict_document_languages(spark, str(tmp_path))
    assert collect_sorted(predictions) == [
        (i, fold_of(i) == 0, "aa", 1.0) for i in range(60)
    ]


def test_scores_are_calibrated_with_25_percent_label_noise(spark):
    def make_noisy_rows(seeds):
        languages = ["aa", "bb"]
        return [
            (
                i,
                generate_text(i, 20, LANGUAGES[languages[i % 2]]),
                languages[(i + (i % 8 < 2)) % 2],
            )
            for i in seeds
        ]

    test_rows = make_noisy_rows(range(5000, 5400))
    model = LanguageIdentifier.fit(documents(spark, make_noisy_rows(range(2000))))
    predictions = collect_sorted(model.identify(documents(spark, test_rows)))
    accuracy = np.mean(
        [prediction[1] == row[2] for prediction, row in zip(predictions, test_rows)]
    )
    assert np.mean([score for _, _, score in predictions]) == pytest.approx(
        accuracy, abs=0.06
    )


def test_empty_tables(spark):
    model = LanguageIdentifier.fit(documents(spark, []))
    assert model.identify(documents(spark, [])).isEmpty()
    assert collect_sorted(model.identify(documents(spark, [(1, "word")]))) == [
        (1, "und", 0.0)
    ]


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions = queries.predict_document_languages(spark, sample_dir)
    joined = predictions.join(
        queries.read(spark, sample_dir, "documents"), "doc_id"
    ).toPandas()
    assert 0.15 < joined.held_out.mean() < 0.25
    assert (joined.lang == joined.lang_pred)[joined.held_out].mean() > 0.96
