"""Tests that the label model estimates voter accuracy and the classifier flags held-out toxic text.

The abusive phrases and nonsense swear words in this module are synthetic test data.
"""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from termloom.llm import queries, words
from termloom.llm.label_model import LabelModel
from termloom.llm.toxicity import LEARNER, ToxicityModel
from termloom.llm.voters import Voters, normalize_texts
from tests.helpers import make_df, collect_sorted
from tests.llm import dense
from tests.llm.corpora import BLANK_TEXTS, documents, fold_of, generate_text

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_voters_match_whole_words_prefixes_and_patterns():
    voters = Voters({"list": ["scum", "idiot*", "é.*"], "none": []}, {"loud": "!!"})
    texts = pa.array(["“SCUM”, Idiots!!", "scummy videoidiot", "", "éa"])
    assert voters.hits(texts, normalize_texts(texts)).tolist() == [
        [2, 0, 1],
        *[[0, 0, 0]] * 3,
    ]
    consecutive_terms = pa.array(["scum scum idiot scum"])
    assert voters.hits(
        consecutive_terms, normalize_texts(consecutive_terms)
    ).tolist() == [[4, 0, 0]]


def test_label_model_estimates_accuracy_and_detects_duplicate_voter_without_labels(
    spark,
):
    rng = np.random.default_rng(0)
    true_labels = rng.random(20_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.03, 0.02, 0.2], [0.8, 0.7, 0.6, 0.7, 0.4]])
    fired = rng.random((len(true_labels), 5)) < rates[true_labels.astype(int)]
    fired = np.column_stack([fired, fired[:, 4]])
    votes_df = make_df(
        spark,
        [(row, None) for row in fired.tolist()],
        "fired array<boolean>, label double",
    )
    model = LabelModel.fit(votes_df, 6)
    np.testing.assert_allclose(
        model.accuracy, (fired == true_labels[:, None]).mean(axis=0), atol=0.03
    )
    np.testing.assert_allclose(
        model.precision, true_labels @ (fired / fired.sum(axis=0)), atol=0.08
    )
    assert model.correlation[4, 5] > 0.99 and abs(model.correlation[0, 1]) < 0.15
    assert model.parents[5] == 4 or model.parents[4] == 5
    duplicate_voters_only_df = votes_df.where(
        col("fired") == lit([False] * 4 + [True] * 2)
    )
    assert (
        duplicate_voters_only_df.select(model.posterior(col("fired"))).first()[0] < 0.1
    )


def test_learns_out_of_lexicon_toxic_terms_from_few_labels(spark):
    def make_text(i):
        return generate_text(i, 60) + (
            f" zorgle{i}a, Zorgle{i}b! zorgle{i}c" if i % 10 == 0 else ""
        )

    rows = [(i, make_text(i)) for i in range(400)]
    edge_case_rows = [
        *((None, blank) for blank in BLANK_TEXTS),
        rows[1],
        rows[10],
        (401, generate_text(0, 150_000)),
    ]
    labels = [(i, int(i % 10 == 0)) for i in range(150)] + [
        (None, 1),
        (2, None),
        (3, 0),
        (999, 1),
    ]
    docs = documents(spark, rows + edge_case_rows)
    model = ToxicityModel.fit(
        docs, make_df(spark, labels, LABEL_SCHEMA), examples_per_class=100
    )
    assert model.voters.lexicons["mined_1"] == ["zorgle*"]
    assert collect_sorted(model.drop_toxic(docs)) == collect_sorted(
        docs.where("doc_id IS NULL OR doc_id % 10 > 0")
    )
    assert all(0 < row.score < 1 for row in model.score(docs).collect())


def test_mining_selects_term_despite_many_higher_ranked_terms(spark):
    high_ranked_text = " ".join(f"w{i:07}" for i in range(21_000))
    rows = [(high_ranked_text, True, 9.0)] * 2 + [("zorg", True, 3.0)] * 2
    voters = Voters().with_mined(
        make_df(spark, rows, "text string, toxic boolean, weight double")
    )
    assert "zorg*" in voters.lexicons["mined_1"]


def test_posteriors_and_scores_match_dense_reference(spark):
    def compute_posterior(votes):
        class_weights = []
        for label, cooccurrence in enumerate(model.label_model.together):
            class_size = cooccurrence[-1, -1]
            fire_counts = cooccurrence[-1]
            class_weight = class_size + (0.9, 0.1)[label]
            for voter, parent in enumerate(model.label_model.parents):
                n_joint = cooccurrence[voter, parent]
                n_given = fire_counts[parent]
                if not [*votes, True][parent]:
                    n_joint = fire_counts[voter] - n_joint
                    n_given = class_size - n_given
                rate = (
                    n_joint
                    + (fire_counts[voter] + (0.1, 0.5)[label]) / (class_size + 1)
                ) / (n_given + 1)
                class_weight *= rate if votes[voter] else 1 - rate
            class_weights.append(class_weight)
        return class_weights[1] / sum(class_weights)

    def featurize(text):
        tokens, bag = text.split(), np.zeros(2**16)
        bag[words.hash_strings(pa.array(tokens)) >> 48] = 1
        hits = [tokens.count(term) for term in terms]
        count_features = [
            n >= threshold for n in [*hits, sum(hits)] for threshold in (1, 2, 4)
        ]
        ratio_features = [
            sum(hits) > ratio * len(tokens) for ratio in (0.002, 0.005, 0.01)
        ]
        return np.concatenate(
            [bag / np.linalg.norm(bag), count_features, ratio_features]
        )

    rng = np.random.default_rng(0)
    terms = ["zorg", "blip", "snark"]
    recorded_examples = []
    hits = rng.poisson(np.where(np.arange(90) % 3, 0.1, 1.5)[:, None], (90, 3))
    texts = [
        " ".join([generate_text(i, 8), *np.repeat(terms, row)])
        for i, row in enumerate(hits)
    ]
    docs = documents(spark, list(enumerate(texts)))
    voters = Voters({t: [t] for t in terms}, {})
    learner = dense.make_recording_learner(LEARNER, recorded_examples)
    model = ToxicityModel.fit(
        docs, make_df(spark, [], LABEL_SCHEMA), voters, learner=learner
    )
    posteriors = np.array([compute_posterior(row > 0) for row in hits])
    votes, (train_texts, targets) = dense.add_intercept(hits > 0), zip(
        *recorded_examples
    )
    np.testing.assert_allclose(
        model.label_model.together[1], votes.T * posteriors @ votes, atol=1
    )
    np.testing.assert_allclose(
        np.array(targets)[:, 1], posteriors[[*map(texts.index, train_texts)]]
    )
    features = np.array([featurize(text) for text in texts])
    features = features[:, features.any(axis=0)]
    weights = dense.fit_ftrl(
        LEARNER, features[[*map(texts.index, train_texts)]], targets
    )
    expected = dense.logits_to_probabilities(dense.add_intercept(features) @ weights)[
        :, 1
    ]
    np.testing.assert_allclose(
        [row[1] for row in collect_sorted(model.score(docs))], expected, atol=1e-4
    )


def test_job_excludes_held_out_labels_from_training(spark, sample_dir, monkeypatch):
    def raise_with_training_folds(docs, labels):
        raise LookupError({fold_of(row.doc_id) for row in labels.collect()})

    monkeypatch.setattr(ToxicityModel, "fit", raise_with_training_folds)
    with pytest.raises(LookupError, match="{1, 2, 3, 4}"):
        queries.compute_toxicity_scores(spark, sample_dir)


def test_built_in_voters_work_without_labels(spark):
    toxic_phrases = [
        "stupid idiot",
        "shut up, moron",
        "pathetic shit",
        "you are such a loser, shut up",
    ]
    rows = [
        (i, f"{generate_text(i, 40)} {toxic_phrases[i // 8 % 4] if i % 8 == 0 else ''}")
        for i in range(320)
    ]
    docs = documents(spark, rows)
    scores_df = ToxicityModel.fit(docs, make_df(spark, [], LABEL_SCHEMA)).score(docs)
    assert collect_sorted(scores_df, "doc_id", "predicted") == [
        (i, i % 8 == 0) for i in range(320)
    ]


def test_empty_tables(spark):
    model = ToxicityModel.fit(documents(spark, []), make_df(spark, [], LABEL_SCHEMA))
    assert model.score(documents(spark, [])).isEmpty()
    assert collect_sorted(model.score(documents(spark, [(1, "word")]))) == [(1, 0.5, 1)]


def test_job_detects_held_out_toxic_documents(spark, sample_dir):
    scores_df = queries.compute_toxicity_scores(spark, sample_dir).where("held_out")
    rows = scores_df.join(
        queries.read(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert set(map(fold_of, rows.doc_id)) == {0}
    assert rows.predicted[rows.toxic == 1].mean() >= 0.7
    assert rows.predicted[rows.toxic == 0].mean() <= 0.03
