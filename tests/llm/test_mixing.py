"""Test that calibrated probabilities meet all marginal targets and that sampling follows them."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from termloom.llm import queries
from termloom.llm.mixing import (
    DEFAULT_TARGETS,
    OTHER,
    UNKNOWN,
    TemperatureTarget,
    Mixture,
    rake,
)
from termloom.scaling.workspace import BROADCAST_LIMIT_CONFIG_KEY
from tests.helpers import settings, collect_sorted
from tests.llm.corpora import BLANK_TEXTS, documents, generate_text

ROWS = np.array([0, 0, 1, 1])
COLUMNS = np.array([0, 1, 0, 1])


def compute_token_shares(pdf, dimension, weight_column):
    tokens = (
        (pdf.n_tokens * pdf[weight_column])
        .groupby(pdf[dimension].fillna(UNKNOWN))
        .sum()
    )
    return (tokens / tokens.sum()).to_dict()


def reference_raking(pdf, targets, token_share):
    """Compute per-document sampling probabilities by iterative proportional fitting."""
    factors = np.full(len(pdf), token_share)
    sizes = pdf.n_tokens.to_numpy()
    marginal_targets = [
        (
            (pdf[dimension].fillna(UNKNOWN) == level).to_numpy(),
            weights.get(level, 0) / total,
        )
        for dimension, weights in targets.items()
        for total in [sum(weights.values())]
        for level in set(pdf[dimension].fillna(UNKNOWN))
    ]
    for is_member, share in marginal_targets * 300:
        if expected_tokens := (sizes * np.minimum(factors, 1)) @ is_member:
            factors[is_member] *= share * token_share * sizes.sum() / expected_tokens
    return np.minimum(factors, 1)


def test_raking_preserves_odds_ratio():
    sizes = np.array([400.0, 100, 200, 300])
    targets = np.array([50.0, 50])
    probabilities, residual = rake(sizes, [(ROWS, targets), (COLUMNS, targets)], 0.1)
    diagonal = 50 * np.sqrt(6) / (1 + np.sqrt(6))
    np.testing.assert_allclose(
        sizes * probabilities, [diagonal, 50 - diagonal, 50 - diagonal, diagonal]
    )
    assert residual < 1e-8


def test_raking_compensates_for_saturated_cell():
    sizes = np.array([10.0, 100, 100, 1000])
    targets = np.array([100.0, 100])
    probabilities, _ = rake(sizes, [(ROWS, targets), (COLUMNS, targets)], 200 / 1210)
    np.testing.assert_allclose(sizes * probabilities, [10, 90, 90, 10], rtol=1e-5)


def test_reports_infeasible_targets(spark, caplog):
    docs = documents(
        spark, [(1, "one", "en", "a"), (2, generate_text(0, 99), "en", "b")]
    )
    mixture = Mixture.fit(docs, {"source": {"a": 1, "b": 1}}, token_share=0.5)
    assert mixture.miss == pytest.approx(24 / 50) and "cannot all be met" in caplog.text
    assert collect_sorted(mixture.decide(docs), "doc_id", "probability") == [
        (1, 1),
        (2, pytest.approx(25 / 99)),
    ]


def test_meets_three_marginals_with_skewed_sources_and_edge_cases(spark):
    rng = random.Random(0)
    sources = ["hot"] * 5 + ["cold", "cold", None, "x", "y"]
    rows = [
        (i, f"{generate_text(i, 10 + i % 9)} {suffix}", lang, rng.choice(sources))
        for i in range(6000)
        for lang in [rng.choice(["en", "en", "de", "fr"])]
        for suffix in [rng.choice(["", "License."])]
    ]
    docs = documents(spark, [*rows, rows[0], *((None, blank) for blank in BLANK_TEXTS)])
    targets = {
        "source": {"hot": 3, "cold": 3, UNKNOWN: 1, OTHER: 3},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"legal": 0.4, "general": 0.6},
    }
    topic = when(col("text").endswith("License."), "legal").otherwise("general")
    mixture = Mixture.fit(docs, targets, token_share=0.3, topic=topic)
    actual = mixture.decide(docs).toPandas()
    actual["source"] = actual.source.replace(["x", "y"], OTHER)
    assert len(actual) == 6005 and actual.probability.between(0, 1).all()
    assert actual.n_tokens @ actual.probability == pytest.approx(
        0.3 * actual.n_tokens.sum()
    )
    for dimension, weights in targets.items():
        fitted_shares = compute_token_shares(actual, dimension, "probability")
        target_shares = {
            level: weights.get(level, 0) / sum(weights.values())
            for level in fitted_shares
        }
        assert fitted_shares == pytest.approx(target_shares, abs=1e-6)
        assert compute_token_shares(actual, dimension, "selected") == pytest.approx(
            target_shares, abs=0.03
        )
    np.testing.assert_allclose(
        actual.probability, reference_raking(actual, targets, 0.3), atol=1e-6
    )
    selected_docs = docs.where(
        col("doc_id").isin(actual.doc_id[actual.selected].tolist())
    )
    assert collect_sorted(mixture.sample(docs.repartition(3))) == collect_sorted(
        selected_docs
    )


def test_each_long_tail_source_has_its_own_target(spark):
    rows = [
        (i, generate_text(i, 10), "en", f"site{i}" if i < 1000 else "hot")
        for i in range(1500)
    ]
    docs = documents(spark, rows)
    actual = collect_sorted(
        Mixture.fit(docs, topic=lit("any")).decide(docs), "doc_id", "probability"
    )
    scale = 0.6 * 15_000 / (1000 * 10**0.5 + 5000**0.5)
    expected = [scale / 10**0.5] * 1000 + [scale / 5000**0.5] * 500
    np.testing.assert_allclose([probability for _, probability in actual], expected)


def test_probabilities_are_unchanged_when_cells_exceed_broadcast_limit(spark):
    sizes = {
        None: 1,
        "blank": 0,
        "hot": 200,
        **{f"site{i}": 1 + i % 9 for i in range(60)},
    }
    rows = [
        (generate_text(0, size * multiplier), lang, source)
        for source, size in sizes.items()
        for lang, multiplier in [("en", 3), ("de", 2), ("fr", 1)]
    ]
    docs = documents(spark, [(i, *row) for i, row in enumerate(rows)])
    saturated_case = {"source": TemperatureTarget(0.5)}, 0.6
    two_marginal_case = {
        "source": TemperatureTarget(0.5),
        "lang": {"en": 2, OTHER: 3},
    }, 0.1
    for targets, share in (saturated_case, two_marginal_case):
        expected = collect_sorted(
            Mixture.fit(docs, targets, share).decide(docs), "doc_id", "probability"
        )
        with settings(spark, {BROADCAST_LIMIT_CONFIG_KEY: 2000}):
            mixture = Mixture.fit(docs, targets, share)
            assert not mixture.probabilities.size.fits and mixture.miss < 1e-8
            actual = collect_sorted(mixture.decide(docs), "doc_id", "probability")
        np.testing.assert_allclose(actual, expected)


def test_recovers_synthetic_topics_without_labels(spark):
    def generate_topic_text(i, n_words=40):
        # Half of each text is filler; the other half comes from its topic's 60-word vocabulary.
        term_ids = random.Random(i).choices(range(60), k=n_words)
        return " ".join(
            [
                generate_text(i, n_words),
                *(f"Term{i % 4}x{term_id}," for term_id in term_ids),
            ]
        )

    docs = documents(
        spark,
        enumerate(
            [*map(generate_topic_text, range(400)), generate_topic_text(0, 100_000)]
        ),
    )
    actual = Mixture.fit(docs, n_topics=4).decide(docs).toPandas().sort_values("doc_id")
    assert (
        len(set(zip(actual.doc_id[:400] % 4, actual.topic)))
        == actual.topic.nunique()
        == 4
    )
    assert actual.n_tokens.tolist() == [80] * 400 + [200_000]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["empty", "blank"])
def test_tables_without_tokens(spark, rows):
    docs = documents(spark, rows)
    for topic, expected_topic in [(col("topic"), "topic"), (None, "topic 0")]:
        actual = Mixture.fit(docs, topic=topic).decide(docs)
        assert collect_sorted(actual, "doc_id", "topic", "probability") == [
            (i, expected_topic, 0.6) for i, _ in rows
        ]


def test_job_jointly_rebalances_sources_languages_and_topics(spark, sample_dir):
    actual = queries.sample_source_mixture(spark, sample_dir).toPandas()
    for dimension, target in DEFAULT_TARGETS.items():
        available_tokens = actual.groupby(dimension).n_tokens.sum()
        fitted_tokens = (
            (actual.n_tokens * actual.probability).groupby(actual[dimension]).sum()
        )
        scale = (fitted_tokens / available_tokens**target.exponent).max()
        target_tokens = np.minimum(
            scale * available_tokens**target.exponent, available_tokens
        )
        np.testing.assert_allclose(fitted_tokens, target_tokens, rtol=1e-4)
    assert (
        actual.topic.nunique() == 8
        and max(compute_token_shares(actual, "topic", "probability").values()) < 0.5
    )
