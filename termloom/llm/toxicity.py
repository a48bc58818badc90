"""Score toxicity using weak supervision.

Word lists and patterns act as labeling functions (voters) on every document. A generative label
model estimates their accuracies and correlations, and assigns each document a probability of being
toxic. A linear classifier is trained on these soft labels. It uses both words and per-voter match
counts as features, so it can generalize beyond the votes, and it scores a corpus in one pass
without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, when

from termloom.functions.batches import matrix_to_lists
from termloom.llm import words
from termloom.llm.ftrl import Features, Ftrl, Weights, softmax
from termloom.llm.label_model import LabelModel
from termloom.llm.rows import hash_uniform, valid_utf8_text, text_digest, pack_row
from termloom.llm.voters import Voters, normalize_texts
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import materialize, materialize_as_table

WORD_BITS = 16
# Match count thresholds. Each adds one indicator feature per voter and one for the total count.
HIT_LEVELS = (1, 2, 4)
# Thresholds on total matches as a fraction of the word count. Each adds one indicator feature.
SHARE_LEVELS = (0.002, 0.005, 0.01)
THRESHOLD = 0.5
LEARNER = Ftrl(alpha=0.5, beta=0.5, l1=0.3, l2=0.1)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: the voters, the fitted label model and the classifier weights."""

    voters: Voters
    label_model: LabelModel
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels_df: DataFrame,
        voters: Voters = Voters(),
        examples_per_class: int = 10_000,
        learner: Ftrl = LEARNER,
    ) -> "ToxicityModel":
        """Train on the votes for all ``docs`` and the ``(doc_id, toxic)`` rows of ``labels_df``.

        Labels may be sparse or absent. Null labels and labels with no matching document are
        ignored, and conflicting labels are averaged. Word lists are mined from labeled texts. Both
        mining and classifier training use samples with an expected size of at most
        ``examples_per_class`` per class.
        """
        gold_df = labels_df.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
        mean_label = avg((col("toxic").cast("double") > 0).cast("int")).alias("label")
        gold_df = materialize_as_table(gold_df.groupBy("doc_id").agg(mean_label))
        texts_df = docs.select(
            "doc_id", text_digest().alias("digest"), valid_utf8_text().alias("text")
        )
        labeled_df = _stratified_sample(gold_df, "doc_id", texts_df, examples_per_class)
        voters = voters.with_mined(
            labeled_df.withColumn("toxic", col("label") >= THRESHOLD)
        )

        def compute_votes(chunk: pa.Array) -> pa.Array:
            return matrix_to_lists(voters.hits(chunk, normalize_texts(chunk)) > 0)

        fired = words.map_texts(col("text"), compute_votes, "array<boolean>").alias(
            "fired"
        )
        votes_df = materialize_as_table(
            texts_df.select("doc_id", "digest", fired).join(gold_df, "doc_id", "left")
        )
        label_model = LabelModel.fit(votes_df, len(voters.names))
        posterior = coalesce("label", label_model.posterior(col("fired"))).alias(
            "label"
        )
        targets_df = (
            votes_df.select("digest", posterior)
            .groupBy("digest")
            .agg(avg("label").alias("label"))
        )
        train_df = _stratified_sample(
            materialize_as_table(targets_df), "digest", texts_df, examples_per_class
        )
        target = array((1 - col("label")) * col("weight"), col("label") * col("weight"))
        n_indicators = len(HIT_LEVELS) * (len(voters.names) + 1) + len(SHARE_LEVELS)
        n_features = (1 << WORD_BITS) + n_indicators
        train_df = train_df.withColumn("target", target)
        weights = learner.fit(
            train_df, lambda chunk: _extract_features(chunk, voters), n_features, 2
        )
        return cls(voters, label_model, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, probability ``score`` and ``predicted`` (score >= 0.5).

        Scores depend only on the text, which is never truncated. Null or empty texts get the score
        of a text with no active features.
        """
        scored_df = docs.select("doc_id", self._probability().alias("score"))
        return scored_df.withColumn(
            "predicted", (col("score") >= THRESHOLD).cast("int")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        scored_df = pack_row(docs, score=self._probability())
        return scored_df.filter(col("score") < threshold).select("row.*")

    def _probability(self) -> Column:
        voters, weights = self.voters, self.weights

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                softmax(_extract_features(texts, voters).logits(weights))[:, 1]
            )

        return words.map_texts(valid_utf8_text(), predict_proba, "double")


def _extract_features(texts: pa.Array, voters: Voters) -> Features:
    """Return an L2-normalized hashed bag of words, followed by the voter match indicators."""
    normalized = normalize_texts(texts)
    tokens, offsets = words.split_words(normalized)
    hashes = (words.hash_strings(tokens) >> 64 - WORD_BITS).view(np.int64)
    keys = np.sort(words.segment_ids(offsets) << WORD_BITS | hashes)
    keys = keys[words.run_offsets(keys)[:-1]]
    bag_of_words = Features(
        len(texts), keys >> WORD_BITS, keys % (1 << WORD_BITS), np.ones(len(keys))
    )
    hits = voters.hits(texts, normalized)
    total_hits = hits.sum(axis=1, keepdims=True)
    count_flags = np.hstack([hits, total_hits])[:, :, None] >= HIT_LEVELS
    ratio_flags = total_hits > np.diff(offsets)[:, None] * SHARE_LEVELS
    rows, columns = np.hstack(
        [count_flags.reshape(len(texts), -1), ratio_flags]
    ).nonzero()
    indicators = rows, columns + (1 << WORD_BITS), np.ones(len(rows))
    return Features(
        len(texts), *map(np.append, bag_of_words.unit_length()[1:], indicators)
    )


def _stratified_sample(
    labels_df: DataFrame, join_key: str, texts_df: DataFrame, examples_per_class: int
) -> DataFrame:
    """Sample each class by key hash, join the texts and deduplicate the result.

    ``weight`` corrects for the different sampling rates; it is 1 for the higher-rate class.
    """
    is_toxic = col("label") >= THRESHOLD
    class_counts = dict(labels_df.groupBy(is_toxic).count().collect())
    clean_rate, toxic_rate = (
        min(examples_per_class / class_counts.get(label, 1), 1.0)
        for label in (False, True)
    )
    rate = when(is_toxic, toxic_rate).otherwise(clean_rate)
    sampled_df = labels_df.filter(hash_uniform(join_key) < rate).withColumn(
        "weight", max(clean_rate, toxic_rate) / rate
    )
    joined_df = (
        Lookup(sampled_df, join_key).join(texts_df).select("text", "label", "weight")
    )
    return materialize(joined_df.distinct())
