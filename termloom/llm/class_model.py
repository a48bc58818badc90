"""Score texts with a class-based n-gram language model (Brown et al., 1992).

    P(word | history) = P(class of the word | classes of the history) * P(word | its class)

Counts for every word in the corpus are kept in a distributed table (see ``lexicon``). Classes come
from ``exchange`` clustering. Common words are scored locally within each task; only the remaining
words need a join to look up their counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    when,
)

from termloom.llm import exchange, words
from termloom.llm.bigrams import BLOCK_TOKENS, Layout, build_neighbor_blocks
from termloom.llm.lexicon import COUNT_CHUNK_BYTES, END, Lexicon, Vocabulary
from termloom.llm.rows import text_or_empty
from termloom.llm.tallies import sum_partition_arrays
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import materialize_as_table

PSEUDO_COUNT = 0.5
SMOOTHING_STRENGTHS = np.geomspace(1, 1e5, 21)
MAX_CELLS = 1 << 24
SUMS_SCHEMA = "n_tokens long, n_common long, of_words double, of_classes double, others array<string>"


@dataclass(frozen=True)
class Classifier:
    """Maps a word to its class: its ``label`` in ``far`` if present, else by its lexicon unit."""

    lexicon: Lexicon
    near: np.ndarray
    far: Lookup | None

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        vocabulary: Vocabulary,
        n_classes: int,
        tolerance: float,
        block_tokens: int,
    ) -> "Classifier":
        """Cluster the vocabulary's units by their bigrams in column ``text``."""
        lexicon = vocabulary.lexicon
        n_near = vocabulary.n_near

        def to_sequences(batches: words.Batches) -> Iterator[np.ndarray]:
            for chunk in words.gathered(batches, COUNT_CHUNK_BYTES // 2):
                parts = (
                    lexicon.tokens(part).labels for part in words.split_batches([chunk])
                )
                yield np.concatenate([[0], *parts])

        layout = Layout.of(vocabulary.n_units, vocabulary.n_tokens, block_tokens)
        labeled_texts = lexicon.with_far_labels(texts, vocabulary.far)
        blocks = build_neighbor_blocks(labeled_texts, to_sequences, layout, n_near)
        classes = exchange.cluster_words(blocks, layout, n_near, n_classes, tolerance)
        if vocabulary.far is None:
            return cls(lexicon, classes.near, None)
        unit_classes = (
            classes.table(texts.sparkSession).toDF("label", "class").hint("merge")
        )
        far_classes = vocabulary.far.table.join(unit_classes, "label").select(
            "word", "class"
        )
        return cls(
            lexicon, classes.near, Lookup(far_classes.toDF("word", "label"), "word")
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add a ``class`` column with the class of each ``word``."""
        lexicon = self.lexicon
        near_classes = self.near.astype(np.int64)
        class_col = words.map_texts(
            col("word"),
            lambda chunk: pa.array(near_classes[lexicon.look_up(chunk)[0]]),
            "long",
        )
        if self.far is not None:
            df = self.far.join(df, "left")
            class_col = coalesce("label", class_col)
        class_col = when(col("word") == END, 0).otherwise(class_col)
        return df.withColumn("class", class_col).drop("label")

    def count_grams(self, texts: DataFrame, n_classes: int, order: int) -> np.ndarray:
        """Count the class n-grams in column ``text``, with one array axis per n-gram position."""
        lexicon, near_classes = self.lexicon, self.near

        def count_partition(batches: words.Batches) -> Iterator[np.ndarray]:
            for chunk in words.gathered(batches, COUNT_CHUNK_BYTES // 4):
                parts = (
                    lexicon.tokens(part, near_classes).labels
                    for part in words.split_batches([chunk])
                )
                indices = np.concatenate(
                    [_ngram_indices(part, n_classes, order) for part in parts]
                )
                yield np.bincount(indices, minlength=n_classes**order)

        counts = sum_partition_arrays(
            lexicon.with_far_labels(texts, self.far), count_partition, n_classes**order
        )
        return counts.reshape((n_classes,) * order)


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``vocabulary`` has each training token as ``word`` with its ``count``.

    ``transitions`` holds the log10 probability of the last class in each class n-gram, and
    ``masses`` holds the smoothed token count of each class.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    classifier: Classifier
    transitions: np.ndarray
    masses: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_classes: int = 64,
        order: int = 3,
        least_count: int = 20,
        tolerance: float = 1e-3,
        broadcast_words: int | None = None,
        block_tokens: int = BLOCK_TOKENS,
    ) -> "ClassModel":
        """Fit on all of column ``text``, splitting on ASCII whitespace and lowercasing A to Z.

        Words that occur at least ``least_count`` times are clustered individually. Texts are
        never truncated, and rows are not deduplicated.

        ``broadcast_words`` caps the words broadcast to tasks; by default the broadcast limit does.
        Like ``block_tokens``, the size of a stored bigram block, it only affects the query plan.
        """
        if n_classes < 2 or order < 1 or n_classes ** max(order, 2) > MAX_CELLS:
            raise ValueError(
                f"Need two classes or more, and at most {MAX_CELLS} class n-grams"
            )
        texts = docs.select(text_or_empty().alias("text"))
        vocabulary = Vocabulary.of(texts, least_count, broadcast_words)
        classifier = Classifier.fit(
            texts, vocabulary, n_classes, tolerance, block_tokens
        )
        ngram_counts = classifier.count_grams(texts, n_classes, order)
        tokens_per_class = ngram_counts.reshape(-1, n_classes).sum(axis=0)
        words_per_class = dict(
            classifier.classify(vocabulary.table).groupBy("class").count().collect()
        )
        # Class 0 contains only END; every other class gets one extra member for unseen words.
        n_members = np.array(
            [1, *(words_per_class.get(label, 0) + 1 for label in range(1, n_classes))]
        )
        transitions = np.log10(smooth_counts(ngram_counts))
        masses = tokens_per_class + PSEUDO_COUNT * n_members
        totals = int(tokens_per_class.sum()), sum(words_per_class.values())
        return cls(vocabulary.table, *totals, classifier, transitions, masses)

    def word_classes(self) -> DataFrame:
        """Return the vocabulary with each word's ``class``."""
        return self.classifier.classify(self.vocabulary)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, token counts, log10 probabilities and ``perplexity`` for every row.

        ``n_known`` counts the tokens seen in training. ``score`` comes from this model, and
        ``base_score`` from a unigram baseline with the same pseudo-count. Null or empty text is
        scored as a single ``END`` token, and long texts are never truncated. A model fitted on an
        empty corpus treats every token as unknown.
        """
        row_id = monotonically_increasing_id().alias("row")
        partial_scores = materialize_as_table(self._sums(docs).select(row_id, "*"))
        correction = F.sum(log10(1 + col("count") / PSEUDO_COUNT)).alias("bonus")
        rare_words = partial_scores.select("row", explode("others").alias("word")).join(
            self.vocabulary, "word"
        )
        rare_words = rare_words.groupBy("row").agg(
            count("*").alias("n_rare"), correction
        )
        word_score = col("of_words") + coalesce("bonus", lit(0.0))
        base_mass = lit(self.n_tokens + PSEUDO_COUNT * (self.n_distinct + 1))
        score = word_score + col("of_classes")
        return partial_scores.join(rare_words, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_common") + coalesce("n_rare", lit(0))).alias("n_known"),
            (word_score - col("n_tokens") * log10(base_mass)).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )

    def _sums(self, docs: DataFrame) -> DataFrame:
        """Score each text with non-broadcast words treated as unseen; list them in ``others``."""
        lexicon = self.classifier.lexicon
        near_classes = self.classifier.near
        n_classes = len(self.masses)
        order = self.transitions.ndim
        log_factors = (self.transitions - np.log10(self.masses)).ravel()

        def score_batches(batches: words.Batches) -> Iterator[pa.RecordBatch]:
            for chunk in words.split_batches(batches):
                offsets, classes, counts, rare_words = lexicon.tokens(
                    chunk, near_classes
                )
                terms = {
                    "n_common": np.sign(counts),
                    "of_words": np.log10(counts + PSEUDO_COUNT),
                    "of_classes": log_factors[
                        _ngram_indices(classes, n_classes, order)
                    ],
                }
                sums = {
                    name: np.add.reduceat(term, offsets[:-1])
                    for name, term in terms.items()
                }
                doc_cols = {"doc_id": chunk["doc_id"], "n_tokens": np.diff(offsets)}
                yield pa.record_batch({**doc_cols, **sums, "others": rare_words})

        texts = docs.select("doc_id", text_or_empty().alias("text"))
        schema = f"doc_id {texts.schema[0].dataType.simpleString()}, {SUMS_SCHEMA}"
        return lexicon.with_far_labels(texts, self.classifier.far).mapInArrow(
            score_batches, schema
        )


def smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to last-axis probabilities, interpolated with the next lower order.

    The smoothing strength is chosen to maximize the leave-one-out likelihood.
    """
    prior = smooth_counts(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    totals = counts.sum(axis=-1, keepdims=True)

    def score_leave_one_out(strength: float) -> float:
        smoothed = np.maximum(counts - 1, 0) + strength * prior
        return (
            counts * np.log(smoothed / (np.maximum(totals - 1, 0) + strength))
        ).sum()

    strength = max(SMOOTHING_STRENGTHS, key=score_leave_one_out)
    return (counts + strength * prior) / (totals + strength)


def _ngram_indices(classes: np.ndarray, n_classes: int, order: int) -> np.ndarray:
    """Return the flat index of each token's class n-gram, left-padding texts with END's class."""
    indices, history = classes, classes
    for lag in range(1, order):
        shifted = np.concatenate([np.zeros(lag, classes.dtype), classes])[
            : len(classes)
        ]
        history = shifted if lag == 1 else shifted * (history > 0)
        indices = indices + history * n_classes**lag
    return indices
