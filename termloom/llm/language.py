"""Language identification: logistic regression on TF-IDF character n-grams, then calibration.

Document frequencies are counted over all labelled documents. The classifier is fitted on a bounded
sample of each language, then calibrated by temperature scaling on a held-out sample (Guo et al.,
2017). N-grams are hashed, so the model's size does not depend on the corpus, and prediction is a
single pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, lit, when

from termloom.llm import words
from termloom.llm.ftrl import Features, Ftrl, Weights, softmax
from termloom.llm.rows import hash_uniform, valid_utf8_text
from termloom.llm.tallies import sum_partition_arrays
from termloom.scaling.workspace import materialize_as_table

UNDETERMINED = "und"
LETTER = r"\p{L}"
CALIBRATION_FRACTION = 0.15
TEMPERATURES = np.geomspace(1 / 16, 16, 161)
# Odd constants for multiplicative hashing of code points.
CHARACTER_FACTOR = np.uint32(0x85EBCA6B)
GRAM_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lower-cased character n-grams of length 1 to ``longest`` into ``bits`` bits."""

    longest: int
    bits: int

    def counts(self, texts: pa.Array) -> Features:
        """Count the n-grams in a chunk of texts. Long texts are read in blocks, not truncated."""
        lowered = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
        offsets = words.lengths_to_offsets(pc.utf8_length(lowered).to_numpy())
        utf32_bytes = words.raw_bytes(lowered)[0].tobytes().decode().encode("utf-32-le")
        code_points = np.frombuffer(utf32_bytes, np.uint32)
        block_size = 2 * words.CHUNK_BYTES
        keys, counts = self._count_stretch(code_points, offsets, 0, block_size)
        for start in range(block_size, len(code_points), block_size):
            block_keys, block_counts = self._count_stretch(
                code_points, offsets, start, start + block_size
            )
            keys, inverse = np.unique(np.append(keys, block_keys), return_inverse=True)
            counts = np.bincount(inverse, np.append(counts, block_counts))
        keys = keys.astype(np.int64)
        return Features(
            len(texts), keys >> self.bits, keys & (1 << self.bits) - 1, counts
        )

    def _count_stretch(
        self, code_points: np.ndarray, offsets: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the n-grams starting in ``[start, end)`` by packed (row, feature) key."""
        char_hashes = (
            code_points[start : end + self.longest - 1] + 1
        ) * CHARACTER_FACTOR
        char_hashes ^= char_hashes >> 15
        key_dtype = np.uint32 if len(offsets) << self.bits <= 1 << 32 else np.uint64
        lengths = np.diff(np.clip(offsets, start, start + len(char_hashes)))
        row_keys = np.repeat(
            np.arange(len(lengths), dtype=key_dtype) << self.bits, lengths
        )
        hashes = np.zeros(len(char_hashes) + 1, np.uint32)
        keys = []
        for shift in range(self.longest):
            hashes = (hashes[:-1] + char_hashes[shift:]) * GRAM_FACTOR
            n = min(len(hashes), end - start)
            within_text = row_keys[:n] == row_keys[shift : shift + n]
            keys.append((row_keys[:n] | hashes[:n] >> 32 - self.bits)[within_text])
        keys = np.sort(np.concatenate(keys))
        run_offsets = words.run_offsets(keys)
        return keys[run_offsets[:-1]], np.diff(run_offsets)


@dataclass(frozen=True)
class TfIdf:
    """Unit-length vectors of ``(1 + ln count) * idf`` over hashed character n-grams."""

    grams: CharNgramHasher
    idf: np.ndarray

    def __call__(self, texts: pa.Array) -> Features:
        counts = self.grams.counts(texts)
        values = (1 + np.log(counts.values.astype(np.float32))) * self.idf[
            counts.columns
        ]
        return counts._replace(values=values).unit_length()


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier; ``weights`` has one row per entry in ``languages``."""

    languages: tuple[str, ...]
    features: TfIdf
    weights: Weights
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        examples_per_language: int = 5_000,
        max_ngram_length: int = 3,
        feature_bits: int = 18,
        learner: Ftrl = Ftrl(),
    ) -> "LanguageIdentifier":
        """Fit on ``text`` and ``lang``, ignoring rows with no language or no letters.

        The classifier is trained on a deduplicated hash-based sample, with an expected size of at
        most ``examples_per_language`` per language. Texts are not truncated. There are
        ``2 ** feature_bits`` features for any number of languages; only non-zero weights are kept.
        """
        docs = labelled.select(
            valid_utf8_text().alias("text"), col("lang").cast("string")
        )
        docs = docs.filter(col("lang").isNotNull() & col("text").rlike(LETTER))
        doc_counts = dict(docs.groupBy("lang").count().collect())
        languages = tuple(sorted(doc_counts))
        hasher = CharNgramHasher(max_ngram_length, feature_bits)
        vectorizer = TfIdf(hasher, _compute_idf(docs, hasher, sum(doc_counts.values())))
        if not languages:
            return cls(
                (UNDETERMINED,), vectorizer, Weights((1, len(vectorizer.idf) + 1))
            )
        label = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
        fractions = lit(
            [examples_per_language / doc_counts[language] for language in languages]
        )
        raw_sample = docs.select("text", label.alias("label")).filter(
            hash_uniform("text") < fractions[col("label")]
        )
        sample = materialize_as_table(raw_sample.distinct())
        # Languages with few examples need all of them for training, so none are held out.
        can_hold_out = lit(
            [doc_counts[language] * CALIBRATION_FRACTION >= 3 for language in languages]
        )
        is_holdout = can_hold_out[col("label")] & (
            hash_uniform("label", "text") < CALIBRATION_FRACTION
        )
        target = array(
            *((col("label") == i).cast("double") for i in range(len(languages)))
        )
        train_df = sample.filter(~is_holdout).withColumn("target", target)
        weights = learner.fit(train_df, vectorizer, len(vectorizer.idf), len(languages))
        return cls(languages, vectorizer, weights)._calibrated(
            sample.filter(is_holdout)
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for every row.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the
        training set was empty. Ties between languages are broken alphabetically.
        """
        predictions = docs.select(
            "doc_id",
            valid_utf8_text().rlike(LETTER).alias("has_letter"),
            self._guess(valid_utf8_text()).alias("guess"),
        )
        is_identifiable = col("has_letter") & lit(self.languages != (UNDETERMINED,))
        return predictions.select(
            "doc_id",
            when(is_identifiable, col("guess.lang"))
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            when(is_identifiable, col("guess.score")).otherwise(0.0).alias("score"),
        )

    def _guess(self, text: Column) -> Column:
        def predict_batch(texts: pa.Array) -> pa.Array:
            probs = softmax(
                self.features(texts).logits(self.weights) / self.temperature
            )
            predicted = pa.array(self.languages).take(probs.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predicted, probs.max(axis=1)], ["lang", "score"]
            )

        return words.map_texts(text, predict_batch, "lang string, score double")

    def _calibrated(self, holdout_df: DataFrame) -> "LanguageIdentifier":
        """Return the model with the temperature that minimizes log loss on held-out examples.

        As in Platt scaling, targets are smoothed with a pseudo-count of one, so that a perfectly
        classified sample does not drive the temperature to zero.
        """

        def compute_loss_terms(batches: words.Batches) -> Iterator[np.ndarray]:
            for chunk in words.split_batches(batches):
                logits = self.features(chunk["text"]).logits(self.weights)
                logits -= logits.max(axis=1, keepdims=True)
                log_normalizers = [
                    np.log(np.exp(logits / t).sum(axis=1)).sum() for t in TEMPERATURES
                ]
                true_logit_sum = logits[
                    np.arange(len(chunk)), chunk["label"].to_numpy()
                ].sum()
                yield np.array(
                    [
                        len(chunk),
                        true_logit_sum,
                        logits.mean(axis=1).sum(),
                        *log_normalizers,
                    ]
                )

        n, true_logit_sum, mean_logit_sum, *log_normalizers = sum_partition_arrays(
            holdout_df, compute_loss_terms, len(TEMPERATURES) + 3
        )
        loss = (
            log_normalizers
            - (n * true_logit_sum + mean_logit_sum) / (n + 1) / TEMPERATURES
        )
        return (
            replace(self, temperature=float(TEMPERATURES[loss.argmin()])) if n else self
        )


def _compute_idf(docs: DataFrame, hasher: CharNgramHasher, n_docs: int) -> np.ndarray:
    """Return each feature's smoothed inverse document frequency."""

    def count_doc_frequencies(batches: words.Batches) -> Iterator[np.ndarray]:
        for chunk in words.split_batches(batches):
            yield np.bincount(
                hasher.counts(chunk["text"]).columns, minlength=1 << hasher.bits
            )

    doc_frequencies = sum_partition_arrays(
        docs.select("text"), count_doc_frequencies, 1 << hasher.bits
    )
    return (1 + np.log((1 + n_docs) / (1 + doc_frequencies))).astype(np.float32)
