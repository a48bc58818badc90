"""Unsupervised topic clustering for corpora without topic labels.

Signed feature hashing maps a text's distinct words to a low-dimensional *sketch* (Weinberger et
al., 2009), so texts that share words have high cosine similarity. Each language's mean direction is
projected out; otherwise the clusters would just be the languages. Spherical k-means then clusters
the sketches of all documents. The model size is independent of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from termloom.learning.sparse import one_hot, safe_reciprocal
from termloom.llm import words
from termloom.llm.rows import valid_utf8_text
from termloom.llm.tallies import sum_partition_arrays

SKETCH_SIZE, LANGUAGE_BUCKETS = 256, 1024
# Sketches are scaled to this L2 norm and rounded to integers, so their sums are order-independent.
SKETCH_LENGTH = 127
WORD_BITS = 40
PUNCTUATION = "!\"'(),.:;?[]"
# Only initialization uses a sample: the best of several short k-means runs provides the centers.
SEED_ROWS, N_TRIALS, TRIAL_STEPS = 4096, 8, 10


@dataclass(frozen=True)
class Topics:
    """Topic model: mean directions per language bucket (``languages``) and topic ``centers``."""

    languages: np.ndarray
    centers: np.ndarray

    @classmethod
    def fit(
        cls, profiles_df: DataFrame, n_topics: int = 8, tolerance: float = 0.01
    ) -> "Topics":
        """Cluster all rows of a materialized DataFrame with the fields of ``profile_text``.

        Iteration stops once the relative gain in total similarity is at most ``tolerance``. With
        too few distinct texts, some topics remain empty.
        """
        sketches_df = profiles_df.select("sketch", "bucket")

        def sum_by_language(batches: words.Batches) -> Iterator[np.ndarray]:
            for batch in batches:
                indices = batch["bucket"].to_numpy()[:, None] * SKETCH_SIZE + np.arange(
                    SKETCH_SIZE
                )
                yield np.bincount(
                    indices.ravel(),
                    _sketches_to_matrix(batch["sketch"]).ravel(),
                    n_bins,
                )

        n_bins = LANGUAGE_BUCKETS * SKETCH_SIZE
        language_directions = _normalize_rows(
            sum_partition_arrays(sketches_df, sum_by_language, n_bins).reshape(
                -1, SKETCH_SIZE
            )
        )
        model = cls(
            language_directions.astype(np.float32), np.zeros((n_topics, SKETCH_SIZE))
        )
        sample = (
            sketches_df.orderBy(xxhash64("sketch"), "bucket").limit(SEED_ROWS).toArrow()
        )
        sample_vectors = model._residues(
            *(column.combine_chunks() for column in sample.columns)
        )
        model = replace(model, centers=_init_centers(sample_vectors, n_topics))
        prev_similarity = 0.0
        while True:
            sums = sum_partition_arrays(
                sketches_df, model._sums, model.centers.size
            ).reshape(model.centers.shape)
            model = replace(model, centers=_normalize_rows(sums))
            similarity = _lengths(sums).sum()
            if similarity - prev_similarity <= tolerance * similarity:
                return model
            prev_similarity = similarity

    def names(self, sketches: pa.Array, buckets: pa.Array) -> pa.Array:
        """Return each sketch's nearest topic name, choosing the first for ties and empty texts."""
        topic_ids = (self._residues(sketches, buckets) @ self.centers.T).argmax(axis=1)
        return pa.array([f"topic {i}" for i in range(len(self.centers))]).take(
            topic_ids
        )

    def of_profile(self) -> Column:
        """Return a column that assigns a topic to rows with the fields of ``profile_text``."""
        return arrow_udf(lambda *fields: self.names(*fields), "string")(
            "sketch", "bucket"
        )

    def _residues(self, sketches: pa.Array, buckets: pa.Array) -> np.ndarray:
        vectors = _sketches_to_matrix(sketches)
        directions = self.languages[buckets.to_numpy()]
        residuals = np.rint(
            vectors - (vectors * directions).sum(axis=1, keepdims=True) * directions
        )
        return np.rint(SKETCH_LENGTH * _normalize_rows(residuals))

    def _sums(self, batches: words.Batches) -> Iterator[np.ndarray]:
        return (
            _sum_by_nearest_center(self._residues(*batch.columns), self.centers).ravel()
            for batch in batches
        )


def profile_text(model: Topics | None = None) -> Column:
    """Return a struct of ``n_tokens`` and ``topic``, computed from columns ``text`` and ``lang``.

    Without a model, ``sketch`` and ``bucket`` replace ``topic``. Tokens are split on ASCII
    whitespace. Texts are never truncated, and null texts have zero tokens.
    """

    def profile_chunk(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        tokens, offsets = words.split_words(pc.utf8_lower(texts))
        fields = {"sketch": _compute_sketches(tokens, offsets), "bucket": buckets}
        fields = {"topic": model.names(*fields.values())} if model else fields
        return pa.record_batch(
            {"n_tokens": np.diff(offsets), **fields}
        ).to_struct_array()

    @arrow_udf(
        f"n_tokens long, {'topic string' if model else 'sketch binary, bucket long'}"
    )
    def profile_udf(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        profiles = [
            profile_chunk(texts[start:end], buckets[start:end])
            for start, end in words.chunk_bounds(texts)
        ]
        words.release_memory()
        return pa.concat_arrays(profiles)

    bucket = pmod(xxhash64(col("lang").cast("string")), lit(LANGUAGE_BUCKETS))
    return profile_udf.asNondeterministic()(valid_utf8_text(), bucket)


def _compute_sketches(tokens: pa.Array, offsets: np.ndarray) -> pa.Array:
    hashes = words.hash_strings(pc.ascii_trim(tokens, PUNCTUATION)) >> 64 - WORD_BITS
    keys = np.sort(words.segment_ids(offsets) << WORD_BITS | hashes.view(np.int64))
    keys = keys[words.run_offsets(keys)[:-1]]
    indices = (keys >> WORD_BITS) * SKETCH_SIZE + (keys >> 1) % SKETCH_SIZE
    sums = np.bincount(indices, 2 * (keys & 1) - 1, (len(offsets) - 1) * SKETCH_SIZE)
    quantized = np.rint(
        SKETCH_LENGTH * _normalize_rows(sums.reshape(-1, SKETCH_SIZE))
    ).astype(np.int8)
    return pa.array(map(np.ndarray.tobytes, quantized), pa.binary())


def _sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return words.raw_bytes(sketches)[0].view(np.int8).reshape(-1, SKETCH_SIZE)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1, keepdims=True)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors * safe_reciprocal(_lengths(vectors))


def _sum_by_nearest_center(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Assign each vector to its nearest center and return the per-cluster sums."""
    return one_hot((vectors @ centers.T).argmax(axis=1), len(centers)).T @ vectors


def _init_centers(sample_vectors: np.ndarray, n_topics: int) -> np.ndarray:
    def run_trial(seed: int) -> np.ndarray:
        sums = np.resize(
            np.random.default_rng(seed).permutation(sample_vectors),
            (n_topics, SKETCH_SIZE),
        )
        for _ in range(TRIAL_STEPS):
            sums = _sum_by_nearest_center(sample_vectors, _normalize_rows(sums))
        return sums

    return _normalize_rows(
        max(map(run_trial, range(N_TRIALS)), key=lambda sums: _lengths(sums).sum())
    )
