"""Sparse multinomial logistic regression, trained with FTRL-Proximal (McMahan et al., 2013).

Examples are partitioned into shards of bounded size. In each pass, all shards start from the same
state and Spark averages their updates (iterative parameter mixing; McDonald et al., 2010). The
state is sparse: a (class, feature) pair is only stored once a shard gives it a non-zero weight.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from termloom.llm.words import chunk_bounds
from termloom.scaling.workspace import WORD_BYTES, materialize_as_table


class Weights(NamedTuple):
    """A sparse weight matrix with one row per class and the intercepts in the last column."""

    shape: tuple[int, int]
    cells: np.ndarray = np.zeros(0, np.int64)
    values: np.ndarray = np.zeros(0, np.float32)

    def rows(self) -> Iterator[np.ndarray]:
        """Yield a dense weight vector for each class."""
        n_classes, width = self.shape
        for start, end in pairwise(
            self.cells.searchsorted(width * np.arange(n_classes + 1))
        ):
            row = np.zeros(width, np.float32)
            row[self.cells[start:end] % width] = self.values[start:end]
            yield row


class Features(NamedTuple):
    """A sparse feature matrix in COO format, with one row per text and no duplicate entries."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def unit_length(self) -> "Features":
        """Normalize each row to unit L2 norm."""
        norms = np.sqrt(np.bincount(self.rows, self.values**2, self.n_rows))
        return self._replace(values=self.values / norms[self.rows])

    def logits(self, weights: Weights) -> np.ndarray:
        """Return each row's logit for each class."""
        class_logits = [
            np.bincount(self.rows, coefs[self.columns] * self.values, self.n_rows)
            + coefs[-1]
            for coefs in weights.rows()
        ]
        return np.column_stack(class_logits)


Featurizer = Callable[[pa.Array], Features]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal hyperparameters. ``l1`` and ``l2`` define the elastic-net penalty.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. A shard
    with fewer than ``least_steps`` batches repeats them within each pass.
    """

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    passes: int = 3
    batch_rows: int = 32
    least_steps: int = 40
    shard_bytes: int = 4 << 20

    def fit(
        self,
        examples: DataFrame,
        featurize: Featurizer,
        n_features: int,
        n_classes: int,
    ) -> Weights:
        """Fit the weights for ``Features.logits``. All weights are 0 if there are no examples.

        ``examples`` has ``text`` and ``target``, the example's weight for each class. It is scanned
        twice. Each shard is then stored as one row, so training passes never shuffle the texts. A
        task holds two accumulators per class for each feature that occurs in its shard.
        """
        shape, cells, state = (
            (n_classes, n_features + 1),
            np.zeros(0, np.int64),
            np.zeros((2, 0)),
        )
        row_bytes = octet_length("text") + lit(WORD_BYTES * (n_classes + 2))
        n_shards = ceil(
            (examples.agg(F.sum(row_bytes)).first()[0] or 0) / self.shard_bytes
        )
        if not n_shards:
            return Weights(shape)
        row_hash = xxhash64("text", "target").alias("turn")
        members = sort_array(collect_list(struct(row_hash, "text", "target"))).alias(
            "members"
        )
        df = examples.select(
            "text", "target", pmod(row_hash, n_shards).cast("int").alias("shard")
        )
        packed_df = df.repartitionById(n_shards, "shard").groupBy("shard").agg(members)
        shards_df = materialize_as_table(packed_df)
        for _ in range(self.passes):
            train = self._trainer(shape, cells, state, featurize)
            deltas_df = shards_df.mapInArrow(train, "cell bigint, z double, n double")
            totals = deltas_df.groupBy("cell").agg(F.sum("z"), F.sum("n")).toArrow()
            updated_cells, *delta_sums = (
                column.to_numpy() for column in totals.columns
            )
            cells, inverse = np.unique(
                np.append(cells, updated_cells), return_inverse=True
            )
            terms = np.hstack([state, np.array(delta_sums) / n_shards])
            state = np.array([np.bincount(inverse, term, len(cells)) for term in terms])
        values = self.weights(*state).astype(np.float32)
        return Weights(shape, cells[values != 0], values[values != 0])

    def _trainer(
        self,
        shape: tuple[int, int],
        cells: np.ndarray,
        initial: np.ndarray,
        featurize: Featurizer,
    ) -> Callable:
        def train(examples: pa.StructArray) -> pa.RecordBatch:
            _, texts, targets = examples.flatten()
            targets = targets.flatten().to_numpy().reshape(len(texts), -1)
            batches = [
                (featurize(texts[start:end]), targets[start:end])
                for chunk_start, chunk_end in chunk_bounds(texts)
                for start in range(chunk_start, chunk_end, self.batch_rows)
                for end in [min(start + self.batch_rows, chunk_end)]
            ]
            is_active = np.arange(shape[1]) == shape[1] - 1
            for features, _ in batches:
                is_active[features.columns] = True
            local_index, (classes, columns) = np.cumsum(is_active) - 1, np.divmod(
                cells, shape[1]
            )
            in_shard = is_active[columns]
            existing = (..., classes[in_shard], local_index[columns[in_shard]])
            state = np.zeros((2, shape[0], is_active.sum()))
            state[existing] = initial[:, in_shard]
            for features, target in batches * ceil(self.least_steps / len(batches)):
                self.step(
                    state,
                    features._replace(columns=local_index[features.columns]),
                    target,
                )
            emit_mask = np.abs(state[0]) > self.l1
            emit_mask[existing] = True
            state[existing] -= initial[:, in_shard]
            (z, n), (classes, columns) = state[:, emit_mask], emit_mask.nonzero()
            updated_cells = classes * shape[1] + np.flatnonzero(is_active)[columns]
            return pa.record_batch({"cell": updated_cells, "z": z, "n": n})

        return lambda batches: (
            train(row.values) for batch in batches for row in batch["members"]
        )

    def step(self, state: np.ndarray, features: Features, targets: np.ndarray) -> None:
        """Update ``state`` in place from one mini-batch.

        ``state`` holds the adjusted gradient sums ``z``, then the sums of squared gradients ``n``.
        """
        active, inverse = np.unique(features.columns, return_inverse=True)
        active = np.append(active, state.shape[2] - 1)
        inputs = np.zeros((features.n_rows, len(active)))
        inputs[features.rows, inverse], inputs[:, -1] = features.values, 1
        z, n = state[:, :, active]
        weights = self.weights(z, n)
        errors = (
            softmax(inputs @ weights.T) * targets.sum(axis=1, keepdims=True) - targets
        )
        gradient = errors.T @ inputs
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        state[:, :, active] = z + gradient - sigma * weights, new_n

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulators. A weight is exactly 0 where ``abs(z) <= l1``."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
