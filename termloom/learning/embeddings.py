"""Dense term embeddings learned by factorizing a term-context association matrix.

Factorizing positive pointwise mutual information (PPMI) yields vectors similar to skip-gram's (Levy
and Goldberg, 2014), but needs only counts, so it scales like an aggregation. A frequent term
co-occurs with nearly the whole vocabulary, so each term's row is split into bounded chunks and the
partial products are summed.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    ceil,
    col,
    collect_list,
    count,
    lit,
    pmod,
    sort_array,
    sqrt,
    stack,
    struct,
    xxhash64,
)

from termloom.learning.reduction import iterate_subspace, positions
from termloom.learning.term_matrix import TermMatrix
from termloom.learning.vectors import Batch, SparseVectors, Sums
from termloom.operators.association import term_cooccurrence
from termloom.operators.weighting import unit_length
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import materialize_as_table

DIMENSIONS = 48
# Only the subspace needs to converge, not its individual components.
SUBSPACE_TOLERANCE = 0.02
CONTEXTS_PER_CHUNK = 4096


def fit_term_embeddings(
    encoded_df: DataFrame,
    dimensions: int = DIMENSIONS,
    reach: int = 4,
    piece_contexts: int = CONTEXTS_PER_CHUNK,
) -> DataFrame:
    """Return ``(term_id, vec)`` rows of unit vectors whose inner products measure term similarity.

    A term gets an embedding if it has positive PMI with another term within ``reach`` positions.
    ``piece_contexts`` sets the chunk size and affects only the execution plan.
    """
    chunks = build_context_chunks(encoded_df, reach, piece_contexts)

    def multiply_by_gram(basis: TermMatrix | None, width: int) -> TermMatrix:
        return _sum_by_context(chunks, _sum_by_target_term(chunks, basis, width))

    loadings = iterate_subspace(
        multiply_by_gram, dimensions, SUBSPACE_TOLERANCE
    ).loadings
    padded = loadings.map_rows(
        lambda rows: np.pad(rows, [(0, 0), (0, dimensions - rows.shape[1])])
    )
    vectors_df = _sum_by_target_term(chunks, padded, dimensions).rows()
    return vectors_df.select(
        col("term_id").cast("int"), unit_length(col("values")).alias("vec")
    )


def build_context_chunks(
    encoded_df: DataFrame, reach: int, piece_contexts: int
) -> SparseVectors:
    """Split each term's L2-normalized context vector into chunks by hashing the context id.

    Each chunk holds up to roughly ``piece_contexts`` entries. The first entry is the target term
    (``owner``), with weight 0.
    """
    pairs_df = term_cooccurrence(encoded_df, reach, min_occurrences=1).filter(
        col("pmi") > 0
    )
    symmetric = stack(lit(2), "term_a", "term_b", "term_b", "term_a").alias(
        "owner", "context"
    )
    cells_df = materialize_as_table(pairs_df).select(symmetric, "pmi")
    target_stats = Lookup(
        cells_df.groupBy("owner").agg(
            sqrt(F.sum(F.pow("pmi", 2))).alias("norm"),
            ceil(count("*") / piece_contexts).alias("n_pieces"),
        ),
        "owner",
    )
    cell = struct("context", (col("pmi") / col("norm")).alias("weight"))
    chunks_df = (
        target_stats.join(cells_df)
        .groupBy("owner", pmod(xxhash64("context"), col("n_pieces")))
        .agg(sort_array(collect_list(cell)).alias("cells"))
        .select(
            array_prepend("cells.context", col("owner")).alias("term_ids"),
            array_prepend("cells.weight", 0.0).alias("weights"),
        )
    )
    return SparseVectors(chunks_df, target_stats.size.n_rows).stored()


def _get_target_terms(batch: Batch) -> np.ndarray:
    return batch.rows.columns[batch.rows.offsets[:-1]]


def _sum_by_target_term(
    chunks: SparseVectors, basis: TermMatrix | None, width: int
) -> TermMatrix:
    """Sum the weighted context rows of ``basis`` per target term, using random rows if None."""

    def aggregate_batch(batch: Batch) -> Sums:
        sums = np.zeros((len(batch.rows.terms), width))
        np.add.at(sums, _get_target_terms(batch), positions(batch, width, seed=0))
        return sums, np.zeros(width)

    return chunks.sum_by_term(basis, aggregate_batch, width)[0]


def _sum_by_context(chunks: SparseVectors, target_matrix: TermMatrix) -> TermMatrix:
    """Sum the weighted rows of ``target_matrix`` per context term."""

    def aggregate_batch(batch: Batch) -> Sums:
        return batch.weighted_sums(batch.model[_get_target_terms(batch)])

    return chunks.sum_by_term(target_matrix, aggregate_batch, target_matrix.width)[0]
