"""TF-IDF: term counts weighted by ``ln(N / df)`` and L2-normalized per document."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrays_zip,
    coalesce,
    col,
    explode_outer,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from termloom.functions.arrays import let
from termloom.functions.bags import filter_positive_cells
from termloom.operators.matrix import positive
from termloom.scaling.lookup import Lookup
from termloom.scaling.ranking import round_score

# Weights equal to this many decimal places are treated as ties, regardless of summation order.
TIE_DECIMALS = 9


@dataclass(frozen=True)
class TfIdf:
    """A fitted TF-IDF model: the corpus size and the ``df`` of each term id."""

    n_documents: int
    frequencies: Lookup

    def weigh(self, matrix: DataFrame) -> DataFrame:
        """Compute normalized TF-IDF weights for a matrix of positive cells.

        Replaces ``cells`` with the parallel arrays ``term_ids``, ``tfs``, ``dfs`` and ``weights``.
        Term ids not seen during fitting get weight 0. All-zero vectors are left unchanged.
        """
        rows = matrix.withColumns(
            {"term_ids": col("cells.term_id"), "tfs": col("cells.tf")}
        )
        rows = self.frequencies.translate(
            rows.drop("cells"), "term_ids", "df", into="dfs", keep_misses=True
        )
        raw_weights = zip_with(
            "tfs",
            "dfs",
            lambda tf, df: coalesce(tf * log(self.n_documents / df), lit(0.0)),
        )
        return rows.withColumn("weights", let(raw_weights, unit_length))


def fit_transform_tfidf(matrix: DataFrame) -> tuple[TfIdf, DataFrame]:
    """Fit a TF-IDF model on the positive cells of ``matrix`` and transform them.

    The matrix is scanned once per step and is not cached; materialize it if it is expensive.
    """
    # Append a null sentinel id to every document, so its count is the number of documents.
    ids = array_append(filter_positive_cells("cells")["term_id"], lit(None).cast("int"))
    counts = (
        matrix.select(explode_outer(ids).alias("term_id")).groupBy("term_id").count()
    )
    observation = Observation()
    counts = counts.observe(
        observation, coalesce(F.max("count"), lit(0)).alias("n_documents")
    )
    frequencies = Lookup(
        counts.filter(isnotnull("term_id")).toDF("term_id", "df"), "term_id"
    )
    model = TfIdf(observation.get["n_documents"], frequencies)
    return model, model.weigh(positive(matrix))


def unit_length(values: Column) -> Column:
    """L2-normalize an array, leaving an all-zero array unchanged."""
    l2_norm = sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))
    return let(
        l2_norm,
        lambda norm: when(norm > 0, transform(values, lambda v: v / norm)).otherwise(
            values
        ),
    )


def explode_weights(weighted: DataFrame) -> DataFrame:
    """Explode weighted documents into one ``(doc_id, term_id, tf, df, weight)`` row per cell."""
    cells = arrays_zip("term_ids", "tfs", "dfs", "weights")
    return weighted.select(
        "doc_id", inline(cells).alias("term_id", "tf", "df", "weight")
    )


def top_terms(weighted: DataFrame, n: int) -> DataFrame:
    """Return each document's top ``n`` terms by weight, sorting within rows to avoid a shuffle."""

    def to_sort_key(term: Column) -> Column:
        term_id = term["term_ids"].alias("term_id")
        weight = term["weights"]
        return struct(
            -round_score(weight, TIE_DECIMALS), term_id, weight.alias("weight")
        )

    # Sorting structs is slow, so sort only terms that exceed or tie with the nth largest weight.
    nth_weight = get(sort_array("weights"), size("weights") - n)
    cutoff = greatest(nth_weight - 2 * 10.0**-TIE_DECIMALS, lit(0.0))
    terms = arrays_zip("term_ids", "weights")
    candidates = let(
        cutoff, lambda bound: F.filter(terms, lambda term: term["weights"] > bound)
    )
    ranked = sort_array(transform(candidates, to_sort_key))
    top_n = posexplode(F.slice(ranked, 1, n)).alias("position", "best")
    return weighted.select("doc_id", top_n).select(
        "doc_id",
        (col("position") + 1).alias("term_rank"),
        "best.term_id",
        "best.weight",
    )
