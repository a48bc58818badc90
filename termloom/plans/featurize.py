"""Featurize a table of documents with one analyzer and write the results to a feature store."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from termloom.operators import encoding
from termloom.operators.analyzers import DEFAULT, Analyzer, tokenize
from termloom.operators.dictionary import valid_entries
from termloom.operators.vocabulary import MIN_DF, build_vocabulary
from termloom.scaling.workspace import run_concurrently, materialize_as_table
from termloom.sources import stores
from termloom.sources.stores import FeatureFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Features:
    """A job's stored vocabulary and documents, and the count of records without a valid id."""

    vocabulary: DataFrame
    documents: DataFrame
    n_without_id: int


def save_vocabulary(
    tokenized: DataFrame, output: str, min_df: int = MIN_DF
) -> DataFrame:
    """Build a vocabulary and save it as the feature store's dictionary."""
    vocabulary = build_vocabulary(tokenized, min_df)
    stores.write_dictionary(
        vocabulary, FeatureFolder(output).dictionary, in_id_order=True
    )
    return vocabulary


def load_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid entries of a saved dictionary file or folder."""
    return valid_entries(stores.read_lines(spark, path))


def encode_documents(
    documents: DataFrame,
    vocabulary: DataFrame,
    output: str,
    analyzer: Analyzer = DEFAULT,
    *,
    id_column: str = "doc_id",
    text: str = "record",
) -> Features:
    """Store documents as term id sequences using a given vocabulary, preserving other columns."""
    tokenized = tokenize(
        documents.withColumnRenamed(id_column, "doc_id"), analyzer, text
    )
    return _save_encoded(tokenized, vocabulary, FeatureFolder(output))


def fit_and_encode(
    documents: DataFrame,
    output: str,
    analyzer: Analyzer = DEFAULT,
    *,
    id_column: str = "doc_id",
    text: str = "record",
    min_df: int = MIN_DF,
) -> Features:
    """Fit a vocabulary and save it with the encoded documents, analyzing the text only once."""
    renamed = documents.withColumnRenamed(id_column, "doc_id")
    tokenized = materialize_as_table(tokenize(renamed, analyzer, text))
    vocabulary = save_vocabulary(tokenized, output, min_df)
    return _save_encoded(tokenized, vocabulary, FeatureFolder(output))


def fit_and_bag(
    documents: DataFrame,
    output: str,
    analyzer: Analyzer = DEFAULT,
    *,
    id_column: str = "doc_id",
    text: str = "record",
    min_df: int = MIN_DF,
) -> Features:
    """Fit a vocabulary and save it with each document's bag of words and token counts."""
    folder = FeatureFolder(output)
    renamed = documents.withColumnRenamed(id_column, "doc_id")
    tokenized = materialize_as_table(tokenize(renamed, analyzer, text))
    vocabulary = save_vocabulary(tokenized, output, min_df)
    encoded = encoding.encode_with_coverage(
        drop_missing_ids(tokenized), encoding.ids_by_term(vocabulary)
    )
    bags, n_without_id = run_concurrently(
        documents.sparkSession,
        lambda: stores.write_bags(encoding.to_bags(encoded), folder.bags),
        lambda: report_missing_ids(tokenized.drop("tokens"), folder.rejected),
    )
    return Features(vocabulary, bags, n_without_id)


def convert_to_bags(spark: SparkSession, encoded_path: str, output: str) -> DataFrame:
    """Convert stored encoded documents to bags of words and write them, without a shuffle."""
    return stores.write_bags(
        encoding.to_bags(stores.read_encoded(spark, encoded_path)), output
    )


def drop_missing_ids(documents: DataFrame) -> DataFrame:
    """Drop documents with a null ``doc_id``, which cannot be stored."""
    return documents.filter(col("doc_id").isNotNull())


def report_missing_ids(documents: DataFrame, path: str) -> int:
    """Write the rows with a null ``doc_id`` to ``path``, then log and return their count."""
    observation = Observation()
    rejected = documents.filter(col("doc_id").isNull())
    rejected.observe(observation, count("*").alias("n")).write.parquet(path)
    return _warn_missing_ids(observation.get["n"], path)


def _warn_missing_ids(n_missing: int, path: str) -> int:
    if n_missing:
        log.warning(
            "%d records have no usable id and were not stored; see %s", n_missing, path
        )
    return n_missing


def _save_encoded(
    tokenized: DataFrame, vocabulary: DataFrame, folder: FeatureFolder
) -> Features:
    """Encode and write documents in one pass, routing null ids to the rejected output."""
    encoded = encoding.encode(tokenized, encoding.ids_by_term(vocabulary))
    observation = Observation()
    observed = encoded.observe(observation, count_if(isnull("doc_id")).alias("n"))
    stores.write_split_by_condition(
        observed, isnotnull("doc_id"), folder.encoded, folder.rejected
    )
    stored = encoded.sparkSession.read.schema(encoded.schema).parquet(folder.encoded)
    return Features(
        vocabulary, stored, _warn_missing_ids(observation.get["n"], folder.rejected)
    )
