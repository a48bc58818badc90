"""Load and prepare job inputs from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from termloom.functions.markup import PAGE_START
from termloom.learning.centroids import Centroids
from termloom.operators import matrix
from termloom.operators.analyzers import tokenize
from termloom.operators.dictionary import valid_entries
from termloom.operators.pages import parse_pages
from termloom.scaling.workspace import make_temp_path, repartition_small_scan
from termloom.sources.archive import restore_text_files
from termloom.sources.tables import read_table


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page records with their parsed fields."""
    return parse_pages(
        repartition_small_scan(read_table(spark, data_dir, "page_records"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(record_id, doc_id, record)`` for each page record."""
    return pages(spark, data_dir).select("record_id", "doc_id", "record")


def page_tokens(spark: SparkSession, data_dir: str, *key_columns: str) -> DataFrame:
    """Return each page record's ``key_columns`` and ``tokens`` from the default analyzer."""
    return tokenize(pages(spark, data_dir).select(*key_columns, "record"))


def dump_folder(
    spark: SparkSession, data_dir: str, start_tag: str | None = PAGE_START
) -> str:
    """Restore the archived dump to a temporary directory and return its path.

    Files restored in parts are split before ``start_tag`` to keep records intact.
    """
    chunks_df = read_table(spark, data_dir, "dump_chunks")
    return restore_text_files(
        chunks_df, make_temp_path(spark, "dump"), cut_before=start_tag
    )


def saved_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid entries of the saved dictionary."""
    return valid_entries(read_table(spark, data_dir, "dictionary_lines"))


def stored_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bags as a document-term matrix."""
    return matrix.from_bags(read_table(spark, data_dir, "stored_bags"))


def start_centroids(spark: SparkSession, data_dir: str) -> Centroids:
    """Return the supplied initial centroids."""
    return Centroids.of_vectors(read_table(spark, data_dir, "start_centroids"))
