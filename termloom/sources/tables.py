"""Schemas and readers for the input tables in a data directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Archived dump files. A file consists of its bodies in chunk order, each followed by a newline.
    "dump_chunks": "file_name string, chunk_no bigint, body string",
    # Raw page records, numbered in read order.
    "page_records": "record_id bigint, file_name string, record string",
    # Delivered page versions. A redelivery is an exact duplicate row.
    "page_updates": "update_id bigint, received_at timestamp_ntz, record string",
    # Plain-text documents.
    "documents": "doc_id bigint, text string",
    # Lines of a saved dictionary, which defines the term ids used in the tables below.
    "dictionary_lines": "line string",
    # Documents as term ids in text order.
    "encoded_docs": "record_id bigint, doc_id bigint, term_ids array<int>",
    # Bags of words as flattened (term id, count) pairs, with their source file and row number.
    "stored_bags": "doc_id bigint, file_name string, row_no bigint, pairs array<int>",
    # Category labels for a subset of the documents in stored_bags.
    "doc_categories": "doc_id bigint, category string",
    # Initial centroids for clustering stored_bags; element i is the weight of term id i.
    "start_centroids": "cluster_id bigint, vec array<double>",
    # Feature vectors from any source.
    "dense_vectors": "vec_id bigint, vec array<double>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
