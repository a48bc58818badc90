"""Jobs that validate, compact, re-encode and export the outputs of earlier runs."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from termloom.functions import markup
from termloom.operators import dictionary, matrix, pages, redirects, vocabulary
from termloom.operators.encoding import terms_by_id
from termloom.operators.vocabulary import MIN_DF
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import (
    run_concurrently,
    materialize,
    materialize_as_table,
)
from termloom.sources import stores
from termloom.sources.names import WHOLE_NAME
from termloom.sources.stores import FeatureFolder


def quarantine_records(records: DataFrame, output: str) -> DataFrame:
    """Partition page records into ``table=accepted`` and ``table=quarantine`` in one pass.

    Returns all written records with their ``doc_id`` and ``status``.
    """
    target_table = when(col("status") == "ok", "accepted").otherwise("quarantine")
    validated = pages.with_status(records).withColumn("table", target_table)
    validated.write.partitionBy("table").parquet(output)
    return (
        records.sparkSession.read.schema(validated.schema).parquet(output).drop("table")
    )


def separate_redirects(records: DataFrame, output: str) -> DataFrame:
    """Write the latest record of each article to ``OUTPUT/articles``, and resolve all redirects."""
    parsed = pages.parse_pages(records).select(
        *records.columns, "doc_id", "title", "timestamp"
    )
    target = markup.first_match("record", markup.REDIRECT_TARGET)
    latest = materialize_as_table(
        pages.latest_versions(parsed).withColumn("target", target)
    )
    articles = latest.filter(col("target") == "").select(records.columns)
    return run_concurrently(
        records.sparkSession,
        lambda: redirects.resolve_redirects(latest.select("doc_id", "title", "target")),
        lambda: stores.write_table(articles, f"{output}/articles"),
    )[0]


def quarantine_dictionary_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write malformed or ambiguous lines to ``OUTPUT/quarantine`` and return the valid entries."""
    entries = Lookup(dictionary.valid_entries(lines), "term_id")
    stores.write_table(
        dictionary.rejected_lines(lines, entries), f"{output}/quarantine"
    )
    return entries.table


def quarantine_bags(
    bags: DataFrame, saved_vocabulary: DataFrame, output: str
) -> DataFrame:
    """Write invalid bags, unchanged and with their validation errors, to ``OUTPUT/quarantine``."""
    return stores.write_table(
        matrix.find_invalid_bags(bags, terms_by_id(saved_vocabulary)),
        f"{output}/quarantine",
    )


def save_ranking(tokenized: DataFrame, output: str) -> DataFrame:
    """Rank all terms without pruning and write ``term TAB df`` lines to ``OUTPUT/term-df.txt``."""
    ranked = vocabulary.rank_terms(vocabulary.term_frequencies(tokenized))
    stores.write_lines(ranked.select("term", "df"), f"{output}/term-df.txt")
    return ranked


def extend_dictionary(
    lines: DataFrame, tokenized: DataFrame, output: str, min_df: int = MIN_DF
) -> DataFrame:
    """Save a dictionary extended with new terms that meet ``min_df``, preserving existing ids."""
    frequencies = vocabulary.document_frequencies(tokenized)
    extended = dictionary.extend(lines, frequencies, min_df)
    stores.write_dictionary(extended, FeatureFolder(output).dictionary)
    return extended


def measure_bag_folder(spark: SparkSession, path: str) -> DataFrame:
    """Count a folder's data files, its bags and the documents in the resulting matrix.

    A large file that was restored as a folder of parts counts once.
    """
    bags = stores.read_bags(spark, path)
    logical_files = {
        re.sub(rf"(/{WHOLE_NAME}=[^/]*)/[^/]*$", r"\1", file)
        for file in bags.inputFiles()
    }
    n_files = lit(len(logical_files)).cast("long").alias("n_files")
    return matrix.count_documents(bags).select(n_files, "n_bags", "n_docs")


def compact_bags(bags: DataFrame, output: str) -> DataFrame:
    """Write only the last bag per document, and return those bags with ``n_replaced``."""
    deduplicated = matrix.deduplicate_bags(bags)
    stores.write_table(deduplicated.drop("n_replaced"), output)
    return deduplicated


def remap_bags(
    bags: DataFrame,
    saved_vocabulary: DataFrame,
    output: str,
    min_df: int = MIN_DF,
    stem: bool = False,
) -> DataFrame:
    """Write a renumbered dictionary and bags without stop words or rare terms; no text is read.

    With ``stem``, the terms that share a stem are merged first.
    """
    rows = matrix.positive(matrix.from_bags(bags))
    if stem:
        rows, saved_vocabulary = matrix.merge_by_stem(rows, saved_vocabulary)
    materialized = materialize(rows)
    return _save_remapped(
        materialized,
        matrix.content_vocabulary(materialized, saved_vocabulary, min_df),
        output,
    )


def migrate_bags(
    bags: DataFrame,
    saved_vocabulary: DataFrame,
    tokenized: DataFrame,
    output: str,
    min_df: int = MIN_DF,
) -> DataFrame:
    """Write a new corpus's dictionary, and bags remapped from ``saved_vocabulary`` to its ids.

    Old and new documents can then share a matrix. Terms not in the new dictionary are dropped.
    """
    frequent_terms = vocabulary.prune(
        vocabulary.document_frequencies(tokenized), min_df
    )
    old_ids = saved_vocabulary.select("term", col("term_id").alias("old_id"))
    entries = vocabulary.assign_ids(frequent_terms.join(old_ids, "term", "left"))
    return _save_remapped(matrix.positive(matrix.from_bags(bags)), entries, output)


def export_triples(bags: DataFrame, output: str) -> DataFrame:
    """Export a matrix in coordinate (COO) format for numeric tools and return its non-zero cells.

    ``OUTPUT/triples.tsv`` lists row, column and count; ``OUTPUT/rows.tsv`` maps every row, even an
    empty one, to its ``doc_id``.
    """
    indexed = matrix.with_row_index(matrix.from_bags(bags))
    cells = matrix.explode_cells(indexed).filter(col("tf") != 0)
    triples = cells.select("row_index", "term_id", "tf")
    row_mapping = indexed.select("row_index", "doc_id")
    run_concurrently(
        bags.sparkSession,
        lambda: stores.write_lines(triples, f"{output}/triples.tsv"),
        lambda: stores.write_lines(row_mapping, f"{output}/rows.tsv"),
    )
    return cells


def _save_remapped(rows: DataFrame, entries: DataFrame, output: str) -> DataFrame:
    """Write a dictionary, already sorted by id, and bags remapped from ``old_id`` to its ids."""
    folder = FeatureFolder(output)
    bags = matrix.to_bags(matrix.remap_term_ids(rows, entries.dropna(subset="old_id")))
    _, stored_bags = run_concurrently(
        rows.sparkSession,
        lambda: stores.write_dictionary(entries, folder.dictionary, in_id_order=True),
        lambda: stores.write_bags(bags, folder.bags),
    )
    return stored_bags
