"""Jobs that tokenize a corpus and compute term statistics."""

from pyspark.sql import DataFrame, SparkSession

from termloom.functions.arrays import length, join_with_spaces
from termloom.functions.text import whitespace_tokens
from termloom.operators import analyzers, profiling, sketches, vocabulary
from termloom.operators.analyzers import Analyzer
from termloom.plans.maintenance import save_ranking
from termloom.queries import inputs
from termloom.scaling.workspace import make_temp_path, repartition_small_scan
from termloom.sources.tables import read_table


def tokenize_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup from every page record and split it into lowercase tokens.

    The whole record is tokenized, so its ids, user names and escaped entities are tokens too.
    """
    return _tokenize_records(spark, data_dir, analyzers.DEFAULT)


def tokenize_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every page record and stem the tokens."""
    return _tokenize_records(spark, data_dir, analyzers.STEM)


def tokenize_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every page record and remove stop words."""
    return _tokenize_records(spark, data_dir, analyzers.STOP)


def tokenize_stem_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every page record, stem the tokens and then remove stop words."""
    return _tokenize_records(spark, data_dir, analyzers.STEM_STOP)


def tokenize_custom(
    spark: SparkSession, data_dir: str, analyzer: Analyzer = whitespace_tokens
) -> DataFrame:
    """Tokenize the plain-text documents with ``analyzer``, splitting on whitespace by default.

    No lowercasing, stemming or filtering is applied beyond what the analyzer does.
    """
    documents = repartition_small_scan(read_table(spark, data_dir, "documents"))
    return _format_tokens(analyzers.tokenize(documents, analyzer, "text"), "doc_id")


def distinct_doc_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct terms of every page record."""
    return vocabulary.distinct_terms(
        inputs.page_tokens(spark, data_dir, "record_id"), "record_id"
    )


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the page records that contain each term."""
    return vocabulary.document_frequencies(inputs.page_tokens(spark, data_dir))


def prune_rare_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the terms that appear in more than 50 page records."""
    return vocabulary.prune(document_frequency(spark, data_dir))


def assign_term_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based ids to the frequent terms by descending ``df``, without saving them."""
    return vocabulary.assign_ids(prune_rare_terms(spark, data_dir))


def terms_by_frequency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank and save the whole vocabulary, with no threshold.

    ``term_rank`` is zero-based and ordered by descending ``df``. ``cumulative_df`` is the number
    of nonzero matrix cells if the vocabulary were truncated at that rank.
    """
    output = output or make_temp_path(spark, "ranking")
    ranked_df = save_ranking(inputs.page_tokens(spark, data_dir), output)
    return vocabulary.with_cumulative_df(
        ranked_df.select("term", "term_rank", "df", "n_occurrences")
    )


def compare_analyzers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four analyzers by token count, vocabulary size and matrix size.

    Returns one row per ``variant``. ``n_known_tokens``, ``n_cells`` and ``n_empty_docs`` are the
    counts after pruning. No output is saved.
    """
    return profiling.compare_analyzers(inputs.page_tokens(spark, data_dir))


def stem_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group word forms by stem and label each group with its most frequent form.

    Stems are often not words, so ``top_form`` makes a better feature name. ``df`` counts the
    records that contain any of the forms.
    """
    groups = profiling.stem_groups(inputs.page_tokens(spark, data_dir))
    return groups.withColumn("forms", join_with_spaces("forms"))


def min_df_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of pruning at several document-frequency thresholds.

    A term is kept if it appears in more than ``threshold`` records. Use the results to trade off
    vocabulary size against dropped tokens and empty documents.
    """
    return profiling.threshold_sweep(inputs.page_tokens(spark, data_dir))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unpruned vocabulary size of each source file and of the corpus.

    Useful for sizing a featurization run without shuffling the terms. Record and token counts are
    exact; ``approx_terms`` is typically within 1%.
    """
    return sketches.distinct_term_estimates(
        inputs.page_tokens(spark, data_dir, "file_name")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: terms that account for at least 0.1% of all tokens.

    The error in ``approx_count`` is less than 0.02% of ``n_tokens``, the exact total token count.
    """
    return sketches.frequent_terms(inputs.page_tokens(spark, data_dir))


def _tokenize_records(
    spark: SparkSession, data_dir: str, analyzer: Analyzer
) -> DataFrame:
    records = repartition_small_scan(read_table(spark, data_dir, "page_records"))
    return _format_tokens(analyzers.tokenize(records, analyzer), "record_id")


def _format_tokens(tokenized_df: DataFrame, key: str) -> DataFrame:
    token_count = length("tokens").alias("n_tokens")
    return tokenized_df.select(
        key, join_with_spaces("tokens").alias("tokens"), token_count
    )
