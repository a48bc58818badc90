"""Jobs that build, validate and apply dictionaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from termloom.functions.arrays import length, join_with_spaces
from termloom.functions.markup import body_text
from termloom.functions.text import token_bigrams, markup_tokens
from termloom.operators import dictionary, encoding
from termloom.operators.vocabulary import document_frequencies
from termloom.plans import featurize, maintenance
from termloom.queries import inputs
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import make_temp_path, repartition_small_scan
from termloom.sources import stores
from termloom.sources.tables import read_table


def word_pairs(text: Column) -> Column:
    """Tokenize text into word bigrams, such as ``a+cat``."""
    return token_bigrams(markup_tokens(text))


def body_words(record: Column) -> Column:
    """Tokenize only the article body of a page record."""
    return markup_tokens(body_text(record))


def build_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save a dictionary of the terms that occur in more than 50 page records.

    Ids are assigned from 0 by descending ``df``, with ties broken by term, so frequent terms get
    low ids.
    """
    output = output or make_temp_path(spark, "features")
    return featurize.save_vocabulary(inputs.page_tokens(spark, data_dir), output)


def fit_and_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a dictionary on the page records, encode them as term id sequences, and save both.

    Out-of-vocabulary tokens are dropped. Records without a page id contribute to the dictionary
    but are reported instead of stored.
    """
    output = output or make_temp_path(spark, "features")
    features = featurize.fit_and_encode(inputs.page_texts(spark, data_dir), output)
    return render_encoded(features.documents)


def encode_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the page records with the saved dictionary and store the term id sequences.

    The result is comparable with features from the run that saved the dictionary. Records without
    a page id are reported instead of stored.
    """
    features = featurize.encode_documents(
        inputs.page_texts(spark, data_dir),
        inputs.saved_vocabulary(spark, data_dir),
        output or make_temp_path(spark, "features"),
    )
    return render_encoded(features.documents)


def featurize_custom_analyzer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a bigram dictionary and encode the page records with it.

    Demonstrates using the same custom analyzer for both steps.
    """
    output = output or make_temp_path(spark, "features")
    features = featurize.fit_and_encode(
        inputs.page_texts(spark, data_dir), output, word_pairs
    )
    return render_encoded(features.documents)


def featurize_body_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build bags of words from article bodies only, excluding ids, usernames and XML entities.

    The text is unescaped once, and a separate dictionary is fitted on it. ``n_tokens`` includes
    out-of-vocabulary tokens.
    """
    output = output or make_temp_path(spark, "features")
    bags_df = featurize.fit_and_bag(
        inputs.page_texts(spark, data_dir), output, body_words
    ).documents
    return bags_df.select(
        "record_id", "doc_id", "n_tokens", join_with_spaces("pairs").alias("pairs")
    )


def featurize_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Featurize the plain-text documents and return one row per document and dictionary term.

    ``tf`` is the term's count in the document and ``df`` is its document frequency. The stored bags
    also include documents with no in-vocabulary terms.
    """
    features = featurize.fit_and_bag(
        repartition_small_scan(read_table(spark, data_dir, "documents")),
        output or make_temp_path(spark, "features"),
        id_column="doc_id",
        text="text",
    )
    term_counts_df = Lookup(features.vocabulary, "term_id").join(
        encoding.unpack_bags(features.documents)
    )
    return term_counts_df.select("doc_id", "term_id", "term", "tf", "df")


def scan_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the saved dictionary as a typed table, quarantining malformed or conflicting lines.

    Entries that share an id or a term are all rejected because the correct one cannot be
    determined. Valid entries keep their ids, so the id sequence may have gaps.
    """
    lines_df = read_table(spark, data_dir, "dictionary_lines")
    return maintenance.quarantine_dictionary_lines(
        lines_df, output or make_temp_path(spark, "dictionary")
    )


def write_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a cleaned copy of the saved dictionary and return its lines."""
    path = stores.FeatureFolder(
        output or make_temp_path(spark, "dictionary")
    ).dictionary
    stores.write_dictionary(inputs.saved_vocabulary(spark, data_dir), path)
    return stores.read_lines(spark, path)


def df_by_term_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term id's saved document frequency and the one observed in the encoded documents.

    A null ``term`` marks an id missing from the dictionary, and a ``df`` of 0 marks an unused id.
    """
    encoded_df = read_table(spark, data_dir, "encoded_docs")
    return dictionary.frequencies_by_id(
        inputs.saved_vocabulary(spark, data_dir), encoded_df
    )


def drop_unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop tokens missing from the saved dictionary and report vocabulary coverage per page.

    ``coverage`` is the fraction of a record's tokens in the dictionary, or null with no tokens.
    """
    term_id_lookup = encoding.ids_by_term(inputs.saved_vocabulary(spark, data_dir))
    filtered_df = encoding.drop_unknown(
        inputs.page_tokens(spark, data_dir, "record_id"), term_id_lookup
    )
    return filtered_df.withColumn("tokens", join_with_spaces("tokens"))


def decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the encoded documents into tokens using the saved dictionary.

    Useful for inspecting model input. Unmapped ids are dropped and counted in ``n_unknown``.
    """
    term_lookup = encoding.terms_by_id(inputs.saved_vocabulary(spark, data_dir))
    decoded_df = encoding.decode(
        read_table(spark, data_dir, "encoded_docs"), term_lookup
    )
    return decoded_df.withColumn("tokens", join_with_spaces("tokens"))


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved dictionary with one built from the page records, mapping old ids to new.

    A term's ``status`` is kept, gone or new. ``current_df`` is reported even below the threshold.
    """
    frequencies_df = document_frequencies(inputs.page_tokens(spark, data_dir))
    return dictionary.compute_drift(
        inputs.saved_vocabulary(spark, data_dir), frequencies_df
    )


def extend_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append newly frequent terms from the page records to the saved dictionary.

    Existing ids are preserved so stored features remain valid. New terms are flagged as ``added``.
    """
    return maintenance.extend_dictionary(
        read_table(spark, data_dir, "dictionary_lines"),
        inputs.page_tokens(spark, data_dir),
        output or make_temp_path(spark, "dictionary"),
    )


def render_encoded(encoded_df: DataFrame) -> DataFrame:
    """Format each document's term ids as a space-separated string, with the count in ``n_ids``."""
    term_ids = col("term_ids")
    return encoded_df.select(
        "record_id",
        "doc_id",
        join_with_spaces(term_ids).alias("term_ids"),
        length(term_ids).alias("n_ids"),
    )
