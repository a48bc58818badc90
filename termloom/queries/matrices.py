"""Jobs over encoded documents, bags of words, the document-term matrix and dense vectors."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, shiftright, transform

from termloom.functions.arrays import length, join_with_spaces
from termloom.functions.bags import format_cells, to_cells, total_count
from termloom.operators import (
    association,
    encoding,
    matrix,
    sketches,
    vectors,
    weighting,
)
from termloom.operators.retrieval import search
from termloom.plans import featurize, maintenance
from termloom.queries import inputs
from termloom.queries.features import render_encoded
from termloom.scaling.workspace import (
    run_concurrently,
    make_temp_path,
    repartition_small_scan,
)
from termloom.sources import stores
from termloom.sources.archive import restore_bag_files
from termloom.sources.tables import read_table, table_path

# Example queries covering mixed case, a repeated word, stop words and an out-of-vocabulary word.
SEARCHES = (
    "Nodund pruvent notist",
    "wydux, TEAM team",
    "the gysete of stairoth",
    "draitith krymil zzqx",
    "zzqx",
)


def scan_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored encoded documents."""
    return render_encoded(
        stores.read_encoded(spark, table_path(data_dir, "encoded_docs"))
    )


def write_encoded(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the encoded documents to a feature store and return the stored rows."""
    store = stores.FeatureFolder(output or make_temp_path(spark, "features"))
    encoded = read_table(spark, data_dir, "encoded_docs")
    return render_encoded(stores.write_encoded(encoded, store.encoded))


def scan_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored bags, including replaced ones, with their file name and row number."""
    return _render_bags(stores.read_bags(spark, table_path(data_dir, "stored_bags")))


def write_bags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the stored bags to a feature store and return the stored rows."""
    store = stores.FeatureFolder(output or make_temp_path(spark, "features"))
    return _render_bags(
        stores.write_bags(read_table(spark, data_dir, "stored_bags"), store.bags)
    )


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term id in each encoded document."""
    bags = encoding.to_bags(read_table(spark, data_dir, "encoded_docs"))
    return encoding.unpack_bags(bags).drop("pair_no")


def unpack_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each stored bag into one row per (term id, count) pair, exactly as stored."""
    return encoding.unpack_bags(read_table(spark, data_dir, "stored_bags"))


def encoded_to_bags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert each encoded document to a bag of words and store the result.

    ``pairs`` holds each distinct term id and its count, in ascending id order. Rows with the same
    ``doc_id`` are not merged.
    """
    path = stores.FeatureFolder(output or make_temp_path(spark, "features")).bags
    bags = featurize.convert_to_bags(spark, table_path(data_dir, "encoded_docs"), path)
    n_terms = shiftright(length("pairs"), 1).alias("n_terms")
    return bags.select(
        "record_id", "doc_id", join_with_spaces("pairs").alias("pairs"), n_terms
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored bags as a sparse matrix with one row per document.

    Only the last bag of each document is used. ``cells`` lists ``term_id:count`` sorted by id; for
    a map from id to count, see ``termloom.operators.matrix.as_maps``.
    """
    return summarize_cells(inputs.stored_matrix(spark, data_dir))


def matrix_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the directory of bag files and count its files, bags and documents.

    The document count is the number of distinct ids, including those with only empty bags.
    """
    bags = read_table(spark, data_dir, "stored_bags")
    bags_dir = restore_bag_files(bags, make_temp_path(spark, "bags"))
    return maintenance.measure_bag_folder(spark, bags_dir)


def last_bag_per_doc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the stored bags by ``doc_id``, keeping the last bag of each document.

    Bags are ordered by file name, then row number. Retained bags are unchanged, so the compacted
    store loads as the same matrix. ``n_replaced`` is the number of bags dropped per document.
    """
    path = stores.FeatureFolder(output or make_temp_path(spark, "features")).bags
    latest_bags = maintenance.compact_bags(
        read_table(spark, data_dir, "stored_bags"), path
    )
    return latest_bags.withColumn("pairs", join_with_spaces("pairs"))


def replaced_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each bag that is replaced on matrix load against its document's last bag.

    A duplicate ``doc_id`` is harmless if ``kind`` is ``same`` or ``edited``. ``emptied`` suggests
    a failed run, and ``unrelated`` suggests an id collision between two documents.
    """
    diffs = matrix.diff_replaced_bags(read_table(spark, data_dir, "stored_bags"))
    return diffs.withColumn("delta", format_cells("delta"))


def validate_stored_bags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine stored bags that are malformed or inconsistent with the saved vocabulary.

    Returns one row per invalid bag, including replaced bags. Each row flags a null or odd-length
    list and counts the pairs with a duplicate id, a count below 1 or an unknown id.
    """
    invalid_bags = maintenance.quarantine_bags(
        repartition_small_scan(read_table(spark, data_dir, "stored_bags")),
        inputs.saved_vocabulary(spark, data_dir),
        output or make_temp_path(spark, "checked-bags"),
    )
    key_cols = ["file_name", "row_no"]
    return invalid_bags.select(
        *key_cols, *invalid_bags.drop(*key_cols, "pairs").columns
    )


def recode_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the matrix with new term ids, dropping stop words and rare terms.

    Retained terms must be in the saved vocabulary and in over 50 documents. No document is dropped.
    """
    recoded = maintenance.remap_bags(
        read_table(spark, data_dir, "stored_bags"),
        inputs.saved_vocabulary(spark, data_dir),
        output or make_temp_path(spark, "features"),
    )
    return _summarize_bags(recoded)


def stem_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stem the stored bags and drop stop words and rare stems, without rereading the text."""
    stemmed = maintenance.remap_bags(
        read_table(spark, data_dir, "stored_bags"),
        inputs.saved_vocabulary(spark, data_dir),
        output or make_temp_path(spark, "features"),
        stem=True,
    )
    return _summarize_bags(stemmed)


def migrate_bags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remap the stored bags to the page records' vocabulary so both can share one matrix."""
    migrated = maintenance.migrate_bags(
        read_table(spark, data_dir, "stored_bags"),
        inputs.saved_vocabulary(spark, data_dir),
        inputs.page_tokens(spark, data_dir),
        output or make_temp_path(spark, "features"),
    )
    return _summarize_bags(migrated)


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each term's posting list, sorted by ``doc_id`` and split into blocks of 1,000.

    ``postings`` holds ``doc_id:count`` entries. Blocks bound the row size for very common terms;
    ``df`` is the term's document frequency across all blocks.
    """
    entries = transform("postings", lambda x: concat_ws(":", x["doc_id"], x["tf"]))
    return matrix.inverted_index(inputs.stored_matrix(spark, data_dir)).select(
        "term_id",
        "block_no",
        join_with_spaces(entries).alias("postings"),
        length("postings").alias("n_docs"),
        "df",
    )


def export_sparse_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the matrix as (row, column, count) triples with contiguous row indices.

    Numerical libraries can load this coordinate (COO) format. Rows, including empty ones, are
    indexed from 0 in ``doc_id`` order, and a second file maps each index back to its ``doc_id``.
    """
    bags = read_table(spark, data_dir, "stored_bags")
    cells = maintenance.export_triples(bags, output or make_temp_path(spark, "triples"))
    return cells.select("row_index", "term_id", "doc_id", "tf")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each positive cell, L2-normalized per document.

    The raw weight is ``tf * ln(N / df)``. IDF and normalization keep common terms and long
    documents from dominating the clustering jobs, which all take these vectors as input.
    """
    _, weighted = weighting.fit_transform_tfidf(inputs.stored_matrix(spark, data_dir))
    return weighting.explode_weights(weighted)


def top_terms_per_document(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` terms of each stored document by TF-IDF weight.

    These serve as its keywords. ``term`` is null for ids missing from the saved vocabulary.
    """
    (_, weighted), terms = run_concurrently(
        spark,
        lambda: weighting.fit_transform_tfidf(inputs.stored_matrix(spark, data_dir)),
        lambda: encoding.terms_by_id(inputs.saved_vocabulary(spark, data_dir)),
    )
    top_terms = terms.join(weighting.top_terms(weighted, n), "left")
    return top_terms.select("doc_id", "term_rank", "term_id", "term", "weight")


def search_documents(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES
) -> DataFrame:
    """Return the top ten stored documents for each keyword query.

    ``search_id`` is the 1-based query index, and ``similarity`` is the TF-IDF cosine similarity.
    Words missing from the saved vocabulary are ignored, so a query may return no results.
    """
    search_ids = pa.array(range(1, len(searches) + 1), pa.int32())
    queries = pa.table(
        {"search_id": search_ids, "text": pa.array(searches, pa.string())}
    )
    term_ids = encoding.ids_by_term(inputs.saved_vocabulary(spark, data_dir))
    return search(
        inputs.stored_matrix(spark, data_dir), spark.createDataFrame(queries), term_ids
    )


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and score term pairs that co-occur within two positions at least five times.

    A positive ``pmi`` means the pair co-occurs more often than expected by chance, as in a phrase.
    """
    return association.term_cooccurrence(
        repartition_small_scan(read_table(spark, data_dir, "encoded_docs"))
    )


def select_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 50 terms for each category by chi-square score.

    Uses only labelled documents, and only terms that are more frequent inside the category than
    outside it. ``n_docs`` is the number of documents in the category that contain the term.
    """
    labels = read_table(spark, data_dir, "doc_categories")
    return association.indicative_terms(inputs.stored_matrix(spark, data_dir), labels)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of document length and bag size for the encoded documents.

    Returns one row per ``measure`` (tokens or terms) and ``percent``.
    """
    return sketches.length_quantiles(read_table(spark, data_dir, "encoded_docs"))


def sort_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dense vectors by number of elements, then lexicographically.

    ``sort_rank`` is 0-based, and ties are broken by ``vec_id``.
    """
    dense_vectors = read_table(spark, data_dir, "dense_vectors")
    ranked = vectors.sort_vectors(dense_vectors, allow_unequal_lengths=True)
    return ranked.select("vec_id", "sort_rank", "n_elements")


def distinct_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the dense vectors by element-wise equality.

    Each group is identified by its minimum ``vec_id``, and ``n_vectors`` is its row count.
    """
    dense_vectors = read_table(spark, data_dir, "dense_vectors")
    groups = vectors.distinct_vectors(dense_vectors, allow_unequal_lengths=True)
    return groups.select("vec_id", "n_vectors", "n_elements")


def summarize_cells(matrix_rows: DataFrame) -> DataFrame:
    """Format each matrix row's cells as text, and add its number of terms and total count."""
    return matrix_rows.select(
        "doc_id",
        format_cells("cells").alias("cells"),
        length("cells").alias("n_terms"),
        total_count("cells").alias("total"),
    )


def _summarize_bags(bags: DataFrame) -> DataFrame:
    return bags.select("doc_id", to_cells("pairs").alias("cells")).select(
        "doc_id",
        format_cells("cells", " ").alias("pairs"),
        length("cells").alias("n_terms"),
    )


def _render_bags(bags: DataFrame) -> DataFrame:
    return bags.select(
        "doc_id", "file_name", "row_no", join_with_spaces("pairs").alias("pairs")
    )
