"""The sparse document-term matrix: one row of ``(doc_id, cells)`` per document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    floor,
    inline,
    inline_outer,
    isnotnull,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from termloom.functions.arrays import length
from termloom.functions.bags import (
    cell,
    filter_positive_cells,
    parse_pairs,
    to_cells,
    to_pairs,
    zip_cells,
)
from termloom.functions.stemming import stem_tokens
from termloom.functions.text import is_stop_word
from termloom.operators.vocabulary import MIN_DF, assign_ids, prune
from termloom.scaling.lookup import Lookup
from termloom.scaling.ranking import SortOrder, add_row_number, add_group_row_number
from termloom.scaling.workspace import (
    limit_arrow_batch_size,
    materialize,
    materialize_as_table,
)

POSTINGS_PER_BLOCK = 1000


def deduplicate_bags(bags: DataFrame) -> DataFrame:
    """Keep each document's last bag in read order, and count the dropped rows as ``n_replaced``.

    Superseded bags are identified from the key columns alone and removed by a single join during
    the scan. Rows with the same id and read position are duplicates, and only one is kept.
    """
    projected = bags.select("doc_id", *_reading_order(bags), "pairs")
    duplicate_ids = _find_duplicate_ids(projected)
    latest = duplicate_ids.join(projected, "left").filter(_is_latest(projected))
    if duplicate_ids.size.totals["has_copies"]:
        is_tied = col("is_copied").eqNullSafe(True)
        latest = latest.filter(~is_tied).unionByName(
            latest.filter(is_tied).dropDuplicates(["doc_id"])
        )
    return latest.select(
        *projected.columns, coalesce("n_replaced", lit(0)).alias("n_replaced")
    )


def mark_latest_bags(bags: DataFrame) -> DataFrame:
    """Flag each document's latest bag as ``in_matrix``, without dropping any rows."""
    joined = _find_duplicate_ids(bags).join(bags, "left")
    return joined.select(*bags.columns, _is_latest(bags).alias("in_matrix"))


def diff_replaced_bags(bags: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Compare each superseded bag with the latest bag for the same document.

    ``n_shared``, ``n_lost`` and ``n_gained`` count terms, and ``delta`` holds the non-zero count
    changes (new minus old). ``kind`` is ``same`` if there are none, ``emptied`` if the new bag has
    no terms, ``unrelated`` if less than ``min_overlap`` of the smaller bag's terms are shared, and
    otherwise ``edited``. Rows with the same id and read position count as one bag. Only bags with
    duplicate ids are shuffled.
    """
    key_cols = ["doc_id", *_reading_order(bags)]
    versions = (
        _find_duplicate_ids(bags)
        .join(bags.select(*key_cols, "pairs"))
        .dropDuplicates(key_cols)
    )
    versions = materialize_as_table(
        versions.select(
            *key_cols, _is_latest(bags).alias("stands"), to_cells("pairs").alias("old")
        )
    )
    latest = versions.filter("stands").select("doc_id", col("old").alias("new"))
    signed_counts = concat("new.tf", transform("old.tf", lambda tf: -tf))
    delta = zip_cells(concat("new.term_id", "old.term_id"), "counts")
    n_shared = col("n_shared")
    n_old = length("old")
    n_new = length("new")
    change_type = (
        when(length("delta") == 0, "same")
        .when(n_new == 0, "emptied")
        .when(n_shared < min_overlap * least(n_old, n_new), "unrelated")
        .otherwise("edited")
    )
    return (
        Lookup(latest, "doc_id")
        .join(versions.filter(~col("stands")))
        .withColumn("counts", signed_counts)
        .withColumn("delta", F.filter(delta, lambda entry: entry["tf"] != 0))
        .withColumn("n_shared", length(array_intersect("old.term_id", "new.term_id")))
        .withColumns(
            {
                "n_lost": n_old - n_shared,
                "n_gained": n_new - n_shared,
                "kind": change_type,
            }
        )
        .select(*key_cols, "n_shared", "n_lost", "n_gained", "delta", "kind")
    )


def from_bags(bags: DataFrame) -> DataFrame:
    """Load bags as a matrix. A later bag fully replaces an earlier one, even if it is empty."""
    limit_arrow_batch_size(bags.sparkSession)
    return deduplicate_bags(bags).select("doc_id", to_cells("pairs").alias("cells"))


def from_counts(counts: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Aggregate long-format ``(key_col, term_id, tf)`` rows into a matrix, summing duplicate cells.

    A row with a null ``term_id`` adds no cell, so it can represent an empty document.
    """
    summed = counts.groupBy(key_col, "term_id").agg(F.sum("tf").alias("tf"))
    cells = collect_list(when(isnotnull("term_id"), cell(col("term_id"), col("tf"))))
    return summed.groupBy(key_col).agg(sort_array(cells).alias("cells"))


def to_bags(matrix: DataFrame) -> DataFrame:
    """Replace ``cells`` with ``pairs``, the flat storage format."""
    return matrix.withColumn("pairs", to_pairs("cells")).drop("cells")


def as_maps(matrix: DataFrame) -> DataFrame:
    """Replace ``cells`` with ``counts``, a map from term id to count."""
    return matrix.withColumn("counts", map_from_entries("cells")).drop("cells")


def positive(matrix: DataFrame) -> DataFrame:
    """Drop cells with a zero or negative count, keeping all documents."""
    return matrix.withColumn("cells", filter_positive_cells("cells"))


def explode_cells(matrix: DataFrame) -> DataFrame:
    """Explode ``cells`` into one ``(term_id, tf)`` row per cell."""
    # inline_outer keeps Spark from inferring a filter that would compute the cells twice.
    exploded = matrix.select("*", inline_outer("cells")).drop("cells")
    return exploded.filter(col("term_id").isNotNull())


def column_frequencies(matrix: DataFrame) -> DataFrame:
    """Compute ``df``, the number of documents that have a cell for each ``term_id``."""
    return explode_cells(matrix).groupBy("term_id").agg(count("*").alias("df"))


def count_documents(bags: DataFrame) -> DataFrame:
    """Count the stored bags and distinct documents, reading only the ids."""
    return bags.agg(
        count("*").alias("n_bags"), count_distinct("doc_id").alias("n_docs")
    )


def find_invalid_bags(bags: DataFrame, term_lookup: Lookup) -> DataFrame:
    """Return bags that are malformed or use unknown term ids, with a column for each check."""
    entries = bags.withColumn("entries", parse_pairs("pairs"))
    entries = entries.withColumns(
        {"ids": col("entries.term_id"), "tfs": col("entries.tf")}
    )
    with_known_ids = term_lookup.translate(
        entries.drop("entries"), "ids", "term_id", into="known_ids"
    )
    checks = {
        "null_list": col("pairs").isNull(),
        "odd_length": length("pairs") != 2 * length("ids"),
        "n_repeated": length("ids") - length(array_distinct("ids")),
        "n_bad_counts": length(F.filter("tfs", lambda tf: tf < 1)),
        "n_unknown": length("ids") - length("known_ids"),
    }
    results = array(struct(*(check.alias(name) for name, check in checks.items())))
    # An array filter keeps Spark from evaluating the checks again in a pushed-down predicate.
    failures = F.filter(
        results, lambda result: sum(result[name].cast("long") for name in checks) > 0
    )
    return with_known_ids.select(*bags.columns, inline(failures))


def content_vocabulary(
    matrix: DataFrame, vocabulary: DataFrame, min_df: int = MIN_DF
) -> DataFrame:
    """Assign new ids to the vocabulary terms that are frequent in ``matrix``, excluding stop words.

    Returns ``(term_id, old_id, df, term)`` in id order.
    """
    content_terms = vocabulary.select("term_id", "term").filter(
        ~is_stop_word(col("term"))
    )
    frequent_terms = prune(column_frequencies(matrix), min_df).join(
        content_terms, "term_id"
    )
    return assign_ids(frequent_terms.withColumnRenamed("term_id", "old_id"))


def remap_term_ids(matrix: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Remap each cell from ``old_id`` to ``term_id``, dropping unmapped cells.

    Cells that map to the same id are summed.
    """
    id_lookup = Lookup(vocabulary.select("old_id", "term_id"), "old_id")
    rows = matrix.withColumn("old_ids", col("cells.term_id"))
    rows = id_lookup.translate(
        rows, "old_ids", "term_id", into="new_ids", keep_misses=True
    )
    return rows.withColumn("cells", zip_cells("new_ids", "cells.tf")).select(
        matrix.columns
    )


def merge_by_stem(
    matrix: DataFrame, vocabulary: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Sum the counts of terms that share a stem, dropping out-of-vocabulary terms.

    Returns the new matrix and its ``(term_id, term)`` vocabulary, in which each stem takes the
    lowest id of its word forms.
    """
    stem = stem_tokens(array("term"))[0].alias("term")
    stemmed_terms = materialize(vocabulary.select(col("term_id").alias("old_id"), stem))
    stems = stemmed_terms.groupBy("term").agg(F.min("old_id").alias("term_id"))
    return remap_term_ids(matrix, stemmed_terms.join(stems, "term")), stems


def with_row_index(matrix: DataFrame) -> DataFrame:
    """Add a zero-based ``row_index`` ordered by ``doc_id``, as numerical libraries expect."""
    return add_row_number(matrix, ["doc_id"], "row_index")


def posting_blocks(
    cells: DataFrame, order: SortOrder, block_size: int = POSTINGS_PER_BLOCK
) -> DataFrame:
    """Group cell rows into posting list blocks of ``(term_id, block_no, df, postings)``.

    Each term's cells are sorted by ``order`` and split into blocks, which limits skew by spreading
    a frequent term over many rows and tasks. A posting holds the cell's other columns.
    """
    posting_cols = [name for name in cells.columns if name != "term_id"]
    ranked = add_group_row_number(cells, "term_id", order, name="position", size="df")
    block_no = floor(col("position") / block_size).alias("block_no")
    postings = sort_array(collect_list(struct("position", *posting_cols)))
    return ranked.groupBy("term_id", block_no, "df").agg(postings.alias("postings"))


def inverted_index(
    matrix: DataFrame, block_size: int = POSTINGS_PER_BLOCK
) -> DataFrame:
    """Build each term's posting list, sorted by ``doc_id`` and split into blocks."""
    return posting_blocks(
        explode_cells(matrix).filter(col("tf") > 0), ["doc_id"], block_size
    )


def _reading_order(bags: DataFrame) -> list[str]:
    return [name for name in ("folder", "file_name", "row_no") if name in bags.columns]


def _find_duplicate_ids(bags: DataFrame) -> Lookup:
    """Find each duplicate id's ``last`` read position, and flag whether several rows share it."""
    position = struct(*_reading_order(bags))
    row_id = monotonically_increasing_id()
    keys = bags.select("doc_id", position.alias("place"), row_id.alias("row"))
    last_copy, first_copy = (
        F.max(struct("place", (sign * keys.row).alias("row"))) for sign in (1, -1)
    )
    id_stats = keys.groupBy("doc_id").agg(
        last_copy["place"].alias("last"),
        (last_copy["row"] != -first_copy["row"]).alias("is_copied"),
        (count("*") - 1).alias("n_replaced"),
    )
    return Lookup(
        id_stats.filter(col("n_replaced") > 0), "doc_id", has_copies=F.max("is_copied")
    )


def _is_latest(bags: DataFrame) -> Column:
    return col("last").isNull() | (struct(*_reading_order(bags)) == col("last"))
