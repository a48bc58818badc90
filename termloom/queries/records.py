"""Jobs over the fields, authors and categories of page records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from termloom.functions.markup import REDIRECT_TARGET, category_names
from termloom.operators import association, categories, pages
from termloom.operators.analyzers import STEM_STOP, tokenize
from termloom.plans.maintenance import quarantine_records, separate_redirects
from termloom.queries import inputs
from termloom.scaling.workspace import make_temp_path
from termloom.sources.tables import read_table

EDIT_FIELDS = {
    "edit_comment": r"<comment>(.+?)</comment>",
    "editor_ip": r"<ip>(.+?)</ip>",
    "redirect_target": REDIRECT_TARGET,
}


def parse_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's id, title, timestamp, author and newline-separated category links.

    Each field holds its first match verbatim. Missing text fields are empty and missing ids are
    null, so malformed records remain in the output.
    """
    links = array_join("categories", "\n").alias("categories")
    columns = ["record_id", "doc_id", "title", "timestamp", "author", links]
    return inputs.pages(spark, data_dir).select(columns)


def page_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's page id, or null if it is missing or invalid."""
    return inputs.pages(spark, data_dir).select("record_id", "doc_id")


def page_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's title."""
    return inputs.pages(spark, data_dir).select("record_id", "title")


def page_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first username in each record, regardless of revision."""
    return inputs.pages(spark, data_dir).select("record_id", "author")


def page_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first timestamp in each record as a string."""
    return inputs.pages(spark, data_dir).select("record_id", "timestamp")


def page_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record into one row per category link.

    ``link`` is the raw link and ``pos`` is its position in the record. ``category`` is the name
    without the sort key or surrounding whitespace.
    """
    links = categories.explode_category_links(
        inputs.pages(spark, data_dir), "record_id", "doc_id"
    )
    return links.select("record_id", "pos", "doc_id", "link", "category")


def extract_first_match(
    spark: SparkSession, data_dir: str, patterns: Mapping[str, str] = EDIT_FIELDS
) -> DataFrame:
    """Extract the first match of each regex pattern from every record.

    Each pattern must have one capture group; records with no match get an empty string. Use this
    to extract dump data that the standard fields do not cover.
    """
    extracted = pages.extract_fields(
        read_table(spark, data_dir, "page_records"), patterns
    )
    return extracted.select("record_id", *patterns)


def validate_page_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine records that are invalid for featurization and return every record's status.

    ``status`` is the first that applies of missing, unframed, no_id and multi_revision, else ok.
    ``n_same_id`` counts the records with the same page id; a duplicate id alone is not an error.
    """
    records = read_table(spark, data_dir, "page_records")
    validated = quarantine_records(
        records, output or make_temp_path(spark, "checked-records")
    )
    return pages.with_id_counts(validated).select(
        "record_id", "doc_id", "status", "n_same_id"
    )


def latest_page_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the records, keeping the most recently edited version of each page.

    Overlapping dumps contain multiple versions. Invalid timestamps rank lowest, and ties go to the
    record read last. ``n_records`` is the number of versions before deduplication.
    """
    columns = ["doc_id", "record_id", "title", "author", "timestamp"]
    return pages.latest_versions(inputs.pages(spark, data_dir).select(columns))


def resolve_redirects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve each redirect chain to its target article and store only the articles.

    Redirect stubs would otherwise be featurized as tiny documents. Returns one row per current
    page, with a ``status`` of article, resolved, broken or loop.
    """
    records = read_table(spark, data_dir, "page_records")
    return separate_redirects(records, output or make_temp_path(spark, "articles"))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page counts and text volume by author and edit month.

    This shows, for example, how much of a corpus a bot wrote. ``author`` is empty for anonymous
    edits, and ``edit_month`` is empty for edits without a valid timestamp.
    """
    return pages.author_activity(inputs.pages(spark, data_dir))


def category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, pages and authors in each category.

    Duplicate links in a record count once. Anonymous edits are excluded from the author count.
    """
    return categories.category_sizes(inputs.pages(spark, data_dir))


def category_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most over-represented stems in each category.

    A stem must occur in at least two of the category's records (``n_docs``). ``score`` is
    ``n_docs`` times the log ratio of its in-category frequency to its overall frequency.
    """
    categorized_records = inputs.pages(spark, data_dir).select(
        category_names("record").alias("categories"), "record"
    )
    return association.characteristic_terms(tokenize(categorized_records, STEM_STOP))


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category pairs that share records and compute their Jaccard similarity.

    Each pair appears once, in name order. A ``jaccard`` near 1 indicates synonymous categories.
    """
    return categories.category_overlap(inputs.pages(spark, data_dir))


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all ancestors of each category, with the shortest-path distance to each.

    A page titled ``Category:Name`` links to the parents of that category. Cycles are allowed, and
    no category is its own ancestor.
    """
    return categories.find_ancestors(
        categories.parent_links(inputs.pages(spark, data_dir))
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record with its nearest top-level category.

    These labels are coarse enough for cluster evaluation. ``distance`` is the number of hops to
    the category. Records with no reachable top-level category get nulls.
    """
    return categories.top_categories(inputs.pages(spark, data_dir))
