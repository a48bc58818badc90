"""Parse, validate and extend saved dictionaries, and measure their drift against a new corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_extract,
    struct,
    when,
)

from termloom.operators.vocabulary import MIN_DF, assign_ids, prune
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import materialize

# term_id TAB term TAB df. Digit counts are capped so values cannot overflow the column types.
DICTIONARY_LINE = r"\A([0-9]{1,9})\t([^\t]+)\t([0-9]{1,18})\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``term_id``, ``term`` and ``df``. Malformed lines get a null id."""
    return lines.select(
        "*",
        regexp_extract("line", DICTIONARY_LINE, 1).try_cast("int").alias("term_id"),
        regexp_extract("line", DICTIONARY_LINE, 2).alias("term"),
        regexp_extract("line", DICTIONARY_LINE, 3).try_cast("long").alias("df"),
    )


def valid_entries(lines: DataFrame) -> DataFrame:
    """Return the ``(term_id, term, df)`` entries whose id and term are both unique.

    Identical entries are deduplicated. An entry is valid if it is the only distinct one for both
    its id and its term. This is checked by comparing min and max, which scales to any group size.
    """
    entries = (
        parse_lines(lines)
        .filter(col("term_id").isNotNull())
        .withColumn("entry", struct("term_id", "term", "df"))
    )
    single_entry_groups = (
        entries.groupingSets([["term_id"], ["term"]], "term_id", "term")
        .agg(F.min("entry").alias("least"), F.max("entry").alias("greatest"))
        .filter(col("least") == col("greatest"))
    )
    return (
        single_entry_groups.select("least.*")
        .groupBy("term_id", "term", "df")
        .count()
        .filter(col("count") == 2)
        .drop("count")
    )


def rejected_lines(lines: DataFrame, entries_by_id: Lookup) -> DataFrame:
    """Return each ``line`` without a valid entry, with a ``reason``: malformed or ambiguous."""
    reason = when(col("term_id").isNull(), "malformed").otherwise("ambiguous")
    rejected = entries_by_id.join(parse_lines(lines), "left_anti")
    return rejected.select("line", reason.alias("reason"))


def compute_drift(
    saved: DataFrame, frequencies: DataFrame, min_df: int = MIN_DF
) -> DataFrame:
    """Map a saved dictionary's ids to those of one rebuilt from the unpruned ``frequencies``."""
    current = materialize(frequencies)
    old = saved.select(
        "term", col("term_id").alias("old_id"), col("df").alias("old_df")
    )
    new = assign_ids(prune(current, min_df)).select(
        "term", col("term_id").alias("new_id")
    )
    status = when(col("old_id").isNull(), "new").when(col("new_id").isNull(), "gone")
    return (
        old.join(new, "term", "full")
        .join(current, "term", "left")
        .select(
            "term",
            status.otherwise("kept").alias("status"),
            "old_id",
            "new_id",
            "old_df",
            coalesce("df", lit(0)).alias("current_df"),
        )
    )


def extend(lines: DataFrame, frequencies: DataFrame, min_df: int = MIN_DF) -> DataFrame:
    """Append frequent terms missing from the saved ``lines`` and flag them as ``added``.

    New ids start above all saved ids, including ambiguous ones, since stored features may use them.
    """
    saved = materialize(valid_entries(lines))
    max_id = parse_lines(lines).agg(coalesce(F.max("term_id"), lit(-1))).first()[0]
    missing_terms = prune(frequencies, min_df).join(saved, "term", "left_anti")
    new_entries = assign_ids(missing_terms, first_id=max_id + 1)
    return saved.withColumn("added", lit(False)).unionByName(
        new_entries.withColumn("added", lit(True))
    )


def frequencies_by_id(saved: DataFrame, encoded: DataFrame) -> DataFrame:
    """Return each term id's ``saved_df`` and its actual ``df`` in the encoded documents."""
    actual = (
        encoded.select(explode(array_distinct("term_ids")).alias("term_id"))
        .groupBy("term_id")
        .agg(count("*").alias("df"))
    )
    return (
        saved.withColumnRenamed("df", "saved_df")
        .join(actual, "term_id", "full")
        .fillna(0, "df")
    )
