"""Extract fields from raw page records.

Fields are extracted with regexes rather than an XML parser, so truncated or malformed records still
yield the fields they contain.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring_index,
    transform,
    trim,
    when,
)

from termloom.functions.arrays import ColumnOrName, empty_if_null

# Tags and field patterns of the page export format.
PAGE_START = "<page>"
PAGE_END = "</page>"
REVISION_START = "<revision>"
CATEGORY_PREFIX = "Category:"
ID = r"<id>([0-9]+)</id>"
TITLE = r"<title>(.+?)</title>"
TIMESTAMP = r"<timestamp>(.+?)</timestamp>"
AUTHOR = r"<username>(.+?)</username>"
CATEGORY_LINK = r"\[\[Category:(.+?)\]\]"
REDIRECT_TARGET = r"#REDIRECT \[\[(.+?)\]\]"
BODY = r"<text[^<>]*+>([^<]*+)</text>"
UTC_TIME = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])Z\z"
)

# XML's predefined entities. The ampersand comes last so that nothing is decoded twice.
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}


def first_match(text: ColumnOrName, pattern: str) -> Column:
    """Return capture group 1 of the first match, or ``""`` if there is none or the text is null."""
    return coalesce(regexp_extract(text, pattern, 1), lit(""))


def count_literal(text: ColumnOrName, literal: str) -> Column:
    """Count the occurrences of ``literal``; return 0 for null text."""
    return coalesce(regexp_count(text, lit(re.escape(literal))), lit(0))


def page_id(record: ColumnOrName) -> Column:
    """Return the first all-digit id, or null if there is none or it exceeds 64 bits."""
    return first_match(record, ID).try_cast("long")


def page_title(record: ColumnOrName) -> Column:
    """Return the first title, with entities left escaped."""
    return first_match(record, TITLE)


def page_timestamp(record: ColumnOrName) -> Column:
    """Return the first timestamp as an unvalidated string."""
    return first_match(record, TIMESTAMP)


def page_author(record: ColumnOrName) -> Column:
    """Return the first username, or ``""`` for anonymous edits."""
    return first_match(record, AUTHOR)


def category_links(record: ColumnOrName) -> Column:
    """Return all raw category links in order, including duplicates and sort keys."""
    return empty_if_null(regexp_extract_all(record, lit(CATEGORY_LINK), 1))


def category_name(link: ColumnOrName) -> Column:
    """Strip the sort key and surrounding spaces from a link; return null if the name is empty."""
    name = trim(substring_index(link, "|", 1))
    return when(name != "", name)


def category_names(record: ColumnOrName) -> Column:
    """Return the distinct categories that a record belongs to."""
    return array_distinct(
        array_compact(transform(category_links(record), category_name))
    )


def edit_time(timestamp: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ssZ`` as a UTC ``timestamp_ntz``; return null for other input."""
    return first_match(timestamp, UTC_TIME).try_cast("timestamp_ntz")


def body_text(record: ColumnOrName) -> Column:
    """Extract the article text and decode its XML entities once."""
    body = first_match(record, BODY)
    for entity, character in ENTITIES.items():
        body = replace(body, lit(entity), lit(character))
    return body
