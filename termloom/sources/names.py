"""Helpers for parsing paths and escaping file and directory names.

Spark skips files named ``_x`` or ``.x``, decompresses ``x.gz`` and cannot open ``a:b``. Such names
are escaped when a file is restored and unescaped on read. A large file may also be stored as parts
named ``NAME~at~OFFSET``, which the readers report as ``NAME`` starting at that byte offset.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    unhex,
    url_decode,
    when,
)

ESCAPE_PREFIX = "escaped~"
PART_MARK, OFFSET_DIGITS = "~at~", 16
PART_SUFFIX_PATTERN = rf"{PART_MARK}([0-9]{{{OFFSET_DIGITS}}})\z"
# The Parquet parts of one large file are stored in the partition directory ``whole=NAME``.
WHOLE_NAME = "whole"
SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]*\z"
RESERVED_SUFFIX_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|_COPYING_)\z"

Paths = str | Sequence[str]


def parse_paths(paths: Paths) -> list[str]:
    """Return deduplicated paths. A string is split on commas, except within a glob's braces."""
    path_list = re.split(r",(?![^{}]*\})", paths) if isinstance(paths, str) else paths
    return list(dict.fromkeys(path.rstrip("/") or path for path in path_list if path))


def escape_file_name(name: Column) -> Column:
    """Return a safe storage name for a plain-text file, hex-escaping it if necessary."""
    is_safe = name.rlike(SAFE_NAME_PATTERN) & ~name.rlike(RESERVED_SUFFIX_PATTERN)
    return when(is_safe, name).otherwise(concat(lit(ESCAPE_PREFIX), F.hex(name)))


def part_name(name: Column, offset: Column) -> Column:
    """Return the name of the part file that starts at byte ``offset``."""
    suffix = concat(lit(PART_MARK), lpad(offset.cast("string"), OFFSET_DIGITS, "0"))
    return when(offset > 0, concat(name, suffix)).otherwise(name)


def source_path() -> Column:
    """Return the decoded path of a row's source file."""
    # A plus sign is literal in a URI, but url_decode uses form encoding and would read a space.
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


def source_file_name(path: Column | None = None) -> Column:
    """Return the unescaped file name without its part suffix. Defaults to the row's source file."""
    return _unescape_file_name(regexp_replace(_step(path, -1), PART_SUFFIX_PATTERN, ""))


def source_offset(path: Column | None = None) -> Column:
    """Return a part file's byte offset in the original file, or 0 for any other file."""
    return concat(
        lit("0"), regexp_extract(_step(path, -1), PART_SUFFIX_PATTERN, 1)
    ).cast("long")


def source_folder(path: Column | None = None) -> Column:
    """Return the full path of a file's parent directory."""
    path = source_path() if path is None else path
    prefix = left(path, length(path) - length(substring_index(path, "/", -2)))
    return concat(prefix, _unescape_file_name(_step(path, -2)))


def _step(path: Column | None, index: int) -> Column:
    path_suffix = substring_index(source_path() if path is None else path, "/", index)
    return substring_index(path_suffix, "/", 1)


def _unescape_file_name(name: Column) -> Column:
    unescaped = unhex(substr(name, lit(len(ESCAPE_PREFIX) + 1))).cast("string")
    return when(name.startswith(ESCAPE_PREFIX), coalesce(unescaped, name)).otherwise(
        name
    )
