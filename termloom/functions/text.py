"""Tokenization of marked-up text. All expressions run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
)

from termloom.functions.arrays import ColumnOrName, let, empty_if_null

# The standard English stop words used by search engines.
STOP_WORDS = tuple(
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with".split()
)

TAG = r"</?[A-Za-z][^<>]*>"
CATEGORY_LINK_START = r"\[\[:?Category:"
WORD_CHARACTER = r"[a-z[0-9\x{df}-\x{f6}\x{f8}-\x{1fff}\x{ac00}-\x{d7af}]]"
# The group is possessive: backtracking through a long run like 1,0,1,... overflows the stack.
WORD = rf"{WORD_CHARACTER}+(?:['.@&]{WORD_CHARACTER}+|[-_/,][0-9]{WORD_CHARACTER}*)*+"
KANA_OR_IDEOGRAPH = r"[\x{3040}-\x{9fff}]"
# Fast path: spaces and plain words make up most text, so check them before the general cases.
TOKEN = rf"(?! )(?:[a-z]+(?= )|{WORD}|{KANA_OR_IDEOGRAPH})"
NON_WHITESPACE = r"\S+"


def markup_tokens(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, dropping tags but keeping the words inside links.

    Words with apostrophes, hostnames, email addresses and numbers remain single tokens; Chinese and
    Japanese are split by character. Null text yields an empty array.
    """
    plain_text = regexp_replace(
        regexp_replace(text, TAG, " "), CATEGORY_LINK_START, " "
    )
    return empty_if_null(regexp_extract_all(lower(plain_text), lit(TOKEN), 0))


def whitespace_tokens(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace without normalizing it."""
    return empty_if_null(regexp_extract_all(text, lit(NON_WHITESPACE), 0))


def is_stop_word(term: Column) -> Column:
    """Return whether a term is a stop word."""
    return term.isin(*STOP_WORDS)


def remove_stop_words(tokens: ColumnOrName) -> Column:
    """Remove stop words, preserving order and duplicates in the remaining tokens."""
    return F.filter(tokens, lambda token: ~is_stop_word(token))


def token_bigrams(tokens: ColumnOrName, separator: str = "+") -> Column:
    """Join adjacent tokens into bigrams; fewer than two tokens yield an empty array."""

    def build_bigrams(token_array: Column) -> Column:
        next_tokens = F.slice(token_array, 2, size(token_array))
        return transform(
            next_tokens, lambda token, i: concat(token_array[i], lit(separator), token)
        )

    return let(empty_if_null(tokens), build_bigrams)
