"""Tests for tokenization and stemming, using hand-written examples and random text."""

import random
import re

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termloom.functions import stemming
from termloom.functions.stemming import porter_stem
from termloom.functions.text import whitespace_tokens
from termloom.operators import analyzers
from termloom.operators.analyzers import python_analyzer, tokenize
from termloom.queries.features import body_words, word_pairs
from termloom.queries.text_sql import stem_terms
from tests.helpers import make_df, page, get_physical_plan, collect_sorted

# Synthetic test data; the email address is fictitious.
EXPECTED_TOKENS = {
    "'''Cats''' chase [[Mouse|mice]] {{cite}} [[Category:Pets]]": "cats chase mouse mice cite pets",
    "O'Vel R&D a@example.org 3.14 B-52 well-known": "o'vel r&d a@example.org 3.14 b-52 well known",
    "<title>Café</title> &lt;ref&gt;": "café lt ref&gt",
    "[[:Category:A]] [[category:b]] a < b > c": "a category b a b c",
    "東京 Über ΟΔΟΣ 한국 a×b": "東 京 über οδος 한국 a b",
    "": "",
    None: "",
}

EXPECTED_STEMS = {
    "caresses": "caress",
    "ponies": "poni",
    "feed": "feed",
    "agreed": "agre",
    "sing": "sing",
    "hopping": "hop",
    "falling": "fall",
    "filing": "file",
    "happy": "happi",
    "sky": "sky",
    "relational": "relat",
    "generalizations": "gener",
    "oscillators": "oscil",
    "adoption": "adopt",
    "opinion": "opinion",
    "possibly": "possibl",
    "archaeology": "archaeolog",
    "is": "is",
}


def analyze(spark, analyzer, *texts):
    documents = make_df(spark, list(enumerate(texts)), "documents")
    return [
        tokens for _, tokens in collect_sorted(tokenize(documents, analyzer, "text"))
    ]


def test_default_tokens(spark):
    assert analyze(spark, analyzers.DEFAULT, *EXPECTED_TOKENS) == [
        row.split() for row in EXPECTED_TOKENS.values()
    ]


def test_optimized_patterns_match_reference_grammar(spark):
    letter = "[0-9a-z\xdf-\xf6\xf8-῿가-힯]"
    token_pattern = re.compile(
        f"{letter}+(?:['.@&]{letter}+|[-_/,][0-9]{letter}*)*|[぀-鿿]"
    )
    markup_pattern = re.compile(r"</?[A-Za-z][^<>]*>|\[\[:?Category:")
    rng = random.Random(3)
    parts = [*"abZ19  '.@&-_/,<>[:\né東😀İ", "[[", "Category:", "</"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(3000)]
    expected = [
        token_pattern.findall(markup_pattern.sub(" ", text).lower()) for text in texts
    ]
    assert analyze(spark, analyzers.DEFAULT, *texts) == expected


def test_very_long_token_is_not_split(spark):
    long_token = "1," * 200_000 + "1"
    assert analyze(spark, analyzers.STEM_STOP, long_token) == [[long_token]]


@pytest.mark.parametrize(
    ("variant", "expected"),
    [
        (analyzers.DEFAULT, "this was the cats being running"),
        (analyzers.STEM, "thi wa the cat be run"),
        (analyzers.STOP, "cats being running"),
        (analyzers.STEM_STOP, "thi wa cat run"),
    ],
)
def test_stop_words_are_removed_after_stemming(spark, variant, expected):
    actual = analyze(spark, variant, "This was the cats being running", None)
    assert actual == [expected.split(), []]


@pytest.mark.parametrize("variant", [analyzers.DEFAULT, analyzers.STOP])
def test_tokenize_plan_has_no_python_udf_or_shuffle(spark, variant):
    plan = get_physical_plan(
        tokenize(spark.range(3).selectExpr("string(id) AS record"), variant)
    )
    assert "Python" not in plan
    assert "Exchange" not in plan


def test_stems():
    assert {word: porter_stem(word) for word in EXPECTED_STEMS} == EXPECTED_STEMS


@given(st.text("aeiouysdlngbt'é1", min_size=1))
def test_stem_is_never_empty_or_longer_than_input(word):
    assert 0 < len(porter_stem(word)) <= len(word)


def test_stemmer_matches_reference_sql():
    rng = random.Random(4)
    suffixes = [*stemming.STEP_2, *stemming.STEP_3, *stemming.STEP_4]
    suffixes += ["s", "ies", "eed", "ed", "ing", "y", "e"]
    words = {
        "".join(
            rng.choices("aeyybltsw", k=rng.randint(1, 5))
            + rng.choices(suffixes, k=i % 3)
        )
        for i in range(8000)
    }
    with duckdb.connect() as connection:
        connection.register("words", pa.table({"term": sorted(words)}))
        expected = dict(connection.sql(stem_terms("FROM words")).fetchall())
    assert {word: porter_stem(word) for word in words} == expected


def test_custom_analyzers(spark):
    assert analyze(spark, python_analyzer(str.split), "A b,", None) == [["A", "b,"], []]
    assert analyze(spark, whitespace_tokens, "A\xa0b\x0bc\x85d") == [
        ["A\xa0b", "c\x85d"]
    ]
    assert analyze(spark, word_pairs, "is a cat", "one", None) == [
        ["is+a", "a+cat"],
        [],
        [],
    ]


def test_body_text_is_decoded_once(spark):
    record = page(7, "&lt;b&gt;Bold&lt;/b&gt; &amp;lt;")
    assert analyze(spark, body_words, record, "<text />") == [["bold", "lt"], []]
