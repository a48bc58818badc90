"""Test tiled periodic run detection against a brute-force search of the full text."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termloom.llm.periodic_runs import RunFinder
from termloom.llm.tiles import Tiling, z_function
from tests.helpers import collect_sorted
from tests.llm.corpora import BLANK_TEXTS, documents, generate_text


def brute_force_periodic_runs(words, min_repeats=4, min_words=6):
    """Return ``(start, period, length)`` runs by comparing the text with shifted copies of itself."""
    symbols = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = symbols[period:] == symbols[:-period]
        starts, ends = (
            np.flatnonzero(np.diff(matches, prepend=0, append=0)).reshape(-1, 2).T
        )
        is_run = ends - starts + period >= max(min_words, min_repeats * period)
        for start, end in zip(starts[is_run].tolist(), ends[is_run].tolist()):
            periods.setdefault((start, end - start + period), period)
    return sorted(
        (start, period, length) for (start, length), period in periods.items()
    )


def collapse_runs(words, runs):
    dropped_indices = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def looping(seed):
    """Generate a text with nested repetitions from a two- or three-letter alphabet."""
    rng, words = random.Random(seed), []
    for _ in range(rng.randint(1, 9)):
        words += rng.choices("abc"[: 2 + seed % 2], k=rng.randint(1, 4))
        pattern = words[-rng.randint(1, min(len(words), 40)) :]
        words += (pattern * 6)[: rng.randint(0, 6 * len(pattern))]
    return " ".join(words)


def assert_matches_brute_force(spark, texts, finder):
    actual = collect_sorted(finder.collapse(documents(spark, enumerate(texts))))
    assert len(actual) == len(texts)
    for doc_id, runs, text in actual:
        words = (texts[doc_id] or "").split()
        expected = brute_force_periodic_runs(
            words, finder.least_repeats, finder.least_words
        )
        assert (list(map(tuple, runs)), text) == (
            expected,
            collapse_runs(words, expected),
        )


@given(st.lists(st.integers(0, 1), min_size=1, max_size=40))
def test_z_function_returns_common_prefix_lengths(symbols):
    def get_lcp_length(i):
        return max(
            n for n in range(len(symbols) - i + 1) if symbols[:n] == symbols[i : i + n]
        )

    assert z_function(symbols, len(symbols)) == list(
        map(get_lcp_length, range(len(symbols)))
    )


@pytest.mark.parametrize(
    "finder",
    [
        RunFinder(),
        RunFinder(tile_words=1, spread_bytes=300),
        RunFinder(least_repeats=2, least_words=1, tile_words=7),
        RunFinder(least_repeats=3, least_words=30, tile_words=50, spread_bytes=0),
    ],
    ids=["default", "smallest_tiles", "squares", "all_dealt_out"],
)
def test_runs_are_independent_of_tiling(spark, finder):
    assert_matches_brute_force(spark, [*BLANK_TEXTS, *map(looping, range(300))], finder)


def test_thresholds_are_inclusive_and_matching_is_case_sensitive(spark):
    texts = [
        "a a a a a",
        "a a\ta\na  a a",
        "a b a b a b a",
        "x a b a b a b a b",
        "a a a A a a",
    ]
    actual = collect_sorted(RunFinder().collapse(documents(spark, enumerate(texts))))
    assert [runs for _, runs, _ in actual] == [[], [(0, 1, 6)], [], [(1, 2, 8)], []]
    assert [text for *_, text in actual] == [texts[0], "a", texts[2], "x a b", texts[4]]


def test_long_texts_are_searched_without_truncation(spark):
    pattern = generate_text("unit", 30_001)
    prefix = generate_text("lead", 100_000)
    rows = [(1, f"{prefix} | {f'{pattern} ' * 4}|"), (2, "no " * 50_000)]
    actual = collect_sorted(RunFinder().collapse(documents(spark, rows)))
    assert len(rows[0][1]) > RunFinder().spread_bytes
    assert actual[0] == (1, [(100_001, 30_001, 120_004)], f"{prefix} | {pattern} |")
    assert actual[1] == (2, [(0, 1, 50_000)], "no")


def test_tile_reports_run_once_with_minimal_period():
    tiling = Tiling(least_repeats=4, least_words=6, tile_words=600)
    tiles = tiling.cut(pa.record_batch({"digest": [b""], "text": ["ha ho " * 3000]}))
    tile_fragments = pa.Table.from_batches(tiling.solve(tiles))["fragments"].to_pylist()
    assert [
        [fragment["period"] for fragment in fragments] for fragments in tile_fragments
    ] == [[2]] * 10


def test_rows_with_null_and_duplicate_ids_are_processed_independently(
    spark, either_size
):
    rows = [
        (None, "a " * 6),
        (None, "b"),
        (1, "a " * 6),
        (1, "a " * 6),
        (1, "c d " * 4),
    ]
    actual = collect_sorted(
        RunFinder().collapse(documents(spark, rows)), "doc_id", "collapsed"
    )
    assert actual == [(None, "a"), (None, "b"), (1, "a"), (1, "a"), (1, "c d")]


def test_empty_table_has_no_runs(spark):
    assert RunFinder().collapse(documents(spark, [])).count() == 0


def test_rejects_fewer_than_two_repeats():
    with pytest.raises(ValueError, match="two periods"):
        RunFinder(least_repeats=1)
