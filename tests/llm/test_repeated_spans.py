"""Test suffix sorting and repeated span removal against brute-force references."""

import hashlib
import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm import queries
from termloom.llm.induced_sorting import SpillManager, sort_suffixes
from termloom.llm.repeated_spans import RepeatFinder
from tests.helpers import simulate_large_data, collect_sorted
from tests.llm.corpora import BLANK_TEXTS, documents, replace_words, generate_text

RUNS = st.builds(
    bytes.__mul__,
    st.sampled_from([b"\0", b"a", b"b", b"ab", b"\xff"]),
    st.integers(1, 9),
)
TEXTS = st.binary(max_size=60) | st.lists(RUNS, max_size=30).map(b"".join)


def brute_force_deduplicate_spans(texts, window_size):
    """Yield the byte length, removed span count and remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(c[i : i + window_size]) for i in range(len(c) - window_size + 1)]
        for c in contents
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for content, doc_hashes in zip(contents, window_hashes):
        is_removed = np.zeros(len(content), bool)
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                is_removed[start : start + window_size] = True
        n_spans = int((np.diff(is_removed.astype(int), prepend=0) == 1).sum())
        yield len(content), n_spans, np.frombuffer(content, np.uint8)[
            ~is_removed
        ].tobytes()


@settings(deadline=None, max_examples=150)
@given(TEXTS, st.integers(1, 4), st.integers(1, 300), st.integers(2, 400))
def test_suffix_and_lcp_arrays_match_naive_sort(
    pattern, n_repeats, max_lcp, batch_size
):
    text = pattern * n_repeats
    actual = sort_suffixes(
        [np.frombuffer(text, np.uint8)],
        max_lcp,
        SpillManager(batch_size, array_bytes=batch_size),
    )
    suffixes = sorted(text[i:] for i in range(len(text)))
    assert [text[i:] for i in actual.positions] == suffixes
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert actual.common.tolist() == [min(n, max_lcp) for n in lcp_lengths]


def test_suffix_sort_peak_memory_is_below_input_size():
    text = np.frombuffer(generate_text(0, 40).encode() * 8000, np.uint8)
    tracemalloc.start()
    actual = sort_suffixes([text], 50, SpillManager(batch=4096, array_bytes=4096))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < len(text) < actual.positions.nbytes
    prefixes = [text[i : i + 50].tobytes() for i in actual.positions[::997]]
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize(
    "finder",
    [
        RepeatFinder(1),
        RepeatFinder(
            40, shard_bytes=5000, anchor_bytes=500, spill=SpillManager(300, 300)
        ),
    ],
    ids=["single_bytes", "crowded_and_spilled"],
)
def test_span_removal_matches_brute_force(spark, finder):
    passage = generate_text(1, 30)
    repeated_text = generate_text(2, 12)
    long_text = generate_text(3, 30_000)
    texts = [
        f"{generate_text(10 + i, 9)} {passage} {generate_text(100 + i, 9)}"
        for i in range(40)
    ]
    texts += [
        f"{repeated_text} - {repeated_text}",
        "a" * 41,
        "b" * 40,
        "xyz" * 2000,
        "é" * 30 + "è",
        "é" * 19 + "ê",
    ]
    texts += [
        long_text,
        replace_words(long_text[60_000:70_000], range(0, 2000, 11)),
        *BLANK_TEXTS,
    ]
    texts += [generate_text(7, 15_000)] * 2
    split_text = generate_text(4, 12)[:50]
    texts += [
        split_text[:25],
        split_text[25:],
        split_text,
        f"<{'q' * 20}{'r' * 19}>",
        f"[{'q' * 20}{'r' * 19}]",
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(5, 20)),
        (900, generate_text(6, 20)),
        (900, generate_text(6, 20)),
    ]
    expected = brute_force_deduplicate_spans([text for _, text in rows], finder.length)
    with simulate_large_data(spark):
        actual = finder.remove(documents(spark, rows)).collect()
    assert Counter(
        (r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in actual
    ) == Counter((doc_id, *result) for (doc_id, _), result in zip(rows, expected))


def test_empty_table(spark):
    assert RepeatFinder().remove(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, sample_dir):
    ids, texts = zip(
        *collect_sorted(queries.read(spark, sample_dir, "documents"), "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            n_spans,
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (size, n_spans, remaining_bytes) in zip(
            ids, brute_force_deduplicate_spans(texts, 400)
        )
    ]
    assert (
        collect_sorted(queries.report_repeated_span_removal(spark, sample_dir))
        == expected
    )
