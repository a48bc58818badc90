"""Tests that token IDs round-trip exactly through the raw files and the perfect-hash index."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from termloom.llm import encoder, perfect_hash, queries
from termloom.llm.encoder import Encoder
from termloom.llm.token_store import TokenStore
from tests.helpers import simulate_large_data, make_df, collect_sorted
from tests.llm.corpora import BLANK_TEXTS, documents, generate_text

EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "́",
    "'s",
    "'",
    "Σ",
    "İ",
    "<|endoftext|>",
]
EDGE_CASE_STRINGS += [" Plain", "Été", "ß", *encoder.MARKS]


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_word(spark):
    return Encoder(spark, get_tokenizer_path(), by_word=True)


@pytest.mark.parametrize("n_keys", [0, 1, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.random.default_rng(0).integers(0, 2**64, (n_keys, 2), np.uint64)
    levels, cells = perfect_hash.build(keys)
    assert sorted(perfect_hash.lookup_indices(keys, levels, cells.take)) == list(
        range(n_keys)
    )
    assert cells.nbytes <= n_keys + 100


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.text(max_size=4) | st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_encoding_by_word_matches_reference_tokenizer(by_word, plain_ids, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoder, "KNOWN_BYTES", 600)
        ids, offsets = by_word.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_fast_path_matches_reference_tokenizer_for_all_letters_and_marks(
    by_word, plain_ids
):
    marks = ["", *encoder.MARKS]
    text = " ".join(
        f"{c}{mark} {c}x{c}{c}{mark}" for c in encoder.LETTERS for mark in marks
    )
    assert by_word.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_whitespace_preserving_tokenizer_requires_whole_text_encoding(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces\nand a line"
    with pytest.raises(ValueError):
        Encoder(spark, path, by_word=True)
    ids, _ = Encoder(spark, path).encode(pa.array([text, ""]))
    assert Tokenizer.from_file(path).decode(ids.tolist()) == text


def test_round_trip_with_edge_case_rows_and_task_retries(
    spark, tmp_path, by_word, plain_ids
):
    class FailOnceEncoder:
        n_ids = by_word.n_ids

        def encode(self, texts):
            if not TaskContext.get().attemptNumber():
                raise OSError("This attempt is lost on purpose")
            return by_word.encode(texts)

    rows = [(i * 37 % 200 - 50, generate_text(i, i)) for i in range(200)] + [
        (2**62, generate_text(0, 100_000))
    ]
    rows += [(None, blank) for blank in BLANK_TEXTS] + [(7, "again")] * 100
    with simulate_large_data(spark):
        TokenStore.write(
            documents(spark, rows), f"{tmp_path}/a store", FailOnceEncoder(), end_id=1
        )
    store = TokenStore.open(f"{tmp_path}/a store")
    fetched_rows = store.fetch(store.keys(spark)).orderBy("start").collect()
    token_id_lists = [np.frombuffer(row.ids, "<u4").tolist() for row in fetched_rows]
    assert Counter(
        (row.doc_id, *ids) for row, ids in zip(fetched_rows, token_id_lists)
    ) == Counter((doc_id, *plain_ids(text), 1) for doc_id, text in rows)
    assert [(row.doc_id,) for row in fetched_rows] == collect_sorted(
        documents(spark, rows), "doc_id"
    )
    raw_ids = np.concatenate(
        [np.fromfile(Path(store.uri, name), "<u2") for name, _ in store.shards]
    )
    assert [
        raw_ids[row.start : row.start + row.n_tokens].tolist() for row in fetched_rows
    ] == token_id_lists
    assert len(raw_ids) == sum(map(len, token_id_lists)) and len(store.shards) > 1
    assert [
        store.get(row.doc_id, row["copy"]).tolist() for row in fetched_rows
    ] == token_id_lists
    assert all(store.get(missing_id) is None for missing_id in range(1000, 1200))
    assert store.fetch(
        make_df(spark, [(1000, 0), (8, 1)], "doc_id bigint, copy int")
    ).isEmpty()


def test_write_handles_empty_table_and_rejects_existing_store(spark, tmp_path, by_word):
    store = TokenStore.write(
        documents(spark, []), f"{tmp_path}/store", by_word, end_id=70_000
    )
    assert store.id_type == "<u4" and store.get(1) is None
    assert store.fetch(store.keys(spark)).isEmpty()
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, []), f"{tmp_path}/store", by_word, end_id=1)


def test_job_matches_reference_tokenizer(spark, sample_dir, plain_ids):
    expected, start = [], 0
    for doc_id, text in collect_sorted(
        queries.read(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array([*plain_ids(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted(queries.round_trip_token_store(spark, sample_dir)) == expected
