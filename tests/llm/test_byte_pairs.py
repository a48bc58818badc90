"""Test that BPE token ids match tiktoken and a reference encoder, and decode to the input text."""

import base64
import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql.functions import lit, replace

from termloom.llm import merging, queries
from termloom.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    pack_ids,
    load_vocabulary_tables,
)
from termloom.llm.merging import BytePairMerger
from tests.helpers import make_df, get_physical_plan, collect_sorted
from tests.llm.corpora import BLANK_TEXTS, documents, generate_text

SINGLE_BYTES = [bytes([i]) for i in range(256)]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "It's they'RE ''ll  two   spaces \n\n\t mixed\r\n \x1c\x1f \x85\xa0 x　 ",
    "<|endoftext|> 3.14159 ²Ⅷ٣ é Größe 日本語のテキスト 👩‍👩‍👧 \0﻿\U0010ffff",
    " " + "a" * 5001,
    "abc" * 2000 + " " + "-" * 3000 + "0" * 777,
    generate_text("one word", 3000).replace(" ", ""),
    generate_text("very long", 700_000),
]


def get_ranks_path(name=queries.RANKS_FILE):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def load_tiktoken_encoding(path):
    lines = (line.split() for line in Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def write_ranks(path, tokens):
    path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(t), i) for i, t in enumerate(tokens))
    )
    return str(path)


def reference_bpe_encode(word, ranks):
    parts = [word] if word in ranks else [bytes([byte]) for byte in word]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, get_ranks_path())


@pytest.mark.parametrize("name", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    bpe_codec = BytePairCodec(spark, get_ranks_path(name))
    reference = load_tiktoken_encoding(get_ranks_path(name))
    encoded_df = bpe_codec.encode(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    actual = (
        encoded_df.withColumn("bytes", bpe_codec.decode("ids"))
        .toArrow()
        .sort_by("doc_id")
    )
    assert actual["ids"].to_pylist() == [
        reference.encode_ordinary(t or "") for t in EDGE_CASE_TEXTS
    ]
    assert actual["bytes"].to_pylist() == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]
    assert "Exchange" not in get_physical_plan(encoded_df)


@pytest.mark.parametrize("seed", range(4))
def test_merges_lowest_rank_leftmost_pair_first(tmp_path, monkeypatch, seed):
    monkeypatch.setattr(merging, "WINDOW_BYTES", 8)
    monkeypatch.setattr(merging, "KNOWN_BYTES", 6000)
    rng = random.Random(seed)

    def random_bytes(min_length, max_length):
        return bytes(rng.choices(b"aab", k=rng.randint(min_length, max_length)))

    # With shuffled ranks, a merge can create a lower-ranked pair, and some tokens are unreachable.
    tokens = SINGLE_BYTES + sorted({random_bytes(2, 5) for _ in range(40)})
    rng.shuffle(tokens)
    merger = BytePairMerger(
        *load_vocabulary_tables(write_ranks(tmp_path / "ranks", tokens))
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    for _ in range(3):
        words = [random_bytes(0, 6) for _ in range(60)] + [
            random_bytes(7, 60) for _ in range(20)
        ]
        expected = [reference_bpe_encode(word, ranks) for word in words]
        assert merger.encode(pa.array(words)).to_pylist() == expected


def test_unknown_ids_decode_to_null_and_null_arrays_to_empty_bytes(spark, codec):
    id_lists = [None, [], [64, 65], [64, 99_999], [None], [-1], [127]]
    df = make_df(spark, enumerate(id_lists), "i int, ids array<int>")
    actual = [value for _, value in collect_sorted(df, "i", codec.decode("ids"))]
    assert actual == [b"", b"", b"ab", None, None, None, b"\xc3"]
    assert collect_sorted(df.filter("i < 3"), pack_ids("ids")) == [
        (b"",),
        (b"",),
        (b"@\0\0\0A\0\0\0",),
    ]


def test_encode_handles_null_ids_duplicates_invalid_utf8_and_empty_input(spark, codec):
    docs_df = documents(spark, [(None, "a"), (1, "b"), (1, "b"), (2, "?")])
    # Simulate corruption by injecting a byte that is never valid in UTF-8.
    corrupted_df = docs_df.withColumn(
        "text", replace("text", lit("?"), lit(b"\xff").cast("string"))
    )
    replacement_ids = load_tiktoken_encoding(get_ranks_path()).encode_ordinary("�")
    assert collect_sorted(codec.encode(corrupted_df)) == [
        (None, [64]),
        (1, [65]),
        (1, [65]),
        (2, replacement_ids),
    ]
    assert (
        codec.encode(documents(spark, [])).select(codec.decode("ids")).collect() == []
    )


def test_rejects_invalid_ranks_and_patterns(spark, tmp_path):
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec(spark, write_ranks(tmp_path / "ranks", SINGLE_BYTES[1:]))
    with pytest.raises(ValueError, match="capture"):
        BytePairCodec(spark, get_ranks_path(), r"(\w)+")


def test_job_hashes_token_ids_and_decoded_text(spark, sample_dir):
    reference = load_tiktoken_encoding(get_ranks_path())
    expected = []
    for doc in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(reference.encode_ordinary(doc["text"] or ""), "<u4")
        digests = (
            sha256(payload).hexdigest()
            for payload in (ids, (doc["text"] or "").encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert collect_sorted(queries.round_trip_byte_pairs(spark, sample_dir)) == expected
