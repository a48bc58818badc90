"""Byte-level BPE (Sennrich et al., 2016; Radford et al., 2019) using a ranks file.

A regex splits texts into words. Each task passes uncached words to a recursive DuckDB query that
applies the merges, then assembles each text's token ids from the results. No shuffle is needed,
and tasks process their texts in bounded-size chunks.
"""

import base64
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from termloom.functions.batches import list_offsets, to_lists
from termloom.llm import words
from termloom.llm.merging import BytePairMerger
from termloom.llm.rows import valid_utf8_text

# The pre-tokenization pattern used to build the published 50k ranks files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_BYTES = 3 << 20
IDS_PER_QUERY = 1 << 18


class BytePairCodec:
    """Encodes texts without special tokens, and decodes token ids.

    ``ranks_file`` uses the ``tiktoken`` format (one base64-encoded token and its rank per line)
    and must rank every single byte. It is read on the driver and broadcast to the executors.
    """

    def __init__(
        self, spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN
    ):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The pattern's groups must not capture")
        # Workers reuse broadcast values across tasks, so this dict doubles as a per-worker cache.
        self._shared = spark.sparkContext.broadcast(
            {"tables": load_vocabulary_tables(ranks_file)}
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and an ``ids`` array for every row, including duplicates.

        Within a word, the lowest-ranked pair is merged first; ties go to the leftmost. Null or
        empty text yields no ids, and invalid UTF-8 is replaced with U+FFFD. Texts and words are
        never truncated.
        """

        def encode_batches(batches: words.Batches) -> Iterator[pa.RecordBatch]:
            for chunk in words.gathered(batches, CHUNK_BYTES):
                word_lists = self._split(chunk["text"])
                ids = self._merger().encode(word_lists.flatten())
                id_lists = to_lists(
                    list_offsets(ids)[list_offsets(word_lists)], ids.flatten()
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": id_lists})

        texts = docs.select("doc_id", valid_utf8_text().alias("text"))
        output_template = texts.select(
            "doc_id", lit(None).cast("array<int>").alias("ids")
        )
        return texts.mapInArrow(encode_batches, output_template.schema)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes.

        A null array is treated as empty. An array containing a null or unknown id returns null.
        """

        @arrow_udf("binary")
        def decoded(id_lists: pa.Array) -> pa.Array:
            bounds = words.run_offsets(list_offsets(id_lists)[:-1] // IDS_PER_QUERY)
            chunks = [
                self._merger().decode(id_lists[start:end])
                for start, end in pairwise(bounds)
            ]
            return pa.concat_arrays(chunks)

        return decoded(ids)

    def _merger(self) -> BytePairMerger:
        state = self._shared.value
        if "merger" not in state:
            state["merger"] = BytePairMerger(*state["tables"])
        return state["merger"]

    def _split(self, texts: pa.Array) -> pa.Array:
        matches = (
            self._pattern.findall(text.as_py(), concurrent=False) for text in texts
        )
        return pa.array(matches, pa.list_(pa.string()), size=len(texts)).cast(
            pa.list_(pa.binary())
        )


def pack_ids(ids: Column | str) -> Column:
    """Pack an array of ids as little-endian uint32 bytes; a null array is treated as empty."""

    @arrow_udf("binary")
    def as_bytes(id_lists: pa.Array) -> pa.Array:
        offsets = (4 * list_offsets(id_lists)).astype(np.int32)
        data = pc.list_flatten(id_lists).to_numpy().astype("<u4")
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)

    return as_bytes(ids)


def load_vocabulary_tables(ranks_file: str) -> tuple[pa.Table, pa.Table]:
    """Load the token table and derive the merges: all token pairs that concatenate to a token."""
    lines = (
        line.split()
        for line in Path(ranks_file).read_bytes().splitlines()
        if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if len(set(ranks.values())) < len(ranks) or any(
        bytes([i]) not in ranks for i in range(256)
    ):
        raise ValueError(
            f"{ranks_file} must rank every single byte, and use no rank twice"
        )
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    tokens = {
        "id": pa.array(ranks.values(), pa.int32()),
        "bytes": pa.array(ranks, pa.binary()),
    }
    return pa.table(tokens), pa.table(list(columns), names=["id", "next_id", "merged"])
