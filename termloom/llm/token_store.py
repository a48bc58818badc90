"""Token ids in raw binary shards, with constant-time access by document key.

    ids-N-*.bin     Raw little-endian ids: documents in key order, each terminated by the end id
    index-N-*.bin   Minimal perfect hash cells, then one ``INDEX_ENTRY_DTYPE`` record per key
    keys/           Parquet: every ``doc_id`` and ``copy``, since the index does not store them
    manifest.json   File names and sizes. Written last; files that it does not list are ignored

A key's MD5 selects an index partition, and that partition's perfect hash selects an entry. If the
entry's fingerprint matches the key, the entry gives the document's location in a shard. A lookup
takes three or four small reads, with or without Spark. Each task attempt writes a uniquely named
file, so failed or retried tasks cannot corrupt the store.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise
from math import ceil
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    expr,
    floor,
    lit,
    md5,
    shiftleft,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from termloom.llm import perfect_hash, words
from termloom.llm.encoder import Encoder
from termloom.llm.rows import long_array, valid_utf8_text
from termloom.scaling.workspace import materialize_as_table
from termloom.sources.files import Files

INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
MANIFEST = "manifest.json"
KEYS_PER_PARTITION = 1 << 20
ENCODING_BYTES = 6 << 20
# Documents that start within the same block of this many ids are fetched in a single read.
READ_IDS = 1 << 17


@dataclass(frozen=True)
class TokenStore:
    """A committed token store.

    ``shards`` lists each shard's file name and token count, and ``parts`` lists each index
    partition's file name and hash levels. Documents are keyed by ``(doc_id, copy)``, where ``copy``
    is 0 unless the id is duplicated.
    """

    uri: str
    id_type: str
    end_id: int
    shards: list[tuple[str, int]]
    parts: list[tuple[str, list[int]]]

    @classmethod
    def write(
        cls, docs: DataFrame, output_dir: str, encoder: Encoder, end_id: int
    ) -> "TokenStore":
        """Tokenize each ``text`` and write it to a new directory in ascending ``doc_id`` order.

        Null or empty texts are stored as just the end id; long texts are never truncated or split.
        Null ids sort first. Rows with duplicate ids are all stored, as copies 0, 1 and so on, in
        an order determined by their texts.
        """
        files = Files(docs.sparkSession)
        if files.exists(output_dir):
            raise FileExistsError(output_dir)
        files.make_folder(output_dir)
        uri = files.uri(output_dir)
        id_type = "<u2" if max(encoder.n_ids - 1, end_id) < 1 << 16 else "<u4"
        locations_df = materialize_as_table(
            _write_token_shards(docs, uri, encoder, end_id, id_type)
        )
        shard_stats = (
            locations_df.groupBy("task", "name")
            .agg(F.sum("n_tokens"), count("*"))
            .collect()
        )
        task_ids, shard_names, token_counts, row_counts = (
            list(zip(*sorted(shard_stats))) or [()] * 4
        )
        entries_df = materialize_as_table(
            _number_shards_and_duplicates(locations_df, task_ids, row_counts)
        )
        entries_df.select("doc_id", "copy").write.parquet(f"{output_dir}/keys")
        index_partitions = _write_index(
            entries_df,
            uri,
            max(ceil(sum(row_counts) / KEYS_PER_PARTITION), len(shard_names), 1),
        )
        store = cls(
            uri, id_type, end_id, list(zip(shard_names, token_counts)), index_partitions
        )
        with _open_output(uri, MANIFEST) as file:
            file.write(
                json.dumps(
                    {k: v for k, v in asdict(store).items() if k != "uri"}
                ).encode()
            )
        return store

    @classmethod
    def open(cls, uri: str) -> "TokenStore":
        """Load a store from a URI or absolute path. Does not require a Spark session."""
        with _open_input(uri, MANIFEST) as file:
            return cls(uri, **json.loads(file.read()))

    def get(self, doc_id: int | str | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if the key is not found."""
        key = str(copy) if doc_id is None else f"{copy}:{doc_id}"
        digest = hashlib.md5(key.encode(), usedforsecurity=False).digest()
        partition_id = int.from_bytes(digest[:4], "big") % len(self.parts)
        matched, entries = self._look_up(
            partition_id, np.frombuffer(digest, "<u8").reshape(1, 2)
        )
        return self._read(entries).astype(np.uint32) if len(matched) else None

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every document."""
        return spark.read.parquet(f"{unquote(self.uri)}/keys")

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Read documents by ``doc_id`` and ``copy``, dropping keys that are not in the store.

        Adds ``start`` (the document's global token offset), ``n_tokens``, and ``ids`` as
        little-endian unsigned 32-bit integers.
        """

        def lookup_locations(batches: words.Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for group in words.group_batches([batch], "part"):
                    matched, entries = self._look_up(
                        group["part"][0].as_py(), _split_keys(group["key"])
                    )
                    location_columns = {
                        name: entries[name].astype(np.int64)
                        for name in INDEX_ENTRY_DTYPE.names[1:]
                    }
                    key_columns = {
                        name: group[name].take(matched) for name in ("doc_id", "copy")
                    }
                    yield pa.record_batch({**key_columns, **location_columns})

        shard_offsets = words.lengths_to_offsets(
            [n_tokens for _, n_tokens in self.shards]
        )

        def read_documents(batches: words.Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for group in words.group_batches([batch], "stretch"):
                    entries = {
                        name: group[name].to_numpy()
                        for name in INDEX_ENTRY_DTYPE.names[1:]
                    }
                    byte_offsets = 4 * words.lengths_to_offsets(entries["n_tokens"])
                    buffer = memoryview(self._read(entries).astype("<u4")).cast("B")
                    yield pa.record_batch(
                        {
                            "doc_id": group["doc_id"],
                            "copy": group["copy"],
                            "start": shard_offsets[entries["shard"]]
                            + entries["offset"],
                            "n_tokens": group["n_tokens"],
                            "ids": [
                                bytes(buffer[start:end])
                                for start, end in pairwise(byte_offsets)
                            ],
                        }
                    )

        key_schema = (
            f"doc_id {keys_df.schema['doc_id'].dataType.simpleString()}, copy bigint"
        )
        requests_df = _with_partition_key(
            keys_df.select("doc_id", col("copy").cast("long")), len(self.parts)
        )
        locations_df = requests_df.hint("rebalance", "part").sortWithinPartitions(
            "part"
        )
        locations_df = locations_df.mapInArrow(
            lookup_locations, f"{key_schema}, offset long, shard long, n_tokens long"
        )
        block_id = shiftleft("shard", 32) + floor(col("offset") / READ_IDS)
        locations_df = locations_df.withColumn("stretch", block_id)
        # These rows are tiny but the data they fetch is not, so base parallelism on shard count.
        locations_df = locations_df.repartition(max(len(self.shards), 1), "stretch")
        return locations_df.sortWithinPartitions("stretch", "offset").mapInArrow(
            read_documents, f"{key_schema}, start long, n_tokens long, ids binary"
        )

    def _look_up(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys found in an index partition, and their entries."""
        filename, levels = self.parts[partition_id]
        if not levels:
            return np.zeros(0, np.int64), np.zeros(0, INDEX_ENTRY_DTYPE)
        with _open_input(self.uri, filename) as file:
            slots = perfect_hash.lookup_indices(
                keys,
                levels,
                lambda indices: _read_elements(file, 0, perfect_hash.CELL, indices),
            )
            candidates = np.flatnonzero(slots >= 0)
            entries = _read_elements(
                file,
                sum(levels) * perfect_hash.CELL.itemsize,
                INDEX_ENTRY_DTYPE,
                slots[candidates],
            )
        is_match = entries["fingerprint"] == keys[candidates, 1]
        return candidates[is_match], entries[is_match]

    def _read(self, entries: np.ndarray | dict[str, np.ndarray]) -> np.ndarray:
        """Return the concatenated token ids of documents from a single shard."""
        with _open_input(self.uri, self.shards[entries["shard"][0]][0]) as file:
            indices = words.concat_ranges(entries["offset"], entries["n_tokens"])
            return _read_elements(file, 0, np.dtype(self.id_type), indices)


def _write_token_shards(
    docs: DataFrame, uri: str, encoder: Encoder, end_id: int, id_type: str
) -> DataFrame:
    """Write one shard per ``doc_id`` range partition and return each document's location."""

    def write_shard(batches: words.Batches) -> Iterator[pa.RecordBatch]:
        task_id = TaskContext.get().partitionId()
        n_tokens = 0
        n_rows = 0
        filename = f"ids-{task_id:06}-{uuid.uuid4().hex}.bin"
        with _open_output(uri, filename) as file:
            for chunk in words.split_batches(batches, ENCODING_BYTES):
                token_ids, offsets = encoder.encode(chunk["text"])
                file.write(np.insert(token_ids.astype(id_type), offsets[1:], end_id))
                offsets = n_tokens + offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "task": pa.repeat(task_id, len(chunk)),
                        "name": pa.repeat(filename, len(chunk)),
                        "row": n_rows + np.arange(len(chunk)),
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                )
                n_tokens, n_rows = offsets[-1], n_rows + len(chunk)

    # Break ties by text hash and input partition, so even identical rows spread across partitions.
    df = docs.select("doc_id", valid_utf8_text().alias("text"))
    df = df.withColumns({"tie": xxhash64("text"), "reader": spark_partition_id()})
    sorted_df = df.repartitionByRange("doc_id", "tie", "reader").sortWithinPartitions(
        "doc_id", "tie"
    )
    key_schema = f"doc_id {df.schema['doc_id'].dataType.simpleString()}"
    schema = (
        f"{key_schema}, task long, name string, row long, offset long, n_tokens long"
    )
    return sorted_df.select("doc_id", "text").mapInArrow(write_shard, schema)


def _number_shards_and_duplicates(
    locations_df: DataFrame, task_ids: tuple[int, ...], row_counts: tuple[int, ...]
) -> DataFrame:
    """Assign consecutive shard numbers and a zero-based ``copy`` index within each ``doc_id``."""
    task_to_shard = np.searchsorted(task_ids, np.arange(max(task_ids, default=0) + 1))
    shard = long_array(task_to_shard)[col("task").cast("int")]
    position = long_array(words.lengths_to_offsets(row_counts))[
        shard.cast("int")
    ] + col("row")
    numbered_df = locations_df.withColumns({"shard": shard, "position": position})
    duplicates = numbered_df.groupBy(col("doc_id").alias("repeated_id"))
    duplicates = duplicates.agg(
        F.min("position").alias("first"), count("*").alias("n")
    ).filter("n > 1")
    joined_df = numbered_df.join(
        materialize_as_table(duplicates), expr("doc_id <=> repeated_id"), "left"
    )
    copy = coalesce(col("position") - col("first"), lit(0)).alias("copy")
    return joined_df.select("doc_id", copy, *INDEX_ENTRY_DTYPE.names[1:])


def _write_index(
    entries_df: DataFrame, uri: str, n_partitions: int
) -> list[tuple[str, list[int]]]:
    def write_partitions(batches: words.Batches) -> Iterator[pa.RecordBatch]:
        for group in words.group_batches(batches, "part"):
            keys = _split_keys(group["key"])
            partition_id = group["part"][0].as_py()
            levels, cells = perfect_hash.build(keys)
            entries = np.zeros(len(keys), INDEX_ENTRY_DTYPE)
            slots = perfect_hash.lookup_indices(keys, levels, cells.take)
            entries["fingerprint"][slots] = keys[:, 1]
            for field in INDEX_ENTRY_DTYPE.names[1:]:
                entries[field][slots] = group[field].to_numpy()
            filename = f"index-{partition_id:06}-{uuid.uuid4().hex}.bin"
            with _open_output(uri, filename) as file:
                file.write(cells.tobytes() + entries.tobytes())
            yield pa.record_batch(
                {"part": [partition_id], "name": [filename], "levels": [levels]}
            )

    partitioned_df = (
        _with_partition_key(entries_df, n_partitions)
        .repartitionByRange(n_partitions, "part")
        .sortWithinPartitions("part")
    )
    index_files = partitioned_df.mapInArrow(
        write_partitions, "part long, name string, levels array<long>"
    ).collect()
    partitions = {
        partition_id: (filename, levels)
        for partition_id, filename, levels in index_files
    }
    return [
        partitions.get(partition_id, ("", [])) for partition_id in range(n_partitions)
    ]


def _with_partition_key(df: DataFrame, n_partitions: int) -> DataFrame:
    digest = md5(
        concat_ws(":", col("copy").cast("string"), col("doc_id").cast("string"))
    )
    partition_id = conv(substring(digest, 1, 8), 16, 10).cast("long") % n_partitions
    return df.withColumns({"key": unhex(digest), "part": partition_id})


def _split_keys(keys: pa.Array) -> np.ndarray:
    return words.raw_bytes(keys)[0].view("<u8").reshape(-1, 2)


def _read_elements(
    file: pa.NativeFile, byte_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Fetch elements of an on-disk array with a single range read covering all ``indices``."""
    if not len(indices):
        return np.zeros(0, dtype)
    start = int(indices.min())
    end = int(indices.max()) + 1
    buffer = file.read_at(
        (end - start) * dtype.itemsize, byte_offset + start * dtype.itemsize
    )
    return np.frombuffer(buffer, dtype)[indices - start]


def _open_input(uri: str, filename: str) -> pa.NativeFile:
    filesystem, directory = FileSystem.from_uri(uri)
    return filesystem.open_input_file(f"{directory}/{filename}")


def _open_output(uri: str, filename: str) -> pa.NativeFile:
    filesystem, directory = FileSystem.from_uri(uri)
    return filesystem.open_output_stream(f"{directory}/{filename}", compression=None)
