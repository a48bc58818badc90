"""Restore files archived as table rows to a directory.

A single file may account for much of the table, so multiple tasks write it in parallel.
"""

import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    ltrim,
    octet_length,
    shiftright,
    when,
)

from termloom.scaling.workspace import limit_arrow_batch_size
from termloom.session import SHUFFLE_PARTITIONS_CONFIG_KEY
from termloom.sources.files import Files
from termloom.sources.names import WHOLE_NAME, escape_file_name, part_name

# Chunks belong to the same block if their numbers differ only in this many low-order bits.
BLOCK_BITS = 12


def restore_text_files(
    chunks: DataFrame, folder: str, cut_before: str | None = None
) -> str:
    """Write each ``file_name``'s bodies to a new directory, newline-terminated, by ``chunk_no``.

    On a mounted file system, tasks write their chunks directly at the target offsets. On HDFS, they
    write part files that the file system concatenates. Object stores allow only one writer per
    file: if the start tag ``cut_before`` is given, a large file is stored as parts that each begin
    at a record boundary and encode their offset in the name. Otherwise, a single task streams the
    file from a sort that spills to disk.

    An optional ``folder`` column gives each file's subdirectory. Returns the output directory.
    """
    fs = _init_output_dir(chunks, folder)
    path_components = (
        escape_file_name(col(name))
        for name in ("folder", "file_name")
        if name in chunks.columns
    )
    named_chunks = chunks.select(
        concat_ws("/", *path_components).alias("name"), "chunk_no", "body"
    )
    if local_dir := fs.mounted_path(folder):
        _write_in_place(_add_offsets(named_chunks), local_dir)
    elif fs.can_concatenate(folder):
        _write_partitioned(named_chunks.repartitionByRange("name", "chunk_no"), folder)
    else:
        parts = (
            _split_into_parts(named_chunks, cut_before) if cut_before else named_chunks
        )
        _write_partitioned(parts.repartition("name"), folder)
    return folder


def write_lines_at_offsets(lines: DataFrame, folder: str) -> None:
    """Write each ``body``, followed by a newline, at its byte ``offset`` in its ``file_name``.

    ``progress`` is a line's relative position across all files, in [0, 1). The text is not shuffled
    on a mounted file system and is shuffled once elsewhere. ``folder`` must not already exist.
    """
    fs = _init_output_dir(lines, folder)
    name = escape_file_name(col("file_name")).alias("name")
    if local_dir := fs.mounted_path(folder):
        _write_in_place(lines.select(name, "offset", "body"), local_dir)
        return
    if fs.can_concatenate(folder):
        n_tasks = int(lines.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONFIG_KEY))
        partitioned = lines.repartitionById(
            n_tasks, (col("progress") * n_tasks).cast("int")
        )
    else:
        partitioned = lines.repartition("file_name")
    _write_partitioned(
        partitioned.select(name, col("offset").alias("chunk_no"), "body"), folder
    )


def restore_bag_files(bags: DataFrame, folder: str) -> str:
    """Write bags as Parquet partitioned by file name, splitting large files. Return ``folder``."""
    named_bags = bags.withColumn(WHOLE_NAME, escape_file_name(col("file_name")))
    named_bags.hint("rebalance", WHOLE_NAME).write.partitionBy(WHOLE_NAME).parquet(
        folder
    )
    return folder


def _init_output_dir(df: DataFrame, folder: str) -> Files:
    fs = Files(df.sparkSession)
    if fs.exists(folder):
        raise FileExistsError(folder)
    fs.make_folder(folder)
    return fs


def _split_into_parts(named_chunks: DataFrame, tag: str) -> DataFrame:
    """Assign chunks to part files, splitting at each block's first chunk starting with ``tag``."""
    chunks = _add_offsets(named_chunks)
    can_split = ltrim("body").startswith(tag) & (col("start") > 0)
    boundaries = chunks.groupBy("name", "block").agg(
        F.min(when(can_split, col("offset"))).alias("cut")
    )
    preceding = (
        Window.partitionBy("name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries = boundaries.withColumn("before", F.max("cut").over(preceding))
    block_boundary = when(col("offset") >= col("cut"), col("cut"))
    return chunks.join(boundaries.hint("merge"), ["name", "block"]).select(
        part_name(col("name"), coalesce(block_boundary, "before", lit(0))).alias(
            "name"
        ),
        col("offset").alias("chunk_no"),
        "body",
    )


def _write_in_place(lines: DataFrame, folder: str) -> None:
    """Write each chunk at its byte offset. Task retries are idempotent."""

    def write_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not os.path.isdir(folder):
            raise OSError(
                f"{folder} is not shared: it was just made, but an executor lacks it"
            )
        for batch in batches:
            chunks = zip(*batch.to_pydict().values())
            for name, file_chunks in groupby(chunks, key=itemgetter(0)):
                path = os.path.join(folder, name)
                os.makedirs(os.path.dirname(path), exist_ok=True)
                with open(
                    os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb"
                ) as target:
                    for _, offset, content in file_chunks:
                        target.seek(offset)
                        target.write(content)
            yield pa.record_batch({"n_chunks": [len(batch)]})

    limit_arrow_batch_size(lines.sparkSession)
    content = concat("body", lit("\n")).cast("binary").alias("content")
    output_df = lines.select("name", "offset", content)
    output_df.mapInArrow(write_chunks, "n_chunks bigint").write.format("noop").mode(
        "append"
    ).save()


def _add_offsets(named_chunks: DataFrame) -> DataFrame:
    """Add each chunk's byte ``offset`` using prefix sums within blocks and across block sizes."""
    chunks = named_chunks.withColumns(
        {
            "block": shiftright("chunk_no", BLOCK_BITS),
            "n_bytes": octet_length("body").cast("long") + 1,
        }
    )

    def sum_preceding_bytes(order_col: str, *keys: str) -> Column:
        return F.sum("n_bytes").over(
            Window.partitionBy(*keys).orderBy(order_col)
        ) - col("n_bytes")

    blocks = chunks.groupBy("name", "block").agg(F.sum("n_bytes").alias("n_bytes"))
    block_starts = blocks.select(
        "name", "block", sum_preceding_bytes("block", "name").alias("start")
    )
    offset = col("start") + sum_preceding_bytes("chunk_no", "name", "block")
    return chunks.join(block_starts.hint("merge"), ["name", "block"]).withColumn(
        "offset", offset
    )


def _write_partitioned(df: DataFrame, folder: str) -> None:
    """Write rows partitioned by ``name``, then merge each name's parts into ``folder/name``."""
    fs = Files(df.sparkSession)
    staging = f"{folder}/_parts"
    writer = df.sortWithinPartitions("name", "chunk_no").drop("chunk_no").write
    writer.option("maxRecordsPerFile", 0).partitionBy("name").text(
        staging, lineSep="\n"
    )
    for partition in fs.names(staging):
        parts = [
            f"{staging}/{partition}/{part}"
            for part in fs.names(f"{staging}/{partition}")
        ]
        merged_path = parts[0]
        if len(parts) > 1:
            merged_path = f"{staging}/{partition}/whole"
            # Task numbers can exceed their zero-padded width, so longer names must sort last.
            fs.concatenate(sorted(parts, key=len), merged_path)
        target = f"{folder}/{unquote(partition.removeprefix('name='))}"
        fs.make_folder(target.rpartition("/")[0])
        fs.move(merged_path, target)
