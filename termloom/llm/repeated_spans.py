"""Remove duplicate substrings from a corpus using sharded suffix arrays.

Suffix arrays over arbitrary shards would miss cross-shard duplicates, so text is partitioned by
content. Each window of ``length`` bytes has an *anchor*, its substring with the smallest hash (a
minimizer; Roberts et al., 2004). Consecutive windows with the same anchor form a *piece*. Identical
windows have identical anchors, so partitioning pieces by anchor misses no duplicates. Four lossless
optimizations keep the shards small:

- A piece whose anchor is unique in the corpus has no duplicates, so its bytes are never shuffled.
- Identical pieces are deduplicated and counted before sorting.
- Adjacent anchors are usually colocated in one shard, where overlapping pieces are merged.
- A skewed anchor with many distinct pieces is split recursively using longer anchors.

Each shard's suffix array is then built by external induced sorting. Adjacent suffixes with a common
prefix of ``length`` bytes identify the duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    floor,
    isnull,
    lit,
    md5,
    octet_length,
    pmod,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from termloom.functions.batches import list_offsets
from termloom.llm import words
from termloom.llm.induced_sorting import SpillManager, sort_suffixes
from termloom.llm.rows import text_digest, text_or_empty
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import materialize_as_table

# Windows per anchor selection pass. Positions are packed into the low bits, below the hash bits.
CHUNK_SIZE = 1 << 16
POSITION_MASK = np.uint64((1 << 24) - 1)
# Cap the windows per piece, since periodic text has the same anchor throughout.
WINDOWS_PER_PIECE = 512
# Page size in multiples of the window length. Anchors first seen on the same page share a shard.
PAGE_LENGTHS = 16
# Each split of a skewed anchor reduces the candidate substrings per window by this factor.
NARROWING_FACTOR = 16
DIGEST_BYTES = 16
SPAN_SCHEMA = "digest binary, start bigint, end bigint"


@dataclass(frozen=True)
class RepeatFinder:
    """Finds all bytes covered by a substring of ``length`` bytes that occurs more than once.

    Each shard holds about ``shard_bytes`` of pieces, with at most ``anchor_bytes`` per anchor.
    Neither setting affects the result, and a shard does not need to fit in memory.
    """

    length: int = 400
    shard_bytes: int = 8 << 20
    anchor_bytes: int = 128 << 10
    spill: SpillManager = SpillManager()

    def __post_init__(self):
        if not 0 < self.length < POSITION_MASK - CHUNK_SIZE:
            raise ValueError(f"Cannot look for repeats of {self.length} bytes")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes of each row.

        Spans are maximal ``[start, end)`` ranges of UTF-8 bytes. All occurrences are removed,
        including the first and any that overlap; matches never cross document boundaries. A
        duplicate row counts as another occurrence of its text. Null text is treated as empty, texts
        shorter than ``length`` are unchanged, and long texts are searched without truncation.
        ``kept`` is binary because a span boundary may split a multibyte character.
        """
        texts = docs.select(
            "doc_id",
            text_digest().alias("digest"),
            text_or_empty().cast("binary").alias("text"),
        )
        duplicate_spans = self._repeats(
            texts.drop("doc_id"), self.length - self.length // 4
        )
        spans = coalesce(
            "spans", array().cast("array<struct<start: bigint, end: bigint>>")
        )
        return (
            Lookup(_collect_merged_spans(duplicate_spans.distinct()), "digest")
            .join(texts, "left")
            .select(
                "doc_id",
                octet_length("text").cast("long").alias("n_bytes"),
                spans.alias("spans"),
                _remove_spans(col("text"), col("spans")).alias("kept"),
            )
        )

    def _repeats(self, texts: DataFrame, n_choices: int) -> DataFrame:
        """Return possibly overlapping spans that exactly cover duplicates in ``(digest, text)``."""
        schema = f"{SPAN_SCHEMA}, anchor bigint, piece binary, n_anchors bigint"
        raw_pieces = texts.mapInArrow(
            lambda batches: self._cut(batches, n_choices), schema
        )
        pieces = materialize_as_table(raw_pieces)
        anchors = (
            pieces.groupBy("anchor")
            .agg(F.sum("n_anchors").alias("n"))
            .filter(col("n") > 1)
        )
        candidates = Lookup(anchors.select("anchor"), "anchor").join(
            pieces, "left_semi"
        )
        sample = F.min(struct("digest", "start", "end")).alias("sample")
        deduped = candidates.groupBy("anchor", "piece").agg(
            count("*").alias("n_copies"), sample
        )
        deduped = materialize_as_table(
            deduped.select("anchor", "piece", "n_copies", "sample.*")
        )
        duplicates = deduped.filter(col("n_copies") > 1).select("piece")
        full_matches = candidates.join(duplicates, "piece", "left_semi").select(
            "digest", "start", "end"
        )
        return full_matches.union(self._repeats_between(deduped, texts, n_choices))

    def _repeats_between(
        self, pieces: DataFrame, texts: DataFrame, n_choices: int
    ) -> DataFrame:
        """Find duplicate spans among the distinct pieces of each anchor.

        Anchors whose pieces are all full duplicates are skipped. The partition key, ``home``, is
        the page where an anchor first occurs, which colocates adjacent anchors.
        """
        page_index = floor(col("start") / (PAGE_LENGTHS * self.length))
        page_id = shiftright(xxhash64("digest"), 1) + page_index
        anchors = pieces.groupBy("anchor").agg(
            F.sum(col("end") - col("start")).alias("load"),
            F.min("n_copies").alias("least_copies"),
            F.min(page_id).alias("home"),
        )
        anchors = materialize_as_table(anchors.filter(col("least_copies") == 1))
        is_skewed = (col("load") > self.anchor_bytes) & lit(n_choices > 1)
        bytes_by_skew = dict(anchors.groupBy(is_skewed).agg(F.sum("load")).collect())
        n_shards = max(ceil(bytes_by_skew.get(False, 0) / self.shard_bytes), 1)
        shard = when(~is_skewed, pmod(F.hash("home"), lit(n_shards))).alias("shard")
        sharded_spans = pieces.join(anchors, "anchor").select(
            "digest", "start", "end", shard
        )
        texts_with_spans = Lookup(
            _collect_merged_spans(sharded_spans, "shard"), "digest"
        ).join(texts)
        schema = "source binary, origin bigint, shard int, text binary"
        span_texts = texts_with_spans.mapInArrow(
            _extract_span_bytes, schema
        ).dropDuplicates(["source", "origin", "shard"])
        span_key = unhex(md5(concat_ws(" ", F.hex("source"), "origin", "shard")))
        span_texts = materialize_as_table(span_texts.withColumn("digest", span_key))
        shards = span_texts.dropna(subset="shard").repartitionById(n_shards, "shard")
        matches = materialize_as_table(
            shards.select("digest", "text").mapInArrow(self._sort_shard, SPAN_SCHEMA)
        )
        if True in bytes_by_skew:
            skewed_texts = span_texts.filter(isnull("shard")).select("digest", "text")
            skewed_matches = self._repeats(
                skewed_texts, max(n_choices // NARROWING_FACTOR, 1)
            )
            matches = matches.union(
                materialize_as_table(_merge_overlapping_spans(skewed_matches))
            )
        bounds = ((col("origin") + col(name)).alias(name) for name in ("start", "end"))
        return matches.join(span_texts, "digest").select(
            col("source").alias("digest"), *bounds
        )

    def _cut(self, batches: words.Batches, n_choices: int) -> Iterator[pa.RecordBatch]:
        """Split texts into pieces and yield each piece's span, anchor and content hash."""
        selector = _AnchorSelector(self.length, n_choices)
        for batch in words.split_batches(batches):
            data, offsets = words.raw_bytes(batch["text"])
            for chunk_start, chunk in _content_defined_chunks(
                data, offsets, self.length
            ):
                rows, starts, ends, anchors, counts = selector.pieces(
                    chunk, offsets - chunk_start
                )
                view, shift = memoryview(chunk), chunk_start - offsets[rows]
                bounds = zip(starts.tolist(), ends.tolist())
                digests = [
                    xxhash.xxh3_128_digest(view[start:end]) for start, end in bounds
                ]
                yield pa.record_batch(
                    {
                        "digest": batch["digest"].take(rows),
                        "start": starts + shift,
                        "end": ends + shift,
                        "anchor": anchors.view(np.int64),
                        "piece": pa.array(digests, pa.binary()),
                        "n_anchors": counts,
                    }
                )

    def _sort_shard(self, batches: words.Batches) -> Iterator[pa.RecordBatch]:
        """Build a suffix array over a partition's pieces and yield the duplicate spans."""
        spill = self.spill
        entry_dtype = np.dtype([("digest", np.uint8, DIGEST_BYTES), ("size", int)])
        with spill.writer(entry_dtype) as metadata_writer:

            def iter_piece_bytes() -> Iterator[np.ndarray]:
                for batch in words.split_batches(batches):
                    data, offsets = words.raw_bytes(batch["text"])
                    entries = np.empty(len(batch), entry_dtype)
                    entries["digest"] = words.raw_bytes(batch["digest"])[0].reshape(
                        len(batch), -1
                    )
                    entries["size"] = np.diff(offsets) + 1
                    metadata_writer.append(entries)
                    # Insert a separator so that runs of the same byte do not cross pieces.
                    yield np.insert(data, offsets[1:], 0xFF)

            suffixes = sort_suffixes(iter_piece_bytes(), self.length, spill)
            pieces = metadata_writer.finish()
        offsets = spill.zeros(len(pieces) + 1, np.int64)
        np.cumsum(pieces["size"], out=offsets[1:])
        is_repeated = spill.zeros(len(suffixes.positions), bool)
        n_groups, last_group, last_position = 0, -1, 0
        for span in spill.spans(len(is_repeated)):
            groups = n_groups + np.cumsum(suffixes.common[span] < self.length)
            n_groups = groups[-1]
            positions = suffixes.positions[span]
            is_candidate = (
                np.diff(groups, prepend=groups[0]) * np.diff(groups, append=groups[-1])
                == 0
            )
            groups = groups[is_candidate]
            positions = positions[is_candidate]
            in_bounds = (
                offsets[offsets.searchsorted(positions, "right")] - positions
                > self.length
            )
            groups = np.append(last_group, groups[in_bounds])
            positions = np.append(last_position, positions[in_bounds])
            match_indices = np.flatnonzero(np.diff(groups) == 0)
            is_repeated[positions[match_indices]] = is_repeated[
                positions[match_indices + 1]
            ] = True
            last_group = groups[-1]
            last_position = positions[-1]
        for span in spill.spans(len(is_repeated)):
            edges = np.flatnonzero(
                np.diff(is_repeated[span], prepend=False, append=False)
            )
            starts = span.start + edges[::2]
            ends = span.start + edges[1::2] + self.length - 1
            rows = offsets.searchsorted(starts, "right") - 1
            yield pa.record_batch(
                {
                    "digest": pa.array(map(bytes, pieces["digest"][rows]), pa.binary()),
                    "start": starts - offsets[rows],
                    "end": ends - offsets[rows],
                }
            )


class _AnchorSelector:
    """Selects each ``length``-byte window's minimizer from ``n_choices`` equal-size substrings."""

    def __init__(self, length: int, n_choices: int):
        self.length, self.n_choices = length, n_choices
        inverse = np.uint64(pow(int(words.GOLDEN_RATIO), -1, 1 << 64))
        self._powers = np.cumprod(np.full(CHUNK_SIZE + length, words.GOLDEN_RATIO))
        self._inverse_powers = np.cumprod(np.full(CHUNK_SIZE + length, inverse))
        self._byte_values = words.mix64(np.arange(1, 257))

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each piece's row index, start, end, anchor hash and anchor occurrence count."""
        n_windows = len(data) - self.length + 1
        anchor_length = self.length - self.n_choices + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._byte_values[data] * self._powers[: len(data)], out=sums[1:])
        hashes = (sums[anchor_length:] - sums[:-anchor_length]) * self._inverse_powers[
            : len(sums) - anchor_length
        ]
        minima = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, self.n_choices - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        run_starts = words.run_offsets(minima)[:-1]
        anchors = hashes[minima[run_starts] & POSITION_MASK]
        text_bounds = np.clip([offsets, offsets - self.length + 1], 0, n_windows)
        split_points = np.union1d(
            run_starts[words.run_offsets(anchors)[:-1]], text_bounds
        )
        n_pieces = -(-np.diff(split_points) // WINDOWS_PER_PIECE)
        starts = words.concat_ranges(split_points[:-1], n_pieces, WINDOWS_PER_PIECE)
        stops = np.append(starts[1:], n_windows)
        rows = offsets.searchsorted(starts, "right") - 1
        in_bounds = starts + self.length <= offsets[rows + 1]
        rows = rows[in_bounds]
        starts = starts[in_bounds]
        stops = stops[in_bounds]
        first_run = run_starts.searchsorted(starts, "right") - 1
        return (
            rows,
            starts,
            stops + self.length - 1,
            anchors[first_run],
            run_starts.searchsorted(stops) - first_run,
        )


def _content_defined_chunks(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[tuple]:
    """Yield chunks covering all windows, splitting each text the same way at any buffer offset."""
    start = 0
    while start + length <= len(data):
        last_text_start = offsets[offsets.searchsorted(start + CHUNK_SIZE, "right") - 1]
        end = last_text_start if last_text_start > start else start + CHUNK_SIZE
        yield start, data[start : end + length - 1]
        start = end


def _extract_span_bytes(batches: words.Batches) -> Iterator[pa.RecordBatch]:
    """Explode each text's ``spans`` into one row per span, with the bytes it covers."""
    for batch in words.split_batches(batches):
        data, offsets = words.raw_bytes(batch["text"])
        starts, ends, shards = batch["spans"].flatten().flatten()
        rows = words.segment_ids(list_offsets(batch["spans"]))
        bounds = zip(offsets[rows] + starts.to_numpy(), offsets[rows] + ends.to_numpy())
        texts = pa.array(
            [data[start:end].tobytes() for start, end in bounds], pa.binary()
        )
        yield pa.record_batch(
            {
                "source": batch["digest"].take(rows),
                "origin": starts,
                "shard": shards,
                "text": texts,
            }
        )


def _merge_overlapping_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge adjacent or overlapping spans that share a digest and ``group_cols`` values."""
    window = Window.partitionBy("digest", *group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.repartition("digest")
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy("digest", *group_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _collect_merged_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge spans and collect them into one sorted array per digest."""
    sorted_spans = sort_array(collect_list(struct("start", "end", *group_cols)))
    return (
        _merge_overlapping_spans(spans, *group_cols)
        .groupBy("digest")
        .agg(sorted_spans.alias("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted spans from a text. Texts without spans are not sent to Python."""

    def drop_spans(content: bytes, span_list: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in span_list)]
        ends = [*(span["start"] for span in span_list), len(content)]
        return b"".join(content[start:end] for start, end in zip(starts, ends))

    @arrow_udf("binary")
    def drop_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = (
            (content.as_py(), span_list.as_py())
            for content, span_list in zip(texts, span_lists)
        )
        return pa.array((row[1] and drop_spans(*row) for row in rows), pa.binary())

    return coalesce(drop_spans_udf(when(spans.isNotNull(), text), spans), text)
