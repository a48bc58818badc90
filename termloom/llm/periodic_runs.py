"""Detect consecutively repeated word sequences, as found in spam and looping model output.

Texts are split into overlapping tiles for each power-of-two range of periods, and every tile is
processed independently (see ``tiles``). The resulting fragments are shuffled by text and period and
merged into complete runs. Tiles of normal-sized texts are processed in the task that created them;
those of very long texts are first redistributed across the cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from termloom.functions.batches import list_offsets, to_lists
from termloom.llm import words
from termloom.llm.rows import text_digest, text_or_empty
from termloom.llm.tiles import TILE_SCHEMA, Tiling
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import materialize_as_table


@dataclass(frozen=True)
class RunFinder:
    """Finds runs: maximal periodic word sequences, each reported with its smallest period.

    A run spans at least ``least_repeats`` periods and ``least_words`` words. Words are delimited by
    ASCII whitespace, indexed from 0, and compared exactly. ``tile_words`` and ``spread_bytes`` (the
    text size at which tiles are redistributed) affect only the execution plan, not the result.
    """

    least_repeats: int = 4
    least_words: int = 6
    tile_words: int = 4096
    spread_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if self.least_repeats < 2:
            raise ValueError("A run must span at least two periods")

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``(digest, start, length, period)`` for each run of each distinct text."""
        # Duplicate texts produce identical fragments; deduplicate them before the shuffle.
        fragments = (
            self._solved_tiles(docs).select("digest", inline("fragments")).distinct()
        )
        window = Window.partitionBy("digest", "period").orderBy("start", "end")
        prev_max_end = F.max("end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        run_start = F.max(
            when(prev_max_end.isNull() | (prev_max_end < col("start")), col("start"))
        )
        length = F.max("end") - col("start") + col("period")
        min_length = greatest(lit(self.least_words), self.least_repeats * col("period"))
        return (
            fragments.withColumn("start", run_start.over(window))
            .groupBy("digest", "period", "start")
            .agg(length.alias("length"))
            .filter(col("length") >= min_length)
            .select("digest", "start", "length", "period")
        )

    def collapse(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``runs`` (sorted by start and period) and ``collapsed`` for every row.

        ``collapsed`` drops the words after the first period of each run and joins the rest with
        single spaces. Runs may overlap. A text that is null or has no words has no runs and becomes
        the empty string. Long texts are not truncated, and duplicate rows each get a result.
        """
        sorted_runs = sort_array(collect_list(struct("start", "period", "length")))
        runs = self.find(docs).groupBy("digest").agg(sorted_runs.alias("runs"))
        rows = docs.select(
            "doc_id", text_or_empty().alias("text"), text_digest().alias("digest")
        )
        joined = Lookup(runs, "digest").join(rows, "left")
        joined = joined.withColumn("runs", coalesce("runs", array()))
        return joined.select(
            "doc_id", "runs", _collapse_runs("text", "runs").alias("collapsed")
        )

    def _solved_tiles(self, docs: DataFrame) -> DataFrame:
        tiling = Tiling(self.least_repeats, self.least_words, self.tile_words)

        def split_into_tiles(batches: words.Batches) -> Iterator[pa.RecordBatch]:
            for chunk in words.split_batches(batches):
                is_long = (
                    pc.binary_length(chunk["text"]).to_numpy() >= self.spread_bytes
                )
                yield from tiling.solve(tiling.cut(chunk.filter(~is_long)))
                yield from tiling.cut(chunk.filter(is_long))

        texts = docs.select(
            text_digest().alias("digest"), text_or_empty().alias("text")
        )
        tiles = materialize_as_table(texts.mapInArrow(split_into_tiles, TILE_SCHEMA))
        # This shuffle redistributes the tiles and deduplicates those from identical texts.
        pending_tiles = tiles.filter(isnull("fragments")).distinct()
        return tiles.unionByName(pending_tiles.mapInArrow(tiling.solve, TILE_SCHEMA))


def _collapse_runs(text_col: str, runs_col: str) -> Column:
    def collapse_chunk(texts: pa.Array, runs: pa.Array) -> pa.Array:
        tokens, offsets = words.split_words(texts)
        starts, periods, lengths = (
            field.to_numpy() for field in runs.flatten().flatten()
        )
        starts = starts + offsets[words.segment_ids(list_offsets(runs))]
        drop_starts = np.bincount(starts + periods, minlength=len(tokens) + 1)
        drop_ends = np.bincount(starts + lengths, minlength=len(tokens) + 1)
        is_kept = np.cumsum(drop_starts - drop_ends)[:-1] == 0
        kept_tokens = to_lists(
            words.lengths_to_offsets(is_kept)[offsets], tokens.filter(is_kept)
        )
        return pc.binary_join(kept_tokens, pa.scalar(" ", tokens.type))

    @arrow_udf("string")
    def collapse_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        chunks = [
            collapse_chunk(texts[start:end], runs[start:end])
            for start, end in words.chunk_bounds(texts)
        ]
        return pa.concat_arrays(chunks)

    return collapse_udf(text_col, runs_col)
