"""Byte-pair encoding (BPE) and decoding within a task, using in-process DuckDB queries."""

from collections.abc import Iterator
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termloom.functions.batches import list_offsets, to_lists
from termloom.llm import words

IDS = pa.list_(pa.int32())
# Each step scans all of a word's tokens to merge one pair, so longer words are split into windows.
WINDOW_BYTES = 64
# Per-worker cache size limit. The cache keeps the first words seen, which covers the common ones.
KNOWN_BYTES = 20 << 20

# Each row holds a token, its byte range and the next token's id. Merging a pair drops the left row,
# extends the right row's range, and updates next_id on the preceding row.
MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, start, start + 1 AS stop, id, next_id, false AS settled FROM single_bytes
    UNION ALL (
        WITH lowest AS (
            SELECT word, min(merged::BIGINT << 32 | start) AS pair,
                arg_min(stop, merged::BIGINT << 32 | start) AS seam
            FROM tokens JOIN merges USING (id, next_id)
            WHERE NOT settled
            GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 32)::INT AS merged, (pair & 2147483647)::INT AS origin, seam
            FROM lowest
        )
        SELECT word, if(start = seam, origin, start), stop, if(start = seam, merged, id),
            if(stop = origin, merged, next_id), merged IS NULL
        FROM tokens LEFT JOIN chosen USING (word)
        WHERE NOT settled AND start IS DISTINCT FROM origin
    )
)
SELECT word, id FROM tokens WHERE settled ORDER BY start"""

# A token may end inside a multi-byte character, so its bytes are concatenated as hex strings.
JOIN_TOKENS_SQL = """
SELECT text, unhex(string_agg(digits, '' ORDER BY place)) AS bytes, count(*) AS n_known
FROM placed JOIN spellings USING (id)
GROUP BY text"""


class BytePairMerger:
    """A BPE codec for one vocabulary: ``tokens (id, bytes)`` and ``merges (id, next_id, merged)``.

    A token's id is its rank. DuckDB runs in-process on a single thread and never writes to disk.
    """

    def __init__(self, tokens: pa.Table, merges: pa.Table):
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(merges).create("merges")
        self._database.from_arrow(tokens).select("id, hex(bytes) AS digits").create(
            "spellings"
        )
        token_bytes = tokens["bytes"].combine_chunks()
        ids = tokens["id"].to_numpy()
        self._sizes = dict(zip(ids.tolist(), pc.binary_length(token_bytes).to_pylist()))
        self._byte_ids = ids[
            pc.index_in(pa.array(bytes([i]) for i in range(256)), token_bytes)
        ]
        # Seed the encoding cache with the empty word and all tokens; other words are added as seen.
        self._words = pa.concat_arrays([pa.array([b""]), token_bytes])
        self._ids = to_lists(np.append(0, np.arange(len(ids) + 1)), ids)

    def encode(self, word_bytes: pa.Array) -> pa.Array:
        """Return the token ids of each word. A word that is already a token is not split."""
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, word_bytes]).dictionary_encode()
        uncached = dict_encoded.dictionary[n_cached:]
        is_long = pc.binary_length(uncached).to_numpy() > WINDOW_BYTES
        short_words = uncached.filter(~is_long)
        long_words = uncached.filter(is_long).to_pylist()
        new_ids = pa.concat_arrays(
            [self._contract(short_words), self._in_windows(long_words)]
        )
        ids = pa.concat_arrays(
            [self._ids, new_ids.take(is_long.argsort(kind="stable").argsort())]
        )
        if dict_encoded.dictionary.nbytes + ids.nbytes <= KNOWN_BYTES:
            self._words, self._ids = dict_encoded.dictionary, ids
        return ids.take(dict_encoded.indices[n_cached:])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        offsets = list_offsets(id_lists)
        text_indices = words.segment_ids(offsets)
        positions = np.arange(offsets[-1], dtype=np.int32)
        columns = {
            "text": text_indices.astype(np.int32),
            "place": positions,
            "id": pc.list_flatten(id_lists),
        }
        joined = self._query(JOIN_TOKENS_SQL, "placed", columns)
        row_indices = pc.index_in(
            np.arange(len(id_lists), dtype=np.int32), joined["text"]
        )
        is_valid = joined["n_known"].take(row_indices).fill_null(
            0
        ).to_numpy() == np.diff(offsets)
        decoded = joined["bytes"].take(row_indices).fill_null(b"").combine_chunks()
        return pc.if_else(is_valid, decoded, None)

    def _query(self, statement: str, name: str, columns: dict) -> pa.Table:
        self._database.register(name, pa.table(columns))
        try:
            return pa.table(self._database.sql(statement))
        finally:
            self._database.unregister(name)

    def _contract(self, distinct_words: pa.Array) -> pa.Array:
        """Repeatedly merge each word's lowest-ranked pair, leftmost first, until none remain."""
        parts = [pa.array([], IDS)]
        for start, end in words.chunk_bounds(distinct_words, row_bytes=0):
            data, offsets = words.raw_bytes(distinct_words[start:end])
            ids = self._byte_ids[data]
            next_ids = np.roll(ids, -1)
            next_ids[offsets[1:] - 1] = -1
            word_indices = np.int32(words.segment_ids(offsets))
            positions = np.arange(len(ids), dtype=np.int32)
            columns = {
                "word": word_indices,
                "start": positions,
                "id": ids,
                "next_id": next_ids,
            }
            merged_tokens = self._query(MERGE_PAIRS_SQL, "single_bytes", columns)
            bounds = words.run_offsets(merged_tokens["word"].to_numpy())
            parts.append(to_lists(bounds, merged_tokens["id"].combine_chunks()))
        return pa.concat_arrays(parts)

    def _in_windows(self, long: list[bytes]) -> pa.Array:
        """Batch-encode half-overlapping windows of long words, then splice the results per word."""
        windows = list(
            {
                word[start : start + WINDOW_BYTES]
                for word in long
                for start in _window_starts(word)
            }
        )
        window_cache = dict(
            zip(windows, self._contract(pa.array(windows, pa.binary())).to_pylist())
        )
        return pa.array([self._spliced(word, window_cache) for word in long], IDS)

    def _spliced(self, word: bytes, window_cache: dict[bytes, list[int]]) -> list[int]:
        """Build a word's token ids by splicing consecutive windows at a token they share.

        The result is exact: the first merge to cross a boundary of the shared token in the whole
        word would also occur on the side containing that boundary, and none did. If no token is
        shared, as in a run of one letter, the window is retried from progressively earlier tokens.
        """
        tokens: list[tuple[int, int]] = []
        for default_start in _window_starts(word):
            for start in _iter_fallback_starts(default_start, tokens):
                if (
                    window := word[start : default_start + WINDOW_BYTES]
                ) not in window_cache:
                    window_cache[window] = self._contract(pa.array([window]))[0].as_py()
                ids = window_cache[window]
                window_tokens = list(
                    zip(accumulate(map(self._sizes.get, ids), initial=start), ids)
                )
                tail_indices = {
                    token: -i for i, token in enumerate(tokens[: -len(window) : -1], 1)
                }
                splice_index = next(
                    (
                        i
                        for i, token in enumerate(window_tokens)
                        if token in tail_indices
                    ),
                    None,
                )
                if start == 0:
                    tokens = window_tokens
                elif splice_index is None:
                    continue
                else:
                    tokens[tail_indices[window_tokens[splice_index]] :] = window_tokens[
                        splice_index:
                    ]
                break
        return [token_id for _, token_id in tokens]


def _window_starts(word: bytes) -> range:
    return range(0, len(word) - WINDOW_BYTES // 2, WINDOW_BYTES // 2)


def _iter_fallback_starts(
    default_start: int, tokens: list[tuple[int, int]]
) -> Iterator[int]:
    """Yield the default window start, then token starts exponentially further back, then 0."""
    yield default_start
    yield from (
        tokens[-(1 << power)][0] for power in range(1, len(tokens).bit_length())
    )
    yield 0
