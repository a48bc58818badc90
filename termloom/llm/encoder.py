"""Encode texts to token ids on executors, using a saved ``tokenizers`` tokenizer."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from termloom.functions.batches import list_offsets, to_lists
from termloom.llm import words

# A worker evicts the newer half of its word cache when the cache exceeds this size.
KNOWN_BYTES = 96 << 20
IDS = pa.list_(pa.uint32())
# Latin and Cyrillic letters, and common trailing punctuation.
LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x250), *range(0x400, 0x482)])))
MARKS = ".,;:!?"
PROBE_TEXT = "  It's One\tshort,\r\nprobe:  ÉTÉ 2 Größe? abcdefghijklmnopqrstuvwxyz "


class Encoder:
    """Encodes texts without special tokens. The tokenizer file is read on the driver and broadcast.

    Set ``by_word`` if the tokenizer drops whitespace, uses no context across it, and normalizes
    each letter the same way in any word. The ids are identical, but each worker caches them per
    distinct word, which is several times faster.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, by_word: bool = False):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        worker = _Worker(definition)
        if by_word and worker.by_word(pa.array([PROBE_TEXT])) != worker.whole(
            pa.array([PROBE_TEXT])
        ):
            raise ValueError(f"{tokenizer_file} does not encode words independently")
        self.n_ids = max(worker.tokenizer.get_vocab().values()) + 1
        self._by_word = by_word
        # Workers reuse broadcast values across tasks, so this dict doubles as a per-worker cache.
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        state = self._shared.value
        if "worker" not in state:
            state["worker"] = _Worker(state["definition"])
        id_lists = (
            state["worker"].by_word(texts)
            if self._by_word
            else state["worker"].whole(texts)
        )
        return id_lists.flatten().to_numpy(), list_offsets(id_lists)


class _Worker:
    """A per-process tokenizer with a cache of encoded words, indexed by their sorted hashes."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._learn_simple_words()
        # The empty word, which no text contains, is an end sentinel that keeps searches in bounds.
        self._words = pa.array([""])
        self._ids = pa.array([[]], IDS)
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def whole(self, texts: pa.Array) -> pa.Array:
        """Encode each text with a single tokenizer call."""
        return pa.array((self._plainly(text.as_py()) for text in texts), IDS)

    def by_word(self, texts: pa.Array) -> pa.Array:
        """Encode uncached words, then assemble each text's token ids from the cache."""
        flat_words, offsets = words.split_words(texts)
        dict_encoded = flat_words.dictionary_encode()
        rows = self._rows_of(dict_encoded.dictionary)
        id_lists = self._ids.take(rows).take(dict_encoded.indices)
        while (
            self._words.nbytes + self._ids.nbytes + 2 * self._hashes.nbytes
            > KNOWN_BYTES
        ):
            self._keep_first(len(self._words) // 2 + 1)
        return to_lists(list_offsets(id_lists)[offsets], id_lists.flatten())

    def _rows_of(self, distinct_words: pa.Array) -> np.ndarray:
        hashes = words.hash_strings(distinct_words)
        order = hashes.argsort()
        positions = self._hashes.searchsorted(hashes[order])
        rows = np.empty(len(order), np.int32)
        rows[order] = self._rows[positions]
        is_miss = np.asarray(pc.not_equal(self._words.take(rows), distinct_words))[
            order
        ]
        misses = order[is_miss]
        ids = self._encode_words(distinct_words.take(order[is_miss]))
        rows[misses] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, ids])
        self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[misses])
        self._rows = np.insert(self._rows, positions[is_miss], rows[misses])
        return rows

    def _keep_first(self, n_words: int) -> None:
        n_words = min(n_words, len(self._words) - 1)
        self._words, self._ids = self._words[:n_words], self._ids[:n_words]
        keep_mask = self._rows < n_words
        self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]

    def _learn_simple_words(self) -> None:
        """Probe how the tokenizer normalizes each letter and which punctuation it splits off."""
        tokenizer, self._spelling = self.tokenizer, {}
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        has_wordlike_added_token = any(
            set(token) <= set(LETTERS + MARKS) for token in added_tokens
        )
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        for letter in (
            LETTERS if tokenizer.pre_tokenizer and not has_wordlike_added_token else ""
        ):
            pieces = tokenizer.pre_tokenizer.pre_tokenize_str(normalize(f"a{letter}a"))
            if len(pieces) == 1 and (match := re.fullmatch("a(.+)a", pieces[0][0])):
                self._spelling[ord(letter)] = match[1]
        self._endings = {
            mark: self._plainly(mark)
            for mark in ["", *MARKS]
            if self._plainly(f"a{mark}") == self._plainly("a") + self._plainly(mark)
        }
        letters = "".join(map(chr, self._spelling)) or r"^\s\S"
        self._simple = re.compile(
            f"([{letters}]+)({'|'.join(map(re.escape, self._endings))})"
        )

    def _plainly(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, new_words: pa.Array) -> pa.Array:
        """Encode simple words directly with the model; fall back to the full tokenizer otherwise."""
        tokenize = self.tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if not (match := self._simple.fullmatch(word)):
                return self._plainly(word)
            tokens = tokenize(match[1].translate(self._spelling))
            return [token.id for token in tokens] + self._endings[match[2]]

        return pa.array(
            map(encode_word, new_words.to_pylist()), IDS, size=len(new_words)
        )
