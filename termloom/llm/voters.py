"""Cheap, noisy toxicity labeling functions: built-in lexicons, regexes and mined lexicons."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
)

from termloom.functions.batches import to_lists
from termloom.llm import words
from termloom.scaling.lookup import Lookup
from termloom.scaling.ranking import top_n_per_group
from termloom.scaling.workspace import materialize_as_table

# Abusive words by category and language. A trailing * marks a prefix match.
LEXICONS = {
    "insults": "clown* cretin* dimwit* dumbass* idiot* imbecile* jerk loser* moron* scum scumbag*",
    "contempt": "brainless disgusting dumb filthy pathetic stupid trash vermin vile worthless",
    "profanity": "asshole* bastard* bitch* bullshit dickhead* fuck* motherfuck* shit shitty",
    "german": "abschaum arschloch* dummkopf* hurensohn* scheiße trottel* vollidiot*",
    "french": "abruti* connard* crétin* enculé* imbécile* merde salope*",
    "spanish": "cabrón escoria estúpid* gilipollas imbécil mierda pendej*",
}
# RE2 patterns for phrasing and style associated with abuse, matched against the raw text.
PATTERNS = {
    "attack": r"(?i)\b(you are|you're|ur) (such|just|nothing but) an? \b",
    "dismissal": r"(?i)\b(shut up|go to hell|get lost|nobody likes you|screw you)\b",
    "threat": r"(?i)\b(kill yourself|i(['’]ll| will) (kill|hurt|find) you|hope you die)\b",
    "masked": r"(?i)\b(f[*@#]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)",
    "shouting": r"\b([A-Z]{3,}[ ,]+){2,}[A-Z]{3,}!",
}
# Prefix lengths used to generate candidate terms, in addition to whole words.
STEM_LENGTHS = range(3, 9)
# Cap on a term's count per text. Repeats count because abuse repeats and chance matches do not.
MAX_REPEATS = 4
# A term needs this weighted toxic count, from at least two texts, and this smoothed precision.
LEAST_EVIDENCE = 5
LEAST_PRECISION = 0.6
PRIOR_CLEAN_USES = 2
N_MINED_LISTS = 3
ASCII_TO_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class Voters:
    """Named lexicons and regex patterns that each vote toxic when they match a text."""

    lexicons: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            name: entries.split() for name, entries in LEXICONS.items()
        }
    )
    patterns: Mapping[str, str] = field(default_factory=lambda: PATTERNS)

    @property
    def names(self) -> list[str]:
        """Voter names, in the column order of ``hits``."""
        return [*self.lexicons, *self.patterns]

    def hits(self, texts: pa.Array, normalized: pa.Array) -> np.ndarray:
        """Count each voter's matches per text; ``normalized`` is ``normalize_texts(texts)``."""
        counts = [
            _count_lexicon_matches(normalized, entries)
            for entries in self.lexicons.values()
        ]
        counts += [
            pc.count_substring_regex(texts, pattern)
            for pattern in self.patterns.values()
        ]
        return np.column_stack(counts)

    def with_mined(self, examples: DataFrame) -> "Voters":
        """Return a copy with lexicons mined from ``text``, ``toxic`` and a sampling ``weight``.

        Candidates are the words and prefixes that occur mostly in toxic texts. The top few are
        selected per toxic text, and each term goes into the lexicon for its best rank in any text.
        This drops words that only co-occur with stronger ones, and lets the label model weight
        each lexicon separately. Only the selected terms are collected to the driver.
        """
        words_col = words.map_texts(
            col("text"), _distinct_words, "array<string>"
        ).alias("words")
        texts = examples.filter("toxic").select(
            monotonically_increasing_id().alias("row"), words_col
        )
        text_words = materialize_as_table(texts).select(
            "row", explode("words").alias("word")
        )
        prefixes = (
            when(length("word") >= n, concat(substring("word", 1, n), lit("*")))
            for n in STEM_LENGTHS
        )
        terms = explode(array("word", *prefixes))
        ranked = _rank_candidate_terms(examples).join(
            text_words.select("word").distinct().withColumn("term", terms)
        )
        best_ranks = Lookup(
            ranked.groupBy("word").agg(F.min("rank").alias("rank")), "word"
        )
        candidates = best_ranks.join(text_words).select("row", "rank").distinct()
        top_terms = top_n_per_group(
            candidates, "row", ["rank"], N_MINED_LISTS, "choice"
        )
        choices = top_terms.groupBy("rank").agg(F.min("choice").alias("choice"))
        mined = {}
        for choice, rank in sorted(choices.select("choice", "rank").collect()):
            mined.setdefault(f"mined_{choice}", []).append(rank.term)
        return replace(self, lexicons={**self.lexicons, **mined})


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts, replace non-alphanumerics with spaces, and pad both ends with a space."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7f]", " "
    )
    data, offsets = words.raw_bytes(pc.binary_join_element_wise("", cleaned, "", " "))
    buffers = pa.py_buffer(offsets), pa.py_buffer(ASCII_TO_SPACE[data])
    return pa.LargeStringArray.from_buffers(len(texts), *buffers).cast(pa.string())


def _distinct_words(texts: pa.Array) -> pa.Array:
    tokens, offsets = words.split_words(normalize_texts(texts))
    encoded = tokens.dictionary_encode()
    pairs = np.sort(words.segment_ids(offsets) << 32 | encoded.indices.to_numpy())
    pairs = pairs[words.run_offsets(pairs)[:-1]]
    offsets = (pairs >> 32).searchsorted(np.arange(len(offsets)))
    return to_lists(offsets, encoded.dictionary.take(pairs & (1 << 32) - 1))


def _rank_candidate_terms(examples: DataFrame) -> Lookup:
    """Map terms that meet the thresholds to a ``rank`` sort key, highest precision first."""
    schema = "term string, n_texts bigint, toxic double, clean double"
    term_counts = (
        examples.mapInArrow(_count_terms_by_class, schema).groupBy("term").sum()
    )
    precision = col("toxic") / (col("toxic") + col("clean") + PRIOR_CLEAN_USES)
    rank = struct(-F.round(precision, 9), -length("term"), "term").alias("rank")
    candidates = (
        term_counts.toDF("term", "n_texts", "toxic", "clean")
        .filter((col("n_texts") > 1) & (col("toxic") >= LEAST_EVIDENCE))
        .filter(precision >= LEAST_PRECISION)
    )
    return Lookup(candidates.select("term", rank), "term")


def _count_lexicon_matches(normalized: pa.Array, entries: Sequence[str]) -> np.ndarray:
    pattern = _build_lexicon_pattern(entries)
    counts = np.zeros(len(normalized), np.int32)
    matched_rows = np.flatnonzero(pc.match_substring_regex(normalized, pattern))
    if len(matched_rows):
        # A match consumes its surrounding spaces, so double them to let adjacent words match.
        double_spaced = pc.replace_substring(normalized.take(matched_rows), " ", "  ")
        counts[matched_rows] = pc.count_substring_regex(double_spaced, pattern)
    return counts


def _build_lexicon_pattern(entries: Sequence[str]) -> str:
    patterns = (
        rf"\Q{entry[:-1]}\E" if entry.endswith("*") else rf"\Q{entry} \E"
        for entry in entries
    )
    return f" (?:{'|'.join(patterns)})" if entries else r"\x00"


def _terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array, list[np.ndarray]]:
    """Return each token's row index, the distinct terms, and the tokens' term ids per term type."""
    tokens, offsets = words.split_words(normalize_texts(texts))
    encoded = tokens.dictionary_encode()
    vocab = encoded.dictionary
    prefixes = [pc.utf8_slice_codeunits(vocab, 0, n) for n in STEM_LENGTHS]
    # Words shorter than the prefix length map to the empty term, which is never a candidate.
    prefixes = [
        pc.if_else(
            pc.equal(pc.utf8_length(prefix), n),
            pc.binary_join_element_wise(prefix, "*", ""),
            "",
        )
        for prefix, n in zip(prefixes, STEM_LENGTHS)
    ]
    terms = pa.concat_arrays([vocab, *prefixes]).dictionary_encode()
    ids = terms.indices.to_numpy().reshape(len(prefixes) + 1, len(vocab))
    return (
        words.segment_ids(offsets),
        terms.dictionary,
        list(ids[:, encoded.indices.to_numpy()]),
    )


def _count_terms_by_class(batches: words.Batches) -> Iterator[pa.RecordBatch]:
    """Count the toxic texts containing each term, and its weighted toxic and clean occurrences."""
    for chunk in words.split_batches(batches, 8 * words.CHUNK_BYTES):
        rows, terms, term_ids_by_type = _terms(chunk["text"])
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        n_texts, toxic, clean = totals = np.zeros((3, len(terms)))
        for term_ids in term_ids_by_type:
            pairs, counts = np.unique(rows << 32 | term_ids, return_counts=True)
            row, term = pairs >> 32, pairs & (1 << 32) - 1
            weighted_tf = (
                np.minimum(counts, MAX_REPEATS) * chunk["weight"].to_numpy()[row]
            )
            for total, weights in zip(
                totals,
                [
                    is_toxic[row],
                    weighted_tf * is_toxic[row],
                    weighted_tf * ~is_toxic[row],
                ],
            ):
                total += np.bincount(term, weights, len(terms))
        columns = {
            "term": terms,
            "n_texts": n_texts.astype(int),
            "toxic": toxic,
            "clean": clean,
        }
        yield pa.record_batch(columns).filter(pc.not_equal(terms, ""))
