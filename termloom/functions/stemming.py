"""Porter stemmer (M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980).

Includes Porter's three later amendments: words of one or two characters are unchanged, and step 2
has ``bli -> ble`` in place of ``abli -> able``, plus ``logi -> log``.
"""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from termloom.functions.arrays import ColumnOrName
from termloom.functions.batches import map_elements

STEM_CACHE_SIZE = 1 << 18

# Suffix replacement rules, grouped by the steps in the paper.
STEP_1A = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)
MAX_SUFFIX_LENGTH = 7


def stem_tokens(tokens: ColumnOrName) -> Column:
    """Stem an array of tokens. Spark has no stemmer, so this uses a UDF with a per-task cache."""

    @arrow_udf("array<string>")
    def stem_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_stem = lru_cache(STEM_CACHE_SIZE)(porter_stem)

        def stem_words(words: pa.Array) -> pa.Array:
            encoded = words.dictionary_encode()
            stems = [cached_stem(word) for word in encoded.dictionary.to_pylist()]
            return pa.array(stems, words.type).take(encoded.indices)

        for lists in batches:
            yield map_elements(lists, stem_words)

    return stem_tokens_udf(tokens)


def porter_stem(word: str) -> str:
    """Return the stem of a lowercase word."""
    if len(word) <= 2:
        return word
    word = _strip_participle(_replace_suffix(word, STEP_1A, least_measure=0))
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules, least_measure in ((STEP_2, 1), (STEP_3, 1), (STEP_4, 2)):
        word = _replace_suffix(word, rules, least_measure)
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _cv_pattern(stem: str) -> str:
    """Map each character to ``v`` (vowel) or ``c``; y is a vowel only after a consonant."""
    pattern = []
    for letter in stem:
        pattern.append(
            "v"
            if letter in "aeiou" or (letter == "y" and pattern[-1:] == ["c"])
            else "c"
        )
    return "".join(pattern)


def _measure(stem: str) -> int:
    return _cv_pattern(stem).count("vc")


def _is_short(stem: str) -> bool:
    """Return whether a stem is a single short syllable like ``hop``, which keeps a final e."""
    return (
        _measure(stem) == 1
        and _cv_pattern(stem).endswith("cvc")
        and stem[-1] not in "wxy"
    )


def _replace_suffix(word: str, rules: dict[str, str], least_measure: int) -> str:
    """Try only the longest matching suffix, replacing it if the stem meets the minimum measure."""
    for suffix_start in range(max(len(word) - MAX_SUFFIX_LENGTH, 0), len(word)):
        if (suffix := word[suffix_start:]) in rules:
            stem = word[:suffix_start]
            allowed = suffix != "ion" or stem.endswith(("s", "t"))
            return (
                stem + rules[suffix]
                if allowed and _measure(stem) >= least_measure
                else word
            )
    return word


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    stem = word.removesuffix("ed") if word.endswith("ed") else word.removesuffix("ing")
    if stem == word or "v" not in _cv_pattern(stem):
        return word
    if stem.endswith(stem[-1] * 2) and _cv_pattern(stem).endswith("c"):
        return stem if stem[-1] in "lsz" else stem[:-1]
    return stem + "e" if stem.endswith(("at", "bl", "iz")) or _is_short(stem) else stem
