"""English stemmer based on Porter, "An algorithm for suffix stripping" (1980).

This variant also strips magnitude prefixes, supports British -ise spellings, collapses doubled
vowels and removes -sion and -tion entirely.

The rules are too large for Spark to compile as one SQL expression, so they run in an Arrow UDF that
stems each distinct word once per batch. This avoids joining against a lookup table, which would
shuffle every word of every text on a heavily skewed join key.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Prefixes stripped before any suffix rule is applied.
PREFIXES = (
    "kilo",
    "micro",
    "milli",
    "intra",
    "ultra",
    "mega",
    "nano",
    "pico",
    "pseudo",
)

# Suffix replacements for steps 2, 3 and 4 of the algorithm.
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "iser": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "isation": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "alise": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent sion tion "
    "ou ism ate iti ous ive ize ise".split(),
    "",
)

_SUFFIX_STARTS = sorted(
    {-len(s) for s in (*DOUBLE_SUFFIXES, *DERIVATIONAL_SUFFIXES, *FINAL_SUFFIXES)}
)
_VOWEL = r"(?:[aeiou]|(?<=[^aeiou])y)"
_ANY_VOWEL = re.compile(_VOWEL)
_VOWEL_THEN_CONSONANT = re.compile(rf"{_VOWEL}(?!{_VOWEL}).")
_SHORT_LAST_SYLLABLE = re.compile(rf"(?!^y|{_VOWEL}).{_VOWEL}[^aeiouwxy]$")
_PREFIX = re.compile(f"^(?:{'|'.join(PREFIXES)})")
_PLURAL = re.compile(r"(?<=.ss)es$|(?<=.i)es$|(?<!s)s$")
_PARTICIPLE = re.compile(r"(.+)(?:ed|ing)")
_NEEDS_FINAL_E = re.compile(r".(?:at|bl|iz)$")
_DOUBLED_LETTER = re.compile(r"([^lsz])\1$")


def _measure(stem: str) -> int:
    return len(_VOWEL_THEN_CONSONANT.findall(stem))


def _is_short(stem: str) -> bool:
    return _measure(stem) == 1 and _SHORT_LAST_SYLLABLE.search(stem) is not None


def _strip_participle_suffix(word: str) -> str:
    if word.endswith("eed", 1):
        return word[:-1] if _measure(word[:-3]) else word
    participle = _PARTICIPLE.fullmatch(word)
    if not participle or not _ANY_VOWEL.search(stem := participle[1]):
        return word
    if _DOUBLED_LETTER.search(stem):
        return stem[:-1]
    return f"{stem}e" if _NEEDS_FINAL_E.search(stem) or _is_short(stem) else stem


def _replace_suffix(word: str, replacements: dict[str, str], min_measure: int) -> str:
    """Replace the longest suffix whose stem has a Porter measure of at least ``min_measure``."""
    for start in _SUFFIX_STARTS:
        if word[start:] in replacements and _measure(word[:start]) >= min_measure:
            return word[:start] + replacements[word[start:]]
    return word


def stem_word(word: str) -> str:
    """Return the stem of a lowercase word. The result may be empty, e.g. for "kilos"."""
    if not word.isascii():
        word = "".join(c for c in word if ord(c) <= 0xFFFF and c.isalnum())
    if len(word) <= 2:
        return word
    word = _strip_participle_suffix(_PLURAL.sub("", _PREFIX.sub("", word)))
    if word.endswith("y") and _ANY_VOWEL.search(word[:-1]):
        word = f"{word[:-1]}i"
    word = _replace_suffix(word, DOUBLE_SUFFIXES, 1)
    word = _replace_suffix(word, DERIVATIONAL_SUFFIXES, 1)
    word = _replace_suffix(word, FINAL_SUFFIXES, 2)
    if word.endswith("e") and _measure(word) and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _stem_batch(batch: pa.Array) -> pa.Array:
    if pa.types.is_list(batch.type):
        stemmed_values = _stem_batch(batch.values)
        return pa.ListArray.from_arrays(
            batch.offsets, stemmed_values, mask=batch.is_null()
        )
    encoded = batch.dictionary_encode()
    stems = [stem_word(word) for word in encoded.dictionary.to_pylist()]
    return pa.array(stems, batch.type).take(encoded.indices)


def stem_words(column: Column | str, depth: int = 0) -> Column:
    """Stem a word (``depth`` 0), an array of words (1) or an array of word arrays (2)."""
    return_type: DataType = StringType()
    for _ in range(depth):
        return_type = ArrayType(return_type)
    return F.arrow_udf(_stem_batch, return_type)(column)
