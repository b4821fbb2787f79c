"""Name cleansing, splitting and matching."""

import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII replacements for characters that have no canonical Unicode decomposition.
ASCII_TRANSLITERATIONS = {
    "ß": "ss",
    "æ": "ae",
    "Æ": "AE",
    "œ": "oe",
    "Œ": "OE",
    "ø": "o",
    "Ø": "O",
    "\N{NO-BREAK SPACE}": " ",
}
# The highest code point whose canonical decomposition starts with an ASCII letter.
_MAX_ACCENTED_CODE_POINT = ord("\N{ANGSTROM SIGN}")


def _build_base_letter_map() -> dict[str, str]:
    letters = filter(str.isalpha, map(chr, range(0x80, _MAX_ACCENTED_CODE_POINT + 1)))
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    return {letter: base for letter, base in base_letters.items() if base.isascii()}


_BASE_LETTERS = _build_base_letter_map()


def fold_accents(text: Column) -> Column:
    """Transliterate accented Latin letters and ligatures to ASCII, leaving other characters unchanged."""
    folded = F.translate(text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values()))
    for character, replacement in ASCII_TRANSLITERATIONS.items():
        folded = F.replace(folded, F.lit(character), F.lit(replacement))
    return F.when(is_ascii(text), text).otherwise(folded)


def is_ascii(text: Column) -> Column:
    """Check whether all characters are ASCII."""
    return F.length(text) == F.octet_length(text)


def remove_non_letters(text: Column) -> Column:
    """Remove everything except ASCII letters and whitespace, e.g. ``C&A`` becomes ``CA``."""
    return F.regexp_replace(text, r"[^A-Za-z\s]+", "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"\s\s+|[\t-\r]", " "))


def clean_name(text: Column) -> Column:
    """Reduce a brand or store name to ASCII letters and single spaces, preserving case. The result may be empty."""
    return normalize_whitespace(remove_non_letters(fold_accents(text)))


def normalize_name(text: Column) -> Column:
    """Clean and uppercase a name, returning null if the result is empty."""
    return F.nullif(F.upper(clean_name(text)), F.lit(""))


def lower_trimmed(text: Column) -> Column:
    """Trim and lowercase ``text``, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def blank_to_null(text: Column) -> Column:
    """Return ``text`` unchanged, or null if it is empty or all spaces."""
    return F.when(F.trim(text) != "", text)


def first_name(name: Column) -> Column:
    """Extract the text before the first space, uppercasing its first character and lowercasing the rest."""
    first_word = F.substring_index(name, " ", 1)
    return F.concat(
        F.upper(F.substring(first_word, 1, 1)), F.lower(F.substr(first_word, F.lit(2)))
    )


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of ``text``."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def jaccard(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two duplicate-free arrays, or null if both are empty."""
    intersection_size = F.array_size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.array_size(left) + F.array_size(right) - intersection_size
    )


def to_regex_tokens(text: str) -> list[str]:
    """Convert each character of ``text`` to a Java regex token that matches it literally."""
    return [
        character if character.isalnum() else rf"\x{{{ord(character):x}}}"
        for character in text
    ]


def build_trie_regex(patterns: Iterable[Sequence[str]]) -> str:
    """Build a regex that matches any of ``patterns``, each a sequence of regex tokens.

    Common prefixes are factored out so that the regex engine doesn't try every pattern at every position.
    """

    def build_alternation(suffixes: Iterable[Sequence[str]], depth: int) -> str:
        if depth == 0:
            return f"(?:{'|'.join(map(''.join, suffixes))})"
        by_prefix: dict[str, list[Sequence[str]]] = {}
        for tokens in suffixes:
            by_prefix.setdefault("".join(tokens[:1]), []).append(tokens[1:])
        return f"(?:{'|'.join(prefix + build_alternation(rest, depth - 1) for prefix, rest in by_prefix.items())})"

    return build_alternation(patterns, depth=2)


def contains_any_word(text: Column, words: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of ``words``, ignoring case, with no adjacent letter, digit or underscore."""
    patterns = [to_regex_tokens(word) for word in words if word]
    if not patterns:
        return F.lit(False)
    boundary = r"[^\p{L}\p{N}_]"
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.coalesce(
        padded.rlike(f"{boundary}(?iu:{build_trie_regex(patterns)}){boundary}"),
        F.lit(False),
    )
