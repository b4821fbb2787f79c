"""Default ASCII transliteration table, used unless the caller supplies one.

A ``unit`` is a character or a short sequence transliterated as a whole. ``sound`` is its transliteration in names, and
``wording`` also spells out symbols. Transliterations for syllabaries are derived from Unicode character names.
Readings of Chinese characters cannot be derived this way, so the caller must add them.
"""

import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from kinmart.functions.text import ASCII_TRANSLITERATIONS
from kinmart.operators.rows import literal_table

SPELLINGS_SCHEMA = "unit string, sound string, wording string"

# Common ASCII transliterations of Cyrillic, Greek, Arabic and Hebrew letters, plus a few Latin ones.
ALPHABET_TRANSLITERATIONS = """
    а:a б:b в:v г:g д:d е:e ж:zh з:z и:i й:y к:k л:l м:m н:n о:o п:p р:r с:s т:t у:u ф:f х:kh ц:ts ч:ch ш:sh щ:shch
    ъ: ы:y ь: э:e ю:yu я:ya є:ye і:i ї:yi ґ:g ђ:dj ј:j љ:lj њ:nj ћ:c џ:dz ѕ:dz
    α:a β:v γ:g δ:d ε:e ζ:z η:i θ:th ι:i κ:k λ:l μ:m ν:n ξ:x ο:o π:p ρ:r σ:s ς:s τ:t υ:y φ:f χ:ch ψ:ps ω:o
    αυ:av αύ:av ευ:ev εύ:ev ου:ou ού:ou γγ:ng
    ا:a ب:b ت:t ث:th ج:j ح:h خ:kh د:d ذ:dh ر:r ز:z س:s ش:sh ص:s ض:d ط:t ظ:z
    ع: غ:gh ف:f ق:q ك:k ل:l م:m ن:n ه:h و:w ي:y ء: ة:a ى:a
    א: ב:b ג:g ד:d ה:h ו:v ז:z ח:h ט:t י:y כ:k ך:k ל:l מ:m ם:m נ:n ן:n ס:s ע: פ:p ף:f צ:ts ץ:ts ק:k ר:r ש:sh ת:t
    ð:d þ:th ı:i
"""
# Kana whose Hepburn romanization differs from the spelling in their Unicode names.
HEPBURN = {
    "si": "shi",
    "ti": "chi",
    "tu": "tsu",
    "hu": "fu",
    "zi": "ji",
    "di": "ji",
    "du": "zu",
}
INDIC_SCRIPTS = (
    "DEVANAGARI BENGALI GURMUKHI GUJARATI ORIYA TAMIL TELUGU KANNADA MALAYALAM".split()
)
# ASCII replacements for spaces, dashes and quotation marks, keyed by Unicode category.
_PUNCTUATION = {"Zs": " ", "Pd": "-", "Pi": "'", "Pf": "'"}
_PHONETIC_NAME_PATTERN = re.compile(
    r"\w+ SYLLABLE (\w+)|LATIN \w+ LETTER (\w) WITH .*|THAI CHARACTER (?:(\w+)O \w+|SARA (\w+)).*"
)


def _find_chars_by_name_prefix(names: dict[str, str], prefix: str) -> dict[str, str]:
    """Map each character whose Unicode name is ``prefix`` plus one word to that word in lowercase."""
    split_names = (
        (character, *name.rpartition(" "))
        for character, name in names.items()
        if name.startswith(prefix)
    )
    return {
        character: word.lower()
        for character, head, _, word in split_names
        if head == prefix
    }


def _transliterate_kana(
    names: dict[str, str], script: str
) -> Iterator[tuple[str, str]]:
    """Yield ``(unit, sound)`` pairs for a kana script.

    A small vowel combines with the preceding syllable, and a small tsu doubles the following consonant.
    """
    units = {
        letter: HEPBURN.get(sound, sound)
        for letter, sound in _find_chars_by_name_prefix(
            names, f"{script} LETTER"
        ).items()
    }
    small_kana = _find_chars_by_name_prefix(names, f"{script} LETTER SMALL")
    for (letter, sound), (mark, glide) in product(
        list(units.items()), small_kana.items()
    ):
        if len(sound) > 1 and (len(glide) == 1 or glide[0] == "y" and sound[-1] == "i"):
            units[letter + mark] = re.sub("(sh|ch|j)y", r"\1", sound[:-1] + glide)
    small_tsu = unicodedata.lookup(f"{script} LETTER SMALL TU")
    yield from (small_kana | units | {small_tsu: "", "ー": ""}).items()
    yield from (
        (small_tsu + unit, sound[0].replace("c", "t") + sound)
        for unit, sound in units.items()
        if sound[1:]
    )


def _transliterate_indic(
    names: dict[str, str], script: str
) -> Iterator[tuple[str, str]]:
    """Yield ``(unit, sound)`` pairs for an Indic script.

    A consonant has an inherent "a" unless a vowel sign replaces it or a virama removes it.
    """
    letters, signs = (
        {
            character: re.sub(r"(.)\1+", r"\1", sound)
            for character, sound in _find_chars_by_name_prefix(
                names, f"{script} {kind}"
            ).items()
        }
        for kind in ("LETTER", "VOWEL SIGN")
    )
    marks = _find_chars_by_name_prefix(names, f"{script} SIGN")
    signs |= {mark: "" for mark, name in marks.items() if name == "virama"}
    yield from (
        letters
        | signs
        | {mark: "n" for mark, name in marks.items() if name == "anusvara"}
    ).items()
    for (letter, sound), (sign, vowel) in product(letters.items(), signs.items()):
        if sound[1:].endswith("a"):
            yield letter + sign, sound[:-1] + vowel


def _transliterate_char(
    character: str, name: str, transliterations: dict[str, str]
) -> str | None:
    """Transliterate a character from its NFKD decomposition, falling back to its Unicode name.

    Return None for a letter that neither method resolves.
    """
    base_chars = [
        char
        for char in unicodedata.normalize("NFKD", character)
        if not unicodedata.combining(char)
    ]
    if all(char.isascii() or char in transliterations for char in base_chars):
        return "".join(transliterations.get(char, char) for char in base_chars)
    if match := _PHONETIC_NAME_PATTERN.fullmatch(name):
        return (
            match[match.lastindex]
            if character.isupper()
            else match[match.lastindex].lower()
        )
    return None if character.isalpha() else str(unicodedata.digit(character, ""))


@cache
def _build_spelling_rows() -> list[tuple[str, str, str]]:
    names = {
        character: unicodedata.name(character, "")
        for character in map(chr, range(0x80, 0x20000))
    }
    names = {
        character: name
        for character, name in names.items()
        if name and not name.startswith("CJK")
    }
    transliterations = {}
    for unit, sound in (
        entry.split(":") for entry in ALPHABET_TRANSLITERATIONS.split()
    ):
        transliterations |= {
            unit.upper(): sound.upper(),
            unit.capitalize(): sound.capitalize(),
            unit: sound,
        }
    transliterations |= ASCII_TRANSLITERATIONS
    for rule, scripts in (
        (_transliterate_kana, ("HIRAGANA", "KATAKANA")),
        (_transliterate_indic, INDIC_SCRIPTS),
    ):
        transliterations.update(
            entry for script in scripts for entry in rule(names, script)
        )
    rows = [
        (unit, sound, sound)
        for unit, sound in transliterations.items()
        if not unit.isascii()
    ]
    for character, name in names.items():
        category = unicodedata.category(character)
        sound = _PUNCTUATION.get(category) or _transliterate_char(
            character, name, transliterations
        )
        if character not in transliterations and sound is not None:
            is_symbol = not sound and category in ("So", "Sc", "Sm")
            rows.append((character, sound, f" {name.title()} " if is_symbol else sound))
    return rows


def build_spellings(spark: SparkSession) -> DataFrame:
    """Build the default transliteration table.

    Covers Latin, Cyrillic, Greek, Arabic, Hebrew, Indic, Thai, Korean and kana text, as well as symbols.
    """
    return literal_table(spark, SPELLINGS_SCHEMA, _build_spelling_rows())
