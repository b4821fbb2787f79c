"""Cleansing and validation of email addresses and phone numbers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinmart.functions.text import build_trie_regex, lower_trimmed, to_regex_tokens

DEFAULT_COUNTRY_CODE = "55"


def fix_duplicate_dot_com(email: Column) -> Column:
    """Replace a trailing ``.com.com`` with ``.com``, once."""
    return F.regexp_replace(email, r"\.com\.com\z", ".com")


def replace_typos(
    email: Column, rules: Sequence[tuple[str, str]], exact: bool = False
) -> Column:
    """Apply ``(typo, correction)`` rules in order, each to the output of the previous rule.

    By default a typo matches anywhere, and its dots match any character except a line feed. With ``exact`` it
    must be a literal suffix of the address, which avoids rewriting valid domains that only resemble a typo.
    """
    if not rules:
        return email
    patterns = [
        [*to_regex_tokens(typo), r"\z"] if exact else _wildcard_regex_tokens(typo)
        for typo, _ in rules
    ]
    corrected = email
    for tokens, (_, correction) in zip(patterns, rules):
        corrected = F.regexp_replace(
            corrected,
            "".join(tokens),
            correction.replace("\\", r"\\").replace("$", r"\$"),
        )
    # Most addresses match no rule, so check one combined regex first to skip the replacements.
    return F.when(email.rlike(build_trie_regex(patterns)), corrected).otherwise(email)


def _wildcard_regex_tokens(typo: str) -> list[str]:
    return [
        r"[^\n]" if character == "." else token
        for character, token in zip(typo, to_regex_tokens(typo))
    ]


def mail_host(email: Column) -> Column:
    """Extract the domain after the last ``@``, trimmed and lowercased, or null if there is none."""
    return F.when(email.contains("@"), lower_trimmed(F.substring_index(email, "@", -1)))


def strip_phone_punctuation(phone: Column) -> Column:
    """Remove whitespace, parentheses, hyphens, dots and slashes."""
    return F.regexp_replace(phone.cast("string"), r"[\s()./-]", "")


def to_international_number(phone: Column) -> Column:
    """Normalize a number as dialled in Brazil to country code plus national number, or null if it is not numeric.

    International calls start with 00 and a two-digit carrier code, and long-distance calls with 0 and an optional
    carrier code. 55 is both the country code and an area code, so a leading 55 is disambiguated by length.
    """
    length = F.length(phone)

    def strip_prefix(prefix_length: int) -> Column:
        return F.substr(phone, F.lit(prefix_length + 1))

    def add_country_code(national_number: Column) -> Column:
        return F.concat(F.lit(DEFAULT_COUNTRY_CODE), national_number)

    number = (
        F.when(phone.startswith("+"), strip_prefix(1))
        .when(phone.startswith("00"), strip_prefix(4))
        .when(
            phone.startswith("0") & length.isin(13, 14),
            add_country_code(strip_prefix(3)),
        )
        .when(phone.startswith("0"), add_country_code(strip_prefix(1)))
        .when(phone.startswith(DEFAULT_COUNTRY_CODE) & length.isin(12, 13), phone)
        .otherwise(add_country_code(phone))
    )
    return F.when(phone.rlike(r"\A\+?[0-9]+\z"), number)


def in_number_ranges(number: Column, ranges: Iterable[tuple[str, str, int]]) -> Column:
    """Check whether an international number is in one of the ``(country code, prefix, national length)`` ranges."""
    prefixes_by_length: dict[int, list[list[str]]] = {}
    for country_code, prefix, length in ranges:
        prefixes_by_length.setdefault(max(0, len(country_code) + length), []).append(
            to_regex_tokens(country_code + prefix)
        )
    if not prefixes_by_length:
        return F.lit(False)
    patterns = [
        rf"(?=[0-9]{{{length}}}\z){build_trie_regex(prefixes)}"
        for length, prefixes in prefixes_by_length.items()
    ]
    return F.coalesce(number.rlike(rf"\A(?:{'|'.join(patterns)})"), F.lit(False))
