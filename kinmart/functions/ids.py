"""Keys that identify people and source records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

USERID_LENGTH = 20
WIFI_PREFIX = "WIFI-"


def surrogate_key(text: Column) -> Column:
    """Return the first 20 hex digits of the SHA-256 of ``text``. The hash is unsalted, so it does not anonymize."""
    return F.substring(F.sha2(text, 256), 1, USERID_LENGTH)


def contact_key(email: Column, name: Column) -> Column:
    """Concatenate email address and name. The result is null if either is null."""
    return F.concat(email, name)


def candidate_userid(tax_id: Column, contact: Column, source_id: Column) -> Column:
    """Derive a record's candidate person id by hashing its highest-priority non-null identifier."""
    return surrogate_key(F.coalesce(tax_id, contact, source_id))


def source_system(source_id: Column) -> Column:
    """Extract the source system from a source id, e.g. ``APP`` from ``APP-17``."""
    return F.substring_index(source_id, "-", 1)


def wifi_source_id(account: Column) -> Column:
    """Build the source id of a Wi-Fi portal account, e.g. ``WIFI-17`` for 17."""
    return F.concat(F.lit(WIFI_PREFIX), account.cast("string"))


def tax_digits(tax_id: Column) -> Column:
    """Extract a tax id's 11 digits, ignoring punctuation. Return null for other lengths or a single repeated digit."""
    digits = F.regexp_replace(tax_id, "[^0-9]", "")
    return F.regexp_substr(digits, F.lit(r"^(?!(\d)\1{10})\d{11}$"))


def is_placeholder_tax_id(tax_id: Column) -> Column:
    """Check whether a tax id is a placeholder: blank, text without digits, or a single repeated digit."""
    digits = F.regexp_replace(tax_id, "[^0-9]", "")
    return F.replace(digits, F.left(digits, F.lit(1))) == ""


def has_valid_check_digits(digits: Column) -> Column:
    """Check whether the last two of a tax id's 11 ``digits`` are valid modulo-11 check digits."""
    values = [
        F.ascii(F.substring(digits, position, 1)) - ord("0")
        for position in range(1, 12)
    ]

    def is_valid_check_digit(index: int) -> Column:
        weighted_sum = sum(
            value * (index + 1 - position)
            for position, value in enumerate(values[:index])
        )
        return weighted_sum * 10 % 11 % 10 == values[index]

    return is_valid_check_digit(9) & is_valid_check_digit(10)
