"""Normalization and validation expressions for matching phone numbers, email addresses and names."""

import unicodedata
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps accented letters in the Latin-1 and Latin Extended-A blocks to their base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
}


def phone_digits(phone_number: Column | str) -> Column:
    """Extract a phone number's ASCII digits, or '' if there are none. Country codes are not normalized."""
    return F.regexp_replace(phone_number, "[^0-9]+", "")


def folded(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters. Non-ASCII letters keep their case."""
    trimmed = F.trim(text)
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(trimmed)).otherwise(
        F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    )


def normalize_text(text: Column | str) -> Column:
    """Normalize text to single-spaced lowercase words without accents or punctuation, or null if no words remain."""
    unaccented = F.translate(
        F.lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    words = F.regexp_replace(
        F.regexp_replace(unaccented, r"\p{M}+", ""), r"[^\p{L}\p{N}]+", " "
    )
    return F.nullif(F.trim(words), F.lit(""))


def is_email_address(text: Column) -> Column:
    return text.contains("@")


def is_plausible_phone_number(digits: Column) -> Column:
    """Check for at least two distinct digits, which excludes placeholders such as '' and '0000000000'."""
    return F.replace(digits, F.left(digits, F.lit(1))) != ""


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams (three consecutive code points) in `text`."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(.{3}))."), 1))
