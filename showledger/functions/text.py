"""Normalization of manually entered names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(text: Column | str) -> Column:
    """Lowercase, trim and collapse repeated spaces. Accents and other whitespace are preserved."""
    return F.regexp_replace(F.trim(F.lower(text)), " {2,}", " ")


def extract_digits(text: Column | str) -> Column:
    """Extract the digits, which variants of a name must share: "Hall 1" vs "Hall 2" is one edit, but not a typo."""
    return F.regexp_replace(text, "[^0-9]", "")
