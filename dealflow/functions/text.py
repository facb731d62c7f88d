"""Expressions for comparing user-entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim the text, and collapse repeated spaces. Accents are preserved."""
    return F.trim(F.regexp_replace(F.lower(text), " {2,}", " "))
