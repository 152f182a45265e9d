"""Normalization and validation of user-entered names and email addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    lit,
    lower,
    nullif,
    substring_index,
    trim,
    when,
)

from offertrail.functions.columns import ColumnOrName, column


def normalize_text(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase the text. Accents and internal whitespace are preserved."""
    return lower(trim(text))


def is_valid_email(text: ColumnOrName) -> Column:
    """Return whether the text has exactly one @, with at least one character on each side."""
    return column(text).rlike(r"\A[^@]++@[^@]++\z")


def email_domain(email: ColumnOrName) -> Column:
    """Return the normalized text after the last @, or null if there is none."""
    domain = nullif(normalize_text(substring_index(email, "@", -1)), lit(""))
    return when(contains(email, lit("@")), domain)
