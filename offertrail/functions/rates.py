"""Percentages rounded to two decimal places."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rint, try_divide

from offertrail.functions.columns import ColumnOrName


def round_two_decimals(value: Column) -> Column:
    """Round half to even in double precision to match pandas, which ``bround`` does not always."""
    return rint(value * 100) / 100


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as an unclamped percentage, or null if ``denominator`` is zero."""
    return round_two_decimals(try_divide(numerator, denominator) * 100)


def percent_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Like ``percent``, but return 0.0 if ``denominator`` is zero, for non-nullable metrics."""
    return coalesce(percent(numerator, denominator), lit(0.0))
