"""General helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    try_element_at,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def pack_struct(names: Iterable[str]) -> Column:
    """Pack the named columns into a struct to avoid name collisions with temporary columns."""
    return struct(*(col(f"`{name.replace('`', '``')}`") for name in names))


def all_not_null(*cols: ColumnOrName) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this allows filter pushdown."""
    return reduce(operator.and_, map(isnotnull, cols))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, avoiding floating-point precision loss."""
    return call_function("div", column(dividend), lit(divisor))


def label_at(position: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the label at a 1-based position, or null if there is none."""
    return try_element_at(lit(list(labels)), column(position).cast("int"))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record.

    A record maps output column names to columns or to Python values, which become literals.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))
