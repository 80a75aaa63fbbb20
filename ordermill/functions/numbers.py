"""Column expressions for amounts and ratios.

Monetary amounts are summed as decimals. A sum of doubles depends on the partitioning, which would
make ties in rankings nondeterministic.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, format_number, lit, try_divide

from ordermill.functions.columns import ColumnOrName, to_column

MONEY = "decimal(18,2)"


def zero_if_missing(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(to_column(number), lit(0))


def is_positive(number: ColumnOrName) -> Column:
    """Check that a number is positive and finite. A plain `> 0` would accept NaN."""
    return (to_column(number) > 0) & (to_column(number) < float("inf"))


def add_amounts(*amounts: ColumnOrName) -> Column:
    """Add amounts row-wise, treating nulls as 0."""
    return reduce(operator.add, map(zero_if_missing, amounts))


def total(number: ColumnOrName) -> Column:
    """Sum a column, returning 0 if it is empty or all null."""
    return zero_if_missing(F.sum(number))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, since decimal division loses precision. Division by 0 returns null."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def share_true(condition: ColumnOrName) -> Column:
    """Aggregate to the fraction of rows where `condition` is true, ignoring nulls."""
    return avg(to_column(condition).cast("int"))


def format_figure(number: ColumnOrName, decimal_places: int = 0) -> Column:
    """Format a number with thousands separators, rounding half to even at `decimal_places`."""
    return format_number(number, decimal_places)
