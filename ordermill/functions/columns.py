"""Helpers for converting column names to expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Backtick-quote a name so that a dot in an export's header is not parsed as field access."""
    return "`" + name.replace("`", "``") + "`"


def to_column(value: ColumnOrName) -> Column:
    """Return the column with exactly this name, or pass an existing `Column` through."""
    return col(quoted(value)) if isinstance(value, str) else value
