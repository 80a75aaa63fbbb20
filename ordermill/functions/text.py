"""Text normalization for comparisons that ignore case and Unicode form."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from ordermill.functions.columns import ColumnOrName

TERM = r"\p{L}{3,}"
COMBINING_MARKS = r"\p{M}+"
ASCII_SPACE = r"[ \t\n\x0B\f\r]+"


def normalize_unicode(text: ColumnOrName, form: str) -> Column:
    """Apply Unicode normalization with a pandas UDF, since Spark has no built-in for it.

    The UDF is nested so that it is pickled by value: executors need pandas, but not this package.
    Marking it nondeterministic stops Spark from pushing it down into filters on unaggregated rows.
    """

    @pandas_udf("string")
    def normalize(values: pd.Series) -> pd.Series:
        return values.str.normalize(form)

    return normalize.asNondeterministic()(text)


def terms(text: ColumnOrName) -> Column:
    """Tokenize into lowercase terms of three or more letters, keeping accents and duplicates."""
    return regexp_extract_all(lower(normalize_unicode(text, "NFC")), lit(TERM), 0)


def normalize_name(text: ColumnOrName) -> Column:
    """Lowercase a name and remove accents and extra whitespace. Punctuation is preserved."""
    unaccented = lower(
        regexp_replace(normalize_unicode(text, "NFD"), COMBINING_MARKS, "")
    )
    return trim(regexp_replace(unaccented, ASCII_SPACE, " "))
