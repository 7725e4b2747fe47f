"""String expressions with the exact semantics the raw inputs need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020: the set a Java-style trim removes.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# A decimal number: optional sign, digits with an optional fraction, optional exponent. Ends with \z, as $ would
# also match before a final line separator such as U+2028.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def trim_control(col: Column) -> Column:
    """Remove characters U+0000-U+0020 at both ends (Spark's own trim removes spaces only)."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def is_decimal(col: Column) -> Column:
    """True when the text is a plain decimal number; NULL input gives False."""
    return F.coalesce(col.rlike(DECIMAL_PATTERN), F.lit(False))


def split_keep_inner(col: Column, sep: str = " ") -> Column:
    """Split on every `sep`, keeping leading and inner empty pieces and dropping trailing ones.

    An empty string gives one empty piece; a string made only of separators gives none.
    `sep` must be a single space (the only separator the callers need).
    """
    stripped = F.rtrim(col)
    return (
        F.when((stripped == F.lit("")) & (col != F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )
