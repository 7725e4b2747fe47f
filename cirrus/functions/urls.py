"""URL decoding with a fallback to the raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A percent sign that is not followed by two hexadecimal digits.
MALFORMED_ESCAPE = r"%(?![0-9A-Fa-f]{2})"


def decode_or_keep(col: Column) -> Column:
    """Decode %XX escapes as UTF-8 and '+' as a space; keep the text as written if an escape is malformed.

    Invalid UTF-8 byte sequences become U+FFFD.
    """
    return F.when(col.rlike(MALFORMED_ESCAPE), col).otherwise(F.url_decode(col))
