"""Value patterns used by the masking, range and validation rules.

All patterns are anchored with \\A and \\z: in Java regexes ``$`` would also
match before a final line break.  Digits are ASCII only, so full-width digits
never match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, edge_trim

# 18-character resident ID: region 1-9 then five digits, birth year 1800-3999,
# month 01-12, day 01-31, three sequence digits, then a check digit, X or x.
# There is no checksum or calendar check.
ID_CARD_PATTERN = (
    r"\A[1-9][0-9]{5}(1[89]|[23][0-9])[0-9]{2}(0[1-9]|1[0-2])"
    r"(0[1-9]|[12][0-9]|3[01])[0-9]{3}[0-9Xx]\z"
)

# 11-digit mobile number: 1, then 3, 4, 5, 7 or 8, then nine digits.
MOBILE_PATTERN = r"\A1[34578][0-9]{9}\z"

# 11 ASCII digits starting 16 or 19: mobiles of newer ranges that the masking
# rule does not cover.
OTHER_MOBILE_PATTERN = r"\A1[69][0-9]{9}\z"

# Optional sign and ASCII digits.
INTEGER_TEXT_PATTERN = r"\A[+-]?[0-9]+\z"

# Optional sign, digits, optional fraction.
DECIMAL_TEXT_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def matches(c: str | Column, pattern: str) -> Column:
    """NULL-safe full match: NULL never matches."""
    c = col_of(c)
    return F.coalesce(c.rlike(pattern), F.lit(False))


def parse_int32(c: str | Column) -> Column:
    """The 32-bit integer in a text value with blanks at both ends removed.

    NULL when the value is not an optional sign and digits, or overflows.
    """
    t = edge_trim(col_of(c))
    return F.when(t.rlike(INTEGER_TEXT_PATTERN), t.try_cast("int"))