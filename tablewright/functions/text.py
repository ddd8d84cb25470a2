"""Text helpers: edge trimming, literal splitting, ASCII case folding."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by an edge trim: U+0000 through U+0020, the set that
# Java's String.trim() strips (controls, tab, CR, LF and the space).
EDGE_CHARS = "".join(chr(i) for i in range(0x21))

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_columns(names: Iterable[str]) -> list[Column]:
    """Columns by their full names, which may hold dots."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), 0)


def edge_trim(c: str | Column) -> Column:
    """Strip U+0000..U+0020 from both ends (NULL stays NULL)."""
    return F.btrim(col_of(c), F.lit(EDGE_CHARS))


def ltrim_edge(c: str | Column) -> Column:
    return F.ltrim(col_of(c), F.lit(EDGE_CHARS))


def rtrim_edge(c: str | Column) -> Column:
    return F.rtrim(col_of(c), F.lit(EDGE_CHARS))


def literal_pattern(delim: str) -> str:
    """A Java regex that matches ``delim`` literally, for ``split``."""
    if not delim:
        raise ValueError("the delimiter must not be empty")
    if "\\E" in delim:
        return "".join("\\" + ch if not ch.isalnum() else ch for ch in delim)
    return "\\Q" + delim + "\\E"


def split_literal(c: str | Column, delim: str) -> Column:
    """Split on every literal occurrence of ``delim``, keeping empty fields.

    An empty string gives one empty field, as a line reader sees it.
    """
    c = col_of(c)
    return F.when(c == "", F.array(F.lit(""))).otherwise(
        F.split(c, literal_pattern(delim), -1)
    )


def ascii_upper(c: str | Column) -> Column:
    """Upper-case ASCII letters only; every other character is unchanged."""
    return F.translate(col_of(c), _LOWER, _UPPER)
