"""The cleaning rules.

Each rule is a small object that describes, against the columns of its input:

* ``hit``      - the rows the rule acts on (its counter, for counting rules);
* ``keep``     - the rows that survive it (``None`` keeps every row);
* ``rewrite``  - new values for the columns, computed from the input columns in
  one projection, so a row-wide replacement compares every column with the
  original key before any column changes;
* ``trim`` / ``dedup`` - whether survivors are edge-trimmed and de-duplicated.

The same predicate serves the transform and the counter.  Rules never sort;
sorting is an option of the sink.

Codes follow the job spec: 41 de-duplicate, 11 drop missing, 12 fill missing,
42 range filter, 31 drop sensitive word, 32 replace sensitive word,
33 ID-card mask, 34 phone mask, 2 date reformat.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field as dc_field
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.date_patterns import rewritten_date
from ..functions.patterns import ID_CARD_PATTERN, MOBILE_PATTERN, matches, parse_int32
from ..functions.text import ltrim_edge, rtrim_edge

TABLE_CODES = ("41", "31", "32")
FIELD_CODES = ("11", "12", "42", "33", "34", "2")

# Values a rule treats as missing: drop_missing removes NULL, '' and 'NULL';
# fill_missing also fills the lower-case 'null'.
DROP_MISSING_TOKENS = ("", "NULL")
FILL_MISSING_TOKENS = ("", "null", "NULL")

# Names that the types of number columns start with.
INTEGRAL = ("tinyint", "smallint", "int", "bigint")
FRACTIONAL = ("decimal", "double", "float")

COUNTER_NAMES = {
    "41": "removed",
    "11": "dropped",
    "12": "filled",
    "42": "counter",
    "31": "dropped",
    "32": "triggered",
    "33": "masked",
    "34": "masked",
    "2": "parsed",
}


def edge_trim_record(columns: Sequence[str], types: dict[str, str]) -> dict[str, Column]:
    """Edge-trim a record: the start of the first column, the end of the last
    non-NULL column.  Inner fields are never trimmed; non-string columns are
    left alone."""
    out: dict[str, Column] = {}
    for i, name in enumerate(columns):
        c = F.col(name)
        if types.get(name) != "string":
            out[name] = c
            continue
        later = [F.col(n).isNull() for n in columns[i + 1 :]]
        is_last = F.lit(True)
        for p in later:
            is_last = is_last & p
        v = ltrim_edge(c) if i == 0 else c
        out[name] = F.when(is_last, rtrim_edge(v)).otherwise(v)
    return out


def any_field_equals(columns: Sequence[str], types: dict[str, str], word: str) -> Column:
    """True when a whole field equals ``word`` exactly; NULL fields never match."""
    hit = F.lit(False)
    for name in columns:
        c = F.col(name)
        if types.get(name) != "string":
            c = c.cast("string")
        hit = hit | F.coalesce(c == F.lit(word), F.lit(False))
    return hit


def field_text(name: str, types: dict[str, str]) -> Column:
    """A field as text; whole numbers are plain digits, whatever their type."""
    c, kind = F.col(name), types.get(name, "string")
    if kind == "string":
        return c
    if kind.startswith(FRACTIONAL):
        whole = c.try_cast("decimal(38,0)")
        return F.when(whole == c, whole.cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def field_number(name: str, types: dict[str, str]) -> Column:
    """A field as a number: number columns as they are, text only where it is a
    32-bit integer."""
    c = F.col(name)
    return c if types.get(name, "string").startswith(INTEGRAL + FRACTIONAL) else parse_int32(c.cast("string"))


def replace_in_row(
    columns: Sequence[str], types: dict[str, str], hit: Column, search: Column, replacement: Column
) -> dict[str, Column]:
    """In hit rows, replace every occurrence of ``search`` in each string column."""
    return {
        name: F.when(hit, F.replace(F.col(name), search, replacement)).otherwise(F.col(name))
        if types.get(name) == "string"
        else F.col(name)
        for name in columns
    }


@dataclass(frozen=True)
class Rule:
    """One step of a cleaning chain.

    ``code`` is the rule number of the job spec and ``field`` the column a field
    rule applies to (``None`` for table rules).
    """

    code: str
    field: str | None = None
    params: dict = dc_field(default_factory=dict)

    @property
    def kind(self) -> str:
        return "table" if self.code in TABLE_CODES else "field"

    @property
    def counter_name(self) -> str:
        return COUNTER_NAMES[self.code]

    # Behaviour -----------------------------------------------------------------
    @property
    def trim(self) -> bool:
        return self.code in ("41", "11", "42")

    @property
    def dedup(self) -> bool:
        return self.code in ("41", "42")

    @property
    def counts_removed(self) -> bool:
        """True when the counter is rows_in - rows_out rather than hits."""
        return self.code in ("41", "11", "31")

    def hit(self, columns: Sequence[str], types: dict[str, str]) -> Column | None:
        f = field_text(self.field, types) if self.field else None
        p = self.params
        if self.code == "12":
            return f.isNull() | f.isin(*FILL_MISSING_TOKENS)
        if self.code == "42":
            v = field_number(self.field, types)
            return v.isNull() | v.between(p["low"], p["high"])
        if self.code == "32":
            return any_field_equals(columns, types, p["word"])
        if self.code == "33":
            return matches(f, p.get("pattern", ID_CARD_PATTERN))
        if self.code == "34":
            return matches(f, p.get("pattern", MOBILE_PATTERN))
        if self.code == "2":
            return rewritten_date(f, p["old_format"], p["new_format"]).isNotNull()
        return None

    def keep(self, columns: Sequence[str], types: dict[str, str]) -> Column | None:
        f = field_text(self.field, types) if self.field else None
        p = self.params
        if self.code == "11":
            return f.isNotNull() & ~f.isin(*DROP_MISSING_TOKENS)
        if self.code == "42":
            return F.coalesce(field_number(self.field, types).between(p["low"], p["high"]), F.lit(False))
        if self.code == "31":
            return ~any_field_equals(columns, types, p["word"])
        return None

    def rewrite(
        self, columns: Sequence[str], types: dict[str, str], hit: Column | None = None
    ) -> dict[str, Column]:
        """New column values, of the types in :meth:`types_after`; ``hit`` is the
        rule's hit flag when it has been computed as a column already."""
        same = {n: F.col(n) for n in columns}
        f = field_text(self.field, types) if self.field else None
        p = self.params
        if hit is None and self.code in ("12", "32", "33", "34"):
            hit = self.hit(columns, types)
        if self.code == "12":
            kind = self.types_after(types).get(self.field, "string")
            old, new = (f, F.lit(p["value"])) if kind == "string" else (F.col(self.field), F.lit(p["value"]).try_cast(kind))
            same[self.field] = F.when(hit, new).otherwise(old)
        elif self.code == "32":
            same = replace_in_row(columns, types, hit, F.lit(p["word"]), F.lit(p["replacement"]))
        elif self.code in ("33", "34"):
            same = replace_in_row(columns, types, hit, f, F.lit("*"))
            same[self.field] = F.when(hit, F.lit("*")).otherwise(f)
        elif self.code == "2":
            same[self.field] = F.coalesce(rewritten_date(f, p["old_format"], p["new_format"]), f)
        return same

    def types_after(self, types: dict[str, str]) -> dict[str, str]:
        """Column types once the rule has rewritten its columns.

        A masked or reformatted column becomes text.  So does a filled one,
        unless it holds numbers and the fill value is a number of that kind."""
        kind = types.get(self.field, "string")
        if self.code not in ("12", "33", "34", "2") or kind == "string":
            return types
        number = {INTEGRAL: r"[+-]?[0-9]+", FRACTIONAL: r"[+-]?[0-9]+(\.[0-9]+)?"}
        fits = any(kind.startswith(k) and re.fullmatch(p, str(self.params.get("value"))) for k, p in number.items())
        return types if self.code == "12" and fits else {**types, self.field: "string"}

    def reject_reason(self, types: dict[str, str]) -> Column | None:
        """For the range rule: why a row was not kept."""
        if self.code != "42":
            return None
        v = field_number(self.field, types)
        return (
            F.when(v.isNull(), "not_numeric")
            .when(v < self.params["low"], "below")
            .otherwise("above")
        )


# Constructors with the parameter names of the job spec -----------------------------


def dedup_rows() -> Rule:
    return Rule("41")


def drop_missing(col: str) -> Rule:
    return Rule("11", col)


def fill_missing(col: str, value: str) -> Rule:
    return Rule("12", col, {"value": value})


def filter_range(col: str, low: int, high: int) -> Rule:
    low, high = (max(-(2**62), min(2**62, int(bound))) for bound in (low, high))
    return Rule("42", col, {"low": low, "high": high})


def drop_sensitive(word: str) -> Rule:
    return Rule("31", None, {"word": word})


def replace_sensitive(word: str, replacement: str) -> Rule:
    return Rule("32", None, {"word": word, "replacement": replacement})


def mask_id_card(col: str, pattern: str = ID_CARD_PATTERN) -> Rule:
    return Rule("33", col, {"pattern": pattern})


def mask_phone(col: str, pattern: str = MOBILE_PATTERN) -> Rule:
    return Rule("34", col, {"pattern": pattern})


def reformat_date(col: str, old_format: str, new_format: str) -> Rule:
    return Rule("2", col, {"old_format": old_format, "new_format": new_format})
