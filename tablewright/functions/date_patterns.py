"""Date patterns compiled to calendar arithmetic in column expressions.

A pattern such as ``dd/MM/yyyy HH:mm`` becomes one regular expression that
takes its numbers apart, and integer arithmetic that puts them on the calendar.
Values are read leniently, as a rolling calendar reads them:

* a run of one letter takes ASCII digits, as many as there are; a run that
  another run follows directly looks no further than its own length;
* a run directly after another may start with a minus sign;
* any other character of the pattern must match, and what follows the last run
  in the value is ignored;
* numbers out of range roll over: 30 February 2016 is 1 March, month 13 is
  January of the next year, hour 25 is one o'clock on the next day.

So ``yyyyMMdd`` reads ``2016-08-09`` as the year 2016, month -0 and day 8:
8 December 2015.  Years, months, days, hours, minutes and seconds (``yMdHms``)
are known; a year is always the whole number.
"""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, let

LETTERS = "yMdHms"

# What a part that the pattern lacks stands for.
DEFAULTS = {"y": 1970, "M": 1, "d": 1, "H": 0, "m": 0, "s": 0}

# Limits that keep the sums inside Spark's date type.
LAST_YEAR = 1_000_000
MOST_DAYS = 1_000_000_000


def pattern_runs(pattern: str) -> list[str]:
    """The pattern's runs of equal letters and the texts between them."""
    unknown = {ch for ch in pattern if ch.isalpha()} - set(LETTERS)
    if unknown or not pattern:
        raise ValueError(f"unsupported letters {sorted(unknown)} in date pattern {pattern!r}")
    return ["".join(run) for _, run in groupby(pattern, lambda ch: ch if ch in LETTERS else "")]


def reading_regex(pattern: str) -> tuple[str, list[str]]:
    """The expression that reads a value, and the letter of each of its groups.

    Quantifiers are possessive: a run keeps the digits it took, even if a later
    run then finds none."""
    runs, regex, letters = pattern_runs(pattern), r"\A", []
    for k, run in enumerate(runs):
        if run[0] not in LETTERS:
            regex += re.escape(run)
            continue
        bounded = k + 1 < len(runs) and runs[k + 1][0] in LETTERS
        signed = k > 0 and runs[k - 1][0] in LETTERS
        taken = f"[0-9]{{1,{len(run)}}}+" if bounded else "[0-9]++"
        if signed and not bounded:
            taken += "|-[0-9]++"
        elif signed and len(run) > 1:  # the sign counts towards the length
            taken += f"|-[0-9]{{1,{len(run) - 1}}}+"
        regex += f"({taken})"
        letters.append(run[0])
    return regex, letters


def read_date(c: str | Column, pattern: str) -> Column:
    """What a text gives under a pattern, as a struct of ``day``, a date, and
    ``second``, the second of that day.

    NULL when the text does not fit, or when the date lies outside the years 0
    to 1,000,000 before its days are added, or these are over a billion."""
    c = col_of(c)
    regex, letters = reading_regex(pattern)
    taken = F.regexp_replace(c, f"(?s){regex}.*", " ".join(f"${k}" for k in range(1, len(letters) + 1)))

    def sums(texts: Column) -> Column:
        part = {letter: F.lit(default).cast("bigint") for letter, default in DEFAULTS.items()}
        for k, letter in enumerate(letters):
            part[letter] = F.get(texts, k).try_cast("decimal(15,0)").cast("bigint")
        seconds = part["H"] * 3600 + part["m"] * 60 + part["s"]
        return F.struct(
            (part["y"] * 12 + part["M"] - 1).alias("months"),
            (part["d"] - 1 + F.floor(seconds / 86_400)).alias("days"),
            F.pmod(seconds, F.lit(86_400)).cast("int").alias("second"),
        )

    def on_calendar(n: Column) -> Column:
        year = F.floor(n["months"] / 12)
        first = F.make_date(
            F.when(year.between(0, LAST_YEAR), year).cast("int"),
            (F.pmod(n["months"], F.lit(12)) + 1).cast("int"),
            F.lit(1),
        )
        day = F.date_add(first, F.when(F.abs(n["days"]) <= MOST_DAYS, n["days"]).cast("int"))
        return F.struct(day.alias("day"), n["second"].alias("second"))

    read = let(let(F.split(taken, " "), sums), on_calendar)
    return F.when(c.rlike(regex), let(read, lambda r: F.when(r["day"].isNotNull(), r)))


def print_date(read: Column, pattern: str) -> Column:
    """A value of :func:`read_date` as text, each number zero-padded to the
    length of its run."""
    runs = pattern_runs(pattern)
    fmt = "".join(f"%0{len(r)}d" if r[0] in LETTERS else r.replace("%", "%%") for r in runs)

    def text(r: Column) -> Column:
        day, second = r["day"], r["second"]
        number = {
            "y": F.year(day), "M": F.month(day), "d": F.day(day),
            "H": F.floor(second / 3600), "m": F.pmod(F.floor(second / 60), F.lit(60)), "s": F.pmod(second, F.lit(60)),
        }
        return F.when(r.isNotNull(), F.format_string(fmt, *[number[x[0]] for x in runs if x[0] in LETTERS]))

    return let(read, text)


def is_tried(c: str | Column, pattern: str) -> Column:
    """Whether a value is read by a pattern at all.

    A pattern that starts with the year reads only values that start with four
    digits.  Other patterns read only other values, unless the pattern starts
    with four letters itself, so that its values start with four digits too."""
    c = col_of(c)
    year_first = c.rlike(r"\A[0-9]{4}")
    if pattern.startswith("yyyy"):
        return year_first
    return c.isNotNull() if re.match("[yMdHms]{4}", pattern) else ~year_first


def rewritten_date(c: str | Column, old_format: str, new_format: str) -> Column:
    """A value read by one pattern and printed by another; NULL when it is not
    read."""
    c = col_of(c)
    return F.when(is_tried(c, old_format), print_date(read_date(c, old_format), new_format))
