"""Delimited text tables: one line per row, no header, no quoting.

Lines are split once into named string columns.  The delimiter is always a
literal (never a regex), empty fields are kept, short rows are padded with
NULL, the text ``\\N`` reads as NULL, and fields past the named ones are kept
joined in an ``extra`` column so that nothing is lost.
"""

from __future__ import annotations

import os
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_literal

NULL_TOKEN = "\\N"

# The person register's fields, in line order.
PERSON_FIELDS = ("id", "name", "age", "gender", "phone", "id_card", "joined", "note")


def split_records(
    lines: DataFrame,
    delim: str,
    names: Sequence[str],
    line_col: str = "line",
    extra: str = "extra",
    with_width: bool = False,
) -> DataFrame:
    """Split a column of lines into ``names`` plus ``extra``.

    Field ``i`` goes to ``names[i]``; a missing field or the text ``\\N`` is
    NULL.  ``extra`` holds the fields after the named ones joined with the
    delimiter (NULL when there are none).  ``with_width`` adds ``n_fields``.
    """
    n = len(names)
    parts = lines.select(split_literal(F.col(line_col), delim).alias("_f"))
    cols: list[Column] = []
    for i, name in enumerate(names):
        v = F.get(F.col("_f"), i)
        cols.append(F.when(v == NULL_TOKEN, F.lit(None)).otherwise(v).alias(name))
    width = F.size("_f")
    cols.append(
        F.when(width > n, F.array_join(F.slice("_f", n + 1, width - n), delim)).alias(extra)
    )
    if with_width:
        cols.append(width.cast("int").alias("n_fields"))
    # The fields come out of a one-row generator: filters on them (from later
    # rules) stop above it instead of being pushed down with the split
    # expression copied into every reference, so each line is split once.
    return parts.select(F.inline(F.array(F.struct(*cols))))


def read_delimited(
    spark: SparkSession,
    path: str,
    delim: str,
    names: Sequence[str],
    extra: str = "extra",
    with_width: bool = False,
) -> DataFrame:
    """Read a folder of delimited text as named string columns."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return split_records(lines, delim, names, extra=extra, with_width=with_width)


def field_counts(lines: DataFrame, delim: str, line_col: str = "line") -> DataFrame:
    """The widest and narrowest row and the line count, in one aggregate."""
    width = F.size(split_literal(F.col(line_col), delim))
    return lines.agg(
        F.max(width).cast("int").alias("max_fields"),
        F.min(width).cast("int").alias("min_fields"),
        F.count(F.lit(1)).alias("lines"),
    )


def join_fields(
    df: DataFrame,
    delim: str,
    names: Sequence[str],
    extra: str | None = "extra",
    null_token: str = NULL_TOKEN,
) -> Column:
    """The line for a record: fields joined with the delimiter, NULL as a token,
    then the delimiter and ``extra`` when ``extra`` is not NULL."""
    body = F.array_join(
        F.array(*[F.col(c).cast("string") for c in names]), delim, null_token
    )
    if extra is None or extra not in df.columns:
        return body
    return F.when(
        F.col(extra).isNull(), body
    ).otherwise(F.concat(body, F.lit(delim), F.col(extra)))


def breaks_format(delim: str, names: Sequence[str], extra: str | None = "extra") -> Column:
    """True when a value would change the row's shape once written."""
    bad = F.lit(False)
    for c in names:
        v = F.col(c).cast("string")
        bad = bad | F.coalesce(
            F.contains(v, F.lit(delim)) | F.contains(v, F.lit("\n")) | F.contains(v, F.lit("\r")),
            F.lit(False),
        )
    if extra is not None:
        v = F.col(extra)
        bad = bad | F.coalesce(F.contains(v, F.lit("\n")) | F.contains(v, F.lit("\r")), F.lit(False))
    return bad


def _normalise(path: str) -> str:
    p = path[len("file:") :] if path.startswith("file:") else path
    return os.path.normpath(p.rstrip("/")) if "://" not in p else p.rstrip("/")


def _source_folder(file: str) -> str:
    """The table that an input file belongs to: for a part file the folder
    above its partition folders, else the file itself."""
    folder, _, name = file.rpartition("/")
    if not name.startswith("part-"):
        return file
    while "=" in folder.rpartition("/")[2]:
        folder = folder.rpartition("/")[0]
    return folder


def ensure_no_overlap(df: DataFrame, target: str) -> None:
    """Refuse a target that is the input, lies inside it or holds it.

    Call this before ``df`` is persisted or checkpointed: Spark names no files
    behind a stored copy."""
    t = _normalise(target)
    for f in {_source_folder(_normalise(f)) for f in df.inputFiles()}:
        src = f
        if src == t or src.startswith(t + "/") or t.startswith(src + "/"):
            raise ValueError(f"target {target!r} overlaps the input {f!r}")


def write_delimited(
    df: DataFrame,
    path: str,
    delim: str,
    names: Sequence[str] | None = None,
    extra: str | None = "extra",
    null_token: str = NULL_TOKEN,
    sort: bool = False,
    single_file: bool = False,
    mode: str = "overwrite",
) -> None:
    """Write records as delimited lines into ``path``, replacing it.

    Fails, writing nothing, when a value holds the delimiter or a line break
    (``extra`` may hold the delimiter by definition).  With ``sort`` the lines
    are written in byte order; with ``single_file`` as one file.
    """
    names = list(names or [c for c in df.columns if c != extra])
    ensure_no_overlap(df, path)
    # An aggregate, not a filter: a filter would be pushed down through the
    # producing projections with every column's expression copied into it.
    if df.agg(F.max(breaks_format(delim, names, extra))).first()[0]:
        raise ValueError("a value contains the delimiter or a line break")
    out = df.select(join_fields(df, delim, names, extra, null_token).alias("value"))
    if sort:
        out = out.orderBy("value")
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)