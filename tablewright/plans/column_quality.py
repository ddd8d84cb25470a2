"""What the columns of raw tables hold, to choose the cleaning rules.

All columns of a table are counted in one scan: rows become (column, value)
pairs, which are counted where they are read, so that a value that most rows
hold is a few rows in the shuffle.  Distinct values must be exact, and these
counts give the most frequent one as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.patterns import parse_int32
from ..functions.text import edge_trim
from ..operators.rules import FILL_MISSING_TOKENS
from ..sources.tables import table
from .person import register_lines, register_records

COUNTS = ("row_count", "missing", "distinct_values", "top_rows", "padded", "integers")


def column_quality(tables: dict[str, DataFrame]) -> DataFrame:
    """A row per table and column: rows, missing values, distinct values, the
    most frequent one (ties to the smallest by bytes), shortest and longest,
    values with blanks at an end, and 32-bit integers.

    Values count as text.  Missing ones (NULL, empty, ``null``, ``NULL``) count
    in ``row_count`` and ``missing`` alone.  A table without rows has a row of
    zeros for each column."""

    def pairs(name: str, df: DataFrame) -> DataFrame:
        fields = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns
        ])
        return df.select(F.lit(name).alias("table_name"), F.inline(fields))

    key, value, n = ["table_name", "column_name"], F.col("value"), F.col("n")
    given = F.when(~value.isin(*FILL_MISSING_TOKENS), value).alias("value")
    found = reduce(DataFrame.union, [pairs(name, df) for name, df in tables.items()]).select(*key, given)
    counts = found.groupBy(*key, "value").agg(F.count(F.lit(1)).alias("n"))
    profile = counts.groupBy(*key).agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(value.isNull(), n)).alias("missing"),
        F.count("value").alias("distinct_values"),
        F.min(F.when(value.isNotNull(), F.struct(-n, value))).alias("top"),
        F.min(F.char_length("value")).alias("min_length"),
        F.max(F.char_length("value")).alias("max_length"),
        F.sum(F.when(edge_trim("value") != value, n)).alias("padded"),
        F.sum(F.when(parse_int32("value").isNotNull(), n)).alias("integers"),
    ).select("*", F.col("top.value").alias("top_value"), (-F.col("top").getField("col1")).alias("top_rows"))
    listed = [(name, c) for name, df in tables.items() for c in df.columns]
    columns = profile.sparkSession.createDataFrame(listed, "table_name string, column_name string")
    number = {c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS}
    return columns.join(profile, key, "left").select(
        *key, number["row_count"], number["missing"], number["distinct_values"], "top_value", number["top_rows"],
        "min_length", "max_length", number["padded"], number["integers"],
    )


def profile_column_quality_job(spark: SparkSession, d: str) -> DataFrame:
    return column_quality({
        "gps_reports": table(spark, d, "gps_reports"),
        "vehicle_owners": table(spark, d, "vehicle_owners"),
        "person_lines": register_records(register_lines(spark, d)),
    })


PROFILE_COLUMN_QUALITY = r"""
WITH split AS (SELECT string_split(line, ',') AS f FROM person_lines),
records AS (
    SELECT unnest(['id', 'name', 'age', 'gender', 'phone', 'id_card', 'joined', 'note', 'extra']) AS column_name,
           unnest([nullif(f[1], '\N'), nullif(f[2], '\N'), nullif(f[3], '\N'), nullif(f[4], '\N'), nullif(f[5], '\N'),
                   nullif(f[6], '\N'), nullif(f[7], '\N'), nullif(f[8], '\N'),
                   CASE WHEN len(f) > 8 THEN array_to_string(f[9:], ',') END]) AS value
    FROM split
), cells AS (
    SELECT 'person_lines' AS table_name, column_name, value FROM records
    UNION ALL
    SELECT 'gps_reports', column_name, value FROM (
        SELECT CAST(COLUMNS(*) AS VARCHAR) FROM gps_reports) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'vehicle_owners', column_name, value FROM (
        SELECT CAST(COLUMNS(*) AS VARCHAR) FROM vehicle_owners) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
), counts AS (
    SELECT table_name, column_name, CASE WHEN value NOT IN ('', 'null', 'NULL') THEN value END AS v, count(*) AS n
    FROM cells GROUP BY ALL
), edges AS (
    SELECT *, regexp_matches(v, '^[\x00-\x20]|[\x00-\x20]$') AS padded,
           CASE WHEN regexp_full_match(trim(v, (SELECT string_agg(chr(i::INT), '') FROM range(1, 33) t(i))), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(v, (SELECT string_agg(chr(i::INT), '') FROM range(1, 33) t(i))) AS INT) END AS number
    FROM counts
)
SELECT table_name, column_name, sum(n), coalesce(sum(n) FILTER (v IS NULL), 0), count(v),
       first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL), coalesce(max(n) FILTER (v IS NOT NULL), 0),
       min(length(v)), max(length(v)), coalesce(sum(n) FILTER (padded), 0), coalesce(sum(n) FILTER (number IS NOT NULL), 0)
FROM edges GROUP BY ALL
"""
