"""Top-k with ties, without sorting all rows in one task.

``rank`` is 1 plus the number of rows with a strictly better value, and every
row with rank at most ``k`` is kept, so ties at the k-th place can add rows.
The k-th best value is found with a distributed ``orderBy().limit(k)`` (each
partition keeps its own k best before the merge); rows at least that good are
exactly the rows with rank at most k.  Ranks are then computed over the
distinct values among them, of which there are at most k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(df: DataFrame, value: str, k: int, name: str = "rank") -> DataFrame:
    """Rows of ``df`` whose ``value`` ranks within the ``k`` largest (NULLs never rank)."""
    ranked = df.filter(F.col(value).isNotNull())
    kth = ranked.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).scalar()
    candidates = ranked.filter(F.col(value) >= kth)
    per_value = candidates.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    better = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        value, (F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).cast("int").alias(name)
    )
    return candidates.join(F.broadcast(ranks), value)
