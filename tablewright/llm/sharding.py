"""Sharding by extendible hashing: shards under a byte limit for any mix of
document sizes.

Every document has a 64-bit hash.  A directory, indexed by the first bits of
the hash, starts as one bucket; only buckets over the limit are split on one
more bit, until all fit.  Documents then find their shard with one lookup.

Adding documents later changes only the shards that outgrow the limit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import whole_columns
from ..session import reliable_checkpoint
from ..sources.tables import table

LIMIT = 64 << 20
#: Shards of equal rows that one task fills.
PART_SHARDS = 8


def _prefix(hashed: str, depth: int) -> Column:
    """The first ``depth`` bits of a hash, as a number."""
    return F.shiftrightunsigned(hashed, 64 - depth) if depth else F.lit(0).cast("long")


def build_directory(groups: DataFrame, limit: int) -> tuple[int, DataFrame]:
    """The directory's depth, and its entries: ``prefix`` with the ``shard``
    that it points to and that shard's bytes.

    ``groups`` has one row of ``hash`` and ``bytes``, none over the limit, for
    each distinct hash.  Splitting looks at sums over a few more bits than an
    even spread needs, and goes back to the rows only where that is not enough.
    """
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    fine = max(0, math.ceil(math.log2(max(total, 1) / limit))) + 6
    cells = reliable_checkpoint(groups.groupBy(_prefix("hash", fine).alias("cell")).agg(F.sum("bytes").alias("bytes")))
    cells = cells.select(F.shiftleft("cell", 64 - fine).alias("hash"), "bytes")
    depth, leaves, pending = 0, None, cells
    while True:
        sizes = reliable_checkpoint(pending.groupBy(_prefix("hash", depth).alias("prefix")).agg(F.sum("bytes").alias("bytes")))
        fit = sizes.filter(F.col("bytes") <= limit).withColumn("depth", F.lit(depth))
        leaves = fit if leaves is None else leaves.unionByName(fit)
        full = sizes.filter(F.col("bytes") > limit).select("prefix")
        if full.isEmpty():
            break
        rows = cells if depth < fine else groups
        pending = rows.withColumn("prefix", _prefix("hash", depth)).join(full, "prefix", "left_semi")
        depth += 1
    first = F.expr(f"shiftleft(prefix, {depth} - depth)")
    last = F.expr(f"shiftleft(prefix + 1, {depth} - depth) - 1")
    name = F.format_string("%02d-%x", "depth", "prefix")
    return depth, leaves.select(F.explode(F.sequence(first, last)).alias("prefix"), name.alias("shard"), F.col("bytes").alias("shard_bytes"))


def assign_shards(docs: DataFrame, carry: list[str], *, doc_id: str = "doc_id", text: str = "text", limit: int = LIMIT) -> DataFrame:
    """One row for each document: ``doc``, a struct of its ``carry`` columns,
    its ``bytes`` of UTF-8 text, ``shard``, and ``shard_bytes``, at most
    ``limit``.

    A NULL text has 0 bytes.  A text over the limit gets a shard to itself.
    Equal rows, such as repeats made for a training mix, share a hash and so a
    shard; should they exceed the limit together, they fill shards of their own.
    """
    rows = docs.select(
        F.struct(*whole_columns(carry)).alias("doc"),
        F.xxhash64(doc_id, text).alias("hash"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"),
    )
    groups = reliable_checkpoint(rows.groupBy("hash").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n")))
    depth, directory = build_directory(groups.filter(F.col("bytes") <= limit), limit)
    over = groups.filter(F.col("bytes") > limit)
    large = (
        over.groupBy(_prefix("hash", depth).alias("prefix"))
        .agg(F.map_from_entries(F.collect_list(F.struct("hash", F.struct("n", "bytes")))).alias("large"))
    )
    found = rows.withColumn("prefix", _prefix("hash", depth)).join(directory.join(large, "prefix", "full"), "prefix", "left")
    found = found.withColumn("own", F.try_element_at("large", F.col("hash")))
    single = found.filter("own IS NULL OR own.n = 1").select(
        "doc",
        "bytes",
        F.when(F.col("own").isNotNull(), F.format_string("own-%x", "hash")).otherwise(F.col("shard")).alias("shard"),
        F.coalesce("own.bytes", "shard_bytes").alias("shard_bytes"),
    )
    if over.filter("n > 1").isEmpty():
        return single
    return single.union(_filled_shards(found.filter("own.n > 1"), limit))


def _filled_shards(rows: DataFrame, limit: int) -> DataFrame:
    """Shards for groups of equal rows that exceed the limit together.  Each
    part of a group, of about ``PART_SHARDS`` shards, is numbered by one task
    and fills its shards in turn."""
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.ceil(F.col("own.bytes") / (PART_SHARDS * limit)))
    numbered = rows.withColumn("part", part).select(
        "*",
        (F.row_number().over(Window.partitionBy("hash", "part").orderBy("bytes")) - 1).alias("at"),
        F.count(F.lit(1)).over(Window.partitionBy("hash", "part")).alias("in_part"),
    )
    fit = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.col("bytes")))
    turn = F.floor(F.col("at") / fit)
    return numbered.select(
        "doc",
        "bytes",
        F.format_string("own-%x-%d-%d", "hash", "part", turn).alias("shard"),
        (F.col("bytes") * F.least(fit, F.col("in_part") - turn * fit)).alias("shard_bytes"),
    )


def with_shards(docs: DataFrame) -> DataFrame:
    """The documents with the ``shard`` that each belongs to."""
    rest = [c for c in docs.columns if c != "shard"]
    return assign_shards(docs, rest).select("doc.*", "shard")


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, with its bytes and the shard's."""
    return assign_shards(table(spark, tables_dir, "documents"), ["doc_id"]).select(
        "doc.doc_id", F.col("bytes").alias("n_bytes"), "shard", "shard_bytes"
    )
