"""Line de-duplication across a corpus, without moving the text.

Only hashes of lines travel.  They are range-partitioned and sorted by
document, so that one pass over the sorted hashes meets each line's chosen
document first.  The result is a bitmap of dropped lines for each document
that loses any, which is then applied to the text where it lies.

A line that a large part of all documents share would fill one partition;
its occurrences are therefore first reduced to one row for each of ``SLICES``
groups of documents, before anything is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import whole_columns
from ..session import reliable_checkpoint
from ..sources.tables import table

BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SLICES = 64


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z in lower case.  Lines
    of ASCII alone take the faster ``lower``, which does the same to them."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, UPPER, UPPER.lower())
    )


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_line_bitmaps(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Which lines to drop: ``doc_id``, ``text_hash`` and ``dropped``, a
    compressed bitmap that maps the number of a block of 64 lines to the bits
    of those dropped.  Documents that keep every line have no row.

    A line is dropped if its key has at least ``min_chars`` characters and
    occurs in at least ``min_docs`` documents, unless this is the document
    with the largest id that holds it.  A NULL id is smaller than any other;
    rows that share the largest id all keep the line.
    """
    lines = reliable_checkpoint(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.xxhash64(text).alias("text_hash"),
            F.posexplode(F.transform(_lines(F.col(text)), line_key)).alias("line", "key"),
        )
        .filter(F.char_length("key") >= min_chars)
        .select("doc_id", "text_hash", "line", F.xxhash64(F.lit(1), "key").alias("h1"), F.xxhash64(F.lit(2), "key").alias("h2"))
    )
    key = ["h1", "h2"]
    once = lines.groupBy(*key, "doc_id", "text_hash").agg(F.min("line").alias("line"))
    sliced = once.groupBy(*key, F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("doc_id", F.negate("line").alias("up"))).alias("top")
    )
    ordered = Window.partitionBy(*key).orderBy(F.desc("top"))
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    chosen = (
        sliced.repartitionByRange(*key)
        .withColumn("n", F.sum("n").over(whole))
        .withColumn("place", F.row_number().over(ordered))
        .filter((F.col("place") == 1) & (F.col("n") >= min_docs))
        .select(*key, F.col("top.doc_id").alias("keeper"))
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("line") % 64).cast("int"))
    return (
        lines.join(chosen, key)
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_hash", F.floor(F.col("line") / 64).cast("int").alias("block"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped"))
    )


def with_dropped_lines(docs: DataFrame, bitmaps: DataFrame, carry: list[str], *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Applies the bitmaps: ``doc``, a struct of the ``carry`` columns,
    ``lines`` before dropping, and the ``kept`` ones.  A NULL or empty text is
    one empty line."""
    rows = docs.select(
        F.struct(*whole_columns(carry)).alias("doc"), F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_hash"), F.col(text).alias("_text")
    )
    marks = bitmaps.select(F.col("doc_id").alias("_marked"), F.col("text_hash").alias("_of"), "dropped")
    joined = rows.join(marks, F.col("_id").eqNullSafe(F.col("_marked")) & (F.col("_hash") == F.col("_of")), "left")

    def is_kept(_line, i):
        bits = F.try_element_at("dropped", F.floor(i / 64).cast("int"))
        return F.coalesce(F.call_function("getbit", bits, (i % 64).cast("int")), F.lit(0)) == 0

    lines = joined.select("doc", "dropped", _lines(F.col("_text")).alias("lines"))
    return lines.select("doc", "lines", F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.filter("lines", is_kept)).alias("kept"))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that three or more documents share stay in one of them: the
    number of lines dropped from each document, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents")
    kept = with_dropped_lines(docs, repeated_line_bitmaps(docs), ["doc_id"])
    return kept.select(
        "doc.doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"),
    )
