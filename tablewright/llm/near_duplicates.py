"""Near-duplicate detection with ProbMinHash, banding and exact verification.

A document is the set of its runs of five words.  ProbMinHash lets the runs
arrive as Poisson processes whose rates are their weights.  All weigh the same
here, however often a document repeats them, because links are defined on plain
sets: weighted by counts, a text and its copy with one phrase repeated many
times would hardly ever meet.  Every arrival falls on one of 128 registers, which keep the first
run to reach them, and a document is done as soon as no run could still
arrive before the registers' latest time.  Two documents agree in a register
with a probability equal to the Jaccard similarity of their sets.

Registers are banded by fours, so documents that agree in a band share a
bucket.  Exact copies are one text throughout.  Every text of a bucket is first
compared with the bucket's centre, the text that meets most others over all its
buckets, which is the original that the others were made from if there is one.
What verifies joins the centre's class.  In buckets of up to ``SMALL`` texts,
those that are still in different classes are all compared.

In larger buckets an exact filter finds the pairs that may still be missing.  A
text is listed by its differences from a centre: the shingles that only one
of the two has.  If two texts are similar and the centre is not similar to both,
they share a good part of their differences, and so one of those that are
rarest in the bucket.  Only texts that do are compared, so many texts with
changes of their own, each at another place, are not paired with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import whole_columns
from ..operators.components import connected_components
from ..session import ScratchTables, reliable_checkpoint, scratch_tables
from ..sources.tables import table
from .words import folded_words, mix, row_slices, window_hashes, word_hashes

SHINGLE = 5
REGISTERS, BAND = 128, 4
#: Texts of a bucket that are compared in full.
SMALL = 64
#: Bits of a shingle's hash within its document.
BITS = np.uint64(46)


def shingle_sets(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of some documents, which have at least one word
    each: document numbers and hashes.  A document of fewer than five
    words is one shingle."""
    padded = [w + [b"-"] * (SHINGLE - len(w)) for w in texts]
    words, _ = word_hashes(b" ".join(b" ".join(w) for w in padded))
    counts = np.array([len(w) for w in padded])
    doc = np.repeat(np.arange(len(texts)), counts)[: len(words) - SHINGLE + 1]
    inside = np.arange(len(doc)) + SHINGLE <= np.cumsum(counts)[doc]
    both = (doc.astype(np.uint64) << BITS) | (window_hashes(words, SHINGLE, 21) >> (np.uint64(64) - BITS))
    both = np.unique(both[inside])
    return (both >> BITS).astype(np.int64), both & ((np.uint64(1) << BITS) - np.uint64(1))


def prob_min_hash(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, docs: int) -> np.ndarray:
    """The registers of each document: the shingle that reaches each first."""
    first = np.full(docs * REGISTERS, np.inf)
    holder = np.zeros(docs * REGISTERS, np.uint64)
    time, turn = np.zeros(len(doc)), 0
    while len(doc):
        turn += 1
        draw = mix(shingle * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / weight
        register = doc * REGISTERS + (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        holder[register[won]] = shingle[won]
        early = time < first.reshape(docs, REGISTERS).max(axis=1)[doc]
        doc, shingle, weight, time = doc[early], shingle[early], weight[early], time[early]
    return holder.reshape(docs, REGISTERS)


def band_hashes(registers: np.ndarray) -> np.ndarray:
    """One hash for each band of registers, different between bands."""
    bands = registers.reshape(len(registers), -1, BAND)
    out = np.arange(bands.shape[1], dtype=np.uint64)[None, :] + np.uint64(1)
    for k in range(BAND):
        out = mix(out * np.uint64(0x9FB21C651E98DF25) + bands[:, :, k])
    return out.view(np.int64)


def _copy_key(words: list[bytes]) -> bytes:
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest()


def _signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``copy``, which is equal for texts with equal
    words, and ``bands``; for documents with words."""

    def run(batches):
        for b in row_slices(batches, 500):
            found = [(i, w) for i, t in enumerate(b["text"].to_pylist()) if t and (w := folded_words(t))]
            if found:
                texts = [w for _, w in found]
                doc, shingle = shingle_sets(texts)
                bands = band_hashes(prob_min_hash(doc, shingle, np.ones(len(doc)), len(texts)))
                at = pa.array([i for i, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [
                        b["doc_id"].take(at),
                        b["text_hash"].take(at),
                        pa.array([_copy_key(w) for w in texts], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * bands.shape[1]), pa.array(bands.ravel())),
                    ],
                    ["doc_id", "text_hash", "copy", "bands"],
                )

    return docs.mapInArrow(run, "doc_id bigint, text_hash bigint, copy binary, bands array<bigint>")


def _shingles(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``copy`` and its distinct ``shingles`` for the ``wanted`` copies, each
    of which names a document that holds it."""

    def run(batches):
        for b in row_slices(batches, 500):
            texts = [folded_words(t or b"") for t in b["text"].to_pylist()]
            found = [(c, w) for c, w in zip(b["copy"].to_pylist(), texts, strict=True) if w and _copy_key(w) == c]
            if found:
                doc, shingle = shingle_sets([w for _, w in found])
                both = np.unique((doc.astype(np.uint64) << np.uint64(32)) | (shingle & np.uint64(0xFFFFFFFF)))
                starts = np.searchsorted(both >> np.uint64(32), np.arange(len(found) + 1)).astype(np.int32)
                short = pa.array(both.astype(np.uint32).view(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in found], pa.binary()), pa.ListArray.from_arrays(pa.array(starts), short)], ["copy", "shingles"])

    joined = docs.join(wanted.withColumnRenamed("doc_id", "at"), F.col("doc_id").eqNullSafe(F.col("at"))).select("text", "copy")
    return joined.mapInArrow(run, "copy binary, shingles array<int>")


def _verified(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The classes ``label`` and ``of`` that a pair of similar texts links."""
    left = pairs.join(shingles, "copy")
    right = shingles.select(F.col("copy").alias("centre"), F.col("shingles").alias("others"))
    common = F.size(F.array_intersect("shingles", "others"))
    return (
        left.join(right, "centre")
        .filter(common >= similarity * (F.size("shingles") + F.size("others") - common))
        .select("label", "of")
        .distinct()
    )


def _merged(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """``copy`` and ``label`` of every linked text, once ``links`` have joined
    classes.  A text that had no label was the class of its own name."""
    stars = links.select(F.col("label").alias("node"), "of").union(links.select("of", "of"))
    joined = connected_components(stars, "node", "of")
    if labels is None:
        return joined.select(F.col("node").alias("copy"), F.col("component").alias("label"))
    texts = labels.union(joined.select("node", "node")).distinct()
    return texts.join(joined, F.col("label") == F.col("node"), "left").select("copy", F.coalesce("component", "label").alias("label"))


def _centre_pairs(members: DataFrame) -> DataFrame:
    """Every text of a bucket with the bucket's centre; each is still a class
    of its own."""
    centres = members.groupBy("band").agg(F.max(F.struct("meets", "copy"))["copy"].alias("centre"))
    pairs = members.join(centres, "band").filter("copy != centre").select("copy", "centre").distinct()
    return pairs.select("copy", F.col("copy").alias("label"), "centre", F.col("centre").alias("of"))


def _small_bucket_pairs(members: DataFrame) -> DataFrame:
    """The texts of small buckets that are in different classes, in pairs."""
    small = members.filter(F.col("n") <= SMALL)
    mixed = small.groupBy("band").agg(F.min("label").alias("a"), F.max("label").alias("z")).filter("a != z").select("band")
    small = small.join(mixed, "band").select("band", "copy", "label")
    other = small.select("band", F.col("copy").alias("centre"), F.col("label").alias("of"))
    return small.join(other, "band").filter("copy > centre AND label != of").select("copy", "label", "centre", "of").distinct()


def _large_bucket_pairs(
    members: DataFrame, shingles: DataFrame, similarity: float, store: Callable[[DataFrame, str], DataFrame] = lambda df, name: df
) -> DataFrame:
    """The texts of large buckets that are in different classes and may be
    similar, in pairs.  Texts similar to their bucket's centre are in its class.

    Buckets whose centres are in one class share the centre that meets most
    others, so that a text of many buckets is listed once.  Texts that turn out
    to be similar to it are paired with it.

    Sets of sizes a and b are similar if at most ``part * (a + b)`` elements are
    in only one of them.  Two texts with d and e differences from the centre
    therefore have at least ``(d - part * a + e - part * b) / 2`` of these in
    common.  That is more than none, as one of the two is not similar to the
    centre.  The rarest common one has all others behind it in both lists.
    """
    part = (1 - similarity) / (1 + similarity)
    large = members.filter(F.col("n") > SMALL)
    first = F.max(F.struct("meets", "copy", "label")).alias("first")
    mixed = large.groupBy("band").agg(first, F.min("label").alias("a"), F.max("label").alias("z")).filter("a != z")
    mixed = mixed.select("band", "first", F.col("first.label").alias("home"))
    centres = mixed.groupBy("home").agg(F.max("first")["copy"].alias("centre"))
    placed = large.join(mixed.join(centres, "home"), "band").select("centre", "home", "copy", "label").distinct()

    others = shingles.select(F.col("copy").alias("centre"), F.col("shingles").alias("others"))
    differences = F.concat(F.array_except("shingles", "others"), F.array_except("others", "shingles"))
    texts = placed.join(shingles, "copy").join(others, "centre").select(
        "centre", "home", "copy", "label", differences.alias("differences"),
        (F.size(differences) - part * F.size("shingles")).alias("excess"), (part * F.size("others")).alias("near"),
    )
    away = F.col("label") != F.col("home")
    texts = store(texts.withColumn("apart", away & (F.col("excess") > F.col("near") - 1e-6)), "differences")
    found = texts.filter(away & (F.col("excess") <= F.col("near") + 1e-6)).select("copy", "label", "centre", F.col("home").alias("of"))
    each = texts.select("centre", "copy", F.explode("differences").alias("shingle"))
    shared = each.groupBy("centre", "shingle").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    frequent_first = F.sort_array(F.collect_list(F.struct("texts", "shingle")), asc=False)
    listed = each.join(shared, ["centre", "shingle"]).groupBy("centre", "copy").agg(frequent_first.alias("listed"))
    entries = texts.drop("differences").join(listed, ["centre", "copy"]).select(
        "centre", "copy", "label", "apart", "excess", "near", F.posexplode("listed.shingle").alias("behind", "shingle")
    )
    # A text apart may match any other; all others only those apart.
    least = (F.col("excess") + F.when(F.col("apart"), -F.col("near")).otherwise(F.col("near"))) / 2
    entries = store(entries.filter(F.col("behind") + 1 >= least - 1e-6), "entries")
    met = (
        (F.col("x.centre") == F.col("y.centre"))
        & (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.label") != F.col("y.label"))
        & (~F.col("y.apart") | (F.col("x.copy") > F.col("y.copy")))
        & (F.least("x.behind", "y.behind") + 1 >= (F.col("x.excess") + F.col("y.excess")) / 2 - 1e-6)
    )
    pairs = entries.filter("apart").alias("x").join(entries.alias("y"), met)
    pairs = pairs.select("x.copy", "x.label", F.col("y.copy").alias("centre"), F.col("y.label").alias("of"))
    return pairs.union(found).distinct()


def _linked_copies(rows: DataFrame, signed: DataFrame, similarity: float, scratch: ScratchTables) -> DataFrame:
    """``copy`` and ``label`` of every text that is linked to another one."""
    copies = signed.groupBy("copy").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    bands = copies.select("copy", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # A text has one row for each of its bands, so this window stays small.
    meets = F.sum("n").over(Window.partitionBy("copy")).alias("meets")
    members = scratch.store(bands.join(shared, "band").select("copy", "band", "n", meets), "members")
    wanted = signed.groupBy("copy").agg(F.min("doc_id").alias("doc_id")).join(members, "copy", "left_semi")
    shingles = scratch.store(_shingles(rows, wanted), "shingles")

    links = scratch.store(_verified(_centre_pairs(members), shingles, similarity), "centre-links")
    labels = reliable_checkpoint(_merged(None, links))
    known = members.join(labels, "copy", "left").withColumn("label", F.coalesce("label", "copy"))
    pairs = _small_bucket_pairs(known).union(_large_bucket_pairs(known, shingles, similarity, scratch.store))
    links = scratch.store(_verified(pairs, shingles, similarity), "other-links")
    return labels if links.isEmpty() else reliable_checkpoint(_merged(labels, links))


def _document_key(doc_id: str, text: str) -> list[Column]:
    return [F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(F.col(text).cast("binary")).alias("text_hash")]


def _labelled(docs: DataFrame, doc_id: str, text: str, similarity: float) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``text_hash``, ``copy`` and the class's ``label`` of every
    document with words; ``doc_id`` and ``text_hash`` of all others."""
    rows = docs.select(*_document_key(doc_id, text), F.col(text).cast("binary").alias("text"))
    with scratch_tables(docs.sparkSession, "near-duplicates") as scratch:
        signed = scratch.store(_signatures(rows), "signed")
        labels = _linked_copies(rows, signed, similarity, scratch)
        named = reliable_checkpoint(signed.select("doc_id", "text_hash", "copy"))
    named = named.join(labels, "copy", "left").withColumn("label", F.coalesce("label", "copy"))
    wordless = rows.filter(~F.coalesce(F.col("text").cast("string").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), F.lit(False)))
    return named, wordless.select("doc_id", "text_hash")


def near_duplicate_classes(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``class_id``, the smallest id in the document's class, and
    ``exact``, whether its words equal those of the document ``class_id``.

    A class holds all documents linked by similarity, over any number of
    steps: two texts are linked if their sets of five-word runs have a Jaccard
    similarity of at least ``similarity``.  Words are lower-cased runs of
    digits, letters and non-ASCII characters.  A document without words is a
    class of its own.  NULL ids are in classes, but never name one that has
    another id.
    """
    named, wordless = _labelled(docs, doc_id, text, similarity)
    ids = named.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "copy")).alias("least"))
    classes = named.join(ids, "label").select("doc_id", F.col("least.doc_id").alias("class_id"), (F.col("copy") == F.col("least.copy")).alias("exact"))
    return classes.union(wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(True).alias("exact")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class, columns unchanged: that with the smallest
    id, then the smallest hash of its text.  Of rows that are equal in both,
    one stays, also if they have no words."""
    named, wordless = _labelled(docs, "doc_id", "text", 0.8)
    least = named.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("least"))
    kept = least.select("least.doc_id", "least.text_hash").union(wordless).select(F.struct("doc_id", "text_hash").alias("_kept"))
    # One struct as key serves both steps with one shuffle, and its NULL ids are equal.
    single = docs.withColumn("_kept", F.struct(*_document_key("doc_id", "text"))).dropDuplicates(["_kept"])
    return single.join(kept, "_kept", "left_semi").select(whole_columns(docs.columns))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, tables_dir, "documents"))
