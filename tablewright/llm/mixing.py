"""Mixing sources to target weights by entropy balancing.

Each source should supply a given number of words.  Among all ways to weight
its documents so that the words add up, entropy balancing takes the one that
stays closest to taking every document once: rates tilted exponentially by
document length, here between 0 and ``MOST`` copies.  The one unknown of each
source is found by Newton's method on the convex dual, whose sums run as
Spark aggregates over a histogram of document lengths.

Rates are then rounded to whole copies.  Rounding runs along the histogram,
and what it leaves over is evened out with single copies of ever shorter
documents, so that a source's words meet its target to within a short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import whole_columns
from ..operators.positions import with_positions
from ..session import reliable_checkpoint
from ..sources.tables import table

WEIGHTS = (5, 2, 1)
#: No document is taken more often.
MOST = 3


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab and line breaks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Adds ``target`` to rows of ``source`` and ``total`` words.

    Sources in code point order, NULL last, take the ``weights`` in turn and
    share all words by them.  A target stops at ``MOST`` times its source's
    words; what is over goes to the others by weight, until none is above.
    """
    weighted = reliable_checkpoint(
        with_positions(sizes, [F.col("source").asc_nulls_last()], "place").withColumn(
            "weight", F.element_at(F.lit(list(weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int")).cast("double")
        )
    )
    share = 0.0
    while True:
        most = MOST * F.col("total")
        capped = F.col("weight") * share >= most
        got = weighted.agg(
            F.sum("total").alias("words"),
            F.sum(F.when(capped, most)).alias("fixed"),
            F.sum(F.when(~capped, F.col("weight"))).alias("open"),
        ).first()
        now = ((got["words"] or 0) - (got["fixed"] or 0)) / got["open"] if got["open"] else share
        if now <= share:
            break
        share = now
    return weighted.select("source", "total", F.least(F.col("weight") * share, most.cast("double")).alias("target"))


def _rate() -> Column:
    """Copies of a document at the tilt ``t``: 1 without a tilt."""
    return F.when(F.col("full"), F.lit(float(MOST))).otherwise(MOST / (1 + (MOST - 1) * F.exp(-F.col("t") * F.col("size") / F.col("scale"))))


def balanced_tilts(cells: DataFrame, targets: DataFrame, tolerance: float = 1e-6, rounds: int = 60) -> DataFrame:
    """The tilt ``t`` of each source at which its expected words meet the
    target.  A Newton step that leaves the interval known to hold the answer
    is replaced by its middle."""
    scale = cells.groupBy("source").agg((F.sum(F.col("n") * F.col("size") * F.col("size")) / F.sum(F.col("n") * F.col("size"))).alias("scale"))
    state = (
        targets.filter("total > 0")
        .join(scale.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .select("source", "total", "target", "scale", (F.col("target") >= MOST * F.col("total") * (1 - 1e-9)).alias("full"), F.lit(0.0).alias("t"), F.lit(-1e3).alias("low"), F.lit(1e3).alias("high"))
    )
    state = reliable_checkpoint(state)
    names = state.columns
    for _ in range(rounds):
        words = F.col("n") * F.col("size") * _rate()
        sums = (
            cells.withColumnRenamed("source", "s")
            .join(state, F.col("source").eqNullSafe(F.col("s")))
            .groupBy(*names)
            .agg(F.sum(words).alias("words"), F.sum(words * (1 - _rate() / MOST) * F.col("size") / F.col("scale")).alias("slope"))
        )
        over = F.col("words") > F.col("target")
        step = F.col("t") - F.try_divide(F.col("words") - F.col("target"), F.col("slope"))
        moved = (
            sums.withColumn("low", F.when(over, F.col("low")).otherwise(F.col("t")))
            .withColumn("high", F.when(over, F.col("t")).otherwise(F.col("high")))
            .withColumn("off", F.when(F.col("full"), 0.0).otherwise(F.abs(F.col("words") - F.col("target")) / F.col("target")))
            .withColumn("next", F.when((step > F.col("low")) & (step < F.col("high")), step).otherwise((F.col("low") + F.col("high")) / 2))
            .withColumn("t", F.when(F.col("off") <= tolerance, F.col("t")).otherwise(F.col("next")))
        )
        moved = reliable_checkpoint(moved.select(*names, "off"))
        state = moved.select(*names)
        if moved.filter(F.col("off") > tolerance).isEmpty():
            break
    return state


def _whole_copies(cells: DataFrame, state: DataFrame) -> DataFrame:
    """``copies`` for each source and document length, as whole numbers."""
    run = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    rated = cells.withColumnRenamed("source", "s").join(state, F.col("source").eqNullSafe(F.col("s"))).withColumn("rate", _rate())
    upto = F.round(F.sum(F.col("n") * F.col("rate")).over(run))
    rounded = reliable_checkpoint(
        rated.withColumn("upto", upto)
        .withColumn("copies", F.col("upto") - F.coalesce(F.lag("upto").over(Window.partitionBy("source").orderBy(F.desc("size"))), F.lit(0.0)))
        .select("source", "target", "size", "n", F.least(F.col("copies").cast("long"), MOST * F.col("n")).alias("copies"))
    )
    # One length of each power of two that can give, and one that can take.
    room = MOST * F.col("n") - F.col("copies")
    steps = (
        rounded.filter("size > 0")
        .groupBy("source", "target", F.floor(F.log2("size")).alias("power"))
        .agg(
            F.sum(F.col("copies") * F.col("size")).alias("words"),
            F.max(F.struct(room.alias("most"), "size")).alias("more"),
            F.max(F.struct(F.col("copies").alias("most"), "size")).alias("less"),
        )
        .groupBy("source", "target")
        .agg(F.sum("words").alias("words"), F.reverse(F.array_sort(F.collect_list(F.struct("power", "more", "less")))).alias("steps"))
    )

    def even_out(done, s):
        side = F.when(done["left"] > 0, s["more"]).otherwise(s["less"])
        n = F.least(F.round(F.abs(done["left"]) / side["size"]), side["most"].cast("double")) * F.signum(done["left"])
        return F.struct(
            (done["left"] - n * side["size"]).alias("left"),
            F.concat(done["changes"], F.array(F.struct(side["size"].alias("size"), n.cast("long").alias("change")))).alias("changes"),
        )

    start = F.struct((F.col("target") - F.col("words")).cast("double").alias("left"), F.array().cast("array<struct<size:bigint,change:bigint>>").alias("changes"))
    changes = steps.select(F.col("source").alias("s"), F.explode(F.aggregate("steps", start, even_out)["changes"]).alias("c")).select("s", "c.*")
    same = F.col("source").eqNullSafe(F.col("s")) & (rounded["size"] == changes["size"])
    return rounded.join(changes, same, "left").select(
        "source", rounded["size"], "n", (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies")
    )


def mixing_plan(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """``(sources, plan)``: each source with its ``total`` and ``target``
    words; and for each source and document length, how often to take every
    document (``base``), and the hash up to which one more copy is taken
    (``cut``)."""
    hashed = F.shiftrightunsigned(F.xxhash64(doc_id, text), 1)
    rows = reliable_checkpoint(docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"), hashed.alias("hash")))
    # 256 ranges of the hash split a length that a large part of a source shares.
    part = F.shiftright("hash", 55).alias("part")
    parts = reliable_checkpoint(rows.groupBy("source", "size", part).agg(F.count(F.lit(1)).alias("n")))
    cells = reliable_checkpoint(parts.groupBy("source", "size").agg(F.sum("n").alias("n")))
    sources = reliable_checkpoint(source_targets(cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("total")), weights))
    copies = reliable_checkpoint(_whole_copies(cells, balanced_tilts(cells, sources)))
    plan = copies.withColumn("base", F.floor(F.col("copies") / F.col("n"))).withColumn("extra", F.col("copies") - F.col("base") * F.col("n"))

    before = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    need = plan.filter("extra > 0").select(F.col("source").alias("s"), F.col("size").alias("z"), "extra")
    here = F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
    at = (
        held.join(need, here)
        .filter((F.col("before") < F.col("extra")) & (F.col("extra") <= F.col("before") + F.col("n")))
        .select("s", "z", F.col("part").alias("p"), (F.col("extra") - F.col("before")).alias("place"))
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("hash"))
    cuts = (
        rows.withColumn("part", part)
        .join(at, here & (F.col("part") == F.col("p")))
        .withColumn("rank", rank)
        .filter(F.col("rank") == F.col("place"))
        .select("s", "z", F.col("hash").alias("cut"))
    )
    plan = plan.join(cuts, here, "left").select("source", "size", "base", F.coalesce("cut", F.lit(-1)).alias("cut"))
    return sources, reliable_checkpoint(plan)


def mix_sources(docs: DataFrame, carry: list[str], *, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row for each document: ``doc``, a struct of its ``carry`` columns,
    its ``size`` in words, ``source_size`` and ``target`` of its source, and
    ``copies``, how often the mix takes it.

    Documents without a source form a source of their own.  A document
    without words has no effect on the mix and is not taken.  Equal rows get
    equal copies.  The same input gives the same mix.
    """
    sources, plan = mixing_plan(docs, doc_id=doc_id, text=text, source=source, weights=weights)
    sized = sources.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("of"), F.col("size").alias("words"), "base", "cut", F.col("total").alias("source_size"), "target"
    )
    unsized = sources.select(F.col("source").alias("of"), F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("base"), F.lit(-1).cast("long").alias("cut"), F.col("total").alias("source_size"), "target")
    lookup = sized.filter("words > 0").unionByName(unsized)
    rows = docs.select(F.struct(*whole_columns(carry)).alias("doc"), F.col(source).alias("_source"), word_count(F.col(text)).alias("size"), F.shiftrightunsigned(F.xxhash64(doc_id, text), 1).alias("hash"))
    return rows.join(lookup, F.col("_source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("words")), "left").select(
        "doc", "size", "source_size", "target", (F.col("base") + (F.col("hash") <= F.col("cut")).cast("long")).alias("copies")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken."""
    mixed = mix_sources(docs, docs.columns).filter("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("doc.*")


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into the mix, beside its own and
    its source's words and the source's target."""
    return mix_sources(table(spark, tables_dir, "documents"), ["doc_id"]).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
