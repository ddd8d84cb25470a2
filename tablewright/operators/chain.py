"""Rule chains: many cleaning rules folded into one lazy plan, with a report.

A chain keeps every row in flight and carries boolean flags instead of
filtering at each step: ``_a<i>`` says whether the row is still alive after
step ``i`` and ``_h<i>`` whether step ``i`` hit it.  Rows are only physically
removed where a step de-duplicates (rules 41 and 42) and at the end.  The
counters of all steps between two de-duplications (a *stretch*) then come from
one aggregate over that stretch, instead of one Spark action per step.

The report is a DataFrame of scalar subqueries over those stretch aggregates,
so it stays lazy; a job computes it after its output is written.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rules import Rule, edge_trim_record

REPORT_SCHEMA = "step int, rule string, field string, rows_in bigint, rows_out bigint, counter bigint"


@dataclass
class _Stretch:
    frame: DataFrame  # rows of the stretch with all flags, before any filter
    steps: list[int] = field(default_factory=list)
    summary: DataFrame | None = None  # one row, one struct column "s"
    grouped: bool = False  # frame holds distinct (record, flags) rows with a count _n


@dataclass
class ChainResult:
    """Output of :func:`run_chain`.

    ``output`` holds the surviving rows with the input's columns; ``rejects``
    maps the step number of each range rule to its distinct rejected rows with
    a ``reason`` column.
    """

    rules: list[Rule]
    columns: list[str]
    output: DataFrame
    rejects: dict[int, DataFrame]
    _stretches: list[_Stretch]
    _final: DataFrame
    _persisted: list[DataFrame]
    _scalars: dict = field(default_factory=dict)

    def _summary(self, k: int) -> DataFrame:
        s = self._stretches[k]
        if s.summary is None:
            # Over grouped rows each row stands for ``_n`` input rows.
            weight = F.col("_n") if s.grouped else F.lit(1)

            def n_if(cond: Column) -> Column:
                return F.coalesce(F.sum(F.when(cond, weight)), F.lit(0)).cast("bigint")

            aggs = [n_if(F.lit(True)).alias("rows")]
            for i in s.steps:
                aggs.append(n_if(F.col(f"_a{i}")).alias(f"a{i}"))
                if not self.rules[i - 1].counts_removed:
                    aggs.append(n_if(F.col(f"_a{i - 1}") & F.col(f"_h{i}")).alias(f"h{i}"))
            s.summary = s.frame.agg(F.struct(*aggs).alias("s"))
        return s.summary

    def _scalar(self, k: int) -> Column:
        """Stretch ``k``'s counts as one struct-valued scalar subquery; every
        counter of the stretch reads its fields, so it is computed once."""
        if k not in self._scalars:
            self._scalars[k] = self._summary(k).select("s").scalar()
        return self._scalars[k]

    def _count_after_dedup(self, k: int) -> Column:
        """Rows leaving the de-duplication that ends stretch ``k``."""
        if k + 1 < len(self._stretches):
            return self._scalar(k + 1)["rows"]
        if "final" not in self._scalars:
            self._scalars["final"] = self._final.agg(F.count(F.lit(1))).scalar()
        return self._scalars["final"]

    def _step_numbers(self, step: int) -> tuple[Column, Column, Column]:
        k = next(j for j, s in enumerate(self._stretches) if step in s.steps)
        s = self._stretches[k]
        summary = self._scalar(k)
        first = s.steps[0]
        rows_in = summary["rows"] if step == first else summary[f"a{step - 1}"]
        rule = self.rules[step - 1]
        if rule.dedup:
            rows_out = self._count_after_dedup(k)
        else:
            rows_out = summary[f"a{step}"]
        if rule.counts_removed:
            counter = rows_in - rows_out
        else:
            counter = summary[f"h{step}"]
        return rows_in, rows_out, counter

    def counter(self, step: int) -> Column:
        """The counter of a step as a scalar-subquery column."""
        return self._step_numbers(step)[2]

    def report(self) -> DataFrame:
        """One row per step: step, rule, field, rows_in, rows_out, counter."""
        spark = self.output.sparkSession
        if not self.rules:
            return spark.createDataFrame([], REPORT_SCHEMA)
        rows = []
        for i, rule in enumerate(self.rules, 1):
            rows_in, rows_out, counter = self._step_numbers(i)
            rows.append(
                F.struct(
                    F.lit(i).alias("step"),
                    F.lit(rule.code).alias("rule"),
                    F.lit(rule.field).cast("string").alias("field"),
                    rows_in.cast("bigint").alias("rows_in"),
                    rows_out.cast("bigint").alias("rows_out"),
                    counter.cast("bigint").alias("counter"),
                )
            )
        return spark.range(1).select(F.inline(F.array(*rows)))

    def unpersist(self) -> None:
        for df in self._persisted:
            df.unpersist()


def run_chain(
    df: DataFrame,
    rules: Sequence[Rule],
    columns: Sequence[str] | None = None,
    persist: bool = False,
) -> ChainResult:
    """Fold ``rules`` over ``df`` in list order, each on the previous output.

    ``columns`` are the record columns (all of ``df`` by default).  With
    ``persist`` the rows leaving each de-duplication are kept on executors, so
    that writing the output and computing the report share one shuffle.
    """
    columns = list(columns or df.columns)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields if f.name in columns}
    for r in rules:
        if r.field is not None and r.field not in columns:
            raise ValueError(f"rule {r.code} names unknown column {r.field!r}")

    cur = df.select(*columns).withColumn("_a0", F.lit(True))
    flags: list[str] = ["_a0"]
    stretches = [_Stretch(cur)]
    rejects: dict[int, DataFrame] = {}
    persisted: list[DataFrame] = []

    for i, rule in enumerate(rules, 1):
        alive_before = F.col(f"_a{i - 1}")
        hit = rule.hit(columns, types)
        keep = rule.keep(columns, types)
        new_flags = {f"_a{i}": alive_before & keep if keep is not None else alive_before}
        if hit is not None and not rule.counts_removed:
            new_flags[f"_h{i}"] = hit
        if rule.code == "42" and not persist:
            reject_frame = cur.filter(alive_before & ~keep).withColumn("reason", rule.reject_reason(types))
            trimmed = edge_trim_record(columns, types)
            rejects[i] = reject_frame.select(
                *[trimmed[c].alias(c) for c in columns], "reason"
            ).dropDuplicates(columns)
        # Flags first, in their own projection, so the rewrite below refers to
        # the hit as a column instead of repeating its predicate in every column.
        cur = cur.select(*columns, *flags, *[v.alias(k) for k, v in new_flags.items()])
        flags += list(new_flags)
        hit_col = F.col(f"_h{i}") if f"_h{i}" in new_flags else None
        values = rule.rewrite(columns, types, hit_col)
        cur = cur.select(*[values[c].alias(c) for c in columns], *flags)
        types = rule.types_after(types)
        stretches[-1].frame = cur
        stretches[-1].steps.append(i)

        if rule.trim:
            trimmed = edge_trim_record(columns, types)
            cur = cur.select(*[trimmed[c].alias(c) for c in columns], *flags)
            stretches[-1].frame = cur
        if rule.dedup and persist:
            # One shuffle serves the de-duplication and the stretch's counters:
            # rows are grouped by record and flags with their count, and kept.
            # The counters then read the kept groups, not the input again, and
            # the distinct records need no further exchange (the groups are
            # already partitioned by the record).
            grouped = (
                cur.repartition(*columns)
                .groupBy(*columns, *flags)
                .agg(F.count(F.lit(1)).alias("_n"))
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            persisted.append(grouped)
            stretches[-1].frame, stretches[-1].grouped = grouped, True
            if rule.code == "42":
                rejects[i] = (
                    grouped.filter(alive_before & ~F.col(f"_a{i}"))
                    .select(*columns)
                    .dropDuplicates(columns)
                    .withColumn("reason", rule.reject_reason(types))
                )
            deduped = grouped.filter(F.col(f"_a{i}")).select(*columns).dropDuplicates(columns)
            cur = deduped.withColumn(f"_a{i}", F.lit(True))
            flags = [f"_a{i}"]
            stretches.append(_Stretch(cur))
        elif rule.dedup:
            deduped = cur.filter(F.col(f"_a{i}")).select(*columns).repartition(*columns).dropDuplicates(columns)
            cur = deduped.withColumn(f"_a{i}", F.lit(True))
            flags = [f"_a{i}"]
            stretches.append(_Stretch(cur))

    if persist and len(stretches) == 1:
        # No de-duplication at all: keep the flagged rows, so that the output
        # and the counters share one read of the input.
        kept = cur.persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(kept)
        cur = kept
        stretches[-1].frame = kept
    last = f"_a{len(rules)}"
    # The output leaves through a one-row generator, so that filters applied to
    # it later stop here instead of being pushed down with every rewritten
    # column's expression copied into them.
    final = cur.filter(F.col(last)).select(F.inline(F.array(F.struct(*columns))))
    if not stretches[-1].steps:
        stretches.pop()
    return ChainResult(list(rules), columns, final, rejects, stretches, final, persisted)
