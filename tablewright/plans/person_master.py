"""One master record per person from the registers of several branches.

A person is a valid ID number.  Each field is chosen on its own, by vote among
the person's records.  Votes are counted by value before they meet their person,
so a placeholder ID with many records is a few counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.date_patterns import rewritten_date
from ..functions.patterns import ID_CARD_PATTERN, MOBILE_PATTERN, matches
from ..operators.rules import FILL_MISSING_TOKENS
from ..session import run_folder
from ..sources.tables import table
from .person import distinct_records, register_records

CHOSEN = ("name", "gender", "phone", "joined", "note")


@dataclass
class PersonMaster:
    """``persons``: a row per valid ID number.  ``unidentified``: the records
    without one."""

    persons: DataFrame
    unidentified: DataFrame


def _votes() -> Column:
    """What a record says about each field; NULL where that can't be used."""
    joined = F.coalesce(rewritten_date("joined", "yyyy-MM-dd", "yyyy/MM/dd"), F.col("joined"))
    values = {c: F.when(~F.col(c).isin(*FILL_MISSING_TOKENS), F.col(c)) for c in CHOSEN}
    values["joined"] = F.when(~F.col("joined").isin(*FILL_MISSING_TOKENS), joined)
    values["phone"] = F.when(matches("phone", MOBILE_PATTERN), F.col("phone"))
    return F.array(*[F.struct(F.lit(c).alias("field"), v.alias("value")) for c, v in values.items()])


def merge_registers(records: DataFrame, out: str) -> PersonMaster:
    """Merges records and writes both tables under ``out``.

    Records are edge-trimmed and de-duplicated first.  A field's value is the
    person's most frequent usable one, ties to the smallest by bytes, NULL if
    there is none; dates are rewritten to yyyy/MM/dd before they are counted.
    ``records`` counts the person's records and ``phones`` the different mobile
    numbers among them."""
    spark = records.sparkSession
    records = distinct_records(records)
    valid = matches("id_card", ID_CARD_PATTERN)
    person = F.translate("id_card", "x", "X").alias("id_card")
    votes = records.filter(valid).select(person, F.inline(_votes())).groupBy("id_card", "field", "value").agg(
        F.count(F.lit(1)).alias("n")
    )

    def chosen(field: str) -> Column:
        best = F.min(F.when((F.col("field") == field) & F.col("value").isNotNull(), F.struct(-F.col("n"), "value")))
        return best["value"].alias(field)

    votes.groupBy("id_card").agg(
        *[chosen(c) for c in CHOSEN],
        F.sum(F.when(F.col("field") == "name", F.col("n"))).alias("records"),
        F.count(F.when(F.col("field") == "phone", F.col("value"))).alias("phones"),
    ).write.parquet(f"{out}/persons")
    records.filter(~valid).write.parquet(f"{out}/unidentified")
    return PersonMaster(spark.read.parquet(f"{out}/persons"), spark.read.parquet(f"{out}/unidentified"))


def person_master_table_job(spark: SparkSession, d: str) -> DataFrame:
    lines = table(spark, d, "merged_lines").select("line")
    return merge_registers(register_records(lines), run_folder(spark, "person-master")).persons
