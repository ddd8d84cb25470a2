"""The vehicle registration table, cleaned with the same rule chain as the
register: a typed table, whose numeric columns pass through untouched while
the rules work on its text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import rules as R
from ..operators.chain import ChainResult, run_chain
from ..sources.tables import table

# De-duplicate, mask the owner's phone and ID number wherever they occur in the
# row, and print registration dates as yyyy/MM/dd.
OWNER_CHAIN = [
    R.dedup_rows(),
    R.mask_phone("owner_phone"),
    R.mask_id_card("owner_id_card"),
    R.reformat_date("registered", "yyyy-MM-dd", "yyyy/MM/dd"),
]


def clean_vehicle_owners(owners: DataFrame, persist: bool = False) -> ChainResult:
    return run_chain(owners, OWNER_CHAIN, owners.columns, persist=persist)


def clean_vehicle_owners_job(spark: SparkSession, d: str) -> DataFrame:
    return clean_vehicle_owners(table(spark, d, "vehicle_owners")).output
