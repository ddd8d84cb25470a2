"""The person register: cleaning rules, the cleaning job and register analytics.

The register arrives as raw comma-delimited lines (``person_lines``).  Every
job here starts from the records of :func:`register_records`: eight named
string fields plus ``extra`` for anything after them.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.patterns import ID_CARD_PATTERN, MOBILE_PATTERN, OTHER_MOBILE_PATTERN, matches, parse_int32
from ..functions.text import edge_trim
from ..operators import rules as R
from ..operators.chain import ChainResult, run_chain
from ..operators.components import connected_components
from ..operators.positions import with_positions
from ..session import reliable_checkpoint, run_folder
from ..sources.delimited import (
    PERSON_FIELDS,
    ensure_no_overlap,
    field_counts,
    split_records,
    write_delimited,
)
from ..sources.tables import table

RECORD_COLUMNS = list(PERSON_FIELDS) + ["extra"]
DELIM = ","

# Reference year of the register, used to compare stated ages with birth years.
REGISTER_YEAR = 2016


def register_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "person_lines").select("line")


def register_records(lines: DataFrame, with_width: bool = False) -> DataFrame:
    """Split register lines into the nine record columns."""
    return split_records(lines, DELIM, PERSON_FIELDS, with_width=with_width)


# Single rules -----------------------------------------------------------------------


def apply_rule(records: DataFrame, rule: R.Rule) -> DataFrame:
    """The rows a single rule outputs, with its counter on every row."""
    res = run_chain(records, [rule], RECORD_COLUMNS)
    return res.output.withColumn(rule.counter_name, res.counter(1).cast("bigint"))


def range_rejects(records: DataFrame, col: str, low: int, high: int) -> DataFrame:
    res = run_chain(records, [R.filter_range(col, low, high)], RECORD_COLUMNS)
    return res.rejects[1]


def distinct_records(records: DataFrame) -> DataFrame:
    """The output of the de-duplication rule, without its counter."""
    return run_chain(records, [R.dedup_rows()], RECORD_COLUMNS).output


# The cleaning job ----------------------------------------------------------------------

# The register's standard chain, in the order the job runs it.
STANDARD_CHAIN_SPEC = {
    "table_delim": ",",
    "sensitive_content": "spam",
    "all_rule": ["41", "31"],
    "fields_rule": [
        {"rule": "12", "index": 1, "fill_content": "unknown"},
        {"rule": "42", "index": 2, "start_reasonable": "18", "end_reasonable": "60"},
        {"rule": "34", "index": 4},
        {"rule": "33", "index": 5},
        {"rule": "2", "index": 6, "old_format": "yyyy-MM-dd", "new_format": "yyyy/MM/dd"},
    ],
}


def rules_from_spec(spec: dict, columns: Sequence[str]) -> list[R.Rule]:
    """Build the rule list of a cleaning request; raise before any data is read.

    Table rules (``all_rule``) come first, then field rules (``fields_rule``),
    each in list order; repeats are separate steps.  ``index`` is a 0-based
    field position.
    """
    out: list[R.Rule] = []
    word = spec.get("sensitive_content")
    for code in spec.get("all_rule") or []:
        if code == "41":
            out.append(R.dedup_rows())
        elif code in ("31", "32"):
            if not word:
                raise ValueError(f"rule {code} needs sensitive_content")
            if code == "31":
                out.append(R.drop_sensitive(word))
            else:
                if spec.get("replace_content") is None:
                    raise ValueError("rule 32 needs replace_content")
                out.append(R.replace_sensitive(word, spec["replace_content"]))
        else:
            raise ValueError(f"unknown table rule code {code!r}")
    for fr in spec.get("fields_rule") or []:
        code, idx = fr.get("rule"), fr.get("index")
        if code not in R.FIELD_CODES:
            raise ValueError(f"unknown field rule code {code!r}")
        if idx is None or idx < 0 or idx >= len(columns):
            raise ValueError(f"rule {code}: field index {idx!r} is outside the table")
        col = columns[idx]
        if code == "11":
            out.append(R.drop_missing(col))
        elif code == "12":
            if fr.get("fill_content") is None:
                raise ValueError("rule 12 needs fill_content")
            out.append(R.fill_missing(col, fr["fill_content"]))
        elif code == "42":
            lo, hi = fr.get("start_reasonable"), fr.get("end_reasonable")
            try:
                lo_i, hi_i = int(str(lo).strip()), int(str(hi).strip())
            except (TypeError, ValueError):
                raise ValueError(f"rule 42: bounds {lo!r}, {hi!r} are not integers") from None
            if lo_i > hi_i:
                raise ValueError(f"rule 42: bounds {lo_i} > {hi_i}")
            out.append(R.filter_range(col, lo_i, hi_i))
        elif code == "33":
            out.append(R.mask_id_card(col))
        elif code == "34":
            out.append(R.mask_phone(col))
        elif code == "2":
            old, new = fr.get("old_format"), fr.get("new_format")
            for f in (old, new):
                if not f or any(ch.isalpha() and ch not in "yMdHms" for ch in f):
                    raise ValueError(f"rule 2: invalid date pattern {f!r}")
            out.append(R.reformat_date(col, old, new))
    if not out:
        raise ValueError("the request has no rules")
    return out


def clean_records(
    records: DataFrame,
    rules: Sequence[R.Rule],
    target: str,
    delim: str = DELIM,
    rejects_path: str | None = None,
    report_path: str | None = None,
    sort: bool = False,
    single_file: bool = False,
) -> ChainResult:
    """Run a chain over ``records``, write the cleaned table as delimited text
    (replacing ``target``), then the range rejects and the report."""
    for path in filter(None, (target, rejects_path, report_path)):
        ensure_no_overlap(records, path)
    res = run_chain(records, rules, RECORD_COLUMNS, persist=True)
    try:
        write_delimited(res.output, target, delim, PERSON_FIELDS, "extra", sort=sort, single_file=single_file)
        if rejects_path is not None:
            for step, rej in res.rejects.items():
                rej.write.mode("overwrite").parquet(f"{rejects_path}/step={step}")
        if report_path is not None:
            res.report().write.mode("overwrite").parquet(report_path)
    except Exception:
        res.unpersist()
        raise
    return res


def clean_register_job(spark: SparkSession, lines: DataFrame, out_root: str, spec: dict | None = None) -> dict:
    """The register's cleaning job; returns the output folders."""
    spec = spec or STANDARD_CHAIN_SPEC
    rules = rules_from_spec(spec, RECORD_COLUMNS)  # validated before reading
    paths = {
        "cleaned": f"{out_root}/cleaned",
        "rejects": f"{out_root}/rejects",
        "report": f"{out_root}/report",
    }
    records = register_records(lines)
    res = clean_records(
        records, rules, paths["cleaned"], spec.get("table_delim") or DELIM, paths["rejects"], paths["report"]
    )
    res.unpersist()
    return paths


def read_cleaned(spark: SparkSession, folder: str, delim: str = DELIM) -> DataFrame:
    lines = spark.read.text(folder).withColumnRenamed("value", "line")
    return register_records(lines)


# Analytics over the distinct records --------------------------------------------------


def birth_consistency(records: DataFrame) -> DataFrame:
    d = distinct_records(records)
    age = parse_int32(F.col("age"))
    birth = F.substring("id_card", 7, 4).cast("int")
    expected = F.lit(REGISTER_YEAR) - birth
    return d.filter(matches("id_card", ID_CARD_PATTERN) & age.isNotNull()).select(
        "id", "id_card", "age", birth.alias("birth_year"), expected.cast("int").alias("expected_age"),
        age.alias("_age"),
    ).filter(F.abs(F.col("_age").cast("long") - F.col("expected_age")) > 1).drop("_age")


def phone_prefix_counts(records: DataFrame) -> DataFrame:
    d = distinct_records(records)
    phone = F.col("phone")
    cls = (
        F.when(matches(phone, MOBILE_PATTERN), "mobile")
        .when(matches(phone, OTHER_MOBILE_PATTERN), "other_mobile")
        .when(phone.isNull() | phone.isin("", "NULL", "null"), "missing")
        .otherwise("other")
    )
    classified = d.select(cls.alias("phone_class"), phone)
    total = d.agg(F.count(F.lit(1))).scalar()
    return (
        classified.withColumn(
            "prefix",
            F.when(F.col("phone_class").isin("mobile", "other_mobile"), F.substring("phone", 1, 3)),
        )
        .groupBy("phone_class", "prefix")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("share", F.col("records") / total)
    )


def id_region_counts(records: DataFrame) -> DataFrame:
    d = distinct_records(records).filter(matches("id_card", ID_CARD_PATTERN))
    g = F.upper(F.col("gender"))
    return d.groupBy(F.substring("id_card", 1, 2).alias("province")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(g == "MALE").alias("males"),
        F.count_if(g == "FEMALE").alias("females"),
    )


def record_links(records: DataFrame) -> DataFrame:
    """Records linked through a shared valid ID number or mobile phone."""
    d = reliable_checkpoint(
        distinct_records(records).withColumn("rid", F.monotonically_increasing_id())
    )
    id_key = F.when(matches("id_card", ID_CARD_PATTERN), F.concat(F.lit("I:"), F.upper("id_card")))
    phone_key = F.when(matches("phone", MOBILE_PATTERN), F.concat(F.lit("P:"), F.col("phone")))
    memberships = d.select(
        F.col("rid").alias("node"), F.explode(F.array(id_key, phone_key)).alias("key")
    ).filter(F.col("key").isNotNull())
    comp = connected_components(memberships)
    members = d.join(comp, F.col("rid") == F.col("node")).select("id", "phone", "id_card", "component")
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    )
    return (
        members.join(groups, "component")
        .filter(F.col("group_size") >= 2)
        .select("id", "phone", "id_card", "group_id", "group_size")
    )


def leftover_numbers(records: DataFrame) -> DataFrame:
    """Phone and ID numbers still found in any field but the id.

    Unlike the mask rules this looks inside values, reads full-width digits,
    skips hyphens between digits, and checks neither dates nor prefixes beyond
    the first digits.  One row per record, field and kind with ``found``, how
    many there are; the numbers themselves are not shown."""
    fields = [F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in RECORD_COLUMNS if c != "id"]
    ascii_digits = F.translate("value", "０１２３４５６７８９", "0123456789")
    joined = F.regexp_replace(ascii_digits, "(?<=[0-9])-(?=[0-9])", "")
    numbers = F.regexp_extract_all(joined, F.lit("[0-9]{17}[Xx]|[0-9]+"), F.lit(0))
    kinds = {"phone": r"^(86)?1[3-9][0-9]{9}$", "id_card": r"^([0-9]{17}[0-9Xx]|[0-9]{15})$"}

    def found(pattern: str) -> Column:
        return F.size(F.filter("numbers", lambda n: n.rlike(pattern))).cast("bigint").alias("found")

    counts = [F.struct(F.lit(kind).alias("kind"), found(pattern)) for kind, pattern in kinds.items()]
    return (
        records.select("id", F.inline(F.array(*fields)))
        .select("id", "field", numbers.alias("numbers"))
        .select("id", "field", F.inline(F.array(*counts)))
        .filter("found > 0")
    )


# Jobs of (spark, tables_dir) ------------------------------------------------------------


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register_records(register_lines(spark, tables_dir))


def read_delimited_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register_records(register_lines(spark, tables_dir), with_width=True)


def max_field_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_counts(register_lines(spark, tables_dir), DELIM)


def dedup_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_rule(_records(spark, tables_dir), R.dedup_rows())


def drop_missing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_rule(_records(spark, tables_dir), R.drop_missing("name"))


def fill_missing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_rule(_records(spark, tables_dir), R.fill_missing("name", "unknown"))


def filter_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_rule(_records(spark, tables_dir), R.filter_range("age", 18, 60))


def range_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The range rule's rejects, written as their own table and read back."""
    target = run_folder(spark, "range_rejects")
    range_rejects(_records(spark, tables_dir), "age", 18, 60).write.parquet(target)
    return spark.read.parquet(target)


def drop_sensitive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_rule(_records(spark, tables_dir), R.drop_sensitive("spam"))


def replace_sensitive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_rule(_records(spark, tables_dir), R.replace_sensitive("spam", "#"))


def mask_id_card_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_rule(_records(spark, tables_dir), R.mask_id_card("id_card"))


def mask_phone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_rule(_records(spark, tables_dir), R.mask_phone("phone"))


def reformat_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_rule(_records(spark, tables_dir), R.reformat_date("joined", "yyyy-MM-dd", "yyyy/MM/dd"))


LINES_PER_BLOCK = 1000


def write_in_order(ranked: DataFrame, target: str) -> None:
    """Writes each ``line`` to one text file in the order of ``rank`` (1, 2, ...).

    One task writes the file, as one file asks for.  It gets blocks of joined
    lines, which are smaller than as many rows."""
    block = F.floor((F.col("rank") - 1) / LINES_PER_BLOCK).alias("block")
    lines = F.sort_array(F.collect_list(F.struct("rank", "line")))["line"]
    blocks = ranked.groupBy(block).agg(F.array_join(lines, "\n", "").alias("value"))
    blocks.orderBy("block").select("value").coalesce(1).write.text(target)


def trim_sort_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed lines with their text-order rank; also writes them as one
    sorted file, as the rules' sorted-output option does."""
    lines = register_lines(spark, tables_dir).select(edge_trim("line").alias("line"))
    ranked = reliable_checkpoint(with_positions(lines, ["line"]).select("rank", "line"))
    write_in_order(ranked, run_folder(spark, "trim_sort_rows"))
    return ranked


def write_delimited_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the register's records back as lines and return what was written."""
    records = _records(spark, tables_dir)
    target = run_folder(spark, "write_delimited")
    write_delimited(records, target, DELIM, PERSON_FIELDS, "extra")
    return spark.read.text(target).withColumnRenamed("value", "line")


def clean_person_register_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = clean_register_job(spark, register_lines(spark, tables_dir), run_folder(spark, "clean_person_register"))
    return read_cleaned(spark, out["cleaned"])


def clean_person_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = clean_register_job(spark, register_lines(spark, tables_dir), run_folder(spark, "clean_person_register"))
    return spark.read.parquet(out["report"])


def person_birth_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return birth_consistency(_records(spark, tables_dir))


def phone_prefix_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phone_prefix_counts(_records(spark, tables_dir))


def id_region_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return id_region_counts(_records(spark, tables_dir))


def person_record_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_links(_records(spark, tables_dir))


def person_record_links_shared_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links over the merged registers of several branches, in which people
    recur under different ids and phones pass from one to the next."""
    return record_links(register_records(table(spark, tables_dir, "merged_lines")))


def leftover_personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What masking has left in the cleaned register."""
    return leftover_numbers(clean_person_register_job(spark, tables_dir))
