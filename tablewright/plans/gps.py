"""Vehicle position reports: normalisation, cleaning and fleet analytics.

``gps_reports`` is the largest table and it is skewed: one vehicle sends about
a tenth of all rows.  Everything here is therefore built from aggregates with
map-side partial aggregation (skew-safe), equi-joins left to Catalyst and AQE
(broadcast only below the size threshold Catalyst checks; skewed partitions
split at run time), and ordered per-vehicle work through the bucketed helpers
of :mod:`tablewright.operators.sequence`, never a window over one vehicle.

Shared definitions:

* *plate*: ``vehicleno`` with U+0000..U+0020 removed at both ends;
* *event_time*: the device time parsed from its text forms;
* *valid reports*: rows with a non-empty plate and an event_time, counted once
  when equal in every column after the plate trim;
* *positioned*: the coordinate status is ``ok``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import degrees, distance_km, grid_cell, position_status, usable_position
from ..functions.patterns import MOBILE_PATTERN, matches
from ..functions.text import ascii_upper, edge_trim
from ..functions.times import device_time, format_device_time, load_day
from ..operators.sequence import running_count, time_bucket, with_previous
from ..operators.topk import top_with_ties
from ..session import exists, reliable_checkpoint, run_folder, scratch_tables
from ..sources.tables import table

GPS_COLUMNS = [
    "vehicleno", "vehiclecolor", "lon", "lat", "speed", "recordspeed", "mile",
    "recevicetime", "heigh", "direction", "state", "alarm", "mmlon", "dt",
]
OTHER_COLUMNS = [c for c in GPS_COLUMNS if c != "vehicleno"]

# Plausible speeds in km/h: the range kept by the cleaning job and used by the
# speed statistics.
SPEED_MIN, SPEED_MAX = 0, 220
SPEEDING_OVER = 120

# Gaps, in seconds, that split trips and report signal loss; shortest stop.
TRIP_GAP_SECONDS = 1800
SIGNAL_GAP_SECONDS = 600
MIN_STOP_SECONDS = 300


def seconds_between(start: str | Column, end: str | Column) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e)


def plausible_speed(c: str = "speed") -> Column:
    return F.col(c).between(SPEED_MIN, SPEED_MAX)


def has_alarm() -> Column:
    return F.col("alarm").isNotNull() & (F.col("alarm") != 0)


# Shared definitions ----------------------------------------------------------------


def normalized(raw: DataFrame) -> DataFrame:
    """All columns plus plate, event_time, load_day and late_days."""
    return (
        raw.withColumn("plate", edge_trim("vehicleno"))
        .withColumn("event_time", device_time("recevicetime"))
        .withColumn("load_day", load_day("dt"))
        .withColumn("late_days", F.datediff(F.col("load_day"), F.to_date("event_time")).cast("int"))
    )


def valid_reports(raw: DataFrame) -> DataFrame:
    """Valid reports: plate, the 13 other columns, event_time and late_days.

    Rows are de-duplicated before the device time is parsed: the parse depends
    only on ``recevicetime``, which is part of the key, so it runs once per
    distinct row and after the shuffle, spread over all its partitions.  The
    shuffle hashes the whole key, so a hot vehicle spreads over all tasks; it
    replaces the de-duplication's own exchange (re-sent rows are a few percent,
    so a map-side combine would save little)."""
    plate = edge_trim("vehicleno")
    distinct = (
        raw.select(plate.alias("plate"), *OTHER_COLUMNS)
        .filter(F.col("plate").isNotNull() & (F.col("plate") != ""))
        .repartition("plate", *OTHER_COLUMNS)
        .dropDuplicates(["plate", *OTHER_COLUMNS])
    )
    return (
        distinct.withColumn("event_time", device_time("recevicetime"))
        .filter(F.col("event_time").isNotNull())
        .withColumn("late_days", F.datediff(load_day("dt"), F.to_date("event_time")).cast("int"))
    )


def distinct_readings(raw: DataFrame, *cols: str) -> DataFrame:
    """The distinct plate, event_time and ``cols`` of the valid reports, for
    results that repeats cannot change: only these columns are shuffled."""
    plate = edge_trim("vehicleno")
    narrow = raw.select(plate.alias("plate"), "recevicetime", *cols).filter(F.col("plate") != "").distinct()
    timed = narrow.select("plate", device_time("recevicetime").alias("event_time"), *cols)
    return timed.filter(F.col("event_time").isNotNull())


def positioned(df: DataFrame) -> Column:
    return usable_position(df["lon"], df["lat"])


def reporting_plates(raw: DataFrame) -> DataFrame:
    """Non-empty trimmed plates of every row (repeats kept), with dt."""
    return raw.select(edge_trim("vehicleno").alias("plate"), "dt").filter(F.col("plate") != "")


# Row-level views --------------------------------------------------------------------


def normalize_report_time(raw: DataFrame) -> DataFrame:
    return normalized(raw).select("plate", "recevicetime", "event_time", "dt", "load_day", "late_days")


def parse_coordinates(raw: DataFrame) -> DataFrame:
    return raw.select(
        edge_trim("vehicleno").alias("plate"),
        "lon",
        "lat",
        degrees("lon").alias("lon_deg"),
        degrees("lat").alias("lat_deg"),
        position_status(F.col("lon"), F.col("lat")).alias("status"),
    )


# Aggregates --------------------------------------------------------------------------


def _mile_span() -> Column:
    moving = F.when(F.col("mile") > 0, F.col("mile"))
    return (F.max(moving) - F.min(moving)).cast("decimal(12,2)")


def _max_plausible_speed() -> Column:
    return F.max(F.when(plausible_speed(), F.col("speed")))


def vehicle_daily_summary(raw: DataFrame) -> DataFrame:
    v = valid_reports(raw)
    return v.groupBy("plate", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        _mile_span().alias("distance_km"),
        _max_plausible_speed().alias("max_speed"),
        F.avg(F.when(plausible_speed(), F.col("speed").cast("double"))).alias("avg_speed"),
        F.count_if(has_alarm()).alias("alarm_reports"),
    )


def latest_position(raw: DataFrame) -> DataFrame:
    """Each plate's positioned report with the greatest event_time; ties go to
    the greatest dt, then speed, then mile (NULL lowest)."""
    v = distinct_readings(raw, "dt", "speed", "mile", "lon", "lat")
    v = v.filter(positioned(v))
    best = F.max(
        F.struct(
            "event_time", "dt", "speed", "mile",
            degrees("lon").alias("lon_deg"), degrees("lat").alias("lat_deg"),
        )
    )
    return v.groupBy("plate").agg(best.alias("b")).select(
        "plate", "b.event_time", "b.lon_deg", "b.lat_deg", "b.speed", "b.mile", "b.dt"
    )


def alarm_state_rollup(raw: DataFrame) -> DataFrame:
    v = valid_reports(raw)
    g = v.rollup("alarm", "state").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("plate").alias("vehicles"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "pair").when(F.col("_gid") == 1, "alarm").otherwise("total")
    return g.select(level.alias("level"), "alarm", "state", "reports", "vehicles")


def grid_density(raw: DataFrame) -> DataFrame:
    v = valid_reports(raw)
    v = v.filter(positioned(v))
    return v.groupBy(
        F.to_date("event_time").alias("day"),
        grid_cell("lon").alias("cell_lon"),
        grid_cell("lat").alias("cell_lat"),
    ).agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("plate").alias("vehicles"))


def daily_active_vehicles(raw: DataFrame) -> DataFrame:
    v = valid_reports(raw)
    per = v.groupBy(F.to_date("event_time").alias("day"), "plate").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("day").agg(F.count(F.lit(1)).alias("vehicles"), F.sum("n").alias("reports"))


# Relative standard error of the sketch is about 1.04 / sqrt(2^lg_k).
HLL_LG_K = 14


def hourly_active_vehicles_approx(raw: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct plates per hour from mergeable HLL sketches (exact for small
    hours, well under 2% error for large ones)."""
    v = valid_reports(raw)
    return v.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("plate", lg_k)).alias("vehicles_est"),
        F.count(F.lit(1)).alias("reports"),
    ).select(F.col("hour").cast("timestamp_ntz").alias("hour"), "vehicles_est", "reports")


# Rank error of the quantile sketch is 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def speed_quantiles_approx(raw: DataFrame) -> DataFrame:
    v = valid_reports(raw).filter((F.col("speed") > 0) & (F.col("speed") <= SPEED_MAX))
    return v.groupBy("vehiclecolor").agg(
        F.count(F.lit(1)).alias("reports"),
        F.percentile_approx("speed", [0.5, 0.95], QUANTILE_ACCURACY).alias("_q"),
    ).select("vehiclecolor", "reports", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def color_speed_stats(raw: DataFrame) -> DataFrame:
    v = valid_reports(raw)
    speed = F.when(plausible_speed(), F.col("speed").cast("double"))
    return v.groupBy("vehiclecolor").agg(
        F.count_distinct("plate").alias("vehicles"),
        F.count(F.lit(1)).alias("reports"),
        F.avg(speed).alias("avg_speed"),
        F.stddev_samp(speed).alias("stddev_speed"),
        (F.count_if(has_alarm()) / F.count(F.lit(1))).alias("alarm_rate"),
    )


def conflicting_reports(raw: DataFrame) -> DataFrame:
    v = valid_reports(raw)
    body = [c for c in OTHER_COLUMNS if c != "dt"]
    return (
        v.groupBy("plate", "event_time")
        .agg(
            F.count_distinct(F.struct(*body)).alias("versions"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.col("versions") >= 2)
    )


def duplicate_report_rate(raw: DataFrame) -> DataFrame:
    copies = raw.groupBy(*GPS_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        copies.groupBy("dt")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("duplicates", F.col("rows") - F.col("distinct_rows"))
        .withColumn("rate", F.col("duplicates") / F.col("rows"))
    )


def late_reports(raw: DataFrame) -> DataFrame:
    n = normalized(raw)
    plate = F.when(F.col("plate") != "", F.col("plate"))
    return n.groupBy("dt", "late_days").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(plate).alias("vehicles")
    )


def top_speed_vehicles(raw: DataFrame, k: int = 10) -> DataFrame:
    v = valid_reports(raw).filter(plausible_speed())
    per = v.groupBy("plate").agg(F.max("speed").alias("max_speed"), F.count(F.lit(1)).alias("reports"))
    return top_with_ties(per, "max_speed", k).select("plate", "max_speed", "rank", "reports")


def vehicle_report_share(raw: DataFrame, k: int = 20) -> DataFrame:
    total = raw.agg(F.count(F.lit(1))).scalar()
    per = reporting_plates(raw).groupBy("plate").agg(F.count(F.lit(1)).alias("rows"))
    return top_with_ties(per, "rows", k).select(
        "plate", "rows", (F.col("rows") / total).alias("share"), "rank"
    )


# Owners ------------------------------------------------------------------------------


def registered_plates(owners: DataFrame) -> DataFrame:
    return owners.select(edge_trim("vehicleno").alias("plate")).distinct()


def vehicles_without_owner(raw: DataFrame, owners: DataFrame) -> DataFrame:
    per = reporting_plates(raw).groupBy("plate").agg(
        F.count(F.lit(1)).alias("reports"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
    )
    return per.join(registered_plates(owners), "plate", "left_anti")


def owners_without_reports(raw: DataFrame, owners: DataFrame) -> DataFrame:
    seen = reporting_plates(raw).select("plate").distinct()
    return (
        owners.withColumn("plate", edge_trim("vehicleno"))
        .join(seen, "plate", "left_anti")
        .select("owner_id", "vehicleno")
    )


def plate_registration_conflicts(owners: DataFrame) -> DataFrame:
    o = owners.withColumn("plate", ascii_upper(edge_trim("vehicleno")))
    counts = o.groupBy("plate").agg(F.count(F.lit(1)).alias("registrations")).filter("registrations >= 2")
    return o.join(counts, "plate").select("plate", "owner_id", "vehicleno", "registrations")


def speeding_reports(raw: DataFrame, owners: DataFrame) -> DataFrame:
    v = valid_reports(raw).filter((F.col("speed") > SPEEDING_OVER) & (F.col("speed") <= SPEED_MAX))
    o = owners.select(
        edge_trim("vehicleno").alias("plate"),
        "owner_id",
        "owner_name",
        F.when(matches("owner_phone", MOBILE_PATTERN), F.lit("*"))
        .otherwise(F.col("owner_phone"))
        .alias("owner_phone_masked"),
    )
    return v.select("plate", "event_time", "speed").join(o, "plate", "left")


# Ordered per-vehicle work ----------------------------------------------------------------


def _ordered_input(raw: DataFrame, *cols: str) -> DataFrame:
    """The valid reports' columns an ordered job needs, written once to the
    shared checkpoint folder.  The bucketed helpers read their input in several
    branches (rows, per-bucket summaries, offsets); reading a narrow
    checkpoint there is cheaper than repeating the de-duplication in each."""
    return reliable_checkpoint(valid_reports(raw).select("plate", *cols))


def signal_gaps(raw: DataFrame) -> DataFrame:
    times = reliable_checkpoint(distinct_readings(raw).distinct())
    p = with_previous(times, "plate", ["event_time"], ["event_time"], time_bucket("event_time"))
    gap = seconds_between("prev_event_time", "event_time")
    return p.filter(gap > SIGNAL_GAP_SECONDS).select(
        "plate",
        F.col("prev_event_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def impossible_moves(raw: DataFrame) -> DataFrame:
    """Plates seen in two places too far apart to drive in the time between:
    cloned plates or faulty positions.  Each time with a usable position is
    compared with the plate's next one, by the closest pair of positions."""
    places = reliable_checkpoint(
        distinct_readings(raw.filter(positioned(raw)), "lon", "lat")
        .select("plate", "event_time", degrees("lon").alias("lon"), degrees("lat").alias("lat"))
        .distinct()
    )
    times = places.select("plate", "event_time").distinct()
    steps = with_previous(times, "plate", ["event_time"], ["event_time"], time_bucket("event_time")).select(
        "plate", F.col("prev_event_time").alias("from_time"), F.col("event_time").alias("to_time")
    )
    start = places.select("plate", F.col("event_time").alias("from_time"), F.struct("lon", "lat").alias("a"))
    end = places.select("plate", F.col("event_time").alias("to_time"), F.struct("lon", "lat").alias("b"))
    moves = steps.join(start, ["plate", "from_time"]).join(end, ["plate", "to_time"])
    km = distance_km(F.col("a.lon"), F.col("a.lat"), F.col("b.lon"), F.col("b.lat"))
    speed = F.col("distance_km") * 3600 / seconds_between("from_time", "to_time")
    return (
        moves.groupBy("plate", "from_time", "to_time")
        .agg(F.min(km).alias("distance_km"))
        .withColumn("speed_kmh", speed)
        .filter(F.col("speed_kmh") > SPEED_MAX)
    )


def vehicle_trips(raw: DataFrame) -> DataFrame:
    v = _ordered_input(raw, "event_time", "mile", "speed")
    p = with_previous(v, "plate", ["event_time"], ["event_time"], time_bucket("event_time"))
    p = p.withColumn(
        "_start",
        F.col("prev_event_time").isNull()
        | (seconds_between("prev_event_time", "event_time") > TRIP_GAP_SECONDS),
    )
    p = running_count(p, "plate", ["event_time"], "_start", name="trip_no")
    return p.groupBy("plate", F.col("trip_no").cast("int").alias("trip_no")).agg(
        F.min("event_time").alias("trip_start"),
        F.max("event_time").alias("trip_end"),
        F.count(F.lit(1)).alias("reports"),
        _mile_span().alias("distance_km"),
        _max_plausible_speed().alias("max_speed"),
    )


def stop_events(raw: DataFrame) -> DataFrame:
    v = _ordered_input(raw, "event_time", "speed").filter(F.col("speed").isNotNull())
    order = ["event_time", "speed"]
    p = with_previous(v, "plate", order, ["speed"], time_bucket("event_time"))
    zero = F.col("speed") == 0
    p = p.withColumn("_start", zero & (F.col("prev_speed").isNull() | (F.col("prev_speed") != 0)))
    p = running_count(p, "plate", order, "_start", name="_run")
    stops = p.filter(zero).groupBy("plate", "_run").agg(
        F.min("event_time").alias("stop_start"),
        F.max("event_time").alias("stop_end"),
        F.count(F.lit(1)).alias("reports"),
    )
    seconds = seconds_between("stop_start", "stop_end")
    return stops.filter(seconds >= MIN_STOP_SECONDS).select(
        "plate", "stop_start", "stop_end", seconds.alias("stop_seconds"), "reports"
    )


def mileage_regressions(raw: DataFrame) -> DataFrame:
    v = reliable_checkpoint(distinct_readings(raw.filter(F.col("mile").isNotNull()), "mile"))
    p = with_previous(v, "plate", ["event_time", "mile"], ["mile"], time_bucket("event_time"))
    return p.filter(F.col("mile") < F.col("prev_mile")).select(
        "plate",
        "event_time",
        "prev_mile",
        "mile",
        (F.col("prev_mile") - F.col("mile")).cast("decimal(12,2)").alias("drop_km"),
    )


def vehicles_lost_next_day(raw: DataFrame) -> DataFrame:
    days = reliable_checkpoint(
        distinct_readings(raw).groupBy("plate", F.to_date("event_time").alias("day")).agg(F.max("event_time").alias("last_seen"))
    )
    following = F.lead("day").over(Window.partitionBy("plate").orderBy("day"))
    lost = F.coalesce(following > F.date_add("day", 1), F.lit(True))
    return (
        days.withColumn("_lost", lost)
        .filter(F.col("_lost") & (F.col("day") < days.agg(F.max("day")).scalar()))
        .drop("_lost")
    )


# The cleaning job ------------------------------------------------------------------------

CLEAN_STEPS = ["empty_plate", "dedup", "position", "speed_range", "time_format"]


# Reports that are equal but for the form of their time are equal in these.
PLACE_COLUMNS = ["dt", "vehicleno", "mile", "lon", "lat", "speed", "direction"]


def judged_reports(raw: DataFrame) -> DataFrame:
    """What the cleaning chain makes of every distinct report.

    The columns of ``raw`` after step 5; ``outcome``: NULL for reports that are
    kept, ``position`` for those that step 3 drops, and for rejects of step 4
    their reason; ``reports``: how many distinct reports became equal in step 5,
    where two time forms of one report do; ``timed``: how many of them had a time.

    One shuffle serves both de-duplications, since it leaves the time out.  It
    sorts into ranges, so each task holds a run of few load days, which suits
    tables partitioned by day, and a hot vehicle's day is split between tasks.
    """
    trimmed = raw.select(*GPS_COLUMNS).withColumn("vehicleno", edge_trim("vehicleno")).filter(F.col("vehicleno") != "")
    distinct = trimmed.repartitionByRange(*PLACE_COLUMNS).dropDuplicates(GPS_COLUMNS)
    speed = (
        F.when(F.col("speed").isNull(), "missing")
        .when(F.col("speed") < SPEED_MIN, "below")
        .when(F.col("speed") > SPEED_MAX, "above")
    )
    judged = distinct.withColumn("outcome", F.when(positioned(distinct), speed).otherwise("position"))
    timed = judged.withColumn("_time", F.when(F.col("outcome").isNull(), device_time("recevicetime")))
    printed = timed.withColumn("recevicetime", F.coalesce(format_device_time("_time"), "recevicetime"))
    return printed.groupBy(*GPS_COLUMNS, "outcome").agg(
        F.count(F.lit(1)).alias("reports"), F.count("_time").alias("timed")
    )


def clean_frames(raw: DataFrame, judged: DataFrame | None = None) -> dict[str, DataFrame]:
    """The results of the position cleaning chain, all lazy: ``cleaned`` (after
    step 5) and ``rejects`` (the side output of step 4).  ``judged`` is computed
    unless it is given."""
    if judged is None:
        judged = judged_reports(raw)
    return {
        "cleaned": judged.filter("outcome IS NULL").select(*GPS_COLUMNS),
        "rejects": judged.filter("outcome != 'position'").select(*GPS_COLUMNS, F.col("outcome").alias("reason")),
    }


def clean_report(raw: DataFrame, judged: DataFrame | None = None) -> DataFrame:
    """Rows in, rows out and rows touched by each of the five steps, computed
    from one aggregate over the input and one over the judged reports."""
    plate = edge_trim("vehicleno")
    before = raw.agg(
        F.struct(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(plate.isNotNull() & (plate != "")).alias("plated"),
        ).alias("s")
    ).select("s").scalar()
    kept = F.col("outcome").isNull()

    def reports(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("reports"))), F.lit(0))

    after = (judged_reports(raw) if judged is None else judged).agg(
        F.struct(
            reports(F.lit(True)).alias("distinct"),
            reports(kept | (F.col("outcome") != "position")).alias("positioned"),
            reports(kept).alias("kept"),
            F.coalesce(F.sum("timed"), F.lit(0)).alias("retimed"),
            F.count_if(kept).alias("cleaned"),
        ).alias("s")
    ).select("s").scalar()
    ins = [before["rows"], before["plated"], after["distinct"], after["positioned"], after["kept"]]
    outs = ins[1:] + [after["cleaned"]]
    rows = []
    for i, name in enumerate(CLEAN_STEPS):
        touched = after["retimed"] if name == "time_format" else ins[i] - outs[i]
        rows.append(
            F.struct(
                F.lit(i + 1).alias("step"),
                F.lit(name).alias("name"),
                ins[i].cast("bigint").alias("rows_in"),
                outs[i].cast("bigint").alias("rows_out"),
                touched.cast("bigint").alias("touched"),
            )
        )
    return raw.sparkSession.range(1).select(F.inline(F.array(*rows)))


def _replace_days(rows: DataFrame, target: str, days: list[str]) -> None:
    """Writes ``rows`` partitioned by dt.  All of ``days`` are replaced, also
    those that have no rows now; other days stay as they are."""
    spark = rows.sparkSession
    old = {day for day in days if exists(spark, f"{target}/dt={day}")}
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(target)
    for day in old - {r["dt"] for r in (rows.select("dt").distinct().collect() if old else [])}:
        spark.createDataFrame([], rows.drop("dt").schema).write.mode("overwrite").parquet(f"{target}/dt={day}")


def clean_gps_job(raw: DataFrame, out_root: str) -> dict[str, str]:
    """Writes the cleaned table, the speed rejects and the report.  The judged
    reports are stored once and serve all three."""
    paths = {"cleaned": f"{out_root}/cleaned", "rejects": f"{out_root}/rejects", "report": f"{out_root}/report"}
    days = [r["dt"] for r in raw.select("dt").distinct().collect()]
    with scratch_tables(raw.sparkSession, "judged-reports") as scratch:
        judged = scratch.store(judged_reports(raw), "rows")
        frames = clean_frames(raw, judged)
        _replace_days(frames["cleaned"], paths["cleaned"], days)
        _replace_days(frames["rejects"], paths["rejects"], days)
        clean_report(raw, judged).write.mode("overwrite").parquet(paths["report"])
    return paths


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written partitioned by dt back with its original schema."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


# Jobs of (spark, tables_dir) ----------------------------------------------------------------


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "gps_reports")


def _owners(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "vehicle_owners")


def normalize_report_time_job(spark, d):
    return normalize_report_time(_raw(spark, d))


def parse_coordinates_job(spark, d):
    return parse_coordinates(_raw(spark, d))


def vehicle_daily_summary_job(spark, d):
    return vehicle_daily_summary(_raw(spark, d))


def latest_position_job(spark, d):
    return latest_position(_raw(spark, d))


def signal_gaps_job(spark, d):
    return signal_gaps(_raw(spark, d))


def impossible_moves_job(spark, d):
    return impossible_moves(_raw(spark, d))


def vehicle_trips_job(spark, d):
    return vehicle_trips(_raw(spark, d))


def stop_events_job(spark, d):
    return stop_events(_raw(spark, d))


def speeding_reports_job(spark, d):
    return speeding_reports(_raw(spark, d), _owners(spark, d))


def top_speed_vehicles_job(spark, d):
    return top_speed_vehicles(_raw(spark, d))


def alarm_state_rollup_job(spark, d):
    return alarm_state_rollup(_raw(spark, d))


def grid_density_job(spark, d):
    return grid_density(_raw(spark, d))


def vehicles_without_owner_job(spark, d):
    return vehicles_without_owner(_raw(spark, d), _owners(spark, d))


def owners_without_reports_job(spark, d):
    return owners_without_reports(_raw(spark, d), _owners(spark, d))


def plate_registration_conflicts_job(spark, d):
    return plate_registration_conflicts(_owners(spark, d))


def conflicting_reports_job(spark, d):
    return conflicting_reports(_raw(spark, d))


def duplicate_report_rate_job(spark, d):
    return duplicate_report_rate(_raw(spark, d))


def late_reports_job(spark, d):
    return late_reports(_raw(spark, d))


def mileage_regressions_job(spark, d):
    return mileage_regressions(_raw(spark, d))


def daily_active_vehicles_job(spark, d):
    return daily_active_vehicles(_raw(spark, d))


def hourly_active_vehicles_approx_job(spark, d):
    return hourly_active_vehicles_approx(_raw(spark, d))


def speed_quantiles_approx_job(spark, d):
    return speed_quantiles_approx(_raw(spark, d))


def vehicles_lost_next_day_job(spark, d):
    return vehicles_lost_next_day(_raw(spark, d))


def vehicle_report_share_job(spark, d):
    return vehicle_report_share(_raw(spark, d))


def color_speed_stats_job(spark, d):
    return color_speed_stats(_raw(spark, d))


def clean_gps_reports_job(spark, d):
    raw = _raw(spark, d)
    paths = clean_gps_job(raw, run_folder(spark, "clean_gps_reports"))
    return read_partitioned(spark, paths["cleaned"], raw.schema)


def gps_range_rejects_job(spark, d):
    raw = _raw(spark, d)
    paths = clean_gps_job(raw, run_folder(spark, "clean_gps_reports"))
    schema = clean_frames(raw)["rejects"].schema
    return read_partitioned(spark, paths["rejects"], schema)


def gps_clean_report_job(spark, d):
    return clean_report(_raw(spark, d))
