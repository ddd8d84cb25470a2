"""Reference SQL for DuckDB: each query restated plainly over the raw tables.

These are independent statements of what the Spark jobs compute, written in
DuckDB's dialect without any of the jobs' machinery (no bucketed windows, no
flags, no sketches), and used by the tests to check the jobs.  Each constant
is named for the query it restates; tables are DuckDB views named after the
tables.  Shared definitions are spelled out by the helpers below.
"""

from __future__ import annotations

# Text helpers ---------------------------------------------------------------------------

_EDGE = r"[\x00-\x20]"


def _ltrim(x: str) -> str:
    return f"regexp_replace({x}, '^{_EDGE}+', '')"


def _rtrim(x: str) -> str:
    return f"regexp_replace({x}, '{_EDGE}+$', '')"


def _trim(x: str) -> str:
    return _rtrim(_ltrim(x))


def _int32(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


ID_CARD_RE = "[1-9][0-9]{5}(1[89]|[23][0-9])[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])[0-9]{3}[0-9Xx]"
MOBILE_RE = "1[34578][0-9]{9}"


def _full(x: str, pattern: str) -> str:
    return f"coalesce(regexp_full_match({x}, '{pattern}'), false)"


# Person register -------------------------------------------------------------------------

FIELDS = ["id", "name", "age", "gender", "phone", "id_card", "joined", "note"]
RECORD = FIELDS + ["extra"]

_SPLIT = (
    "parts AS (SELECT CASE WHEN line = '' THEN [''] ELSE string_split(line, ',') END AS f "
    "FROM person_lines)"
)
_RECORDS = (
    "records AS (SELECT "
    + ", ".join(f"nullif(f[{i + 1}], '\\N') AS {n}" for i, n in enumerate(FIELDS))
    + ", CASE WHEN len(f) > 8 THEN array_to_string(f[9:], ',') END AS extra, len(f) AS n_fields FROM parts)"
)


def _trimmed_record(src: str) -> str:
    """SELECT list edge-trimming a record (start of id, end of last non-NULL)."""
    cols = []
    for i, n in enumerate(RECORD):
        later = " AND ".join(f"{m} IS NULL" for m in RECORD[i + 1 :]) or "true"
        v = _ltrim(n) if i == 0 else n
        cols.append(f"CASE WHEN {later} THEN {_rtrim(v)} ELSE {v} END AS {n}")
    return f"SELECT {', '.join(cols)} FROM {src}"


_BASE = f"WITH {_SPLIT}, {_RECORDS}"
_DISTINCT = f"{_BASE}, d AS (SELECT DISTINCT * FROM ({_trimmed_record('records')}))"
_COLS = ", ".join(RECORD)

READ_DELIMITED = f"{_BASE} SELECT {_COLS}, CAST(n_fields AS INTEGER) AS n_fields FROM records"

MAX_FIELD_COUNT = (
    f"WITH {_SPLIT} SELECT CAST(max(len(f)) AS INTEGER) AS max_fields, "
    "CAST(min(len(f)) AS INTEGER) AS min_fields, CAST(count(*) AS BIGINT) AS lines FROM parts"
)

DEDUP_ROWS = (
    f"{_DISTINCT} SELECT {_COLS}, CAST((SELECT count(*) FROM records) - (SELECT count(*) FROM d) AS BIGINT)"
    " AS removed FROM d"
)

DROP_MISSING = (
    f"{_BASE}, kept AS (SELECT * FROM records WHERE name IS NOT NULL AND name NOT IN ('', 'NULL')) "
    f"SELECT *, CAST((SELECT count(*) FROM records) - (SELECT count(*) FROM kept) AS BIGINT) AS dropped "
    f"FROM ({_trimmed_record('kept')})"
)

_FILL_HIT = "(name IS NULL OR name IN ('', 'null', 'NULL'))"
FILL_MISSING = (
    f"{_BASE} SELECT id, CASE WHEN {_FILL_HIT} THEN 'unknown' ELSE name END AS name, "
    + ", ".join(RECORD[2:])
    + f", CAST((SELECT count(*) FROM records WHERE {_FILL_HIT}) AS BIGINT) AS filled FROM records"
)

_AGE = _int32("age")
FILTER_RANGE = (
    f"{_BASE}, kept AS (SELECT * FROM records WHERE {_AGE} BETWEEN 18 AND 60) "
    f"SELECT DISTINCT *, CAST((SELECT count(*) FROM records WHERE {_AGE} IS NULL OR {_AGE} BETWEEN 18 AND 60)"
    f" AS BIGINT) AS counter FROM ({_trimmed_record('kept')})"
)

RANGE_REJECTS = (
    f"{_BASE}, rej AS (SELECT * FROM records WHERE {_AGE} IS NULL OR {_AGE} NOT BETWEEN 18 AND 60), "
    f"t AS ({_trimmed_record('rej')}) SELECT DISTINCT *, CASE WHEN {_AGE} IS NULL THEN 'not_numeric' "
    f"WHEN {_AGE} < 18 THEN 'below' ELSE 'above' END AS reason FROM t"
)


def _any_eq(word: str) -> str:
    return "(" + " OR ".join(f"coalesce({c} = '{word}', false)" for c in RECORD) + ")"


DROP_SENSITIVE = (
    f"{_BASE} SELECT {_COLS}, CAST((SELECT count(*) FROM records WHERE {_any_eq('spam')}) AS BIGINT) AS dropped "
    f"FROM records WHERE NOT {_any_eq('spam')}"
)

REPLACE_SENSITIVE = (
    f"{_BASE} SELECT "
    + ", ".join(f"CASE WHEN {_any_eq('spam')} THEN replace({c}, 'spam', '#') ELSE {c} END AS {c}" for c in RECORD)
    + f", CAST((SELECT count(*) FROM records WHERE {_any_eq('spam')}) AS BIGINT) AS triggered FROM records"
)


def _mask(key: str, pattern: str) -> str:
    hit = _full(key, pattern)
    return (
        f"{_BASE} SELECT "
        + ", ".join(f"CASE WHEN {hit} THEN replace({c}, {key}, '*') ELSE {c} END AS {c}" for c in RECORD)
        + f", CAST((SELECT count(*) FROM records WHERE {hit}) AS BIGINT) AS masked FROM records"
    )


MASK_ID_CARD = _mask("id_card", ID_CARD_RE)
MASK_PHONE = _mask("phone", MOBILE_RE)

_YMD = "'^([0-9]{4})-([0-9]{1,4})-([0-9]{1,4})'"
_LENIENT = (
    f"(CASE WHEN regexp_matches(joined, {_YMD}) THEN strftime(make_date("
    f"CAST(regexp_extract(joined, {_YMD}, 1) AS INTEGER), 1, 1) "
    f"+ to_months(CAST(regexp_extract(joined, {_YMD}, 2) AS INTEGER) - 1) "
    f"+ to_days(CAST(regexp_extract(joined, {_YMD}, 3) AS INTEGER) - 1), '%Y/%m/%d') END)"
)
REFORMAT_DATE = (
    f"{_BASE} SELECT id, name, age, gender, phone, id_card, coalesce({_LENIENT}, joined) AS joined, note, extra, "
    f"CAST((SELECT count(*) FROM records WHERE {_LENIENT} IS NOT NULL) AS BIGINT) AS parsed FROM records"
)

TRIM_SORT_ROWS = (
    f"SELECT CAST(row_number() OVER (ORDER BY l) AS BIGINT) AS rank, l AS line "
    f"FROM (SELECT {_trim('line')} AS l FROM person_lines)"
)

WRITE_DELIMITED = (
    f"{_BASE} SELECT concat_ws(',', "
    + ", ".join(f"coalesce({c}, '\\N')" for c in FIELDS)
    + ") || CASE WHEN extra IS NULL THEN '' ELSE ',' || extra END AS line FROM records"
)

PERSON_BIRTH_CONSISTENCY = (
    f"{_DISTINCT}, c AS (SELECT id, id_card, age, CAST(substr(id_card, 7, 4) AS INTEGER) AS birth_year, "
    f"{_int32('age')} AS a FROM d WHERE {_full('id_card', ID_CARD_RE)} AND {_int32('age')} IS NOT NULL) "
    "SELECT id, id_card, age, birth_year, 2016 - birth_year AS expected_age FROM c "
    "WHERE abs(a - (2016 - birth_year)) > 1"
)

PHONE_PREFIX_COUNTS = (
    f"{_DISTINCT}, c AS (SELECT CASE WHEN {_full('phone', MOBILE_RE)} THEN 'mobile' "
    f"WHEN {_full('phone', '1[69][0-9]{9}')} THEN 'other_mobile' "
    "WHEN phone IS NULL OR phone IN ('', 'NULL', 'null') THEN 'missing' ELSE 'other' END AS phone_class, "
    "phone FROM d) SELECT phone_class, CASE WHEN phone_class IN ('mobile', 'other_mobile') "
    "THEN substr(phone, 1, 3) END AS prefix, CAST(count(*) AS BIGINT) AS records, "
    "count(*) / (SELECT count(*) FROM d) AS share FROM c GROUP BY ALL"
)

ID_REGION_COUNTS = (
    f"{_DISTINCT} SELECT substr(id_card, 1, 2) AS province, CAST(count(*) AS BIGINT) AS records, "
    "CAST(count_if(upper(gender) = 'MALE') AS BIGINT) AS males, "
    "CAST(count_if(upper(gender) = 'FEMALE') AS BIGINT) AS females "
    f"FROM d WHERE {_full('id_card', ID_CARD_RE)} GROUP BY 1"
)

# Position reports -------------------------------------------------------------------------

OTHER = [
    "vehiclecolor", "lon", "lat", "speed", "recordspeed", "mile", "recevicetime",
    "heigh", "direction", "state", "alarm", "mmlon", "dt",
]


def _ts_form(pattern: str, groups: int = 6) -> str:
    parts = [f"CAST(regexp_extract(recevicetime, '{pattern}', {i}) AS INTEGER)" for i in range(1, groups + 1)]
    text = "printf('%04d-%02d-%02d %02d:%02d:%02d', " + ", ".join(parts) + ")"
    return (
        f"CASE WHEN regexp_full_match(recevicetime, '{pattern}') AND {parts[3]} < 24 AND {parts[4]} < 60 "
        f"AND {parts[5]} < 60 THEN TRY_CAST({text} AS TIMESTAMP) END"
    )


EVENT_TIME = (
    "coalesce("
    + _ts_form(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?")
    + ", "
    + _ts_form(r"([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})")
    + ", "
    + _ts_form(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})")
    + ")"
)

_NORM = (
    f"norm AS (SELECT *, {_trim('vehicleno')} AS plate, {EVENT_TIME} AS event_time, "
    "TRY_CAST(strptime(dt, '%Y%m%d') AS DATE) AS load_day FROM gps_reports)"
)
_VALID = (
    f"WITH {_NORM}, valid AS (SELECT DISTINCT plate, {', '.join(OTHER)}, event_time FROM norm "
    "WHERE plate <> '' AND event_time IS NOT NULL)"
)


def _deg(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({t} AS DOUBLE) END)"


def _status(lon: str = "lon", lat: str = "lat") -> str:
    return (
        f"CASE WHEN {lon} IS NULL OR {lat} IS NULL OR {_trim(lon)} = '' OR {_trim(lat)} = '' THEN 'missing' "
        f"WHEN {_deg(lon)} IS NULL OR {_deg(lat)} IS NULL THEN 'not_numeric' "
        f"WHEN {_deg(lon)} = 0 AND {_deg(lat)} = 0 THEN 'zero' "
        f"WHEN {_deg(lon)} NOT BETWEEN 73 AND 136 OR {_deg(lat)} NOT BETWEEN 3 AND 54 THEN 'out_of_range' "
        "ELSE 'ok' END"
    )


NORMALIZE_REPORT_TIME = (
    f"WITH {_NORM} SELECT plate, recevicetime, event_time, dt, load_day, "
    "CAST(load_day - CAST(event_time AS DATE) AS INTEGER) AS late_days FROM norm"
)

PARSE_COORDINATES = (
    f"SELECT {_trim('vehicleno')} AS plate, lon, lat, {_deg('lon')} AS lon_deg, {_deg('lat')} AS lat_deg, "
    f"{_status()} AS status FROM gps_reports"
)

_PLAUSIBLE = "speed BETWEEN 0 AND 220"

VEHICLE_DAILY_SUMMARY = (
    f"{_VALID} SELECT plate, CAST(event_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS reports, "
    "CAST(max(mile) FILTER (WHERE mile > 0) - min(mile) FILTER (WHERE mile > 0) AS DECIMAL(12,2)) AS distance_km, "
    f"max(speed) FILTER (WHERE {_PLAUSIBLE}) AS max_speed, "
    f"avg(CAST(speed AS DOUBLE)) FILTER (WHERE {_PLAUSIBLE}) AS avg_speed, "
    "CAST(count_if(alarm IS NOT NULL AND alarm <> 0) AS BIGINT) AS alarm_reports FROM valid GROUP BY 1, 2"
)

LATEST_POSITION = (
    f"{_VALID}, p AS (SELECT *, row_number() OVER (PARTITION BY plate ORDER BY event_time DESC, dt DESC, "
    f"speed DESC NULLS LAST, mile DESC NULLS LAST) AS rn FROM valid WHERE {_status()} = 'ok') "
    f"SELECT plate, event_time, {_deg('lon')} AS lon_deg, {_deg('lat')} AS lat_deg, speed, mile, dt "
    "FROM p WHERE rn = 1"
)

SIGNAL_GAPS = (
    f"{_VALID}, t AS (SELECT DISTINCT plate, event_time FROM valid), "
    "g AS (SELECT plate, lag(event_time) OVER (PARTITION BY plate ORDER BY event_time) AS gap_start, "
    "event_time AS gap_end FROM t) "
    "SELECT plate, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds "
    "FROM g WHERE epoch(gap_end) - epoch(gap_start) > 600"
)

IMPOSSIBLE_MOVES = (
    f"{_VALID}, p AS (SELECT DISTINCT plate, event_time, radians({_deg('lon')}) AS x, radians({_deg('lat')}) AS y "
    f"FROM valid WHERE {_status()} = 'ok'), t AS (SELECT DISTINCT plate, event_time FROM p), "
    "s AS (SELECT plate, event_time AS from_time, lead(event_time) OVER (PARTITION BY plate ORDER BY event_time) "
    "AS to_time FROM t), d AS (SELECT s.plate, from_time, to_time, min(6371 * 2 * asin(least(1, sqrt("
    "sin((b.y - a.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ** 2)))) AS distance_km FROM s "
    "JOIN p a ON a.plate = s.plate AND a.event_time = from_time "
    "JOIN p b ON b.plate = s.plate AND b.event_time = to_time GROUP BY ALL) "
    "SELECT *, distance_km / ((epoch(to_time) - epoch(from_time)) / 3600) AS speed_kmh FROM d "
    "WHERE distance_km / ((epoch(to_time) - epoch(from_time)) / 3600) > 220"
)

VEHICLE_TRIPS = (
    f"{_VALID}, t AS (SELECT DISTINCT plate, event_time FROM valid), "
    "s AS (SELECT plate, event_time, CASE WHEN lag(event_time) OVER w IS NULL OR "
    "epoch(event_time) - epoch(lag(event_time) OVER w) > 1800 THEN 1 ELSE 0 END AS st FROM t "
    "WINDOW w AS (PARTITION BY plate ORDER BY event_time)), "
    "n AS (SELECT plate, event_time, sum(st) OVER (PARTITION BY plate ORDER BY event_time) AS trip_no FROM s) "
    "SELECT plate, CAST(trip_no AS INTEGER) AS trip_no, min(event_time) AS trip_start, max(event_time) AS trip_end, "
    "CAST(count(*) AS BIGINT) AS reports, "
    "CAST(max(mile) FILTER (WHERE mile > 0) - min(mile) FILTER (WHERE mile > 0) AS DECIMAL(12,2)) AS distance_km, "
    f"max(speed) FILTER (WHERE {_PLAUSIBLE}) AS max_speed "
    "FROM valid JOIN n USING (plate, event_time) GROUP BY plate, trip_no"
)

STOP_EVENTS = (
    f"{_VALID}, o AS (SELECT plate, event_time, speed, "
    "row_number() OVER (PARTITION BY plate ORDER BY event_time, speed) AS rn FROM valid WHERE speed IS NOT NULL), "
    "z AS (SELECT *, rn - row_number() OVER (PARTITION BY plate ORDER BY rn) AS grp FROM o WHERE speed = 0), "
    "r AS (SELECT plate, min(event_time) AS stop_start, max(event_time) AS stop_end, "
    "CAST(count(*) AS BIGINT) AS reports FROM z GROUP BY plate, grp) "
    "SELECT plate, stop_start, stop_end, CAST(epoch(stop_end) - epoch(stop_start) AS BIGINT) AS stop_seconds, "
    "reports FROM r WHERE epoch(stop_end) - epoch(stop_start) >= 300"
)

MILEAGE_REGRESSIONS = (
    f"{_VALID}, m AS (SELECT plate, event_time, mile, "
    "lag(mile) OVER (PARTITION BY plate ORDER BY event_time, mile) AS prev_mile FROM valid WHERE mile IS NOT NULL) "
    "SELECT plate, event_time, prev_mile, mile, CAST(prev_mile - mile AS DECIMAL(12,2)) AS drop_km "
    "FROM m WHERE mile < prev_mile"
)

SPEEDING_REPORTS = (
    f"{_VALID}, o AS (SELECT {_trim('vehicleno')} AS plate, owner_id, owner_name, "
    f"CASE WHEN {_full('owner_phone', MOBILE_RE)} THEN '*' ELSE owner_phone END AS owner_phone_masked "
    "FROM vehicle_owners) SELECT v.plate, v.event_time, v.speed, o.owner_id, o.owner_name, o.owner_phone_masked "
    "FROM valid v LEFT JOIN o ON o.plate = v.plate WHERE v.speed > 120 AND v.speed <= 220"
)

TOP_SPEED_VEHICLES = (
    f"{_VALID}, p AS (SELECT plate, max(speed) AS max_speed, CAST(count(*) AS BIGINT) AS reports FROM valid "
    f"WHERE {_PLAUSIBLE} GROUP BY plate), r AS (SELECT *, CAST(rank() OVER (ORDER BY max_speed DESC) AS INTEGER) "
    "AS rank FROM p) SELECT plate, max_speed, rank, reports FROM r WHERE rank <= 10"
)

ALARM_STATE_ROLLUP = (
    f"{_VALID} SELECT CASE grouping(alarm, state) WHEN 0 THEN 'pair' WHEN 1 THEN 'alarm' ELSE 'total' END "
    "AS level, alarm, state, CAST(count(*) AS BIGINT) AS reports, CAST(count(DISTINCT plate) AS BIGINT) AS vehicles "
    "FROM valid GROUP BY ROLLUP (alarm, state)"
)

GRID_DENSITY = (
    f"{_VALID} SELECT CAST(event_time AS DATE) AS day, "
    f"CAST(floor(CAST({_trim('lon')} AS DECIMAL(38,12)) * 100) AS INTEGER) AS cell_lon, "
    f"CAST(floor(CAST({_trim('lat')} AS DECIMAL(38,12)) * 100) AS INTEGER) AS cell_lat, "
    "CAST(count(*) AS BIGINT) AS reports, CAST(count(DISTINCT plate) AS BIGINT) AS vehicles "
    f"FROM valid WHERE {_status()} = 'ok' GROUP BY 1, 2, 3"
)

_PLATES = f"plates AS (SELECT {_trim('vehicleno')} AS plate, dt FROM gps_reports WHERE {_trim('vehicleno')} <> '')"
_REGISTERED = f"reg AS (SELECT DISTINCT {_trim('vehicleno')} AS plate FROM vehicle_owners)"

VEHICLES_WITHOUT_OWNER = (
    f"WITH {_PLATES}, {_REGISTERED} SELECT plate, CAST(count(*) AS BIGINT) AS reports, min(dt) AS first_dt, "
    "max(dt) AS last_dt FROM plates WHERE plate NOT IN (SELECT plate FROM reg) GROUP BY plate"
)

OWNERS_WITHOUT_REPORTS = (
    f"WITH {_PLATES} SELECT owner_id, vehicleno FROM vehicle_owners "
    f"WHERE {_trim('vehicleno')} NOT IN (SELECT plate FROM plates)"
)

_UPPER = f"translate({_trim('vehicleno')}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
PLATE_REGISTRATION_CONFLICTS = (
    f"WITH o AS (SELECT {_UPPER} AS plate, owner_id, vehicleno FROM vehicle_owners), "
    "c AS (SELECT plate, count(*) AS n FROM o GROUP BY plate HAVING count(*) >= 2) "
    "SELECT o.plate, owner_id, vehicleno, CAST(n AS BIGINT) AS registrations FROM o JOIN c USING (plate)"
)

CONFLICTING_REPORTS = (
    f"{_VALID}, g AS (SELECT plate, event_time, count(*) AS n FROM valid GROUP BY 1, 2), "
    "v AS (SELECT plate, event_time, count(*) AS versions FROM (SELECT DISTINCT plate, event_time, "
    + ", ".join(c for c in OTHER if c != "dt")
    + " FROM valid) GROUP BY 1, 2) SELECT plate, event_time, CAST(versions AS BIGINT) AS versions, "
    "CAST(n AS BIGINT) AS rows FROM g JOIN v USING (plate, event_time) WHERE versions >= 2"
)

DUPLICATE_REPORT_RATE = (
    "WITH a AS (SELECT dt, count(*) AS rows FROM gps_reports GROUP BY dt), "
    "b AS (SELECT dt, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM gps_reports) GROUP BY dt) "
    "SELECT dt, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows, "
    "CAST(rows - distinct_rows AS BIGINT) AS duplicates, (rows - distinct_rows) / rows AS rate "
    "FROM a JOIN b USING (dt)"
)

LATE_REPORTS = (
    f"WITH {_NORM} SELECT dt, CAST(load_day - CAST(event_time AS DATE) AS INTEGER) AS late_days, "
    "CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT nullif(plate, '')) AS BIGINT) AS vehicles "
    "FROM norm GROUP BY 1, 2"
)

DAILY_ACTIVE_VEHICLES = (
    f"{_VALID} SELECT CAST(event_time AS DATE) AS day, CAST(count(DISTINCT plate) AS BIGINT) AS vehicles, "
    "CAST(count(*) AS BIGINT) AS reports FROM valid GROUP BY 1"
)

VEHICLES_LOST_NEXT_DAY = (
    f"{_VALID}, d AS (SELECT plate, CAST(event_time AS DATE) AS day, max(event_time) AS last_seen "
    "FROM valid GROUP BY 1, 2) SELECT a.plate, a.day, a.last_seen FROM d a "
    "WHERE a.day < (SELECT max(day) FROM d) AND NOT EXISTS "
    "(SELECT 1 FROM d b WHERE b.plate = a.plate AND b.day = a.day + 1)"
)

VEHICLE_REPORT_SHARE = (
    f"WITH {_PLATES}, p AS (SELECT plate, count(*) AS rows FROM plates GROUP BY plate), "
    "r AS (SELECT *, rank() OVER (ORDER BY rows DESC) AS rk FROM p) "
    "SELECT plate, CAST(rows AS BIGINT) AS rows, rows / (SELECT count(*) FROM gps_reports) AS share, "
    "CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 20"
)

COLOR_SPEED_STATS = (
    f"{_VALID} SELECT vehiclecolor, CAST(count(DISTINCT plate) AS BIGINT) AS vehicles, "
    "CAST(count(*) AS BIGINT) AS reports, "
    f"avg(CAST(speed AS DOUBLE)) FILTER (WHERE {_PLAUSIBLE}) AS avg_speed, "
    f"stddev_samp(CAST(speed AS DOUBLE)) FILTER (WHERE {_PLAUSIBLE}) AS stddev_speed, "
    "count_if(alarm IS NOT NULL AND alarm <> 0) / count(*) AS alarm_rate FROM valid GROUP BY 1"
)

# The cleaning job of position reports ----------------------------------------------------

_GPS_COLS = ["vehicleno"] + OTHER
_STEP2 = (
    f"s1 AS (SELECT {_trim('vehicleno')} AS vehicleno, {', '.join(OTHER)} FROM gps_reports "
    f"WHERE {_trim('vehicleno')} <> ''), s2 AS (SELECT DISTINCT * FROM s1), "
    f"s3 AS (SELECT * FROM s2 WHERE {_status()} = 'ok')"
)

CLEAN_GPS_REPORTS = (
    f"WITH {_STEP2}, s4 AS (SELECT *, {EVENT_TIME} AS event_time FROM s3 WHERE {_PLAUSIBLE}) "
    "SELECT vehicleno, vehiclecolor, lon, lat, speed, recordspeed, mile, "
    "CASE WHEN event_time IS NOT NULL THEN strftime(event_time, '%Y-%m-%d %H:%M:%S') ELSE recevicetime END "
    "AS recevicetime, heigh, direction, state, alarm, mmlon, dt FROM s4"
)

GPS_RANGE_REJECTS = (
    f"WITH {_STEP2} SELECT *, CASE WHEN speed IS NULL THEN 'missing' WHEN speed < 0 THEN 'below' "
    "ELSE 'above' END AS reason FROM s3 WHERE speed IS NULL OR speed NOT BETWEEN 0 AND 220"
)

GPS_CLEAN_REPORT = (
    f"WITH {_STEP2}, s4 AS (SELECT *, {EVENT_TIME} AS event_time FROM s3 WHERE {_PLAUSIBLE}), "
    "c AS (SELECT (SELECT count(*) FROM gps_reports) AS c0, (SELECT count(*) FROM s1) AS c1, "
    "(SELECT count(*) FROM s2) AS c2, (SELECT count(*) FROM s3) AS c3, (SELECT count(*) FROM s4) AS c4, "
    "(SELECT count(*) FROM s4 WHERE event_time IS NOT NULL) AS t5, "
    "(SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (event_time) REPLACE (CASE WHEN event_time IS NOT NULL THEN "
    "strftime(event_time, '%Y-%m-%d %H:%M:%S') ELSE recevicetime END AS recevicetime) FROM s4)) AS c5) "
    "SELECT step, name, CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_out AS BIGINT) AS rows_out, "
    "CAST(touched AS BIGINT) AS touched FROM ("
    "SELECT 1 AS step, 'empty_plate' AS name, c0 AS rows_in, c1 AS rows_out, c0 - c1 AS touched FROM c "
    "UNION ALL SELECT 2, 'dedup', c1, c2, c1 - c2 FROM c UNION ALL SELECT 3, 'position', c2, c3, c2 - c3 FROM c "
    "UNION ALL SELECT 4, 'speed_range', c3, c4, c3 - c4 FROM c UNION ALL SELECT 5, 'time_format', c4, c5, t5 FROM c)"
)

# Cleaning requests ----------------------------------------------------------------------


def _any(arr: str, pred: str, var: str = "x") -> str:
    return f"(len(list_filter(coalesce({arr}, []), lambda {var}: coalesce({pred}, false))) > 0)"


def _int_text(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '[+-]?[0-9]+'), false)"


def _bad_fmt(x: str) -> str:
    return f"({x} IS NULL OR {x} = '' OR regexp_matches(regexp_replace({x}, '[yMdHms]', '', 'g'), '\\pL'))"


_UNKNOWN_TABLE = "NOT coalesce(x IN ('41', '31', '32'), false)"
_UNKNOWN_FIELD = "NOT coalesce(f.rule IN ('11', '12', '42', '33', '34', '2'), false)"
_BAD_RANGE = (
    f"f.rule = '42' AND (NOT {_int_text('f.start_reasonable')} OR NOT {_int_text('f.end_reasonable')} "
    "OR TRY_CAST(f.start_reasonable AS DECIMAL(38,0)) > TRY_CAST(f.end_reasonable AS DECIMAL(38,0)))"
)
_BAD_FORMAT = f"f.rule = '2' AND ({_bad_fmt('f.old_format')} OR {_bad_fmt('f.new_format')})"

VALIDATE_CLEAN_SPECS = (
    "WITH j AS (SELECT DISTINCT ON (auto_id) * FROM clean_jobs), r AS (SELECT auto_id, CASE "
    "WHEN len(coalesce(all_rule, [])) = 0 AND len(coalesce(fields_rule, [])) = 0 THEN 'no_rules' "
    f"WHEN {_any('all_rule', _UNKNOWN_TABLE)} OR {_any('fields_rule', _UNKNOWN_FIELD, 'f')} THEN 'unknown_code' "
    f"WHEN {_any('all_rule', chr(120) + ' IN (' + repr('31') + ', ' + repr('32') + ')')} "
    "AND (sensitive_content IS NULL OR sensitive_content = '') THEN 'missing_word' "
    f"WHEN {_any('all_rule', 'x = ' + repr('32'))} AND replace_content IS NULL THEN 'missing_replacement' "
    f"WHEN {_any('fields_rule', 'f.index IS NULL OR f.index < 0', 'f')} THEN 'bad_index' "
    f"WHEN {_any('fields_rule', 'f.rule = ' + repr('12') + ' AND f.fill_content IS NULL', 'f')} THEN 'missing_fill' "
    f"WHEN {_any('fields_rule', _BAD_RANGE, 'f')} THEN 'bad_range' "
    f"WHEN {_any('fields_rule', _BAD_FORMAT, 'f')} THEN 'bad_format' "
    "WHEN table_delim = '' THEN 'bad_delimiter' END AS reason FROM j) "
    "SELECT auto_id, reason IS NULL AS valid, reason FROM r"
)

EXPAND_CLEAN_SPECS = (
    "WITH j AS (SELECT DISTINCT ON (auto_id) * FROM clean_jobs), "
    "t AS (SELECT auto_id, generate_subscripts(all_rule, 1) AS i, unnest(all_rule) AS rule, sensitive_content, "
    "replace_content FROM j WHERE all_rule IS NOT NULL), "
    "f AS (SELECT auto_id, generate_subscripts(fields_rule, 1) AS i, unnest(fields_rule) AS fr, "
    "len(coalesce(all_rule, [])) AS n, sensitive_content, replace_content FROM j WHERE fields_rule IS NOT NULL) "
    "SELECT auto_id, CAST(i AS INTEGER) AS step, 'table' AS kind, rule, CAST(NULL AS INTEGER) AS field_index, "
    "CAST(NULL AS VARCHAR) AS fill_content, CAST(NULL AS VARCHAR) AS low, CAST(NULL AS VARCHAR) AS high, "
    "CAST(NULL AS VARCHAR) AS old_format, CAST(NULL AS VARCHAR) AS new_format, "
    "CASE WHEN rule IN ('31', '32') THEN sensitive_content END AS word, "
    "CASE WHEN rule = '32' THEN replace_content END AS replacement FROM t "
    "UNION ALL SELECT auto_id, CAST(n + i AS INTEGER), 'field', fr.rule, fr.index, fr.fill_content, "
    "fr.start_reasonable, fr.end_reasonable, fr.old_format, fr.new_format, "
    "CASE WHEN fr.rule IN ('31', '32') THEN sensitive_content END, "
    "CASE WHEN fr.rule = '32' THEN replace_content END FROM f"
)

# The SQL service -------------------------------------------------------------------------

PREVIEW_ROWS = (
    "SELECT CAST(row_number() OVER () AS INTEGER) AS rank, row_text FROM (SELECT concat_ws(chr(1), "
    "coalesce(vehicleno, 'null'), coalesce(CAST(speed AS VARCHAR), 'null'), coalesce(recevicetime, 'null'), "
    "coalesce(dt, 'null')) AS row_text FROM gps_reports ORDER BY dt NULLS FIRST, vehicleno NULLS FIRST, "
    "recevicetime NULLS FIRST, speed NULLS FIRST LIMIT 100)"
)

EXPORT_RESULT = (
    "SELECT concat_ws('|', coalesce(vehicleno, 'null'), coalesce(dt, 'null'), CAST(count(*) AS VARCHAR), "
    "coalesce(CAST(max(speed) AS VARCHAR), 'null')) AS line FROM gps_reports GROUP BY vehicleno, dt"
)

_FIRST = (
    "first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY enqueued_at) AS rn "
    "FROM sql_requests) WHERE rn = 1)"
)

DEDUP_SQL_REQUESTS = (
    f"WITH {_FIRST}, agg AS (SELECT msg_key, min(enqueued_at) AS first_at, max(enqueued_at) AS last_at, "
    "count(*) AS deliveries FROM sql_requests GROUP BY msg_key) "
    "SELECT msg_key, sql_type, user_name, table_name, sql_string, data_path, sample_num, result_path, "
    "result_resp, query_id, first_at, last_at, CAST(deliveries AS BIGINT) AS deliveries "
    "FROM first JOIN agg USING (msg_key)"
)

_WORD = r"[\pL\pN_]"
_PIECES = "string_split(sql_string, table_name)"
_QUOTE = "chr(39)"


def _quotes(x: str) -> str:
    return f"(length({x}) - length(replace({x}, {_QUOTE}, '')))"


_PREFIX_QUOTES = (
    f"(coalesce(list_sum(list_transform({_PIECES}[1:i], lambda p: {_quotes('p')})), 0) "
    f"+ (i - 1) * {_quotes('table_name')})"
)
_NAME_IN_TEXT = (
    f"(table_name <> '' AND contains(sql_string, table_name) AND len(list_filter(range(1, len({_PIECES})), "
    f"lambda i: regexp_matches({_PIECES}[i], '{_WORD}$') OR regexp_matches({_PIECES}[i + 1], '^{_WORD}') "
    f"OR {_PREFIX_QUOTES} % 2 = 1)) > 0)"
)


def _blank(c: str) -> str:
    return f"coalesce({_trim(c)} = '', true)"


VALIDATE_SQL_REQUESTS = (
    f"WITH {_FIRST}, r AS (SELECT msg_key, CASE "
    f"WHEN {_blank('user_name')} THEN 'no_user' WHEN {_blank('table_name')} THEN 'no_table' "
    f"WHEN {_blank('sql_string')} THEN 'no_sql' "
    "WHEN NOT coalesce(regexp_full_match(sample_num, '[0-9]+') AND TRY_CAST(sample_num AS DECIMAL(38,0)) > 0, false) "
    "THEN 'bad_sample_num' WHEN coalesce(data_path = '', true) THEN 'no_data_path' "
    "WHEN coalesce(sql_type <> 'dataView', true) AND coalesce(result_path IN ('', 'Empty'), true) "
    "THEN 'no_result_path' WHEN coalesce(result_resp = '', true) THEN 'no_delimiter' END AS reason, "
    f"coalesce({_NAME_IN_TEXT}, false) AS name_in_text FROM first) "
    "SELECT msg_key, reason IS NULL AS valid, reason, name_in_text FROM r"
)

USER_VIEW_REGISTRY = (
    "WITH r AS (SELECT * FROM sql_requests WHERE data_path IS NOT NULL AND data_path <> ''), "
    "l AS (SELECT *, row_number() OVER (PARTITION BY user_name, table_name ORDER BY enqueued_at DESC, "
    "data_path DESC) AS rn, count(*) OVER (PARTITION BY user_name, table_name) AS n FROM r) "
    "SELECT user_name, table_name, data_path, enqueued_at AS registered_at, CAST(n AS BIGINT) AS registrations "
    "FROM l WHERE rn = 1"
)

SQL_REQUEST_LOAD = (
    "SELECT user_name, date_trunc('hour', enqueued_at) AS hour, CAST(count(*) AS BIGINT) AS deliveries, "
    "CAST(count(DISTINCT msg_key) AS BIGINT) AS requests, CAST(count(DISTINCT table_name) AS BIGINT) AS tables, "
    "CAST(count(DISTINCT msg_key) FILTER (WHERE sql_type = 'dataView') AS BIGINT) AS previews, "
    "CAST(count(DISTINCT msg_key) FILTER (WHERE sql_type IS NULL OR sql_type <> 'dataView') AS BIGINT) AS exports "
    "FROM sql_requests GROUP BY 1, 2"
)

# Ingest and the warehouse listing ----------------------------------------------------------

_STOP = f"({_trim('col_name')} = '' OR starts_with(col_name, '#'))"
_FIELDS = (
    f"cut AS (SELECT db_name, table_name, min(position) FILTER (WHERE {_STOP}) AS c FROM source_columns GROUP BY 1, 2), "
    "flds AS (SELECT s.db_name, s.table_name, list({'name': col_name, 'type': data_type, "
    "'comment': coalesce(comment, '')} ORDER BY position) AS fields FROM source_columns s JOIN cut USING (db_name, table_name) "
    "WHERE c IS NULL OR position < c GROUP BY 1, 2)"
)

INGEST_PROFILE = (
    f"WITH {_FIELDS} SELECT (SELECT fields FROM flds WHERE db_name = 'track' AND table_name = 'gps_reports') AS fields, "
    "CAST((SELECT count(*) FROM gps_reports) AS BIGINT) AS line_nums, "
    "CAST((SELECT coalesce(sum(length), 0) FROM source_files WHERE contains(path, '/hive/warehouse/track.db/gps_reports/')) "
    "AS BIGINT) AS file_size"
)

_HIDDEN = "len(list_filter(string_split(rest, '/'), lambda s: starts_with(s, '.') OR starts_with(s, '_'))) > 0"

PROFILE_CATALOG_TABLES = (
    f"WITH {_FIELDS}, t AS (SELECT DISTINCT db_name, table_name FROM source_columns), "
    "head AS (SELECT db_name, table_name, min(position) AS h FROM source_columns WHERE col_name = '# col_name' "
    "GROUP BY 1, 2), parts AS (SELECT s.db_name, s.table_name, list(col_name ORDER BY position) AS pc "
    f"FROM source_columns s JOIN head USING (db_name, table_name) WHERE position > h AND {_trim('col_name')} <> '' "
    "AND NOT starts_with(col_name, '#') GROUP BY 1, 2), "
    "f AS (SELECT t.db_name, t.table_name, length, "
    "substr(path, strpos(path, '/hive/warehouse/' || t.db_name || '.db/' || t.table_name || '/') "
    "+ length('/hive/warehouse/' || t.db_name || '.db/' || t.table_name || '/')) AS rest "
    "FROM t JOIN source_files ON contains(path, '/hive/warehouse/' || t.db_name || '.db/' || t.table_name || '/')), "
    f"st AS (SELECT db_name, table_name, sum(length) AS file_size, count(*) FILTER (WHERE length > 0 AND NOT ({_HIDDEN})) "
    "AS data_files FROM f GROUP BY 1, 2) "
    "SELECT db_name, table_name, coalesce(fields, []) AS fields, coalesce(pc, []) AS partition_columns, "
    "CAST(coalesce(file_size, 0) AS BIGINT) AS file_size, CAST(coalesce(data_files, 0) AS BIGINT) AS data_files "
    "FROM t LEFT JOIN flds USING (db_name, table_name) LEFT JOIN parts USING (db_name, table_name) "
    "LEFT JOIN st USING (db_name, table_name)"
)

_UD = r"'/home/([^/]+)/hive/warehouse/([^/]+)\.db/(.*)$'"
WAREHOUSE_USAGE = (
    f"WITH f AS (SELECT regexp_extract(path, {_UD}, 1) AS user_name, regexp_extract(path, {_UD}, 2) AS db_name, "
    f"regexp_extract(path, {_UD}, 3) AS r, length FROM source_files WHERE regexp_matches(path, {_UD})), "
    "g AS (SELECT *, CASE WHEN contains(r, '/') THEN split_part(r, '/', 1) END AS tbl, "
    "CASE WHEN contains(r, '/') THEN substr(r, strpos(r, '/') + 1) ELSE '' END AS rest FROM f) "
    "SELECT user_name, db_name, CAST(count(DISTINCT tbl) AS BIGINT) AS tables, CAST(count(*) AS BIGINT) AS files, "
    "CAST(sum(length) AS BIGINT) AS bytes, CAST(count(*) FILTER (WHERE length = 0) AS BIGINT) AS empty_files, "
    f"CAST(count(*) FILTER (WHERE {_HIDDEN}) AS BIGINT) AS hidden_files FROM g GROUP BY 1, 2"
)

_PT = r"'/hive/warehouse/([^/]+)\.db/([^/]+)/dt=([^/]+)/(.+)$'"
PARTITION_FILE_STATS = (
    f"WITH f AS (SELECT regexp_extract(path, {_PT}, 1) AS db_name, regexp_extract(path, {_PT}, 2) AS table_name, "
    f"regexp_extract(path, {_PT}, 3) AS dt, regexp_extract(path, {_PT}, 4) AS rest, length, modified_at "
    f"FROM source_files WHERE regexp_matches(path, {_PT})) "
    f"SELECT db_name, table_name, dt, CAST(count(*) FILTER (WHERE length > 0 AND NOT ({_HIDDEN})) AS BIGINT) AS data_files, "
    f"CAST(coalesce(sum(length) FILTER (WHERE length > 0 AND NOT ({_HIDDEN})), 0) AS BIGINT) AS data_bytes, "
    "max(modified_at) AS last_modified FROM f GROUP BY 1, 2, 3"
)

VALIDATE_INGEST_REQUESTS = (
    "WITH s AS (SELECT DISTINCT table_schema, table_name, data_length FROM db_table_sizes), "
    "r AS (SELECT q.*, s.data_length FROM ingest_requests q LEFT JOIN s ON q.flag = 'mysql' "
    "AND s.table_schema = q.parame[3] AND s.table_name = q.parame[6]), "
    "c AS (SELECT *, CASE WHEN flag IS NULL OR flag NOT IN ('hive', 'mysql') THEN 'bad_flag' "
    "WHEN parame IS NULL THEN 'no_params' "
    "WHEN (flag = 'hive' AND len(parame) <> 4) OR (flag = 'mysql' AND len(parame) <> 8) THEN 'bad_arity' "
    "WHEN flag = 'mysql' AND NOT coalesce(regexp_full_match(parame[2], '[0-9]+') "
    "AND TRY_CAST(parame[2] AS INTEGER) BETWEEN 1 AND 65535, false) THEN 'bad_port' "
    "WHEN flag = 'mysql' AND data_length IS NULL THEN 'unknown_size' "
    "WHEN flag = 'mysql' AND data_length > 2147483648 THEN 'too_large' END AS reason FROM r) "
    "SELECT auto_id, flag, reason IS NULL AS valid, reason, "
    "CASE WHEN flag = 'hive' THEN parame[3] WHEN flag = 'mysql' THEN parame[7] END AS target, "
    "CASE WHEN flag = 'mysql' THEN list_transform(parame, lambda x, i: CASE WHEN i = 5 THEN '***' ELSE x END) "
    "ELSE parame END AS params_logged FROM c"
)

# The register's cleaning job ---------------------------------------------------------------


def _select_all(src: str, values: dict[str, str]) -> str:
    return "SELECT " + ", ".join(f"{values.get(c, c)} AS {c}" for c in RECORD) + f" FROM {src}"


def _masked(src: str, key: str, pattern: str) -> str:
    hit = _full(key, pattern)
    return _select_all(src, {c: f"CASE WHEN {hit} THEN replace({c}, {key}, '*') ELSE {c} END" for c in RECORD})


_CHAIN = (
    f"{_BASE}, s1 AS (SELECT DISTINCT * FROM ({_trimmed_record('records')})), "
    f"s2 AS (SELECT * FROM s1 WHERE NOT {_any_eq('spam')}), "
    f"s3 AS ({_select_all('s2', {'name': f'CASE WHEN {_FILL_HIT} THEN ' + repr('unknown') + ' ELSE name END'})}), "
    f"s4 AS (SELECT DISTINCT * FROM ({_trimmed_record('(SELECT * FROM s3 WHERE ' + _AGE + ' BETWEEN 18 AND 60)')})), "
    f"s5 AS ({_masked('s4', 'phone', MOBILE_RE)}), "
    f"s6 AS ({_masked('s5', 'id_card', ID_CARD_RE)}), "
    f"s7 AS ({_select_all('s6', {'joined': f'coalesce({_LENIENT}, joined)'})})"
)

CLEAN_PERSON_REGISTER = f"{_CHAIN} SELECT * FROM s7"

CLEAN_PERSON_REPORT = (
    f"{_CHAIN}, c AS (SELECT (SELECT count(*) FROM records) AS c0, (SELECT count(*) FROM s1) AS c1, "
    "(SELECT count(*) FROM s2) AS c2, (SELECT count(*) FROM s4) AS c4, "
    f"(SELECT count(*) FROM s2 WHERE {_FILL_HIT}) AS h3, "
    f"(SELECT count(*) FROM s3 WHERE {_AGE} IS NULL OR {_AGE} BETWEEN 18 AND 60) AS h4, "
    f"(SELECT count(*) FROM s4 WHERE {_full('phone', MOBILE_RE)}) AS h5, "
    f"(SELECT count(*) FROM s5 WHERE {_full('id_card', ID_CARD_RE)}) AS h6, "
    f"(SELECT count(*) FROM s6 WHERE {_LENIENT} IS NOT NULL) AS h7) "
    "SELECT CAST(step AS INTEGER) AS step, rule, field, CAST(rows_in AS BIGINT) AS rows_in, "
    "CAST(rows_out AS BIGINT) AS rows_out, CAST(counter AS BIGINT) AS counter FROM ("
    "SELECT 1 AS step, '41' AS rule, CAST(NULL AS VARCHAR) AS field, c0 AS rows_in, c1 AS rows_out, "
    "c0 - c1 AS counter FROM c "
    "UNION ALL SELECT 2, '31', NULL, c1, c2, c1 - c2 FROM c "
    "UNION ALL SELECT 3, '12', 'name', c2, c2, h3 FROM c "
    "UNION ALL SELECT 4, '42', 'age', c2, c4, h4 FROM c "
    "UNION ALL SELECT 5, '34', 'phone', c4, c4, h5 FROM c "
    "UNION ALL SELECT 6, '33', 'id_card', c4, c4, h6 FROM c "
    "UNION ALL SELECT 7, '2', 'joined', c4, c4, h7 FROM c)"
)

# Streams and snapshots -------------------------------------------------------------------

INGEST_CATALOG_SNAPSHOT = "SELECT * FROM gps_reports"

STREAM_SQL_REQUEST_LOG = (
    f"WITH {_FIRST} SELECT msg_key, sql_type, user_name, table_name, sql_string, data_path, sample_num, "
    "result_path, result_resp, query_id, enqueued_at AS first_at FROM first"
)

STREAM_HOURLY_VEHICLE_COUNTS = (
    f"{_VALID} SELECT date_trunc('hour', event_time) AS hour, CAST(count(*) AS BIGINT) AS reports, "
    "CAST(count(DISTINCT plate) AS BIGINT) AS vehicles FROM valid "
    "WHERE TRY_CAST(strptime(dt, '%Y%m%d') AS DATE) - CAST(event_time AS DATE) <= 2 GROUP BY 1"
)

# The registration table ------------------------------------------------------------------

OWNER_COLUMNS = [
    "owner_id", "vehicleno", "owner_name", "owner_phone", "owner_id_card", "registered", "vehiclecolor", "note",
]
OWNER_TEXT = {"vehicleno", "owner_name", "owner_phone", "owner_id_card", "registered", "note"}


def _owner_select(src: str, values: dict[str, str]) -> str:
    return "SELECT " + ", ".join(f"{values.get(c, c)} AS {c}" for c in OWNER_COLUMNS) + f" FROM {src}"


def _owner_trimmed(src: str) -> str:
    values = {}
    for i, c in enumerate(OWNER_COLUMNS):
        if c not in OWNER_TEXT:
            continue
        later = " AND ".join(f"{m} IS NULL" for m in OWNER_COLUMNS[i + 1 :]) or "true"
        v = _ltrim(c) if i == 0 else c
        values[c] = f"CASE WHEN {later} THEN {_rtrim(v)} ELSE {v} END"
    return _owner_select(src, values)


def _owner_mask(src: str, key: str, pattern: str) -> str:
    hit = _full(key, pattern)
    return _owner_select(
        src, {c: f"CASE WHEN {hit} THEN replace({c}, {key}, '*') ELSE {c} END" for c in OWNER_TEXT}
    )


_OWNER_DATE = _LENIENT.replace("joined", "registered")

CLEAN_VEHICLE_OWNERS = (
    f"WITH o1 AS (SELECT DISTINCT * FROM ({_owner_trimmed('vehicle_owners')})), "
    f"o2 AS ({_owner_mask('o1', 'owner_phone', MOBILE_RE)}), "
    f"o3 AS ({_owner_mask('o2', 'owner_id_card', ID_CARD_RE)}) "
    f"{_owner_select('o3', {'registered': f'coalesce({_OWNER_DATE}, registered)'})}"
)
