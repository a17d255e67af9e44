"""DuckDB common table expressions (CTEs) and SQL helpers shared across queries."""

from cabtally.schemas import TRIP_COLUMNS, TRIP_SCHEMA

TRIP_COLUMN_LIST = ", ".join(TRIP_COLUMNS)
DEDUP_ORDER = "pickup_ts, trip_duration, " + ", ".join(TRIP_COLUMNS[1:-1])

MEASURES = """count(*) AS trip_count,
    avg(trip_duration) AS avg_trip_duration_seconds,
    list_sort(list(trip_duration))[(count(*) + 1) // 2] AS median_trip_duration_seconds"""

_TIME_PATTERN = (
    r"^(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T](\d\d?)(?::(\d\d?)(?::(\d\d?)(?:\.(\d*))? *(\D.*)?"
    r")?)?)?)?)?$"
)


def percentile_sql(expr: str, percent: int) -> str:
    """Build a SQL aggregate for the non-null value of ``expr`` at rank ceil(n * percent / 100)."""
    return f"list_sort(list({expr}))[(count({expr}) * {percent} + 99) // 100]"


def to_utc_sql(timestamp_expr: str) -> str:
    """Build SQL that converts a timestamp to naive UTC, regardless of the connection time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def with_timestamp_sql(source: str, input_col: str, output_col: str) -> str:
    """Build a query that parses ``input_col`` into a timestamp ``output_col``, null if invalid."""
    return rf"""
    SELECT * EXCLUDE (p, wall, shift), CASE
        WHEN p.zone IN ('', 'Z', 'UTC', 'GMT') THEN wall
        WHEN shift.sign <> '' THEN wall - to_minutes(
            (shift.sign || '1')::INT * (shift.h::INT * 60 + ('0' || shift.m)::INT))
        WHEN contains(p.zone, '/') THEN TRY({to_utc_sql("timezone(p.zone, wall)")})
    END AS {output_col}
    FROM (
        SELECT *,
            regexp_extract(p.zone, '^([+-])(0?\d|1[0-7])(?::?([0-5]\d))?$', ['sign', 'h', 'm'])
                AS shift,
            CASE WHEN ('0' || p.h)::INT < 24 AND ('0' || p.mi)::INT < 60 AND ('0' || p.s)::INT < 60
            THEN TRY(make_date(p.y::INT, coalesce(nullif(p.mo, ''), '1')::INT,
                               coalesce(nullif(p.d, ''), '1')::INT))
                + to_hours(('0' || p.h)::INT) + to_minutes(('0' || p.mi)::INT)
                + to_seconds(('0' || p.s)::INT) + to_microseconds(rpad(p.fraction, 6, '0')::INT)
            END AS wall
        FROM (
            SELECT *, regexp_extract(
                regexp_replace(
                    regexp_replace({input_col}, '^[[:space:]]+|[[:space:]]+$', '', 'g'),
                    '^T?(\d\d?:)', {to_utc_sql("now()")}::DATE || ' \1'),
                '{_TIME_PATTERN}', ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'zone']) AS p
            FROM {source}))"""


def cleaning_ctes(source: str, dedup_key: str = "id") -> str:
    """Build the ``timed``, ``valid`` and ``clean`` CTEs to parse, filter and deduplicate trips."""
    return f"""
timed AS ({with_timestamp_sql(source, "pickup_datetime", "pickup_ts")}),
valid AS (
    SELECT *, year(pickup_ts)::INT AS year, quarter(pickup_ts)::INT AS quarter
    FROM timed WHERE pickup_ts IS NOT NULL AND trip_duration > 0),
clean AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY {dedup_key} ORDER BY {DEDUP_ORDER}) = 1)"""


def valid_point_sql(prefix: str) -> str:
    """Build a SQL predicate, never null, that validates ``pickup`` or ``dropoff`` coordinates."""
    lon = f"{prefix}_longitude"
    lat = f"{prefix}_latitude"
    # DuckDB may evaluate range predicates from Parquet statistics, which exclude NaN.
    return (
        f"coalesce(isfinite({lon} + {lat}) AND {lon} BETWEEN -180 AND 180 AND {lat} BETWEEN -90 AND 90 "
        f"AND NOT ({lon} = 0 AND {lat} = 0), false)"
    )


def split_fields_sql(record: str) -> str:
    """Build SQL that splits a CSV record into unquoted fields, converting empty fields to null."""
    return rf"""list_transform(
        regexp_extract_all(',' || {record}, ',("[^"]*"?|[^,]*)', 1),
        lambda field: nullif(regexp_replace(field, '^"([^"]*)"?$', '\1'), ''))"""


def _cast_field_sql(position: int, dtype: str) -> str:
    expr = f"fields[{position}]"
    pattern = {
        "int": r"[+-]?\d+",
        "double": r"-?Inf|\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\s*",
    }.get(dtype)
    if pattern is None:
        return expr
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {dtype}) END"


CLEAN_TRIPS = cleaning_ctes("trips")

VALID_FEED = cleaning_ctes(
    f"(SELECT * REPLACE ({to_utc_sql('received_at')} AS received_at) FROM trip_feed)"
)

# Adds ``located``: clean trips with valid coordinates at both ends, plus grid cells and distance.
LOCATED_TRIPS = f"""{CLEAN_TRIPS},
located AS (
    SELECT *,
        floor(pickup_longitude * 100)::INT AS from_x, floor(pickup_latitude * 100)::INT AS from_y,
        floor(dropoff_longitude * 100)::INT AS to_x, floor(dropoff_latitude * 100)::INT AS to_y,
        2 * 6371 * asin(sqrt(least(1,
            pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
            + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
            * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)))) AS km
    FROM clean WHERE {valid_point_sql("pickup")} AND {valid_point_sql("dropoff")})"""

SNAPSHOTS = f"""
snapshots AS (
    SELECT object_key, {to_utc_sql("last_modified")} AS last_modified,
        row_number() OVER (ORDER BY last_modified, object_key DESC)::INT AS number,
        count(*) OVER () - number AS age
    FROM raw_objects WHERE starts_with(object_key, 'trips/') AND NOT ends_with(object_key, '/'))"""

_TYPED_FIELDS = ", ".join(
    f"{_cast_field_sql(position, field.dataType.simpleString())} AS {field.name}"
    for position, field in enumerate(TRIP_SCHEMA, start=1)
)

# ``records`` numbers each file's non-blank records; ``parsed`` skips the header and casts fields.
PARSED_LINES = f"""
pieces AS (
    SELECT object_key, line_no, unnest(parts) AS record, generate_subscripts(parts, 1) AS piece
    FROM (SELECT *, string_split(line, chr(13)) AS parts FROM raw_lines)),
records AS (
    SELECT object_key, record, {split_fields_sql("record")} AS fields,
        row_number() OVER (PARTITION BY object_key ORDER BY line_no, piece) AS record_no
    FROM pieces WHERE regexp_matches(record, '[^[:space:]]')),
parsed AS (
    SELECT object_key, record, fields, {_TYPED_FIELDS} FROM records WHERE record_no > 1)"""

# ``clean`` holds every snapshot's clean trips, and ``results`` holds their quarterly measures.
CLEAN_SNAPSHOTS = f"""{SNAPSHOTS}, {PARSED_LINES},
{cleaning_ctes("(FROM parsed JOIN snapshots USING (object_key))", "object_key, id")},
results AS (
    SELECT object_key, last_modified, number, age, year, quarter, {MEASURES}
    FROM clean GROUP BY ALL)"""

_EVENT_DETAILS = "job_name, input_path, output_path, records_in, records_out, message"

# ``starts`` and ``ends`` keep the earliest start and latest end event per id; ``runs`` joins them.
RUNS = f"""
logged AS (SELECT * REPLACE ({to_utc_sql("event_time")} AS event_time) FROM run_events),
starts AS (
    FROM logged WHERE status = 'STARTED'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time, {_EVENT_DETAILS}) = 1),
ends AS (
    FROM logged WHERE status IN ('SUCCESS', 'FAILED')
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY event_time DESC, status <> 'FAILED', {_EVENT_DETAILS}) = 1),
runs AS (
    SELECT id, s.job_name, coalesce(e.status, 'STARTED') AS status, s.event_time AS start_time,
        e.event_time AS end_time, s.input_path, s.output_path, e.records_in, e.records_out,
        CASE WHEN e.status IS NULL THEN s.message ELSE e.message END AS message
    FROM starts s LEFT JOIN ends e USING (id))"""
