"""Parse the weather API's raw JSON responses into long-format readings.

A response contains one ``time`` array and a parallel array per variable. The set of variables is not fixed::

    {"hourly_units": {"cloud_cover": "%"}, "hourly": {"time": ["2026-10-25T07:00"], "cloud_cover": [35]}}

Each response is validated as a whole within its own row, so rejecting one needs no join or shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import utc_day
from sunledger.functions.parsing import (
    are_numbers,
    has_offset,
    deduplicate_json_entries_sql,
    parse_iso_time,
    parse_json_object,
)
from sunledger.operators.spread import task_key
from sunledger.operators.upsert import latest_per_key
from sunledger.sources.tables import BRONZE_WEATHER
from sunledger.sources.web import HTTP_OK

READING_KEY = BRONZE_WEATHER.key
# Ordering columns for deduplication: among readings with the same key, the greatest is the latest.
FETCH_ORDER = ("fetched_at", "fetch_id", "position")
UNKNOWN_UNIT = "unknown"

_PAYLOAD_SCHEMA = "hourly: map<string, array<string>>, hourly_units: map<string, string>, utc_offset_seconds: string"

_SERIES_EXPR = f"""transform(variables, v -> named_struct(
    'variable_name', v.name,
    'unit', coalesce(body.hourly_units[v.name], '{UNKNOWN_UNIT}'),
    'numbers', try_cast(v.texts AS ARRAY<DOUBLE>)))"""

# The parser returns null for both a missing field (valid) and an explicit JSON null (malformed).
_IS_MALFORMED = """body IS NULL OR exists(members, m -> m.value IS NULL)
    OR (body.hourly IS NULL AND array_contains(json_object_keys(payload), 'hourly'))
    OR (body.hourly_units IS NULL AND array_contains(json_object_keys(payload), 'hourly_units'))"""


def decode(payloads: DataFrame) -> DataFrame:
    """Deduplicate responses by ``fetch_id``, then parse and validate each one.

    ``reason`` is null for a valid response. Otherwise it is ``no_answer``, ``http_error``,
    ``bad_structure``, ``bad_time`` or ``bad_value``. A valid response has:

    - ``series``: each variable's ``variable_name``, ``unit`` and the ``numbers`` that have a timestamp;
    - ``times``: the timestamps that have a value, and ``has_offset``: whether each had an explicit UTC offset;
    - ``n_times``, the length of the time array, and ``utc_offset_seconds``.
    """
    body = F.when(
        F.col("http_status") == HTTP_OK,
        parse_json_object(F.col("payload"), _PAYLOAD_SCHEMA),
    )
    typed = _with_aligned_arrays(
        payloads.dropDuplicates(["fetch_id"]).withColumn("body", body)
    ).withColumns(
        {
            "series": F.expr(_SERIES_EXPR),
            "times": F.transform("paired_times", parse_iso_time),
        }
    )
    reason = (
        F.when(F.isnull("http_status"), "no_answer")
        .when(F.col("http_status") != HTTP_OK, "http_error")
        .when(F.expr(_IS_MALFORMED), "bad_structure")
        .when(F.exists("times", F.isnull), "bad_time")
        .when(
            F.array_contains(
                F.zip_with("variables.texts", "series.numbers", are_numbers), False
            ),
            "bad_value",
        )
    )
    result_struct = F.struct(
        reason.alias("reason"),
        "series",
        "times",
        F.transform("paired_times", has_offset).alias("has_offset"),
        F.size("time_texts").alias("n_times"),
        F.expr(
            "coalesce(try_cast(try_cast(body.utc_offset_seconds AS DOUBLE) AS INT), 0) AS utc_offset_seconds"
        ),
    )
    # The generator blocks predicate pushdown, which would otherwise parse each payload many times.
    return typed.select(*payloads.columns, F.inline(F.array(result_struct)))


def _with_aligned_arrays(parsed: DataFrame) -> DataFrame:
    """Split ``body.hourly`` into timestamps and ``variables``, truncating unpaired entries from each array."""
    column_exprs = {
        "entries": "coalesce(map_entries(body.hourly), array())",
        "members": deduplicate_json_entries_sql("entries"),
        "time_texts": "coalesce(get(filter(members, m -> m.key = 'time'), 0).value, array())",
        "variables": """transform(
            filter(members, m -> m.key <> 'time'),
            m -> named_struct(
                'name', m.key,
                'texts', if(size(m.value) > size(time_texts), slice(m.value, 1, size(time_texts)), m.value)))""",
        "paired_times": "slice(time_texts, 1, greatest(0, array_max(transform(variables, v -> size(v.texts)))))",
    }
    for name, expr in column_exprs.items():
        parsed = parsed.withColumn(name, F.expr(expr))
    return parsed


def classify_responses(decoded: DataFrame) -> DataFrame:
    """Return each fetch's ``outcome`` and, if valid, its timestamp, variable, reading and null counts."""
    values = F.flatten("series.numbers")
    is_valid = F.isnull("reason")
    outcome = (
        F.when(F.col("reason").isin("no_answer", "http_error"), F.col("reason"))
        .when(~is_valid, "malformed")
        .when(F.size(values) == 0, "empty")
        .otherwise("ok")
    )
    return decoded.select(
        "fetch_id",
        outcome.alias("outcome"),
        F.when(is_valid, F.col("n_times")).alias("n_times"),
        F.when(is_valid, F.size("series")).alias("n_variables"),
        F.when(is_valid, F.size(values)).cast("long").alias("n_readings"),
        F.when(is_valid, F.size(values) - F.size(F.array_compact(values)))
        .cast("long")
        .alias("n_null_values"),
    )


def summarize_responses(decoded: DataFrame) -> DataFrame:
    """Return each response's rejection ``reason`` or, if it is valid, its variables and time range."""
    summary_exprs = {
        "variables": "array_join(sort_array(series.variable_name), ',')",
        "first_time": "array_min(times)",
        "last_time": "array_max(times)",
        "utc_offset_seconds": "utc_offset_seconds",
    }
    guarded_exprs = (
        f"if(reason IS NULL AND size(times) > 0, {expr}, NULL) AS {name}"
        for name, expr in summary_exprs.items()
    )
    return decoded.selectExpr("fetch_id", "reason", *guarded_exprs)


def split_by_day(decoded: DataFrame) -> DataFrame:
    """Split each valid response into one row per UTC day, with that day's first entry as ``timestamp_utc``.

    Entry order is preserved. Arrays are much cheaper to shuffle than flattened readings.
    """
    responses = decoded.where("reason IS NULL").withColumn(
        "days", F.transform("times", lambda time: utc_day(time))
    )
    indices_by_day = "transform(array_distinct(days), day -> filter(sequence(0, size(days) - 1), i -> days[i] = day))"
    values_expr = (
        "transform(filter(places, i -> i < size(s.numbers)), i -> s.numbers[i])"
    )
    column_exprs = {
        "times": "transform(places, i -> times[i])",
        "has_offset": "transform(places, i -> has_offset[i])",
        "series": f"transform(series, s -> struct(s.variable_name, s.unit, {values_expr} AS numbers))",
        "timestamp_utc": "times[places[0]]",
    }
    exploded = responses.withColumn("places", F.explode(F.expr(indices_by_day)))
    return exploded.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).drop("days", "places")


def flatten(
    decoded: DataFrame,
    variables: Sequence[str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Explode valid responses into one reading per variable and array position, at the requested coordinates.

    Null values are kept. ``shift_seconds`` is how far ``timestamp_utc`` is ahead of actual UTC if the
    response uses local time. ``is_last`` is false when the same timestamp appears later in the response.
    ``carry`` lists additional input columns to pass through to the readings.
    """
    series = decoded.where("reason IS NULL").selectExpr(
        "fetch_id",
        "fetched_at",
        "latitude",
        "longitude",
        "times",
        "has_offset",
        "utc_offset_seconds",
        "size(array_distinct(times)) = size(times) AS times_differ",
        "inline(series)",
        *carry,
    )
    if variables is not None:
        series = series.where(F.col("variable_name").isin(*variables))
    later_times = "slice(times, position + 2, n_pairs - position - 1)"
    return series.selectExpr(
        "*", "size(numbers) AS n_pairs", "posexplode(numbers) AS (position, value)"
    ).selectExpr(
        "fetch_id",
        "variable_name",
        "position",
        "times[position] AS timestamp_utc",
        "latitude",
        "longitude",
        "value",
        "unit",
        "fetched_at",
        "if(has_offset[position], 0, utc_offset_seconds) AS shift_seconds",
        f"times_differ OR NOT array_contains({later_times}, times[position]) AS is_last",
        *carry,
    )


def get_latest_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Return the latest fetched reading per timestamp, location and variable, with the given columns."""
    key = task_key(readings, READING_KEY)
    return latest_per_key(
        readings.select(*key, *FETCH_ORDER, *columns), key, FETCH_ORDER
    )


def normalize_readings_to_utc(readings: DataFrame) -> DataFrame:
    """Convert local timestamps to UTC and return the latest reading per key.

    Bronze treats timestamps without an offset as UTC, so locations reported in local time are shifted there.
    """
    utc_timestamp = F.expr(
        "timestamp_micros(unix_micros(timestamp_utc) - shift_seconds * 1000000L)"
    )
    return get_latest_readings(
        readings.withColumn("timestamp_utc", utc_timestamp),
        "value",
        "unit",
        "shift_seconds",
    ).drop(*FETCH_ORDER)
